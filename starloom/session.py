"""SparkSession configuration and execution helpers."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect speed, memory and disk usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Without this, Spark averages block sizes above 2,000 shuffle partitions, which hides key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Limit Python worker memory usage when rows hold entire documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Keep per-group sketches in memory; by default a task falls back to sorting after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def session_builder(app_name: str = "starloom") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The deployment sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def override_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that one job's stragglers do not leave the cluster idle.

    Results are returned in input order. If any step fails, the others still finish before the
    first error is raised.
    """
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item using ``run_concurrently`` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, (partial(func, item) for item in items)),
            strict=True,
        )
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as run statuses, without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
