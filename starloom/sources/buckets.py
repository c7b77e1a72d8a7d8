"""Read and write bucketed Parquet folders, which can be joined on the bucket columns without a shuffle.

Spark tracks bucketing only in its catalog, so the folders are registered as an external table just
long enough to write them or plan the read.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom import filesystem
from starloom.operators.columns import quote_identifier


def write_bucketed(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    num_buckets: int,
    partition_columns: Iterable[str] = (),
    compression: str | None = None,
) -> None:
    """Write bucketed Parquet. Repartition by bucket first, or every task writes one file per bucket."""
    writer = df.write.partitionBy(*partition_columns).bucketBy(num_buckets, *columns)
    if compression:
        writer = writer.option("compression", compression)
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=filesystem.qualify_path(df.sparkSession, folder),
        )


def read_bucketed(
    spark: SparkSession,
    root: str,
    folders: Iterable[str],
    schema: str,
    columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read ``folders`` under ``root`` as one table. All must share the same bucket spec."""
    path_glob = filesystem.join(
        filesystem.qualify_path(spark, root), "{" + ",".join(folders) + "}"
    )
    location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema}) USING parquet
            CLUSTERED BY ({", ".join(map(quote_identifier, columns))}) INTO {num_buckets} BUCKETS
            LOCATION '{location}'""")
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.starloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
