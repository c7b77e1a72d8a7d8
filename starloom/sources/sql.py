"""SQL database sources and sinks, backed by the Spark catalog or JDBC."""

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.columns import quote_identifier
from starloom.workspace import has_rows, materialize, new_scratch_folder

_DATABASE_SWITCH_LOCK = threading.Lock()


class Database(ABC):
    """Base class for databases whose tables can be overwritten, appended to and queried."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, or leave it unchanged if ``df`` is empty.

        ``df`` is materialized before the table is modified, so a failure while computing it loses
        no data and it can safely be derived from the target table.
        """
        df = materialize(df, "replacement")
        if has_rows(df):
            self._write(table, df, "overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self._write(table, df, "append")

    @abstractmethod
    def query(self, sql: str) -> DataFrame:
        """Run a SQL query against the database and return the result."""

    @abstractmethod
    def _write(self, table: str, df: DataFrame, mode: str) -> None: ...


class CatalogDatabase(Database):
    """A database of Parquet tables in the session's catalog, created at ``location`` if absent."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION :location",
            args={"location": str(location)},
        )

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator["CatalogDatabase"]:
        """Create a temporary database in scratch space and drop it on exit."""
        database = cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_folder(spark, "database")
        )
        try:
            yield database
        finally:
            spark.sql(f"DROP DATABASE {database.name} CASCADE")

    def replace(self, table: str, df: DataFrame) -> None:
        if self.spark.catalog.tableExists(self._qualified(table)):
            super().replace(table, df)
        else:
            self._write(table, df, "errorifexists")

    def query(self, sql: str) -> DataFrame:
        """Run a Spark SQL query, resolving unqualified table names against this database."""
        catalog = self.spark.catalog
        with _DATABASE_SWITCH_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.name)
            try:
                return self.spark.sql(sql)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.saveAsTable(self._qualified(table), format="parquet", mode=mode)

    def _qualified(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"


class JdbcDatabase(Database):
    """An external database. ``options`` are Spark's JDBC options, such as ``user``."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.options = {
            "url": url,
            "fetchsize": "10000",
            "batchsize": "10000",
            **(options or {}),
        }

    def query(self, sql: str, **options: str | int) -> DataFrame:
        """Run a query written in the database's own SQL dialect.

        The result is read by a single task unless it is partitioned with Spark's
        ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` options.
        """
        options = {**self.options, **options, "dbtable": f"({sql}) query_result"}
        return self.spark.read.load(format="jdbc", **options)

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.save(format="jdbc", mode=mode, **self.options, dbtable=table)
