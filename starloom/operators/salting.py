"""Key salting for sessions where adaptive query execution (AQE) does not handle skew.

This applies wherever AQE is disabled, such as in the micro-batches of a stateful streaming query.
Salting is only a fallback because it needs an extra pass to find the hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"

# Salting the 1,000 most frequent keys leaves no unsalted key with more than 0.1% of the rows.
MAX_HOT_KEYS = 1000
MIN_ROWS = 1000

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8
MAX_SALTS = 20_000


def is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(
        spark.conf.get(config_key).lower() == "true" for config_key in config_keys
    )


class SaltingPlan:
    """Detects a table's hot keys and adds a ``_salt`` column to distribute their rows across partitions."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], min_rows: int = MIN_ROWS
    ) -> None:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.salts = min(SALTS_PER_PARTITION * num_partitions, MAX_SALTS)
        # Cast so that equal keys get the same hash even if the other side of the join uses a different type.
        self.fingerprint = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        key_counts_df = (
            rows.groupBy(self.fingerprint).count().filter(F.col("count") >= min_rows)
        )
        self.hot = [
            fingerprint
            for fingerprint, _ in key_counts_df.orderBy(F.desc("count")).take(
                MAX_HOT_KEYS
            )
        ]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign one salt to each row, using 0 unless its key is hot.

        The salt is a hash of the row and its partition id rather than a random value, so task
        retries are deterministic and even exact duplicates from different partitions are spread out.
        """
        row_hash = F.xxhash64(F.struct("*"), F.spark_partition_id())
        return rows.withColumn(SALT_COLUMN, F.pmod(row_hash, self._salts_of_key()))

    def replicate(self, other_df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per possible salt of its key."""
        return other_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts_of_key() - 1))
        )

    def _salts_of_key(self) -> Column:
        return F.when(self.fingerprint.isin(self.hot), self.salts).otherwise(1)
