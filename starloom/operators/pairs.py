"""Pair generation within groups, for reports whose output is the pairs themselves.

A group of n members has n(n-1)/2 pairs, so this is never used as an intermediate step. Jobs that
merge or aggregate duplicates label each row with its group's smallest id instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import find_duplicate_keys
from starloom.operators.joins import Keys, to_key_list, skew_join

TILE_SIZE = 500


def generate_pairs_within_groups(
    df: DataFrame, keys: Keys, member_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(keys..., first, second)`` for each pair of members in a group, with ``first < second``.

    Members must be distinct within a group; null keys compare equal. Large groups are hashed into
    tiles of about ``tile_size`` members, and each pair of tiles is expanded independently, which
    distributes the work across the cluster.
    """
    keys = to_key_list(keys)
    members_df = df.select(*keys, member_col).filter(F.isnotnull(member_col))
    tile_count = F.ceil(F.count("*") / tile_size).alias("_tiles")
    groups_df = find_duplicate_keys(members_df, keys, tile_count).drop("occurrences")
    tile = F.col("_tile")
    other_tile = F.col("_partner")
    replicated_tiles_df = (
        skew_join(members_df, groups_df, keys, match_nulls=True)
        .withColumn("_tile", F.pmod(F.xxhash64(member_col), F.col("_tiles")))
        .groupBy(*keys, "_tiles", "_tile")
        .agg(F.collect_list(member_col).alias("_members"))
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        .withColumns(
            {"_low": F.least(tile, other_tile), "_high": F.greatest(tile, other_tile)}
        )
    )
    # Tile pairs are small until they are exploded. An explicit partition count stops Spark from
    # coalescing them into a few partitions based on their input size.
    tile_pair_keys = [*keys, "_low", "_high"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    member_aggs = [
        F.first(
            F.when(tile == F.col(tile_col), F.col("_members")), ignorenulls=True
        ).alias(output_col)
        for tile_col, output_col in (("_low", "_left"), ("_high", "_right"))
    ]
    tile_pairs_df = (
        replicated_tiles_df.repartition(num_partitions, *tile_pair_keys)
        .groupBy(tile_pair_keys)
        .agg(*member_aggs)
    )
    left, right = F.col("_one"), F.col("_another")
    return (
        tile_pairs_df.withColumn("_one", F.explode("_left"))
        .withColumn("_another", F.explode("_right"))
        .filter((F.col("_low") < F.col("_high")) | (left < right))
        .select(
            *keys,
            F.least(left, right).alias("first"),
            F.greatest(left, right).alias("second")
        )
    )
