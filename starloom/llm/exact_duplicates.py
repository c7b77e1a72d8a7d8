"""Exact deduplication in native Spark, using deterministic content ids unaffected by hash collisions.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (the
``name`` column). Adjacent ids are then paired and each pair is assigned an id in the same way, halving
every document until one id remains (Karp, Miller and Rosenberg, "Rapid identification of repeated
patterns in strings, trees and arrays", 1972). Two documents reduce to the same id at the same level
if and only if their texts are equal. Hashes are only used to partition values for sorting.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.rows import document_key, select_one_row_per_key
from starloom.operators.joins import skew_join
from starloom.operators.sets import union_all
from starloom.workspace import has_rows, materialize, temporary_table

BLOCK_CHARACTERS = 1024

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\v\f\r"

# Number of independently sorted hash buckets; 100 TB of blocks gives 6 MB per bucket.
_RUNS = 1 << 24

# Hot blocks are deduplicated before sorting. Any other block has at most ``HOT_BLOCK_THRESHOLD`` copies
# or a 1 / ``_MAX_HOT_BLOCKS`` share of all blocks (100 MB out of 100 TB), whichever is larger.
_MAX_HOT_BLOCKS = 1_000_000
HOT_BLOCK_THRESHOLD = 500


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    ignored: str = ASCII_WHITESPACE,
    block_characters: int = BLOCK_CHARACTERS,
    common_above: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return each row's id with ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``identity``.

    Texts are duplicates if they are identical after removing the ``ignored`` characters, so null,
    empty and blank texts form one group. Each group keeps the row with the longest original text,
    breaking ties by smallest id, nulls last. Exactly one row per group is ``kept``, even if rows are
    fully identical. ``identity`` identifies the group within this result only; the digest of the
    normalized text is informational and allows comparison across runs.

    To avoid skew, a block with more than ``common_above`` copies that also makes up over a millionth
    of all blocks is treated as a hot key and never concentrated in a single task.
    """
    blocks = _split_into_blocks(documents, id_column, text, ignored, block_characters)
    with temporary_table(blocks, "blocks") as blocks:
        metadata = blocks.filter("position = 0").select("row", "size", "about.*")
        metadata = materialize(metadata, "documents")
        block_ids = materialize(_assign_block_ids(blocks, common_above), "block-names")
    max_blocks = metadata.agg(F.max("size")).first()[0] or 1
    members = metadata.join(_compute_content_ids(block_ids, max_blocks), "row")

    precedence = F.struct(-F.col("characters"), F.isnull("id"), "id", "row")
    groups = members.groupBy("identity").agg(
        F.min(precedence).alias("first"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, "identity").select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    key = document_key(id_column, text)
    flagged = find_exact_duplicates(
        documents.select(key.alias("key"), F.col(text).alias("text")), "key", **options
    )
    return select_one_row_per_key(documents, key, flagged.filter("kept").select("key"))


def _split_into_blocks(
    documents: DataFrame, id_column: str, text: str, ignored: str, block_characters: int
) -> DataFrame:
    """Return one row per block, with document metadata on the first block. Empty text yields one empty block."""
    original = F.coalesce(text, F.lit(""))
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), ignored, original
    )
    df = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.length(original).alias("characters"),
        normalized.alias("text"),
    ).select(
        "row",
        F.struct("id", "characters", F.sha2("text", 256).alias("text_sha256")).alias(
            "about"
        ),
        F.regexp_extract_all(
            "text", F.lit(rf"(?s).{{1,{block_characters:d}}}|\A\z"), 0
        ).alias("blocks"),
    )
    df = df.withColumn("size", F.size("blocks"))
    return df.select(
        "row", "size", "about", F.posexplode_outer("blocks").alias("position", "block")
    ).withColumns(
        {
            "about": F.when(F.col("position") == 0, F.col("about")),
            "hash": F.xxhash64("block"),
        }
    )


def _assign_value_id(*columns: str) -> Column:
    """Assign each distinct value a unique integer id from its hash bucket and its rank within the bucket."""
    bucket = F.pmod(F.xxhash64(*columns), F.lit(_RUNS))
    return (
        F.dense_rank().over(Window.partitionBy(bucket).orderBy(*columns)).cast("long")
        * _RUNS
        + bucket
    )


def _assign_block_ids(blocks: DataFrame, common_above: int) -> DataFrame:
    """Return ``(row, size, position, name)``. Each block's text is shuffled once, along with its location."""
    location_cols = ["row", "size", "position"]
    # Fewer than ``_MAX_HOT_BLOCKS`` hashes can exceed this threshold, which bounds the broadcast size.
    is_hot = F.col("count") > max(common_above, blocks.count() // _MAX_HOT_BLOCKS)
    hot_hashes = materialize(
        blocks.groupBy("hash").count().filter(is_hot).select("hash"), "common-blocks"
    )
    if not has_rows(hot_hashes):
        return blocks.select(*location_cols, _assign_value_id("block").alias("name"))

    cold_blocks = blocks.join(F.broadcast(hot_hashes), "hash", "left_anti").select(
        *location_cols, "block"
    )
    hot_blocks = blocks.join(F.broadcast(hot_hashes), "hash", "left_semi").select(
        *location_cols, "block"
    )
    is_lookup = F.isnull("row")
    ids = cold_blocks.unionByName(
        hot_blocks.select("block").distinct(), allowMissingColumns=True
    )
    ids = ids.select(
        *location_cols,
        _assign_value_id("block").alias("name"),
        F.when(is_lookup, F.col("block")).alias("block"),
    )
    ids = materialize(ids, "sorted-blocks")
    hot_blocks = skew_join(
        hot_blocks, ids.filter(is_lookup).select("block", "name"), "block"
    )
    return ids.filter(~is_lookup).unionByName(hot_blocks).drop("block")


def _compute_content_ids(names: DataFrame, max_blocks: int) -> DataFrame:
    """Return ``(row, identity)``, emitting each document at the level where it is reduced to a single id."""
    results = []
    for level in count():
        results.append(
            names.filter("size = 1").select(
                "row", (F.col("name") * 32 + level).alias("identity")
            )
        )
        if max_blocks <= 1 << level:
            return union_all(results)
        names = materialize(_merge_id_pairs(names.filter("size > 1")), "pair-names")


def _merge_id_pairs(names: DataFrame) -> DataFrame:
    """Merge adjacent ids to build the next level. An unpaired last id is padded with 0, which is never a valid id."""
    is_left = F.col("position") % 2 == 0
    pairs = names.groupBy(
        "row",
        F.shiftright(F.col("size") + 1, 1).alias("size"),
        F.shiftright("position", 1).alias("position"),
    ).agg(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(is_left, 0).otherwise(F.col("name"))).alias("right"),
    )
    pair_ids = (
        pairs.select("left", "right")
        .distinct()
        .withColumn("name", _assign_value_id("left", "right"))
    )
    return skew_join(pairs, pair_ids, ["left", "right"], match_nulls=True).drop(
        "left", "right"
    )
