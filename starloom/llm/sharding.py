"""Assign rows to shards by traversing a weighted tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and the
child's path, divided by its subtree weight. The lowest score is selected (Weil et al., "CRUSH", 2006).
A child's score is independent of its siblings' weights, so changing a weight only moves rows into or
out of the subtrees that contain it, never between two others.

Implemented entirely with native Spark expressions.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import temp_column_name, with_row_numbers

# Region name -> rack name -> shard number -> weight.
ShardTree = Mapping[str, Mapping[str, Mapping[int, float]]]

LEVELS = ("region", "rack", "shard")

_NODES = "array<struct<name: string, path: string, weight: double, children: {}>>"
_TREE_TYPE = _NODES.format(
    _NODES.format("array<struct<name: int, path: string, weight: double>>")
)


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> ShardTree:
    """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard only moves rows into that shard's region. If it starts a new region, rows only
    move to the new shard.
    """
    tree = {}
    for shard in range(num_shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(
            f"rack-{rack}", {}
        )[shard] = 1.0
    return tree


def assign_shards(
    df: DataFrame, key_col: str, tree: ShardTree, prefix: str = ""
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, prefixed with ``prefix``, without a shuffle.

    Assignment depends only on the tree and the key cast to a string. Equal keys share a shard, as do
    all null keys. A shard's expected share of keys is proportional to its weight; weight 0 gets none.
    """
    _validate_tree(tree)
    seed_col = temp_column_name("seed")
    children = F.from_json(
        F.lit(json.dumps(_build_weighted_nodes(tree, ""))), _TREE_TYPE
    )
    df = df.withColumn(seed_col, F.xxhash64(F.col(key_col).cast("string")))
    node_cols = {level: temp_column_name(level) for level in LEVELS}
    for node_col in node_cols.values():
        df = df.withColumn(node_col, _select_weighted_child(children, F.col(seed_col)))
        children = F.col(node_col)["children"]
    output_cols = {
        prefix + level: F.col(node_col)["name"] for level, node_col in node_cols.items()
    }
    return df.withColumns(output_cols).drop(seed_col, *node_cols.values())


def shard_rows(df: DataFrame, key_col: str, tree: ShardTree) -> DataFrame:
    """Apply ``assign_shards`` and add a consecutive zero-based ``slot`` within each shard.

    Slots are ordered by key hash, giving a deterministic pseudorandom order in which equal keys are
    adjacent. A shard may be far larger than a Spark partition. Select only the needed columns first,
    since the rows are sorted.
    """
    sort_col = temp_column_name("order")
    keyed_df = df.withColumn(
        sort_col, F.struct(F.xxhash64(F.lit("slot"), key_col), key_col)
    )
    return with_row_numbers(
        assign_shards(keyed_df, key_col, tree), "slot", [sort_col], within=["shard"]
    ).drop(sort_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``shard_rows`` as Parquet sorted by slot, with one new directory per shard."""
    sort_keys = [*LEVELS, "slot"]
    sharded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.partitionBy(*LEVELS).parquet(output_dir)


def _select_weighted_child(children: Column, seed: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(seed, child["path"]), 11) + 1
        ) / 2.0**53
        return F.struct(
            (-F.ln(uniform) / child["weight"]).alias("wait"), index.alias("index")
        )

    return F.get(children, F.array_min(F.transform(children, score_child))["index"])


def _build_weighted_nodes(subtree: Mapping, path: str) -> list[dict]:
    """Recursively build one level's nodes with their subtree weights, omitting zero-weight nodes."""
    nodes = []
    for name, value in sorted(subtree.items()):
        node = {"name": name, "path": f"{path}/{name}", "weight": value}
        if isinstance(value, Mapping):
            children = _build_weighted_nodes(value, node["path"])
            node |= {
                "children": children,
                "weight": sum(child["weight"] for child in children),
            }
        nodes.append(node)
    return [node for node in nodes if node["weight"]]


def _validate_tree(tree: ShardTree) -> None:
    shards = [
        shard
        for region in tree.values()
        for rack in region.values()
        for shard in rack.items()
    ]
    if len(dict(shards)) < len(shards):
        raise ValueError("A shard number may stand in the tree only once")
    if not any(weight for _, weight in shards) or not all(
        0 <= weight < math.inf for _, weight in shards
    ):
        raise ValueError(
            "Weights must be finite and not negative, and at least one must be positive"
        )
