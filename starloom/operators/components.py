"""Find the connected components of an undirected graph by iterative contraction.

In each pass, every task finds the local components of its edges and labels each with its smallest
vertex, the root. If a vertex has different roots in different tasks, those roots are connected, and
the edges between them form the next pass's graph. When no edges remain, labels are propagated back
from the last pass to the first.

Edges are partitioned by the endpoint with the smaller hash, which co-locates adjacent edges even on
a long chain. The graph therefore shrinks by a constant factor per pass: the number of passes is
logarithmic and the total work linear. Correctness does not depend on the partitioning, so the edges
of a high-degree vertex can be split across many tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import skew_join
from starloom.operators.salting import (
    SALT_COLUMN,
    SaltingPlan,
    is_aqe_skew_join_enabled,
)
from starloom.session import register_pickle_by_value
from starloom.workspace import RowCounter, materialize

register_pickle_by_value(__name__)

MAX_IN_MEMORY_EDGES = 2_000_000


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    edges_in_memory: int = MAX_IN_MEMORY_EDGES,
) -> DataFrame:
    """Return ``(vertex, component)`` for every vertex, labelling each component with its smallest vertex.

    Vertices may be integers or strings. An edge with a null endpoint adds no connection, but its other
    endpoint is still included as a vertex. Each task merges about ``edges_in_memory`` edges at a time.
    """
    edges = edges.select(
        F.coalesce(src_col, dst_col).alias("a"), F.coalesce(dst_col, src_col).alias("b")
    )
    edges = edges.filter(F.isnotnull("a"))
    roots_by_pass = []
    while True:
        conflict_counter = RowCounter()
        roots = conflict_counter.attach(
            _roots_per_vertex(edges, edges_in_memory), "size(rivals) > 0"
        )
        roots = materialize(roots, "components")
        roots_by_pass.append(roots.select("vertex", "root"))
        if conflict_counter.count == 0:
            break
        edges = roots.select(F.col("root").alias("a"), F.explode("rivals").alias("b"))

    labels = roots_by_pass.pop()
    for previous_roots in reversed(roots_by_pass):
        labels = skew_join(previous_roots, labels.toDF("root", "label"), "root", "left")
        labels = labels.select("vertex", F.coalesce("label", "root"))
    return labels.toDF("vertex", "component")


def _roots_per_vertex(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Run one contraction pass, returning each vertex's smallest ``root`` and its other roots as ``rivals``.

    A vertex gets one root per chunk of edges, so the array size is bounded by the number of
    chunks, regardless of the vertex's degree.
    """
    vertex_type = edges.schema["a"].dataType.simpleString()
    edges = edges.withColumn("anchor", F.least(F.xxhash64("a"), F.xxhash64("b")))
    if is_aqe_skew_join_enabled(edges.sparkSession):
        partitioned_edges = edges.hint("rebalance", "anchor")
    else:
        salting_plan = SaltingPlan(edges, ["anchor"], min_rows=edges_in_memory)
        partitioned_edges = salting_plan.spread(edges).repartition(
            "anchor", SALT_COLUMN
        )
    # Sort so that a task retried after executor loss produces the same chunks. Otherwise, downstream
    # tasks could read inconsistent roots from attempts with different chunk boundaries.
    partitioned_edges = partitioned_edges.sortWithinPartitions(
        "anchor", "a", "b"
    ).select("a", "b")
    merge_components = partial(_merge_components_in_chunks, chunk_size=edges_in_memory)
    return (
        partitioned_edges.mapInArrow(
            merge_components, f"vertex {vertex_type}, root {vertex_type}"
        )
        .groupBy("vertex")
        .agg(F.min("root").alias("root"), F.collect_set("root").alias("roots"))
        .select(
            "vertex", "root", F.array_remove("roots", F.col("root")).alias("rivals")
        )
    )


def _merge_components_in_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_size:
            yield find_local_components(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if num_rows:
        yield find_local_components(pa.Table.from_batches(chunk))


def find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each vertex in the edge table ``(a, b)`` to the smallest vertex in its local component."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    sort_indices = pc.sort_indices(endpoints.dictionary).to_numpy()
    rank = np.empty(len(sort_indices), dtype=np.int64)
    rank[sort_indices] = np.arange(len(sort_indices))
    a, b = np.split(rank[endpoints.indices.to_numpy()], 2)

    parent = np.arange(len(sort_indices))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]

    vertices = endpoints.dictionary.take(sort_indices)
    return pa.record_batch({"vertex": vertices, "root": vertices.take(parent)})
