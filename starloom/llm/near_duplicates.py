"""SimHash near-deduplication using the anchor-points algorithm.

Anchors are the codewords of a covering code. A fingerprint's primary anchor is the one within the
covering radius, and the fingerprint is replicated to every anchor within the covering radius plus
the distance threshold. By the triangle inequality, this includes the primary anchor of each of its
near duplicates, so an anchor only compares its primary fingerprints against those replicated to it
(Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

A single code over all 64 bits would need thousands of replicas per fingerprint. Instead, the Golay
code covers the first 23 bits with 4,096 anchors, giving 71 replicas at a threshold of 3. Only skewed
anchors are split further, using a code over the next bits and each replica's remaining distance
budget (its slack). The search is exact.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.covering_codes import GOLAY, HAMMING, CoveringCode
from starloom.llm.rows import document_key, select_one_row_per_key
from starloom.llm.simhash import (
    HASH_SEED,
    CellLimits,
    compare_in_cells,
    split_skewed_cells,
    bitwise_majority,
)
from starloom.llm.texts import map_texts
from starloom.operators.components import connected_components, find_local_components
from starloom.operators.joins import skew_join
from starloom.operators.sets import union_all
from starloom.session import register_pickle_by_value
from starloom.workspace import materialize

register_pickle_by_value(__name__)

# Pairs of (covering code, lowest fingerprint bit it covers).
_COVERINGS = ((GOLAY, 0), (GOLAY, 23), (HAMMING, 46))


def shingle_simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash fingerprint as the strict bitwise majority of the shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every run of ``shingle_words`` words,
    including duplicates, is joined with spaces and hashed with XXH64. A shorter text forms a single
    shingle, and a null or blank text gets fingerprint 0.
    """

    def compute_fingerprint(text: str) -> int:
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        return bitwise_majority(
            np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        )

    return map_texts(
        text,
        lambda texts: pa.array(map(compute_fingerprint, texts), pa.int64()),
        "bigint",
    )


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Null and
    blank texts get fingerprint 0 and are matched like any other. Rows with a null id still connect
    other rows, but ``component_id`` is null only if every id in the component is null. Fingerprints
    are deduplicated before the search.
    """
    df = documents.select(
        F.col(id_column).alias("id"),
        shingle_simhash(text, shingle_words).alias("fingerprint"),
    )
    df = materialize(df, "fingerprints")
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("id").alias("first")),
        "distinct-fingerprints",
    )

    clusters = cluster_fingerprints(distinct_df.select("fingerprint"), max_distance)
    distinct_df = distinct_df.join(clusters, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    component_ids = distinct_df.groupBy("group").agg(
        F.min("first").alias("component_id")
    )
    labels = skew_join(distinct_df, component_ids, "group").select(
        "fingerprint", "component_id"
    )
    labelled = skew_join(df, labels, "fingerprint")
    return labelled.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicates`` component: the one with the smallest id."""
    key = document_key(id_column, text)
    components = find_near_duplicates(
        documents.select(key.alias("key"), F.col(text).alias("text")), "key", **options
    )
    return select_one_row_per_key(
        documents, key, components.select("component_id").distinct()
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, limits: CellLimits = CellLimits()
) -> DataFrame:
    """Cluster distinct fingerprints and return ``(fingerprint, group)``, omitting singletons."""
    if max_distance < 0:
        raise ValueError("The distance must not be negative")
    skewed = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("long").alias("cell"),
        F.lit(max_distance).cast("byte").alias("slack"),
    )
    unskewed_dfs = []
    for code, bit_offset in _COVERINGS:
        members = _replicate_to_anchors(skewed, code, bit_offset, max_distance)
        unskewed, skewed = split_skewed_cells(members, limits)
        unskewed_dfs.append(unskewed.drop("slack"))
        if skewed is None:
            break
    else:
        skewed = skewed.drop("slack")
    edges = compare_in_cells(
        union_all(unskewed_dfs),
        skewed,
        max_distance,
        _build_spanning_edges,
        "vertex long, root long",
    )
    return connected_components(materialize(edges, "links"), "vertex", "root").toDF(
        "fingerprint", "group"
    )


def _replicate_to_anchors(
    members: DataFrame, code: CoveringCode, bit_offset: int, max_distance: int
) -> DataFrame:
    """Replicate each cell member to all anchors within the covering radius plus its slack.

    Any distance beyond the radius is subtracted from the slack, because the replica differs in at
    least that many covered bits from all of the anchor's primary fingerprints. A member is a probe
    only if it has been assigned to its primary anchor at every level so far.
    """
    # The lookup table has one row per syndrome and fewer than 2^23 flip masks at any distance (145,499 at 3).
    flip_lookup = members.sparkSession.createDataFrame(
        code.flips_by_syndrome(code.radius + max_distance)
    )
    covered_bits = F.shiftright("fingerprint", bit_offset).bitwiseAND(
        (1 << code.bits) - 1
    )
    # The explode has a large fan-out, so repartition first to distribute even a small input across the cluster.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = members.repartition(num_partitions, "fingerprint")
    replicas = members.join(
        F.broadcast(flip_lookup), code.syndrome(covered_bits) == flip_lookup["syndrome"]
    )
    replicas = replicas.select(
        "fingerprint", "cell", "slack", F.explode("flips").alias("flip")
    )

    anchor = F.shiftright(covered_bits.bitwiseXOR(F.col("flip")), code.check_bits)
    slack = F.col("slack") - F.greatest(F.bit_count("flip") - code.radius, F.lit(0))
    return replicas.filter(slack >= 0).select(
        "fingerprint",
        (F.shiftleft("cell", code.index_bits) + anchor).alias("cell"),
        slack.cast("byte").alias("slack"),
        (slack == max_distance).alias("is_probe"),
    )


def _build_spanning_edges(
    members: pa.RecordBatch, probes: np.ndarray, neighbors: np.ndarray
) -> pa.RecordBatch:
    """Reduce the matched pairs to a spanning forest with at most one edge per fingerprint."""
    fingerprints = members["fingerprint"]
    roots = find_local_components(
        pa.table({"a": fingerprints.take(probes), "b": fingerprints.take(neighbors)})
    )
    return roots.filter(pc.not_equal(roots["vertex"], roots["root"]))
