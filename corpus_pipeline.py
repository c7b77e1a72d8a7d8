"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the full output of the previous stage, and all but the last preserve the input
schema. Every stage returns an empty DataFrame for empty input.

``spark-submit corpus_pipeline.py TABLES OUT`` runs the stages and writes the assembled sequences.
"""

import argparse
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import filesystem
from starloom.llm import bpe, sharding
from starloom.llm.exact_duplicates import drop_exact_duplicates
from starloom.llm.language import fit_language_model, filter_by_language_score
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.packing import assemble_sequences
from starloom.llm.personal_data import redact_pii
from starloom.llm.queries import (
    BYTE_TOKENIZER,
    SHARDS,
    tokenize_and_pack,
    read_documents,
)
from starloom.llm.vocabularies import get_tokenizer_path
from starloom.session import session_builder
from starloom.workspace import materialize, temporary_table


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop those that clearly match no language.

    Null texts and texts with no letters are dropped. Unlabelled documents are scored like any other.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its assigned sequence. Null and empty texts are skipped."""
    return tokenize_and_pack(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("pii_redaction", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, materializing each output as Parquet.

    Each intermediate table is deleted once the next is written, so at most two copies of the corpus exist.
    """
    docs = read_documents(spark, sf_dir)
    with ExitStack() as stack:
        for name, stage in STAGES[:-1]:
            with stack.pop_all():
                docs = stack.enter_context(
                    temporary_table(stage(spark, docs, sf_dir), name)
                )
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name)


def write_training_set(
    spark: SparkSession, sf_dir: str, output_dir: str, shards: int = SHARDS
) -> dict[str, int]:
    """Run the stages, write the packed sequences, and return the row count of each stage.

    ``output_dir`` gets one directory per stage, plus ``sequences`` with the padded token ids
    partitioned by shard. A rerun resumes after the last completed stage, so new input needs a new
    ``output_dir``. Partial output from an interrupted run raises an error naming the directory,
    which must be deleted manually. Assembling sequences requires the retained documents to have unique ids.
    """

    def write_if_absent(
        name: str, build_df: Callable[[], DataFrame], partition_by: str | None = None
    ) -> str:
        stage_dir = filesystem.join(output_dir, name)
        if not filesystem.exists(spark, stage_dir):
            build_df().write.parquet(stage_dir, partitionBy=partition_by)
        elif not filesystem.exists(spark, filesystem.join(stage_dir, "_SUCCESS")):
            raise FileExistsError(f"{stage_dir} is unfinished; delete it and run again")
        return stage_dir

    results = [read_documents(spark, sf_dir)]
    for name, stage in STAGES:
        results.append(
            spark.read.parquet(
                write_if_absent(name, partial(stage, spark, results[-1], sf_dir))
            )
        )
    *_, docs, packing_plan = results
    write_if_absent(
        "sequences",
        partial(_build_sharded_sequences, docs, packing_plan, shards),
        "shard",
    )
    return {name: df.count() for (name, _), df in zip(STAGES, results[1:], strict=True)}


def _build_sharded_sequences(
    docs: DataFrame, packing_plan: DataFrame, shards: int
) -> DataFrame:
    sequences = assemble_sequences(
        packing_plan, bpe.encode(docs, get_tokenizer_path(BYTE_TOKENIZER))
    )
    return sharding.assign_shards(
        sequences, "sequence_id", sharding.build_uniform_tree(shards)
    ).drop("region", "rack")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack documents for training."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="where each stage's result and the sequences go")
    parser.add_argument("--shards", type=int, default=SHARDS)
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    for name, row_count in write_training_set(
        spark, args.tables, args.out, args.shards
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
