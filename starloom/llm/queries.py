"""Queries that run the corpus operators with production settings on a directory's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import filesystem
from starloom.llm import bpe, sharding
from starloom.llm.exact_duplicates import find_exact_duplicates
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import find_pii
from starloom.llm.simhash import to_hex
from starloom.llm.token_counts import count_tokens
from starloom.llm.vocabularies import get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 8

# PII types that can be detected without a context keyword.
CONTEXT_FREE_PII_TYPES = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(filesystem.join(data_dir, "documents.parquet"))


def tokenize_and_pack(documents: DataFrame) -> DataFrame:
    """Count tokens and pack documents, using a vocabulary ``bpe.encode`` supports so the plan is executable."""
    return pack_documents(count_tokens(documents, get_tokenizer_path(BYTE_TOKENIZER)))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, based on exact token counts."""
    return tokenize_and_pack(read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    is_held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(documents.filter("not held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest for the context-free types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in CONTEXT_FREE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*CONTEXT_FREE_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement across eight shards, and its shard after adding a ninth in a third region.

    Placement depends only on the id, as recorded in ``law``. ``size`` is the text's byte length plus
    one for a separator; null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    entries = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded_df = sharding.shard_rows(
        entries, "doc_id", sharding.build_uniform_tree(SHARDS)
    )
    resharded_df = sharding.assign_shards(
        sharded_df, "doc_id", sharding.build_uniform_tree(SHARDS + 1), prefix="grown_"
    )
    strategy = F.lit("key").alias("law")
    return resharded_df.select(
        *entries.columns, strategy, "shard", "slot", "grown_shard", "region", "rack"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the minimum id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 3.
    """
    components = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.withColumn("fingerprint", to_hex("fingerprint"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 4,096-token context window."""
    return count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_TOKENIZER)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("identity")
