"""Queries taking `(spark, data_dir)` that run each corpus operator on its full table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.llm.chat_threads import build_threads, format_chats
from quadrel.llm.decontamination import find_contamination
from quadrel.llm.exact_dedup import exact_duplicates
from quadrel.llm.language_id import fit_language_model, identify_languages
from quadrel.llm.learning import assign_fold
from quadrel.llm.license_scan import scan_licenses
from quadrel.llm.license_texts import BASE_PHRASES
from quadrel.llm.packing import pack_documents
from quadrel.llm.sharding import assign_shards, compute_shard_id
from quadrel.llm.simhash import HammingSearchConfig, near_duplicates
from quadrel.llm.substring_dedup import remove_repeated_passages
from quadrel.llm.tables import read_documents, read_table
from quadrel.llm.toxicity import fit_toxicity_model, score_toxicity

REPEAT_WORDS = 20
SHINGLE_WORDS = 3
NEAR_DUPLICATE_CONFIG = HammingSearchConfig(max_distance=3)
N_SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
BENCHMARK_WORDS = 10


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and the SHA-256 of its remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), REPEAT_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID in its near-duplicate component."""
    components = near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, NEAR_DUPLICATE_CONFIG
    )
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "kept",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's base license phrase matches, along with the labels of all findings."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base",
        F.filter("findings", lambda finding: finding["template"].isin(*BASE_PHRASES)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def jump_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, plus its shard after adding one more shard."""
    text = F.coalesce("text", F.lit(""))
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        compute_shard_id("doc_id", N_SHARDS + 1).alias("grown_shard"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as chat text in reply order, with quoted text removed."""
    return format_chats(build_threads(read_table(spark, data_dir, "conversations")))


def cost_balanced_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token IDs."""
    chunks = pack_training_documents(read_documents(spark, data_dir), tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production tokenizer. `tokenizer_dir` defaults to the `TOKENIZER_DIR` env variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, END_ID, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the documents for evaluation."""
    training_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4, 2))
    model = fit_toxicity_model(
        read_table(spark, data_dir, "documents"), training_labels
    )
    scored = score_toxicity(read_documents(spark, data_dir), model, TOXICITY_THRESHOLD)
    return scored.select("doc_id", _is_held_out(4, 2), "score", "predicted")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of the retained copy and the duplicate group size for each document."""
    return exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark and summarize the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_documents(spark, data_dir), benchmark, BENCHMARK_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training for evaluation."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~_is_held_out(5, 0))
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select("doc_id", _is_held_out(5, 0), "lang_pred", "score")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return assign_fold("doc_id", n_folds).eqNullSafe(fold).alias("held_out")
