"""Named queries that run the corpus operators with production settings.

Each query reads full tables from a directory containing `documents` (doc_id, text, lang, source,
n_chars), `labels` (doc_id, quality, toxic) and `pages` (page_id, url).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.llm.bpe import BytePairCodec, encode_documents
from tidehouse.llm.exact_dedup import exact_duplicates
from tidehouse.llm.expressions import text_or_empty
from tidehouse.llm.line_dedup import dedup_lines
from tidehouse.llm.near_dedup import near_duplicates
from tidehouse.llm.packing import pack_documents
from tidehouse.llm.quality_classifier import classify_quality, fit_quality_model
from tidehouse.llm.quality_rules import DecisionList, apply_rules, learn_rules
from tidehouse.llm.sharding import HashRing, assign_shards
from tidehouse.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tidehouse.llm.url_filter import filter_urls
from tidehouse.llm.urls import ALLOW, BLOCK, UrlRule
from tidehouse.sources.archive import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout set reserved for model evaluation."""
    hash_bucket = F.crc32(F.col("doc_id").cast("string")) % 4
    return hash_bucket.eqNullSafe(2)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def train_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    return learn_rules(
        documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity_model(
        documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its base check and learned rule results."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return apply_rules(docs, train_quality_rules(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    scored = score_toxicity(
        documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of both results.

    `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    codec = BytePairCodec(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encoded = encode_documents(documents(spark, data_dir), codec)
    digests = encoded.select("doc_id", codec.digests(F.col("ids")).alias("digests"))
    return digests.select("doc_id", "digests.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using source and language in place of the host and path levels."""
    docs = documents(spark, data_dir)
    model = fit_quality_model(docs, _read_training_labels(spark, data_dir))
    return classify_quality(docs, model, [F.col("source"), F.col("lang")])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicates(documents(spark, data_dir))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. The balancing criterion (`law`) is row count."""
    records = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = assign_shards(records, HashRing(NUM_SHARDS), ties=["text_crc32", "size"])
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each piece with its bin and offset."""
    return pack_documents(documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines removed."""
    return dedup_lines(documents(spark, data_dir).select("doc_id", "text"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document kept per group."""
    return exact_duplicates(documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to URL similarity."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")
