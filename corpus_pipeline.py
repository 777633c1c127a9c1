"""Build packed training sequences from raw documents: `python corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, regardless of column names. The two filters are trained on the labelled documents in
`sf_dir`. Every stage returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidehouse.llm.line_dedup import drop_duplicate_lines
from tidehouse.llm.near_dedup import drop_near_duplicates
from tidehouse.llm.packing import pack_documents
from tidehouse.llm.quality_rules import drop_rejected
from tidehouse.llm.queries import documents, train_quality_rules, train_toxicity_model
from tidehouse.llm.toxicity import drop_toxic
from tidehouse.session import build_session
from tidehouse.storage.scratch import materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule, are repetitive, or are too short (including null texts)."""
    return drop_rejected(docs, train_quality_rules(spark, sf_dir))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored as short, clean text."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines similar to an earlier line, and drop documents left empty as a result."""
    return drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicate or identical rows. Empty texts are not grouped."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its sequence position. Texts without words are unassigned."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("minhash_near_dedup", near_dedup),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet to the shared directory."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the packed pieces; it must not exist yet"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
