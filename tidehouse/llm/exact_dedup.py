"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.expressions import identity, text_or_empty, remove_white_space
from tidehouse.llm.frames import select_one_row_per_identity, with_row_ids
from tidehouse.operators.joins import skew_join
from tidehouse.storage.scratch import materialize, materialize_result

ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy("hash").count().filter(F.col("count") > 1))


def _build_hash_index(df: DataFrame, variant: Column) -> DataFrame:
    """Index rows by hash, dropping their content. `variant` disambiguates hash collisions."""
    digest = F.sha2("content", 256).alias("text_sha256")
    metadata = df.select("identity", "length", "hash", variant.alias("variant"), digest)
    return with_row_ids(metadata, "row")


def _find_duplicate_groups(docs: DataFrame, content_hash: ContentHash) -> DataFrame:
    hashed_docs = docs.select(
        identity().alias("identity"),
        F.length(text_or_empty()).alias("length"),
        remove_white_space(text_or_empty()).cast("binary").alias("content"),
    ).withColumn("hash", content_hash(F.col("content")))
    index = _build_hash_index(hashed_docs, F.lit(b""))

    candidates = skew_join(
        hashed_docs, _find_duplicate_hashes(index), ["hash"], "left_semi"
    )
    collisions = _find_duplicate_hashes(candidates.select("hash", "content").distinct())
    if not collisions.isEmpty():
        variant = F.nvl2("count", "content", F.lit(b""))
        index = _build_hash_index(skew_join(hashed_docs, collisions, ["hash"]), variant)

    precedence = F.struct((-F.col("length")).alias("shortness"), "identity", "row")
    groups = index.groupBy("hash", "variant").agg(
        F.min(precedence).alias("winner"), F.count("*").alias("group_size")
    )
    return skew_join(index, groups, ["hash", "variant"], "inner").select(
        "identity",
        "identity.doc_id",
        F.col("winner.identity.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts are duplicates if their bytes match after removing whitespace, so null, empty and blank
    texts form one group; `text_sha256` is the digest of those bytes. The longest original text is
    kept, with ties broken by smallest ID. Exactly one row per group is kept, even among identical
    rows. The result doesn't depend on `content_hash`: collisions are resolved by comparing bytes.
    """
    groups = materialize_result(
        docs.sparkSession, partial(_find_duplicate_groups, docs, content_hash)
    )
    return groups.drop("identity")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as kept, with their original columns."""
    groups = materialize_result(
        docs.sparkSession, partial(_find_duplicate_groups, docs, md5_bytes)
    )
    return select_one_row_per_identity(docs, groups.filter("kept"))
