"""Line deduplication with an exact set-similarity join, using only built-in Spark functions.

Identical lines are collapsed before the join. A semi-join on prefix tokens then prunes the vast
majority of lines, which have no possible match. Remaining candidates that share a frequent token
are first compared with that token's earliest lines. One match is enough to remove a line, so a
large cluster of near-duplicates is resolved in linear time. Each unresolved candidate is then
compared with every earlier line that passes the filters.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.expressions import has_word, identity, let
from tidehouse.llm.line_signatures import (
    RARITY_BUCKETS,
    SIMILARITY_PERCENT,
    are_similar,
    is_rarer_than,
    may_match,
    build_postings,
    signatures,
    token_hashes,
)
from tidehouse.operators.joins import skew_join, union_by_name, tiled_join
from tidehouse.session import configured
from tidehouse.storage.scratch import materialize, materialize_result

_FINGERPRINT_COLS = ["hash", "second_hash"]
_SCREENED_BELOW = 1 << 16
_FREQUENT_TOKEN_THRESHOLD = 4
_LANES = 4
# Hash columns have too high a cardinality to benefit from dictionary encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# Let AQE avoid a sort with a shuffled hash join when every build-side partition is this small.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank `line` with its 128-bit fingerprint and corpus position (`place`)."""
    numbered_lines = docs.select(identity().alias("identity"), "text").select(
        "identity", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return numbered_lines.filter(has_word(F.col("line"))).select(
        F.xxhash64("line").alias("hash"),
        F.xxhash64(F.lit(1), "line").alias("second_hash"),
        F.struct("identity", "number").alias("place"),
        "line",
    )


def _distinct_lines(docs: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Return the `id`, fingerprint, count (`copies`) and signature of each distinct line."""
    hashed_lines = _explode_lines(docs).withColumn(
        "hashes", token_hashes(F.col("line"))
    )
    line_counts = hashed_lines.groupBy(*_FINGERPRINT_COLS, "hashes").agg(
        F.count("*").alias("copies")
    )
    # This always-true filter blocks column pruning, so token counts and signatures share a shuffle.
    unpruned = line_counts.filter(F.col("copies") > 0)
    return signatures(unpruned, buckets, percent).withColumn(
        "id", F.monotonically_increasing_id()
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "token" else f"other_{name}" for name in df.columns)
    )


def _filter_candidate_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Keep the postings whose token may join their line to a similar one.

    A semi-join processes all lines for a token in one task, so frequent tokens bypass the filter
    to avoid skew: their join key is salted with the line ID, and each posting matches itself.
    """

    def is_rare(side: str) -> Column:
        return is_rarer_than(F.col(f"{side}.token"), _SCREENED_BELOW)

    def join_key(side: str) -> Column:
        token = F.col(f"{side}.token")
        return F.when(is_rare(side), token).otherwise(F.xxhash64(token, f"{side}.id"))

    is_candidate = may_match(percent, "own.", "other.") & (
        F.col("own.id") != F.col("other.id")
    )
    join_condition = (join_key("own") == join_key("other")) & (
        is_candidate | ~is_rare("own")
    )
    # Both sides have the same columns and keys, so Spark reuses a single shuffle exchange.
    return postings.alias("own").join(
        postings.alias("other"), join_condition, "left_semi"
    )


def _earliest_lines_per_frequent_token(candidates: DataFrame) -> DataFrame:
    """Return a few of the earliest lines for each token shared by many candidates."""
    bucket = F.pmod(F.xxhash64("rank"), F.lit(_LANES))
    # Separate numeric columns allow hash aggregation, whereas a struct would require a sort.
    earliest_cols = (
        F.min_by(name, "rank").alias(name) for name in candidates.drop("token").columns
    )
    per_bucket = candidates.groupBy("token", bucket).agg(
        *earliest_cols, F.count("*").alias("lines")
    )
    return per_bucket.filter(F.col("lines") >= _FREQUENT_TOKEN_THRESHOLD).select(
        candidates.columns
    )


def _find_matching_ranks(
    candidate_pairs: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Verify candidate pairs and return the `rank` of each line similar to an earlier one."""
    pairs = (
        candidate_pairs.filter(
            may_match(percent) & (F.col("other_rank") < F.col("rank"))
        )
        .select("rank", "size", "other_rank", "other_size")
        .distinct()
    )
    with_line = skew_join(pairs, texts, ["rank"], "inner")
    with_both_lines = skew_join(
        with_line, _with_other_prefix(texts), ["other_rank"], "inner"
    )
    similar_pairs = with_both_lines.filter(are_similar(percent))
    return materialize(similar_pairs.select("rank").distinct())


def _get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return one row per `id` with its `line`, `first_place` and a `rank` by first occurrence."""
    firsts = occurrences.groupBy("id").agg(
        F.min("place").alias("first_place"), F.first("line").alias("line")
    )
    return firsts.sort("first_place").withColumn(
        "rank", F.monotonically_increasing_id()
    )


def _find_near_duplicate_ranks(
    firsts: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return the `rank` of each candidate verified as a near-duplicate of an earlier line."""
    candidate_lines = firsts.filter(F.col("line").isNotNull())
    candidates = materialize(
        postings.join(candidate_lines.select("id", "rank"), "id").drop("id")
    )
    texts = candidate_lines.select("rank", "line")

    initial_pairs = skew_join(
        candidates,
        _with_other_prefix(_earliest_lines_per_frequent_token(candidates)),
        ["token"],
        "inner",
    )
    initial_matches = _find_matching_ranks(initial_pairs, texts, percent)
    unresolved = candidates.join(initial_matches, "rank", "left_anti")
    remaining_matches = _find_matching_ranks(
        tiled_join(unresolved, _with_other_prefix(candidates), ["token"]),
        texts,
        percent,
    )
    return union_by_name(initial_matches, remaining_matches)


def _find_duplicate_lines(
    docs: DataFrame, distinct_lines: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return the `identity` and `number` of each exact or near-duplicate of an earlier line."""
    candidate_ids = postings.select("id", F.lit(True).alias("suspect")).distinct()
    lines_to_check = materialize(
        distinct_lines.join(candidate_ids, "id", "left")
        .filter(F.col("suspect") | (F.col("copies") > 1))
        .select(*_FINGERPRINT_COLS, "id", "suspect")
    )
    matched = skew_join(
        _explode_lines(docs), lines_to_check, _FINGERPRINT_COLS, "inner"
    )
    occurrences = materialize(
        matched.select(
            "id", "place", F.when(F.col("suspect"), F.col("line")).alias("line")
        )
    )
    firsts = materialize(_get_first_occurrences(occurrences))
    retained_lines = firsts.join(
        _find_near_duplicate_ranks(firsts, postings, percent), "rank", "left_anti"
    )
    joined = skew_join(occurrences, retained_lines.select("id", "first_place"), ["id"])
    return joined.filter(~F.col("place").eqNullSafe(F.col("first_place"))).select(
        "place.*"
    )


def _find_lines_to_remove(docs: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Return the line `numbers` to remove from each document, keyed by `identity`."""
    with configured(docs.sparkSession, _NO_DICTIONARY_OPTIONS):
        distinct_lines = materialize(_distinct_lines(docs, percent, buckets))
        postings = materialize(
            _filter_candidate_postings(build_postings(distinct_lines, percent), percent)
        )
        with configured(docs.sparkSession, _HASH_JOIN_CONF):
            duplicates = _find_duplicate_lines(docs, distinct_lines, postings, percent)
    return duplicates.groupBy("identity").agg(F.collect_set("number").alias("numbers"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )


def _remove_duplicate_lines(docs: DataFrame, percent: int, buckets: int) -> DataFrame:
    if not 0 < percent <= 100 or buckets.bit_count() != 1:
        raise ValueError(
            "percent must be from 1 to 100, and rarity_buckets a power of two"
        )
    lines_to_remove = materialize_result(
        docs.sparkSession, partial(_find_lines_to_remove, docs, percent, buckets)
    )
    keyed_docs = docs.select(identity().alias("identity"), F.struct("*").alias("row"))
    line_numbers = F.col("numbers")
    return skew_join(keyed_docs, lines_to_remove, ["identity"]).select(
        F.col("row")
        .withField("text", _remove_lines(F.col("row.text"), line_numbers))
        .alias("row"),
        F.coalesce(F.array_size(line_numbers), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )


def dedup_lines(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    rarity_buckets: int = RARITY_BUCKETS,
) -> DataFrame:
    """Remove lines that match an earlier line from each row's `text` and add `n_removed_lines`.

    Lines are delimited by "\\n" and match if their word sets have a Jaccard similarity of at least
    `percent`. Lines are ordered by document ID, then line number, and an earlier line counts even
    if it is itself removed. Blank lines are always kept and no rows are dropped: null text stays
    null, and text with all its lines removed becomes empty. Rows with the same ID and text are one
    document and get the same result; different texts sharing an ID are ordered by hash.

    `rarity_buckets` only affects performance, which is best when the number of distinct words in
    the corpus doesn't greatly exceed it.
    """
    cleaned = _remove_duplicate_lines(docs, percent, rarity_buckets)
    row_with_count = F.col("row").withField("n_removed_lines", F.col("n_removed_lines"))
    return cleaned.select(row_with_count.alias("row")).select("row.*")


def drop_duplicate_lines(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Deduplicate like `dedup_lines`, keeping the input columns and updating `n_chars` if present.

    Documents left with no words are dropped. Documents that had none to begin with are unchanged.
    """
    should_keep = (F.col("n_removed_lines") == 0) | has_word(F.col("row.text"))
    cleaned = (
        _remove_duplicate_lines(docs, percent, RARITY_BUCKETS)
        .filter(should_keep)
        .select("row.*")
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
