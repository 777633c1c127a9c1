"""Line signatures and candidate pair filters for the set-similarity join.

The prefix, length and positional filters follow Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008), and the parity filter follows Sandes et al., "Bitmap Filter"
(2020). Each is a necessary condition for similarity, so none produces false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.expressions import let, map_word_set, word_set_difference

SIMILARITY_PERCENT = 80
RARITY_BUCKETS = 1 << 20

_LEVELS_PER_DOUBLING = 3
_SIZE_CLASSES_PER_DOUBLING = 3
_MAX_LEVEL = 127
_LEVEL_SHIFT = 32
_HALF_RANGE = 1 << 31
# Line size in tokens above which each quarter of the hash space gets its own parity bitmap.
_QUARTER_MIN_SIZES = {1: 64, 2: 144, 3: 224}
# Each task sees a large share of the buckets, so use few rows and tasks to keep the shuffle small.
_BUCKETS_PER_ROW = 16
_PARTITIONS_PER_COUNT = 4
# Below this token frequency, comparing all lines is cheaper than splitting them by size class.
_DIVIDED_FROM = 64

PARITY_COLS = ["parity", *(f"parity_{quarter}" for quarter in _QUARTER_MIN_SIZES)]


def token_hashes(line: Column) -> Column:
    """Return a 32-bit hash for each distinct word of a line.

    Colliding words are still counted separately, so collisions can add candidates but not lose any.
    """
    return map_word_set(line, lambda word: F.hash(word))


def build_rarity_table(lines: DataFrame, buckets: int = RARITY_BUCKETS) -> Column:
    """Build an array of log-scaled bucket frequencies from the lines' `hashes`.

    The array has `buckets` entries (a power of two) regardless of vocabulary size. Tokens that
    share a bucket have their frequency overestimated. This only affects performance, since any
    consistent token ordering gives exact results.
    """

    def to_level(count: Column) -> Column:
        return F.least(
            _LEVELS_PER_DOUBLING * F.log2(count + 1), F.lit(_MAX_LEVEL)
        ).cast("byte")

    spark = lines.sparkSession
    row_width = min(buckets, _BUCKETS_PER_ROW)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions // _PARTITIONS_PER_COUNT,
    )
    bucket = F.col("hash").bitwiseAND(buckets - 1)
    # With a plain explode, Spark would infer a filter that recomputes the hashes.
    hashes = lines.coalesce(num_tasks).select(F.explode_outer("hashes").alias("hash"))
    bucket_positions = hashes.select(
        F.shiftright(bucket, row_width.bit_length() - 1).cast("long").alias("row"),
        bucket.bitwiseAND(row_width - 1).alias("column"),
    )
    count_exprs = (
        F.count(F.when(F.col("column") == column, 1)) for column in range(row_width)
    )
    bucket_counts = bucket_positions.groupBy("row").agg(
        F.array(*count_exprs).alias("counts")
    )
    all_rows = spark.range(buckets // row_width).toDF("row")
    counts = F.coalesce("counts", F.array_repeat(F.lit(0), row_width)).alias("counts")
    sorted_rows = F.sort_array(F.collect_list(F.struct("row", counts)))
    table = F.transform(F.flatten(sorted_rows["counts"]), to_level)
    return (
        all_rows.join(bucket_counts, "row", "left").agg(table.alias("table")).scalar()
    )


def is_rarer_than(token_key: Column, count: int) -> Column:
    """Check whether a token's frequency is guaranteed to be below `count`, a power of two."""
    return token_key < (_LEVELS_PER_DOUBLING * (count.bit_length() - 1)) << _LEVEL_SHIFT


def _parity(hashes: Column) -> Column:
    """Build a 64-bit bitmap, flipping one bit per hash. The shift uses only the low six bits."""

    def flip_bit(bitmap: Column, token_hash: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), token_hash)
        )

    return F.aggregate(hashes, F.lit(0).cast("long"), flip_bit)


def signatures(lines: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Replace each line's `hashes` with its signature: `size`, `PARITY_COLS` and `prefix`.

    A token's key is its frequency level followed by its hash. The prefix holds enough of the
    smallest keys that two lines with a similarity of at least `percent` must share one.
    """

    def build_token_keys(levels: Column) -> Column:
        step = 1 << _LEVEL_SHIFT
        offsets = F.sequence(
            F.lit(_HALF_RANGE), F.lit(_MAX_LEVEL * step + _HALF_RANGE), F.lit(step)
        )

        def to_key(token_hash: Column) -> Column:
            return F.coalesce(
                offsets[levels[token_hash.bitwiseAND(buckets - 1)]] + token_hash,
                F.lit(0),
            )

        return F.transform(hashes, to_key)

    def build_quarter_parity(quarter: int) -> Column:
        quarter_hashes = F.filter(
            hashes, lambda token_hash: token_hash.bitwiseAND(3 << 6) == quarter << 6
        )
        return F.when(
            F.size(keys) > _QUARTER_MIN_SIZES[quarter], _parity(quarter_hashes)
        )

    hashes, keys = F.col("hashes"), F.col("keys")
    parities = [_parity(hashes), *map(build_quarter_parity, _QUARTER_MIN_SIZES)]
    max_missing_tokens = (F.size(keys).cast("long") * (100 - percent) / 100).cast("int")
    signature_cols = (
        F.size(keys).alias("size"),
        *(parity.alias(name) for parity, name in zip(parities, PARITY_COLS)),
        F.slice(keys, 1, max_missing_tokens + 1).alias("prefix"),
    )
    passthrough_cols = lines.drop("hashes").columns
    # Sorting non-nullable keys outside any lambda lets Spark use its primitive array sort.
    keyed_lines = lines.withColumn("levels", build_rarity_table(lines, buckets)).select(
        *passthrough_cols,
        hashes,
        F.sort_array(let(F.col("levels"), build_token_keys)).alias("keys"),
    )
    return keyed_lines.select(*passthrough_cols, *signature_cols)


def _size_classes(percent: int) -> Column:
    """Return the possible size classes of the longer line in a similar pair, given one posting.

    These range from the line's own size to the largest size for which `rest` allows enough overlap.
    """

    def to_size_class(num_tokens: Column) -> Column:
        return F.floor(_SIZE_CLASSES_PER_DOUBLING * F.log2(num_tokens))

    size = F.col("size")
    max_size = F.floor(F.col("rest").cast("long") * (100 + percent) / percent) - size
    return F.sequence(to_size_class(size), to_size_class(F.greatest(size, max_size)))


def build_postings(
    line_signatures: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Build an inverted index of prefix tokens: `token`, `id`, `size`, `rest` and `PARITY_COLS`.

    For all but the rarest tokens, the join key includes the size class, so lines of very different
    lengths are never paired. `percent` must match the value used for the signatures. Parity bitmaps
    that a line is too short for default to 0, which avoids a null check in each comparison.
    """
    non_null_cols = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("id", "size", *PARITY_COLS)
    ]
    prefix_tokens = line_signatures.select(
        *non_null_cols, F.posexplode("prefix").alias("at", "key")
    )
    is_rare = is_rarer_than(F.col("key"), _DIVIDED_FROM)
    size_classes = F.when(is_rare, F.array(F.lit(0))).otherwise(_size_classes(percent))
    postings = prefix_tokens.withColumn("rest", F.col("size") - F.col("at")).select(
        "*", F.explode(size_classes).alias("size_class")
    )
    token = F.col("key").bitwiseXOR(F.col("size_class")).alias("token")
    return postings.select(token, "id", "size", "rest", *PARITY_COLS)


def may_match(
    percent: int, left_prefix: str = "", right_prefix: str = "other_"
) -> Column:
    """Check whether two lines joined on a token pass the length, positional and parity filters.

    The lines' column names start with `left_prefix` and `right_prefix`. `rest` counts a line's
    tokens from the join token onward. It bounds the overlap when that token is the first one the
    lines share, and a similar pair always joins on its first shared token.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(left_prefix + name).cast("long"), F.col(right_prefix + name).cast(
            "long"
        )

    def is_within_threshold(distance: Column) -> Column:
        return (100 + percent) * distance <= (100 - percent) * (size + other_size)

    size, other_size = get_column_pair("size")
    length_filter = 100 * F.least(size, other_size) >= percent * F.greatest(
        size, other_size
    )
    max_overlap = F.least(*get_column_pair("rest"))
    position_filter = (100 + percent) * max_overlap >= percent * (size + other_size)

    # Each bit that differs between two parity bitmaps implies a token found in only one line.
    full_diff, *quarter_diffs = (
        left.bitwiseXOR(right) for left, right in map(get_column_pair, PARITY_COLS)
    )
    remaining_diff, min_distance = full_diff, F.lit(0)
    for quarter_diff, size_threshold in zip(quarter_diffs, _QUARTER_MIN_SIZES.values()):
        valid_diff = F.when(
            F.least(size, other_size) > size_threshold, quarter_diff
        ).otherwise(0)
        min_distance += F.bit_count(valid_diff)
        remaining_diff = remaining_diff.bitwiseXOR(valid_diff)
    min_distance += F.bit_count(remaining_diff)
    # A single bit count rejects most pairs, so evaluate it before the tighter filters.
    return (
        is_within_threshold(F.bit_count(full_diff))
        & position_filter
        & length_filter
        & is_within_threshold(min_distance)
    )


def are_similar(percent: int) -> Column:
    """Check whether the word-set Jaccard similarity of `line` and `other_line` is >= `percent`."""
    size = F.col("size").cast("long")
    overlap = size - F.size(word_set_difference(F.col("other_line"), F.col("line")))
    return (100 + percent) * overlap >= percent * (size + F.col("other_size"))
