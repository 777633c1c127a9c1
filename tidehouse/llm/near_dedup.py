"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Texts with the same word sequence collapse into one node, so exact duplicates are never paired.
Nodes are first compared only with their bucket's hub, which connects most of each near-duplicate
group in linear time. Pairs that remain in different components are then compared, unless an exact
bound on their overlap rules them out. This avoids truncating buckets, and also avoids all-pairs
comparison of texts that only share a passage or fall just below the threshold for a large group.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.batches import iter_texts, iter_text_batches
from tidehouse.llm.expressions import identity
from tidehouse.llm.frames import select_one_row_per_identity, with_row_ids
from tidehouse.llm.minhash import SIGNATURE_SCHEMA, SKETCH_WORDS, MinHash
from tidehouse.operators.graphs import connected_components
from tidehouse.operators.joins import skew_join, union_by_name, tiled_join
from tidehouse.operators.sequences import first_per_key, top_per_key
from tidehouse.storage.scratch import materialize, materialize_result

_MAX_HUBS_PER_NODE = 2
_SKETCH_COLS = [f"sketch_{i}" for i in range(SKETCH_WORDS)]
_PARITY_COLS = [f"parity_{i}" for i in range(SKETCH_WORDS)]


def _compute_signatures(docs: DataFrame, scheme: MinHash) -> DataFrame:
    @F.arrow_udf(SIGNATURE_SCHEMA)
    def compute_signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            yield scheme.signatures(texts.to_pylist())

    signature_col = compute_signature(F.col("text").cast("binary")).alias("signature")
    return docs.select(identity().alias("identity"), signature_col).select(
        "identity", "signature.*"
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share an LSH band, with those `buckets` and their total size, `company`."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    buckets_by_node = (
        skew_join(node_buckets, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )
    sketch_cols = (
        F.col("sketch")[i].alias(name) for i, name in enumerate(_SKETCH_COLS)
    )
    return nodes.select("node", "identity", "n_shingles", *sketch_cols).join(
        buckets_by_node, "node"
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("bucket", F.explode("buckets")).drop(
        "buckets", "identity"
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "bucket" else f"other_{name}" for name in df.columns)
    )


def _hamming_distance(words: list[str]) -> Column:
    return sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in words
    )


def _passes_sketch_filter(scheme: MinHash, sigmas: float) -> Column:
    """Check whether a pair could match, given its shingle counts and odd-sketch distance."""
    size_cols = ("n_shingles", "other_n_shingles")
    within_distance = _hamming_distance(_SKETCH_COLS) <= scheme.sketch_distance(sigmas)
    return (
        100 * F.least(*size_cols) >= scheme.percent * F.greatest(*size_cols)
    ) & within_distance


def _hub_pairs(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Pair each node with its top hubs. A bucket's hub is the node with the highest `company`."""
    hubs = first_per_key(members, ["bucket"], F.struct(-F.col("company"), "node"))
    candidate_pairs = (
        skew_join(members, _with_other_prefix(hubs), ["bucket"], "inner")
        .filter(
            (F.col("node") != F.col("other_node"))
            & _passes_sketch_filter(scheme, sigmas=0)
        )
        .select("node", "other_node", "other_company")
        .distinct()
    )
    return top_per_key(
        candidate_pairs,
        ["node"],
        [F.desc("other_company"), "other_node"],
        _MAX_HUBS_PER_NODE,
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots, ["node"])
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with multiple components, flagging members outside the largest as `outsider`."""
    multi_component_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("parts"),
        )
        .filter(F.col("parts") > 1)
    )
    outside_largest = (F.col("component") != F.col("largest.component")).alias(
        "outsider"
    )
    return skew_join(members, multi_component_buckets, ["bucket"], "inner").select(
        *members.columns, outside_largest
    )


def _sketch_shared_shingles(
    nodes: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Compute the count and odd sketch of each node's shingles that occur in other components."""

    @F.arrow_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_batches(batches):
            yield pa.array(
                map(scheme.hashed_shingles, batch.to_pylist()), pa.list_(pa.int64())
            )

    shingle_sets = materialize(
        texts.join(nodes, "node").withColumn("text", hash_shingles("text"))
    )
    shingles = shingle_sets.select(
        "node", "component", F.explode("text").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_components).filter("crosses")
    )
    shared_node_shingles = skew_join(
        shingles, shared_shingles, ["shingle"], "left_semi"
    )
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(SKETCH_WORDS))
    bitmask = F.expr("shiftleft(1L, int(shingle & 63))")
    parity_cols = (
        F.bit_xor(F.when(word_index == i, bitmask).otherwise(0)).alias(name)
        for i, name in enumerate(_PARITY_COLS)
    )
    return shared_node_shingles.groupBy("node").agg(
        F.count("*").alias("shareable"), *parity_cols
    )


def _find_cross_component_pairs(
    candidates: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return all potential matches that share a bucket but are still in different components."""
    n_shingles = F.col("n_shingles")
    percent = scheme.percent
    unresolved = (
        _filter_multi_component_buckets(_explode_buckets(candidates))
        .select("node", "component")
        .distinct()
    )
    with_sketches = candidates.join(
        _sketch_shared_shingles(unresolved, texts, scheme), "node"
    )
    eligible = materialize(
        with_sketches.filter(100 * F.col("shareable") >= percent * n_shingles)
    )
    members = materialize(_filter_multi_component_buckets(_explode_buckets(eligible)))

    is_canonical_order = ~F.col("other_outsider") | (
        F.col("component") < F.col("other_component")
    )
    # Each differing bit implies at least one cross-component shingle that only one side has.
    overlap_bound = (
        F.col("shareable") + F.col("other_shareable") - _hamming_distance(_PARITY_COLS)
    ) / 2
    max_overlap = F.least("shareable", "other_shareable", overlap_bound)
    can_meet_threshold = (100 + percent) * max_overlap >= percent * (
        n_shingles + F.col("other_n_shingles")
    )
    return (
        tiled_join(members.filter("outsider"), _with_other_prefix(members), ["bucket"])
        .filter(
            is_canonical_order
            & can_meet_threshold
            & _passes_sketch_filter(scheme, scheme.sigmas)
        )
        .select(
            F.least("node", "other_node").alias("node"),
            F.greatest("node", "other_node").alias("other_node"),
        )
        .distinct()
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    @F.arrow_udf("boolean")
    def is_near_duplicate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Pairs arrive sorted by their right side, so caching avoids rebuilding its shingle set.
        cached_shingles = lru_cache(maxsize=2)(scheme.shingles)
        for left, right in batches:
            shingle_sets = (
                map(cached_shingles, iter_texts([side])) for side in (left, right)
            )
            yield pa.array(map(scheme.alike, *shingle_sets), pa.bool_())

    with_left_text = skew_join(
        pairs.select("node", "other_node"), texts, ["node"], "inner"
    )
    text_pairs = skew_join(
        with_left_text, _with_other_prefix(texts), ["other_node"], "inner"
    )
    return materialize(
        text_pairs.filter(is_near_duplicate("text", "other_text")).select(
            "node", "other_node"
        )
    )


def _find_components(docs: DataFrame, nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the connected-component `root` of each `node` that has a near duplicate."""
    candidates = materialize(_find_candidates(nodes))
    all_texts = docs.select(identity().alias("identity"), F.col("text").cast("binary"))
    texts = materialize(
        all_texts.dropDuplicates(["identity"])
        .join(candidates, "identity")
        .select("node", "text")
    )
    edges = _confirmed(_hub_pairs(_explode_buckets(candidates), scheme), texts, scheme)
    roots = connected_components(edges, "node", "other_node")

    with_components = materialize(_with_component(candidates, roots).drop("company"))
    edges = _confirmed(
        _find_cross_component_pairs(with_components, texts, scheme), texts, scheme
    )
    if edges.isEmpty():
        return roots
    return connected_components(
        edges.union(roots.select("node", "root")), "node", "other_node"
    )


def _find_duplicate_groups(docs: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each row's `identity`, `n_shingles` and its group's smallest identity as `first`."""
    signatures = materialize(_compute_signatures(docs, scheme))
    non_empty = signatures.filter(F.col("n_shingles") > 0)
    nodes = with_row_ids(first_per_key(non_empty, ["fingerprint"], "identity"), "node")
    roots = _find_components(docs, nodes, scheme)

    with_components = _with_component(
        nodes.select("node", "fingerprint", "identity"), roots
    )
    canonical_ids = with_components.groupBy("component").agg(
        F.min("identity").alias("first")
    )
    group_lookup = skew_join(
        with_components, canonical_ids, ["component"], "inner"
    ).select("fingerprint", "first")
    empty_docs = signatures.filter(F.col("n_shingles") == 0).withColumn(
        "first", F.col("identity")
    )
    grouped = union_by_name(
        skew_join(non_empty, group_lookup, ["fingerprint"], "inner"), empty_docs
    )
    return grouped.select("identity", "n_shingles", "first")


def near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest `doc_id` in the connected component, and rows with that ID are
    kept. Matching is case-insensitive for A-Z only. Texts with no words never match. Rows match
    on text only, so sharing an ID does not connect them. Duplicate rows get the same result.
    """
    groups = materialize_result(
        docs.sparkSession, partial(_find_duplicate_groups, docs, scheme)
    )
    doc_id = F.col("identity.doc_id")
    canonical_id = F.col("first.doc_id")
    return groups.select(
        doc_id,
        "n_shingles",
        canonical_id.alias("component_id"),
        doc_id.eqNullSafe(canonical_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ID, even if rows are duplicated."""
    groups = materialize_result(
        docs.sparkSession, partial(_find_duplicate_groups, docs, scheme)
    )
    return select_one_row_per_identity(
        docs, groups.select(F.col("first").alias("identity")).distinct()
    )
