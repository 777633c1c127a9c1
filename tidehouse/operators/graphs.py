"""Iterative graph algorithms that materialize intermediate results in shared scratch storage."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import total
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.storage.scratch import IterationMaterializer, materialize

_ITERATIONS_PER_CHECK = 6


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_alias)).agg(
        F.min("root").alias("smallest")
    )


def _deduplicate_edges(
    edges: DataFrame, node: Column, root: Column, moved: Column
) -> DataFrame:
    updated_edges = edges.select(
        node.alias("node"), root.alias("root"), moved.alias("moved")
    )
    return updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected `node` to `root`, the smallest node in its component. Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, long chains converge in logarithmically
    many steps, and a high-degree node's neighbours are never collected: only their minimum is needed.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("smallest")
    edges = input_edges.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("root"),
    )
    materializer = IterationMaterializer(input_edges.sparkSession)
    edges = materializer.advance(edges.filter(node != root))
    while True:
        with_root_min = skew_join(edges, _min_neighbours(edges, "root"), ["root"])
        large_star = _deduplicate_edges(
            with_root_min,
            node,
            F.coalesce(min_neighbour, root),
            min_neighbour.isNotNull(),
        )
        with_node_min = skew_join(
            large_star, _min_neighbours(large_star, "node"), ["node"]
        )
        needs_relink = root != min_neighbour
        edges = materializer.advance(
            _deduplicate_edges(
                with_node_min,
                F.when(needs_relink, root).otherwise(node),
                min_neighbour,
                needs_relink | F.col("moved"),
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def find_ancestors(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return a hierarchy's transitive closure as `node`, `ancestor` and their distance in `steps`.

    Each path starts at the node itself and stops at a root, an unknown parent or a cycle. The
    maximum path length doubles with each join.
    """
    node_ids = nodes.select(F.col(key).alias("ancestor"))
    self_paths = node_ids.select(
        F.col("ancestor").alias("node"), "ancestor", F.lit(0).alias("steps")
    )
    parents = nodes.select(
        F.col(key).alias("node"), F.col(parent_key).alias("ancestor")
    )
    parent_paths = skew_join(parents, node_ids, ["ancestor"], "left_semi").withColumn(
        "steps", F.lit(1)
    )
    paths = union_by_name(self_paths, parent_paths)
    depth = 1
    materializer = IterationMaterializer(nodes.sparkSession)
    while True:
        frontier = paths.filter(F.col("steps") == depth)
        if frontier.isEmpty():
            return paths
        extended_paths = skew_join(
            frontier.select("node", F.col("ancestor").alias("via")),
            paths.withColumnRenamed("node", "via"),
            ["via"],
            "inner",
        ).select("node", "ancestor", (F.col("steps") + depth).alias("steps"))
        min_steps = F.min("steps").alias("steps")
        paths = materializer.advance(
            union_by_name(paths, extended_paths)
            .groupBy("node", "ancestor")
            .agg(min_steps)
        )
        depth *= 2


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, teleport_scores: DataFrame
) -> DataFrame:
    """Propagate scores along edges for a fixed number of iterations, adding teleport scores in each."""
    for _ in range(_ITERATIONS_PER_CHECK):
        contributions = skew_join(transitions, scores, ["node"], "inner").select(
            F.col("target").alias("node"),
            (F.col("score") * F.col("share")).alias("score"),
        )
        scores = (
            teleport_scores.union(contributions)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
    return scores


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute weighted PageRank as `node`, `in_weight`, `out_weight` and `score`; scores sum to 1.

    `edges` has one row per `source` and `target`, with a `weight`; a null target only declares its
    source as a node. Iteration stops when every score is within the relative `tolerance` of its limit.
    """
    edges = materialize(edges.withColumnRenamed("source", "node"))
    out_edges = edges.dropna()
    endpoint_weights = union_by_name(
        edges.select("node", F.nvl2("target", "weight", F.lit(0)).alias("out_weight")),
        out_edges.select(
            F.col("target").alias("node"), F.col("weight").alias("in_weight")
        ),
    )
    nodes = materialize(
        endpoint_weights.groupBy("node").agg(
            *(total(name).alias(name) for name in ("in_weight", "out_weight"))
        )
    )
    ranks = nodes.withColumn("score", F.lit(1.0))
    dangling_score = F.when(F.col("out_weight") == 0, F.col("score"))
    dangling_share_expr = F.try_divide(total(dangling_score), F.sum("score"))
    node_count, dangling_share = ranks.agg(F.count("*"), dangling_share_expr).first()
    if not node_count:
        return ranks
    share = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    transitions = materialize(
        skew_join(out_edges, nodes, ["node"]).select("node", "target", share)
    )

    # Error persists for the length of a random walk, and this bounds the mean length of the walks
    # that end at any given node. Normalising the scores to sum to 1 can double the remaining error.
    walk_length = 1 + (1 + math.log(node_count / (1 - damping))) / (1 - damping)
    materializer = IterationMaterializer(edges.sparkSession)
    while True:
        teleport_scores = nodes.select(
            "node", F.lit(1 - damping + damping * dangling_share).alias("score")
        )
        scores = _propagate_scores(
            ranks.select("node", "score"), transitions, teleport_scores
        )
        previous_ranks = ranks.select(*nodes.columns, F.col("score").alias("earlier"))
        ranks = materializer.advance(previous_ranks.join(scores, "node"))
        total_score, dangling_share, max_relative_change = ranks.agg(
            F.sum("score"),
            dangling_share_expr,
            F.max(F.abs(F.col("score") / F.col("earlier") - 1)),
        ).first()
        if 2 * walk_length * max_relative_change / _ITERATIONS_PER_CHECK <= tolerance:
            return ranks.select(
                *nodes.columns, (F.col("score") / total_score).alias("score")
            )
