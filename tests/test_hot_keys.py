"""Test that the generic operators stay correct and keep partitions balanced under key skew."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows, get_final_plan, collect_tuples
from tidehouse.operators.baskets import find_frequent_pairs
from tidehouse.operators.follow_ups import FollowUp
from tidehouse.operators.graphs import find_ancestors, connected_components, page_rank
from tidehouse.operators.joins import skew_join, tiled_join
from tidehouse.operators.sequences import (
    greatest_before,
    least_after,
    sum_after,
    sum_before,
    top_per_key,
    with_running,
)
from tidehouse.operators.sketches import find_hot_keys
from tidehouse.session import configured
from tidehouse.streaming.runner import share_via_shuffle

LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame with 1/2 of the keys 0, 1/4 null, and 1/7 of the values non-null."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 1000)
    value = F.when(row_id % 7 == 0, F.hash("id"))
    return spark.range(num_rows, numPartitions=16).select(
        "id", key.alias("key"), value.alias("value")
    )


def max_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_running_aggregates_match_window_functions_without_partition_skew(spark):
    df = create_skewed_df(spark, 3_000)
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        F.max(value).over(preceding),
        F.min(value).over(following),
        F.coalesce(F.sum(value).over(preceding), F.lit(0)),
        F.coalesce(F.sum(value).over(following), F.lit(0)),
    )
    aggregates = {
        func.__name__: func(value)
        for func in (greatest_before, least_after, sum_before, sum_after)
    }
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        result_df = with_running(df, ["key"], ["id"], **aggregates)
        assert_rows(result_df, collect_tuples(expected_df))
        assert max_partition_share(result_df) < 0.2
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows(
            with_running(df, ["key"], ["id"], **aggregates), collect_tuples(expected_df)
        )


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark):
    df = create_skewed_df(spark, 100_000)
    agg_df = df.groupBy("key").agg(F.min("id").alias("first"))
    with configured(spark, LARGE_DATA_CONF):
        assert max_partition_share(df.join(agg_df, "key", "left")) >= 0.5
        assert max_partition_share(skew_join(df, agg_df, ["key"])) < 0.1
        regrouped_df = skew_join(df, agg_df, ["key"]).groupBy("key").agg(F.sum("first"))
        assert "skew=true" in get_final_plan(regrouped_df)


def test_tiled_join_distributes_many_to_many_output_across_partitions(spark):
    left = create_skewed_df(spark, 300).drop("value")
    right = create_skewed_df(spark, 800).toDF("other", "key", "value")
    with configured(spark, LARGE_DATA_CONF):
        joined_df = tiled_join(left, right, ["key"], tile_size=10)
        assert_rows(joined_df, collect_tuples(left.join(right, "key")))
        assert max_partition_share(joined_df) < 0.2


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_final_plan(top_per_key(create_skewed_df(spark, 100), ["key"], ["id"], 3))
    assert "3, Partial" in plan


def test_share_via_shuffle_reuses_exchange_across_branches(spark):
    df = share_via_shuffle(create_skewed_df(spark, 100).withColumnRenamed("id", "seq"))
    union_df = df.filter("key = 0").select("seq").union(df.agg(F.max("value")))
    plan = get_final_plan(union_df)
    assert "ReusedExchange" in plan
    assert plan.count("hash(id") == 1


@pytest.mark.parametrize(("earliest", "latest"), [(0, 0), (0, 10), (1, 7), (-4, 3)])
def test_follow_up_join_bounds_are_inclusive(spark, earliest, latest):
    events = [(key, ts) for key in ("a", "b", None) for ts in range(200)]
    follow_ups = Random(1).sample(events, 30)
    follow_up_join = FollowUp(["key"], earliest, latest)
    schema = "key string, ts bigint"
    slots_df = follow_up_join.slots(spark.createDataFrame(follow_ups, schema))

    def has_follow_up(key, ts):
        candidates = {(key, ts + delay) for delay in range(earliest, latest + 1)}
        return key is not None and not candidates.isdisjoint(follow_ups)

    marked_df = follow_up_join.mark(
        spark.createDataFrame(events, schema), slots_df, "followed"
    )
    assert_rows(marked_df, [(*event, has_follow_up(*event)) for event in events])


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    rng = Random(2)
    edges = list(pairwise(range(300))) + list(
        pairwise(rng.sample(range(300, 600), 300))
    )
    edges += [(999, spoke) for spoke in range(600, 900)] + [(5000, 5000), (1, 0)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    roots = {
        node: min(component)
        for node, component in brute_force.components(edges).items()
    }
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_find_ancestors_handles_deep_trees_orphans_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 150)} | {0: None}
    parents |= {200: 201, 201: 202, 202: 200, 203: 202, 300: 300, 400: 999}
    expected = []
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(chain)
        ]
    nodes_df = spark.createDataFrame(list(parents.items()), "id int, parent int")
    assert_rows(find_ancestors(nodes_df, "id", "parent"), expected)


def test_page_rank_converges_with_rank_sinks_and_long_paths(spark):
    weights = dict.fromkeys(pairwise(range(30)), 1) | {(40, 41): 1, (41, 40): 1}
    weights |= {(spoke, hub): hub + 1 for spoke in range(100, 200) for hub in (0, 40)}
    rows = [(*edge, weight) for edge, weight in weights.items()] + [(500, None, 1)]
    expected = brute_force.page_rank(
        [*{node for edge in weights for node in edge}, 500], weights
    )
    ranks_df = page_rank(
        spark.createDataFrame(rows, "source int, target int, weight int")
    )
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(
        expected, rel=0.01
    )


def test_frequent_pair_counts_are_exact_for_any_basket_size(spark):
    rng = Random(3)
    sizes = [300, 60, 60, *(rng.randrange(1, 6) for _ in range(300))]
    item_baskets = defaultdict(set)
    for basket, size in enumerate(sizes):
        for item in rng.sample(range(320 if size > 5 else 40), size):
            item_baskets[item].add(basket)
    rows = [
        (basket, item) for item, baskets in item_baskets.items() for basket in baskets
    ]
    expected = [
        (
            a,
            b,
            len(item_baskets[a] & item_baskets[b]),
            len(item_baskets[a]),
            len(item_baskets[b]),
        )
        for a, b in combinations(sorted(item_baskets), 2)
        if len(item_baskets[a] & item_baskets[b]) >= 2
    ]
    df = spark.createDataFrame(rows, "basket int, item int")
    assert_rows(find_frequent_pairs(df, tile_size=16), expected)


def test_frequent_pairs_avoids_pair_explosion_in_large_basket(spark):
    large_df = spark.range(500_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_df = spark.createDataFrame([(1, 5), (1, 6)], large_df.schema)
    assert_rows(find_frequent_pairs(large_df.union(small_df)), [(5, 6, 2, 2, 2)])


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 10, "hot")
        .when(bucket < 14, "warm")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(400_000).select(F.lit("kind").alias("key_kind"), key.alias("key"))
    [result] = find_hot_keys(df).collect()
    assert (result.hot_key, result.population) == ("hot", 400_000)
    assert result.occurrences == pytest.approx(4_000, abs=1_000)
