"""The learned models, judged on held-out days or on behaviour that is made up for the tests."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    START_MS,
    START_S,
    assert_rows,
    create_df,
    lines,
    log,
    messages,
    run_sql,
    collect_tuples,
    write_archive,
)
from tidehouse.jobs.training import (
    read_report,
    train_click_model,
    train_recommendations,
    train_segments,
)
from tidehouse.models.clicks import ClickModel
from tidehouse.models.recommendations import PRIOR_DEVICES, Recommender
from tidehouse.models.segments import Segments
from tidehouse.operators.logs import page_views
from tidehouse.plans.inputs import read_views
from tidehouse.plans.learning.browsing import HOLDOUT_START
from tidehouse.plans.monitoring.health import feed_anomaly_alerts

CUTOFF_MS = HOLDOUT_START.timestamp() * 1000


def test_click_model_scores_every_holdout_impression(spark, archive, tmp_path):
    impressions_sql = (
        "WITH {{logs}} SELECT seq, pos, clicked, kind, ts FROM labelled_impressions"
    )
    impressions = collect_tuples(run_sql(impressions_sql, archive))
    holdout = [row for row in impressions if row[-1] >= CUTOFF_MS]
    train_counts = Counter(row[1:4] for row in impressions if row[-1] < CUTOFF_MS)
    baseline_loss = np.mean(
        [
            math.log(train_counts[pos, True, kind] + train_counts[pos, False, kind] + 2)
            - math.log(train_counts[pos, clicked, kind] + 1)
            for _, pos, clicked, kind, _ in holdout
        ]
    )

    scored_df = train_click_model(read_views(spark, archive), HOLDOUT_START, tmp_path)
    assert_rows(scored_df.select("seq", "pos", "clicked"), [row[:3] for row in holdout])
    rows = scored_df.collect()
    assert all(0 < row.probability < 1 for row in rows)
    loss = -np.mean([math.log(abs(1 - row.clicked - row.probability)) for row in rows])
    expected_metrics = {"log_loss": loss, "baseline_log_loss": baseline_loss}
    assert read_report(spark, tmp_path) == pytest.approx(expected_metrics)
    assert loss < baseline_loss

    schema = "page_id string, kind string, pos int, item string"
    unseen_df = spark.createDataFrame([("new", "new", 999, None)], schema)
    assert 0 < ClickModel(spark, tmp_path).score(unseen_df).first().probability < 0.5


def min_clustering_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 40
) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segmentation_is_near_optimal_and_reproducible_from_saved_model(
    spark, archive, tmp_path
):
    features_sql = """
        WITH {{logs}}
        SELECT mid, count(*), coalesce(avg(stay_ms), 0),
               avg((page_id = 'search')::INT), avg((page_id = 'cart')::INT)
        FROM views GROUP BY mid
    """
    segmented_df = train_segments(read_views(spark, archive), tmp_path)
    assert_rows(
        segmented_df.drop("segment"), collect_tuples(run_sql(features_sql, archive))
    )
    assert_rows(
        Segments.load(spark, tmp_path).assign(segmented_df),
        collect_tuples(segmented_df),
    )

    rows = np.array(segmented_df.drop("mid").collect())
    points, segments = np.hstack([np.log1p(rows[:, :2]), rows[:, 2:4]]), rows[
        :, 4
    ].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 1.15 * min_clustering_cost(
        points, 4
    )


def test_devices_with_identical_features_share_a_segment(spark, tmp_path):
    rows = messages(*(log(mid, page={"page_id": "home"}) for mid in "abcdef"))
    segmented_df = train_segments(
        page_views(create_df(spark, "app_logs", rows)), tmp_path
    )
    assert_rows(segmented_df.select("segment"), [(0,)] * 6)


def test_recommendations_are_unseen_complete_and_at_least_as_good_as_popularity(
    spark, archive, tmp_path
):
    seen, holdout = defaultdict(set), defaultdict(set)
    for mid, item, ts in collect_tuples(
        run_sql("WITH {{logs}} SELECT mid, item, ts FROM detail_views", archive)
    ):
        (seen if ts < CUTOFF_MS else holdout)[mid].add(item)
    device_counts = Counter(item for items in seen.values() for item in items)
    by_popularity = sorted(device_counts, key=lambda item: (-device_counts[item], item))
    unseen = {
        mid: [item for item in by_popularity if item not in seen[mid]] for mid in seen
    }

    rankings = defaultdict(dict)
    recommendations_df = train_recommendations(
        read_views(spark, archive), HOLDOUT_START, tmp_path
    )
    for mid, rank, item in recommendations_df.select("mid", "place", "item").collect():
        rankings[mid][item] = rank
    assert rankings.keys() <= seen.keys()
    for mid in seen:
        assert sorted(rankings[mid].values()) == list(
            range(1, len(unseen[mid][:10]) + 1)
        )
        assert rankings[mid].keys() <= set(unseen[mid])
    hits = sum(not holdout[mid].isdisjoint(rankings[mid]) for mid in seen)
    baseline_hits = sum(not holdout[mid].isdisjoint(unseen[mid][:10]) for mid in seen)
    assert read_report(spark, tmp_path) == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }
    assert hits >= baseline_hits


def view(mid: str, item: int, ts: int = START_MS) -> dict:
    return log(mid, ts=ts, page={"page_id": "detail", "item": f"{item:03d}"})


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(5)
    histories = {
        f"d{n}": rng.choices(range(70), k=rng.choice([1, 5, 160])) for n in range(60)
    }
    device_counts = Counter(
        item for history in histories.values() for item in set(history)
    )
    pair_counts = Counter(
        pair
        for history in histories.values()
        for pair in {*pairwise(history), *pairwise(history[::-1])}
    )

    def score(history: list[int], item: int) -> float:
        affinity = max(
            pair_counts[seen, item] / (device_counts[seen] + PRIOR_DEVICES)
            for seen in history
        )
        return affinity + device_counts[item] / len(histories)

    expected = []
    for mid, history in histories.items():
        unseen = sorted(
            device_counts.keys() - history,
            key=lambda item: (-score(history, item), item),
        )
        expected += [
            (mid, rank, f"{item:03d}") for rank, item in enumerate(unseen[:10], start=1)
        ]
    rows = messages(
        *(view(mid, item) for mid, history in histories.items() for item in history)
    )
    recommendations_df = Recommender(
        page_views(create_df(spark, "app_logs", rows))
    ).recommend()
    assert_rows(recommendations_df.select("mid", "place", "item"), expected)


def test_recommends_remaining_items_when_device_has_viewed_most_of_catalogue(
    spark, tmp_path
):
    payloads = [view(mid, item) for mid in ("avid", "keen") for item in range(200)]
    payloads += [view("other", 200), view("other", 201), view("other", 202, CUTOFF_MS)]
    views_df = page_views(create_df(spark, "app_logs", messages(*payloads)))
    recommendations_df = train_recommendations(
        views_df, HOLDOUT_START, tmp_path
    ).select("mid", "place", "item")
    assert_rows(
        recommendations_df.filter("mid = 'avid'"),
        [("avid", 1, "200"), ("avid", 2, "201")],
    )


def test_alerts_flag_exactly_the_anomalous_hours(spark, tmp_path):
    outage_hour = 60
    spike_hour = 75
    malformed_hour = 100
    unmatched_hour = 130
    rng = Random(4)
    logs = []
    orders = ["1,create,,5"]
    receipts = []
    for hour in range(8 * 24):
        baseline_volume = (60 if 8 <= hour % 24 < 20 else 15) + rng.randrange(-3, 4)
        for _ in range({outage_hour: 0, spike_hour: 60}.get(hour, baseline_volume)):
            is_malformed = rng.random() < (0.5 if hour == malformed_hour else 0.01)
            [message] = messages("{" if is_malformed else log(), first=len(logs))
            logs.append(message | {"arrived_at": START + timedelta(hours=hour)})
        for ts in range(START_S + 3600 * hour, START_S + 3600 * hour + baseline_volume):
            orders.append(f"1,pay,t{ts},{ts}")
            is_unmatched = rng.random() < (0.5 if hour == unmatched_hour else 0.03)
            receipts.append(f"{'other' if is_unmatched else 't'}{ts},card,{ts}")
    archive = write_archive(
        tmp_path, app_logs=logs, order_log=lines(*orders), receipt_log=lines(*receipts)
    )
    hour = (F.unix_seconds("hour_start") - START_S) / 3600
    assert_rows(
        feed_anomaly_alerts(spark, archive).select("feed", "metric", hour, "direction"),
        [
            ("app_logs", "volume", outage_hour, "low"),
            ("app_logs", "volume", spike_hour, "high"),
            ("app_logs", "reject_rate", malformed_hour, "high"),
            ("order_log", "unmatched_payment_rate", unmatched_hour, "high"),
        ],
    )
