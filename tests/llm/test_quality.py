"""Tests for the quality rules and the quality classifier."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    labels,
    edge_case_rows,
    edge_case_texts,
    generate_text,
    run_sql,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_results_equal, get_final_plan
from tidehouse.llm.quality_classifier import (
    MAX_PRIOR_STRENGTH,
    QualityModel,
    classify_quality,
    fit_quality_model,
    estimate_prior_strength,
    url_levels,
)
from tidehouse.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_rules,
    fit_decision_list,
    learn_rules,
)
from tidehouse.llm.queries import is_held_out, quality_scores, quality_verdicts
from tidehouse.llm.text_statistics import FEATURES
from tidehouse.sources.archive import read_table


def held_out_accuracy(spark, data_dir, predictions_df) -> float:
    labelled_df = predictions_df.join(
        read_table(spark, data_dir, "labels").filter(is_held_out()), "doc_id"
    )
    return labelled_df.agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
    ).first()[0]


def test_rules_match_reference_sql_statistics_and_held_out_labels(spark, shop_archive):
    expected = run_sql("base_statistics", documents=stored(shop_archive, "documents"))
    predictions_df = quality_verdicts(spark, shop_archive)
    assert_results_equal(predictions_df.select(expected.column_names), expected)
    assert predictions_df.filter("kept and base_failed").isEmpty()
    assert (
        held_out_accuracy(spark, shop_archive, predictions_df.filter("not base_failed"))
        >= 0.95
    )
    plan = get_final_plan(predictions_df)
    assert "Python" not in plan and "Exchange" not in plan


def test_edge_case_statistics_match_reference_sql(spark):
    rows = list(enumerate(edge_case_texts()))
    expected = run_sql("base_statistics", documents=table(rows))
    predictions_df = apply_rules(
        with_conflicting_columns(documents(spark, rows)), DecisionList()
    )
    assert_results_equal(predictions_df.select(expected.column_names), expected)


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    feature_names = list(FEATURES)
    features = rng.random((6000, len(feature_names)))
    is_bad = (features[:, 0] > 0.9) | ((features[:, 1] > 0.6) & (features[:, 2] <= 0.3))
    rules = fit_decision_list(features, is_bad ^ (rng.random(len(is_bad)) < 0.02)).rules
    learned = {
        frozenset((*cond[:2], round(cond.threshold, 1)) for cond in rule)
        for rule in rules
    }
    assert len(rules) <= 3
    assert learned >= {
        frozenset([(feature_names[0], True, 0.9)]),
        frozenset([(feature_names[1], True, 0.6), (feature_names[2], False, 0.3)]),
    }


def test_reports_first_matching_rule(spark):
    high_caps = Condition("capital_share", True, 0.5)
    high_symbols = Condition("symbols_per_word", True, 0.5)
    rules = DecisionList(((high_caps, Condition("words", False, 50)), (high_symbols,)))
    text = generate_text(Random(0), 30)
    texts = [
        text,
        text.upper() + "#" * 20,
        text + "#" * 20,
        generate_text(Random(1), 60).upper(),
        "short",
    ]
    assert_rows(
        apply_rules(documents(spark, enumerate(texts)), rules).select(
            "doc_id", "kept", "rule"
        ),
        [
            (0, True, None),
            (1, False, "capital_share > 0.5 and words <= 50"),
            (2, False, "symbols_per_word > 0.5"),
            (3, True, None),
            (4, False, None),
        ],
    )


def test_classifier_agrees_with_held_out_labels(spark, shop_archive):
    assert (
        held_out_accuracy(spark, shop_archive, quality_scores(spark, shop_archive))
        >= 0.95
    )


def test_ambiguous_text_uses_site_prior_and_sparse_sites_shrink_to_corpus_prior(spark):
    # The model scores zero symbols as good, three as bad, and one as ambiguous.
    model = QualityModel(4.0, (-4 / np.log(2), *[0.0] * (len(FEATURES) - 1)), 0.0)
    good, ambiguous, bad = "a", "#", "###"
    texts_by_url = {
        "http://good.test/a/": [good] * 36 + [bad] * 4,
        "http://bad.test/a/": [bad] * 36 + [good] * 4,
        "http://mixed.test/news/": [good] * 20,
        "http://mixed.test/spam/": [bad] * 20,
        "http://sparse.test/a/": [bad],
        "http://new.test/a/": [],
        None: [good],
    }
    rows = [
        (None, text, None, url) for url, texts in texts_by_url.items() for text in texts
    ]
    rows += [(doc_id, ambiguous, None, url) for doc_id, url in enumerate(texts_by_url)]
    scored_df = classify_quality(
        documents(spark, rows), model, url_levels(F.col("source"))
    )
    good_score, bad_score, news_score, spam_score, sparse_score, new_score, _ = (
        row.score for row in scored_df.dropna().orderBy("doc_id").collect()
    )
    assert min(good_score, news_score) > 0.8 and max(bad_score, spam_score) < 0.2
    assert bad_score < sparse_score < new_score == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("strength", [3, 30, 1e9])
def test_recovers_beta_prior_strength(spark, strength):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 2000)
    n_good = rng.binomial(sizes, rng.beta(0.7 * strength, 0.3 * strength, len(sizes)))
    stats = np.column_stack(
        [sizes, n_good - 0.7 * sizes, n_good * 0.09 + (sizes - n_good) * 0.49]
    )
    estimate = estimate_prior_strength(
        spark.createDataFrame(stats, ["size", "residual", "squares"])
    )
    if strength > MAX_PRIOR_STRENGTH:
        assert estimate > 1000
    else:
        assert estimate == pytest.approx(strength, rel=0.15)


@pytest.mark.parametrize("known", [[], [1, None, 1], [0, 1, 7, 0, 1]])
def test_predicts_every_row_for_edge_case_documents_and_labels(spark, known):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    labels_df = labels(spark, "quality", known)
    levels = [F.col("source"), F.col("lang")]
    scored_df = classify_quality(docs, fit_quality_model(docs, labels_df), levels)
    assert scored_df.filter("score between 0 and 1").count() == len(edge_case_rows())
    predictions_df = apply_rules(docs, learn_rules(docs, labels_df))
    assert predictions_df.filter("kept != base_failed").count() == len(edge_case_rows())


def test_empty_input(spark):
    docs = documents(spark, [])
    labels_df = labels(spark, "quality", [1])
    assert apply_rules(docs, learn_rules(docs, labels_df)).isEmpty()
    assert classify_quality(
        docs, fit_quality_model(docs, labels_df), [F.col("source")]
    ).isEmpty()
