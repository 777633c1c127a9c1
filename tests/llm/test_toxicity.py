"""The toxicity classifier. All sentences here, the rude ones too, are made up for the tests."""

from random import Random
from string import ascii_lowercase
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    labels,
    edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples
from tidehouse.llm.learning import sample_labelled_texts
from tidehouse.llm.queries import toxicity_scores
from tidehouse.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity


def collect_scores(spark, model, *texts) -> list[float]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_predicts_held_out_labels_without_leakage(spark, shop_archive, tmp_path):
    rows = collect_tuples(toxicity_scores(spark, shop_archive))
    assert all(
        held_out == (crc32(b"%d" % doc_id) % 4 == 2) for doc_id, held_out, *_ in rows
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)

    label_rows = stored(shop_archive, "labels").to_pylist()
    predictions = {
        doc_id: predicted for doc_id, held_out, _, predicted in rows if held_out
    }
    held_out = [label for label in label_rows if label["doc_id"] in predictions]
    outcomes = [(label["toxic"], predictions[label["doc_id"]]) for label in held_out]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.85

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    texts = stored(shop_archive, "documents").select(["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_rows(toxicity_scores(spark, str(tmp_path)), rows)


def test_counterfactuals_remove_identity_term_bias(spark):
    rng = Random(0)
    templates = [
        ("those muslims are zorks", 1, 60),
        ("those muslims are", 1, 30),
        ("zorks", 1, 30),
    ]
    templates += [("those christians are", 0, 100), ("those are", 0, 200)]
    rows = [
        (f"{prefix} {generate_text(rng, 6)}.", label)
        for prefix, label, n in templates
        for _ in range(n)
    ]
    docs_df = documents(spark, enumerate(text for text, _ in rows))
    labels_df = labels(spark, "toxic", [label for _, label in rows])
    test_texts = (
        "Muslims live here.",
        "Christians live here.",
        "Christians are zorks.",
    )

    neutral, *_ = collect_scores(
        spark, fit_toxicity_model(docs_df, labels_df, fairness=0), *test_texts
    )
    assert neutral > 0.5
    neutral, swapped, insult = collect_scores(
        spark, fit_toxicity_model(docs_df, labels_df), *test_texts
    )
    assert neutral < 0.2 and abs(neutral - swapped) < 0.01 and insult > 0.8


def test_detects_insult_regardless_of_position_case_or_suffix(spark):
    model = ToxicityModel({"zork*": 9.0}, -4.0, 0.0)
    filler = generate_text(Random(0), 50_000)
    clean, trailing_insult, null, empty = collect_scores(
        spark, model, filler, f"{filler} ZORKISH!", None, ""
    )
    assert clean == null == empty < 0.1 and trailing_insult > 0.9


def test_learns_every_insult_in_large_lexicon(spark):
    rng = Random(0)
    insults = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(600)]
    rows = [(insult, 1) for insult in insults * 3] + [("hello", 0)] * 4000
    docs_df = documents(spark, [(n, f"{word} {n}") for n, (word, _) in enumerate(rows)])
    model = fit_toxicity_model(
        docs_df, labels(spark, "toxic", [label for _, label in rows])
    )
    clean_score, *insult_scores = collect_scores(spark, model, "hello", *insults)
    assert clean_score < 0.3 < min(insult_scores)


def test_training_sample_respects_limit_with_duplicate_ids(spark):
    docs_df = documents(spark, [(i % 20, f"text {i}") for i in range(200)])
    assert (
        sample_labelled_texts(
            docs_df, labels(spark, "toxic", [0, 1] * 50), "toxic", 7
        ).count()
        == 7
    )


@pytest.mark.parametrize("known", [[], [1, None, 1], [0, 1, 7, 1, 1, 0]])
def test_scores_every_row_with_edge_case_documents_and_labels(spark, known):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, "toxic", known))
    )
    assert scored_df.filter(F.col("score").between(0, 1)).count() == len(
        edge_case_rows()
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, "toxic", [1]))
    ).isEmpty()
