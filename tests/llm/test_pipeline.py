import pytest

from corpus_pipeline import STAGES, run
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples
from tidehouse.storage.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark, shop_archive):
    data_dir = shop_archive.replace("sf0.01", "sf0.001")
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    *doc_dfs, packed_df = results
    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in doc_dfs)
    raw, high_quality, non_toxic, line_deduped, near_deduped = (
        dict(collect_tuples(df.select("doc_id", "text"))) for df in doc_dfs
    )
    assert non_toxic.items() < high_quality.items() < raw.items()

    labels = stored(data_dir, "labels").to_pylist()
    clean_retained = [
        row["doc_id"] in non_toxic
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    bad_retained = [
        row["doc_id"] in non_toxic
        for row in labels
        if row["toxic"] or not row["quality"]
    ]
    assert sum(clean_retained) > 0.85 * len(clean_retained) and sum(
        bad_retained
    ) < 0.25 * len(bad_retained)

    doc_ids = sorted(non_toxic)
    expected = corpora.remove_similar_lines(non_toxic[doc_id] for doc_id in doc_ids)
    assert line_deduped == {
        doc_id: text for doc_id, (text, _) in zip(doc_ids, expected) if text.strip()
    }
    groups = corpora.near_duplicates(list(line_deduped.items()))
    assert near_deduped == {
        doc_id: line_deduped[doc_id] for doc_id, *_, is_kept in groups if is_kept
    }

    reconstructed = dict.fromkeys(near_deduped, "")
    for piece in packed_df.orderBy("start").collect():
        reconstructed[piece.doc_id] += piece.text
    assert reconstructed == near_deduped
    assert_rows(run(spark, data_dir), collect_tuples(packed_df))


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 10),
        ("toxicity", 21),
        ("line_dedup", 19),
        ("minhash_near_dedup", 16),
    ],
)
def test_stage_preserves_columns_for_edge_case_rows(
    spark, shop_archive, name, rows_left
):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result_df = materialize(dict(STAGES)[name](spark, docs, shop_archive))
    assert result_df.dtypes == docs.dtypes
    assert_rows(
        result_df.select("kept", "score", "identity").distinct(), [("mine",) * 3]
    )
    assert result_df.count() == rows_left


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert run(spark, str(tmp_path)).isEmpty()
