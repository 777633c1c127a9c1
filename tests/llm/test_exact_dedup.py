import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    run_sql,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_results_equal, collect_tuples
from tidehouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, md5_bytes
from tidehouse.llm.queries import exact_duplicate_groups


def test_query_matches_reference_sql(spark, shop_archive):
    expected = run_sql(
        "exact_duplicate_groups", documents=stored(shop_archive, "documents")
    )
    assert_results_equal(exact_duplicate_groups(spark, shop_archive), expected)


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda content: F.length(content) % 2]
)
def test_groups_edge_case_rows_by_content_despite_hash_collisions(spark, content_hash):
    result_df = exact_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows())), content_hash
    )
    assert_results_equal(
        result_df, run_sql("exact_duplicate_groups", documents=table(edge_case_rows()))
    )


def test_keeps_one_row_per_group_by_longest_text_then_lowest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\tb"),
        (2, "a\tb"),
        (None, "c"),
        (5, "c"),
        (6, "C"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows(
        drop_exact_duplicates(docs),
        set(collect_tuples(docs.filter("doc_id in (2, 5, 6)"))),
    )


def test_empty_input(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
