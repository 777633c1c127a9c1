"""The dimension store and lookups in it. All rows are made up for the tests."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    assert_results_equal,
    change,
    create_df,
    history,
    messages,
    rule,
    run_sql,
)
from tidehouse.jobs.dimensions import merge_changes, provision_tables
from tidehouse.operators.dimensions import lookup_by_columns, query_dimensions
from tidehouse.plans.catalogue import expected_sql
from tidehouse.plans.dimensions.upkeep import dim_upsert_with_deletes
from tidehouse.plans.inputs import read_rule_history, create_seeded_store
from tidehouse.sources.archive import read_table
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.tables import VersionedTable

RULES = [
    rule("t", operation, "hbase", "dim_t", "id,a,b")
    for operation in ("insert", "update", "delete")
]


def test_provisioning_uses_first_valid_insert_rule_and_is_idempotent(spark, tmp_path):
    store = DimensionStore(spark, tmp_path / "dim")
    rejects = VersionedTable(spark, tmp_path / "no")
    column_lists = ["id,id", "id, a", "a", "a,id,", "id,b"]
    rules_df = history(
        spark, [rule("t", "insert", "hbase", "dim_t", names) for names in column_lists]
    )
    for _ in range(2):
        provision_tables(rules_df, store, rejects)
        expected_columns = [
            ("dim_t", "a", 1, "string", False),
            ("dim_t", "id", 2, "string", True),
        ]
        assert_rows(store.describe(), expected_columns)
    assert store.read("dim_t").count() == 0
    assert_rows(
        rejects.read().select("sink_columns", "reason"),
        [
            ("id,id", "repeated_column"),
            ("id, a", "unsafe_column"),
            ("a", "key_not_listed"),
        ],
    )


@pytest.mark.parametrize(
    ("apply_deletes", "after_deletes"),
    [(False, [("4", "x", "y"), ("5", "O'Neil", "y")]), (True, [("5", "O'Neil", None)])],
)
def test_upsert_updates_only_provided_columns(
    spark, tmp_path, apply_deletes, after_deletes
):
    events = [change("t", "insert", id=key, a="x", b="y") for key in range(1, 6)] + [
        change("t", "update", id=1, a="z"),
        change("t", "update", id="2", b=None),
        change("t", "update", id=3, b=""),
        change("t", "delete", id=4),
        change("t", "delete", id=5),
        change("t", "update", id=5, a="O'Neil"),
        change("t", "update", a="keyless"),
    ]
    store = DimensionStore(spark, tmp_path / "dim")
    rejects = VersionedTable(spark, tmp_path / "no")
    changes_df = create_df(spark, "db_changes", messages(*events))
    merge_changes(
        changes_df, history(spark, RULES), store, rejects, apply_deletes=apply_deletes
    )
    updated = [("z", "y", "1"), ("x", None, "2"), ("x", None, "3")]
    assert_rows(
        store.tables()["dim_t"], updated + [(a, b, key) for key, a, b in after_deletes]
    )
    assert_rows(rejects.read().select("seq", "reason"), [(12, "no_key")])


def test_incremental_merge_matches_full_merge_and_is_idempotent(
    spark, rough_archive, tmp_path
):
    store = create_seeded_store(spark, rough_archive)
    rejects = VersionedTable(spark, tmp_path)
    changes_df = read_table(spark, rough_archive, "db_changes")
    rules_df = read_rule_history(spark, rough_archive)
    in_first_batch = F.col("seq") < changes_df.agg(F.avg("seq")).first()[0]
    for batch_filter in (in_first_batch, ~in_first_batch, ~in_first_batch):
        merge_changes(
            changes_df.filter(batch_filter),
            rules_df,
            store,
            rejects,
            apply_deletes=True,
        )
    assert_results_equal(
        store.cells(), run_sql(expected_sql(dim_upsert_with_deletes), rough_archive)
    )


def test_special_and_reserved_names_map_to_distinct_columns(spark, tmp_path):
    names = [
        "id",
        "ID",
        " id",
        "a.b",
        "`",
        "%49",
        "名",
        "#key",
        "write",
        "row",
        "seq",
        "_metadata",
    ]
    rules_df = history(spark, [rule("t", "update", "hbase", "_t", ",".join(names))])
    store = DimensionStore(spark, tmp_path / "dim")
    rejects = VersionedTable(spark, tmp_path / "no")
    for batch_columns in (names[:8], ["id", *names[8:]]):
        payload = change("t", "update", **{name: f"<{name}>" for name in batch_columns})
        merge_changes(
            create_df(spark, "db_changes", messages(payload)), rules_df, store, rejects
        )
    assert_rows(store.cells(), [("_t", "<id>", name, f"<{name}>") for name in names])


def test_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="not a dimension table name"):
        DimensionStore(spark, tmp_path).create("../outside", ["id"], "id")


def test_lookup_picks_lexicographically_smallest_key(spark):
    products_df = create_df(
        spark,
        "dim_sku",
        [{"id": "2", "brand": "a"}, {"id": "10", "brand": "a"}, {"id": "3"}],
    )
    wishlist_df = spark.createDataFrame(
        [("a",), ("a",), ("A",), (None,)], "brand string"
    )
    result_df = lookup_by_columns(wishlist_df, products_df, ["brand"]).select(
        "brand", "id"
    )
    assert_rows(result_df, [("a", "10"), ("a", "10"), ("A", None), (None, None)])


def test_sql_binds_parameters_and_propagates_errors(spark):
    tables = {
        "people": create_df(
            spark, "dim_user", [{"id": "7", "nick": "O'Neil"}, {"id": "8"}]
        )
    }
    statement = "SELECT id FROM people WHERE nick = :nick"
    assert_rows(
        query_dimensions(spark, tables, statement, {"nick": "O'Neil"}, "id int"), [(7,)]
    )
    assert_rows(
        query_dimensions(spark, tables, statement, {"nick": "' OR ''='"}, "id int"), []
    )
    with pytest.raises(AnalysisException):
        query_dimensions(
            spark, tables, "SELECT missing FROM people", None, "missing int"
        )
    with pytest.raises(AnalysisException):
        query_dimensions(spark, tables, "SELECT id FROM people", None, "other int")
