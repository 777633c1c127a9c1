"""Erase closed accounts from the raw archives and the user dimension."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidehouse.functions.documents import text, with_document
from tidehouse.operators.changes import (
    compact,
    data,
    parse_changes,
    records,
    parse_valid_changes,
)
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.session import run_concurrently
from tidehouse.storage.scratch import materialize, scratch_scope
from tidehouse.storage.tables import publish

# Maps each table containing personal data to its unique key column.
ROW_KEYS = {
    "app_logs": "seq",
    "db_changes": "seq",
    "order_log": "seq",
    "dim_user": "id",
}


def get_closed_accounts(changes: DataFrame) -> DataFrame:
    """Return the `user_id` of every account whose last committed change is a delete."""
    latest = compact(parse_valid_changes(changes, "user_info"))
    return latest.filter(F.col("operation") == "delete").select(
        F.col("record_id").alias("user_id")
    )


def _resolve_change_owners(changes: DataFrame) -> DataFrame:
    """Resolve each change's `user_id`, falling back to the buyer of the referenced order."""
    table = F.col("source_table")
    change_refs = (
        parse_changes(changes)
        .filter(F.col("reason").isNull())
        .select(
            "seq",
            F.when(table == "user_info", data("id"))
            .otherwise(data("user_id"))
            .alias("user_id"),
            F.when(table == "order_info", data("id"))
            .otherwise(data("order_id"))
            .alias("record_id"),
        )
    )
    orders = records(
        parse_valid_changes(changes, "order_info"), data("user_id").alias("buyer")
    )
    with_buyer = skew_join(
        change_refs, orders.select("record_id", "buyer"), ["record_id"]
    )
    return with_buyer.select("seq", F.coalesce("user_id", "buyer").alias("user_id"))


def _resolve_row_owners(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    owners = {
        "app_logs": with_document(tables["app_logs"]).select("seq", text("common.uid")),
        "db_changes": _resolve_change_owners(tables["db_changes"]),
        "order_log": tables["order_log"].select(
            "seq", F.substring_index("line", ",", 1)
        ),
        "dim_user": tables["dim_user"].select("id", "id"),
    }
    return {name: df.toDF(ROW_KEYS[name], "user_id") for name, df in owners.items()}


def erase_closed_accounts(tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Copy the tables in `ROW_KEYS` to a new archive, excluding rows owned by closed accounts.

    Return the `table_name`, `row_key` and `user_id` of each erased row. This list is written to the
    archive as `erased` once every copy passes a row count check. Source tables are not modified.
    """
    spark = tables["db_changes"].sparkSession

    def erase_rows(
        name: str, owners: DataFrame, closed_accounts: DataFrame
    ) -> DataFrame:
        df = tables[name]
        key = ROW_KEYS[name]
        output_path = f"{path}/{name}.parquet"
        # Materialize the small set of erased keys so it can be broadcast, avoiding a table shuffle.
        erased_keys = materialize(
            skew_join(owners, closed_accounts, ["user_id"], "left_semi")
        )
        df.join(erased_keys, key, "left_anti").select(df.columns).write.parquet(
            output_path
        )
        if spark.read.parquet(output_path).count() + erased_keys.count() != df.count():
            raise ValueError(
                f"kept and erased rows of {name} don't add up; is {key} unique?"
            )
        return erased_keys.select(
            F.lit(name), F.col(key).cast("string"), "user_id"
        ).toDF("table_name", "row_key", "user_id")

    with scratch_scope(spark):
        closed_accounts = materialize(get_closed_accounts(tables["db_changes"]))
        tasks = (
            partial(erase_rows, *table, closed_accounts)
            for table in _resolve_row_owners(tables).items()
        )
        return publish(
            union_by_name(*run_concurrently(spark, *tasks)), f"{path}/erased"
        )
