"""Real-time shopping cart totals per category, at current prices.

Each batch computes retractions and additions and applies only those deltas to the totals. Its cost
scales with the cart lines and products that it changes, not with the number of open carts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.functions.aggregates import money_total, total
from tidehouse.functions.texts import as_count, as_money, null_if_empty
from tidehouse.operators.changes import data, is_row_change, parse_valid_changes
from tidehouse.operators.dimensions import KEY, apply_writes
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.operators.routing import dimension_writes
from tidehouse.operators.rules import build_rule_versions
from tidehouse.session import run_concurrently
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.journal import Batch
from tidehouse.storage.keyed import REMOVED, KeyedTable, diff_rows
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import VersionedTable
from tidehouse.streaming.routing import RuleReader, get_batch_rules
from tidehouse.streaming.runner import start_single_pass

_PRODUCT_TABLE = "dim_sku"
_CATEGORY_USER_KEY = ["category_id", "user_id"]
_TOTAL_COLUMNS = ("cart_lines", "users", "units", "cart_value")


class CartTotals(KeyedTable):
    """Totals of `cart_lines`, `users`, `units` and `cart_value` per category with open lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["category_id"], buckets=1)


def _to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert `diff_rows` output to signed deltas by negating the measures of removed rows."""
    sign = F.when(F.col(REMOVED), -1).otherwise(1)
    return changes.withColumns(
        {name: sign * F.col(name) for name in ("cart_lines", "units")}
    )


def _sum_by_keys(df: DataFrame, keys: list[str], *measures: str) -> DataFrame:
    sums = (
        (money_total if name == "cart_value" else total)(name).alias(name)
        for name in measures
    )
    return df.groupBy(keys).agg(*sums)


def _apply_deltas(table: KeyedTable, deltas: DataFrame, *measures: str) -> DataFrame:
    """Return the affected rows with `deltas` added, flagging those with no lines as `REMOVED`."""
    deltas = materialize(_sum_by_keys(deltas, table.keys, *measures))
    sums = _sum_by_keys(table.plus_matching(deltas), table.keys, *measures)
    return sums.withColumn(REMOVED, F.col("cart_lines") == 0)


def _compute_line_deltas(changes: DataFrame, lines: KeyedTable) -> DataFrame:
    """Diff each cart line's latest change against its stored version. A delete counts as 0."""
    is_open = (F.col("operation") != "delete").cast("long")
    incoming = materialize(
        parse_valid_changes(changes, "cart_info")
        .filter(is_row_change())
        .select(
            *("record_id", "ts", "seq", data("user_id"), data("sku_id")),
            is_open.alias("cart_lines"),
            (is_open * as_count(data("quantity"))).alias("units"),
        )
    )
    lines.create(incoming.schema)
    before = materialize(lines.matching(incoming))
    latest = F.max_by(F.struct("*"), F.struct("ts", "seq")).alias("last")
    after = (
        union_by_name(before, incoming)
        .groupBy("record_id")
        .agg(latest)
        .select("last.*")
    )
    return materialize(diff_rows(before, after))


def _select_product_prices(products: DataFrame) -> DataFrame:
    return products.select(
        F.col(KEY).alias("sku_id"),
        null_if_empty(F.col("category_id")).alias("category_id"),
        as_money(F.col("price")).alias("price"),
    )


def _compute_category_user_deltas(
    line_deltas: DataFrame,
    product_writes: DataFrame,
    sku_user_totals: KeyedTable,
    store: DimensionStore,
) -> DataFrame:
    """Compute deltas per category and user from `line_deltas` and `product_writes`.

    Existing cart contents are first moved to their products' new categories and prices. Line deltas
    then use those new values.
    """
    stored = store.rows_for(_PRODUCT_TABLE, product_writes, "row_key")
    fields = {name: name for name in ("category_id", "price")}
    new_prices = materialize(
        _select_product_prices(apply_writes(stored, product_writes, fields))
    )
    old_prices = new_prices.select("sku_id").join(
        _select_product_prices(stored), "sku_id", "left"
    )
    product_changes = materialize(diff_rows(old_prices, new_prices))
    affected_totals = sku_user_totals.matching(product_changes, ["sku_id"])

    unchanged_prices = _select_product_prices(
        store.rows_for(_PRODUCT_TABLE, line_deltas, "sku_id")
    ).join(new_prices, "sku_id", "anti")
    deltas = union_by_name(
        _to_signed_deltas(
            skew_join(affected_totals, product_changes, ["sku_id"], "inner")
        ),
        skew_join(line_deltas, union_by_name(new_prices, unchanged_prices), ["sku_id"]),
    )
    priced_deltas = deltas.withColumn("cart_value", F.col("units") * F.col("price"))
    return _sum_by_keys(
        priced_deltas, _CATEGORY_USER_KEY, "cart_lines", "units", "cart_value"
    )


def _with_user_count_delta(deltas: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Add `users`: 1 for a user's first lines in a category, and -1 when the last are removed."""
    join_key = F.struct(*_CATEGORY_USER_KEY).alias("shopper")
    line_count = F.col("lines_now")
    current_counts = line_counts.select(
        join_key, F.col("cart_lines").alias("lines_now")
    )
    user_delta = (line_count > 0).cast("int") - (
        line_count - F.col("cart_lines") > 0
    ).cast("int")
    joined = deltas.select("*", join_key).join(current_counts, "shopper")
    return joined.withColumn("users", F.when(F.col("user_id").isNotNull(), user_delta))


def start_cart_totals(
    messages: DataFrame,
    read_rules: RuleReader,
    store: DimensionStore,
    totals: CartTotals,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `totals` and the product dimension in `store`.

    The latest change in commit order determines a cart line's state, however late it arrives. Lines
    whose product is unknown or has no category are counted under a null category.
    """
    spark = messages.sparkSession
    saved_rules = VersionedTable(spark, f"{checkpoint}/rules")
    lines = KeyedTable(spark, f"{checkpoint}/lines", ["record_id"])
    sku_user_totals = KeyedTable(
        spark, f"{checkpoint}/holdings", ["sku_id", "user_id"], ["sku_id"]
    )
    category_user_totals = KeyedTable(
        spark, f"{checkpoint}/shoppers", _CATEGORY_USER_KEY
    )

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        rule_versions = build_rule_versions(
            get_batch_rules(batch, read_rules, saved_rules)
        )
        line_changes, product_writes = run_concurrently(
            spark,
            lambda: _compute_line_deltas(changes, lines),
            lambda: materialize(
                dimension_writes(changes, rule_versions, _PRODUCT_TABLE)
            ),
        )
        line_deltas = _to_signed_deltas(line_changes).select(
            *sku_user_totals.keys, "cart_lines", "units"
        )
        sku_user_totals.create(line_deltas.schema)
        deltas = materialize(
            _compute_category_user_deltas(
                line_deltas, product_writes, sku_user_totals, store
            )
        )
        line_counts = materialize(
            _apply_deltas(category_user_totals, deltas, "cart_lines")
        )
        total_deltas = _with_user_count_delta(deltas, line_counts)

        # Write each table before those it was computed from, so a replay sees unchanged inputs.
        totals.upsert(_apply_deltas(totals, total_deltas, *_TOTAL_COLUMNS), batch)
        category_user_totals.upsert(line_counts, batch)
        sku_user_totals.upsert(
            _apply_deltas(sku_user_totals, line_deltas, "cart_lines", "units"), batch
        )
        lines.upsert(line_changes, batch)
        store.merge(product_writes, batch)

    return start_single_pass(process_batch, checkpoint, interval, messages)
