"""Streaming jobs that build order tables from the change feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.functions.aggregates import first_non_null, last_non_null
from tidehouse.functions.texts import as_count, as_money
from tidehouse.operators.changes import (
    data,
    is_insert,
    line_amount,
    parse_valid_changes,
)
from tidehouse.operators.dimensions import lookup_by_id
from tidehouse.operators.joins import filter_referenced, skew_join, union_by_name
from tidehouse.storage.journal import Batch
from tidehouse.storage.keyed import REMOVED, KeyedTable
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.runner import (
    share_via_shuffle,
    track_min_seq_per_key,
    start_multi_stream_job,
)

MILESTONES = ("created", "paid", "shipped", "done", "cancelled", "refunded")

# Reads a dimension table by name. It is called for every micro-batch.
DimensionReader = Callable[[str], DataFrame]


def enrich_order_lines(lines: DataFrame, read_dimension: DimensionReader) -> DataFrame:
    """Add the buyer's tier, the order's province and the product's brand and category title."""

    def read_referenced_rows(table_name: str, foreign_key: str) -> DataFrame:
        return filter_referenced(read_dimension(table_name), "id", lines, foreign_key)

    category_title = F.col("title").alias("category_title")
    products = lookup_by_id(
        read_referenced_rows("dim_sku", "sku_id"),
        read_dimension("dim_category"),
        "category_id",
        category_title,
    )
    enriched = lookup_by_id(
        lines, read_referenced_rows("dim_user", "user_id"), "user_id", "tier"
    )
    enriched = lookup_by_id(enriched, read_dimension("dim_area"), "area_id", "province")
    return lookup_by_id(enriched, products, "sku_id", "brand", "category_title").select(
        *(
            "detail_id",
            "order_id",
            "sku_id",
            "quantity",
            "amount",
            "user_id",
            "order_ts",
        ),
        *("tier", "province", "brand", "category_title"),
    )


def start_wide_orders(
    messages: DataFrame,
    read_dimension: DimensionReader,
    wide_table: AppendTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Join order lines with their orders, whichever arrives first, and add dimension attributes.

    Orders stay in the state store. Each line updates the state for its order's key, which re-emits
    the order if it has arrived. Lines that arrive before their order are buffered in a table and
    reprocessed only when that order arrives.
    """
    spark = messages.sparkSession
    pending_lines = KeyedTable(
        spark, f"{checkpoint}/lines_ahead", ["order_id", "seq"], ["order_id"]
    )

    def process_batch(
        batch: Batch, lines: DataFrame, firsts: DataFrame, orders: DataFrame
    ) -> None:
        has_order = F.col("order").isNotNull()
        pending_lines.create(lines.schema)
        matched_pending = pending_lines.matching(orders.filter(has_order), ["order_id"])
        candidates = union_by_name(
            lines.join(firsts, "seq", "left_semi").withColumn(REMOVED, F.lit(False)),
            matched_pending.withColumn(REMOVED, F.lit(True)),
        )
        joined = materialize(skew_join(candidates, orders, ["order_id"]))
        matched = joined.filter(has_order).select(*lines.columns, "order.*")
        wide_table.append(enrich_order_lines(matched, read_dimension), batch)
        pending_lines.upsert(
            joined.filter(F.col(REMOVED) | ~has_order).drop("order"), batch
        )

    line = F.struct(
        F.col("record_id").alias("detail_id"),
        data("sku_id"),
        as_count(data("quantity")).alias("quantity"),
        line_amount(data("quantity"), data("unit_price")).alias("amount"),
    )
    order = F.struct(data("user_id"), data("area_id"), F.col("ts").alias("order_ts"))
    is_order = F.col("source_table") == "order_info"
    inserts = share_via_shuffle(
        parse_valid_changes(messages, "order_info", "order_detail")
        .filter(is_insert())
        .select(
            "seq",
            F.when(is_order, F.col("record_id"))
            .otherwise(data("order_id"))
            .alias("order_id"),
            F.when(is_order, order).alias("order"),
            F.when(~is_order, line).alias("line"),
        )
    )
    orders = inserts.groupBy("order_id").agg(first_non_null("order").alias("order"))
    lines = inserts.dropna(subset="line").select("seq", "order_id", "line.*")
    first_seqs = track_min_seq_per_key(lines, "detail_id")
    return start_multi_stream_job(
        process_batch,
        checkpoint,
        interval,
        lines=lines.filter(F.col("order_id") != ""),
        firsts=first_seqs,
        orders=orders,
    )


def summarise_orders(changes: DataFrame) -> DataFrame:
    """Return each order's latest state and milestones, unaffected by arrival order or duplicates."""
    updates = (
        changes.filter(F.col("operation").isin("insert", "update"))
        .select(
            F.col("record_id").alias("order_id"),
            "seq",
            "ts",
            data("status"),
            data("user_id"),
            as_money(data("total")).alias("total"),
        )
        .dropna(subset=["order_id", "ts", "status"])
    )
    commit_order = F.struct("ts", "seq")
    return updates.groupBy("order_id").agg(
        F.max_by("status", commit_order).alias("status"),
        F.max("ts").alias("updated_ts"),
        last_non_null("user_id", commit_order).alias("user_id"),
        last_non_null("total", commit_order).alias("total"),
        *(
            F.min(F.when(F.col("status") == milestone, F.col("ts"))).alias(
                f"{milestone}_ts"
            )
            for milestone in MILESTONES
        ),
    )


def start_order_lifecycle(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert order summaries into `table` by `order_id`. A batch writes only affected orders."""

    def process_batch(batch: Batch, orders: DataFrame) -> None:
        table.upsert(orders, batch)

    orders = summarise_orders(parse_valid_changes(messages, "order_info"))
    return start_multi_stream_job(process_batch, checkpoint, interval, orders=orders)
