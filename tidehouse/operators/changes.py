"""The business database's CDC feed: parsing, insert deduplication, compaction and gap detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import MONEY_TOTAL_TYPE
from tidehouse.functions.documents import (
    is_object,
    get_string_map,
    prefilter_by_keywords,
    text,
    with_document,
)
from tidehouse.functions.texts import (
    as_count,
    as_money,
    as_seconds,
    digest,
    null_if_empty,
)
from tidehouse.operators.joins import skew_join
from tidehouse.operators.sequences import first_per_key, greatest_before, with_running
from tidehouse.storage.scratch import materialize

CHANGE_FEED = "db_changes"
ROW_KEY = ("source_table", "record_id")

# Any character except Unicode whitespace; the three no-break spaces count as visible.
_VISIBLE_CHARACTER = r"[\P{IsWhite_Space}\x{A0}\x{2007}\x{202F}]"


def parse_changes(messages: DataFrame) -> DataFrame:
    """Parse change messages into typed columns, setting `reason` on invalid messages.

    Rows from an initial load arrive as `bootstrap-insert`; their `operation` is set to `insert`.
    """
    change_type = text("type")
    parsed = with_document(messages).withColumns(
        {
            "source_table": text("table"),
            "operation": F.when(change_type == "bootstrap-insert", "insert").otherwise(
                change_type
            ),
            "ts": as_seconds(text("ts")),
            "record_id": null_if_empty(text("data.id")),
        }
    )
    has_required_fields = F.col("source_table").rlike(_VISIBLE_CHARACTER) & is_object(
        "data"
    )
    reason = (
        F.when(F.col("doc").isNull(), "not_object")
        .when(has_required_fields, None)
        .otherwise("filtered")
    )
    return parsed.withColumn("reason", reason)


def parse_valid_changes(messages: DataFrame, *tables: str) -> DataFrame:
    """Return parsed changes that have a table name and row data, filtered to `tables` if given."""
    if not tables:
        return parse_changes(messages).filter(F.col("reason").isNull())
    return parse_valid_changes(prefilter_by_keywords(messages, *tables)).filter(
        F.col("source_table").isin(*tables)
    )


def is_row_change() -> Column:
    """Whether a valid change inserts, updates or deletes a row that has an id."""
    return (
        F.col("operation").isin("insert", "update", "delete")
        & F.col("record_id").isNotNull()
    )


def is_insert() -> Column:
    """Whether a valid change inserts a row that has an id."""
    return (F.col("operation") == "insert") & F.col("record_id").isNotNull()


def data(name: str) -> Column:
    """Extract a field of the changed row as a string."""
    return text(f"data.{name}").alias(name)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Compute an order line's amount from quantity and price strings; null if either is invalid."""
    return (as_count(quantity) * as_money(unit_price)).cast(MONEY_TOTAL_TYPE)


def records(changes: DataFrame, *fields: str | Column) -> DataFrame:
    """Return the first insert of each source row, ignoring redeliveries, updates and deletes.

    The result has `source_table`, `record_id`, `seq`, `ts` and `fields`. A string in `fields`
    selects the data field with that name.
    """
    columns = [data(field) if isinstance(field, str) else field for field in fields]
    inserts = changes.filter(is_insert()).select(*ROW_KEY, "seq", "ts", *columns)
    return first_per_key(inserts, ROW_KEY)


def compact(changes: DataFrame) -> DataFrame:
    """Return the latest change for each source row, by commit time and then arrival order."""
    change = F.struct("seq", "operation", F.col("ts").alias("commit_ts"), "payload")
    return (
        changes.filter(is_row_change())
        .groupBy(*ROW_KEY)
        .agg(
            F.max_by(change, F.struct("ts", "seq")).alias("last"),
            F.count("*").alias("changes"),
        )
        .select(
            *ROW_KEY,
            "last.seq",
            "last.operation",
            "last.commit_ts",
            "changes",
            "last.payload",
        )
    )


def find_gaps(changes: DataFrame) -> DataFrame:
    """Find fields whose old value in an update differs from their previous value in the feed."""
    images = changes.filter(is_row_change()).select(
        digest("payload").alias("digest"),
        *ROW_KEY,
        "seq",
        get_string_map("data").alias("new"),
        F.when(F.col("operation") == "update", get_string_map("old")).alias("old"),
    )
    deduplicated = materialize(first_per_key(images, ["digest"]).drop("digest"))
    updated_fields = materialize(
        deduplicated.select(
            "source_table", F.explode(F.map_keys("old")).alias("field")
        ).distinct()
    )

    field = F.col("field")
    field_names = F.array_union(
        F.map_keys("new"), F.coalesce(F.map_keys("old"), F.array())
    )
    new_value = F.struct("seq", F.try_element_at("new", field).alias("text"))
    field_events = deduplicated.withColumn("field", F.explode(field_names)).select(
        *ROW_KEY,
        "field",
        "seq",
        F.when(F.map_contains_key("new", field), new_value).alias("said"),
        F.map_contains_key("old", field).alias("replaces"),
        F.try_element_at("old", field).alias("old_text"),
    )
    events_to_check = skew_join(
        field_events, updated_fields, ["source_table", "field"], "left_semi"
    )
    return (
        with_running(
            events_to_check,
            [*ROW_KEY, "field"],
            ["seq"],
            prior=greatest_before(F.col("said")),
        )
        .filter(F.col("replaces") & F.col("prior").isNotNull())
        .filter(~F.col("prior.text").eqNullSafe(F.col("old_text")))
        .select(
            "seq",
            "field",
            *ROW_KEY,
            F.col("prior.seq").alias("prior_seq"),
            F.col("prior.text").alias("prior_text"),
            "old_text",
        )
    )
