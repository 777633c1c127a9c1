"""Flatten Debezium CDC envelopes into records of database, table, change type and row data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.functions.documents import to_json, typed, with_document
from tidehouse.functions.times import SECOND_MS
from tidehouse.operators.joins import union_by_name
from tidehouse.sources.archive import RULE_FIELDS


def parse_cdc_envelopes(
    messages: DataFrame, row_type: str = "map<string, variant>"
) -> DataFrame:
    """Parse `op`, `source`, `before` and `after` from JSON, with or without its schema wrapper.

    `broken` is true if the payload is not a JSON object.
    """
    envelope_schema = (
        "struct<op string, source struct<db string, table string, ts_ms bigint, ts_us bigint>, "
        f"before {row_type}, after {row_type}>"
    )
    # Looking up a missing path is much more expensive than reading a null struct field.
    wrapped_payload = typed("", "struct<payload variant>")["payload"]
    envelope = F.nvl2(
        wrapped_payload, typed("payload", envelope_schema), typed("", envelope_schema)
    )
    # The generator blocks predicate pushdown, so filters don't re-parse the envelope for each field.
    parsed = with_document(messages).withColumn(
        "envelope", F.explode_outer(F.array(envelope))
    )
    return parsed.select(
        *messages.columns, "envelope.*", F.col("doc").isNull().alias("broken")
    )


def _classify_envelopes(
    envelopes: DataFrame, before: Column, after: Column
) -> DataFrame:
    """Add `change_type` and the row `image`, or a rejection `reason` if there is no image.

    The ops are c (create), r (snapshot read), u (update) and d (delete).
    """
    op = F.col("op")
    operation = (
        F.when(op.isin("c", "r"), "insert")
        .when(op == "u", "update")
        .when(op == "d", "delete")
    )
    image = F.when(op == "d", before).when(operation.isNotNull(), after)
    reason = F.when(operation.isNull(), "unknown_op").when(image.isNull(), "no_image")
    change_type = F.when(reason.isNull(), operation).otherwise("rejected")
    return envelopes.withColumns(
        {"change_type": change_type, "image": image, "reason": reason}
    )


def to_changes(messages: DataFrame) -> DataFrame:
    """Convert envelopes from any source table to the change format that the routing job reads.

    An invalid envelope gets a `reason` instead of a payload. `raw` holds the original message.
    """
    change = F.struct(
        F.col("source.db").alias("database"),
        "source.table",
        F.col("change_type").alias("type"),
        F.floor(F.col("source.ts_ms") / SECOND_MS).alias("ts"),
        F.col("image").alias("data"),
        F.when(F.col("op") == "u", F.col("before")).alias("old"),
    )
    payload = F.when(F.col("reason").isNull(), to_json(change)).alias("payload")
    envelopes = _classify_envelopes(
        parse_cdc_envelopes(messages), F.col("before"), F.col("after")
    )
    reason = F.when(F.col("broken"), "not_object").otherwise(F.col("reason"))
    envelopes = envelopes.withColumn("reason", reason)
    return envelopes.select(
        "seq", "arrived_at", payload, "reason", F.col("payload").alias("raw")
    )


def normalize_rule_feed(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the rule table's snapshot and changes into a feed of origin, `change_type` and `image`."""
    snapshot_rows = snapshot.select(
        F.lit("snapshot").alias("phase"),
        "seq",
        F.lit("insert").alias("change_type"),
        F.struct(*RULE_FIELDS).alias("image"),
    )
    change_rows = _classify_envelopes(
        changes.distinct(), F.col("before_rule"), F.col("after_rule")
    ).select(
        F.lit("change").alias("phase"),
        F.col("origin.db").alias("db_name"),
        F.col("origin.tbl").alias("table_name"),
        *("seq", "change_type", "image", "reason"),
        F.to_json(F.struct(*changes.columns)).alias("raw"),
    )
    return union_by_name(snapshot_rows, change_rows)
