"""Parse behaviour logs, repair new-visitor flags and route to the start, page and display topics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidehouse.functions.documents import (
    UNICODE_ESCAPE,
    elements,
    is_object,
    get_variant_map,
    prefilter_by_keywords,
    text,
    to_json,
    to_message,
    with_document,
    with_map_entry,
)
from tidehouse.functions.json_numbers import restore_text_numbers, with_exact_numbers
from tidehouse.functions.texts import as_count, as_millis
from tidehouse.functions.times import MINUTE_MS, date_from_millis
from tidehouse.operators.follow_ups import FollowUp
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.storage.scratch import materialize

LOG_FEED = "app_logs"
START_TOPIC = "dwd_start_log"
PAGE_TOPIC = "dwd_page_log"
DISPLAY_TOPIC = "dwd_display_log"

SESSION_GAP_MS = 30 * MINUTE_MS
CLICK = FollowUp(["mid", "item"], earliest=1, latest=5 * MINUTE_MS)

_COMMON_FIELDS = ("mid", "is_new", "uid", "area", "channel", "os", "version")
_PAGE_FIELDS = ("page_id", "last_page_id", "item", "keyword")
_FLAG_MEMBER = r'"is_new"\s*:\s*[^\s,}]+'


def is_flagged_new() -> Column:
    """Whether a log is flagged as coming from a new visitor."""
    return F.col("is_new").eqNullSafe("1")


def parse_logs(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse log messages into typed columns, setting `reason` on invalid messages.

    `mid` is the device id, and `day` is the date of the device's timestamp in time zone `zone`.
    """
    parsed = with_document(messages).withColumns(
        {
            **{name: text(f"common.{name}") for name in _COMMON_FIELDS},
            **{name: text(f"page.{name}") for name in _PAGE_FIELDS},
            "ts": as_millis(text("ts")),
            "stay_ms": as_count(text("page.stay_ms")),
            "is_start": is_object("start"),
            "displays": elements("displays", "struct<item string, kind string>"),
        }
    )
    reason = (
        F.when(F.col("doc").isNull(), "not_object")
        .when(F.col("mid").isNull(), "no_mid")
        .when(is_flagged_new() & F.col("ts").isNull(), "claim_without_ts")
    )
    return parsed.withColumns(
        {"day": date_from_millis(F.col("ts"), zone), "reason": reason}
    )


def parse_valid_logs(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return parsed logs that have a device id and, if flagged as new, a timestamp."""
    return parse_logs(messages, zone).filter(F.col("reason").isNull())


def is_page_view() -> Column:
    """Whether a log has a page id and a timestamp and is not an app launch."""
    return ~F.col("is_start") & F.col("page_id").isNotNull() & F.col("ts").isNotNull()


def is_detail_view() -> Column:
    """Whether a page view is of a product detail page."""
    return (F.col("page_id") == "detail") & F.col("item").isNotNull()


def page_views(messages: DataFrame) -> DataFrame:
    return parse_logs(messages).filter(is_page_view() & F.col("mid").isNotNull())


def detail_views(messages: DataFrame) -> DataFrame:
    return page_views(prefilter_by_keywords(messages, "detail")).filter(
        is_detail_view()
    )


def impressions(views: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode display objects into rows of `pos` (1-based), `item`, `kind` and `passthrough_columns`."""
    exploded = views.select(
        *passthrough_columns, F.posexplode_outer("displays").alias("index", "shown")
    )
    return exploded.filter(F.col("shown").isNotNull()).select(
        *passthrough_columns,
        (F.col("index") + 1).alias("pos"),
        *(
            restore_text_numbers(F.col("shown")[name]).alias(name)
            for name in ("item", "kind")
        ),
    )


def impressions_with_clicks(views: DataFrame) -> DataFrame:
    """Return impressions, marked `clicked` if the device viewed the product within five minutes."""
    projected_views = materialize(
        views.select("seq", "mid", "ts", "page_id", "item", "displays")
    )
    impression_rows = impressions(projected_views, "seq", "mid", "ts", "page_id")
    return CLICK.mark(
        impression_rows,
        CLICK.slots(projected_views.filter(is_detail_view())),
        "clicked",
    )


def first_claim_day() -> Column:
    """Aggregate to the day of the first log flagged as new, by arrival order, not event time."""
    return F.min_by("day", F.when(is_flagged_new(), F.col("seq")))


def get_first_visit_days(logs: DataFrame) -> DataFrame:
    """Return each device's `first_day`, null if never flagged as new. Also supports streaming input."""
    return logs.groupBy("mid").agg(first_claim_day().alias("first_day"))


def with_first_day(daily_logs: DataFrame) -> DataFrame:
    """Add `first_day` to logs aggregated by device, day and flag, with their minimum `seq`.

    A window is safe here because no device has more of these rows than the resulting report does.
    """
    return daily_logs.withColumn(
        "first_day", first_claim_day().over(Window.partitionBy("mid"))
    )


def is_falsely_flagged_new() -> Column:
    return is_flagged_new() & (F.col("day") != F.col("first_day"))


def repaired_flag() -> Column:
    return F.when(is_falsely_flagged_new(), "0").otherwise(F.col("is_new"))


def repair_flags(logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Reset new-visitor flags set outside the device's `first_day` to "0" and mark them `cleared`."""
    return skew_join(logs, devices, ["mid"]).withColumns(
        {"is_new": repaired_flag(), "cleared": is_falsely_flagged_new()}
    )


def repair_split_logs(
    flagged_logs: DataFrame, unflagged_logs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Apply `repair_flags` to logs already split by flag, so only flagged logs need the join."""
    return union_by_name(
        repair_flags(flagged_logs, devices),
        unflagged_logs.withColumn("cleared", F.lit(False)),
    )


def log_rejects(logs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the invalid logs and displays to quarantine from the output of `with_messages`."""
    rejected_log = F.array(F.struct(F.col("raw").alias("payload"), "reason"))
    exploded = logs.select(
        "seq",
        *passthrough_columns,
        F.inline(F.nvl2("reason", rejected_log, "display_messages")),
    )
    return exploded.filter(F.col("reason").isNotNull()).select(
        F.lit(LOG_FEED).alias("feed"),
        "seq",
        "reason",
        F.col("payload").alias("raw"),
        *passthrough_columns,
    )


def with_messages(logs: DataFrame) -> DataFrame:
    """Add each log's JSON output as `message` and `display_messages`.

    Messages omit top-level nulls. A payload that doesn't contain "null" passes through unchanged,
    which is much cheaper than re-serialising it. Each display is enriched with the page id. An
    invalid display gets a `reason` and keeps its own JSON as the payload.
    """
    payload = F.col("payload")
    message = F.when(
        payload.contains("null"), to_message(get_variant_map(""))
    ).otherwise(payload)

    def build_display_message(display: Column) -> Column:
        def reject(reason: str) -> Column:
            return F.struct(
                to_json(display).alias("payload"), F.lit(reason).alias("reason")
            )

        enriched = with_map_entry(
            get_variant_map("", display), "page_id", F.col("page_id").cast("variant")
        )
        return (
            F.when(~is_object("", display), reject("display_not_object"))
            .when(~is_object("page"), reject("display_without_page"))
            .otherwise(
                F.struct(
                    to_message(enriched).alias("payload"), F.lit(None).alias("reason")
                )
            )
        )

    displays = F.when(
        ~F.col("is_start"), F.transform(elements("displays"), build_display_message)
    )
    return logs.withColumns({"message": message, "display_messages": displays})


def repaired_message() -> Column:
    """Return `message` with `is_new` repaired, by regex if unambiguous or else by rebuilding the JSON."""
    message = F.col("message")
    is_unambiguous = ~message.like("%is_new%is_new%") & ~message.contains(
        UNICODE_ESCAPE
    )
    doc = F.parse_json(with_exact_numbers(message))
    common = with_map_entry(
        get_variant_map("common", doc), "is_new", F.lit("0").cast("variant")
    )
    rebuilt_json = to_json(
        with_map_entry(get_variant_map("", doc), "common", F.to_variant_object(common))
    )
    patched_json = F.regexp_replace(message, _FLAG_MEMBER, '"is_new":"0"')
    return (
        F.when(~F.col("cleared"), message)
        .when(is_unambiguous, patched_json)
        .otherwise(rebuilt_json)
    )


def split_logs(logs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode repaired logs into one row per message: `topic`, `seq`, `pos`, `payload` and `reason`.

    Each full log is routed to the start or page topic with `pos` 0. Each display in a page log is
    routed to the display topic with its 1-based position. `passthrough_columns` are preserved.
    """
    log_message = F.struct(
        repaired_message().alias("payload"), F.lit(None).alias("reason")
    )
    messages = F.concat(F.array(log_message), F.coalesce("display_messages", F.array()))
    topic = (
        F.when(F.col("pos") > 0, DISPLAY_TOPIC)
        .when(F.col("is_start"), START_TOPIC)
        .otherwise(PAGE_TOPIC)
    )
    return logs.select("*", F.posexplode(messages).alias("pos", "part")).select(
        topic.alias("topic"),
        "seq",
        "pos",
        "part.payload",
        "part.reason",
        *passthrough_columns,
    )
