"""Command-line interface for running named queries and the core jobs against live feeds."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidehouse.jobs.backfill import (
    DetailTables,
    backfill_facts,
    backfill_logs,
    replay_parked,
)
from tidehouse.jobs.erasure import ROW_KEYS, erase_closed_accounts
from tidehouse.jobs.ingest import ingest_payments
from tidehouse.jobs.upkeep import compact_tables
from tidehouse.operators.payments import DEFAULT_BOUNDS, MAX_OUT_OF_ORDER_S, MatchBounds
from tidehouse.plans.catalogue import discover_queries
from tidehouse.plans.inputs import read_rule_history, read_rule_versions
from tidehouse.session import build_session
from tidehouse.sources.archive import MESSAGE_SCHEMA, read_all_columns, read_table
from tidehouse.sources.csv_files import read_lines
from tidehouse.sources.rule_feeds import read_jdbc_snapshot
from tidehouse.sources.topics import FolderTopics, KafkaTopics, RecordFolder, Topics
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.file_drops import LandedFiles, start_file_ingestion
from tidehouse.streaming.logs import start_log_split
from tidehouse.streaming.payments import start_payment_join
from tidehouse.streaming.reconcile import OutcomeTable, start_reconciliation
from tidehouse.streaming.replica import Replica, start_envelope_replica
from tidehouse.streaming.routing import (
    RoutingSinks,
    start_change_routing,
    start_live_routing,
)
from tidehouse.streaming.topic_archive import TopicArchiver

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]


def _subscribe(spark: SparkSession, args: Namespace, *sources: str) -> list[DataFrame]:
    """Return one stream per source. Folders are read directly; broker topics are archived first."""
    options = dict(args.option)
    if not (args.kafka or args.records):
        return [
            spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(s)
            for s in sources
        ]
    broker = (
        KafkaTopics(spark, args.kafka)
        if args.kafka
        else RecordFolder(spark, args.records)
    )
    topics = dict.fromkeys(sources, args.partitions)
    checkpoint = f"{args.checkpoint}/intake"
    archive = FolderTopics(spark, f"{args.output}/archive")
    archiver = TopicArchiver(broker, topics, args.group, archive, checkpoint, options)
    archiver.drain(args.limit)
    if args.interval:
        archiver.follow(args.interval)
    return [archive.stream(topic) for topic in sources]


def _read_payment_streams(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    tables = LandedFiles(spark, f"{args.output}/files")
    ingestion_query = start_file_ingestion(
        args.orders,
        args.receipts,
        tables,
        f"{args.checkpoint}/intake",
        options=dict(args.option),
        interval=args.interval,
    )
    if not args.interval:
        ingestion_query.awaitTermination()
    return tables.streams()


def _topics(spark: SparkSession, args: Namespace) -> Topics:
    if not args.kafka:
        return FolderTopics(spark, f"{args.output}/topics")
    kafka_options = {
        key: value for key, value in args.option if key.startswith("kafka.")
    }
    return KafkaTopics(spark, args.kafka, **kafka_options)


def _get_dimension_store(spark: SparkSession, args: Namespace) -> DimensionStore:
    return DimensionStore(spark, f"{args.output}/dimensions")


def _get_quarantine_table(spark: SparkSession, args: Namespace) -> AppendTable:
    return AppendTable(spark, f"{args.output}/quarantine")


def _format_query_list() -> str:
    queries = sorted(discover_queries().items())
    return "\n".join(
        f"{name:30}{inspect.getdoc(query).splitlines()[0]}" for name, query in queries
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over an archive."""
    result = discover_queries()[args.name](spark, args.archive)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _archive_topic(spark: SparkSession, args: Namespace) -> None:
    """Archive a broker topic with a deterministic replay order."""
    if not (args.kafka or args.records):
        raise SystemExit("archive-topic needs --kafka or --records")
    _subscribe(spark, args, args.source)


def _split_logs(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream behaviour logs to the start, page and display topics."""
    return start_log_split(
        *_subscribe(spark, args, args.source),
        _topics(spark, args),
        _get_quarantine_table(spark, args),
        args.checkpoint,
        zone=args.zone,
        interval=args.interval,
    )


def _route_changes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream database changes to fact topics and dimension tables."""
    if args.rule_database and not args.rule_topic:
        raise SystemExit("--rule-database needs --rule-topic")
    sinks = RoutingSinks(
        _topics(spark, args),
        _get_dimension_store(spark, args),
        _get_quarantine_table(spark, args),
        VersionedTable(spark, f"{args.output}/rejected_rules"),
        args.apply_deletes,
    )
    sinks.store.seed(
        {name: read_table(spark, args.archive, name) for name in args.seed}
    )
    if not args.rule_topic:
        [changes] = _subscribe(spark, args, args.source)
        load_rules = partial(read_rule_history, spark, args.archive)
        return start_change_routing(
            changes, load_rules, sinks, args.checkpoint, interval=args.interval
        )
    if args.rule_database:
        snapshot = read_jdbc_snapshot(
            spark, *args.rule_database, f"{args.checkpoint}/database_rules"
        )
    else:
        snapshot = read_table(spark, args.archive, "route_rules")
    return start_live_routing(
        *_subscribe(spark, args, args.source, args.rule_topic),
        snapshot,
        sinks,
        VersionedTable(spark, f"{args.output}/rule_ledger"),
        args.checkpoint,
        interval=args.interval,
    )


def _replicate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream CDC envelopes to a topic of unwrapped changes and to a replica."""
    return start_envelope_replica(
        *_subscribe(spark, args, args.source),
        _topics(spark, args),
        Replica(spark, f"{args.output}/replica"),
        _get_quarantine_table(spark, args),
        args.checkpoint,
        interval=args.interval,
    )


def _land_files(spark: SparkSession, args: Namespace) -> None:
    """Stream order and receipt files into numbered lines and track the ingested files."""
    _read_payment_streams(spark, args)


def _join_payments(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Interval-join order and receipt file streams, writing all pairs within the time bounds."""
    return start_payment_join(
        *_read_payment_streams(spark, args),
        AppendTable(spark, f"{args.output}/pairs"),
        _get_quarantine_table(spark, args),
        args.checkpoint,
        bounds=MatchBounds(args.before, args.after),
        disorder_s=args.disorder,
        interval=args.interval,
    )


def _reconcile_payments(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Reconcile order and receipt file streams one-to-one and write the outcomes to a table."""
    return start_reconciliation(
        *_read_payment_streams(spark, args),
        OutcomeTable(spark, f"{args.output}/outcomes"),
        _get_quarantine_table(spark, args),
        args.checkpoint,
        bounds=MatchBounds(args.before, args.after),
        interval=args.interval,
    )


def _ingest_payments(spark: SparkSession, args: Namespace) -> None:
    """Load order and receipt files into typed tables and quarantine invalid lines."""
    ingest_payments(
        read_lines(spark, args.orders), read_lines(spark, args.receipts), args.output
    )


def _backfill_logs(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the log detail tables from an archive, for all or selected days."""
    backfill_logs(
        read_table(spark, args.archive, "app_logs"),
        DetailTables(spark, f"{args.output}/details"),
        VersionedTable(spark, f"{args.output}/invalid_logs"),
        zone=args.zone,
        days=args.days,
    )


def _backfill_facts(spark: SparkSession, args: Namespace) -> None:
    """Republish the fact topics from an archive using the current rules."""
    changes = read_table(spark, args.archive, "db_changes")
    backfill_facts(
        changes, read_rule_versions(spark, args.archive), _topics(spark, args)
    )


def _replay_changes(spark: SparkSession, args: Namespace) -> None:
    """Replay archived changes that had no usable rule on arrival but have one now."""
    replay_parked(
        read_table(spark, args.archive, "db_changes"),
        read_rule_versions(spark, args.archive),
        f"{args.output}/parked",
        _topics(spark, args),
        _get_dimension_store(spark, args),
        apply_deletes=args.apply_deletes,
    )


def _erase_users(spark: SparkSession, args: Namespace) -> None:
    """Copy an archive's feeds and user dimension, excluding rows owned by closed accounts."""
    tables = {name: read_all_columns(spark, args.archive, name) for name in ROW_KEYS}
    erase_closed_accounts(tables, args.output)


def _compact_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact the tables under a folder and print their obsolete data folders."""
    for table in compact_tables(spark, args.folder, args.min_layers).toLocalIterator():
        for folder in table.obsolete_folders:
            print(folder)


def _parse_key_value(setting: str) -> tuple[str, str]:
    key, value = setting.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    output, stream, kafka, topic, files, bounds, zone, archive, deletes, options = (
        ArgumentParser(add_help=False) for _ in range(10)
    )
    output.add_argument("--output", required=True, help="folder for the job's tables")
    stream.add_argument(
        "--checkpoint", required=True, help="folder from which the job resumes"
    )
    stream.add_argument(
        "--interval", help='such as "30 seconds"; without it, catch up and stop'
    )
    options.add_argument(
        "--option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="passed on to Spark's Kafka or file source",
    )
    kafka.add_argument(
        "--kafka", metavar="SERVERS", help="read and publish on this cluster"
    )
    topic.add_argument(
        "source", help="folder of Parquet messages, or with a broker a topic"
    )
    topic.add_argument(
        "--records", metavar="FOLDER", help="exported records, in place of --kafka"
    )
    topic.add_argument(
        "--group", default="tidehouse", help="the consumer group on the broker"
    )
    topic.add_argument(
        "--limit", type=int, help="offsets, or record files, per batch of a backlog"
    )
    topic.add_argument(
        "--partitions", type=int, default=1, help="how many a topic has at least"
    )
    files.add_argument("orders", help="order CSV file, or folder of such files")
    files.add_argument("receipts", help="receipt CSV file, or folder of such files")
    archive.add_argument(
        "archive", help="folder with one Parquet table per feed and dimension"
    )
    deletes.add_argument(
        "--apply-deletes", action="store_true", help="let deletes remove rows"
    )
    bounds.add_argument(
        "--before", type=int, default=DEFAULT_BOUNDS.before, metavar="SECONDS"
    )
    bounds.add_argument(
        "--after", type=int, default=DEFAULT_BOUNDS.after, metavar="SECONDS"
    )
    zone.add_argument(
        "--zone", default="UTC", help="the time zone in which days are counted"
    )

    parser = ArgumentParser(prog="tidehouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = commands.add_parser(name, help=handler.__doc__, parents=parents)
        command.set_defaults(run=handler)
        return command

    commands.add_parser("list", help="List the named queries.")
    query = add_command("query", _run_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "archive", help="folder with one Parquet table per feed and dimension"
    )
    query.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    topic_args = (topic, kafka, options, output, stream)
    file_args = (files, options, output, stream)
    add_command("archive-topic", _archive_topic, *topic_args)
    add_command("split-logs", _split_logs, *topic_args, zone)
    add_command("replicate", _replicate, *topic_args)
    routing = add_command(
        "route-changes", _route_changes, *topic_args, archive, deletes
    )
    routing.add_argument(
        "--seed", nargs="+", default=[], help="archived dimensions to start from"
    )
    routing.add_argument(
        "--rule-topic", help="rule envelopes, in place of the archived ones"
    )
    routing.add_argument(
        "--rule-database",
        nargs=2,
        metavar=("URL", "TABLE"),
        help="take the snapshot over JDBC",
    )
    add_command("land-files", _land_files, *file_args)
    join = add_command("join-payments", _join_payments, *file_args, bounds)
    join.add_argument(
        "--disorder", type=int, default=MAX_OUT_OF_ORDER_S, metavar="SECONDS"
    )
    add_command("reconcile-payments", _reconcile_payments, *file_args, bounds)
    add_command("ingest-payments", _ingest_payments, files, output)
    backfill = add_command("backfill-logs", _backfill_logs, archive, output, zone)
    backfill.add_argument(
        "--days", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    add_command("backfill-facts", _backfill_facts, archive, output, kafka, options)
    add_command(
        "replay-changes", _replay_changes, archive, output, kafka, options, deletes
    )
    add_command("erase-users", _erase_users, archive, output)
    compaction = add_command("compact-tables", _compact_tables)
    compaction.add_argument("folder", help="a job's output or checkpoint folder")
    compaction.add_argument(
        "--min-layers", type=int, default=8, help="leave parts with fewer alone"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_query_list())
        return
    logging.basicConfig()
    logging.getLogger("tidehouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    job_query = args.run(spark, args)
    # A live job and its ingestion are separate streaming queries; exit when either terminates.
    queries = spark.streams.active if getattr(args, "interval", None) else []
    queries += [job_query] if job_query else []
    while queries and not any(query.awaitTermination(1) for query in queries):
        pass
