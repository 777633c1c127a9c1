"""Test helpers for building small archives and comparing results."""

import json
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tidehouse.operators.rules import build_rule_history
from tidehouse.plans.catalogue import expand_cte_includes
from tidehouse.sources.archive import RULE_FIELDS

START = datetime(2025, 3, 12, tzinfo=timezone.utc)
START_S = int(START.timestamp())
START_MS = START_S * 1000


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


_SEQ_FIELD = ("seq", pa.int64())
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RULE_TYPE = pa.struct(_string_fields(*RULE_FIELDS))
SCHEMAS = {
    "app_logs": [
        _SEQ_FIELD,
        ("arrived_at", _TIMESTAMP_TYPE),
        *_string_fields("msg_key", "payload"),
    ],
    "db_changes": [
        _SEQ_FIELD,
        ("arrived_at", _TIMESTAMP_TYPE),
        *_string_fields("payload"),
    ],
    "order_log": [_SEQ_FIELD, *_string_fields("line")],
    "receipt_log": [_SEQ_FIELD, *_string_fields("line")],
    "route_rules": [_SEQ_FIELD, *_string_fields(*RULE_FIELDS)],
    "rule_changes": [
        _SEQ_FIELD,
        ("committed_at", _TIMESTAMP_TYPE),
        ("op", pa.string()),
        ("origin", pa.struct(_string_fields("db", "tbl"))),
        ("before_rule", _RULE_TYPE),
        ("after_rule", _RULE_TYPE),
    ],
    "dim_user": _string_fields("id", "nick", "email", "tier", "area_id"),
    "dim_sku": _string_fields(
        "id", "title", "brand", "model", "colour", "category_id", "price"
    ),
    "dim_category": _string_fields("id", "title", "parent_id"),
    "dim_area": _string_fields("id", "province", "city"),
}


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def create_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_archive(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet archive, creating an empty table for each one not provided."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def messages(*payloads: dict | str | None, first: int = 1) -> list[dict]:
    """Build topic rows numbered from `first`; message n arrives n seconds after `START`."""
    return [
        {
            "seq": seq,
            "arrived_at": START + timedelta(seconds=seq),
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for seq, payload in enumerate(payloads, first)
    ]


def lines(*texts: str, first: int = 1) -> list[dict]:
    return [{"seq": seq, "line": line} for seq, line in enumerate(texts, first)]


def deliver(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    source_dir = folder / f"{name}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(name, rows), source_dir / "_draft")
    (source_dir / "_draft").rename(
        source_dir / f"part-{len(list(source_dir.iterdir())):04d}.parquet"
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(expand_cte_includes(statement)).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(f"{value:.11g}") if isinstance(value, float) else value


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row.values())) for row in arrow_table.to_pylist()
    ]


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that `result` has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_tuples(result))
    expected_counts = Counter(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    assert result.columns == expected.column_names
    assert_rows(result, collect_tuples(expected))


def log(
    mid: object = "d", is_new: object = "0", ts: object = START_MS, **fields
) -> dict:
    return {"common": {"mid": mid, "is_new": is_new}, "ts": ts, **fields}


def change(source: object, kind: object, **row) -> dict:
    return {"table": source, "type": kind, "data": row}


def rule(*values: str | None) -> dict:
    """Build a rule from values in `RULE_FIELDS` order; trailing fields may be omitted."""
    return dict(zip(RULE_FIELDS, values))


def rule_change(
    offset_s: int, op: str, before: dict | None, after: dict | None
) -> dict:
    committed_at = START + timedelta(seconds=offset_s)
    images = {"before_rule": before, "after_rule": after}
    return {"seq": offset_s, "committed_at": committed_at, "op": op, **images}


def history(
    spark: SparkSession, rules: list[dict], changes: Iterable[dict] = ()
) -> DataFrame:
    snapshot_df = create_df(
        spark, "route_rules", ({"seq": seq, **row} for seq, row in enumerate(rules))
    )
    return build_rule_history(snapshot_df, create_df(spark, "rule_changes", changes))


def capture_writes(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Return a list that captures every DataFrame subsequently written as Parquet."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **options) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return written_dfs


def count_shuffles_with_column(column: str, dfs: Iterable[DataFrame]) -> int:
    """Count the shuffles in the physical plans of `dfs` whose input includes `column`."""
    with redirect_stdout(StringIO()) as explain_output:
        for df in dfs:
            df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_output.getvalue()
    )
    return sum(column in re.findall(r"(\w+)#", columns) for columns in shuffle_inputs)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]
