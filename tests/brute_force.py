"""Row-by-row reference implementations of jobs whose results can't be expressed in SQL."""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from tests.support import run_sql

OPPOSITE_SIDE = {"pay": "receipt", "receipt": "pay"}


def parse_json_object(payload: str | None) -> dict | None:
    try:
        value = json.loads(payload, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def text(node: object, *path: str) -> str | None:
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    if isinstance(node, Decimal):
        return f"{node.normalize():f}"
    return (
        node
        if isinstance(node, str | None)
        else json.dumps(node, separators=(",", ":"))
    )


def drop_null_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not None}


def read_topic_rows(data_dir: str, topic: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{topic}.parquet").sort_by("seq").to_pylist()


def split_logs(data_dir: str) -> dict[tuple[str, int, int], dict]:
    """Return all messages for the three log topics, keyed by (topic, seq, position)."""
    first_visit_days, messages = {}, {}
    for row in read_topic_rows(data_dir, "app_logs"):
        log = parse_json_object(row["payload"])
        device_id = text(log, "common", "mid")
        timestamp = text(log, "ts") or ""
        if device_id is None:
            continue
        if text(log, "common", "is_new") == "1":
            if not re.fullmatch("[0-9]{1,13}", timestamp):
                continue
            day = int(timestamp) // 86_400_000
            if first_visit_days.setdefault(device_id, day) != day:
                log["common"]["is_new"] = "0"
        is_start = isinstance(log.get("start"), dict)
        topic = "dwd_start_log" if is_start else "dwd_page_log"
        messages[topic, row["seq"], 0] = drop_null_fields(log)
        displays = log.get("displays")
        if (
            is_start
            or not isinstance(log.get("page"), dict)
            or not isinstance(displays, list)
        ):
            continue
        for pos, display in enumerate(displays, start=1):
            if isinstance(display, dict):
                enriched = display | {"page_id": text(log, "page", "page_id")}
                messages["dwd_display_log", row["seq"], pos] = drop_null_fields(
                    enriched
                )
    return messages


def payment_events(data_dir: str) -> list[dict]:
    return run_sql(
        "WITH {{payments}} SELECT * FROM payment_events", data_dir
    ).to_pylist()


def build_outcome_row(status: str, *events: dict) -> tuple:
    events_by_side = defaultdict(dict, {event["side"]: event for event in events})
    pay = [events_by_side["pay"].get(name) for name in ("seq", "user_id", "ts")]
    receipt = [events_by_side["receipt"].get(name) for name in ("seq", "channel", "ts")]
    return (status, events[0]["tx_id"], *pay, *receipt)


def _group_by_transaction(events: Iterable[dict]) -> Iterable[list[dict]]:
    grouped = defaultdict(list)
    for event in sorted(
        events, key=lambda event: (event["ts"], event["side"], event["seq"])
    ):
        grouped[event["tx_id"]].append(event)
    return grouped.values()


def reconcile(
    events: Iterable[dict], before: int = 3, after: int = 5
) -> Iterator[tuple]:
    for transaction in _group_by_transaction(events):
        pending, deadlines = [], set()
        for event in transaction:
            expired = {deadline for deadline in deadlines if deadline < event["ts"]}
            deadlines -= expired
            if expired and pending:
                yield build_outcome_row(
                    f"unmatched_{pending[0]['side']}", pending.pop()
                )
            if pending and pending[0]["side"] != event["side"]:
                yield build_outcome_row("matched", pending.pop(), event)
            else:
                yield from (
                    build_outcome_row("superseded", previous) for previous in pending
                )
                pending = [event]
                deadlines.add(
                    event["ts"] + (after if event["side"] == "pay" else before)
                )
        yield from (
            build_outcome_row(f"unmatched_{event['side']}", event) for event in pending
        )


def second_pass(events: Iterable[dict], allowance: int = 3600) -> Iterator[tuple]:
    for transaction in _group_by_transaction(events):
        unmatched = []
        for event in transaction:
            candidates = [
                earlier
                for earlier in unmatched
                if earlier["side"] != event["side"]
                and event["ts"] - earlier["ts"] <= allowance
            ]
            if candidates:
                unmatched.remove(candidates[0])
                yield build_outcome_row("recovered", candidates[0], event)
            else:
                unmatched.append(event)
        yield from (
            build_outcome_row(f"open_{event['side']}", event) for event in unmatched
        )


def match_fifo(events: Iterable[dict]) -> Iterator[tuple]:
    """Match each event to its oldest pending counterpart, with no timeouts."""
    pending = defaultdict(list)
    for event in sorted(events, key=lambda event: event["seq"]):
        if queue := pending[OPPOSITE_SIDE[event["side"]], event["tx_id"]]:
            yield build_outcome_row("matched", queue.pop(0), event)
        else:
            pending[event["side"], event["tx_id"]].append(event)
    for (side, _), queue in pending.items():
        yield from (build_outcome_row(f"unmatched_{side}", event) for event in queue)


def payment_events(data_dir: str) -> list[dict]:
    return run_sql("WITH {{payments}} FROM payment_events", data_dir).to_pylist()


def components(edges: Iterable[tuple]) -> dict[object, frozenset]:
    """Map each node to its connected component."""
    groups = {}
    for left, right in edges:
        merged = groups.get(left, frozenset([left])) | groups.get(
            right, frozenset([right])
        )
        groups |= dict.fromkeys(merged, merged)
    return groups


def page_rank(nodes: list, weights: dict[tuple, int], damping: float = 0.85) -> dict:
    """Compute exact PageRank by solving the linear system for the stationary distribution."""
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes, np.linalg.solve(np.eye(len(nodes)) - damping * transitions, teleport)
        )
    )
