"""Test that matching on reduced, time-bucketed input agrees with a brute-force event scan."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import build_outcome_row
from tidehouse.operators import matchers

SECONDS = st.integers(0, 6)
WIDTHS = st.integers(1, 50)
ARRIVALS = st.lists(
    st.tuples(st.integers(0, 40), st.sampled_from(["pay", "receipt"])),
    min_size=1,
    max_size=120,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


def build_event_runs(
    arrivals: list[tuple], timeouts: dict[str, int]
) -> list[list[dict]]:
    events = [
        {
            "tx_id": "t",
            "seq": seq,
            "ts": ts,
            "side": side,
            "since": ts,
            "until": ts + timeouts[side],
        }
        for seq, (ts, side) in enumerate(sorted(arrivals))
    ]
    return [
        list(run)
        for _, run in groupby(events, key=lambda event: (event["ts"], event["side"]))
    ]


def run_three_phase_match(
    rule: matchers.MatcherType, rows: Iterable[tuple[int, dict]]
) -> Iterator[dict]:
    rows_by_slot = defaultdict(list)
    for slot, row in rows:
        rows_by_slot[slot].append(row)
    slots = [rows_by_slot[slot] for slot in sorted(rows_by_slot)]
    for slot_rows, initial_state in zip(slots, rule.scan(map(rule.summarise, slots))):
        yield from rule.settle(slot_rows, initial_state)


@HYPOTHESIS_SETTINGS
@given(ARRIVALS, SECONDS | st.just(30), SECONDS, WIDTHS)
def test_latest_event_matcher_needs_only_run_endpoints(arrivals, before, after, width):
    runs = build_event_runs(arrivals, {"pay": after, "receipt": before})
    common_fields = {"pending": None, "reach": max(before, after)}
    endpoints = (
        (event["ts"] // width, event | common_fields)
        for run in runs
        for event in run[:1] + run[1:][-1:]
    )
    actual = [
        build_outcome_row(*outcome.values())
        for outcome in run_three_phase_match(matchers.LatestEventMatcher, endpoints)
    ]
    actual += [
        build_outcome_row("superseded", event) for run in runs for event in run[1:-1]
    ]
    assert Counter(actual) == Counter(
        brute_force.reconcile(sum(runs, []), before, after)
    )


@HYPOTHESIS_SETTINGS
@given(ARRIVALS, SECONDS, WIDTHS)
def test_fifo_matcher_needs_only_run_lengths(arrivals, tolerance, width):
    runs = build_event_runs(arrivals, {"pay": tolerance, "receipt": tolerance})
    width = max(width, tolerance)
    events_by_side = {"pay": [], "receipt": []}
    rows = []
    for run in runs:
        row = run[0] | {
            "count": len(run),
            "first_place": len(events_by_side[run[0]["side"]]),
            "events": run,
        }
        events_by_side[row["side"]] += run
        for slot in {row["since"] // width, row["until"] // width}:
            rows.append((slot, row | {"inherited": slot > row["since"] // width}))
    pairs = [
        (event, events_by_side[brute_force.OPPOSITE_SIDE[run["side"]]][match_index])
        for run in run_three_phase_match(matchers.FifoMatcher, rows)
        for match_index, event in enumerate(
            run["events"][: run["takers"]], run["first_taken"]
        )
    ]
    unmatched = [event for run in runs for event in run if event not in sum(pairs, ())]
    actual = [build_outcome_row("recovered", *pair) for pair in pairs]
    actual += [build_outcome_row(f"open_{event['side']}", event) for event in unmatched]
    assert Counter(actual) == Counter(brute_force.second_pass(sum(runs, []), tolerance))
