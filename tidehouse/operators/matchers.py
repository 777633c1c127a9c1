"""The two matching rules that depend on the order of a transaction's events.

Events are bucketed into time slots, with only a small state carried between slots. Each rule
therefore runs in three phases: `summarise` computes a slot's state transition for any initial
state, `scan` folds those summaries to find each slot's actual initial state, and `settle` matches
each slot independently. Only `scan` reads more than one slot. A row waits from `since` to `until`.
"""

import math
import pickle
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, islice, pairwise, tee
from operator import itemgetter

import pyarrow as pa

# The waiting side, if any, and the sorted deadlines that have not fired yet.
State = tuple[str | None, tuple[int, ...]]

_ROWS_PER_BATCH = 10_000
_MAX_STATES = 512
_OTHER_SIDE = {"pay": "receipt", "receipt": "pay"}
_SIGN = {"pay": 1, "receipt": -1}


def _expire_deadlines(state: State, ts: int) -> State:
    waiting_side, deadlines = state
    num_expired = bisect_left(deadlines, ts)
    return (None, deadlines[num_expired:]) if num_expired else (waiting_side, deadlines)


def _apply_step(state: State, step: tuple[str, int, int]) -> State:
    side, since, until = step
    waiting_side, deadlines = _expire_deadlines(state, since)
    if waiting_side == _OTHER_SIDE[side]:
        return None, deadlines
    return side, tuple(sorted({*deadlines, until}))


def _initial_state(event: dict) -> State:
    return None, tuple(sorted(event["pending"] or []))


_step_of = itemgetter("side", "since", "until")


class LatestEventMatcher:
    """Matcher that buffers one event, which a newer event from the same side supersedes.

    Deadlines are never cancelled, so an old deadline can expire a newer event. This includes the
    `pending` deadlines set before the first event. An event's `reach` is the maximum wait time.
    """

    @staticmethod
    def summarise(events: list[dict]) -> dict:
        """Summarise a slot as a `head` and the possible final states (`exits`) that follow it.

        The head is the prefix in which earlier deadlines may still fire. If long waits produce too
        many states to enumerate, the whole slot is returned as the head.
        """
        steps = list(map(_step_of, events))
        full_summary = {"first": events[0], "head": steps, "exits": None}
        head_end = bisect_right(
            steps, events[0]["since"] + events[0]["reach"], key=itemgetter(1)
        )
        states = {(side, ()) for side in (None, *_OTHER_SIDE)}
        for step in steps[:head_end]:
            states = {_apply_step(state, step) for state in states}
            states |= {(None, deadlines) for _, deadlines in states}
            if len(states) > _MAX_STATES:
                return full_summary
        if head_end == len(steps):
            return full_summary
        resume_ts = steps[head_end][1]
        starts_by_state = {
            state: [state]
            for state in {_expire_deadlines(state, resume_ts) for state in states}
        }
        for step in steps[head_end:]:
            merged = defaultdict(list)
            for state, starts in starts_by_state.items():
                merged[_apply_step(state, step)] += starts
            starts_by_state = merged
        exit_states = {
            start: state
            for state, starts in starts_by_state.items()
            for start in starts
        }
        return full_summary | {
            "head": steps[:head_end],
            "resumes": resume_ts,
            "exits": exit_states,
        }

    @staticmethod
    def scan(summaries: Iterable[dict]) -> Iterator[dict]:
        state = None
        for summary, next_summary in pairwise(chain(summaries, [None])):
            state = state or _initial_state(summary["first"])
            yield {"state": state, "following": next_summary and next_summary["first"]}
            state = reduce(_apply_step, summary["head"], state)
            if summary["exits"]:
                state = summary["exits"][_expire_deadlines(state, summary["resumes"])]

    @staticmethod
    def settle(events: list[dict], entry: dict | None) -> Iterator[dict]:
        """Yield each buffered `event` with its `status` and, if matched, its `counterpart`."""
        entry = entry or {"state": _initial_state(events[0]), "following": None}
        state, buffered_event = entry["state"], None
        for event in [*events, entry["following"]]:
            if buffered_event and not (
                event and _expire_deadlines(state, event["since"])[0]
            ):
                yield {
                    "status": f"unmatched_{buffered_event['side']}",
                    "event": buffered_event,
                }
            elif buffered_event and buffered_event["side"] == event["side"]:
                yield {"status": "superseded", "event": buffered_event}
            elif buffered_event:
                yield {
                    "status": "matched",
                    "event": buffered_event,
                    "counterpart": event,
                }
            if event:
                state = _apply_step(state, _step_of(event))
                buffered_event = event if state[0] else None


class FifoMatcher:
    """Matcher that uses one timeout for all events and matches the oldest waiting event first.

    Each row is a run of `count` equivalent events, indexed within their side from `first_place`. A
    slot also receives the runs `inherited` from the previous slot. The waiting events are always
    the latest ones from a single side, so the state is a signed count (the balance): positive for
    waiting payments and negative for waiting receipts.
    """

    @staticmethod
    def _limits(runs: list[dict]) -> Iterator[tuple[dict, int, int, int]]:
        """Yield each non-inherited run with its balance bounds and the other side's next index.

        The bounds account for runs that have expired.
        """
        active_runs = deque()
        active_counts = Counter()
        next_indices = Counter()
        for run in runs:
            while active_runs and active_runs[0]["until"] < run["since"]:
                expired_run = active_runs.popleft()
                active_counts[expired_run["side"]] -= expired_run["count"]
            if not run["inherited"]:
                yield run, -active_counts["receipt"], active_counts[
                    "pay"
                ], next_indices[_OTHER_SIDE[run["side"]]]
            active_runs.append(run)
            active_counts[run["side"]] += run["count"]
            next_indices[run["side"]] = run["first_place"] + run["count"]

    @classmethod
    def summarise(cls, runs: list[dict]) -> tuple[int, float, float]:
        """Return the offset a slot adds to the balance and the bounds that clamp the result."""
        offset, bounds = 0, (-math.inf, math.inf)
        for run, lower, upper, _ in cls._limits(runs):
            delta = _SIGN[run["side"]] * run["count"]
            offset, bounds = offset + delta, [
                min(max(bound, lower), upper) + delta for bound in bounds
            ]
        return offset, *bounds

    @staticmethod
    def scan(summaries: Iterable[tuple[int, float, float]]) -> Iterator[int]:
        balance = 0
        for offset, lower, upper in summaries:
            yield balance
            balance = min(max(balance + offset, lower), upper)

    @classmethod
    def settle(cls, runs: list[dict], entry: int | None) -> Iterator[dict]:
        """Yield runs whose first `takers` events match counterparts starting at `first_taken`."""
        balance = entry or 0
        for run, lower, upper, next_index in cls._limits(runs):
            balance = min(max(balance, lower), upper)
            sign = _SIGN[run["side"]]
            if (num_waiting := -sign * balance) > 0:
                num_matched = min(num_waiting, run["count"])
                yield run | {
                    "takers": num_matched,
                    "first_taken": next_index - num_waiting,
                }
            balance += sign * run["count"]


MatcherType = type[LatestEventMatcher] | type[FifoMatcher]
Phase = Callable[[MatcherType, Iterator[dict]], Iterator[dict]]


def summarise_slots(rule: MatcherType, rows: Iterator[dict]) -> Iterator[dict]:
    for (tx_id, burst, slot), slot_rows in groupby(
        rows, itemgetter("tx_id", "burst", "slot")
    ):
        pickled_summary = pickle.dumps(rule.summarise(list(slot_rows)))
        yield {"tx_id": tx_id, "burst": burst, "slot": slot, "note": pickled_summary}


def scan_bursts(rule: MatcherType, rows: Iterator[dict]) -> Iterator[dict]:
    for _, burst_rows in groupby(rows, itemgetter("tx_id", "burst")):
        slots, summary_rows = tee(burst_rows)
        for entry, slot in zip(
            rule.scan(pickle.loads(row["note"]) for row in summary_rows), slots
        ):
            yield slot | {"note": pickle.dumps(entry)}


def settle_slots(rule: MatcherType, rows: Iterator[dict]) -> Iterator[dict]:
    """Match each slot. In a burst, a slot's first row holds its pickled initial state in `note`."""
    for _, (first_row, *remaining_rows) in groupby(rows, itemgetter("tx_id", "slot")):
        if first_row["note"]:
            yield from rule.settle(remaining_rows, pickle.loads(first_row["note"]))
        else:
            yield from rule.settle([first_row, *remaining_rows], None)


def run_phase(
    batches: Iterable[pa.RecordBatch],
    phase: Phase,
    rule: MatcherType,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition through one phase of a matching rule."""
    results = phase(rule, chain.from_iterable(batch.to_pylist() for batch in batches))
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
