"""A commit log for small job state, with atomic updates and tracking of applied batches."""

from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from tidehouse.storage.files import Location


class Batch(NamedTuple):
    """Identifier of a streaming query's micro-batch, stable across replays after a failure."""

    writer: str
    number: int


class Journal:
    """A commit log of sequentially numbered JSON files. The latest holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._length = 0
        self._last = {"state": {}, "applied": {}}

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

    def _latest(self) -> dict:
        """Find the latest entry by exponential search, which stays fast as the log grows."""
        offset = 0
        while self._entry(self._length + offset).exists():
            offset = 2 * offset + 1
        if offset:
            candidates = range(self._length, self._length + offset)
            length = candidates.start + bisect_left(
                candidates, True, key=lambda version: not self._entry(version).exists()
            )
            self._last, self._length = self._entry(length - 1).read_json(), length
        return self._last

    def state(self) -> dict:
        """Return the latest committed state, or an empty dict before the first commit."""
        return self._latest()["state"]

    def has_applied(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self._latest()["applied"].get(batch.writer, -1) >= batch.number
        )

    def commit(self, state: dict, batch: Batch | None = None) -> None:
        self.update(lambda _: state, batch)

    def update(
        self, update_fn: Callable[[dict], dict], batch: Batch | None = None
    ) -> None:
        """Apply `update_fn` and commit, retrying against the latest state on a write conflict."""
        while True:
            latest = self._latest()
            applied = latest["applied"] | (
                {batch.writer: batch.number} if batch else {}
            )
            entry = {"state": update_fn(latest["state"]), "applied": applied}
            entry_file = self._entry(self._length)
            try:
                entry_file.write_json(entry)
            except FileExistsError:
                if not entry_file.exists():
                    raise
            else:
                self._last, self._length = entry, self._length + 1
                return
