"""Memory-efficient iteration over Arrow batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 1 << 20
_BYTES_PER_ROW = 256


def iter_text_batches(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text arrays into batches of about 1 MB, replacing nulls with empty strings."""
    for texts in arrays:
        row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
        end_offsets = np.cumsum(row_sizes, dtype=np.int64)
        batch_starts = np.flatnonzero(
            np.diff(end_offsets // _BATCH_BYTES, prepend=-1)
        ).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], len(texts)]):
            yield texts[start:end].fill_null("")


def iter_texts(arrays: Iterable[pa.Array]) -> Iterator[str]:
    for batch in iter_text_batches(arrays):
        yield from batch.to_pylist()
