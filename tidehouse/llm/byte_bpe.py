"""Executor-side BPE utilities: vocabulary lookup, chunking and re-encoding at chunk boundaries.

Byte-level BPE never merges across a transition from non-whitespace to whitespace, and encodes the
two sides independently. The spans between these transitions are called *segments* here; a text's
token IDs are the concatenation of its segments' IDs. IDs are packed into bytes as little-endian
32-bit integers.
"""

import json
import re
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<i4")

MIN_CHUNK = 64
MEAN_CHUNK = 256
MAX_CHUNK = 2048

# Python treats the separators 0x1C-0x1F as whitespace, but Unicode and the tokenizer don't.
_SEGMENT_PATTERN = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|\s++")
_MAX_CACHED_SEGMENTS = 500_000
_MAX_CACHED_SEGMENT_LENGTH = 48
_GEAR_MULTIPLIER = np.uint32(0x9E3779B1)


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ValueError if the tokenizer doesn't support encoding segments independently."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or model.get("dropout")
    )
    spans_segments = any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    if not uses_byte_level_regex or alters_text or spans_segments:
        raise ValueError(
            "only a byte-level BPE that leaves the text as it is can reuse chunks"
        )


def chunk_spans(text: str) -> Iterator[tuple[int, int]]:
    """Return chunk offsets, splitting where a 32-character rolling gear hash is below a threshold.

    Boundaries are content-defined, so a passage is chunked consistently wherever it appears.
    """
    rolling_hash = np.frombuffer(text.encode("utf-32-le"), np.uint32) * _GEAR_MULTIPLIER
    rolling_hash ^= rolling_hash >> 15
    for width in (1, 2, 4, 8, 16):
        rolling_hash[width:] += rolling_hash[:-width] << width
    boundaries = [0]
    for end in [
        *np.flatnonzero(rolling_hash < 2**32 // (MEAN_CHUNK - MIN_CHUNK)).tolist(),
        len(text),
    ]:
        boundaries.extend(range(boundaries[-1] + MAX_CHUNK, end, MAX_CHUNK))
        if end - boundaries[-1] >= MIN_CHUNK or boundaries[-1] < end == len(text):
            boundaries.append(end)
    return pairwise(boundaries)


class Encoder(dict):
    """Encodes text segment by segment, with a bounded cache of short segments."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __missing__(self, segment: str) -> bytes:
        token_ids = self._tokenizer.encode(segment, add_special_tokens=False).ids
        packed_ids = np.array(token_ids, ID_TYPE).tobytes()
        if len(self) >= _MAX_CACHED_SEGMENTS:
            self.clear()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self[segment] = packed_ids
        return packed_ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _SEGMENT_PATTERN.findall(text)))

    def encode_chunk(self, chunk: str) -> tuple[int, bytes]:
        """Return the length and token IDs of a chunk, excluding its last segment.

        The last segment is excluded because it may continue into the next chunk.
        """
        prefix_length = len(chunk) - len(_SEGMENT_PATTERN.findall(chunk)[-1])
        return prefix_length, self.encode(chunk[:prefix_length])

    def encode_reusing(
        self, text: str, chunk_cache: Mapping[str, tuple[int, bytes]]
    ) -> bytes:
        """Encode text, reusing the token IDs of any chunks found in `chunk_cache`.

        Cached chunks were encoded without their preceding context, so their leading IDs may be
        wrong here. The text is re-encoded across the boundary one segment at a time until a segment
        matches the cached encoding. The remaining cached IDs are then guaranteed to be correct.
        """
        parts, text_offset = [], 0
        for start, end in chunk_spans(text):
            prefix_length, cached_ids = chunk_cache.get(text[start:end], (0, b""))
            ids_offset = 0
            for segment in _SEGMENT_PATTERN.finditer(
                text, start, start + prefix_length
            ):
                parts.append(self.encode(text[text_offset : segment.end()]))
                matches_cache = (
                    text_offset == segment.start()
                    and cached_ids.startswith(parts[-1], ids_offset)
                )
                text_offset = segment.end()
                ids_offset = ids_offset + len(self[segment[0]])
                if matches_cache:
                    parts.append(cached_ids[ids_offset:])
                    text_offset = start + prefix_length
                    break
        return b"".join([*parts, self.encode(text[text_offset:])])


def _byte_alphabet() -> dict[str, int]:
    """Map the characters of the byte-level BPE alphabet to byte values.

    Printable Latin-1 bytes except space keep their code point; the rest use U+0100 and up in order.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    printable_chars = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    return printable_chars | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


class Decoder:
    """Decodes batches of token IDs with a vectorized vocabulary lookup."""

    def __init__(self, definition: str):
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        alphabet = _byte_alphabet()
        # Reserve one extra entry as the fallback for unknown IDs.
        pieces = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            is_byte_level = alphabet.keys() >= set(token)
            pieces[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        self._pieces = pa.array(pieces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list, skipping unknown or null IDs. Invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        pieces = self._pieces.take(np.minimum(ids, len(self._pieces) - 1))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        grouped = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]), pieces
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(grouped, b"").to_pylist()
        ]
