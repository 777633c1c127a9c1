"""MinHash signatures over word shingles, with LSH bands and odd sketches.

The odd sketch is from Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities
using Odd Sketches" (2014). Each MinHash sample flips one bit of a bitmap. Samples shared by two
texts cancel in the XOR of their bitmaps, so every bit is used to estimate how many samples differ.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SKETCH_WORDS = 8
SIGNATURE_SCHEMA = (
    "struct<fingerprint binary, n_shingles long, bands array<long>, sketch array<long>>"
)

_SKETCH_BITS = 64 * SKETCH_WORDS
_SHINGLE_BATCH_SIZE = 512


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _generate_odd_numbers(count: int, seed: int) -> np.ndarray:
    return _mix64(
        np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1).view(np.int64))


def _tokenize(text: bytes) -> list[bytes]:
    """Split into lowercase words. On bytes, only A-Z and ASCII whitespace are recognised."""
    return text.lower().split()


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme. Texts match if their shingle Jaccard similarity is at least `percent`.

    With the defaults, a pair at exactly 75% similarity shares no band with probability below one
    in a million. Its sketch distance is even less likely to exceed the expected value by more
    than `sigmas` standard deviations.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 52
    rows: int = 5
    sigmas: float = 5.0

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    def sketch_distance(self, sigmas: float = 0.0) -> float:
        """Return the mean Hamming distance at the threshold, plus `sigmas` standard deviations."""
        jaccard_distance = 1 - self.percent / 100
        # Each differing sample flips two bits, and an even number of flips cancels out.
        parity_bias = math.exp(-4 * self.samples * jaccard_distance / _SKETCH_BITS)
        sampling_var = (
            (2 * parity_bias) ** 2
            * self.samples
            * jaccard_distance
            * (1 - jaccard_distance)
        )
        collision_var = (
            _SKETCH_BITS / 4 * (1 - parity_bias**2)
            - 2 * self.samples * jaccard_distance * parity_bias**2
        )
        return _SKETCH_BITS / 2 * (1 - parity_bias) + sigmas * math.sqrt(
            sampling_var + collision_var
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles. A short text yields one; a text with no words, none."""
        words = _tokenize(text)
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def alike(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    @cached_property
    def _place_factors(self) -> np.ndarray:
        return _generate_odd_numbers(self.shingle_words, seed=1)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return _generate_odd_numbers(self.samples, seed=2).astype(np.uint32)

    def _shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        sorted_hashes = np.sort(
            np.correlate(word_hashes, self._place_factors[: len(words)])
        )
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash of each distinct shingle. The text must have at least one word."""
        return self._shingle_hashes(_tokenize(text)).view(np.int64)

    def _minima(self, hashes: np.ndarray) -> np.ndarray:
        values = (hashes >> 32).astype(np.uint32)[:, None]
        batch_starts = range(0, len(values), _SHINGLE_BATCH_SIZE)
        permuted = (
            values[i : i + _SHINGLE_BATCH_SIZE] * self._permutations
            for i in batch_starts
        )
        return np.min([batch.min(axis=0) for batch in permuted], axis=0)

    def signatures(self, texts: list[bytes]) -> pa.StructArray:
        """Compute one `SIGNATURE_SCHEMA` struct per text.

        Texts with the same word sequence have the same 128-bit fingerprint.
        """
        min_hashes = np.zeros((len(texts), self.samples), np.uint64)
        fingerprints = []
        shingle_counts = np.zeros(len(texts), np.int64)
        for row, words in enumerate(map(_tokenize, texts)):
            fingerprints.append(xxh3_128_digest(b" ".join(words)))
            if words:
                hashes = self._shingle_hashes(words)
                shingle_counts[row], min_hashes[row] = len(hashes), self._minima(hashes)

        samples = _mix64(min_hashes + _generate_odd_numbers(self.samples, seed=3))
        bands = samples.reshape(len(texts), self.bands, self.rows).sum(axis=2)
        bitmaps = np.zeros((len(texts), _SKETCH_BITS), np.uint8)
        for bit_indices in (samples % _SKETCH_BITS).T:
            bitmaps[np.arange(len(texts)), bit_indices] ^= 1
        sketches = np.packbits(bitmaps, axis=1).view(np.uint64)
        return pa.StructArray.from_arrays(
            [
                pa.array(fingerprints, pa.binary()),
                shingle_counts,
                _to_list_array(bands),
                _to_list_array(sketches),
            ],
            ["fingerprint", "n_shingles", "bands", "sketch"],
        )
