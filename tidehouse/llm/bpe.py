"""BPE encoding and decoding that encodes shared chunks of text only once.

Spark counts content-defined chunks by hash across the corpus and pre-encodes the most frequent
ones. Each task then reuses their token IDs and re-encodes the text at chunk boundaries. Documents
are never shuffled, as that would cost more than encoding them. The token IDs exactly match those
of the `tokenizers` library, regardless of which chunks are reused.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidehouse.llm.batches import iter_text_batches
from tidehouse.llm.byte_bpe import (
    ID_TYPE,
    Decoder,
    Encoder,
    validate_tokenizer_definition,
    chunk_spans,
)

MAX_SHARED_CHUNKS = 100_000
MAX_SHARED_BYTES = 16 << 20

SharedChunks = dict[str, tuple[int, bytes]]


def _iter_hashed_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield the UTF-8 chunks and their hashes for each small batch of texts."""
    for texts in iter_text_batches(batch["text"] for batch in batches):
        chunks = [
            text[start:end].encode()
            for text in texts.to_pylist()
            for start, end in chunk_spans(text)
        ]
        yield chunks, np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(
            np.int64
        )


def _find_frequent_chunk_hashes(
    texts: DataFrame, max_chunks: int, max_bytes: int
) -> set[int]:
    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks, hashes in _iter_hashed_chunks(batches):
            yield pa.record_batch(
                {"hash": hashes, "size": np.fromiter(map(len, chunks), np.int32)}
            )

    frequent_chunks = (
        texts.mapInArrow(hash_chunks, "hash long, size int")
        .groupBy("hash", "size")
        .count()
        .filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "hash")
        .limit(max_chunks)
        .toArrow()
    )
    within_budget = np.cumsum(frequent_chunks["size"].to_numpy()) <= max_bytes
    return set(frequent_chunks["hash"].to_numpy()[within_budget].tolist())


class BytePairCodec:
    """Byte-level BPE codec loaded from a `tokenizers` JSON file. Only the driver reads the file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        validate_tokenizer_definition(definition)
        self._broadcast = spark.sparkContext.broadcast
        self._definition = self._broadcast(definition)

    def shared_chunks(
        self,
        docs: DataFrame,
        max_chunks: int = MAX_SHARED_CHUNKS,
        max_bytes: int = MAX_SHARED_BYTES,
    ) -> SharedChunks:
        """Pre-encode the most frequent chunks that occur more than once across `docs`.

        Every task gets a copy of the result, so it is capped at `max_chunks` chunks and
        `max_bytes` bytes of text.
        """
        texts = docs.select("text")
        definition = self._definition
        frequent_hashes = _find_frequent_chunk_hashes(texts, max_chunks, max_bytes)

        def extract_frequent_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unseen_hashes = set(frequent_hashes)
            for chunks, hashes in _iter_hashed_chunks(batches):
                hashed_chunks = zip(hashes.tolist(), chunks)
                matches = {
                    key: chunk for key, chunk in hashed_chunks if key in unseen_hashes
                }
                unseen_hashes.difference_update(matches)
                yield pa.record_batch(
                    {"chunk": pa.array(list(matches.values()), pa.string())}
                )

        @F.arrow_udf("struct<settled long, ids binary>")
        def encode_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(definition.value)
            for chunks in iter_text_batches(arrays):
                columns = zip(*map(encoder.encode_chunk, chunks.to_pylist()))
                yield pa.StructArray.from_arrays(
                    list(map(pa.array, columns)), ["settled", "ids"]
                )

        distinct_chunks = texts.mapInArrow(
            extract_frequent_chunks, "chunk string"
        ).distinct()
        encoded = distinct_chunks.select(
            "chunk", encode_chunks("chunk").alias("as")
        ).select("chunk", "as.*")
        chunks, prefix_lengths, ids = encoded.toArrow().to_pydict().values()
        return dict(zip(chunks, zip(prefix_lengths, ids)))

    def encode(self, text: Column, shared_chunks: SharedChunks) -> Column:
        """Encode the full text without adding special tokens. Null or empty text yields no IDs."""
        definition = self._definition
        chunk_cache = self._broadcast(shared_chunks)

        @F.arrow_udf("array<int>")
        def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(definition.value)
            for texts in iter_text_batches(arrays):
                ids = [
                    encoder.encode_reusing(text, chunk_cache.value)
                    for text in texts.to_pylist()
                ]
                offsets = np.cumsum([0, *map(len, ids)]) // ID_TYPE.itemsize
                yield pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(ids), ID_TYPE)
                )

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token IDs, including special tokens. A null or empty array yields empty text."""
        definition = self._definition

        @F.arrow_udf("string")
        def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(definition.value)
            for id_lists in arrays:
                yield pa.array(decoder.decode(id_lists), pa.string())

        return decode(ids)

    def digests(self, ids: Column) -> Column:
        """Return `n_tokens` and SHA-256 digests of the IDs (as int32) and of the decoded text."""
        definition = self._definition

        @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
        def digests(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(definition.value)
            for id_lists in arrays:
                yield pa.array(
                    {
                        "n_tokens": len(id_list),
                        "ids_sha256": sha256(
                            id_list.values.to_numpy().astype(ID_TYPE)
                        ).hexdigest(),
                        "decoded_sha256": sha256(text.encode()).hexdigest(),
                    }
                    for id_list, text in zip(id_lists, decoder.decode(id_lists))
                )

        return digests(ids)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add an `ids` column with the token IDs of each row's text."""
    return docs.withColumn(
        "ids", codec.encode(F.col("text"), codec.shared_chunks(docs))
    )
