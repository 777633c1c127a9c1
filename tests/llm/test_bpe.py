import os
import struct
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows
from tidehouse.llm.bpe import BytePairCodec, encode_documents
from tidehouse.llm.byte_bpe import MAX_CHUNK, Decoder, Encoder, chunk_spans
from tidehouse.llm.queries import TOKENIZER_FILE, token_digests

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = Encoder(TOKENIZER_PATH.read_text())
DECODER = Decoder(TOKENIZER_PATH.read_text())
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x1f\x85\xa0᠎ ​ 　﻿\x00",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "'",
        "re",
        "the",
        "12",
        "!?",
        "é",
        "漢字",
        "\U0001f600",
    ),
    *("<|endoftext|>", "<|", "a" * 90, " " * 90),
]


def encode_with_reference(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def split_into_chunks(text: str) -> list[str]:
    return [text[start:end] for start, end in chunk_spans(text)]


def test_query_digests_match_reference_tokenizer(spark, shop_archive):
    def compute_digests(doc_id: int, text: str, **_) -> tuple:
        ids = encode_with_reference(text)
        decoded = REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    rows = stored(shop_archive, "documents").to_pylist()
    assert_rows(
        token_digests(spark, shop_archive), (compute_digests(**row) for row in rows)
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.lists(st.text(max_size=4), max_size=8))
def test_cached_encoding_matches_reference_across_chunk_boundaries(
    seed, extra_fragments
):
    rng = Random(seed)
    text = "".join(rng.choices(EDGE_CASE_FRAGMENTS + extra_fragments, k=400))
    cached_chunks = [chunk for chunk in split_into_chunks(text) if rng.random() < 0.8]
    chunk_cache = {chunk: ENCODER.encode_chunk(chunk) for chunk in cached_chunks}
    assert ENCODER.encode_reusing(text, chunk_cache) == packed(
        encode_with_reference(text)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12), max_size=4
    )
)
def test_decoding_arbitrary_ids_matches_reference(id_lists):
    decoded = DECODER.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@pytest.mark.parametrize(
    "text", ["", "a", "a" * 9000, "\x00" * 9000, generate_text(Random(0), 3000)]
)
def test_chunks_reconstruct_text_and_respect_max_size(text):
    assert "".join(split_into_chunks(text)) == text
    assert all(0 < len(chunk) <= MAX_CHUNK for chunk in split_into_chunks(text))


def test_shared_passage_is_encoded_once_and_reused_across_offsets(spark):
    rng = Random(1)
    codec = BytePairCodec(spark, TOKENIZER_PATH)
    passage = generate_text(rng, 2000)
    texts = [
        f"{generate_text(rng, 7 * n)} {passage} {generate_text(rng, 50)}"
        for n in range(1, 5)
    ]
    docs = documents(spark, enumerate(texts))
    chunk_cache = codec.shared_chunks(docs)
    assert 0.9 * len(passage) < sum(map(len, chunk_cache)) < 1.1 * len(passage)
    assert 0 < sum(map(len, codec.shared_chunks(docs, max_bytes=3000))) <= 3000

    encoder = Encoder(TOKENIZER_PATH.read_text())
    assert encoder.encode_reusing(texts[0], chunk_cache) == packed(
        encode_with_reference(texts[0])
    )
    assert len(encoder) < 400


def test_edge_case_rows_round_trip(spark):
    codec = BytePairCodec(spark, TOKENIZER_PATH)
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, edge_case_rows())), codec
    )
    rows = encoded_df.select("text", "ids", codec.decode(F.col("ids"))).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        ids == encode_with_reference(text) and decoded == (text or "")
        for text, ids, decoded in rows
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, TOKENIZER_PATH.with_name("word_bpe_49k.json"))


def test_empty_input(spark):
    assert encode_documents(
        documents(spark, []), BytePairCodec(spark, TOKENIZER_PATH)
    ).isEmpty()
