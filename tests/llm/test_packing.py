from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, collect_tuples
from tidehouse.llm.packing import (
    PackingConfig,
    best_fit,
    pack_documents,
    pack_pieces,
    build_sequences,
)
from tidehouse.llm.queries import packed_pieces

OPTIONAL_GROUP_IDS = st.none() | st.integers(0, 3)


def assert_valid_packing(packed_df, rows: list[tuple], config: PackingConfig) -> float:
    """Assert no data loss, unnecessary splits or bin limit violations. Return the fill ratio."""
    pieces = packed_df.collect()
    bins = defaultdict(list)
    assert Counter(
        (p.doc_id, p.start, " ".join(words(p.text))) for p in pieces
    ) == Counter(
        (doc_id, start, " ".join(tokens[start : start + config.capacity]))
        for doc_id, tokens in ((row[0], words(row[1])) for row in rows)
        for start in range(0, max(len(tokens), 1), config.capacity)
    )
    assert sum(len(piece.text) for piece in pieces) == sum(
        len(row[1] or "") for row in rows
    )
    for piece in pieces:
        assert piece.length == len(words(piece.text)) and (piece.bin is None) == (
            piece.length == 0
        )
        bins[piece.bin].append(piece)
    bins.pop(None, None)
    for bin_pieces in bins.values():
        expected_offset = 0
        for piece in sorted(bin_pieces, key=lambda piece: piece.offset):
            assert piece.offset == expected_offset
            expected_offset += piece.length
        assert expected_offset <= config.capacity
        assert len({piece.cluster for piece in bin_pieces}) == len(bin_pieces)
        source_counts = Counter(piece.source for piece in bin_pieces if piece.source)
        assert max(source_counts.values(), default=0) <= config.per_source
    return sum(piece.length for piece in pieces) / (len(bins) * config.capacity)


@given(
    st.lists(
        st.tuples(st.integers(1, 10), OPTIONAL_GROUP_IDS, OPTIONAL_GROUP_IDS),
        min_size=1,
    ),
    st.integers(1, 3),
)
def test_best_fit_selects_fullest_compatible_bin(pieces, per_source):
    bins, expected = [], []
    for length, source, cluster in pieces:
        candidates = [
            (-sum(piece[0] for piece in bin_pieces), bin_index)
            for bin_index, bin_pieces in enumerate([*bins, []])
            if sum(piece[0] for piece in bin_pieces) + length <= 10
            and (
                source is None
                or [piece[1] for piece in bin_pieces].count(source) < per_source
            )
            and (cluster is None or cluster not in [piece[2] for piece in bin_pieces])
        ]
        negated_offset, bin_index = min(candidates)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((length, source, cluster))
        expected.append((bin_index, -negated_offset))
    assert list(best_fit(*zip(*pieces), PackingConfig(10, per_source))) == expected


def test_query_packs_all_documents_with_high_fill_ratio(spark, shop_archive):
    rows = collect_tuples(stored(shop_archive, "documents"))
    assert (
        assert_valid_packing(packed_pieces(spark, shop_archive), rows, PackingConfig())
        > 0.98
    )


def test_packing_is_independent_of_partitioning_with_edge_cases_skew_and_duplicates(
    spark,
):
    rng = Random(0)
    config = PackingConfig(capacity=100, per_source=1, pool_size=200)
    rows = edge_case_rows() + [(200, "a copy", "en", "mirror")] * 150
    rows += [
        (
            n,
            generate_text(rng, rng.randint(1, 130)),
            "en",
            f"site {rng.randint(0, 2) * n}",
        )
        for n in range(300, 600)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(docs, config)
    assert assert_valid_packing(packed_df, rows, config) > 0.75
    assert_rows(pack_documents(docs.repartition(5), config), collect_tuples(packed_df))
    for sequence in build_sequences(packed_df).collect():
        assert len(words(" ".join(sequence.texts))) == sequence.length


def test_merges_partially_filled_bins_across_pools(spark):
    config = PackingConfig(capacity=10, pool_size=7)
    rows = [(n, f"a b c d {n}", "en", f"site {n}") for n in range(210)]
    assert (
        assert_valid_packing(
            pack_documents(documents(spark, rows), config), rows, config
        )
        == 1
    )


def test_raises_when_piece_exceeds_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(11, "a", 1)], "length int, source string, cluster int"
    )
    with pytest.raises(PythonException, match="exceeds the capacity"):
        pack_pieces(pieces_df, PackingConfig(capacity=10)).collect()


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
