from random import Random

import numpy as np

from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_results_equal
from tidehouse.llm import near_dedup
from tidehouse.llm.minhash import MinHash
from tidehouse.llm.near_dedup import near_duplicates
from tidehouse.llm.queries import near_duplicate_groups


def make_pair_at_threshold(rng: Random) -> list[str]:
    """Return two texts of 70 shingles each, with 60 shared (exactly 75% Jaccard similarity)."""
    shared_prefix = generate_text(rng, 64)
    return [f"{shared_prefix} {generate_text(rng, 10)}" for _ in range(2)]


def test_query_matches_reference_sql(spark, shop_archive):
    docs = corpora.stored(shop_archive, "documents")
    expected = corpora.run_sql("near_duplicate_groups", documents=docs)
    assert_results_equal(near_duplicate_groups(spark, shop_archive), expected)


def test_edge_cases_transitive_chains_and_near_threshold_pairs_match_brute_force(spark):
    rng = Random(2)
    chain = [generate_text(rng, 100)]
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [
        *chain,
        *(mutate_text(rng, base_text, rng.randint(1, 5)) for _ in range(80)),
        *(f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(60)),
        *(text for _ in range(20) for text in make_pair_at_threshold(rng)),
        *(
            f"{text} {n}"
            for _ in range(20)
            for n, text in enumerate(make_pair_at_threshold(rng))
        ),
    ]
    rng.shuffle(texts)
    rows = [*edge_case_rows(), *enumerate(texts, 1000)]
    result_df = near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_rows(result_df, corpora.near_duplicates(rows))


def test_comparison_count_is_linear_for_large_group_with_near_misses(
    spark, monkeypatch
):
    rng = Random(3)
    pair_counts = []
    verify_pairs = near_dedup._confirmed
    base_text = generate_text(rng, 150)
    texts = [base_text] * 500 + [
        mutate_text(rng, base_text, rng.randint(1, 3)) for _ in range(1500)
    ]

    def make_text_below_threshold() -> str:
        positions = set(rng.sample(range(5, 145, 5), 5))
        return " ".join(
            "x" if i in positions else word for i, word in enumerate(base_text.split())
        )

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_verify_pairs)
    below_threshold_texts = [make_text_below_threshold() for _ in range(40)]
    result_df = near_duplicates(
        documents(spark, enumerate(texts + below_threshold_texts))
    )
    assert_rows(
        result_df.filter("component_id = 0").select("doc_id"), zip(range(len(texts)))
    )
    assert sum(pair_counts) <= 2 * len(texts)


def test_band_collisions_and_sketch_distances_match_theoretical_distributions():
    rng, minhash, n_pairs = Random(4), MinHash(), 3000
    texts = [
        text.encode() for _ in range(n_pairs) for text in make_pair_at_threshold(rng)
    ]
    signatures = minhash.signatures(texts)
    bands, sketches = (
        signatures.field(name)
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(n_pairs, 2, -1)
        for name in ("bands", "sketch")
    )
    shared_bands = (bands[:, 0] == bands[:, 1]).sum(axis=1)
    collision_prob = 0.75**minhash.rows
    assert shared_bands.min() > 0
    assert abs(shared_bands.mean() - minhash.bands * collision_prob) < 0.3
    assert shared_bands.var() < 1.15 * minhash.bands * collision_prob * (
        1 - collision_prob
    )

    differing_bits = (sketches[:, 0] ^ sketches[:, 1]).view(np.uint8)
    distances = np.unpackbits(differing_bits, axis=1).sum(axis=1)
    assert abs(distances.mean() - minhash.sketch_distance()) < 1
    assert distances.std() < 1.1 * (
        minhash.sketch_distance(1) - minhash.sketch_distance()
    )
    assert distances.max() <= minhash.sketch_distance(minhash.sigmas)


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
