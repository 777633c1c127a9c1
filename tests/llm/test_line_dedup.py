from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    mutate_text,
    edge_case_texts,
    generate_text,
    stored,
    with_conflicting_columns,
    remove_similar_lines,
)
from tests.support import assert_rows, get_final_plan
from tidehouse.llm import line_dedup
from tidehouse.llm.line_dedup import dedup_lines
from tidehouse.llm.line_signatures import build_postings, signatures, token_hashes
from tidehouse.llm.queries import deduplicated_lines
from tidehouse.session import configured
from tidehouse.storage.scratch import materialize


def expected_rows(texts, percent=80):
    return [
        (doc_id, *result)
        for doc_id, result in enumerate(remove_similar_lines(texts, percent))
    ]


def test_query_matches_brute_force(spark, shop_archive):
    data_dir = shop_archive.replace("sf0.01", "sf0.001")
    texts = stored(data_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    assert_rows(deduplicated_lines(spark, data_dir), expected_rows(texts))


@pytest.mark.parametrize(
    ("percent", "buckets", "screened"), [(80, 1 << 12, 1 << 16), (55, 64, 1024)]
)
def test_near_threshold_lines_of_varying_length_match_brute_force(
    spark, monkeypatch, percent, buckets, screened
):
    monkeypatch.setattr(line_dedup, "_SCREENED_BELOW", screened)
    rng, lines = Random(percent), []
    for size in (1, 2, 4, 5, 9, 10, 30, 64, 66, 150, 230, 600):
        base_text = generate_text(rng, size)
        max_changes = size * (100 - percent) // (100 + percent)
        for _ in range(40 if size == 30 else 6):
            lines.append(
                mutate_text(
                    rng, base_text, rng.randint(max_changes // 2, max_changes + 1)
                )
            )
            lines.append(base_text.rsplit(" ", rng.randint(0, 2 * max_changes + 1))[0])
    lines += [
        " ".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(150)
    ]
    rng.shuffle(lines)
    texts = edge_case_texts() + [
        "\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    result_df = dedup_lines(docs, percent, buckets)
    assert result_df.columns == [*docs.columns, "n_removed_lines"]
    assert_rows(
        result_df.select("doc_id", "text", "n_removed_lines"),
        expected_rows(texts, percent),
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a b\nc"), (1, "a b\nb a"), (1, "a b\nb a"), (2, "b  a")]
    result_df = dedup_lines(documents(spark, rows), rarity_buckets=16)
    assert_rows(
        result_df.select("doc_id", "text"),
        [(None, "c"), (1, "a b"), (1, "a b"), (2, "")],
    )


def test_prefixes_are_shuffled_once_and_rarity_table_is_not_copied_per_row(spark):
    hashes = token_hashes(F.concat(F.lit("a b "), "id")).alias("hashes")
    signatures_df = signatures(materialize(spark.range(50).select(hashes)), 16, 80)
    signatures_df = signatures_df.withColumn("id", F.monotonically_increasing_id())
    plan = get_final_plan(signatures_df)
    assert plan.count("sort_array") == 1 and " AS levels" not in plan
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates_df = line_dedup._filter_candidate_postings(
            build_postings(materialize(signatures_df)), 80
        )
        assert "ReusedExchange" in get_final_plan(candidates_df)


def test_tokens_are_hashed_and_shuffled_once_without_materializing(spark, tmp_path):
    path = str(tmp_path / "documents")
    documents(spark, enumerate(["a b\nc d", "a b\ne"])).write.parquet(path)
    docs = spark.read.parquet(path)
    signatures_df = line_dedup._distinct_lines(docs, 80, 16)
    assert set(signatures_df.inputFiles()) == set(docs.inputFiles())
    assert "ReusedExchange" in get_final_plan(signatures_df)


def test_frequent_token_postings_are_split_by_line_length(spark):
    lines = [
        " ".join(map(str, range(n, n + size))) for size in (4, 40) for n in range(40)
    ] * 64
    hashed_df = documents(spark, enumerate(lines)).select(
        token_hashes(F.col("text")).alias("hashes")
    )
    signatures_df = signatures(hashed_df, 1 << 12, 80).withColumn(
        "id", F.monotonically_increasing_id()
    )
    size_counts_df = (
        build_postings(materialize(signatures_df))
        .groupBy("token")
        .agg(F.count_distinct("size").alias("n"))
    )
    assert_rows(size_counts_df.select("n").distinct(), [(1,)])


@pytest.mark.parametrize("percent", [80, 35])
def test_pairs_at_threshold_across_size_buckets_match_brute_force(spark, percent):
    texts = []
    for size in range(1, 130):
        words = [f"w{size}_{n}" for n in range(size)]
        min_overlap = -(-size * percent // 100)
        pair = [" ".join(words), " ".join(words[:min_overlap])]
        texts += pair if size % 2 else reversed(pair)
    result_df = dedup_lines(
        documents(spark, enumerate(texts)), percent, rarity_buckets=4
    )
    assert_rows(
        result_df.select("doc_id", "text", "n_removed_lines"),
        expected_rows(texts, percent),
    )


def test_distinguishes_tokens_with_colliding_hashes(spark):
    vocab_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    hashed_df = vocab_df.select("word", token_hashes(F.col("word")).alias("hashes"))
    words_by_hash_df = hashed_df.groupBy("hashes").agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = words_by_hash_df.filter(F.size("words") == 2).first().words
    texts = [word_a, word_b, f"{word_a} {word_b} a b", f"{word_a} {word_b} a b c"]
    result_df = dedup_lines(documents(spark, enumerate(texts)), rarity_buckets=16)
    assert_rows(
        result_df.select("doc_id", "text", "n_removed_lines"), expected_rows(texts)
    )


def test_tokenizes_on_ascii_whitespace_only(spark):
    spaces = [" ", "\t", "\x0b", "\x0c", "\r", "\x1f", "\x85", "\xa0", "\u2003"]
    texts = [f"{space}a{space}b\n{space}\n{space}" for space in spaces]
    result_df = dedup_lines(documents(spark, enumerate(texts)), rarity_buckets=16)
    assert_rows(
        result_df.select("doc_id", "n_removed_lines"),
        [(0, 0), *((n, 1) for n in range(1, 9))],
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, []), rarity_buckets=16).isEmpty()
