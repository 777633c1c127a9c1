"""URL rules and the character models. All addresses here are made up for the tests."""

import math
from collections import Counter, defaultdict
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import run_sql, stored
from tests.support import assert_results_equal
from tidehouse.llm.queries import URL_RULES, url_verdicts
from tidehouse.llm.url_filter import filter_urls, fit_url_model
from tidehouse.session import configured

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://ORG/",
        "http://notorg/",
    ),
    *(
        "http://a.Example.org/es/1?x=/y#z",
        "http://example.org/en/1",
        "http://example.org/en/2",
    ),
    *(
        "http://badexample.org/es/",
        "http://a.com/FR/",
        "http://a.com?/de/",
        "http://a.com:80/de/",
    ),
    *("x?to=http://É.com/de/\n", "http://a.com/de/", "http://a.com/de/"),
    "http://a.org/" + "é" * 50_000,
]


def generate_urls(rng: Random, count: int) -> list[tuple[str, bool]]:
    def make_url(rejected: bool) -> str:
        words = ("win bet pills free x" if rejected else "news wiki docs free").split()
        host = "-".join(rng.choices(words, k=2))
        return f"https://{host}{rng.randint(0, 99)}.test/{rng.randint(0, 9999)}"

    return [(make_url(i % 4 == 0), i % 4 == 0) for i in range(count)]


def assert_follows_rules(verdicts_df, pages: pa.Table) -> None:
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    expected = run_sql("ruled_urls", pages=pages)
    assert_results_equal(
        verdicts_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    assert verdicts_df.filter("verdict in ('allow', 'block')").count() == len(pages)


def test_query_applies_rules_and_model_learns_them(spark, shop_archive):
    verdicts_df = url_verdicts(spark, shop_archive)
    assert_follows_rules(verdicts_df, stored(shop_archive, "pages"))
    model_agrees = (F.col("block_probability") > 0.5) == (F.col("verdict") == "block")
    assert (
        verdicts_df.filter("rule is not null")
        .agg(F.avg(model_agrees.cast("int")))
        .first()[0]
        > 0.85
    )


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    pages = pa.table(
        {"page_id": [None, *range(1, len(EDGE_CASE_URLS))], "url": EDGE_CASE_URLS}
    )
    conflicting_columns = dict.fromkeys(
        ("host", "rule", "verdict", "rejected", "block_probability"), F.lit(1)
    )
    verdicts_df = filter_urls(
        spark.createDataFrame(pages).withColumns(conflicting_columns), URL_RULES
    )
    assert_follows_rules(verdicts_df, pages)


def test_log_likelihood_ratios_match_witten_bell_reference(spark):
    labelled_df = spark.createDataFrame(
        generate_urls(Random(0), 60), "url string, rejected boolean"
    )
    train_rows = labelled_df.filter(F.pmod(F.xxhash64("url"), F.lit(5)) != 0).collect()

    def likelihood(rejected: bool, context: str, char: str) -> float:
        backoff = likelihood(rejected, context[1:], char) if context else 1 / 256
        texts = [
            f"\x02\x02{row.url}\x03" for row in train_rows if row.rejected == rejected
        ]
        next_chars = [
            t[i] for t in texts for i in range(2, len(t)) if t[:i].endswith(context)
        ]
        n_distinct = len(set(next_chars))
        return (
            (next_chars.count(char) + n_distinct * backoff)
            / (len(next_chars) + n_distinct)
            if next_chars
            else backoff
        )

    model = fit_url_model(labelled_df, order=3)
    urls = ("https://win-docs7.test/1", "ftp://ÿ", "")
    ratios = dict(
        model.with_ratio(spark.createDataFrame(zip(urls), "url string")).collect()
    )
    for url in urls:
        padded = f"\x02\x02{url}\x03"
        ngrams = [(padded[i : i + 2], padded[i + 2]) for i in range(len(url) + 1)]
        total = sum(
            math.log(likelihood(True, *ngram) / likelihood(False, *ngram))
            for ngram in ngrams
        )
        assert ratios[url] == pytest.approx(total / len(ngrams))


def test_large_model_uses_rare_ngrams_with_and_without_broadcast(spark):
    rng = Random(0)
    rows = [
        (f"{url}/{''.join(rng.choices(ascii_lowercase, k=60))}", rejected)
        for url, rejected in generate_urls(rng, 1200)
    ]
    labelled_df = spark.createDataFrame(rows, "url string, rejected boolean")

    def extract_ngrams(url: str) -> list[tuple[str, str]]:
        padded = f"\x02\x02\x02\x02{url}\x03"
        return [(padded[i : i + 4], padded[i + 4]) for i in range(len(url) + 1)]

    next_char_counts = defaultdict(Counter)
    for url, rejected in labelled_df.filter(
        F.pmod(F.xxhash64("url"), F.lit(5)) != 0
    ).collect():
        for context, char in extract_ngrams(url):
            for start in range(5):
                next_char_counts[rejected, context[start:]][char] += 1
    assert (
        len(
            {
                key[1] + next_char
                for key, counts in next_char_counts.items()
                for next_char in counts
            }
        )
        > 120_000
    )

    def likelihood(rejected: bool, context: str, char: str) -> float:
        backoff = likelihood(rejected, context[1:], char) if context else 1 / 256
        counts = next_char_counts[rejected, context]
        n_distinct = len(counts)
        return (
            (counts[char] + n_distinct * backoff) / (counts.total() + n_distinct)
            if counts
            else backoff
        )

    model = fit_url_model(labelled_df)

    def expected_probability(url: str) -> float:
        log_ratios = [
            math.log(likelihood(True, *ngram) / likelihood(False, *ngram))
            for ngram in extract_ngrams(url)
        ]
        return 1 / (
            1
            + math.exp(
                -model.intercept - model.slope * sum(log_ratios) / len(log_ratios)
            )
        )

    urls = [url for url, _ in rows[:200]] + [None, "", "ftp://ÿ😀", rows[0][0]]
    pages_df = spark.createDataFrame(enumerate(urls), "page_id long, url string")

    def collect_probabilities(pages_df) -> list[float]:
        return [
            row.block_probability
            for row in sorted(filter_urls(pages_df, [], model).collect())
        ]

    actual = collect_probabilities(pages_df)
    assert actual == pytest.approx(
        [expected_probability(url or "") for url in urls], rel=1e-9
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_probabilities(pages_df.repartition(7)) == actual


def test_single_class_model_predicts_equal_probabilities(spark):
    rows = [(url, True) for url, _ in generate_urls(Random(0), 20)]
    labelled_df = spark.createDataFrame(rows, "url string, rejected boolean")
    verdicts_df = filter_urls(labelled_df, [], fit_url_model(labelled_df))
    assert [row.block_probability for row in verdicts_df.collect()] == [0.5] * 20


def test_classifies_unseen_urls_with_calibrated_probabilities(spark):
    train_df, test_df = (
        spark.createDataFrame(
            generate_urls(Random(seed), 3000), "url string, rejected boolean"
        )
        for seed in (1, 2)
    )
    model = fit_url_model(train_df)
    is_correct = ((F.col("verdict") == "block") == F.col("rejected")).cast("int")
    verdicts_df = filter_urls(test_df, [], model)
    accuracy, mean_probability = verdicts_df.agg(
        F.avg(is_correct), F.avg("block_probability")
    ).first()
    assert accuracy > 0.95 and mean_probability == pytest.approx(0.25, abs=0.03)


def test_empty_input(spark):
    assert filter_urls(
        spark.createDataFrame([], "page_id long, url string"), URL_RULES
    ).isEmpty()
