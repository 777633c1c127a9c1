"""Small corpora, all made up for the tests, and plain-Python readings of the operators."""

import re
from collections.abc import Iterable
from importlib.resources import files
from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "lang", "source")),
        ("n_chars", pa.int64()),
    ]
)
# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "kept score rule n_words identity row rank hash count line node bin offset length start "
    "cluster shard slot ids label predicted numbers levels a.b"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu za é ß".split()


def generate_text(rng: Random, n_words: int) -> str:
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(2, 4)) for _ in range(n_words))
    return " ".join(map("".join, syllables))


def mutate_text(rng: Random, text: str, n_changes: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_changes):
        tokens[index] = generate_text(rng, 1)
    return " ".join(tokens)


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def labels(
    spark: SparkSession, label_col: str, values: Iterable[int | None]
) -> DataFrame:
    values = pa.array(values, pa.int32())
    doc_ids = pa.array(range(len(values)), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, label_col: values}))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def edge_case_texts() -> list[str | None]:
    rng = Random(0)
    duplicate_text = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    return [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "É a b c\x1cd\x85e \U0001f600\x00 <#>",
        "a b c d e f g h " * 3 + "x",
        "same line\n\nsame line\n \nsame line\r\n \n",
        duplicate_text,
        duplicate_text.replace(" ", "\t\n"),
        long_text,
        mutate_text(rng, long_text, 40),
        "x" * 70_000,
        None,
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, duplicate rows, an ID with two texts, and null IDs."""
    rng = Random(1)
    duplicate = (100, generate_text(rng, 40), "en", "web")
    extra_rows = [
        (doc_id, generate_text(rng, 40), None, "web") for doc_id in (101, 101, None)
    ]
    return [
        *enumerate(edge_case_texts()),
        duplicate,
        duplicate,
        *extra_rows,
        (None, duplicate[1]),
        (None, None),
    ]


def stored(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_sql(query_name: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name, arrow_table in tables.items():
            conn.register(table_name, arrow_table)
        return conn.sql(
            (files("tidehouse.llm") / f"{query_name}.sql").read_text()
        ).to_arrow_table()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def near_duplicates(rows: list[tuple]) -> list[tuple]:
    """Group near-duplicate texts by brute-force pairwise Jaccard similarity of their shingles."""
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if groups[i] != groups[j] and is_similar(shingle_sets[i], shingle_sets[j], 75):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    min_doc_ids = {}
    for (doc_id, *_), group in zip(rows, groups):
        if doc_id is not None:
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    return [
        (
            row[0],
            len(shingles),
            min_doc_ids.get(group),
            row[0] == min_doc_ids.get(group),
        )
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def remove_similar_lines(
    texts: Iterable[str | None], threshold_pct: int = 80
) -> list[tuple]:
    """Remove lines similar to any earlier line and return (text, removed line count) pairs."""
    seen_token_sets, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            tokens = frozenset(words(line))
            if not any(
                is_similar(tokens, other, threshold_pct) for other in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.add(tokens)
        results.append(
            (text and "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return results
