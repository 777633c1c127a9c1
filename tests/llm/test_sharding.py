from collections import Counter, defaultdict
from zlib import crc32

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples
from tidehouse.llm.queries import shard_assignments
from tidehouse.llm.sharding import HashRing, assign_shards, write_shards


def assert_balanced_and_contiguous(sharded_df, n_shards: int, n_rows: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_tuples(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == n_rows and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_assigns_every_document_to_a_shard(spark, shop_archive):
    texts = stored(shop_archive, "documents").select(["doc_id", "text"])
    sharded_df = shard_assignments(spark, shop_archive)
    assert_balanced_and_contiguous(sharded_df, 40, len(texts))
    encoded = ((doc_id, text.encode()) for doc_id, text in collect_tuples(texts))
    expected = (
        (doc_id, len(text) + 16, crc32(text), "rows", None) for doc_id, text in encoded
    )
    assert_rows(sharded_df.drop("shard", "slot"), expected)


@given(
    st.lists(st.integers(0, 40), min_size=12, max_size=12),
    st.sampled_from([0.0, 0.1, 1.0]),
)
def test_clockwise_probing_skips_only_full_shards(key_counts, slack):
    ring = HashRing(4, virtual_nodes=3)
    runs = ring.plan(key_counts, slack)
    capacities = ring.capacities(sum(key_counts), slack)
    start_nodes = [node for node, count in enumerate(key_counts) for _ in range(count)]
    shards = [
        max(run for run in runs if run.first_rank <= r).shard
        for r in range(len(start_nodes))
    ]
    loads = Counter(shards)
    assert all(load <= capacities[shard] for shard, load in loads.items())
    for start_node, shard in zip(start_nodes, shards):
        probe_order = ring.owners[start_node:] + ring.owners[:start_node]
        skipped_shards = probe_order[: probe_order.index(shard)]
        assert all(loads[skipped] == capacities[skipped] for skipped in skipped_shards)


def test_adding_a_shard_or_rows_reassigns_few_keys(spark):
    def get_assignments(
        n_rows: int, n_shards: int, n_partitions: int, slack: float = 0.0
    ) -> dict:
        keys_df = spark.range(n_rows, numPartitions=n_partitions)
        return dict(
            collect_tuples(
                assign_shards(keys_df, HashRing(n_shards), "id", slack=slack).drop(
                    "slot"
                )
            )
        )

    def get_reassignments(before: dict, after: dict) -> list[int]:
        return [after[key] for key in before if after[key] != before[key]]

    baseline = get_assignments(20_000, 20, 3)
    assert get_assignments(20_000, 20, 7) == baseline
    assert (
        len(get_reassignments(baseline, get_assignments(20_000, 21, 3)))
        < 2 * 20_000 / 21
    )
    assert len(get_reassignments(baseline, get_assignments(20_200, 20, 3))) < 600
    assert set(
        get_reassignments(
            get_assignments(20_000, 20, 3, 0.5), get_assignments(20_000, 21, 3, 0.5)
        )
    ) == {20}


def test_balances_and_writes_shards_with_edge_case_rows_and_hot_key(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows() + [(7, "again")] * 300)
    )
    sharded_df = assign_shards(docs, HashRing(5), ties=["text"])
    assert_balanced_and_contiguous(sharded_df, 5, docs.count())
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=50)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    input_cols = ["doc_id", "text", "rank"]
    assert_rows(written_df.select(input_cols), collect_tuples(docs.select(input_cols)))
    assert written_df.groupBy(F.input_file_name()).count().count() == 10


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), HashRing(3)).isEmpty()
