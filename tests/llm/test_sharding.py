"""Tests that shard assignment is balanced and deterministic, and that adding shards moves as few rows as possible."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from gridseries.llm.jobs import document_shards
from gridseries.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.helpers import to_pandas, read_table, collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents


def assert_contiguous_slots(assignments) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )


def reference_jump_hash(key: int, num_shards: int) -> int:
    """Compute the jump consistent hash of one key, using SplitMix64 seeded with Spark's xxhash64 of the key."""
    state = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), seed=42)
    shard = 0
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        state = (state + 0x9E3779B97F4A7C15) % 2**64
        bits = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        bits = (bits ^ bits >> 27) * 0x94D049BB133111EB % 2**64
        next_shard = (shard + 1) * 2**53 // (((bits ^ bits >> 31) >> 11) + 1)
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 500])
def test_resharding_is_balanced_and_moves_keys_only_to_new_shard(shards):
    keys = np.arange(-100_000, 100_000)
    before = jump_hash(keys, shards)
    after = jump_hash(keys, shards + 1)
    assert set(after[before != after].tolist()) == {shards}
    expected_size = len(keys) / (shards + 1)
    assert np.abs(np.bincount(after) - expected_size).max() < 5 * expected_size**0.5


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs = documents(
        spark,
        [None, "", "x" * 500_000, "a", "a", "b", "c"],
        [1, -2, 2**63 - 1, 4, 4, None, None],
    )
    sharded_df = assign_shards(docs.selectExpr("*", "'old' AS Shard"), 3)
    assignments = to_pandas(sharded_df)
    assert (
        sharded_df.columns == [*docs.columns, "shard", "slot"] and len(assignments) == 7
    )
    assert assignments.groupby("doc_id", dropna=False)["shard"].nunique().max() == 1
    assert_contiguous_slots(assignments)

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 7 and all(
        slots == sorted(slots) and len(slots) <= 2 for slots in slots_per_file
    )


def test_shard_depends_only_on_key(spark):
    subset_shards = collect_by_id(
        assign_shards(spark.range(50).selectExpr("int(id) AS id"), 7, "id"), "shard"
    )
    assert (
        subset_shards.items()
        < collect_by_id(
            assign_shards(spark.range(500, numPartitions=5), 7, "id"), "shard"
        ).items()
    )


def test_slots_for_duplicate_keys_are_independent_of_input_order(spark):
    texts = list("abcdefghijklmnopqrst")
    forward_df, reversed_df = (
        assign_shards(documents(spark, ordering, [7] * 20), 3)
        for ordering in (texts, texts[::-1])
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)


def test_string_keys_move_only_to_new_shards(spark):
    moved = to_pandas(
        rows_to_move(
            spark.range(6000).selectExpr("'page ' || id AS url"), 10, 12, "url"
        )
    )
    assert set(moved["grown_shard"]) == {10, 11} and len(moved) == pytest.approx(
        1000, rel=0.15
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()


def test_job_reports_shard_metadata_for_every_document(spark, medium_dir):
    assignments = to_pandas(document_shards(spark, medium_dir), ["doc_id"])
    encoded_texts = [
        text.encode()
        for text in read_table(medium_dir, "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    ]
    assert assignments[["size", "text_crc32"]].values.tolist() == [
        [len(text) + 16, zlib.crc32(text)] for text in encoded_texts
    ]
    assert set(assignments["shard"]) == set(range(40))
    for column, num_shards in (("shard", 40), ("grown_shard", 41)):
        assert assignments[column].tolist() == [
            reference_jump_hash(key, num_shards)
            for key in assignments["doc_id"].tolist()
        ]
    assert set(
        assignments["grown_shard"][assignments["grown_shard"] != assignments["shard"]]
    ) == {40}
    assert_contiguous_slots(assignments)
