"""Tests for source mixing against exact fractional targets and a sequential reference sampler."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from gridseries.llm.jobs import mixed_documents
from gridseries.llm.mixing import (
    MixConfig,
    cycling_weights,
    apply_mix_plan,
    named_weights,
    plan_mix,
)
from gridseries.llm.prefix_sums import group_key, with_prefix_sums
from gridseries.sources.output import create_small_dataframe
from tests.helpers import to_pandas, read_table, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def corpus(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, source string")
    )


def exact_targets(sizes: dict, weights: dict, budget_factor: int = 1) -> dict:
    targets, remaining = {}, Fraction(budget_factor * sum(sizes.values()))
    while unallocated := [source for source in sizes if source not in targets]:
        allocations = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in unallocated)
            for source in unallocated
        }
        capped = {
            source: 3 * sizes[source]
            for source in unallocated
            if allocations[source] > 3 * sizes[source]
        }
        targets, remaining = targets | (capped or allocations), remaining - sum(
            capped.values()
        )
    return targets


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that a source spans several range partitions even in small tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_prefix_sums_handle_multiple_partitions_and_duplicate_rows(spark, many_ranges):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", f"g{rng.randrange(50)}"]), pos, pos % 7)
        for pos in range(900)
    ]
    rows += [("hot", 450, 450 % 7)] * 400
    df = create_small_dataframe(spark, rows, "g string, place int, v long").repartition(
        5
    )
    result_df = with_prefix_sums(df, "g", ["place"], "v")
    expected = []
    for group in {group for group, _, _ in rows}:
        group_rows = sorted(row for row in rows if row[0] == group)
        prefix_sums = list(accumulate((value for _, _, value in group_rows), initial=0))
        expected += [
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(group_rows, prefix_sums)
        ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_copy_counts_match_systematic_sampling(spark, many_ranges):
    rng = random.Random(1)
    doc_counts = {"B": 3, "a": 700, "b": 400, "c": 90, "￿": 25, "😀": 300, None: 200}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "word\x0b" * int(rng.paretovariate(1.5) * 9), source)
        for doc_id, source in enumerate(sources)
    ]
    sizes = {
        source: sum(
            len(text) // 5 for _, text, row_source in rows if row_source == source
        )
        for source in doc_counts
    }
    targets = exact_targets(sizes, dict(zip(doc_counts, cycle([5, 2, 1]))))
    assert 1 < sum(targets[source] == 3 * sizes[source] for source in sizes) < 6

    plan_df = plan_mix(
        corpus(spark, rows), cycling_weights([5, 2, 1]), MixConfig(seed=4)
    )
    hash_exprs = (
        "xxhash64(4, identity) AS draw",
        f"pmod(xxhash64(4, {group_key('source')}), {10**12}) AS offset",
    )
    plan_rows = plan_df.selectExpr("*", *hash_exprs).orderBy("size", "draw").collect()
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        offset, rate = Fraction(source_rows[0].offset, 10**12), target / Fraction(
            sizes[source]
        )
        positions = [offset + step * rate for step in range(len(source_rows) + 1)]
        assert [row.copies for row in source_rows] == [
            math.floor(b) - math.floor(a) for a, b in zip(positions, positions[1:])
        ]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= source_rows[-1].size
            and max(row.copies for row in source_rows) <= 3
        )
    reordered_plan_df = plan_mix(
        corpus(spark, rows[::-1]).coalesce(1),
        cycling_weights([5, 2, 1]),
        MixConfig(seed=4),
    )
    assert collect_sorted_rows(reordered_plan_df) == collect_sorted_rows(plan_df)


def test_plans_and_emits_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "x " * 200_000, "ignored"),
        (4, "a b c", None),
    ]
    rows += [
        (5, "twice", "a"),
        (5, "twice", "a"),
        (5, "same id", "a"),
        (None, "no id", "a"),
    ]
    docs = corpus(spark, rows).selectExpr("*", "'old' AS copy", "0 AS identity")
    plan_df = plan_mix(docs, named_weights({"a": 1, None: 2, "empty": 5}))
    assert collect_sorted_rows(
        plan_df.select("doc_id", "size", "source_size", "target", "taken")
    ) == [
        (None, 2, 6, 18, 6),
        (1, 0, 6, 18, 0),
        (2, 0, 0, 0, 0),
        (3, 200_000, 200_000, 0, 0),
        (4, 2, 2, 6, 6),
        *[(5, 1, 6, 18, 3)] * 2,
        (5, 2, 6, 18, 6),
    ]
    mixed_df = apply_mix_plan(docs, plan_df)
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    copy_counts = {"a b c": 3, "twice": 6, "same id": 3, "no id": 3}
    assert collect_sorted_rows(mixed_df.select("text", "copy")) == sorted(
        (t, n) for t, count in copy_counts.items() for n in range(count)
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(corpus(spark, []), cycling_weights([5, 2, 1])).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        plan_mix(corpus(spark, [(1, "a", "a")]), named_weights({}, default=-1))


def test_job_allocates_full_word_budget_across_sources(spark, medium_dir):
    sizes = Counter()
    for row in read_table(medium_dir, "documents").to_pylist():
        sizes[row["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = exact_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    for source, source_rows in to_pandas(mixed_documents(spark, medium_dir)).groupby(
        "source"
    ):
        assert source_rows["size"].sum() == sizes[source] and source_rows[
            "target"
        ].unique() == pytest.approx([targets[source]])
        assert (
            abs(source_rows["taken"].sum() - targets[source])
            <= source_rows["size"].max()
        )
