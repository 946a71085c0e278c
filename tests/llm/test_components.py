"""Tests for connected components and contiguous indexing within groups."""

import random

import numpy as np

from gridseries.llm.components import connected_components, merge_labels
from gridseries.llm.numbering import with_group_index
from gridseries.sources.output import create_small_dataframe
from tests.llm.corpus import collect_by_id, components


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    actual = collect_by_id(
        connected_components(
            create_small_dataframe(spark, [*edges, (None, 3)], "x long, y long")
        ),
        "component",
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        create_small_dataframe(spark, [], "x long, y long")
    ).isEmpty()


def test_merge_labels_merges_components_incrementally():
    left, right = np.random.default_rng(0).integers(300, size=(2, 200))
    partial_labels = merge_labels(np.arange(300), left[:90], right[:90])
    expected = components(range(300), zip(left.tolist(), right.tolist()))
    assert merge_labels(partial_labels, left[90:], right[90:]).tolist() == list(
        expected.values()
    )


def test_skewed_group_index_is_contiguous_and_independent_of_partitioning(spark):
    def collect_indices(num_partitions: int) -> dict:
        df = spark.range(3000, numPartitions=num_partitions).selectExpr(
            "id", "if(id < 2990, 0, id % 2 + 1) AS kind"
        )
        return collect_by_id(
            with_group_index(df, "kind", ["id"], "number"), "kind", "number"
        )

    actual = collect_indices(1)
    assert sorted(actual.values()) == [
        (kind, n) for kind, size in enumerate([2990, 5, 5]) for n in range(size)
    ]
    assert actual == collect_indices(7)
