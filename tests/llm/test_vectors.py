"""Tests comparing embedding deduplication and top-k search with brute-force results."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from gridseries.llm.cover_tree import CoverTree, DualSearch
from gridseries.llm.search import CellIndex, quantize_embeddings, top_inner_products
from gridseries.llm.small_world import SmallWorld
from gridseries.llm.vector_duplicates import (
    VectorMatchConfig,
    find_near_duplicate_vectors,
)
from gridseries.sources.output import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import collect_by_id, components, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_wider_beam_improves_nearest_neighbor_recall():
    vectors, queries = np.split(
        units(np.random.default_rng(0).normal(size=(3200, 32))).astype(np.float32),
        [3000],
    )
    graph = SmallWorld.build(vectors)
    nearest = (queries @ vectors.T).argmax(axis=1)
    narrow_recall, wide_recall = (
        (graph.search(queries, beam)[:, 0] == nearest).mean() for beam in (2, 128)
    )
    assert len(graph.layers) == 3 and narrow_recall < 0.8 and wide_recall > 0.97


@pytest.mark.parametrize(
    "match", [VectorMatchConfig(), VectorMatchConfig(shard_size=500, first_beam=1)]
)
def test_finds_near_duplicates_in_pairs_chains_and_dense_clusters(spark, match):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1200, 48))
    dense = rng.normal(size=48) + rng.normal(0, 0.13, (400, 48))
    chain = rng.normal(size=48) + np.cumsum(rng.normal(0, 0.15, (40, 48)), axis=0)
    vectors = rng.permutation(
        np.vstack(
            [base, base[:300] + rng.normal(0, 0.19, (300, 48)), dense, dense[:9], chain]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    is_edge = (units(vectors) @ units(vectors).T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(is_edge, False)
    roots = components(range(len(vectors)), np.argwhere(is_edge).tolist())

    df = embeddings(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual = collect_by_id(
        find_near_duplicate_vectors(df, match, "label"), "n_links", "component_id"
    )
    assert all(
        degree <= is_edge[node].sum() and roots[root] == roots[node]
        for node, (degree, root) in actual.items()
    )
    assert (
        np.mean(
            [
                actual[node] == (is_edge[node].sum(), roots[node])
                for node in roots
                if is_edge[node].any()
            ]
        )
        > 0.99
    )


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0], 2),
        (15, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (20, [1.0, 0.0], 1),
        (21, [1e200, 1e198], 1),
        *[(22, [1e-200, 0.0], 1)] * 2,
        (None, [1.0, 0.0], 1),
    ]
    expected = [(n, 0, n, True) for n in range(16)] + [
        (n, 3, 20, n == 20) for n in (20, 21, 22, 22)
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(embeddings(spark, rows), within="label")
        )
        == expected
    )


def test_cover_tree_pruning_preserves_exact_results():
    rng = np.random.default_rng(2)
    data, queries = (
        rng.normal(0, 1000, (size, 3)).astype(np.int64) for size in (20_000, 3000)
    )
    tree = CoverTree(data)
    for node, radius in enumerate(tree.radii):
        assert (
            np.linalg.norm(
                data[tree.members(np.array([node]))] - tree.centres[node], axis=1
            ).max()
            <= radius + 1e-9
        )
    search = DualSearch(CoverTree(queries), tree, 3, np.full(len(queries), -1))
    assert np.array_equal(
        search.best[:300],
        np.argsort(-queries[:300] @ data.T, axis=1, kind="stable")[:, :3],
    )
    assert search.products < 0.3 * len(data) * len(queries)


@pytest.mark.parametrize(("width", "spread"), [(2, 3), (40, 100), (4, 10**9)])
def test_top_k_is_exact_across_blocks_and_ties(spark, width, spread):
    vectors = np.random.default_rng(width).integers(-spread, spread, (1500, width))
    vectors[1000:] = vectors[7]
    df = with_conflicting_columns(
        create_small_dataframe(
            spark, enumerate(vectors.tolist()), "vec_id long, embedding array<long>"
        )
    )
    expected = []
    for query_id in range(0, 1500, 3):
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            (vec_id for vec_id in range(1500) if vec_id != query_id),
            key=lambda i: -scores[i],
        )[:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert (
        collect_sorted_rows(
            top_inner_products(df.where("vec_id % 3 = 0"), df, 4, 300, 600)
        )
        == expected
    )


def test_routes_queries_only_to_cells_that_can_reach_kth_score(spark):
    rng = np.random.default_rng(3)
    centroids = 1000 * units(rng.normal(size=(12, 32)))
    vectors = (centroids.repeat(200, axis=0) + rng.normal(0, 20, (2400, 32))).astype(
        int
    )
    df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<long>"
    )
    index = CellIndex.build(df, 200)
    _, routed_df = index.seed(df.where("vec_id % 10 = 0"), 3, 100)
    assert index.rows.count() == 2400 and len(index.centres) == 13
    assert routed_df.selectExpr("max(size(cells))").first()[0] <= 1


def test_search_excludes_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [2e7, 0.0],
        [0.0, 0.0],
        [1.0],
        [],
    ]
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in [*enumerate(vectors), (7, [1.0]), (None, [9.0, 9.0])]
    ]
    quantized_df = quantize_embeddings(embeddings(spark, rows), 256)
    result_df = top_inner_products(quantized_df.where("vec_id < 6"), quantized_df, 5)
    assert collect_sorted_rows(result_df) == [
        *[
            (0, 1, 5, 128 * 5_120_000_000),
            (0, 2, 7, 128 * 256),
            (0, 3, 6, 0),
            (0, 4, 8, 0),
        ],
        *[
            (5, 1, 7, 256 * 5_120_000_000),
            (5, 2, 0, 128 * 5_120_000_000),
            (5, 3, 6, 0),
            (5, 4, 8, 0),
        ],
    ]


@pytest.mark.parametrize("length", [2e7, 1e30], ids=["a score", "a component"])
def test_search_raises_on_int64_overflow(spark, length):
    quantized_df = quantize_embeddings(
        embeddings(spark, [(0, [length], None), (1, [length], None)]), 256
    )
    with pytest.raises(PySparkException, match="does not fit into 64 bits"):
        top_inner_products(quantized_df, quantized_df, 5).collect()


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert find_near_duplicate_vectors(empty_df).isEmpty()
    assert top_inner_products(
        quantize_embeddings(empty_df, 256), quantize_embeddings(empty_df, 256), 5
    ).isEmpty()
