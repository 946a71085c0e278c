"""Tests comparing whitening with NumPy's SVD and exact integer arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from gridseries.llm import whitening
from gridseries.llm.jobs import whitened_embeddings
from gridseries.llm.whitening import Whitening
from gridseries.sources.output import create_small_dataframe
from tests.helpers import to_pandas, read_table, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit k components on the distinct points and return all whitened points and the explained variance ratios."""
    distinct = np.unique(points, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    axes = (
        axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    )
    whitened = (
        (points - distinct.mean(axis=0))
        @ axes[:k].T
        / singular_values[:k]
        * len(distinct) ** 0.5
    )
    return whitened, singular_values[:k] ** 2 / np.sum(singular_values**2)


def run_job(spark, input_dir, rows: list[dict], schema: pa.Schema):
    pq.write_table(pa.Table.from_pylist(rows, schema), input_dir / "embeddings.parquet")
    return to_pandas(whitened_embeddings(spark, input_dir), ["vec_id", "component"])


def test_matches_svd_across_blocks_with_large_offset_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_BLOCK_CELLS", 6 * 37)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) + 1e7
    points[600:] = points[3]
    df = vectors(spark, enumerate(points.tolist()))
    model, (expected, variance_ratios) = Whitening.fit(df, 4), brute_force(points, 4)
    assert model.count == 600 and model.identity_error < 1e-9
    assert_allclose(model.explained, variance_ratios, rtol=1e-9)
    assert_allclose(
        np.stack(to_pandas(model.apply(df), ["vec_id"])["whitened"]),
        expected,
        atol=1e-6,
    )


def test_drops_invalid_vectors_and_overwrites_output_column(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    df = vectors(
        spark,
        [*enumerate(invalid_vectors), (7, [2.0, 0.0]), (7, [2.0, 0.0]), (None, [])],
    )
    model = Whitening.fit(df, 16)
    whitened_df = model.apply(df.selectExpr("*", "0 AS whitened", "1 AS position"))
    assert whitened_df.columns == [
        *df.columns,
        "position",
        "whitened",
    ] and model.explained == [1]
    assert collect_sorted_rows(
        whitened_df.select("vec_id", "position", "whitened")
    ) == [(None, 1, [-1]), (7, 1, [1]), (7, 1, [1])]
    assert model.apply(vectors(spark, [])).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [3.0, 4.0]), (2, [3.0, 4.0])]])
def test_zero_variance_yields_no_components(spark, small_dir, tmp_path, rows):
    whitened_df = Whitening.fit(vectors(spark, rows), 2).apply(vectors(spark, rows))
    assert collect_sorted_rows(whitened_df.select("vec_id", "whitened")) == [
        (vec_id, []) for vec_id, _ in rows
    ]
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    assert run_job(
        spark, tmp_path, records, read_table(small_dir, "embeddings").schema
    ).empty


def test_job_matches_svd_and_integer_outputs_are_exact(spark, small_dir, tmp_path):
    sample = read_table(small_dir, "embeddings").sort_by("vec_id")
    rows = sample.to_pylist()
    rows += [rows[0] | {"vec_id": 10**6 + i} for i in range(50)]
    points = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 10**6
    )
    actual = run_job(
        spark,
        tmp_path,
        [*rows, {"vec_id": -1}, {"vec_id": -2, "embedding": [math.nan]}],
        sample.schema,
    )

    distinct, (expected, variance_ratios) = np.unique(points, axis=0), brute_force(
        points, 16
    )
    assert set(actual["n"]) == {len(distinct)} and actual["component"].tolist() == list(
        range(1, 17)
    ) * len(rows)
    assert (
        actual["deviation"][::16].tolist()
        == np.square(len(distinct) * points - distinct.sum(axis=0)).sum(1).tolist()
    )
    assert_allclose(actual["whitened"], expected.ravel(), atol=1e-7)
    assert_allclose(actual["explained"], np.tile(variance_ratios, len(rows)), rtol=1e-9)
    assert (
        actual["identity_error"].nunique() == 1
        and 0 < actual["identity_error"][0] < 1e-9
    )
