"""Tests for encoding, boosted imputation and wide ridge regression on small synthetic datasets."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from gridseries.ml import linear
from gridseries.ml.examples import Examples
from gridseries.ml.grouped import fit_ridge_by_group
from gridseries.ml.moments import Moments
from gridseries.ml.wide import wide_ridge
from gridseries.sources.output import create_small_dataframe
from tests.helpers import at, read_table, collect_sorted_rows
from tests.test_ml import make_examples
from tests.test_model_jobs import standardize

LEVELS = {"few": "few", "many": "many"}


def make_sparse_unit_data(
    rng: np.random.Generator, num_rows: int, num_units: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate (x, y) with four correlated features plus sparse unit columns, one always on and one always off."""
    dense = rng.normal(size=(num_rows, 1)) + rng.normal(0, 0.01, (num_rows, 4)) + 1e4
    sparse = rng.uniform(50, 500, (num_rows, num_units)) * (
        rng.random((num_rows, num_units)) < 0.1
    )
    sparse[:, :2] = 300.1, 0
    return np.hstack([dense, sparse]), dense[:, 0] + sparse[:, 5] / 100 + rng.normal(
        0, 0.1, num_rows
    )


def test_grouped_ridge_matches_normal_equations_for_wide_and_narrow_groups(spark):
    rng = np.random.default_rng(1)
    datasets = [
        make_sparse_unit_data(rng, num_rows, num_units)
        for num_rows, num_units in ((300, 8), (300, 40), (25, 40), (1, 40))
    ]
    rows = [
        (group, features, label)
        for group, (x, y) in enumerate(datasets)
        for features, label in zip(x.tolist(), y.tolist())
    ]
    training_df = create_small_dataframe(
        spark, rows, "area bigint, features array<double>, label double"
    ).repartition(3)
    models = collect_sorted_rows(
        fit_ridge_by_group(
            Examples(training_df, [], list("abcd")), "area", max_dense=20
        )
    )
    assert len(models) == len(datasets)
    for (_, fit_rows, intercept, weights), (x, y) in zip(models, datasets):
        reference_model = linear.ridge(Moments.of(np.column_stack([x, y])))
        assert fit_rows == len(y)
        assert_allclose(weights, reference_model.raw_weights, atol=1e-8)
        assert_allclose(x @ weights + intercept, reference_model.predict(x), atol=1e-6)


def test_wide_ridge_converges_in_few_passes_with_10k_units(spark):
    x, y = make_sparse_unit_data(np.random.default_rng(2), 150, 10_001)
    model = wide_ridge(make_examples(spark, x, y).rows, 4, 10_001)
    z = standardize(x)
    assert_allclose(
        model.weights,
        z.T @ np.linalg.solve(z @ z.T + np.eye(len(z)), y - y.mean()),
        atol=1e-7,
    )
    assert model.extras["passes"] < 40
