"""Tests for the feature binning used by boosted trees."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from gridseries.ml import binning
from gridseries.ml.binning import Binning
from tests.test_ml import make_examples


@pytest.fixture(scope="module")
def curved() -> tuple[np.ndarray, np.ndarray]:
    """Return regression data with an interaction, an absolute-value term, a binary feature and a constant feature."""
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [*rng.normal(size=(3, 700)), rng.random(700) < 0.1, np.full(700, 0.1)]
    )
    return x, x[:, 0] * x[:, 1] + np.abs(x[:, 2]) + x[:, 0] + 2 * x[:, 3] + rng.normal(
        0, 0.1, 700
    )


def test_bin_thresholds_separate_rare_values_and_ignore_rounding_noise(spark):
    index = np.arange(1000.0)
    x = np.column_stack(
        [
            index > 0,
            0.3 + index % 2 * 1e-15,
            np.maximum(index - 979, 0) ** 2,
            index * np.nan,
        ]
    )
    rare, noisy, tail, missing = Binning.fit(
        make_examples(spark, x, index), 1000, 16
    ).thresholds
    assert rare == [0.5] and noisy == missing == [] and 7 <= len(tail) < 16
