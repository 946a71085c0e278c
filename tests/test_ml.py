"""Tests for the ML components on small synthetic datasets with a known signal."""

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pytest

from gridseries.ml import arrays, linear
from gridseries.ml.examples import Examples
from gridseries.ml.grouped import fit_predict_by_group
from gridseries.ml.moments import Moments
from gridseries.plans.models.diagnostics import compute_influence
from gridseries.sources.output import create_small_dataframe
from tests.helpers import to_pandas, collect_sorted_rows


def make_examples(spark, x: np.ndarray, y: np.ndarray, partitions: int = 2) -> Examples:
    schema = "id long, features array<double>, label double"
    df = create_small_dataframe(
        spark, zip(range(len(y)), x.tolist(), y.tolist()), schema
    )
    return Examples(
        df.repartition(partitions), ["id"], [f"x{index}" for index in range(x.shape[1])]
    )


@pytest.fixture(scope="module")
def planted() -> tuple[np.ndarray, np.ndarray]:
    """Generate (x, y) with two informative features, a collinear one, a constant and noise with a large mean."""
    rng = np.random.default_rng(5)
    a, b, noise = rng.normal(size=(3, 600))
    return np.column_stack(
        [a, b, 2 * a, np.full(600, 0.1), 1e8 + noise]
    ), 3 * a - b + rng.normal(0, 0.1, 600)


def test_merging_moments_is_numerically_stable(planted):
    x, _ = planted
    merged = reduce(add, map(Moments.of, np.split(x, [1, 2, 300])), Moments.empty(5))
    np.testing.assert_allclose(
        merged.scatter, np.cov(x.T, bias=True) * len(x), atol=1e-5
    )
    assert merged.count == len(x) and merged.variance[3] == 0


def test_moments_are_accurate_with_more_partitions_than_merge_buckets(spark, planted):
    x, y = planted
    moments = make_examples(
        spark, x, y, partitions=arrays.NUM_MERGE_BUCKETS + 3
    ).moments
    np.testing.assert_allclose(
        moments.scatter, Moments.of(np.column_stack([x, y])).scatter, atol=1e-5
    )


def test_fits_one_model_per_group_beyond_max_open_groups(spark):
    num_groups = 2 * arrays.MAX_OPEN_GROUPS + 1
    training = spark.range(3 * num_groups, numPartitions=2).selectExpr(
        "id",
        f"id % {num_groups} AS site",
        f"array(double(id div {num_groups})) AS features",
        "features[0] * site AS label",
    )
    scoring = spark.range(num_groups + 1).selectExpr(
        "id", "id AS site", "array(10D) AS features"
    )
    training, scoring = (Examples(df, ["id"], ["x"]) for df in (training, scoring))
    predictions_df = fit_predict_by_group(
        training, scoring, "site", linear.least_squares
    )
    expected = [(site, 3, pytest.approx(10 * site)) for site in range(num_groups)]
    assert collect_sorted_rows(
        predictions_df.select("site", "fit_rows", "prediction")
    ) == [*expected, (num_groups, 0, None)]


def test_huber_is_robust_to_outliers_unlike_least_squares(spark, planted):
    x, y = planted
    with_outliers = make_examples(spark, x, y + 100 * (np.arange(len(y)) % 20 == 0))
    assert np.abs(linear.least_squares(with_outliers.moments).predict(x) - y).mean() > 4
    assert np.abs(linear.huber(with_outliers).predict(x) - y).mean() < 0.1


def test_cooks_distance_is_undefined_for_exact_fit_or_leverage_of_one(spark):
    x = np.array([[0.0, 0], [1, 0], [2, 0], [3, 0], [4, 1]])
    exact = to_pandas(compute_influence(make_examples(spark, x, 2 * x[:, 0])))
    noisy = to_pandas(
        compute_influence(make_examples(spark, x, np.array([0.0, 2, 1, 5, 3]))), ["id"]
    )
    assert exact["cooks_d"].isna().all()
    assert noisy["cooks_d"].isna().tolist() == [False] * 4 + [True]


def with_read_counter(examples: Examples):
    """Return instrumented examples and an accumulator that counts the rows read from them."""
    rows_read = examples.rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return (
        examples.with_rows(examples.rows.mapInArrow(count_rows, examples.rows.schema)),
        rows_read,
    )


def test_array_aggregator_emits_one_group_state_per_batch():
    input_batch = pa.record_batch({"group": [*range(300), 7], "values": [[1.0]] * 301})
    output_batches = list(
        arrays.ArrayAggregator(lambda matrix: matrix.sum(axis=0))._summarize_partition(
            iter([input_batch])
        )
    )
    assert {len(batch) for batch in output_batches} == {1}
    totals = {
        batch["group"][0].as_py(): np.frombuffer(batch["state"][0].as_py()).item()
        for batch in output_batches
    }
    assert totals == dict.fromkeys(range(300), 1.0) | {7: 2.0}
