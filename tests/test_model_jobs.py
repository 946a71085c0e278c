"""Tests for the model jobs, using NumPy references on the collected training table and holdout accuracy."""

from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from gridseries.jobs import get_all_jobs
from gridseries.plans.datasets.history import HISTORY_INPUTS, PACKED_FEATURES
from gridseries.plans.models.features import CATEGORICAL_FEATURES
from tests.helpers import to_pandas, read_table

KEY = ["ts", "site_id"]


@dataclass
class Table:
    """A feature table sorted by timestamp, with one column per feature."""

    keys: pd.DataFrame
    x: pd.DataFrame
    y: np.ndarray | None

    @classmethod
    def of(cls, pdf: pd.DataFrame) -> "Table":
        pdf = pdf.sort_values(KEY, ignore_index=True)
        label = (
            pdf.pop("battery_output").to_numpy() if "battery_output" in pdf else None
        )
        unpacked = [
            pd.DataFrame(np.stack(pdf.pop(column)), columns=names)
            for column, names in PACKED_FEATURES.items()
        ]
        return cls(
            pdf[KEY],
            pd.concat([pdf.drop(columns=KEY), *unpacked], axis=1).astype(float),
            label,
        )

    @property
    def numeric(self) -> pd.DataFrame:
        return self.x.drop(columns=CATEGORICAL_FEATURES)


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def run(spark, medium_dir, output):
    """Return a job runner. All jobs share an output directory, so they reuse one training table."""

    def run_job(name: str, order_by=(), **settings) -> pd.DataFrame:
        return to_pandas(
            get_all_jobs()[name](spark, medium_dir, output, **settings), order_by
        )

    return run_job


@pytest.fixture(scope="module")
def table(run) -> Table:
    return Table.of(run("training_table"))


@pytest.fixture(scope="module")
def unseen(run) -> Table:
    return Table.of(run("scoring_table"))


def standardize(x, reference=None) -> np.ndarray:
    x, reference = np.asarray(x), np.asarray(x if reference is None else reference)
    std = reference.std(axis=0)
    return (x - reference.mean(axis=0)) / np.where(std < 1e-6, np.inf, std)


def ridge_predictions(x, y, x_new) -> np.ndarray:
    z = standardize(x)
    weights = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (y - y.mean()))
    return standardize(x_new, x) @ weights + y.mean()


def linear_fit_mae(table: Table, train=slice(None), test=slice(None)) -> float:
    signal = table.x["disp_ffr_percent_mean"].to_numpy()
    return np.abs(
        np.polyval(np.polyfit(signal[train], table.y[train], 1), signal[test])
        - table.y[test]
    ).mean()


def test_feature_tables_have_200_features_with_packed_names_sorted(table, unseen):
    assert (
        table.x.shape[1] == 200
        and list(unseen.x) == list(table.x)
        and table.numeric.shape[1] == 185
    )
    assert all(names == sorted(names) for names in PACKED_FEATURES.values())


def test_penalized_weights_satisfy_kkt_conditions(run, table):
    weights = run("fit_penalized_linear").pivot(
        index="term", columns="model", values="coefficient"
    )
    z, n = standardize(table.x), len(table.y)
    for model, l1_penalty, l2_penalty in (
        ("ridge", 0, 1 / n),
        ("lasso", 1, 0),
        ("elastic_net", 0.5, 0.5),
    ):
        w = weights[model][table.x.columns].to_numpy()
        neg_gradient = (
            z.T @ (table.y - weights[model]["intercept"] - z @ w) / n - l2_penalty * w
        )
        assert w.any() and (np.abs(neg_gradient) <= l1_penalty + 1e-6).all()
        assert_allclose(
            neg_gradient[w != 0], l1_penalty * np.sign(w[w != 0]), atol=1e-6
        )
    assert_allclose(weights.loc["intercept"], table.y.mean())


def test_huber_converges_near_minimum_loss(run, table):
    coefficients = run("fit_huber").set_index("term")["coefficient"]
    design = np.column_stack([standardize(table.x), np.ones(len(table.y))])
    penalty = np.diag([1e-4] * 200 + [0])

    def compute_loss(w, scale):
        scaled_error = np.abs(table.y - design @ w) / scale
        return (
            np.sum(
                scale
                + scale
                * np.where(
                    scaled_error < 1.35, scaled_error**2, 2.7 * scaled_error - 1.8225
                )
            )
            + w @ penalty @ w
        )

    w, scale = coefficients[[*table.x, "intercept"]].to_numpy(), coefficients["scale"]
    fitted_loss = compute_loss(w, scale)
    for _ in range(40):
        scale = min(
            scale * np.linspace(0.9, 1.1, 21),
            key=lambda candidate: compute_loss(w, candidate),
        )
        weighted_design = design.T * np.minimum(
            1, 1.35 * scale / np.maximum(np.abs(table.y - design @ w), 1e-12)
        )
        w = np.linalg.solve(
            weighted_design @ design + scale * penalty, weighted_design @ table.y
        )
    assert len(coefficients) == 202 and fitted_loss <= 1.002 * compute_loss(w, scale)


def test_bayesian_ridge_converges_to_fixed_point(run, table):
    coefficients = run("fit_bayesian_ridge").set_index("term")["coefficient"]
    z = standardize(table.x)
    y = table.y - table.y.mean()
    w = coefficients[table.x.columns].to_numpy()
    alpha = coefficients["noise_precision"]
    lambda_ = coefficients["weight_precision"]
    eigenvalues = np.linalg.svd(z, compute_uv=False) ** 2
    effective_dof = np.sum(alpha * eigenvalues / (lambda_ + alpha * eigenvalues))
    assert_allclose(
        w, np.linalg.solve(z.T @ z + lambda_ / alpha * np.eye(200), z.T @ y), atol=1e-7
    )
    assert_allclose(
        [alpha, lambda_],
        [(len(y) - effective_dof) / np.sum((y - z @ w) ** 2), effective_dof / (w @ w)],
        rtol=1e-4,
    )


def test_site_models_are_trained_independently(run, table, unseen):
    predictions = run("fit_site_models", KEY)
    assert len(predictions) == len(unseen.x)
    for site, rows in predictions.groupby("site_id"):
        site_mask = (table.keys["site_id"] == site).to_numpy()
        expected = (
            ridge_predictions(
                table.x[site_mask], table.y[site_mask], unseen.x.loc[rows.index]
            )
            if site_mask.any()
            else np.nan
        )
        assert (rows["fit_rows"] == site_mask.sum()).all()
        assert_allclose(rows["prediction"], expected, atol=1e-6)


def test_backtest_trains_only_on_earlier_periods(run, table):
    rank = table.keys["ts"].rank(method="dense").to_numpy(int) - 1
    period = 7 * rank // (rank.max() + 1)
    expected = []
    for fold in range(1, 7):
        train, test = period < fold, period == fold
        errors = np.abs(
            ridge_predictions(table.x[train], table.y[train], table.x) - table.y
        )
        rmse = np.mean(errors[test] ** 2) ** 0.5
        expected.append(
            [
                fold,
                train.sum(),
                test.sum(),
                errors[train].mean(),
                errors[test].mean(),
                rmse,
            ]
        )
    scores = run("time_ordered_backtest", ["fold"])
    assert (
        scores.pop("first_ts").tolist()
        == table.keys["ts"].groupby(period).min()[1:].tolist()
    )
    assert_allclose(scores, expected, atol=1e-7)


def test_learning_curve_expands_training_window_backwards(run, table):
    split_index, expected = len(table.y) * 7 // 10, []
    for tenths in range(1, 11):
        train_size = -(-split_index * tenths // 10)
        train = slice(split_index - train_size, split_index)
        errors = np.abs(
            ridge_predictions(table.x[train], table.y[train], table.x) - table.y
        )
        expected.append(
            [
                tenths,
                train_size,
                len(errors) - split_index,
                errors[train].mean(),
                errors[split_index:].mean(),
            ]
        )
    assert_allclose(run("learning_curve", ["tenths"]), expected, atol=1e-7)


def test_feature_group_importance_ablates_each_group(run, table):
    scores = run("feature_group_importance").set_index("left_out")
    split_index = len(table.y) * 7 // 10
    feature_counts = dict(
        none=200,
        weather=183,
        calendar=180,
        regime=199,
        auction=172,
        frequency=66,
        history=92,
    )
    assert scores["features"].to_dict() == feature_counts
    for group, pattern in (
        ("none", "^$"),
        ("auction", "^clear"),
        ("frequency", "^(?:f|delta|disp|efa)_"),
    ):
        x = table.x.loc[:, ~table.x.columns.str.contains(pattern)]
        mae = np.abs(
            ridge_predictions(x[:split_index], table.y[:split_index], x[split_index:])
            - table.y[split_index:]
        ).mean()
        mae_increase = mae - scores["test_mae"]["none"]
        assert_allclose(
            scores.loc[group, ["test_mae", "mae_increase"]],
            [mae, mae_increase],
            atol=1e-7,
        )


def test_residual_profile(run, table):
    predictions = ridge_predictions(table.x, table.y, table.x)
    residuals = pd.DataFrame(
        {
            "p": predictions,
            "y": table.y,
            "r": table.y - predictions,
            "e": np.abs(table.y - predictions),
        }
    )
    groups = residuals.groupby([table.x["in_dx"], np.floor(predictions)])
    expected = pd.concat(
        [groups.size(), groups.mean(), groups["r"].std()], axis=1
    ).reset_index()
    assert_allclose(
        run("residual_profile", ["in_dx", "prediction_bin"]), expected, atol=1e-7
    )


def test_feature_contributions(run, table):
    ranked = run("feature_contributions", ["feature_rank"])
    contributions = (
        standardize(table.x[ranked["feature"]]) * ranked["weight"].to_numpy()
    )
    assert ranked["mean_contribution"].is_monotonic_decreasing
    assert_allclose(
        contributions.sum(axis=1) + table.y.mean(),
        ridge_predictions(table.x, table.y, table.x),
        atol=1e-7,
    )
    assert_allclose(
        ranked["mean_contribution"], np.abs(contributions).mean(axis=0), atol=1e-9
    )


def test_cooks_distance(run, table):
    basis, _ = np.linalg.qr(
        np.column_stack([standardize(table.x[HISTORY_INPUTS]), np.ones(len(table.y))])
    )
    leverage = np.square(basis).sum(axis=1)
    residual = table.y - basis @ (basis.T @ table.y)
    distance = (
        residual**2
        * leverage
        / (10 * (residual @ residual) / (len(residual) - 10) * (1 - leverage) ** 2)
    )
    expected = np.column_stack([residual, leverage, distance])
    assert_allclose(run("cooks_distance", KEY).drop(columns=KEY), expected, atol=1e-9)
