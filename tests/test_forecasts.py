"""Tests for forecasts with custom settings, missing data and backfills."""

import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from gridseries.functions.calendar import LEGACY_CALENDAR
from gridseries.plans.datasets.settings import (
    DEFAULT_FILTERS,
    FeatureSettings,
    settings_from_json,
    settings_to_json,
)
from gridseries.plans.datasets.tables import training_table
from gridseries.plans.frequency import backfill
from gridseries.plans.models import restatement
from gridseries.plans.models.areas import all_sources_forecast
from gridseries.plans.models.fitting import fit_bayesian_ridge, fit_site_models
from tests.helpers import assert_tables_equal, at, to_pandas, read_table, run_statement
from tests.test_model_jobs import ridge_predictions

KEY = ["ts", "site_id"]
READING_KEY = [*KEY, "dataset"]


def to_feature_matrix(table: pd.DataFrame) -> np.ndarray:
    unit_quantities = [
        [quantity for _, quantity in row] for row in table["unit_quantities"]
    ]
    scalar_features = table.drop(
        columns=[*KEY, "area_id", "battery_output"], errors="ignore"
    ).select_dtypes("number")
    return np.hstack(
        [
            scalar_features,
            np.stack(table["frequency_stats"]),
            np.stack(table["history"]),
            unit_quantities,
        ]
    )


def test_model_jobs_use_stored_training_table_settings(spark, medium_dir, tmp_path):
    features = FeatureSettings(
        sides=("frequency", "day_ahead"),
        history_inputs=("day_ahead_price", "disp_ffr_mw"),
        periods=((at("2000-01-01"), at("2030-01-01")),),
        battery_mw=64.0,
        calendar=LEGACY_CALENDAR,
    )
    filters = replace(DEFAULT_FILTERS, sigmas=1.0)
    assert settings_from_json(settings_to_json(features, filters)) == (
        features,
        filters,
    )
    table = to_pandas(
        training_table(spark, medium_dir, tmp_path, features=features, filters=filters)
    )
    original_files = set(tmp_path.glob("training_table/*.parquet"))
    joined = table.merge(
        run_statement(medium_dir, "aligned_all_sources").to_pandas(),
        on=KEY,
        suffixes=("", "_usual"),
    )
    assert_allclose(joined["disp_ffr_mw"], 2 * joined["disp_ffr_mw_usual"], atol=1e-9)
    assert_allclose(joined["day_ahead_price"], joined["day_ahead_price_usual"])
    assert table["in_dx"].all() and (table["is_winter"] == (table["season"] == 4)).all()

    terms = set(to_pandas(fit_bayesian_ridge(spark, medium_dir, tmp_path))["term"])
    assert {
        "day_ahead_price",
        "day_ahead_price_avg_24h",
    } <= terms and "cleared_volume_dcl" not in terms
    fit_rows = (
        to_pandas(fit_site_models(spark, medium_dir, tmp_path))
        .groupby("site_id")["fit_rows"]
        .max()
    )
    assert (
        fit_rows.tolist()
        == table.groupby("site_id")
        .size()
        .reindex(fit_rows.index, fill_value=0)
        .tolist()
    )
    assert set(tmp_path.glob("training_table/*.parquet")) == original_files


def test_fits_ridge_model_per_area_using_its_generation_units(
    spark, medium_dir, tmp_path
):
    result = to_pandas(all_sources_forecast(spark, medium_dir, tmp_path), READING_KEY)
    flags = (
        run_statement(medium_dir, "service_period_flag")
        .to_pandas()
        .sort_values(READING_KEY, ignore_index=True)
    )
    assert result[READING_KEY].equals(flags[READING_KEY])
    assert (
        result["day_ahead_price_avg_24h"].isna() == (result["subset"] == "dropped")
    ).all()

    tables = {
        name: pd.read_parquet(tmp_path / f"area_forecast/{name}")
        for name in ("models", "scores")
    }
    training, scoring = (
        pd.read_parquet(tmp_path / f"area_forecast/{name}_table")
        for name in ("training", "scoring")
    )
    flagged = training.merge(flags[[*KEY, "under_award"]], on=KEY)
    assert (flagged["in_dx"] == flagged["under_award"]).all() and set(
        tables["scores"]["subset"]
    ) == {"fit", "holdout"}
    unit_counts = (
        run_statement(medium_dir, "prepare_generation")
        .to_pandas()
        .groupby("area_id")["unit_name"]
        .nunique()
    )
    for area, labeled in training.sort_values(KEY).groupby("area_id"):
        n_fit = 7 * len(labeled) // 10
        test = scoring[scoring["area_id"] == area].sort_values(KEY)
        x = to_feature_matrix(pd.concat([labeled, test]))
        actual = result.query("area_id == @area and subset != 'dropped'")
        [feature_names] = tables["models"].query("area_id == @area")["feature_names"]
        assert x.shape[1] == len(feature_names) == 213 + unit_counts[area]
        assert actual["subset"].tolist() == ["fit"] * n_fit + ["holdout"] * (
            len(labeled) - n_fit
        ) + ["test"] * len(test)
        expected = ridge_predictions(
            x[:n_fit], labeled["battery_output"][:n_fit].values, x
        )
        assert_allclose(actual["prediction"], expected, atol=1e-5)


def test_initial_forecasts_ignore_backfill_merged_by_another_job(
    spark, medium_dir, tmp_path, monkeypatch
):
    fresh_df = restatement.forecast_restatement(spark, medium_dir, tmp_path / "fresh")
    assert (
        fresh_df.where("first_prediction IS NULL").count()
        and fresh_df.where("first_prediction != prediction").count()
    )
    monkeypatch.setattr(backfill, "MAX_UNFOLDED_REVISIONS", 1000)
    monkeypatch.setattr("gridseries.operators.groups.MAX_LISTED_KEYS", 0)
    backfill.frequency_backfill_merge(spark, medium_dir, tmp_path / "merged")
    assert_tables_equal(
        restatement.forecast_restatement(spark, medium_dir, tmp_path / "merged"),
        fresh_df,
    )
