"""Tests that approximate quantiles and distinct counts stay within their stated error bounds."""

import numpy as np
import pandas as pd

from gridseries.plans.contracts.ledger import active_units_approx
from gridseries.plans.frequency import quality
from gridseries.plans.sites import profile
from tests.helpers import read_table, run_statement


def assert_quantiles(
    row, values: np.ndarray, quantiles: dict[str, float], rank_error: float
) -> None:
    estimates = [row[name] for name in quantiles]
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, quantiles.values()):
        assert estimate in values
        assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - rank_error) * len(
            values
        ) - 1


def test_frequency_quantiles_are_within_rank_error(spark, awkward_dir):
    samples = run_statement(awkward_dir, "sample_responses").to_pandas()
    groups = dict(
        list(
            samples.groupby(
                ["area_id", samples["dtm"].dt.to_period("M").dt.start_time.dt.date]
            )["f"]
        )
    )
    rows = quality.frequency_quantiles_approx(spark, awkward_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.area_id, row.month_start].to_numpy()
        assert (row.samples, row.f_min, row.f_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_quantiles(row, values, quality.QUANTILES, 0.001)


def test_feature_quantiles_are_within_rank_error(spark, awkward_dir):
    readings = read_table(awkward_dir, "site_readings").to_pandas()
    rows = profile.feature_quantiles_approx(spark, awkward_dir).collect()
    assert len(rows) == readings["dataset"].nunique() * len(
        readings.select_dtypes("float64").columns
    )
    for row in rows:
        column = readings.loc[
            readings["dataset"] == row.dataset, row.column_name
        ].to_numpy()
        values = column[np.isfinite(column)]
        assert (row.filled, row.missing) == (len(values), len(column) - len(values))
        if len(values):
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            assert_quantiles(row, values, profile.QUANTILES, 0.01)
        else:
            assert row[4:] == (None,) * 5


def test_distinct_unit_and_company_counts_are_within_tolerance(spark, awkward_dir):
    ledger = run_statement(awkward_dir, "contract_ledger").to_pandas()
    accepted = ledger[ledger["status"] == "Accepted"].dropna(
        subset=["service", "start_ts"]
    )
    rollup = pd.concat(
        [
            accepted.assign(month=accepted["start_ts"].dt.strftime("%Y-%m")),
            accepted.assign(month="all"),
        ]
    )
    groups = dict(list(rollup.groupby(["service", "month"])))
    rows = active_units_approx(spark, awkward_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row.service, row.start_month]
        assert row.contracts == len(group)
        for estimate, exact in zip(
            (row.units, row.companies), group[["unit_name", "company_name"]].nunique()
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
