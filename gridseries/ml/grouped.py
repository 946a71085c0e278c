"""Per-group linear models that scale to any number of groups."""

from collections.abc import Callable
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from gridseries.functions.numbers import dot_product
from gridseries.functions.sql import quote, struct_of
from gridseries.ml.examples import (
    FEATURES_COL,
    FEATURES_AND_LABEL_EXPR,
    PREDICTION_COL,
    Examples,
)
from gridseries.ml.linear import LinearModel, ridge
from gridseries.ml.moments import MOMENTS_REDUCTION, Moments
from gridseries.ml.wide import wide_ridge
from gridseries.operators.columns import select_with_exprs
from gridseries.operators.filters import filter_equal
from gridseries.operators.groups import join_summary
from gridseries.session import run_concurrently
from gridseries.sources.output import create_small_dataframe
from gridseries.sources.scratch import checkpoint

# The moments of this many features take 2 MB.
MAX_DENSE_FEATURES = 512

_MAX_BROADCAST_WEIGHTS = 2_000_000
_MAX_CONCURRENT_WIDE_FITS = 4


def fit_by_group(
    train: Examples, group_col: str, solver: Callable[[Moments], LinearModel]
) -> DataFrame:
    """Fit one model per group, returning its ``fit_rows`` and its unstandardized ``intercept`` and ``weights``.

    Rows are aggregated to moments map-side, and each model is solved on an executor. Groups may have
    different numbers of features. ``group_col`` must be an integer column without nulls.
    """

    def solve_group(state: np.ndarray) -> np.ndarray:
        moments = Moments.unpack(state)
        model = solver(moments)
        return np.concatenate([[moments.count, model.raw_intercept], model.raw_weights])

    return MOMENTS_REDUCTION.per_group(
        train.rows, FEATURES_AND_LABEL_EXPR, quote(group_col), solve_group
    ).selectExpr(
        f"`group` AS {quote(group_col)}",
        "bigint(result[0]) AS fit_rows",
        "result[1] AS intercept",
        "slice(result, 3, size(result)) AS weights",
    )


def fit_ridge_by_group(
    train: Examples, group_col: str, max_dense: int = MAX_DENSE_FEATURES
) -> DataFrame:
    """Fit ridge models as in :func:`fit_by_group`, allowing any number of features after the named ones.

    Groups with up to ``max_dense`` features share one moments pass. Wider groups each use the sparse solver.
    """
    num_named = len(train.names)
    spark = train.rows.sparkSession
    is_wide = f"size({FEATURES_COL}) > {max(max_dense, num_named)}"

    def fit_wide_group(group_id: int, num_features: int) -> tuple:
        model = wide_ridge(
            filter_equal(train.rows, group_col, group_id),
            num_named,
            num_features - num_named,
        )
        return (
            group_id,
            model.extras["fit_rows"],
            model.raw_intercept,
            model.raw_weights.tolist(),
        )

    models_df = fit_by_group(train.where(f"NOT {is_wide}"), group_col, ridge)
    wide_groups_df = (
        train.rows.where(is_wide)
        .selectExpr(quote(group_col), f"size({FEATURES_COL})")
        .distinct()
    )
    for batch in batched(wide_groups_df.toLocalIterator(), _MAX_CONCURRENT_WIDE_FITS):
        model_rows = run_concurrently(
            spark, [partial(fit_wide_group, *row) for row in batch]
        )
        models_df = models_df.union(
            checkpoint(
                create_small_dataframe(spark, model_rows, models_df.schema.toDDL())
            )
        )
    return models_df


def predict_by_group(models_df: DataFrame, test: Examples, group_col: str) -> DataFrame:
    """Add each row's ``prediction`` (null if its group has no model) and ``fit_rows``. Reads ``models_df`` twice."""
    max_width = models_df.selectExpr("coalesce(max(size(weights)), 1)").first()[0]
    coef_df = models_df.select(group_col, "fit_rows", "intercept", "weights")
    joined_df = join_summary(
        test.rows,
        coef_df,
        [group_col],
        struct_of(test.key),
        "left",
        _MAX_BROADCAST_WEIGHTS // max_width,
    )
    exprs = {
        "fit_rows": "coalesce(fit_rows, 0)",
        PREDICTION_COL: f"intercept + {dot_product('weights', FEATURES_COL)}",
    }
    return select_with_exprs(joined_df, test.rows.columns, exprs)


def fit_predict_by_group(
    train: Examples,
    test: Examples,
    group_col: str,
    solver: Callable[[Moments], LinearModel],
) -> DataFrame:
    """Fit one model per group on ``train`` and use it to score that group's rows in ``test``."""
    return predict_by_group(
        checkpoint(fit_by_group(train, group_col, solver)), test, group_col
    )
