"""Error analysis and diagnostics for linear forecasting models.

Each job makes one pass to compute moments and one to compute errors, regardless of how many models it compares.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.sql import array_of, literal, to_aliased_columns
from gridseries.ml import linear
from gridseries.ml.examples import FEATURES_COL, LABEL_COL, PREDICTION_COL, Examples
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.operators.history import history_feature_names
from gridseries.operators.ranking import RankedTable
from gridseries.plans.datasets.alignment import AUCTION_FEATURES
from gridseries.plans.datasets.history import (
    HISTORY_FEATURES,
    HISTORY_INPUTS,
    column_of,
    feature_expr,
    packed_features,
)
from gridseries.plans.datasets.tables import ROW_KEY, read_training_rows
from gridseries.plans.frequency.features import (
    BLOCK_COUNTERS,
    DISPATCH_FEATURES,
    FREQUENCY_STATISTICS,
)
from gridseries.plans.models.features import as_examples
from gridseries.plans.sites.calendars import CALENDAR_FEATURES
from gridseries.plans.sites.readings import TARGET
from gridseries.sources.output import TableWriter, create_small_dataframe
from gridseries.sources.scratch import checkpoint

FIT_TENTHS = 7
# Tolerances for treating a leverage as 1 and the fraction of variance unexplained as 0.
_LEVERAGE_TOLERANCE = 1e-9
_EXACT_FIT_TOLERANCE = 1e-20


def feature_groups(features: Sequence[str]) -> dict[str, list[str]]:
    """Group feature names by data source. ``history`` overlaps ``auction`` and ``frequency``."""
    frequency_features = [*FREQUENCY_STATISTICS, *DISPATCH_FEATURES, *BLOCK_COUNTERS]

    def with_history(names: Sequence[str]) -> list[str]:
        return [
            *names,
            *history_feature_names([name for name in HISTORY_INPUTS if name in names]),
        ]

    return {
        "none": [],
        "weather": [name for name in features if name.endswith("_weather")],
        "calendar": CALENDAR_FEATURES,
        "regime": ["in_dx"],
        "auction": with_history(AUCTION_FEATURES),
        "frequency": with_history(frequency_features),
        "history": HISTORY_FEATURES,
    }


def time_ordered_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, folds: int = 6
) -> DataFrame:
    """Run an expanding-window backtest of a ridge model, fitting each fold only on earlier periods."""
    examples = as_examples(read_training_rows(data_dir, TableWriter(spark, output_dir)))
    ranked_times = RankedTable(examples.rows.select("ts").distinct(), ["ts"])
    num_periods = folds + 1
    period_expr = _split_index_expr(
        ranked_times.leading(
            [
                -(-ranked_times.size * fold // num_periods)
                for fold in range(1, num_periods)
            ]
        )
    )
    models = [
        linear.ridge(moments)
        for moments in accumulate(examples.moments_by(period_expr, num_periods)[:-1])
    ]
    errors = with_derived_columns(
        _compute_absolute_errors(examples, period_expr, models), {"fold": "model + 1"}
    ).where("part <= fold")
    fit_filter = "FILTER (WHERE part < fold)"
    test_filter = "FILTER (WHERE part = fold)"
    metric_exprs = {
        "first_ts": f"min(ts) {test_filter}",
        "fit_rows": f"count(*) {fit_filter}",
        "test_rows": f"count(*) {test_filter}",
        "fit_mae": f"avg(error) {fit_filter}",
        "test_mae": f"avg(error) {test_filter}",
        "test_rmse": f"sqrt(avg(error * error) {test_filter})",
    }
    return (
        errors.groupBy("fold")
        .agg(*to_aliased_columns(metric_exprs))
        .where("test_rows > 0")
    )


def learning_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the error on the latest rows as the training window extends further back in time."""
    examples = as_examples(read_training_rows(data_dir, TableWriter(spark, output_dir)))
    ranking = _rank_by_time(examples)
    max_fit_rows = ranking.size * FIT_TENTHS // 10
    # Split 0 holds the test rows, and splits 1 to 10 each hold a tenth of the fit rows, newest first.
    cutoff_predicates = ranking.leading(
        [max_fit_rows * (10 - tenths) // 10 for tenths in range(10)]
    )
    split_expr = f"(10 - {_split_index_expr(cutoff_predicates)})"
    models = [
        linear.ridge(moments)
        for moments in accumulate(examples.moments_by(split_expr, 11)[1:])
    ]
    errors = with_derived_columns(
        _compute_absolute_errors(examples, split_expr, models), {"tenths": "model + 1"}
    ).where("part <= tenths")
    fit_filter = "FILTER (WHERE part > 0)"
    test_filter = "FILTER (WHERE part = 0)"
    metric_exprs = {
        "fit_rows": f"count(*) {fit_filter}",
        "test_rows": f"count(*) {test_filter}",
        "fit_mae": f"avg(error) {fit_filter}",
        "test_mae": f"avg(error) {test_filter}",
    }
    return (
        errors.groupBy("tenths")
        .agg(*to_aliased_columns(metric_exprs))
        .where("fit_rows > 0")
    )


def feature_group_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an ablation study: refit without each feature group and report the MAE increase on the latest rows."""
    examples = as_examples(read_training_rows(data_dir, TableWriter(spark, output_dir)))
    groups = feature_groups(examples.names)
    ranking = _rank_by_time(examples)
    [is_fit] = ranking.leading([ranking.size * FIT_TENTHS // 10])
    moments = examples.where(is_fit).moments
    report = []
    if moments.count:
        models = [
            linear.ridge(moments.ignoring(map(examples.names.index, names)))
            for names in groups.values()
        ]
        errors = _compute_absolute_errors(examples.where(f"NOT {is_fit}"), "0", models)
        mae = dict(errors.groupBy("model").avg("error").collect())
        report = [
            (group, len(examples.names) - len(names), mae[index], mae[index] - mae[0])
            for index, (group, names) in enumerate(groups.items())
        ]
    return create_small_dataframe(
        spark,
        report,
        "left_out string, features int, test_mae double, mae_increase double",
    )


def residual_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize a ridge model's residuals by service regime and 1 MW prediction bin."""
    examples = as_examples(
        read_training_rows(data_dir, TableWriter(spark, output_dir)), carry=["in_dx"]
    )
    scored_df = linear.ridge(examples.moments).score(examples.rows)
    binned_df = with_derived_columns(
        scored_df,
        {
            "prediction_bin": f"floor({PREDICTION_COL})",
            "residual": f"{LABEL_COL} - {PREDICTION_COL}",
        },
    )
    metric_exprs = {
        "row_count": "count(*)",
        "mean_prediction": f"avg({PREDICTION_COL})",
        "mean_actual": f"avg({LABEL_COL})",
        "mean_residual": "avg(residual)",
        "mae": "avg(abs(residual))",
        "residual_std": "stddev_samp(residual)",
    }
    return binned_df.groupBy("in_dx", "prediction_bin").agg(
        *to_aliased_columns(metric_exprs)
    )


def feature_contributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features by their mean absolute contribution to a ridge forecast, in MW.

    For a linear model, a weight times the feature's deviation from its mean is that feature's exact
    Shapley value (Lundberg and Lee 2017).
    """
    examples = as_examples(read_training_rows(data_dir, TableWriter(spark, output_dir)))
    model = linear.ridge(examples.moments)
    contributions = zip(
        examples.names,
        model.weights,
        linear.mean_abs_contributions(model, examples).tolist(),
    )
    ranked_rows = [
        (*contribution, rank)
        for rank, contribution in enumerate(
            sorted(contributions, key=lambda row: (-row[2], row[0])), 1
        )
    ]
    return create_small_dataframe(
        spark,
        ranked_rows,
        "feature string, weight double, mean_contribution double, feature_rank int",
    )


def cooks_distance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inputs: Sequence[str] = tuple(HISTORY_INPUTS),
) -> DataFrame:
    """Compute each training row's Cook's distance for a least-squares fit on ``inputs`` (Cook 1977)."""
    training_df = read_training_rows(
        data_dir,
        TableWriter(spark, output_dir),
        needed=sorted(set(map(column_of, inputs))),
    )
    array_expr = array_of(
        f"double({feature_expr(name, packed_features(training_df))})" for name in inputs
    )
    design_df = select_with_exprs(
        training_df, ROW_KEY, {LABEL_COL: TARGET, FEATURES_COL: array_expr}
    )
    return compute_influence(Examples(checkpoint(design_df), ROW_KEY, inputs))


def compute_influence(examples: Examples) -> DataFrame:
    """Compute each row's least-squares ``residual``, ``leverage`` and ``cooks_d`` (null where undefined)."""
    moments = examples.moments
    leverage, rank = linear.leverage(moments)
    scored_df = (
        linear.least_squares(moments)
        .score(examples.rows)
        .withColumn("leverage", leverage)
    )
    residuals = checkpoint(
        select_with_exprs(
            scored_df,
            examples.key,
            {"residual": f"{LABEL_COL} - {PREDICTION_COL}", "leverage": "leverage"},
        )
    )
    rss = residuals.selectExpr("coalesce(sum(residual * residual), 0D)").first()[0]
    is_exact_fit = (
        moments.count <= rank or rss <= _EXACT_FIT_TOLERANCE * moments.scatter[-1, -1]
    )
    scale_expr = (
        "double(NULL)" if is_exact_fit else literal(rank * rss / (moments.count - rank))
    )
    distance_expr = (
        f"residual * residual * leverage / ({scale_expr} * pow(1 - leverage, 2))"
    )
    return with_derived_columns(
        residuals,
        {
            "cooks_d": f"if(leverage < {literal(1 - _LEVERAGE_TOLERANCE)}, {distance_expr}, NULL)"
        },
    )


def _rank_by_time(examples: Examples) -> RankedTable:
    order_cols = ["ts", "site_id"]
    return RankedTable(examples.rows.select(*order_cols), order_cols)


def _split_index_expr(cutoff_predicates: Sequence[str]) -> str:
    return f"({' + '.join(f'int(NOT {condition})' for condition in cutoff_predicates)})"


def _compute_absolute_errors(
    examples: Examples, split_expr: str, models: Sequence[linear.LinearModel]
) -> DataFrame:
    """Return each row's split index (``part``) and absolute ``error`` for every 0-based ``model`` index."""
    scored_df = with_derived_columns(examples.rows, {"part": split_expr}).withColumn(
        "predictions", linear.predictions(models)
    )
    exploded_df = scored_df.selectExpr(
        "ts",
        "part",
        LABEL_COL,
        f"posexplode_outer(predictions) AS (model, {PREDICTION_COL})",
    )
    return with_derived_columns(
        exploded_df, {"error": f"abs({LABEL_COL} - {PREDICTION_COL})"}
    )
