"""Jobs that fit individual models to forecast battery output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridseries.ml import linear, saving
from gridseries.ml.boosting import BOOSTING_PRESETS, fit_boosters
from gridseries.ml.examples import LABEL_COL, PREDICTION_COL, Examples
from gridseries.ml.grouped import fit_predict_by_group
from gridseries.ml.regressors import BayesianRidge, LinearRegressorModel
from gridseries.ml.trees import DEFAULT_FOREST, ForestTrainer
from gridseries.ml.validation import one_row_per_model, score_all
from gridseries.plans.datasets.tables import (
    ROW_KEY,
    read_model_tables,
    read_training_rows,
)
from gridseries.plans.models.features import as_examples, with_subset
from gridseries.plans.sites.readings import TARGET
from gridseries.session import LOG
from gridseries.sources.output import TableWriter, create_small_dataframe
from gridseries.sources.scratch import checkpoint

FIT_ROWS_FILTER = "subset = 'fit'"
BAYESIAN_RIDGE_FOLDER = "bayesian_ridge_model"
ACTUAL_AND_PREDICTED = [*ROW_KEY, "subset", f"{LABEL_COL} AS {TARGET}", PREDICTION_COL]

_COEFFICIENTS_SCHEMA = "term string, coefficient double"


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Mapping[str, float] | None = None,
) -> DataFrame:
    """Fit both boosted-tree presets with any overrides in ``settings``, and return actual and predicted output."""
    presets = {
        name: preset.changed(settings or {})
        for name, preset in BOOSTING_PRESETS.items()
    }
    writer = TableWriter(spark, output_dir)
    examples = read_split_examples(data_dir, writer)
    models = fit_boosters(examples.where(FIT_ROWS_FILTER), list(presets.values()))
    scored_df = one_row_per_model(
        checkpoint(score_all(examples.rows, dict(zip(presets, models)))), list(presets)
    )
    comparison_df = scored_df.selectExpr("model", *ACTUAL_AND_PREDICTED)
    writer.csv("actual_against_predicted", comparison_df)
    return comparison_df


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: ForestTrainer = DEFAULT_FOREST,
) -> DataFrame:
    """Train a random forest on the 'fit' subset and score all training rows."""
    examples = read_split_examples(data_dir, TableWriter(spark, output_dir))
    return (
        forest.fit(examples.where(FIT_ROWS_FILTER).arranged())
        .score(examples.rows)
        .selectExpr(*ACTUAL_AND_PREDICTED)
    )


def fit_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit least squares on the 'fit' subset, tolerating constant and duplicate features, and score all rows."""
    examples = read_split_examples(data_dir, TableWriter(spark, output_dir))
    model = linear.least_squares(examples.where(FIT_ROWS_FILTER).moments)
    return model.score(examples.rows).selectExpr(*ACTUAL_AND_PREDICTED)


def fit_penalized_linear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit ridge, lasso and elastic net in one pass over the data, and return their standardized weights."""
    examples = as_examples(read_training_rows(data_dir, TableWriter(spark, output_dir)))
    solvers = {
        "ridge": linear.ridge,
        "lasso": linear.lasso,
        "elastic_net": linear.elastic_net,
    }
    models = {name: solve(examples.moments, penalty) for name, solve in solvers.items()}
    terms = [
        (name, *term)
        for name, model in models.items()
        for term in model.terms(examples.names)
    ]
    return create_small_dataframe(spark, terms, f"model string, {_COEFFICIENTS_SCHEMA}")


def fit_huber(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Huber regression model, which is robust to outliers, and return its standardized weights."""
    examples = as_examples(read_training_rows(data_dir, TableWriter(spark, output_dir)))
    return create_small_dataframe(
        spark, linear.huber(examples).terms(examples.names), _COEFFICIENTS_SCHEMA
    )


def fit_bayesian_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a Bayesian ridge model with a learned penalty, and return its weights and precisions."""
    writer = TableWriter(spark, output_dir)
    model = BayesianRidge().fit(
        as_examples(read_training_rows(data_dir, writer)).described()
    )
    saving.save(spark, writer.path(BAYESIAN_RIDGE_FOLDER), model)
    return create_small_dataframe(
        spark, model.predictor.terms(model["inputs"]), _COEFFICIENTS_SCHEMA
    )


def fit_site_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one ridge model per battery site and forecast that site's half-hour slots in the scoring table."""
    training_df, scoring_df = read_model_tables(
        data_dir, TableWriter(spark, output_dir)
    )
    predictions = fit_predict_by_group(
        as_examples(training_df), as_examples(scoring_df), "site_id", linear.ridge
    )
    return predictions.select(*ROW_KEY, "fit_rows", PREDICTION_COL)


def read_split_examples(data_dir: str, writer: TableWriter) -> Examples:
    """Read the training examples and assign each to the 'fit' or 'holdout' subset."""
    return with_subset(as_examples(read_training_rows(data_dir, writer)))


def load_or_fit_ridge(data_dir: str, writer: TableWriter) -> linear.LinearModel:
    """Load the saved Bayesian ridge model, fitting and saving one first if none exists."""
    spark = writer.spark
    model_dir = writer.path(BAYESIAN_RIDGE_FOLDER)
    if not saving.has_saved_version(spark, model_dir):
        LOG.info("no saved model in %s; fitting one", model_dir)
        saving.save(
            spark,
            model_dir,
            BayesianRidge().fit(
                as_examples(read_training_rows(data_dir, writer)).described()
            ),
        )
    return saving.load(spark, model_dir, LinearRegressorModel).predictor
