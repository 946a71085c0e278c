"""Conversions between the feature table schema and the single feature array that models expect."""

from collections.abc import Collection

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from gridseries.functions.calendar import calendar_parts
from gridseries.functions.sql import array_of, quote
from gridseries.ml.examples import (
    FEATURES_COL,
    FOLD_COL,
    LABEL_COL,
    Examples,
    assign_holdout_split,
)
from gridseries.ml.stages import StageParam, Stage
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.operators.history import history_formulas
from gridseries.plans.datasets.history import feature_expr, packed_features
from gridseries.plans.datasets.tables import ROW_KEY
from gridseries.plans.frequency.features import BLOCK_COUNTERS, STATISTIC_FORMULAS
from gridseries.plans.markets.generation import UNIT_QUANTITIES
from gridseries.plans.sites.readings import TARGET

CATEGORICAL_FEATURES = [*calendar_parts("ts"), *BLOCK_COUNTERS, "in_dx"]
SUBSET_EXPR = assign_holdout_split(ROW_KEY)


def as_examples(
    df: DataFrame, *, without: Collection[str] = (), carry: Collection[str] = ()
) -> Examples:
    """Assemble a training or scoring table's features into one array, excluding the columns in ``without``.

    The row key, the label (if present) and the columns in ``carry`` are passed through. Unit quantities
    are excluded because they differ by area.
    """
    packed_cols = packed_features(df)
    scalar_cols = [
        name
        for name in df.columns
        if name not in (*ROW_KEY, TARGET, UNIT_QUANTITIES, *packed_cols, *without)
    ]
    array_exprs = [
        array_of(f"double({quote(name)})" for name in scalar_cols),
        *packed_cols,
    ]
    label_exprs = {LABEL_COL: TARGET} if TARGET in df.columns else {}
    assembled_df = select_with_exprs(
        df,
        dict.fromkeys([*ROW_KEY, *carry]),
        label_exprs | {FEATURES_COL: f"concat({', '.join(array_exprs)})"},
    )
    return Examples(
        assembled_df,
        ROW_KEY,
        [*scalar_cols, *(name for names in packed_cols.values() for name in names)],
    )


def feature_formulas(names: Collection[str]) -> dict[str, str]:
    """Return the formulas of the features derived from other features in ``names``, for :meth:`Examples.arranged`."""
    formulas = {
        name: formula for name, formula in STATISTIC_FORMULAS.items() if name in names
    }
    inputs = [name for name in names if name not in formulas]
    return formulas | {
        derived_name: sql
        for name in inputs
        for derived_name, sql in history_formulas(name).items()
        if derived_name in names
    }


class FeatureAssembler(Stage, Transformer):
    """Apply :func:`as_examples` as the first stage, so a pipeline accepts a training or scoring table directly."""

    carried = StageParam(
        "columns that come along, if they are there, but are no features",
        ["dataset", "subset", FOLD_COL],
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [name for name in self["carried"] if name in dataset.columns]
        return as_examples(
            dataset, without=passthrough_cols, carry=passthrough_cols
        ).described()


def as_table(examples: Examples, reference_df: DataFrame) -> DataFrame:
    """Invert :func:`as_examples`, restoring the feature columns in the order of ``reference_df``."""
    column_exprs = {TARGET: LABEL_COL}
    packed_cols = packed_features(reference_df)
    for column in reference_df.columns:
        if feature_names := packed_cols.get(column):
            column_exprs[column] = (
                f"slice({FEATURES_COL}, {examples.names.index(feature_names[0]) + 1}, {len(feature_names)})"
            )
        elif column in examples.names:
            column_exprs[column] = f"{FEATURES_COL}[{examples.names.index(column)}]"
        elif column in examples.rows.columns and column not in ROW_KEY:
            column_exprs[column] = quote(column)
    return select_with_exprs(examples.rows, ROW_KEY, column_exprs)


def with_subset(examples: Examples) -> Examples:
    """Add a ``subset`` column that marks each row as 'fit' or 'holdout'."""
    return Examples(
        with_derived_columns(examples.rows, {"subset": SUBSET_EXPR}),
        examples.key,
        examples.names,
    )


def select_named_features(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Select the row key, the target and one column per named feature from the training table."""
    packed_cols = packed_features(df)
    return select_with_exprs(
        df,
        [*ROW_KEY, TARGET],
        {name: feature_expr(name, packed_cols) for name in names},
    )
