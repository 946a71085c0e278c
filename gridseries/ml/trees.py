"""Depth-limited random forests trained with MLlib."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from gridseries.ml.adjustable import Adjustable
from gridseries.ml.ensembles import Ensemble
from gridseries.ml.examples import FEATURES_COL, PREDICTION_COL, SEED, Examples

MAX_DEPTH = 30

_VECTOR_COLUMN = "_vector"


@dataclass(frozen=True)
class ForestModel:
    """A fitted MLlib forest that scores the ``features`` array."""

    forest: RandomForestRegressionModel

    def score(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        """Add the model's prediction to each row."""
        return self.forest.transform(
            _with_feature_vector(df), {self.forest.predictionCol: output_col}
        ).drop(_VECTOR_COLUMN)


@dataclass(frozen=True)
class ForestTrainer(Adjustable):
    """Random forest hyperparameters. Call an instance with examples to fit a model.

    The whole model is held in memory and grows with depth; ``deep_forest`` stores larger models as a table.

    Attributes:
        trees: The number of trees.
        max_depth: The maximum tree depth, up to MLlib's limit of 30.
        min_leaf_rows: The minimum number of rows per leaf.
        feature_share: The fraction of features considered at each split.
        seed: The random seed for row and feature sampling.
    """

    trees: int = 20
    max_depth: int = 8
    min_leaf_rows: int = 10
    feature_share: float = 1 / 3
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.min_leaf_rows) < 1
            or not 0 <= self.max_depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"trees and min_leaf_rows must be positive, and max_depth from 0 to {MAX_DEPTH}"
            )
        if not 0 < self.feature_share <= 1:
            raise ValueError("feature_share must be above 0 and at most 1")

    def __call__(self, examples: Examples) -> ForestModel | Ensemble:
        return self.fit(examples)

    def fit(self, examples: Examples) -> ForestModel | Ensemble:
        """Fit the forest, or return a model that always predicts 0 if there are no rows or no features."""
        if not examples.names or examples.rows.isEmpty():
            return Ensemble(0.0, ())
        regressor = RandomForestRegressor(
            featuresCol=_VECTOR_COLUMN,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )
        return ForestModel(regressor.fit(_with_feature_vector(examples.rows)))

    def importances(self, examples: Examples) -> np.ndarray:
        """Fit a forest and return feature importances (fraction of squared error reduction); all 0 with no splits."""
        model = self.fit(examples)
        if isinstance(model, Ensemble):
            return np.zeros(len(examples.names))
        return model.forest.featureImportances.toArray()


DEFAULT_FOREST = ForestTrainer()


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(_VECTOR_COLUMN, array_to_vector(FEATURES_COL))
