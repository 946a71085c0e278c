"""Base classes for this library's ``pyspark.ml`` estimators and models.

Stages expect a ``features`` array column whose metadata lists the feature names and the row key, as written by
:meth:`Examples.described`. Settings and fitted values are ``Param``s, so stages work in a ``Pipeline`` or
``CrossValidator`` like built-in ones and support Spark ML persistence. As in MLlib, anything too large for
a ``Param`` is stored in the saved stage's ``data`` directory.
"""

from abc import abstractmethod
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from gridseries.ml.ensembles import Ensemble
from gridseries.ml.examples import Examples
from gridseries.sources.scratch import checkpoint

# Rows where this column is true are excluded from training by all estimators.
REMOVED = "removed"


class StageParam(Param):
    """A ``Param`` with a default value, named after the class attribute it is assigned to."""

    def __init__(self, doc: str, default: object = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes params as keyword arguments, rejects unknown names, and supports ``stage[name]``."""

    def __init__(self, **settings: object):
        super().__init__()
        defaults = {param.name: param.default for param in self.params}
        if unknown := sorted(settings.keys() - defaults.keys()):
            raise ValueError(
                f"{type(self).__name__} has no settings {unknown}; choose from {list(defaults)}"
            )
        self._setDefault(**defaults)._set(**settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class FeatureModel(Stage, Model):
    """A fitted stage that validates its input features against those it was trained on."""

    inputs = StageParam("the names of the features that it takes, in array order")

    @abstractmethod
    def apply(self, examples: Examples) -> DataFrame:
        """Transform examples whose features have already been validated."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        examples = Examples.of(dataset)
        examples.require_features(self["inputs"])
        return self.apply(examples)


class FeatureEstimator(Stage, Estimator):
    """An estimator that fits a :class:`FeatureModel`."""

    @abstractmethod
    def learn(self, examples: Examples) -> Model:
        """Fit a model on all of the examples."""

    def _fit(self, dataset: DataFrame) -> Model:
        examples = Examples.of(dataset)
        return self.learn(
            examples.where(f"NOT {REMOVED}") if REMOVED in dataset.columns else examples
        )


class DataModel(FeatureModel):
    """A model that stores ``data`` alongside its params. The data is a DataFrame unless a subclass overrides this."""

    def __init__(self, data: Any = None, **settings: object):
        super().__init__(**settings)
        self.data = data

    def write_data(self, spark: SparkSession, path: str) -> None:
        """Write the model data to a new directory."""
        self.data.write.parquet(path)

    def read_data(self, spark: SparkSession, path: str) -> Any:
        """Read the model data written by :meth:`write_data`."""
        return spark.read.parquet(path)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves both params and data."""
        return _DataModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads both params and data."""
        return _DataModelReader(cls)


class TreeModel(DataModel):
    """A model whose data is a list of tree ensembles, which are saved as one table of nodes."""

    ensembles = StageParam("the number of ensembles")

    def __init__(self, data: list[Ensemble] | None = None, **settings: object):
        super().__init__(data, ensembles=len(data or ()), **settings)

    def write_data(self, spark: SparkSession, path: str) -> None:
        tables = enumerate(ensemble.to_arrow() for ensemble in self.data)
        nodes = pa.concat_tables(
            table.append_column("ensemble", [np.full(len(table), i)])
            for i, table in tables
        )
        spark.createDataFrame(nodes.combine_chunks()).coalesce(1).write.parquet(path)

    def read_data(self, spark: SparkSession, path: str) -> list[Ensemble]:
        nodes = spark.read.parquet(path).toArrow()
        return [
            Ensemble.from_arrow(nodes.filter(pc.field("ensemble") == i))
            for i in range(self["ensembles"])
        ]


class MaterializingPipeline(Pipeline):
    """Fits the same ``PipelineModel`` as ``Pipeline`` without recomputing all upstream stages on every pass.

    The training data is checkpointed after each model that joins a table or evaluates trees.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        transformers = []
        for stage in self.getStages():
            if transformers:
                dataset = transformers[-1].transform(dataset)
                dataset = (
                    checkpoint(dataset)
                    if isinstance(transformers[-1], DataModel)
                    else dataset
                )
            transformers.append(
                stage.fit(dataset) if isinstance(stage, Estimator) else stage
            )
        return PipelineModel(transformers)


class _DataModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.write_data(self.sparkSession, f"{path}/data")
        super().saveImpl(path)


class _DataModelReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        if isinstance(stage, DataModel):
            stage.data = stage.read_data(self.sparkSession, f"{path}/data")
        return stage
