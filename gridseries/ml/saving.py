"""Versioned persistence for fitted models.

Each version is a directory readable by Spark's own ``load``, with a state file that acts as a commit marker.
"""

import json
import uuid
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from gridseries import __version__
from gridseries.sources.files import SharedPath

Fitted = TypeVar("Fitted", bound=MLReadable)

_STATE_FILE = "state.json"


def new_version_path(spark: SparkSession, model_dir: str) -> SharedPath:
    """Return a unique path in ``model_dir`` for a new version, leaving existing versions untouched."""
    return (
        SharedPath(spark, model_dir)
        / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )


def has_saved_version(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a committed version."""
    return (SharedPath(spark, model_dir) / f"*/{_STATE_FILE}").last_match() is not None


def latest_version_path(spark: SparkSession, model_dir: str) -> SharedPath:
    """Return the path of the latest committed version."""
    state_path = (SharedPath(spark, model_dir) / f"*/{_STATE_FILE}").last_match()
    if state_path is None:
        raise FileNotFoundError(f"nothing has been saved in {model_dir}")
    return SharedPath(spark, str(state_path).removesuffix(_STATE_FILE))


def write_state(version_path: SharedPath, state: dict) -> None:
    """Write a version's JSON state. Call this last, since it commits the version."""
    (version_path / _STATE_FILE).create_text(json.dumps(state))


def read_state(version_path: SharedPath) -> dict:
    """Read the JSON state written by :func:`write_state`."""
    return json.loads((version_path / _STATE_FILE).read_text())


def save(spark: SparkSession, model_dir: str, model: MLWritable) -> None:
    """Save a ``pyspark.ml`` stage or pipeline as a new version in ``model_dir``."""
    version_path = new_version_path(spark, model_dir)
    model.write().session(spark).save(str(version_path))
    write_state(version_path, {"library": __version__})


def load(spark: SparkSession, model_dir: str, kind: type[Fitted]) -> Fitted:
    """Load the latest version written to ``model_dir`` by :func:`save`, or raise ``FileNotFoundError``."""
    version_path = latest_version_path(spark, model_dir)
    model = (
        kind.read().session(spark).load(str(version_path))
        if (version_path / "metadata").exists()
        else None
    )
    if not isinstance(model, kind):
        raise TypeError(
            f"{version_path} does not hold a {kind.__name__}; fit the model again"
        )
    return model
