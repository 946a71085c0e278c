"""Storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from gridseries.sources.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="gridseries-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return str(
        SharedPath(spark, get_checkpoint_root(spark)).new_temporary_folder("gridseries")
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back.

    This is slower to write than :func:`checkpoint`, but enables column pruning downstream and gives
    the planner a measured size for deciding whether the table can be broadcast.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
