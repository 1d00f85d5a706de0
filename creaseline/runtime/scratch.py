"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from creaseline.errors import ConfigurationError
from creaseline.runtime.filesystem import Folder, OwnedEntries


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors can access and survives executor loss.

    Only local mode may fall back to the system temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_folder = Folder(spark, f"file:{tempfile.gettempdir()}")
    sc.setCheckpointDir(temp_folder.temporary_subfolder("creaseline"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).temporary_subfolder(prefix)


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage.

    The written table survives executor loss. Unlike a cache, it gives the planner accurate size
    statistics and allows column pruning downstream.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


class IterationCheckpoint:
    """Checkpoints iterative state, deleting the previous step once the next is written."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = Folder(spark, create_scratch_folder(spark, prefix))
        self._own = OwnedEntries(self._folder, "steps")
        self._steps = count()

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next step, invalidating DataFrames derived from the previous one."""
        name = f"step-{next(self._steps)}"
        path = f"{self._folder.path}/{name}"
        df.write.parquet(path)
        self._own.add(name)
        self._own.retire(keep=[name])
        return df.sparkSession.read.schema(df.schema).parquet(path)
