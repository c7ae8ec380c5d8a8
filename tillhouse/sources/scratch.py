"""Scratch storage for intermediate results that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TemporaryFolder


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir`."""
    return TemporaryFolder(spark, _get_checkpoint_root(spark))


def materialize(df: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Compute `df` once by writing it to a scratch folder as Parquet and reading it back.

    This truncates the lineage like a checkpoint, but downstream steps also get column pruning and
    accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{(folder or create_scratch_folder(spark)).path}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
