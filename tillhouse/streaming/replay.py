"""Replay a stored table through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import write_partitioned
from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder


def replay(
    df: DataFrame, job: Callable[[DataFrame], DataStreamWriter], num_batches: int = 3
) -> None:
    """Run `job` over all of `df`, read as a file stream in `num_batches` micro-batches.

    Rows are assigned to batches by a hash of their position and values, so most arrive late and exact
    duplicates are spread across batches. The job stops after each batch and resumes from its checkpoint.
    """
    spark = df.sparkSession
    with create_scratch_folder(spark) as scratch:
        staging_dir = f"{scratch.path}/waiting"
        input_dir = f"{scratch.path}/inbox"
        batched_df = df.withColumn(
            "batch",
            pmod(xxhash64(monotonically_increasing_id(), *df.columns), num_batches),
        )
        write_partitioned(batched_df, "batch", staging_dir)
        if not files.list_names(spark, staging_dir):
            # Write one batch even for empty input, so that the job creates its tables.
            df.write.parquet(f"{staging_dir}/empty")
        writer = job(
            spark.readStream.schema(df.schema).parquet(f"{input_dir}/*")
        ).trigger(availableNow=True)
        for batch_index, folder_name in enumerate(files.list_names(spark, staging_dir)):
            files.move(
                spark, f"{staging_dir}/{folder_name}", f"{input_dir}/{batch_index}"
            )
            writer.start().awaitTermination()
