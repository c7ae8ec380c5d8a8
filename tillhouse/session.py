"""SparkSession factories for scripts and tests, plus job execution helpers. The library works with any session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SMALL_BYTES_PER_CORE = 2 << 20
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under `spark-submit`."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        # Capturing the Python call site of a column expression takes longer than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core and the web UI disabled."""
    defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        # Allow files of a few megabytes to be split across multiple cores.
        "spark.sql.files.openCostInBytes": "1m",
        # An isolated session queries its own class server for every class lookup during codegen compilation.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Listing local directories on the driver is faster than launching a task for each.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session(f"local[{cores}]", {**defaults, **(settings or {})})


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `df` is too small for Spark to use all cores."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        < df.sparkSession.sparkContext.defaultParallelism * _SMALL_BYTES_PER_CORE
    )


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by `partition_col` to minimize the number of files per output partition."""
    if underutilizes_cores(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df.hint("rebalance", partition_col)


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    """Write `df` as Parquet, partitioned by `partition_col`.

    By default, Spark sorts each task's rows so that only one file is open at a time. Unless the session
    overrides it, tasks here use concurrent writers and sort only if partition values exceed the writer limit.
    """
    spark = df.sparkSession
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        # Set this on a cloned session: changing the shared one would break in-flight writes on other threads.
        cloned_session = spark._jsparkSession.cloneSession()
        cloned_session.conf().set(_OPEN_FILES_SETTING, str(_OPEN_FILES))
        plan = df._jdf.queryExecution().analyzed()
        df = DataFrame(
            spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
                cloned_session, plan
            ),
            spark,
        )
    df.write.partitionBy(partition_col).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to improve executor utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
