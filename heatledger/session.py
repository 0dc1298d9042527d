"""Session settings, shared scratch space and lineage truncation that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Applied to every session unless the user has already set a value.
DEFAULT_SETTINGS = {
    # Readings are joined to their cycle and then grouped by it. Without this, Spark leaves a
    # skewed cycle in one task to avoid an extra shuffle of the partial aggregates.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark sizes tasks by compressed bytes, but a reading is ten times larger during a sort.
    # The defaults would put four million readings in a task, or sixteen million for a skewed cycle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # A scan that feeds a shuffle of over 200 partitions buffers all its rows in memory, and the
    # default 128 MB split can contain ten million readings.
    "spark.sql.files.maxPartitionBytes": "32m",
    # The legacy timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Input files may contain duplicate JSON keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_stashes")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("heatledger").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # A load overflows the default codegen cache, and streaming jobs run loads repeatedly.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Recording the call site of every column operation makes large expressions slow.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's default SQL settings where unset. Called by every source."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, shared by all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="heatledger-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch space without creating the folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that ``temporary_stashes`` or ``frees_scratch`` will clean up."""
    path = scratch_folder(spark, prefix)
    _temporary_folders.get([]).append(path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint, preserving its partitions and row order."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stash(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics
    for choosing between broadcast and shuffle joins. Iterative self-joins need this too: a
    checkpoint retains the plan's size estimate, which would be squared on every iteration.
    """
    path = working_folder(frame.sparkSession, "stash")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stash_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently with ``stash``."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(stash, frame) for frame in frames)
    )


@contextmanager
def temporary_stashes() -> Iterator[list[str]]:
    """Yield a list tracking the block's working folders, and delete those still listed on exit."""
    temp_paths: list[str] = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield temp_paths
    finally:
        _temporary_folders.reset(token)
        for path in temp_paths:
            sc = SparkSession.active().sparkContext
            hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def frees_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate a job to delete its working folders, except those its returned DataFrames read."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        outer_temp_paths = _temporary_folders.get([])
        with temporary_stashes() as temp_paths:
            result = job(*args, **kwargs)
            referenced_names = _collect_folder_names(result) if temp_paths else set()
            for path in [
                path
                for path in temp_paths
                if path.rpartition("/")[2] in referenced_names
            ]:
                temp_paths.remove(path)
                outer_temp_paths.append(path)
        return result

    return wrapper


def _collect_folder_names(result: Any) -> set[str]:
    if isinstance(result, DataFrame):
        return {name for path in result.inputFiles() for name in path.split("/")[:-1]}
    return (
        set().union(*map(_collect_folder_names, result))
        if isinstance(result, tuple)
        else set()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
