"""Spark session setup, shared scratch storage, and checkpointing and caching helpers."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A task can sort or aggregate this many narrow rows in a few hundred megabytes of memory.
MAX_ROWS_PER_TASK = 1_500_000

MaterializeFn = Callable[[DataFrame], DataFrame]

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing comes from the cluster configuration and `overrides`."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, rows: float) -> int:
    """Return the shuffle partition count, increased if `rows` would exceed `MAX_ROWS_PER_TASK` per partition."""
    return max(get_shuffle_partitions(spark), math.ceil(rows / MAX_ROWS_PER_TASK))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared directory."""
    return files.join(get_shared_folder(spark), f"shelfcast-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: float) -> Iterator[None]:
    """Run the enclosed actions with enough shuffle partitions for `rows`, regardless of their input size."""
    num_partitions = estimate_num_partitions(spark, rows)
    overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(
        spark, overrides if num_partitions > get_shuffle_partitions(spark) else {}
    ):
        yield


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame as Parquet in the shared directory and reads it back.

    The tables survive executor loss, so their shuffle files are cleaned up right after each write.
    The tables are deleted on exit, so checkpoint any result that is needed afterwards.
    """
    with files.temporary_folder(spark, get_shared_folder(spark)) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = files.join(temp_dir, uuid.uuid4().hex)
            with settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
                df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse across writes and unpersist it on exit. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
