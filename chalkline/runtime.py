"""Spark session configuration, shared storage and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
GROUP_LIMIT_SETTING = "spark.chalkline.maxGroupRows"
DEFAULT_GROUP_LIMIT = 1_000_000
_MAX_SIZE_ESTIMATE_BYTES = 10**60
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative solvers and long-running streams accumulate many stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their generated code; the default cache of 100 classes keeps evicting it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("chalkline")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        # Over loopback TCP, delayed ACKs add about 40 ms to each short Python task.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for the few shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per scan task for splittable files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


@contextmanager
def short_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily split scans into several tasks per core, unless a minimum is already configured.

    Spark targets one task per core but tends to create a few more. When per-row processing is
    expensive, most cores then sit idle while those extra tasks run.
    """
    if spark.conf.get(_MIN_SPLITS_SETTING, None):
        yield
        return
    spark.conf.set(
        _MIN_SPLITS_SETTING, _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        spark.conf.unset(_MIN_SPLITS_SETTING)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chalkline-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/chalkline-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return _drop_inflated_size_estimate(df.checkpoint())


def checkpoint_with_metric(
    df: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame and evaluate a SQL aggregate over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, F.expr(f"{agg_expr} AS value"))
    )
    return checkpointed_df, observation.get["value"]


def freeze_plan(df: DataFrame) -> DataFrame:
    """Pin the physical plan so that every use of the DataFrame scans the same file splits.

    No data is persisted, and Spark loses the DataFrame's size statistics.
    """
    java_session = df.sparkSession._jsparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    java_df = java_session.internalCreateDataFrame(
        internal_rdd, df._jdf.schema(), False
    )
    return DataFrame(java_df, df.sparkSession)


def _drop_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Discard a checkpoint's size estimate if it is too large to be meaningful.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    In a loop, the digit count can double each iteration until planning takes longer than execution.
    """
    estimated_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return df if estimated_bytes < _MAX_SIZE_ESTIMATE_BYTES else freeze_plan(df)
