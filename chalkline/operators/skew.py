"""Data skew helpers that decide whether a group fits in one task or must be distributed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType

from chalkline.runtime import (
    checkpoint,
    checkpoint_with_metric,
    group_limit,
    get_shuffle_partitions,
)

SLICE = "_slice"
MAX_BROADCAST_ROWS = 200_000
TASK_BYTES = 128 << 20

Transform = Callable[[DataFrame], DataFrame]


def find_oversized_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the per-task limit."""
    group_sizes = rows.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
    return group_sizes.filter(f"_rows > {group_limit(rows.sparkSession)}").drop("_rows")


def groups_fit_in_task(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group fits in a single task. Only the key columns are read."""
    return find_oversized_groups(rows, keys).isEmpty()


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few splits to use the cores, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def estimate_partition_count(rows: DataFrame, row_count: int) -> int:
    """Estimate how many partitions are needed for each to hold about ``TASK_BYTES`` in memory."""
    fixed_width_flags = (
        isinstance(field.dataType, NumericType | DatetimeType) for field in rows.schema
    )
    row_bytes = 16 + sum(
        8 if is_fixed_width else 32 for is_fixed_width in fixed_width_flags
    )
    return 1 + row_count * row_bytes // TASK_BYTES


def repartition_to_avoid_spill(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by a window's keys if its sort would spill at the session's partition count.

    Adaptive query execution coalesces small partitions, but never splits those of a window.
    """
    num_partitions = estimate_partition_count(rows, row_count)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table within the row limit; larger tables are shuffled."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    in_task: Transform,
    distributed: Transform,
    total: int | None = None,
) -> DataFrame:
    """Apply ``in_task`` to groups that fit in one task and ``distributed`` to oversized groups.

    ``total`` is the number of rows, if the caller has already checkpointed and counted them.
    """
    if total is None:
        rows, total = checkpoint_with_metric(rows)
    if total <= group_limit(rows.sparkSession):
        return in_task(rows)
    oversized_keys, oversized_count = checkpoint_with_metric(
        find_oversized_groups(rows, keys)
    )
    if oversized_count == 0:
        return in_task(rows)
    oversized_keys = broadcast_if_small(oversized_keys, oversized_count)
    in_task_result = in_task(
        rows.join(oversized_keys, list(keys), "left_anti").select(*rows.columns)
    )
    return in_task_result.unionByName(
        distributed(rows.join(oversized_keys, list(keys), "left_semi"))
    )


def assign_range_slices(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows into roughly equal slices and add the partition id as ``_slice``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across uses.
    """
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *order_by
    )
    return checkpoint(partitioned.withColumn(SLICE, F.spark_partition_id()))


def join_group_aggregate(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys in a way that lets Spark split a hot key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    and an aggregate by the join keys does not. Rebalancing the smaller side adds that shuffle.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)
