"""Repeatedly sum a vector-valued function over all rows, the core step of iterative training."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.operators.skew import TASK_BYTES
from chalkline.runtime import checkpoint, checkpoint_with_metric

# Partial sums are tree-aggregated until at most this many remain to collect on the driver.
_FAN_IN = 64
# Small enough for a block's intermediate results to fit in the CPU cache.
_BLOCK_ROWS = 1024
# Minimum number of rows that justifies the overhead of a separate task in every pass.
_MIN_TASK_ROWS = 10_000


class RowBlocks:
    """Numeric columns packed once into cached matrices and partitioned evenly across cores.

    Each pass then sends a few large values to Python instead of converting every row again. Blocks
    are checkpointed, so a lost executor's partitions are reloaded rather than recomputed from the
    play data. ``part`` is an optional integer SQL expression that a pass can filter on.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], part: str = "0"):
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts, *values = (
                    array.to_numpy(zero_copy_only=False) for array in batch.columns
                )
                matrix = np.column_stack(values)
                part_ids = []
                blocks = []
                for part_id in np.unique(parts):
                    part_rows = matrix[parts == part_id]
                    for block in np.array_split(
                        part_rows, 1 + len(part_rows) // _BLOCK_ROWS
                    ):
                        part_ids.append(part_id)
                        blocks.append(block.tobytes())
                arrays = [
                    np.array(part_ids, parts.dtype),
                    pa.array(blocks, pa.binary()),
                ]
                yield pa.record_batch(arrays, ["part", "block"])

        cast_exprs = (f"double({column}) AS c{i}" for i, column in enumerate(columns))
        packed = rows.selectExpr(f"int({part})", *cast_exprs).mapInArrow(
            pack_blocks, "part int, block binary"
        )
        blocks, total_bytes = checkpoint_with_metric(
            packed, "nvl(sum(length(block)), 0)"
        )
        # Repartition to avoid stragglers in every pass: date filters leave some partitions empty.
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        row_count = total_bytes // (8 * len(columns))
        self._partitions = max(
            1 + total_bytes // TASK_BYTES, min(num_cores, row_count // _MIN_TASK_ROWS)
        )
        self._blocks = checkpoint(blocks.repartition(self._partitions)).persist()
        self._width = len(columns)
        self._layout = blocks.select("block").schema

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def total(
        self, block_fn: Callable[[np.ndarray], np.ndarray], part: int | None = None
    ) -> np.ndarray:
        """Sum ``block_fn(matrix)`` over all blocks, or only over those in ``part`` if given."""
        num_cols = self._width
        blocks = self._blocks if part is None else self._blocks.filter(f"part = {part}")
        partial_sums = self._add_up(
            blocks, lambda values: block_fn(values.reshape(-1, num_cols))
        )
        num_partitions = self._partitions
        while num_partitions > _FAN_IN:
            num_partitions = -(-num_partitions // _FAN_IN)
            partial_sums = self._add_up(
                partial_sums.repartition(num_partitions), lambda values: values
            )
        return sum(np.frombuffer(row.block) for row in partial_sums.collect())

    def _add_up(
        self, blocks: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed = (block.as_py() for batch in batches for block in batch["block"])
            total = sum(block_fn(np.frombuffer(block)) for block in packed)
            if isinstance(total, np.ndarray):
                yield pa.record_batch({"block": [total.tobytes()]})

        return blocks.mapInArrow(sum_partition, self._layout)
