"""Block nested-loop join of a set of queries against all rows of a table.

Both sides are packed into blocks of bounded size and checkpointed to the shared folder. A tile
pairs one block from each side, and each task reads one partition per side directly from that
folder. Neither side is broadcast, collected or replicated in a shuffle, so both can be arbitrarily
large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from chalkline.llm.blocks import limit_arrow_batches
from chalkline.llm.columns import unused_column_name
from chalkline.runtime import checkpoint, checkpoint_with_metric

Batches = Iterator[pa.RecordBatch]

PACKED_BYTES = 1 << 22


def map_blocks(
    df: DataFrame,
    row_size: Column,
    block_bytes: int,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    layout: str | StructType,
) -> DataFrame:
    """Apply ``func`` to blocks of consecutive rows within each partition.

    A block's total ``row_size`` is at most ``block_bytes``. A larger row gets a block of its own.
    """
    size_col = unused_column_name(df)

    def process_partition(batches: Batches) -> Batches:
        for block in _iter_bounded_tables(batches, size_col, block_bytes):
            yield from func(block.drop_columns(size_col))

    limit_arrow_batches(df.sparkSession)
    return df.withColumn(size_col, row_size.cast("long")).mapInArrow(
        process_partition, layout
    )


def pack_rows(
    df: DataFrame, row_size: Column, block_bytes: int = PACKED_BYTES
) -> DataFrame:
    """Checkpoint rows as an Arrow IPC ``block`` column, with no shuffle. See :func:`unpack_block`."""

    def serialize_block(block: pa.Table) -> Batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as writer:
            writer.write_table(block.combine_chunks())
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return checkpoint(
        map_blocks(df, row_size, block_bytes, serialize_block, "block binary")
    )


def pack_queries(
    queries: DataFrame, row_size: Column, block_bytes: int = PACKED_BYTES
) -> DataFrame:
    """Pack rows into a ``queries`` column, minimising blocks because each costs a full scan."""
    size_col = unused_column_name(queries)
    with_size, total_bytes = checkpoint_with_metric(
        queries.withColumn(size_col, row_size), f"sum({size_col})"
    )
    repartitioned = with_size.drop(size_col).repartition(
        int(1.1 * (total_bytes or 0)) // block_bytes + 1
    )
    return pack_rows(repartitioned, row_size, block_bytes).withColumnRenamed(
        "block", "queries"
    )


def unpack_block(block: pa.BinaryScalar) -> pa.Table:
    """Deserialize a packed block into an Arrow table."""
    return pa.ipc.open_stream(block.as_py()).read_all()


def map_tiles(
    blocks: DataFrame,
    queries: DataFrame,
    search: Callable[[Iterator[pa.StructScalar]], Batches],
    layout: str | StructType,
) -> DataFrame:
    """Cross join ``blocks`` with ``pack_queries`` output and run ``search`` on each task's tiles."""

    def process_partition(batches: Batches) -> Batches:
        return search(tile for batch in batches for tile in batch.to_struct_array())

    limit_arrow_batches(blocks.sparkSession)
    return blocks.join(queries.hint("shuffle_replicate_nl")).mapInArrow(
        process_partition, layout
    )


def _iter_bounded_tables(
    batches: Batches, size_col: str, max_bytes: int
) -> Iterator[pa.Table]:
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = batch[size_col].to_numpy()
        while len(batch):
            num_fitting = int(
                np.searchsorted(np.cumsum(sizes), remaining_bytes, "right")
            )
            if num_rows := max(num_fitting, int(not buffer)):
                buffer.append(batch[:num_rows])
                remaining_bytes -= sizes[:num_rows].sum()
                batch, sizes = batch[num_rows:], sizes[num_rows:]
            if len(batch):
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)
