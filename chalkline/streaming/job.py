"""Read input tables as streams and write streams to stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkline.runtime import get_shuffle_partitions
from chalkline.schemas import INPUT_TABLES, to_ddl
from chalkline.sources.keyed_table import AppendOnlyTable, KeyedTable

# State is never evicted, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    A backlog is processed in bounded micro-batches, which also limits a hot key's rows per batch.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, a handler for its labelled micro-batches, and a result reader."""

    rows: DataFrame
    folder: str
    apply_batch: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, for example with ``processingTime="1 minute"``."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch, batch_id: self.apply_batch(batch, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/progress")
        )
        with _QUERY_START_LOCK, _override_stream_settings(self.rows.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def materialize_batch(
    table: AppendOnlyTable, batch: DataFrame, label: str
) -> DataFrame:
    """Write a stateful stream's micro-batch idempotently and read it back for downstream steps."""
    if table.has(label):
        # Spark commits a replayed batch's state only if the batch is recomputed.
        batch.write.format("noop").mode("append").save()
    else:
        table.write(batch, label)
    return table.written_by(label)


def upsert_job(updates: DataFrame, folder: str, key_cols: Sequence[str]) -> StreamJob:
    """Create a job that upserts a streaming aggregate into a stored table."""
    table = KeyedTable(
        updates.sparkSession, f"{folder}/table", dict(updates.dtypes), key_cols
    )
    return StreamJob(
        updates,
        folder,
        lambda batch, label: materialize_batch(table, batch, label),
        table.read,
        "update",
    )


@contextmanager
def _override_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the session config while a query starts; the query keeps a copy."""
    conf, sc = spark.conf, spark.sparkContext
    overrides = {
        name: conf.get(name, None) or value for name, value in _STATE_SETTINGS.items()
    }
    if sc.master.startswith("local"):
        # Every batch opens and commits every state partition, so use at most one per local core.
        num_partitions = min(get_shuffle_partitions(spark), sc.defaultParallelism)
        overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
    original_settings = {name: conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
