"""Incrementally sync the accepted plays and quarantine tables with the landed files.

Parsing raw CSV is far more expensive than copying already parsed rows. Each snapshot therefore
stores a fingerprint of every file, and the next run parses only new or modified files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.operators.skew import (
    Transform,
    broadcast_if_small,
    repartition_for_parallelism,
)
from chalkline.runtime import checkpoint, checkpoint_with_metric
from chalkline.sources import play_files
from chalkline.sources.folders import VersionedFolder
from chalkline.sources.stores import write_table
from chalkline.sources.tables import list_all_files

# The file manifest is published last, so its latest label identifies the last complete snapshot.
QUARANTINE, PLAYS, FILES = OUTPUTS = ("play_quarantine", "landed_plays", "landed_files")

_FILE_STATE_COLUMNS = ["file_id", "fingerprint"]


def ingest_paths(
    spark: SparkSession, path: str, output_dir: str, label: str, run_id: str = ""
) -> None:
    """Ingest the files under a path. A new ``run_id`` forces all files to be reparsed."""
    fingerprint = F.xxhash64(F.lit(run_id), "length", "modificationTime")
    files_df = list_all_files(spark, path).select(
        "*", *aliased_columns(file_id="file", fingerprint=fingerprint)
    )
    _ingest_files(
        files_df,
        lambda changed_df: play_files.validate_paths(spark, path, only=changed_df),
        output_dir,
        label,
    )


def ingest_texts(
    texts_df: DataFrame, output_dir: str, label: str, run_id: str = ""
) -> None:
    """Ingest a ``play_files`` table. A new ``run_id`` forces all files to be reparsed."""
    texts_df = texts_df.withColumn("file_id", F.col("file_id").cast("string"))

    def validate(changed_df: DataFrame) -> DataFrame:
        return play_files.validate_records(
            _filter_by_files(
                repartition_for_parallelism(texts_df, "file_id"), changed_df
            )
        )

    fingerprint = F.xxhash64(F.lit(run_id), "league_id", "csv_text")
    _ingest_files(
        texts_df.select("file_id", *aliased_columns(fingerprint=fingerprint)),
        validate,
        output_dir,
        label,
    )


def _ingest_files(
    files_df: DataFrame, validate: Transform, output_dir: str, label: str
) -> None:
    spark = files_df.sparkSession
    files_df = checkpoint(files_df)
    previous_version = VersionedFolder(spark, f"{output_dir}/{FILES}").newest()

    def read_previous(table_name: str) -> DataFrame:
        return spark.read.parquet(
            VersionedFolder(spark, f"{output_dir}/{table_name}")
            .find(previous_version.label)
            .path
        )

    changed_df = (
        files_df.join(read_previous(FILES), _FILE_STATE_COLUMNS, "left_anti")
        if previous_version
        else files_df
    )
    validated_df = checkpoint(validate(changed_df))
    quarantined_df = play_files.get_quarantined_records(validated_df)
    plays_df = play_files.accepted_plays(validated_df)
    if previous_version:
        unchanged_df = files_df.join(
            read_previous(FILES), _FILE_STATE_COLUMNS, "left_semi"
        )
        quarantined_df = quarantined_df.unionByName(
            _filter_by_files(read_previous(QUARANTINE), unchanged_df)
        )
        plays_df = plays_df.unionByName(
            _filter_by_files(read_previous(PLAYS), unchanged_df)
        )
    write_table(quarantined_df, f"{output_dir}/{QUARANTINE}", label=label)
    write_table(
        play_files.require_plays(plays_df), f"{output_dir}/{PLAYS}", label=label
    )
    write_table(
        files_df.select(*_FILE_STATE_COLUMNS), f"{output_dir}/{FILES}", label=label
    )


def _filter_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    file_ids_df = broadcast_if_small(
        *checkpoint_with_metric(files_df.select("file_id"))
    )
    return df.join(file_ids_df, "file_id", "left_semi")
