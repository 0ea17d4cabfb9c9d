"""Read and write the tables shared between pipeline stages. Every write is an atomic overwrite."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline import schemas
from chalkline.runtime import get_max_split_bytes
from chalkline.sources.csv_files import read_csv, write_csv
from chalkline.sources.folders import VersionedFolder
from chalkline.sources.tables import DEFAULT_LEAGUE_ID

FileFormat = Literal["parquet", "csv"]

# Generous size estimate for one play as a CSV row, including its description.
_PLAY_BYTES = 512


def write_table(
    df: DataFrame, path: str, file_format: FileFormat = "parquet", label: str = "run"
) -> None:
    """Publish the DataFrame as the new version of the table at ``path``."""
    with VersionedFolder(df.sparkSession, path).publish(label) as staging:
        if file_format == "csv":
            write_csv(df, staging)
        else:
            df.write.parquet(staging)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a committed version."""
    return VersionedFolder(spark, path).newest() is not None


def read_stored(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read the latest published version of the table at ``path``."""
    current_path = VersionedFolder(spark, path).current()
    if file_format == "csv":
        return read_csv(spark, current_path, schema, required=schema)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(current_path)


def publish_and_read(df: DataFrame, path: str) -> DataFrame:
    """Publish the DataFrame as Parquet and read it back."""
    write_table(df, path)
    return read_stored(df.sparkSession, path, dict(df.dtypes))


def write_plays_csv(plays: DataFrame, path: str, label: str = "run") -> None:
    """Export plays as CSV with all columns, writing nulls as ``NA``.

    A partition is many times larger as CSV than as Parquet, so rows per file are capped. One task
    can then read each file whole, without searching for record boundaries.
    """
    max_rows_per_file = max(get_max_split_bytes(plays.sparkSession) // _PLAY_BYTES, 1)
    with VersionedFolder(plays.sparkSession, path).publish(label) as staging:
        write_csv(plays, staging, missing="NA", file_rows=max_rows_per_file)


def read_plays_csv(
    spark: SparkSession,
    path: str,
    line_breaks: bool | None = None,
    plain_integers: bool = False,
) -> DataFrame:
    """Read plays from an export, or from any play-by-play CSV that includes the required columns.

    Files without a ``league_id`` column get the default league. Large files are split across tasks;
    specifying whether fields contain ``line_breaks`` can save a scan. Set ``plain_integers`` for
    exports of typed plays to parse integers faster.
    """
    required = set(schemas.FEATURE_INPUTS) - {"league_id"}
    current_path = VersionedFolder(spark, path).current()
    options = {"line_breaks": line_breaks, "plain_integers": plain_integers}
    return _with_default_league(
        read_csv(spark, current_path, schemas.PLAYS, required, missing="NA", **options)
    )


def read_teams_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping from the feed's ``team_name`` to the ``team`` code used in plays.

    Files without a ``league_id`` column get the default league. Duplicate rows are dropped, and a
    name with multiple codes in one league raises ``ValueError``.
    """
    raw_teams = read_csv(
        spark, path, schemas.INPUT_TABLES["teams"], ["team_name", "team"]
    )
    teams = _with_default_league(raw_teams).dropna().distinct()
    if (
        conflict := teams.groupBy("league_id", "team_name")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(f"{path} gives {conflict.team_name!r} more than one code")
    return teams


def write_features(
    features: DataFrame,
    path: str,
    file_format: FileFormat = "parquet",
    label: str = "run",
) -> None:
    """Write the per-game feature table for serving."""
    write_table(features, path, file_format, label)


def read_features(
    spark: SparkSession, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read the per-game feature table."""
    return read_stored(spark, path, schemas.GAME_FEATURES, file_format)


def write_predictions(predictions: DataFrame, path: str, label: str = "run") -> None:
    """Write predictions as CSV, for the report and for spreadsheets."""
    write_table(predictions, path, "csv", label)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read stored predictions, including the model features if they were saved.

    These files may be edited by hand, so unparseable numbers become null instead of raising.
    """
    schema = schemas.PREDICTIONS | dict.fromkeys(schemas.FEATURES, "double")
    current_path = VersionedFolder(spark, path).current()
    return read_csv(
        spark, current_path, schema, required=schemas.PREDICTIONS, lenient=True
    )


def _with_default_league(df: DataFrame) -> DataFrame:
    if "league_id" in df.columns:
        return df
    return df.withColumn("league_id", F.lit(DEFAULT_LEAGUE_ID).cast("bigint"))
