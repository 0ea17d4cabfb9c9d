"""Read the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline.schemas import INPUT_TABLES, Schema, to_ddl

# League ID for single-league inputs that do not specify one.
DEFAULT_LEAGUE_ID = 0


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Fail fast if a required column is missing, rather than treat it as all null."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, required: Iterable[str] = ()
) -> DataFrame:
    """Read the ``schema`` columns present in the files, cast to their declared types."""
    df = spark.read.parquet(path)
    actual_schema = dict(df.dtypes)
    require_columns(actual_schema, required, path)
    if actual_schema == schema:
        return df
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
            if name in actual_schema
        )
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read an input table by name."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name], required
    )


def load_seasons(
    spark: SparkSession, data_dir: str, seasons: Sequence[int]
) -> DataFrame:
    """Read plays for the given seasons, with partition pruning if partitioned by season."""
    return read_table(spark, data_dir, "plays").where(
        F.col("season").isin(list(seasons))
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``path``, ``length`` and ``modificationTime`` without opening it."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


def list_all_files(spark: SparkSession, path: str) -> DataFrame:
    """List every ``file`` under the path with its length and modification time.

    Paths use the same format as ``_metadata.file_path``. Scans skip empty files, so those come from
    Spark's file index, with a null length and modification time.
    """
    scan = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_jdf = spark._jsparkSession.createDataset(
        to_scala_seq(scan._jdf.inputFiles()), encoder
    ).toDF()
    normalized_path = F.regexp_replace("value", r"^(\w+):///", "$1:/").alias("file")
    metadata = scan.selectExpr(
        "_metadata.file_path AS file", "length", "modificationTime"
    )
    return (
        DataFrame(paths_jdf, spark)
        .select(normalized_path)
        .join(metadata, "file", "left")
    )


def extract_league_id(path_col: str) -> Column:
    """Extract the league ID from a path's ``league_id=<n>`` directory, or null if it has none."""
    return F.regexp_extract(path_col, r".*/league_id=(-?\d+)/", 1).try_cast("bigint")


def compute_files_checksum(spark: SparkSession, path: str) -> int | None:
    """Compute a metadata checksum that changes when files are added, removed or rewritten."""
    files = list_files(spark, path)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def literal_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as model parameters."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def build_team_dimension(
    spark: SparkSession,
    codes_by_name: Mapping[str, str],
    league_id: int = DEFAULT_LEAGUE_ID,
) -> DataFrame:
    """Build a ``teams`` table for one league from a mapping of full team names to codes."""
    records = [
        {"league_id": league_id, "team_name": name, "team": code}
        for name, code in codes_by_name.items()
    ]
    return literal_table(spark, records, INPUT_TABLES["teams"])
