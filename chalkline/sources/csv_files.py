"""Read and write CSV in the R, pandas and spreadsheet dialect: UTF-8, header row, doubled quotes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.values import expand_struct_once
from chalkline.runtime import get_shuffle_partitions, get_max_split_bytes
from chalkline.schemas import Schema, to_ddl
from chalkline.sources.csv_records import CsvRecords, read_lines
from chalkline.sources.tables import list_files, require_columns

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a nullValue that never occurs, Spark reads an empty field as null and "" as an empty string.
_NO_NULL_MARKER = "\0"
_PARSE_TYPES = {"int": "double", "bigint": "string"}
# Matches unquoted text, literal quotes and closed quoted fields, followed by an unclosed quote.
_UNCLOSED_FIELD = r'\A(?:[^"]++|(?<=[^,])"|"(?:[^"]++|"")*+")*+"'
# Limit whole-file reads: after an unclosed quote, the task buffers the rest of the file in memory.
_MAX_SPLITS_READ_WHOLE = 4


def write_csv(
    df: DataFrame, path: str, missing: str = "", file_rows: int | None = None
) -> None:
    """Write a DataFrame as CSV, using ``missing`` for null and NaN and leaving strings unchanged.

    Writes one file per partition, or more if needed to limit each file to ``file_rows`` rows.
    """
    cleaned_df = df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    writer = (
        cleaned_df.write.option("maxRecordsPerFile", file_rows)
        if file_rows
        else cleaned_df.write
    )
    writer.csv(path, nullValue=missing, timestampFormat=timestamp_format, **_DIALECT)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Iterable[str],
    *,
    missing: str = "",
    lenient: bool = False,
    line_breaks: bool | None = True,
    plain_integers: bool = False,
) -> DataFrame:
    """Read the schema columns present in the files, matched by name and cast to their types.

    If a ``missing`` marker is set, empty strings are also read as null. A malformed value fails
    the job, or becomes null if ``lenient``. Mismatched headers across files always fail. With
    ``plain_integers``, integers are parsed directly, so ``1.0`` and ``NaN`` are malformed.

    Large files are parsed in parallel unless gzip-compressed. If ``line_breaks`` is true, this
    takes an extra pass to find record boundaries. If it is None, large files are first scanned for
    multiline fields. Medium-sized files are read unsplit in a single pass if there are enough of
    them to use the available parallelism.
    """
    has_large_file = line_breaks is not False and _has_large_file(spark, path)
    if line_breaks is None:
        line_breaks = not has_large_file or _has_line_breaks(spark, path)
    options = {**_DIALECT, "multiLine": line_breaks, "enforceSchema": False}
    header = spark.read.csv(path, **options).columns
    require_columns(header, required, path)

    # Spark applies a schema by position, so it must follow the header order. Integers are cast
    # after parsing because pandas writes 1 as 1.0 in columns with missing values.
    type_overrides = {} if plain_integers else _PARSE_TYPES
    parse_types = {
        name: type_overrides.get(dtype, dtype) for name, dtype in schema.items()
    }
    read_schema = {name: parse_types.get(name, "string") for name in header}
    options |= {
        "mode": "PERMISSIVE" if lenient else "FAILFAST",
        "nullValue": missing or _NO_NULL_MARKER,
    }
    # Otherwise Spark tries a slow pattern on every date before its faster, more lenient parser.
    options["preferDate"] = False
    # Spark's header validation rejects the unnamed index column written by R and pandas.
    if (has_large_file and line_breaks) or "_c0" in header:
        records_df = CsvRecords.locate(read_lines(spark, path)).all(
            unify_line_ends=True
        )
        df = _parse_records(records_df, read_schema, options)
    else:
        df = spark.read.options(**options).csv(path, _quoted_ddl(read_schema))

    def build_cast_expr(name: str, dtype: str) -> str:
        if parse_types[name] == "double":
            return f"CAST(nanvl({name}, NULL) AS {dtype})"
        if dtype == "bigint" and not plain_integers:
            cast = "TRY_CAST" if lenient else "CAST"
            value_expr = f"nullif(nullif({name}, 'NaN'), '')"
            return f"{cast}({cast}({value_expr} AS decimal(19)) AS bigint)"
        return f"nullif({name}, '')" if missing and dtype == "string" else name

    output_schema = {name: dtype for name, dtype in schema.items() if name in header}
    return df.selectExpr(
        *(
            f"{build_cast_expr(name, dtype)} AS {name}"
            for name, dtype in output_schema.items()
        )
    )


def _parse_records(
    records_df: DataFrame, layout: Schema, options: Mapping[str, object]
) -> DataFrame:
    """Parse raw records into the same rows Spark's CSV reader would return for their files."""
    partition_cols = records_df.drop("file", "record_no", "record").columns
    data_schema = {
        name: dtype for name, dtype in layout.items() if name not in partition_cols
    }
    csv_options = {
        name: str(value) for name, value in options.items() if name != "multiLine"
    }

    parsed_header = F.from_csv(
        "record", _quoted_ddl(dict.fromkeys(data_schema, "string")), csv_options
    )
    # Spark generates names for unnamed and duplicate columns, so exclude those from the check.
    checked_cols = [
        name for index, name in enumerate(data_schema) if not name.endswith(str(index))
    ]
    header_matches = F.exists(
        F.array(parsed_header),
        lambda header: F.array(*map(header.getField, checked_cols))
        == F.lit(checked_cols),
    )

    def raise_file_error(message: str) -> Column:
        return F.raise_error(F.concat("file", F.lit(message)))

    is_data_row = (
        F.when(
            F.isnull("record"), raise_file_error(" has a record of excessive length")
        )
        .when(F.col("record_no") > 0, True)
        .when(header_matches, False)
        .otherwise(raise_file_error(" has a header that differs from the other files'"))
    )
    parsed_fields = expand_struct_once(
        F.from_csv("record", _quoted_ddl(data_schema), csv_options)
    )
    return records_df.where(is_data_row).select(
        parsed_fields, *(F.col(c).cast(layout[c]) for c in partition_cols)
    )


def _quoted_ddl(schema: Schema) -> str:
    return to_ddl({f"`{name}`": dtype for name, dtype in schema.items()})


def _has_large_file(spark: SparkSession, path: str) -> bool:
    """Check whether any file is worth splitting, which costs several times as much as a plain read."""
    sizes_df = list_files(spark, path).selectExpr(
        "nvl(max(length), 0)", "nvl(sum(length), 0)"
    )
    (max_file_bytes, total_bytes), split_bytes = sizes_df.first(), get_max_split_bytes(
        spark
    )
    bytes_per_task = total_bytes / max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max_file_bytes > max(
        split_bytes, min(bytes_per_task, _MAX_SPLITS_READ_WHOLE * split_bytes)
    )


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    return (
        not spark.read.text(path).where(F.col("value").rlike(_UNCLOSED_FIELD)).isEmpty()
    )
