"""Ingest raw play files, each with its own header, from a table of CSV text or from a path.

Spark's CSV reader assumes one schema for all files and cannot number records, so records are split
with regular expressions and each field is looked up by its index in that file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.values import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    aliased_columns,
)
from chalkline.operators.skew import broadcast_if_small
from chalkline.runtime import (
    checkpoint_with_metric,
    get_shuffle_partitions,
    get_max_split_bytes,
)
from chalkline.schemas import PLAY_FIELDS
from chalkline.sources.csv_records import MAX_RECORD_BYTES, CsvRecords, read_lines
from chalkline.sources.gzip_files import IS_GZIP, find_corrupt_files
from chalkline.sources.tables import (
    DEFAULT_LEAGUE_ID,
    list_all_files,
    extract_league_id,
)

FILE_FIELDS = {
    name: dtype
    for name, dtype in PLAY_FIELDS.items()
    if name not in ("league_id", "sack", "qb_hit", "touchdown", "passer_id")
}
LANDED_PLAYS = {"league_id": "bigint"} | FILE_FIELDS
MANDATORY_FIELDS = (
    "game_id",
    "season",
    "season_type",
    "game_date",
    "home_team",
    "away_team",
)

# Approximate ratio of uncompressed to compressed size for a gzipped play file.
_COMPRESSION_RATIO = 8

_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "date": DATE_PATTERN,
}

# All quantifiers are possessive, so matching is linear and long fields cannot overflow the stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_ANY_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)"
_VALID_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+)'
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
_FIELD_CONTENT = rf',"?+((?<="){_QUOTED_CONTENT}|[^,]*+)'


class NoPlaysError(ValueError):
    """Raised when the input files contain no valid plays."""


def validate_records(files: DataFrame) -> DataFrame:
    """Parse and validate CSV text, returning one typed row per record and one per invalid file.

    ``reason`` is null for a valid record. Otherwise it describes the error and ``record`` holds the
    raw text. Records are numbered from 1 after the header, and file-level errors have
    ``record_no`` 0.
    """
    split_files = files.selectExpr(
        "file_id",
        "league_id",
        f"array_remove(regexp_extract_all(csv_text, r'{_RECORD}'), '') AS lines",
    )
    lines = _with_header_layout(split_files, "get(lines, 0)").selectExpr(
        "* EXCEPT (lines, header)",
        "posexplode(IF(file_fault IS NULL, lines, array(get(lines, 0)))) AS (record_no, line)",
    )
    return _validate_lines(lines.filter("record_no > 0 OR file_fault IS NOT NULL"))


def validate_paths(
    spark: SparkSession,
    path: str,
    only: DataFrame | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Validate files under a path like :func:`validate_records`, splitting large ones across tasks.

    ``file_id`` is the file's path. The league comes from a ``league_id`` column, falling back to a
    ``league_id=<n>`` partition directory and then to the default league. ``only`` restricts the
    input to a subset of ``list_all_files``; files older than that whole subset are not opened.

    Files may be gzipped, and a truncated or corrupt one is rejected entirely. Gzip is not
    splittable, so records are repartitioned before parsing if any gzip file is large.
    """
    selected_files = list_all_files(spark, path) if only is None else only
    files, (min_modified_micros, max_gzip_bytes) = checkpoint_with_metric(
        selected_files,
        f"array(min(unix_micros(modificationTime)), max(IF({IS_GZIP}, length, 0)))",
    )
    scan, corrupt_files = _read_intact_file_lines(spark, path, min_modified_micros)
    records = CsvRecords.locate(scan, max_record_bytes)
    headers = files.select("file").join(records.headers(), "file", "left")
    league_id = F.coalesce(extract_league_id("file"), F.lit(DEFAULT_LEAGUE_ID))
    headers = headers.select(
        *aliased_columns(file_id="file", league_id=league_id, line="record")
    )
    file_error = F.when(F.col("file_id").isin(corrupt_files), "damaged gzip").otherwise(
        F.col("file_fault")
    )
    validated_headers = _with_header_layout(headers, "line").withColumn(
        "file_fault", file_error
    )
    layouts, file_count = checkpoint_with_metric(
        validated_headers.selectExpr(
            "* EXCEPT (header)",
            "int(array_position(header, 'league_id')) - 1 AS league_place",
        )
    )
    valid_files = broadcast_if_small(
        layouts.filter("file_fault IS NULL").drop("line"), file_count
    )
    lines = records.all().toDF("file_id", "record_no", "line").filter("record_no > 0")
    if (max_gzip_bytes or 0) * _COMPRESSION_RATIO > get_max_split_bytes(spark):
        lines = lines.repartition(get_shuffle_partitions(spark), "file_id", "record_no")
    invalid_files = layouts.filter("file_fault IS NOT NULL").selectExpr(
        "*", "0L AS record_no"
    )
    league_field_sql = _cast_field_sql("get(fields, league_place)", "bigint")
    return _validate_lines(
        lines.join(valid_files, "file_id").unionByName(invalid_files),
        league=f"IF(league_place >= 0, {league_field_sql}, league_id)",
    )


def accepted_plays(validated: DataFrame) -> DataFrame:
    """Return the valid records as typed plays."""
    return validated.filter("reason IS NULL").drop("reason", "record")


def get_quarantined_records(validated: DataFrame) -> DataFrame:
    """Return the invalid files and records with their rejection reasons."""
    rejected = validated.filter("reason IS NOT NULL")
    return rejected.select("file_id", "record_no", "league_id", "reason", "record")


def require_plays(plays: DataFrame) -> DataFrame:
    """Raise if there are no plays, so a run cannot overwrite its history with an empty table."""
    if plays.isEmpty():
        raise NoPlaysError("The landed files hold no usable play")
    return plays


def _read_intact_file_lines(
    spark: SparkSession, path: str, since: int | None
) -> tuple[DataFrame, list[str]]:
    """Read files modified at or after ``since`` (epoch microseconds), skipping corrupt ones.

    Return the lines and the paths of the corrupt files.
    """

    def modified_since_sql(time_col: str) -> str:
        return "false" if since is None else f"{time_col} >= timestamp_micros({since})"

    corrupt_files = find_corrupt_files(
        list_all_files(spark, path).filter(modified_since_sql("modificationTime"))
    )
    scan = read_lines(spark, path, recursive=True)
    recent_lines = scan.filter(modified_since_sql("_metadata.file_modification_time"))
    return (
        recent_lines.filter(~F.col("_metadata.file_path").isin(corrupt_files)),
        corrupt_files,
    )


def _with_header_layout(files: DataFrame, header_line: str) -> DataFrame:
    """Add ``header``, its ``width``, the required field indexes (``places``) and ``file_fault``."""
    required_sql = f"array({', '.join(map(repr, FILE_FIELDS))})"
    return files.selectExpr(
        "*",
        f"{_split_fields_sql(header_line)} AS header",
        "array_size(header) AS width",
        f"transform({required_sql}, name -> int(array_position(header, name)) - 1) AS places",
        f"""CASE WHEN header IS NULL THEN 'no content'
                 WHEN array_contains(places, -1) AND NOT is_valid_utf8({header_line})
                 THEN 'not UTF-8'
                 WHEN array_contains(places, -1)
                 THEN concat('header lacks ', array_join(array_except({required_sql}, header), ', '))
            END AS file_fault""",
    )


def _validate_lines(lines: DataFrame, league: str = "league_id") -> DataFrame:
    """Cast and validate each ``line`` using its file's layout; ``texts`` holds the raw values."""
    raw_value_sql = """IF(get(fields, at) IN ('', 'NA', 'NaN'), NULL, replace(get(fields, at), '""', '"'))"""
    split_lines = lines.selectExpr(
        "*",
        f"{_split_fields_sql('line')} AS fields",
        f"transform(places, at -> {raw_value_sql}) AS texts",
    )
    raw_exprs = {name: f"texts[{index}]" for index, name in enumerate(FILE_FIELDS)}
    typed_cols = {
        name: F.expr(_cast_field_sql(raw_exprs[name], dtype))
        for name, dtype in FILE_FIELDS.items()
    }
    return split_lines.withColumns(
        typed_cols | {"league_id": F.expr(league)}
    ).selectExpr(
        "file_id",
        "record_no",
        *LANDED_PLAYS,
        f"{_first_error_sql(raw_exprs)} AS reason",
        "IF(reason IS NULL, NULL, make_valid_utf8(line)) AS record",
    )


def _split_fields_sql(line: str) -> str:
    return f"regexp_extract_all(concat(',', {line}), r'{_FIELD_CONTENT}')"


def _cast_field_sql(text: str, kind: str) -> str:
    if kind == "string":
        return text
    cast_sql = (
        f"IF({text} RLIKE r'{_TYPE_PATTERNS[kind]}', try_cast({text} AS {kind}), NULL)"
    )
    return (
        f"IF(abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
        if kind == "double"
        else cast_sql
    )


def _first_error_sql(raw_exprs: dict[str, str]) -> str:
    error_rules = {
        "line IS NULL": "record too long",
        "NOT is_valid_utf8(line)": "not UTF-8",
        f"NOT line RLIKE r'{_VALID_RECORD}'": "unbalanced quotes",
        "size(fields) != width": "wrong number of fields",
    }
    for name, dtype in FILE_FIELDS.items():
        if dtype != "string":
            error_rules[f"{name} IS NULL AND {raw_exprs[name]} IS NOT NULL"] = (
                f"unreadable {name}"
            )
    for name in (*MANDATORY_FIELDS, "league_id"):
        error_rules[f"{name} IS NULL"] = f"missing {name}"
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in error_rules.items()
    )
    return f"coalesce(file_fault, CASE {cases} END)"
