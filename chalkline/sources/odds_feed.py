"""Parse and validate raw odds feed responses: JSON arrays of events with bookmaker prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from chalkline.functions.values import (
    expand_struct_once,
    aliased_columns,
    parse_timestamp,
)
from chalkline.runtime import checkpoint_with_metric
from chalkline.schemas import BOOKMAKERS, to_ddl
from chalkline.sources.stores import write_table
from chalkline.sources.tables import (
    DEFAULT_LEAGUE_ID,
    list_all_files,
    extract_league_id,
)

FEED_EVENT = {
    "id": "string",
    "commence_time": "string",
    "home_team": "string",
    "away_team": "string",
    "bookmakers": BOOKMAKERS,
}
QUARANTINE = {
    "response_id": "bigint",
    "league_id": "bigint",
    "fetched_at": "timestamp",
    "place": "int",
    "event_id": "string",
    "reason": "string",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class EmptyFeedError(ValueError):
    """Raised when the odds feed contains no valid upcoming games."""


class MalformedFeedError(ValueError):
    """Raised when a saved odds feed response is not exactly one JSON array of events."""


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Return each response with its ``verdict`` and, if that is ``ok``, its parsed ``events``.

    Field types are trusted for the feed table; for files, they are checked via ``is_well_typed``.
    """
    is_well_typed = (
        "is_well_typed" if "is_well_typed" in responses_df.columns else "true"
    )
    # Spark's parser treats a single object as a one-element array and ignores trailing content.
    # To detect both, wrap the body in an array followed by a sentinel. The sentinel holds the body's
    # hash, so the body cannot forge it, and is reached only if the body is exactly one JSON value.
    hashed_df = responses_df.selectExpr(
        "*", "IF(http_status = 200, sha2(json_text, 256), NULL) AS seal"
    )
    wrapped_json = F.concat(
        F.lit("["), "json_text", F.lit(',[{"id":"'), "seal", F.lit('"}]]')
    )
    items = F.from_json(
        wrapped_json, f"array<array<struct<{to_ddl(FEED_EVENT)}>>>", _STRICT_JSON
    )
    parsed_df = hashed_df.select(
        "*", expand_struct_once(F.struct(items.alias("items")))
    )
    return parsed_df.selectExpr(
        "response_id",
        "league_id",
        "fetched_at",
        f"""CASE WHEN http_status != 200 THEN 'http_error'
                WHEN (size(items) = 2 AND get(get(items, 1), 0).id = seal) IS NOT TRUE
                  OR get(items, 0) IS NULL THEN 'malformed'
                WHEN size(get(items, 0)) = 0 THEN 'empty'
                WHEN NOT {is_well_typed} THEN 'wrong type'
                ELSE 'ok' END AS verdict""",
        "IF(verdict = 'ok', get(items, 0), NULL) AS events",
    )


def validate_listings(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one validated row per event, or a single row if there are no events.

    ``reason`` is null for a valid listing, and ``place`` is its position in the response. Also
    supports streaming DataFrames.
    """
    reason_expr = """CASE WHEN event.id IS NULL THEN 'missing id'
                    WHEN event.home_team IS NULL THEN 'missing home_team'
                    WHEN event.away_team IS NULL THEN 'missing away_team' END"""
    parsed_df = parse_responses(responses_df)
    exploded_df = parsed_df.selectExpr(
        "*", "posexplode_outer(events) AS (place, event)"
    )
    listings_df = exploded_df.selectExpr(
        "response_id",
        "league_id",
        "fetched_at",
        "place",
        "event.id AS event_id",
        "event.commence_time",
        "event.home_team",
        "event.away_team",
        "event.bookmakers",
        f"IF(verdict = 'ok', {reason_expr}, verdict) AS reason",
    )
    return listings_df.withColumn("commence_time", parse_timestamp("commence_time"))


def get_accepted_listings(validated_df: DataFrame) -> DataFrame:
    """Return the listings that have an event ID and both teams."""
    return validated_df.filter("reason IS NULL").drop("reason")


def get_quarantined_listings(validated_df: DataFrame) -> DataFrame:
    """Return failed, malformed or empty responses and incomplete events, with rejection reasons."""
    return validated_df.filter("reason IS NOT NULL").select(*QUARANTINE)


def require_events(events_df: DataFrame) -> DataFrame:
    """Return the events, raising if there are none so that an empty game list is never published."""
    if events_df.isEmpty():
        raise EmptyFeedError("The odds feed holds no usable upcoming game")
    return events_df


def read_responses(
    spark: SparkSession, path: str, league_id: int = DEFAULT_LEAGUE_ID
) -> DataFrame:
    """Read saved feed files into a DataFrame with one raw response per file.

    ``response_id`` is the file path and ``fetched_at`` is its modification time. The league comes
    from ``league_id=<n>`` directories, falling back to the argument. Byte order marks are stripped,
    and empty or non-UTF-8 files have a null body. ``is_well_typed`` is false if a known field has
    the wrong JSON type, such as an object for a name or a string for a price.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file", "modificationTime", "content"
    )
    empty_files_df = list_all_files(spark, path).filter("length IS NULL").select("file")
    strip_bom_expr = "IF(startswith(content, X'EFBBBF'), substr(content, 4), content)"
    responses_df = files_df.unionByName(
        empty_files_df, allowMissingColumns=True
    ).select(
        *aliased_columns(
            response_id="file",
            league_id=F.coalesce(extract_league_id("file"), F.lit(league_id)),
            fetched_at="modificationTime",
            http_status="200",
            json_text=f"try_validate_utf8(string({strip_bom_expr}))",
        )
    )
    response_schema = ArrayType(StructType.fromDDL(to_ddl(FEED_EVENT)))
    parsed_json = F.array(F.try_parse_json("json_text"))
    return responses_df.withColumn(
        "is_well_typed",
        F.forall(parsed_json, lambda body: _matches_type(body, response_schema)),
    )


def read_odds(
    spark: SparkSession,
    path: str,
    league_id: int = DEFAULT_LEAGUE_ID,
    quarantine: str | None = None,
) -> DataFrame:
    """Read events from saved responses, with each listing's source file, fetch time and position.

    The read fails on an error object, a truncated array, trailing content, a type mismatch, an
    event missing its ID or teams, or a feed with no events. If a ``quarantine`` folder is given,
    invalid responses and events are published there instead, and only an empty feed raises an
    error.
    """
    first_error_expr = (
        "min(IF(reason != 'empty', concat(response_id, ': ', reason), NULL))"
    )
    listings_df, first_error = checkpoint_with_metric(
        validate_listings(read_responses(spark, path, league_id)), first_error_expr
    )
    if quarantine:
        write_table(get_quarantined_listings(listings_df), quarantine)
    elif first_error:
        raise MalformedFeedError(first_error)
    return require_events(get_accepted_listings(listings_df))


def _matches_type(value: Column, dtype: DataType) -> Column:
    """Check that a JSON value is missing, null or of ``dtype``. Spark's parser would coerce it."""
    if isinstance(dtype, ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        is_match = F.forall(items, lambda item: _matches_type(item, dtype.elementType))
    elif isinstance(dtype, StructType):
        is_match = F.try_variant_get(value, "$", "map<string, variant>").isNotNull()
        for field in dtype:
            is_match &= _matches_type(
                F.try_variant_get(value, f"$.{field.name}", "variant"), field.dataType
            )
    else:
        type_pattern = (
            "STRING" if isinstance(dtype, StringType) else "BIGINT|DECIMAL|DOUBLE"
        )
        is_match = F.schema_of_variant(value).rlike(f"^({type_pattern})")
    return value.isNull() | F.is_variant_null(value) | is_match.eqNullSafe(True)
