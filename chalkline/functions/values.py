"""Null handling, strict parsing and date arithmetic independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Differences below this are floating-point noise.
FLOAT_TOLERANCE = 1e-9

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def aliased_columns(**expressions: Column | str) -> list[Column]:
    """Build columns for ``select`` or ``agg`` from ``name=column`` or ``name="SQL expression"``."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into columns for ``select``, evaluating it only once.

    Predicate pushdown copies a projection's expressions into the filter. Spark cannot do that with
    a generator, so the struct is inlined from a single-element array.
    """
    return F.inline(F.array(struct_col))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Inputs use NaN for missing, but Spark sorts it above every number."""
    return F.nanvl(value, F.lit(None))


def default_if_falsy(value: ColumnOrName, default: float) -> Column:
    """Replace null or zero with the default."""
    return F.coalesce(F.nullifzero(value), F.lit(default))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def parse_probability(text: ColumnOrName) -> Column:
    """Parse a decimal in [0, 1], ignoring surrounding spaces. Invalid input becomes null."""
    trimmed = F.trim(text)
    number = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.when(number.between(0, 1), number)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input becomes null."""

    def extract_group(group: int, default: str | None) -> Column:
        extracted = F.regexp_extract(text, _TIMESTAMP_PATTERN, group)
        return F.coalesce(F.nullif(extracted, F.lit("")), F.lit(default))

    return F.concat(
        extract_group(1, None), extract_group(2, ":00"), extract_group(3, "Z")
    ).try_cast("timestamp")
