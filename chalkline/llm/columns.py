"""Text column expressions, and helpers for adding columns to DataFrames of any schema."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.runtime import checkpoint_with_metric

BROADCAST_LIMIT_SETTING = "spark.chalkline.maxBroadcastRows"
DEFAULT_BROADCAST_LIMIT = 1_000_000

# A word is any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document's text, replacing null with an empty string."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in the document."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % num_folds`` is ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(length: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``length`` (exclusive)."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array())


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, without downstream filters recomputing it."""
    temp_col = unused_column_name(rows)
    struct_df = rows.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, size_expr: str = "count(*)", **keys: Column
) -> tuple[DataFrame, str]:
    """Left join a narrow lookup table, adding the matching row as a nullable struct column.

    Returns the joined DataFrame and the struct column's name. The join is null-safe. The lookup
    table is checkpointed and sized with the SQL aggregate ``size_expr``. Within the broadcast limit
    it is broadcast; otherwise both sides are shuffled and adaptive execution splits skewed keys.
    """
    checkpointed_df, size = checkpoint_with_metric(lookup_df, size_expr)
    return bounded_lookup_join(rows, checkpointed_df, size or 0, **keys)


def bounded_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, max_entries: int, /, **keys: Column
) -> tuple[DataFrame, str]:
    """Like :func:`lookup_join`, for a table known to have at most ``max_entries`` entries."""
    lookup_col = unused_column_name(rows)
    strategy = (
        "broadcast"
        if max_entries <= broadcast_limit(rows.sparkSession)
        else "shuffle_hash"
    )
    struct_df = lookup_df.select(F.struct("*").alias(lookup_col)).hint(strategy)
    join_conditions = [
        key.eqNullSafe(F.col(lookup_col)[name]) for name, key in keys.items()
    ]
    return rows.join(struct_df, join_conditions, "left"), lookup_col
