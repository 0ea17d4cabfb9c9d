"""Deduplicate a large table of plays and join a per-play lookup in a single shuffle.

A game's plays are usually adjacent and share most of their values. Shuffled together, they compress
well and can be aggregated within their partition; a plain ``distinct`` would scatter them after
holding a whole input split in a hash table. Rows are partitioned by game and block of play ids, so
that a placeholder game with very many plays is still spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns
from chalkline.operators.skew import estimate_partition_count
from chalkline.schemas import PLAY_KEY

_BLOCK_KEY = ["game_id", "_block"]
_BLOCK_IDS = 4096
# The minimum row count that justifies a separate task or output file.
_MIN_TASK_ROWS = 10_000


def deduplicate_plays(
    plays: DataFrame, row_count: int, lookup: DataFrame | None = None
) -> DataFrame:
    """Drop exact duplicate rows and left-join the columns of ``lookup``, if given.

    ``lookup`` must have at most one row per play. ``row_count`` is the approximate number of rows
    in both tables and only determines the number of partitions.
    """
    cores = plays.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        estimate_partition_count(plays, row_count),
        min(cores, row_count // _MIN_TASK_ROWS),
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        with_block = df.selectExpr("*", f"play_id DIV {_BLOCK_IDS} AS _block")
        return with_block.repartition(num_partitions, *_BLOCK_KEY)

    deduplicated = partition_by_block(plays).distinct()
    if lookup is None:
        return deduplicated.drop("_block")
    # Joining on the play key would shuffle the plays again, so collect the lookup rows per block.
    lookup_aggs = aliased_columns(
        _notes=f"collect_list(struct({', '.join(lookup.drop('game_id').columns)}))"
    )
    block_lookup = (
        partition_by_block(lookup)
        .groupBy(*_BLOCK_KEY)
        .agg(*lookup_aggs)
        .selectExpr("*", "_notes.play_id _ids")
    )
    joined = deduplicated.join(
        block_lookup.hint("merge"), _BLOCK_KEY, "left"
    ).selectExpr(
        *plays.columns, "get(_notes, int(array_position(_ids, play_id)) - 1) AS _note"
    )
    return joined.select(
        *plays.columns, *(f"_note.{name}" for name in lookup.drop(*PLAY_KEY).columns)
    )
