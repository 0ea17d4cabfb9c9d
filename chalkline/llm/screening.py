"""Join lookup tables that match a minority of documents, without shuffling all document text.

A lookup table that is too large to broadcast is summarised as a blocked Bloom filter: a DataFrame
built with one aggregation and kept within the broadcast row limit. Documents that fail the filter
have no match and skip the shuffle. Only the rest are shuffled for the exact join, so the filter
affects performance but never the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.columns import bounded_lookup_join, broadcast_limit
from chalkline.runtime import checkpoint_with_metric

# A block has four 64-bit words, and a key sets one bit in each.
_BLOOM_WORD_COLUMNS = ("word0", "word1", "word2", "word3")
# The false positive rate is about 1 in 300 at the target load, and over 50% at the maximum load.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 16, 128


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, count: int, **keys: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose join keys are definitely not in ``lookup``, and the rest.

    ``count`` is the row count of ``lookup``, and key matching is null-safe. ``rows`` is evaluated
    once per output, so it must be deterministic. If ``lookup`` would saturate the largest filter
    that can be broadcast, all rows go to the second output.
    """
    num_blocks = min(count // _KEYS_PER_BLOCK + 1, broadcast_limit(rows.sparkSession))
    if num_blocks < 1 or count > num_blocks * _MOST_KEYS_PER_BLOCK:
        return rows.limit(0), rows

    build_hash = F.xxhash64(*keys)
    bloom = lookup.groupBy(
        _bloom_block_index(build_hash, num_blocks).alias("block")
    ).agg(
        *(
            F.bit_or(mask).alias(word)
            for word, mask in _bloom_bit_masks(build_hash).items()
        )
    )
    # Cast to the lookup's key types, because equal values of different types hash differently.
    probe_hash = F.xxhash64(
        *(key.try_cast(lookup.schema[name].dataType) for name, key in keys.items())
    )
    probed, block_col = bounded_lookup_join(
        rows, bloom, num_blocks, block=_bloom_block_index(probe_hash, num_blocks)
    )
    bit_checks = (
        F.col(block_col)[word].bitwiseAND(mask) != 0
        for word, mask in _bloom_bit_masks(probe_hash).items()
    )
    might_match = reduce(lambda left, right: left & right, bit_checks).eqNullSafe(True)
    return probed.filter(~might_match).drop(block_col), probed.filter(might_match).drop(
        block_col
    )


def sparse_lookup_join(
    rows: DataFrame, lookup: DataFrame, size_sql: str = "count(*)", **keys: Column
) -> tuple[DataFrame, str]:
    """Variant of :func:`chalkline.llm.columns.lookup_join` for wide, mostly unmatched rows."""
    checkpointed, (count, size) = checkpoint_with_metric(
        lookup, f"array(count(*), nvl({size_sql}, 0))"
    )
    if size <= broadcast_limit(rows.sparkSession):
        return bounded_lookup_join(rows, checkpointed, size, **keys)
    unmatched, candidates = split_by_bloom_filter(rows, checkpointed, count, **keys)
    joined, match_col = bounded_lookup_join(candidates, checkpointed, size, **keys)
    return joined.union(unmatched.withColumn(match_col, F.lit(None))), match_col


def _bloom_block_index(key_hash: Column, num_blocks: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * len(_BLOOM_WORD_COLUMNS)) % num_blocks


def _bloom_bit_masks(key_hash: Column) -> dict[str, Column]:
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_BLOOM_WORD_COLUMNS))
    )
    one = F.lit(1).cast("long")
    return {
        word: F.call_function("shiftleft", one, pos)
        for word, pos in zip(_BLOOM_WORD_COLUMNS, bit_positions)
    }
