"""Exact top-k inner product search, using histogram-based selection instead of sorting.

Every query is scored against every candidate, tile by tile. For each query, each tile builds a
histogram over an interval containing the k-th highest score. Spark merges the histograms, and the
bin containing that score becomes the next interval, until it narrows to a single value. A final
pass keeps the matches at or above this cutoff. Scores are recomputed in every pass and never
stored, and a tile emits at most k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.llm.tiles import (
    PACKED_BYTES,
    Batches,
    map_tiles,
    pack_queries,
    pack_rows,
    unpack_block,
)
from chalkline.operators.ordered import over
from chalkline.runtime import checkpoint_with_metric

_INT64_MAX = 2**63 - 1
# Each dtype sums integers exactly while their magnitudes stay below its bound; fastest first.
_EXACT_TYPES = (
    (np.float32, 2**24),
    (np.float64, 2**52),
    (np.int64, 2**62),
    (object, np.inf),
)
# Limits per matrix multiplication: query rows, candidate rows and elements in either matrix.
_SLAB_QUERIES = 256
_SLAB_CANDIDATES = 1024
_SLAB_COMPONENTS = 1 << 20

_HISTOGRAMS_SCHEMA = (
    "query_no bigint, wanted bigint, bin bigint, scores bigint, low bigint, high bigint"
)
_MATCHES_SCHEMA = "query_no bigint, query_id bigint, vec_id bigint, score bigint"
_UNRESOLVED_COUNT_SQL = "count_if(low < high)"


def quantise(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, computed as ``floor(embedding * scale)``.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    vector = (
        f"transform(embedding, x -> floor({float(scale)!r}D * double(x))) AS vector"
    )
    return embeddings.filter(is_finite).selectExpr("vec_id", vector)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = 1_024,
    block_bytes: int = PACKED_BYTES,
) -> DataFrame:
    """Return each query's top k inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id, and ties are broken by the smaller id. A query with fewer than k candidates
    returns them all. If either input is empty, so is the result.

    Rows with a null id, vector or component are dropped. Neither input is deduplicated. Shorter
    vectors are zero-padded, so an empty vector scores 0. Scores that overflow 64 bits are clamped.
    The result does not depend on ``bins`` or ``block_bytes``.
    """
    if k < 1 or bins < 2:
        raise ValueError(f"Need k >= 1 and at least two bins, not {k} and {bins}")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    row_bytes = 8 * F.size("vector") + 48
    candidate_blocks = pack_rows(candidates, row_bytes, block_bytes)

    state, num_unresolved = checkpoint_with_metric(
        _initial_intervals(queries, candidates, k), _UNRESOLVED_COUNT_SQL
    )
    while num_unresolved:
        query_blocks = pack_queries(state.filter("low < high"), row_bytes, block_bytes)
        histograms = map_tiles(
            candidate_blocks,
            query_blocks,
            partial(_build_score_histograms, bins=bins),
            _HISTOGRAMS_SCHEMA,
        )
        narrowed = state.drop("low", "high", "wanted").join(
            _next_intervals(histograms), "query_no"
        )
        state = state.filter("low = high").unionByName(narrowed).hint("rebalance")
        state, num_unresolved = checkpoint_with_metric(state, _UNRESOLVED_COUNT_SQL)

    matches = map_tiles(
        candidate_blocks,
        pack_queries(state, row_bytes, block_bytes),
        _filter_matches,
        _MATCHES_SCHEMA,
    )
    rank = f"row_number() {over(['query_no'], ['score DESC', 'vec_id'])} AS rank"
    return matches.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _initial_intervals(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Assign each query a unique ``query_no`` and initial score bounds.

    A query's cutoff is the ``wanted``-th highest score between ``low`` and ``high``.
    """
    max_abs_sql = "greatest(double(array_max(vector)), -double(array_min(vector)))"
    (max_component,) = candidates.selectExpr(f"nvl(max({max_abs_sql}), 0D)").first()
    l1_norm_sql = "aggregate(vector, 0D, (total, x) -> total + abs(double(x)))"
    return queries.selectExpr(
        "*",
        "monotonically_increasing_id() AS query_no",
        f"ceil({l1_norm_sql} * {max_component * (1 + 1e-6)!r}D) AS high",
        "-high AS low",
        f"{k}L AS wanted",
    )


def _next_intervals(histograms: DataFrame) -> DataFrame:
    """Merge the per-tile histograms and narrow each query to the score range of its cutoff bin."""
    merged = histograms.groupBy("query_no", "wanted", "bin").agg(
        *aliased_columns(scores="sum(scores)", low="min(low)", high="max(high)")
    )
    count_above = f"sum(scores) {over(['query_no'], ['bin DESC'])} - scores"
    top_bins = merged.withColumn("wanted", F.expr(f"wanted - ({count_above})")).filter(
        "wanted > 0"
    )
    return top_bins.groupBy("query_no").agg(
        *aliased_columns(low="min(low)", high="min(high)", wanted="min(wanted)")
    )


def _build_score_histograms(tiles: Iterator[pa.StructScalar], bins: int) -> Batches:
    """Yield the count, minimum and maximum score of each bin at or above the tile's cutoff bin.

    Other tiles can only raise the cutoff bin, so lower bins are safe to prune.
    """
    for queries, candidates in _iter_query_chunks(tiles):
        low, high, target_rank = (
            queries[name].to_numpy() for name in ("low", "high", "wanted")
        )
        # Signed differences may overflow, but are correct when reinterpreted as unsigned.
        bin_width = (high - low).view(np.uint64) // np.uint64(bins) + np.uint64(1)
        counts = np.zeros((len(queries), bins), np.int64)
        bin_min = np.full(counts.size, _INT64_MAX)
        bin_max = np.full(counts.size, -_INT64_MAX)
        cutoff_bin = np.zeros(len(queries), np.int64)
        for _, scores, is_not_self in _iter_scores(queries, candidates):
            lower_bound = low + cutoff_bin * bin_width.view(np.int64)
            in_range = (scores >= lower_bound[:, None]) & (scores <= high[:, None])
            query_idx, candidate_idx = np.nonzero(is_not_self & in_range)
            match_scores = scores[query_idx, candidate_idx]
            bin_idx = (
                (match_scores - low[query_idx]).view(np.uint64) // bin_width[query_idx]
            ).view(np.int64)
            flat_idx = query_idx * bins + bin_idx
            np.add.at(counts.reshape(-1), flat_idx, 1)
            np.minimum.at(bin_min, flat_idx, match_scores)
            np.maximum.at(bin_max, flat_idx, match_scores)
            reaches_target = np.cumsum(counts[:, ::-1], axis=1) >= target_rank[:, None]
            cutoff_bin = np.maximum(np.count_nonzero(reaches_target, axis=1) - 1, 0)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (np.arange(bins) >= cutoff_bin[:, None])
        )
        yield pa.record_batch(
            {
                "query_no": queries["query_no"].to_numpy()[query_idx],
                "wanted": target_rank[query_idx],
                "bin": bin_idx,
                "scores": counts[query_idx, bin_idx],
                "low": bin_min[query_idx * bins + bin_idx],
                "high": bin_max[query_idx * bins + bin_idx],
            }
        )


def _filter_matches(tiles: Iterator[pa.StructScalar]) -> Batches:
    """Yield the matches above each cutoff, plus the tile's ``wanted`` smallest ids tied at it."""
    for queries, candidates in _iter_query_chunks(tiles):
        cutoff = queries["low"].to_numpy()
        tie_quota = queries["wanted"].to_numpy().copy()
        for candidate_ids, scores, is_not_self in _iter_scores(queries, candidates):
            query_idx, candidate_idx = np.nonzero(
                is_not_self & (scores >= cutoff[:, None])
            )
            match_scores = scores[query_idx, candidate_idx]
            keep_mask = match_scores > cutoff[query_idx]
            tied_queries = query_idx[~keep_mask]
            keep_mask[~keep_mask] = (
                np.arange(len(tied_queries))
                - np.searchsorted(tied_queries, tied_queries)
                < tie_quota[tied_queries]
            )
            tie_quota -= np.bincount(tied_queries, minlength=len(queries))
            yield pa.record_batch(
                {
                    "query_no": queries["query_no"].to_numpy()[query_idx[keep_mask]],
                    "query_id": queries["vec_id"].to_numpy()[query_idx[keep_mask]],
                    "vec_id": candidate_ids[candidate_idx[keep_mask]],
                    "score": match_scores[keep_mask],
                }
            )


def _iter_query_chunks(
    tiles: Iterator[pa.StructScalar],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    for tile in tiles:
        candidates = unpack_block(tile["block"]).sort_by("vec_id")
        for queries in _chunk_rows(unpack_block(tile["queries"]), _SLAB_QUERIES):
            yield queries, candidates


def _iter_scores(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each candidate chunk's ids, score matrix and a mask that excludes self-matches."""
    left = _to_matrix(queries)
    query_ids = queries["vec_id"].to_numpy()
    max_l1_norm = np.abs(left.astype(float)).sum(axis=1).max()
    for chunk in _chunk_rows(candidates, _SLAB_CANDIDATES):
        right = _to_matrix(chunk)
        candidate_ids = chunk["vec_id"].to_numpy()
        score_bound = max_l1_norm * np.abs(right.astype(float)).max(initial=0)
        dtype = next(dtype for dtype, limit in _EXACT_TYPES if score_bound < limit)
        dim = min(left.shape[1], right.shape[1])
        scores = left[:, :dim].astype(dtype) @ right[:, :dim].astype(dtype).T
        if dtype is object:
            scores = scores.clip(-_INT64_MAX, _INT64_MAX)
        yield candidate_ids, scores.astype(np.int64), query_ids[
            :, None
        ] != candidate_ids


def _chunk_rows(rows: pa.Table, max_rows: int) -> Iterator[pa.Table]:
    max_dim = pc.max(pc.list_value_length(rows["vector"])).as_py()
    chunk_size = max(1, min(max_rows, _SLAB_COMPONENTS // max(1, max_dim)))
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    has_value = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(rows["vector"]).to_numpy()
    return matrix
