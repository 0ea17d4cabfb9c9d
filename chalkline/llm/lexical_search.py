"""Top-k BM25 search with integer scores and dynamic pruning.

The corpus is indexed within its existing partitions, in segments of a few thousand documents. In a
segment, each term has a bitmap of the documents that contain it. The bitmaps of a query's terms
give each document a mask of matched terms. Documents with the same mask share a score upper bound:
the sum of those terms' maximum contributions. Masks are evaluated in descending order of upper
bound, until the bound falls below the k-th best score that the task has seen. Only the resulting
hits are shuffled, never postings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.llm.blocks import (
    expand_ranges,
    sizes_to_offsets,
    to_single_row_list_array,
)
from chalkline.llm.columns import lookup_join, text_or_empty
from chalkline.llm.terms import LETTERS_AND_DIGITS, count_terms
from chalkline.llm.tiles import (
    Batches,
    map_blocks,
    map_tiles,
    pack_queries,
    unpack_block,
)
from chalkline.operators.ordered import over
from chalkline.operators.skew import join_group_aggregate
from chalkline.runtime import checkpoint

SEGMENT_BYTES = 1 << 23
ITEM_BLOCK_BYTES = 1 << 22
_SEGMENT_DOCUMENTS = 1 << 12

# ``rows`` and ``occurrences`` hold all terms' concatenated postings, as little-endian integers.
_SEGMENTS_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<string>, frequencies array<int>, "
    "rows binary, occurrences binary"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring parameters, with k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq_sql: str, n_docs: int) -> str:
        """Return SQL for a term's inverse document frequency (IDF), in thousandths."""
        return f"floor(1000 * ln({2 * n_docs + 2}D / double(2 * {doc_freq_sql} + 1)))"

    def dampers(
        self, lengths: np.ndarray, n_docs: int, total_length: int
    ) -> np.ndarray:
        """Return k1 times the length norm, in thousandths. The numerator can exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_docs) // total_length
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies that scale a term's weight, in millionths."""
        return 1_000_000_000 * term_freqs // (1_000 * term_freqs + length_norms)


STANDARD_BM25 = Bm25()


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build an inverted index as a table of segments without a shuffle, checkpointed for reuse.

    Terms are maximal runs of letters, digits and non-ASCII characters, with A-Z lowercased. Texts
    are never split, and one larger than ``segment_bytes`` gets its own segment. Null and empty
    texts have no terms. Duplicate rows are separate documents, and other columns are ignored.
    The table can be written as Parquet, and the union of two indexes is the index of both corpora.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    row_bytes = F.greatest(
        F.octet_length("text"), F.lit(segment_bytes // _SEGMENT_DOCUMENTS + 1)
    )
    return checkpoint(
        map_blocks(texts, row_bytes, segment_bytes, _index_segment, _SEGMENTS_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    rule: Bm25 = STANDARD_BM25,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top k documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Queries have an ``item_id`` and a ``text``, and every occurrence of a query term counts. Only
    positive scores are returned, so a query may get fewer than k documents, and a null or empty one
    gets none. Ties are broken by ascending ``doc_id``, nulls last. Each row is a separate query,
    even if its id is null or duplicated. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"Need k >= 1, not {k}")
    lengths = index.selectExpr("explode(lengths) AS length")
    n_docs, total_length = lengths.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    weighted_queries = _weighted_items(index, queries, rule.weight("frequency", n_docs))
    row_bytes = F.expr(
        "aggregate(terms, 32L, (total, t) -> total + octet_length(t.term) + 12)"
    )

    def search_tiles(tiles: Iterator[pa.StructScalar]) -> Batches:
        top_scores: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(0, np.int64))
        for tile in tiles:
            length_norms = rule.dampers(
                tile["lengths"].values.to_numpy(), n_docs, total_length
            )
            yield _search_segment(tile, rule, length_norms, top_scores, k)

    id_type = queries.schema["item_id"].dataType.simpleString()
    schema = f"item_no bigint, item_id {id_type}, doc_id bigint, score bigint"
    hits = map_tiles(
        index,
        pack_queries(weighted_queries, row_bytes, block_bytes),
        search_tiles,
        schema,
    )
    rank_sql = (
        f"row_number() {over(['item_no'], ['score DESC', 'doc_id NULLS LAST'])} AS rank"
    )
    return hits.selectExpr("item_id", rank_sql, "doc_id", "score").filter(
        f"rank <= {k}"
    )


class Postings:
    """One segment's posting lists for the terms in a query block, with terms numbered from 0."""

    def __init__(
        self, term: np.ndarray, row: np.ndarray, impact: np.ndarray, rows: int
    ):
        """Initialise from arrays with one entry per posting, sorted by term and then row."""
        term_starts = np.flatnonzero(np.diff(term, prepend=-1))
        self.rows = rows
        self.cells = term * rows + row
        self.impacts = impact
        self.peaks = np.maximum.reduceat(impact, term_starts)
        self.bitmaps = np.zeros((len(term_starts), (rows + 7) // 8), np.uint8)
        byte_indices = term * self.bitmaps.shape[1] + (row >> 3)
        np.add.at(
            self.bitmaps.reshape(-1), byte_indices, (1 << (row & 7)).astype(np.uint8)
        )

    def by_mask(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group rows by matched terms and return the rows, group offsets and score upper bounds.

        Groups are sorted by descending upper bound. The lowest-scoring terms are non-essential if
        they cannot reach the threshold together. Rows that match only those terms are pruned up
        front, using the union of the essential terms' bitmaps.
        """
        max_scores = weights * self.peaks[terms]
        term_order = np.argsort(max_scores)
        essential_terms = terms[
            term_order[np.cumsum(max_scores[term_order]) >= threshold]
        ]
        union = np.bitwise_or.reduce(self.bitmaps[essential_terms], axis=0)
        rows = np.flatnonzero(np.unpackbits(union, bitorder="little"))

        matched = self._matched(terms, rows)
        masks = np.ascontiguousarray(np.packbits(matched, axis=0).T)
        _, first_indices, group_ids, sizes = np.unique_all(
            masks.view(f"V{masks.shape[1]}").ravel()
        )
        upper_bounds = np.einsum("t,tm->m", max_scores, matched[:, first_indices])
        order = np.argsort(-upper_bounds)
        return (
            rows[np.argsort(np.argsort(order)[group_ids])],
            sizes_to_offsets(sizes[order]),
            upper_bounds[order],
        )

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the given rows."""
        term_indices, row_indices = np.nonzero(self._matched(terms, rows))
        posting_indices = np.searchsorted(
            self.cells, terms[term_indices] * self.rows + rows[row_indices]
        )
        scores = np.zeros(len(rows), np.int64)
        np.add.at(
            scores, row_indices, weights[term_indices] * self.impacts[posting_indices]
        )
        return scores

    def best(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        previous_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to k rows, with scores, that rank in the top k including ``previous_scores``.

        A mask whose upper bound equals the k-th score is still evaluated, as ties are broken by id.
        """

        def get_threshold(scores: np.ndarray) -> int:
            all_scores = np.concatenate([previous_scores, scores])
            return (
                max(1, np.partition(all_scores, -k)[-k]) if len(all_scores) >= k else 1
            )

        scores, n_scored_masks = np.zeros(0, np.int64), 0
        rows, offsets, upper_bounds = self.by_mask(
            terms, weights, get_threshold(scores)
        )
        while n_scored_masks < (
            n_candidate_masks := np.count_nonzero(upper_bounds >= get_threshold(scores))
        ):
            n_scored_masks = min(n_candidate_masks, 2 * n_scored_masks + 2 * k)
            new_scores = self.scores(
                terms, weights, rows[len(scores) : offsets[n_scored_masks]]
            )
            scores = np.concatenate([scores, new_scores])
        order = np.lexsort((rows[: len(scores)], -scores))[:k]
        order = order[scores[order] >= get_threshold(scores)]
        return rows[order], scores[order]

    def _matched(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (self.bitmaps[terms][:, rows >> 3] >> (rows & 7).astype(np.uint8)) & 1


def _index_segment(block: pa.Table) -> Batches:
    """Build one index segment, sorted by ``doc_id`` so that row order can break ties."""
    block = block.sort_by("doc_id")
    counts = count_terms(block["text"], LETTERS_AND_DIGITS)
    if not len(counts.term):
        return
    lengths = np.bincount(counts.row, counts.occurrences, len(block)).astype(np.int64)
    count_dtype = np.min_scalar_type(counts.occurrences.max()).newbyteorder("<")
    arrays = {
        "doc_ids": block["doc_id"].combine_chunks(),
        "lengths": lengths,
        "terms": counts.vocabulary,
        "frequencies": np.bincount(counts.term).astype(np.int32),
    }
    yield pa.record_batch(
        {
            **{
                name: to_single_row_list_array(values)
                for name, values in arrays.items()
            },
            "rows": [counts.row.astype("<u2").tobytes()],
            "occurrences": [counts.occurrences.astype(count_dtype).tobytes()],
        }
    )


def _weighted_items(index: DataFrame, queries: DataFrame, weight_sql: str) -> DataFrame:
    """Collect each query's positive-weight ``terms``, with weight times count as ``factor``."""

    def tokenise(block: pa.Table) -> Batches:
        counts = count_terms(block["text"], LETTERS_AND_DIGITS)
        term_rows = block.drop_columns("text").take(counts.row)
        term_rows = term_rows.append_column("term", counts.vocabulary.take(counts.term))
        yield from term_rows.append_column(
            "repeats", pa.array(counts.occurrences)
        ).to_batches()

    numbered = queries.select(
        *aliased_columns(item_no=F.monotonically_increasing_id()), "item_id", "text"
    )
    schema = numbered.selectExpr(
        "item_no", "item_id", "'' AS term", "0L AS repeats"
    ).schema
    row_bytes = F.octet_length(text_or_empty()) + 32
    query_terms = checkpoint(
        map_blocks(numbered, row_bytes, ITEM_BLOCK_BYTES, tokenise, schema.toNullable())
    )

    index_terms = index.selectExpr(
        "inline(arrays_zip(terms, frequencies)) AS (term, frequency)"
    )
    lookup_size_sql = "sum(1 + octet_length(term) DIV 32)"
    index_terms, match_col = lookup_join(
        index_terms,
        query_terms.select("term").distinct(),
        lookup_size_sql,
        term=F.col("term"),
    )
    by_term = index_terms.filter(F.col(match_col).isNotNull()).groupBy("term")
    weights = by_term.agg(*aliased_columns(frequency="sum(frequency)")).select(
        "term", *aliased_columns(weight=weight_sql)
    )
    weighted_terms = join_group_aggregate(
        query_terms, weights.filter("weight > 0"), ["term"]
    )
    terms_sql = "collect_list(struct(term, weight * repeats AS factor))"
    return weighted_terms.groupBy("item_no", "item_id").agg(
        *aliased_columns(terms=terms_sql)
    )


def _search_segment(
    tile: pa.StructScalar,
    rule: Bm25,
    length_norms: np.ndarray,
    top_scores: dict[int, np.ndarray],
    k: int,
) -> pa.RecordBatch:
    """Return a query block's hits in one segment, updating each query's ``top_scores`` in place."""
    queries = unpack_block(tile["queries"])
    query_terms = queries["terms"].combine_chunks()
    term_strings, weights = query_terms.flatten().flatten()
    vocab_indices = (
        pc.index_in(term_strings, tile["terms"].values).fill_null(-1).to_numpy()
    )
    in_segment = vocab_indices >= 0
    segment_terms, terms = np.unique(vocab_indices[in_segment], return_inverse=True)
    weights = weights.to_numpy()[in_segment]
    query_indices = query_terms.value_parent_indices().to_numpy()[in_segment]

    posting_offsets = sizes_to_offsets(tile["frequencies"].values.to_numpy())
    posting_indices, term = expand_ranges(
        posting_offsets[segment_terms], posting_offsets[segment_terms + 1]
    )
    row, term_freqs = (
        np.frombuffer(packed, f"<u{packed.size // posting_offsets[-1]}")[
            posting_indices
        ].astype(np.int64)
        for packed in (tile["rows"].as_buffer(), tile["occurrences"].as_buffer())
    )
    postings = Postings(
        term, row, rule.impacts(term_freqs, length_norms[row]), len(length_norms)
    )

    hits = [np.zeros((3, 0), np.int64)]
    query_keys = queries["item_no"].to_numpy()
    query_offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1))
    for query_idx in np.unique(query_indices):
        term_slice = slice(query_offsets[query_idx], query_offsets[query_idx + 1])
        query_key = query_keys[query_idx]
        rows, scores = postings.best(
            terms[term_slice], weights[term_slice], top_scores[query_key], k
        )
        top_scores[query_key] = np.sort(
            np.concatenate([top_scores[query_key], scores])
        )[-k:]
        hits.append(np.stack([np.full(len(rows), query_idx), rows, scores]))
    query_idx, rows, scores = np.concatenate(hits, axis=1)
    return pa.record_batch(
        {
            "item_no": query_keys[query_idx],
            "item_id": queries["item_id"].combine_chunks().take(query_idx),
            "doc_id": tile["doc_ids"].values.take(rows),
            "score": scores,
        }
    )
