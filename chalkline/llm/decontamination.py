"""Detect and remove corpus passages that overlap with a benchmark.

Tasks split the corpus into shards of a few megabytes, build an FM-index over each shard's words,
and search it for the benchmark's phrases. Matching is exact. Regardless of benchmark size, the
corpus is read once, each index is built once, and no corpus text is shuffled or stored.

Each benchmark item is split into consecutive half-window phrases called anchors, so that every
window contains one. A bigram filter prunes anchors that cannot occur in the shard. The remaining
anchors are searched first, followed by only the windows around those that match.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.blocks import (
    Block,
    block_udf,
    expand_ranges,
    to_list_array,
    sizes_to_offsets,
    to_single_row_list_array,
    to_struct_array,
    find_true_runs,
    mix64,
)
from chalkline.llm.columns import (
    let,
    index_range,
    unused_column_name,
    with_struct_fields,
)
from chalkline.llm.fm_index import SEPARATOR, FmIndex
from chalkline.llm.tiles import map_blocks
from chalkline.runtime import checkpoint_with_metric, resolve_output_folder
from chalkline.sources.folders import VersionedFolder

_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_FINDINGS_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"
_ITEMS_SCHEMA = "item_ids array<string>, vocabulary array<binary>, numbers array<int>, bounds array<bigint>"
_MAX_CACHED_BLOCKS = 16
_BIGRAM_BUCKETS = 1 << 22
# Translation table that lowercases ASCII letters and maps non-alphanumeric ASCII bytes to 0.
_WORD_BYTE_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()


@dataclass(frozen=True)
class OverlapRule:
    """Contamination thresholds and size limits for the overlap search.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. A
    document is contaminated if windows cover at least ``1 / one_in`` of its words. A text larger
    than ``shard_bytes`` gets its own shard, whose index takes up to about 150 bytes per word to
    build. A benchmark larger than ``benchmark_bytes`` is not serialised with the tasks. They read
    it in blocks of that size from the shared folder, which must then be accessible to PyArrow.
    """

    window_words: int = 13
    one_in: int = 20
    shard_bytes: int = 2 << 20
    benchmark_bytes: int = 8 << 20


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A to Z lowercased. A word is a hit if it falls within a matching
    window. ``spans`` holds the runs of hits as offsets and word indices, and ``item_ids`` holds the
    distinct ids of the matching items, sorted as strings.

    Null and empty texts have no words in either input. An item with a null id still produces hits,
    but is omitted from ``item_ids``. Matches never cross document boundaries.
    """
    findings_df, findings_col = _with_findings(docs, benchmark, rule)
    findings = F.col(findings_col).withField(
        "contaminated", _is_contaminated(F.col(findings_col), rule)
    )
    return with_struct_fields(findings_df, findings).drop(findings_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Filter out rows that ``find_overlap`` flags as contaminated, leaving the rest unchanged."""
    findings_df, findings_col = _with_findings(docs, benchmark, rule)
    return findings_df.filter(~_is_contaminated(F.col(findings_col), rule)).drop(
        findings_col
    )


def remove_spans(overlap_df: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by ``find_overlap`` from ``text``. Null text stays null."""
    spans = F.col("spans")

    def concat_gaps(encoded: Column) -> Column:
        def extract_gap(span_index: Column) -> Column:
            start = F.coalesce(4 * F.get(spans, span_index - 1)["end"], F.lit(0))
            end = F.coalesce(4 * F.get(spans, span_index)["start"], F.length(encoded))
            gap_bytes = F.substring(encoded, start + 1, end - start)
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return F.array_join(
            F.transform(index_range(F.size(spans) + 1), extract_gap), ""
        )

    # UTF-32 uses four bytes per code point, so slicing costs the same at any offset.
    cleaned = let(F.encode("text", "UTF-32"), concat_gaps)
    return overlap_df.withColumn(
        "text", F.when(F.size(spans) > 0, cleaned).otherwise(F.col("text"))
    )


class _TokenisedBlock:
    """A block's words, dictionary-encoded with a per-block vocabulary, and their byte offsets."""

    def __init__(self, block: Block):
        self._joined = b"\n".join(block)
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in block])
        normalised = np.frombuffer(self._joined.translate(_WORD_BYTE_TABLE), np.uint8)
        self.starts, self.ends = find_true_runs(normalised != 0)
        buffers = map(
            pa.py_buffer,
            (sizes_to_offsets(self.ends - self.starts), normalised[normalised != 0]),
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.first_words = np.searchsorted(self.starts, self._text_starts)

    def code_points(
        self, byte_offsets: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the block to code point offsets within their documents."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._joined, np.uint8) & 0xC0 == 0x80
        )
        bounds = np.array([self._text_starts[doc_indices], byte_offsets])
        return np.diff(bounds - np.searchsorted(continuation_offsets, bounds), axis=0)[
            0
        ]


class _BenchmarkBlock:
    """A block of benchmark items, as numbered words, with the anchors of their windows."""

    def __init__(self, block: pa.StructScalar, window_words: int):
        self.item_ids = block["item_ids"].values
        self._vocabulary = block["vocabulary"].values
        self._numbers, offsets = (
            block[name].values.to_numpy() for name in ("numbers", "bounds")
        )
        self._firsts = offsets[:-1]
        lengths = np.diff(offsets)
        self._widths = np.minimum(lengths, window_words)
        self._stride = (window_words + 1) // 2
        self._lasts = offsets[1:] - self._widths
        anchor_counts = -((self._firsts - self._lasts) // self._stride) + (lengths > 0)
        anchor_indices, self._owners = expand_ranges(
            np.zeros_like(anchor_counts), anchor_counts
        )
        self._starts = self._firsts[self._owners] + anchor_indices * self._stride
        self._ends = self._starts + np.minimum(self._widths, self._stride)[self._owners]

    def occurrences(
        self, index: FmIndex, vocabulary: pa.Array, bigram_filter: np.ndarray
    ) -> np.ndarray:
        """Return the FM-index row range, width and item index of each matching window."""
        shard_token_ids = pc.index_in(self._vocabulary, vocabulary).fill_null(
            SEPARATOR - 1
        )
        symbols = (shard_token_ids.to_numpy() + 1)[self._numbers]
        candidates = np.arange(len(self._starts))
        for offset in range(1, self._stride):
            positions = self._starts[candidates] + offset
            buckets = _bigram_buckets(
                *symbols.take([positions - 1, positions], mode="clip")
            )
            candidates = candidates[
                bigram_filter[buckets] | (positions >= self._ends[candidates])
            ]
        low, high = index.search(
            symbols, self._starts[candidates], self._ends[candidates]
        )
        anchor_starts = self._starts[candidates[low < high]]
        items = self._owners[candidates[low < high]]

        min_starts = np.maximum(anchor_starts - self._stride + 1, self._firsts[items])
        starts, anchor_indices = expand_ranges(
            min_starts, np.minimum(anchor_starts, self._lasts[items]) + 1
        )
        widths = self._widths[items[anchor_indices]]
        low, high = index.search(symbols, starts, starts + widths)
        return np.array([low, high, widths, items[anchor_indices]])[:, low < high]


class _BenchmarkBlockStore:
    """Reads a large benchmark's blocks from the shared folder, caching the first few per task."""

    def __init__(self, address: str, window_words: int):
        self._address = address
        self._window_words = window_words
        self._kept: dict[str, list[_BenchmarkBlock]] = {}

    def __iter__(self) -> Iterator[_BenchmarkBlock]:
        filesystem, folder = FileSystem.from_uri(self._address)
        for file in filesystem.get_file_info(FileSelector(folder)):
            if file.extension != "parquet":
                continue
            if (blocks := self._kept.get(file.path)) is None:
                with pq.ParquetFile(file.path, filesystem=filesystem) as parquet_file:
                    rows = _iter_rows(parquet_file.read(use_threads=False))
                blocks = [_BenchmarkBlock(row, self._window_words) for row in rows]
            if len(self._kept) < _MAX_CACHED_BLOCKS:
                self._kept[file.path] = blocks
            yield from blocks


def _is_contaminated(findings: Column, rule: OverlapRule) -> Column:
    return (findings["n_hit"] > 0) & (
        rule.one_in * findings["n_hit"] >= findings["n_words"]
    )


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, str]:
    """Add a struct column of overlap findings, returning the DataFrame and the column's name."""

    def normalise_item_ids(findings: Column) -> Column:
        item_ids = F.array_compact(F.array_distinct(findings["item_ids"]))
        return findings.withField("item_ids", F.sort_array(item_ids))

    findings_col = unused_column_name(docs)
    search = partial(_search_shard, _build_benchmark_blocks(benchmark, rule))
    findings = block_udf(search, _FINDINGS_SCHEMA, max_bytes=rule.shard_bytes)("text")
    return (
        docs.withColumn(findings_col, let(findings, normalise_item_ids)),
        findings_col,
    )


def _build_benchmark_blocks(
    benchmark: DataFrame, rule: OverlapRule
) -> Iterable[_BenchmarkBlock]:
    """Deduplicate the benchmark items and tokenise them in blocks on the executors."""

    def tokenise_items(items: pa.Table) -> Iterator[pa.RecordBatch]:
        words = _TokenisedBlock(items["text"].cast(pa.large_binary()).to_pylist())
        arrays = {
            "item_ids": items["item_id"].combine_chunks(),
            "vocabulary": words.vocabulary.cast(pa.binary()),
            "numbers": words.numbers,
            "bounds": words.first_words,
        }
        yield pa.record_batch(
            {name: to_single_row_list_array(values) for name, values in arrays.items()}
        )

    spark = benchmark.sparkSession
    size_expr = "octet_length(concat_ws(' ', item_id, text))"
    items_df = benchmark.selectExpr("string(item_id) AS item_id", "text").filter(
        "text != ''"
    )
    items_df, total_bytes = checkpoint_with_metric(
        items_df.distinct(), f"nvl(sum({size_expr}), 0)"
    )
    partitioned_df = items_df.repartition(total_bytes // rule.benchmark_bytes + 1)
    blocks_df = map_blocks(
        partitioned_df,
        F.expr(size_expr),
        rule.benchmark_bytes,
        tokenise_items,
        _ITEMS_SCHEMA,
    )
    if total_bytes <= rule.benchmark_bytes:
        return [
            _BenchmarkBlock(row, rule.window_words)
            for row in _iter_rows(blocks_df.toArrow())
        ]
    folder = resolve_output_folder(spark, None)
    blocks_df.write.option("maxRecordsPerFile", 1).parquet(folder)
    return _BenchmarkBlockStore(
        VersionedFolder(spark, folder).create(), rule.window_words
    )


def _iter_rows(table: pa.Table) -> Iterator[pa.StructScalar]:
    return (row for batch in table.to_batches() for row in batch.to_struct_array())


def _search_shard(benchmark: Iterable[_BenchmarkBlock], shard: Block) -> pa.Array:
    """Index one shard, search it for every benchmark block, and merge the matches into spans."""
    words = _TokenisedBlock(shard)
    symbols = np.insert(words.numbers + 1, words.first_words[1:], SEPARATOR)
    index = FmIndex(symbols)
    bigram_filter = np.zeros(_BIGRAM_BUCKETS, bool)
    bigram_filter[_bigram_buckets(symbols[:-1], symbols[1:])] = True
    doc_starts = words.first_words + np.arange(len(shard) + 1)

    windows = [np.zeros((4, 0), np.int64)]
    item_ids = pa.array([], pa.string())
    for block in benchmark:
        matches = block.occurrences(index, words.vocabulary, bigram_filter)
        item_indices, inverse = np.unique(matches[3], return_inverse=True)
        windows.append(np.vstack([matches[:3], len(item_ids) + inverse]))
        item_ids = pa.concat_arrays([item_ids, block.item_ids.take(item_indices)])
    *phrases, window_items = np.hstack(windows)
    # Identical windows share FM-index rows, so deduplicate across items to locate each only once.
    (low, high, widths), window_phrases = np.unique(
        phrases, axis=1, return_inverse=True
    )
    rows, row_phrases = expand_ranges(low, high)
    positions = index.locate(rows)

    starts, ends = _merge_ranges(positions, positions + widths[row_phrases])
    span_docs = np.searchsorted(doc_starts, starts, side="right") - 1
    spans = to_struct_array(
        start=words.code_points(words.starts[starts - span_docs], span_docs),
        end=words.code_points(words.ends[ends - span_docs - 1], span_docs),
        first_word=starts - doc_starts[span_docs],
        end_word=ends - doc_starts[span_docs],
    )

    row_docs = np.searchsorted(doc_starts, positions, side="right") - 1
    doc_indices, item_indices = _join_on_phrase(
        (row_phrases, row_docs), (window_phrases, window_items)
    )
    return to_struct_array(
        n_words=np.diff(words.first_words),
        n_hit=np.bincount(span_docs, ends - starts, len(shard)).astype(np.int64),
        item_ids=to_list_array(item_ids.take(item_indices), doc_indices, len(shard)),
        spans=to_list_array(spans, span_docs, len(shard)),
    )


def _bigram_buckets(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first.astype(np.int64) << 32 | second) % _BIGRAM_BUCKETS


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _join_on_phrase(
    doc_pairs: tuple[np.ndarray, np.ndarray], item_pairs: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Join (phrase, doc) and (phrase, item) pairs, returning sorted, distinct (doc, item) pairs."""

    def deduplicate(
        first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(np.unique(first << 32 | second), 1 << 32)

    (doc_phrases, docs), (item_phrases, items) = deduplicate(*doc_pairs), deduplicate(
        *item_pairs
    )
    item_rows, doc_rows = expand_ranges(
        *(
            np.searchsorted(item_phrases, doc_phrases, side)
            for side in ("left", "right")
        )
    )
    return deduplicate(docs[doc_rows], items[item_rows])
