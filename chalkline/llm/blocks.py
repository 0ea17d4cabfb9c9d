"""NumPy helpers for processing text in size-bounded blocks inside Spark tasks."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Block = list[bytes]

BLOCK_BYTES = 1 << 18
CHUNK_LENGTH = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the session already configures one.

    Text batches reach Spark's 64 MB default, and a task holds several off-heap copies of each.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def iter_text_blocks(
    texts: pa.Array,
    *other_cols: pa.Array,
    max_bytes: int = BLOCK_BYTES,
    max_rows: int | None = None,
) -> Iterator[tuple[Block, *tuple[pa.Array, ...]]]:
    """Split a batch into blocks of UTF-8 texts, each with the matching slices of the other columns.

    A text larger than ``max_bytes`` gets its own block. Null is treated as empty text.
    """
    block, block_bytes, start_row = [], 0, 0
    for row, value in enumerate(texts.cast(pa.large_binary())):
        text = value.as_py() or b""
        if block and (block_bytes + len(text) > max_bytes or len(block) == max_rows):
            yield block, *(column[start_row:row] for column in other_cols)
            block, block_bytes, start_row = [], 0, row
        block.append(text)
        block_bytes += len(text)
    if block:
        yield block, *(column[start_row:] for column in other_cols)


def block_udf(
    func: Callable[..., pa.Array], layout: str, **block_limits: int
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to each block of a text column and any others."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*block) for block in iter_text_blocks(*columns, **block_limits)]
        )

    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(process_batch, layout)


def split_block(block: Block, chunk_bytes: int = 1 << 20) -> Iterator[Block]:
    """Split a block containing one very long text at whitespace. Yield other blocks unchanged."""
    start, whitespace = 0, re.compile(rb"\s")
    while len(block) == 1 and (
        boundary := whitespace.search(block[0], start + chunk_bytes)
    ):
        yield [block[0][start : boundary.start()]]
        start = boundary.start()
    yield [block[0][start:], *block[1:]]


def lowercase_code_points(
    block: Block, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's lowercase code points and text offsets, including the final end offset.

    Each text is padded with one character on both sides. Padding and characters outside the given
    major Unicode categories are mapped to 0.
    """
    chunks, offsets = lowercase_code_point_chunks(block, categories)
    return np.concatenate([code_points for _, code_points in chunks]), offsets


def lowercase_code_point_chunks(
    block: Block, categories: str, chunk_length: int = CHUNK_LENGTH
) -> tuple[Iterator[tuple[int, np.ndarray]], np.ndarray]:
    """Like :func:`lowercase_code_points`, but return code points as (start offset, chunk) pairs."""
    texts = [text.decode(errors="replace") for text in block]
    padded = "".join(part for text in texts for part in (" ", text, " "))

    def lowercase(chunk: str) -> np.ndarray:
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        lookup = np.bincount(code_points)
        for code_point in np.flatnonzero(lookup).tolist():
            is_allowed = unicodedata.category(chr(code_point))[0] in categories
            lookup[code_point] = ord(chr(code_point).lower()[0]) if is_allowed else 0
        return lookup[code_points]

    chunks = (
        (i, lowercase(padded[i : i + chunk_length]))
        for i in range(0, len(padded), chunk_length)
    )
    return chunks, sizes_to_offsets([len(text) + 2 for text in texts])


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in the half-open ranges, along with the index of its range."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
        range_ids,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_single_row_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap all the values in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)
