"""Vectorised term counting for a block of texts within a task, with no Python object per term."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chalkline.llm.blocks import sizes_to_offsets, find_true_runs

# ASCII characters allowed in a term. Non-ASCII characters are always part of a term.
LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = string.ascii_letters + string.digits


class TermCounts(NamedTuple):
    """Sparse term-document count matrix, sorted by term and then by row."""

    vocabulary: pa.Array
    term: np.ndarray
    row: np.ndarray
    occurrences: np.ndarray


def count_terms(
    texts: pa.Array | pa.ChunkedArray, alphabet: str, chunk_bytes: int = 1 << 22
) -> TermCounts:
    """Count terms per text: maximal runs of ``alphabet`` or non-ASCII characters, A-Z lowercased.

    Input is processed in chunks of about ``chunk_bytes``. Chunks end on term boundaries, so the
    counts do not depend on the chunk size.
    """
    block = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    byte_map = (
        code if code > 127 or chr(code) in alphabet else 0 for code in range(256)
    )
    text_bytes = b"\0".join(block).translate(bytes(byte_map).lower())
    offsets = sizes_to_offsets([len(text) + 1 for text in block])
    num_rows = max(1, len(block))

    vocabularies = []
    chunk_keys = []
    chunk_counts = []
    vocab_offset = 0
    for start, end in _chunk_bounds(text_bytes, chunk_bytes):
        characters = np.frombuffer(text_bytes, np.uint8)[start:end]
        in_term = characters != 0
        starts, ends = find_true_runs(in_term)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(characters[in_term]),
        ]
        terms = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()
        row_ids = np.repeat(
            np.arange(len(block)), np.diff(np.searchsorted(starts + start, offsets))
        )
        term_ids = vocab_offset + terms.indices.to_numpy().astype(np.int64)
        keys, counts = np.unique(term_ids * num_rows + row_ids, return_counts=True)
        vocabularies.append(terms.dictionary)
        chunk_keys.append(keys)
        chunk_counts.append(counts)
        vocab_offset += len(terms.dictionary)

    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    term_ids, row_ids = np.divmod(np.concatenate(chunk_keys), num_rows)
    term_ids = merged.indices.to_numpy().astype(np.int64)[term_ids]
    keys, occurrences = sum_by_key(
        term_ids * num_rows + row_ids, np.concatenate(chunk_counts)
    )
    return TermCounts(
        merged.dictionary.cast(pa.string()), *np.divmod(keys, num_rows), occurrences
    )


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group by non-negative keys and return the sorted keys and each integer array's exact sums."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], *(
        np.add.reduceat(column[order], starts) for column in values
    )


def _chunk_bounds(text_bytes: bytes, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    start = 0
    while (end := text_bytes.find(0, start + chunk_bytes)) > 0:
        yield start, end
        start = end
    yield start, len(text_bytes)
