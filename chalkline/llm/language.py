"""Language identification with hyperdimensional profiles.

Follows Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a random vector of +1 and -1. A trigram vector is the product of its letter vectors, each
rotated by its position (binding). A profile is a sum of trigram vectors (bundling). A text is
assigned the language whose prototype has the highest cosine similarity to its profile. This
implementation weights each trigram by the square root of its count, so that a few frequent trigrams
do not dominate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.blocks import (
    CHUNK_LENGTH,
    Block,
    block_udf,
    lowercase_code_point_chunks,
    limit_arrow_batches,
    to_struct_array,
    mix64,
    iter_text_blocks,
)
from chalkline.llm.columns import with_struct_fields
from chalkline.runtime import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# A trigram is three code points packed into one integer, with 0 as the word separator.
_LETTER_BITS = 21
# Profiles are computed as matrix products of at most _BLOCK_ROWS texts by _CHUNK_TRIGRAMS vectors.
_BLOCK_ROWS = 256
_CHUNK_TRIGRAMS = 1_024


@dataclass(frozen=True)
class LetterVectorSpace:
    """Random letter vectors, derived from the seed so that no lookup table is needed."""

    dimensions: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 256 or self.dimensions % 64:
            raise ValueError(
                "The dimensions must be a multiple of 64, and at least 256"
            )

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one vector per trigram. Signs are stored as bits, so multiplication is XOR."""
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64)
        packed_signs = np.zeros((len(trigrams), len(lanes)), np.uint64)
        for position in range(3):
            letters = trigrams >> (position * _LETTER_BITS) & ((1 << _LETTER_BITS) - 1)
            alphabet, letter_indices = np.unique(letters, return_inverse=True)
            vectors = mix64(
                mix64(alphabet + (self.seed << _LETTER_BITS))[:, None] + lanes
            )
            packed_signs ^= np.roll(vectors, position, axis=1)[letter_indices]
        signs = np.unpackbits(packed_signs.view(np.uint8), axis=1).view(np.int8)
        return (1 - 2 * signs).astype(np.float32)

    def bundle(
        self,
        trigrams: np.ndarray,
        group_ids: np.ndarray,
        counts: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Build one profile per group from its trigram counts."""
        unique_trigrams, columns = np.unique(trigrams, return_inverse=True)
        # Integer weights sum exactly, so a profile does not depend on other texts in the batch.
        weights = np.rint(4 * np.sqrt(counts))
        profiles = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(unique_trigrams), _CHUNK_TRIGRAMS):
            vectors = self.bind(unique_trigrams[start : start + _CHUNK_TRIGRAMS])
            in_chunk = (columns >= start) & (columns < start + len(vectors))
            chunk = np.zeros((n_groups, len(vectors)), np.float32)
            chunk[group_ids[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
            exact_dtype = np.float32 if chunk.sum(axis=1).max() < 2**23 else np.float64
            profiles += chunk.astype(exact_dtype, copy=False) @ vectors
        return profiles


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a unit-length prototype vector for each."""

    space: LetterVectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_model(
    examples: DataFrame, space: LetterVectorSpace = LetterVectorSpace()
) -> LanguageModel:
    """Fit one prototype per language from the trigrams of all rows with a non-null ``lang``.

    Trigrams are counted before the shuffle and bundled within each resulting partition, so a
    dominant language does not cause skew. Only the prototypes are collected. Duplicate rows are
    counted each time.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, langs in iter_text_blocks(batch["text"], batch["lang"]):
                encoded = langs.dictionary_encode()
                trigrams, lang_ids, counts = _count_trigrams(
                    block, encoded.indices.to_numpy()
                )
                labels = encoded.dictionary.take(lang_ids)
                yield pa.record_batch(
                    {"lang": labels, "trigram": trigrams, "count": counts}
                )

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["lang"].dictionary_encode()
            trigrams = batch["trigram"].to_numpy()
            counts = batch["count"].to_numpy()
            sums = space.bundle(
                trigrams, encoded.indices.to_numpy(), counts, len(encoded.dictionary)
            )
            lang_ids, axes = np.indices(sums.shape).reshape(2, -1)
            labels = encoded.dictionary.take(lang_ids)
            yield pa.record_batch({"lang": labels, "axis": axes, "value": sums.ravel()})

    limit_arrow_batches(examples.sparkSession)
    counts = checkpoint(
        examples.selectExpr("string(lang) AS lang", "text")
        .filter("lang IS NOT NULL")
        .mapInArrow(count_batches, "lang string, trigram bigint, count bigint")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    sums = (
        counts.mapInArrow(bundle_batches, "lang string, axis bigint, value double")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("axis", "ascending")])
    )
    prototypes = sums["value"].to_numpy().reshape(len(languages), space.dimensions)
    return LanguageModel(space, tuple(languages), _l2_normalise(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity (0 to 1) to its prototype.

    Only the text is used. Null texts and texts without letters get ``und`` and 0, as do all texts
    if the model has no languages. Ties resolve to the first language in sorted order.
    """

    def predict_block(block: Block) -> pa.Array:
        profiles = model.space.bundle(
            *_count_trigrams(block, np.arange(len(block))), len(block)
        )
        similarities = np.einsum("td,ld->tl", _l2_normalise(profiles), model.prototypes)
        labels = pa.array(model.languages).take(similarities.argmax(axis=1))
        return to_struct_array(
            lang_pred=labels, score=similarities.max(axis=1).clip(0, 1)
        )

    unknown = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return with_struct_fields(docs, unknown)
    prediction = block_udf(
        predict_block, "lang_pred string, score double", max_rows=_BLOCK_ROWS
    )("text")
    return with_struct_fields(
        docs, F.when(F.col("text").rlike(r"\p{L}"), prediction).otherwise(unknown)
    )


def _count_trigrams(
    block: Block, text_group_ids: np.ndarray, chunk_length: int = CHUNK_LENGTH
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return trigrams, group ids and counts per group, collapsing consecutive word separators."""
    chunks, offsets = lowercase_code_point_chunks(block, "LM", chunk_length)
    trigrams = group_ids = counts = letters = text_ids = np.zeros(0, np.int64)
    for start, codes in chunks:
        keep_mask = (codes != 0) | np.r_[letters[-1:].any(), codes[:-1] != 0]
        keep_mask[
            offsets[(offsets >= start) & (offsets < start + len(codes))] - start
        ] = True
        chunk_text_ids = np.repeat(
            np.arange(len(block)), np.diff(offsets.clip(start, start + len(codes)))
        )
        letters = np.r_[letters[-2:], codes[keep_mask]]
        text_ids = np.r_[text_ids[-2:], chunk_text_ids[keep_mask]]
        in_same_text = text_ids[:-2] == text_ids[2:]
        packed = (
            letters[:-2] << _LETTER_BITS | letters[1:-1]
        ) << _LETTER_BITS | letters[2:]

        encoded = pa.array(np.r_[trigrams, packed[in_same_text]]).dictionary_encode()
        keys = encoded.indices.to_numpy().astype(np.int64) * len(block)
        keys += np.r_[group_ids, text_group_ids[text_ids[2:][in_same_text]]]
        unique_keys, totals = np.unique(keys, return_counts=True)
        totals[np.searchsorted(unique_keys, keys[: len(counts)])] += counts - 1
        trigram_indices, group_ids = np.divmod(unique_keys, len(block))
        trigrams = encoded.dictionary.to_numpy()[trigram_indices]
        counts = totals
    return trigrams, group_ids, counts


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
