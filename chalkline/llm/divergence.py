"""Chi-square divergence between the sources of each language, and the terms each source overuses.

Identical texts are deduplicated within a language into one row with per-source copy counts, so each
text is tokenized once and its term counts are weighted by those copies. Distances are smoothed
chi-square sums over the language's full vocabulary, computed without a dense term-by-source matrix.
The contribution of a term used by only one of two sources depends only on its count, so such terms
are aggregated over each source's count histogram. Only shared terms are evaluated individually.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.llm.blocks import expand_ranges, sizes_to_offsets
from chalkline.llm.columns import broadcast_limit
from chalkline.llm.screening import split_by_bloom_filter
from chalkline.llm.terms import LETTERS, count_terms, sum_by_key
from chalkline.llm.tiles import map_blocks
from chalkline.operators.ordered import over
from chalkline.runtime import checkpoint, checkpoint_with_metric

# Probabilities are fixed-point integers in billionths, so that all arithmetic is exact.
PROBABILITY_SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_TEXT_KEYS = ["lang", "digest"]
_COUNTS_SCHEMA = (
    "lang string, term string, source string, occurrences bigint, documents bigint"
)
_COUNT_BLOCK_BYTES = 1 << 24
_BATCH_ROWS = 1 << 16


def audit_sources(
    docs: DataFrame, min_documents: int = 3, smoothing: int = 1, top_terms: int = 200
) -> DataFrame:
    """Rank the pairwise distances and overused terms of each source.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary consists of the terms that occur in at least ``min_documents`` of its
    documents. Term probabilities are computed per source and per language after adding
    ``smoothing`` to all counts. The chi-square contribution of probabilities p and q is
    (p - q)^2 / q, rounded down.

    Where ``part`` is ``pair``, the items are all other sources of the language, with contributions
    summed over the vocabulary. Where it is ``term``, they are the ``top_terms`` terms that the source
    overuses most relative to its language. Rows are ranked by descending value, with ties broken by
    the item's byte order.

    A null text, language or source is treated as the empty string. A source without terms still
    gets pair rows, whose value is 0 if the vocabulary is empty. Duplicate rows are each counted,
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if smoothing < 1:
        raise ValueError(
            "Smoothing must be at least 1, or a source without terms has no profile"
        )
    vocabulary = checkpoint(
        build_vocabulary(count_weighted_terms(collapse_copies(docs)), min_documents)
    )
    source_stats, source_count = checkpoint_with_metric(
        _group_masses(docs, vocabulary, smoothing)
    )
    source_stats = (
        F.broadcast(source_stats)
        if source_count <= broadcast_limit(docs.sparkSession)
        else source_stats
    )

    def rank_items(part: str, items: DataFrame) -> DataFrame:
        rank_sql = f"row_number() {over(_GROUP_KEYS, ['value DESC', 'item'])} AS rank"
        return items.selectExpr(
            *_GROUP_KEYS, f"'{part}' AS part", "item", "value", rank_sql
        )

    pairs = rank_items("pair", _pairwise_distances(vocabulary, source_stats, smoothing))
    terms = rank_items("term", _overused_terms(vocabulary, source_stats, smoothing))
    return pairs.unionByName(terms.filter(f"rank <= {top_terms}"))


def collapse_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``lang`` and ``text``, collecting per-source copy counts in ``holders``.

    Copies are counted by SHA-256 digest, and each task deduplicates its rows before the shuffle. If
    the duplicated digests are few enough to broadcast, unique texts are not shuffled at all.
    Otherwise, a Bloom filter of those digests keeps most unique texts out of the shuffle.
    """
    hashed_docs = _fill_nulls(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    source_counts = hashed_docs.groupBy(*_TEXT_KEYS, "source").agg(
        *aliased_columns(copies="count(*)")
    )
    digest_counts = source_counts.groupBy(*_TEXT_KEYS).agg(
        *aliased_columns(holders="collect_list(struct(source, copies))")
    )
    has_duplicates = "size(holders) > 1 OR holders[0].copies > 1"
    duplicates, duplicate_count = checkpoint_with_metric(
        digest_counts.filter(has_duplicates)
    )

    if duplicate_count > broadcast_limit(docs.sparkSession):
        unique_docs, candidates = split_by_bloom_filter(
            hashed_docs,
            duplicates,
            duplicate_count,
            **{name: F.col(name) for name in _TEXT_KEYS},
        )
    else:
        digests = F.broadcast(duplicates.select(*_TEXT_KEYS))
        unique_docs, candidates = (
            hashed_docs.join(digests, _TEXT_KEYS, how)
            for how in ("left_anti", "left_semi")
        )
    single_copy_sql = "array(struct(source, 1L AS copies))"
    deduplicated = candidates.dropDuplicates(_TEXT_KEYS).join(
        duplicates.hint("merge"), _TEXT_KEYS, "left"
    )
    return unique_docs.selectExpr(
        "lang", "text", f"{single_copy_sql} AS holders"
    ).unionByName(
        deduplicated.selectExpr(
            "lang", "text", f"nvl(holders, {single_copy_sql}) AS holders"
        )
    )


def count_weighted_terms(deduplicated: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``documents`` per ``lang``, ``term`` and ``source``.

    Counts are weighted by copies and pre-aggregated per block of texts before the shuffle. The
    output is partitioned by language and term.
    """
    row_bytes = (F.octet_length("text").cast("long") + 64) * F.size("holders")
    partial_counts = map_blocks(
        deduplicated, row_bytes, _COUNT_BLOCK_BYTES, _count_block, _COUNTS_SCHEMA
    )
    sums = aliased_columns(occurrences="sum(occurrences)", documents="sum(documents)")
    return (
        partial_counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(*sums)
    )


def build_vocabulary(term_counts: DataFrame, min_documents: int) -> DataFrame:
    """Build each language's vocabulary, with each term's ``total`` and per-source ``uses``."""
    terms = term_counts.groupBy("lang", "term").agg(
        *aliased_columns(
            documents="sum(documents)",
            total="sum(occurrences)",
            uses="sort_array(collect_list(struct(source, occurrences)))",
        )
    )
    return terms.filter(f"documents >= {min_documents}")


def _fill_nulls(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        *(f"nvl(string({name}), '') AS {name}" for name in [*_GROUP_KEYS, "text"])
    )


def _count_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
    term_counts = count_terms(block["text"], LETTERS)
    source_counts = block["holders"].combine_chunks()
    offsets = sizes_to_offsets(source_counts.value_lengths().to_numpy())
    sources, copies = source_counts.flatten().flatten()
    langs = block["lang"].combine_chunks().take(source_counts.value_parent_indices())
    codes = [
        column.dictionary_encode().indices.to_numpy() for column in (langs, sources)
    ]
    _, first_indices, group_ids = np.unique(
        codes, axis=1, return_index=True, return_inverse=True
    )

    source_indices, count_indices = expand_ranges(
        offsets[term_counts.row], offsets[term_counts.row + 1]
    )
    weights = copies.to_numpy()[source_indices]
    keys, occurrences, documents = sum_by_key(
        term_counts.term[count_indices] * len(first_indices)
        + group_ids[source_indices],
        term_counts.occurrences[count_indices] * weights,
        weights,
    )
    for start in range(0, len(keys), _BATCH_ROWS):
        batch_slice = slice(start, start + _BATCH_ROWS)
        term_ids, group_ids = np.divmod(keys[batch_slice], len(first_indices))
        yield pa.record_batch(
            {
                "lang": langs.take(first_indices[group_ids]),
                "term": term_counts.vocabulary.take(term_ids),
                "source": sources.take(first_indices[group_ids]),
                "occurrences": occurrences[batch_slice],
                "documents": documents[batch_slice],
            }
        )


def _group_masses(docs: DataFrame, vocabulary: DataFrame, smoothing: int) -> DataFrame:
    """Compute the smoothed totals (``mass``, ``lang_mass``) and unused term count per source.

    ``unused_p`` is the smoothed probability of a vocabulary term that the source never uses.
    """
    source_totals = vocabulary.selectExpr("lang", "inline(uses)").groupBy(*_GROUP_KEYS)
    source_totals = source_totals.agg(
        *aliased_columns(used="count(*)", occurrences="sum(occurrences)")
    )
    lang_totals = vocabulary.groupBy("lang").agg(
        *aliased_columns(kept="count(*)", total="sum(total)")
    )
    sources = _fill_nulls(docs).select(*_GROUP_KEYS).distinct()
    return (
        sources.join(source_totals, _GROUP_KEYS, "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
        .selectExpr(
            *_GROUP_KEYS,
            "kept - used AS unused",
            f"greatest(occurrences + {smoothing} * kept, 1) AS mass",
            f"greatest(total + {smoothing} * kept, 1) AS lang_mass",
            f"{_probability_sql('0L', 'mass', smoothing)} AS unused_p",
        )
    )


def _overused_terms(
    vocabulary: DataFrame, source_stats: DataFrame, smoothing: int
) -> DataFrame:
    term_counts = vocabulary.selectExpr("lang", "term", "total", "inline(uses)").join(
        source_stats, _GROUP_KEYS
    )
    probabilities = term_counts.selectExpr(
        "*",
        f"{_probability_sql('occurrences', 'mass', smoothing)} AS p",
        f"{_probability_sql('total', 'lang_mass', smoothing)} AS q",
    )
    return probabilities.filter("p > q").selectExpr(
        *_GROUP_KEYS, "term AS item", f"{_chi_square_term_sql('p', 'q')} AS value"
    )


def _pairwise_distances(
    vocabulary: DataFrame, source_stats: DataFrame, smoothing: int
) -> DataFrame:
    """Compute chi-square distances as if sources shared no terms, then correct for shared terms.

    In both steps, ``forth`` contributes to the distance from ``source`` to ``other``, and ``back``
    to the reverse. A term's probability in ``source`` is p, or p0 if unused. Its probability in
    ``other`` is q, or q0 if unused.
    """
    left_stats = source_stats.selectExpr(*_GROUP_KEYS, "mass", "unused_p AS p0")
    right_stats = source_stats.selectExpr(
        "lang", "source AS other", "mass AS other_mass", "unused_p AS q0"
    )
    p_sql = f"{_probability_sql('occurrences', 'mass', smoothing)} AS p"
    q_sql = f"{_probability_sql('other_occurrences', 'other_mass', smoothing)} AS q"

    histogram = vocabulary.selectExpr("lang", "inline(uses)").groupBy(
        *_GROUP_KEYS, "occurrences"
    )
    histogram = histogram.agg(*aliased_columns(terms="count(*)")).unionByName(
        source_stats.selectExpr(*_GROUP_KEYS, "0L AS occurrences", "unused AS terms")
    )
    baseline = (
        histogram.join(left_stats, _GROUP_KEYS)
        .selectExpr("*", p_sql)
        .join(right_stats, "lang")
        .filter("source != other")
        .selectExpr(
            *_GROUP_KEYS,
            "other",
            f"terms * {_chi_square_term_sql('p', 'q0')} AS forth",
            f"terms * ({_chi_square_term_sql('q0', 'p')} - {_chi_square_term_sql('q0', 'p0')}) AS back",
        )
    )

    def build_correction_sql(a: str, b: str) -> str:
        baseline_sql = f"{_chi_square_term_sql(a, f'{b}0')} + {_chi_square_term_sql(f'{a}0', b)} - {_chi_square_term_sql(f'{a}0', f'{b}0')}"
        return f"{_chi_square_term_sql(a, b)} - ({baseline_sql})"

    corrections = (
        vocabulary.selectExpr("lang", "uses", "posexplode(uses) AS (place, use)")
        .selectExpr("lang", "use.*", "slice(uses, 1, place) AS earlier")
        .join(left_stats, _GROUP_KEYS)
        .selectExpr(*_GROUP_KEYS, "p0", p_sql, "earlier")
        .selectExpr(
            *_GROUP_KEYS, "p0", "p", "inline(earlier) AS (other, other_occurrences)"
        )
        .join(right_stats, ["lang", "other"])
        .selectExpr("*", q_sql)
        .select(
            *_GROUP_KEYS,
            "other",
            *aliased_columns(
                forth=build_correction_sql("p", "q"),
                back=build_correction_sql("q", "p"),
            ),
        )
    )

    sums = aliased_columns(forth="sum(forth)", back="sum(back)")
    baseline, corrections = (
        df.groupBy(*_GROUP_KEYS, "other").agg(*sums) for df in (baseline, corrections)
    )
    directed_pairs = baseline.unionByName(corrections).selectExpr(
        "lang",
        "stack(2, source, other, forth, other, source, back) AS (source, item, value)",
    )
    return directed_pairs.groupBy(*_GROUP_KEYS, "item").agg(
        *aliased_columns(value="sum(value)")
    )


def _probability_sql(count: str, mass: str, smoothing: int) -> str:
    """Build SQL for a smoothed probability in billionths.

    Counts above roughly nine billion use decimal arithmetic to avoid bigint overflow.
    """
    smoothed = f"({count} + {smoothing})"
    bigint_sql, decimal_sql = (
        f"{operand} * {PROBABILITY_SCALE} DIV {mass}"
        for operand in (smoothed, f"CAST({smoothed} AS decimal(19))")
    )
    return f"(1 + IF({smoothed} <= {(2**63 - 1) // PROBABILITY_SCALE}, {bigint_sql}, {decimal_sql}))"


def _chi_square_term_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"
