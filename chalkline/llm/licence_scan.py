"""Licence detection by the Dice coefficient over word bigrams, using only built-in Spark functions.

A passage with n distinct bigrams and a template with m have a coefficient of 2s / (n + m), where s
is the number they share. To reach a threshold t, s / m, n / m and m / n must all be at least
t / (2 - t). These bounds prune most templates for a whole document before it is split into
passages, and most of the rest for each passage. Documents are neither shuffled nor joined.

A notice embedded in a longer sentence is detected by comparing template-sized windows. Full
templates can match anywhere in the sentence, while licence names must follow a grant phrase.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.columns import let, index_range, text_or_empty, with_struct_fields
from chalkline.llm.licence_templates import (
    EXTENSIONS,
    FAMILIES,
    NAME_TEMPLATES,
    TEMPLATES,
    Template,
)

# Templates are embedded in the query plan, so their total length is capped.
MAX_TEMPLATE_CHARACTERS = 4_000_000

_MATCHES_SCHEMA = (
    "array<struct<licence: string, family: string, dice: double, start: int, end: int>>"
)
# Paragraph, line and sentence delimiters. A line without a letter or digit separates paragraphs.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"(?<=[.!?])\s")
# Loosens the size bounds so that rounding errors cannot prune a valid match.
_FLOAT_TOLERANCE = 1e-9
# A reservation of rights belongs to a grant that starts within this many characters after it.
_NOTICE_GAP = 100

_GRANT_VERBS = "available|distributed|licen[cs]ed|offered|provided|published|released|shared|sourced|used"
# Patterns for the phrase before a granted licence's name, and the separators between several names.
_GRANT_PATTERN = (
    rf"\b(?:{_GRANT_VERBS}|are|comes|falls|is)(?: \w+){{0,3}}?\W+under\b(?: the terms and conditions)?"
    r"|\b(?:covered|governed) by\b|\bsubject to\b|\blicensed (?:as|with)\b"
    r"""|\blicense(?:-identifier)?["']?\s*[:=]|(?m:^\W{0,9}license\s*\n)"""
    r"|\b(?:are|is) (?=\S+(?: [\d.]+)?[ -]licensed\b)"
)
_ALTERNATIVE_PATTERN = r"\b(?:and|or)\b|\bunder\b|/"
_NEGATED_GRANT_PATTERN = rf"(?i)(?:\b(?:never|no longer|not)|n['’]t)(?: be| been)? (?:{_GRANT_VERBS}) under\b[^,;.]*"
# Replacements that remove stop words from licence names and abbreviate the rest.
_SHORT_FORMS = {
    r"\b(?:a|an|both|either|gnu|license|of|software|terms|the|v|version)\b|v(?=\d)|\.0\b": " ",
    r"creative\W+commons(?:\W+cc)?": "cc",
    "attribution": "by",
    r"non\W?commercial": "nc",
    r"no\W?deriv\w*": "nd",
    r"share\W?alike": "sa",
}


def word_bigrams(text: Column) -> Column:
    """Return hashed word bigrams after normalising case, punctuation and spelling."""
    return let(
        F.regexp_extract_all(_normalise_text(text), F.lit(r"\p{L}+|\p{N}+"), 0),
        lambda words: F.transform(
            index_range(F.size(words) - 1), lambda i: F.xxhash64(words[i], words[i + 1])
        ),
    )


def name_bigrams(text: Column) -> Column:
    """Return the bigrams of an abbreviated licence name, with a leading one marking its start."""
    short_name = _normalise_text(text)
    for pattern, replacement in _SHORT_FORMS.items():
        short_name = F.regexp_replace(short_name, pattern, replacement)
    return word_bigrams(F.concat(F.lit("under "), short_name))


def find_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    name_templates: Sequence[Template] = NAME_TEMPLATES,
) -> DataFrame:
    """Add a ``licences`` array, plus the ``licence``, ``family`` and ``dice`` of its first entry.

    The full text and each paragraph, line and sentence are treated as passages. A passage matches
    its nearest template if their Dice coefficient reaches the threshold. A sentence also matches
    any template it contains verbatim, and the nearest of the ``name_templates`` after a phrase like
    "is available under". Negated grants, such as "not licensed under", are ignored.

    ``licences`` holds the best match for each licence, with its offsets. Matches are sorted by most
    restrictive family, then highest coefficient, longest template and smallest identifier; ties
    between templates are broken the same way. Matches that are part of another licence's notice
    come last, such as "All rights reserved" above a grant. Null, empty and unlicensed texts get an
    empty array and nulls.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    catalogue, vocabulary = _build_template_literals(
        docs.sparkSession, templates, word_bigrams
    )
    name_catalogue, _ = _build_template_literals(
        docs.sparkSession, name_templates, name_bigrams
    )
    min_ratio = threshold / (2 - threshold) - _FLOAT_TOLERANCE

    def select_candidates(known_bigrams: Column) -> Column:
        return F.filter(
            catalogue,
            lambda t: (F.size(known_bigrams) >= min_ratio * t["size"])
            & (
                F.size(F.array_intersect(t["bigrams"], known_bigrams))
                >= min_ratio * t["size"]
            ),
        )

    def find_matches(candidates: Column) -> Column:
        splits = [F.split(text_or_empty(), pattern) for pattern in _PASSAGE_DELIMITERS]
        passages = F.array_distinct(F.concat(F.array(text_or_empty()), *splits))
        fuzzy_matches = F.transform(
            passages,
            lambda passage: _match_nearest_template(passage, candidates, min_ratio),
        )
        exact_matches = F.flatten(
            F.transform(
                splits[-1],
                lambda sentence: _match_exact_templates(sentence, candidates),
            )
        )
        name_matches = F.flatten(
            F.transform(
                splits[-1],
                lambda sentence: _match_granted_names(sentence, name_catalogue),
            )
        )
        all_matches = F.concat(
            F.when(
                F.size(candidates) > 0, F.concat(fuzzy_matches, exact_matches)
            ).otherwise(F.array()),
            F.when(
                let(_normalise_text(text_or_empty()), _has_grant), name_matches
            ).otherwise(F.array()),
        )
        ranked = F.sort_array(
            F.filter(all_matches, lambda match: match["dice"] >= threshold)
        )
        return let(ranked, _first_per_licence)

    def build_summary(licences: Column) -> Column:
        top_fields = (
            F.get(licences, 0)[name].alias(name)
            for name in ("licence", "family", "dice")
        )
        return F.struct(*top_fields, licences.alias("licences"))

    known_bigrams = F.array_intersect(vocabulary, word_bigrams(text_or_empty()))
    matches = let(let(known_bigrams, select_candidates), find_matches).cast(
        _MATCHES_SCHEMA
    )
    return with_struct_fields(
        docs, let(let(matches, _demote_nested_matches), build_summary)
    )


def _build_template_literals(
    spark: SparkSession,
    templates: Sequence[Template],
    extract_bigrams: Callable[[Column], Column],
) -> tuple[Column, Column]:
    """Build literal columns for the templates with their bigrams, and for the bigram vocabulary."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"The templates exceed {MAX_TEMPLATE_CHARACTERS} characters")
    texts = _large_literal([template.text for template in templates], "array<string>")
    template_bigrams = (
        spark.range(1).select(F.transform(texts, extract_bigrams)).first()[0]
    )
    entries = [
        {
            "licence": licence,
            "family": family,
            "freedom": -FAMILIES.index(family),
            "size": len(set(bigrams)),
            "bigrams": bigrams,
        }
        for (licence, family, _), bigrams in zip(templates, template_bigrams)
        if bigrams
    ]
    fields = "licence: string, family: string, freedom: int, size: int, bigrams: array<bigint>"
    return (
        _large_literal(entries, f"array<struct<{fields}>>"),
        _large_literal(sorted(set().union(*template_bigrams)), "array<bigint>"),
    )


def _large_literal(value: list, layout: str) -> Column:
    """Build a large literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), layout)


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _strip_negated_grants(passage: Column) -> Column:
    may_be_negated = F.lower(passage).contains("under")
    return F.when(
        may_be_negated, F.regexp_replace(passage, _NEGATED_GRANT_PATTERN, "")
    ).otherwise(passage)


def _has_grant(evened: Column) -> Column:
    """Check normalised text for a grant phrase. A cheap keyword prefilter rules out most texts."""
    keyword_checks = (
        evened.contains(keyword)
        for keyword in ("under", "licens", "ed by", "subject to")
    )
    return reduce(operator.or_, keyword_checks) & evened.rlike(_GRANT_PATTERN)


def _match_nearest_template(
    passage: Column, candidates: Column, min_ratio: float
) -> Column:
    """Match a passage to the nearest template within the size bounds; ``dice`` is null if none."""

    def find_nearest(bigrams: Column) -> Column:
        size = F.size(bigrams)
        eligible = F.filter(
            candidates,
            lambda t: size.between(min_ratio * t["size"], t["size"] / min_ratio),
        )
        return F.array_min(
            F.transform(
                eligible, lambda template: _template_distance(bigrams, template)
            )
        )

    return _build_match(
        passage,
        let(
            F.array_distinct(word_bigrams(_strip_negated_grants(passage))), find_nearest
        ),
    )


def _match_exact_templates(sentence: Column, candidates: Column) -> Column:
    """Return a match for each template whose exact bigram sequence appears in the sentence."""

    def serialise(bigrams: Column) -> Column:
        return F.concat(
            F.lit(" "), F.array_join(bigrams.cast("array<string>"), " "), F.lit(" ")
        )

    def find_contained_templates(bigrams: Column) -> Column:
        return F.filter(
            candidates,
            lambda t: F.forall(
                t["bigrams"], lambda bigram: F.array_contains(bigrams, bigram)
            )
            & serialise(bigrams).contains(serialise(t["bigrams"])),
        )

    return F.transform(
        let(word_bigrams(_strip_negated_grants(sentence)), find_contained_templates),
        lambda t: _build_match(
            sentence, _template_distance(F.array_distinct(t["bigrams"]), t)
        ),
    )


def _match_granted_names(sentence: Column, name_catalogue: Column) -> Column:
    """Match each alternative listed after a grant phrase to the nearest licence name."""

    def find_nearest(bigrams: Column) -> Column:
        candidates = F.filter(
            name_catalogue, lambda t: t["bigrams"][0] == F.get(bigrams, 0)
        )
        distances = F.transform(
            candidates, lambda t: _template_distance(F.slice(bigrams, 1, t["size"]), t)
        )
        return F.array_min(distances)

    clauses = F.filter(
        F.split(_normalise_text(_strip_negated_grants(sentence)), _GRANT_PATTERN),
        lambda _, i: i > 0,
    )
    alternatives = F.flatten(
        F.transform(clauses, lambda clause: F.split(clause, _ALTERNATIVE_PATTERN))
    )
    return F.transform(
        alternatives,
        lambda name: _build_match(sentence, let(name_bigrams(name), find_nearest)),
    )


def _template_distance(bigrams: Column, template: Column) -> Column:
    """Return the negated Dice coefficient and tie-breakers as a struct that sorts nearest first."""
    n_shared = F.size(F.array_intersect(bigrams, template["bigrams"]))
    return F.struct(
        (-2 * n_shared / (F.size(bigrams) + template["size"])).alias("distance"),
        template["freedom"].alias("freedom"),
        (-template["size"]).alias("brevity"),
        template["licence"].alias("licence"),
        template["family"].alias("family"),
    )


def _build_match(passage: Column, comparison: Column) -> Column:
    def to_sortable_match(best: Column) -> Column:
        sort_fields = ("freedom", "distance", "brevity", "licence", "family")
        return F.struct(
            *(best[name].alias(name) for name in sort_fields),
            F.octet_length(passage).alias("bytes"),
            passage.alias("passage"),
            (-best["distance"]).alias("dice"),
        )

    return let(comparison, to_sortable_match)


def _first_per_licence(ranked: Column) -> Column:
    def add_offsets(match: Column) -> Column:
        start = F.instr(text_or_empty(), match["passage"]) - 1
        fields = (match[name] for name in ("licence", "family", "dice"))
        return F.struct(*fields, start, start + F.length(match["passage"]))

    licence_ids = ranked["licence"]
    best_matches = F.transform(
        F.array_distinct(licence_ids),
        lambda licence_id: ranked[F.array_position(licence_ids, licence_id) - 1],
    )
    return F.transform(best_matches, add_offsets)


def _demote_nested_matches(matches: Column) -> Column:
    """Move the matches that belong to another licence's notice to the end."""

    def is_nested_in(child: Column, parent: Column) -> Column:
        is_nested = (
            (child["family"] == "reserved")
            & (parent["family"] != "reserved")
            & child["end"].between(parent["start"] - _NOTICE_GAP, parent["end"])
        )
        for base, extended in EXTENSIONS:
            is_nested |= (child["licence"] == base) & (parent["licence"] == extended)
        return is_nested

    nested_matches = F.filter(
        matches,
        lambda child: F.exists(matches, lambda parent: is_nested_in(child, parent)),
    )
    return F.concat(F.array_except(matches, nested_matches), nested_matches)
