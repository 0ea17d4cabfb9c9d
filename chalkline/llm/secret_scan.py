"""Scan for credentials with a trigram inverted index, using only built-in Spark functions.

Each rule's regex is converted to a Boolean query over trigrams. The postings for those trigrams are
intersected per document, and the regex runs only on documents that satisfy its query. Rules with no
required trigram run on every document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.llm.columns import let, text_or_empty, with_struct_fields
from chalkline.llm.screening import sparse_lookup_join
from chalkline.llm.trigram_queries import TrigramQuery, required_trigrams

# Texts are split into overlapping chunks of this many trigrams before trigram extraction.
_CHUNK_LENGTH = 2_048


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose capture ``group`` is the secret. It must not match the empty string.

    The group must end where the match ends; use a lookahead for trailing context. Leftmost
    non-overlapping matches are found first, then secrets shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic patterns: assignments to credential-like names, cloud access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Published key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization: bearer ([A-Za-z0-9+/_.=~-]+)", 1, min_length=16
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, min_length=4),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return distinct (``trigram``, ``doc_id``) postings for byte trigrams of the lowercased text.

    Filters on ``trigram`` are pushed down before the shuffle. Storing the index sorted by
    ``trigram`` lets later scans with new rules read only the postings they need.
    """
    # Unlike strings, binary values can be sliced at any offset in constant time.
    return (
        docs.selectExpr("doc_id", "binary(lower(text)) AS bytes")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(length(bytes) - 2, 1), {_CHUNK_LENGTH})) AS at",
        )
        .selectExpr("doc_id", f"substring(bytes, at, {_CHUNK_LENGTH + 2}) AS piece")
        .filter("length(piece) >= 3")
        .selectExpr("*", "explode(sequence(1, length(piece) - 2)) AS at")
        .selectExpr("string(substring(piece, at, 3)) AS trigram", "doc_id")
        .distinct()
    )


def find_candidate_documents(
    index: DataFrame, queries: Mapping[int, TrigramQuery]
) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with the matching rule ids in ``rules``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings_by_doc = index.filter(F.col("trigram").isin(query_trigrams)).groupBy(
        "doc_id"
    )
    matched_rule_ids = [
        F.when(
            query.holds(lambda trigram: F.array_contains("trigrams", trigram)), rule_id
        )
        for rule_id, query in queries.items()
    ]
    return (
        postings_by_doc.agg(F.collect_set("trigram").alias("trigrams"))
        .select(
            "doc_id",
            F.array_compact(F.array(*matched_rule_ids).cast("array<int>")).alias(
                "rules"
            ),
        )
        .filter("size(rules) > 0")
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: each match's ``kind``, ``start`` and ``end``, sorted by start, then rule.

    A match's ``secret_start`` is the offset of the value to redact, after any name or prefix.
    ``index`` is the stored output of ``build_trigram_index`` for the documents; if omitted, it is
    built on the fly. Null and empty texts have no secrets. Spans from different rules may overlap.
    Rows with the same id, including null, share postings, but each is verified on its own text.
    """
    queries = {
        rule_id: required_trigrams(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {rule_id: query for rule_id, query in queries.items() if query}
    candidates = find_candidate_documents(
        build_trigram_index(docs) if index is None else index, indexed_queries
    )
    docs, candidate_col = sparse_lookup_join(docs, candidates, doc_id=F.col("doc_id"))

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        has_match = text_or_empty().rlike(rule.pattern)
        if rule_id in indexed_queries:
            has_match = F.when(
                F.array_contains(f"{candidate_col}.rules", rule_id), has_match
            )
        return F.when(has_match, _secret_spans(rule_id, rule)).otherwise(F.array())

    sorted_matches = F.sort_array(
        F.concat(*(apply_rule(*entry) for entry in enumerate(rules)))
    )
    secrets = F.transform(sorted_matches, lambda entry: entry["span"])
    return with_struct_fields(docs, F.struct(secrets.alias("secrets"))).drop(
        candidate_col
    )


def _secret_spans(rule_id: int, rule: SecretRule) -> Column:
    """Return a rule's secret spans for a text that contains at least one match.

    Gaps and matches alternate, so their cumulative lengths give the offsets.
    """
    text = text_or_empty()
    pattern = F.lit(rule.pattern)
    match_lengths = F.zip_with(
        F.regexp_extract_all(text, pattern, 0),
        F.regexp_extract_all(text, pattern, rule.group),
        lambda match, secret: F.struct(
            *aliased_columns(match=F.length(match), secret=F.length(secret))
        ),
    )

    def build_sortable_span(lengths: Column, end: Column) -> Column:
        start = end - lengths["match"]
        secret_start = end - lengths["secret"]
        span = aliased_columns(
            kind=F.lit(rule.kind), start=start, end=end, secret_start=secret_start
        )
        entry = F.struct(
            *aliased_columns(start=start, rule=F.lit(rule_id), span=F.struct(*span))
        )
        return F.when(lengths["secret"] >= rule.min_length, entry)

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, lengths: F.length(gap) + lengths["match"]
        )
        return F.zip_with(
            matches, let(segment_lengths, _prefix_sums), build_sortable_span
        )

    return F.array_compact(let(match_lengths, locate_matches))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending each sum would copy the array."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda value, pos: value + F.nvl(F.get(acc, pos - offset), F.lit(0))
        )

    steps = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    return F.aggregate(steps, values, add_shifted)
