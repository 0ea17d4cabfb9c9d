"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the syntax
tree from Python's regex parser. It is case-insensitive, uses only printable ASCII and treats
unsupported syntax as unconstrained. A query may give false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

# Size limit for tracking sets of alternative strings.
_MAX_STRINGS = 8
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Nested classes, intersections and octal escapes, which Java parses differently from Python.
_JAVA_ONLY = re.compile(r"\[(?:[^\]\\]|\\.)*(?:\[|&&)|\\0")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return every trigram referenced by the query."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def holds[T](self, contains: Callable[[str], T]) -> T:
        """Evaluate a non-empty query, given a boolean or boolean column for each trigram."""
        results = (
            contains(part) if isinstance(part, str) else part.holds(contains)
            for part in self.parts
        )
        return reduce(and_ if self.needs_all else or_, results)


_MATCH_ALL = TrigramQuery(True, ())


def required_trigrams(pattern: str) -> TrigramQuery | None:
    """Return a query that all matching texts satisfy once lowercased, or None if unconstrained."""
    if _JAVA_ONLY.search(pattern):
        return None
    try:
        query = _query_from_sequence(syntax.parse(pattern))
    except re.error:
        return None
    return query if query.parts else None


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    nested = (query.parts if query.needs_all else (query,) for query in queries)
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for parts in nested for part in parts))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(queries))
    if _MATCH_ALL in alternatives:
        return _MATCH_ALL
    return (
        alternatives[0] if len(alternatives) == 1 else TrigramQuery(False, alternatives)
    )


def _query_from_strings(strings: set[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(strings)
    )


def _query_from_sequence(nodes: Iterable[tuple]) -> TrigramQuery:
    """Extract trigrams from runs of nodes with few exact matches, and recurse into other nodes."""
    conjuncts, run_strings = [], {""}
    for node in nodes:
        node_strings = _exact_strings([node])
        if joined := _joined(run_strings, node_strings):
            run_strings = joined
        else:
            conjuncts += [
                _query_from_strings(run_strings),
                _MATCH_ALL if node_strings else _query_from_node(*node),
            ]
            run_strings = node_strings or {""}
    return _all_of([*conjuncts, _query_from_strings(run_strings)])


def _query_from_node(opcode: object, argument: tuple) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return _any_of(map(_query_from_sequence, argument[-1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEATS and argument[0] > 0):
        return _query_from_sequence(argument[-1])
    return _MATCH_ALL


def _exact_strings(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all strings the nodes can match, lowercased, or None if too many or unknown."""
    return reduce(_joined, (_exact_strings_for_node(*node) for node in nodes), {""})


def _exact_strings_for_node(opcode: object, argument: tuple | int) -> set[str] | None:
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode in (syntax.LITERAL, syntax.RANGE):
        low, high = (argument, argument) if opcode is syntax.LITERAL else argument
        is_printable = low >= 32 and high < 127
        return (
            {chr(code).lower() for code in range(low, high + 1)}
            if is_printable
            else None
        )
    if opcode is syntax.SUBPATTERN:
        return _exact_strings(argument[-1])
    if opcode is syntax.IN:
        alternatives = [_exact_strings([member]) for member in argument]
    elif opcode is syntax.BRANCH:
        alternatives = [_exact_strings(branch) for branch in argument[-1]]
    elif opcode in _REPEATS and argument[1] <= _MAX_STRINGS:
        min_repeats, max_repeats, subpattern = argument
        alternatives = [
            _exact_strings(list(subpattern) * n)
            for n in range(min_repeats, max_repeats + 1)
        ]
    else:
        return None
    return set().union(*alternatives) if all(alternatives) else None


def _joined(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if not heads or not tails or len(heads) * len(tails) > _MAX_STRINGS:
        return None
    return {head + tail for head in heads for tail in tails}
