"""Naive reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import xxhash

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Generic secret rules: (kind, pattern, capture group of the secret, minimum secret length).
_SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint over four-word shingles."""
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(fingerprints: Sequence[int], max_distance: int) -> list[int]:
    """Label each unsigned fingerprint with the lowest index in its Hamming-distance component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(fingerprints), -1)
    for root in range(len(values)):
        frontier = [root] if labels[root] < 0 else []
        while frontier:
            neighbours = (
                np.bitwise_count(values ^ values[frontier.pop()]) <= max_distance
            ) & (labels < 0)
            labels[neighbours] = root
            frontier += np.flatnonzero(neighbours).tolist()
    return labels.tolist()


def find_overlaps(
    texts: Iterable[str | None], items: Iterable[tuple], window: int = 13
) -> list[tuple[int, set[int], list[str]]]:
    """Return each text's word count, matched word positions and matched benchmark item ids."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            ids_by_ngram[item_tokens[start : start + window]].add(item_id)
    results = []
    for tokens in map(tokenize, texts):
        hit_positions, item_ids = set(), set()
        for width in set(map(len, ids_by_ngram)):
            for start in range(len(tokens) - width + 1):
                if matched_ids := ids_by_ngram.get(tokens[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    item_ids.update(matched_ids)
        results.append(
            (len(tokens), hit_positions, sorted(map(str, item_ids - {None})))
        )
    return results


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match of the generic secret rules, sorted by start."""
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def text_counts(text: str | None) -> dict[str, int | bool]:
    """Compute the text statistics used by the base quality checks."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    }


def compute_mix_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Allocate the total word count by cyclic weights 5, 2, 1, capped at 3x each source's size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    capped: dict[str | None, float] = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        shares = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
