"""Pseudonymise personal data (PII) with realistic surrogates that are consistent across a corpus.

An entity gets the same surrogate wherever it occurs, and different entities get different ones.
Surrogates are derived from a secret key. Spark checks them against each other and against the real
values in the corpus, and regenerates any that collide. Collision resolution uses only keyed digests
and shapes, so no plaintext list of the personal data is ever built.
"""

from __future__ import annotations

import hmac
import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from chalkline.functions.values import aliased_columns
from chalkline.llm.blocks import Block, block_udf, to_struct_array
from chalkline.llm.columns import lookup_join, text_or_empty, with_struct_fields
from chalkline.llm.entities import (
    GIVEN_NAMES,
    NAME_WORD,
    PATTERN_KINDS,
    SURNAME,
    EntityDetector,
    SeededRandom,
    GivenName,
    EntityKind,
)
from chalkline.llm.tiles import PACKED_BYTES, map_blocks
from chalkline.llm.screening import sparse_lookup_join
from chalkline.operators.skew import join_group_aggregate
from chalkline.runtime import checkpoint, checkpoint_with_metric
from chalkline.sources.tables import literal_table

# After this many consecutive collisions, an entity's format is widened by one character.
_ATTEMPTS_PER_WIDTH = 8
_MAX_ATTEMPTS = 96
# A name applies corpus-wide if at least 1 in N texts containing the word use it as a person's name.
_NAME_USAGE_ONE_IN = 10

_ENTITIES_TYPE = pa.list_(
    pa.struct(
        {
            "entity": pa.binary(),
            "kind": pa.string(),
            "shape": pa.string(),
            "witness": pa.binary(),
        }
    )
)
_WORDS_SCHEMA = pa.schema(
    {"entity": pa.binary(), "text_hash": pa.int64(), "lower_case": pa.int64()}
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_IS_NAME_SQL = "kind IN ('given_name', 'surname')"

_log = logging.getLogger(__name__)


class Surrogates:
    """Keyed surrogate generator. ``given_names`` is grouped by script and gender."""

    def __init__(self, key: bytes, given_names: Sequence[Sequence[str]] = GIVEN_NAMES):
        if not key or any(len(set(group)) < 2 for group in given_names):
            raise ValueError(
                "Surrogates need a key, and at least two given names in every group"
            )
        self._key = key
        self._given = GivenName(given_names)
        self._detector = EntityDetector(self._given.listed)
        self._kinds = {
            kind.name: kind for kind in (*PATTERN_KINDS, self._given, SURNAME)
        }

    def listed_names(self) -> list[bytes]:
        """Return the digests of the configured given names."""
        return [self._digest(self._given, name) for name in self._given.listed]

    def entities(self, block: Block) -> pa.Array:
        """Detect each text's entities as (digest, kind, shape, optional witness digest) structs."""
        entities: list[list[tuple]] = [[] for _ in block]
        triggered = self._triggered(block)
        for row in np.flatnonzero(triggered.any(axis=1)).tolist():
            text = block[row].decode(errors="replace")
            mentions, remaining_text = self._detector.mentions(text, triggered[row])
            values = {(kind, value, None) for _, _, kind, value in mentions}
            people = (
                set(self._detector.people(remaining_text)) if triggered[row, -1] else ()
            )
            for value, comes_first, witness in people:
                may_be_given = comes_first or value in self._given.listed
                is_given = may_be_given and self._given.group_of(value) is not None
                witness = witness and self._digest(SURNAME, witness)
                values.add((self._given if is_given else SURNAME, value, witness))
            entities[row] = [
                (self._digest(k, v), k.name, k.shape(v), w) for k, v, w in values
            ]
        return pa.array(entities, _ENTITIES_TYPE)

    def words(self, block: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield digests of capitalised words per text, and of lowercase words with text counts."""
        capitalised, lowercase_counts = [], Counter()
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        for text, text_hash in zip(texts, block["text_hash"].to_pylist()):
            words = set(NAME_WORD.findall(text.decode(errors="replace")))
            lowercase_counts.update(filter(str.islower, words))
            values = {SURNAME.canonical(word) for word in words if word[0].isupper()}
            capitalised += [(value, text_hash, 0) for value in values]
        if rows := capitalised + [
            (word, None, count) for word, count in lowercase_counts.items()
        ]:
            values, *other_cols = zip(*rows)
            digests = {value: self._digest(SURNAME, value) for value in set(values)}
            yield pa.record_batch(
                [list(map(digests.get, values)), *other_cols], schema=_WORDS_SCHEMA
            )

    def proposal(self, entity: bytes, kind: str, shape: str, attempt: int) -> bytes:
        """Return the digest of the entity's candidate surrogate for the given attempt."""
        surrogate = self._draw(entity, self._kinds[kind], shape, attempt)
        return self._digest(self._kinds[kind], surrogate)

    def rewrite(self, block: Block, overrides: pa.Array) -> pa.Array:
        """Return each rewritten text (null if it has no mentions) and the spans of its surrogates.

        ``overrides`` lists each text's names and any other entities retried after a collision.
        """
        texts: list[str | None] = [None] * len(block)
        spans: list[list[tuple]] = [[] for _ in block]
        triggered = self._triggered(block)
        for row in np.flatnonzero(
            triggered.any(axis=1) | np.array(overrides.is_valid())
        ).tolist():
            text = block[row].decode(errors="replace")
            row_overrides = {
                override["entity"]: override
                for override in overrides[row].as_py() or ()
            }
            mentions, remaining_text = self._detector.mentions(text, triggered[row])
            words = NAME_WORD.finditer(remaining_text) if row_overrides else ()
            for word in (word for word in words if word[0][0].isupper()):
                value = SURNAME.canonical(word[0])
                if override := row_overrides.get(self._digest(SURNAME, value)):
                    mentions.append(
                        (*word.span(), self._kinds[override["kind"]], value)
                    )

            parts, cursor, shift = [], 0, 0
            for start, end, kind, value in sorted(
                mentions, key=lambda mention: mention[0]
            ):
                entity = self._digest(kind, value)
                attempt = (
                    row_overrides[entity]["attempt"] if entity in row_overrides else 0
                )
                surrogate = self._draw(entity, kind, kind.shape(value), attempt)
                replacement = kind.render(text[start:end], surrogate)
                parts += [text[cursor:start], replacement]
                spans[row].append(
                    (kind.name, start + shift, start + shift + len(replacement))
                )
                cursor = end
                shift = shift + len(replacement) - (end - start)
            texts[row] = "".join([*parts, text[cursor:]]) if mentions else None
        return to_struct_array(
            text=pa.array(texts, pa.string()), surrogates=pa.array(spans, _SPANS_TYPE)
        )

    def _triggered(self, block: Block) -> np.ndarray:
        texts = pa.array(block, pa.large_binary()).view(pa.large_string())
        matches = (
            pc.match_substring_regex(texts, trigger)
            for trigger in self._detector.triggers
        )
        return np.array([match.to_numpy(zero_copy_only=False) for match in matches]).T

    def _draw(self, entity: bytes, kind: EntityKind, shape: str, attempt: int) -> str:
        rng = SeededRandom(hmac.digest(self._key, entity + bytes([attempt]), "sha256"))
        return kind.draw(shape, rng, attempt // _ATTEMPTS_PER_WIDTH)

    def _digest(self, kind: EntityKind, value: str) -> bytes:
        """Return an HMAC. Given names and surnames share a scope to catch collisions across both."""
        scope = SURNAME if kind is self._given else kind
        return hmac.digest(self._key, f"{scope.name}:{value}".encode(), "sha256")[:16]


def replace_personal_data(docs: DataFrame, surrogates: Surrogates) -> DataFrame:
    """Pseudonymise ``text`` and add ``surrogates``: the kind and new offsets of each replacement.

    Replaces names, IBANs, card, social security and phone numbers, and email, IP, MAC and street
    addresses. Texts without any of these, including null and empty texts, are unchanged. Identical
    texts get identical output regardless of id. The result depends on the key and the corpus, but
    not on row order. Surrogates get longer when a format has too few unused values.
    """
    text_hash = F.xxhash64(text_or_empty())
    texts = docs.select(text_hash.alias("text_hash"), text_or_empty().alias("text"))
    detected = block_udf(
        surrogates.entities, from_arrow_type(_ENTITIES_TYPE).simpleString()
    )("text")
    mentions, name_count = checkpoint_with_metric(
        texts.select("text_hash", F.inline(detected)).distinct(),
        f"count_if({_IS_NAME_SQL})",
    )
    real_digests = mentions.select("entity")
    if name_count:
        name_mentions, used_names = _learn_names(
            texts, mentions.where(_IS_NAME_SQL), surrogates
        )
        mentions = (
            mentions.where(f"NOT {_IS_NAME_SQL}")
            .drop("witness")
            .unionByName(name_mentions)
        )
        real_digests = real_digests.union(used_names)

    entities = mentions.select("entity", "kind", "shape").distinct()
    retried = _resolve_collisions(entities, real_digests, surrogates)
    overrides = (
        mentions.join(retried.hint("merge"), "entity", "left")
        .where(f"attempt > 0 OR {_IS_NAME_SQL}")
        .groupBy("text_hash")
        .agg(
            *aliased_columns(
                rulings="collect_list(struct(entity, kind, nvl(attempt, 0) AS attempt))"
            )
        )
    )
    docs, match_col = sparse_lookup_join(
        docs, overrides, "sum(size(rulings))", text_hash=text_hash
    )
    rewrite_udf = block_udf(
        surrogates.rewrite,
        "text string, surrogates array<struct<kind: string, start: bigint, end: bigint>>",
    )
    result = rewrite_udf("text", f"{match_col}.rulings")
    return with_struct_fields(
        docs, result.withField("text", F.coalesce(result.text, "text"))
    ).drop(match_col)


def _learn_names(
    texts: DataFrame, candidates: DataFrame, surrogates: Surrogates
) -> tuple[DataFrame, DataFrame]:
    """Return the names in each text, and all configured or candidate names used in the corpus.

    A word is a proper noun if it appears capitalised in more texts than in lowercase. A name
    inferred from context alone must start with a proper noun (its ``witness``). A name applies to
    the text where it was detected, and to all other texts if it is a proper noun detected as a name
    often enough. It is classified as a given name if it comes first more often than not.
    """
    size = F.octet_length("text") + 32
    words = map_blocks(
        texts, size, PACKED_BYTES, surrogates.words, from_arrow_schema(_WORDS_SCHEMA)
    )
    digests = [{"entity": digest} for digest in surrogates.listed_names()]
    listed_names = literal_table(texts.sparkSession, digests, {"entity": "binary"})
    name_lookup = candidates.select("entity").union(listed_names).distinct()
    words, match_col = lookup_join(words, name_lookup, entity=F.col("entity"))
    occurrences = checkpoint(words.where(F.col(match_col).isNotNull()).drop(match_col))
    capitalised = checkpoint(
        occurrences.select("text_hash", "entity").dropna().distinct()
    )
    usage = occurrences.groupBy("entity").agg(
        *aliased_columns(is_proper="count(text_hash) > sum(lower_case)")
    )
    proper_nouns = checkpoint(usage.where("is_proper").select("entity")).hint("merge")

    confirmed = candidates.join(proper_nouns.toDF("witness"), "witness", "left_semi")
    detected = checkpoint(candidates.where("witness IS NULL").unionByName(confirmed))
    roles = detected.groupBy("entity", "kind", "shape").agg(
        *aliased_columns(n="count(DISTINCT text_hash)")
    )
    names = checkpoint(
        roles.groupBy("entity").agg(
            *aliased_columns(role="max(struct(n, kind, shape))", naming="sum(n)")
        )
    ).hint("merge")
    name_stats = (
        capitalised.groupBy("entity")
        .count()
        .join(names, "entity")
        .join(proper_nouns, "entity")
    )
    global_names = name_stats.where(f"naming * {_NAME_USAGE_ONE_IN} >= count").select(
        "entity"
    )
    propagated = join_group_aggregate(
        capitalised, global_names.hint("merge"), ["entity"]
    )
    text_names = (
        detected.select("text_hash", "entity").unionByName(propagated).distinct()
    )
    mentions = text_names.join(names, "entity").select(
        "text_hash", "entity", "role.kind", "role.shape"
    )
    return checkpoint(mentions), capitalised.select("entity")


def _resolve_collisions(
    entities: DataFrame, real_digests: DataFrame, surrogates: Surrogates
) -> DataFrame:
    """Return ``entity`` and the successful ``attempt`` for entities whose first surrogate collides.

    A surrogate collides if it equals a real value or another entity's surrogate. When several
    entities propose the same unused value, it is assigned to the one with the smallest digest.
    """

    def propose(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(surrogates.proposal, *values)), pa.binary())

    proposal = F.arrow_udf(propose, "binary")("entity", "kind", "shape", "attempt")
    pending = checkpoint(entities)
    reserved = [checkpoint(real_digests.toDF("proposal").distinct())]
    resolved = []
    for attempt in range(_MAX_ATTEMPTS):
        proposed = pending.withColumn("attempt", F.lit(attempt)).withColumn(
            "proposal", proposal
        )
        combined = proposed.unionByName(
            reduce(DataFrame.union, reserved), allowMissingColumns=True
        )
        is_first = (
            "row_number() OVER (PARTITION BY proposal ORDER BY entity NULLS FIRST) = 1"
        )
        ranked, collision_count = checkpoint_with_metric(
            combined.selectExpr("*", f"{is_first} AS has_won").where(
                "entity IS NOT NULL"
            ),
            "count_if(NOT has_won)",
        )
        reserved.append(ranked.where("has_won").select("proposal"))
        resolved.append(
            ranked.where("has_won AND attempt > 0").select("entity", "attempt")
        )
        if not collision_count:
            return reduce(DataFrame.union, resolved)
        _log.info(
            "Surrogates that collide at attempt %d: %d", attempt + 1, collision_count
        )
        pending = ranked.where("NOT has_won").select(*entities.columns)
    raise RuntimeError(
        f"{collision_count} entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )
