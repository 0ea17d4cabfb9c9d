"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on tokens tagged as toxic or clean. With only document-level labels, tags come
from weak supervision: a token is toxic if it is in a toxic document and matches a cue, a word or
prefix that is far more frequent in toxic than in clean documents. Forward-backward gives per-token
marginals. Runs of likely tokens form the toxic spans, whose summed probability drives the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.llm.blocks import (
    CHUNK_LENGTH,
    Block,
    block_udf,
    lowercase_code_points,
    lowercase_code_point_chunks,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    find_true_runs,
    mix64,
)
from chalkline.llm.columns import (
    let,
    lookup_join,
    index_range,
    text_or_empty,
    with_struct_fields,
)
from chalkline.llm.crf import LinearChainCrf, fit_crf, minimise_lbfgs
from chalkline.operators.skew import broadcast_if_small
from chalkline.runtime import checkpoint, checkpoint_with_metric

REJECT_THRESHOLD = 0.7

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_TOKEN_CATEGORIES = "LMN"
_PREFIX_LENGTHS = range(4, 9)
# Size of the hashed feature space for a token's word, proper prefixes and neighbouring words.
_NUM_FEATURES = 1 << 20
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, probability: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for cue selection and CRF training.

    Up to ``max_documents`` documents are sampled per label and split into sequences of
    ``sequence_tokens`` tokens. Up to ``max_sequences`` are collected, as integers, from each of
    three groups: toxic sequences, hard negatives (clean, but sharing a prefix with a toxic word)
    and random clean sequences. A cue must be at least ``cue_ratio`` times as frequent in toxic as
    in clean text. The number of cues is not capped.

    A second sample of the same size calibrates the scores. It is taken from the opposite end of the
    same hash order, so it overlaps the training sample only when there are too few labels.
    """

    max_documents: int = 2_500
    sequence_tokens: int = 8
    max_sequences: int = 12_000
    cue_ratio: float = 10.0
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger with a logistic calibration that maps ``log1p(evidence)`` to a score."""

    tagger: LinearChainCrf
    intercept: float = -5.0
    slope: float = 10.0

    def assess(self) -> Column:
        """Return a struct of ``score``, ``evidence`` and ``spans``, computed from ``text`` only."""
        tagger = self.tagger

        def add_score(tagged: Column) -> Column:
            logit = self.intercept + self.slope * F.log1p(tagged["evidence"])
            return tagged.withField("score", 1 / (1 + F.exp(-logit)))

        tag_udf = block_udf(
            lambda block: _tag_block(tagger, block),
            f"evidence double, spans {_SPANS_SCHEMA}",
        )
        return let(tag_udf("text"), add_score)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model from document ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    Label rows with a null are ignored. A duplicate id is toxic if any of its labels is, and uses
    ``min(text)``. If no cue is found, e.g. because a class is missing, the model rejects nothing.
    """
    sample = checkpoint(_sample_labelled_documents(docs, labels, config))
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)
    tokenised = sample.filter("is_fitted").select(
        "doc_id", "toxic", tokens.alias("tokens")
    )
    cues, num_cues = checkpoint_with_metric(find_cues(tokenised, config))
    if not num_cues:
        return ToxicityModel(_always_negative_tagger())

    words = tokenised.filter("toxic").selectExpr(
        "doc_id", "explode(array_distinct(tokens)) AS word"
    )
    stems = words.selectExpr("*", f"explode({_stems_sql('word')}) AS stem")
    cue_words_by_doc = stems.join(
        broadcast_if_small(cues, num_cues), "stem", "left_semi"
    ).groupBy("doc_id")
    joined, lookup_sql = lookup_join(
        tokenised,
        cue_words_by_doc.agg(*aliased_columns(words="collect_set(word)")),
        "sum(size(words))",
        doc_id=F.col("doc_id"),
    )
    tags_sql = f"transform(tokens, word -> array_contains({lookup_sql}.words, word) IS TRUE) AS tags"
    tagger = fit_tagger(joined.selectExpr("tokens", tags_sql), config)
    return _calibrate_model(ToxicityModel(tagger), sample.filter("weight > 0"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (0 or 1), ``evidence`` and the toxic ``spans``.

    Evidence is the summed probability of the tokens inside spans. With no spans it is the maximum
    token probability, so length alone never makes a text toxic. Null texts and texts with no tokens
    get evidence 0 and the lowest score.
    """
    scored = with_struct_fields(docs, model.assess())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    return docs.filter(model.assess()["score"] < threshold)


def find_cues(
    tokenised: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Find each ``stem`` that indicates toxicity in rows of ``doc_id``, ``toxic`` and ``tokens``.

    Tokens are deduplicated by left context and by right context, so ordinary words in duplicates,
    near-duplicates and boilerplate cannot become cues. A cue must occur in at least two toxic
    documents and pass a likelihood-ratio test corrected for the number of stems tested.
    """
    occurrences = tokenised.selectExpr(
        "doc_id",
        "toxic",
        """inline(transform(tokens, (word, at) -> struct(
            word AS word,
            xxhash64(get(tokens, at - 2), get(tokens, at - 1)) AS before,
            xxhash64(get(tokens, at + 1), get(tokens, at + 2)) AS after)))""",
    )
    deduplicated = (
        occurrences.groupBy("toxic", "word", "before")
        .agg(*aliased_columns(after="min(after)", document="min(xxhash64(doc_id))"))
        .groupBy("toxic", "word", "after")
        .agg(*aliased_columns(document="IF(toxic, min(document), NULL)"))
    )
    counts = aliased_columns(bad="count_if(toxic)", good="count_if(NOT toxic)")
    words, (toxic_total, clean_total) = checkpoint_with_metric(
        deduplicated.groupBy("word").agg(
            *counts, *aliased_columns(low="min(document)", high="max(document)")
        ),
        "struct(sum(bad), sum(good))",
    )
    if not (toxic_total and clean_total):
        return words.selectExpr("word AS stem").limit(0)
    stems, num_stems = checkpoint_with_metric(
        words.selectExpr("*", f"explode({_stems_sql('word')}) AS stem")
        .groupBy("stem")
        .agg(
            *aliased_columns(
                bad="sum(bad)", good="sum(good)", is_shared="min(low) < max(high)"
            )
        )
        .filter("is_shared")
    )
    toxic_rate = toxic_total / (toxic_total + clean_total)
    log_likelihood_ratio = (
        f"bad * ln(bad / (bad + good) / {toxic_rate}D)"
        f" + good * nvl(ln(good / (bad + good) / {1 - toxic_rate}D), 0)"
    )
    is_frequent = f"bad / {toxic_total} >= {config.cue_ratio} * good / {clean_total}"
    return stems.filter(
        f"{is_frequent} AND {log_likelihood_ratio} >= ln({num_stems} + 1)"
    ).select("stem")


def fit_tagger(
    tagged: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LinearChainCrf:
    """Fit the CRF to equal-length ``tokens`` and boolean ``tags`` arrays. Null tags are clean."""

    def hash_tokens(block: Block) -> pa.Array:
        code_points, offsets = lowercase_code_points(block, _TOKEN_CATEGORIES)
        starts, ends = offsets[:-1] + 1, offsets[1:] - 1
        hashes = _word_hashes(_word_sums(code_points, starts, ends), ends - starts).T
        return to_list_array(
            hashes.ravel(), np.indices(hashes.shape)[0].ravel(), len(block)
        )

    table = (
        _sample_sequences(tagged, config)
        .select("lot", "tags", F.posexplode("tokens").alias("at", "token"))
        .select(
            "lot",
            "at",
            F.expr("get(tags, at) IS TRUE AS tag"),
            block_udf(hash_tokens, "array<int>")("token").alias("hashes"),
        )
        .toArrow()
        .sort_by([("lot", "ascending"), ("at", "ascending")])
    )
    tags = table["tag"].to_numpy()
    is_first = table["at"].to_numpy() == 0
    if not tags.any():
        return _always_negative_tagger()
    hashes = (
        table["hashes"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).T
    )
    features = np.vstack([hashes, _context_features(hashes[0], is_first)])
    return fit_crf(features, is_first, tags, _NUM_FEATURES, config.penalty)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample documents per label. Calibration rows get the inverse sampling rate as ``weight``."""
    doc_labels, class_counts = checkpoint_with_metric(
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="bool_or(int(toxic) != 0)"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "array(count_if(toxic), count_if(NOT toxic))",
    )
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    max_docs = config.max_documents
    samples = []
    for label_filter, count in zip(("toxic", "NOT toxic"), class_counts):
        for order, weight in (
            (sample_key, 0.0),
            (sample_key.desc(), max(1.0, count / max_docs)),
        ):
            sample = doc_labels.filter(label_filter).orderBy(order).limit(max_docs)
            samples.append(sample.withColumn("weight", F.lit(weight)))
    sampled_labels = reduce(DataFrame.union, samples)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "toxic").agg(
        *aliased_columns(
            text="min(text)", is_fitted="min(weight) = 0", weight="max(weight)"
        )
    )


def _sample_sequences(tagged: DataFrame, config: TrainingConfig) -> DataFrame:
    seq_len = config.sequence_tokens

    def slice_sequence(seq_idx: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array for every sequence.
        positions = F.sequence(
            seq_idx * seq_len, F.least((seq_idx + 1) * seq_len, F.size("tokens")) - 1
        )
        return F.struct(
            F.transform(positions, lambda pos: F.get("tokens", pos)).alias("tokens"),
            F.transform(positions, lambda pos: F.get("tags", pos)).alias("tags"),
        )

    slices = F.transform(
        index_range(F.ceil(F.size("tokens") / seq_len).cast("int")), slice_sequence
    )
    sample_key = F.xxhash64(F.lit(config.seed), "tokens", "tags")
    sequences = checkpoint(
        tagged.select(F.inline(slices)).distinct().withColumn("lot", sample_key)
    )

    def take_sample(df: DataFrame) -> DataFrame:
        return df.orderBy("lot").limit(config.max_sequences)

    def explode_prefixes(df: DataFrame) -> DataFrame:
        words = df.selectExpr("*", "posexplode(tokens) AS (at, word)")
        return words.selectExpr("*", f"lower(left(word, {_PREFIX_LENGTHS[0]})) AS head")

    is_toxic = F.array_contains("tags", True).eqNullSafe(True)
    toxic = take_sample(sequences.filter(is_toxic))
    clean = sequences.filter(~is_toxic)
    toxic_prefixes = F.broadcast(
        explode_prefixes(toxic).filter("get(tags, at)").select("head").distinct()
    )
    hard_negatives = (
        explode_prefixes(clean)
        .join(toxic_prefixes, "head", "left_semi")
        .select(*clean.columns)
        .distinct()
    )
    return toxic.union(take_sample(hard_negatives)).union(take_sample(clean)).distinct()


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit Platt scaling to the evidence, weighted to the class balance of all labelled documents."""
    points = sample.select(
        model.assess()["evidence"].alias("evidence"), "toxic", "weight"
    )
    points = points.toArrow().sort_by(
        [("evidence", "ascending"), ("toxic", "ascending")]
    )
    evidence, is_toxic, weights = (column.to_numpy() for column in points.columns)
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    design, weights = (
        np.array([np.ones(len(points)), np.log1p(evidence)]),
        weights / weights.mean(),
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params @ design
        softplus = np.logaddexp(0, logits)
        errors = np.exp(logits - softplus) - targets
        return weights @ (softplus - targets * logits), design @ (weights * errors)

    intercept, slope = minimise_lbfgs(loss_and_gradient, np.ones(2)).tolist()
    return replace(model, intercept=intercept, slope=slope) if slope > 0 else model


def _always_negative_tagger() -> LinearChainCrf:
    return LinearChainCrf(np.zeros(_NUM_FEATURES), np.tile([0.0, -50.0], (3, 1)))


def _stems_sql(word: str) -> str:
    """Build SQL for an array of the word and its proper prefixes, marked by a trailing hyphen."""
    prefixes = (
        f"IF(length({word}) > {n}, left({word}, {n}) || '-', NULL)"
        for n in _PREFIX_LENGTHS
    )
    return f"array_compact(array({word}, {', '.join(prefixes)}))"


def _word_sums(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum the (position, character) hashes over each token and each of its prefixes.

    A negative start means the token began in an earlier chunk. Its partial sums are additive.
    """
    clipped_starts = np.maximum(starts, 0)
    token_offsets = np.repeat(
        np.r_[0, starts], np.diff(np.r_[0, clipped_starts, len(code_points)])
    )
    positions = np.arange(len(code_points)) - token_offsets
    cumulative_sums = sizes_to_offsets(
        mix64(positions << 21 | code_points).view(np.int64)
    )
    stops = np.array(
        [ends, *((starts + length).clip(0, ends) for length in _PREFIX_LENGTHS)]
    )
    return cumulative_sums[stops] - cumulative_sums[clipped_starts]


def _word_hashes(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each token's word and prefix feature indices. A short word is its own prefix."""
    is_whole_word = lengths <= np.array([np.inf, *_PREFIX_LENGTHS])[:, None]
    whole_word_salt = is_whole_word * np.arange(1, len(sums) + 1)[:, None]
    return ((sums + whole_word_salt) & (_NUM_FEATURES - 1)).astype(np.int32)


def _context_features(word_hashes: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return the feature indices of each token's previous and next word within its sequence."""
    prev_features = (
        np.where(is_first, 0, np.roll(word_hashes, 1)) + len(_PREFIX_LENGTHS) + 1
    )
    next_features = (
        np.roll(np.where(is_first, 0, word_hashes), -1) + len(_PREFIX_LENGTHS) + 2
    )
    return np.array([prev_features, next_features]) & (_NUM_FEATURES - 1)


def _read_tokens(
    weights: np.ndarray, chunks: Iterable[tuple[int, np.ndarray]]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield token starts, ends, word hashes and summed word and prefix weights for each chunk.

    A token that crosses a chunk boundary is carried over as its start offset and partial sums.
    """
    carry = None
    for offset, code_points in chunks:
        starts, ends = find_true_runs(np.r_[carry is not None, code_points != 0])
        starts, ends = starts - 1, ends - 1
        if carry:
            starts[0] = carry[0] - offset
        sums = _word_sums(code_points, starts, ends)
        if carry:
            sums[:, 0] += carry[1]
        carry = (offset + starts[-1], sums[:, -1]) if code_points[-1] else None
        complete = slice(-1 if carry else None)
        hashes = _word_hashes(sums[:, complete], (ends - starts)[complete])
        token_bounds = (offset + np.array([starts[complete], ends[complete]])).astype(
            np.uint32
        )
        yield *token_bounds, hashes[0].copy(), weights[hashes].sum(axis=0)


def _tag_block(
    tagger: LinearChainCrf, block: Block, chunk_length: int = CHUNK_LENGTH
) -> pa.Array:
    chunks, offsets = lowercase_code_point_chunks(
        block, _TOKEN_CATEGORIES, chunk_length
    )
    starts, ends, word_hashes, emissions = map(
        np.concatenate, zip(*_read_tokens(tagger.weights, chunks))
    )
    doc_idx = np.repeat(
        np.arange(len(block)), np.diff(np.searchsorted(starts, offsets))
    )
    is_first = np.diff(doc_idx, prepend=-1) != 0
    for neighbour in _context_features(word_hashes, is_first):
        emissions += tagger.weights[neighbour]
    probs = tagger.smooth(emissions, is_first, max(1, chunk_length // 4))

    is_toxic = probs >= 0.5
    max_prob = np.zeros(len(block))
    prob_sum = np.bincount(doc_idx[is_toxic], probs[is_toxic], len(block))
    np.maximum.at(max_prob, doc_idx, probs)
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~is_first
    first_idx = np.flatnonzero(is_toxic & ~continues_span)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    doc_starts = offsets[doc_idx[first_idx]] + 1
    span_probs = np.maximum.reduceat(probs, first_idx)
    spans = to_struct_array(
        start=starts[first_idx] - doc_starts,
        end=ends[last_idx] - doc_starts,
        probability=span_probs,
    )
    return to_struct_array(
        evidence=np.maximum(prob_sum, max_prob),
        spans=to_list_array(spans, doc_idx[first_idx], len(block)),
    )
