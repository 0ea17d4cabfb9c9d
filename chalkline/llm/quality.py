"""Quality filters with a bounded false rejection rate, using only built-in Spark functions.

Each rule rejects documents in which a ratio, such as the symbol ratio, exceeds a cutoff. A tuning
split of the labelled documents is used to propose a cutoff per rule. On the remaining holdout,
increasingly strict multiples of those cutoffs are tested per stratum with exact binomial bounds, as
in Angelopoulos et al., "Learn then Test" (2021). The steps are nested, so fixed-sequence testing
needs no correction across them, and a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.llm.columns import (
    WORD_PATTERN,
    let,
    lookup_join,
    index_range,
    text_or_empty,
    with_struct_fields,
)
from chalkline.operators.ordered import over
from chalkline.operators.skew import join_group_aggregate
from chalkline.runtime import checkpoint, checkpoint_with_metric

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each rule's ratio from 0 to 1, as SQL over the columns added by ``add_quality_metrics``.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "non_letters": "n_non_letters / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}

# Proposed cutoffs are multiples of 1 / _GRID_RESOLUTION, then scaled by powers of _STEP_RATIO.
_GRID_RESOLUTION = 1_000
_STEP_RATIO = 1.05
_MIN_CUTOFF_MULTIPLIER = 0.05
# Net gain from rejecting a set of documents: a good one costs twice what a bad one gains.
_NET_GAIN_SQL = "sum(IF(is_good, -2, 1))"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_TERMS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``risk``.

    The bound covers all rules combined, applies to documents that pass the base checks, and assumes
    the labelled documents are a random sample. ``tuning_share`` is the fraction of them used for
    tuning and excluded from the holdout.
    """

    risk: float = 0.05
    confidence: float = 0.95
    tuning_share: float = 0.25

    def __post_init__(self) -> None:
        if not all(
            0 < value < 1 for value in (self.risk, self.confidence, self.tuning_share)
        ):
            raise ValueError(
                "Risk, confidence and tuning share must lie between 0 and 1"
            )


@dataclass(frozen=True)
class Thresholds:
    """Proposed ``cutoffs`` by rule, and the ``strata`` where a multiple of them meets the guarantee.

    ``strata`` contains the ``stratum``, the cutoff multiplier (``leeway``), the holdout counts of
    ``good`` documents and ``false_rejections``, and the resulting ``p_value``.
    """

    stratum: str
    cutoffs: Mapping[str, float]
    strata: DataFrame


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules, and ``base_failed`` for short or highly repetitive texts.

    ``word_chars``, ``n_symbols``, ``n_capitals`` and ``n_non_letters`` count code points in words.
    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a repeated word trigram, including its first
    occurrence. Null and empty texts get zero for every count and fail the base checks.
    """
    text = text_or_empty()

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(r"[^a-z\x20\p{L}\p{M}\x09-\x0D]"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_struct_fields(docs, metrics).withColumn(
        "base_failed", F.expr(base_failed_sql)
    )


def calibrate_rules(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> Thresholds:
    """Calibrate cutoffs on all rows of ``metrics`` with a ``quality`` of 0 or 1 in ``labels``.

    Labels containing a null are ignored, and an id counts as good if any of its labels is good.
    Null is treated as a regular stratum. Rules without a positive net gain get no cutoff.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        *aliased_columns(is_good="bool_or(int(quality) != 0)")
    )
    ratios = metrics.filter("NOT base_failed").select(
        "doc_id", F.col(stratum).alias("stratum"), *aliased_columns(**RULES)
    )
    labelled = checkpoint(
        join_group_aggregate(
            ratios, doc_labels.filter("is_good IS NOT NULL"), ["doc_id"]
        )
    )
    is_tuning = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_GRID_RESOLUTION))
        < guarantee.tuning_share * _GRID_RESOLUTION
    )
    cutoffs = _propose_cutoffs(labelled.filter(is_tuning))
    strata = _certify_cutoffs(labelled.filter(~is_tuning), cutoffs, guarantee)
    return Thresholds(stratum, cutoffs, checkpoint(strata))


def apply_rules(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``failed_rules``, and a ``kept`` flag for rows that pass all rules and the base checks.

    A ratio equal to its cutoff passes. A stratum with too few labels for the guarantee has no
    cutoffs, so only the base checks apply to it.
    """
    joined, threshold_col = lookup_join(
        metrics, thresholds.strata, stratum=F.col(thresholds.stratum)
    )
    failures = [
        F.when(
            _min_passing_step(F.expr(RULES[rule]), cutoff)
            > F.col(threshold_col)["step"],
            rule,
        )
        for rule, cutoff in thresholds.cutoffs.items()
    ]
    failed_rules = F.array_compact(F.array(*failures).cast("array<string>"))
    evaluated = joined.withColumn("failed_rules", failed_rules).drop(threshold_col)
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF at ``successes``, computing each term in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["log_term"] + F.log(
            (trials - k + 1) / k * probability / (1 - probability)
        )
        total = acc["total"] + F.exp(log_term)
        return F.struct(log_term.alias("log_term"), total.alias("total"))

    def add_block(acc: Column, block_start: Column) -> Column:
        block_end = F.least(block_start + _TERMS_PER_BLOCK - 1, successes)
        return F.aggregate(F.sequence(block_start, block_end), acc, add_term)

    log_prob_zero = trials * math.log1p(-probability)
    initial = F.struct(
        log_prob_zero.alias("log_term"), F.exp(log_prob_zero).alias("total")
    )
    block_starts = F.sequence(F.lit(1), successes, F.lit(_TERMS_PER_BLOCK))
    total = F.when(
        successes > 0, F.aggregate(block_starts, initial, add_block)
    ).otherwise(initial)["total"]
    return F.least(total, F.lit(1.0))


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated word trigrams.

    Trigrams are sorted by numeric hash first, and compared as text only when their hashes match.
    """

    def pack_hash_and_position(pos: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(words[pos], words[pos + 1], words[pos + 2]).cast("long"), 32
            )
            + pos
        )

    def resolve_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("wording"), pos.alias("at"))

    keys = F.transform(index_range(F.size(words) - 2), pack_hash_and_position)
    candidates = _filter_duplicated(keys, lambda key: F.shiftright(key, 32))
    duplicates = _filter_duplicated(
        F.transform(candidates, resolve_trigram), lambda trigram: trigram["wording"]
    )
    covered_positions = F.transform(
        duplicates["at"], lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicated(entries: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, pos: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_entries, pos + offset)) for offset in (-1, 1)
            )
            return (key_fn(entry) == prev_key) | (key_fn(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)


def _min_passing_step(ratio: Column, cutoff: float) -> Column:
    """Return the lowest multiplier step at which the ratio passes; step 0 is the unscaled cutoff."""
    return F.ceil(
        F.log(_STEP_RATIO, F.greatest(ratio / cutoff, F.lit(_MIN_CUTOFF_MULTIPLIER)))
    )


def _propose_cutoffs(tuning: DataFrame) -> dict[str, float]:
    """Return the cutoff with the highest net gain per rule, midway between the adjacent ratios."""
    bucket_sql = ", ".join(
        f"'{rule}', ceil({rule} * {_GRID_RESOLUTION})" for rule in RULES
    )
    window = over(["rule"], ["cell DESC"], _PRECEDING_ROWS_FRAME)
    best_cutoffs = (
        tuning.selectExpr(
            "is_good", f"stack({len(RULES)}, {bucket_sql}) AS (rule, cell)"
        )
        .groupBy("rule", "cell")
        .agg(*aliased_columns(gain=_NET_GAIN_SQL))
        .selectExpr(
            "rule",
            f"sum(gain) {window} AS gain",
            f"(cell + min(cell) {window} - 1) / {2 * _GRID_RESOLUTION} AS cutoff",
        )
        .filter("gain > 0")
        .groupBy("rule")
        .agg(
            *aliased_columns(
                cutoff=f"greatest(max(struct(gain, cutoff)).cutoff, 0.5D / {_GRID_RESOLUTION})"
            )
        )
    )
    return dict(sorted(best_cutoffs.collect()))


def _certify_cutoffs(
    holdout: DataFrame, cutoffs: Mapping[str, float], guarantee: RiskGuarantee
) -> DataFrame:
    """Select, per stratum, the step with the highest net gain that meets the risk guarantee.

    Among steps that reject the same documents, the one closest to the proposed cutoffs is used.
    """
    steps = [
        _min_passing_step(F.col(rule), cutoff) for rule, cutoff in cutoffs.items()
    ] or [F.lit(0)]
    window = over(["stratum"], ["step DESC"], _PRECEDING_ROWS_FRAME)
    step_stats, num_strata = checkpoint_with_metric(
        holdout.groupBy("stratum", F.array_max(F.array(*steps)).alias("step"))
        .agg(*aliased_columns(good="count_if(is_good)", gain=_NET_GAIN_SQL))
        .selectExpr(
            "stratum",
            f"greatest(step, least(0, min(step) {window} - 1)) AS step",
            "sum(good) OVER (PARTITION BY stratum) AS good",
            f"nvl(sum(good) {window}, 0) AS false_rejections",
            f"sum(gain) {window} AS gain",
        ),
        "count_if(gain IS NULL)",
    )
    is_below_risk_limit = F.col("false_rejections") < guarantee.risk * F.col("good")
    p_value = binomial_cdf(F.col("false_rejections"), F.col("good"), guarantee.risk)
    tested = step_stats.withColumn("p_value", F.when(is_below_risk_limit, p_value))
    result_sql = f"struct(step, pow({_STEP_RATIO}, step) AS leeway, good, false_rejections, p_value)"
    return (
        tested.filter(
            F.col("p_value") <= (1 - guarantee.confidence) / max(1, num_strata or 0)
        )
        .groupBy("stratum")
        .agg(*aliased_columns(best=f"max_by({result_sql}, struct(nvl(gain, 0), step))"))
        .select("stratum", "best.*")
    )
