"""Evaluation metrics for ``home_win_prob`` predictions against the ``home_win`` label.

Games are pre-aggregated into counts per probability bucket or distinct value, so no metric sorts a
group's games in a single task, and window functions only run over those counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.scoring import PROBABILITY_EPSILON, cross_entropy
from chalkline.functions.values import aliased_columns
from chalkline.operators.ordered import OrderedGroups, over
from chalkline.runtime import checkpoint_with_metric

ROC_THRESHOLDS = 200

# The fraction of (win, loss) pairs in which the win has the higher score. Ties count as half.
EXACT_AUC_SQL = "try_divide(sum(wins * (losses_below + losses / 2)), double(sum(wins)) * sum(losses))"

_OUTCOME_COUNTS = {"wins": "count_if(home_win = 1)", "losses": "count_if(home_win = 0)"}


def classification_metrics(
    predictions: DataFrame, keys: Sequence[str], num_thresholds: int = ROC_THRESHOLDS
) -> DataFrame:
    """Compute log loss, AUC at evenly spaced thresholds, and accuracy per group."""
    bucket = F.expr(
        f"greatest(ceil({num_thresholds - 1} * home_win_prob), 1) AS bucket"
    )
    buckets = predictions.groupBy(*keys, bucket).agg(
        *aliased_columns(
            **_OUTCOME_COUNTS,
            loss=F.sum(cross_entropy("home_win_prob", "home_win")),
            correct="sum(int((home_win_prob > 0.5) = (home_win = 1)))",
        )
    )
    cumulative_counts = buckets.selectExpr(
        "*", f"sum(losses) {over(keys, ['bucket'])} - losses AS losses_below"
    )
    return cumulative_counts.groupBy(*keys).agg(
        *aliased_columns(
            games="sum(wins + losses)",
            home_wins="sum(wins)",
            log_loss="sum(loss) / sum(wins + losses)",
            auc=EXACT_AUC_SQL,
            accuracy="sum(correct) / sum(wins + losses)",
        )
    )


def count_outcomes_by_score(
    predictions: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Count wins and losses at and below each distinct score, as input to an exact AUC."""
    counts = predictions.groupBy(*keys, F.col(score_col).alias("score")).agg(
        *aliased_columns(**_OUTCOME_COUNTS)
    )
    ordered = OrderedGroups.of(counts, keys, ["score"])
    return ordered.with_totals_before(wins_below="wins", losses_below="losses").rows


def roc_curve(
    predictions: DataFrame, num_thresholds: int = ROC_THRESHOLDS
) -> DataFrame:
    """Compute the confusion matrix and true and false positive rates at each threshold.

    A probability above the threshold is classified as a home win.
    """
    last_idx = num_thresholds - 1
    # Compare directly with the nearest threshold, since floating-point error can put the scaled
    # probability on the wrong side of it.
    nearest_idx = f"int(rint({last_idx} * home_win_prob))"
    highest_exceeded_idx = (
        f"greatest({nearest_idx} - int(home_win_prob <= {nearest_idx} / {last_idx}), 0)"
    )
    games = predictions.selectExpr(
        f"{highest_exceeded_idx} AS threshold_no", "home_win"
    )
    all_thresholds = predictions.sparkSession.range(0, num_thresholds, 1, 1).selectExpr(
        "int(id)", "NULL"
    )
    counts = (
        games.union(all_thresholds)
        .groupBy("threshold_no")
        .agg(*aliased_columns(**_OUTCOME_COUNTS))
    )
    cumulative_window = over([], ["threshold_no DESC"])
    confusion = counts.selectExpr(
        "threshold_no",
        f"""CASE threshold_no WHEN 0 THEN {-PROBABILITY_EPSILON}
                              WHEN {last_idx} THEN 1 + {PROBABILITY_EPSILON}
                              ELSE threshold_no / {last_idx} END AS threshold""",
        f"sum(wins) {cumulative_window} AS true_pos",
        f"sum(losses) {cumulative_window} AS false_pos",
        f"sum(wins) OVER () - sum(wins) {cumulative_window} AS false_neg",
        f"sum(losses) OVER () - sum(losses) {cumulative_window} AS true_neg",
    )
    return confusion.selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_neg) AS true_pos_rate",
        "try_divide(false_pos, false_pos + true_neg) AS false_pos_rate",
    )


def calibration(
    predictions: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute predicted and observed win rates per bin and expected calibration error per group."""
    bin_no = F.expr(f"int(least(floor({bins} * home_win_prob), {bins - 1})) AS bin_no")
    rates = predictions.groupBy(*keys, bin_no).agg(
        *aliased_columns(
            games="count(*)",
            mean_prob="avg(home_win_prob)",
            home_win_rate="avg(home_win)",
        )
    )
    gaps = rates.selectExpr("*", "home_win_rate - mean_prob AS gap")
    return gaps.selectExpr(
        "*",
        f"sum(games * abs(gap)) {over(keys)} / sum(games) {over(keys)} AS calibration_error",
    )


def auc_interval(
    predictions: DataFrame,
    confidence_level: float = 0.95,
    num_resamples: int = 2000,
    seed: int = 0,
    pooled_pair_fraction: float = 0.001,
) -> DataFrame:
    """Compute the exact AUC over all games, with a percentile bootstrap confidence interval.

    Sampling games with replacement only changes the win and loss counts per score, so resamples are
    multinomial draws on those counts and never rescan the games. Adjacent scores are pooled into
    equal-frequency bins, within which pairs keep their observed order. Within-bin pairs make up
    about ``pooled_pair_fraction`` of all pairs, which bounds the error of a resample's AUC.
    """
    if not 0 < pooled_pair_fraction <= 1:
        raise ValueError("The share of pooled pairs must be above 0 and at most 1")
    score_counts, game_count = checkpoint_with_metric(
        count_outcomes_by_score(predictions, [], "home_win_prob"),
        "nvl(sum(wins + losses), 0)",
    )
    bin_size = max(1, math.floor(pooled_pair_fraction * game_count))
    bin_no = F.expr(f"(wins_below + losses_below) DIV {bin_size} AS band")
    bin_counts = score_counts.groupBy(bin_no).agg(
        *aliased_columns(
            wins="sum(wins)",
            losses="sum(losses)",
            ordered_pairs="sum(wins * (losses_below + losses / 2))",
        )
    )
    summary = bin_counts.agg(
        *aliased_columns(
            auc="try_divide(sum(ordered_pairs), double(sum(wins)) * sum(losses))",
            bands="sort_array(collect_list(struct(band, wins, losses, ordered_pairs)))",
        )
    )

    @F.arrow_udf("array<double>")
    def compute_interval(histograms: pa.Array) -> pa.Array:
        bounds = [
            _bootstrap_interval(histogram.values, confidence_level, num_resamples, seed)
            for histogram in histograms
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    return summary.withColumn("ends", compute_interval("bands")).selectExpr(
        f"{game_count}L AS games", "auc", "ends[0] AS auc_low", "ends[1] AS auc_high"
    )


def _bootstrap_interval(
    bin_counts: pa.StructArray, confidence_level: float, num_resamples: int, seed: int
) -> list[float] | None:
    wins, losses, concordant_pairs = (
        bin_counts.field(name).to_numpy().astype(float)
        for name in ("wins", "losses", "ordered_pairs")
    )
    if not (wins.any() and losses.any()):
        return None
    within_bin_concordant = concordant_pairs - wins * (losses.cumsum() - losses)
    within_bin_auc = within_bin_concordant / np.maximum(wins * losses, 1)

    counts = np.r_[wins, losses]
    draws = np.random.default_rng(seed).multinomial(
        counts.sum(), counts / counts.sum(), num_resamples
    )
    wins, losses = np.split(draws.astype(float), 2, axis=1)
    resampled_concordant = (
        wins * (losses.cumsum(axis=1) - (1 - within_bin_auc) * losses)
    ).sum(axis=1)
    total_pairs = wins.sum(axis=1) * losses.sum(axis=1)
    tail_prob = (1 - confidence_level) / 2
    return np.quantile(
        resampled_concordant[total_pairs > 0] / total_pairs[total_pairs > 0],
        [tail_prob, 1 - tail_prob],
    ).tolist()
