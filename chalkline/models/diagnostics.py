"""Model diagnostics: feature importance, drift, correlation and ensemble disagreement."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.scoring import cross_entropy
from chalkline.functions.values import FLOAT_TOLERANCE, aliased_columns
from chalkline.models.network import Network, dense_forward
from chalkline.operators.splits import IS_TEST
from chalkline.runtime import checkpoint
from chalkline.schemas import FEATURES
from chalkline.sources.tables import literal_table

# Bin edges, as z-scores, for the population stability index (PSI).
DRIFT_BIN_EDGES = (-2, -1, -0.5, 0.5, 1, 2)

_PAIRS_SCHEMA = {"pair_no": "int", "first_name": "string", "second_name": "string"}


def feature_importance(games: DataFrame, network: Network) -> DataFrame:
    """Measure how loss and probabilities change when each feature is mean-ablated, in one scan."""
    features = network.scaler.features
    ablations = {
        f"without_{ablated}": dense_forward(
            network, [F.lit(mean) if name == ablated else name for name in features]
        )
        for ablated, mean in zip(features, network.scaler.means)
    }
    scored = games.select(
        "home_win", *aliased_columns(base=dense_forward(network), **ablations)
    )
    melted = _melt(scored, ["home_win", "base"], dict(zip(features, ablations)))
    losses = melted.groupBy("feature").agg(
        *aliased_columns(
            base_loss=F.avg(cross_entropy("base", "home_win")),
            ablated_loss=F.avg(cross_entropy("value", "home_win")),
            mean_prob_shift="avg(abs(value - base))",
        )
    )
    return losses.selectExpr(
        "* EXCEPT (mean_prob_shift)",
        "ablated_loss - base_loss AS loss_increase",
        "mean_prob_shift",
    )


def feature_drift(scaled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each scaled feature's test mean, test standard deviation and PSI.

    Bin counts use add-one smoothing, so an empty bin does not make the PSI infinite.
    """
    bins = range(len(DRIFT_BIN_EDGES) + 1)
    binned = _melt(
        scaled.selectExpr("*", f"{IS_TEST} AS is_test"),
        ["is_test"],
        dict(zip(features, features)),
    ).selectExpr(
        "*",
        f"{' + '.join(f'int(value >= {edge})' for edge in DRIFT_BIN_EDGES)} AS bin_no",
    )

    def bin_proportions_sql(condition: str) -> str:
        total = f"count_if({condition}) + {len(bins)}"
        per_bin = (
            f"(count_if({condition} AND bin_no = {bin_no}) + 1) / ({total})"
            for bin_no in bins
        )
        return f"array({', '.join(per_bin)})"

    summary = binned.groupBy("feature").agg(
        *aliased_columns(
            has_both="bool_or(is_test) AND bool_or(NOT is_test)",
            mean="avg(value) FILTER (WHERE is_test)",
            deviation="stddev_pop(value) FILTER (WHERE is_test)",
            test=bin_proportions_sql("is_test"),
            training=bin_proportions_sql("NOT is_test"),
        )
    )
    psi_terms = "zip_with(test, training, (t, r) -> (t - r) * ln(t / r))"
    psi = f"aggregate({psi_terms}, 0D, (total, term) -> total + term)"
    return summary.selectExpr(
        "feature",
        "IF(has_both, mean, NULL) AS test_mean",
        "IF(has_both, deviation, NULL) AS test_deviation",
        f"IF(has_both, {psi}, NULL) AS stability_index",
    )


def correlations(games: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over the games where both columns are non-null."""
    pairs = list(combinations(sorted(columns), 2))
    stack_args = ", ".join(
        f"{pair_no}, double({first}), double({second})"
        for pair_no, (first, second) in enumerate(pairs)
    )
    stacked = games.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair_no, x, y)")
    moments = (
        stacked.filter("x + y IS NOT NULL")
        .groupBy("pair_no")
        .agg(
            *aliased_columns(
                games="count(*)",
                covariance="covar_pop(x, y)",
                x_spread="stddev_pop(x)",
                y_spread="stddev_pop(y)",
            )
        )
    )
    records = [
        dict(zip(_PAIRS_SCHEMA, (pair_no, *pair))) for pair_no, pair in enumerate(pairs)
    ]
    all_pairs = literal_table(games.sparkSession, records, _PAIRS_SCHEMA)
    return all_pairs.join(moments, "pair_no", "left").selectExpr(
        "first_name",
        "second_name",
        "nvl(games, 0) AS games",
        f"""IF(least(x_spread, y_spread) >= {FLOAT_TOLERANCE}, covariance / (x_spread * y_spread), NULL)
            AS correlation""",
    )


def ensemble_scores(
    events: DataFrame, networks: Iterable[Network], batch_size: int = 32
) -> DataFrame:
    """Compute each event's mean probability, range and home votes across any number of networks.

    Networks are evaluated in batches, so a task receives at most ``batch_size`` of them per pass.
    """
    aggregates = {
        "models": ("0", "models + size(probs)"),
        "prob_sum": ("0D", "aggregate(probs, prob_sum, (total, prob) -> total + prob)"),
        "min_prob": ("double(NULL)", "least(min_prob, array_min(probs))"),
        "max_prob": ("double(NULL)", "greatest(max_prob, array_max(probs))"),
        "home_votes": ("0", "home_votes + size(filter(probs, prob -> prob > 0.5))"),
    }
    scored = events.withColumns(
        {name: F.expr(initial) for name, (initial, _) in aggregates.items()}
    )
    for batch_idx, batch in enumerate(batched(networks, batch_size)):
        scored = (
            (checkpoint(scored) if batch_idx else scored)
            .withColumn("probs", F.array(*map(dense_forward, batch)))
            .withColumns(
                {name: F.expr(update) for name, (_, update) in aggregates.items()}
            )
            .drop("probs")
        )
    return scored.selectExpr(
        "event_id",
        "models",
        "try_divide(prob_sum, models) AS mean_prob",
        "min_prob",
        "max_prob",
        "home_votes",
        "min_prob < 0.5 AND max_prob > 0.5 AS disputed",
    )


def _melt(
    df: DataFrame, keep_cols: Sequence[str], value_exprs: dict[str, str]
) -> DataFrame:
    """Unpivot to one (``feature``, ``value``) row per input row and SQL expression.

    Each feature also gets one row of nulls, so it is reported even when the input is empty.
    """
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in value_exprs.items())
    melted = df.selectExpr(
        *keep_cols, f"stack({len(value_exprs)}, {stack_args}) AS (feature, value)"
    )
    records = [{"feature": name} for name in value_exprs]
    placeholders = literal_table(df.sparkSession, records, {"feature": "string"})
    return melted.unionByName(placeholders, allowMissingColumns=True)
