"""Linear models over named feature columns, and ridge regression for the winning margin."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.schemas import FEATURES
from chalkline.sources.tables import literal_table

WEIGHT_SCHEMA = {"feature": "string", "weight": "double"}


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature. The intercept is None if no model could be fitted."""

    intercept: float | None
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        if self.intercept is None:
            return F.expr("double(NULL)")
        terms = (f"{weight!r}D * {name}" for name, weight in self.weights.items())
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return an ``intercept`` row followed by one row per feature weight."""
        weights = {"intercept": self.intercept, **self.weights}
        records = [dict(zip(WEIGHT_SCHEMA, entry)) for entry in weights.items()]
        return literal_table(spark, records, WEIGHT_SCHEMA)


def fit_margin(train_df: DataFrame, features: Sequence[str] = FEATURES) -> LinearModel:
    """Fit non-null ``home_margin`` by ridge regression: summed squared error plus squared weights."""
    labelled_df = train_df.filter("home_margin IS NOT NULL")
    num_games, label_stddev = labelled_df.agg(
        *aliased_columns(games="count(*)", spread="stddev_pop(home_margin)")
    ).first()
    if num_games == 0:
        return LinearModel(None, {})
    # MLlib minimises the mean error and divides the penalty by the label's standard deviation.
    estimator = LinearRegression(
        regParam=label_stddev / num_games, standardization=False, solver="normal"
    )
    feature_vector = array_to_vector(F.array(*features))
    model = estimator.fit(
        labelled_df.select(
            *aliased_columns(features=feature_vector, label="home_margin")
        )
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def with_market_inputs(
    games: DataFrame, defense_features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add linear model features derived from ``market_prob`` and both teams' defensive form.

    The market probability is encoded as log odds and defensive stats as differences; nulls become 0.
    Market prices already reflect the base features, so each feature gets an interaction term that
    applies only to priced games. Returns the games and the names of all features.
    """
    defense_diffs = {
        f"{name}_diff": f"nvl(away_{name} - home_{name}, 0)"
        for name in defense_features
    }
    market_features = {
        "is_priced": "double(market_prob IS NOT NULL)",
        "market_log_odds": "nvl(ln(try_divide(market_prob, 1 - market_prob)), 0)",
        **{
            f"priced_{name}": f"IF(market_prob IS NULL, 0, {name})" for name in FEATURES
        },
    }
    return games.select("*", *aliased_columns(**defense_diffs, **market_features)), [
        *FEATURES,
        *defense_diffs,
        *market_features,
    ]
