"""Feature scaling with the population standard deviation; MLlib's scaler uses the sample one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.values import FLOAT_TOLERANCE, aliased_columns
from chalkline.schemas import FEATURES
from chalkline.sources.tables import literal_table

SCALER_SCHEMA = {
    "position": "int",
    "feature": "string",
    "mean": "double",
    "deviation": "double",
}


@dataclass(frozen=True)
class Scaler:
    """Each feature's mean and scale, in model order. The means are None if fitted on empty data."""

    features: Sequence[str]
    means: Sequence[float | None]
    scales: Sequence[float]


def fit_scaler(train_df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Compute each feature's mean and standard deviation; constant features get a scale of 1."""
    means, stddevs = train_df.agg(
        *aliased_columns(
            means=f"array({', '.join(f'avg({name})' for name in features)})",
            deviations=f"array({', '.join(f'stddev_pop({name})' for name in features)})",
        )
    ).first()
    return Scaler(
        tuple(features),
        means,
        [std if std and std >= FLOAT_TOLERANCE else 1.0 for std in stddevs],
    )


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each feature with its z-score."""
    z_scores = {
        name: F.expr(
            "double(NULL)" if mean is None else f"({name} - {mean!r}D) / {scale!r}D"
        )
        for name, mean, scale in zip(scaler.features, scaler.means, scaler.scales)
    }
    return df.withColumns(z_scores)


def scaler_to_df(spark: SparkSession, scaler: Scaler) -> DataFrame:
    """Return the scaler's statistics as one row per feature."""
    statistics = enumerate(zip(scaler.features, scaler.means, scaler.scales), start=1)
    records = [
        dict(zip(SCALER_SCHEMA, (position, *values))) for position, values in statistics
    ]
    return literal_table(spark, records, SCALER_SCHEMA)
