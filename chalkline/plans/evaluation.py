"""Jobs that evaluate the saved model and its features on historical games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.models import diagnostics
from chalkline.models.scaler import apply_scaler, fit_scaler
from chalkline.operators import metrics, serving
from chalkline.operators.splits import IS_TEST, IS_TRAINING
from chalkline.plans.dataset import Dataset
from chalkline.schemas import DIFFERENCES, both_sides


def score_past_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities for every historical game with the saved model."""
    scored = Dataset(spark, data_dir).scored_matrix
    return scored.select(
        "game_id", "league_id", "split", "home_win", *both_sides("win_prob")
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, AUC and accuracy for each chronological split."""
    return metrics.classification_metrics(
        Dataset(spark, data_dir).scored_matrix, ["split"]
    )


def holdout_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set confusion counts at 200 thresholds, for threshold selection."""
    return metrics.roc_curve(Dataset(spark, data_dir).scored_matrix.filter(IS_TEST))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed home win rates per split and 0.1-wide probability bin."""
    return metrics.calibration(Dataset(spark, data_dir).scored_matrix, ["split"])


def auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact test AUC with a 95% bootstrap confidence interval."""
    return metrics.auc_interval(Dataset(spark, data_dir).scored_matrix.filter(IS_TEST))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by its effect on test loss."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.feature_importance(
        dataset.matrix.filter(IS_TEST), dataset.network
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test periods."""
    matrix = Dataset(spark, data_dir).matrix
    return diagnostics.feature_drift(
        apply_scaler(matrix, fit_scaler(matrix.filter(IS_TRAINING)))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the stored difference features with each other and with the home margin."""
    return diagnostics.correlations(
        Dataset(spark, data_dir).features, [*DIFFERENCES, "home_margin"]
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between reconstructed serving features and the training features."""
    return serving.train_serve_skew(Dataset(spark, data_dir).history)
