"""MLlib gradient-boosted trees, used as a challenger model to the network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.schemas import FEATURES


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    num_trees: int = 20,
    max_depth: int = 2,
    seed: int = 0,
) -> PipelineModel:
    """Fit shallow boosted trees on ``home_win``; game results are too noisy for deep trees."""
    classifier = GBTClassifier(
        labelCol="home_win",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.15,
        seed=seed,
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        classifier,
    ]
    # Split points come from a sample, so partition and sort by game id to make it deterministic.
    partitioned_df = train_df.repartition("game_id").sortWithinPartitions("game_id")
    return Pipeline(stages=stages).fit(partitioned_df.select(*features, "home_win"))


def score_pipeline(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Add ``home_win_prob`` from an MLlib classifier."""
    home_win_prob = vector_to_array(F.col("probability"))[1].alias("home_win_prob")
    return model.transform(games).select(*games.columns, home_win_prob)
