"""Model promotion and rollback. A challenger must significantly outperform the current model."""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.scoring import cross_entropy
from chalkline.functions.values import FLOAT_TOLERANCE, aliased_columns
from chalkline.models.network import (
    CURRENT_MODEL,
    Network,
    dense_forward,
    load_network,
    network_to_df,
    iter_named_networks,
    get_network,
)
from chalkline.operators.metrics import classification_metrics
from chalkline.runtime import checkpoint
from chalkline.schemas import to_ddl
from chalkline.sources.folders import Version, VersionedFolder

# A challenger passes if its mean gain exceeds this many standard errors.
STANDARD_ERRORS = 2

DECISION_SCHEMA = {
    "model_name": "string",
    "games": "bigint",
    "log_loss": "double",
    "auc": "double",
    "mean_gain": "double",
    "gain_error": "double",
    "passes": "boolean",
    "serving": "boolean",
}

# Spark ignores paths that start with an underscore, so the version folder still loads as a model.
_DECISION_FOLDER = "_decision"


def evaluate_challengers(
    games: DataFrame, models: DataFrame, per_pass: int = 32
) -> DataFrame:
    """Return each saved model's metrics on the games, with ``passes`` and ``serving`` flags.

    A game's gain is its log loss under the current model minus that under the challenger. Pairing
    the losses by game cancels noise common to both models. The passing model with the lowest loss
    is selected for serving, with ties broken by name; if none passes, the current model is kept.
    Networks are scored in batches, so a task receives at most ``per_pass`` of them.
    """
    baseline_loss = cross_entropy(dense_forward(get_network(models)), "home_win")
    games = checkpoint(games.withColumn("current_loss", baseline_loss))
    batch_metrics = [
        _compute_model_metrics(games, dict(batch))
        for batch in batched(iter_named_networks(models), per_pass)
    ]
    combined_metrics = reduce(DataFrame.union, batch_metrics)
    metrics = models.select("model_name").join(combined_metrics, "model_name", "left")
    is_significant = f"(mean_gain > {STANDARD_ERRORS} * gain_error + {FLOAT_TOLERANCE}) IS TRUE AS passes"
    evaluated = checkpoint(metrics.fillna(0, ["games"]).selectExpr("*", is_significant))
    best = evaluated.filter("passes").sort(F.round("log_loss", 9), "model_name").first()
    is_serving = F.col("model_name") == (best.model_name if best else CURRENT_MODEL)
    return evaluated.withColumn("serving", is_serving).select(*DECISION_SCHEMA)


class ServingModel:
    """The serving model, stored at a stable path that ``load_network`` can read.

    Each release atomically publishes a new folder version containing the scaler, the network and
    the release decision. Earlier versions are retained for rollback.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def history(self) -> list[Version]:
        """Return all releases, oldest first."""
        return self._folder.versions()

    def decision(self, label: str) -> DataFrame | None:
        """Return the decision recorded for the labelled release, or None if no such release exists."""
        if release := self._folder.find(label):
            path_glob = f"{release.path}/{_DECISION_FOLDER}/*.parquet"
            return self._spark.read.schema(to_ddl(DECISION_SCHEMA)).parquet(path_glob)
        return None

    def release(
        self, network: Network, label: str, decision: DataFrame | None = None
    ) -> None:
        """Publish the network as the serving model."""
        with self._folder.publish(label) as staging_path:
            network_to_df(self._spark, network).write.parquet(staging_path)
            if decision is not None:
                decision.write.parquet(f"{staging_path}/{_DECISION_FOLDER}")

    def restore(self, version_number: int | None = None) -> None:
        """Roll back by republishing an earlier version's model, by default the previous one."""
        candidates = [
            version
            for version in self.history()[:-1]
            if version_number in (None, version.number)
        ]
        if not candidates:
            raise LookupError(f"{self._folder.path} has no such earlier version")
        self.release(
            load_network(self._spark, candidates[-1].path),
            f"restored-{candidates[-1].number}",
        )


def _compute_model_metrics(games: DataFrame, networks: dict[str, Network]) -> DataFrame:
    predictions = (
        F.struct(
            *aliased_columns(
                model_name=F.lit(name), home_win_prob=dense_forward(network)
            )
        )
        for name, network in networks.items()
    )
    scored = checkpoint(
        games.select("home_win", "current_loss", F.inline(F.array(*predictions)))
    )
    gain = F.col("current_loss") - cross_entropy("home_win_prob", "home_win")
    gain_stats = scored.groupBy("model_name").agg(
        *aliased_columns(
            mean_gain=F.avg(gain),
            gain_error=F.stddev_samp(gain) / F.sqrt(F.count(gain)),
        )
    )
    return classification_metrics(scored, ["model_name"]).join(gain_stats, "model_name")
