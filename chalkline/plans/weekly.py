"""Weekly pipeline: export plays, train the model, predict upcoming games and publish the report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.models.network import load_network
from chalkline.operators import fixtures
from chalkline.plans.dataset import Dataset
from chalkline.plans.ingestion import MODEL_SEASONS, export_plays
from chalkline.plans.modelling import train_win_model
from chalkline.plans.stages import Stage, run_stages
from chalkline.plans.upcoming import predict_from_store, publish_report
from chalkline.runtime import resolve_output_folder
from chalkline.schemas import FEATURES, PREDICTIONS, both_sides
from chalkline.sources import odds_feed, site, stores
from chalkline.sources.folders import make_run_label
from chalkline.sources.tables import compute_files_checksum


def weekly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = MODEL_SEASONS,
    run_id: str = "run",
    plays_csv: str | None = None,
    odds_json: str | None = None,
    teams_csv: str | None = None,
) -> DataFrame:
    """Run all four stages in order, and return the predictions with US odds.

    Stages exchange data only through published files, and the first error aborts the run. Every
    output is labelled with ``run_id`` and a digest of its seasons and input files. A run starts at
    the first stage whose outputs have a different label. An interrupted run can therefore resume
    at any time, new odds are scored without retraining, and a new ``run_id`` rebuilds everything.

    ``plays_csv`` (a wide play-by-play CSV), ``odds_json`` (a saved odds feed response) and
    ``teams_csv`` (a CSV of ``team_name`` and ``team``) each override their table in ``data_dir``.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def export(label: str) -> None:
        plays_df = stores.read_plays_csv(spark, plays_csv) if plays_csv else data.plays
        export_plays(
            plays_df.filter(plays_df["season"].isin(list(seasons))),
            f"{folder}/plays_csv",
            label,
        )

    def build(label: str) -> None:
        plays_df = stores.read_plays_csv(
            spark, f"{folder}/plays_csv", plain_integers=True
        )
        train_win_model(plays_df, folder, label)

    def predict(label: str) -> None:
        teams_df = stores.read_teams_csv(spark, teams_csv) if teams_csv else data.teams
        if odds_json:
            listings_df = fixtures.flatten_odds(odds_feed.read_odds(spark, odds_json))
        else:
            listings_df = odds_feed.get_accepted_listings(data.listings)
        upcoming_df = fixtures.upcoming_fixtures(listings_df, teams_df)
        network = load_network(spark, f"{folder}/model")
        predictions_df = predict_from_store(upcoming_df, f"{folder}/features", network)
        output_df = predictions_df.select(*PREDICTIONS, *FEATURES)
        stores.write_predictions(output_df, f"{folder}/predictions", label)

    def report(label: str) -> None:
        publish_report(spark, folder, label)

    def get_checksum(table: str, path: str | None) -> int | None:
        return compute_files_checksum(spark, path or f"{data_dir}/{table}.parquet")

    training_run_label = make_run_label(
        run_id, sorted(set(seasons)), get_checksum("plays", plays_csv)
    )
    feed_checksums = get_checksum("odds_responses", odds_json), get_checksum(
        "teams", teams_csv
    )
    scoring_run_label = make_run_label(run_id, training_run_label, feed_checksums)
    stages = (
        Stage(export, training_run_label, ["plays_csv"]),
        Stage(
            build,
            training_run_label,
            ["features", "learning_curve", "model", "metrics"],
        ),
        Stage(predict, scoring_run_label, ["predictions"]),
        Stage(report, scoring_run_label, [f"site/{site.PUBLICATIONS}"]),
    )
    run_stages(spark, folder, stages)

    return fixtures.with_us_odds(
        stores.read_predictions(spark, f"{folder}/predictions")
    ).select(
        "event_id",
        "league_id",
        *both_sides("team", "us_odds"),
        "elo_diff",
        *both_sides("win_prob", "edge"),
    )
