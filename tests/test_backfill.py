"""Test the backfill against a point-in-time recomputation of each weekly run."""

import random
import re
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from chalkline.models.network import predict_probabilities
from chalkline.operators import backfill, skew
from chalkline.operators.features import build_pregame_team_features
from chalkline.operators.games import box_scores
from chalkline.plans.dataset import Dataset
from chalkline.plans.upcoming import backfill_weekly_predictions
from chalkline.schemas import SIDES
from chalkline.sources.archive import RunArchive
from tests.builders import make_df, make_play, table
from tests.odd_tables import write_input
from tests.support import assert_same_rows, expected_result, rows

WEDNESDAY = datetime(2024, 12, 25, 12, tzinfo=UTC)
WEEK = timedelta(weeks=1)
MOMENT = timedelta(microseconds=1)
TIMESTAMP_COLUMNS = {
    "plays": "published_at",
    "play_revisions": "revised_at",
    "odds_events": "fetched_at",
}
DEFAULT_PROFILE = {"games": 0, "elo": 1500, "days_rest": 7}
PROFILE_COLUMNS = (
    "form_epa form_success form_turnovers elo form_ewma_3 form_ewma_7 days_rest".split()
)


@pytest.fixture(scope="module")
def data_dir(odd_dir, tmp_path_factory):
    """Write edge-case tables with rows arriving at, and just after, one season's run cutoffs."""
    output_dir = tmp_path_factory.mktemp("arrivals")
    rng = random.Random(1)
    boundary_times = [
        WEDNESDAY + weeks * WEEK + delay * MOMENT
        for weeks in (-1, 0, 1)
        for delay in (0, 1)
    ]
    for name in (*TIMESTAMP_COLUMNS, "teams", "saved_models"):
        records = pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        for record in records:
            if name == "play_revisions":
                record["revised_at"] = boundary_times[
                    record["revision_id"] % len(boundary_times)
                ]
            if name == "odds_events" and record["snapshot_id"] % 5 == 0:
                rng.seed(record["snapshot_id"])
                record["fetched_at"], record["commence_time"] = sorted(
                    rng.sample(boundary_times, 2)
                )
                record["commence_time"] += rng.choice([0, 0, 2]) * WEEK
        write_input(output_dir, name, records)
    return str(output_dir)


def get_upcoming_snapshots(snapshots, run_at):
    sorted_snapshots = sorted(
        snapshots, key=lambda row: (row["fetched_at"], row["snapshot_id"])
    )
    latest_by_event = {
        row["event_id"]: row for row in sorted_snapshots if row["fetched_at"] <= run_at
    }
    return [row for row in latest_by_event.values() if row["commence_time"] > run_at]


def recompute_predictions(data_dir, work_dir, run_at, events, network):
    for name in ("plays", "play_revisions"):
        full_table = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            full_table.filter(pc.field(TIMESTAMP_COLUMNS[name]) <= run_at),
            work_dir / f"{name}.parquet",
        )
    write_input(
        work_dir,
        "plays",
        expected_result("merge_play_revisions", str(work_dir)).to_pylist(),
    )
    profiles = expected_result("team_serving_profiles", str(work_dir)).to_pylist()
    profiles = {(row["league_id"], row["team"]): row for row in profiles}
    for event in events:
        team_keys = ((event["league_id"], event[f"{side}_team_abbr"]) for side in SIDES)
        home, away = (profiles.get(key, DEFAULT_PROFILE) for key in team_keys)
        feature_pairs = [
            (home.get(name, 0), away.get(name, 0)) for name in PROFILE_COLUMNS
        ]
        features = [
            0.0 if None in pair else float(pair[0] - pair[1]) for pair in feature_pairs
        ]
        features[2] *= -1
        (home_win_prob,) = predict_probabilities(network, np.array([features])).tolist()
        row = event | {
            "run_at": run_at,
            "elo_diff": features[3],
            "home_win_prob": home_win_prob,
        }
        for side, profile, win_prob in zip(
            SIDES, (home, away), (home_win_prob, 1 - home_win_prob)
        ):
            implied_prob = event[f"{side}_implied_prob"]
            row |= {
                f"{side}_games": profile["games"],
                f"{side}_edge": implied_prob and win_prob - implied_prob,
            }
        yield row


def test_backfill_matches_recomputation_and_rerun_overwrites_only_target_run(
    spark, data_dir, tmp_path
):
    actual = backfill_weekly_predictions(spark, data_dir, f"{tmp_path}/out").toArrow()
    snapshots = expected_result("flatten_odds_archive", data_dir).to_pylist()
    network = Dataset(spark, data_dir).network
    max_fetched_at = max(row["fetched_at"] for row in snapshots)
    expected, run_at = [], WEDNESDAY - 60 * WEEK
    while run_at < max_fetched_at + WEEK:
        if events := get_upcoming_snapshots(snapshots, run_at):
            expected += recompute_predictions(
                data_dir, tmp_path, run_at, events, network
            )
        run_at += WEEK
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))
    assert len({row["run_at"] for row in expected}) > 4

    run_date = WEDNESDAY.date()
    rerun_df = backfill_weekly_predictions(
        spark, data_dir, f"{tmp_path}/out", run_date, run_date
    )
    assert_same_rows(rerun_df, actual)
    rewritten_files = [path for path in rerun_df.inputFiles() if "/v000002-" in path]
    assert spark.read.parquet(*rewritten_files).toArrow()[
        "run_at"
    ].unique().to_pylist() == [WEDNESDAY]


def test_revision_takes_precedence_over_later_published_play(spark):
    plays = [
        make_play(play_id=n, published_at=WEDNESDAY + n * WEEK, epa=0.0)
        for n in (0, 0, 3)
    ]
    changes = [(0, 1, 1.0), (0, 1, 2.0), (0, 2, None), (0, 4, 3.0), (3, 1, 4.0)]
    revisions = [
        make_play(
            play_id=n,
            revision_id=i,
            revised_at=WEDNESDAY + w * WEEK,
            epa=epa,
            is_deleted=not epa,
        )
        for i, (n, w, epa) in enumerate(changes)
    ]
    versions_df = backfill.build_play_versions(
        table(spark, "plays", plays), table(spark, "play_revisions", revisions)
    )
    (first_run,), end_sentinel = (
        backfill.runs_between(date(2024, 12, 19), date(2024, 12, 31)),
        10**8,
    )
    assert rows(versions_df, "play_id", "from_run", "to_run", "epa") == [
        (0, first_run, first_run + 1, 0.0),
        (0, first_run + 1, first_run + 2, 2.0),
        (0, first_run + 4, end_sentinel, 3.0),
        (3, first_run + 1, end_sentinel, 4.0),
    ]


def test_rerun_without_rows_clears_archived_run(spark, tmp_path):
    archive = RunArchive(spark, str(tmp_path), {"value": "string"})
    schema = "run_no int, value string"
    assert rows(archive.read()) == []
    archive.replace(
        make_df(spark, schema, [(-1, "a"), (2, "b"), (3, "c")]), backfill.ALL_RUNS
    )
    archive.replace(make_df(spark, schema, [(-1, "A"), (3, "outside")]), range(-1, 3))
    assert rows(archive.read()) == [("A",), ("c",)]
    archive.replace(make_df(spark, schema, []), backfill.ALL_RUNS)
    assert rows(archive.read()) == []


def test_plays_are_shuffled_once_and_colocated_by_game(
    spark, configure, capsys, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_BYTES", 1 << 13)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    plays = table(
        spark, "plays", [make_play(play_id=n // 2) for n in range(200)]
    ).repartition(2)
    deletion = make_play(
        play_id=3, revision_id=1, revised_at=WEDNESDAY, is_deleted=True
    )
    versions_df = backfill.build_play_versions(
        plays, table(spark, "play_revisions", [deletion])
    )
    partition_counts = (
        versions_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert rows(partition_counts, "count") == [(100,)]
    versions_df.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Exchange hashpartitioning\(game_id#\d+, _block", plan)) == 2


def test_large_history_uses_more_partitions_than_session_default(spark, monkeypatch):
    plays = [
        make_play(game_id=f"g{n}", league_id=n % 20, home_score=n % 30, epa=n / 7)
        for n in range(100)
    ]
    games = box_scores(table(spark, "plays", plays))
    expected = build_pregame_team_features(games).toArrow()
    monkeypatch.setattr(skew, "TASK_BYTES", 2500)
    features_df = build_pregame_team_features(games)
    assert features_df.rdd.getNumPartitions() > 8
    assert_same_rows(features_df, expected)
