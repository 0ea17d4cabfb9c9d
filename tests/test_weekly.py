"""End-to-end tests for the weekly pipeline, from plays and odds to the published report."""

import json
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from chalkline import cli
from chalkline.operators.games import box_scores
from chalkline.plans import weekly
from chalkline.plans.ingestion import export_plays
from chalkline.plans.weekly import weekly_run
from chalkline.schemas import GAME_RESULTS
from chalkline.sources import odds_feed, stores
from tests.builders import make_bookmaker, make_play, table
from tests.odd_tables import write_input
from tests.support import (
    assert_same_rows,
    expected_result,
    count_publications,
    rows,
    run_sql,
)

BUILD_OUTPUTS = ["plays_csv", "features", "learning_curve", "model", "metrics"]
SERVING_OUTPUTS = ["predictions", "site"]
MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"


def test_failed_run_resumes_and_skips_completed_stages(spark, sample_dir, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for name in ("plays", "teams", "saved_models"):
        shutil.copyfile(
            Path(sample_dir, f"{name}.parquet"), input_dir / f"{name}.parquet"
        )
    write_input(input_dir, "odds_responses", [])
    with pytest.raises(odds_feed.EmptyFeedError):
        weekly_run(spark, str(input_dir), str(output_dir))
    assert count_publications(output_dir) == Counter(BUILD_OUTPUTS)

    shutil.copyfile(
        Path(sample_dir, "odds_responses.parquet"), input_dir / "odds_responses.parquet"
    )
    result_df = weekly_run(spark, str(input_dir), str(output_dir))
    assert count_publications(output_dir) == Counter(BUILD_OUTPUTS + SERVING_OUTPUTS)

    pq.write_table(
        expected_result("load_seasons", sample_dir), input_dir / "plays.parquet"
    )
    report_columns = [
        "event_id",
        "league_id",
        "home_team",
        "away_team",
        "home_us_odds",
        "away_us_odds",
    ]
    assert_same_rows(
        result_df.select(report_columns),
        expected_result("edge_report", str(input_dir)).select(report_columns),
    )
    rating_columns = ["event_id", "elo_diff"]
    assert_same_rows(
        result_df.select(rating_columns),
        expected_result("matchup_features", str(input_dir)).select(rating_columns),
    )
    games_pdf = result_df.toPandas().merge(
        expected_result("ingest_odds_feed", sample_dir).to_pandas()
    )
    assert games_pdf.home_win_prob.rank().corr(games_pdf.elo_diff.rank()) > 0.6
    expected_edges = (
        1
        - games_pdf.home_win_prob
        - 1 / games_pdf.away_decimal_odds.where(games_pdf.away_decimal_odds > 0)
    )
    assert list(games_pdf.away_edge) == pytest.approx(list(expected_edges), nan_ok=True)
    assert len(list(output_dir.glob("site/*.html"))) == games_pdf.league_id.nunique()


def test_rerun_recomputes_only_stages_with_changed_inputs_or_arguments(
    spark, odd_dir, tmp_path
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    responses = pq.read_table(input_dir / "odds_responses.parquet")

    def run_and_count(**kwargs):
        return weekly_run(spark, str(input_dir), str(output_dir), **kwargs).count()

    pq.write_table(
        responses.filter(pc.field("league_id") == 1),
        input_dir / "odds_responses.parquet",
    )
    assert (
        run_and_count()
        == run_and_count()
        == len(expected_result("ingest_odds_feed", str(input_dir)))
    )
    assert count_publications(output_dir) == Counter(BUILD_OUTPUTS + SERVING_OUTPUTS)

    pq.write_table(responses, input_dir / "odds_responses.parquet")
    assert run_and_count() == len(expected_result("ingest_odds_feed", odd_dir))
    assert count_publications(output_dir) == Counter(
        BUILD_OUTPUTS + SERVING_OUTPUTS * 2
    )

    run_and_count(seasons=[2023, 2024])
    assert rows(stores.read_features(spark, f"{output_dir}/features"), "season")[
        -1
    ] == (2024,)
    run_and_count(seasons=[2023, 2024], run_id="again")
    assert count_publications(output_dir) == Counter(
        BUILD_OUTPUTS * 3 + SERVING_OUTPUTS * 4
    )


def test_runs_single_league_from_wide_csv_and_single_feed_response(
    spark, odd_dir, tmp_path
):
    plays = run_sql(
        "SELECT 'x' AS weather, * EXCLUDE (league_id) FROM plays WHERE league_id = 1",
        odd_dir,
    )
    plays.to_pandas().iloc[:, ::-1].drop(columns="play_text").to_csv(
        tmp_path / "plays.csv", index=False, na_rep="NA"
    )
    event = {
        "id": "e",
        "home_team": "Town As",
        "away_team": "Town Bs",
        "bookmakers": [make_bookmaker("b", ("Town As", 1.25))],
    }
    (tmp_path / "odds.json").write_text(json.dumps([event]))
    (tmp_path / "teams.csv").write_text("team_name,team\nTown As,A\nTown Bs,B\n")

    input_paths = {
        path.name.replace(".", "_"): str(path) for path in tmp_path.iterdir()
    }
    predictions_df = weekly_run(
        spark, str(tmp_path), str(tmp_path), range(2023, 2026), **input_paths
    )
    features_df = stores.read_features(spark, f"{tmp_path}/features")
    expected = expected_result("game_features", odd_dir)
    assert_same_rows(
        features_df.drop("league_id"),
        expected.filter(pc.field("league_id") == 1).drop("league_id"),
    )
    assert rows(predictions_df, "event_id", "home_us_odds", "away_edge") == [
        ("e", "-400", None)
    ]
    assert predictions_df.first().elo_diff != 0


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["list"])
    assert "weekly_run" in capsys.readouterr().out
    cli.main(["run", "game_results", "--data", odd_dir, "--output", str(tmp_path)])
    stored_df = stores.read_stored(
        spark, f"{tmp_path}/results/game_results", GAME_RESULTS
    )
    assert_same_rows(stored_df, expected_result("game_results", odd_dir))
    for invalid_args in (["no_such_job"], ["game_results", "--seasons", "2024"]):
        with pytest.raises(SystemExit):
            cli.main(["run", *invalid_args, "--data", odd_dir])


def test_build_scans_large_export_once_with_column_pruning(
    spark, tmp_path, configure, monkeypatch, capsys
):
    plays = [make_play(play_id=n, play_text="two\nlines") for n in range(2000)]
    for name, records in {"plays": plays, "odds_responses": [], "teams": []}.items():
        write_input(tmp_path, name, records)
    configure("spark.sql.files.maxPartitionBytes", "64k")

    def stop_before_training(exported_df, folder, label):
        assert rows(exported_df, "play_id", "play_text") == [
            (n, "two\nlines") for n in range(2000)
        ]
        box_scores(exported_df).explain()
        raise InterruptedError

    monkeypatch.setattr(weekly, "train_win_model", stop_before_training)
    with pytest.raises(InterruptedError):
        weekly_run(spark, str(tmp_path), f"{tmp_path}/out")
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan csv") == 1
        and "MapInArrow" not in plan
        and "play_text" not in plan
    )


def test_build_reads_exported_integer_columns_directly_as_integers(
    spark, tmp_path, monkeypatch, capsys
):
    integer_fields = {"league_id": 2**63 - 1, "home_score": -(2**31), "passer_id": None}
    for name, records in {
        "plays": [make_play(**integer_fields)],
        "odds_responses": [],
        "teams": [],
    }.items():
        write_input(tmp_path, name, records)

    def stop_before_training(exported_df, folder, label):
        assert rows(exported_df, *integer_fields) == [tuple(integer_fields.values())]
        exported_df.select(*integer_fields).explain()
        raise InterruptedError

    monkeypatch.setattr(weekly, "train_win_model", stop_before_training)
    with pytest.raises(InterruptedError):
        weekly_run(spark, str(tmp_path), f"{tmp_path}/out")
    assert (
        "struct<league_id:bigint,home_score:int,passer_id:bigint>"
        in capsys.readouterr().out
    )


def test_export_uses_multiple_tasks_per_core_unless_min_partitions_is_set(
    spark, tmp_path, configure
):
    num_files = 3 * spark.sparkContext.defaultParallelism
    records = [make_play(play_id=n) for n in range(num_files)]
    table(spark, "plays", records).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/in"
    )
    plays_df = spark.read.parquet(f"{tmp_path}/in")

    export_plays(plays_df, f"{tmp_path}/short")
    assert len(list(tmp_path.glob("short/*/*.csv"))) == num_files
    assert rows(stores.read_plays_csv(spark, f"{tmp_path}/short")) == rows(plays_df)
    assert spark.conf.get(MIN_PARTITIONS_CONFIG_KEY, None) is None

    configure(MIN_PARTITIONS_CONFIG_KEY, 1)
    export_plays(plays_df, f"{tmp_path}/long")
    assert len(list(tmp_path.glob("long/*/*.csv"))) < num_files
    assert spark.conf.get(MIN_PARTITIONS_CONFIG_KEY) == "1"
