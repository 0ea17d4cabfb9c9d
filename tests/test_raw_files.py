"""End-to-end tests from raw files to pages, using synthetic and deliberately corrupt input."""

import html
import json
import re
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from chalkline.models.network import load_network, predict_probabilities
from chalkline.operators.games import game_results, reconcile_games
from chalkline.plans.ingestion import read_play_files
from chalkline.plans.raw_files import publish_from_raw_files
from chalkline.schemas import FEATURES, both_sides
from chalkline.sources import landing, odds_feed, play_files, stores
from chalkline.sources.folders import VersionedFolder
from tests.builders import make_bookmaker, make_play, table
from tests.odd_tables import write_input
from tests.support import (
    assert_same_rows,
    expected_result,
    count_publications,
    rows,
    run_sql,
)
from tests.test_play_files import HEADER, record

BUILD_OUTPUTS = [*landing.OUTPUTS, "features", "learning_curve", "model", "metrics"]
SERVING_OUTPUTS = ["feed_quarantine", "fixtures", "predictions", "site"]


def read_current_version(spark, folder):
    return spark.read.parquet(VersionedFolder(spark, folder).current())


def parse_home_teams(page):
    return [
        html.unescape(name) for name in re.findall("<tr><td>(.*?)<", page.read_text())
    ]


def test_raw_tables_produce_expected_features_odds_and_pages(
    spark, sample_dir, tmp_path
):
    output_dir = tmp_path / "out"
    result = publish_from_raw_files(spark, sample_dir, str(output_dir)).toArrow()

    write_input(
        tmp_path, "plays", read_play_files(spark, sample_dir).toArrow().to_pylist()
    )
    for name in ("odds_responses", "teams", "saved_models"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    for name, columns in (
        ("matchup_features", FEATURES),
        ("edge_report", both_sides("us_odds")),
    ):
        compare_cols = ["event_id", "league_id", *columns]
        assert_same_rows(
            result.select(compare_cols),
            expected_result(name, str(tmp_path)).select(compare_cols),
        )
    features = stores.read_features(spark, f"{output_dir}/features")
    assert_same_rows(features, expected_result("game_features", str(tmp_path)))

    games = result.to_pandas().merge(
        expected_result("ingest_odds_feed", sample_dir).to_pandas()
    )
    model_probs = predict_probabilities(
        load_network(spark, f"{output_dir}/model"), games[list(FEATURES)].to_numpy()
    )
    assert (
        list(games.home_win_prob) == pytest.approx(list(model_probs))
        and len(set(model_probs)) > 1
    )
    edges = model_probs - 1 / games.home_decimal_odds.where(games.home_decimal_odds > 0)
    assert list(games.home_edge) == pytest.approx(list(edges), nan_ok=True)
    for page, page_games in games.sort_values(["commence_time", "event_id"]).groupby(
        "page"
    ):
        assert page == f"{page_games.league_id.iloc[0]}_upcoming_predictions.html"
        assert list(page_games.row_no) == list(range(1, len(page_games) + 1))
        assert parse_home_teams(output_dir / "site" / page) == list(
            page_games.home_team
        )
    metrics = spark.read.csv(
        VersionedFolder(spark, output_dir / "metrics").current(), header=True
    )
    assert all(rows(metrics.where("split = 'test'"), "log_loss", "auc")[0])


def test_reruns_ingest_new_files_and_failures_preserve_pages(
    spark, odd_dir, tmp_path, configure
):
    plays_dir, odds_dir, output_dir = (
        tmp_path / name for name in ("plays", "odds/league_id=1", "out")
    )
    plays_dir.mkdir()
    odds_dir.mkdir(parents=True)
    (tmp_path / "teams.csv").write_text(
        "league_id,team_name,team\n1,As,A\n1,Bs,B\n1,Bs,B\n"
    )
    history = run_sql("SELECT * FROM plays WHERE league_id = 1", odd_dir)
    page = output_dir / "site/1_upcoming_predictions.html"
    configure("spark.sql.files.maxPartitionBytes", "16k")

    def write_plays_csv(name, predicate):
        plays_pdf = history.filter(predicate).to_pandas(integer_object_nulls=True)
        plays_pdf.to_csv(plays_dir / name, index=False, na_rep="NA")

    def write_odds_json(name, *events):
        base_event = {
            "away_team": "Bs",
            "bookmakers": [make_bookmaker("b", ("As", 1.25))],
        }
        payload = [
            base_event | {"id": event_id, "home_team": team}
            for event_id, team in events
        ]
        (odds_dir / name).write_text(json.dumps(payload))

    def run():
        paths = {
            "plays_csv": plays_dir,
            "odds_json": odds_dir.parent,
            "teams_csv": tmp_path / "teams.csv",
        }
        kwargs = {name: str(path) for name, path in paths.items()}
        result = publish_from_raw_files(spark, str(tmp_path), str(output_dir), **kwargs)
        return rows(
            result, "event_id", "league_id", "home_us_odds", "row_no", "elo_diff"
        )

    (plays_dir / "empty.csv").touch()
    (plays_dir / "other.csv").write_text("weather,wind\nrain,3\n")
    (odds_dir / "quota.json").write_text('{"message": "quota reached"}')
    with pytest.raises(play_files.NoPlaysError):
        run()
    assert count_publications(output_dir) == Counter(["play_quarantine"])

    write_plays_csv("early.csv", pc.field("season") < 2025)
    write_odds_json("monday.json", ("e1", "As"))
    (initial_row,) = run()
    assert initial_row[:4] == ("e1", 1, "-400", 1) and run() == [initial_row]
    assert count_publications(output_dir) == Counter(
        ["play_quarantine", *BUILD_OUTPUTS, *SERVING_OUTPUTS]
    )
    quarantined = rows(
        read_current_version(spark, output_dir / "play_quarantine"), "file_id", "reason"
    )
    quarantined += rows(
        read_current_version(spark, output_dir / "feed_quarantine"),
        "response_id",
        "reason",
    )
    assert [(file.rpartition("/")[2], reason[:12]) for file, reason in quarantined] == [
        ("empty.csv", "no content"),
        ("other.csv", "header lacks"),
        ("quota.json", "malformed"),
    ]

    write_odds_json("tuesday.json", ("e1", "As"), ("e0", "Strangers"))
    assert [game[:4] for game in run()] == [("e0", 1, None, 1), ("e1", 1, "-400", 2)]
    assert count_publications(output_dir) == Counter(
        ["play_quarantine", *BUILD_OUTPUTS, *SERVING_OUTPUTS * 2]
    )

    write_plays_csv("late.csv", pc.field("season") == 2025)
    assert run()[1][4] != initial_row[4]
    expected = expected_result("game_features", odd_dir).filter(
        pc.field("league_id") == 1
    )
    assert_same_rows(stores.read_features(spark, f"{output_dir}/features"), expected)

    for name in ("monday.json", "tuesday.json"):
        write_odds_json(name)
    with pytest.raises(odds_feed.EmptyFeedError):
        run()
    assert parse_home_teams(page) == ["Strangers", "As"]


@pytest.mark.parametrize("from_table", [False, True])
def test_incremental_ingestion_parses_only_new_and_changed_files(
    spark, tmp_path, monkeypatch, from_table
):
    parsed_batches = []
    original_accepted_plays = play_files.accepted_plays

    def spy_accepted_plays(validated):
        parsed_batches.append(
            [game for (game,) in rows(original_accepted_plays(validated), "game_id")]
        )
        return original_accepted_plays(validated)

    def write_and_ingest(label, **games):
        csv_texts = {
            n: game and f"{HEADER}\n{record(game_id=game)}\ncut"
            for n, game in games.items()
        }
        for name, text in csv_texts.items():
            if (
                not (path := tmp_path / "in" / name).exists()
                or path.read_text() != text
            ):
                path.write_text(text)
        if from_table:
            files = [
                {"file_id": ord(n), "league_id": 1, "csv_text": t}
                for n, t in csv_texts.items()
            ]
            landing.ingest_texts(
                table(spark, "play_files", files), str(tmp_path), label
            )
        else:
            landing.ingest_paths(spark, f"{tmp_path}/in", str(tmp_path), label)
        return [
            game
            for (game,) in rows(
                read_current_version(spark, tmp_path / landing.PLAYS), "game_id"
            )
        ]

    (tmp_path / "in").mkdir()
    monkeypatch.setattr(play_files, "accepted_plays", spy_accepted_plays)
    assert write_and_ingest("first", a="kept", b="draft", c="withdrawn") == [
        "draft",
        "kept",
        "withdrawn",
    ]
    assert write_and_ingest("second", a="kept", b="final", c="", d="new") == [
        "final",
        "kept",
        "new",
    ]
    assert parsed_batches[1] == ["final", "new"]
    assert (
        read_current_version(spark, tmp_path / landing.QUARANTINE)
        .where("record = 'cut'")
        .count()
        == 3
    )


def test_conflicting_game_attributes_resolve_to_play_with_least_time_remaining(
    spark, tmp_path
):
    plays = [
        make_play(game_seconds_remaining=900, season=2023, home_team="Z"),
        make_play(game_seconds_remaining=0, league_id=7),
        make_play(game_seconds_remaining=0, league_id=8, away_team="AA"),
        make_play(game_seconds_remaining=None, league_id=2),
        make_play(game_seconds_remaining=-1, league_id=3, season_type="POST"),
        make_play(game_id="g2"),
    ]
    write_input(tmp_path, "plays", plays)
    actual = game_results(reconcile_games(table(spark, "plays", plays)))
    assert_same_rows(actual, expected_result("game_results", str(tmp_path)))


def test_team_name_with_conflicting_codes_raises(spark, tmp_path):
    (tmp_path / "teams.csv").write_text("team_name,team\nAs,A\nAs,B\n")
    with pytest.raises(ValueError, match="'As' more than one code"):
        stores.read_teams_csv(spark, str(tmp_path))
