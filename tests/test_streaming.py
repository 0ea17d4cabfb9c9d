"""Check that streams match batch results despite out-of-order input and crashes between writes."""

import re
import shutil
import threading
from datetime import timedelta
from urllib.parse import urlparse

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from chalkline.operators import form, skew
from chalkline.operators.serving import last_n_games
from chalkline.operators.timelines import apply_team_history_transforms
from chalkline.plans import streams
from chalkline.plans.sql import statement_names
from chalkline.runtime import checkpoint
from chalkline.schemas import INPUT_TABLES
from chalkline.sources.tables import literal_table
from chalkline.streaming import learning, odds
from chalkline.streaming.job import stream_table
from chalkline.streaming.plays import play_ingest
from tests.builders import NOON, OPENING_DAY, make_play, make_random_network, table
from tests.interruptions import run_with_crashes
from tests.support import assert_same_rows, expected_result, rows, run_sql

NUM_BATCHES = 3
STREAMED_TABLES = {
    streams.stream_play_ingest: ["plays"],
    streams.stream_team_game_stats: ["plays"],
    streams.stream_team_form: ["plays"],
    streams.stream_elo_ratings: ["plays"],
    streams.stream_latest_odds: ["odds_events"],
    streams.stream_price_moves: ["odds_events"],
    streams.stream_odds_activity: ["odds_events"],
    streams.stream_live_edges: ["odds_responses"],
    streams.stream_forecast_offers: ["forecasts", "odds_events"],
}


def write_landing_batch(source_dir, landing_dir, streamed_tables, batch_id):
    """Write one batch of each streamed table to the landing directory; rows are in random order."""
    for name in INPUT_TABLES.keys() - {"play_files"}:
        records = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in streamed_tables:
            records = records.take(list(range(batch_id, len(records), NUM_BATCHES)))
        elif batch_id > 0:
            continue
        (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(records, landing_dir / f"{name}.parquet" / f"{batch_id}.parquet")


def run_stream_in_batches(spark, job, source_dir, streamed_tables, work_dir):
    def run_job():
        return job(spark, str(work_dir / "in"), str(work_dir / "out"))

    for batch_id in range(NUM_BATCHES):
        write_landing_batch(source_dir, work_dir / "in", streamed_tables, batch_id)
        result_df = run_with_crashes(run_job, "batch-1") if batch_id == 1 else run_job()
    return result_df


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_despite_late_rows_duplicates_and_crashes(
    spark, odd_dir, tmp_path, configure, job
):
    configure("spark.sql.shuffle.partitions", 2)
    result_df = run_stream_in_batches(
        spark, job, odd_dir, STREAMED_TABLES[job], tmp_path
    )
    statement_name = (
        job.__name__ if job.__name__ in statement_names() else "team_game_stats"
    )
    assert_same_rows(result_df, expected_result(statement_name, odd_dir))


def test_running_stream_processes_new_files_without_changing_session_conf(
    spark, odd_dir, tmp_path
):
    write_landing_batch(odd_dir, tmp_path, ["odds_events"], 0)
    job = odds.latest_odds(
        stream_table(spark, str(tmp_path), "odds_events", files_per_batch=1),
        f"{tmp_path}/out",
    )
    query = job.start()
    try:
        for batch_id in range(1, NUM_BATCHES):
            query.processAllAvailable()
            write_landing_batch(odd_dir, tmp_path / "next", ["odds_events"], batch_id)
            batch_file = f"odds_events.parquet/{batch_id}.parquet"
            (tmp_path / batch_file).hardlink_to(tmp_path / "next" / batch_file)
        query.processAllAvailable()
        assert (
            "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert_same_rows(job.result(), expected_result("stream_latest_odds", odd_dir))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_every_finished_game_is_scored_once_despite_crashes(
    spark, odd_dir, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    run_stream_in_batches(
        spark, streams.stream_model_updates, odd_dir, ["plays"], tmp_path
    )
    log_df = streams.stream_model_updates(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", feed_ended=True
    )
    finished_games = expected_result("game_results", odd_dir).filter(
        pc.field("home_margin").is_valid()
    )
    columns = ["game_id", "game_date", "home_win"]
    assert_same_rows(log_df.select(columns), finished_games.select(columns))
    assert log_df.toPandas().home_win_prob.between(0, 1).all()


def test_model_trains_on_game_once_clock_expires_or_feed_time_advances(spark, tmp_path):
    later_dates = {
        "game_date": OPENING_DAY + timedelta(2),
        "published_at": NOON + timedelta(2),
    }
    batches = [
        ([make_play(game_id="whole"), make_play(game_id="cut short")], []),
        ([make_play(game_id="whole", game_seconds_remaining=0)], ["whole"]),
        (
            [make_play(game_id="next", league_id=2, **later_dates)],
            ["cut short", "whole"],
        ),
    ]
    for plays, expected_game_ids in batches:
        table(spark, "plays", plays).write.parquet(
            f"{tmp_path}/plays.parquet", mode="append"
        )
        plays_stream = stream_table(spark, str(tmp_path), "plays")
        job = learning.model_updates(
            plays_stream, make_random_network(0), False, f"{tmp_path}/out"
        )
        assert [
            game_id for (game_id,) in rows(job.catch_up(), "game_id")
        ] == expected_game_ids


@pytest.fixture
def read_by_second_batch(spark, sample_dir, tmp_path, monkeypatch, configure):
    """Provide a function that runs a job on two filtered batches of a table.

    It returns the files written by the first batch, the subset read by the second, and the result.
    """
    configure("spark.sql.shuffle.partitions", 2)
    shutil.copyfile(
        f"{sample_dir}/saved_models.parquet", tmp_path / "saved_models.parquet"
    )
    files_read = set()
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        if threading.current_thread() is not threading.main_thread():
            files_read.update(urlparse(path).path for path in df.inputFiles())
        return df

    def run_two_batches(job, table_name, first_condition, second_condition):
        def run_batch(batch_id, condition):
            records = run_sql(
                f"SELECT * FROM {table_name} WHERE {condition}", sample_dir
            )
            pq.write_table(
                records, tmp_path / f"{table_name}.parquet/{batch_id}.parquet"
            )
            return job(spark, str(tmp_path), f"{tmp_path}/out")

        (tmp_path / f"{table_name}.parquet").mkdir()
        run_batch(0, first_condition)
        files_written = {
            str(path) for path in tmp_path.glob("out/streams/*/*/v*/**/*.parquet")
        }
        monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
        result_df = run_batch(1, second_condition)
        return files_written, files_read & files_written, result_df

    return run_two_batches


@pytest.mark.parametrize(
    ("job", "name", "one_row"),
    [
        (streams.stream_team_form, "plays", "season_type = 'REG'"),
        (streams.stream_elo_ratings, "plays", "season_type = 'REG'"),
        (streams.stream_model_updates, "plays", "season_type = 'REG'"),
        (streams.stream_price_moves, "odds_events", "len(bookmakers) = 2"),
    ],
)
def test_single_row_batch_reads_only_matching_history_buckets(
    read_by_second_batch, job, name, one_row
):
    recent_filter = "game_date > '2025-11-20'" if name == "plays" else "true"
    files_written, files_read, _ = read_by_second_batch(
        job, name, recent_filter, f"{recent_filter} AND {one_row} LIMIT 1"
    )
    history_files = [
        path for path in files_read if not re.search("/(models|waiting)/", path)
    ]
    assert (
        1
        <= len({re.search(r"[=_](\d+-of-16)/", path)[1] for path in history_files})
        <= 2
    )
    assert all("/bucket=" in path for path in history_files) and len(files_written) > 10


@pytest.mark.parametrize(
    ("job", "name", "time"),
    [
        (streams.stream_team_form, "plays", "game_date"),
        (streams.stream_elo_ratings, "plays", "game_date"),
        (streams.stream_model_updates, "plays", "game_date"),
        (streams.stream_price_moves, "odds_events", "fetched_at"),
    ],
)
def test_new_season_for_all_leagues_does_not_read_previous_seasons(
    read_by_second_batch, tmp_path, job, name, time
):
    periods = ("'2024-11-25' AND '2025-02-01'", "'2025-09-15' AND '2025-10-15'")
    _, files_read, result_df = read_by_second_batch(
        job, name, *(f"{time} BETWEEN {p}" for p in periods)
    )
    assert all(re.search("/(models|waiting|closing)/", path) for path in files_read)
    if job is streams.stream_model_updates:
        actual_probs = dict(rows(result_df, "game_id", "starting_model_prob"))
        expected = (
            expected_result("score_past_games", str(tmp_path))
            .to_pandas()
            .set_index("game_id")
        )
        assert (
            actual_probs
            == pytest.approx(expected.home_win_prob[list(actual_probs)].to_dict())
            and actual_probs
        )
    else:
        assert_same_rows(result_df, expected_result(job.__name__, str(tmp_path)))


def test_resuming_stream_raises_when_ledger_is_missing(spark, odd_dir, tmp_path):
    commits_dir = tmp_path / "streams/elo_ratings/progress/commits"
    commits_dir.mkdir(parents=True)
    (commits_dir / "0").touch()
    with pytest.raises(FileNotFoundError, match="no ledger"):
        streams.stream_elo_ratings(spark, odd_dir, str(tmp_path))


@pytest.mark.parametrize("limit", [1_000, 9])
def test_incremental_form_matches_full_recompute(spark, limit_groups, limit):
    limit_groups(limit)
    sides_df = spark.range(120).selectExpr(
        "1L AS league_id",
        "string(id % 3) AS team",
        "string(id) AS game_id",
        "date_from_unix_date(int(id DIV 6)) AS game_date",
        "IF(id BETWEEN 20 + id % 3 * 9 AND 70, NULL, sin(id)) AS epa_per_play",
        "IF(id % 3 = 0 AND id < 100 OR id % 5 = 0, NULL, cos(id)) AS success_rate",
        "IF(id % 4 = 0, NULL, id % 7) AS turnovers",
    )
    expected_df = apply_team_history_transforms(sides_df, form.pregame_form)
    incremental_df = literal_table(
        spark, [], dict(sides_df.dtypes) | form.FORM_STATE_SCHEMA
    )
    for day_filter in ("= 0", "BETWEEN 1 AND 9", ">= 10"):
        batch_df = sides_df.where(f"unix_date(game_date) {day_filter}")
        incremental_df = checkpoint(
            incremental_df.unionByName(
                form.resume_form(batch_df, last_n_games(incremental_df, 1))
            )
        )
    assert_same_rows(incremental_df.select(*expected_df.columns), expected_df)


def test_online_model_has_lower_brier_score_than_initial_model(spark, sample_dir):
    log = (
        streams.stream_model_updates(spark, sample_dir).toPandas().set_index("game_id")
    )
    initial_scores = (
        expected_result("score_past_games", sample_dir).to_pandas().set_index("game_id")
    )
    assert list(log.starting_model_prob) == pytest.approx(
        list(initial_scores.home_win_prob[log.index])
    )
    online_brier, initial_brier = (
        ((log[column] - log.home_win) ** 2).mean()
        for column in ("home_win_prob", "starting_model_prob")
    )
    assert online_brier < initial_brier


def test_large_batches_write_multiple_files_without_splitting_games(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_BYTES", 1 << 14)
    previous_files = set()
    for plays_per_game in (10, 20):
        plays = [
            make_play(game_id=f"g{game}", play_id=n)
            for n in range(plays_per_game)
            for game in range(40)
        ]
        table(spark, "plays", plays * 2).write.parquet(
            f"{tmp_path}/plays.parquet", mode="append"
        )
        plays_stream = stream_table(spark, str(tmp_path), "plays")
        ingested_df = play_ingest(plays_stream, f"{tmp_path}/out").catch_up()
        assert rows(ingested_df) == rows(table(spark, "plays", plays))
        new_files = {
            urlparse(file).path for file in ingested_df.inputFiles()
        } - previous_files
        assert len(new_files) > 8
        assert (
            sum(len(pq.read_table(file)["game_id"].unique()) for file in new_files)
            == 40
        )
        previous_files |= new_files
