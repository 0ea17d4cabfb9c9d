"""Backfill point-in-time predictions for past weekly runs, using only data available at each run.

Runs are scheduled on Wednesdays at noon UTC and are numbered by week. Instead of filtering and
rebuilding the plays once per run, each version of a play or event gets a validity interval:
``from_run`` (inclusive) to ``to_run`` (exclusive). Plays are therefore shuffled and aggregated
once, and a game has one box score version per change. Only those narrow rows are replicated for the
runs that have an event to score. Each (league, run) pair is then rated in parallel as an
independent competition.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.operators.features import build_pregame_team_features
from chalkline.operators.fixtures import flatten_odds, map_team_names
from chalkline.operators.form import FORM_METRICS
from chalkline.operators.games import (
    finalize_box_scores,
    game_totals,
    merge_game_totals,
)
from chalkline.operators.ordered import global_index, over
from chalkline.operators.play_copies import deduplicate_plays
from chalkline.operators.predictions import predict_matchups
from chalkline.operators.serving import serving_profiles
from chalkline.operators.sides import stack_sides
from chalkline.operators.skew import join_group_aggregate
from chalkline.runtime import checkpoint
from chalkline.schemas import (
    FEATURE_INPUTS,
    GAME_ORDER,
    PLAY_KEY,
    SIDES,
    SNAPSHOT_ORDER,
    TEAM_KEY,
    both_sides,
)

FIRST_RUN = datetime(1970, 1, 7, 12, tzinfo=UTC)
WEEK = timedelta(weeks=1)
# Wider than the timestamp range, so its bounds act as sentinels for an unbounded interval.
ALL_RUNS = range(-(10**8), 10**8)

ARCHIVE_SCHEMA = {
    "run_at": "timestamp",
    "event_id": "string",
    "league_id": "bigint",
    "snapshot_id": "bigint",
    "home_games": "bigint",
    "away_games": "bigint",
    "elo_diff": "double",
    "home_win_prob": "double",
    "home_edge": "double",
    "away_edge": "double",
}

_RUN_INTERVAL_COLUMNS = ("from_run", "to_run")
_METRIC_COLUMNS = tuple(FORM_METRICS.values())
_FIRST_MICROS = int(FIRST_RUN.timestamp()) * 10**6
_WEEK_MICROS = WEEK // timedelta(microseconds=1)


def runs_between(start_date: date | None, end_date: date | None) -> range:
    """Return the run numbers between two UTC dates, inclusive. None leaves that end unbounded."""

    def offset_from_first_run(day: date) -> timedelta:
        return datetime.combine(day, time(12), UTC) - FIRST_RUN

    start = (
        -(-offset_from_first_run(start_date) // WEEK) if start_date else ALL_RUNS.start
    )
    return range(
        start,
        offset_from_first_run(end_date) // WEEK + 1 if end_date else ALL_RUNS.stop,
    )


def next_run(timestamp_expr: str) -> str:
    """Return a SQL expression for the number of the first run at or after a timestamp."""
    elapsed = f"(unix_micros({timestamp_expr}) - {_FIRST_MICROS})"
    return f"int(({elapsed} + pmod(-{elapsed}, {_WEEK_MICROS})) DIV {_WEEK_MICROS})"


def build_play_versions(plays: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per play version visible to any run. Revisions supersede the original play."""
    columns = ["play_id", *FEATURE_INPUTS]
    run_revisions = revisions.selectExpr("*", f"{next_run('revised_at')} AS from_run")
    recency_rank = f"row_number() {over([*PLAY_KEY, 'from_run'], ['revised_at DESC', 'revision_id DESC'])}"
    latest_per_run = run_revisions.selectExpr(
        *columns, "is_deleted", "from_run", f"{recency_rank} AS age"
    ).filter("age = 1")
    to_run_expr = (
        f"nvl(lead(from_run) {over(PLAY_KEY, ['from_run'])}, {ALL_RUNS.stop}) AS to_run"
    )
    revised = (
        latest_per_run.selectExpr("*", to_run_expr)
        .filter("NOT is_deleted")
        .select(*columns, *_RUN_INTERVAL_COLUMNS)
    )

    first_revision_runs = run_revisions.groupBy(*PLAY_KEY).agg(
        *aliased_columns(to_run="min(from_run)")
    )
    published = plays.selectExpr(*columns, f"{next_run('published_at')} AS from_run")
    published = deduplicate_plays(
        published, plays.count() + revisions.count(), first_revision_runs
    )
    return revised.unionByName(
        published.fillna(ALL_RUNS.stop, "to_run").filter("from_run < to_run")
    )


def build_box_score_versions(play_versions: DataFrame) -> DataFrame:
    """Aggregate :func:`build_play_versions` output to one box score per game and run interval."""
    partial_totals = game_totals(play_versions, per=_RUN_INTERVAL_COLUMNS)
    bounds_expr = f"collect_set(array(from_run, to_run)) {over(['game_id'])}"
    with_change_points = partial_totals.selectExpr(
        "*", f"sort_array(array_distinct(flatten({bounds_expr}))) AS changes"
    )
    intervals_expr = "inline(arrays_zip(changes, slice(changes, 2, size(changes)))) AS (since, until)"
    subintervals = with_change_points.selectExpr("*", intervals_expr).filter(
        "since >= from_run AND since < to_run"
    )
    interval_totals = subintervals.withColumns(
        {"from_run": F.col("since"), "to_run": F.col("until")}
    )
    return finalize_box_scores(
        merge_game_totals(interval_totals, per=_RUN_INTERVAL_COLUMNS),
        *_RUN_INTERVAL_COLUMNS,
    )


def upcoming_events_by_run(snapshots: DataFrame, runs: range = ALL_RUNS) -> DataFrame:
    """Return each event's latest snapshot as of each ``run_no``, if it shows a future start time.

    The last run included is the first one at or after the most recent snapshot.
    """
    (last_run,) = snapshots.selectExpr(f"nvl({next_run('max(fetched_at)')}, 0)").first()
    snapshot_columns = [
        "snapshot_id",
        "league_id",
        "commence_time",
        *both_sides("team", "decimal_odds"),
    ]
    by_event_and_run = flatten_odds(snapshots).groupBy(
        "event_id", *aliased_columns(from_run=next_run("fetched_at"))
    )
    latest = by_event_and_run.agg(
        *aliased_columns(
            latest=F.max_by(F.struct(*snapshot_columns), F.struct(*SNAPSHOT_ORDER))
        )
    )
    to_run_expr = f"lead(from_run) {over(['event_id'], ['from_run'])}"
    event_versions = latest.selectExpr(
        "event_id",
        "latest.*",
        f"greatest(from_run, {runs.start}) AS since",
        f"least({to_run_expr}, {next_run('latest.commence_time')}, {min(last_run + 1, runs.stop)}) until",
    )
    run_no_expr = "explode(sequence(since, until - 1)) AS run_no"
    return event_versions.filter("since < until").selectExpr(
        "event_id", *snapshot_columns, run_no_expr
    )


def games_by_run(spans: DataFrame, events: DataFrame) -> DataFrame:
    """Return each league's games as of every run that has an event in that league.

    ``spans`` is the output of :func:`build_box_score_versions`. Only the columns needed for ratings
    and form are replicated. ``game_id`` is only a tiebreaker for games on the same date, so it is
    replaced by a numeric surrogate key with the same sort order.
    """
    league_runs = events.groupBy("league_id").agg(
        *aliased_columns(runs="collect_set(run_no)")
    )
    game_columns = [
        "league_id",
        "game_date",
        "home_win",
        *both_sides("team", *_METRIC_COLUMNS),
    ]
    valid_runs_expr = (
        "filter(runs, run_no -> run_no >= from_run AND run_no < to_run) AS runs"
    )
    with_runs = join_group_aggregate(spans, league_runs, ["league_id"]).selectExpr(
        "game_id", *game_columns, valid_runs_expr
    )
    sort_columns = ["league_id", *GAME_ORDER, "runs"]
    indexed, _ = global_index(with_runs.filter("size(runs) > 0"), sort_columns, "place")
    return indexed.selectExpr(
        "place AS game_id", *game_columns, "explode(runs) AS run_no"
    )


def backfill_predictions(
    plays: DataFrame,
    revisions: DataFrame,
    snapshots: DataFrame,
    teams: DataFrame,
    home_win_prob: Column,
    runs: range = ALL_RUNS,
) -> DataFrame:
    """Return each run's predictions, with ``run_no`` and each side's count of games played."""
    events = checkpoint(map_team_names(upcoming_events_by_run(snapshots, runs), teams))
    games = games_by_run(
        build_box_score_versions(build_play_versions(plays, revisions)), events
    )

    events, games = (
        df.withColumn("league_id", F.struct("league_id", "run_no"))
        for df in (events, games)
    )
    history = build_pregame_team_features(
        games, ["league_id", *GAME_ORDER], measures=_METRIC_COLUMNS
    )
    profiles = checkpoint(serving_profiles(history))
    game_counts = checkpoint(
        stack_sides(games, ["league_id"], ["team"]).groupBy(*TEAM_KEY).count()
    )
    for side in SIDES:
        side_counts = game_counts.toDF(
            "league_id", f"{side}_team_abbr", f"{side}_games"
        )
        events = events.join(side_counts, ["league_id", f"{side}_team_abbr"], "left")
    predictions = predict_matchups(
        events.fillna(0, both_sides("games")), profiles, home_win_prob
    )
    run_at = F.expr(f"timestamp_micros({_FIRST_MICROS} + run_no * {_WEEK_MICROS})")
    unpacked = predictions.withColumns(
        {"run_at": run_at, "league_id": F.col("league_id.league_id")}
    )
    return unpacked.select(*ARCHIVE_SCHEMA, "run_no")
