"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from chalkline.plans import steps, streams
from chalkline.plans.catalog import discover_jobs
from chalkline.plans.sql import statement_names
from chalkline.runtime import GROUP_LIMIT_SETTING
from tests.support import assert_same_rows, expected_result

JOBS = discover_jobs()
STATEMENTS = {name: name for name in JOBS if name in statement_names()} | {
    "build_game_features": "game_features",
    "feature_store": "game_features",
    "prediction_store": "predict_matchups",
    "stream_team_game_stats": "team_game_stats",
}

# On the edge-case tables, these jobs cover the individual steps; streams have their own tests.
BATCH_JOBS = [
    name
    for name in STATEMENTS
    if JOBS[name].__module__ not in (steps.__name__, streams.__name__)
]

# Group size limits that only the hot keys in the edge-case tables exceed.
HOT_KEY_LIMITS = {
    4: ["bookmaker_margins", "elo_power_rankings", "head_to_head", "league_standings"],
    10: [
        "point_in_time_features",
        "team_defense_form",
        "train_serve_skew",
        "training_matrix",
    ],
    15: [
        "elo_parameter_search",
        "forecast_scorecard",
        "passer_form",
        "stream_team_form",
    ],
    30: ["tuned_game_features"],
    50: ["drive_summaries", "forecast_edges", "merge_play_revisions", "price_history"],
}


class Case(NamedTuple):
    job: str
    tables: str
    group_limit: int | None = None


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected cases concurrently, since each job uses only one core on tables this small."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}
    sessions = {None: spark}
    for limit in HOT_KEY_LIMITS:
        sessions[limit] = spark.newSession()
        sessions[limit].conf.set(GROUP_LIMIT_SETTING, limit)
        sessions[limit].conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        sessions[limit].conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def assert_matches_sql(case):
        actual_df = JOBS[case.job](sessions[case.group_limit], data_dirs[case.tables])
        assert_same_rows(
            actual_df, expected_result(STATEMENTS[case.job], data_dirs[case.tables])
        )

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        cases = (item.callspec.params["case"] for item in selected_items)
        yield {case: pool.submit(assert_matches_sql, case) for case in cases}
        pool.shutdown(cancel_futures=True)


def parametrize_cases(cases):
    return pytest.mark.parametrize("case", list(cases), ids=lambda case: case.job)


@parametrize_cases(Case(job, "sample") for job in STATEMENTS)
def test_job_matches_sql_on_sample_tables(comparisons, case):
    comparisons[case].result()


@parametrize_cases(Case(job, "odd") for job in [*BATCH_JOBS, "write_plays_csv"])
def test_job_matches_sql_on_edge_case_tables(comparisons, case):
    comparisons[case].result()


@parametrize_cases(
    Case(job, "odd", limit) for limit, names in HOT_KEY_LIMITS.items() for job in names
)
def test_job_matches_sql_when_hot_keys_are_split(comparisons, case):
    comparisons[case].result()
