"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from chalkline.operators import fixtures, serving
from chalkline.operators.elo import STANDARD_ELO
from chalkline.operators.skew import join_group_aggregate
from chalkline.plans import history, leagues, markets, steps, upcoming
from chalkline.plans.dataset import Dataset
from chalkline.schemas import both_sides
from chalkline.sources.tables import load_seasons
from tests.builders import make_results


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_box_scores_use_one_pruned_scan_and_one_shuffle_with_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(Dataset(spark, sample_dir).box_scores)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "EqualTo(season_type,REG)" in plan and "play_text" not in plan
    assert plan.count("HashAggregate") == 2 and "Sort" not in plan


def test_game_results_prune_metric_columns(spark, sample_dir, plan_of):
    assert "epa" not in plan_of(history.game_results(spark, sample_dir))


def test_features_avoid_joins_and_form_features_share_one_window(
    spark, sample_dir, plan_of
):
    plan = plan_of(Dataset(spark, sample_dir).features)
    assert "Join" not in plan
    assert (plan.count("Exchange"), plan.count("Window ["), plan.count("Sort [")) == (
        3,
        2,
        2,
    )


def test_season_filter_prunes_partitions(spark, odd_dir, tmp_path, plan_of):
    Dataset(spark, odd_dir).plays.write.partitionBy("season").parquet(
        f"{tmp_path}/plays.parquet"
    )
    plan = plan_of(load_seasons(spark, str(tmp_path), [2024, 2025]))
    assert re.search(r"PartitionFilters: \[season#\d+ IN \(2024,2025\)\]", plan)


def test_each_response_is_parsed_once(spark, sample_dir, plan_of):
    assert plan_of(Dataset(spark, sample_dir).fixtures).count("from_json") == 1


@pytest.mark.parametrize(
    "job",
    [
        upcoming.predicted_winners,
        upcoming.point_in_time_features,
        markets.edge_backtest,
        markets.bookmaker_margins,
        markets.forecast_edges,
        markets.forecast_scorecard,
        leagues.league_standings,
        leagues.head_to_head,
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_row_udf(
    spark, odd_dir, plan_of, job
):
    plan = plan_of(job(spark, odd_dir))
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|BatchEvalPython", plan
    )


def test_elo_relaxation_avoids_broadcast_despite_small_size_estimate(spark, capsys):
    STANDARD_ELO.relax(make_results(spark, [("A", "B", 7), ("B", "A", 7)])).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_group_aggregate_join_splits_skewed_key(spark, configure, plan_of):
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        configure(f"spark.sql.adaptive.{name}", "16k")
    facts = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "IF(id % 9 = 0, id % 500, 0) AS key"
    )
    group_means = facts.groupBy("key").agg({"id": "avg"})
    above_mean = (
        join_group_aggregate(facts, group_means, ["key"])
        .filter("id > `avg(id)`")
        .groupBy("key")
        .count()
    )
    assert len(above_mean.collect()) == 500
    assert "skew=true" in plan_of(above_mean)


@pytest.mark.parametrize("lookup", ["profiles", "games"])
def test_null_team_keys_use_skew_join_without_dropping_events(
    spark, odd_dir, configure, plan_of, lookup
):
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        configure(f"spark.sql.adaptive.{name}", "16k")
    events = spark.range(0, 60_000, 1, 8).selectExpr(
        "string(id) AS event_id",
        "1L AS league_id",
        "TIMESTAMP'2024-12-24' AS commence_time",
        *(
            f"IF(id % 9 = 0, chr(65 + id % 26), NULL) AS {name}"
            for name in both_sides("team_abbr")
        ),
    )
    join = {"profiles": serving.matchup_features, "games": fixtures.link_events}[lookup]
    joined = join(events, getattr(Dataset(spark, odd_dir), lookup))
    assert len(joined.collect()) == 60_000
    final_plan = plan_of(joined).partition("Initial Plan")[0]
    assert final_plan.count("Join") == final_plan.count("skew=true") > 0


@pytest.mark.parametrize(
    "job", [steps.assemble_games, steps.attach_rolling, steps.attach_ewma_rest]
)
def test_join_steps_do_not_rescan_plays(spark, odd_dir, plan_of, job):
    assert "FileScan" not in plan_of(job(spark, odd_dir))
