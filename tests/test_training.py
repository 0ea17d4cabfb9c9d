"""Tests for model training mechanics, data leakage and held-out accuracy."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chalkline.models import training
from chalkline.models.blocks import RowBlocks
from chalkline.models.network import dense_forward
from chalkline.models.online import score_and_train_online
from chalkline.models.scaler import Scaler
from chalkline.plans import modelling, steps
from chalkline.schemas import FEATURES
from chalkline.sources.folders import VersionedFolder
from tests.builders import OPENING_DAY, make_df, make_random_network
from tests.support import exact_auc, expected_result, rows

# How far a model's AUC may fall below a strong single-feature baseline on a few hundred games.
AUC_TOLERANCE = 0.06


@pytest.fixture(scope="module")
def matrix(sample_dir):
    return expected_result("training_matrix", sample_dir).to_pandas()


@pytest.fixture(scope="module")
def games(spark):
    """Generate games that the home team wins when two features share a sign (not linearly separable)."""
    features = np.random.default_rng(0).normal(size=(1200, 7))
    base_schema = "game_id int, game_date date, split string, home_win int, "
    records = [
        (
            n,
            OPENING_DAY + timedelta(days=n // 20),
            ("fit", "fit", "validation", "test")[n // 300],
            int(x[0] * x[1] > 0),
            *x,
        )
        for n, x in enumerate(features)
    ]
    return make_df(
        spark, base_schema + ", ".join(f"{name} double" for name in FEATURES), records
    )


def read_versioned_csv(folder):
    return pd.concat(map(pd.read_csv, folder.glob("v*/*.csv")))


def assert_auc_near_baseline(scored, baseline_column="elo_diff"):
    assert scored.home_win_prob.between(0, 1).all()
    auc, baseline_auc = (
        exact_auc(scored[column], scored.home_win)
        for column in ("home_win_prob", baseline_column)
    )
    assert auc > baseline_auc - AUC_TOLERANCE


def log_loss(scored):
    return -np.log(
        np.where(scored.home_win == 1, scored.home_win_prob, 1 - scored.home_win_prob)
    ).mean()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    layer_sizes = (3, 5, 4, 1)
    weights = rng.normal(size=49)
    features = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)

    def compute_loss(flat_weights):
        probs = training.loss_gradient(
            training.unflatten_layers(flat_weights, layer_sizes), features, labels
        )[0]
        return -np.log(np.where(labels == 1, probs, 1 - probs)).sum()

    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(49)
    ]
    assert training.loss_gradient(
        training.unflatten_layers(weights, layer_sizes), features, labels
    )[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_row_blocks_sum_across_many_partitions(spark):
    with RowBlocks(spark.range(0, 1000, 1, 70), ["id", "1"], part="id % 2") as blocks:
        assert list(blocks.total(lambda block: block.sum(axis=0))) == [499_500, 1000]
        assert list(blocks.total(lambda block: block.sum(axis=0), part=1)) == [
            250_000,
            500,
        ]


def test_row_blocks_sum_when_data_exceeds_one_task_per_core(spark, monkeypatch):
    monkeypatch.setattr("chalkline.models.blocks.TASK_BYTES", 230)
    with RowBlocks(spark.range(0, 1000, 1, 70), ["id", "1"], part="id % 2") as blocks:
        assert list(blocks.total(lambda block: block.sum(axis=0))) == [499_500, 1000]
        assert list(blocks.total(lambda block: block.sum(axis=0), part=1)) == [
            250_000,
            500,
        ]


@pytest.mark.parametrize("partitions", [2, 80])
def test_row_blocks_balance_skewed_partitions_across_cores(spark, partitions):
    cores = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(0, 200_000 * cores, 1, partitions).where(
        f"id < {100_000 * cores}"
    )

    def count_rows_by_task(block):
        return np.bincount(
            [TaskContext.get().partitionId()], [len(block)], cores + partitions
        )

    with RowBlocks(skewed_df, ["id"]) as blocks:
        row_counts = blocks.total(count_rows_by_task)
    assert row_counts.sum() == 100_000 * cores
    assert list(row_counts[row_counts > 0]) == pytest.approx([100_000] * cores, rel=0.2)


def test_network_learns_feature_interaction(games):
    trial = training.Trial(Scaler(FEATURES, [0.0] * 7, [1.0] * 7))
    networks, history = training.train_networks(games, {"only": trial})
    scored = (
        games.where("split = 'test'")
        .withColumn("p", dense_forward(networks["only"]))
        .toPandas()
    )
    assert exact_auc(scored.p, scored.home_win) > 0.9
    assert history.toPandas().sort_values("pass_no").fit_loss.is_monotonic_decreasing


def test_weights_depend_only_on_fit_split_regardless_of_partitioning(games):
    trials = {"only": training.Trial(Scaler(FEATURES, [0.0] * 7, [1.0] * 7))}
    flipped_df = games.withColumn(
        "home_win", F.expr("IF(split = 'fit', home_win, 1 - home_win)")
    )
    original_weights, flipped_weights = (
        training.flatten_layers(
            training.train_networks(df, trials, passes=5)[0]["only"].layers
        )
        for df in (games, flipped_df.repartition(6))
    )
    assert original_weights == pytest.approx(flipped_weights, abs=1e-10)
    with pytest.raises(ValueError, match="no games to fit"):
        training.train_networks(games.where("split != 'fit'"), trials)


def test_identical_inputs_get_identical_scores_across_partitions(games):
    scored_df = (
        games.union(games.where("game_id % 7 < 3"))
        .repartition(5)
        .withColumn("p", dense_forward(make_random_network(1)))
    )
    assert scored_df.select("game_id", "p").distinct().count() == games.count()


def test_online_learning_scores_each_week_before_training_on_it(games):
    initial_network = make_random_network(2)
    before_cutoff = f"game_date < DATE'{OPENING_DAY}' + 25"
    flipped_df = games.withColumn(
        "home_win", F.expr(f"IF({before_cutoff}, home_win, 1 - home_win)")
    )
    online_probs, flipped_probs = (
        dict(
            rows(
                df.withColumn("p", score_and_train_online(df, initial_network)[0]),
                "game_id",
                "p",
            )
        )
        for df in (games, flipped_df)
    )
    initial_probs = dict(
        rows(games.withColumn("p", dense_forward(initial_network)), "game_id", "p")
    )
    assert [
        game for game in online_probs if online_probs[game] == initial_probs[game]
    ] == list(range(4 * 20))
    assert [
        game for game in online_probs if online_probs[game] == flipped_probs[game]
    ] == list(range(32 * 20))


def test_build_win_model(spark, sample_dir, matrix, tmp_path):
    scored = (
        modelling.build_win_model(spark, sample_dir, str(tmp_path))
        .toPandas()
        .merge(matrix)
    )
    assert len(scored) == len(matrix)
    assert_auc_near_baseline(scored.query("split == 'test'"))
    curve = read_versioned_csv(tmp_path / "learning_curve")
    metrics = read_versioned_csv(tmp_path / "metrics").set_index("split")
    assert list(curve.pass_no) == list(range(1, 51))
    assert metrics.log_loss["test"] == pytest.approx(
        log_loss(scored.query("split == 'test'"))
    )
    for split in ("fit", "validation"):
        last_epoch = curve.iloc[-1]
        assert (
            last_epoch[f"{split}_loss"],
            last_epoch[f"{split}_auc"],
        ) == pytest.approx((metrics.log_loss[split], metrics.auc[split]))


def test_learning_curve_is_complete_on_edge_case_tables(spark, odd_dir):
    curve = steps.train_classifier(spark, odd_dir).toPandas()
    assert len(curve) == 50 and curve.notna().all(axis=None)


def test_network_search_selects_lowest_validation_loss(spark, sample_dir, matrix):
    scored = modelling.network_search(spark, sample_dir).toPandas().merge(matrix)
    assert (
        set(scored.split) == {"validation"}
        and len(scored) == 3 * (matrix.split == "validation").sum()
    )
    losses = {hidden: log_loss(group) for hidden, group in scored.groupby("hidden")}
    assert list(losses) == ["16-8", "32-16", "64-32"]
    assert list(scored.validation_loss) == pytest.approx(
        list(scored.hidden.map(losses))
    )
    assert list(scored.chosen) == list(scored.hidden == min(losses, key=losses.get))
    assert_auc_near_baseline(scored[scored.chosen])


def test_walk_forward_scores_every_season_but_the_first(
    spark, sample_dir, matrix, tmp_path
):
    scored = (
        modelling.walk_forward_validation(spark, sample_dir, str(tmp_path))
        .toPandas()
        .merge(matrix)
    )
    assert len(scored) == (matrix.season > matrix.season.min()).sum()
    for season, group in scored.groupby("season"):
        assert set(group.trained_on) == {(matrix.season < season).sum()}
        assert_auc_near_baseline(group)
    assert set(read_versioned_csv(tmp_path / "season_metrics").season) == set(
        scored.season
    )


def test_boosted_trees(spark, sample_dir, matrix, tmp_path):
    scored = (
        modelling.boosted_trees_model(spark, sample_dir, str(tmp_path))
        .toPandas()
        .merge(matrix)
    )
    assert len(scored) == len(matrix)
    assert_auc_near_baseline(scored.query("split == 'test'"))
    saved_model = PipelineModel.load(
        VersionedFolder(spark, tmp_path / "trees").current()
    )
    assert tuple(saved_model.stages[0].getInputCols()) == FEATURES


def test_market_informed_model_keeps_games_without_odds(spark, sample_dir, matrix):
    scored = modelling.market_informed_model(spark, sample_dir).toPandas()
    assert len(scored) == len(matrix) and scored.home_win_prob.between(0, 1).all()
    with_odds = scored.dropna()
    closing_lines = expected_result("closing_lines", sample_dir).to_pandas()
    assert dict(zip(with_odds.game_id, with_odds.market_prob)) == pytest.approx(
        dict(zip(closing_lines.game_id, closing_lines.close_prob))
    )
    assert_auc_near_baseline(with_odds.query("split == 'test'"), "market_prob")
