"""Test challenger evaluation, model promotion and rollback."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from chalkline import cli
from chalkline.models.network import load_network, network_to_df
from chalkline.models.release import ServingModel, evaluate_challengers
from chalkline.plans.modelling import promote_model
from chalkline.plans.upcoming import predict_matchups
from chalkline.schemas import FEATURES
from tests.builders import make_random_network, table
from tests.interruptions import run_with_crashes
from tests.odd_tables import write_input
from tests.support import assert_same_rows, expected_result, count_publications, rows


@pytest.fixture(scope="module")
def constant(spark):
    """Return a factory for saved models that predict the same log odds for every game."""
    template = network_to_df(spark, make_random_network(0)).first().asDict()
    return lambda name, log_odds: template | {
        "model_name": name,
        "w3": [0.0] * 32,
        "b3": log_odds,
    }


def games(spark, count):
    """Build a DataFrame in which the home team wins three of every four games."""
    feature_exprs = (f"0D AS {name}" for name in FEATURES)
    return spark.range(count).selectExpr("int(id % 4 < 3) AS home_win", *feature_exprs)


def read_serving_log_odds(spark, output_dir):
    return load_network(spark, f"{output_dir}/serving_model").layers[-1][1][0]


def test_selects_best_significant_challenger_and_breaks_ties_by_name(spark, constant):
    models = {
        "current": 0.0,
        "copy": 0.0,
        "worse": -1.0,
        "fair": 0.5,
        "é": 1.1,
        "z": 1.1,
    }
    models["lucky"] = 2.3
    saved_models = table(
        spark, "saved_models", [constant(*model) for model in models.items()]
    )
    decision = evaluate_challengers(games(spark, 200), saved_models, per_pass=3)
    assert rows(decision.filter("passes"), "model_name", "serving") == [
        ("fair", False),
        ("z", True),
        ("é", False),
    ]
    rejected = decision.filter("model_name = 'lucky'").first()
    gains = np.log(2) - np.log1p(np.exp([-2.3] * 150 + [2.3] * 50))
    assert (rejected.games, rejected.auc, rejected.serving) == (
        200,
        0.5,
        False,
    ) and rejected.mean_gain > 0
    assert (rejected.mean_gain, rejected.gain_error) == pytest.approx(
        (gains.mean(), gains.std(ddof=1) / 200**0.5)
    )


@pytest.mark.parametrize("count", [0, 1])
def test_keeps_current_model_when_sample_is_too_small(spark, constant, count):
    saved_models = table(
        spark, "saved_models", [constant("current", 0.0), constant("better", 3.0)]
    )
    decision = evaluate_challengers(games(spark, count), saved_models)
    assert rows(
        decision, "model_name", "games", "auc", "gain_error", "passes", "serving"
    ) == [
        ("better", count, None, None, False, False),
        ("current", count, None, None, False, True),
    ]
    assert decision.filter("log_loss IS NULL AND mean_gain IS NULL").count() == 2 * (
        count == 0
    )


def test_release_recovers_from_crashes_serves_predictions_and_supports_rollback(
    spark, odd_dir, tmp_path, constant, monkeypatch
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    write_input(
        input_dir, "saved_models", [constant("current", 9.0), constant("even", 0.0)]
    )

    def promote():
        return promote_model(spark, str(input_dir), str(output_dir))

    assert_same_rows(
        run_with_crashes(promote, ""), expected_result("promote_model", str(input_dir))
    )
    assert read_serving_log_odds(spark, output_dir) == 0 and count_publications(
        output_dir
    ) == {"serving_model": 2}
    predictions = predict_matchups(spark, str(input_dir), str(output_dir))
    assert set(rows(predictions, "home_win_prob")) == {(0.5,)}

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["restore", "--output", str(output_dir)])
    assert promote().count() == 2 and read_serving_log_odds(spark, output_dir) == 9
    (decision_path,) = output_dir.glob("serving_model/v000002-decision-*/_decision")
    assert sorted(pq.read_table(decision_path)["model_name"].to_pylist()) == [
        "current",
        "even",
    ]


def test_failed_release_preserves_previous_model(spark, tmp_path):
    serving = ServingModel(spark, f"{tmp_path}/serving_model")
    serving.release(make_random_network(1), "first")
    failing_df = spark.sql("SELECT string(raise_error('stopped')) AS model_name")
    with pytest.raises(Exception, match="stopped"):
        serving.release(make_random_network(2), "second", failing_df)
    assert (
        read_serving_log_odds(spark, tmp_path)
        == make_random_network(1).layers[-1][1][0]
    )
    with pytest.raises(LookupError):
        serving.restore()
