"""Builders for small test inputs. All teams, bookmakers and prices in the tests are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from chalkline.models.network import Network
from chalkline.models.scaler import Scaler
from chalkline.schemas import FEATURES, GAME_RESULTS, INPUT_TABLES
from chalkline.sources.tables import literal_table

OPENING_DAY = date(2024, 9, 8)
NOON = datetime(2024, 9, 8, 12, tzinfo=UTC)


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Build the named input table, filling missing columns with nulls."""
    return literal_table(spark, list(records), INPUT_TABLES[name])


def make_df(spark: SparkSession, layout: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a schema string such as ``"a int, b string"``."""
    schema = dict(column.split(" ") for column in layout.split(", "))
    return literal_table(spark, [dict(zip(schema, values)) for values in rows], schema)


def make_play(**overrides: object) -> dict:
    """Build a play record, defaulting to a regular-season pass by home team A against B."""
    return {
        "game_id": "g1",
        "play_id": 1,
        "league_id": 1,
        "season": 2024,
        "season_type": "REG",
        "game_date": OPENING_DAY,
        "home_team": "A",
        "away_team": "B",
        "home_score": 21,
        "away_score": 14,
        "game_seconds_remaining": 3600,
        "posteam": "A",
        "play_type": "pass",
        "published_at": NOON,
    } | overrides


def make_results(
    spark: SparkSession, games: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Build one league's results on consecutive days from (home, away, home margin) tuples."""
    records = [
        {
            "game_id": f"g{index:04d}",
            "league_id": 1,
            "season": 2024,
            "game_date": OPENING_DAY + timedelta(days=index),
            "home_team": home,
            "away_team": away,
            "home_score": 20 + margin,
            "away_score": 20,
            "home_margin": margin,
            "home_win": int(margin > 0),
        }
        for index, (home, away, margin) in enumerate(games)
    ]
    return literal_table(spark, records, GAME_RESULTS)


def make_bookmaker(
    name: str | None, *outcomes: tuple[str | None, float | None]
) -> dict:
    """Build a bookmaker record with a single head-to-head market."""
    outcome_records = [{"name": team, "price": price} for team, price in outcomes]
    return {
        "bookmaker": name,
        "markets": [{"market": "h2h", "outcomes": outcome_records}],
    }


def make_random_network(seed: int) -> Network:
    """Build a randomly initialised network with the standard architecture."""
    rng = np.random.default_rng(seed)
    shapes = [(64, 7), (32, 64), (1, 32)]
    layers = [
        (rng.normal(0, 0.25, shape), rng.normal(0, 0.1, shape[0])) for shape in shapes
    ]
    means = rng.normal(0, 0.01, 7).tolist()
    return Network(
        Scaler(FEATURES, means, [0.5, 0.2, 0.8, 70.0, 0.5, 0.5, 30.0]), layers
    )
