"""Synthetic input tables with a high density of edge cases.

Timestamps, clocks, scores and prices have low cardinality, so ties are frequent. Any nullable field
may be null. The data is skewed: one duplicated play, one game, one event, one passer and one
forecaster each dominate their table. Some responses are deliberately truncated or malformed.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chalkline.schemas import BOOKMAKERS, INPUT_TABLES, PLAY_FIELDS
from tests.builders import make_bookmaker, make_random_network

NAN = float("nan")

# Team codes repeat across leagues, and league 2 has two groups that never play each other.
_GROUPS = [(1, "ABCDÉf", 48), (2, "ABC", 14), (2, "XY", 8), (-3, "AB", 1)]

_OUTCOME = pa.struct({"name": pa.string(), "price": pa.float64()})
_MARKET = pa.struct({"market": pa.string(), "outcomes": pa.list_(_OUTCOME)})
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
    BOOKMAKERS: pa.list_(
        pa.struct({"bookmaker": pa.string(), "markets": pa.list_(_MARKET)})
    ),
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all input tables except ``play_files`` and return the directory path."""
    rng = random.Random(seed)
    games = _games(rng)
    plays = _make_plays(rng, games)
    snapshots = _make_snapshots(rng, games)
    tables = {
        "plays": _with_duplicates(rng, plays) + [plays[5]] * (len(plays) // 2),
        "play_revisions": _with_duplicates(rng, _make_revisions(rng, games, plays)),
        "teams": _make_teams(),
        "odds_events": _with_duplicates(rng, snapshots),
        "odds_responses": _make_responses(rng, games),
        "forecasts": _with_duplicates(rng, _make_forecasts(rng, snapshots)),
        "saved_models": [
            _make_model("previous", seed),
            _make_model("current", seed + 1),
        ],
    }
    for name, records in tables.items():
        write_input(output_dir, name, records)
    return str(output_dir)


def write_input(output_dir: Path, name: str, records: list[dict]) -> None:
    """Write one input table as Parquet using its declared schema."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    all_records = records + rng.choices(records, k=len(records) // 8)
    return rng.sample(all_records, len(all_records))


def _games(rng: random.Random) -> list[dict]:
    games = []
    for league_id, team_codes, num_games in _GROUPS:
        for _ in range(num_games):
            season, (home, away) = rng.choice([2023, 2024, 2025]), rng.sample(
                team_codes, 2
            )
            games.append(
                {
                    "game_id": f"{rng.choice('gGé')}{rng.randrange(100)}_{len(games)}",
                    "league_id": league_id,
                    "season": season,
                    "season_type": rng.choice(["REG"] * 12 + ["POST", "reg"]),
                    "game_date": date(season, 12, 22)
                    + timedelta(days=rng.randrange(14)),
                    "home_team": home,
                    "away_team": away,
                    "home_score": rng.choice([None, 0, 7, 7, 14, 14, 21]),
                    "away_score": rng.choice([0, 7, 14]),
                }
            )
    games[0]["season_type"] = "REG"
    return games


def _make_play(rng: random.Random, game: dict, play_id: int) -> dict:
    home, away = game["home_team"], game["away_team"]
    flag_columns = [
        name
        for name, dtype in PLAY_FIELDS.items()
        if dtype == "int" and name not in game
    ]
    return {
        **game,
        **{name: rng.choice([0, 0, 0, 1, 1, None]) for name in flag_columns},
        "play_id": play_id,
        "game_date": game["game_date"] + timedelta(days=rng.choice([0] * 9 + [1, -2])),
        "home_score": rng.choice([game["home_score"]] * 12 + [None, 3]),
        "game_seconds_remaining": rng.choice([0, 0, 900, 3600, 3600, -5, None]),
        "posteam": rng.choice([home, home, home, away, away, None, f"{away} "]),
        "play_type": rng.choice(["pass", "run", "punt", "field_goal", "no_play", None]),
        "epa": rng.choice([rng.randrange(-40, 41) / 16] * 4 + [0.0, NAN, None]),
        "yards_gained": rng.choice([float(rng.randrange(-5, 30))] * 4 + [NAN, None]),
        "passer_id": rng.choice([0, 0, 1, 2, 3, None]),
        "play_text": rng.choice(
            ["", "NA", None, ' said "go",\r\nleft\\', "#判定 🏈 ", "a\rb"]
        ),
    }


def _make_plays(rng: random.Random, games: list[dict]) -> list[dict]:
    plays = []
    for game in games:
        num_plays = 200 if game is games[0] else rng.choice([1, 2, 6, 12])
        for play_id in rng.sample(range(-70, 900), num_plays):
            published_at = _game_evening_timestamp(game) + timedelta(
                days=rng.choice([0, 0, 3, 4, 400])
            )
            plays.append(
                _make_play(rng, game, play_id) | {"published_at": published_at}
            )
    return plays


def _make_revisions(
    rng: random.Random, games: list[dict], plays: list[dict]
) -> list[dict]:
    games_by_id = {game["game_id"]: game for game in games}
    target_plays = [
        play for play in plays if play["league_id"] == 1 and play["season"] > 2023
    ]
    deleted_game_id = next(
        play["game_id"]
        for play in reversed(target_plays)
        if play["season_type"] == "REG"
    )
    revisions = [
        _make_play(
            rng,
            games_by_id[play["game_id"]],
            play["play_id"] + rng.choice([0, 0, 1000]),
        )
        | {"is_deleted": rng.random() < 0.3}
        for play in rng.choices(rng.sample(target_plays, 25), k=60)
        if play["game_id"] != deleted_game_id
    ]
    revisions += [
        play | {"is_deleted": True}
        for play in plays
        if play["game_id"] == deleted_game_id
    ]
    revisions.append(
        _make_play(rng, games[0] | {"game_id": "added"}, 1) | {"is_deleted": False}
    )
    return [
        revision
        | {
            "revision_id": revision_id,
            "revised_at": datetime(2024, rng.randint(1, 3), 1, tzinfo=UTC),
        }
        for revision_id, revision in enumerate(revisions)
    ]


def _make_teams() -> list[dict]:
    team_lookup = {
        (league, f"Town {code}s"): code
        for league, codes, _ in _GROUPS
        for code in codes
    }
    del team_lookup[2, "Town Ys"]
    team_lookup |= {(1, "Town Ds"): "D2", (1, "Old Town As"): "A"}
    return [
        {"league_id": key[0], "team_name": key[1], "team": code}
        for key, code in team_lookup.items()
    ]


def _game_evening_timestamp(game: dict) -> datetime:
    return datetime.combine(game["game_date"], time(21), UTC)


def _make_listing(rng: random.Random, game: dict) -> dict:
    name_templates = ["Town {}s"] * 20 + ["town  {}s ", "Twn {}z", "Somewhere Else {}"]
    home, away = (
        rng.choice(name_templates).format(game[side])
        for side in ("home_team", "away_team")
    )
    prices = [1.5, 1.5, 1.5, 2.0, 2.125, 2.375, 3.0] * 3 + [1.0, 0.5, 0.0, -2.0, None]

    def make_bookmaker_entry() -> dict | None:
        outcome_names = rng.sample(
            [home, away, away, "Draw", None], rng.choice([3, 5, 5, 5])
        )
        bookmaker = rng.choice(["north", "North", "south", "süd", None])
        populated_entry = make_bookmaker(
            bookmaker, *((team, rng.choice(prices)) for team in outcome_names)
        )
        empty_entries = [
            {"bookmaker": bookmaker, "markets": markets} for markets in (None, [], [{}])
        ]
        return rng.choice([populated_entry] * 25 + empty_entries + [None])

    entries = [make_bookmaker_entry() for _ in range(rng.randrange(6))]
    return {
        "home_team": home,
        "away_team": away,
        "bookmakers": rng.choice([entries] * 15 + [None]),
    }


def _make_snapshots(rng: random.Random, games: list[dict]) -> list[dict]:
    snapshots = []
    for event_index, game in enumerate(games + games[:12]):
        for _ in range(150 if event_index == 0 else rng.randint(1, 5)):
            timestamps = {
                "fetched_at": _game_evening_timestamp(game)
                + timedelta(hours=rng.choice([-48, -24, -20, 0, 3])),
                "commence_time": _game_evening_timestamp(game)
                + timedelta(hours=rng.choice([0, 0, 3, 5, 72])),
            }
            event = {"event_id": f"e{event_index}", "league_id": game["league_id"]}
            snapshots.append(event | timestamps | _make_listing(rng, game))
    first = snapshots[0]
    first["bookmakers"] = [
        make_bookmaker("north", (first["home_team"], NAN), (first["away_team"], 2.0))
    ]
    snapshot_ids = rng.sample(range(len(snapshots)), len(snapshots))
    return [
        snapshot | {"snapshot_id": snapshot_id}
        for snapshot, snapshot_id in zip(snapshots, snapshot_ids)
    ]


def _make_responses(rng: random.Random, games: list[dict]) -> list[dict]:
    responses = []
    for response_id in range(40):
        league_id, events = rng.choice([1, 1, 2, -3]), []
        league_games = [game for game in games if game["league_id"] == league_id][-12:]
        for game in rng.choices(league_games, k=rng.randrange(7)):
            commence_time = rng.choice(
                ["2025-12-28T18:00:00Z", "2025-12-28T18:00:00+02:00", "TBD", None]
            )
            event = {
                "id": game["game_id"],
                "commence_time": commence_time,
            } | _make_listing(rng, game)
            event.pop(
                rng.choice(["nothing"] * 9 + ["id", "away_team", "bookmakers"]), None
            )
            events.append(event)
        body = json.dumps(
            events, indent=rng.choice([None, 1]), ensure_ascii=response_id % 2 == 0
        )
        malformed_bodies = [
            None,
            "",
            body[:-1],
            body[: len(body) // 2],
            f"{body}]",
            '{"id": "x"}',
            "null",
        ]
        responses.append(
            {
                "response_id": response_id,
                "league_id": league_id,
                "fetched_at": datetime(2025, 12, 24, rng.randrange(3), tzinfo=UTC),
                "http_status": rng.choice([200] * 9 + [503]),
                "json_text": (
                    malformed_bodies[response_id]
                    if response_id < len(malformed_bodies)
                    else body
                ),
            }
        )
    return responses


def _make_forecasts(rng: random.Random, snapshots: list[dict]) -> list[dict]:
    raw_probs = [
        "0",
        "1",
        " 0.5 ",
        ".5",
        "5e-1",
        "61%",
        "0,55",
        "nan",
        "57.3",
        "-0.2",
        "",
        None,
    ]
    return [
        {
            "forecast_id": forecast_id,
            "event_id": rng.choice([snapshot["event_id"]] * 20 + ["unknown"]),
            "forecaster": rng.choice(["ash", "ash", "ash", "elm", "fir"]),
            "issued_at": snapshot["fetched_at"]
            + timedelta(hours=rng.choice([-25, -24, 0, 0, 1])),
            "stated_prob": rng.choice(
                [rng.choice(raw_probs), f"0.{rng.randrange(100):02d}"]
            ),
        }
        for forecast_id, snapshot in enumerate(rng.choices(snapshots, k=500))
    ]


def _make_model(name: str, seed: int) -> dict:
    network = make_random_network(seed)
    scaler, ((w1, b1), (w2, b2), (w3, b3)) = network.scaler, network.layers
    weights = [param.tolist() for param in (w1, b1, w2, b2, w3[0], b3[0])]
    values = [name, scaler.features, scaler.means, scaler.scales, *weights]
    return dict(zip(INPUT_TABLES["saved_models"], values))
