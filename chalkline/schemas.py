"""Schemas of the input and stored tables, and column groups shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

SIDES = ("home", "away")
TEAM_KEY = ("league_id", "team")
PLAY_KEY = ("game_id", "play_id")
GAME_ORDER = ("game_date", "game_id")
SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")

# Tombstone column in a change set: true for keys to delete from the stored table.
DELETED = "_deleted"

# Input features of the win model, in the same order as its weights.
FEATURES = (
    "epa_diff",
    "success_diff",
    "turnover_diff",
    "elo_diff",
    "epa_diff_ewm_3",
    "epa_diff_ewm_7",
    "rest_diff",
)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def both_sides(*names: str) -> list[str]:
    """Expand column names ``x, y`` to ``home_x, away_x, home_y, away_y``."""
    return [f"{side}_{name}" for name in names for side in SIDES]


def _per_side_schema(schema: Schema) -> dict[str, str]:
    return {f"{side}_{name}": dtype for name, dtype in schema.items() for side in SIDES}


def _double_fields(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "double")


PLAY_FIELDS = {
    "game_id": "string",
    "play_id": "bigint",
    "league_id": "bigint",
    "season": "int",
    "season_type": "string",
    "game_date": "date",
    "home_team": "string",
    "away_team": "string",
    "home_score": "int",
    "away_score": "int",
    "game_seconds_remaining": "int",
    "posteam": "string",
    "play_type": "string",
    "epa": "double",
    "yards_gained": "double",
    "interception": "int",
    "fumble_lost": "int",
    "pass_attempt": "int",
    "rush_attempt": "int",
    "sack": "int",
    "qb_hit": "int",
    "touchdown": "int",
    "passer_id": "bigint",
    "play_text": "string",
}
PLAYS = PLAY_FIELDS | {"published_at": "timestamp"}

# Play columns required to build game features.
FEATURE_INPUTS = tuple(
    name
    for name in PLAY_FIELDS
    if name not in ("play_id", "sack", "qb_hit", "touchdown", "passer_id", "play_text")
)

BOOKMAKERS = (
    "array<struct<bookmaker:string,markets:array<struct<market:string,"
    "outcomes:array<struct<name:string,price:double>>>>>>"
)

SAVED_MODELS = {
    "model_name": "string",
    "feature_names": "array<string>",
    "means": "array<double>",
    "scales": "array<double>",
    "w1": "array<array<double>>",
    "b1": "array<double>",
    "w2": "array<array<double>>",
    "b2": "array<double>",
    "w3": "array<double>",
    "b3": "double",
}

INPUT_TABLES: dict[str, Schema] = {
    "plays": PLAYS,
    "play_revisions": {
        "revision_id": "bigint",
        "revised_at": "timestamp",
        "is_deleted": "boolean",
        **PLAY_FIELDS,
    },
    "play_files": {
        "file_id": "bigint",
        "league_id": "bigint",
        "landed_at": "timestamp",
        "csv_text": "string",
    },
    "teams": {"league_id": "bigint", "team_name": "string", "team": "string"},
    "odds_events": {
        "snapshot_id": "bigint",
        "event_id": "string",
        "league_id": "bigint",
        "fetched_at": "timestamp",
        "commence_time": "timestamp",
        "home_team": "string",
        "away_team": "string",
        "bookmakers": BOOKMAKERS,
    },
    "odds_responses": {
        "response_id": "bigint",
        "league_id": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "json_text": "string",
    },
    "forecasts": {
        "forecast_id": "bigint",
        "event_id": "string",
        "forecaster": "string",
        "issued_at": "timestamp",
        "stated_prob": "string",
    },
    "saved_models": SAVED_MODELS,
}

GAME_RESULTS = {
    "game_id": "string",
    "league_id": "bigint",
    "season": "int",
    "game_date": "date",
    "home_team": "string",
    "away_team": "string",
    "home_score": "int",
    "away_score": "int",
    "home_margin": "int",
    "home_win": "int",
}

# Offensive statistics per team and game.
MEASURES = {
    "plays": "bigint",
    "epa_per_play": "double",
    "yards_per_play": "double",
    "success_rate": "double",
    "turnovers": "bigint",
    "pass_attempts": "bigint",
    "rush_attempts": "bigint",
}
BOX_SCORES = GAME_RESULTS | _per_side_schema(MEASURES)

ROLLING_FORM = ("rolling_epa", "rolling_success", "rolling_turnovers")
EWMA_FORM = (
    "ewma_epa_3",
    "ewma_epa_7",
    "ewma_success_3",
    "ewma_success_7",
    "ewma_turnovers_3",
    "ewma_turnovers_7",
)

# Pre-game features per team and game.
PREGAME = _double_fields(ROLLING_FORM + EWMA_FORM) | {
    "days_rest": "int",
    "elo_pre": "double",
}

DIFFERENCES = {
    "epa_diff": "double",
    "success_diff": "double",
    "turnover_diff": "double",
    "epa_diff_ewm_3": "double",
    "epa_diff_ewm_7": "double",
    "success_diff_ewm_3": "double",
    "turnover_diff_ewm_3": "double",
    "rest_diff": "int",
    "elo_diff": "double",
}
GAME_FEATURES = BOX_SCORES | _per_side_schema(PREGAME) | DIFFERENCES

FIXTURES = {
    "event_id": "string",
    "league_id": "bigint",
    "home_team": "string",
    "away_team": "string",
    "home_team_abbr": "string",
    "away_team_abbr": "string",
    "commence_time": "timestamp",
    "home_decimal_odds": "double",
    "away_decimal_odds": "double",
}
PREDICTIONS = FIXTURES | _double_fields(both_sides("win_prob", "implied_prob", "edge"))
