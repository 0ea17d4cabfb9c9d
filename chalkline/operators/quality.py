"""Data quality checks and profiling of the plays table, to catch bad loads before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns, nan_to_null, utc_date
from chalkline.operators.games import offensive_plays, regular_season

LATE_AFTER_DAYS = 3
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Quantile rank error is at most 1/2000 of rows; distinct count error is about 0.8% (2**14 entries).
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 14


def export_summary(plays: DataFrame) -> DataFrame:
    """Compute control totals per season to reconcile an export with its source."""
    return plays.groupBy("season").agg(
        *aliased_columns(
            play_rows="count(*)",
            games="count(DISTINCT game_id)",
            missing_epa="count_if(epa IS NULL)",
            yards="nvl(sum(yards_gained), 0)",
            text_chars="nvl(sum(length(play_text)), 0)",
            first_date="min(game_date)",
            last_date="max(game_date)",
        )
    )


def play_quality_audit(plays: DataFrame) -> DataFrame:
    """Count invalid rows and games per league and season that would distort features and labels."""
    season_key = ["league_id", "season"]
    row_checks = {
        "missing_epa": "posteam IS NOT NULL AND epa IS NULL",
        "stray_posteam": "posteam NOT IN (home_team, away_team)",
        "late_rows": f"datediff(published_on, game_date) > {LATE_AFTER_DAYS}",
    }
    game_checks = {
        "unsteady_score_games": (
            "min(home_score) < max(home_score) OR min(away_score) < max(away_score)"
        ),
        "unscored_games": "min(home_score) IS NULL OR min(away_score) IS NULL",
        "one_sided_games": "count_if(posteam = home_team) = 0 OR count_if(posteam = away_team) = 0",
    }
    normalized = plays.withColumns(
        {"epa": nan_to_null("epa"), "published_on": utc_date("published_at")}
    )
    game_stats = normalized.groupBy(*season_key, "game_id").agg(
        *aliased_columns(
            play_rows="count(*)",
            **{
                name: f"count_if({condition})" for name, condition in row_checks.items()
            },
            **game_checks,
        )
    )
    # Count distinct plays with a bitmap, so up to 64 play ids are shuffled as a single long.
    bitmap_counts = plays.groupBy(
        *season_key, "game_id", *aliased_columns(word="shiftright(play_id, 6)")
    ).agg(
        *aliased_columns(
            distinct_plays="bit_count(bit_or(shiftleft(1L, int(play_id & 63))))"
        )
    )
    partial_counts = game_stats.unionByName(bitmap_counts, allowMissingColumns=True)
    return partial_counts.groupBy(*season_key).agg(
        *aliased_columns(
            play_rows="sum(play_rows)",
            repeated_rows="sum(play_rows) - sum(distinct_plays)",
            **{name: f"sum({name})" for name in row_checks},
            games="count(play_rows)",
            **{name: f"count_if({name})" for name in game_checks},
        )
    )


def epa_quantiles(plays: DataFrame) -> DataFrame:
    """Compute approximate EPA quantiles per league and play type using mergeable sketches."""
    valid_plays = offensive_plays(regular_season(plays)).filter(
        "play_type IS NOT NULL AND epa IS NOT NULL AND NOT isnan(epa)"
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles = valid_plays.groupBy("league_id", "play_type").agg(
        *aliased_columns(
            play_rows="count(*)",
            found=f"approx_percentile(epa, array({probabilities}), {_QUANTILE_ACCURACY})",
        )
    )
    return quantiles.selectExpr(
        "* EXCEPT (found)",
        *(f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def distinct_coverage(plays: DataFrame) -> DataFrame:
    """Estimate distinct counts of games, teams and passers per month and overall.

    Theta sketches keep the smallest hashes, so duplicates and row order cannot change an estimate.
    The overall row is the union of the monthly sketches, which avoids a second pass.
    """
    sketch_inputs = {
        "games": "xxhash64(game_id)",
        "hosts": "xxhash64(league_id, home_team)",
        "guests": "xxhash64(league_id, away_team)",
        "passers": "passer_id",
    }
    sketches = {
        name: f"theta_sketch_agg({expr}, {_SKETCH_BITS})"
        for name, expr in sketch_inputs.items()
    }
    monthly_sketches = plays.groupBy(
        *aliased_columns(month="trunc(game_date, 'month')")
    ).agg(*aliased_columns(play_rows="count(*)", **sketches))
    periods = monthly_sketches.selectExpr(
        "*",
        f"theta_union(hosts, guests, {_SKETCH_BITS}) AS teams",
        "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period",
    )
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
        for name in ("games", "teams", "passers")
    }
    return periods.groupBy("period").agg(
        *aliased_columns(play_rows="sum(play_rows)", **estimates)
    )
