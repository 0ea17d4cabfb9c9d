"""Detect feed names that the team table does not resolve, and suggest likely matches."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, combinations, pairwise, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns, utc_date
from chalkline.operators.sides import stack_sides
from chalkline.runtime import checkpoint, checkpoint_with_metric
from chalkline.schemas import TEAM_KEY

MAX_EDITS = 3
# Signatures shared by more known names than this are refined before the join to avoid skew.
_HOT_SIGNATURE_THRESHOLD = 16

# The shift of each segment of a name (None if it was edited), followed by the change in length.
Layout = tuple[int | None, ...]


def name_coverage(
    snapshots: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """Report per league whether each feed name has team history or gets default features."""
    name_key = ["league_id", "team_name"]
    event_counts = (
        _feed_names(snapshots)
        .groupBy(*name_key)
        .agg(*aliased_columns(listed_events="count(DISTINCT event_id)"))
    )
    game_counts = (
        stack_sides(games, ["league_id"], ["team"])
        .groupBy(*TEAM_KEY)
        .agg(*aliased_columns(played="count(*)"))
    )
    return (
        event_counts.join(teams, name_key, "left")
        .join(game_counts, list(TEAM_KEY), "left")
        .selectExpr(
            *name_key,
            "listed_events",
            "team",
            "nvl(played, 0) AS games",
            """CASE WHEN team IS NULL THEN 'unmapped'
                    WHEN played IS NULL THEN 'no_history'
                    ELSE 'ok' END AS coverage""",
        )
    )


def suggest_aliases(
    snapshots: DataFrame, teams: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each unmapped feed name to the nearest known name in its league by edit distance.

    To avoid comparing all pairs in a league, known names are split into more segments than there
    are edits. Some segments must then be unchanged, so candidates come from an equi-join on those
    (the pigeonhole filter of Li et al., "Pass-Join", 2011). No match is missed. Most names are at
    most one edit away and are resolved by a much more selective first pass.
    """
    normalize = F.arrow_udf(_normalize_names, "string")
    name_key = ["league_id", "team_name"]
    unmapped = (
        _feed_names(snapshots)
        .select(*name_key)
        .distinct()
        .join(teams, name_key, "left_anti")
    )
    queries = checkpoint(
        unmapped.select(
            "league_id",
            *aliased_columns(feed_name="team_name", text=normalize("team_name")),
        )
    )
    known = teams.withColumn("known_text", normalize("team_name"))

    segments = max_edits + 2
    join_key = ["league_id", "feed_name"]
    first_pass = checkpoint(
        _find_nearest_names(queries, known, min(1, max_edits), segments)
    )
    second_pass = _find_nearest_names(
        queries.join(first_pass, join_key, "left_anti"), known, max_edits, segments
    )
    return queries.join(first_pass.union(second_pass), join_key, "left").select(
        *join_key, "best.team_name", "best.team", "best.distance"
    )


def candidate_pairs(
    queries: DataFrame, known: DataFrame, edits: int, segments: int
) -> DataFrame:
    """Return a row per signature shared by a query ``text`` and a ``known_text`` in its league.

    Removing the shared segments from two names does not increase their edit distance. Hot
    signatures are therefore refined by splitting the remaining text instead of being joined on.
    """
    layouts = _enumerate_layouts(edits, segments)
    unshifted_layouts = [layout for layout in layouts if not any(layout)]
    probes, index = (
        names.selectExpr("*", "xxhash64(league_id) AS signature", f"{text_col} AS rest")
        for names, text_col in ((queries, "text"), (known, "known_text"))
    )
    index = index.drop("league_id")
    hot_signatures = None
    candidates = []
    while True:
        probes = _build_signatures(probes, layouts, hot_signatures)
        index = checkpoint(
            _build_signatures(index, unshifted_layouts, hot_signatures).distinct()
        )
        hot_signatures, hot_count = checkpoint_with_metric(
            _find_hot_signatures(index, edits)
        )
        # Avoid broadcast joins: Spark's size estimates ignore that each name explodes to many rows.
        cold_index = (
            index.join(hot_signatures.hint("merge"), "signature", "left_anti")
            if hot_count
            else index
        )
        candidates.append(
            probes.drop("rest").join(cold_index.drop("rest").hint("merge"), "signature")
        )
        if not hot_count:
            return reduce(DataFrame.unionByName, candidates).drop("signature")


def infer_codes(events: DataFrame, games: DataFrame) -> DataFrame:
    """Infer team codes from the schedule for feed names that are unmapped or mapped differently.

    If a known team plays only once on a day, that game identifies its opponent. Each such event is
    a vote for the opponent's code, and a code is proposed if it has a majority of a name's votes.
    """
    join_key = ["league_id", "side", "opponent_team_abbr", "start_date"]
    unambiguous_games = (
        stack_sides(games, ["league_id", "game_date"], ["team"], opponent=["team"])
        .withColumnRenamed("opponent_team", "opponent_team_abbr")
        .selectExpr("*", "explode(array(game_date, game_date + 1)) AS start_date")
        .groupBy(*join_key)
        .agg(
            *aliased_columns(inferred_team="IF(min(team) = max(team), min(team), NULL)")
        )
        .filter("inferred_team IS NOT NULL")
    )
    dated_events = events.withColumn("start_date", utc_date("commence_time"))
    event_sides = stack_sides(
        dated_events, ["league_id", "start_date"], ["team", "team_abbr"], ["team_abbr"]
    )
    group_key = ["league_id", "team_name", "team"]
    return (
        event_sides.withColumnsRenamed({"team": "team_name", "team_abbr": "team"})
        .join(unambiguous_games, join_key)
        .groupBy(*group_key, "inferred_team")
        .agg(*aliased_columns(votes="count(*)"))
        .groupBy(*group_key)
        .agg(
            *aliased_columns(
                inferred_team="max_by(inferred_team, votes)",
                agreeing_events="max(votes)",
                matched_events="sum(votes)",
            )
        )
        .filter("2 * agreeing_events > matched_events AND NOT inferred_team <=> team")
    )


def _feed_names(snapshots: DataFrame) -> DataFrame:
    return snapshots.selectExpr(
        "league_id", "event_id", "explode(array(home_team, away_team)) AS team_name"
    )


def _normalize_names(names: pa.Array) -> pa.Array:
    lowercased = (
        unicodedata.normalize("NFC", name).lower() for name in names.to_pylist()
    )
    return pa.array(
        [re.sub(" +", " ", name).strip(" ") for name in lowercased], pa.string()
    )


def _find_nearest_names(
    queries: DataFrame, known: DataFrame, edits: int, segments: int
) -> DataFrame:
    """Return the nearest known name within ``edits`` of each query, omitting unmatched queries."""
    return (
        candidate_pairs(queries, known, edits, segments)
        .distinct()
        .selectExpr("*", f"levenshtein(text, known_text, {edits}) AS distance")
        .filter("distance >= 0")
        .groupBy("league_id", "feed_name")
        .agg(*aliased_columns(best="min(struct(distance, team_name, team))"))
    )


def _find_hot_signatures(index: DataFrame, edits: int) -> DataFrame:
    """Return hot signatures with the common prefix and suffix lengths of their ``rest`` values."""

    def common_prefix_length(text_expr: str) -> str:
        prefixes_match = f"left(min({text_expr}), n) = left(max({text_expr}), n)"
        return (
            f"size(filter(sequence(0, max(length(rest))), n -> {prefixes_match})) - 1"
        )

    stats = index.groupBy("signature").agg(
        *aliased_columns(
            names="count(*)",
            size="max(length(rest))",
            head=common_prefix_length("rest"),
            tail=common_prefix_length("reverse(rest)"),
        )
    )
    return stats.filter(
        f"names > {_HOT_SIGNATURE_THRESHOLD} AND size - head - tail > {edits}"
    ).drop("names")


def _enumerate_layouts(edits: int, segments: int) -> list[Layout]:
    """Return every combination of segment shifts that the edits can produce."""
    layouts = set()
    for edited in combinations(range(segments), edits):
        for length_deltas in product(range(-edits, edits + 1), repeat=edits):
            if sum(map(abs, length_deltas)) > edits:
                continue
            delta_by_segment = dict(zip(edited, length_deltas))
            shifts = accumulate(
                (delta_by_segment.get(n, 0) for n in range(segments)), initial=0
            )
            layouts.add(
                tuple(None if n in edited else shift for n, shift in enumerate(shifts))
            )
    return sorted(layouts, key=str)


def _build_signatures(
    names: DataFrame, layouts: Sequence[Layout], hot_signatures: DataFrame | None = None
) -> DataFrame:
    """Per name and layout, hash unedited segments into ``signature`` and drop them from ``rest``.

    If ``hot_signatures`` is given, only names with those signatures are kept, and the segment
    boundaries fall between their common prefix and suffix.
    """
    segments = len(layouts[0]) - 1
    columns = names.columns
    layout_col = F.explode(F.from_json(F.lit(json.dumps(layouts)), "array<array<int>>"))
    unedited_size = f"length(rest) - shifts[{segments}]"
    if hot_signatures is None:
        exploded = names.withColumn("shifts", layout_col)
        exploded = exploded.select(
            "*", *aliased_columns(size=unedited_size, head="0", tail="0")
        )
    else:
        hot_names = names.join(hot_signatures.hint("merge"), "signature").distinct()
        exploded = hot_names.withColumn("shifts", layout_col).filter(
            f"size = {unedited_size}"
        )

    bounds = (
        f"int(head + (size - head - tail) * {n} DIV {segments})"
        for n in range(1, segments)
    )
    segment_exprs, rest_expr = [], "rest"
    for segment, (start, end) in reversed(
        list(enumerate(pairwise(["0", *bounds, "size"])))
    ):
        shift = f"shifts[{segment}]"
        span = f"nvl({start} + {shift} + 1, 1), nvl2({shift}, {end} - {start}, 0)"
        segment_exprs.append(f"substr(rest, {span})")
        rest_expr = f"overlay({rest_expr}, '', {span})"
    signature = F.expr(f"xxhash64(signature, size, {', '.join(segment_exprs)})")
    return exploded.withColumns(
        {"signature": signature, "rest": F.expr(rest_expr)}
    ).select(*columns)
