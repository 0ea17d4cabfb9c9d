"""Connected components of the schedule graph. Ratings are comparable only within a component."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns
from chalkline.operators.skew import dispatch_by_group_size, join_group_aggregate
from chalkline.runtime import checkpoint, checkpoint_with_metric
from chalkline.schemas import TEAM_KEY


def schedule_components(games: DataFrame) -> DataFrame:
    """Label each team with its component's smallest team code, team count and game count."""
    edges = checkpoint(
        games.groupBy(
            "league_id",
            *aliased_columns(
                team="greatest(home_team, away_team)",
                other="least(home_team, away_team)",
            ),
        ).agg(*aliased_columns(games="count(*)"))
    )
    components = dispatch_by_group_size(
        edges.drop("games"), ["league_id"], _union_find, _contract_to_stars
    )
    team_totals = (
        edges.selectExpr("league_id", "games", "explode(array(team, other)) AS team")
        .groupBy(*TEAM_KEY)
        .agg(*aliased_columns(opponents="count(*)", games="sum(games)"))
    )
    members = checkpoint(components.join(team_totals, list(TEAM_KEY)))
    component_keys = ["league_id", "group_team"]
    component_totals = members.groupBy(*component_keys).agg(
        *aliased_columns(group_size="count(*)", group_games="sum(games) DIV 2")
    )
    return join_group_aggregate(members, component_totals, component_keys).select(
        *TEAM_KEY, "group_team", "group_size", "group_games", "opponents"
    )


def _union_find(links: DataFrame) -> DataFrame:
    def label_components(league_edges: pa.Table) -> pa.Table:
        parent: dict[str, str] = {}

        def find_root(team: str) -> str:
            while parent.setdefault(team, team) != team:
                parent[team] = parent[parent[team]]
                team = parent[team]
            return team

        for edge in zip(
            league_edges["team"].to_pylist(), league_edges["other"].to_pylist()
        ):
            smaller_root, larger_root = sorted(map(find_root, edge))
            parent[larger_root] = smaller_root
        return pa.table(
            {
                "league_id": pa.repeat(league_edges["league_id"][0], len(parent)),
                "team": list(parent),
                "group_team": [find_root(team) for team in parent],
            }
        )

    output_schema = "league_id bigint, team string, group_team string"
    return links.groupBy("league_id").applyInArrow(label_components, output_schema)


def _contract_to_stars(links: DataFrame) -> DataFrame:
    """Contract the graph until every team points to the smallest team code in its component.

    Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The iteration count grows with the logarithm of a
    component's size, not with its diameter. Edges always run from ``team`` to a smaller ``other``.
    """

    def with_smallest_neighbour(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy(*TEAM_KEY).agg(
            *aliased_columns(smallest="least(min(other), team)")
        )
        return join_group_aggregate(edges, smallest, TEAM_KEY)

    previous_checksum, checksum = None, ()
    while checksum != previous_checksum:
        bidirectional_edges = links.selectExpr(
            "league_id", "stack(2, team, other, other, team) AS (team, other)"
        )
        large_star = (
            with_smallest_neighbour(bidirectional_edges)
            .filter("other > team")
            .selectExpr("league_id", "other AS team", "smallest AS other")
        )
        small_star = with_smallest_neighbour(checkpoint(large_star)).selectExpr(
            "league_id", "explode(array(team, other)) AS team", "smallest AS other"
        )
        previous_checksum = checksum
        links, checksum = checkpoint_with_metric(
            small_star.filter("team != other").distinct(),
            "bit_xor(xxhash64(league_id, team, other))",
        )
    return links.selectExpr(
        "league_id", "explode(array(team, other)) AS team", "other AS group_team"
    ).distinct()
