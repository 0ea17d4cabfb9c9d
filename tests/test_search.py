"""Test fuzzy name matching, nearest neighbours and connected components against exact results."""

import random
import string

import numpy as np
import pytest

from chalkline.operators import components, names
from chalkline.operators.neighbours import CellTree, nearest_neighbours
from chalkline.plans import ingestion, upcoming
from chalkline.plans.dataset import Dataset
from chalkline.schemas import FEATURES
from tests.builders import make_df, make_results
from tests.odd_tables import write_input
from tests.support import assert_same_rows, expected_result, rows


def test_matches_all_names_within_edit_distance_three(spark, tmp_path):
    rng = random.Random(3)

    def misspell(name):
        for _ in range(rng.randint(1, 5)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "x", "A", " ", "é", "🏈"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    known_teams = sorted(
        {
            (n % 40, "".join(rng.choices("abcdé🏈 ", k=rng.randint(0, 16))))
            for n in range(200)
        }
    )
    write_input(
        tmp_path,
        "teams",
        [
            {"league_id": league, "team_name": name, "team": "T"}
            for league, name in known_teams
        ],
    )
    events = [
        {
            "event_id": "e",
            "league_id": league,
            "home_team": misspell(name),
            "away_team": misspell(name),
        }
        for league, name in known_teams * 6
    ]
    write_input(tmp_path, "odds_events", events)
    expected = expected_result("suggest_team_aliases", str(tmp_path))
    assert set(expected["distance"].to_pylist()) == {0, 1, 2, 3, None}
    assert_same_rows(ingestion.suggest_team_aliases(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "prefix", ["united athletic club of ", "the very long common name " * 4]
)
def test_names_with_common_prefix_scale_linearly_and_match_reference(
    spark, tmp_path, prefix
):
    rng = random.Random(5)
    known_names = [
        prefix + "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(800)
    ]

    def misspell(name):
        for pos in rng.sample(range(len(name) - 14, len(name) - 3), rng.randint(2, 4)):
            name = name[:pos] + rng.choice(["", "?", "??"]) + name[pos + 1 :]
        return name

    misspelt = [misspell(name) for name in known_names]
    candidate_counts = []
    for count in (200, 800):
        query_df, index_df = (
            make_df(
                spark,
                f"league_id int, {column} string",
                [(1, name) for name in values[:count]],
            )
            for column, values in (("text", misspelt), ("known_text", known_names))
        )
        candidate_counts.append(
            names.candidate_pairs(query_df, index_df, edits=3, segments=5).count()
        )
    assert (
        candidate_counts[1] < 6 * candidate_counts[0] and candidate_counts[1] < 800 * 40
    )

    teams = [
        {"league_id": 1, "team_name": name, "team": "T"} for name in known_names[:150]
    ]
    events = [
        {"league_id": 1, "home_team": name, "away_team": name[1:]}
        for name in misspelt[:150]
    ]
    write_input(tmp_path, "teams", teams)
    write_input(tmp_path, "odds_events", events)
    actual = ingestion.suggest_team_aliases(spark, str(tmp_path))
    assert_same_rows(actual, expected_result("suggest_team_aliases", str(tmp_path)))


def make_vectors_df(spark, id_col, vectors):
    return make_df(
        spark, f"{id_col} int, vector array<double>", enumerate(vectors.tolist())
    ).repartition(3)


@pytest.mark.parametrize(
    ("point_count", "group_limit"),
    [(3000, 1_000_000), (600, 25), (4, 1_000_000), (0, 1_000_000)],
)
def test_nearest_neighbours_are_exact_with_many_duplicate_vectors(
    spark, limit_groups, point_count, group_limit
):
    limit_groups(group_limit)
    rng = np.random.default_rng(2)
    points, queries = (
        rng.normal(size=(count, 4)) * [1, 1, 0.1, 3] for count in (point_count, 150)
    )
    points[:, 0] = np.sign(points[:, 0])
    points[::3], queries[::3], queries[1] = 0, 0, 1000
    actual = nearest_neighbours(
        make_vectors_df(spark, "probe", queries),
        make_vectors_df(spark, "point", points),
        10,
        cell_points=40,
    )
    actual = actual.toPandas().sort_values(["probe", "neighbour_no"])

    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        np.sort(distances)[:, :10].ravel()
    )
    assert actual.distance.to_numpy() == pytest.approx(
        distances[actual.probe, actual.point]
    )
    assert not actual.duplicated(["probe", "point"]).any()


def test_cell_tree_query_prunes_most_cells():
    points = np.random.default_rng(0).normal(size=(200_000, 4))
    tree = CellTree.fit(points, depth=9, least=10)
    queries = points[:100]
    radii = np.array(
        [
            np.partition(np.linalg.norm(points - query, axis=1), 10)[10]
            for query in queries
        ]
    )
    assert np.bincount(tree.locate(points)).max() < 400
    assert len(tree.other_cells(queries, radii)[0]) / len(queries) < 5


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_similar_games_match_brute_force_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scales = Dataset(spark, data_dir).network.scaler.scales
    games = (
        expected_result("training_matrix", data_dir).to_pandas().set_index("game_id")
    )
    events = (
        expected_result("matchup_features", data_dir)
        .to_pandas()
        .set_index("event_id")[list(FEATURES)]
    )
    actual = (
        upcoming.find_similar_games(spark, data_dir)
        .toPandas()
        .sort_values("neighbour_no")
    )
    assert set(actual.event_id) == set(events.index)
    for event_id, neighbours in actual.groupby("event_id"):
        distances = (
            ((games[list(FEATURES)] - events.loc[event_id]) / scales) ** 2
        ).sum(axis=1) ** 0.5
        assert list(neighbours.neighbour_no) == list(range(1, 11))
        assert list(neighbours.distance) == pytest.approx(
            sorted(distances)[:10], abs=1e-9
        )
        assert list(neighbours.distance) == pytest.approx(
            list(distances[neighbours.game_id]), abs=1e-9
        )
        assert list(neighbours.home_win) == list(games.home_win[neighbours.game_id])


@pytest.mark.parametrize("group_limit", [1_000_000, 20])
def test_path_and_star_graphs_each_form_one_component(spark, limit_groups, group_limit):
    limit_groups(group_limit)
    path_nodes = random.Random(0).sample([f"c{number:02d}" for number in range(64)], 64)
    games = [(*edge, 1) for edge in zip(path_nodes, path_nodes[1:])] + [
        ("hub", f"f{n % 30:02d}", 1) for n in range(45)
    ]
    actual = components.schedule_components(make_results(spark, games))
    assert rows(actual.groupBy("group_team", "group_size", "group_games").count()) == [
        ("c00", 64, 63, 64),
        ("f00", 31, 45, 31),
    ]
    assert actual.where("team = 'hub'").first().opponents == 30
