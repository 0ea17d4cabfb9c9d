"""Test static site publishing and crash recovery."""

import html
import re
from datetime import timedelta

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException

from chalkline import runtime
from chalkline.operators.predictions import edge_report
from chalkline.schemas import PREDICTIONS
from chalkline.sources import site
from chalkline.sources.folders import VersionedFolder
from chalkline.sources.tables import literal_table
from tests.builders import NOON
from tests.interruptions import SimulatedCrash
from tests.support import rows


def make_report(spark, games):
    return edge_report(
        literal_table(spark, games, PREDICTIONS).repartition(5), "commence_time"
    )


def make_one_game_per_league_report(spark, leagues, home_team):
    games = [
        {"event_id": f"e{n}", "league_id": n, "home_team": home_team} for n in leagues
    ]
    return make_report(spark, games)


def read_published_home_teams(site_dir):
    """Return the home teams on each league's page, asserting that every page is complete."""
    pages = {
        int(path.name.split("_")[0]): path.read_text()
        for path in site_dir.glob("*.html")
    }
    for page in pages.values():
        assert page.startswith("<!DOCTYPE html>") and page.endswith("</html>\n")
        assert page.count("<table>") == page.count("</table>") == 1
    return {
        league: re.findall("<tr><td>(.*?)<", page) for league, page in pages.items()
    }


@pytest.mark.parametrize("limit", [1_000_000, 20])
def test_each_league_has_one_sorted_table_at_stable_path_regardless_of_size(
    spark, tmp_path, configure, limit
):
    start_times = [NOON + timedelta(hours=1), None, NOON]
    games = [
        dict.fromkeys(["event_id", "home_team"], f"e{n % 7}-{n}")
        | {"league_id": min(n, 1), "commence_time": start_times[n % 3]}
        for n in range(2500)
    ]
    configure(runtime.GROUP_LIMIT_SETTING, limit)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    site.write_site(make_report(spark, games), str(tmp_path))

    nulls_last_time = NOON + timedelta(days=1)
    sorted_games = sorted(
        games[1:], key=lambda g: (g["commence_time"] or nulls_last_time, g["event_id"])
    )
    assert read_published_home_teams(tmp_path) == {
        0: ["e0-0"],
        1: [game["event_id"] for game in sorted_games],
    }
    assert rows(
        site.with_page_positions(make_report(spark, games)),
        "page",
        "row_no",
        "event_id",
    ) == [
        (f"{league}_upcoming_predictions.html", *row)
        for league in (0, 1)
        for row in enumerate(read_published_home_teams(tmp_path)[league], start=1)
    ]


def test_names_are_escaped_and_edges_coloured(spark, tmp_path):
    unsafe_name = '<i>"Tabs"\t& lines é\n'
    site_dir = tmp_path / "sité 100%"
    game = {"home_team": unsafe_name, "home_edge": 0.1, "away_edge": -0.2}
    games = [game | {"event_id": f"e{n}", "league_id": -(n % 2)} for n in range(5)]
    site.write_site(make_report(spark, games), str(site_dir))
    teams = {
        league: list(map(html.unescape, names))
        for league, names in read_published_home_teams(site_dir).items()
    }
    assert teams == {0: [unsafe_name] * 3, -1: [unsafe_name] * 2}
    page = (site_dir / "-1_upcoming_predictions.html").read_text()
    assert "<td class='positive'>10.0%</td><td class='negative'>-20.0%</td>" in page


def test_clears_stale_rows_for_league_without_games(spark, tmp_path):
    site.write_site(
        make_one_game_per_league_report(spark, [1, -2], "old"), str(tmp_path)
    )
    site.write_site(
        make_one_game_per_league_report(spark, [1, 3], "new"), str(tmp_path)
    )
    assert read_published_home_teams(tmp_path) == {1: ["new"], -2: [], 3: ["new"]}


def test_task_failure_leaves_no_partial_pages_and_rerun_completes(
    spark, tmp_path, monkeypatch
):
    site.write_site(
        make_one_game_per_league_report(spark, range(40), "old"), str(tmp_path), "first"
    )
    publish_log = VersionedFolder(spark, tmp_path / site.PUBLICATIONS)
    original_page_parts = site.page_parts
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="ended early"
    ):
        truncation_filter = "league_id < 39 OR section < 2"
        patch.setattr(
            site,
            "page_parts",
            lambda *tables: original_page_parts(*tables).filter(truncation_filter),
        )
        site.write_site(
            make_one_game_per_league_report(spark, range(40), "new"),
            str(tmp_path),
            "second",
        )
    pages = read_published_home_teams(tmp_path)
    assert len(pages) == 40 and pages[39] == ["old"] and publish_log.is_at("first")
    assert {team for (team,) in pages.values()} == {"old", "new"}

    rename_calls = []
    original_rename = VersionedFolder.rename
    monkeypatch.setattr(
        VersionedFolder,
        "rename",
        lambda *args: rename_calls.append(args) or original_rename(*args),
    )
    site.write_site(
        make_one_game_per_league_report(spark, range(40), "new"),
        str(tmp_path),
        "second",
    )
    assert read_published_home_teams(tmp_path) == dict.fromkeys(
        range(40), ["new"]
    ) and publish_log.is_at("second")
    assert len(rename_calls) == 1


@pytest.mark.parametrize("written", range(4))
def test_page_commit_is_atomic(tmp_path, written):
    page = tmp_path / "page.html"
    page.write_text("old")

    def yield_parts_then_crash():
        for part in list(enumerate(["top", "x" * 3_000_000, "bottom"]))[:written]:
            yield part
            assert page.read_text() == "old"
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        site.commit_page(LocalFileSystem(), str(page), yield_parts_then_crash())
    assert list(tmp_path.iterdir()) == [page] and page.read_text() == "old"
