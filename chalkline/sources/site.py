"""Publish the report as one HTML page per league, each written and committed by a Spark task."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.display import html_text
from chalkline.functions.values import aliased_columns
from chalkline.operators.ordered import OrderedGroups, global_index
from chalkline.operators.skew import groups_fit_in_task
from chalkline.runtime import get_shuffle_partitions
from chalkline.schemas import SIDES, both_sides
from chalkline.sources.folders import VersionedFolder

DISPLAY_COLUMNS = both_sides("team", "us_odds", "win_prob", "edge")
# Subdirectory of the site with a manifest of the pages written by each completed publication.
PUBLICATIONS = "publications"

_PAGE_SUFFIX = "_upcoming_predictions.html"
_PAGE_ORDER = "struct(commence_time IS NULL AS is_undated, commence_time, event_id)"
_FRAGMENT_GAMES = 1_000
_TOP, _GAMES, _BOTTOM = range(3)

# Striped table with right-aligned numbers; positive edges are green and negative edges red.
_STYLE = (
    "table{border-collapse:collapse;font:15px/1.7 system-ui,sans-serif}"
    "caption{font-size:1.3em;text-align:left}"
    "thead{border-bottom:2px solid}"
    "tbody tr:nth-child(even){background:whitesmoke}"
    "th,td{padding:0 .9em;text-align:left}"
    "tr>:nth-child(n+3){font-variant-numeric:tabular-nums;text-align:right}"
    ".positive{color:green;font-weight:600}"
    ".negative{color:red}"
)
_PAGE_HEADER = (
    "<!DOCTYPE html><html><head><meta charset='utf-8'><title>League %1$d</title>"
    f"<style>{_STYLE}</style></head><body><table>"
    "<caption>League %1$d: upcoming games and betting edges</caption>"
    f"<thead><tr>{''.join(f'<th>{name}</th>' for name in DISPLAY_COLUMNS)}</tr></thead><tbody>"
)
_ROW_TEMPLATE = "<tr>" + "<td>%s</td>" * 6 + "<td class='%s'>%s</td>" * 2 + "</tr>"
_PAGE_FOOTER = "</tbody></table></body></html>"


def page_name() -> Column:
    """Return the path of a league's page, relative to the site root."""
    return F.concat(F.col("league_id").cast("string"), F.lit(_PAGE_SUFFIX))


def with_page_positions(games: DataFrame) -> DataFrame:
    """Add each game's ``page`` and its ``row_no`` on that page, by start time with nulls last."""
    with_sort_key = games.select("*", *aliased_columns(_rank=_PAGE_ORDER))
    numbered = (
        OrderedGroups.of(with_sort_key, ["league_id"], ["_rank"])
        .with_totals_before(_above="1")
        .rows
    )
    return numbered.select(
        *games.columns, *aliased_columns(page=page_name(), row_no="int(_above + 1)")
    )


def page_parts(report: DataFrame, leagues: DataFrame) -> DataFrame:
    """Render each league's page as ``html`` fragments, to be sorted by ``section`` and ``rank``.

    If a league has too many games for one task to sort, the games are sorted across the cluster and
    concatenated into larger fragments, which the task that writes the page only has to copy.
    """
    value_cols = both_sides("us_odds", "win_prob")
    value_cols += [
        f"{side}_{suffix}" for side in SIDES for suffix in ("edge_class", "edge")
    ]
    teams = map(html_text, both_sides("team"))
    row_html = F.format_string(
        _ROW_TEMPLATE, *teams, *(F.expr(f"nvl({name}, '')") for name in value_cols)
    )
    games = report.select(
        "league_id",
        *aliased_columns(section=F.lit(_GAMES), rank=_PAGE_ORDER, html=row_html),
    )
    if not groups_fit_in_task(report, ["league_id"]):
        indexed_games, _ = global_index(games, ["league_id", "rank"], "place")
        fragment_key = aliased_columns(rank=f"place DIV {_FRAGMENT_GAMES}")
        games = indexed_games.groupBy("league_id", "section", *fragment_key).agg(
            *aliased_columns(
                html="array_join(sort_array(collect_list(struct(place, html))).html, '\\n')"
            )
        )
    header = F.format_string(_PAGE_HEADER, "league_id")
    footer = F.lit(_PAGE_FOOTER)
    header_and_footer = F.stack(
        F.lit(2), F.lit(_TOP), header, F.lit(_BOTTOM), footer
    ).alias("section", "html")
    return games.unionByName(
        leagues.select("league_id", header_and_footer), allowMissingColumns=True
    )


def write_site(report: DataFrame, path: str, label: str = "run") -> None:
    """Publish each league's page at the fixed address ``<league_id>_upcoming_predictions.html``.

    A task writes a page under a hidden name and then renames it over the earlier one. So wherever a
    run stops, each address shows the old page or the new one, whole, and a task can be repeated. A
    league that no longer has games gets an empty table instead of its stale one.

    Tasks reach the folder through PyArrow: it may be mounted, or on S3, GCS, Azure or HDFS.
    """
    spark = report.sparkSession
    games = report.filter("league_id IS NOT NULL")
    site_uri = VersionedFolder(spark, path).create()
    leagues = (
        games.select("league_id").union(_list_published_leagues(spark, path)).distinct()
    )
    # Per-file overhead dominates for small files, so fix the partition count to prevent coalescing.
    by_league = page_parts(games, leagues).repartition(
        get_shuffle_partitions(spark), "league_id"
    )
    parts = by_league.sortWithinPartitions("league_id", "section", "rank")
    manifest = parts.select(
        *aliased_columns(page=page_name()), "section", "html"
    ).mapInArrow(partial(_commit_pages, address=site_uri), "page string, bytes bigint")
    with VersionedFolder(spark, f"{path}/{PUBLICATIONS}").publish(label) as staging:
        manifest.write.parquet(staging)


def commit_page(fs: FileSystem, path: str, parts: Iterable[tuple[int, str]]) -> int:
    """Overwrite a page with the given ``(section, html)`` parts and return the bytes written.

    A task's input can be truncated without an error, so the page is committed only if it ends with
    its footer.
    """
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    section = None
    bytes_written = 0
    stream = fs.open_output_stream(
        temp_path, None, 1 << 20, {"Content-Type": "text/html"}
    )
    try:
        with stream:
            for section, html in parts:
                bytes_written += stream.write(f"{html}\n".encode())
        if section != _BOTTOM:
            raise EOFError(f"The rows of {name} ended early")
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
    return bytes_written


def _commit_pages(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(address)
    parts = (part for batch in batches for part in zip(*batch.to_pydict().values()))
    for page, page_rows in groupby(parts, itemgetter(0)):
        bytes_written = commit_page(
            fs, f"{folder}/{page}", (part[1:] for part in page_rows)
        )
        yield pa.record_batch({"page": [page], "bytes": [bytes_written]})


def _list_published_leagues(spark: SparkSession, path: str) -> DataFrame:
    pages = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{_PAGE_SUFFIX}")
    league_id = F.regexp_extract("path", rf"/(-?\d+){_PAGE_SUFFIX}$", 1).try_cast(
        "bigint"
    )
    return pages.select(*aliased_columns(league_id=league_id)).dropna()
