"""Tests for the raw odds feed. Responses are synthetic, and some are intentionally corrupted."""

import json

import pytest

from chalkline.operators.fixtures import flatten_odds
from chalkline.plans.ingestion import ingest_odds_feed
from chalkline.sources import odds_feed
from chalkline.sources.folders import VersionedFolder
from tests.builders import NOON, make_bookmaker, table
from tests.odd_tables import write_input
from tests.support import rows

EVENT = {
    "id": "e1",
    "commence_time": "2025-12-28T18:00:00Z",
    "home_team": "Hosts",
    "away_team": "Guests",
    "bookmakers": [
        make_bookmaker("first", ("Guests", 2.5), ("Hosts", 1.6)),
        make_bookmaker("next", ("Hosts", 9)),
    ],
}
RESPONSE_BODY = json.dumps([EVENT]).encode()


def make_response(response_id, text, status=200):
    return {
        "response_id": response_id,
        "league_id": 1,
        "fetched_at": NOON,
        "http_status": status,
        "json_text": text,
    }


def test_response_must_be_complete_strict_json_array(spark):
    valid_json = json.dumps([EVENT])
    malformed = [
        None,
        "",
        "null",
        json.dumps(EVENT),
        valid_json[:-1],
        valid_json[:150],
        f"{valid_json} trailing",
        f"{valid_json}{valid_json}",
        f'{valid_json}, "more": 1',
        valid_json.replace('"', "'"),
        valid_json.replace("2.5", "NaN"),
        valid_json.replace("2.5", "2 5"),
        valid_json[:-1] + ",]",
        f"{valid_json},{valid_json}",
        f'{valid_json}],"x":[[1]',
        f'{valid_json}],"complete":true}} junk',
        f'{valid_json},[{{"id":"guess"}}]] junk',
    ]
    responses = [
        make_response(i, text)
        for i, text in enumerate([*malformed, " [ ] ", f"\n{valid_json}\n"])
    ]
    parsed = odds_feed.parse_responses(
        table(spark, "odds_responses", [*responses, make_response(99, valid_json, 503)])
    )
    verdicts = [verdict for _, verdict in rows(parsed, "response_id", "verdict")]
    assert verdicts == ["malformed"] * len(malformed) + ["empty", "ok", "http_error"]


def test_feed_without_valid_events_is_quarantined_and_raises(spark, tmp_path):
    incomplete_json = json.dumps(
        [EVENT | {"id": None}, {"id": "e2", "home_team": "Hosts"}]
    )
    write_input(
        tmp_path,
        "odds_responses",
        [
            make_response(1, "[]"),
            make_response(2, incomplete_json),
            make_response(3, None, 504),
        ],
    )
    with pytest.raises(odds_feed.EmptyFeedError):
        ingest_odds_feed(spark, str(tmp_path), str(tmp_path / "out"))
    quarantined = spark.read.parquet(
        VersionedFolder(spark, tmp_path / "out/feed_quarantine").current()
    )
    assert rows(quarantined, "response_id", "place", "reason") == [
        (1, None, "empty"),
        (2, 0, "missing id"),
        (2, 1, "missing away_team"),
        (3, None, "http_error"),
    ]


def test_odds_from_response_files_use_first_bookmaker_prices(spark, tmp_path):
    unpriced_events = [
        EVENT | {"id": "e2", "bookmakers": []},
        EVENT | {"id": "e3", "bookmakers": [{"markets": []}]},
    ]
    (tmp_path / "answer.json").write_text(
        json.dumps([EVENT, *unpriced_events], indent=1)
    )
    flattened = flatten_odds(odds_feed.read_odds(spark, str(tmp_path)))
    assert rows(flattened, "event_id", "home_decimal_odds", "away_decimal_odds") == [
        ("e1", 1.6, 2.5),
        ("e2", None, None),
        ("e3", None, None),
    ]


@pytest.mark.parametrize(
    "body",
    [
        b'{"message": "quota reached"}',
        json.dumps(EVENT).encode(),
        RESPONSE_BODY + b" junk",
        RESPONSE_BODY + b"\n" + RESPONSE_BODY,
        RESPONSE_BODY[:-20],
        RESPONSE_BODY.replace(b"Hosts", b"H\xf6sts"),
        RESPONSE_BODY.replace(b"away_team", b"visitors"),
        RESPONSE_BODY.replace(b"2.5", b'"evens"'),
        b"",
    ],
)
def test_read_odds_raises_if_any_response_is_invalid(spark, tmp_path, body):
    (tmp_path / "good.json").write_bytes(RESPONSE_BODY)
    (tmp_path / "bad.json").write_bytes(body)
    with pytest.raises(odds_feed.MalformedFeedError, match="bad.json"):
        odds_feed.read_odds(spark, str(tmp_path))


def test_rejects_type_mismatches_but_allows_nulls_and_extra_fields(spark, tmp_path):
    invalid_overrides = [
        {"id": {"a": 1}},
        {"id": 7},
        {"home_team": ["Hosts"]},
        {"away_team": True},
        {"commence_time": 1766944800},
        {"bookmakers": "none"},
        {"bookmakers": {"markets": []}},
        {"bookmakers": [{"markets": [3]}]},
        {"bookmakers": [make_bookmaker("b", ("Hosts", "cheap"))]},
    ]
    valid_overrides = [
        {"commence_time": None, "bookmakers": None},
        {"bookmakers": [None, {"markets": [{"outcomes": [None, {}]}]}]},
        {
            "bookmakers": [
                make_bookmaker(None, ("Hosts", 2), ("Guests", 1e30), ("Draw", None))
            ]
        },
        {"sport": {"id": 1}},
    ]
    for i, override in enumerate(invalid_overrides + valid_overrides):
        (tmp_path / f"{i:02}.json").write_text(json.dumps([EVENT, EVENT | override]))
    parsed = odds_feed.parse_responses(odds_feed.read_responses(spark, str(tmp_path)))
    verdicts = [verdict for _, verdict in rows(parsed, "response_id", "verdict")]
    assert verdicts == ["wrong type"] * len(invalid_overrides) + ["ok"] * len(
        valid_overrides
    )


def test_read_odds_raises_on_empty_feed(spark, tmp_path):
    (tmp_path / "answer.json").write_text("[]")
    with pytest.raises(odds_feed.EmptyFeedError):
        odds_feed.read_odds(spark, str(tmp_path))


def test_infers_league_from_partition_path_and_quarantines_invalid_responses(
    spark, tmp_path
):
    files = {
        "league_id=-3/day 1/ré%20.json": b"\xef\xbb\xbf" + RESPONSE_BODY,
        "league_id=4/idle.json": b"[]",
        "league_id=4/none.json": b"",
        "loose.json": RESPONSE_BODY,
    }
    for name, body in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(body)
    events = odds_feed.read_odds(
        spark, f"{tmp_path}/in", 9, quarantine=f"{tmp_path}/aside"
    )
    assert rows(events, "league_id", "event_id") == [(-3, "e1"), (9, "e1")]
    quarantined = spark.read.parquet(
        VersionedFolder(spark, tmp_path / "aside").current()
    )
    assert rows(quarantined, "league_id", "reason") == [(4, "empty"), (4, "malformed")]
