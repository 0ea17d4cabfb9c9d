"""Test that ordered calculations give the same results with and without slicing skewed groups."""

import random
from itertools import groupby

import pytest

from chalkline.operators.ordered import OrderedGroups, as_of_join
from chalkline.operators.skew import SLICE, dispatch_by_group_size
from chalkline.runtime import checkpoint
from tests.builders import make_df
from tests.support import rows


@pytest.fixture(params=[1_000_000, 20], ids=["whole", "sliced"])
def group_limit(request, limit_groups):
    limit_groups(request.param)
    return request.param


def test_window_calculations_match_reference_implementation(spark, group_limit):
    rng = random.Random(0)
    input_rows = [
        (key, position, None if 60 < position < 200 else rng.choice([1, 1, 1, 5, None]))
        for key, count in [("cold", 4), ("hot", 300), ("lone", 1)]
        for position in range(count)
    ]
    expected = []
    for _, group_rows in groupby(input_rows, key=lambda row: row[0]):
        history = []
        for key, position, value in group_rows:
            non_null = [previous for previous in history if previous is not None]
            history.append(value)
            expected.append(
                (
                    key,
                    position,
                    sum(non_null),
                    non_null[-1] if non_null else None,
                    len(list(groupby(history))),
                )
            )

    duplicated_df = make_df(
        spark, "key string, place int, value int", input_rows + input_rows[::3]
    )
    ordered = OrderedGroups.of(duplicated_df, ["key"], ["place"], census=duplicated_df)
    actual = (
        ordered.with_totals_before(total="value")
        .with_latest_before(latest="value")
        .with_runs("run", ["value"])
    )
    assert rows(actual.rows, "key", "place", "total", "latest", "run") == expected
    if group_limit < 300:
        assert max(count for _, count in rows(ordered.rows.groupBy(SLICE).count())) < 60


def test_as_of_join_returns_latest_state_at_or_before_each_request(spark, group_limit):
    rng = random.Random(1)
    requests = [
        (rng.choice("hhhhcn"), rng.randrange(12), request_id)
        for request_id in range(200)
    ]
    states = [
        (rng.choice("hhhhcs"), rng.randrange(2, 12), version) for version in range(60)
    ]
    joined = as_of_join(
        make_df(spark, "key string, asked int, request int", requests),
        make_df(spark, "key string, known int, version int", states),
        ["key"],
        ["asked", "request"],
        ["known", "version"],
    )
    assert rows(joined, "request", "state.version") == [
        (
            request_id,
            max(
                (s[1:] for s in states if s[0] == key and s[1] <= as_of), default=[None]
            )[-1],
        )
        for key, as_of, request_id in requests
    ]


def test_only_oversized_groups_use_distributed_path(spark, limit_groups):
    limit_groups(3)
    routed = dispatch_by_group_size(
        make_df(spark, "key string", [(key,) for key in "aaabbbbc"]),
        ["key"],
        in_task=lambda df: df.selectExpr("key", "'task' AS way"),
        distributed=lambda df: df.selectExpr("key", "'cluster' AS way"),
    )
    assert rows(routed.groupBy("key", "way").count()) == [
        ("a", "task", 3),
        ("b", "cluster", 4),
        ("c", "task", 1),
    ]


def test_checkpoint_prevents_size_estimate_blowup_in_repeated_self_joins(spark):
    df = spark.range(0, 3, 1, 1)
    for _ in range(30):
        df = checkpoint(df.join(df, "id"))
    assert df.count() == 3
