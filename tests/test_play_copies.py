"""Test block-wise play deduplication against a plain ``distinct`` and join."""

from chalkline.operators import skew
from chalkline.operators.play_copies import deduplicate_plays
from chalkline.schemas import PLAY_KEY
from tests.builders import make_df
from tests.support import rows


def test_deduplication_matches_distinct_and_left_join(spark, monkeypatch):
    play_ids = [None, -(2**63), -4096, -1, 0, 1, 4095, 4096, 2**63 - 1]
    keys = [
        (game_id, play_id) for game_id in ("g1", "g2", None) for play_id in play_ids
    ]
    play_rows = [(*key, yards) for key in keys for yards in (1, 1, None, None)]
    plays = make_df(spark, "game_id string, play_id bigint, yards int", play_rows)
    annotation_rows = [
        (*key, index or None)
        for index, key in enumerate([*keys[1::2], ("unplayed", 1)])
    ]
    annotations = make_df(
        spark, "game_id string, play_id bigint, note int", annotation_rows
    )
    monkeypatch.setattr(skew, "TASK_BYTES", 2000)
    assert rows(deduplicate_plays(plays, len(play_rows))) == rows(plays.distinct())
    expected = plays.distinct().join(annotations, list(PLAY_KEY), "left")
    assert rows(deduplicate_plays(plays, len(play_rows), annotations)) == rows(expected)


def test_large_game_is_distributed_across_partitions(spark, monkeypatch):
    plays = spark.range(200_000).selectExpr(
        "string(id DIV 200000) AS game_id", "id AS play_id"
    )
    monkeypatch.setattr(skew, "TASK_BYTES", 1 << 20)
    partition_ids = deduplicate_plays(plays, 200_000).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        count for _, count in rows(partition_ids.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 50_000
