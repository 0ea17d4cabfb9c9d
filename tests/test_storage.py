"""Tests for versioned folders, keyed tables, CSV I/O and model persistence."""

from types import SimpleNamespace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from chalkline import runtime
from chalkline.models.network import (
    load_network,
    network_to_df,
    get_network,
    save_network,
)
from chalkline.models.training import flatten_layers
from chalkline.plans.history import build_game_features
from chalkline.schemas import PREDICTIONS
from chalkline.sources import stores
from chalkline.sources.folders import VersionedFolder
from chalkline.sources.keyed_table import BUCKETS_SETTING, AppendOnlyTable, KeyedTable
from chalkline.sources.tables import MissingColumnsError, literal_table
from tests.builders import NOON, make_df, make_play, make_random_network, table
from tests.support import rows

KEY_VALUE_SCHEMA = {"key": "int", "value": "string"}


def create_key_value_df(spark, *records):
    return make_df(spark, "key int, value string", records)


def test_write_overwrites_and_failed_write_keeps_previous_version(spark, tmp_path):
    for value in ("old", "new"):
        stores.write_table(create_key_value_df(spark, (1, value)), str(tmp_path))
    with pytest.raises(RuntimeError), VersionedFolder(
        spark, tmp_path
    ).publish() as staging_dir:
        create_key_value_df(spark, (1, "half")).write.parquet(staging_dir)
        raise RuntimeError("stopped")
    assert rows(stores.read_stored(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == [
        (1, "new")
    ]


def test_read_raises_when_only_write_failed(spark, tmp_path):
    with pytest.raises(RuntimeError), VersionedFolder(
        spark, tmp_path
    ).publish() as staging_dir:
        create_key_value_df(spark, (1, "half")).write.parquet(staging_dir)
        raise RuntimeError("stopped")
    with pytest.raises(FileNotFoundError):
        stores.read_stored(spark, str(tmp_path), KEY_VALUE_SCHEMA)


def test_keyed_table_upserts_deletes_compacts_and_ignores_replays(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2
    )
    assert rows(keyed_table.read()) == []
    keyed_table.write(
        create_key_value_df(spark, (1, "a"), (2, "b"), (3, "c")), "batch-1"
    )
    snapshot_df = keyed_table.read()
    keyed_table.write(
        create_key_value_df(spark, (1, None), (2, "B")).selectExpr(
            "*", "key = 2 AS _deleted"
        ),
        "batch-2",
    )
    assert rows(keyed_table.read()) == [(1, None), (3, "c")]
    keyed_table.write(create_key_value_df(spark, (2, "back")), "batch-11")
    keyed_table.write(create_key_value_df(spark, (1, "replayed")), "batch-1")
    keyed_table.write(create_key_value_df(spark, (3, "C")), "batch-12")
    assert rows(keyed_table.read()) == [(1, None), (2, "back"), (3, "C")]
    assert (
        len({path.rsplit("/", 1)[0] for path in keyed_table.read().inputFiles()}) == 2
    )
    assert keyed_table.labels() == ["batch-1", "batch-2", "batch-11", "batch-12"]
    assert rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_append_only_table_writes_are_idempotent(spark, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for label in ("batch-0", "batch-1", "batch-1"):
        append_table.write(create_key_value_df(spark, (1, label)), label)
    assert rows(append_table.read()) == [(1, "batch-0"), (1, "batch-1")]


def test_append_only_table_compacts_by_generation(spark, tmp_path):
    append_table = AppendOnlyTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, bucket_by=["key"], compact_after=1
    )
    for batch_id in range(7):
        append_table.write(
            create_key_value_df(spark, (1, f"batch-{batch_id}")), f"batch-{batch_id}"
        )
    assert [value for _, value in rows(append_table.read())] == append_table.labels()
    assert (
        len(append_table.labels()) == 7 and len(append_table.read().inputFiles()) == 3
    )


def test_read_checks_only_live_versions_and_ignores_incomplete_compaction(
    spark, tmp_path, monkeypatch
):
    append_table = AppendOnlyTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, compact_after=3
    )
    for batch_id in range(5):
        append_table.write(
            create_key_value_df(spark, (batch_id, "kept")), f"batch-{batch_id}"
        )
    (tmp_path / "v000007-compacted-2").mkdir()
    checked_labels = []
    original_is_published = VersionedFolder.is_published

    def spy_is_published(folder, version):
        checked_labels.append(version.label)
        return original_is_published(folder, version)

    monkeypatch.setattr(VersionedFolder, "is_published", spy_is_published)
    assert rows(append_table.read()) == [(batch_id, "kept") for batch_id in range(5)]
    assert checked_labels == ["compacted-2", "batch-4", "compacted-1"]
    assert VersionedFolder(spark, tmp_path).is_at("batch-4")


def test_read_matching_prunes_buckets_after_bucket_setting_changes(
    spark, tmp_path, configure
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], bucket_by=["key"]
    )
    keyed_table.write(
        create_key_value_df(spark, *((key, "old") for key in range(200))), "all"
    )
    configure(BUCKETS_SETTING, 5)
    changes_df = create_key_value_df(spark, (7, "new"), (8, None)).selectExpr(
        "*", "key = 8 AS _deleted"
    )
    keyed_table.write(changes_df, "some")
    assert rows(keyed_table.read_matching(spark.range(6, 9).toDF("key"))) == [
        (6, "old"),
        (7, "new"),
    ]
    assert (
        len(
            keyed_table.read_matching(
                create_key_value_df(spark, (7, None))
            ).inputFiles()
        )
        == 2
    )
    assert (
        rows(keyed_table.read_matching(create_key_value_df(spark))) == []
        and keyed_table.read().count() == 199
    )


def test_csv_integer_columns_accept_nan_and_decimal_points(spark, tmp_path):
    raw_values = {
        "sack": "NaN",
        "passer_id": "NaN",
        "qb_hit": "1.0",
        "play_id": f"{2**62 + 1}.0",
    }
    plays_df = table(spark, "plays", [make_play()]).withColumns(
        {k: F.lit(v) for k, v in raw_values.items()}
    )
    stores.write_plays_csv(plays_df, str(tmp_path))
    actual_df = stores.read_plays_csv(spark, str(tmp_path))
    assert rows(actual_df, *raw_values) == [(None, None, 1, 2**62 + 1)]


@pytest.mark.parametrize("text", ['said "go", left', "two\nlines"])
def test_large_csv_is_read_into_multiple_partitions(spark, tmp_path, configure, text):
    plays_df = table(
        spark, "plays", [make_play(play_id=n, play_text=text) for n in range(2000)]
    )
    stores.write_plays_csv(plays_df, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", "32k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    actual_df = stores.read_plays_csv(spark, str(tmp_path))
    assert actual_df.rdd.getNumPartitions() > 3 and rows(actual_df) == rows(plays_df)


def test_build_game_features_raises_on_missing_required_column(spark, tmp_path):
    table(spark, "plays", [make_play()]).drop("epa", "sack").write.parquet(
        f"{tmp_path}/plays.parquet"
    )
    with pytest.raises(MissingColumnsError, match="columns epa$"):
        build_game_features(spark, str(tmp_path))


def test_read_plays_csv_raises_on_malformed_number(spark, tmp_path):
    plays_df = table(spark, "plays", [make_play()]).selectExpr(
        "* EXCEPT (epa)", "'0,5' AS epa"
    )
    stores.write_plays_csv(plays_df, str(tmp_path))
    with pytest.raises(Py4JJavaError, match="0,5"):
        stores.read_plays_csv(spark, str(tmp_path)).collect()


def test_read_predictions_parses_malformed_number_as_null(spark, tmp_path):
    (tmp_path / "edited.csv").write_text(
        ",".join(PREDICTIONS) + "\ne,1,H,A,,,TBD,n/a,2,0.5,0.5,,NaN,?,0.1\n"
    )
    actual_df = stores.read_predictions(spark, str(tmp_path))
    assert dict(actual_df.dtypes) == PREDICTIONS
    assert rows(actual_df)[0][4:] == (
        None,
        None,
        None,
        None,
        2.0,
        0.5,
        0.5,
        None,
        None,
        None,
        0.1,
    )


def test_predictions_round_trip_preserves_special_strings_and_precision(
    spark, tmp_path
):
    game = {
        "event_id": "",
        "home_team": ' a,"b"\n',
        "home_team_abbr": "NA",
        "commence_time": NOON.replace(microsecond=123_456),
        "home_win_prob": 1 / 3,
    }
    predictions_df = literal_table(spark, [game], PREDICTIONS)
    stores.write_predictions(predictions_df, str(tmp_path))
    assert rows(stores.read_predictions(spark, str(tmp_path))) == rows(predictions_df)


def test_saved_network_round_trips_exactly(spark, tmp_path):
    network = make_random_network(0)
    save_network(spark, network, str(tmp_path))
    loaded = load_network(spark, str(tmp_path))
    assert loaded.scaler == network.scaler
    assert np.array_equal(flatten_layers(loaded.layers), flatten_layers(network.layers))
    with pytest.raises(LookupError):
        get_network(network_to_df(spark, network, "candidate"))


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert runtime.resolve_output_folder(configured_session, None).startswith(
        "hdfs:///shared/"
    )
