"""Test that stored tables match a full rebuild after revisions and incremental batches."""

import pyarrow.parquet as pq

from chalkline.operators import revisions
from chalkline.plans import maintenance
from chalkline.plans.dataset import Dataset
from chalkline.schemas import FEATURES, GAME_FEATURES, PLAY_KEY
from chalkline.sources.keyed_table import KeyedTable
from tests.interruptions import run_with_crashes
from tests.support import assert_same_rows, expected_result, run_sql


def expected_features(plays, data_dir):
    data_dir.mkdir()
    pq.write_table(plays, data_dir / "plays.parquet")
    return expected_result("game_features", str(data_dir))


def test_apply_revisions_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    state_table = KeyedTable(
        spark, str(tmp_path), revisions.PLAY_STATE_SCHEMA, PLAY_KEY, compact_after=2
    )
    state_table.write(revisions.initial_play_states(dataset.plays), "original")
    revisions_df = dataset.table("play_revisions")
    for predicate in (
        "revised_at > '2024-02-15'",
        "revision_id % 2 = 0",
        "revised_at < '2024-02-15'",
        "true",
    ):
        maintenance.apply_revisions(state_table, revisions_df.where(predicate))
    assert state_table.written_by(state_table.labels()[-1]).isEmpty()
    assert_same_rows(
        revisions.filter_active_plays(state_table.read()),
        expected_result("merge_play_revisions", odd_dir),
    )


def test_merge_resumes_after_crash(spark, odd_dir, tmp_path):
    merged = run_with_crashes(
        lambda: maintenance.merge_play_revisions(spark, odd_dir, str(tmp_path)),
        "original",
    )
    assert_same_rows(merged, expected_result("merge_play_revisions", odd_dir))


def test_feature_refresh_matches_full_rebuild_and_rerun_writes_no_rows(
    spark, odd_dir, tmp_path
):
    before = expected_features(
        run_sql("SELECT DISTINCT * FROM plays", odd_dir), tmp_path / "before"
    )
    after = expected_features(
        expected_result("merge_play_revisions", odd_dir), tmp_path / "after"
    )
    first_run, second_run = (
        maintenance.refresh_revised_features(spark, odd_dir, str(tmp_path))
        for _ in range(2)
    )
    feature_table = KeyedTable(
        spark, f"{tmp_path}/revised_features", GAME_FEATURES, ["game_id"]
    )
    assert_same_rows(feature_table.read(), after)
    assert feature_table.written_by(feature_table.labels()[-1]).isEmpty()
    assert_same_rows(second_run, first_run)

    columns = ["home_win", *FEATURES]
    old, new = (
        table.to_pandas().set_index("game_id")[columns] for table in (before, after)
    )
    is_unchanged = (old.fillna(1e6) - new.fillna(1e6)).abs().max(axis=1) <= 1e-9
    change_kinds = {
        game_id: "same" if same else "changed" for game_id, same in is_unchanged.items()
    }
    change_kinds |= dict.fromkeys(new.index.difference(old.index), "added")
    change_kinds |= dict.fromkeys(old.index.difference(new.index), "removed")
    actual = first_run.toPandas().set_index("game_id")
    assert (
        actual.change_kind.to_dict() == change_kinds
        and len(set(change_kinds.values())) == 4
    )
    assert (
        actual[columns].fillna(1e6) - new.reindex(actual.index).fillna(1e6)
    ).abs().max(axis=None) < 1e-9


def test_feature_table_matches_full_rebuild_after_each_batch(spark, odd_dir, tmp_path):
    plays = Dataset(spark, odd_dir).plays.selectExpr(
        "*",
        "IF(season = 2025 AND league_id = 1, 1 + pmod(play_id, 2), pmod(play_id, 2)) AS batch",
    )
    feature_table = maintenance.delivered_features(spark, str(tmp_path))
    for batch_id in range(3):
        maintenance.upsert_play_batch(
            plays.where(f"batch = {batch_id}"), batch_id, str(tmp_path)
        )
        expected = expected_features(
            plays.where(f"batch <= {batch_id}").toArrow(), tmp_path / str(batch_id)
        )
        assert_same_rows(feature_table.read().select(*GAME_FEATURES), expected)
    last_write = feature_table.written_by(feature_table.labels()[-1])
    assert last_write.where("league_id != 1 OR season < 2025").isEmpty()


def test_incremental_load_resumes_after_crash_between_writes(spark, odd_dir, tmp_path):
    result = run_with_crashes(
        lambda: maintenance.incremental_game_features(spark, odd_dir, str(tmp_path)),
        "batch-2025",
    )
    assert_same_rows(result, expected_result("incremental_game_features", odd_dir))


def test_year_split_across_two_loads_loses_no_data(spark, sample_dir, tmp_path):
    landing_dir = tmp_path / "plays.parquet"
    landing_dir.mkdir()

    def refresh():
        return maintenance.incremental_game_features(
            spark, str(tmp_path), f"{tmp_path}/out"
        )

    for part, comparison in enumerate(("<", ">=")):
        query = f"SELECT * FROM plays WHERE published_at {comparison} '2025-11-01'"
        pq.write_table(run_sql(query, sample_dir), landing_dir / f"{part}.parquet")
        result = run_with_crashes(refresh, "batch-2025") if part else refresh()
        assert_same_rows(
            result, expected_result("incremental_game_features", str(tmp_path))
        )
    refresh()
    applied_labels = maintenance.delivered_features(spark, f"{tmp_path}/out").labels()
    assert [label.split("-")[1] for label in applied_labels] == [
        "2023.0",
        "2024.0",
        "2025.0",
        "2025.1",
    ]


def test_batch_can_be_replaced_with_subset_and_restored(spark, odd_dir, tmp_path):
    plays = Dataset(spark, odd_dir).plays
    for step, batch_df in enumerate(
        [plays, plays.where("league_id = 1 AND play_id > 300"), plays]
    ):
        maintenance.upsert_play_batch(batch_df, 1, str(tmp_path))
        actual = maintenance.delivered_features(spark, str(tmp_path)).read()
        expected = expected_features(batch_df.toArrow(), tmp_path / str(step))
        assert_same_rows(actual.select(*GAME_FEATURES), expected)
