"""Incremental updates to stored plays and features for corrections and late-arriving data.

Only the plays of changed games are reread. A change propagates to later games through form and
ratings but never across leagues, so features are recomputed from the stored per-game rows of the
affected leagues, and only the affected rows are written.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.values import utc_date
from chalkline.operators import features, games, revisions
from chalkline.plans.dataset import Dataset
from chalkline.runtime import resolve_output_folder
from chalkline.schemas import (
    BOX_SCORES,
    FEATURE_INPUTS,
    FEATURES,
    GAME_FEATURES,
    PLAY_KEY,
)
from chalkline.sources.keyed_table import KeyedTable

_ORIGINAL = "original"
_MODEL_INPUTS = [f"double({name}) AS {name}" for name in FEATURES]
_BATCH_RANGE_SCHEMA = {"first_batch": "int", "last_batch": "int"}
# A batch's row count and checksum. xxhash64 skips nulls, so hash a null flag for each column too.
_ROW_HASH = (
    f"xxhash64({', '.join(f'{name}, isnull({name})' for name in FEATURE_INPUTS)})"
)
_CONTENT_CHECKSUM = (
    f"count(*) || '-' || hex(xxhash64(sum(CAST({_ROW_HASH} AS decimal(28)))))"
)


def merge_play_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the plays, apply all updates, inserts and deletes, and return the active plays."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        spark, f"{folder}/revised_plays", revisions.PLAY_STATE_SCHEMA, PLAY_KEY
    )
    if not table.has(_ORIGINAL):
        table.write(revisions.initial_play_states(data.plays), _ORIGINAL)
    apply_revisions(table, data.table("play_revisions"))
    return revisions.filter_active_plays(table.read())


def apply_revisions(table: KeyedTable, play_revisions: DataFrame) -> None:
    """Merge revisions into stored plays idempotently, regardless of arrival order or batching."""
    updates = revisions.filter_newer_states(
        revisions.latest_revisions(play_revisions), table.read()
    )
    table.write(updates, _revision_label())


def refresh_revised_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored feature table for the play revisions, and report the affected games."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(spark, f"{folder}/revised_features", GAME_FEATURES, ["game_id"])
    if not table.has(_ORIGINAL):
        table.write(
            features.game_features(revisions.deduplicate_plays(data.plays)), _ORIGINAL
        )

    play_revisions = data.table("play_revisions")
    stored = table.read().join(
        play_revisions.select("league_id").distinct(), "league_id", "left_semi"
    )
    unrevised = stored.join(
        play_revisions.select("game_id").distinct(), "game_id", "left_anti"
    )
    revised = games.box_scores(revisions.revised_games(data.plays, play_revisions))
    recomputed = features.features_from_box_scores(
        unrevised.select(*BOX_SCORES).unionByName(revised)
    )
    table.write(
        revisions.compute_changeset(stored, recomputed, table.key), _revision_label()
    )

    updated = table.read().selectExpr("game_id", "home_win", *_MODEL_INPUTS)
    return revisions.compare_rows(table.written_by(_ORIGINAL), updated, table.key)


def incremental_game_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the feature table incrementally from yearly batches of plays.

    A year is reprocessed if its rows have changed since it was last applied, and skipped otherwise.
    For any other batch granularity, call :func:`upsert_play_batch`.
    """
    plays = Dataset(spark, data_dir).plays
    folder = resolve_output_folder(spark, output_dir)
    checksums = (
        plays.groupBy(F.year(utc_date("published_at")))
        .agg(F.expr(_CONTENT_CHECKSUM))
        .collect()
    )
    for year, checksum in sorted(checksums):
        start, end = (datetime(y, 1, 1, tzinfo=UTC) for y in (year, year + 1))
        in_year = (F.col("published_at") >= start) & (F.col("published_at") < end)
        _apply_batch(plays.filter(in_year), year, checksum, folder)
    stored = delivered_features(spark, folder).read()
    return stored.selectExpr(
        "game_id",
        "league_id",
        "game_date",
        "home_win",
        *_MODEL_INPUTS,
        *_BATCH_RANGE_SCHEMA,
    )


def delivered_features(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the feature table of :func:`upsert_play_batch`; its labels track applied batches."""
    path = f"{folder}/delivered_features"
    schema = GAME_FEATURES | _BATCH_RANGE_SCHEMA
    return KeyedTable(
        spark, path, schema, ["game_id", "league_id"], bucket_by=["league_id"]
    )


def upsert_play_batch(plays: DataFrame, batch_id: int, folder: str) -> None:
    """Upsert a batch of plays, fully replacing any previous batch with the same ID.

    The resulting feature table matches a full rebuild over all batches.
    """
    _apply_batch(
        plays, batch_id, plays.selectExpr(_CONTENT_CHECKSUM).first()[0], folder
    )


def _apply_batch(plays: DataFrame, batch_id: int, checksum: str, folder: str) -> None:
    """Store the batch's partial game totals, then recompute features for the affected leagues."""
    spark = plays.sparkSession
    key = ["league_id", "game_id", "batch"]
    incoming = games.game_totals(plays).withColumn("batch", F.lit(batch_id))
    batch_totals = KeyedTable(
        spark, f"{folder}/batch_totals", dict(incoming.dtypes), key, ["league_id"]
    )
    prior_labels = [
        label
        for label in batch_totals.labels()
        if label.startswith(f"batch-{batch_id}.")
    ]
    if not prior_labels or not prior_labels[-1].endswith(f"-{checksum}"):
        if prior_labels:
            stored = batch_totals.read().filter(f"batch = {batch_id}")
            incoming = revisions.compute_changeset(stored, incoming, key)
        batch_totals.write(incoming, f"batch-{batch_id}.{len(prior_labels)}-{checksum}")

    table = delivered_features(spark, folder)
    applied_labels = set(table.labels())
    for label in (
        label for label in batch_totals.labels() if label not in applied_labels
    ):
        changed_leagues = batch_totals.changes(label).select("league_id")
        totals = games.merge_game_totals(
            batch_totals.read_matching(changed_leagues),
            first_batch="min(batch)",
            last_batch="max(batch)",
        )
        recomputed = features.features_from_box_scores(
            games.finalize_box_scores(totals, *_BATCH_RANGE_SCHEMA)
        )
        table.write(
            revisions.compute_changeset(
                table.read_matching(changed_leagues), recomputed, table.key
            ),
            label,
        )


def _revision_label() -> str:
    """Generate a unique label per write, which is safe because applying revisions is idempotent."""
    return f"revisions-{uuid.uuid4().hex[:12]}"
