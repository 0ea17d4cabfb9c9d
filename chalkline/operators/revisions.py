"""Apply revisions to plays and compute the resulting changes to stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.values import FLOAT_TOLERANCE, nan_to_null
from chalkline.operators.ordered import deduplicate_rows, over
from chalkline.operators.skew import groups_fit_in_task
from chalkline.schemas import DELETED, PLAY_FIELDS, PLAY_KEY

# Deleted plays are kept as tombstones, so a late-arriving older revision cannot restore them.
PLAY_STATE_SCHEMA = PLAY_FIELDS | {
    "revision_id": "bigint",
    "changed_at": "timestamp",
    "is_deleted": "boolean",
}

# Upper bound on floating-point differences caused by summation order.
_SUMMATION_TOLERANCE = 1e-12


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays, partitioning by game unless any game is too large for one task."""
    return deduplicate_rows(
        plays, ["game_id"], ["play_id"], groups_fit_in_task(plays, ["game_id"])
    )


def initial_play_states(plays: DataFrame) -> DataFrame:
    """Return one state row per play, as originally published."""
    return _replace_nan_with_null(deduplicate_plays(plays)).selectExpr(
        *PLAY_FIELDS,
        "bigint(NULL) AS revision_id",
        "published_at AS changed_at",
        "false AS is_deleted",
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest state of each revised play, breaking ties by highest revision id."""
    newest_first = over(PLAY_KEY, ["revised_at DESC", "revision_id DESC"])
    ranked = _replace_nan_with_null(revisions).selectExpr(
        "*", f"row_number() {newest_first} AS _age"
    )
    return ranked.filter("_age = 1").selectExpr(
        *PLAY_FIELDS, "revision_id", "revised_at AS changed_at", "is_deleted"
    )


def filter_newer_states(revised: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep revised states newer than the stored ones. Any revision supersedes an unrevised play."""
    applied_versions = stored.filter("revision_id IS NOT NULL").selectExpr(
        *PLAY_KEY, "struct(changed_at, revision_id) AS _applied"
    )
    return (
        revised.join(applied_versions, list(PLAY_KEY), "left")
        .filter("_applied IS NULL OR struct(changed_at, revision_id) > _applied")
        .drop("_applied")
    )


def filter_active_plays(states: DataFrame) -> DataFrame:
    """Filter out soft-deleted plays."""
    return states.filter("NOT is_deleted").drop("is_deleted")


def revised_games(plays: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return plays with revisions applied, limited to games that have a revision."""
    affected = plays.join(
        revisions.select("game_id").distinct(), "game_id", "left_semi"
    )
    revised = latest_revisions(revisions)
    unrevised = initial_play_states(affected).join(revised, list(PLAY_KEY), "left_anti")
    return filter_active_plays(unrevised.unionByName(revised))


def compare_rows(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    tolerance: float = FLOAT_TOLERANCE,
) -> DataFrame:
    """Diff two tables, returning every key with its ``after`` values and a ``change_kind``.

    Kinds are ``added``, ``removed``, ``changed`` and ``same``; doubles match within ``tolerance``.
    """
    value_types = {name: dtype for name, dtype in after.dtypes if name not in keys}
    # Use flat columns: if one table is empty, a struct would be inlined into every comparison.
    old = before.selectExpr(
        *keys, "true AS _old", *(f"{name} AS _old_{name}" for name in value_types)
    )
    new = after.selectExpr("*", "true AS _new")
    equality_checks = [
        (
            f"nvl(abs(_old_{name} - {name}) <= {tolerance}, _old_{name} <=> {name})"
            if dtype == "double"
            else f"_old_{name} <=> {name}"
        )
        for name, dtype in value_types.items()
    ]
    return old.join(new, list(keys), "full").selectExpr(
        *keys,
        f"""CASE WHEN _old IS NULL THEN 'added'
                 WHEN _new IS NULL THEN 'removed'
                 WHEN {" AND ".join(equality_checks)} THEN 'same'
                 ELSE 'changed' END AS change_kind""",
        *value_types,
    )


def compute_changeset(
    stored: DataFrame, updated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes needed to turn ``stored`` into ``updated``."""
    diff = compare_rows(stored, updated, keys, tolerance=_SUMMATION_TOLERANCE)
    return diff.filter("change_kind != 'same'").selectExpr(
        *updated.columns, f"change_kind = 'removed' AS {DELETED}"
    )


def _replace_nan_with_null(plays: DataFrame) -> DataFrame:
    return plays.withColumns(
        {name: nan_to_null(name) for name in ("epa", "yards_gained")}
    )
