"""Operations on ordered rows: running totals, runs, as-of joins, folds and global row numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.operators.skew import SLICE, groups_fit_in_task, assign_range_slices
from chalkline.runtime import checkpoint, checkpoint_with_metric, group_limit

Fold = Callable[[Iterator[tuple[pa.Array, ...]]], Iterator[pa.Array]]


def over(keys: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def deduplicate_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], fits_in_task: bool
) -> DataFrame:
    """Deduplicate rows, assuming that rows equal on ``keys`` and ``order`` are exact duplicates.

    Groups that fit in a task are sorted, which avoids a hash table of whole rows and keeps groups
    co-located for the next step. Otherwise ``distinct`` deduplicates map-side and spreads the rows.
    """
    if not fits_in_task:
        return df.distinct()
    window = over(keys, order)
    flagged = df.selectExpr(
        "*", f"row_number() {window} = rank() {window} AS _is_first_copy"
    )
    return flagged.filter("_is_first_copy").drop("_is_first_copy")


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows in strictly ascending order, with window functions over preceding rows.

    A plain window sorts a whole group in one task. If the rows have a ``_slice`` column, the window
    covers one slice of a group instead, seeded with a carry row that aggregates all earlier slices.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        census: DataFrame | None = None,
    ) -> OrderedGroups:
        """Check the group sizes, and slice the rows if any group is too large for a task.

        ``census`` is the raw source table of ``df``: cheap to scan, with at least as many rows per
        key. Rows read directly from it may still contain exact duplicates, which are dropped here.
        Without ``census``, ``df`` is checkpointed so that the size check does not compute it twice.
        """
        if census is None:
            df, row_count = checkpoint_with_metric(df)
            fits_in_task = row_count <= group_limit(
                df.sparkSession
            ) or groups_fit_in_task(df, keys)
        else:
            fits_in_task = groups_fit_in_task(
                census, [key for key in keys if key in census.columns]
            )
            df = deduplicate_rows(df, keys, order, fits_in_task)
        return cls(
            df if fits_in_task else assign_range_slices(df, [*keys, *order]),
            keys,
            order,
        )

    def with_totals_before(self, **exprs: str) -> OrderedGroups:
        """Add the sum of each SQL expression over the group's preceding rows, defaulting to 0."""
        return self._look_back(
            exprs, "nvl(sum({value}) {window}, 0)", summary="sum({value})"
        )

    def with_latest_before(self, **exprs: str) -> OrderedGroups:
        """Add the last non-null value of each SQL expression among the group's preceding rows."""
        last_non_null = f"max_by({{value}}, IF({{value}} IS NULL, NULL, struct({', '.join(self.order)})))"
        return self._look_back(
            exprs, "last({value}, true) {window}", summary=last_non_null
        )

    def with_runs(self, output_col: str, value_cols: Sequence[str]) -> OrderedGroups:
        """Number the group's runs of equal values from 1; ``starts_run`` marks their first rows."""
        value_struct = f"struct({', '.join(value_cols)})"
        flagged = self.with_latest_before(_previous=value_struct).rows.selectExpr(
            "* EXCEPT (_previous)", f"NOT (_previous <=> {value_struct}) AS starts_run"
        )
        counted = (
            replace(self, rows=flagged).with_totals_before(_runs="int(starts_run)").rows
        )
        numbered = counted.selectExpr(
            "* EXCEPT (_runs)", f"int(_runs + int(starts_run)) AS {output_col}"
        )
        return replace(self, rows=numbered)

    def with_recurrences_before(self, **steps: tuple[str, str]) -> OrderedGroups:
        """Add linear recurrences ``factor * value + term`` over preceding rows, starting at 0.

        Each step is a (factor, term) pair of SQL expressions, and the rows must be sliced. A slice's
        steps compose into one, so a short fold over the slices gives each slice's initial value.
        """
        slice_keys = [*self.keys, SLICE]
        composed = checkpoint(_compose_steps(self.rows, slice_keys, self.order, steps))
        sort_key = f"struct({', '.join(self.order)})"
        agg_exprs = {}
        for name, (factor, term) in steps.items():
            agg_exprs[f"{name}_factor"] = (
                f"max_by(({factor}) * {name}_factor, {sort_key})"
            )
            agg_exprs[f"{name}_term"] = (
                f"max_by(({factor}) * {name}_term + ({term}), {sort_key})"
            )
        slice_steps = {name: (f"{name}_factor", f"{name}_term") for name in steps}
        slices = composed.groupBy(*slice_keys).agg(*aliased_columns(**agg_exprs))
        initial_values = _compose_steps(
            slices, self.keys, [SLICE], slice_steps
        ).selectExpr(
            *slice_keys, *(f"{name}_term AS {name}_entering" for name in steps)
        )
        exprs = (
            f"{name}_factor * {name}_entering + {name}_term AS {name}" for name in steps
        )
        joined = composed.join(initial_values, slice_keys)
        return replace(self, rows=joined.selectExpr(*self.rows.columns, *exprs))

    def _look_back(
        self, exprs: Mapping[str, str], window_expr: str, summary: str
    ) -> OrderedGroups:
        """Apply ``window_expr`` over preceding rows; ``summary`` is its per-slice aggregate."""

        def apply_window(
            df: DataFrame, keys: Sequence[str], order: Sequence[str]
        ) -> DataFrame:
            window = over(
                keys, order, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            )
            return df.withColumns(
                {
                    name: F.expr(window_expr.format(value=name, window=window))
                    for name in exprs
                }
            )

        df = self.rows.select("*", *aliased_columns(**exprs))
        if SLICE not in df.columns:
            return replace(self, rows=apply_window(df, self.keys, self.order))

        slice_keys = [*self.keys, SLICE]
        slice_aggs = aliased_columns(
            **{name: summary.format(value=name) for name in exprs}
        )
        carry_rows = apply_window(
            df.groupBy(*slice_keys).agg(*slice_aggs), self.keys, [SLICE]
        )
        seeded = df.unionByName(
            carry_rows.selectExpr("*", "true AS _is_carry"), allowMissingColumns=True
        )
        windowed = apply_window(
            seeded, slice_keys, ["_is_carry NULLS LAST", *self.order]
        )
        return replace(
            self, rows=windowed.filter("_is_carry IS NULL").drop("_is_carry")
        )


def as_of_join(
    requests: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    request_order: Sequence[str],
    state_order: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each request to its key's latest state at or before its time, as the struct ``state``.

    Both sort orders are a time column followed by tie-breakers. The two tables are unioned and
    sorted together, so the work is linear however many requests and states one key has.
    """
    payload = ", ".join(name for name in states.columns if name not in keys)
    tagged_requests = requests.selectExpr(
        "*", f"{request_order[0]} AS _time", "true AS _is_request"
    )
    tagged_states = states.selectExpr(
        *keys,
        f"{state_order[0]} AS _time",
        "false AS _is_request",
        f"struct({', '.join(state_order[1:])}) AS _state_tie",
        f"struct({payload}) AS _state",
    )
    unioned = tagged_requests.unionByName(tagged_states, allowMissingColumns=True)
    order = ["_time", "_is_request", "_state_tie", *request_order[1:]]
    filled = OrderedGroups.of(unioned, keys, order, census).with_latest_before(
        state="_state"
    )
    return filled.rows.filter("_is_request").select(*requests.columns, "state")


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    inputs: Sequence[str],
    fold: Fold,
    outputs: Sequence[str],
) -> DataFrame:
    """Add or replace double columns using a per-group recurrence that windows cannot express.

    ``fold`` receives a partition as an ordered stream of Arrow batches: a flag marking each group's
    first row, then the ``inputs`` (SQL expressions). It keeps its state between batches and yields
    a struct of the ``outputs`` per row, so whole groups are never materialized in Python memory.
    """
    flagged = df.selectExpr(
        "*", f"row_number() {over(keys, order)} = 1 AS _starts_group"
    )
    schema = ", ".join(f"{name} double" for name in outputs)
    # Mark the UDF nondeterministic to block filter pushdown: each result depends on earlier rows.
    udf = F.arrow_udf(fold, schema).asNondeterministic()
    folded = flagged.sortWithinPartitions(*keys, *order).withColumn(
        "_folded", udf("_starts_group", *map(F.expr, inputs))
    )
    return folded.drop("_starts_group", *outputs).selectExpr(
        "* EXCEPT (_folded)", "_folded.*"
    )


def global_index(
    df: DataFrame, order: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based index in a strict order and count the rows, without a single-task sort.

    Rows are numbered within range partitions; only each partition's size is collected.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The low 33 bits of monotonically_increasing_id() are the row's position in its partition.
    numbered = checkpoint(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _part",
            f"monotonically_increasing_id() & {2**33 - 1} AS _place",
        )
    )
    sizes = dict(numbered.groupBy("_part").count().collect())
    partition_ids = range(max(sizes, default=0) + 1)
    offsets = list(
        accumulate((sizes.get(partition, 0) for partition in partition_ids), initial=0)
    )
    offset_literals = ", ".join(f"{offset}L" for offset in offsets)
    index_expr = f"array({offset_literals})[_part] + _place AS {index_col}"
    return numbered.selectExpr("* EXCEPT (_part, _place)", index_expr), offsets[-1]


def linear_recurrence(factor: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Compute ``y[i] = factor[i] * y[i - 1] + term[i]`` for all ``i`` by recursive doubling."""
    factor = factor.copy()
    term = term.copy()
    stride = 1
    while factor[stride:].any():
        term[stride:] = term[stride:] + factor[stride:] * term[:-stride]
        factor[stride:] = factor[stride:] * factor[:-stride]
        stride *= 2
    return term


def _compose_steps(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Compose the steps of a group's preceding rows into ``<name>_factor`` and ``<name>_term``."""
    outputs = [f"{name}_{suffix}" for name in steps for suffix in ("factor", "term")]

    def fold(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        state = np.zeros(len(outputs))
        for batch in batches:
            is_start, *columns = (
                array.to_numpy(zero_copy_only=False) for array in batch
            )
            composed = []
            for factor, term in zip(columns[::2], columns[1::2]):
                lag_factor = np.where(is_start, 0, np.r_[0, factor[:-1]])
                for initial, addend in ((1, np.zeros_like(term)), (0, term)):
                    lag_addend = np.where(
                        is_start, initial, np.r_[state[len(composed)], addend[:-1]]
                    )
                    prefix = linear_recurrence(lag_factor, lag_addend)
                    state[len(composed)] = factor[-1] * prefix[-1] + addend[-1]
                    composed.append(prefix)
            yield pa.StructArray.from_arrays(composed, outputs)

    inputs = [f"double({expr})" for step in steps.values() for expr in step]
    return fold_in_order(df, keys, order, inputs, fold, outputs)
