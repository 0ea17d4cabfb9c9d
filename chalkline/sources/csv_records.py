"""Split CSV files of any size into records in parallel, including multiline quoted fields.

A task that starts mid-file cannot tell whether it is inside a quoted field. The first pass
therefore summarizes how each byte range changes the quote state. A prefix sum of quote parity over
these summaries gives the state and record number at the start of every range. In the second pass,
each task assembles its lines into records. Only records that span a range boundary are shuffled.

As in other CSV readers, a quote opens a quoted field only at the start of a field. A literal quote,
as in ``6" short``, therefore does not invert the quote state for the rest of the file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.operators import skew
from chalkline.operators.ordered import over
from chalkline.runtime import checkpoint, checkpoint_with_metric, freeze_plan

# Without a size limit, an unclosed quote would turn the rest of a file into a single record.
MAX_RECORD_BYTES = 1 << 27

Batches = Iterator[pa.RecordBatch]

_RANGE_KEY = ["file", "start"]
_RANGE_SUMMARY_SCHEMA = (
    "file string, start bigint, ends_quoted array<boolean>, records array<bigint>"
)
_PRECEDING_RANGES_WINDOW = over(
    ["file"], ["start"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read LF- or CRLF-terminated lines from the files under a path.

    Partition directories (``<column>=<value>``) add columns unless ``recursive`` is set.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=recursive)


@dataclass(frozen=True)
class CsvRecords:
    """Lines of CSV files, with the parser state at the start of each byte range."""

    lines: DataFrame
    ranges: DataFrame
    max_bytes: int

    @classmethod
    def locate(
        cls, scan_df: DataFrame, max_bytes: int = MAX_RECORD_BYTES
    ) -> CsvRecords:
        """Run the first pass on the output of :func:`read_lines` to find each range's start state."""
        scan_df = scan_df.selectExpr(
            "* EXCEPT (value)",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "binary(value) AS line",
        )
        lines_df = freeze_plan(scan_df)
        # Each summary covers two cases: the range starts outside a quoted field [0] or inside one [1].
        summaries_df = lines_df.select(*_RANGE_KEY, "line").mapInArrow(
            _summarize_ranges, _RANGE_SUMMARY_SCHEMA
        )
        prefix_sums_df = summaries_df.selectExpr(
            "*",
            f"nvl(count_if(ends_quoted[0] AND NOT ends_quoted[1]) {_PRECEDING_RANGES_WINDOW}, 0) AS flips",
        )
        # The prefix sum resets after a range whose end state is independent of its start state.
        reset_expr = (
            "IF(ends_quoted[0] = ends_quoted[1], int(ends_quoted[0]) + flips, NULL)"
        )
        states_df = prefix_sums_df.selectExpr(
            "*",
            f"(flips + nvl(last({reset_expr}, true) {_PRECEDING_RANGES_WINDOW}, 0)) % 2 = 1 AS starts_quoted",
        )
        ranges_df = states_df.selectExpr(
            *_RANGE_KEY,
            "starts_quoted",
            "starts_quoted OR ends_quoted[0] AS has_part",
            f"nvl(sum(records[int(starts_quoted)]) {_PRECEDING_RANGES_WINDOW}, 0) AS first_no",
        )
        return cls(lines_df, checkpoint(ranges_df), max_bytes)

    def all(self, unify_line_ends: bool = False) -> DataFrame:
        """Return every ``record`` with its ``file``, ``record_no`` and any partition columns.

        The header is record 0, and blank lines are skipped. Records larger than ``max_bytes`` are
        returned with null text. ``unify_line_ends`` normalizes CRLF to LF within the fields of a
        CRLF file, matching Spark's built-in reader.
        """
        return self._records(self.ranges, unify_line_ends)

    def headers(self) -> DataFrame:
        """Return the first record of each file."""
        return self._records(self.ranges.filter("first_no = 0")).filter("record_no = 0")

    def _records(
        self, ranges_df: DataFrame, unify_line_ends: bool = False
    ) -> DataFrame:
        source_cols = [
            name for name in self.lines.columns if name not in ("start", "line")
        ]
        records_df = (
            self._cut(ranges_df)
            .filter("is_whole")
            .select(*source_cols, "record_no", "line")
        )
        if not (fragment_ranges_df := ranges_df.filter("has_part")).isEmpty():
            size_expr = f"sum(nvl(length(line), {self.max_bytes + 1}) + 1) {over(['file', 'record_no'])}"
            line_or_null = F.expr(f"IF({size_expr} - 1 > {self.max_bytes}, NULL, line)")
            fragments_df = (
                self._cut(fragment_ranges_df)
                .filter("NOT is_whole")
                .withColumn("line", line_or_null)
            )
            sorted_texts_expr = (
                "sort_array(collect_list(struct(start, string(line) AS text))).text"
            )
            concat_expr = f"IF(count(line) = 0, NULL, binary(array_join({sorted_texts_expr}, '\\n')))"
            records_df = records_df.union(
                fragments_df.groupBy(*source_cols, "record_no").agg(
                    *aliased_columns(line=concat_expr)
                )
            )
        strip_cr_expr = "string(substr(line, 1, length(line) - 1))"
        strip_cr_expr = (
            rf"replace({strip_cr_expr}, '\r\n', '\n')"
            if unify_line_ends
            else strip_cr_expr
        )
        record_expr = f"IF(endswith(line, X'0D'), {strip_cr_expr}, string(line))"
        return records_df.selectExpr(
            *source_cols, "record_no", f"{record_expr} AS record"
        )

    def _cut(self, ranges_df: DataFrame) -> DataFrame:
        """Split the ranges into complete records and fragments of records that span ranges."""
        ranges_df, range_count = checkpoint_with_metric(ranges_df.drop("has_part"))
        if range_count <= skew.MAX_BROADCAST_ROWS:
            lines_df = self.lines.join(F.broadcast(ranges_df), _RANGE_KEY)
        else:
            numbered_df = self.lines.withColumn(
                "line_no", F.monotonically_increasing_id()
            )
            joined_df = numbered_df.join(
                ranges_df.hint("merge"), _RANGE_KEY
            ).repartition(*_RANGE_KEY)
            lines_df = joined_df.sortWithinPartitions(*_RANGE_KEY, "line_no").drop(
                "line_no"
            )
        output_schema = lines_df.selectExpr(
            "*", "0L AS record_no", "true AS is_whole"
        ).schema.toNullable()
        return lines_df.mapInArrow(
            partial(_split_ranges_into_records, max_bytes=self.max_bytes), output_schema
        )


def ends_quoted(lines: pa.Array, starts_quoted: bool) -> np.ndarray:
    """Return a mask marking which of the consecutive lines end inside a quoted field.

    An even-length run of quotes leaves the state unchanged. An odd-length run toggles it where a
    field could start. Elsewhere it closes a field or is literal text, so the state becomes unquoted.
    """
    _, offsets, data = (
        lines.cast(pa.large_binary()).take(np.arange(len(lines))).buffers()
    )
    offsets = np.frombuffer(offsets, np.int64)[: len(lines) + 1]
    text_bytes = np.frombuffer(data or b"", np.uint8)[: offsets[-1]]
    quote_positions = np.flatnonzero(text_bytes == ord('"'))
    is_line_start = (
        offsets[np.searchsorted(offsets, quote_positions)] == quote_positions
    )
    run_starts = np.flatnonzero(
        (np.diff(quote_positions, prepend=-2) > 1) | is_line_start
    )
    odd_run_starts = run_starts[
        np.diff(run_starts, append=len(quote_positions)) % 2 == 1
    ]
    is_flip = is_line_start[odd_run_starts] | (
        text_bytes[quote_positions[odd_run_starts] - 1] == ord(",")
    )
    flip_counts = starts_quoted + np.cumsum(is_flip)
    is_quoted = (
        flip_counts - np.maximum.accumulate(np.where(is_flip, 0, flip_counts))
    ) % 2 == 1
    return np.r_[starts_quoted, is_quoted][
        np.searchsorted(quote_positions[odd_run_starts], offsets[1:])
    ]


def _group_by_range(
    batches: Batches,
) -> Iterator[tuple[tuple, Iterable[pa.RecordBatch]]]:
    """Group batches of lines by byte range, preserving order."""

    def split_at_range_boundaries() -> Batches:
        for batch in filter(len, batches):
            key_changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _RANGE_KEY
            )
            boundaries = 1 + np.flatnonzero(pc.or_(*key_changes))
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        split_at_range_boundaries(),
        lambda batch: tuple(batch[name][0].as_py() for name in _RANGE_KEY),
    )


def _is_blank(lines: pa.Array) -> np.ndarray:
    return pc.is_in(lines, pa.array([b"", b"\r"], lines.type)).to_numpy(
        zero_copy_only=False
    )


def _summarize_ranges(batches: Batches) -> Batches:
    for (file, start), range_batches in _group_by_range(batches):
        quote_states = [False, True]
        record_counts = [0, 0]
        for batch in range_batches:
            is_blank = _is_blank(batch["line"])
            for index, state in enumerate(quote_states):
                has_open_quote = ends_quoted(batch["line"], state)
                quote_states[index] = bool(has_open_quote[-1])
                record_counts[index] += np.count_nonzero(~has_open_quote & ~is_blank)
        summary = {
            "file": file,
            "start": start,
            "ends_quoted": quote_states,
            "records": record_counts,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _split_ranges_into_records(batches: Batches, max_bytes: int) -> Batches:
    for _, range_batches in _group_by_range(batches):
        yield from _split_range_into_records(range_batches, max_bytes)


def _split_range_into_records(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Batches:
    """Assemble a range's records, carrying an incomplete record into the next batch as one row."""
    pending = record_no = None
    for batch in batches:
        if record_no is None:
            is_quoted = batch["starts_quoted"][0].as_py()
            record_no = batch["first_no"][0].as_py()
            continued_record_no = record_no if is_quoted else -1
        lines = batch["line"]
        has_open_quote = ends_quoted(batch["line"], is_quoted)
        record_ends = 1 + np.flatnonzero(np.r_[~has_open_quote[:-1], True])
        if pending:
            lines = pa.concat_arrays([pending["line"], lines])
        record_lines = pa.LargeListArray.from_arrays(
            np.r_[0, record_ends + len(lines) - len(batch)], lines
        )
        texts = pc.binary_join(record_lines, pa.scalar(b"\n", lines.type))
        texts = pc.if_else(pc.greater(pc.binary_length(texts), max_bytes), None, texts)
        records = batch.take(record_ends - 1).set_column(
            batch.column_names.index("line"), "line", texts
        )
        records = records.filter(~_is_blank(texts) | has_open_quote[record_ends - 1])

        is_quoted = bool(has_open_quote[-1])
        record_numbers = record_no + np.arange(len(records))
        record_no += len(records) - is_quoted
        records = records.append_column(
            "record_no", pa.array(record_numbers)
        ).append_column(
            "is_whole",
            pa.array(
                (record_numbers != continued_record_no) & (record_numbers != record_no)
            ),
        )
        pending = records[len(records) - is_quoted :]
        yield records[: len(records) - is_quoted]
    yield pending
