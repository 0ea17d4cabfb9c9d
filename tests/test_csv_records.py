"""Test that parallel reads of large CSV files match single-task reads.

The files are synthetic, and some are intentionally corrupted.
"""

import csv
import gzip
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from chalkline.operators import skew
from chalkline.sources import csv_files, stores
from chalkline.sources.csv_records import CsvRecords, ends_quoted, read_lines
from tests.builders import make_play, table
from tests.support import rows

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
TEXTS = [
    "plain",
    'said "go", left',
    "two\nlines",
    "\n\n",
    '"\n"',
    '",\n,"',
    "é🏈\r\n判",
    "x\n" * 900,
]


def reference_quote_states(lines, starts_quoted=False):
    """Yield whether each line ends inside a quoted field, using a per-character state machine."""
    state = "quoted" if starts_quoted else "start"
    for line in lines:
        for character in line:
            if state == "quoted":
                state = "closed" if character == '"' else "quoted"
            elif character == '"' and state != "plain":
                state = "quoted"
            else:
                state = "start" if character == "," else "plain"
        yield state == "quoted"
        state = state if state == "quoted" else "start"


def split_records(text):
    lines, records, record_lines = text.removesuffix("\n").split("\n"), [], []
    for line, in_quotes in zip(lines, reference_quote_states(lines)):
        record_lines.append(line)
        if not in_quotes:
            records.append("\n".join(record_lines))
            record_lines = []
    return list(
        filter(
            None, (r.removesuffix("\r") for r in [*records, "\n".join(record_lines)])
        )
    )


@given(st.lists(st.text('",a\r', max_size=6), min_size=1), st.booleans())
def test_quote_state_matches_reference_parser(lines, starts_quoted):
    actual = ends_quoted(pa.array(['"', *lines], pa.binary())[1:], starts_quoted)
    assert actual.tolist() == list(reference_quote_states(lines, starts_quoted))


@pytest.mark.parametrize("broadcast_rows", [skew.MAX_BROADCAST_ROWS, 0])
def test_records_are_independent_of_split_and_batch_boundaries(
    spark, tmp_path, configure, monkeypatch, broadcast_rows
):
    rng = random.Random(3)
    tokens = ['"', '""', ",", ',"', "\n", "\n", "\r\n", "a", "é", "long field " * 3]
    files = {f"{n}.csv": "".join(rng.choices(tokens, k=400)) for n in range(3)}
    files["across.csv"] = 'a,"b\n' + "c\n\n" * 200 + '",d\r\n\r\n6" short,e\nlast'
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    files["packed.csv.gz"] = files["0.csv"]
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(files["0.csv"].encode()))
    configure(SPLIT_SETTING, 211)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)

    records = CsvRecords.locate(read_lines(spark, str(tmp_path)))
    configure(SPLIT_SETTING, 97)
    expected = sorted(
        (name, *r)
        for name, text in files.items()
        for r in enumerate(split_records(text))
    )
    select_exprs = ("substring_index(file, '/', -1)", "record_no", "record")
    assert rows(records.all().selectExpr(*select_exprs)) == expected
    assert rows(records.headers().selectExpr(*select_exprs)) == [
        row for row in expected if row[1] == 0
    ]


def test_oversized_record_is_null_but_keeps_its_record_number(
    spark, tmp_path, configure
):
    unterminated = '"' + "line\n" * 200
    (tmp_path / "a.csv").write_text(
        f'head\n{unterminated}"\nfine\n"{"x" * 150}\n"\nfine\n{unterminated}'
    )
    configure(SPLIT_SETTING, 300)
    records = CsvRecords.locate(read_lines(spark, str(tmp_path)), max_bytes=100)
    actual = rows(records.all(), "record_no", "record")
    assert actual == list(enumerate(["head", None, "fine", None, "fine", None]))


def write_plays(spark, path, terminator="\n", **header_overrides):
    plays = [
        make_play(play_id=n, play_text=TEXTS[n % len(TEXTS)], epa=n / 7)
        for n in range(400)
    ]
    df = table(spark, "plays", plays).drop("published_at", "league_id")
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=terminator)
        writer.writerow(
            header_overrides.get(name, name) for name in ["row", *df.columns]
        )
        writer.writerows([n, *row] for n, row in enumerate(rows(df)))


@pytest.mark.parametrize("terminator", ["\n", "\r\n"])
def test_parallel_read_of_large_multiline_file_matches_single_task_read(
    spark, tmp_path, configure, capsys, terminator
):
    write_plays(spark, tmp_path / "league_id=4/plays.csv", terminator)
    single_task_df = stores.read_plays_csv(spark, str(tmp_path))
    expected = rows(single_task_df)
    assert single_task_df.rdd.getNumPartitions() == 1 and len(expected) == 400

    configure(SPLIT_SETTING, "16k")
    parallel_df = stores.read_plays_csv(spark, str(tmp_path))
    assert parallel_df.dtypes == single_task_df.dtypes and rows(parallel_df) == expected
    partition_counts = (
        parallel_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in rows(partition_counts)) < 80
    parallel_df.explain()
    assert "REBALANCE" not in capsys.readouterr().out


def test_unnamed_first_column_is_ignored(spark, tmp_path):
    write_plays(spark, tmp_path / "named.csv")
    write_plays(spark, tmp_path / "unnamed.csv", row="")
    named, unnamed = (
        rows(stores.read_plays_csv(spark, str(path))) for path in tmp_path.iterdir()
    )
    assert named == unnamed


def test_large_files_with_mismatched_headers_raise(spark, tmp_path, configure):
    write_plays(spark, tmp_path / "a.csv")
    write_plays(spark, tmp_path / "b.csv", sack="qb_hit", qb_hit="sack")
    configure(SPLIT_SETTING, "64k")
    with pytest.raises(SparkRuntimeException, match="header that differs"):
        stores.read_plays_csv(spark, str(tmp_path)).collect()


def test_stray_quotes_do_not_break_multiline_fields_in_large_files(
    spark, tmp_path, configure
):
    (tmp_path / "plays.csv").write_text(
        'before,text,after\n6" short,"one\ntwo",9" long\na,b,c\n'
    )
    configure("spark.sql.files.maxPartitionBytes", 16)
    schema = dict.fromkeys(["before", "text", "after"], "string")
    actual = csv_files.read_csv(spark, str(tmp_path), schema, schema, line_breaks=None)
    assert rows(actual) == [('6" short', "one\ntwo", '9" long'), ("a", "b", "c")]


def test_large_export_is_read_back_in_single_pass(spark, tmp_path, configure, capsys):
    plays = table(
        spark,
        "plays",
        [make_play(play_id=n, play_text="two\nlines") for n in range(2000)],
    )
    configure(SPLIT_SETTING, 1 << 16)
    stores.write_plays_csv(plays, str(tmp_path))
    assert max(path.stat().st_size for path in tmp_path.glob("*/*.csv")) <= 1 << 16
    actual = stores.read_plays_csv(spark, str(tmp_path))
    assert rows(actual) == rows(plays)
    actual.select("epa").explain()
    assert "ReadSchema: struct<epa:double>" in capsys.readouterr().out


@pytest.mark.parametrize(("splits", "is_cut"), [(2, False), (8, True)])
def test_many_files_are_split_only_when_very_large(
    spark, tmp_path, configure, capsys, splits, is_cut
):
    text = "a,b\n" + '1,"two\nlines"\n' * 40
    num_files = max(spark.sparkContext.defaultParallelism, 8)
    for i in range(num_files):
        (tmp_path / f"{i}.csv").write_text(text)
    configure(SPLIT_SETTING, len(text) // splits)
    schema = {"a": "int", "b": "string"}
    actual = csv_files.read_csv(spark, str(tmp_path), schema, schema, line_breaks=None)
    assert rows(actual) == [(1, "two\nlines")] * 40 * num_files
    actual.explain()
    assert ("MapInArrow" in capsys.readouterr().out) == is_cut
