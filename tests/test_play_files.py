"""Test play file parsing against Python's CSV reader and on deliberately malformed input."""

import csv
import io
import re
from datetime import date

import pyarrow.parquet as pq

from chalkline.plans.ingestion import read_play_files
from chalkline.sources import play_files
from chalkline.sources.folders import VersionedFolder
from chalkline.sources.play_files import FILE_FIELDS, MANDATORY_FIELDS
from tests.builders import table
from tests.support import rows

HEADER = ",".join(FILE_FIELDS)
VALID_RECORD = dict(
    zip(
        FILE_FIELDS,
        "g 1 2022 REG 2022-09-11 A B 7 3 900 A run -0.5 4 0 0 0 1 text".split(),
    )
)


def record(**overrides):
    return ",".join((VALID_RECORD | overrides).values())


def validate(spark, *csv_texts):
    files = [
        {"file_id": n, "league_id": 1, "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    return play_files.validate_records(table(spark, "play_files", files))


def parse_value(text, data_type):
    if text in ("", "NA", "NaN"):
        return None
    if data_type != "string" and not re.fullmatch(r"[-+.\deE]+", text):
        raise ValueError(text)
    return {"string": str, "double": float, "date": date.fromisoformat}.get(
        data_type, int
    )(text)


def test_sample_files_match_standard_csv_reader(spark, sample_dir, tmp_path):
    accepted, rejected = [], []
    for file in pq.read_table(f"{sample_dir}/play_files.parquet").to_pylist():
        header, *records = filter(
            None, csv.reader(io.StringIO(file["csv_text"] or "none", newline=""))
        )
        if not set(FILE_FIELDS) <= set(header):
            rejected.append((file["file_id"], 0))
            continue
        for record_no, fields in enumerate(records, start=1):
            try:
                raw_values = dict(zip(header, fields, strict=True))
                values = {
                    name: parse_value(raw_values[name], data_type)
                    for name, data_type in FILE_FIELDS.items()
                }
            except ValueError:
                values = {}
            if all(values.get(name) is not None for name in MANDATORY_FIELDS):
                accepted.append(
                    (file["file_id"], record_no, file["league_id"], *values.values())
                )
            else:
                rejected.append((file["file_id"], record_no))

    assert rows(read_play_files(spark, sample_dir, str(tmp_path))) == sorted(accepted)
    quarantine = spark.read.parquet(
        VersionedFolder(spark, tmp_path / "play_quarantine").current()
    )
    assert rows(quarantine, "file_id", "record_no") == sorted(rejected) != []


def test_text_fields_are_unquoted_without_trimming(spark):
    long_text = 'said "go", then\n' * 20_000
    cases = {
        '"a, ""b""\r\n\r\nc"': 'a, "b"\r\n\r\nc',
        " back\\slash ": " back\\slash ",
        '6" short': '6" short',
        '""""': '"',
        '""': None,
        '"NA"': None,
        "": None,
        '"' + long_text.replace('"', '""') + '"': long_text,
    }
    content = "\r\n\r\n".join(["", HEADER, *(record(play_text=text) for text in cases)])
    actual = rows(validate(spark, content), "record_no", "play_text", "reason")
    assert actual == [
        (record_no, text, None)
        for record_no, text in enumerate(cases.values(), start=1)
    ]


def test_invalid_records_have_record_number_and_rejection_reason(spark):
    cases = [
        (record(epa='"0,5"'), "unreadable epa"),
        (record(epa="Infinity"), "unreadable epa"),
        (record(epa="1e999"), "unreadable epa"),
        (record(home_score=" 7"), "unreadable home_score"),
        (record(home_score="7.0"), "unreadable home_score"),
        (record(season="99999999999"), "unreadable season"),
        (record(game_date="2022-02-30"), "unreadable game_date"),
        (record(game_date="2022-9-1"), "unreadable game_date"),
        (record(game_id="NA"), "missing game_id"),
        (record() + ",extra", "wrong number of fields"),
        ("g,1,2022", "wrong number of fields"),
        (record(play_id="NA", epa="NaN"), None),
        (record(play_text='"cut off\n') + record(), "unbalanced quotes"),
    ]
    validated = validate(spark, "\n".join([HEADER, *(text for text, _ in cases)]))
    assert rows(validated, "record_no", "reason", "record") == [
        (record_no, reason, reason and text)
        for record_no, (text, reason) in enumerate(cases, start=1)
    ]


def test_columns_are_resolved_by_name_and_invalid_files_are_quarantined(spark):
    reordered_csv = (
        ",".join(["surface", *reversed(VALID_RECORD)])
        + "\n"
        + ",".join(["grass", *reversed(VALID_RECORD.values())])
    )
    missing_column_csv = f"{HEADER.replace('epa', 'EPA')}\n{record()}"
    validated = validate(
        spark,
        f"{HEADER}\n{record()}\n",
        reordered_csv,
        HEADER,
        None,
        "",
        missing_column_csv,
    )
    baseline_row, reordered_row = rows(play_files.accepted_plays(validated))
    assert baseline_row[1:] == reordered_row[1:]
    assert rows(play_files.get_quarantined_records(validated), "file_id", "reason") == [
        (3, "no content"),
        (4, "no content"),
        (5, "header lacks epa"),
    ]


def test_validation_from_paths_matches_validation_from_table(
    spark, sample_dir, tmp_path, configure
):
    csv_texts = pq.read_table(f"{sample_dir}/play_files.parquet")[
        "csv_text"
    ].to_pylist()[:12]
    edge_cases = [
        record(play_text='6" short'),
        record(play_text='"a\r\n\r\n""b"""'),
        "",
        "g,1",
    ]
    unclosed_quote_lines = [record(play_text='"cut'), *[record()] * 400, *edge_cases]
    csv_texts += ["\r\n".join(["", HEADER, *edge_cases * 300, *unclosed_quote_lines])]
    csv_texts += ["", "\n\n", HEADER, f'"two\nlines",{HEADER}\nx,{record()}']
    (tmp_path / "league_id=1").mkdir()
    for file_id, text in enumerate(csv_texts):
        (tmp_path / f"league_id=1/{file_id}").write_bytes((text or "").encode())
    configure("spark.sql.files.maxPartitionBytes", "16k")
    validated = play_files.validate_paths(spark, str(tmp_path))
    actual = validated.selectExpr(
        "bigint(substring_index(file_id, '/', -1))", "* EXCEPT (file_id)"
    )
    assert rows(actual) == rows(validate(spark, *csv_texts))


def test_reads_league_id_column_and_rejects_oversized_record(spark, tmp_path):
    lines = [
        f"league_id,{HEADER}",
        f"5,{record()}",
        f"NA,{record()}",
        '5,"' + "open\n" * 500,
    ]
    (tmp_path / "plays.csv").write_text("\n".join(lines))
    validated = play_files.validate_paths(spark, str(tmp_path), max_record_bytes=1_000)
    assert rows(validated, "record_no", "league_id", "reason") == [
        (1, 5, None),
        (2, None, "missing league_id"),
        (3, None, "record too long"),
    ]
