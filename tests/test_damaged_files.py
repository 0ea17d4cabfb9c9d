"""Tests for gzipped and mis-encoded play files. All are synthetic, some intentionally corrupted."""

import gzip
import io
import os

import pyarrow.parquet as pq
import pytest

from chalkline.sources import gzip_files, landing, play_files
from chalkline.sources.folders import VersionedFolder
from tests.support import assert_same_rows
from tests.test_play_files import HEADER, record

TEXT = "\n".join([HEADER, *(record(game_id=f"g{i}") for i in range(400))]).encode()
COMPRESSED = gzip.compress(TEXT)
CORRUPT_FILES = {
    "cut.csv.gz": COMPRESSED[: len(COMPRESSED) // 2],
    "no_trailer.csv.gz": COMPRESSED[:-4],
    "wrong_checksum.csv.gz": COMPRESSED[:-8] + bytes(4) + COMPRESSED[-4:],
    "scrambled.csv.gz": COMPRESSED[:20] + bytes([255] * 40) + COMPRESSED[60:],
    "never_packed.csv.gz": TEXT,
}


def ingest_files(spark, base_dir, label, files):
    """Ingest files and return per-file play counts and quarantine entries, read with PyArrow."""
    (base_dir / "in 1%").mkdir(exist_ok=True)
    for name, content in files.items():
        (base_dir / "in 1%" / name).write_bytes(content)
        os.utime(base_dir / "in 1%" / name, (1_000_000, 1_000_000))
    landing.ingest_paths(spark, f"{base_dir}/in 1%", str(base_dir), label)
    plays, quarantined = (
        pq.read_table(VersionedFolder(spark, base_dir / name).current()).to_pandas()
        for name in (landing.PLAYS, landing.QUARANTINE)
    )
    entries = zip(
        quarantined.file_id.map(os.path.basename),
        quarantined.record_no,
        quarantined.reason,
    )
    return plays.file_id.map(os.path.basename).value_counts().to_dict(), sorted(entries)


def test_corrupt_file_is_fully_quarantined_until_redelivered(spark, tmp_path):
    multi_member_gzip = gzip.compress(TEXT[:999]) + gzip.compress(TEXT[999:])
    valid_files = {
        "plain.csv": TEXT,
        "packed.csv.gz": COMPRESSED,
        "joined.csv.gz": multi_member_gzip,
    }
    play_counts, quarantined = ingest_files(
        spark, tmp_path, "first", valid_files | CORRUPT_FILES | {"void.csv.gz": b""}
    )
    assert play_counts == dict.fromkeys(valid_files, 400)
    expected = [(name, 0, "damaged gzip") for name in CORRUPT_FILES]
    assert quarantined == sorted([*expected, ("void.csv.gz", 0, "no content")])

    assert ingest_files(spark, tmp_path, "second", {"cut.csv.gz": COMPRESSED}) == (
        play_counts | {"cut.csv.gz": 400},
        quarantined[1:],
    )


def test_storage_error_is_not_treated_as_corruption():
    class TimeoutStream(io.BytesIO):
        def read(self, size=-1):
            raise TimeoutError

    with pytest.raises(TimeoutError):
        gzip_files.is_valid_gzip(TimeoutStream())


def test_invalid_utf8_bytes_are_never_written_to_tables(spark, tmp_path):
    accented_text = f"{HEADER}\n{record()}\n{record(home_team='KÖL')}"
    files = {
        f"{codec}.csv": accented_text.encode(codec)
        for codec in ("utf-8-sig", "latin-1", "utf-16")
    }
    play_counts, quarantined = ingest_files(
        spark, tmp_path, "first", files | {"photo.png": b"\x89PNG\r\n\x1a\n\xff"}
    )
    assert play_counts == {"utf-8-sig.csv": 2, "latin-1.csv": 1}
    assert quarantined == [
        ("latin-1.csv", 2, "not UTF-8"),
        ("photo.png", 0, "not UTF-8"),
        ("utf-16.csv", 0, "not UTF-8"),
    ]


def test_large_gzip_file_is_parsed_in_parallel(spark, tmp_path, configure):
    (tmp_path / "plays.csv.gz").write_bytes(COMPRESSED)
    expected = play_files.validate_paths(spark, str(tmp_path)).toArrow()
    configure("spark.sql.files.maxPartitionBytes", len(COMPRESSED))
    actual = play_files.validate_paths(spark, str(tmp_path))
    assert_same_rows(actual, expected)
    assert actual.selectExpr("spark_partition_id()").distinct().count() > 1
