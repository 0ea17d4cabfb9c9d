"""Detect truncated or corrupt gzip files before they fail a scan.

Spark either fails on a corrupt file or silently skips the rest of it, and handles transient storage
errors the same way. Here, tasks fully decompress each file to verify its checksum. Storage errors
fail the task and trigger a retry, so a valid file is never reported as corrupt.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from chalkline.runtime import get_shuffle_partitions

IS_GZIP = r"file RLIKE r'\.gz(ip)?$'"

_CHUNK_BYTES = 1 << 20


def is_valid_gzip(stream: BinaryIO) -> bool:
    """Check that the entire stream is valid gzip, including each member's length and checksum."""
    try:
        with gzip.GzipFile(fileobj=stream, mode="rb") as gzip_file:
            while gzip_file.read(_CHUNK_BYTES):
                pass
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return False
    return True


def find_corrupt_files(files_df: DataFrame) -> list[str]:
    """Return each ``file`` that has a gzip extension but cannot be decompressed.

    The collected paths are a subset of the listing Spark already holds for any scan of these
    files. Executors access the files through PyArrow.
    """
    uri_expr = "regexp_replace(file, '^s3[an]:', 's3:') AS uri"
    gzip_files_df = files_df.filter(IS_GZIP).selectExpr("file", uri_expr)
    repartitioned_df = gzip_files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file"
    )
    return [
        file
        for (file,) in repartitioned_df.mapInArrow(
            _filter_corrupt_files, "file string"
        ).collect()
    ]


def _filter_corrupt_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def is_corrupt(uri: str) -> bool:
        filesystem, path = FileSystem.from_uri(uri)
        with filesystem.open_input_stream(path, None, _CHUNK_BYTES) as stream:
            return not is_valid_gzip(stream)

    for batch in batches:
        corrupt_mask = pa.array(map(is_corrupt, batch["uri"].to_pylist()), pa.bool_())
        yield batch.select(["file"]).filter(corrupt_mask)
