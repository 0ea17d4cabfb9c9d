"""Fault injection helpers for crash recovery tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from chalkline.sources.folders import VersionedFolder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def run_with_crashes(job: Callable[[], DataFrame], label_prefix: str) -> DataFrame:
    """Run a job to completion, crashing and restarting after each write with the label prefix."""
    original_publish = VersionedFolder.publish

    @contextmanager
    def publish_then_crash(
        folder: VersionedFolder, label: str = "run"
    ) -> Iterator[str]:
        with original_publish(folder, label) as staging:
            yield staging
        if label.startswith(label_prefix):
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", publish_then_crash)
        for crash_count in range(10):
            try:
                result = job()
            except (SimulatedCrash, StreamingQueryException) as error:
                if "stopped on purpose" not in str(error):
                    raise
            else:
                assert (
                    crash_count > 0
                ), f"nothing was written with the label {label_prefix}"
                return result
    raise AssertionError("the job repeats a write after every restart")
