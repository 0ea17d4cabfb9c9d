"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from chalkline.llm.columns import BROADCAST_LIMIT_SETTING


@pytest.fixture
def spread_out(configure: Callable[[str, object], None]) -> None:
    """Simulate large inputs: disable broadcasts and AQE coalescing, and shrink Arrow batches."""
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
