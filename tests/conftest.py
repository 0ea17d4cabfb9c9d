"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from chalkline.runtime import GROUP_LIMIT_SETTING, build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session with a large UTC offset, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def limit_groups(configure: Callable[[str, object], None]) -> Callable[[int], None]:
    """Lower the size limits so that groups are treated as oversized and span Arrow batches."""

    def set_group_limit(max_rows: int) -> None:
        configure(GROUP_LIMIT_SETTING, max_rows)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    return set_group_limit


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: about 1,200 games in 16 leagues."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate small edge-case tables with many ties, gaps, duplicates and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
