"""Job discovery by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chalkline.plans import (
    evaluation,
    history,
    ingestion,
    leagues,
    maintenance,
    markets,
    modelling,
    raw_files,
    steps,
    streams,
    upcoming,
    weekly,
)

Job = Callable[..., DataFrame]

_MODULES = (
    weekly,
    raw_files,
    ingestion,
    history,
    modelling,
    upcoming,
    evaluation,
    markets,
    leagues,
    maintenance,
    streams,
    steps,
)


def discover_jobs() -> dict[str, Job]:
    """Return this package's public ``(spark, data_dir, ...)`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
