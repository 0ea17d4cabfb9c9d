"""Run pipeline stages in order, resuming at the first stage with missing or stale outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import SparkSession

from chalkline.sources.folders import VersionedFolder

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage: ``run`` publishes ``outputs`` under a ``label`` identifying its inputs."""

    run: Callable[[str], None]
    label: str
    outputs: Sequence[str]


def run_stages(spark: SparkSession, folder: str, stages: Iterable[Stage]) -> None:
    """Run from the first stage with an output that does not match its label; stop on any error."""

    def is_up_to_date(stage: Stage) -> bool:
        outputs = (VersionedFolder(spark, f"{folder}/{name}") for name in stage.outputs)
        return all(output.is_at(stage.label) for output in outputs)

    for stage in dropwhile(is_up_to_date, stages):
        logger.info("%s: %s", stage.label, stage.run.__name__)
        stage.run(stage.label)
