"""An archive partitioned by run number, where a rerun replaces only that run's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.schemas import Schema, to_ddl
from chalkline.sources.folders import VersionedFolder
from chalkline.sources.tables import literal_table


class RunArchive:
    """Each write publishes a range of runs, partitioned by run; the last write wins per run."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema

    def replace(self, rows: DataFrame, runs: range) -> None:
        """Overwrite the given runs with rows matching on ``run_no``, clearing runs with no rows."""
        in_range_df = rows.filter(f"run_no >= {runs.start} AND run_no < {runs.stop}")
        rebalanced_df = in_range_df.select(*self._schema, "run_no").hint(
            "rebalance", "run_no"
        )
        with self._folder.publish(f"runs_{runs.start}_{runs.stop}") as staging_path:
            rebalanced_df.write.partitionBy("run_no").parquet(staging_path)

    def read(self) -> DataFrame:
        """Read the current rows of all runs without scanning superseded partitions."""
        paths_by_run: dict[int, str] = {}
        for version in self._folder.versions():
            runs = range(*map(int, version.label.split("_")[1:]))
            partition_paths = self._folder.matching(f"{version.path}/run_no=*")
            paths_by_run = {
                run_no: path
                for run_no, path in paths_by_run.items()
                if run_no not in runs
            }
            paths_by_run |= {
                int(path.rpartition("=")[2]): path for path in partition_paths
            }
        if not paths_by_run:
            return literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(
            *paths_by_run.values()
        )
