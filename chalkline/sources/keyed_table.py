"""Parquet tables with incremental, idempotent batch writes.

Each write has a label and is skipped if that label already exists. Replaying a batch after a
restart is therefore safe, and the labels record which batches have been applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.schemas import DELETED, Schema, to_ddl
from chalkline.sources.folders import Version, VersionedFolder

BUCKETS_SETTING = "spark.chalkline.tableBuckets"
DEFAULT_BUCKETS = 16

_CHANGE_NO = "_change_no"
_COMPACTED_PREFIX = "compacted-"


class AppendOnlyTable:
    """A table that supports only batch appends.

    With ``bucket_by``, rows are partitioned into hash buckets on those columns so that key lookups
    avoid a full scan. When a compaction level has more than ``compact_after`` versions, they are
    compacted into one version at the next level, which limits write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        bucket_by: Sequence[str] = (),
        compact_after: int = 32,
    ):
        self.spark = spark
        self.schema = schema
        self.bucket_by = list(bucket_by)
        self.compact_after = compact_after
        self._folder = VersionedFolder(spark, path)
        self._stored_schema = schema

    def labels(self) -> list[str]:
        """List the labels of committed writes, oldest first, excluding compactions."""
        return [
            version.label
            for version in self._folder.versions()
            if not _get_compaction_level(version)
        ]

    def has(self, label: str) -> bool:
        """Check whether a write with the given label has been committed."""
        return self._folder.find(label) is not None

    def read(self) -> DataFrame:
        """Read a snapshot of the current rows, unaffected by later writes."""
        return self._visible(self._merged(self._live_versions()))

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read current rows matching ``df`` on ``bucket_by``, scanning only the relevant buckets."""
        versions = self._live_versions()
        keys_df = df.select(*self.bucket_by).distinct()
        bucket_rows = (
            keys_df.select(self._bucket(self._bucket_count(versions)))
            .distinct()
            .collect()
        )
        stored_df = self._visible(
            self._merged(versions, [bucket for (bucket,) in bucket_rows])
        )
        return stored_df.join(keys_df, self.bucket_by, "left_semi").select(
            *stored_df.columns
        )

    def written_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the write with the given label."""
        return self._visible(self.changes(label))

    def changes(self, label: str) -> DataFrame:
        """Return the raw change records stored by the write with the given label."""
        version = self._folder.find(label)
        if version is None:
            raise KeyError(f"{self._folder.path} has no write labelled {label}")
        return self._scan([version])

    def write(self, df: DataFrame, label: str) -> None:
        """Write ``df`` and compact if needed. Does nothing if the label is already committed."""
        if self.has(label):
            return
        live_versions = self._live_versions()
        self._publish(self._as_stored(df, live_versions), label, live_versions)
        while len(live_versions) >= self.compact_after:
            live_versions = self._live_versions()
            candidates = [
                version
                for version in live_versions
                if _get_compaction_level(version)
                == _get_compaction_level(live_versions[-1])
            ]
            if len(candidates) <= self.compact_after:
                return
            self._publish(
                self._merged(candidates),
                f"{_COMPACTED_PREFIX}{_get_compaction_level(candidates[0]) + 1}",
                live_versions,
            )

    def _as_stored(self, df: DataFrame, live_versions: Sequence[Version]) -> DataFrame:
        return df

    def _merged(
        self, versions: Sequence[Version], buckets: list[str] | None = None
    ) -> DataFrame:
        return self._scan(versions, buckets)

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _publish(
        self, df: DataFrame, label: str, live_versions: Sequence[Version]
    ) -> None:
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self._stored_schema.items()
        ]
        df = df.selectExpr(*cast_exprs)
        partition_cols = []
        if self.bucket_by:
            bucketed_df = df.withColumn(
                "bucket", self._bucket(self._bucket_count(live_versions))
            )
            df = bucketed_df.hint("rebalance", "bucket")
            partition_cols = ["bucket"]
        with self._folder.publish(label) as path:
            df.write.partitionBy(partition_cols).parquet(path)

    def _scan(
        self, versions: Sequence[Version], buckets: list[str] | None = None
    ) -> DataFrame:
        paths = [version.path for version in versions]
        if buckets is not None:
            bucket_glob = f"bucket={{{','.join(buckets)}}}"
            paths = [
                bucket_path
                for path in paths
                for bucket_path in self._folder.matching(f"{path}/{bucket_glob}")
            ]
        if paths:
            reader = self.spark.read.schema(to_ddl(self._stored_schema))
            return reader.parquet(*paths, recursiveFileLookup=True)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in self._stored_schema.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _bucket(self, num_buckets: int) -> Column:
        key_expr = ", ".join(
            f"CAST({name} AS {self.schema[name]})" for name in self.bucket_by
        )
        return F.expr(
            f"pmod(xxhash64({key_expr}), {num_buckets}) || '-of-{num_buckets}'"
        )

    def _bucket_count(self, live_versions: Sequence[Version]) -> int:
        """Return the table's existing bucket count, or the session setting for a new table."""
        for version in live_versions:
            if bucket_paths := self._folder.matching(f"{version.path}/bucket=*"):
                return int(bucket_paths[0].rpartition("-of-")[2])
        return int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

    def _live_versions(self) -> list[Version]:
        """List published versions, oldest first. Those superseded by compaction are skipped unchecked."""
        live_versions: list[Version] = []
        for version in reversed(self._folder.numbered()):
            is_superseded = bool(live_versions) and _get_compaction_level(
                version
            ) < _get_compaction_level(live_versions[-1])
            if not is_superseded and self._folder.is_published(version):
                live_versions.append(version)
        return live_versions[::-1]


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with upserts and deletes by key, stored as a base version plus deltas.

    Keys must be unique within a write, and a row with ``_deleted`` set to true is a tombstone.
    Write cost is proportional to the rows changed. ``bucket_by`` must be a subset of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
        compact_after: int = 32,
    ):
        super().__init__(spark, path, schema, bucket_by, compact_after)
        self.key = list(key)
        self._stored_schema = {**schema, DELETED: "boolean", _CHANGE_NO: "int"}

    def _as_stored(self, df: DataFrame, live_versions: Sequence[Version]) -> DataFrame:
        default_exprs = [] if DELETED in df.columns else [f"false AS {DELETED}"]
        return df.selectExpr(
            "*",
            *default_exprs,
            f"{live_versions[-1].number if live_versions else 0} AS {_CHANGE_NO}",
        )

    def _merged(
        self, versions: Sequence[Version], buckets: list[str] | None = None
    ) -> DataFrame:
        base_df = self._scan(versions[:1], buckets)
        if len(versions) <= 1:
            return base_df
        changes_df = self._scan(versions[1:], buckets)
        window_spec = f"PARTITION BY {', '.join(self.key)} ORDER BY {_CHANGE_NO} DESC"
        ranked_df = changes_df.selectExpr(
            "*", f"row_number() OVER ({window_spec}) AS _age"
        )
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        return ranked_df.filter("_age = 1").drop("_age").unionByName(unchanged_df)

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(f"NOT {DELETED}").drop(DELETED, _CHANGE_NO)


def _get_compaction_level(version: Version) -> int:
    """Return the version's compaction level, or 0 for an uncompacted write."""
    is_compacted = version.label.startswith(_COMPACTED_PREFIX)
    return int(version.label.removeprefix(_COMPACTED_PREFIX)) if is_compacted else 0
