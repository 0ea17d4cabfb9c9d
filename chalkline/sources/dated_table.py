"""A table partitioned by period so that reads can prune old partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.schemas import Schema
from chalkline.sources.keyed_table import KeyedTable


class PeriodPartitionedTable(KeyedTable):
    """A keyed table partitioned by period and hash bucket.

    ``period`` is an integer SQL expression, such as the season, that must never change for a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        bucket_by: Sequence[str],
        period: str,
    ):
        super().__init__(spark, path, schema, key, bucket_by)
        self.period = period

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the distinct periods in ``df``."""
        return {period for (period,) in df.selectExpr(self.period).distinct().collect()}

    def read_matching(
        self, df: DataFrame, periods: Iterable[int] | None = None
    ) -> DataFrame:
        """Read rows matching ``df`` on ``bucket_by`` within ``periods`` (default: those in ``df``)."""
        versions = self._live_versions()
        keys_df = df.select(*self.bucket_by).distinct()
        if not versions:
            return self.read()
        bucket_rows = (
            keys_df.select(super()._bucket(self._bucket_count(versions)))
            .distinct()
            .collect()
        )
        periods = self.periods_of(df) if periods is None else periods
        partitions = [
            f"{period}_{bucket}" for period in periods for (bucket,) in bucket_rows
        ]
        stored_df = self._visible(self._merged(versions, partitions))
        return stored_df.join(keys_df, self.bucket_by, "left_semi").select(
            *stored_df.columns
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.concat_ws("_", F.expr(self.period), super()._bucket(num_buckets))
