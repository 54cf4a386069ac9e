"""Monthly history stores on Parquet, with a newest-wins upsert.

A store is a Parquet folder partitioned by ``month`` (the UTC month of
collection).  ``merge`` rewrites only the months a batch touches: it reads
those partitions (partition pruning), unions the batch, keeps the winning
row per key and month, writes the result to the shared work folder (so the
old files are fully read before anything is replaced), and writes the months back with dynamic
partition overwrite, range-partitioned and sorted by key inside each month.
Other months are never opened.  A store may stand on a ``base`` table, which
is only read: a month comes from there until the store has rewritten it.  The
store assumes a single writer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.operators.dedupe import keep_latest
from skytally.operators.sizing import estimated_row_bytes
from skytally.session import subfolders, work_path
from skytally.sources.tables import conform

PARTITION = "month"
# Size aimed at for each written history file (before compression).
TARGET_FILE_BYTES = 256 * 1024 * 1024
GROWTH_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("growth", T.LongType()),
])


def written_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the partition folders of a table."""
    return [name.removeprefix(f"{column}=") for name in subfolders(spark, path) if name.startswith(f"{column}=")]


def empty_partitions(spark: SparkSession, path: str, column: str, values: Iterable[str], schema: T.StructType) -> None:
    """Leave no rows in the partitions of ``values``.

    A dynamic overwrite passes over partitions for which it gets no rows, so
    these are overwritten one by one with an empty file.
    """
    rest = T.StructType([f for f in schema.fields if f.name != column])
    for value in values:
        spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{column}={value}")


class HistoryStore:
    """A month-partitioned Parquet table with a key and a newest-wins rule."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.base = None if base is None else conform(base, schema)

    def months(self) -> list[str]:
        """The months that the store itself holds."""
        return written_partitions(self.spark, self.path, PARTITION)

    def read(self) -> DataFrame:
        """All months: the store's own, and the others of its base."""
        own = self.months()
        if not own:
            return self.spark.createDataFrame([], self.schema) if self.base is None else self.base
        stored = conform(self.spark.read.schema(self.schema).parquet(self.path), self.schema)
        if self.base is None:
            return stored
        return self.base.where(~F.coalesce(F.col(PARTITION).isin(own), F.lit(False))).unionByName(stored)

    def _file_count(self, df: DataFrame) -> int:
        """Output files for ``df``: about ``TARGET_FILE_BYTES`` each, by a
        measured row count (cheap: ``df`` is a table scan)."""
        rows = df.count()
        return max(1, math.ceil(rows * estimated_row_bytes(df) / TARGET_FILE_BYTES))

    def write_months(self, df: DataFrame) -> None:
        """Replace the months present in ``df`` (dynamic partition overwrite),
        range-partitioned and sorted by key; other months stay as they are."""
        n = self._file_count(df)
        (
            df.repartitionByRange(n, PARTITION, *self.keys)
            .sortWithinPartitions(PARTITION, *self.keys)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(PARTITION)
            .parquet(self.path)
        )

    def replace_months(self, rows: DataFrame, months: Sequence[str]) -> None:
        """Make ``rows`` the whole content of ``months``, which may leave some of them empty.

        The rows are written to the work folder first, since they may come
        from the files that are replaced.
        """
        staged = work_path(self.spark, "months")
        rows.select(*self.schema.fieldNames()).write.parquet(staged)
        rows = self.spark.read.schema(self.schema).parquet(staged)
        self.write_months(rows)
        left = set(months) - {r[0] for r in rows.select(PARTITION).distinct().collect()}
        empty_partitions(self.spark, self.path, PARTITION, left, self.schema)

    def merge(self, batch: DataFrame, order: Sequence[Column]) -> DataFrame:
        """Upsert ``batch`` (store columns plus any tie-break columns).

        Per key and month the first row under ``order`` survives; ``order``
        may use ``_incoming`` (1 for batch rows, 0 for stored rows).  Returns
        rows before, after and growth per touched month; an empty batch
        writes nothing.
        """
        months = [r[0] for r in batch.select(PARTITION).distinct().collect()]
        if not months:
            return self.spark.createDataFrame([], GROWTH_SCHEMA)
        stored = self.read().where(F.col(PARTITION).isin(months))
        before = {r[0]: r[1] for r in stored.groupBy(PARTITION).count().collect()}
        extra = [c for c in batch.columns if c not in self.schema.fieldNames()]
        old = stored.select(
            *self.schema.fieldNames(),
            *[F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in extra],
            F.lit(0).alias("_incoming"),
        )
        new = batch.select(*self.schema.fieldNames(), *extra, F.lit(1).alias("_incoming"))
        winners = keep_latest(old.unionByName(new), [*self.keys, PARTITION], order)
        self.replace_months(winners, months)
        after = {
            r[0]: r[1]
            for r in self.read().where(F.col(PARTITION).isin(months)).groupBy(PARTITION).count().collect()
        }
        rows = [(m, before.get(m, 0), after.get(m, 0), after.get(m, 0) - before.get(m, 0)) for m in months]
        return self.spark.createDataFrame(rows, GROWTH_SCHEMA)
