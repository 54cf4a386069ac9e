"""Restart-safe streaming upserts of landed answers into the history stores.

Answers arrive as files; a file stream reads them and ``foreachBatch``
applies each micro-batch:

1. The batch's answers are appended to a *landed answers* table, skipping
   payload ids already landed, so a replayed batch adds nothing.
2. The runs the batch touches are re-derived from **all** their landed
   answers: source choice, collection time and decoded rows follow the batch
   collector exactly, even when a run's answers span several batches.
3. Every month those runs fall in (before or after this batch) is rebuilt
   as ``newest-wins(stored base rows of the month, rows of every landed run
   collected in that month)`` and written back with dynamic partition
   overwrite.  Other months are not touched.

The stored base history is read only; the result is a store on top of it that
holds the rebuilt months.  The
stream's checkpoint keeps which files were processed, so a restart resumes
without loss, and a batch re-run after a crash rebuilds the same months
from the same inputs.  There is no lateness cut-off: a late answer still
rebuilds its month.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally import schemas
from skytally.functions.time import month_of_epoch
from skytally.operators.dedupe import keep_latest
from skytally.operators.sizing import sized_broadcast
from skytally.plans import collect
from skytally.session import path_exists
from skytally.sources.store import PARTITION, HistoryStore
from skytally.sources.tables import conform


class LandedAnswers:
    """Append-only table of landed answers, partitioned by ``run_id`` and
    unique by ``payload_id``.

    Reads name the runs they need, so each micro-batch prunes to those
    partitions instead of scanning every answer ever landed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self, runs: list | None = None) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        raw = conform(self.spark.read.schema(self.schema).parquet(self.path), self.schema)
        if runs is not None:
            raw = raw.where(F.col("run_id").isin(runs))
        return keep_latest(raw, ["run_id", "payload_id"], [F.col("fetched_at").desc_nulls_last()])

    def stamps(self) -> DataFrame:
        """Per run, the latest fetch: a scan of two narrow columns."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], "run_id bigint, fetched_at bigint")
        return self.spark.read.schema(self.schema).parquet(self.path).select("run_id", "fetched_at")

    def append_new(self, batch: DataFrame, runs: list) -> None:
        known = self.read(runs).select("run_id", "payload_id")
        fresh = conform(batch, self.schema).dropDuplicates(["payload_id"]).join(
            known, ["run_id", "payload_id"], "left_anti"
        )
        fresh.write.mode("append").partitionBy("run_id").parquet(self.path)


def _months_of_runs(runs: list, *tables: LandedAnswers) -> set[str]:
    """Every month that may hold rows of ``runs``.

    A run is stored in the month of its latest fetch.  Looking at all of its
    fetches also finds the months it was in before later answers came, even
    if the stream stopped between landing those and rebuilding.
    """
    rows = reduce(DataFrame.unionByName, [t.stamps() for t in tables]).where(F.col("run_id").isin(runs))
    return {r[0] for r in rows.select(month_of_epoch("fetched_at")).distinct().collect()}


def _runs_of_months(months: set[str], *tables: LandedAnswers) -> list:
    last = reduce(DataFrame.unionByName, [t.stamps() for t in tables]).groupBy("run_id").agg(F.max("fetched_at").alias("at"))
    return [r[0] for r in last.where(month_of_epoch("at").isin(sorted(months))).select("run_id").collect()]


def _rebuild(store: HistoryStore, months: set[str], runs_rows: DataFrame, order) -> None:
    """Rewrite ``months`` of ``store`` from its base's rows and the run rows."""
    m = sorted(months)
    old = store.base.where(F.col(PARTITION).isin(m))
    new = runs_rows.where(F.col(PARTITION).isin(m))
    extra = [c for c in new.columns if c not in store.schema.fieldNames()]
    both = old.select(
        *store.schema.fieldNames(),
        *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in extra],
        F.lit(0).alias("_incoming"),
    ).unionByName(new.select(*store.schema.fieldNames(), *extra, F.lit(1).alias("_incoming")))
    store.replace_months(keep_latest(both, [*store.keys, PARTITION], order), m)


class StateHistoryStream:
    """Upsert landed position answers (both sources) into a history store."""

    def __init__(self, spark: SparkSession, base: DataFrame, store_path: str, landing_root: str,
                 on_snapshots: Callable[[DataFrame], None] | None = None):
        self.spark = spark
        self.store = collect.state_store(spark, store_path, base)
        self.states = LandedAnswers(spark, f"{landing_root}/state_payloads", schemas.STATE_PAYLOADS)
        self.feed = LandedAnswers(spark, f"{landing_root}/feed_payloads", schemas.FEED_PAYLOADS)
        self.on_snapshots = on_snapshots
        self.landing_root = landing_root

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        runs = [r[0] for r in batch.select("run_id").distinct().collect()]
        if not runs:
            return
        self.states.append_new(batch.where(F.col("_kind") == "state").drop("_kind"), runs)
        self.feed.append_new(batch.where(F.col("_kind") == "feed").drop("_kind"), runs)
        months = _months_of_runs(runs, self.states, self.feed)
        month_runs = _runs_of_months(months, self.states, self.feed)
        if self.on_snapshots is not None:
            self._note_snapshots(runs, months, epoch_id)
        rows = collect.chosen_positions(self.states.read(month_runs), self.feed.read(month_runs))
        _rebuild(self.store, months, rows, collect._order(collect.STATE_MERGE_ORDER))
        if self.on_snapshots is not None:
            self._note_snapshots(runs, months, epoch_id)
            self.on_snapshots(self.spark.read.schema("snapshot_ts bigint").parquet(self._noted(epoch_id)).distinct())

    def _noted(self, epoch_id: int) -> str:
        return f"{self.landing_root}/touched/batch-{epoch_id}"

    def _note_snapshots(self, runs: list, months: set[str], epoch_id: int) -> None:
        """Note the snapshots that the store has from ``runs`` now.

        They are noted before a batch is merged and after it, since later answers
        can move a run's rows to another time or source.  A batch that is
        replayed after a stop adds to its earlier notes, so no change is forgotten.
        """
        stamps = reduce(DataFrame.unionByName, [t.stamps() for t in (self.states, self.feed)]).where(F.col("run_id").isin(runs))
        times = sized_broadcast(stamps.select(F.col("fetched_at").alias("collected_at")).distinct())
        held = self.store.read().where(F.col(PARTITION).isin(sorted(months))).join(times, "collected_at", "left_semi")
        held.select("snapshot_ts").distinct().write.mode("append").parquet(self._noted(epoch_id))

    def start(self, state_dir: str, feed_dir: str, checkpoint: str, files_per_trigger: int = 1000,
              trigger: dict | None = None):
        """Start the upsert stream; by default it drains what has landed and
        stops (``availableNow``), or pass e.g. ``{"processingTime": "10 minutes"}``."""
        spark = self.spark
        s = spark.readStream.schema(schemas.STATE_PAYLOADS).option(
            "maxFilesPerTrigger", files_per_trigger
        ).parquet(state_dir).withColumn("_kind", F.lit("state"))
        f = spark.readStream.schema(schemas.FEED_PAYLOADS).option(
            "maxFilesPerTrigger", files_per_trigger
        ).parquet(feed_dir).withColumn("_kind", F.lit("feed"))
        return (
            s.unionByName(f).writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


class ArrivalHistoryStream:
    """Upsert landed arrival answers into the arrivals history store."""

    def __init__(self, spark: SparkSession, base: DataFrame, store_path: str, landing_root: str):
        self.spark = spark
        self.store = collect.arrival_store(spark, store_path, base)
        self.answers = LandedAnswers(spark, f"{landing_root}/arrival_payloads", schemas.ARRIVAL_PAYLOADS)

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        runs = [r[0] for r in batch.select("run_id").distinct().collect()]
        if not runs:
            return
        self.answers.append_new(batch, runs)
        months = _months_of_runs(runs, self.answers)
        rows = collect.collected_arrivals(self.answers.read(_runs_of_months(months, self.answers)))
        _rebuild(self.store, months, rows, collect._order(collect.ARRIVAL_MERGE_ORDER))

    def start(self, answers_dir: str, checkpoint: str, files_per_trigger: int = 1000,
              trigger: dict | None = None):
        """Start the upsert stream (``availableNow`` unless ``trigger`` says otherwise)."""
        stream = self.spark.readStream.schema(schemas.ARRIVAL_PAYLOADS).option(
            "maxFilesPerTrigger", files_per_trigger
        ).parquet(answers_dir)
        return (
            stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
