"""Extend the per-snapshot congestion series as position answers land.

Each micro-batch is first merged into the position history (see
``streaming.history``).  The snapshots that the batch's runs had in the history
before the merge or have after it are the touched ones.  Only those are
recomputed, from the merged history, and swapped into the congestion table (kept
partitioned by the UTC month of the snapshot).  A snapshot split over
several batches is recomputed each time, so no partial count survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.functions.sqltext import with_ctes
from skytally.functions.time import month_of_epoch
from skytally.operators import staging
from skytally.operators.sizing import sized_broadcast
from skytally.operators.staging import STAGED_AIRPORTS_SQL, STAGED_STATE_HISTORY_SQL
from skytally.plans import marts
from skytally.plans.collect import STATE_MERGE_CTE
from skytally.plans.marts import CONGESTION_HISTORY_CTE
from skytally.session import create_marker, path_exists, work_path
from skytally.sources.history import latest_states
from skytally.sources.payloads import RECEIVER_FEED_CTE, STATE_VECTORS_CTE
from skytally.sources.store import empty_partitions
from skytally.streaming.history import StateHistoryStream

CONGESTION_SCHEMA = T.StructType([
    T.StructField("ident", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("iata_code", T.StringType()),
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("aircraft_within_50km", T.LongType()),
    T.StructField("aircraft_airborne", T.LongType()),
])
_MONTH = "snapshot_month"


class CongestionStream:
    """Keep a congestion table in step with a streamed position history."""

    def __init__(self, spark: SparkSession, sched: DataFrame, base_history: DataFrame,
                 store_path: str, landing_root: str, congestion_path: str,
                 radius_km: float = marts.RADIUS_KM):
        self.spark = spark
        self.sched = sched
        self.path = congestion_path
        self.radius_km = radius_km
        self.history = StateHistoryStream(spark, base_history, store_path, landing_root,
                                          on_snapshots=self._refresh)

    def _positions(self) -> DataFrame:
        return staging.clean_state_history(latest_states(self.history.store.read()))

    def _write(self, df: DataFrame) -> None:
        (df.withColumn(_MONTH, month_of_epoch(F.unix_seconds("snapshot_at")))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(_MONTH).parquet(self.path))

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], CONGESTION_SCHEMA)
        return self.spark.read.parquet(self.path).select(*CONGESTION_SCHEMA.fieldNames())

    def _refresh(self, snapshots: DataFrame) -> None:
        # dynamic overwrites leave no marker, so this one shows that the whole series was once written to its end
        complete = f"{self.path}/_complete"
        if not path_exists(self.spark, complete):
            self._write(marts.congestion_history(self.sched, self._positions(), self.radius_km))
            create_marker(self.spark, complete)
            return
        touched = work_path(self.spark, "touched-snapshots")
        snapshots.where("snapshot_ts IS NOT NULL").write.parquet(touched)
        touched = self.spark.read.schema("snapshot_ts bigint").parquet(touched)
        months = sorted(r[0] for r in touched.select(month_of_epoch("snapshot_ts")).distinct().collect())
        if not months:
            return
        few = sized_broadcast(touched)
        fresh = marts.congestion_history(self.sched, self._positions().join(few, "snapshot_ts", "left_semi"), self.radius_km)
        at = F.unix_seconds("snapshot_at")
        kept = self.read().where(month_of_epoch(at).isin(months)).withColumn("snapshot_ts", at).join(few, "snapshot_ts", "left_anti")
        staged = work_path(self.spark, "congestion")
        kept.select(*CONGESTION_SCHEMA.fieldNames()).unionByName(fresh).write.parquet(staged)
        rows = self.spark.read.schema(CONGESTION_SCHEMA).parquet(staged)
        self._write(rows)
        held = {r[0] for r in rows.select(month_of_epoch(at)).distinct().collect()}
        empty_partitions(self.spark, self.path, _MONTH, set(months) - held, CONGESTION_SCHEMA)

    def start(self, state_dir: str, feed_dir: str, checkpoint: str, files_per_trigger: int = 1000,
              trigger: dict | None = None):
        return self.history.start(state_dir, feed_dir, checkpoint, files_per_trigger, trigger)


# Equivalent SQL (DuckDB dialect): once the streams are drained, the series
# is the congestion history of the merged position history.
STREAM_CONGESTION_SQL = with_ctes(
    STATE_VECTORS_CTE, RECEIVER_FEED_CTE, STATE_MERGE_CTE, STAGED_AIRPORTS_SQL,
    STAGED_STATE_HISTORY_SQL.replace("FROM aircraft_states_history", "FROM merged_states"),
    CONGESTION_HISTORY_CTE, "SELECT * FROM congestion_hist",
)
