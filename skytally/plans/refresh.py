"""Stored daily arrival counts, brought up to date after a collection run."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.functions.sqltext import with_ctes
from skytally.functions.time import local_date
from skytally.operators.sizing import sized_broadcast
from skytally.operators.staging import STAGED_ARRIVALS_SQL, local_date_sql
from skytally.plans import collect
from skytally.plans.collect import ARRIVAL_MERGE_CTE
from skytally.schemas import ARRIVAL_KEY
from skytally.session import work_path
from skytally.sources.history import latest_arrivals
from skytally.sources.payloads import ARRIVALS_CTE
from skytally.sources.store import PARTITION, HistoryStore

DAY_KEY = ("arrival_airport_icao", "arrival_date")
DAILY_SCHEMA = T.StructType([
    T.StructField("arrival_airport_icao", T.StringType()), T.StructField("arrival_date", T.DateType()),
    T.StructField("arrivals", T.LongType()), T.StructField(PARTITION, T.StringType()),
])


def daily_store(spark: SparkSession, path: str) -> HistoryStore:
    """The daily counts, in months of their dates."""
    return HistoryStore(spark, path, DAILY_SCHEMA, DAY_KEY)


def _days(history: DataFrame) -> DataFrame:
    """Airport and local date of every stored flight, newest copies only."""
    flights = latest_arrivals(history).where("last_seen IS NOT NULL AND arrival_airport_icao IS NOT NULL")
    return flights.select("arrival_airport_icao", local_date(F.timestamp_seconds("last_seen")).alias("arrival_date"))


def _month() -> F.Column:
    return F.date_format("arrival_date", "yyyy-MM").alias(PARTITION)


def count_days(daily: HistoryStore, history: DataFrame) -> None:
    """Fill the store from the whole history."""
    daily.write_months(_days(history).groupBy(*DAY_KEY).agg(F.count("*").alias("arrivals")).select(*DAY_KEY, "arrivals", _month()))


def collect_and_refresh(daily: HistoryStore, history: HistoryStore, answers: DataFrame) -> DataFrame:
    """Merge a run's answers into the history and correct the airport-days that this changes.

    Only flights in the answers can change.  They are looked up before and after
    the merge; each takes one from its old day and adds one to its new day, and the days
    whose balance is not 0 are corrected.  The history is not counted again.

    Returns these days with ``arrivals_before`` and ``arrivals_after``.  Days that drop to 0
    leave the store, and months without a change are not written.  If a job stops between
    the merge and the correction, fill the store again with ``count_days``.
    """
    spark = answers.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    keys = sized_broadcast(written(collect.collected_arrivals(answers).select(*ARRIVAL_KEY).distinct(), "answered-flights"))

    def answered(rows: DataFrame) -> DataFrame:
        return _days(rows.join(keys, reduce(and_, [rows[k].eqNullSafe(keys[k]) for k in ARRIVAL_KEY]), "left_semi"))

    before = written(answered(history.read()), "days-before")
    collect.collect_arrivals(history, answers)
    moves = before.withColumn("n", F.lit(-1)).unionByName(answered(history.read()).withColumn("n", F.lit(1)))
    balance = written(moves.groupBy(*DAY_KEY).agg(F.sum("n").alias("n")).where("n <> 0").withColumn(PARTITION, _month()), "balance")
    months = sorted(r[0] for r in balance.select(PARTITION).distinct().collect())
    stored = daily.read().where(F.col(PARTITION).isin(months))
    changes = balance.join(stored.drop(PARTITION), list(DAY_KEY), "left").select(
        *DAY_KEY, PARTITION, F.coalesce("arrivals", F.lit(0)).alias("arrivals_before"), (F.coalesce("arrivals", F.lit(0)) + F.col("n")).alias("arrivals_after"))
    changes = written(changes, "changed-days")
    if months:
        kept = stored.join(changes, list(DAY_KEY), "left_anti").select(*DAILY_SCHEMA.fieldNames())
        new = changes.where("arrivals_after > 0").select(*DAY_KEY, F.col("arrivals_after").alias("arrivals"), PARTITION)
        daily.replace_months(kept.unionByName(new), months)
    return changes.drop(PARTITION)


_DAY = local_date_sql("last_seen")
REFRESH_ARRIVALS_DAILY_SQL = with_ctes(ARRIVALS_CTE, ARRIVAL_MERGE_CTE, STAGED_ARRIVALS_SQL, f"""
after_latest AS (
    SELECT * FROM merged_arrivals
    QUALIFY row_number() OVER (PARTITION BY icao24, arrival_airport_icao, first_seen
        ORDER BY collected_at DESC NULLS LAST, month DESC NULLS LAST, last_seen DESC NULLS LAST) = 1
),
before AS (SELECT arrival_airport_icao, {_DAY} AS arrival_date, count(*) AS n FROM arr_hist_latest WHERE last_seen IS NOT NULL GROUP BY ALL),
after AS (SELECT arrival_airport_icao, {_DAY} AS arrival_date, count(*) AS n FROM after_latest WHERE last_seen IS NOT NULL GROUP BY ALL)
""", """
SELECT arrival_airport_icao, arrival_date, coalesce(b.n, 0) AS arrivals_before, coalesce(a.n, 0) AS arrivals_after
FROM before b FULL JOIN after a USING (arrival_airport_icao, arrival_date) WHERE b.n IS DISTINCT FROM a.n
""")
