"""Calendar operators over sparse daily series.

Both operators work on calendar days, not on rows, so a day without data is
treated as zero (rolling sums) or as missing (day-over-day change).  Neither
needs a global ordering: each day's row is fanned out to the days it
contributes to and re-aggregated by day, which Spark partitions by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rolling_sum(daily: DataFrame, day: str, value: str, out: str, days: int = 7,
                keys: Sequence[str] = (), same_day: str | None = None) -> DataFrame:
    """Sum of ``value`` over the calendar days ``[d - days + 1, d]``, per ``keys``.

    Emits every day that has at least one data day in its window, so rows
    continue ``days - 1`` days past the last data day and cover gaps.  Each
    row fans out to the ``days`` days it contributes to, and a partial
    aggregate per (keys, day) combines them, so a busy key never lands whole
    in one task.  With ``same_day`` the day's own value (0 on a day without
    data) comes out of the same aggregate under that name.
    """
    fanned = daily.select(
        *keys, F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_shift"), day, value
    ).select(*keys, F.date_add(F.col(day), F.col("_shift")).alias(day), "_shift", value)
    aggs = [F.sum(value).cast("long").alias(out)]
    if same_day:
        aggs.append(F.sum(F.when(F.col("_shift") == 0, F.col(value)).otherwise(0)).cast("long").alias(same_day))
    return fanned.groupBy(*keys, day).agg(*aggs)


def period_change(daily: DataFrame, day: str, value: str, out: str, days: int = 1) -> DataFrame:
    """``value`` on day d minus ``value`` on day d - ``days``.

    One row for each day where either side exists; NULL unless both do.
    """
    typ = daily.schema[value].dataType
    current = daily.select(
        F.col(day), F.col(value).alias("_now"), F.lit(None).cast(typ).alias("_before")
    )
    earlier = daily.select(
        F.date_add(F.col(day), days).alias(day), F.lit(None).cast(typ).alias("_now"),
        F.col(value).alias("_before"),
    )
    both = current.unionByName(earlier).groupBy(day).agg(
        F.max("_now").alias("_now"), F.max("_before").alias("_before")
    )
    return both.select(day, (F.col("_now") - F.col("_before")).alias(out))


def date_spine(spark, start: str = "2020-01-01", end: str = "2031-01-01",
               column: str = "date_day") -> DataFrame:
    """One row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))).alias(column)
    )
