"""Metrics: named aggregations over the arrivals, origins and congestion facts.

Each metric is a plain aggregation a caller can group by any dimension;
``slice_metrics`` joins the airport entity in for attribute slices.  Daily
metrics use the local calendar date at UTC+08:00.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.sqltext import with_ctes
from skytally.functions.time import HOME_UTC_OFFSET_S, local_date, month_of_epoch, week_start
from skytally.operators.calendar import period_change, rolling_sum
from skytally.operators.sizing import sized_broadcast
from skytally.operators.staging import (
    STAGED_AIRPORTS_SQL,
    STAGED_ARRIVALS_SQL,
    STAGED_STATE_HISTORY_SQL,
    local_date_sql,
)
from skytally.plans.marts import ARRIVAL_ORIGINS_CTE, CONGESTION_HISTORY_CTE

# Measures, as functions returning aggregate columns.
def total_arrivals_measure() -> Column:
    return F.count(F.lit(1))


def arriving_aircraft_measure() -> Column:
    return F.count_distinct(F.col("icao24"))


def origin_flights_measure() -> Column:
    return F.sum("flights").cast("long")


def international_flights_measure() -> Column:
    return F.sum(F.when(F.col("is_international"), F.col("flights")).otherwise(0)).cast("long")


def domestic_flights_measure() -> Column:
    return F.sum(F.when(~F.col("is_international"), F.col("flights")).otherwise(0)).cast("long")


def distinct_origins_measure() -> Column:
    return F.count_distinct(F.col("origin_ident"))


def slice_metrics(fact: DataFrame, measures: Mapping[str, Column], by: Sequence[Column]) -> DataFrame:
    """Several measures at once, grouped by dimension or time-bucket columns."""
    return fact.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])


def total_arrivals(flights: DataFrame) -> DataFrame:
    return slice_metrics(flights, {"total_arrivals": total_arrivals_measure()},
                         [local_date("arrived_at").alias("metric_day")])


def arriving_aircraft(flights: DataFrame) -> DataFrame:
    return slice_metrics(flights, {"arriving_aircraft": arriving_aircraft_measure()},
                         [local_date("arrived_at").alias("metric_day")])


def arrivals_rolling_7d(flights: DataFrame) -> DataFrame:
    return rolling_sum(total_arrivals(flights), "metric_day", "total_arrivals", "arrivals_rolling_7d", 7)


def arrivals_dod_change(flights: DataFrame) -> DataFrame:
    return period_change(total_arrivals(flights), "metric_day", "total_arrivals", "arrivals_dod_change", 1)


def avg_airport_congestion(history: DataFrame) -> DataFrame:
    return history.groupBy("ident").agg(
        F.avg(F.col("aircraft_within_50km").cast("double")).alias("avg_airport_congestion")
    )


def peak_airport_congestion(history: DataFrame) -> DataFrame:
    return history.groupBy(local_date("snapshot_at").alias("metric_day")).agg(
        F.max("aircraft_within_50km").alias("peak_airport_congestion")
    )


def origin_flights_total(origins: DataFrame) -> DataFrame:
    return slice_metrics(origins, {"origin_flights_total": origin_flights_measure()}, [F.col("arrival_date")])


def international_arrivals(origins: DataFrame) -> DataFrame:
    return slice_metrics(origins, {"international_arrivals": international_flights_measure()}, [F.col("arrival_date")])


def domestic_arrivals(origins: DataFrame) -> DataFrame:
    return slice_metrics(origins, {"domestic_arrivals": domestic_flights_measure()}, [F.col("arrival_date")])


def international_share(origins: DataFrame) -> DataFrame:
    """A ratio of sums per destination, NULL when there are no flights."""
    sums = slice_metrics(origins, {"_intl": international_flights_measure(), "_all": origin_flights_measure()},
                         [F.col("arrival_airport_icao")])
    return sums.select(
        "arrival_airport_icao",
        F.when(F.col("_all") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_intl").cast("double") / F.col("_all").cast("double"))
        .alias("international_share"),
    )


def distinct_origin_airports(origins: DataFrame) -> DataFrame:
    return slice_metrics(origins, {"distinct_origin_airports": distinct_origins_measure()},
                         [F.col("arrival_airport_icao")])


def region_week_metrics(flights: DataFrame, home: DataFrame) -> DataFrame:
    """Total arrivals and distinct aircraft by destination region and week.

    The airport entity is joined on ``ident``, the metric entity key.
    """
    entity = sized_broadcast(home.select(F.col("ident").alias("_ident"), "iso_region"))
    fact = flights.join(entity, F.col("arrival_airport_icao") == F.col("_ident"), "left")
    return slice_metrics(
        fact,
        {"total_arrivals": total_arrivals_measure(), "arriving_aircraft": arriving_aircraft_measure()},
        [F.col("iso_region"), week_start(local_date("arrived_at")).alias("metric_week")],
    )


# Equivalent SQL (DuckDB dialect) for the metrics.
_DAY = local_date_sql("last_seen")
_DAILY_CTE = f"""
daily AS (SELECT {_DAY} AS metric_day, count(*) AS total_arrivals FROM flights GROUP BY 1)
"""
TOTAL_ARRIVALS_SQL = with_ctes(STAGED_ARRIVALS_SQL, _DAILY_CTE, "SELECT * FROM daily")
ARRIVING_AIRCRAFT_SQL = with_ctes(STAGED_ARRIVALS_SQL, f"""
SELECT {_DAY} AS metric_day, count(DISTINCT icao24) AS arriving_aircraft FROM flights GROUP BY 1
""")
ARRIVALS_ROLLING_7D_SQL = with_ctes(STAGED_ARRIVALS_SQL, _DAILY_CTE, """
SELECT c.d AS metric_day, CAST(sum(x.total_arrivals) AS BIGINT) AS arrivals_rolling_7d
FROM (SELECT DISTINCT metric_day + CAST(k AS INTEGER) AS d FROM daily, range(0, 7) t(k)) c
JOIN daily x ON x.metric_day BETWEEN c.d - 6 AND c.d
GROUP BY c.d
""")
ARRIVALS_DOD_CHANGE_SQL = with_ctes(STAGED_ARRIVALS_SQL, _DAILY_CTE, """
SELECT c.d AS metric_day, t.total_arrivals - y.total_arrivals AS arrivals_dod_change
FROM (SELECT metric_day AS d FROM daily UNION SELECT metric_day + 1 FROM daily) c
LEFT JOIN daily t ON t.metric_day = c.d
LEFT JOIN daily y ON y.metric_day = c.d - 1
""")
AVG_AIRPORT_CONGESTION_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_STATE_HISTORY_SQL, CONGESTION_HISTORY_CTE, """
SELECT ident, avg(aircraft_within_50km) AS avg_airport_congestion FROM congestion_hist GROUP BY ident
""")
PEAK_AIRPORT_CONGESTION_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_STATE_HISTORY_SQL, CONGESTION_HISTORY_CTE, f"""
SELECT {local_date_sql('epoch(snapshot_at)')} AS metric_day,
       max(aircraft_within_50km) AS peak_airport_congestion
FROM congestion_hist GROUP BY 1
""")
_ORIGINS = (STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, ARRIVAL_ORIGINS_CTE)
ORIGIN_FLIGHTS_TOTAL_SQL = with_ctes(*_ORIGINS, """
SELECT arrival_date, CAST(sum(flights) AS BIGINT) AS origin_flights_total FROM origins GROUP BY 1
""")
INTERNATIONAL_ARRIVALS_SQL = with_ctes(*_ORIGINS, """
SELECT arrival_date,
       CAST(coalesce(sum(flights) FILTER (WHERE is_international), 0) AS BIGINT) AS international_arrivals
FROM origins GROUP BY 1
""")
DOMESTIC_ARRIVALS_SQL = with_ctes(*_ORIGINS, """
SELECT arrival_date,
       CAST(coalesce(sum(flights) FILTER (WHERE NOT is_international), 0) AS BIGINT) AS domestic_arrivals
FROM origins GROUP BY 1
""")
INTERNATIONAL_SHARE_SQL = with_ctes(*_ORIGINS, """
SELECT arrival_airport_icao,
       CAST(coalesce(sum(flights) FILTER (WHERE is_international), 0) AS DOUBLE)
           / nullif(CAST(sum(flights) AS DOUBLE), 0) AS international_share
FROM origins GROUP BY 1
""")
DISTINCT_ORIGIN_AIRPORTS_SQL = with_ctes(*_ORIGINS, """
SELECT arrival_airport_icao, count(DISTINCT origin_ident) AS distinct_origin_airports
FROM origins GROUP BY 1
""")
SLICE_METRICS_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, f"""
SELECT d.iso_region,
       CAST({_DAY.replace('last_seen', 'f.last_seen')} - CAST(isodow({_DAY.replace('last_seen', 'f.last_seen')}) - 1 AS INTEGER) AS DATE) AS metric_week,
       count(*) AS total_arrivals, count(DISTINCT f.icao24) AS arriving_aircraft
FROM flights f LEFT JOIN dim d ON f.arrival_airport_icao = d.ident
GROUP BY 1, 2
""")


def with_entity(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str = "ident",
                prefix: str = "airport__") -> DataFrame:
    """Attach the airport entity's attributes to a fact through its key.

    The dimension is broadcast behind a size check; its columns come back
    prefixed (``airport__iso_region`` ...), so metrics can group by them.
    """
    attrs = dim.select(*[F.col(c).alias(f"{prefix}{c}") for c in dim.columns])
    return fact.join(sized_broadcast(attrs), F.col(fact_key) == F.col(f"{prefix}{dim_key}"), "left")


def sliced(fact: DataFrame, measures: Mapping[str, Column], by: Sequence[str] = (),
           time_column: str | None = None, grain: str | None = None) -> DataFrame:
    """A metric query: measures grouped by dimension columns and, optionally,
    a local-date time bucket of ``grain`` (day, week, month, quarter, year)."""
    keys = [F.col(c) for c in by]
    if time_column and grain:
        day = local_date(time_column) if dict(fact.dtypes)[time_column] == "timestamp" else F.col(time_column)
        bucket = week_start(day) if grain == "week" else F.to_date(F.date_trunc(grain, day.cast("timestamp")))
        keys.append(bucket.alias(f"metric_{grain}"))
    return slice_metrics(fact, measures, keys)


def hourly_arrival_profile(flights: DataFrame) -> DataFrame:
    """Arrivals per destination and local hour of day (UTC+08) over all
    history: when in the day each airport is busiest."""
    secs = F.unix_seconds("arrived_at") + F.lit(HOME_UTC_OFFSET_S)
    hour = (F.pmod(secs, F.lit(86400)) / 3600).cast("int")
    return slice_metrics(flights, {"arrivals": total_arrivals_measure()},
                         [F.col("arrival_airport_icao"), hour.alias("local_hour")])


def late_collection_share(flights: DataFrame, log: DataFrame) -> DataFrame:
    """Per local month of landing: stored flights, and those first collected more than a day later.

    The history keeps the newest collection of a flight; the log has the first.
    """
    keys = ["icao24", "arrival_airport_icao", "first_seen"]
    first = log.groupBy(*keys).agg(F.min("collected_at").alias("first_collected"))
    delay = F.col("first_collected") - F.col("last_seen")
    rows = flights.select(*keys, "last_seen").join(first, keys).select(
        month_of_epoch(F.col("last_seen") + HOME_UTC_OFFSET_S).alias("month"), delay.alias("delay"))
    return rows.groupBy("month").agg(
        F.count("*").alias("arrivals"), F.count_if(F.col("delay") > 86400).alias("late_arrivals"),
        (F.count_if(F.col("delay") > 86400) / F.count("*")).alias("late_share"), F.max("delay").alias("longest_delay"))


def route_daily_trend(origins: DataFrame) -> DataFrame:
    """Flights per route and local date, with the trailing seven-day sum of
    the route (calendar days; days without flights count zero)."""
    daily = origins.groupBy("arrival_airport_icao", "origin_ident", "arrival_date").agg(
        F.max("flights").cast("long").alias("flights")  # each airport of a shared code has the full count
    )
    keys = ["arrival_airport_icao", "origin_ident"]
    rolling = rolling_sum(daily.withColumnRenamed("flights", "_flights"), "arrival_date", "_flights",
                          "flights_rolling_7d", 7, keys, same_day="flights")
    return rolling.select(*keys, "arrival_date", "flights", "flights_rolling_7d")


LATE_COLLECTION_SHARE_SQL = with_ctes(STAGED_ARRIVALS_SQL, """
first AS (SELECT icao24, arrival_airport_icao, first_seen, min(collected_at) AS c FROM arrival_log GROUP BY ALL),
delays AS (
    SELECT strftime(make_timestamp((h.last_seen + 28800) * 1000000), '%Y-%m') AS month, f.c - h.last_seen AS delay
    FROM arr_hist_latest h JOIN first f USING (icao24, arrival_airport_icao, first_seen)
)
""", """
SELECT month, count(*) AS arrivals, count(*) FILTER (WHERE delay > 86400) AS late_arrivals,
       count(*) FILTER (WHERE delay > 86400) / count(*) AS late_share, max(delay) AS longest_delay
FROM delays GROUP BY month
""")
HOURLY_ARRIVAL_PROFILE_SQL = with_ctes(STAGED_ARRIVALS_SQL, """
SELECT arrival_airport_icao, CAST(floor(((last_seen + 28800) % 86400) / 3600) AS INTEGER) AS local_hour,
       count(*) AS arrivals
FROM flights GROUP BY 1, 2
""")
ROUTE_DAILY_TREND_SQL = with_ctes(*_ORIGINS, """
daily AS (
    SELECT arrival_airport_icao, origin_ident, arrival_date, CAST(max(flights) AS BIGINT) AS flights
    FROM origins GROUP BY 1, 2, 3
)
""", """
SELECT c.arrival_airport_icao, c.origin_ident, c.d AS arrival_date,
       CAST(coalesce(t.flights, 0) AS BIGINT) AS flights,
       CAST(sum(x.flights) AS BIGINT) AS flights_rolling_7d
FROM (SELECT DISTINCT arrival_airport_icao, origin_ident, arrival_date + CAST(k AS INTEGER) AS d
      FROM daily, range(0, 7) r(k)) c
JOIN daily x ON x.arrival_airport_icao = c.arrival_airport_icao AND x.origin_ident = c.origin_ident
            AND x.arrival_date BETWEEN c.d - 6 AND c.d
LEFT JOIN daily t ON t.arrival_airport_icao = c.arrival_airport_icao AND t.origin_ident = c.origin_ident
                 AND t.arrival_date = c.d
GROUP BY c.arrival_airport_icao, c.origin_ident, c.d, t.flights
""")
