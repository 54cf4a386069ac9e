"""Ingest helpers: windows to request, for the first time or again, and position area filters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import haversine_sql
from skytally.functions.sqltext import with_ctes
from skytally.operators.intervals import join_intervals
from skytally.operators.sizing import sized_broadcast
from skytally.operators.spatial import centres_in_range, within_box
from skytally.operators.staging import STAGED_ARRIVALS_SQL
from skytally.sources.history import latest_arrivals
from skytally.sources.payloads import is_json_array

LIVE_RUN_END = 1767225600  # 2026-01-01 00:00 UTC
WEEK_S = 7 * 86400
DAY_S = 86400

# Home-country bounding box (latitude 0.8 to 7.4, longitude 99.6 to 119.3).
HOME_BOX = (0.8, 7.4, 99.6, 119.3)
# Receiver-feed query centres (latitude, longitude), each polled within
# 250 nautical miles (463 km).
FEED_CENTRES = ((2.74, 101.70), (1.48, 110.34), (5.94, 116.05))
FEED_RADIUS_KM = 463.0


def backfill_windows(arrivals_history: DataFrame, end: int = LIVE_RUN_END, span: int = WEEK_S,
                     step: int = DAY_S) -> DataFrame:
    """Per polled airport, request windows stepping back ``step`` seconds
    from ``end`` over ``span``; the oldest is clipped, neighbours share an
    endpoint."""
    n = math.ceil(span / step)
    airports = arrivals_history.where(F.col("arrival_airport_icao").isNotNull()).select(
        F.col("arrival_airport_icao").alias("airport")
    ).distinct()
    ends = airports.select(
        "airport", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_i")
    ).select("airport", (F.lit(end) - F.col("_i").cast("long") * step).alias("window_end"))
    return ends.select(
        "airport",
        F.greatest(F.col("window_end") - step, F.lit(end - span).cast("long")).alias("window_begin"),
        "window_end",
    )


def within_home_box(history: DataFrame, box=HOME_BOX) -> DataFrame:
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return history.where(
        within_box(F.col("latitude"), F.col("longitude"), lat_lo, lat_hi, lon_lo, lon_hi)
    ).select("icao24", "snapshot_ts", "latitude", "longitude", "source")


def near_feed_centres(history: DataFrame, centres=FEED_CENTRES, radius_km: float = FEED_RADIUS_KM) -> DataFrame:
    n = centres_in_range(F.col("latitude"), F.col("longitude"), centres, radius_km)
    return history.select("icao24", "snapshot_ts", n.alias("centres_in_range")).where(
        F.col("centres_in_range") > 0
    )


def refetch_windows(answers: DataFrame, history: DataFrame) -> DataFrame:
    """Request windows without a single good answer, to be asked again.

    An answer is good if the API knew of no flights (404), or if it is no error
    and its body is a JSON array; error texts also come with status 200.
    ``stored_flights`` tells how many flights of the window the history has from
    other requests; one that landed on an endpoint shared by two windows counts in both.
    """
    good = (F.col("status") == 404) | ((F.col("status") < 400) & is_json_array(answers))
    window = ["airport", "window_begin", "window_end"]
    failed = answers.groupBy(*window).agg(F.bool_or(F.coalesce(good, F.lit(False))).alias("answered")).where(~F.col("answered")).select(*window)
    failed = sized_broadcast(failed)
    # an airport's copies are all read or none, so the newest of each flight is found
    asked = history.join(failed.select(F.col("airport").alias("arrival_airport_icao")), "arrival_airport_icao", "left_semi")
    landed = latest_arrivals(asked).select(F.col("arrival_airport_icao").alias("airport"), "last_seen")
    stored = join_intervals(landed, failed, ["airport"], "last_seen", "window_begin", "window_end").groupBy(*window).agg(F.count("*").alias("stored_flights"))
    return failed.join(stored, window, "left").fillna(0, ["stored_flights"])


# Equivalent SQL (DuckDB dialect).
_LATEST_STATES = """
WITH hist_latest AS (
    SELECT * EXCLUDE (month) FROM aircraft_states_history
    QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_ts
        ORDER BY collected_at DESC NULLS LAST, month DESC NULLS LAST, callsign DESC NULLS LAST) = 1
)
"""
BACKFILL_WINDOWS_SQL = f"""
SELECT a.airport, greatest(w.e - {DAY_S}, {LIVE_RUN_END - WEEK_S}) AS window_begin, w.e AS window_end
FROM (SELECT DISTINCT arrival_airport_icao AS airport FROM arrivals_history
      WHERE arrival_airport_icao IS NOT NULL) a,
     (SELECT {LIVE_RUN_END} - i * {DAY_S} AS e FROM range(0, 7) t(i)) w
"""
WITHIN_BBOX_SQL = _LATEST_STATES + f"""
SELECT icao24, snapshot_ts, latitude, longitude, source FROM hist_latest
WHERE latitude BETWEEN {HOME_BOX[0]} AND {HOME_BOX[1]} AND longitude BETWEEN {HOME_BOX[2]} AND {HOME_BOX[3]}
"""
_IN_RANGE = " + ".join(
    f"(CASE WHEN {haversine_sql(str(a), str(b), 'latitude', 'longitude')} <= {FEED_RADIUS_KM} THEN 1 ELSE 0 END)"
    for a, b in FEED_CENTRES
)
NEAR_CENTRES_SQL = _LATEST_STATES + f"""
SELECT icao24, snapshot_ts, n AS centres_in_range FROM (
    SELECT icao24, snapshot_ts, CAST({_IN_RANGE} AS INTEGER) AS n FROM hist_latest
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
WHERE n > 0
"""
REFETCH_WINDOWS_SQL = with_ctes(STAGED_ARRIVALS_SQL, """
failed AS (
    SELECT airport, window_begin, window_end FROM arrival_payloads GROUP BY ALL
    HAVING NOT bool_or(status = 404 OR (status < 400 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'))
)
""", """
SELECT w.airport, w.window_begin, w.window_end, count(h.icao24) AS stored_flights
FROM failed w LEFT JOIN arr_hist_latest h ON h.arrival_airport_icao = w.airport AND h.last_seen BETWEEN w.window_begin AND w.window_end
GROUP BY ALL
""")
