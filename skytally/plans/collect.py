"""Snapshot collectors: decode landed answers and upsert them into history.

Each collection run polls the position sources in order (state vectors,
then the receiver feed) and the arrivals API.  A run uses the first source
that yields rows, whole, never mixed.  Rows are stamped with the run's
collection time (its latest fetch) and merged into the month of that time,
newest collection winning.  All runs are merged in one pass: ordering by
collection time, then incoming over stored, then run, request order and
array position gives the same survivor as merging the runs one by one in
run order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally import schemas
from skytally.functions.geo import haversine_sql
from skytally.functions.sqltext import with_ctes
from skytally.functions.text import blank_to_null
from skytally.functions.time import month_of_epoch
from skytally.operators.sizing import sized_broadcast
from skytally.operators.spatial import radius_join
from skytally.operators.staging import STAGED_AIRPORTS_SQL
from skytally.sources import payloads as P
from skytally.sources.store import HistoryStore

# Survivor order for position merges: newest collection, incoming over
# stored, later run, later page, later array position.
STATE_MERGE_ORDER = (
    ("collected_at", "desc"), ("_incoming", "desc"), ("run_id", "desc"),
    ("request_order", "desc"), ("position", "desc"),
)
# Arrivals: the same, with the greater last_seen deciding between two
# windows of one run that returned the same flight.
ARRIVAL_MERGE_ORDER = (
    ("collected_at", "desc"), ("_incoming", "desc"), ("run_id", "desc"),
    ("last_seen", "desc"), ("request_order", "desc"), ("position", "desc"),
)


def _order(spec):
    return [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last() for c, d in spec]


def source_per_run(state_payloads: DataFrame, feed_payloads: DataFrame) -> DataFrame:
    """Per run: the source used (state vectors first) and its row count."""
    sv = P.decode_state_vectors(state_payloads).groupBy("run_id").agg(F.count(F.lit(1)).alias("_sv"))
    fd = P.decode_receiver_feed(feed_payloads).groupBy("run_id").agg(F.count(F.lit(1)).alias("_fd"))
    runs = state_payloads.select("run_id").unionByName(feed_payloads.select("run_id")).distinct()
    j = runs.join(sv, "run_id", "left").join(fd, "run_id", "left")
    source = (
        F.when(F.col("_sv") > 0, F.lit("opensky"))
        .when(F.col("_fd") > 0, F.lit("adsb.lol"))
        .otherwise(F.lit(None).cast("string"))
    )
    rows = F.when(F.col("_sv") > 0, F.col("_sv")).when(F.col("_fd") > 0, F.col("_fd")).otherwise(F.lit(0))
    return j.select("run_id", source.alias("source"), rows.cast("long").alias("rows"))


def run_collection_times(*payload_tables: DataFrame) -> DataFrame:
    """Per run: the latest fetch over all the given answer tables."""
    fetched = payload_tables[0].select("run_id", "fetched_at")
    for t in payload_tables[1:]:
        fetched = fetched.unionByName(t.select("run_id", "fetched_at"))
    return fetched.groupBy("run_id").agg(F.max("fetched_at").alias("collected_at"))


def chosen_positions(state_payloads: DataFrame, feed_payloads: DataFrame) -> DataFrame:
    """Position rows of each run's chosen source, stamped for the history.

    Carries ``run_id``, ``request_order`` and ``position`` for tie-breaks.
    """
    sv = P.decode_state_vectors(state_payloads)
    fd = P.decode_receiver_feed(feed_payloads)
    sv_runs = sized_broadcast(sv.select("run_id").distinct())
    fd = fd.join(sv_runs, "run_id", "left_anti")
    cols = [c for c in schemas.AIRCRAFT_STATES.fieldNames()] + ["run_id", "request_order", "position"]
    rows = sv.select(*cols).unionByName(fd.select(*cols))
    stamps = run_collection_times(state_payloads, feed_payloads)
    return rows.join(stamps, "run_id", "inner").withColumn("month", month_of_epoch("collected_at"))


def latest_positions(state_payloads: DataFrame, feed_payloads: DataFrame) -> DataFrame:
    """The latest run's rows of its first source that has any, in the snapshot's columns."""
    runs = state_payloads.select("run_id").unionByName(feed_payloads.select("run_id"))
    last = F.col("run_id") == runs.select(F.max("run_id")).scalar()
    columns = schemas.AIRCRAFT_STATES.fieldNames()
    states = P.decode_state_vectors(state_payloads.where(last)).select(*columns)
    return P.decode_receiver_feed(feed_payloads.where(last)).select(*columns) if states.isEmpty() else states


def source_coverage(state_payloads: DataFrame, feed_payloads: DataFrame) -> DataFrame:
    """Per run: the rows of each source, and whether the receiver feed had to stand in."""
    counts = [p.select("run_id", F.lit(0).alias("s"), F.lit(0).alias("f")) for p in (state_payloads, feed_payloads)]
    counts += [P.decode_state_vectors(state_payloads).select("run_id", F.lit(1).alias("s"), F.lit(0).alias("f")),
               P.decode_receiver_feed(feed_payloads).select("run_id", F.lit(0).alias("s"), F.lit(1).alias("f"))]
    rows = reduce(DataFrame.unionByName, counts).groupBy("run_id").agg(F.sum("s").alias("state_rows"), F.sum("f").alias("feed_rows"))
    return rows.withColumn("fell_back", (F.col("state_rows") == 0) & (F.col("feed_rows") > 0))


def source_agreement(state_payloads: DataFrame, feed_payloads: DataFrame, sched: DataFrame, radius_km: float) -> DataFrame:
    """Per run that both sources answered and per airport: the aircraft near it by each source, and by both.

    Tells whether the receiver feed, when it stands in, changes what congestion looks like.
    An aircraft counts once for an airport, however many rows it has in a run.
    """
    columns = ["run_id", "icao24", "latitude", "longitude"]
    seen = [P.decode_state_vectors(state_payloads).select(*columns), P.decode_receiver_feed(feed_payloads).select(*columns)]
    runs = seen[0].select("run_id").distinct().join(seen[1].select("run_id").distinct(), "run_id", "left_semi")
    rows = seen[0].withColumn("_by", F.lit(1)).unionByName(seen[1].withColumn("_by", F.lit(2))).where("icao24 IS NOT NULL")
    near = radius_join(sched.select("airport_id", "latitude", "longitude"), rows, radius_km)
    # bit 1: the state vectors saw it, bit 2: the feed did
    aircraft = near.groupBy("run_id", "airport_id", "icao24").agg(F.bit_or("_by").alias("_by"))
    counts = aircraft.groupBy("run_id", "airport_id").agg(
        F.count_if(F.col("_by") != 2).alias("state_aircraft"), F.count_if(F.col("_by") != 1).alias("feed_aircraft"),
        F.count_if(F.col("_by") == 3).alias("common_aircraft"))
    # a row for every run and airport is the result itself; positions take no part in the product
    every = runs.crossJoin(sized_broadcast(sched.select("airport_id", "ident")))
    return every.join(counts, ["run_id", "airport_id"], "left").fillna(0, ["state_aircraft", "feed_aircraft", "common_aircraft"])


def collected_arrivals(arrival_payloads: DataFrame) -> DataFrame:
    """Flight rows of the answers with status 200, stamped for the history."""
    stamps = run_collection_times(arrival_payloads)
    items = P.arrival_items(arrival_payloads.where(F.col("status") == 200))
    rows = items.select(
        "icao24", blank_to_null("callsign").alias("callsign"), "est_departure_airport",
        "arrival_airport_icao", "first_seen", "last_seen", "run_id", "request_order", "position",
    )
    return rows.join(stamps, "run_id", "inner").withColumn("month", month_of_epoch("collected_at"))


def state_store(spark, path: str, base: DataFrame | None = None) -> HistoryStore:
    return HistoryStore(spark, path, schemas.AIRCRAFT_STATES_HISTORY, schemas.STATE_KEY, base)


def arrival_store(spark, path: str, base: DataFrame | None = None) -> HistoryStore:
    return HistoryStore(spark, path, schemas.ARRIVALS_HISTORY, schemas.ARRIVAL_KEY, base)


def collect_states(store: HistoryStore, state_payloads: DataFrame, feed_payloads: DataFrame) -> DataFrame:
    """Merge every run's chosen positions into the store; returns growth per month."""
    return store.merge(chosen_positions(state_payloads, feed_payloads), _order(STATE_MERGE_ORDER))


def collect_arrivals(store: HistoryStore, arrival_payloads: DataFrame) -> DataFrame:
    """Merge the decoded arrivals into the store; returns growth per month."""
    return store.merge(collected_arrivals(arrival_payloads), _order(ARRIVAL_MERGE_ORDER))


# Equivalent SQL (DuckDB dialect) for the source choice and the collectors.
_SOURCE_CTE = """
runs AS (SELECT run_id FROM state_payloads UNION SELECT run_id FROM feed_payloads),
sv_n AS (SELECT run_id, count(*) AS n FROM sv_rows GROUP BY run_id),
fd_n AS (SELECT run_id, count(*) AS n FROM fd_rows GROUP BY run_id),
choice AS (
    SELECT r.run_id,
           CASE WHEN s.n > 0 THEN 'opensky' WHEN f.n > 0 THEN 'adsb.lol' END AS source,
           CAST(CASE WHEN s.n > 0 THEN s.n WHEN f.n > 0 THEN f.n ELSE 0 END AS BIGINT) AS rows
    FROM runs r LEFT JOIN sv_n s ON s.run_id = r.run_id LEFT JOIN fd_n f ON f.run_id = r.run_id
)
"""
STATE_MERGE_CTE = """
stamps AS (
    SELECT run_id, max(fetched_at) AS collected_at FROM (
        SELECT run_id, fetched_at FROM state_payloads UNION ALL
        SELECT run_id, fetched_at FROM feed_payloads) GROUP BY run_id
),
chosen AS (
    SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, on_ground, velocity,
           snapshot_ts, source, run_id, request_order, position FROM sv_rows
    UNION ALL
    SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, on_ground, velocity,
           snapshot_ts, source, run_id, request_order, position FROM fd_rows
    WHERE run_id NOT IN (SELECT run_id FROM sv_rows)
),
incoming AS (
    SELECT c.* EXCLUDE (run_id, request_order, position), s.collected_at,
           strftime(make_timestamp(s.collected_at * 1000000), '%Y-%m') AS month,
           1 AS incoming, c.run_id, c.request_order, c.position
    FROM chosen c JOIN stamps s ON s.run_id = c.run_id
),
merged_states AS (
    SELECT * EXCLUDE (incoming, run_id, request_order, position) FROM (
        SELECT *, 0 AS incoming, NULL::BIGINT AS run_id, NULL::INTEGER AS request_order,
               NULL::INTEGER AS position FROM aircraft_states_history
        UNION ALL BY NAME SELECT * FROM incoming)
    QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_ts, month
        ORDER BY collected_at DESC NULLS LAST, incoming DESC, run_id DESC NULLS LAST,
                 request_order DESC NULLS LAST, position DESC NULLS LAST) = 1
)
"""
ARRIVAL_MERGE_CTE = """
ar_stamps AS (SELECT run_id, max(fetched_at) AS collected_at FROM arrival_payloads GROUP BY run_id),
ar_incoming AS (
    SELECT r.icao24, nullif(trim(r.callsign, ' '), '') AS callsign, r.est_departure_airport,
           r.arrival_airport_icao, r.first_seen, r.last_seen, s.collected_at,
           strftime(make_timestamp(s.collected_at * 1000000), '%Y-%m') AS month,
           1 AS incoming, r.run_id, r.request_order, r.position
    FROM ar_rows r JOIN ar_stamps s ON s.run_id = r.run_id WHERE r.status = 200
),
merged_arrivals AS (
    SELECT * EXCLUDE (incoming, run_id, request_order, position) FROM (
        SELECT *, 0 AS incoming, NULL::BIGINT AS run_id, NULL::INTEGER AS request_order,
               NULL::INTEGER AS position FROM arrivals_history
        UNION ALL BY NAME SELECT * FROM ar_incoming)
    QUALIFY row_number() OVER (PARTITION BY icao24, arrival_airport_icao, first_seen, month
        ORDER BY collected_at DESC NULLS LAST, incoming DESC, run_id DESC NULLS LAST,
                 last_seen DESC NULLS LAST, request_order DESC NULLS LAST, position DESC NULLS LAST) = 1
)
"""
_CLOSE = haversine_sql("s.latitude", "s.longitude", "p.latitude", "p.longitude") + " <= 50"
SOURCE_AGREEMENT_SQL = with_ctes(P.STATE_VECTORS_CTE, P.RECEIVER_FEED_CTE, STAGED_AIRPORTS_SQL, f"""
seen AS (
    SELECT DISTINCT p.run_id, s.airport_id, p.icao24, p.source FROM sched s JOIN (
        SELECT run_id, icao24, latitude, longitude, 's' AS source FROM sv_rows
        UNION ALL SELECT run_id, icao24, latitude, longitude, 'f' FROM fd_rows) p ON p.icao24 IS NOT NULL AND {_CLOSE}
),
aircraft AS (SELECT run_id, airport_id, icao24, bool_or(source = 's') AS s, bool_or(source = 'f') AS f FROM seen GROUP BY ALL)
""", """
SELECT r.run_id, s.airport_id, s.ident, count(*) FILTER (WHERE a.s) AS state_aircraft, count(*) FILTER (WHERE a.f) AS feed_aircraft,
       count(*) FILTER (WHERE a.s AND a.f) AS common_aircraft
FROM (SELECT run_id FROM sv_rows INTERSECT SELECT run_id FROM fd_rows) r CROSS JOIN sched s
LEFT JOIN aircraft a ON a.run_id = r.run_id AND a.airport_id = s.airport_id GROUP BY ALL
""")
SOURCE_COVERAGE_SQL = with_ctes(P.STATE_VECTORS_CTE, P.RECEIVER_FEED_CTE, _SOURCE_CTE, """
SELECT r.run_id, coalesce(s.n, 0) AS state_rows, coalesce(f.n, 0) AS feed_rows,
       coalesce(s.n, 0) = 0 AND coalesce(f.n, 0) > 0 AS fell_back
FROM runs r LEFT JOIN sv_n s ON s.run_id = r.run_id LEFT JOIN fd_n f ON f.run_id = r.run_id
""")
LOAD_LIVE_STATES_SQL = with_ctes(P.STATE_VECTORS_CTE, P.RECEIVER_FEED_CTE, """
last AS (SELECT max(run_id) AS r FROM (SELECT run_id FROM state_payloads UNION ALL SELECT run_id FROM feed_payloads)),
sv AS (SELECT * FROM sv_rows WHERE run_id = (SELECT r FROM last))
""", """
SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, on_ground, velocity, snapshot_ts, source FROM sv
UNION ALL
SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, on_ground, velocity, snapshot_ts, source FROM fd_rows
WHERE run_id = (SELECT r FROM last) AND NOT EXISTS (SELECT 1 FROM sv)
""")
CHOOSE_SOURCE_PER_RUN_SQL = with_ctes(P.STATE_VECTORS_CTE, P.RECEIVER_FEED_CTE, _SOURCE_CTE,
                                      "SELECT * FROM choice")
COLLECT_STATES_RUN_SQL = with_ctes(P.STATE_VECTORS_CTE, P.RECEIVER_FEED_CTE, STATE_MERGE_CTE, """
SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, on_ground, velocity,
       snapshot_ts, source, collected_at, month FROM merged_states
""")
COLLECT_ARRIVALS_RUN_SQL = with_ctes(P.ARRIVALS_CTE, ARRIVAL_MERGE_CTE, """
SELECT icao24, callsign, est_departure_airport, arrival_airport_icao, first_seen, last_seen,
       collected_at, month FROM merged_arrivals
""")
SNAPSHOT_GROWTH_SQL = with_ctes(P.STATE_VECTORS_CTE, P.RECEIVER_FEED_CTE, STATE_MERGE_CTE,
                                P.ARRIVALS_CTE, ARRIVAL_MERGE_CTE, """
SELECT 'aircraft_states' AS history, m.month, coalesce(b.n, 0) AS rows_before, a.n AS rows_after,
       a.n - coalesce(b.n, 0) AS growth
FROM (SELECT DISTINCT month FROM incoming) m
JOIN (SELECT month, count(*) AS n FROM merged_states GROUP BY month) a ON a.month = m.month
LEFT JOIN (SELECT month, count(*) AS n FROM aircraft_states_history GROUP BY month) b ON b.month = m.month
UNION ALL
SELECT 'arrivals', m.month, coalesce(b.n, 0), a.n, a.n - coalesce(b.n, 0)
FROM (SELECT DISTINCT month FROM ar_incoming) m
JOIN (SELECT month, count(*) AS n FROM merged_arrivals GROUP BY month) a ON a.month = m.month
LEFT JOIN (SELECT month, count(*) AS n FROM arrivals_history GROUP BY month) b ON b.month = m.month
""")
STREAM_STATE_HISTORY_SQL = COLLECT_STATES_RUN_SQL
STREAM_ARRIVAL_HISTORY_SQL = COLLECT_ARRIVALS_RUN_SQL
LOAD_LIVE_ARRIVALS_SQL = "WITH " + P.ARRIVALS_CTE.strip() + """
, latest AS (
    SELECT icao24, first_seen, est_departure_airport, last_seen, est_arrival_airport, callsign,
           est_departure_airport_horiz_distance, est_departure_airport_vert_distance,
           est_arrival_airport_horiz_distance, est_arrival_airport_vert_distance,
           departure_airport_candidates_count, arrival_airport_candidates_count, arrival_airport_icao
    FROM ar_rows WHERE run_id = (SELECT max(run_id) FROM arrival_payloads)
)
SELECT * FROM latest
UNION ALL
SELECT * FROM arrivals WHERE NOT EXISTS (SELECT 1 FROM latest)
"""
