"""The marts: airport dimension, distances, congestion and arrivals facts.

Inputs are staged DataFrames (see ``operators.staging``).  Dimensions are
broadcast only after their size is measured; fact tables are shuffled once,
on the grouping key, with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import haversine_km, haversine_sql
from skytally.functions.sqltext import with_ctes
from skytally.functions.time import local_date
from skytally.operators.intervals import join_intervals
from skytally.operators.staging import (
    STAGED_AIRPORTS_SQL,
    STAGED_ARRIVALS_SQL,
    STAGED_STATE_HISTORY_SQL,
    STAGED_STATES_SQL,
    local_date_sql,
)
from skytally.operators.sizing import sized_broadcast
from skytally.operators.spatial import pairwise_distances, radius_join
from skytally.operators.sharing import shared_points

RADIUS_KM = 50.0
AS_OF = 1767225600  # 2026-01-01 00:00 UTC, the live run of the stored data
HOME_COUNTRY = "MY"
TRAILING_DAYS = 7


def airport_distances(home: DataFrame) -> DataFrame:
    """Great-circle distance of every unordered pair of scheduled airports."""
    return pairwise_distances(home.where(F.col("has_scheduled_service")))


def _sites(sched: DataFrame) -> DataFrame:
    return sched.select("ident", "latitude", "longitude")


def radius_matches(sched: DataFrame, positions: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Every (airport, position) pair within ``radius_km``."""
    pos = positions.select("icao24", "latitude", "longitude", "is_on_ground", "snapshot_at")
    m = radius_join(_sites(sched), pos, radius_km)
    return m.select("ident", "icao24", "snapshot_at", "distance_km", "is_on_ground")


def airport_pair_density(sched: DataFrame, positions: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per pair of airports: positions within the radius of both, in all and in the fullest snapshot."""
    pairs = shared_points(_sites(sched), positions.select("latitude", "longitude", "snapshot_at"), radius_km, "ident", "snapshot_at")
    return pairs.toDF("airport_a", "airport_b", "shared_positions", "peak_shared")


def congestion_live(sched: DataFrame, states: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per scheduled airport: positions within the radius, on ground, airborne.

    Counts are of rows.  ``snapshot_at`` and ``data_source`` are maxima over
    the whole snapshot, near or not; an empty snapshot gives no rows.
    """
    summary = states.select(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.max("snapshot_at").alias("snapshot_at"),
            F.max("data_source").alias("data_source"),
        )
    ).scalar()
    pos = states.select("latitude", "longitude", "is_on_ground")
    counts = radius_join(_sites(sched), pos, radius_km).groupBy("ident").agg(
        F.count(F.lit(1)).alias("aircraft_within_50km"),
        F.count_if(F.col("is_on_ground")).alias("aircraft_on_ground"),
        F.count_if(~F.col("is_on_ground")).alias("aircraft_airborne"),
    )
    airports = sched.select("ident", "name", "iata_code")
    per_airport = airports.join(counts, "ident", "left").fillna(
        0, ["aircraft_within_50km", "aircraft_on_ground", "aircraft_airborne"]
    )
    # The snapshot summary is one scalar subquery; an empty snapshot
    # empties the result.
    return per_airport.where(summary["rows"] > 0).select(
        "ident", "name", "iata_code", "aircraft_within_50km", "aircraft_on_ground",
        "aircraft_airborne", summary["snapshot_at"].alias("snapshot_at"),
        summary["data_source"].alias("data_source"),
    )


def congestion_history(sched: DataFrame, positions: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per scheduled airport and stored snapshot: positions within the radius
    and airborne, quiet airport-snapshots included with zeros.

    The positions only meet the airports through the grid equi-join.  The
    zero rows need every (airport, snapshot) combination, which is the
    result itself: the measured, bounded airport dimension is broadcast and
    paired with the distinct snapshots, one row per output row.
    """
    # Dealt by snapshot, each task counts a few snapshots to the end, and no counts are shuffled.
    pos = positions.select("latitude", "longitude", "is_on_ground", "snapshot_at").repartition("snapshot_at")
    # One pass over the positions: matched pairs carry the airport, and
    # every other position is kept once with a NULL airport, so the same
    # aggregate yields both the counts and the list of snapshots.
    per_key = radius_join(_sites(sched), pos, radius_km, keep_unmatched=True).groupBy(
        "ident", "snapshot_at"
    ).agg(
        F.count(F.lit(1)).alias("aircraft_within_50km"),
        F.count_if(~F.col("is_on_ground")).alias("aircraft_airborne"),
    )
    # One row per snapshot, with a map that has an airport at most once.
    entry = F.struct("ident", F.struct("aircraft_within_50km", "aircraft_airborne").alias("counts"))
    snapshots = per_key.groupBy("snapshot_at").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("ident").isNotNull(), entry))).alias("_traffic"))
    airports = sized_broadcast(sched.select("ident", "name", "iata_code"))
    counts = F.try_element_at("_traffic", F.col("ident"))
    return snapshots.crossJoin(airports).select(
        "ident", "name", "iata_code", "snapshot_at",
        *[F.coalesce(counts[c], F.lit(0).cast("long")).alias(c) for c in ("aircraft_within_50km", "aircraft_airborne")],
    )


def _destinations(home: DataFrame) -> DataFrame:
    return sized_broadcast(
        home.select(
            F.col("icao_code").alias("_dest_code"),
            F.col("ident").alias("_dest_ident"),
            F.col("name").alias("_dest_name"),
            F.col("iata_code").alias("_dest_iata"),
        )
    )


def _name_destination(counts: DataFrame, home: DataFrame, name: str) -> DataFrame:
    """Counted arrivals with the airports of their destination code: a code
    that several airports share gives each of them a row with the full count."""
    joined = counts.join(_destinations(home), F.col("arrival_airport_icao") == F.col("_dest_code"), "left")
    return joined.withColumnsRenamed({"_dest_name": name, "_dest_iata": "iata_code"}).drop("_dest_code", "_dest_ident")


def arrivals_window(flights: DataFrame, home: DataFrame, as_of: int = AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Arrivals per destination since ``as_of - days`` (inclusive, no upper
    bound), with a per-day rate over the fixed ``days`` divisor."""
    since = F.timestamp_seconds(F.lit(as_of - days * 86400))
    recent = flights.where(F.col("arrived_at") >= since).select("arrival_airport_icao", "arrived_at")
    agg = recent.groupBy("arrival_airport_icao").agg(
        F.count(F.lit(1)).alias("arrivals_7d"),
        F.min("arrived_at").alias("earliest_arrival"),
        F.max("arrived_at").alias("latest_arrival"),
    )
    agg = _name_destination(agg, home, "airport_name")
    return agg.select(
        "arrival_airport_icao", "airport_name", "iata_code", "arrivals_7d",
        F.round(F.col("arrivals_7d").cast("double") / F.lit(float(days)), 1).alias("arrivals_per_day"),
        "earliest_arrival", "latest_arrival",
    )


def arrivals_daily(flights: DataFrame, home: DataFrame) -> DataFrame:
    """Arrivals per destination and local date; empty days are absent."""
    f = flights.select("arrival_airport_icao", local_date("arrived_at").alias("arrival_date"))
    counts = f.groupBy("arrival_airport_icao", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
    return _name_destination(counts, home, "airport_name").select(
        "arrival_airport_icao", "airport_name", "iata_code", "arrival_date", "arrivals")


def arrival_origins(flights: DataFrame, airports: DataFrame, home: DataFrame,
                    country: str = HOME_COUNTRY) -> DataFrame:
    """Flights per destination, known origin and local date.

    Origins are matched on the worldwide catalogue's ``ident`` (inner: an
    unlisted origin drops out, never counted as domestic); destinations on
    the home dimension's ``icao_code`` (left).
    """
    origins = sized_broadcast(
        airports.select(
            F.col("ident").alias("origin_ident"),
            F.col("name").alias("origin_name"),
            F.col("iso_country").alias("origin_country"),
            F.col("municipality").alias("origin_municipality"),
        )
    )
    f = flights.where(F.col("departure_airport_icao").isNotNull()).select(
        "arrival_airport_icao", "departure_airport_icao", local_date("arrived_at").alias("arrival_date")
    )
    counts = f.join(origins, F.col("departure_airport_icao") == F.col("origin_ident"), "inner").groupBy(
        "arrival_airport_icao",
        "arrival_date",
        "origin_ident",
        "origin_name",
        "origin_country",
        "origin_municipality",
    ).agg(F.count(F.lit(1)).alias("flights"))
    # airports that share both code and name are one destination here
    places = home.dropDuplicates(["icao_code", "name"])
    return _name_destination(counts, places, "arrival_airport_name").select(
        "arrival_airport_icao", "arrival_airport_name", "arrival_date", "origin_ident", "origin_name", "origin_country",
        "origin_municipality", (F.col("origin_country") != country).alias("is_international"), "flights")


def route_totals(origins: DataFrame) -> DataFrame:
    """Flights per destination and origin over all dates."""
    return origins.groupBy(
        "arrival_airport_icao", "arrival_airport_name", "origin_ident", "origin_name",
        "origin_country", "is_international",
    ).agg(F.sum("flights").cast("long").alias("flights"))


def arrivals_with_airport(flights: DataFrame, home: DataFrame) -> DataFrame:
    """Every flight with its home-country destination airport, unmatched kept."""
    joined = flights.join(_destinations(home), F.col("arrival_airport_icao") == F.col("_dest_code"), "left")
    return joined.select(
        "icao24", "arrival_airport_icao", "departed_at", "arrived_at",
        F.col("_dest_ident").alias("airport_ident"),
        F.col("_dest_name").alias("airport_name"),
        F.col("_dest_iata").alias("iata_code"),
    )


def departure_destinations(flights: DataFrame, airports: DataFrame, home: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Flights per home departure airport, destination and local date of departure.

    The mirror image of ``arrival_origins``: origins are matched on the home
    dimension's ``ident`` (inner), destinations on the worldwide one (left, so an
    unlisted destination keeps its flights and has no name).
    """
    f = flights.where(F.col("departure_airport_icao").isNotNull()).select(
        "departure_airport_icao", F.col("arrival_airport_icao").alias("destination_ident"), local_date("departed_at").alias("departure_date"))
    origins = sized_broadcast(home.select(F.col("ident").alias("departure_airport_icao"), F.col("name").alias("departure_name")))
    # counted before the names come in, which are then joined to few rows
    counts = f.join(sized_broadcast(home.select(F.col("ident").alias("departure_airport_icao"))), "departure_airport_icao", "left_semi").groupBy(
        "departure_airport_icao", "departure_date", "destination_ident").agg(F.count(F.lit(1)).alias("flights"))
    places = sized_broadcast(airports.select(
        F.col("ident").alias("destination_ident"), F.col("name").alias("destination_name"),
        F.col("iso_country").alias("destination_country"), F.col("municipality").alias("destination_municipality")))
    return counts.join(origins, "departure_airport_icao").join(places, "destination_ident", "left").select(
        "departure_airport_icao", "departure_name", "departure_date", "destination_ident", "destination_name", "destination_country",
        "destination_municipality", (F.col("destination_country") != country).alias("is_international"), "flights")


def flight_tracks(flights: DataFrame, positions: DataFrame, airports: DataFrame) -> DataFrame:
    """The stored positions of each flight, with the distance left to its destination.

    A position belongs to every flight of its aircraft that was under way then,
    both ends included.  The distance is NULL when the destination is not
    listed or has no coordinates.
    """
    places = sized_broadcast(airports.select(F.col("ident").alias("arrival_airport_icao"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")))
    f = flights.select("icao24", "arrival_airport_icao", "departed_at", "arrived_at")
    p = positions.select("icao24", "snapshot_at", "latitude", "longitude", "is_on_ground")
    tracks = join_intervals(p, f, ["icao24"], "snapshot_at", "departed_at", "arrived_at").join(places, "arrival_airport_icao", "left")
    return tracks.select("icao24", "arrival_airport_icao", "departed_at", "arrived_at", "snapshot_at", "latitude", "longitude", "is_on_ground",
                         haversine_km("latitude", "longitude", "_lat", "_lon").alias("km_to_destination"))


# Equivalent SQL (DuckDB dialect) over the raw tables, stating what each mart
# returns.  Tests compare the DataFrame results with these.
_NEAR = haversine_sql("s.latitude", "s.longitude", "p.latitude", "p.longitude")
_ARRIVAL_DAY = local_date_sql("f.last_seen")

CLEAN_AIRPORTS_SQL = with_ctes(STAGED_AIRPORTS_SQL, "SELECT * FROM stg_airports")
DIM_HOME_AIRPORTS_SQL = with_ctes(STAGED_AIRPORTS_SQL, "SELECT * FROM dim")
CLEAN_STATES_SQL = with_ctes(STAGED_STATES_SQL, "SELECT * FROM stg_states")
CLEAN_STATE_HISTORY_SQL = with_ctes(STAGED_STATE_HISTORY_SQL, "SELECT * FROM positions")
READ_STATE_HISTORY_SQL = with_ctes(STAGED_STATE_HISTORY_SQL, "SELECT * FROM hist_latest")
READ_ARRIVAL_HISTORY_SQL = with_ctes(STAGED_ARRIVALS_SQL, "SELECT * FROM arr_hist_latest")
CLEAN_ARRIVALS_SQL = with_ctes(STAGED_ARRIVALS_SQL, "SELECT * EXCLUDE (last_seen) FROM flights")

AIRPORT_DISTANCES_CTE = f"""
distances AS (
    SELECT a.ident AS airport_a, a.name AS airport_a_name, b.ident AS airport_b,
           b.name AS airport_b_name,
           round({haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}, 1)
               AS distance_km
    FROM sched a JOIN sched b ON a.ident < b.ident
)
"""
AIRPORT_DISTANCES_SQL = with_ctes(STAGED_AIRPORTS_SQL, AIRPORT_DISTANCES_CTE, "SELECT * FROM distances")

RADIUS_MATCHES_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_STATE_HISTORY_SQL, f"""
SELECT s.ident, p.icao24, p.snapshot_at, {_NEAR} AS distance_km, p.is_on_ground
FROM sched s JOIN positions p ON {_NEAR} <= 50
""")

AIRPORT_PAIR_DENSITY_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_STATE_HISTORY_SQL, f"""
near AS (SELECT DISTINCT s.ident, p.icao24, p.snapshot_at FROM sched s JOIN positions p ON {_NEAR} <= 50),
per_snapshot AS (
    SELECT a.ident AS airport_a, b.ident AS airport_b, a.snapshot_at, count(*) AS n
    FROM near a JOIN near b ON a.icao24 IS NOT DISTINCT FROM b.icao24 AND a.snapshot_at = b.snapshot_at AND a.ident < b.ident
    GROUP BY ALL
)
""", """
SELECT airport_a, airport_b, CAST(sum(n) AS BIGINT) AS shared_positions, max(n) AS peak_shared FROM per_snapshot GROUP BY ALL
""")

CONGESTION_LIVE_CTE = f"""
live_near AS (
    SELECT s.ident, count(*) AS n,
           count(*) FILTER (WHERE p.is_on_ground) AS ground,
           count(*) FILTER (WHERE NOT p.is_on_ground) AS air
    FROM sched s JOIN stg_states p ON {_NEAR} <= 50 GROUP BY s.ident
),
live_summary AS (
    SELECT max(snapshot_at) AS snapshot_at, max(data_source) AS data_source
    FROM stg_states HAVING count(*) > 0
),
congestion AS (
    SELECT s.ident, s.name, s.iata_code,
           CAST(coalesce(c.n, 0) AS BIGINT) AS aircraft_within_50km,
           CAST(coalesce(c.ground, 0) AS BIGINT) AS aircraft_on_ground,
           CAST(coalesce(c.air, 0) AS BIGINT) AS aircraft_airborne,
           m.snapshot_at, m.data_source
    FROM sched s LEFT JOIN live_near c ON c.ident = s.ident CROSS JOIN live_summary m
)
"""
CONGESTION_LIVE_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_STATES_SQL, CONGESTION_LIVE_CTE,
                                "SELECT * FROM congestion")

CONGESTION_HISTORY_CTE = f"""
hist_near AS (
    SELECT s.ident, p.snapshot_at, count(*) AS n,
           count(*) FILTER (WHERE NOT p.is_on_ground) AS air
    FROM sched s JOIN positions p ON {_NEAR} <= 50 GROUP BY s.ident, p.snapshot_at
),
snapshots AS (SELECT DISTINCT snapshot_at FROM positions),
congestion_hist AS (
    SELECT s.ident, s.name, s.iata_code, t.snapshot_at,
           CAST(coalesce(c.n, 0) AS BIGINT) AS aircraft_within_50km,
           CAST(coalesce(c.air, 0) AS BIGINT) AS aircraft_airborne
    FROM sched s CROSS JOIN snapshots t
    LEFT JOIN hist_near c ON c.ident = s.ident AND c.snapshot_at = t.snapshot_at
)
"""
CONGESTION_HISTORY_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_STATE_HISTORY_SQL,
                                   CONGESTION_HISTORY_CTE, "SELECT * FROM congestion_hist")

ARRIVALS_7D_CTE = f"""
arrivals_7d AS (
    SELECT f.arrival_airport_icao, d.name AS airport_name, d.iata_code,
           count(*) AS arrivals_7d,
           round(CAST(count(*) AS DOUBLE) / 7.0, 1) AS arrivals_per_day,
           min(f.arrived_at) AS earliest_arrival, max(f.arrived_at) AS latest_arrival
    FROM flights f LEFT JOIN dim d ON f.arrival_airport_icao = d.icao_code
    WHERE f.last_seen >= {AS_OF} - 7 * 86400
    GROUP BY f.arrival_airport_icao, d.name, d.iata_code
)
"""
ARRIVALS_7D_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, ARRIVALS_7D_CTE,
                            "SELECT * FROM arrivals_7d")

ARRIVALS_DAILY_CTE = f"""
arrivals_daily AS (
    SELECT f.arrival_airport_icao, d.name AS airport_name, d.iata_code,
           {_ARRIVAL_DAY} AS arrival_date, count(*) AS arrivals
    FROM flights f LEFT JOIN dim d ON f.arrival_airport_icao = d.icao_code
    GROUP BY ALL
)
"""
ARRIVALS_DAILY_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, ARRIVALS_DAILY_CTE,
                               "SELECT * FROM arrivals_daily")

ARRIVAL_ORIGINS_CTE = f"""
origins AS (
    SELECT f.arrival_airport_icao, d.name AS arrival_airport_name,
           {_ARRIVAL_DAY} AS arrival_date, f.departure_airport_icao AS origin_ident,
           o.name AS origin_name, o.iso_country AS origin_country,
           o.municipality AS origin_municipality, o.iso_country != 'MY' AS is_international,
           count(*) AS flights
    FROM flights f
    JOIN stg_airports o ON f.departure_airport_icao = o.ident
    LEFT JOIN dim d ON f.arrival_airport_icao = d.icao_code
    WHERE f.departure_airport_icao IS NOT NULL
    GROUP BY ALL
),
routes AS (
    SELECT arrival_airport_icao, arrival_airport_name, origin_ident, origin_name,
           origin_country, is_international, CAST(sum(flights) AS BIGINT) AS flights
    FROM origins GROUP BY ALL
)
"""
ARRIVAL_ORIGINS_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, ARRIVAL_ORIGINS_CTE,
                                "SELECT * FROM origins")
ROUTE_TOTALS_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, ARRIVAL_ORIGINS_CTE,
                             "SELECT * FROM routes")

ARRIVALS_WITH_AIRPORT_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, """
SELECT f.icao24, f.arrival_airport_icao, f.departed_at, f.arrived_at,
       d.ident AS airport_ident, d.name AS airport_name, d.iata_code
FROM flights f LEFT JOIN dim d ON f.arrival_airport_icao = d.icao_code
""")

DEPARTURE_DESTINATIONS_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, f"""
SELECT f.departure_airport_icao, h.name AS departure_name, {local_date_sql('epoch(f.departed_at)')} AS departure_date,
       f.arrival_airport_icao AS destination_ident, d.name AS destination_name, d.iso_country AS destination_country,
       d.municipality AS destination_municipality, d.iso_country != 'MY' AS is_international, count(*) AS flights
FROM flights f JOIN dim h ON f.departure_airport_icao = h.ident LEFT JOIN stg_airports d ON f.arrival_airport_icao = d.ident
GROUP BY ALL
""")

FLIGHT_TRACKS_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, STAGED_STATE_HISTORY_SQL, f"""
SELECT f.icao24, f.arrival_airport_icao, f.departed_at, f.arrived_at, p.snapshot_at, p.latitude, p.longitude, p.is_on_ground,
       {haversine_sql('p.latitude', 'p.longitude', 'a.latitude', 'a.longitude')} AS km_to_destination
FROM flights f JOIN positions p ON p.icao24 = f.icao24 AND p.snapshot_at BETWEEN f.departed_at AND f.arrived_at
LEFT JOIN stg_airports a ON a.ident = f.arrival_airport_icao
""")
