"""Staging: typed, cleaned views over the raw tables.

Each function is a lazy DataFrame transformation; Catalyst inlines it into
whatever mart reads it, so filters and column pruning reach the scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.text import blank_to_null
from skytally.functions.time import epoch_to_ts
from skytally.operators.sizing import sized_broadcast
from skytally.schemas import ARRIVAL_KEY

# Airport types kept by the staged catalogue.
AIRPORT_TYPES = ("large_airport", "medium_airport", "small_airport")
# Position sources the staged snapshot and history accept.
LIVE_SOURCES = ("opensky", "adsb.lol", "sample")
HISTORY_SOURCES = ("opensky", "adsb.lol")
HOME_COUNTRY = "MY"

CLEAN_AIRPORT_COLUMNS = (
    "airport_id", "ident", "airport_type", "name", "latitude", "longitude", "elevation_ft",
    "continent", "iso_country", "iso_region", "municipality", "has_scheduled_service",
    "icao_code", "iata_code",
)

HOME_AIRPORT_COLUMNS = (
    "airport_id", "ident", "airport_type", "name", "latitude", "longitude", "elevation_ft",
    "iso_region", "municipality", "has_scheduled_service", "icao_code", "iata_code",
)


def clean_airports(raw: DataFrame) -> DataFrame:
    """Large, medium and small airports with typed columns.

    ``id`` is cast strictly (ANSI: a non-integer id fails the job).
    Coordinates are cast leniently.  Elevation goes through a double rounded
    half away from zero, so ``123.5`` becomes 124.  Text is kept verbatim.
    """
    elevation = F.round(F.col("elevation_ft").try_cast("double")).try_cast("int")
    return raw.where(F.col("type").isin(*AIRPORT_TYPES)).select(
        F.col("id").cast("int").alias("airport_id"),
        "ident",
        F.col("type").alias("airport_type"),
        "name",
        F.col("latitude_deg").try_cast("double").alias("latitude"),
        F.col("longitude_deg").try_cast("double").alias("longitude"),
        elevation.alias("elevation_ft"),
        "continent",
        "iso_country",
        "iso_region",
        "municipality",
        F.coalesce(F.col("scheduled_service") == "yes", F.lit(False)).alias(
            "has_scheduled_service"
        ),
        "icao_code",
        "iata_code",
    )


def home_airports(airports: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """The twelve-column airport dimension of one country (exact match)."""
    return airports.where(F.col("iso_country") == country).select(*HOME_AIRPORT_COLUMNS)


def scheduled(airports: DataFrame) -> DataFrame:
    """Airports with scheduled service; a NULL flag is dropped."""
    return airports.where(F.col("has_scheduled_service"))


def clean_states(raw: DataFrame) -> DataFrame:
    """Positioned aircraft of a live snapshot, typed and renamed; no dedupe."""
    return raw.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "icao24",
        blank_to_null("callsign").alias("callsign"),
        "origin_country",
        "longitude",
        "latitude",
        F.col("baro_altitude").alias("baro_altitude_m"),
        F.col("on_ground").alias("is_on_ground"),
        F.col("velocity").alias("velocity_ms"),
        "snapshot_ts",
        epoch_to_ts("snapshot_ts").alias("snapshot_at"),
        F.col("source").alias("data_source"),
    )


def clean_state_history(latest: DataFrame) -> DataFrame:
    """Positioned rows of the deduplicated history, typed and renamed."""
    return latest.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "icao24",
        blank_to_null("callsign").alias("callsign"),
        "longitude",
        "latitude",
        F.col("on_ground").alias("is_on_ground"),
        "snapshot_ts",
        epoch_to_ts("snapshot_ts").alias("snapshot_at"),
        F.col("source").alias("data_source"),
    )


_FLIGHT_COLUMNS = (
    "icao24", "callsign", "est_departure_airport", "arrival_airport_icao", "first_seen",
    "last_seen",
)


def clean_arrivals(live: DataFrame, history: DataFrame) -> DataFrame:
    """Live and stored flights united, one per flight key.

    Two picks per key, in one grouped aggregate (one shuffle, with partial
    aggregation, so a key holding many copies is cut down map-side):

    * the stored copy: greatest ``collected_at``, then later ``month``, then
      greater ``last_seen`` (the newest collection of the history);
    * the live copy: the best live row under the staging order.

    The staging order then decides between the two: greatest ``last_seen``,
    a known origin first, the greater origin code, the greater trimmed
    callsign.  Structs compare field by field with NULL lowest, which is
    exactly that order.
    """
    cols = [F.col(c) for c in _FLIGHT_COLUMNS if c != "callsign"]
    row = F.struct(*cols, blank_to_null("callsign").alias("callsign"))

    def staging_rank(r):
        return F.struct(
            r["last_seen"], r["est_departure_airport"].isNotNull(), r["est_departure_airport"],
            r["callsign"],
        )

    stored = history.select(
        *ARRIVAL_KEY, row.alias("_row"),
        F.struct("collected_at", "month", "last_seen").alias("_newest"),
    )
    current = live.select(*ARRIVAL_KEY, row.alias("_row"), F.lit(None).alias("_newest"))
    both = stored.unionByName(current.withColumn("_newest", F.col("_newest").cast(stored.schema["_newest"].dataType)))
    is_stored = F.col("_newest").isNotNull()
    picks = both.groupBy(*ARRIVAL_KEY).agg(
        F.max_by(F.when(is_stored, F.col("_row")), F.col("_newest")).alias("_h"),
        F.max_by(F.when(~is_stored, F.col("_row")), F.when(~is_stored, staging_rank(F.col("_row")))).alias("_l"),
    )
    h, l_ = F.col("_h"), F.col("_l")
    best = (
        F.when(h.isNull(), l_)
        .when(l_.isNull(), h)
        .when(staging_rank(l_) >= staging_rank(h), l_)
        .otherwise(h)
    )
    return picks.select(best.alias("_b")).select(
        F.col("_b.icao24").alias("icao24"),
        F.col("_b.callsign").alias("callsign"),
        F.col("_b.est_departure_airport").alias("departure_airport_icao"),
        F.col("_b.arrival_airport_icao").alias("arrival_airport_icao"),
        epoch_to_ts(F.col("_b.first_seen")).alias("departed_at"),
        epoch_to_ts(F.col("_b.last_seen")).alias("arrived_at"),
    )


def clean_recent_arrivals(live: DataFrame, history: DataFrame, since: int) -> DataFrame:
    """The rows of ``clean_arrivals`` that may have arrived at epoch ``since`` or later.

    A flight arrived that late only if one of its copies says so.  The keys
    of those copies are found first, and only flights with such a key are
    deduplicated: of a long history, a short period is shuffled.
    """
    late = [t.where(F.col("last_seen") >= since).select(*ARRIVAL_KEY) for t in (live, history)]
    keys = sized_broadcast(late[0].union(late[1]).distinct())
    same = lambda t: reduce(and_, [t[k].eqNullSafe(keys[k]) for k in ARRIVAL_KEY])
    return clean_arrivals(*[t.join(keys, same(t), "left_semi") for t in (live, history)])


# Equivalent SQL (DuckDB dialect) for the staging views, as common table
# expressions over the raw tables.  Equivalent queries for the marts and
# reports are built on top of these.
STAGED_AIRPORTS_SQL = """
stg_airports AS (
    SELECT CAST(id AS INTEGER) AS airport_id, ident, type AS airport_type, name,
           TRY_CAST(latitude_deg AS DOUBLE) AS latitude,
           TRY_CAST(longitude_deg AS DOUBLE) AS longitude,
           CAST(round(TRY_CAST(elevation_ft AS DOUBLE)) AS INTEGER) AS elevation_ft,
           continent, iso_country, iso_region, municipality,
           coalesce(scheduled_service = 'yes', false) AS has_scheduled_service,
           icao_code, iata_code
    FROM airports
    WHERE type IN ('large_airport', 'medium_airport', 'small_airport')
),
dim AS (
    SELECT airport_id, ident, airport_type, name, latitude, longitude, elevation_ft,
           iso_region, municipality, has_scheduled_service, icao_code, iata_code
    FROM stg_airports WHERE iso_country = 'MY'
),
sched AS (SELECT * FROM dim WHERE has_scheduled_service)
"""

STAGED_STATES_SQL = """
stg_states AS (
    SELECT icao24, nullif(trim(callsign, ' '), '') AS callsign, origin_country, longitude,
           latitude, baro_altitude AS baro_altitude_m, on_ground AS is_on_ground,
           velocity AS velocity_ms, snapshot_ts, make_timestamp(snapshot_ts * 1000000) AS snapshot_at,
           source AS data_source
    FROM aircraft_states
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
"""

STAGED_STATE_HISTORY_SQL = """
hist_latest AS (
    SELECT * EXCLUDE (month) FROM aircraft_states_history
    QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_ts
        ORDER BY collected_at DESC NULLS LAST, month DESC NULLS LAST, callsign DESC NULLS LAST) = 1
),
positions AS (
    SELECT icao24, nullif(trim(callsign, ' '), '') AS callsign, longitude, latitude,
           on_ground AS is_on_ground, snapshot_ts,
           make_timestamp(snapshot_ts * 1000000) AS snapshot_at, source AS data_source
    FROM hist_latest
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
"""

STAGED_ARRIVALS_SQL = """
arr_hist_latest AS (
    SELECT * EXCLUDE (month) FROM arrivals_history
    QUALIFY row_number() OVER (PARTITION BY icao24, arrival_airport_icao, first_seen
        ORDER BY collected_at DESC NULLS LAST, month DESC NULLS LAST, last_seen DESC NULLS LAST) = 1
),
arr_union AS (
    SELECT icao24, nullif(trim(callsign, ' '), '') AS callsign, est_departure_airport,
           arrival_airport_icao, first_seen, last_seen FROM arrivals
    UNION ALL
    SELECT icao24, nullif(trim(callsign, ' '), '') AS callsign, est_departure_airport,
           arrival_airport_icao, first_seen, last_seen FROM arr_hist_latest
),
flights AS (
    SELECT icao24, callsign, est_departure_airport AS departure_airport_icao,
           arrival_airport_icao, make_timestamp(first_seen * 1000000) AS departed_at,
           make_timestamp(last_seen * 1000000) AS arrived_at, last_seen
    FROM arr_union
    QUALIFY row_number() OVER (PARTITION BY icao24, arrival_airport_icao, first_seen
        ORDER BY last_seen DESC NULLS LAST, (est_departure_airport IS NULL) ASC,
                 est_departure_airport DESC NULLS LAST, callsign DESC NULLS LAST) = 1
)
"""


def local_date_sql(epoch: str, offset_s: int = 8 * 3600) -> str:
    """Equivalent SQL for the calendar date of an epoch at a fixed offset."""
    return f"(DATE '1970-01-01' + CAST(floor(({epoch} + {offset_s}) / 86400) AS INTEGER))"
