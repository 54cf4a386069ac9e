"""Decoding landed API answers into rows.

Answers land as rows ``(payload_id, run_id, fetched_at, request_order,
status, body, ...)``.  Bodies are parsed once into Spark's VARIANT type with
``try_parse_json``, which is NULL for text that is not JSON, so error pages
and truncated answers give no rows.  Positional and named fields are read
with ``try_variant_get`` and exploded with ``posexplode``; the whole decode
stays JVM-side and runs partition by partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.text import blank_to_null
from skytally.operators.dedupe import keep_latest

# Fields of a state vector by position (0-based); later positions are ignored.
STATE_VECTOR_FIELDS = (
    ("icao24", 0, "string"),
    ("callsign", 1, "string"),
    ("origin_country", 2, "string"),
    ("longitude", 5, "double"),
    ("latitude", 6, "double"),
    ("baro_altitude", 7, "double"),
    ("on_ground", 8, "boolean"),
    ("velocity", 9, "double"),
)

FEET_TO_M = 0.3048
KNOTS_TO_MS = 0.514444

# camelCase keys of an arrivals answer and the columns they fill.
ARRIVAL_FIELDS = (
    ("icao24", "icao24", "string"),
    ("first_seen", "firstSeen", "bigint"),
    ("est_departure_airport", "estDepartureAirport", "string"),
    ("last_seen", "lastSeen", "bigint"),
    ("est_arrival_airport", "estArrivalAirport", "string"),
    ("callsign", "callsign", "string"),
    ("est_departure_airport_horiz_distance", "estDepartureAirportHorizDistance", "bigint"),
    ("est_departure_airport_vert_distance", "estDepartureAirportVertDistance", "bigint"),
    ("est_arrival_airport_horiz_distance", "estArrivalAirportHorizDistance", "bigint"),
    ("est_arrival_airport_vert_distance", "estArrivalAirportVertDistance", "bigint"),
    ("departure_airport_candidates_count", "departureAirportCandidatesCount", "int"),
    ("arrival_airport_candidates_count", "arrivalAirportCandidatesCount", "int"),
)


def _parsed(payloads: DataFrame) -> Column:
    """The body as a variant; of a repeated key the last value counts, as in most JSON readers."""
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json("body")


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def decode_state_vectors(payloads: DataFrame) -> DataFrame:
    """One position row per element of ``states`` in each answer.

    Only a JSON object whose ``states`` is an array gives rows, whatever the
    HTTP status.  Missing positions and JSON nulls are NULL.  ``snapshot_ts``
    is the answer's ``time``, else the fetch time.
    """
    parsed = payloads.select(
        "payload_id", "run_id", "fetched_at", "request_order",
        _parsed(payloads).alias("_doc"),
    ).select(
        "payload_id", "run_id", "fetched_at", "request_order",
        _get(F.col("_doc"), "$.time", "bigint").alias("_time"),
        _get(F.col("_doc"), "$.states", "array<variant>").alias("_states"),
    )
    rows = parsed.select(
        "payload_id", "run_id", "fetched_at", "request_order", "_time",
        F.posexplode("_states").alias("position", "_vec"),
    )
    return rows.select(
        "payload_id", "run_id",
        F.col("position").cast("int").alias("position"),
        *[_get(F.col("_vec"), f"$[{i}]", t).alias(name) for name, i, t in STATE_VECTOR_FIELDS],
        F.coalesce("_time", "fetched_at").alias("snapshot_ts"),
        F.lit("opensky").alias("source"),
        "request_order",
    )


STATE_VECTOR_COLUMNS = (
    "payload_id", "run_id", "position", "icao24", "callsign", "origin_country", "longitude",
    "latitude", "baro_altitude", "on_ground", "velocity", "snapshot_ts", "source",
)


def feed_candidates(payloads: DataFrame) -> DataFrame:
    """Every element of ``ac`` that has a latitude, before the first-sighting rule."""
    parsed = payloads.select(
        "run_id", "request_order", "fetched_at",
        _get(_parsed(payloads), "$.ac", "array<variant>").alias("_ac"),
    )
    items = parsed.select("run_id", "request_order", F.posexplode("_ac").alias("_pos", "_e"))
    e = F.col("_e")
    alt = _get(e, "$.alt_baro", "variant")
    alt_text = _get(e, "$.alt_baro", "string")
    is_ground = alt_text == "ground"
    alt_number = _get(e, "$.alt_baro", "double")
    return items.select(
        "run_id", "request_order", "_pos",
        _get(e, "$.hex", "string").alias("icao24"),
        F.coalesce(F.trim(_get(e, "$.flight", "string")), F.lit("")).alias("callsign"),
        F.lit(None).cast("string").alias("origin_country"),
        _get(e, "$.lon", "double").alias("longitude"),
        _get(e, "$.lat", "double").alias("latitude"),
        F.when(alt.isNull(), F.lit(None).cast("double"))
        .when(is_ground, F.lit(0.0))
        .otherwise(alt_number * FEET_TO_M)
        .alias("baro_altitude"),
        F.coalesce(is_ground, F.lit(False)).alias("on_ground"),
        (_get(e, "$.gs", "double") * KNOTS_TO_MS).alias("velocity"),
    ).where(F.col("latitude").isNotNull())


def decode_receiver_feed(payloads: DataFrame) -> DataFrame:
    """Receiver-feed answers as position rows in the state-vector shape.

    Elements without a latitude are dropped first; then, per run and
    aircraft, the first sighting wins (lowest page, then array position).
    ``snapshot_ts`` is the run's earliest fetch time.
    """
    first = keep_latest(
        feed_candidates(payloads), ["run_id", "icao24"],
        [F.col("request_order").asc_nulls_last(), F.col("_pos").asc_nulls_last()],
    )
    run_start = payloads.groupBy("run_id").agg(F.min("fetched_at").alias("snapshot_ts"))
    return first.join(run_start, "run_id", "inner").select(
        "run_id", "icao24", "callsign", "origin_country", "longitude", "latitude",
        "baro_altitude", "on_ground", "velocity", "snapshot_ts",
        F.lit("adsb.lol").alias("source"), "request_order", F.col("_pos").alias("position"),
    )


FEED_COLUMNS = (
    "run_id", "icao24", "callsign", "origin_country", "longitude", "latitude", "baro_altitude",
    "on_ground", "velocity", "snapshot_ts", "source",
)


def is_json_array(payloads: DataFrame) -> Column:
    """Whether the body of an answer is a JSON array, empty ones included."""
    return _get(_parsed(payloads), "$", "array<variant>").isNotNull()


def arrival_items(payloads: DataFrame) -> DataFrame:
    """Every flight element of each answer that is a JSON array, verbatim,
    with the polled airport and the answer's identifiers."""
    parsed = payloads.select(
        "payload_id", "run_id", "fetched_at", "request_order", "status", "airport",
        _get(_parsed(payloads), "$", "array<variant>").alias("_flights"),
    )
    rows = parsed.select(
        "payload_id", "run_id", "fetched_at", "request_order", "status", "airport",
        F.posexplode("_flights").alias("position", "_f"),
    )
    return rows.select(
        "payload_id", "run_id", "fetched_at", "request_order", "status",
        F.col("position").cast("int").alias("position"),
        *[_get(F.col("_f"), f"$.{key}", t).alias(name) for name, key, t in ARRIVAL_FIELDS],
        F.col("airport").alias("arrival_airport_icao"),
    )


def decode_arrivals(payloads: DataFrame) -> DataFrame:
    """One flight row per array element, callsign trimmed (blank to NULL)."""
    items = arrival_items(payloads)
    return items.select(
        "payload_id", "position", "icao24", blank_to_null("callsign").alias("callsign"),
        "est_departure_airport", "arrival_airport_icao", "first_seen", "last_seen",
    )


LIVE_ARRIVAL_COLUMNS = (
    "icao24", "first_seen", "est_departure_airport", "last_seen", "est_arrival_airport",
    "callsign", "est_departure_airport_horiz_distance", "est_departure_airport_vert_distance",
    "est_arrival_airport_horiz_distance", "est_arrival_airport_vert_distance",
    "departure_airport_candidates_count", "arrival_airport_candidates_count",
    "arrival_airport_icao",
)


def latest_run_arrivals(payloads: DataFrame) -> DataFrame:
    """Verbatim flight rows of the answers of the latest run."""
    last_run = payloads.select(F.max("run_id")).scalar()
    return arrival_items(payloads.where(F.col("run_id") == last_run)).select(*LIVE_ARRIVAL_COLUMNS)


# Equivalent SQL (DuckDB dialect) for the decoders, as CTEs over the raw
# answer tables.  ``json_valid`` plays the part of ``try_parse_json``.
STATE_VECTORS_CTE = """
sv_docs AS (
    SELECT payload_id, run_id, fetched_at, request_order, body AS j,
           TRY_CAST(json_extract_string(body, '$.time') AS BIGINT) AS t
    FROM state_payloads
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(json_extract(body, '$.states')) = 'ARRAY'
),
sv_items AS (
    SELECT payload_id, run_id, fetched_at, request_order, t, j,
           unnest(range(CAST(json_array_length(json_extract(j, '$.states')) AS BIGINT))) AS pos
    FROM sv_docs
),
sv_rows AS (
    SELECT payload_id, run_id, CAST(pos AS INTEGER) AS position, request_order,
           json_extract_string(e, '$[0]') AS icao24,
           json_extract_string(e, '$[1]') AS callsign,
           json_extract_string(e, '$[2]') AS origin_country,
           TRY_CAST(json_extract_string(e, '$[5]') AS DOUBLE) AS longitude,
           TRY_CAST(json_extract_string(e, '$[6]') AS DOUBLE) AS latitude,
           TRY_CAST(json_extract_string(e, '$[7]') AS DOUBLE) AS baro_altitude,
           TRY_CAST(json_extract_string(e, '$[8]') AS BOOLEAN) AS on_ground,
           TRY_CAST(json_extract_string(e, '$[9]') AS DOUBLE) AS velocity,
           coalesce(t, fetched_at) AS snapshot_ts, 'opensky' AS source
    FROM (SELECT *, json_extract(j, '$.states[' || pos || ']') AS e FROM sv_items)
)
"""

RECEIVER_FEED_CTE = """
fd_docs AS (
    SELECT run_id, request_order, body AS j FROM feed_payloads
    WHERE json_valid(body) AND json_type(json_extract(body, '$.ac')) = 'ARRAY'
),
fd_items AS (
    SELECT run_id, request_order, j, unnest(range(CAST(json_array_length(json_extract(j, '$.ac')) AS BIGINT))) AS pos
    FROM fd_docs
),
fd_cand AS (
    SELECT run_id, request_order, pos,
           json_extract_string(e, '$.hex') AS icao24,
           coalesce(trim(json_extract_string(e, '$.flight'), ' '), '') AS callsign,
           TRY_CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS longitude,
           TRY_CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS latitude,
           json_extract_string(e, '$.alt_baro') AS alt,
           TRY_CAST(json_extract_string(e, '$.gs') AS DOUBLE) AS gs
    FROM (SELECT *, json_extract(j, '$.ac[' || pos || ']') AS e FROM fd_items)
),
fd_rows AS (
    SELECT f.run_id, f.icao24, f.callsign, CAST(NULL AS VARCHAR) AS origin_country,
           f.longitude, f.latitude,
           CASE WHEN f.alt IS NULL THEN NULL WHEN f.alt = 'ground' THEN 0.0
                ELSE TRY_CAST(f.alt AS DOUBLE) * 0.3048 END AS baro_altitude,
           coalesce(f.alt = 'ground', false) AS on_ground, f.gs * 0.514444 AS velocity,
           s.snapshot_ts, 'adsb.lol' AS source, f.request_order, CAST(f.pos AS INTEGER) AS position
    FROM (SELECT * FROM fd_cand WHERE latitude IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY run_id, icao24 ORDER BY request_order, pos) = 1) f
    JOIN (SELECT run_id, min(fetched_at) AS snapshot_ts FROM feed_payloads GROUP BY run_id) s
      ON s.run_id = f.run_id
)
"""

ARRIVALS_CTE = """
ar_docs AS (
    SELECT payload_id, run_id, fetched_at, request_order, status, airport, body AS j
    FROM arrival_payloads WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
ar_items AS (
    SELECT *, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS pos FROM ar_docs
),
ar_rows AS (
    SELECT payload_id, run_id, fetched_at, request_order, status, CAST(pos AS INTEGER) AS position,
           json_extract_string(e, '$.icao24') AS icao24,
           TRY_CAST(json_extract_string(e, '$.firstSeen') AS BIGINT) AS first_seen,
           json_extract_string(e, '$.estDepartureAirport') AS est_departure_airport,
           TRY_CAST(json_extract_string(e, '$.lastSeen') AS BIGINT) AS last_seen,
           json_extract_string(e, '$.estArrivalAirport') AS est_arrival_airport,
           json_extract_string(e, '$.callsign') AS callsign,
           TRY_CAST(json_extract_string(e, '$.estDepartureAirportHorizDistance') AS BIGINT)
               AS est_departure_airport_horiz_distance,
           TRY_CAST(json_extract_string(e, '$.estDepartureAirportVertDistance') AS BIGINT)
               AS est_departure_airport_vert_distance,
           TRY_CAST(json_extract_string(e, '$.estArrivalAirportHorizDistance') AS BIGINT)
               AS est_arrival_airport_horiz_distance,
           TRY_CAST(json_extract_string(e, '$.estArrivalAirportVertDistance') AS BIGINT)
               AS est_arrival_airport_vert_distance,
           TRY_CAST(json_extract_string(e, '$.departureAirportCandidatesCount') AS INTEGER)
               AS departure_airport_candidates_count,
           TRY_CAST(json_extract_string(e, '$.arrivalAirportCandidatesCount') AS INTEGER)
               AS arrival_airport_candidates_count,
           airport AS arrival_airport_icao
    FROM (SELECT *, json_extract(j, '$[' || pos || ']') AS e FROM ar_items)
)
"""

DECODE_STATE_VECTORS_SQL = "WITH " + STATE_VECTORS_CTE.strip() + """
SELECT payload_id, run_id, position, icao24, callsign, origin_country, longitude, latitude,
       baro_altitude, on_ground, velocity, snapshot_ts, source FROM sv_rows
"""
DECODE_RECEIVER_FEED_SQL = "WITH " + RECEIVER_FEED_CTE.strip() + """
SELECT run_id, icao24, callsign, origin_country, longitude, latitude, baro_altitude, on_ground,
       velocity, snapshot_ts, source FROM fd_rows
"""
DECODE_ARRIVALS_SQL = "WITH " + ARRIVALS_CTE.strip() + """
SELECT payload_id, position, icao24, nullif(trim(callsign, ' '), '') AS callsign,
       est_departure_airport, arrival_airport_icao, first_seen, last_seen FROM ar_rows
"""
