"""Explicit schemas for every raw, history and payload table.

Inputs are never inferred: a table is read with its declared schema, and a
missing table becomes an empty relation of that schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AIRPORTS = _struct(
    *[
        (c, _S)
        for c in (
            "id", "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft",
            "continent", "iso_country", "iso_region", "municipality", "scheduled_service",
            "gps_code", "icao_code", "iata_code", "local_code", "home_link", "keywords",
        )
    ]
)

AIRCRAFT_STATES = _struct(
    ("icao24", _S), ("callsign", _S), ("origin_country", _S), ("longitude", _D),
    ("latitude", _D), ("baro_altitude", _D), ("on_ground", _B), ("velocity", _D),
    ("snapshot_ts", _L), ("source", _S),
)

AIRCRAFT_STATES_HISTORY = _struct(*[(f.name, f.dataType) for f in AIRCRAFT_STATES.fields],
                                  ("collected_at", _L), ("month", _S))

ARRIVALS = _struct(
    ("icao24", _S), ("first_seen", _L), ("est_departure_airport", _S), ("last_seen", _L),
    ("est_arrival_airport", _S), ("callsign", _S),
    ("est_departure_airport_horiz_distance", _L), ("est_departure_airport_vert_distance", _L),
    ("est_arrival_airport_horiz_distance", _L), ("est_arrival_airport_vert_distance", _L),
    ("departure_airport_candidates_count", _I), ("arrival_airport_candidates_count", _I),
    ("arrival_airport_icao", _S),
)

ARRIVALS_HISTORY = _struct(
    ("icao24", _S), ("callsign", _S), ("est_departure_airport", _S), ("arrival_airport_icao", _S),
    ("first_seen", _L), ("last_seen", _L), ("collected_at", _L), ("month", _S),
)

STATE_PAYLOADS = _struct(
    ("payload_id", _L), ("run_id", _L), ("fetched_at", _L), ("request_order", _I),
    ("status", _I), ("body", _S),
)

FEED_PAYLOADS = STATE_PAYLOADS

ARRIVAL_PAYLOADS = _struct(*[(f.name, f.dataType) for f in STATE_PAYLOADS.fields],
                           ("airport", _S), ("window_begin", _L), ("window_end", _L))

ARRIVAL_LOG = _struct(
    ("entry_id", _L), ("run_id", _L), ("collected_at", _L), ("window_begin", _L), ("window_end", _L),
    ("icao24", _S), ("arrival_airport_icao", _S), ("first_seen", _L), ("last_seen", _L),
)

TABLES: dict[str, T.StructType] = {
    "airports": AIRPORTS,
    "aircraft_states": AIRCRAFT_STATES,
    "aircraft_states_history": AIRCRAFT_STATES_HISTORY,
    "arrivals": ARRIVALS,
    "arrivals_history": ARRIVALS_HISTORY,
    "state_payloads": STATE_PAYLOADS,
    "feed_payloads": FEED_PAYLOADS,
    "arrival_payloads": ARRIVAL_PAYLOADS,
    "arrival_log": ARRIVAL_LOG,
}

# Keys of the two monthly history stores.
STATE_KEY = ("icao24", "snapshot_ts")
ARRIVAL_KEY = ("icao24", "arrival_airport_icao", "first_seen")
