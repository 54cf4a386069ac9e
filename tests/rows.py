"""Small hand-built inputs for the example tests (all values made up)."""

from skytally import schemas


def airport(ident, lat, lon, country="MY", kind="large_airport", scheduled="yes", icao=None,
            iata="", name=None, id_=None, elevation="10"):
    return {
        "id": str(id_ if id_ is not None else abs(hash(ident)) % 10_000_000), "ident": ident,
        "type": kind, "name": name or f"{ident} Field", "latitude_deg": str(lat),
        "longitude_deg": str(lon), "elevation_ft": elevation, "continent": "AS",
        "iso_country": country, "iso_region": f"{country}-01", "municipality": "Town",
        "scheduled_service": scheduled, "gps_code": "", "icao_code": ident if icao is None else icao,
        "iata_code": iata, "local_code": "", "home_link": "", "keywords": "",
    }


def state(icao24, lat, lon, ts, on_ground=False, source="opensky", callsign="ABC123  "):
    return {"icao24": icao24, "callsign": callsign, "origin_country": "Malaysia", "longitude": lon,
            "latitude": lat, "baro_altitude": 1000.0, "on_ground": on_ground, "velocity": 100.0,
            "snapshot_ts": ts, "source": source}


def history_state(icao24, lat, lon, ts, collected_at, month, **kw):
    return {**state(icao24, lat, lon, ts, **kw), "collected_at": collected_at, "month": month}


def flight(icao24, dest, first_seen, last_seen, origin=None, callsign="XYZ1 "):
    return {"icao24": icao24, "first_seen": first_seen, "est_departure_airport": origin,
            "last_seen": last_seen, "est_arrival_airport": dest, "callsign": callsign,
            "est_departure_airport_horiz_distance": None, "est_departure_airport_vert_distance": None,
            "est_arrival_airport_horiz_distance": None, "est_arrival_airport_vert_distance": None,
            "departure_airport_candidates_count": None, "arrival_airport_candidates_count": None,
            "arrival_airport_icao": dest}


def history_flight(icao24, dest, first_seen, last_seen, collected_at, month, origin=None, callsign="XYZ1"):
    return {"icao24": icao24, "callsign": callsign, "est_departure_airport": origin,
            "arrival_airport_icao": dest, "first_seen": first_seen, "last_seen": last_seen,
            "collected_at": collected_at, "month": month}


def frame(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def write_tables(spark, root, **tables):
    """Write each table as ``<root>/<name>.parquet`` (absent tables stay absent)."""
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
