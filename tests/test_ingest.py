"""Decoders, collectors and the history store (all payloads made up)."""

import json

from pyspark.sql import functions as F

from rows import history_flight, history_state, write_tables
from skytally import jobs
from skytally.plans import collect

RUN = 1767204000  # a collection run start


def _vec(icao24, lat, lon, extra=()):
    v = [icao24, "CALL1   ", "Malaysia", RUN, RUN, lon, lat, 1000.5, False, 120, 10.0, 0.5, None,
         1100.0, "0104", False, 0]
    return v + list(extra)


def _state_payload(pid, run, fetched, order, body, status=200):
    return {"payload_id": pid, "run_id": run, "fetched_at": fetched, "request_order": order,
            "status": status, "body": body}


def test_state_vectors_positions_and_dirt(spark, scratch):
    good = json.dumps({"time": RUN + 33, "states": [_vec("aaa001", 3.0, 101.0), _vec("aaa002", 4.0, 102.0)[:7],
                                                     _vec("aaa003", 5.0, 103.0, extra=[1, 2])]})
    no_time = json.dumps({"states": [_vec("aaa004", 3.0, 101.0)]})
    root = write_tables(spark, scratch, state_payloads=[
        _state_payload(1, RUN, RUN + 50, 0, good),
        _state_payload(2, RUN, RUN + 51, 1, no_time),
        _state_payload(3, RUN, RUN + 52, 2, json.dumps({"time": RUN, "states": None})),
        _state_payload(4, RUN, RUN + 53, 3, "<html>Bad gateway</html>", status=502),
        _state_payload(5, RUN, RUN + 54, 4, ""),
        _state_payload(6, RUN, RUN + 55, 5, json.dumps([1, 2, 3])),
    ])
    rows = {r["icao24"]: r for r in jobs.decode_state_vectors(spark, root).collect()}
    assert set(rows) == {"aaa001", "aaa002", "aaa003", "aaa004"}
    assert rows["aaa001"]["callsign"] == "CALL1   " and rows["aaa001"]["velocity"] == 120.0
    assert rows["aaa001"]["snapshot_ts"] == RUN + 33 and rows["aaa004"]["snapshot_ts"] == RUN + 51
    assert rows["aaa002"]["latitude"] == 4.0 and rows["aaa002"]["baro_altitude"] is None
    assert rows["aaa003"]["position"] == 2 and rows["aaa003"]["on_ground"] is False


def test_receiver_feed_units_and_first_sighting(spark, scratch):
    page0 = json.dumps({"ac": [{"hex": "bbb001", "flight": " FL1 ", "lat": 3.0, "lon": 101.0,
                                "alt_baro": 1000, "gs": 100.0},
                               {"hex": "bbb002", "lon": 101.0, "alt_baro": 1000},
                               {"hex": "~bbb003", "lat": 3.5, "lon": 101.5, "alt_baro": "ground"}],
                        "now": 1})
    page1 = json.dumps({"ac": [{"hex": "bbb001", "flight": "LATER", "lat": 9.0, "lon": 109.0},
                               {"hex": "bbb002", "lat": 2.0, "lon": 100.0}]})
    root = write_tables(spark, scratch, feed_payloads=[
        _state_payload(10, RUN, RUN + 7, 0, page0), _state_payload(11, RUN, RUN + 9, 1, page1),
        _state_payload(12, RUN, RUN + 5, 2, "<html>oops</html>", status=503),
    ])
    rows = {r["icao24"]: r for r in jobs.decode_receiver_feed(spark, root).collect()}
    assert set(rows) == {"bbb001", "bbb002", "~bbb003"}
    b1 = rows["bbb001"]
    assert b1["callsign"] == "FL1" and b1["latitude"] == 3.0
    assert abs(b1["baro_altitude"] - 304.8) < 1e-9 and abs(b1["velocity"] - 51.4444) < 1e-9
    assert rows["bbb002"]["latitude"] == 2.0 and rows["bbb002"]["callsign"] == ""
    assert rows["bbb002"]["baro_altitude"] is None and rows["bbb002"]["on_ground"] is False
    assert rows["~bbb003"]["baro_altitude"] == 0.0 and rows["~bbb003"]["on_ground"] is True
    assert {r["snapshot_ts"] for r in rows.values()} == {RUN + 5}


def _arrival_payload(pid, run, fetched, order, body, airport="WMKK", status=200):
    return {"payload_id": pid, "run_id": run, "fetched_at": fetched, "request_order": order,
            "status": status, "body": body, "airport": airport, "window_begin": 0, "window_end": 1}


def _flight_json(icao24, first, last, origin=None, callsign="  AB12 "):
    return {"icao24": icao24, "firstSeen": first, "estDepartureAirport": origin, "lastSeen": last,
            "estArrivalAirport": "WMKK", "callsign": callsign}


def test_arrivals_decoding(spark, scratch):
    body = json.dumps([_flight_json("ccc001", 100, 200, "WMKP"), _flight_json("ccc002", 300, 400, callsign="   ")])
    root = write_tables(spark, scratch, arrival_payloads=[
        _arrival_payload(20, RUN, RUN + 1, 0, body), _arrival_payload(21, RUN, RUN + 2, 1, "[]", status=404),
        _arrival_payload(22, RUN, RUN + 3, 2, '{"error": "server"}', status=500),
    ])
    rows = {r["icao24"]: r for r in jobs.decode_arrivals(spark, root).collect()}
    assert set(rows) == {"ccc001", "ccc002"}
    assert rows["ccc001"]["callsign"] == "AB12" and rows["ccc002"]["callsign"] is None
    assert rows["ccc001"]["arrival_airport_icao"] == "WMKK"


def _collector_tables(spark, scratch):
    t0 = 1764547200  # 2025-12-01 00:00 UTC
    later = RUN + 30
    s_body = json.dumps({"time": later, "states": [_vec("ddd001", 3.0, 101.0), _vec("ddd002", 3.1, 101.1)]})
    f_body = json.dumps({"ac": [{"hex": "ddd009", "lat": 3.0, "lon": 101.0, "alt_baro": 500}]})
    return write_tables(
        spark, scratch,
        aircraft_states_history=[
            history_state("ddd001", 2.0, 100.0, later, RUN - 10, "2025-12"),
            history_state("eee001", 2.0, 100.0, t0 - 100, t0 - 50, "2025-11"),
        ],
        state_payloads=[_state_payload(30, RUN, RUN + 40, 0, s_body),
                        _state_payload(31, RUN + 21600, RUN + 21640, 0, "<html/>", status=500)],
        feed_payloads=[_state_payload(40, RUN, RUN + 45, 0, f_body),
                       _state_payload(41, RUN + 21600, RUN + 21650, 0, f_body)],
        arrivals_history=[history_flight("fff001", "WMKK", 100, 200, RUN - 5, "2025-12")],
        arrival_payloads=[
            _arrival_payload(50, RUN, RUN + 60, 0, json.dumps([_flight_json("fff001", 100, 210)])),
            _arrival_payload(51, RUN, RUN + 61, 1, json.dumps([_flight_json("fff001", 100, 205)])),
        ],
    )


def test_source_choice_and_collection(spark, scratch):
    root = _collector_tables(spark, scratch)
    choice = {r["run_id"]: (r["source"], r["rows"]) for r in jobs.choose_source_per_run(spark, root).collect()}
    assert choice == {RUN: ("opensky", 2), RUN + 21600: ("adsb.lol", 1)}
    hist = jobs.collect_states_run(spark, root)
    rows = {(r["icao24"], r["month"]): r for r in hist.collect()}
    # the stored copy of ddd001 is older than the run's collection: replaced
    assert rows[("ddd001", "2025-12")]["latitude"] == 3.0
    assert rows[("ddd001", "2025-12")]["collected_at"] == RUN + 45
    # the second run (collected in January) had only feed rows; the first
    # run's feed rows are never used, since its state vectors had rows
    assert ("eee001", "2025-11") in rows and ("ddd009", "2026-01") in rows
    assert rows[("ddd009", "2026-01")]["source"] == "adsb.lol"
    assert ("ddd009", "2025-12") not in rows
    arr = jobs.collect_arrivals_run(spark, root).collect()
    assert len(arr) == 1 and arr[0]["last_seen"] == 210 and arr[0]["collected_at"] == RUN + 61


def test_repeated_merge_grows_nothing_and_leaves_other_months(spark, scratch):
    root = _collector_tables(spark, scratch)
    from skytally.session import work_path
    from skytally.sources.tables import read_table

    store = collect.state_store(spark, work_path(spark, "test-store"), read_table(spark, root, "aircraft_states_history"))
    november = sorted(tuple(r) for r in store.read().where(F.col("month") == "2025-11").collect())
    sp, fp = read_table(spark, root, "state_payloads"), read_table(spark, root, "feed_payloads")
    first = {r["month"]: r["growth"] for r in collect.collect_states(store, sp, fp).collect()}
    assert first == {"2025-12": 1, "2026-01": 1}
    again = {r["month"]: r["growth"] for r in collect.collect_states(store, sp, fp).collect()}
    assert again == {"2025-12": 0, "2026-01": 0}
    assert sorted(tuple(r) for r in store.read().where(F.col("month") == "2025-11").collect()) == november
    assert store.months() == ["2025-12", "2026-01"]  # November is still read from the given table


def test_backfill_windows(spark, scratch):
    root = write_tables(spark, scratch, arrivals_history=[
        history_flight("g1", "WMKK", 1, 2, 3, "2025-12"), history_flight("g2", None, 1, 2, 3, "2025-12")])
    rows = sorted((r["window_begin"], r["window_end"]) for r in jobs.backfill_windows(spark, root).collect())
    end = 1767225600
    assert rows == [(end - (i + 1) * 86400, end - i * 86400) for i in reversed(range(7))]


def test_live_arrivals_load_keeps_old_rows_when_nothing_loads(spark, scratch):
    from rows import flight

    root = write_tables(spark, scratch, arrivals=[flight("h1", "WMKK", 1, 2)],
                        arrival_payloads=[_arrival_payload(60, RUN, RUN + 1, 0, "[]", status=404)])
    assert [r["icao24"] for r in jobs.load_live_arrivals(spark, root).collect()] == ["h1"]
    root2 = write_tables(spark, f"{scratch}/b", arrivals=[flight("h1", "WMKK", 1, 2)], arrival_payloads=[
        _arrival_payload(61, RUN, RUN + 1, 0, json.dumps([_flight_json("h2", 5, 6)]))])
    rows = jobs.load_live_arrivals(spark, root2).collect()
    assert [r["icao24"] for r in rows] == ["h2"] and rows[0]["callsign"] == "  AB12 "


def test_positions_near_centres_and_in_box(spark, scratch):
    root = write_tables(spark, scratch, aircraft_states_history=[
        history_state("k1", 2.74, 101.70, 1, 2, "2025-12"),
        history_state("k2", 0.8, 119.3, 1, 2, "2025-12"),
        history_state("k3", None, 101.0, 1, 2, "2025-12"),
        history_state("k4", 40.0, 0.0, 1, 2, "2025-12"),
    ])
    assert {r["icao24"] for r in jobs.within_bbox(spark, root).collect()} == {"k1", "k2"}
    near = {r["icao24"]: r["centres_in_range"] for r in jobs.near_centres(spark, root).collect()}
    assert near["k1"] == 1 and "k3" not in near and "k4" not in near


def test_live_states_load_takes_one_source_of_the_latest_run_or_fails(spark, scratch):
    import pytest

    root = _collector_tables(spark, scratch)
    rows = jobs.load_live_states(spark, root).collect()
    assert {r["icao24"] for r in rows} == {"ddd009"} and {r["source"] for r in rows} == {"adsb.lol"}
    empty = write_tables(spark, f"{scratch}/none", state_payloads=[], feed_payloads=[])
    with pytest.raises(RuntimeError):
        jobs.load_live_states(spark, empty)
