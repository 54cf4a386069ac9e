"""Positions matched to flights, flights out of the home country, and windows to ask for again (all rows made up)."""

import random

from rows import airport, flight, frame, history_flight, history_state, write_tables
from skytally import jobs
from skytally.operators.intervals import join_intervals

T0 = 1764547200  # 2025-12-01 00:00 UTC
H, D = 3600, 86400


def test_interval_join_equals_a_range_join(spark):
    rng = random.Random(4)
    # most rows belong to one key, and some intervals are empty, reversed, long or without a bound
    points = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *[rng.randrange(-5000, 5000)] * 20]), k) for k in range(400)]
    intervals = [(rng.choice(["a", "a", "b", None]), b := rng.randrange(-5000, 5000), rng.choice([b, b + 40, b + 700, b + 9000, b - 1, None]), k) for k in range(80)]
    got = join_intervals(spark.createDataFrame(points, "k string, at long, p long"), spark.createDataFrame(intervals, "k string, begin long, end long, i long"),
                         ["k"], "at", "begin", "end", 300).select("p", "i").collect()
    want = [(p, i) for k, at, p in points for g, b, e, i in intervals if k and k == g and at is not None and e is not None and b <= at <= e]
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_positions_of_a_flight(spark, scratch):
    seen = lambda who, at, lat=4.0: history_state(who, lat, 102.0, at, at, "2025-12")
    root = write_tables(
        spark, scratch, airports=[airport("WXAA", 4.0, 102.0)],
        # two flights share an end, one lasts over midnight, and one lands at an unlisted airport
        arrivals=[flight("a", "WXAA", T0, T0 + H), flight("a", "WXAA", T0 + H, T0 + 26 * H), flight("b", "ZZZZ", T0, T0 + H), flight("A", "WXAA", T0, T0 + H)],
        aircraft_states_history=[seen("a", T0), seen("a", T0 + H, 5.0), seen("a", T0 + 26 * H), seen("a", T0 + 26 * H + 1), seen("b", T0 + 9), seen("c", T0 + 9)])
    rows = jobs.flight_tracks(spark, root).collect()
    assert sorted((r.icao24, int(r.departed_at.timestamp()) - T0, int(r.snapshot_at.timestamp()) - T0) for r in rows) == [
        ("a", 0, 0), ("a", 0, H), ("a", H, H), ("a", H, 26 * H), ("b", 0, 9)]
    km = {(r.icao24, r.latitude): r.km_to_destination for r in rows}
    assert km["b", 4.0] is None and km["a", 4.0] == 0 and abs(km["a", 5.0] - 111.19) < 0.01


def test_destinations_of_flights_from_home(spark, scratch):
    leave = T0 + 15 * H + 3599  # a second before midnight at UTC+08
    root = write_tables(
        spark, scratch, airports=[airport("WXAA", 4.0, 102.0), airport("QQCC", 20.0, 60.0, country="OM")],
        arrivals=[flight("a", "QQCC", leave, leave + 9, origin="WXAA"), flight("b", "QQCC", leave + 1, leave + 9, origin="WXAA"), flight("c", "ZZZZ", leave, leave + 9, origin="WXAA"),
                  flight("d", "WXAA", leave, leave + 9, origin="WXAA"), flight("e", "WXAA", leave, leave + 9, origin="QQCC"), flight("f", "WXAA", leave, leave + 9)])
    got = sorted((r.destination_ident, str(r.departure_date), r.is_international, r.flights) for r in jobs.departure_destinations(spark, root).collect())
    assert got == [("QQCC", "2025-12-01", True, 1), ("QQCC", "2025-12-02", True, 1), ("WXAA", "2025-12-01", False, 1), ("ZZZZ", "2025-12-01", None, 1)]


def test_windows_without_a_good_answer(spark, scratch):
    made = [("WXAA", 0, 500, "error"), ("WXAA", 1, 200, "<html>made-up error</html>"), ("WXAA", 2, 404, "[]"), ("WXBB", 0, 500, ""), ("WXBB", 0, 200, "[]"),
            ("WXBB", 1, 200, '{"error": 1}'), ("WXBB", 2, 429, "[]")]
    answers = [{"payload_id": k, "run_id": 1, "fetched_at": k, "request_order": k, "status": status, "body": body, "airport": a, "window_begin": T0 + d * D, "window_end": T0 + (d + 1) * D}
               for k, (a, d, status, body) in enumerate(made)]
    # one flight landed where two failed windows meet; another was corrected out of its window
    history = [history_flight("a", "WXAA", 1, T0 + D, 5, "2025-12"), history_flight("b", "WXAA", 1, T0 + 9, 5, "2025-11"), history_flight("b", "WXAA", 1, T0 + 3 * D, 6, "2025-12"),
               history_flight("c", "wxbb", 1, T0 + D, 5, "2025-12")]
    root = write_tables(spark, scratch, arrival_payloads=answers, arrivals_history=history)
    got = {(r.airport, (r.window_begin - T0) // D): r.stored_flights for r in jobs.refetch_windows(spark, root).collect()}
    assert got == {("WXAA", 0): 1, ("WXAA", 1): 1, ("WXBB", 1): 0, ("WXBB", 2): 0}


def test_a_weeks_arrivals_leave_other_flights_out_of_the_shuffle(spark, scratch):
    as_of = 1767225600
    old, new = as_of - 8 * D, as_of - 7 * D
    root = write_tables(
        spark, scratch, airports=[airport("WXAA", 4.0, 102.0)], arrivals=[flight("live", "WXAA", 1, new)],
        # the newest copy decides, whichever side of the week's start the older one lies on
        arrivals_history=[history_flight("in", "WXAA", 1, old, 5, "2025-11"), history_flight("in", "WXAA", 1, new, 6, "2025-12"),
                          history_flight("out", "WXAA", 1, new, 5, "2025-11"), history_flight("out", "WXAA", 1, old, 6, "2025-12"),
                          *[history_flight(f"x{k}", "WXAA", 1, old, 5, "2025-11") for k in range(50)]])
    assert [r.arrivals_7d for r in jobs.arrivals_7d(spark, root).collect()] == [2]
    from skytally.operators.staging import clean_recent_arrivals
    recent = clean_recent_arrivals(frame(spark, "arrivals", []), spark.read.parquet(f"{root}/arrivals_history.parquet"), new)
    assert {r.icao24 for r in recent.collect()} == {"in", "out"}
