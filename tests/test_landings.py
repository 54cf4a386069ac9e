"""Landings, the daily refresh and the agreement of sources, on made-up rows."""

import random

from rows import airport, flight, frame, history_flight, write_tables
from skytally import jobs
from skytally.plans import collect, refresh
from skytally.sources.history import latest_arrivals
from pyspark.sql import functions as F

import compare

T0 = 1764547200  # 2025-12-01 00:00 UTC
H, D = 3600, 86400


def _flights(spark, folder):
    rng = random.Random(8)
    made = {}
    for _ in range(260):
        who, where, begin = rng.choice("aaab"), rng.choice(["WXAA", "WXBB"]), T0 + rng.randrange(300) * 60
        # some arrive as they depart, or before
        made[who, where, begin] = begin + 60 * rng.choice([0, 1, 2, 5, 9, -3])
    rows = [flight(who, where, begin, end, origin=rng.choice([None, "WXAA"])) for (who, where, begin), end in made.items()]
    return made, write_tables(spark, folder, arrivals=rows, airports=[airport("WXAA", 4.0, 102.0)])


def test_landings_equal_linking_all_pairs(spark, scratch):
    made, root = _flights(spark, scratch)
    groups = {k: k for k in made}
    overlap = lambda p, q: p[:2] == q[:2] and p[2] <= made[p] and q[2] <= made[q] and p[2] <= made[q] and q[2] <= made[p]
    changed = True
    while changed:
        changed = False
        for p in made:
            for q in made:
                if p != q and overlap(p, q) and groups[p] != groups[q]:
                    groups[p] = groups[q] = min(groups[p], groups[q])
                    changed = True
    landings = {}
    for p, g in groups.items():
        landings.setdefault(g, []).append(p)
    want = sorted((g[0], g[1], min(p[2] for p in ps), max(made[p] for p in ps), len(ps)) for g, ps in landings.items())
    got = sorted((r.icao24, r.arrival_airport_icao, int(r.departed_at.timestamp()), int(r.arrived_at.timestamp()), r.stored_flights)
                 for r in jobs.distinct_landings(spark, root).collect())
    assert got == want and sum(r[-1] for r in got) == len(made) and max(r[-1] for r in got) > 2


def test_previous_landing_equals_looking_at_every_other_flight(spark, scratch):
    made, root = _flights(spark, scratch)
    want = []
    for p in made:
        best = max(((made[q], q[2], q[1]) for q in made if q != p and q[0] == p[0] and made[q] <= p[2]), default=None)
        want.append((*p, best and best[2], best and p[2] - best[0]))
    rows = jobs.previous_landings(spark, root).collect()
    got = [(r.icao24, r.arrival_airport_icao, int(r.departed_at.timestamp()), r.previous_airport_icao, r.seconds_since_landing) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    for r in rows:
        known = r.departure_airport_icao and r.previous_airport_icao
        assert r.origin_agrees == (r.departure_airport_icao == r.previous_airport_icao if known else None)


def _answer(k, begin, *flights):
    body = ", ".join('{"icao24": "%s", "firstSeen": %d, "lastSeen": %d}' % f for f in flights)
    return {"payload_id": k, "run_id": 9, "fetched_at": T0 + 40 * D + k, "request_order": k, "status": 200, "body": f"[{body}]", "airport": "WXAA",
            "window_begin": begin, "window_end": begin + D}


def test_refresh_corrects_only_changed_days(spark, scratch):
    noon = T0 + 4 * H
    stored = [history_flight(k, "WXAA", 1, noon + d * D, T0, "2025-12") for k, d in (("same", 0), ("moved", 1), ("left", 2), ("stays", 2), ("swap1", 5), ("swap2", 6))]
    stored.append(history_flight("old", "WXAA", 1, noon - 20 * D, T0, "2025-11"))
    answers = frame(spark, "arrival_payloads", [_answer(1, T0, ("same", 1, noon), ("moved", 1, noon + 3 * D), ("left", 1, noon + 3 * D)),
                                                _answer(2, T0, ("new", 1, noon + 35 * D), ("swap1", 1, noon + 6 * D), ("swap2", 1, noon + 5 * D))])
    base = frame(spark, "arrivals_history", stored)
    daily, history = refresh.daily_store(spark, f"{scratch}/daily"), collect.arrival_store(spark, f"{scratch}/history", base)
    refresh.count_days(daily, base)
    changes = refresh.collect_and_refresh(daily, history, answers)
    day = lambda r: (r.arrival_date.toordinal() - 719163) - T0 // D
    assert sorted((day(r), r.arrivals_before, r.arrivals_after) for r in changes.collect()) == [(1, 1, 0), (2, 2, 1), (3, 0, 2), (35, 0, 1)]
    recount = refresh._days(history.read()).groupBy(*refresh.DAY_KEY).agg(F.count("*").alias("arrivals"))
    assert compare.spark_rows(daily.read().drop("month")) == compare.spark_rows(recount)
    assert refresh.collect_and_refresh(daily, history, answers).count() == 0
    assert compare.spark_rows(daily.read().drop("month")) == compare.spark_rows(recount)
    assert latest_arrivals(history.read()).count() == 8


def test_aircraft_near_an_airport_by_either_source(spark, scratch):
    vector = '["%s", "T1", "X", 1, 1, 102.0, %s, 900, false, 80, 0, 0, null, 900, null, false, 0]'
    payload = lambda k, run, body: {"payload_id": k, "run_id": run, "fetched_at": T0, "request_order": k, "status": 200, "body": body}
    states = [payload(1, 1, '{"time": 5, "states": [%s]}' % ", ".join(vector % v for v in (("a", 4.0), ("a", 4.1), ("b", 4.0), ("far", 40.0)))),
              payload(2, 2, '{"time": 5, "states": [%s]}' % (vector % ("a", 4.0)))]
    feed = [payload(3, 1, '{"ac": [{"hex": "a", "lat": 4.0, "lon": 102.0}, {"hex": "c", "lat": 4.0, "lon": 102.0}, {"hex": "B", "lat": 4.0, "lon": 102.0}]}'),
            payload(4, 2, "made-up error"), payload(5, 3, '{"ac": [{"hex": "a", "lat": 4.0, "lon": 102.0}]}')]
    root = write_tables(spark, scratch, state_payloads=states, feed_payloads=feed, airports=[
        airport("WXAA", 4.0, 102.0, id_=1), airport("WXBB", -30.0, 10.0, id_=2), airport("WXCC", 4.0, 102.0, scheduled="no", id_=3)])
    got = sorted((r.run_id, r.airport_id, r.state_aircraft, r.feed_aircraft, r.common_aircraft) for r in jobs.source_agreement(spark, root).collect())
    assert got == [(1, 1, 2, 3, 1), (1, 2, 0, 0, 0)]
