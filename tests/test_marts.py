"""Marts and metrics on small hand-built tables (all rows made up)."""

import datetime as dt
import os
import shutil
import tempfile

from rows import airport, flight, history_flight, history_state, state, write_tables
from skytally import jobs
from skytally.plans import marts, metrics, reports
from skytally.plans.warehouse import Warehouse

AS_OF = 1767225600
H = 3600
D = 86400


def _utc(y, m, d, hh=0, mm=0, ss=0):
    return int(dt.datetime(y, m, d, hh, mm, ss, tzinfo=dt.timezone.utc).timestamp())


def test_origins_are_domestic_foreign_or_left_out(spark, scratch):
    t = _utc(2025, 11, 20, 9)
    root = write_tables(
        spark, scratch,
        airports=[airport("WXAA", 4.0, 102.0), airport("WXBB", 4.5, 103.0), airport("QQCC", 20.0, 60.0, country="OM")],
        arrivals=[flight("b1", "WXAA", t - H, t, origin="WXBB"), flight("b2", "WXAA", t - H, t + 5, origin="WXBB"),
                  flight("b3", "WXAA", t - H, t + 9, origin="QQCC"), flight("b4", "WXAA", t - H, t + 14, origin=None)],
    )
    rows = {r["origin_ident"]: (r["is_international"], r["flights"]) for r in jobs.arrival_origins(spark, root).collect()}
    assert rows == {"WXBB": (False, 2), "QQCC": (True, 1)}


def test_days_change_at_local_midnight(spark, scratch):
    # 16:00 UTC is midnight at UTC+08
    times = [_utc(2025, 11, 20, 15, 59, 59), _utc(2025, 11, 20, 16), _utc(2025, 11, 21, 3)]
    root = write_tables(
        spark, scratch, airports=[airport("WXAA", 4.0, 102.0)],
        arrivals=[flight(f"a{i}", "WXAA", t - H, t) for i, t in enumerate(times)],
    )
    got = {r["arrival_date"]: r["arrivals"] for r in jobs.arrivals_daily(spark, root).collect()}
    assert got == {dt.date(2025, 11, 20): 1, dt.date(2025, 11, 21): 2}


def test_airports_that_share_a_code_each_have_the_full_count(spark):
    t = dt.datetime(2025, 12, 30, 3)
    flights = spark.createDataFrame([("a", "WXAA", "QQCC", t), ("b", "WXAA", "QQCC", t)],
                                    "icao24 string, arrival_airport_icao string, departure_airport_icao string, arrived_at timestamp")
    home = spark.createDataFrame([("1", "Field", "F1", "WXAA"), ("2", "Field", "F1", "WXAA")], "ident string, name string, iata_code string, icao_code string")
    assert [r.arrivals_7d for r in marts.arrivals_window(flights, home).collect()] == [2, 2]
    assert [r.arrivals for r in marts.arrivals_daily(flights, home).collect()] == [2, 2]
    world = spark.createDataFrame([("QQCC", "Far", "OM", "Town")], "ident string, name string, iso_country string, municipality string")
    # by name they are one destination, which has its flights once
    assert [r.flights for r in marts.arrival_origins(flights, world, home).collect()] == [2]
    trend = metrics.route_daily_trend(marts.arrival_origins(flights, world, home))
    assert [r.flights for r in trend.where("flights > 0").collect()] == [2]


def test_congestion_follows_files_that_another_process_replaced(spark, scratch):
    root = write_tables(spark, scratch, airports=[airport("WAAA", 3.0, 101.0)],
                        aircraft_states_history=[history_state("a", 3.0, 101.0, AS_OF, AS_OF, "2026-01")])
    assert [r.aircraft_within_50km for r in jobs.congestion_history(spark, root).collect()] == [1]
    other = write_tables(spark, tempfile.mkdtemp(), airports=[airport("WAAA", 3.0, 101.0)],
                         aircraft_states_history=[history_state(x, 3.0, 101.0, AS_OF, AS_OF, "2026-01") for x in "ab"])
    shutil.copytree(f"{other}/aircraft_states_history.parquet", f"{root}/aircraft_states_history.parquet", dirs_exist_ok=True)
    for old in set(os.listdir(f"{root}/aircraft_states_history.parquet")) - set(os.listdir(f"{other}/aircraft_states_history.parquet")):
        os.remove(f"{root}/aircraft_states_history.parquet/{old}")
    assert [r.aircraft_within_50km for r in jobs.congestion_history(spark, root).collect()] == [2]


def test_distance_matrix_cells_and_shared_labels(spark):
    pairs = spark.createDataFrame([("A", "B", 10.0, "AAA", "BBB"), ("A", "C", 20.0, "AAA", "BBB"), ("B", "C", 5.0, "BBB", "BBB")],
                                  "airport_a string, airport_b string, distance_km double, iata_a string, iata_b string")
    got = {r["from_label"]: r.asDict() for r in reports.distance_matrix(pairs).collect()}
    assert got["AAA"] == {"from_label": "AAA", "AAA": 0.0, "BBB B": 10.0, "BBB C": 20.0}
    assert got["BBB B"]["BBB C"] == 5.0 and got["BBB C"]["BBB C"] == 0.0


def test_congestion_zero_rows_null_flags_and_shared_aircraft(spark, scratch):
    # Two airports 20 km apart share one aircraft; a third is quiet.
    root = write_tables(
        spark, scratch,
        airports=[airport("WAAA", 3.0, 101.0), airport("WBBB", 3.0, 101.18), airport("WCCC", 6.0, 116.0)],
        aircraft_states=[state("aaa001", 3.0, 101.09, AS_OF + 5),
                         state("aaa002", 3.0, 101.0, AS_OF + 5, on_ground=None),
                         state("aaa002", 3.0, 101.0, AS_OF + 5, on_ground=None),
                         state("aaa003", None, None, AS_OF + 5)],
    )
    rows = {r["ident"]: r for r in jobs.congestion_live(spark, root).collect()}
    assert rows["WCCC"]["aircraft_within_50km"] == 0
    a = rows["WAAA"]
    assert (a["aircraft_within_50km"], a["aircraft_on_ground"], a["aircraft_airborne"]) == (3, 0, 1)
    assert rows["WBBB"]["aircraft_within_50km"] == 3
    assert {r["snapshot_at"] for r in rows.values()} == {dt.datetime(2026, 1, 1, 0, 0, 5)}


def test_empty_snapshot_gives_no_congestion_rows(spark, scratch):
    root = write_tables(spark, scratch, airports=[airport("WAAA", 3.0, 101.0)],
                        aircraft_states=[state("aaa003", None, None, AS_OF + 5)])
    assert jobs.congestion_live(spark, root).count() == 0
    assert jobs.busiest_airport(spark, root).count() == 0
    h = jobs.headline(spark, root).first()
    assert h["busiest_iata_code"] is None and h["busiest_aircraft"] is None


def test_history_dedupe_and_zero_rows(spark, scratch):
    ts = _utc(2025, 11, 30, 18)
    root = write_tables(
        spark, scratch,
        airports=[airport("WAAA", 3.0, 101.0), airport("WCCC", 6.0, 116.0)],
        aircraft_states_history=[
            # the same key in two months: the later collection wins (far away)
            history_state("bbb001", 3.0, 101.01, ts, ts + 60, "2025-11"),
            history_state("bbb001", 9.0, 90.0, ts, ts + 2 * D, "2025-12"),
            history_state("bbb002", 3.0, 101.02, ts, ts + 60, "2025-11"),
        ],
    )
    rows = {(r["ident"]): r["aircraft_within_50km"] for r in jobs.congestion_history(spark, root).collect()}
    assert rows == {"WAAA": 1, "WCCC": 0}


def test_arrival_window_and_staging_dedupe(spark, scratch):
    root = write_tables(
        spark, scratch,
        airports=[airport("WMKK", 2.74, 101.7)],
        arrivals=[flight("c1", "WMKK", AS_OF - 8 * D, AS_OF - 7 * D),     # exactly 7 days old: kept
                  flight("c2", "WMKK", AS_OF, AS_OF + H),                  # after as_of: kept
                  flight("c3", "WMKK", AS_OF - 9 * D, AS_OF - 8 * D)],     # too old
        arrivals_history=[
            # live and stored disagree on last_seen: the greater wins
            history_flight("c2", "WMKK", AS_OF, AS_OF + 2 * H, AS_OF + 3 * H, "2026-01"),
        ],
    )
    r = jobs.arrivals_7d(spark, root).first()
    assert r["arrivals_7d"] == 2 and r["arrivals_per_day"] == 0.3
    assert r["latest_arrival"] == dt.datetime(2026, 1, 1, 2, 0)
    assert jobs.clean_arrivals(spark, root).count() == 3


def test_rolling_and_day_over_day_across_a_gap(spark, scratch):
    # Busy local days 1 and 3 with nothing on day 2.
    days = {1: 2, 3: 5}
    arrivals = []
    for d, n in days.items():
        for i in range(n):
            t = _utc(2025, 12, d, 4, i)
            arrivals.append(flight(f"d{d}{i}", "WMKK", t - H, t))
    root = write_tables(spark, scratch, airports=[airport("WMKK", 2.74, 101.7)], arrivals=arrivals)
    roll = {r["metric_day"].day: r["arrivals_rolling_7d"] for r in jobs.arrivals_rolling_7d(spark, root).collect()}
    assert roll == {1: 2, 2: 2, 3: 7, 4: 7, 5: 7, 6: 7, 7: 7, 8: 5, 9: 5}
    dod = {r["metric_day"].day: r["arrivals_dod_change"] for r in jobs.arrivals_dod_change(spark, root).collect()}
    assert dod == {1: None, 2: None, 3: None, 4: None}


def test_edge_days(spark, scratch):
    def build(n_days):
        arrivals = []
        for d in range(1, n_days + 1):
            t = _utc(2025, 12, d, 4)
            arrivals.append(flight(f"e{d}", "WMKK", t - H, t))
        return write_tables(spark, f"{scratch}/{n_days}", airports=[airport("WMKK", 2.74, 101.7)],
                            arrivals=arrivals)
    assert jobs.drop_edge_days(spark, build(3)).count() == 3
    kept = sorted(r["arrival_date"].day for r in jobs.drop_edge_days(spark, build(4)).collect())
    assert kept == [2, 3]


def test_code_checks(spark, scratch):
    t = AS_OF - D
    root = write_tables(
        spark, scratch, airports=[airport("WMKK", 2.74, 101.7)],
        arrivals=[flight("f1", "wmkk", t - H, t), flight("f2", "WMKK\n", t - H, t),
                  flight("f3", "WMKK", t - H, t)],
        aircraft_states=[state("aaa001", 3.0, 101.0, AS_OF * 1000), state("aaa002", 3.0, 101.0, None)],
    )
    bad = {(r["check"], r["value"]) for r in jobs.icao_code_violations(spark, root).collect()}
    assert ("arrivals_7d.arrival_airport_icao", "wmkk") in bad
    assert ("arrivals_7d.arrival_airport_icao", "WMKK\n") in bad
    assert not any(v == "WMKK" for _, v in bad)
    epochs = {r["value"] for r in jobs.epoch_violations(spark, root).collect()}
    assert epochs == {AS_OF * 1000}


def test_contract_failure_blocks_the_write(spark, scratch):
    import pytest

    from skytally.operators.checks import ContractViolation, enforce_contract
    from skytally.plans.quality import MART_CONTRACTS

    bad = spark.createDataFrame([("A", None, "B", "b", 1.0)],
                                "airport_a string, airport_a_name string, airport_b string, "
                                "airport_b_name string, distance_km double")
    with pytest.raises(ContractViolation):
        enforce_contract(bad, "airport_distances", MART_CONTRACTS["airport_distances"])


def test_catalogue_staging_dirt(spark, scratch):
    import pytest

    rows = [
        airport("WAAA", 3.0, 101.0, elevation="123.5"),
        airport("WBBB", "n/a", 101.0, elevation=""),
        airport("WCCC", 4.0, 102.0, scheduled="", elevation="-12.5"),
        airport("HELI", 4.0, 102.0, kind="heliport"),
    ]
    root = write_tables(spark, scratch, airports=rows)
    got = {r["ident"]: r for r in Warehouse(spark, root).airports.collect()}
    assert set(got) == {"WAAA", "WBBB", "WCCC"}
    assert got["WAAA"]["elevation_ft"] == 124 and got["WCCC"]["elevation_ft"] == -13
    assert got["WBBB"]["latitude"] is None and got["WBBB"]["elevation_ft"] is None
    assert got["WCCC"]["has_scheduled_service"] is False
    # a non-integer id fails the job (strict cast)
    bad = write_tables(spark, f"{scratch}/bad", airports=[airport("WDDD", 1.0, 101.0, id_="12a")])
    with pytest.raises(Exception):
        jobs.clean_airports(spark, bad).collect()


def test_percentages_round_half_to_even_and_empty_is_null(spark):
    from skytally.plans import reports

    schema = ("arrival_airport_icao string, arrival_airport_name string, origin_ident string, "
              "origin_name string, origin_country string, is_international boolean, flights bigint")
    # 1 of 8 international: 12.5 % rounds to 12 (half to even), domestic 88.
    routes = spark.createDataFrame([("WMKK", "K", "RJTT", "T", "JP", True, 1),
                                    ("WMKK", "K", "WMKP", "P", "MY", False, 7)], schema)
    r = reports.international_split(spark, routes).first()
    assert (r["routes"], r["known_flights"], r["international_pct"], r["domestic_pct"]) == (2, 8, 12, 88)
    empty = reports.international_split(spark, spark.createDataFrame([], schema)).first()
    assert (empty["routes"], empty["known_flights"], empty["international_pct"]) == (0, 0, None)


def test_distance_mean_rounds_half_to_even(spark):
    from skytally.plans import reports

    d = spark.createDataFrame([("A", "a", "B", "b", 0.2), ("A", "a", "C", "c", 0.3)],
                              "airport_a string, airport_a_name string, airport_b string, "
                              "airport_b_name string, distance_km double")
    r = reports.distance_stats(d).first()
    assert (r["pairs"], r["min_km"], r["max_km"], r["mean_km"]) == (2, 0.2, 0.3, 0.2)
    none = reports.distance_stats(spark.createDataFrame([], d.schema)).first()
    assert none["pairs"] == 0 and none["mean_km"] is None
