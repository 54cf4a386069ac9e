"""CSV sources, the first-non-empty source rule and metric slicing."""

from skytally.plans import metrics
from skytally.sources.tables import first_non_empty, read_catalogue_csv, read_sample_states


def test_catalogue_csv_keeps_text_and_doubled_quotes(spark, scratch):
    # A made-up catalogue extract with a doubled quote, an empty code and a
    # column order that differs from the schema.
    path = f"{scratch}/catalogue.csv"
    with open(path, "w") as f:
        f.write("ident,id,type,name,latitude_deg,longitude_deg,iso_country,iata_code\n")
        f.write('WMKK,1,large_airport,"Kuala ""KL"" Intl",2.7456,101.7099,MY,\n')
    row = read_catalogue_csv(spark, path).first()
    assert row["id"] == "1" and row["ident"] == "WMKK"
    assert row["name"] == 'Kuala "KL" Intl' and row["iata_code"] is None
    assert row["latitude_deg"] == "2.7456" and row["keywords"] is None


def test_sample_states_are_typed_and_tagged(spark, scratch):
    # Made-up offline snapshot rows: padded callsign, empty altitude, Python-style booleans.
    path = f"{scratch}/sample.csv"
    with open(path, "w") as f:
        f.write("baro_altitude,callsign,icao24,latitude,longitude,on_ground,origin_country,snapshot_ts,velocity\n")
        f.write("1220.5,TST042  ,abc001,4.25,102.5,False,Nowhere,1700000000,80.25\n")
        f.write(",TST043  ,abc002,4.5,102.75,True,Nowhere,1700000000,0\n")
    rows = {r["icao24"]: r for r in read_sample_states(spark, path).collect()}
    assert rows["abc001"]["baro_altitude"] == 1220.5 and rows["abc001"]["on_ground"] is False
    assert rows["abc002"]["baro_altitude"] is None and rows["abc002"]["on_ground"] is True
    assert {r["source"] for r in rows.values()} == {"sample"}
    assert rows["abc001"]["callsign"] == "TST042  "


def test_first_non_empty_takes_one_whole_source(spark):
    empty = spark.createDataFrame([], "x string")
    second = spark.createDataFrame([("a",), ("b",)], "x string")
    third = spark.createDataFrame([("c",)], "x string")
    assert sorted(r["x"] for r in first_non_empty(empty, second, third).collect()) == ["a", "b"]
    assert first_non_empty(empty, empty).count() == 0


def test_sliced_metrics_by_entity_and_week(spark):
    import datetime as dt

    flights = spark.createDataFrame(
        [("a", "WMKK", dt.datetime(2025, 12, 1, 2)), ("b", "WMKK", dt.datetime(2025, 12, 7, 17)),
         ("a", "WXXX", dt.datetime(2025, 12, 3, 0))],
        "icao24 string, arrival_airport_icao string, arrived_at timestamp")
    dim = spark.createDataFrame([("WMKK", "MY-14")], "ident string, iso_region string")
    fact = metrics.with_entity(flights, dim, "arrival_airport_icao")
    got = {(r["airport__iso_region"], r["metric_week"]): (r["n"], r["aircraft"]) for r in metrics.sliced(
        fact, {"n": metrics.total_arrivals_measure(), "aircraft": metrics.arriving_aircraft_measure()},
        ["airport__iso_region"], "arrived_at", "week").collect()}
    # 2025-12-07 17:00 UTC is Monday 2025-12-08 at UTC+08.
    assert got == {("MY-14", dt.date(2025, 12, 1)): (1, 1), ("MY-14", dt.date(2025, 12, 8)): (1, 1),
                   (None, dt.date(2025, 12, 1)): (1, 1)}
