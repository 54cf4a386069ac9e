"""Small column functions and generators."""

import datetime as dt

from pyspark.sql import functions as F

from skytally.functions.text import type_label
from skytally.functions.time import minute_text, utc_text
from skytally.operators.calendar import date_spine
from skytally.plans.reports import with_names


def test_time_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 7, 5, 59),)], "ts timestamp")
    assert df.select(minute_text("ts")).first()[0] == "2026-01-01 07:05"
    assert spark.range(1).select(utc_text(F.lit(1767225600))).first()[0] \
        == "2026-01-01 00:00:00"


def test_type_label(spark):
    df = spark.createDataFrame([("small_airport",), ("large_airport",)], "t string")
    assert [r[0] for r in df.select(type_label("t")).collect()] == ["Small Airport", "Large Airport"]


def test_date_spine_covers_the_calendar(spark):
    spine = date_spine(spark)
    assert spine.count() == 4018
    assert spine.agg({"date_day": "min"}).first()[0] == dt.date(2020, 1, 1)
    assert spine.agg({"date_day": "max"}).first()[0] == dt.date(2030, 12, 31)


def test_with_names_maps_unknown_labels_to_themselves(spark):
    labelled = spark.createDataFrame(
        [("WAAA", "A Field", "WBBB", "B Field", 10.0, "AAA", "WBBB")],
        "airport_a string, airport_a_name string, airport_b string, airport_b_name string, "
        "distance_km double, iata_a string, iata_b string")
    long_form = spark.createDataFrame([("AAA", "WBBB", 10.0), ("WBBB", "ZZZ", 1.0)],
                                      "from_label string, to_label string, distance_km double")
    got = {(r["from_label"], r["to_label"]): (r["from_name"], r["to_name"])
           for r in with_names(long_form, labelled).collect()}
    assert got == {("AAA", "WBBB"): ("A Field", "B Field"), ("WBBB", "ZZZ"): ("B Field", "ZZZ")}
