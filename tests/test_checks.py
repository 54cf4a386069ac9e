"""Single-check operators on hand-built rows (values made up)."""

from pyspark.sql import functions as F

from skytally.operators import checks
from skytally.plans.quality import MART_CONTRACTS


def test_value_checks(spark):
    df = spark.createDataFrame(
        [("WMKK", "opensky", 1767225600, 10.0), ("WMKK", "OpenSky", 946684799, -1.0),
         ("wmkk", None, 1767225600 * 1000, 5000.0), (None, "adsb.lol", None, None),
         ("WMKK\n", "sample", 1767312000, 5000.1)],
        "code string, source string, ts bigint, km double")
    dup = {(r["value"], r["occurrences"]) for r in checks.duplicates(df, "t.code", "code").collect()}
    assert dup == {("WMKK", 2)}
    bad_src = {r["value"] for r in checks.outside_values(df, "t.source", "source", ["opensky", "adsb.lol"]).collect()}
    assert bad_src == {"OpenSky", "sample"}
    bad_code = {r["value"] for r in checks.bad_icao_codes(df, "t.code", "code").collect()}
    assert bad_code == {"wmkk", "WMKK\n"}
    bad_ts = {r["value"] for r in checks.bad_epochs(df, "t.ts", "ts", as_of=1767225600).collect()}
    assert bad_ts == {946684799, 1767225600 * 1000}
    assert {r["km"] for r in checks.outside_range(df, "km", 0, 5000).collect()} == {-1.0, 5000.1}
    assert df.select(checks.null_count(df, "code")).first()[0] == 1


def test_contract_report_flags_type_name_and_nulls(spark):
    df = spark.createDataFrame([("A", None, "B", "b", 1)],
                               "airport_a string, airport_a_name string, airport_b string, "
                               "airport_b_name string, distance_km int")
    rows = {r["column_name"]: r for r in checks.contract_report(
        df.drop("airport_b_name"), "airport_distances", MART_CONTRACTS["airport_distances"]).collect()}
    assert rows["airport_a"]["passes"] is True
    assert rows["airport_a_name"]["null_count"] == 1 and rows["airport_a_name"]["passes"] is False
    assert rows["airport_b_name"]["present"] is False and rows["airport_b_name"]["passes"] is False
    assert rows["distance_km"]["type_ok"] is False
    ok = df.withColumn("distance_km", F.col("distance_km").cast("double")).fillna("x")
    assert all(r["passes"] for r in checks.contract_report(
        ok, "airport_distances", MART_CONTRACTS["airport_distances"]).collect())
