"""Distances and the grid radius join, poles and the date line included."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.functions.geo import haversine_km
from skytally.operators.spatial import radius_join


def _distance(spark, a, b):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "la1 double, lo1 double, la2 double, lo2 double")
    return df.select(haversine_km("la1", "lo1", "la2", "lo2").alias("d")).first()["d"]


def test_same_point_is_zero(spark):
    assert _distance(spark, (3.1, 101.5), (3.1, 101.5)) == 0.0


def test_antipodes_are_half_the_circumference(spark):
    assert abs(_distance(spark, (10.0, 20.0), (-10.0, -160.0)) - 20015.1) < 0.1


def test_null_coordinate_gives_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "la1 double, lo1 double, la2 double, lo2 double")
    assert df.select(haversine_km("la1", "lo1", "la2", "lo2").alias("d")).first()["d"] is None


def test_distance_is_symmetric(spark):
    assert _distance(spark, (1.0, 100.0), (5.0, 118.0)) == _distance(spark, (5.0, 118.0), (1.0, 100.0))


def _pairs(df):
    return sorted((r["ident"], r["pid"]) for r in df.collect())


def _cross_join_pairs(spark, sites, points, radius):
    s = spark.createDataFrame(sites, "ident string, latitude double, longitude double")
    p = spark.createDataFrame(points, "pid int, latitude double, longitude double").select(
        "pid", F.col("latitude").alias("plat"), F.col("longitude").alias("plon"))
    j = s.crossJoin(p).where(haversine_km("latitude", "longitude", "plat", "plon") <= radius)
    return _pairs(j)


def _grid_pairs(spark, sites, points, radius):
    s = spark.createDataFrame(sites, "ident string, latitude double, longitude double")
    p = spark.createDataFrame(points, "pid int, latitude double, longitude double")
    return _pairs(radius_join(s, p, radius))


def test_grid_join_handles_date_line_and_poles(spark):
    sites = [("DL_E", 0.5, 179.9), ("DL_W", -0.2, -179.8), ("NP", 89.8, 10.0), ("SP", -89.7, -60.0),
             ("HI", 70.0, 45.0)]
    points = []
    pid = 0
    for lat in (-90.0, -89.9, -89.5, -0.5, 0.0, 0.4, 69.8, 70.3, 89.5, 89.99, 90.0):
        for lon in (-180.0, -179.9, -179.5, 0.0, 10.0, 44.0, 46.0, 179.5, 179.95, 180.0):
            points.append((pid, lat, lon))
            pid += 1
    for radius in (50.0, 463.0):
        assert _grid_pairs(spark, sites, points, radius) == _cross_join_pairs(spark, sites, points, radius)


coords = st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False))


@settings(max_examples=15, deadline=None)
@given(st.lists(coords, min_size=1, max_size=6), st.lists(coords, min_size=1, max_size=40),
       st.sampled_from([50.0, 463.0, 2000.0]))
def test_grid_join_equals_cross_join(spark, site_coords, point_coords, radius):
    sites = [(f"S{i}", a, b) for i, (a, b) in enumerate(site_coords)]
    # Each point is either random or placed near a site, so matches occur.
    points = []
    for i, (a, b) in enumerate(point_coords):
        if i % 2 and sites:
            s = sites[i % len(sites)]
            a = max(-90.0, min(90.0, s[1] + math.sin(i) * 0.3))
            b = ((s[2] + math.cos(i) * 0.6 + 180.0) % 360.0) - 180.0
        points.append((i, a, b))
    assert _grid_pairs(spark, sites, points, radius) == _cross_join_pairs(spark, sites, points, radius)
