"""Counting the points that two sites share, without a row for each point and pair."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from skytally.operators.sharing import shared_points
from skytally.operators.spatial import radius_join
from skytally.plans import marts


def _expected(sites, points, radius):
    """The same from joined rows: one for each point and pair."""
    near = radius_join(sites, points, radius).select("ident", "point", "seen").distinct()
    other = near.select(F.col("ident").alias("other"), "point", "seen")
    rows = near.join(other, ["point", "seen"]).where("ident < other").groupBy("ident", "other", "seen").count()
    rows = rows.groupBy("ident", "other").agg(F.sum("count"), F.max("count"))
    return sorted(tuple(r) for r in rows.collect())


def test_counts_equal_joined_rows(spark):
    # random places, made up for the test: around the date line, a pole and the equator
    rng = np.random.default_rng(3)
    around = [(0.0, 179.9), (89.5, 10.0), (3.0, 101.5)]
    place = lambda k: tuple(float(x) for x in np.clip(around[k % 3] + rng.normal(0, 0.4, 2), (-90, -180), (90, 180)))
    sites = [(f"S{k}", *place(k)) for k in range(30)] + [("S2", 3.3, 102.0), ("S2", 3.3, 102.0), (None, 3.0, 101.5), ("none", None, 1.0)]
    start = datetime(2026, 1, 1)
    points = [(k, start + timedelta(hours=6 * (k % 4)), *place(k)) for k in range(200)] + [(200, start, None, 101.5)]
    sites = spark.createDataFrame(sites, "ident string, latitude double, longitude double")
    points = spark.createDataFrame(points, "point int, seen timestamp, latitude double, longitude double")
    got = shared_points(sites, points, 50.0, "ident", "seen")
    expected = _expected(sites, points, 50.0)
    assert len(expected) > 50
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_crowded_airports_need_no_row_for_each_pair_and_position(spark):
    n, seen = 600, 3000  # half a billion rows of pairs
    sched = spark.range(n).select(F.format_string("A%04d", "id").alias("ident"), (3 + F.col("id") / 1e5).alias("latitude"), F.lit(101.2).alias("longitude"))
    positions = spark.range(seen).select(F.lit(3.01).alias("latitude"), (101.2 + F.col("id") / 1e5).alias("longitude"),
                                         F.timestamp_seconds(F.col("id") % 3).alias("snapshot_at"))
    pairs = marts.airport_pair_density(sched, positions)
    found = pairs.agg(F.count("*"), F.min("shared_positions"), F.max("shared_positions"), F.min("peak_shared"), F.max("peak_shared")).first()
    assert tuple(found) == (n * (n - 1) // 2, seen, seen, seen // 3, seen // 3)
