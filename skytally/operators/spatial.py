"""Spatial operators: the radius join, pairwise distances and centre tests.

The radius join avoids the sites x points Cartesian product.  Every point
gets exactly one grid cell; every site is expanded to the cells its circle
can touch.  An equi-join on the cell followed by the exact haversine test
then yields each (site, point) pair once.  The expansion is exact anywhere on
the globe: the longitude reach of a cap of angular radius d centred at
latitude p is asin(sin d / cos p); a cap that contains a pole takes the whole
latitude band, and longitude cells wrap at the date line.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_KM, haversine_km
from skytally.operators.sizing import sized_broadcast

DEFAULT_CELL_DEG = 0.5
# Slack added to the reach of a circle, in degrees, so rounding near a cell
# edge never loses a candidate; the exact distance test follows anyway.
_REACH_SLACK_DEG = 1e-6


def _lat_cell(lat: Column, cell_deg: float) -> Column:
    n_lat = int(math.ceil(180.0 / cell_deg))
    c = F.floor((lat + 90.0) / cell_deg)
    return F.when(c > n_lat - 1, F.lit(n_lat - 1)).when(c < 0, F.lit(0)).otherwise(c)


def _lon_cell(lon: Column, cell_deg: float) -> Column:
    n_lon = int(round(360.0 / cell_deg))
    return F.pmod(F.floor((lon + 180.0) / cell_deg), F.lit(n_lon))


def point_cells(points: DataFrame, lat: str = "latitude", lon: str = "longitude",
                cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Add the one grid cell (``cell_y``, ``cell_x``) of each point."""
    return points.withColumn("cell_y", _lat_cell(F.col(lat), cell_deg)).withColumn(
        "cell_x", _lon_cell(F.col(lon), cell_deg)
    )


def site_cells(sites: DataFrame, radius_km: float, lat: str = "site_latitude",
               lon: str = "site_longitude", cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Explode each site into every cell its circle of ``radius_km`` can touch."""
    if 360.0 / cell_deg != round(360.0 / cell_deg):
        raise ValueError("cell_deg must divide 360")
    n_lat = int(math.ceil(180.0 / cell_deg))
    n_lon = int(round(360.0 / cell_deg))
    delta = radius_km / EARTH_RADIUS_KM
    dlat = math.degrees(min(delta, math.pi)) + _REACH_SLACK_DEG
    la, lo = F.col(lat), F.col(lon)
    lat_lo, lat_hi = la - dlat, la + dlat
    pole_inside = (lat_hi >= 90.0) | (lat_lo <= -90.0)
    ratio = F.lit(math.sin(min(delta, math.pi / 2))) / F.cos(F.radians(la))
    dlon = (
        F.when(pole_inside | (ratio >= 1.0), F.lit(180.0))
        .otherwise(F.degrees(F.asin(ratio)) + _REACH_SLACK_DEG)
    )
    y_lo = F.floor((lat_lo + 90.0) / cell_deg)
    y_hi = F.floor((lat_hi + 90.0) / cell_deg)
    y_lo = F.when(y_lo < 0, F.lit(0)).otherwise(y_lo)
    y_hi = F.when(y_hi > n_lat - 1, F.lit(n_lat - 1)).otherwise(y_hi)
    x_lo = F.floor((lo - dlon + 180.0) / cell_deg)
    x_hi = F.floor((lo + dlon + 180.0) / cell_deg)
    whole_band = (dlon >= 180.0) | (x_hi - x_lo + 1 >= n_lon)
    xs = F.when(whole_band, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.array_distinct(F.transform(F.sequence(x_lo, x_hi), lambda x: F.pmod(x, F.lit(n_lon))))
    )
    return (
        sites.where(la.isNotNull() & lo.isNotNull())
        .withColumn("cell_y", F.explode(F.sequence(y_lo, y_hi)))
        .withColumn("cell_x", F.explode(xs))
    )


def _unit_vector(lat: Column, lon: Column) -> Column:
    la, lo = F.radians(lat), F.radians(lon)
    return F.struct((F.cos(la) * F.cos(lo)).alias("x"), (F.cos(la) * F.sin(lo)).alias("y"), F.sin(la).alias("z"))


def _within(site: Column, point: Column, distance_km: Column, radius_km: float) -> Column:
    """Whether two unit vectors are within the radius of each other.

    Their cosine settles all but the pairs right at the radius, where it is too
    coarse; only for those is the distance worked out.
    """
    cosine = site["x"] * point["x"] + site["y"] * point["y"] + site["z"] * point["z"]
    beyond = F.lit(math.cos(min(radius_km / EARTH_RADIUS_KM, math.pi))) - cosine
    return (beyond <= -1e-12) | ((beyond <= 1e-12) & (distance_km <= radius_km))


def radius_join(sites: DataFrame, points: DataFrame, radius_km: float,
                site_lat: str = "latitude", site_lon: str = "longitude",
                point_lat: str = "latitude", point_lon: str = "longitude",
                cell_deg: float = DEFAULT_CELL_DEG, keep_unmatched: bool = False) -> DataFrame:
    """All (site, point) pairs within ``radius_km`` (inclusive, unrounded).

    Site coordinates come back as ``site_latitude``/``site_longitude`` and
    the distance as ``distance_km``.  The expanded site cells are broadcast
    only when their measured size allows; otherwise both sides shuffle on
    the cell.  Points with a NULL coordinate never match.  With
    ``keep_unmatched`` every point without a site in range is kept once,
    with NULL site columns (a left join), so one pass over the points can
    also carry facts about all of them.
    """
    s = sites.withColumnRenamed(site_lat, "site_latitude").withColumnRenamed(
        site_lon, "site_longitude"
    )
    cells = sized_broadcast(
        site_cells(s, radius_km, cell_deg=cell_deg)
        .withColumnRenamed("cell_y", "site_cell_y").withColumnRenamed("cell_x", "site_cell_x")
        .withColumn("site_vector", _unit_vector(F.col("site_latitude"), F.col("site_longitude")))
    )
    p = point_cells(
        points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()),
        point_lat, point_lon, cell_deg,
    ).withColumn("point_vector", _unit_vector(F.col(point_lat), F.col(point_lon)))
    dist = haversine_km("site_latitude", "site_longitude", F.col(point_lat), F.col(point_lon))
    on = (F.col("cell_y") == F.col("site_cell_y")) & (F.col("cell_x") == F.col("site_cell_x"))
    on = on & _within(F.col("site_vector"), F.col("point_vector"), dist, radius_km)
    joined = p.join(cells, on, "left" if keep_unmatched else "inner").withColumn(
        "distance_km", F.when(F.col("site_cell_y").isNotNull(), dist)
    )
    return joined.drop("cell_y", "cell_x", "site_cell_y", "site_cell_x", "site_vector", "point_vector")


def pairwise_distances(airports: DataFrame, decimals: int = 1) -> DataFrame:
    """Every unordered pair once (``a.ident < b.ident``), distance rounded
    half away from zero.  The output is quadratic by definition; the input
    is a bounded dimension, so the smaller copy is broadcast after a size
    check and the pairs come from a nested-loop join.  The other copy is dealt out
    first, as a few files of airports would mean as few tasks for all pairs."""
    a = airports.select(
        F.col("ident").alias("airport_a"), F.col("name").alias("airport_a_name"),
        F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
    )
    b = airports.select(
        F.col("ident").alias("airport_b"), F.col("name").alias("airport_b_name"),
        F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
    )
    a = a.repartition(4 * airports.sparkSession.sparkContext.defaultParallelism)
    pairs = a.join(sized_broadcast(b), F.col("airport_a") < F.col("airport_b"), "inner")
    return pairs.select(
        "airport_a", "airport_a_name", "airport_b", "airport_b_name",
        F.round(haversine_km("lat_a", "lon_a", "lat_b", "lon_b"), decimals).alias("distance_km"),
    )


def centres_in_range(lat: Column, lon: Column, centres: Sequence[tuple[float, float]],
                     radius_km: float) -> Column:
    """How many of a short, fixed list of centres lie within ``radius_km``.

    A projection over the centre list: no join and no shuffle, so the test
    streams through the scan.  NULL coordinates count 0.
    """
    terms = [
        F.when(haversine_km(F.lit(clat), F.lit(clon), lat, lon) <= radius_km, 1).otherwise(0)
        for clat, clon in centres
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def within_box(lat: Column, lon: Column, lat_lo: float, lat_hi: float,
               lon_lo: float, lon_hi: float) -> Column:
    """Inside a latitude/longitude box, bounds included; NULL never passes."""
    return lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
