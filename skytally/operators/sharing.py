"""Points that two sites share: those within a radius of both.

The points near a site grow with the points, and the pairs of sites around a point
with the square of the sites.  So no row is made for a point and a pair.  Sites
that lie in one grid cell form a block, and a block gets the points and the other sites
around it.  There the points near each site are the columns of a 0/1 matrix, and
a matrix product counts what any two columns share.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_KM
from skytally.operators.sizing import sized_broadcast
from skytally.operators.spatial import point_cells, site_cells
from skytally.session import send_package

_BLOCK = 256  # sites of a block; more in one cell make several blocks
_ENTRIES = 300_000  # of a matrix of points and sites, which then fits the processor's cache
_NO_TIME = -(2**63)  # stands for a missing time


def shared_points(sites: DataFrame, points: DataFrame, radius_km: float, name: str, group: str) -> DataFrame:
    """Per pair of sites that share points: their number, and the greatest number in one ``group``.

    Returns ``site_a``, ``site_b`` (the smaller name first), ``shared`` and ``peak``.  Sites
    and points have ``latitude`` and ``longitude``; ``group`` is a time.  A site with several rows is near a
    point if any of its places is.  Each pair is counted in one block, over all
    points near it, so no counts travel.
    """
    places = point_cells(sites.where(F.col(name).isNotNull()).select(F.col(name).alias("site"), "latitude", "longitude").distinct())
    # a site with several places belongs to the block of the first
    homes = places.groupBy("site").agg(F.min(F.struct("cell_y", "cell_x")).alias("home")).where(F.col("home.cell_y").isNotNull())
    nth = F.row_number().over(Window.partitionBy("home").orderBy("site"))
    block = F.shiftleft(F.shiftleft(F.col("home.cell_y"), 12) + F.col("home.cell_x"), 32) + F.floor((nth - 1) / _BLOCK)
    reached = site_cells(places.drop("cell_y", "cell_x").join(homes.select("site", block.alias("home")), "site"), radius_km, "latitude", "longitude")
    cells = sized_broadcast(reached.select(F.col("home").alias("block"), "cell_y", "cell_x").distinct())
    # Of two blocks the first one counts their pairs, so a block needs only itself and later ones.
    others = reached.join(cells, ["cell_y", "cell_x"]).where(F.col("home") >= F.col("block")).select(
        "block", F.lit(None).cast("long").alias("at"), "site", (F.col("home") == F.col("block")).alias("own"), "latitude", "longitude").distinct()
    located = point_cells(points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    near = located.join(cells, ["cell_y", "cell_x"]).select(
        "block", F.coalesce(F.unix_micros(group), F.lit(_NO_TIME)).alias("at"), "latitude", "longitude")
    tasks = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the sites of a block come first, as they have no time
    rows = others.unionByName(near, allowMissingColumns=True).repartition(tasks, "block").sortWithinPartitions("block", F.col("at").asc_nulls_first())
    send_package(sites.sparkSession)
    return rows.mapInArrow(_count_shared(radius_km), "site_a string, site_b string, shared long, peak long")


def _unit_vectors(places: np.ndarray) -> np.ndarray:
    la, lo = np.radians(places).T
    return np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)


class _Places:
    """Places given as latitude and longitude, and which of them are near a point."""

    def __init__(self, places: np.ndarray, radius_km: float):
        self.places, self.vectors = places, _unit_vectors(places).T.copy()
        self.radius_km = radius_km
        self.least = math.cos(min(radius_km / EARTH_RADIUS_KM, math.pi))

    def near(self, points: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Which points (rows) lie within the radius of which places (columns)."""
        cosine = vectors @ self.vectors
        near, maybe = cosine >= self.least + 1e-13, cosine >= self.least - 1e-13
        # the cosine is too coarse right at the radius; the haversine decides there
        if np.count_nonzero(near) != np.count_nonzero(maybe):
            p, s = np.nonzero(near != maybe)
            (la1, lo1), (la2, lo2) = np.radians(self.places[s]).T, np.radians(points[p]).T
            h = np.sin((la2 - la1) / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin((lo2 - lo1) / 2) ** 2
            near[p, s] = EARTH_RADIUS_KM * 2 * np.arcsin(np.sqrt(np.minimum(h, 1.0))) <= self.radius_km
        return near


class _Block:
    """The sites of a block and those around it, with what its own sites share with all of them."""

    def __init__(self, sites: pa.Table, radius_km: float):
        names, own = np.array(sites["site"].to_pylist(), object), sites["own"].to_numpy()
        order = np.lexsort((np.unique(names, return_inverse=True)[1], ~own))  # own sites first
        places = np.stack([sites[c].to_numpy()[order] for c in ("latitude", "longitude")], axis=1)
        self.places, self.own_places = _Places(places, radius_km), _Places(places[: int(own.sum())], radius_km)
        names = names[order]
        self.first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])  # place of each site
        self.names = names[self.first]
        self.own = int(own[order][self.first].sum())
        self.now, self.shared, self.peak = (np.zeros((self.own, len(self.names))) for _ in range(3))
        self.at = None

    def add(self, at: np.ndarray, points: np.ndarray) -> None:
        """Count points, which come in the order of their groups."""
        vectors = _unit_vectors(points)
        some = self.own_places.near(points, vectors).any(axis=1)
        at, points, vectors = at[some], points[some], vectors[some]
        step = max(1000, _ENTRIES // len(self.places.places))
        for k in range(0, len(at), step):
            near = self.places.near(points[k : k + step], vectors[k : k + step])
            if len(self.first) < near.shape[1]:
                near = np.logical_or.reduceat(near, self.first, axis=1)
            near, groups = near.astype(np.float32), at[k : k + step]
            cuts = np.flatnonzero(groups[1:] != groups[:-1]) + 1
            for a, b in zip([0, *cuts], [*cuts, len(groups)]):
                if groups[a] != self.at:
                    self._close()
                    self.at = groups[a]
                self.now += near[a:b, : self.own].T @ near[a:b]

    def _close(self) -> None:
        self.shared += self.now
        np.maximum(self.peak, self.now, out=self.peak)
        self.now[:] = 0

    def pairs(self) -> Iterator[pa.RecordBatch]:
        self._close()
        for i in range(self.own):
            js = i + 1 + np.flatnonzero(self.shared[i, i + 1 :])
            if len(js):
                a, b = np.full(len(js), self.names[i], object), self.names[js]
                # compared as UTF-8 bytes, which Python's order of code points equals
                swap = (b < a).astype(bool)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(swap, b, a), pa.string()), pa.array(np.where(swap, a, b), pa.string()),
                    pa.array(self.shared[i, js].astype(np.int64)), pa.array(self.peak[i, js].astype(np.int64))], ["site_a", "site_b", "shared", "peak"])


def _count_shared(radius_km: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sites, block = None, [], None
        for batch in batches:
            keys, is_point = batch.column("block").to_numpy(), batch.column("at").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (is_point[1:] != is_point[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                part = batch.slice(a, b - a)
                if keys[a] != key:
                    if block:
                        yield from block.pairs()
                    key, sites, block = keys[a], [], None
                if not is_point[a]:
                    sites.append(part)
                    continue
                block = block or _Block(pa.Table.from_batches(sites), radius_km)
                block.add(part.column("at").to_numpy(), np.stack([part.column(c).to_numpy() for c in ("latitude", "longitude")], axis=1))
        if block:
            yield from block.pairs()

    return run
