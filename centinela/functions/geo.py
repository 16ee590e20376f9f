"""Planar geometry on polygon rings stored as array<array<array<double>>>."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

EARTH_RADIUS_M = 6378137.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mercator_point(p: Column) -> Column:
    """[lon, lat] degrees to spherical web-Mercator [x, y] metres."""
    lon, lat = p[0], p[1]
    x = F.lit(EARTH_RADIUS_M) * lon * F.lit(math.pi / 180.0)
    y = F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4.0) + lat * F.lit(math.pi / 360.0)))
    return F.array(x, y)


def mercator_rings(geometry: Column | str) -> Column:
    """Every vertex of every ring reprojected, structure and order kept."""
    return F.transform(_c(geometry), lambda ring: F.transform(ring, mercator_point))


def ring_centroid(ring: Column) -> Column:
    """Area centroid of a closed ring by the shoelace formula, as struct(cx, cy, area2).

    Falls back to the vertex mean when the ring has no area.
    """
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 2)
    init = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))

    def step(acc, i):
        p, q = F.element_at(ring, i + 1), F.element_at(ring, i + 2)
        cross = p[0] * q[1] - q[0] * p[1]
        return F.struct((acc["a"] + cross).alias("a"),
                        (acc["sx"] + (p[0] + q[0]) * cross).alias("sx"),
                        (acc["sy"] + (p[1] + q[1]) * cross).alias("sy"))

    sums = F.aggregate(idx, init, step)
    mean_x = F.aggregate(ring, F.lit(0.0), lambda a, p: a + p[0]) / n
    mean_y = F.aggregate(ring, F.lit(0.0), lambda a, p: a + p[1]) / n
    has_area = sums["a"] != 0
    return F.struct(
        F.when(has_area, sums["sx"] / (F.lit(3.0) * sums["a"])).otherwise(mean_x).alias("cx"),
        F.when(has_area, sums["sy"] / (F.lit(3.0) * sums["a"])).otherwise(mean_y).alias("cy"),
    )


def ring_side(ring: Column, x: Column, y: Column) -> Column:
    """1 if the point (x, y) lies inside the ring, 0 on its line, -1 outside; the last point may repeat the first."""
    n = F.size(ring)

    def step(acc, i):
        p, q = F.element_at(ring, i), F.element_at(ring, i % n + 1)
        turn = (q[0] - p[0]) * (y - p[1]) - (q[1] - p[1]) * (x - p[0])
        on = (turn == 0) & x.between(F.least(p[0], q[0]), F.greatest(p[0], q[0])) & y.between(F.least(p[1], q[1]), F.greatest(p[1], q[1]))
        # A line from the point to the right meets the edge.
        met = ((p[1] > y) != (q[1] > y)) & ((q[1] > p[1]) == (turn > 0))
        return F.struct((acc["on"] | on).alias("on"), (acc["odd"] != met).alias("odd"))

    start = F.struct(F.lit(False).alias("on"), F.lit(False).alias("odd"))
    return F.aggregate(F.sequence(F.lit(1), n), start, step, lambda a: F.when(a["on"], 0).when(a["odd"], 1).otherwise(-1))


def polygon_holds(geometry: Column | str, x: Column | str, y: Column | str) -> Column:
    """True if the point lies in or on the first ring and inside none of the others, which are holes."""
    rings, x, y = _c(geometry), _c(x), _c(y)
    holes = F.slice(rings, 2, F.size(rings))
    return (ring_side(F.try_element_at(rings, F.lit(1)), x, y) >= 0) & ~F.exists(holes, lambda hole: ring_side(hole, x, y) > 0)
