"""Addresses of each locality by the risk class of the grid cell they lie in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from centinela.functions.geo import polygon_holds
from centinela.functions.text import plain_text

# Cells whose outlines have up to this many points, copies counted, are broadcast to the addresses.
MAX_BROADCAST_POINTS = 2_000_000
# Smaller cells are looked up like cells of this size (a power of two, in degrees).
LEAST_WIDTH_POWER = -20


def _square(value: Column | str, level: Column) -> Column:
    return F.floor((F.col(value) if isinstance(value, str) else value) / F.pow(F.lit(2.0), level))


def cells_by_square(cells: DataFrame) -> DataFrame:
    """(level, bx, by, FID, clase_riesgo, geometry): each cell in the squares that it touches.

    Squares are as wide as the next power of two above the cell's extent, so a cell touches
    at most four, however large it is.
    """
    def ends(axis: int) -> tuple[Column, Column]:
        values = F.transform(F.try_element_at("geometry", F.lit(1)), lambda p: p[axis])
        return F.array_min(values), F.array_max(values)

    (x0, x1), (y0, y1) = ends(0), ends(1)
    boxed = cells.where(F.size("geometry") > 0).select(
        "FID", "clase_riesgo", "geometry", x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1")).withColumn(
        "extent", F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))).where(F.col("extent") < float("inf"))
    level = F.greatest(F.ceil(F.log2(F.greatest("extent", F.lit(2.0 ** LEAST_WIDTH_POWER)))), F.lit(LEAST_WIDTH_POWER)).cast("int")
    return boxed.withColumn("level", level).withColumn(
        "bx", F.explode(F.sequence(_square("x0", F.col("level")), _square("x1", F.col("level"))))).withColumn(
        "by", F.explode(F.sequence(_square("y0", F.col("level")), _square("y1", F.col("level"))))).select(
        "level", "bx", "by", "FID", "clase_riesgo", "geometry")


def risk_by_locality(addresses: DataFrame, cells: DataFrame) -> DataFrame:
    """(localidad, departamento, direcciones, altas, medias, bajas, sin_celda) per locality.

    `cells` has FID, geometry and clase_riesgo. Of several cells that hold an address, the
    one with the smallest FID counts. Addresses at one point are looked up once.
    """
    place = ["localidad", "departamento", "longitud", "latitud"]
    points = addresses.distinct().select(plain_text("localidad").alias("localidad"), plain_text("departamento").alias("departamento"),
                                         "longitud", "latitud").groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    squares = cells_by_square(cells)
    # Sizes of cells differ by few powers of two, and a double has no more than 2,100 of them.
    sizes = squares.groupBy("level").agg(F.sum(F.aggregate("geometry", F.lit(0), lambda n, ring: n + F.size(ring))).alias("points")).collect()
    if sum(s["points"] for s in sizes) <= MAX_BROADCAST_POINTS:
        squares = F.broadcast(squares)
    levels = F.array(*[F.lit(s["level"]) for s in sizes]) if sizes else F.array(F.lit(0))
    looked_up = points.withColumn("level", F.explode(levels)).withColumn("bx", _square("longitud", F.col("level"))).withColumn(
        "by", _square("latitud", F.col("level")))
    usable = ~F.isnan("longitud") & ~F.isnan("latitud")
    same = [looked_up[c] == squares[c] for c in ("level", "bx", "by")]
    met = looked_up.join(squares, [*same, usable, polygon_holds("geometry", "longitud", "latitud")], "left")
    first = F.min(F.when(F.col("FID").isNotNull(), F.struct("FID", "clase_riesgo")))
    found = met.groupBy(*place).agg(F.first("n").alias("n"), first.getField("clase_riesgo").alias("risk"))

    def counted(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    return found.groupBy("localidad", "departamento").agg(
        F.sum("n").alias("direcciones"), counted(F.col("risk") == "high", "altas"), counted(F.col("risk") == "medium", "medias"),
        counted(F.col("risk") == "low", "bajas"), counted(F.col("risk").isNull(), "sin_celda"))
