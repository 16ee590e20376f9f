"""Local outbreaks: confirmed cases of one disease joined by closeness in place and time.

Cases of one place and day are one node. Within a small cube of space, whose
corners are no further apart than the distance sought, nodes need no comparison:
days that follow each other closely enough belong together, so a crowded place
becomes one group per wave. Only nodes of different groups are compared, in larger
cubes of space and time; each node is copied to those that its surroundings reach.
Chains of any length are then joined by connected components. Places and links compress
into small files, so the joins ask for a merge: a broadcast would send all of them through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from centinela.functions.dates import parse_ymd
from centinela.schemas import CONFIRMED
from centinela.session import fresh_path

EARTH_RADIUS_KM = 6371.0088
AXES = ("x", "y", "z")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node that each linked one is connected to.

    Every round takes the smallest component among a node's neighbours and then
    that component's own, so a chain shrinks by half or more; each round is written.
    """
    both = _written(links.select("a", "b").union(links.select("b", "a")).distinct(), "component-links")
    state = _written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "components")
    changed = True
    while changed:
        offered = both.join(state.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("offered"))
        lowered = state.join(offered.hint("merge"), F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "offered").alias("via"))
        further = state.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        after = _written(lowered.join(further.hint("merge"), "via").select("node", "before", F.least("via", "beyond").alias("component")), "components")
        changed = not after.where("before != component").isEmpty()
        state = after.select("node", "component")
    return state


def located_cases(cases: DataFrame) -> DataFrame:
    """Confirmed cases with a disease, an onset and a known position, counted per position and day."""
    lat, lon = F.col("latitud"), F.col("longitud")
    # NaN compares above every number, so it fails the upper bound.
    known = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    day = F.unix_date(parse_ymd("fecha_inicio_sintomas"))
    return cases.where((F.col("estado") == CONFIRMED) & F.col("evento").isNotNull() & known).select(
        "case_id", "evento", lat.alias("latitud"), lon.alias("longitud"), day.alias("day")).where("day IS NOT NULL").groupBy(
        "evento", "latitud", "longitud", "day").agg(F.count(F.lit(1)).alias("casos"), F.min("case_id").alias("foco"))


def _reach(value: Column, around: float, side: float) -> Column:
    """Numbers of the cells of length `side` that `value` +- `around` touches."""
    return F.explode(F.sequence(F.floor((value - around) / side), F.floor((value + around) / side)))


def case_clusters(cases: DataFrame, km: float = 1.0, days: int = 14, least: int = 3) -> DataFrame:
    """(foco, evento, casos, inicio, fin, latitud, longitud) of every cluster of at least `least` cases.

    Two cases are linked if they lie at most `km` apart on the sphere and their onsets
    at most `days`; a cluster is all that links connect.
    """
    lat, lon = F.radians("latitud"), F.radians("longitud")
    nodes = _written(located_cases(cases).select(
        "*", F.monotonically_increasing_id().alias("node"), (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM).alias("x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM).alias("y"), (F.sin(lat) * EARTH_RADIUS_KM).alias("z")), "case-places")

    cube = [F.floor(F.col(a) / (km * 0.577)) for a in AXES]
    wave = Window.partitionBy("evento", *cube).orderBy("day", "node")
    starts = F.coalesce(F.col("day") - F.lag("day").over(wave) > days, F.lit(True))
    grouped = nodes.withColumn("starts", F.when(starts, F.col("node")))
    grouped = _written(grouped.withColumn("group", F.last("starts", ignorenulls=True).over(wave)).drop("starts"), "case-waves")

    side, span = 3 * km, 3 * days + 1
    here = grouped.select("evento", *(F.floor(F.col(a) / side).alias(f"c{a}") for a in AXES), F.floor(F.col("day") / span).alias("ct"),
                          *(F.col(c).alias(f"{c}_2") for c in (*AXES, "day", "group")))
    around = grouped.select("evento", *AXES, "day", "group")
    for axis in AXES:
        around = around.withColumn(f"c{axis}", _reach(F.col(axis), km, side))
    around = around.withColumn("ct", _reach(F.col("day"), days, span))
    chord = F.sqrt(sum((F.col(a) - F.col(f"{a}_2")) ** 2 for a in AXES))
    near = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0))) <= km
    links = around.join(here.hint("merge"), ["evento", *(f"c{a}" for a in AXES), "ct"]).where(
        (F.col("group") < F.col("group_2")) & (F.abs(F.col("day") - F.col("day_2")) <= days) & near)
    joined = connected_components(links.select(F.col("group").alias("a"), F.col("group_2").alias("b")).distinct())
    placed = grouped.join(joined.toDF("group", "component").hint("merge"), "group", "left")
    weighted = lambda c: (F.sum(F.col(c) * F.col("casos")) / F.sum("casos")).alias(c)
    date = lambda f, name: F.date_from_unix_date(f("day")).alias(name)
    return placed.groupBy("evento", F.coalesce("component", "group").alias("cluster")).agg(
        F.min("foco").alias("foco"), F.sum("casos").alias("n"), date(F.min, "inicio"), date(F.max, "fin"),
        weighted("latitud"), weighted("longitud")).where(F.col("n") >= least).select(
        "foco", "evento", F.col("n").alias("casos"), "inicio", "fin", "latitud", "longitud")
