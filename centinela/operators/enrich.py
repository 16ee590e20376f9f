"""Address texts, geocoding from the address register, provider lookups and seeded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from centinela.functions.hashing import seeded_hash, seeded_uniform
from centinela.functions.ids import clean_id
from centinela.functions.text import full_address, normalize_text, street_with_door
from centinela.operators.notifications import one_per_notification
from centinela.operators.ranking import number_rows
from centinela.schemas import ADDRESS_COLUMNS


def compose_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.withColumn("direccion_completa", full_address(
        "nombre_via", "num_puerta", "letra_puerta", "localidad", "departamento"))


def split_address_text(texts: DataFrame, col: str = "texto") -> DataFrame:
    """Locality and department from the last two ', ' parts; both NULL with fewer than two."""
    parts = F.split(F.col(col), ", ")
    enough = F.size(parts) >= 2
    return texts.select(col, F.when(enough, F.element_at(parts, -2)).alias("localidad"),
                        F.when(enough, F.element_at(parts, -1)).alias("departamento"))


def _register_points(addresses: DataFrame, keys: list[str]) -> DataFrame:
    return addresses.groupBy(*keys).agg(F.avg("latitud").alias("lat"), F.avg("longitud").alias("lon"))


def geocode(notifs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Coordinates by exact address, else by locality, else by department (nivel says which)."""
    reg = addresses.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull()).select(
        normalize_text(street_with_door("nombre_via", "num_puerta", "letra_puerta")).alias("a_key"),
        normalize_text("localidad").alias("l_key"), normalize_text("departamento").alias("d_key"),
        "latitud", "longitud")
    by_address = _register_points(reg, ["a_key", "l_key", "d_key"])
    by_locality = _register_points(reg, ["l_key", "d_key"])
    by_department = _register_points(reg, ["d_key"])
    reports = one_per_notification(notifs, ["direccion", "localidad", "departamento"]).select(
        "notification_id", normalize_text("direccion").alias("a_key"),
        normalize_text("localidad").alias("l_key"), normalize_text("departamento").alias("d_key"))

    def level(df, ref, keys, name):
        ref = ref.select(*keys, F.struct("lat", "lon", F.lit(name).alias("nivel")).alias(name))
        return df.join(ref, keys, "left")

    # Each distinct (address, locality, department) key is resolved once against
    # the register levels; the reports then meet the resolved keys in one join,
    # so the report side is shuffled once for the lookup instead of once per level.
    # The distinct keys come from a second narrow scan whose map-side partial
    # aggregate leaves about one row per register address to shuffle.
    triple = ["a_key", "l_key", "d_key"]
    keys = reports.select(*triple).distinct()
    hit = level(keys, by_address, triple, "address")
    hit = level(hit, by_locality, ["l_key", "d_key"], "locality")
    hit = level(hit, by_department, ["d_key"], "department")
    best = F.coalesce("address", "locality", "department")
    resolved = hit.select(*[F.col(k).alias(f"_{k}") for k in triple], best.alias("_best"))
    cond = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in triple]
    located = reports.join(resolved, cond, "left")
    return located.select("notification_id", F.col("_best.lat").alias("lat"), F.col("_best.lon").alias("lon"),
                          F.col("_best.nivel").alias("nivel"))


def _usual(values: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Most frequent prestador per key; ties to the smallest text."""
    counts = values.groupBy(*keys, "prestador").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col("prestador").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *keys, F.col("prestador").alias(name))


def usual_provider(addresses: DataFrame, notifs: DataFrame, default: str = "N/A") -> DataFrame:
    """Each address with the usual provider of its locality, else of its department, else `default`."""
    reported = one_per_notification(notifs, ["prestador", "localidad", "departamento"]).where(
        F.col("prestador").isNotNull()).select(
        "prestador", normalize_text("localidad").alias("l_key"), normalize_text("departamento").alias("d_key"))
    by_loc = _usual(reported, ["l_key", "d_key"], "_p_loc")
    by_dep = _usual(reported, ["d_key"], "_p_dep")
    keyed = addresses.withColumn("l_key", normalize_text("localidad")).withColumn(
        "d_key", normalize_text("departamento"))
    joined = keyed.join(by_loc, ["l_key", "d_key"], "left").join(by_dep, ["d_key"], "left")
    return joined.select(*ADDRESS_COLUMNS, F.coalesce("_p_loc", "_p_dep", F.lit(default)).alias("prestador"))


def sample_cohort(lab: DataFrame, n: int = 80, seed: int = 42) -> DataFrame:
    """All lab rows of the n people with the smallest seeded hash of their clean ID."""
    keyed = lab.withColumn("cedula_id", clean_id("cedula"))
    people = keyed.where(F.col("cedula_id").isNotNull()).select("cedula_id").distinct()
    cohort = people.withColumn("_h", seeded_hash(seed, F.col("cedula_id"))).orderBy("_h", "cedula_id").limit(n)
    return keyed.join(F.broadcast(cohort.select("cedula_id")), "cedula_id", "left_semi").select(
        "cedula_id", *[c for c in lab.columns])


# Up to this many draws are broadcast to the numbered register; more are joined by shuffle.
MAX_BROADCAST_DRAWS = 1_000_000


def sample_with_replacement(addresses: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """n reproducible draws with replacement: draw i takes row floor(u_i m) of the sorted register.

    Draws are a range joined on the row number.
    """
    order = [F.col(c).asc_nulls_first() for c in ADDRESS_COLUMNS]
    numbered = number_rows(addresses.select(*ADDRESS_COLUMNS), order, "_row")
    m = numbered.count()
    draws = addresses.sparkSession.range(n).select(F.col("id").cast("int").alias("draw"),
                                                   F.floor(seeded_uniform(seed, F.col("id")) * m).alias("_row"))
    if n <= MAX_BROADCAST_DRAWS:
        draws = F.broadcast(draws)
    return draws.join(numbered, "_row", "inner").select("draw", *ADDRESS_COLUMNS)
