"""Open data about cases in which no group is small enough to single anybody out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from centinela.functions.text import plain_text
from centinela.operators.quality import AGE_BANDS, UNKNOWN, age_band
from centinela.schemas import CONFIRMED

# The last is given up first.
DETAILS = ["evento", "AE", "departamento", "SE", "grupo_edad", "sexo"]
LEVELS = 5
LEAST_CASES = 5


def publication_levels(cases: DataFrame) -> DataFrame:
    """(DETAILS, casos, nivel): confirmed cases per combination of details and the level at which they can be published.

    Level 1 keeps all details and each further one drops the last of those left. NULL:
    the cases share too few details with others at every level. Cases are counted
    once; the levels work on the counts.
    """
    sex = F.upper(F.trim("sexo"))
    age = F.when(F.col("edad") > AGE_BANDS[-1][2], AGE_BANDS[-1][2]).otherwise(F.col("edad"))
    counts = cases.where(F.col("estado") == CONFIRMED).groupBy(
        "evento", "AE", plain_text("departamento").alias("departamento"), "SE",
        F.nullif(age_band(age), F.lit(UNKNOWN)).alias("grupo_edad"), F.when(sex.isin("M", "F"), sex).alias("sexo")).agg(
        F.count(F.lit(1)).alias("casos")).withColumn("nivel", F.lit(None).cast("int"))
    for level in range(1, LEVELS + 1):
        left = F.sum(F.when(F.col("nivel").isNull(), F.col("casos"))).over(Window.partitionBy(*DETAILS[:len(DETAILS) + 1 - level]))
        counts = counts.withColumn("_left", left).withColumn(
            "nivel", F.when(F.col("nivel").isNull() & (F.col("_left") >= LEAST_CASES), level).otherwise(F.col("nivel"))).drop("_left")
    return counts


def published_groups(levels: DataFrame) -> DataFrame:
    """(nivel, DETAILS, casos): one row per published group, dropped details NULL."""
    kept = [F.when(F.col("nivel") <= len(DETAILS) - i, F.col(c)).alias(c) for i, c in enumerate(DETAILS)]
    return levels.where("nivel IS NOT NULL").groupBy("nivel", *kept).agg(F.sum("casos").alias("casos"))
