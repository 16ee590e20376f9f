"""Early warning: weeks with more confirmed cases than the same season of earlier years explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from centinela.functions.dates import parse_ymd
from centinela.functions.text import plain_text
from centinela.operators.nowcast import week_number
from centinela.schemas import CONFIRMED

# How many weeks before a week its baseline lies: the same season of the five years before.
BASELINE = [52 * year + shift for year in range(1, 6) for shift in (-1, 0, 1)]
LEAST_CASES = 3
Z95 = 1.96


def outbreak_signals(cases: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """(departamento, evento, semana, casos, esperado, limite, alarma, racha) of each week with cases.

    Weeks are numbered by `week_number`. Every weekly count is added to the baselines of
    the later weeks that it belongs to, so counts and baselines come from one
    aggregate and no week is joined with others; weeks without cases count as 0.
    """
    group = ["departamento", "evento"]
    weekly = cases.where((F.col("estado") == CONFIRMED) & F.col("evento").isNotNull()).select(
        plain_text("departamento").alias("departamento"), "evento", week_number(parse_ymd("fecha_inicio_sintomas")).alias("week")).where(
        F.col("week") <= last_week).groupBy(*group, "week").agg(F.count(F.lit(1)).alias("n"))
    spread = weekly.select(*group, "week", "n", F.explode(F.array(F.lit(0), *map(F.lit, BASELINE))).alias("later"))
    own = F.col("later") == 0
    totals = spread.groupBy(*group, (F.col("week") + F.col("later")).alias("week")).agg(
        F.sum(F.when(own, F.col("n"))).alias("casos"), F.coalesce(F.sum(F.when(~own, F.col("n"))), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.when(~own, F.col("n") * F.col("n"))), F.lit(0)).alias("squares")).where(
        F.col("casos").isNotNull() & F.col("week").between(first_week, last_week))
    size = len(BASELINE)
    deviation = F.sqrt((size * F.col("squares") - F.col("s") * F.col("s")) / F.lit(float(size * (size - 1))))
    judged = totals.withColumn("esperado", F.col("s") / size).withColumn("limite", F.col("esperado") + Z95 * deviation).withColumn(
        "alarma", (F.col("casos") >= LEAST_CASES) & (F.col("casos") > F.col("limite")))
    # Weeks in a row share the difference between their number and their rank.
    streak = judged.withColumn("_start", F.col("week") - F.row_number().over(Window.partitionBy(*group, "alarma").orderBy("week")))
    place = F.row_number().over(Window.partitionBy(*group, "alarma", "_start").orderBy("week"))
    return streak.select(*group, F.date_from_unix_date(F.col("week") * 7 + 3).alias("semana"), "casos", "esperado", "limite", "alarma",
                         F.when(F.col("alarma"), place).otherwise(0).alias("racha"))
