"""Nowcast: how many reports recent onset weeks will have once late ones arrive (chain ladder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from centinela.functions.dates import parse_ymd
from centinela.operators.notifications import one_per_notification

MAX_DELAY = 12


def week_number(date: Column) -> Column:
    """Weeks from Sunday to Saturday, numbered from that of 1970-01-04."""
    return F.floor((F.unix_date(date) - 3) / 7).cast("int")


def reporting_triangle(notifs: DataFrame, as_of: dt.date) -> DataFrame:
    """(evento, week, delay, n): reports made by the end of `as_of`, per onset week and weeks until the report."""
    reports = one_per_notification(notifs, ["evento", "fecha_inicio_sintomas", "timestamp"])
    week = week_number(parse_ymd("fecha_inicio_sintomas"))
    made = F.col("timestamp").cast("date")
    return reports.where(made <= F.lit(as_of)).select("evento", week.alias("week"), (week_number(made) - week).alias("delay")).where(
        F.col("delay").between(0, MAX_DELAY)).groupBy("evento", "week", "delay").agg(F.count(F.lit(1)).alias("n"))


def nowcast(notifs: DataFrame, as_of: dt.date) -> DataFrame:
    """(evento, semana, notificados, estimados) of the last twelve onset weeks.

    The factor of delay d is the growth from d - 1 to d weeks after onset, over all
    weeks old enough to show it; a week's reports are multiplied by the factors still
    ahead of it. Everything after the first aggregate works on at most thirteen
    rows per disease and week.
    """
    last = ((as_of - dt.date(1970, 1, 4)).days) // 7
    cells = reporting_triangle(notifs, as_of)
    steps = cells.withColumn("d", F.explode(F.sequence(F.lit(1), F.lit(MAX_DELAY)))).where(F.col("week") + F.col("d") <= last)
    factors = steps.groupBy("evento", "d").agg(
        F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n")).otherwise(0)).alias("later"),
        F.sum(F.when(F.col("delay") < F.col("d"), F.col("n")).otherwise(0)).alias("sooner"))
    factor = F.when(F.col("sooner") > 0, F.col("later") / F.col("sooner")).otherwise(1.0)
    ahead = factors.groupBy("evento").agg(F.array_sort(F.collect_list(F.struct("d", factor.alias("f")))).alias("factors"))
    recent = cells.groupBy("evento").agg(F.array_sort(F.collect_list(F.when(F.col("week") > last - MAX_DELAY, F.struct("week", "n")))).alias("seen"))
    weeks = recent.join(ahead, "evento", "left").withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(MAX_DELAY - 1))))
    seen = F.aggregate(F.filter("seen", lambda c: c["week"] == last - F.col("k")), F.lit(0).cast("bigint"), lambda a, c: a + c["n"])
    growth = F.aggregate(F.filter(F.coalesce("factors", F.expr("CAST(array() AS array<struct<d:int,f:double>>)")), lambda c: c["d"] > F.col("k")),
                         F.lit(1.0), lambda a, c: a * c["f"])
    sunday = F.date_from_unix_date((F.lit(last) - F.col("k")) * 7 + 3)
    return weeks.select("evento", sunday.alias("semana"), seen.alias("notificados"), (seen * growth).alias("estimados"))
