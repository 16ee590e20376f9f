"""Forecasts of weekly reports, each made only from what was reported by then."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from centinela.functions.dates import parse_ymd
from centinela.operators.notifications import one_per_notification
from centinela.operators.nowcast import MAX_DELAY, week_number

HORIZONS = 4
ORIGINS = 53
# Weeks whose mean is the present level, earlier years that give the season's growth, and past forecasts that give the spread.
LEVEL_WEEKS, SEASONS, PAST_FORECASTS = 3, 3, 52
# Reports added to both sides of a growth, so that few reports a year show little of it.
STEADY = 10.0
# Half the width of an 80 % interval in standard deviations.
Z80 = 1.2816


def reports_by_week(notifs: DataFrame) -> DataFrame:
    """(evento, week, made, n): reports by onset week and the week in which they were made."""
    reports = one_per_notification(notifs, ["evento", "fecha_inicio_sintomas", "timestamp"])
    return reports.select("evento", week_number(parse_ymd("fecha_inicio_sintomas")).alias("week"),
                          week_number(F.col("timestamp").cast("date")).alias("made")).where(
        "week IS NOT NULL AND made IS NOT NULL").groupBy("evento", "week", "made").agg(F.count(F.lit(1)).alias("n"))


def expected_reports(week: np.ndarray, made: np.ndarray, n: np.ndarray, origin: int) -> np.ndarray:
    """Reports expected 1 to HORIZONS weeks after `origin`, from those made by its end.

    The level of the last weeks, raised by the share of reports that usually come
    later, grows as the same weeks of earlier years did.
    """
    known = made <= origin
    week, made, n = week[known], made[known], n[known]

    def total(first: int, last: int) -> float:
        return float(n[(week >= first) & (week <= last)].sum())

    delay = made - week
    settled = (week <= origin - MAX_DELAY) & (delay <= MAX_DELAY)
    arrived = [(n[settled & (delay <= d)].sum() + 1.0) / (n[settled].sum() + 1.0) for d in range(LEVEL_WEEKS)]
    level = total(origin - LEVEL_WEEKS + 1, origin) / sum(arrived)
    years = range(52, 52 * SEASONS + 1, 52)
    before = sum(total(origin - LEVEL_WEEKS + 1 - y, origin - y) for y in years)
    ahead = np.array([sum(total(origin + h - 1 - y, origin + h + 1 - y) for y in years) for h in range(1, HORIZONS + 1)])
    return level * (ahead + STEADY) / (before + STEADY)


def forecast_disease(week: np.ndarray, made: np.ndarray, n: np.ndarray, last: int) -> pd.DataFrame:
    """(origin, h, expected, low, high, seen) of one disease for ORIGINS weeks up to `last`.

    The variance around a forecast is a multiple of it, as for counts that spread wider than
    Poisson's; the multiple comes from the errors of a year of earlier forecasts, as known by then.
    """
    first = last - ORIGINS + 1
    expected = {o: expected_reports(week, made, n, o) for o in range(first - PAST_FORECASTS - HORIZONS, last + 1)}
    rows = []
    for origin in range(first, last + 1):
        known = made <= origin
        for h in range(1, HORIZONS + 1):
            past = range(origin - h - PAST_FORECASTS, origin - h)
            guesses = np.array([expected[o][h - 1] for o in past])
            counts = np.array([n[known & (week == o + h)].sum() for o in past])
            spread = max(1.0, float(((guesses - counts) ** 2 / np.maximum(guesses, 1.0)).mean()))
            guess = expected[origin][h - 1]
            half = Z80 * np.sqrt(spread * guess)
            target = origin + h
            seen = int(n[week == target].sum()) if target <= last else None
            rows.append((origin, h, guess, max(0.0, guess - half), guess + half, seen))
    return pd.DataFrame(rows, columns=["origin", "h", "expected", "low", "high", "seen"])


def forecast(notifs: DataFrame, last: int) -> DataFrame:
    """(evento, origen, horizonte, semana, pronostico, inferior, superior, observado) for each week of the year up to `last`.

    Weeks are numbered by `week_number`. Spark counts the reports; a disease is then one
    small group, whose size depends on the number of weeks and not on that of reports.
    """
    def one_disease(cells: pd.DataFrame) -> pd.DataFrame:
        found = forecast_disease(*(cells[c].to_numpy() for c in ("week", "made", "n")), last)
        return found.assign(evento=cells["evento"].iloc[0], seen=found["seen"].astype("Int64"))

    rows = reports_by_week(notifs).groupBy("evento").applyInPandas(
        one_disease, "evento string, origin int, h int, expected double, low double, high double, seen bigint")

    def sunday(week):
        return F.date_from_unix_date((week * 7 + 3).cast("int"))

    return rows.select("evento", sunday(F.col("origin")).alias("origen"), F.col("h").alias("horizonte"),
                       sunday(F.col("origin") + F.col("h")).alias("semana"), F.col("expected").alias("pronostico"),
                       F.col("low").alias("inferior"), F.col("high").alias("superior"), F.col("seen").alias("observado"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """(evento, horizonte, semanas, error): mean absolute error of the forecasts whose week is over."""
    return forecasts.where("observado IS NOT NULL").groupBy("evento", "horizonte").agg(
        F.count(F.lit(1)).alias("semanas"), F.avg(F.abs(F.col("pronostico") - F.col("observado"))).alias("error"))
