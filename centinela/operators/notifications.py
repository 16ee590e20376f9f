"""Per-notification cleaning: one row per report, clean IDs, dates and text keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centinela.functions.dates import age_days365, age_years, epi_week, epi_year, parse_ymd
from centinela.functions.ids import clean_id
from centinela.functions.text import normalize_text


def one_per_notification(notifs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop re-appended copies: one row per notification_id.

    The store guarantees that rows sharing a notification_id are identical
    copies, so a distinct over the projected columns yields one row per
    report. That is a hash aggregate with a partial (map-side) step; a
    keyed first() would fall back to a sort-based aggregate for text
    columns. Projecting first keeps the shuffle narrow.
    """
    if columns is not None:
        cols = ["notification_id"] + [c for c in columns if c != "notification_id"]
        notifs = notifs.select(*cols)
    return notifs.distinct()


def with_case_keys(notifs: DataFrame) -> DataFrame:
    """Add cedula_id (clean integer ID) and onset (parsed symptom onset date)."""
    return notifs.withColumn("cedula_id", clean_id("cedula")).withColumn(
        "onset", parse_ymd("fecha_inicio_sintomas"))


def normalize_ids(notifs: DataFrame) -> DataFrame:
    return one_per_notification(notifs, ["cedula"]).select(
        "notification_id", "cedula", clean_id("cedula").alias("cedula_id"))


def normalize_dates(notifs: DataFrame) -> DataFrame:
    return one_per_notification(notifs, ["fecha_inicio_sintomas", "fecha_nacimiento"]).select(
        "notification_id", parse_ymd("fecha_inicio_sintomas").alias("onset"),
        parse_ymd("fecha_nacimiento").alias("birth"))


def epi_year_week(notifs: DataFrame) -> DataFrame:
    onset = parse_ymd("fecha_inicio_sintomas")
    return one_per_notification(notifs, ["fecha_inicio_sintomas"]).select(
        "notification_id", onset.alias("onset"), epi_year(onset).alias("AE"), epi_week(onset).alias("SE"))


def age_at_onset(notifs: DataFrame) -> DataFrame:
    base = one_per_notification(notifs, ["edad", "fecha_inicio_sintomas", "fecha_nacimiento"])
    onset, birth = parse_ymd("fecha_inicio_sintomas"), parse_ymd("fecha_nacimiento")
    return base.select("notification_id", "edad",
                       age_years(birth, onset).alias("age_years"),
                       age_days365(birth, onset).alias("age_days365"))


def place_keys(notifs: DataFrame) -> DataFrame:
    return one_per_notification(notifs, ["localidad", "departamento"]).select(
        "notification_id", normalize_text("localidad").alias("localidad_key"),
        normalize_text("departamento").alias("departamento_key"))


# Calendars up to this many weeks (about two thousand years) are broadcast; longer ones are joined by shuffle.
MAX_BROADCAST_WEEKS = 100_000


def epi_weeks_from_calendar(df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """AE and SE of `date_col` looked up in a week calendar (AE, SE, start, end dates, inclusive).

    For parity with a published calendar that differs from the rule. The
    calendar is small (53 rows a year) and broadcast after a size check.
    Dates are matched by equi-join on the calendar year of the date and its
    neighbours, then the range test, so no date meets more than three years
    of weeks. Dates outside the calendar get NULL.
    """
    cal = (calendar.select(F.col("AE").cast("int").alias("_AE"), F.col("SE").cast("int").alias("_SE"),
                           F.col("start").alias("_start"), F.col("end").alias("_end"))
           .withColumn("_y", F.explode(F.array(F.col("_AE") - 1, F.col("_AE"), F.col("_AE") + 1))))
    if calendar.count() <= MAX_BROADCAST_WEEKS:
        cal = F.broadcast(cal)
    keyed = df.withColumn("_y", F.year(date_col))
    cond = (keyed["_y"] == cal["_y"]) & F.col(date_col).between(cal["_start"], cal["_end"])
    return keyed.join(cal, cond, "left").drop("_y", "_start", "_end").withColumnRenamed(
        "_AE", "AE").withColumnRenamed("_SE", "SE")
