"""Date parsing, epidemiological calendar and age."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_ymd(col: Column | str) -> Column:
    """Trimmed text read as yyyy-M-d (1-2 digit month and day); NULL unless an exact, real date."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
                  F.try_to_date(t, "yyyy-M-d"))


def epi_wednesday(date: Column | str) -> Column:
    """Wednesday of the date's Sunday-to-Saturday week."""
    d = _c(date)
    return F.date_add(d, F.lit(4) - F.dayofweek(d))


def epi_year(date: Column | str) -> Column:
    """Epidemiological year: the year of the week's Wednesday."""
    return F.year(epi_wednesday(date)).cast("int")


def epi_week(date: Column | str) -> Column:
    """Epidemiological week 1-53: whole weeks since the year's first Wednesday-anchored week, plus 1."""
    return (F.floor((F.dayofyear(epi_wednesday(date)) - 1) / 7) + 1).cast("int")


def _ymd_number(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(birth: Column | str, at: Column | str) -> Column:
    """Completed years: a birthday counts once its month and day are reached (29 Feb waits for 1 Mar)."""
    return F.floor((_ymd_number(_c(at)) - _ymd_number(_c(birth))) / 10000).cast("int")


def age_days365(birth: Column | str, at: Column | str) -> Column:
    """Floor of elapsed days over 365."""
    return F.floor(F.datediff(_c(at), _c(birth)) / 365).cast("int")
