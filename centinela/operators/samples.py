"""Laboratory samples: the illness each was taken for, and those still waiting for a result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from centinela.functions.dates import parse_ymd
from centinela.functions.ids import clean_id
from centinela.functions.text import plain_text
from centinela.operators.labs import FINISHED

# The cleaned ID written for people without one.
NOBODY = 11111111
MAX_DAYS = 30


def samples_to_cases(samples: DataFrame, cases: DataFrame) -> DataFrame:
    """(sample_id, case_id, dias, motivo): each sample's case of the same person and disease with the nearest onset.

    The cases of a person and disease are gathered first, one per onset day, so their
    list is bounded by the calendar and samples join it many-to-one, however many
    samples a person has.
    """
    person, event = F.nullif(clean_id("cedula"), F.lit(NOBODY)), F.lower(F.trim("evento"))
    onsets = cases.select(person.alias("person"), event.alias("event"), parse_ymd("fecha_inicio_sintomas").alias("onset"), "case_id").where(
        "person IS NOT NULL AND event IS NOT NULL AND onset IS NOT NULL").groupBy("person", "event", "onset").agg(F.min("case_id").alias("case_id"))
    known = onsets.groupBy("person", "event").agg(F.collect_list(F.struct("onset", "case_id")).alias("known"))
    one_each = samples.select("sample_id", person.alias("person"), event.alias("event"), "fecha_muestra").distinct()
    days = lambda case: F.datediff("fecha_muestra", case["onset"])
    fitting = F.filter("known", lambda case: F.abs(days(case)) <= MAX_DAYS)
    nearest = F.array_min(F.transform(fitting, lambda case: F.struct(
        F.abs(days(case)).alias("far"), case["onset"].alias("onset"), case["case_id"].alias("case_id"))))
    found = one_each.join(known, ["person", "event"], "left").withColumn("case", nearest)
    reason = F.when(F.col("case").isNotNull(), None).when(F.col("person").isNull(), "sin_id").when(
        F.col("fecha_muestra").isNull(), "sin_fecha").otherwise("sin_caso")
    return found.select("sample_id", "case.case_id", F.datediff("fecha_muestra", "case.onset").alias("dias"), reason.alias("motivo"))


def backlog(samples: DataFrame, as_of: dt.date) -> DataFrame:
    """(laboratorio, sabado, pendientes, espera_media, espera_maxima) of each Saturday up to `as_of` on which a sample waits.

    Samples are counted per laboratory, day taken and last Saturday of waiting before
    the Saturdays between are listed, so the work grows with days, not with samples.
    """
    one_each = samples.select("sample_id", "laboratorio", "estado", "fecha_muestra", "fecha_resultado").distinct()
    saturday = lambda day: F.date_add(day, 7 - F.dayofweek(day))
    open_ended = F.col("fecha_resultado").isNull() & ~F.coalesce(F.lower(F.trim("estado")) == FINISHED, F.lit(False))
    end = saturday(F.lit(as_of + dt.timedelta(1)))
    last = F.date_sub(F.when(open_ended, end).otherwise(F.least(saturday(F.col("fecha_resultado")), end)), 7)
    spans = one_each.where(open_ended | F.col("fecha_resultado").isNotNull()).groupBy(
        plain_text("laboratorio").alias("laboratorio"), "fecha_muestra", saturday(F.col("fecha_muestra")).alias("first"), last.alias("last")).agg(
        F.count(F.lit(1)).alias("n")).where("first <= last")
    waiting = spans.select("laboratorio", "fecha_muestra", "n", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("sabado"))
    days = F.datediff("sabado", "fecha_muestra")
    return waiting.groupBy("laboratorio", "sabado").agg(
        F.sum("n").alias("pendientes"), (F.sum(days * F.col("n")) / F.sum("n")).alias("espera_media"), F.max(days).alias("espera_maxima"))
