"""Jobs that watch for outbreaks: clusters of cases, expected late reports, incidence per inhabitants, people behind reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from centinela.functions.text import plain_text
from centinela.operators import clusters, forecast, nowcast, open_data, people, signals
from centinela.plans.duck import clean_id, plain_text as plain_text_sql, ymd
from centinela.schemas import CONFIRMED
from centinela.session import fresh_path
from centinela.sources.tables import load

LOG = logging.getLogger(__name__)
NOWCAST_DAY = dt.date(2024, 8, 31)
# Weeks since that of 1970-01-04: those that start on 2023-12-31 and 2024-12-22.
SIGNAL_WEEKS = (2817, 2868)


def case_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of at least three confirmed cases of one disease linked by 1 km and 14 days, for field investigation."""
    return clusters.case_clusters(load(spark, root, "case_store"))


def nowcast_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports of the latest twelve onset weeks so far, and how many they will have once late ones arrive."""
    return nowcast.nowcast(load(spark, root, "notif_store"), NOWCAST_DAY)


def identify_people(spark: SparkSession, root: str) -> DataFrame:
    """The person each report is about, also where the ID is missing, mistyped or the placeholder."""
    return people.identify(load(spark, root, "notif_store"))


def incidence_rate(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed cases per 100,000 inhabitants, per department, disease and epidemiological week."""
    department = plain_text("departamento")
    cases = load(spark, root, "case_store").where(
        (F.col("estado") == CONFIRMED) & F.col("evento").isNotNull() & F.col("AE").isNotNull() & F.col("SE").isNotNull()).groupBy(
        department.alias("departamento"), "evento", "AE", "SE").agg(F.count(F.lit(1)).alias("casos"))
    people_of = load(spark, root, "population").groupBy(department.alias("departamento"), F.col("anio").alias("AE")).agg(
        F.max("poblacion").alias("poblacion")).where("poblacion > 0")
    return cases.join(people_of, ["departamento", "AE"], "left").select(
        "departamento", "evento", "AE", "SE", "casos", "poblacion", (F.lit(100000.0) * F.col("casos") / F.col("poblacion")).alias("tasa"))


def outbreak_signals(spark: SparkSession, root: str) -> DataFrame:
    """Weeks of 2024 in which a department has more cases of a disease than the same season of five earlier years explains."""
    return signals.outbreak_signals(load(spark, root, "case_store"), *SIGNAL_WEEKS)


def open_data_extract(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed cases as open data in groups of at least five; logs how many cases had to be withheld."""
    path = fresh_path(spark, "open-data-levels")
    open_data.publication_levels(load(spark, root, "case_store")).write.parquet(path)
    levels = spark.read.parquet(path)
    withheld = levels.where("nivel IS NULL").agg(F.coalesce(F.sum("casos"), F.lit(0))).first()[0]
    LOG.warning("open data: %d confirmed cases withheld", withheld)
    return open_data.published_groups(levels)


def case_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Reports expected in the next four weeks, and how the forecasts of the past year turned out; logs their mean errors."""
    path = fresh_path(spark, "forecasts")
    forecast.forecast(load(spark, root, "notif_store"), (NOWCAST_DAY - dt.date(1970, 1, 4)).days // 7).write.parquet(path)
    forecasts = spark.read.parquet(path)
    for row in forecast.forecast_errors(forecasts).orderBy("evento", "horizonte").collect():
        LOG.warning("forecast of %s, %d weeks ahead: mean absolute error %.2f", row.evento, row.horizonte, row.error)
    return forecasts


OUTBREAK_SIGNALS_SQL = f"""
WITH c AS (SELECT {plain_text_sql('departamento')} AS d, evento, ({ymd('fecha_inicio_sintomas')} - DATE '1970-01-04' + 70000) // 7 - 10000 AS w
           FROM case_store WHERE estado = 'confirmado' AND evento IS NOT NULL),
     n AS (SELECT d, evento, w, count(*) AS n FROM c WHERE w IS NOT NULL GROUP BY ALL),
     b AS (SELECT d, evento, w, n, k, o FROM n, range(1, 6) a(k), range(-1, 2) s(o) WHERE w BETWEEN 2817 AND 2868),
     e AS (SELECT b.d, b.evento, b.w, any_value(b.n) AS n, avg(coalesce(p.n, 0)) AS m, stddev_samp(coalesce(p.n, 0)) AS s
           FROM b LEFT JOIN n p ON p.d IS NOT DISTINCT FROM b.d AND p.evento = b.evento AND p.w = b.w - 52 * k - o GROUP BY b.d, b.evento, b.w),
     a AS (SELECT *, n >= 3 AND n > m + 1.96 * s AS alarma FROM e)
SELECT d AS departamento, evento, DATE '1970-01-04' + CAST(w * 7 AS INTEGER) AS semana, n AS casos, m AS esperado, m + 1.96 * s AS limite, alarma,
       CASE WHEN alarma THEN (SELECT min(g) FROM range(1, 54) r(g) WHERE NOT EXISTS (
           SELECT 1 FROM a x WHERE x.alarma AND x.d IS NOT DISTINCT FROM a.d AND x.evento = a.evento AND x.w = a.w - g)) ELSE 0 END AS racha
FROM a"""

INCIDENCE_RATE_SQL = f"""
WITH c AS (SELECT {plain_text_sql('departamento')} AS d, evento, AE, SE, count(*) AS casos FROM case_store
           WHERE estado = 'confirmado' AND evento IS NOT NULL AND AE IS NOT NULL AND SE IS NOT NULL GROUP BY ALL),
     p AS (SELECT {plain_text_sql('departamento')} AS d, anio, max(poblacion) AS poblacion FROM population GROUP BY ALL HAVING max(poblacion) > 0)
SELECT c.d AS departamento, evento, AE, SE, casos, poblacion, 100000.0::DOUBLE * casos / poblacion AS tasa
FROM c LEFT JOIN p ON c.d = p.d AND c.AE = p.anio"""

NOWCAST_REPORTS_SQL = f"""
WITH r AS (SELECT DISTINCT notification_id, evento, {ymd('fecha_inicio_sintomas')} AS onset, CAST(timestamp AS DATE) AS made FROM notif_store),
     t AS (SELECT evento, w, made_w - w AS delay FROM (
               SELECT evento, (onset - DATE '1970-01-04' + 70000) // 7 - 10000 AS w, (made - DATE '1970-01-04' + 70000) // 7 - 10000 AS made_w
               FROM r WHERE made <= DATE '2024-08-31' AND onset IS NOT NULL) WHERE made_w - w BETWEEN 0 AND 12),
     today AS (SELECT (DATE '2024-08-31' - DATE '1970-01-04') // 7 AS last),
     f AS (SELECT evento, d, CASE WHEN count(*) FILTER (delay < d) = 0 THEN 1
                                  ELSE count(*) FILTER (delay <= d)::DOUBLE / count(*) FILTER (delay < d) END AS factor
           FROM t, today, range(1, 13) s(d) WHERE w + d <= last GROUP BY evento, d)
SELECT e.evento, DATE '1970-01-04' + CAST((last - k) * 7 AS INTEGER) AS semana, seen AS notificados,
       seen * coalesce((SELECT product(factor) FROM f WHERE f.evento = e.evento AND d > k), 1) AS estimados
FROM (SELECT evento, k, last, (SELECT count(*) FROM t WHERE t.evento = v.evento AND w = last - k) AS seen
      FROM (SELECT DISTINCT evento FROM t) v, today, range(0, 12) s(k)) e"""

IDENTIFY_PEOPLE_SQL = f"""
WITH raw AS (SELECT DISTINCT notification_id, {clean_id('cedula')} AS c, {plain_text_sql('nombre')} AS n, {plain_text_sql('apellido')} AS a,
                    {ymd('fecha_nacimiento')} AS b FROM notif_store),
     dig AS (SELECT *, CASE WHEN length(c::VARCHAR) = 8 THEN
                 list_sum([substr(c::VARCHAR, i, 1)::INTEGER * [4, 5, 6, 7, 8, 9, 2][i] FOR i IN range(1, 8)]) END AS s FROM raw),
     v AS (SELECT notification_id, n, a, b, CASE WHEN c <> 11111111 AND s IS NOT NULL AND (10 - s % 10) % 10 = c % 10 THEN c END AS own FROM dig),
     o AS (SELECT n, a, b, min(own) AS owner FROM v WHERE own IS NOT NULL AND n IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
           GROUP BY n, a, b HAVING count(DISTINCT own) = 1),
     p AS (SELECT v.*, coalesce(own, owner) AS cedula_id,
                  CASE WHEN own IS NOT NULL THEN 'id' WHEN owner IS NOT NULL THEN 'nombre'
                       WHEN v.n IS NOT NULL AND v.a IS NOT NULL AND v.b IS NOT NULL THEN 'grupo' ELSE 'ninguno' END AS via
           FROM v LEFT JOIN o ON v.n = o.n AND v.a = o.a AND v.b = o.b)
SELECT notification_id, via, cedula_id,
       CASE via WHEN 'ninguno' THEN notification_id
                WHEN 'grupo' THEN min(notification_id) OVER (PARTITION BY via, n, a, b)
                ELSE min(notification_id) OVER (PARTITION BY cedula_id) END AS persona
FROM p"""
