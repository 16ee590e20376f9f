"""Jobs: lab reconciliation, worklist, alerts and the new case snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from centinela.operators import alerts as alert_ops
from centinela.operators import cases as case_ops
from centinela.operators import labs as lab_ops
from centinela.operators import samples as sample_ops
from centinela.plans.cases import CASE_WINDOW_DAYS, OPEN_CASES_INCREMENTAL_SQL
from centinela.plans.duck import OPEN_LIST, clean_id, epi_week, epi_year, plain_text, ymd
from centinela.schemas import NOTIFIED, SHARED_FIELDS
from centinela.session import fresh_path
from centinela.sources.tables import append_new, load, write_snapshot

# Alert time used by the jobs when none is given.
DEFAULT_AS_OF = "2024-09-30 00:00:00"
BACKLOG_DAY = dt.date(2024, 8, 31)

# A case can nest a very long lab history: Parquet pages and row groups are measured after a few rows, not a hundred.
LONG_ROWS = {"parquet.page.size.row.check.min": "4", "parquet.block.size.row.check.min": "4"}


def opened_rows(new_cases: DataFrame, notifs: DataFrame, like: DataFrame) -> DataFrame:
    """New cases with the columns of the case table `like`, filled from the reports that opened them."""
    payload = notifs.select("notification_id", *[n for n, _ in SHARED_FIELDS], "timestamp").dropDuplicates(["notification_id"])
    return new_cases.select(F.col("case_id").alias("notification_id"), "AE", "SE").join(payload, "notification_id").select(
        F.col("notification_id").alias("case_id"), *[n for n, _ in SHARED_FIELDS], "timestamp", F.lit(NOTIFIED).alias("estado"), "AE", "SE",
        F.lit(None).cast(like.schema["resultados_laboratorio"].dataType).alias("resultados_laboratorio")).select(*like.columns)


def case_snapshot(case_store: DataFrame, reconciled: DataFrame, lab: DataFrame, match: str = lab_ops.BY_PERSON_AND_DISEASE,
                  new_cases: DataFrame | None = None, notifs: DataFrame | None = None) -> DataFrame:
    """Cases with reconciled status and, for open cases with matched lab rows, their nested labs.

    New cases carry the opening notification's shared fields and payload
    time, estado 'notificado', AE, SE and no lab rows. Other fields are
    kept as stored. The lab rows are nested after all joins, in the tasks
    that write the snapshot.
    """
    status = reconciled.select("case_id", F.col("estado").alias("_estado"))
    updated = lab_ops.with_lab_groups(case_store.join(status, "case_id", "left"), lab, match)
    out = updated.select(*[
        (F.coalesce(F.col("_estado"), F.col("estado")).alias("estado") if c == "estado" else
         F.when(F.col("_labs").isNotNull(), lab_ops.nested_labs()).otherwise(F.col(c)).alias(c) if c == "resultados_laboratorio" else
         F.col(c)) for c in case_store.columns])
    if new_cases is not None and notifs is not None:
        out = out.unionByName(opened_rows(new_cases, notifs, case_store))
    return out


def _reconcile_job(spark: SparkSession, root: str, match: str) -> DataFrame:
    cases, lab = load(spark, root, "case_store"), load(spark, root, "lab_results")
    reconciled = lab_ops.reconcile(cases, lab, match)
    summary_path = write_snapshot(reconciled.select("case_id", "estado_anterior", "estado", "n_lab"),
                                  fresh_path(spark, "reconciled"))
    summary = spark.read.parquet(summary_path)
    write_snapshot(case_snapshot(cases, summary, lab, match), fresh_path(spark, "case_snapshot"), options=LONG_ROWS)
    return summary


def reconcile_lab_results(spark: SparkSession, root: str) -> DataFrame:
    """Status of every case after reconciliation on (person, disease); writes a new case snapshot."""
    return _reconcile_job(spark, root, lab_ops.BY_PERSON_AND_DISEASE)


def reconcile_lab_results_by_person(spark: SparkSession, root: str) -> DataFrame:
    """As reconcile_lab_results, matching on the person only."""
    return _reconcile_job(spark, root, lab_ops.BY_PERSON)


def open_case_worklist(spark: SparkSession, root: str) -> DataFrame:
    wl = lab_ops.worklist(load(spark, root, "case_store"), load(spark, root, "lab_results"))
    return wl.select("case_id", "estado", "labs")


def flatten_case_lab_results(spark: SparkSession, root: str) -> DataFrame:
    return lab_ops.flatten_case_labs(load(spark, root, "case_store"))


def missing_sample_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.missing_sample_alerts(load(spark, root, "case_store"), load(spark, root, "lab_results"),
                                           DEFAULT_AS_OF)


def lab_result_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.lab_result_alerts(load(spark, root, "case_store"), load(spark, root, "lab_results"),
                                       DEFAULT_AS_OF)


def confirmed_case_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.confirmed_case_alerts(load(spark, root, "case_store"), DEFAULT_AS_OF)


def lab_alerts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """All reconciliation alerts appended to the alert table at `table`; keys already there are skipped.

    Without `table`, a new alert table is started.
    """
    alerts = alert_ops.lab_alerts(load(spark, root, "case_store"), load(spark, root, "lab_results"), DEFAULT_AS_OF)
    table = table or fresh_path(spark, "alerts")
    append_new(spark, alerts, table, alert_ops.ALERT_KEY)
    return spark.read.parquet(table)


def apply_case_updates(spark: SparkSession, root: str) -> DataFrame:
    """New case snapshot: reconciled states and labs on stored cases, plus newly opened cases."""
    cases, lab, notifs = load(spark, root, "case_store"), load(spark, root, "lab_results"), load(spark, root, "notif_store")
    reconciled = lab_ops.reconcile(cases, lab)
    new_cases = case_ops.open_cases(notifs, case_ops.case_keys(cases), CASE_WINDOW_DAYS)
    snapshot = case_snapshot(cases, reconciled, lab, new_cases=new_cases, notifs=notifs)
    labs = F.col("resultados_laboratorio")
    # Stored with the cases, so that nobody has to read the long arrays for their length.
    counted = snapshot.withColumn("n_labs", F.when(labs.isNotNull(), F.size(labs)).cast("int"))
    path = write_snapshot(counted, fresh_path(spark, "case_snapshot"), options=LONG_ROWS)
    return spark.read.parquet(path).select("case_id", "estado", "AE", "SE", "n_labs")


def lab_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Days from sample to finished result per laboratory, disease and test, flagging slow laboratories."""
    return lab_ops.turnaround(load(spark, root, "lab_samples"))


def lab_policy_comparison(spark: SparkSession, root: str) -> DataFrame:
    """What five reconciliation policies would make of the open cases: statuses and alerts, before one is chosen."""
    return lab_ops.compare_policies(load(spark, root, "case_store"), load(spark, root, "lab_results"))


def samples_to_cases(spark: SparkSession, root: str) -> DataFrame:
    """The illness each sample was taken for, so that an old test can't settle a new case of the same person."""
    return sample_ops.samples_to_cases(load(spark, root, "lab_samples"), load(spark, root, "case_store"))


def lab_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Samples waiting for a result at each week's end per laboratory, to see where tests pile up or get lost."""
    return sample_ops.backlog(load(spark, root, "lab_samples"), BACKLOG_DAY)


SAMPLES_TO_CASES_SQL = f"""
WITH s AS (SELECT DISTINCT sample_id, nullif({clean_id('cedula')}, 11111111) AS p, lower(trim(evento)) AS e, fecha_muestra AS f FROM lab_samples),
     c AS (SELECT case_id, {clean_id('cedula')} AS p, lower(trim(evento)) AS e, {ymd('fecha_inicio_sintomas')} AS o FROM case_store),
     m AS (SELECT sample_id, s.p, f, case_id, f - o AS dias,
                  row_number() OVER (PARTITION BY sample_id ORDER BY abs(f - o), o, case_id) AS r
           FROM s LEFT JOIN c ON s.p = c.p AND s.e = c.e AND abs(f - o) <= 30)
SELECT sample_id, case_id, CAST(dias AS INTEGER) AS dias,
       CASE WHEN case_id IS NOT NULL THEN NULL WHEN p IS NULL THEN 'sin_id' WHEN f IS NULL THEN 'sin_fecha' ELSE 'sin_caso' END AS motivo
FROM m WHERE r = 1"""

LAB_BACKLOG_SQL = f"""
WITH s AS (SELECT DISTINCT sample_id, {plain_text('laboratorio')} AS laboratorio, lower(trim(estado)) AS estado, fecha_muestra, fecha_resultado FROM lab_samples),
     t AS (SELECT CAST(unnest(generate_series((SELECT min(fecha_muestra) FROM s), DATE '2024-08-31', INTERVAL 1 DAY)) AS DATE) AS sabado)
SELECT laboratorio, sabado, count(*) AS pendientes, avg(sabado - fecha_muestra) AS espera_media,
       CAST(max(sabado - fecha_muestra) AS INTEGER) AS espera_maxima
FROM t JOIN s ON fecha_muestra <= sabado AND (fecha_resultado > sabado OR fecha_resultado IS NULL AND estado IS DISTINCT FROM 'finalizado')
WHERE dayofweek(sabado) = 6 GROUP BY laboratorio, sabado"""

LAB_TURNAROUND_SQL = f"""
WITH s AS (SELECT DISTINCT sample_id, {plain_text('laboratorio')} AS laboratorio, {plain_text('evento')} AS evento, {plain_text('test')} AS test,
                  fecha_resultado - fecha_muestra AS dias FROM lab_samples
           WHERE lower(trim(estado)) = 'finalizado' AND fecha_resultado >= fecha_muestra),
     u AS (SELECT evento, test, quantile_cont(dias, 0.5) AS usual FROM s GROUP BY evento, test)
SELECT laboratorio, s.evento, s.test, count(*) AS n, avg(dias) AS media, quantile_cont(dias, 0.5) AS mediana, quantile_cont(dias, 0.9) AS p90,
       CAST(max(dias) AS INTEGER) AS maximo, quantile_cont(dias, 0.5) > 1.5 * any_value(usual) AS lento
FROM s JOIN u ON s.evento IS NOT DISTINCT FROM u.evento AND s.test IS NOT DISTINCT FROM u.test GROUP BY laboratorio, s.evento, s.test"""


def _lab_ctes(by_person: bool) -> str:
    key = "cedula_id" if by_person else "cedula_id, ek"
    join = "USING (cedula_id)" if by_person else "USING (cedula_id, ek)"
    order_asc = ("fecha_muestra NULLS FIRST, evento NULLS FIRST, estado NULLS FIRST, test NULLS FIRST, "
                 "resultado NULLS FIRST") if by_person else \
        "fecha_muestra NULLS FIRST, estado NULLS FIRST, test NULLS FIRST, resultado NULLS FIRST"
    order_desc = ("fecha_muestra DESC NULLS LAST, evento DESC NULLS LAST, estado DESC NULLS LAST, test DESC NULLS LAST, "
                  "resultado DESC NULLS LAST") if by_person else \
        "fecha_muestra DESC NULLS LAST, estado DESC NULLS LAST, test DESC NULLS LAST, resultado DESC NULLS LAST"
    return f"""
    c AS (SELECT *, {clean_id('cedula')} AS cedula_id, lower(evento) AS ek FROM case_store),
    l AS (SELECT *, {clean_id('cedula')} AS cedula_id, lower(trim(evento)) AS ek, lower(trim(resultado)) AS rk,
                 coalesce(lower(trim(estado)) = 'finalizado'
                          AND lower(trim(resultado)) IN ('positivo', 'negativo', 'indeterminado'), false) AS deciding
          FROM lab_results),
    lk AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_asc}) AS lab_seq
           FROM l WHERE cedula_id IS NOT NULL),
    last AS (SELECT {key}, rk AS last_result FROM (
               SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_desc}) AS rr
               FROM lk WHERE deciding) WHERE rr = 1),
    cnt AS (SELECT {key}, count(*) AS n_lab FROM lk GROUP BY ALL),
    rec AS (SELECT c.*, c.estado AS estado_anterior,
                   CASE WHEN c.estado IN {OPEN_LIST} AND coalesce(cnt.n_lab, 0) > 0 THEN
                        CASE last.last_result WHEN 'positivo' THEN 'confirmado' WHEN 'negativo' THEN 'descartado'
                             ELSE 'seguimiento' END
                        ELSE c.estado END AS new_estado,
                   coalesce(cnt.n_lab, 0) AS n_labs_matched
            FROM c LEFT JOIN cnt {join} LEFT JOIN last {join}),
    wl AS (SELECT {key}, list(struct_pack(fecha_muestra := fecha_muestra, estado := estado, test := test,
                                          resultado := resultado) ORDER BY {order_asc}) AS labs
           FROM lk GROUP BY ALL)"""


RECONCILE_LAB_RESULTS_SQL = f"""WITH {_lab_ctes(False)}
SELECT case_id, estado_anterior, new_estado AS estado, n_labs_matched AS n_lab FROM rec"""

RECONCILE_LAB_RESULTS_BY_PERSON_SQL = f"""WITH {_lab_ctes(True)}
SELECT case_id, estado_anterior, new_estado AS estado, n_labs_matched AS n_lab FROM rec"""

OPEN_CASE_WORKLIST_SQL = f"""WITH {_lab_ctes(False)}
SELECT c.case_id, c.estado, coalesce(wl.labs, []) AS labs
FROM c LEFT JOIN wl USING (cedula_id, ek) WHERE c.estado IN {OPEN_LIST}"""

FLATTEN_CASE_LAB_RESULTS_SQL = """WITH e AS (
    SELECT case_id, generate_subscripts(resultados_laboratorio, 1) AS pos, unnest(resultados_laboratorio) AS r
    FROM case_store)
SELECT case_id, CAST(pos AS INTEGER) AS pos, r.fecha_muestra, r.estado, r.test, r.resultado FROM e"""

MISSING_SAMPLE_ALERTS_SQL = f"""WITH {_lab_ctes(False)}
SELECT case_id, 'no tiene muestra en laboratorio' AS alarma, TIMESTAMP '{DEFAULT_AS_OF}' AS fecha,
       cedula, evento, departamento, prestador
FROM c WHERE estado IN {OPEN_LIST}
  AND NOT EXISTS (SELECT 1 FROM lk WHERE lk.cedula_id = c.cedula_id AND lk.ek = c.ek)"""

LAB_RESULT_ALERTS_SQL = f"""WITH {_lab_ctes(False)}
SELECT c.case_id, CAST(lk.lab_seq AS INTEGER) AS lab_seq,
       CASE lk.rk WHEN 'positivo' THEN 'investigacion de campo' ELSE 'se solicita segunda muestra' END AS alarma,
       lk.rk AS resultado, lk.fecha_muestra, TIMESTAMP '{DEFAULT_AS_OF}' AS fecha
FROM c JOIN lk USING (cedula_id, ek)
WHERE c.estado IN {OPEN_LIST} AND lk.deciding AND lk.rk IN ('positivo', 'indeterminado')"""

CONFIRMED_CASE_ALERTS_SQL = f"""SELECT case_id, 'investigacion de campo' AS alarma, TIMESTAMP '{DEFAULT_AS_OF}' AS fecha,
       cedula, nombre, apellido, departamento, evento, prestador, fecha_inicio_sintomas
FROM case_store WHERE estado = 'confirmado'"""

LAB_ALERTS_SQL = f"""WITH {_lab_ctes(False)}
SELECT case_id, 'sin_muestra' AS rule, 0 AS lab_seq, 'no tiene muestra en laboratorio' AS alarma,
       TIMESTAMP '{DEFAULT_AS_OF}' AS fecha, cedula, nombre, apellido, departamento, evento, prestador,
       fecha_inicio_sintomas
FROM c WHERE estado IN {OPEN_LIST}
  AND NOT EXISTS (SELECT 1 FROM lk WHERE lk.cedula_id = c.cedula_id AND lk.ek = c.ek)
UNION ALL
SELECT c.case_id, lk.rk, CAST(lk.lab_seq AS INTEGER),
       CASE lk.rk WHEN 'positivo' THEN 'investigacion de campo' ELSE 'se solicita segunda muestra' END,
       TIMESTAMP '{DEFAULT_AS_OF}', c.cedula, c.nombre, c.apellido, c.departamento, c.evento, c.prestador,
       c.fecha_inicio_sintomas
FROM c JOIN lk USING (cedula_id, ek)
WHERE c.estado IN {OPEN_LIST} AND lk.deciding AND lk.rk IN ('positivo', 'indeterminado')
UNION ALL
SELECT case_id, 'confirmado', 0, 'investigacion de campo', TIMESTAMP '{DEFAULT_AS_OF}', cedula, nombre, apellido,
       departamento, evento, prestador, fecha_inicio_sintomas
FROM rec WHERE new_estado = 'confirmado'"""

_INCREMENTAL_BODY = OPEN_CASES_INCREMENTAL_SQL[len("WITH RECURSIVE "):]
_INCREMENTAL_CTES, _INCREMENTAL_SELECT = _INCREMENTAL_BODY.rsplit("\nSELECT ", 1)

APPLY_CASE_UPDATES_SQL = f"""WITH RECURSIVE {_INCREMENTAL_CTES},
    newc AS (SELECT {_INCREMENTAL_SELECT}),{_lab_ctes(False)}
SELECT rec.case_id, rec.new_estado AS estado, rec.AE, rec.SE,
       CAST(CASE WHEN rec.estado IN {OPEN_LIST} AND rec.n_labs_matched > 0 THEN len(wl.labs)
                 ELSE len(rec.resultados_laboratorio) END AS INTEGER) AS n_labs
FROM rec LEFT JOIN wl USING (cedula_id, ek)
UNION ALL
SELECT case_id, estado, AE, SE, CAST(NULL AS INTEGER) FROM newc"""


def lab_positivity(spark: SparkSession, root: str) -> DataFrame:
    """Test positivity per disease, epidemiological week of sampling and test."""
    return lab_ops.test_positivity(load(spark, root, "lab_results"))


LAB_POSITIVITY_SQL = f"""WITH l AS (SELECT lower(trim(evento)) AS evento, fecha_muestra, test, lower(trim(resultado)) AS r,
                  lower(trim(estado)) = 'finalizado'
                  AND lower(trim(resultado)) IN ('positivo', 'negativo', 'indeterminado') AS decided
           FROM lab_results)
SELECT evento, {epi_year('fecha_muestra')} AS AE, {epi_week('fecha_muestra')} AS SE, test, count(*) AS samples,
       count(*) FILTER (WHERE decided) AS finished, count(*) FILTER (WHERE decided AND r = 'positivo') AS positive,
       count(*) FILTER (WHERE decided AND r = 'negativo') AS negative,
       count(*) FILTER (WHERE decided AND r = 'indeterminado') AS indeterminate,
       CASE WHEN count(*) FILTER (WHERE decided) > 0
            THEN count(*) FILTER (WHERE decided AND r = 'positivo') / count(*) FILTER (WHERE decided) END AS positivity
FROM l GROUP BY ALL"""
