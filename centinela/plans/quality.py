"""Jobs: quality profiles, ID audit, disease names across stores, providers, case search, lab cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from centinela.operators import enrich, quality
from centinela.plans.duck import clean_id, epi_week, epi_year, hash64, norm_text, ymd
from centinela.schemas import SHARED_FIELDS, union_disease_fields
from centinela.sources.tables import load

NAME_PATTERN = "gonz"
COHORT_SIZE = 80
SEED = 42
# A report made more than this many days after onset counts as late.
LATE_DAYS = 7


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(load(spark, root, "notif_store"))


def count_by_event(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_by_event(load(spark, root, "notif_store"))


def notification_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_counts(load(spark, root, "notif_store"))


def provider_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and timeliness counts of the store per care provider."""
    return quality.provider_quality(load(spark, root, "notif_store"), LATE_DAYS)


def audit_person_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_ids(load(spark, root, "notif_store"))


def lab_disease_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.lab_disease_names(load(spark, root, "lab_results"), load(spark, root, "notif_store"))


def shared_person_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.shared_person_ids(load(spark, root, "notif_store"), load(spark, root, "lab_results"))


def provider_kind_by_substring(spark: SparkSession, root: str) -> DataFrame:
    return quality.provider_kinds(load(spark, root, "notif_store"))


def search_cases_by_name(spark: SparkSession, root: str, pattern: str = NAME_PATTERN) -> DataFrame:
    """Cases whose nombre or apellido contains a match of `pattern`, letter case ignored (no accent folding)."""
    rx = f"(?iu){pattern}"
    cases = load(spark, root, "case_store")
    hit = F.coalesce(F.col("nombre").rlike(rx), F.lit(False)) | F.coalesce(F.col("apellido").rlike(rx), F.lit(False))
    return cases.where(hit).select("case_id", "nombre", "apellido")


def sample_cohort(spark: SparkSession, root: str) -> DataFrame:
    return enrich.sample_cohort(load(spark, root, "lab_results"), COHORT_SIZE, SEED)


def notification_delay(spark: SparkSession, root: str) -> DataFrame:
    """Reporting delay (onset to report, in days) per disease and epidemiological week of onset."""
    return quality.reporting_delay(load(spark, root, "notif_store"))


def severity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hospitalisation and intensive-care counts per disease and onset year."""
    return quality.severity_profile(load(spark, root, "notif_store"))


def symptom_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of reports with each symptom, per disease."""
    return quality.symptom_profile(load(spark, root, "notif_store"))


def age_sex_profile(spark: SparkSession, root: str) -> DataFrame:
    """Reports per disease, onset year, age band and sex."""
    return quality.age_sex_profile(load(spark, root, "notif_store"))


def _store_columns() -> list[tuple[str, T.DataType]]:
    return ([("notification_id", T.LongType()), ("topic", T.StringType())] + SHARED_FIELDS
            + union_disease_fields() + [("timestamp", T.TimestampNTZType())])


def _missing_sql(name: str, dtype: T.DataType) -> str:
    cond = f"{name} IS NULL OR (lower(CAST({name} AS VARCHAR)) = 'nan')" if isinstance(dtype, T.DoubleType) else f"{name} IS NULL"
    return f"SELECT '{name}' AS column, count(*) FILTER (WHERE {cond}) AS n_missing, count(*) AS n_rows FROM notif_store"


NULL_PROFILE_SQL = "\nUNION ALL ".join(_missing_sql(n, t) for n, t in _store_columns())

COUNT_BY_EVENT_SQL = """SELECT evento, count(*) AS n FROM (SELECT DISTINCT notification_id, evento FROM notif_store)
GROUP BY evento"""

NOTIFICATION_QUALITY_COUNTS_SQL = f"""WITH d AS (SELECT DISTINCT notification_id, cedula, fecha_inicio_sintomas,
                                      latitud, longitud FROM notif_store)
SELECT (SELECT count(*) FROM notif_store) AS total_rows, count(*) AS notifications,
       count(*) FILTER (WHERE {clean_id('cedula')} IS NULL) AS no_id,
       count(*) FILTER (WHERE {ymd('fecha_inicio_sintomas')} IS NULL) AS no_onset,
       count(*) FILTER (WHERE latitud IS NULL OR longitud IS NULL OR (lower(CAST(latitud AS VARCHAR)) = 'nan') OR (lower(CAST(longitud AS VARCHAR)) = 'nan')
                        OR (latitud = 0 AND longitud = 0)) AS no_coordinates,
       count(*) FILTER (WHERE cedula = '1.111.111-1') AS placeholder
FROM d"""

PROVIDER_QUALITY_SQL = f"""WITH d AS (SELECT DISTINCT notification_id, prestador, cedula, fecha_inicio_sintomas,
                                      latitud, longitud, timestamp FROM notif_store)
SELECT prestador, count(*) AS notifications,
       count(*) FILTER (WHERE {clean_id('cedula')} IS NULL) AS no_id,
       count(*) FILTER (WHERE {ymd('fecha_inicio_sintomas')} IS NULL) AS no_onset,
       count(*) FILTER (WHERE latitud IS NULL OR longitud IS NULL OR (lower(CAST(latitud AS VARCHAR)) = 'nan') OR (lower(CAST(longitud AS VARCHAR)) = 'nan')
                        OR (latitud = 0 AND longitud = 0)) AS no_coordinates,
       count(*) FILTER (WHERE cedula = '1.111.111-1') AS placeholder,
       count(*) FILTER (WHERE CAST(timestamp AS DATE) - {ymd('fecha_inicio_sintomas')} > {LATE_DAYS}) AS late
FROM d GROUP BY prestador"""

_DIGITS = "CAST(cid AS VARCHAR)"
_WEIGHTED = " + ".join(f"CAST(substr({_DIGITS}, {i + 1}, 1) AS INTEGER) * {w}"
                       for i, w in enumerate((4, 5, 6, 7, 8, 9, 2)))

AUDIT_PERSON_IDS_SQL = f"""WITH d AS (SELECT DISTINCT notification_id, cedula, departamento FROM notif_store),
    c AS (SELECT {norm_text('departamento')} AS departamento, {clean_id('cedula')} AS cid FROM d)
SELECT departamento,
       CASE WHEN cid IS NULL OR length({_DIGITS}) <> 8 THEN 'malformed'
            WHEN CAST(substr({_DIGITS}, 8, 1) AS INTEGER) = (10 - ({_WEIGHTED}) % 10) % 10 THEN 'valid'
            ELSE 'wrong_digit' END AS verdict,
       count(*) AS n
FROM c GROUP BY ALL"""

LAB_DISEASE_NAMES_SQL = """WITH k AS (SELECT DISTINCT lower(evento) AS e FROM notif_store)
SELECT evento, count(*) AS lab_rows, lower(trim(evento)) AS normalized,
       coalesce(lower(trim(evento)) IN (SELECT e FROM k WHERE e IS NOT NULL), false) AS known
FROM lab_results GROUP BY evento"""

SHARED_PERSON_IDS_SQL = f"""SELECT {clean_id('cedula')} AS cedula_id FROM notif_store WHERE {clean_id('cedula')} IS NOT NULL
INTERSECT SELECT {clean_id('cedula')} FROM lab_results WHERE {clean_id('cedula')} IS NOT NULL"""

PROVIDER_KIND_BY_SUBSTRING_SQL = """WITH d AS (SELECT DISTINCT notification_id, prestador FROM notif_store
                                       WHERE prestador IS NOT NULL)
SELECT prestador,
       CASE WHEN contains(lower(prestador), 'hospital') THEN 'hospital'
            WHEN contains(lower(prestador), 'sanatorio') THEN 'sanatorio'
            WHEN contains(lower(prestador), 'mutualista') THEN 'mutualista'
            WHEN contains(lower(prestador), 'policlínica') THEN 'policlínica'
            WHEN contains(lower(prestador), 'centro médico') THEN 'centro médico' ELSE 'otro' END AS tipo,
       count(*) AS n
FROM d GROUP BY prestador"""

SEARCH_CASES_BY_NAME_SQL = f"""SELECT case_id, nombre, apellido FROM case_store
WHERE coalesce(regexp_matches(nombre, '{NAME_PATTERN}', 'i'), false)
   OR coalesce(regexp_matches(apellido, '{NAME_PATTERN}', 'i'), false)"""

SAMPLE_COHORT_SQL = f"""WITH l AS (SELECT *, {clean_id('cedula')} AS cedula_id FROM lab_results),
    p AS (SELECT DISTINCT cedula_id FROM l WHERE cedula_id IS NOT NULL),
    c AS (SELECT cedula_id FROM p ORDER BY {hash64(SEED, 'cedula_id')}, cedula_id LIMIT {COHORT_SIZE})
SELECT l.cedula_id, cedula, nombre, apellido, evento, fecha_muestra, estado, test, resultado
FROM l JOIN c USING (cedula_id)"""

NOTIFICATION_DELAY_SQL = f"""WITH d AS (SELECT DISTINCT notification_id, evento, fecha_inicio_sintomas, timestamp FROM notif_store),
    o AS (SELECT evento, {ymd('fecha_inicio_sintomas')} AS onset, timestamp FROM d),
    x AS (SELECT evento, onset, CAST(CAST(timestamp AS DATE) - onset AS INTEGER) AS delay FROM o
          WHERE onset IS NOT NULL AND timestamp IS NOT NULL)
SELECT evento, {epi_year('onset')} AS AE, {epi_week('onset')} AS SE, count(*) AS n, avg(delay) AS mean_days,
       quantile_cont(delay, 0.5) AS median_days, quantile_cont(delay, 0.9) AS p90_days, max(delay) AS max_days
FROM x GROUP BY ALL"""

SEVERITY_PROFILE_SQL = f"""WITH d AS (SELECT DISTINCT notification_id, evento, fecha_inicio_sintomas, internado, tipo_internado
                    FROM notif_store),
    o AS (SELECT *, {ymd('fecha_inicio_sintomas')} AS onset FROM d)
SELECT evento, {epi_year('onset')} AS AE, count(*) AS n,
       count(*) FILTER (WHERE upper(trim(internado)) = 'SI') AS hospitalised,
       count(*) FILTER (WHERE upper(trim(internado)) = 'SI' AND upper(trim(tipo_internado)) = 'CTI') AS intensive_care,
       count(*) FILTER (WHERE upper(trim(internado)) = 'SI') / count(*) AS hospitalised_share
FROM o GROUP BY ALL"""


def _symptom_sql(flag: str) -> str:
    return (f"SELECT evento, '{flag}' AS symptom, count(upper(trim({flag}))) AS n_reported, "
            f"count(*) FILTER (WHERE upper(trim({flag})) = 'S') AS n_yes FROM d GROUP BY evento")


SYMPTOM_PROFILE_SQL = f"""WITH d AS (SELECT DISTINCT notification_id, evento, {', '.join(quality.SYMPTOM_FLAGS)} FROM notif_store),
    l AS ({' UNION ALL '.join(_symptom_sql(f) for f in quality.SYMPTOM_FLAGS)})
SELECT evento, symptom, n_reported, n_yes, n_yes / n_reported AS share_yes FROM l WHERE n_reported > 0"""


def _ymd_number(d: str) -> str:
    return f"(year({d}) * 10000 + month({d}) * 100 + day({d}))"


def _plausible(age: str) -> str:
    return f"CASE WHEN {age} BETWEEN {quality.AGE_BANDS[0][1]} AND {quality.AGE_BANDS[-1][2]} THEN {age} END"


_BAND_CASE = ("CASE " + " ".join(f"WHEN age BETWEEN {lo} AND {hi} THEN '{label}'" for label, lo, hi in quality.AGE_BANDS)
              + f" ELSE '{quality.UNKNOWN}' END")

AGE_SEX_PROFILE_SQL = f"""WITH d AS (SELECT DISTINCT notification_id, evento, fecha_inicio_sintomas, fecha_nacimiento, edad, sexo
                    FROM notif_store),
    o AS (SELECT *, {ymd('fecha_inicio_sintomas')} AS onset, {ymd('fecha_nacimiento')} AS birth FROM d),
    a AS (SELECT *, CAST(floor(({_ymd_number('onset')} - {_ymd_number('birth')}) / 10000.0) AS INTEGER) AS computed FROM o),
    b AS (SELECT *, coalesce({_plausible('computed')}, {_plausible('edad')}) AS age FROM a)
SELECT evento, {epi_year('onset')} AS AE, {_BAND_CASE} AS age_group,
       CASE WHEN upper(trim(sexo)) IN ('M', 'F') THEN upper(trim(sexo)) ELSE '{quality.UNKNOWN}' END AS sexo,
       count(*) AS n
FROM b GROUP BY ALL"""
