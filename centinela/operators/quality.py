"""Data-quality profiles of the notification store and the lab database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from centinela.functions.dates import age_years, epi_week, epi_year, parse_ymd
from centinela.functions.ids import PLACEHOLDER_ID, clean_id, id_verdict
from centinela.functions.text import normalize_text
from centinela.operators.notifications import one_per_notification


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column, in one scan."""
    def is_missing(f: T.StructField):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    aggs = [F.count_if(is_missing(f)).alias(f"m{i}") for i, f in enumerate(df.schema.fields)]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("n_missing"))
                      for i, f in enumerate(df.schema.fields)])
    return wide.select(F.explode(pairs).alias("p"), "n_rows").select("p.column", "p.n_missing", "n_rows")


def count_by_event(notifs: DataFrame) -> DataFrame:
    return one_per_notification(notifs, ["evento"]).groupBy("evento").agg(F.count(F.lit(1)).alias("n"))


QUALITY_FLAGS = ["no_id", "no_onset", "no_coordinates", "placeholder"]


def report_flags(notifs: DataFrame, by: list[str] | None = None, late_days: int | None = None) -> DataFrame:
    """One row per report: `by` columns, the quality flags, `copies` (stored rows) and, with
    `late_days`, `late` (report date more than `late_days` days after a parsed onset)."""
    lat, lon = F.col("latitud"), F.col("longitud")
    no_coords = (lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon) | ((lat == 0) & (lon == 0)))
    flags = [clean_id("cedula").isNull().alias("no_id"),
             parse_ymd("fecha_inicio_sintomas").isNull().alias("no_onset"), no_coords.alias("no_coordinates"),
             F.coalesce(F.col("cedula") == PLACEHOLDER_ID, F.lit(False)).alias("placeholder")]
    if late_days is not None:
        delay = F.datediff(F.to_date("timestamp"), parse_ymd("fecha_inicio_sintomas"))
        flags.append(F.coalesce(delay > late_days, F.lit(False)).alias("late"))
    # Copies of a report are identical rows, so grouping on the id and its flags is one group per report.
    return notifs.groupBy("notification_id", *(by or []), *flags).agg(F.count(F.lit(1)).alias("copies"))


def quality_counts(notifs: DataFrame) -> DataFrame:
    """Rows, distinct reports, and reports lacking a clean ID, an onset or coordinates; placeholder IDs."""
    per = report_flags(notifs)
    return per.agg(F.sum("copies").cast("bigint").alias("total_rows"),
                   F.count(F.lit(1)).alias("notifications"),
                   *[F.count_if(c).alias(c) for c in QUALITY_FLAGS])


def provider_quality(notifs: DataFrame, late_days: int = 7) -> DataFrame:
    """Per care provider (as reported; NULL is its own group): reports, reports lacking a clean ID,
    an onset or coordinates, placeholder IDs, and reports made more than `late_days` days after
    onset, to find the reporting units whose notifications need follow-up."""
    per = report_flags(notifs, ["prestador"], late_days)
    return per.groupBy("prestador").agg(F.count(F.lit(1)).alias("notifications"),
                                        *[F.count_if(c).alias(c) for c in QUALITY_FLAGS + ["late"]])


def audit_ids(notifs: DataFrame, by: str = "departamento") -> DataFrame:
    """Count of valid, malformed and wrong-check-digit IDs per normalised group."""
    base = one_per_notification(notifs, ["cedula", by])
    return base.groupBy(normalize_text(by).alias(by), id_verdict(clean_id("cedula")).alias("verdict")).agg(
        F.count(F.lit(1)).alias("n"))


def lab_disease_names(lab: DataFrame, notifs: DataFrame) -> DataFrame:
    """Each raw lab disease name with its row count, normalised form, and whether the store knows it."""
    known = one_per_notification(notifs, ["evento"]).select(F.lower("evento").alias("normalized")).distinct() \
        .withColumn("known", F.lit(True))
    names = lab.groupBy("evento").agg(F.count(F.lit(1)).alias("lab_rows")).withColumn(
        "normalized", F.lower(F.trim("evento")))
    return names.join(known, "normalized", "left").select(
        "evento", "lab_rows", "normalized", F.coalesce("known", F.lit(False)).alias("known"))


def shared_person_ids(notifs: DataFrame, lab: DataFrame) -> DataFrame:
    a = notifs.select(clean_id("cedula").alias("cedula_id")).where(F.col("cedula_id").isNotNull())
    b = lab.select(clean_id("cedula").alias("cedula_id")).where(F.col("cedula_id").isNotNull())
    return a.intersect(b)


# Kinds of care provider, in priority order: the first one contained in the name wins.
PROVIDER_KINDS = ["hospital", "sanatorio", "mutualista", "policlínica", "centro médico"]


def provider_kinds(notifs: DataFrame, kinds: list[str] = PROVIDER_KINDS, default: str = "otro") -> DataFrame:
    """Distinct providers with their kind and their number of notifications."""
    base = one_per_notification(notifs, ["prestador"]).where(F.col("prestador").isNotNull())
    lowered = F.lower(F.col("prestador"))
    kind = None
    for k in kinds:
        kind = F.when(lowered.contains(k), F.lit(k)) if kind is None else kind.when(lowered.contains(k), F.lit(k))
    kind = kind.otherwise(F.lit(default))
    return base.groupBy("prestador").agg(F.count(F.lit(1)).alias("n")).select("prestador", kind.alias("tipo"), "n")


def reporting_delay(notifs: DataFrame) -> DataFrame:
    """Days from symptom onset to report per disease and onset week: count, mean, median, 90th percentile, max.

    One row per notification first; percentiles are exact (linear interpolation)
    and kept per group as value counts, whose size is bounded by the range of
    delays, not by the number of reports.
    """
    base = one_per_notification(notifs, ["evento", "fecha_inicio_sintomas", "timestamp"])
    onset = parse_ymd("fecha_inicio_sintomas")
    dated = base.select("evento", onset.alias("onset"),
                        F.datediff(F.to_date("timestamp"), onset).alias("delay")).where(F.col("delay").isNotNull())
    return dated.groupBy("evento", epi_year("onset").alias("AE"), epi_week("onset").alias("SE")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean_days"),
        F.percentile("delay", 0.5).alias("median_days"), F.percentile("delay", 0.9).alias("p90_days"),
        F.max("delay").alias("max_days"))


# Symptom flags reported as 'S' (yes) or 'N' (no), in the store's column order.
SYMPTOM_FLAGS = [
    "fiebre", "dolor_abdominal_intenso_continuo", "cefalea", "edemas", "dolor_retroorbitario", "sangrado_mucosas",
    "nauseas_vomitos", "sangrado_grave", "exantema", "letargia_irritabilidad", "mialgias_artralgias", "shock",
    "sindrome_hemorragiparo", "compromiso_renal", "compromiso_hepatico", "sintomatologia_digestiva", "ictericia",
    "hiperemia_conjuntival", "neumonia_neumonitis", "lesiones_piel", "convulsion", "petequias",
    "signos_irritacion_meningea", "alteracion_conciencia", "hipopefusion_periferica", "paciente_grave",
]


def severity_profile(notifs: DataFrame) -> DataFrame:
    """Per disease and epidemiological year of onset: reports, hospitalised, in intensive care, hospitalised share."""
    base = one_per_notification(notifs, ["evento", "fecha_inicio_sintomas", "internado", "tipo_internado"])
    hosp = F.upper(F.trim("internado")) == "SI"
    icu = hosp & (F.upper(F.trim("tipo_internado")) == "CTI")
    agg = base.groupBy("evento", epi_year(parse_ymd("fecha_inicio_sintomas")).alias("AE")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(hosp).alias("hospitalised"), F.count_if(icu).alias("intensive_care"))
    return agg.withColumn("hospitalised_share", F.col("hospitalised") / F.col("n"))


def symptom_profile(notifs: DataFrame, flags: list[str] = SYMPTOM_FLAGS) -> DataFrame:
    """Per disease and symptom: reports with the flag filled in, reports with 'S', and their share (one scan)."""
    base = one_per_notification(notifs, ["evento", *flags])
    aggs = []
    for i, f in enumerate(flags):
        v = F.upper(F.trim(f))
        aggs += [F.count(v).alias(f"r{i}"), F.count_if(v == "S").alias(f"y{i}")]
    wide = base.groupBy("evento").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("symptom"), F.col(f"r{i}").alias("n_reported"),
                               F.col(f"y{i}").alias("n_yes")) for i, f in enumerate(flags)])
    long = wide.select("evento", F.explode(pairs).alias("p")).select("evento", "p.*")
    return long.where(F.col("n_reported") > 0).withColumn("share_yes", F.col("n_yes") / F.col("n_reported"))


# Age bands of the age-sex profile: (label, lowest age, highest age) in completed years.
AGE_BANDS = [("0-4", 0, 4), ("5-14", 5, 14), ("15-24", 15, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55-64", 55, 64), ("65+", 65, 130)]
UNKNOWN = "desconocido"


def plausible_age(age: Column) -> Column:
    return F.when(age.between(AGE_BANDS[0][1], AGE_BANDS[-1][2]), age)


def onset_age(birth_text: str = "fecha_nacimiento", onset_text: str = "fecha_inicio_sintomas",
              reported: str = "edad") -> Column:
    """Age at onset: completed years from the birth and onset dates when both parse to a plausible
    age (0-130), else the reported age when plausible, else NULL."""
    computed = age_years(parse_ymd(birth_text), parse_ymd(onset_text))
    return F.coalesce(plausible_age(computed), plausible_age(F.col(reported)))


def age_band(age: Column) -> Column:
    band = F.lit(UNKNOWN)
    for label, low, high in reversed(AGE_BANDS):
        band = F.when(age.between(low, high), F.lit(label)).otherwise(band)
    return band


def age_sex_profile(notifs: DataFrame) -> DataFrame:
    """Reports per disease, epidemiological year of onset, age band and sex (the population pyramid of
    each disease and season). Sex is M or F after trimming and upper-casing, else 'desconocido'; so is
    the band of a report without a plausible age. One row per notification first."""
    base = one_per_notification(notifs, ["evento", "fecha_inicio_sintomas", "fecha_nacimiento", "edad", "sexo"])
    sex = F.upper(F.trim("sexo"))
    return base.groupBy(
        "evento", epi_year(parse_ymd("fecha_inicio_sintomas")).alias("AE"),
        age_band(onset_age()).alias("age_group"),
        F.when(sex.isin("M", "F"), sex).otherwise(F.lit(UNKNOWN)).alias("sexo")).agg(F.count(F.lit(1)).alias("n"))
