"""Laboratory reconciliation: set open cases' status from their lab results.

Lab rows match a case on (clean ID, disease), or on the clean ID alone for
the by-person variant. All cases sharing a key see the same lab rows, so
everything reconciliation needs (row count, last deciding result) is
aggregated once per lab key and then joined to the cases many-to-one. No
(case x lab row) pairs are formed, even for a placeholder ID shared by
thousands of people; only outputs that are per lab row (result alerts, the
nested worklist) touch rows individually.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from centinela.functions.dates import epi_week, epi_year
from centinela.functions.ids import clean_id
from centinela.functions.text import plain_text
from centinela.schemas import CONFIRMED, FOLLOW_UP, OPEN_STATES, RULED_OUT

FINISHED = "finalizado"
POSITIVE, NEGATIVE, INDETERMINATE = "positivo", "negativo", "indeterminado"
DECIDING_RESULTS = [POSITIVE, NEGATIVE, INDETERMINATE]
OUTCOME = {POSITIVE: CONFIRMED, NEGATIVE: RULED_OUT, INDETERMINATE: FOLLOW_UP}

BY_PERSON_AND_DISEASE = "person_disease"
BY_PERSON = "person"

# The open cases of one lab key are dealt over at most so many parts.
PARTS = 256


@dataclass(frozen=True)
class LabPolicy:
    """How lab rows settle a case.

    match: BY_PERSON_AND_DISEASE or BY_PERSON.
    finished_only: only finished rows count as matched (a pending sample is no sample).
    pending_resets: an unfinished row puts the case back in follow-up when it is the last row.
    unknown_resets: a finished row without a known result puts the case back in follow-up.
    The default is the current rule; other combinations reproduce earlier variants.
    """

    match: str = BY_PERSON_AND_DISEASE
    finished_only: bool = False
    pending_resets: bool = False
    unknown_resets: bool = False


DEFAULT_POLICY = LabPolicy()


def lab_key_columns(match: str | LabPolicy) -> list[str]:
    return ["cedula_id", "evento_key"] if _as_policy(match).match == BY_PERSON_AND_DISEASE else ["cedula_id"]


def order_columns(match: str | LabPolicy) -> list[str]:
    """Lab columns that order matched rows, after fecha_muestra (NULL first)."""
    rest = ["estado", "test", "resultado"]
    return rest if _as_policy(match).match == BY_PERSON_AND_DISEASE else ["evento"] + rest


def prepare_lab(lab: DataFrame) -> DataFrame:
    """Lab rows with match keys and normalised status and result."""
    estado_key = F.lower(F.trim("estado"))
    resultado_key = F.lower(F.trim("resultado"))
    return lab.select(
        "*", clean_id("cedula").alias("cedula_id"),
        F.lower(F.trim("evento")).alias("evento_key"),
        resultado_key.alias("resultado_key"),
        ((estado_key == FINISHED) & resultado_key.isin(*DECIDING_RESULTS)).alias("deciding"))


def prepare_cases(cases: DataFrame) -> DataFrame:
    """Stored cases with their match keys."""
    return cases.withColumn("cedula_id", clean_id("cedula")).withColumn("evento_key", F.lower("evento"))


def _sort_key(match: str):
    """Struct whose ascending order is the matched-row order (NULL dates first)."""
    return F.struct(F.col("fecha_muestra").isNotNull().alias("_has_date"),
                    F.col("fecha_muestra"), *[F.col(c) for c in order_columns(match)])


def _as_policy(match_or_policy) -> LabPolicy:
    return match_or_policy if isinstance(match_or_policy, LabPolicy) else LabPolicy(match=match_or_policy)


def row_outcome(policy: LabPolicy):
    """Status a single lab row would set on its own, or NULL when the row decides nothing."""
    finished = F.lower(F.trim("estado")) == FINISHED
    by_result = F.element_at(F.create_map(*[F.lit(x) for kv in OUTCOME.items() for x in kv]), F.col("resultado_key"))
    out = F.when(F.col("deciding"), by_result)
    if policy.unknown_resets:
        out = out.when(finished, F.lit(FOLLOW_UP))
    if policy.pending_resets:
        out = out.when(~finished, F.lit(FOLLOW_UP))
    return out


def matched_lab(lab: DataFrame, policy: LabPolicy = DEFAULT_POLICY) -> DataFrame:
    prepared = prepare_lab(lab).where(F.col("cedula_id").isNotNull())
    if policy.finished_only:
        prepared = prepared.where(F.lower(F.trim("estado")) == FINISHED)
    return prepared


def lab_summary(lab: DataFrame, match=BY_PERSON_AND_DISEASE) -> DataFrame:
    """Per lab key: n_lab (matched rows, repeats counted) and the outcome of the last deciding row."""
    policy = _as_policy(match)
    keys = lab_key_columns(policy.match)
    prepared = matched_lab(lab, policy).withColumn("_outcome", row_outcome(policy))
    last = F.max(F.when(F.col("_outcome").isNotNull(),
                        F.struct(_sort_key(policy.match).alias("k"), F.col("_outcome").alias("o"))))
    return prepared.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lab"), last["o"].alias("last_outcome"))


def reconcile(cases: DataFrame, lab: DataFrame, match=BY_PERSON_AND_DISEASE) -> DataFrame:
    """Cases with estado_anterior, the reconciled estado and n_lab.

    Open cases with matched rows take the outcome of their last deciding
    row, or follow-up when none decides; open cases without matched rows
    and closed cases keep their status. `match` is a match key or a LabPolicy.
    """
    policy = _as_policy(match)
    keys = lab_key_columns(policy.match)
    summary = lab_summary(lab, policy)
    joined = prepare_cases(cases).join(summary, keys, "left")
    n_lab = F.coalesce(F.col("n_lab"), F.lit(0)).cast("bigint")
    outcome = F.coalesce(F.col("last_outcome"), F.lit(FOLLOW_UP))
    new_state = (F.when(F.col("estado").isin(*OPEN_STATES) & (n_lab > 0), outcome)
                 .otherwise(F.col("estado")))
    return joined.select(*[c for c in cases.columns if c != "estado"],
                         F.col("estado").alias("estado_anterior"), new_state.alias("estado"),
                         n_lab.alias("n_lab"))


def open_keys(cases: DataFrame, match: str = BY_PERSON_AND_DISEASE) -> DataFrame:
    """Distinct lab keys of the open cases: the only keys whose lab rows are nested or alerted on."""
    keys = lab_key_columns(match)
    return prepare_cases(cases).where(F.col("estado").isin(*OPEN_STATES) & F.col("cedula_id").isNotNull()) \
        .select(*keys).distinct()


def lab_seq_groups(lab: DataFrame, match: str = BY_PERSON_AND_DISEASE, only_keys: DataFrame | None = None) -> DataFrame:
    """Matched rows numbered 1.. within each lab key (lab_seq), one row per group of tied rows.

    Rows that agree on the whole matched-row order (sample date, then the
    order columns) are interchangeable, so each such tie group is counted
    (`n`, a partial aggregate, however many copies it holds) and takes the
    lab_seq range first_seq .. first_seq + n - 1 after the groups before it.
    The groups of one key are bounded by its sample dates times the few
    status, test and result spellings, not by its number of rows. With
    `only_keys`, lab rows of other keys are dropped first.
    """
    keys = lab_key_columns(match)
    prepared = prepare_lab(lab).where(F.col("cedula_id").isNotNull())
    if only_keys is not None:
        prepared = prepared.join(only_keys, keys, "left_semi")
    tie = ["fecha_muestra", *order_columns(match)]
    groups = prepared.groupBy(*keys, *tie, "deciding", "resultado_key").agg(F.count(F.lit(1)).alias("n"))
    before = (Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in tie])
              .rowsBetween(Window.unboundedPreceding, -1))
    return groups.withColumn("first_seq", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).cast("int"))


def expand_lab_seq(groups: DataFrame) -> DataFrame:
    """One row per matched lab row of the given tie groups, with its lab_seq."""
    seq = F.sequence(F.col("first_seq"), (F.col("first_seq") + F.col("n") - 1).cast("int"))
    return groups.withColumn("lab_seq", F.explode(seq))


def dealt(cases: DataFrame) -> DataFrame:
    """Prepared cases with `_part`: the open ones of each lab key in up to PARTS parts, closed ones in negative parts of their own."""
    part = F.pmod(F.xxhash64("case_id"), F.lit(PARTS)).cast("int")
    return prepare_cases(cases).withColumn("_part", F.when(F.col("estado").isin(*OPEN_STATES), part).otherwise(-1 - part))


def join_to_open(dealt_cases: DataFrame, per_key: DataFrame, match: str, how: str) -> DataFrame:
    """Join `per_key` (one row per lab key, with long arrays) to the open cases among `dealt_cases`.

    A key's row is copied once for each part that holds an open case of it, so the
    many cases of a placeholder ID meet it in many tasks. The arrays compress so well
    that they look small enough to broadcast; merge joins keep them off the driver.
    """
    keys = lab_key_columns(match)
    parts = dealt_cases.where((F.col("_part") >= 0) & F.col("cedula_id").isNotNull()).select(*keys, "_part").distinct()
    return dealt_cases.join(parts.join(per_key.hint("merge"), keys).hint("merge"), [*keys, "_part"], how)


def with_lab_groups(cases: DataFrame, lab: DataFrame, match: str = BY_PERSON_AND_DISEASE) -> DataFrame:
    """Prepared cases with `_labs`: for open ones, the groups of equal matched lab rows in order (NULL when none).

    Only lab rows of keys with an open case are gathered, as values and a count from a
    partial aggregate. `nested_labs` turns the groups into the lab rows; it belongs
    after the last join, because every open case of a key has that key's whole history.
    """
    keys = lab_key_columns(match)
    prepared = prepare_lab(lab).where(F.col("cedula_id").isNotNull()).join(open_keys(cases, match), keys, "left_semi")
    tie = ["fecha_muestra", *order_columns(match)]
    groups = prepared.groupBy(*keys, *tie).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    row = F.struct("fecha_muestra", "estado", "test", "resultado")
    ordered = F.array_sort(F.collect_list(F.struct(_sort_key(match).alias("k"), row.alias("v"), F.col("_n").alias("n"))))
    nested = groups.groupBy(*keys).agg(ordered.alias("_labs")).withColumn(
        "_labs", F.transform("_labs", lambda g: F.struct(g["v"].alias("v"), g["n"].alias("n"))))
    return join_to_open(dealt(cases), nested, match, "left").drop("_part")


def nested_labs() -> Column:
    """Every lab row of the groups in `_labs`, repeats included."""
    return F.flatten(F.transform("_labs", lambda g: F.array_repeat(g["v"], g["n"])))


def worklist(cases: DataFrame, lab: DataFrame, match: str = BY_PERSON_AND_DISEASE) -> DataFrame:
    """Open cases with every matched lab row nested in matched-row order (empty when none).

    The nested array of a key is as long as that key's lab history, and every open
    case of the key carries it; reconciliation itself never needs it.
    """
    open_cases = cases.where(F.col("estado").isin(*OPEN_STATES))
    empty = F.expr("CAST(array() AS array<struct<fecha_muestra:date,estado:string,test:string,resultado:string>>)")
    return with_lab_groups(open_cases, lab, match).select("*", F.coalesce(nested_labs(), empty).alias("labs")).drop("_labs")


def flatten_case_labs(case_store: DataFrame) -> DataFrame:
    """One row per nested lab result: case_id, 1-based pos and the result's fields."""
    return case_store.select("case_id", F.posexplode("resultados_laboratorio").alias("pos", "r")).select(
        "case_id", (F.col("pos") + 1).cast("int").alias("pos"),
        "r.fecha_muestra", "r.estado", "r.test", "r.resultado")


def finished(lab: DataFrame) -> DataFrame:
    """Lab rows whose estado, trimmed and letter case ignored, is finalizado, with cedula_id."""
    return lab.where(F.lower(F.trim("estado")) == FINISHED).withColumn("cedula_id", clean_id("cedula"))


def test_positivity(lab: DataFrame) -> DataFrame:
    """Per disease, epidemiological year and week of sampling, and test: how many samples were
    taken, how many finished with a result, the positive, negative and indeterminate counts, and
    the positive share of finished results (NULL when none finished).

    Every lab row counts, identical repeats included; rows without a sample date
    fall in the NULL week. Each task pre-aggregates its rows, so the shuffle
    carries at most one row per (disease, week, test) per task, whatever the size
    of the lab table or of any one person's history.
    """
    prepared = prepare_lab(lab)
    decided, result = F.col("deciding"), F.col("resultado_key")
    counts = prepared.groupBy(F.col("evento_key").alias("evento"), epi_year("fecha_muestra").alias("AE"),
                              epi_week("fecha_muestra").alias("SE"), "test").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(decided).alias("finished"),
        F.count_if(decided & (result == POSITIVE)).alias("positive"),
        F.count_if(decided & (result == NEGATIVE)).alias("negative"),
        F.count_if(decided & (result == INDETERMINATE)).alias("indeterminate"))
    return counts.withColumn("positivity", F.when(F.col("finished") > 0, F.col("positive") / F.col("finished")))


def turnaround(samples: DataFrame, slow: float = 1.5) -> DataFrame:
    """Days from sample to result per laboratory, disease and test: n, media, exact mediana and p90, maximo, lento.

    A laboratory is slow if its median exceeds `slow` times that of all laboratories
    for the same disease and test. Samples are counted per number of days first, so
    the exact quantiles of both come from one short histogram, whatever their number.
    """
    key = ["laboratorio", "evento", "test"]
    days = F.datediff("fecha_resultado", "fecha_muestra")
    one_each = samples.select("sample_id", *key, "estado", "fecha_muestra", "fecha_resultado").distinct()
    counts = one_each.where((F.lower(F.trim("estado")) == FINISHED) & (days >= 0)).groupBy(
        *(plain_text(c).alias(c) for c in key), days.alias("dias")).agg(F.count(F.lit(1)).alias("n"))
    own = counts.groupBy(*key).agg(
        F.sum("n").alias("samples"), (F.sum(F.col("dias") * F.col("n")) / F.sum("n")).alias("media"),
        F.percentile("dias", [0.5, 0.9], F.col("n")).alias("q"), F.max("dias").alias("maximo"))
    pooled = counts.groupBy(F.col("evento").alias("e"), F.col("test").alias("t")).agg(F.percentile("dias", 0.5, F.col("n")).alias("usual"))
    return own.join(pooled, F.col("evento").eqNullSafe(F.col("e")) & F.col("test").eqNullSafe(F.col("t"))).select(
        *key, F.col("samples").alias("n"), "media", F.col("q")[0].alias("mediana"), F.col("q")[1].alias("p90"), "maximo",
        (F.col("q")[0] > slow * F.col("usual")).alias("lento"))


# Policy: the key that a lab row and a case must share, and how rows that are no clear result count.
COMPARED = {
    1: (["cedula", "evento_key"], "finished"), 2: (["cedula_id", "evento_key"], "finished"), 3: (["cedula_id"], "finished"),
    4: (["cedula_id"], "pending"), 5: (["cedula_id"], "decided"),
}


def compare_policies(cases: DataFrame, lab: DataFrame) -> DataFrame:
    """Per policy of COMPARED, the open cases without a sample, by resulting status, and the alerts raised.

    'finished': only finished rows count, one without a known result means follow-up.
    'pending': an unfinished row means follow-up; 'decided': only known results decide.
    The last row that decides sets the status. Lab rows are summarised once, per ID text and
    disease, to the last outcome of each rule; the coarser keys merge these summaries,
    and cases are counted per key, so no case ever meets a lab row.
    """
    finished = F.lower(F.trim("estado")) == FINISHED
    known = F.when(F.col("deciding"), F.element_at(F.create_map(*[F.lit(x) for kv in OUTCOME.items() for x in kv]), F.col("resultado_key")))
    outcome = {"finished": F.when(finished, F.coalesce(known, F.lit(FOLLOW_UP))), "pending": F.when(~finished, FOLLOW_UP).otherwise(known),
               "decided": known}
    last = lambda value: F.max(F.when(value.isNotNull(), F.struct(_sort_key(BY_PERSON).alias("k"), value.alias("o"))))
    count = lambda result: F.count_if(F.col("deciding") & (F.col("resultado_key") == result))
    fine = prepare_lab(lab).groupBy("cedula", "cedula_id", "evento_key").agg(
        *(last(value).alias(rule) for rule, value in outcome.items()), F.count(F.lit(1)).alias("rows"),
        F.count_if(finished).alias("finished_rows"), count(POSITIVE).alias("investigaciones"), count(INDETERMINATE).alias("segundas_muestras"))
    open_cases = prepare_cases(cases).where(F.col("estado").isin(*OPEN_STATES)).groupBy("cedula", "cedula_id", "evento_key").agg(
        F.count(F.lit(1)).alias("cases"))
    parts = []
    for number, (key, rule) in COMPARED.items():
        only_finished = rule == "finished"
        total = lambda c: F.sum(F.lit(0) if only_finished else F.col(c)).alias(c)
        labs = fine.groupBy(*key).agg(F.max(rule).alias("last"), F.sum("finished_rows" if only_finished else "rows").alias("matched"),
                                      total("investigaciones"), total("segundas_muestras"))
        status = F.coalesce("last.o", F.lit(FOLLOW_UP))
        found = F.coalesce(F.col("matched") > 0, F.lit(False))
        cases_if = lambda when, name: F.coalesce(F.sum(F.when(when, F.col("cases"))), F.lit(0)).alias(name)
        alerts = lambda c: F.coalesce(F.sum(F.col("cases") * F.col(c)), F.lit(0)).alias(c)
        parts.append(open_cases.groupBy(*key).agg(F.sum("cases").alias("cases")).join(labs, key, "left").agg(
            F.lit(number).alias("politica"), cases_if(~found, "sin_muestra"), cases_if(found & (status == CONFIRMED), "confirmados"),
            cases_if(found & (status == RULED_OUT), "descartados"), cases_if(found & (status == FOLLOW_UP), "seguimiento"),
            alerts("investigaciones"), alerts("segundas_muestras")))
    return reduce(DataFrame.union, parts)
