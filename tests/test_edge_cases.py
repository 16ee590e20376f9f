"""Hand-made inputs for the rules that the generated tables barely exercise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from centinela.functions.dates import age_years, epi_week, epi_year, parse_ymd
from centinela.functions.ids import clean_id, id_verdict
from centinela.functions.text import normalize_text
from centinela.operators import  labs, spatial, model, messages

D0 = dt.date(2024, 1, 1)


def notifs(spark, rows):
    """rows: (notification_id, cedula, day offset or None, evento)."""
    data = [(i, c, None if d is None else (D0 + dt.timedelta(days=d)).isoformat(), e) for i, c, d, e in rows]
    return spark.createDataFrame(data, "notification_id bigint, cedula string, fecha_inicio_sintomas string, evento string")


def opened_days(df):
    return sorted((r["onset"] - D0).days for r in df.collect())


@pytest.mark.parametrize("text,expected", [
    ("2019-12-29", (2020, 1)), ("2021-01-02", (2020, 53)), ("2021-01-03", (2021, 1)), ("2023-12-31", (2024, 1)),
    ("2018-01-07", (2018, 2)), ("2024-12-29", (2025, 1))])
def test_epidemiological_calendar(spark, text, expected):
    row = spark.range(1).select(epi_year(F.lit(text).cast("date")).alias("y"),
                                epi_week(F.lit(text).cast("date")).alias("w")).first()
    assert (row["y"], row["w"]) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-1-5", dt.date(2024, 1, 5)), (" 2024-01-05 ", dt.date(2024, 1, 5)), ("2024-02-30", None),
    ("19/03/2019", None), ("2024-01-05T00:00:00", None), ("sin dato", None), ("", None), (None, None)])
def test_date_parsing(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(parse_ymd("s")).first()[0] == expected


@pytest.mark.parametrize("text,cid,verdict", [
    ("1.234.567-2", 12345672, "valid"), ("12345673", 12345673, "wrong_digit"), ("01234567", 1234567, "malformed"),
    ("abc", None, "malformed"), (" 1234567-2 ", 12345672, "valid"), ("", None, "malformed"), (None, None, "malformed")])
def test_person_ids(spark, text, cid, verdict):
    row = spark.createDataFrame([(text,)], "c string").select(clean_id("c").alias("i")).select(
        "i", id_verdict("i").alias("v")).first()
    assert (row["i"], row["v"]) == (cid, verdict)


def test_age_on_leap_birthday(spark):
    row = spark.range(1).select(age_years(F.lit("2000-02-29").cast("date"), F.lit("2023-02-28").cast("date"))).first()
    assert row[0] == 22


@pytest.mark.parametrize("text,expected", [("  Montevideo ", "montevideo"), ("PAYSANDÚ", "paysandu"),
                                           ("Cañada  del   Río", "cañada del rio"), ("Güemes", "güemes"), (None, None)])
def test_text_keys(spark, text, expected):
    out = spark.createDataFrame([(text,)], "s string").select(normalize_text("s").alias("k"))
    assert out.first()["k"] == expected
    assert out.select(normalize_text("k")).first()[0] == expected


def lab_frame(spark, rows):
    return spark.createDataFrame(rows, "cedula string, nombre string, apellido string, evento string, "
                                       "fecha_muestra date, estado string, test string, resultado string")


def case_frame(spark, rows):
    return spark.createDataFrame(
        [(cid, ced, ev, st, "N", "A", "Dep", "Prov", "2024-01-01") for cid, ced, ev, st in rows],
        "case_id bigint, cedula string, evento string, estado string, nombre string, apellido string, "
        "departamento string, prestador string, fecha_inicio_sintomas string")


def lab_row(day, estado, resultado, evento="Dengue", cedula="12345672"):
    return (cedula, "N", "A", evento, None if day is None else D0 + dt.timedelta(days=day), estado, "PCR", resultado)


def status(spark, case_rows, lab_rows, match=labs.BY_PERSON_AND_DISEASE):
    out = labs.reconcile(case_frame(spark, case_rows), lab_frame(spark, lab_rows), match)
    return {r["case_id"]: r["estado"] for r in out.collect()}


def test_positive_then_pending_confirms(spark):
    l = [lab_row(1, "finalizado", "POSITIVO "), lab_row(5, "recibido", None)]
    assert status(spark, [(1, "12345672", "Dengue", "notificado")], l) == {1: "confirmado"}


def test_closed_cases_never_change(spark):
    l = [lab_row(1, "finalizado", "positivo")]
    assert status(spark, [(1, "12345672", "Dengue", "descartado")], l) == {1: "descartado"}


def test_point_between_two_cells_hits_both(spark):
    grid = spark.createDataFrame([(1, 0.0, 0.0, 0), (2, 0.5, 0.0, 0), (3, 5.0, 5.0, None)],
                                 "FID int, xcoord double, ycoord double, dengue_SA int")
    pts = spark.createDataFrame([("Dengue", "confirmado", 0.0, 0.25)], "evento string, estado string, latitud double, longitud double")
    got = {r["FID"]: (r["dengue_SA"], r["newly_marked"]) for r in spatial.update_presence(grid, pts).collect()}
    assert got == {1: (1, True), 2: (1, True), 3: (None, False)}


def test_corner_point_hits_four_cells(spark):
    grid = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate([(0, 0), (0.5, 0), (0, 0.5), (0.5, 0.5), (1, 1)])],
                                 "FID int, xcoord double, ycoord double")
    pts = spark.createDataFrame([(0.25, 0.25)], "latitud double, longitud double")
    assert sorted(r["FID"] for r in spatial.cells_with_points(grid, pts).collect()) == [0, 1, 2, 3]


def test_zero_logit_rule(spark):
    df = spark.createDataFrame([(None,)], "x double")
    strict = model.score(df, {"intercept": 3.0, "x": 1.0}, ["x"], "zero_logit").first()
    loose = model.score(df, {"intercept": 3.0, "x": 1.0}, ["x"], "zero_logit", inclusive=True).first()
    assert strict["p"] == 0.5 and strict["clase"] == 0 and loose["clase"] == 1


def test_favourability_examples(spark):
    df = spark.createDataFrame([(p,) for p in (0.0, 0.2, 0.5, 1.0)], "p double")
    got = [round(r["favourability"], 6) for r in model.favourability(df, 20, 80).collect()]
    assert got == [0.0, 0.5, 0.8, 1.0]


def test_risk_class_examples(spark):
    vals = [None, float("nan"), -1.0, 0.2, 0.8, 0.81, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "favourability double")
    assert [r["clase_riesgo"] for r in model.risk_classes(df).collect()] == [
        "low", "low", "low", "low", "medium", "high", "high"]


def test_web_mercator(spark):
    df = spark.createDataFrame([(1, [[[-56.0, -32.5]]])], "FID int, geometry array<array<array<double>>>")
    x, y = spatial.reproject_cells(df).first()["geometry_3857"][0][0]
    assert abs(x - -6233891.484) < 1e-3 and abs(y - -3829123.837) < 1e-3


def test_bad_json_and_unknown_disease_are_rejected(spark):
    # made-up deliveries for the test
    rows = [("notif_dengue", 0, 1, b"1", b"{bad"), ("notif_dengue", 0, 2, b"2", b'{"evento": "Varicela"}'),
            ("notif_dengue", 0, 3, b"3", b'{"evento": "Dengue", "edad": 42.0}'),
            ("notif_dengue", 0, 4, None, b'{"evento": "Dengue"}'),
            ("notif_dengue", 0, 5, b"5", b'{"evento": "Dengue ", "edad": 7}')]
    df = spark.createDataFrame([(t, p, o, None, k, v) for t, p, o, k, v in rows],
                               "topic string, kpartition int, koffset bigint, ktimestamp timestamp_ntz, key binary, value binary")
    got = {r["koffset"]: (r["reason"], r["payload"]["edad"] if r["payload"] else None)
           for r in messages.classify_deliveries(df).collect()}
    assert got == {1: ("unparseable", None), 2: ("unknown_event", None), 3: (None, None), 4: ("no_key", None),
                   5: ("unknown_event", 7)}


def test_policy_pending_resets_after_positive(spark):
    l = [lab_row(1, "finalizado", "positivo"), lab_row(5, "recibido", None)]
    c = [(1, "12345672", "Dengue", "notificado")]
    assert status(spark, c, l, labs.LabPolicy(pending_resets=True)) == {1: "seguimiento"}
    assert status(spark, c, l) == {1: "confirmado"}


def test_policy_unknown_result_resets(spark):
    l = [lab_row(1, "finalizado", "positivo"), lab_row(5, "finalizado", None)]
    c = [(1, "12345672", "Dengue", "notificado")]
    assert status(spark, c, l, labs.LabPolicy(unknown_resets=True)) == {1: "seguimiento"}
    assert status(spark, c, l) == {1: "confirmado"}


def test_update_by_key_sets_only_given_fields(spark):
    from centinela.sources.tables import update_by_key

    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, s string, n int")
    changes = spark.createDataFrame([(2, "z")], "id int, s string")
    assert sorted(map(tuple, update_by_key(target, changes, ["id"]).collect())) == [(1, "a", 10), (2, "z", 20)]


def test_calendar_table_gives_published_weeks(spark):
    from centinela.operators.notifications import epi_weeks_from_calendar

    # a published calendar whose 2018 starts on Monday 1 January (made up for the test)
    cal = spark.createDataFrame([(2018, 1, dt.date(2018, 1, 1), dt.date(2018, 1, 7)),
                                 (2018, 2, dt.date(2018, 1, 8), dt.date(2018, 1, 14))],
                                "AE int, SE int, start date, `end` date")
    df = spark.createDataFrame([(dt.date(2018, 1, 7),), (dt.date(2018, 1, 8),), (dt.date(2024, 12, 29),)], "d date")
    got = sorted((r["d"], r["AE"], r["SE"]) for r in epi_weeks_from_calendar(df, "d", cal).collect())
    assert got == [(dt.date(2018, 1, 7), 2018, 1), (dt.date(2018, 1, 8), 2018, 2), (dt.date(2024, 12, 29), None, None)]


def test_positivity_counts_repeats_and_skips_unfinished(spark):
    schema = "cedula string, evento string, fecha_muestra date, estado string, test string, resultado string"
    day = dt.date(2024, 3, 5)
    lab = spark.createDataFrame([
        ("1", "Dengue ", day, "Finalizado", "PCR", "Positivo "),
        ("1", "Dengue ", day, "Finalizado", "PCR", "Positivo "),   # identical repeat counts again
        ("2", "dengue", day, "finalizado", "PCR", "negativo"),
        ("3", "DENGUE", day, "finalizado", "PCR", None),           # finished without a result
        ("4", "dengue", day, "en proceso", "PCR", None),
        ("5", "dengue", None, "finalizado", "PCR", "indeterminado"),
        ("6", "dengue", None, "recibido", "PCR", None),
    ], schema)
    rows = {(r["AE"], r["SE"]): r for r in labs.test_positivity(lab).collect()}
    dated = rows[(2024, 10)]
    assert (dated["evento"], dated["samples"], dated["finished"], dated["positive"], dated["negative"]) == (
        "dengue", 5, 3, 2, 1)
    assert dated["positivity"] == pytest.approx(2 / 3)
    undated = rows[(None, None)]
    assert (undated["samples"], undated["finished"], undated["indeterminate"], undated["positivity"]) == (2, 1, 1, 0.0)


def test_positivity_is_null_without_finished_results(spark):
    lab = spark.createDataFrame([("1", "Dengue", dt.date(2024, 3, 5), "recibido", "PCR", None)],
                                "cedula string, evento string, fecha_muestra date, estado string, test string, resultado string")
    (row,) = labs.test_positivity(lab).collect()
    assert row["samples"] == 1 and row["finished"] == 0 and row["positivity"] is None


def test_age_sex_profile_bands_and_fallbacks(spark):
    from centinela.operators import quality

    schema = ("notification_id bigint, evento string, fecha_inicio_sintomas string, fecha_nacimiento string, "
              "edad int, sexo string")
    store = spark.createDataFrame([
        (1, "Dengue", "2024-03-05", "2019-03-06", 9, "m"),          # turns 5 the next day: band 0-4, sex M
        (1, "Dengue", "2024-03-05", "2019-03-06", 9, "m"),          # re-appended copy counts once
        (2, "Dengue", "2024-03-05", "2030-01-01", 40, " F "),       # birth after onset: reported age
        (3, "Dengue", "2024-03-05", "sin dato", 200, "X"),          # no plausible age, unknown sex
        (4, "Dengue", "sin dato", "1950-01-01", 70, None),          # no onset: NULL year, reported age
        (5, "Dengue", "2024-03-05", "1959-03-05", None, "F"),       # 65th birthday on onset day
    ], schema)
    got = sorted((tuple(r) for r in quality.age_sex_profile(store).collect()), key=repr)
    assert got == sorted([("Dengue", 2024, "0-4", "M", 1), ("Dengue", 2024, "35-44", "F", 1),
                          ("Dengue", 2024, "desconocido", "desconocido", 1), ("Dengue", None, "65+", "desconocido", 1),
                          ("Dengue", 2024, "65+", "F", 1)], key=repr)


def test_sequence_keys_match_a_plain_sort(spark):
    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [("a", 5, t), ("a", 3, t), ("a", 9, None), ("a", 2_000_001, None), ("a", 1, None),
            ("a", 7, t + dt.timedelta(hours=30)), ("a", 8, t - dt.timedelta(days=400)), ("b", 4, None)]
    df = spark.createDataFrame(rows, "topic string, notification_id bigint, timestamp timestamp_ntz")
    got = sorted((r["topic"], r["notification_id"], r["seq_key"]) for r in messages.sequence_keys(df).collect())
    expected = []
    for topic in "ab":
        ordered = sorted((r for r in rows if r[0] == topic), key=lambda r: (r[2] is None, r[2] or t, r[1]))
        expected += [(topic, r[1], str(i + 1)) for i, r in enumerate(ordered)]
    assert got == sorted(expected)


def test_delivery_lag_counts_replays_once(spark):
    t = dt.datetime(2024, 9, 1, 12, 0, 0)

    def msg(offset, minutes_late, payload_time):
        value = '{"evento": "Dengue"%s}' % ("" if payload_time is None else f', "timestamp": "{payload_time}"')
        return ("notif_dengue", 0, offset, t + dt.timedelta(minutes=minutes_late, seconds=30),
                str(offset).encode(), value.encode())

    rows = [msg(1, 90, "2024-09-01 12:00:00"), msg(1, 90, "2024-09-01 12:00:00"),   # replayed delivery
            msg(2, 30, "2024-09-01 12:00:00"), msg(3, 0, None), ("notif_dengue", 0, 4, t, None, b"{}")]
    df = spark.createDataFrame(rows, "topic string, kpartition int, koffset bigint, ktimestamp timestamp_ntz, "
                                     "key binary, value binary")
    (row,) = messages.delivery_lag(df).collect()
    assert (row["deliveries"], row["timed"]) == (3, 2)
    assert (row["mean_hours"], row["median_hours"], row["max_hours"]) == (1.0, 1.0, 1.5)
    assert row["p90_hours"] == pytest.approx(1.4)


def _brute_reports_per_case(rows, days=30):
    """Greedy 30-day rule and report linking written as a plain loop over (person, disease) groups."""
    groups = {}
    for nid, ced, day, ev in set(rows):
        cid = clean_id_python(ced)
        if cid is None or day is None or ev not in ("Dengue", "Leptospirosis"):
            continue
        groups.setdefault((cid, ev), []).append((day, nid))
    out = {}
    for (cid, ev), reports in groups.items():
        current = None
        for day, nid in sorted(reports):
            if current is None or day - current[0] > days:
                current = (day, nid)
                out[current[1]] = [cid, ev, day, 0, set(), day]
            entry = out[current[1]]
            entry[3] += 1
            entry[4].add(day)
            entry[5] = max(entry[5], day)
    return sorted((k, v[0], v[1], v[2], v[3], len(v[4]), v[5]) for k, v in out.items())


def clean_id_python(text):
    digits = "".join(ch for ch in (text or "") if ch not in " .-")
    return int(digits) if digits.isdigit() and 1 <= len(digits) <= 18 else None


def test_provider_quality_late_boundary(spark):
    from centinela.operators import quality

    noon = dt.datetime(2024, 3, 8, 12, 0, 0)
    rows = [(1, "H", "2024-03-01", noon, "12345672", -56.1, -34.9),           # 7 days: on time
            (1, "H", "2024-03-01", noon, "12345672", -56.1, -34.9),           # copy counts once
            (2, "H", "2024-02-29", noon, "1.111.111-1", 0.0, 0.0),            # 8 days: late
            (3, "H", "sin dato", noon, "abc", None, -34.9),                   # no onset: never late
            (4, None, "2024-03-08", None, "12345672", -56.1, -34.9)]          # no report time
    df = spark.createDataFrame(rows, "notification_id bigint, prestador string, fecha_inicio_sintomas string, "
                                     "timestamp timestamp_ntz, cedula string, longitud double, latitud double")
    got = {r["prestador"]: tuple(r)[1:] for r in quality.provider_quality(df).collect()}
    assert got == {"H": (3, 1, 1, 2, 1, 1), None: (1, 0, 0, 0, 0, 0)}


def shared_id_tables(spark):
    """A made-up ID shared by 3000 open cases and 8 lab rows."""
    cases = spark.range(3000).selectExpr(
        "id AS case_id", "'11111111' AS cedula", "'Dengue' AS evento", "'notificado' AS estado",
        "CAST(NULL AS array<struct<fecha_muestra:date,estado:string,test:string,resultado:string>>) AS resultados_laboratorio")
    lab = spark.range(8).selectExpr("'1.111.111-1' AS cedula", "'Dengue' AS evento", "'PCR' AS test", "'finalizado' AS estado",
                                    "if(id < 5, 'positivo', 'negativo') AS resultado", "DATE'2024-01-01' AS fecha_muestra")
    return cases, lab


def test_case_snapshot_nests_lab_rows_after_all_joins(spark):
    """Long lab histories neither pass through a shuffle once per case nor through a broadcast."""
    from centinela.operators import labs
    from centinela.plans.labs import case_snapshot

    cases, lab = shared_id_tables(spark)
    snapshot = case_snapshot(cases, labs.reconcile(cases, lab), lab)
    plan = snapshot._jdf.queryExecution().optimizedPlan().toString()
    assert "flatten(" in plan.split("Join", 1)[0] and "flatten(" not in plan.split("Join", 1)[1]
    sizes = snapshot.selectExpr("estado", "size(resultados_laboratorio) AS n").groupBy("estado", "n").count().collect()
    assert [tuple(r) for r in sizes] == [("confirmado", 8, 3000)]


@pytest.mark.parametrize("match", ["person_disease", "person"])
def test_lab_histories_are_never_broadcast(spark, match):
    """One long history and many parts of cases: the history is the smaller side, but both joins with it are merge joins."""
    from centinela.operators import labs

    plan = labs.worklist(*shared_id_tables(spark), match)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line or "Join LeftOuter" in line]
    assert len(joins) == 2 and all("strategy=merge" in line for line in joins)


def test_worklist_of_one_person_id_comes_from_many_tasks(spark):
    from pyspark.sql import functions as F

    from centinela.operators import labs

    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        nested = labs.worklist(*shared_id_tables(spark))
        per_task = [tuple(r) for r in nested.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)), F.sum(F.size("labs"))).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r[1] for r in per_task) == 3000 and sum(r[2] for r in per_task) == 24000
    assert max(r[2] for r in per_task) <= 24000 / 3


def test_case_snapshot_by_person_nests_lab_rows_of_every_disease(spark):
    from centinela.operators import labs
    from centinela.plans.labs import case_snapshot

    cases, lab = shared_id_tables(spark)
    lab = lab.union(lab.selectExpr("cedula", "'Leptospirosis'", "test", "estado", "resultado", "fecha_muestra"))
    snapshot = case_snapshot(cases, labs.reconcile(cases, lab, labs.BY_PERSON), lab, labs.BY_PERSON)
    assert "flatten(" not in snapshot._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1]
    assert [r["n"] for r in snapshot.selectExpr("size(resultados_laboratorio) AS n").distinct().collect()] == [16]
