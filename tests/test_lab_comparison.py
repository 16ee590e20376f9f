"""Lab policies and turnaround against plain loops over rows made up for the tests."""

import datetime as dt
import random
import re

from centinela.operators import labs


def plain_policies(cases, rows):
    clean = lambda c: int(d) if c and re.fullmatch(r"\d{1,18}", d := re.sub(r"[\s.-]", "", c)) else None
    lower = lambda v: v.strip().lower() if v is not None else None
    first = lambda v: (v is not None, v or "")
    status = {"positivo": "confirmado", "negativo": "descartado", "indeterminado": "seguimiento"}
    out = set()
    for policy in range(1, 6):
        counts = {"none": 0, "confirmado": 0, "descartado": 0, "seguimiento": 0, "positivo": 0, "indeterminado": 0}
        for _, cedula, evento, state in cases:
            if state not in ("notificado", "seguimiento"):
                continue
            matched = []
            for row in rows:
                same = cedula is not None and cedula == row[0] if policy == 1 else clean(cedula) is not None and clean(cedula) == clean(row[0])
                if same and (policy > 2 or (evento and row[1] and evento.lower() == lower(row[1]))) and (policy > 3 or lower(row[3]) == "finalizado"):
                    matched.append(row)
            matched.sort(key=lambda r: ((r[2] is not None, r[2] or dt.date.min), first(r[1]), first(r[3]), first(r[4]), first(r[5])))
            result = "seguimiento"
            for row in matched:
                finished, value = lower(row[3]) == "finalizado", lower(row[5])
                if finished and value in status:
                    result = status[value]
                    if policy > 3 and value in counts:
                        counts[value] += 1
                elif (finished and policy < 4) or (not finished and policy == 4):
                    result = "seguimiento"
            counts[result if matched else "none"] += 1
        out.add((policy, *counts.values()))
    return out


def test_five_policies_match_a_plain_loop(spark):
    rng = random.Random(8)
    ids = ["1.234.567-2", "12345672", "01234567", "1234567", "S/D", None, "1.111.111-1", "11111111"]
    cases = [(i, rng.choice(ids), rng.choice(["Dengue", "Leptospirosis", None]), rng.choice(["notificado", "seguimiento", "confirmado"])) for i in range(60)]
    rows = [(rng.choice(ids), rng.choice(["dengue ", "Leptospirosis", "Dengue", None]), rng.choice([None, dt.date(2024, 1, rng.randint(1, 9))]),
             rng.choice(["finalizado", "Finalizado ", "recibido"]), rng.choice(["PCR", "serología"]),
             rng.choice(["positivo", "Negativo ", "indeterminado", "otro", None])) for _ in range(40)]
    found = labs.compare_policies(
        spark.createDataFrame(cases, "case_id long, cedula string, evento string, estado string"),
        spark.createDataFrame(rows, "cedula string, evento string, fecha_muestra date, estado string, test string, resultado string"))
    assert {tuple(r) for r in found.collect()} == plain_policies(cases, rows)
    none = labs.compare_policies(spark.createDataFrame([], "case_id long, cedula string, evento string, estado string"), spark.createDataFrame(
        rows, "cedula string, evento string, fecha_muestra date, estado string, test string, resultado string"))
    assert {tuple(r) for r in none.collect()} == {(i, 0, 0, 0, 0, 0, 0) for i in range(1, 6)}


def test_turnaround_quantiles_and_slow_laboratories(spark):
    day = dt.date(2024, 1, 1)
    rows = [(i, " Norte", "Dengue", "PCR", "Finalizado ", day, day + dt.timedelta(d)) for i, d in enumerate((1, 2, 3, 10))]
    rows += [(10 + i, "SUR", "dengue", "PCR", "finalizado", day, day + dt.timedelta(1)) for i in range(6)]
    rows += [rows[0], (20, "sur", "Dengue", "PCR", "recibido", day, day), (21, "sur", "Dengue", "PCR", "finalizado", day, None),
             (22, "sur", "Dengue", "PCR", "finalizado", day, day - dt.timedelta(1)), (23, None, None, "PCR", "finalizado", day, day)]
    found = labs.turnaround(spark.createDataFrame(
        rows, "sample_id long, laboratorio string, evento string, test string, estado string, fecha_muestra date, fecha_resultado date")).collect()
    assert {(r.laboratorio, r.evento, r.n, r.media, r.mediana, round(r.p90, 9), r.maximo, r.lento) for r in found} == {
        ("norte", "dengue", 4, 4.0, 2.5, 7.9, 10, True), ("sur", "dengue", 6, 1.0, 1.0, 1.0, 1, False), (None, None, 1, 0.0, 0.0, 0.0, 0, False)}


def test_a_policy_matches_on_its_own_key():
    assert labs.lab_key_columns(labs.DEFAULT_POLICY) == labs.lab_key_columns(labs.BY_PERSON_AND_DISEASE) == ["cedula_id", "evento_key"]
    assert labs.order_columns(labs.LabPolicy(match=labs.BY_PERSON)) == ["evento", "estado", "test", "resultado"]
