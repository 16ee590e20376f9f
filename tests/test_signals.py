"""Early warning, open data and laboratory samples against plain Python versions over rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

from centinela.operators import open_data, samples, signals

CASES = "evento string, estado string, departamento string, fecha_inicio_sintomas string"
WEEKS = (2817, 2868)  # 2023-12-31 to 2024-12-22


def test_signals_of_a_small_history(spark):
    sunday = dt.date(2024, 3, 3)
    case = lambda weeks_before, n, state="confirmado": [("Dengue", state, " Río  Negro", str(sunday - dt.timedelta(7 * weeks_before - 2)))] * n
    rows = case(0, 4) + case(-1, 3) + case(-2, 2) + case(-3, 5) + case(52, 3) + case(0, 9, "descartado")
    rows += [(None, "confirmado", "x", str(sunday)), ("Dengue", "confirmado", None, "2024-03-33")]
    found = {r.semana: r for r in signals.outbreak_signals(spark.createDataFrame(rows, CASES), *WEEKS).collect()}
    first = found[sunday]
    assert (first.departamento, first.casos, round(first.esperado, 6), round(first.limite, 6)) == ("rio negro", 4, 0.2, 1.718209)
    assert [(found[sunday + dt.timedelta(7 * i)].alarma, found[sunday + dt.timedelta(7 * i)].racha) for i in range(4)] == [
        (True, 1), (True, 2), (False, 0), (True, 1)]
    assert len(found) == 4
    assert signals.outbreak_signals(spark.createDataFrame([], CASES), *WEEKS).collect() == []


def plain_publication(cases):
    """Published groups and the number of cases withheld."""
    out, left = [], list(cases)
    for level in range(1, 6):
        kept = lambda case: case[:7 - level] + (None,) * (level - 1)
        sizes = Counter(map(kept, left))
        out += [(level, *key, n) for key, n in sizes.items() if n >= 5]
        left = [case for case in left if sizes[kept(case)] < 5]
    return Counter(out), len(left)


def test_open_data_matches_case_by_case_publication(spark):
    rng = random.Random(5)
    bands = {None: None, -1: None, 0: "0-4", 14: "5-14", 64: "55-64", 65: "65+", 200: "65+"}
    rows = [(rng.choice(["Dengue", "Dengue", None]), rng.choice([2023, 2024, 2024, None]), rng.choice(["Salto", "Artigas", None]), int(rng.triangular(1, 12, 1)),
             rng.choice(list(bands)), rng.choice(["F", "M", None])) for _ in range(700)] + [("Raro", 2020, "Salto", 1, 0, "F")] * 4
    rows += [("Dengue", 2024, "Salto", 1, 14, "M")] * 6
    table = spark.createDataFrame([(e, a, d and f" {d.upper()}", s, age, x and f" {x.lower()}", "confirmado") for e, a, d, s, age, x in rows],
                                  "evento string, AE int, departamento string, SE int, edad int, sexo string, estado string")
    levels = open_data.publication_levels(table)
    groups, withheld = plain_publication([(e, a, d and d.lower(), s, bands[age], x) for e, a, d, s, age, x in rows])
    assert Counter(tuple(r) for r in open_data.published_groups(levels).collect()) == groups
    assert {level for level, *_ in groups} >= {1, 2, 3, 4}
    assert sum(r.casos for r in levels.where("nivel IS NULL").collect()) == withheld >= 4


def test_samples_find_the_nearest_illness(spark):
    cases = spark.createDataFrame(
        [(1, "1.234.567-2", "Dengue", "2024-01-01"), (2, "12345672", "Dengue", "2024-02-10"), (3, "12345672", "Dengue", "2024-2-10"),
         (4, "1.111.111-1", "Dengue", "2024-01-01")], "case_id long, cedula string, evento string, fecha_inicio_sintomas string")
    day = dt.date
    taken = spark.createDataFrame(
        [(1, "12345672", " dengue", day(2024, 1, 21)), (1, "12345672", " dengue", day(2024, 1, 21)), (2, "12345672", "DENGUE", day(2024, 1, 22)),
         (3, "12345672", "Dengue", day(2024, 3, 12)), (4, "11111111", "Dengue", day(2024, 1, 1)), (5, "12345672", "Dengue", None),
         (6, None, "Dengue", None), (7, "12345672", None, day(2024, 1, 1))], "sample_id long, cedula string, evento string, fecha_muestra date")
    assert {tuple(r) for r in samples.samples_to_cases(taken, cases).collect()} == {
        (1, 1, 20, None), (2, 2, -19, None), (3, None, None, "sin_caso"), (4, None, None, "sin_id"), (5, None, None, "sin_fecha"),
        (6, None, None, "sin_id"), (7, None, None, "sin_caso")}


def test_samples_wait_until_their_result(spark):
    day = dt.date
    rows = [(1, " Norte", "finalizado", day(2024, 8, 2), day(2024, 8, 10)), (2, "norte", "en proceso", day(2024, 8, 17), None),
            (3, "norte", " Finalizado", day(2024, 8, 1), None), (4, "norte", None, None, None), (5, "norte", "finalizado", day(2024, 8, 9), day(2024, 8, 1)),
            (2, "norte", "en proceso", day(2024, 8, 17), None), (6, None, None, day(2024, 8, 24), day(2024, 12, 1))]
    table = spark.createDataFrame(rows, "sample_id long, laboratorio string, estado string, fecha_muestra date, fecha_resultado date")
    for as_of in (day(2024, 8, 31), day(2024, 9, 6)):
        assert {tuple(r) for r in samples.backlog(table, as_of).collect()} == {
            ("norte", day(2024, 8, 3), 1, 1.0, 1), ("norte", day(2024, 8, 17), 1, 0.0, 0), ("norte", day(2024, 8, 24), 1, 7.0, 7),
            ("norte", day(2024, 8, 31), 1, 14.0, 14), (None, day(2024, 8, 24), 1, 0.0, 0), (None, day(2024, 8, 31), 1, 7.0, 7)}
