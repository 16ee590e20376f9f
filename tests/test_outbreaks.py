"""Clusters, people and expected reports against plain Python versions over rows made up for the tests."""

import datetime as dt
import math
import random

from centinela.operators import clusters, nowcast, people

CASES = "case_id long, evento string, estado string, fecha_inicio_sintomas string, latitud double, longitud double"


def distance(a, b):
    """Great-circle distance in km (haversine)."""
    (p, l), (q, m) = ((math.radians(v) for v in x) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * clusters.EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))


def plain_clusters(rows):
    used = [r for r in rows if r[2] == "confirmado" and r[1] and r[3] and r[4] is not None and r[5] is not None
            and abs(r[4]) <= 90 and abs(r[5]) <= 180 and (r[4], r[5]) != (0, 0)]
    day = [dt.date.fromisoformat(r[3]).toordinal() for r in used]
    parent = list(range(len(used)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(used):
        for j in range(i):
            b = used[j]
            if a[1] == b[1] and abs(day[i] - day[j]) <= 14 and distance(a[4:], b[4:]) <= 1:
                parent[root(i)] = root(j)
    groups = {}
    for i, r in enumerate(used):
        groups.setdefault(root(i), []).append(r)
    return {(min(r[0] for r in g), g[0][1], len(g), min(r[3] for r in g), max(r[3] for r in g)) for g in groups.values() if len(g) >= 3}


def test_clusters_match_union_find(spark):
    rng, start = random.Random(4), dt.date(2024, 1, 1)
    case = lambda i, day, lat, lon, event="Dengue", state="confirmado": (i, event, state, str(start + dt.timedelta(day)), lat, lon)
    rows = [case(i, i * 13, -34.0, -56.0 + i * 0.009) for i in range(40)]  # a long chain through place and time
    rows += [case(100 + i, rng.randrange(40), -30 + rng.random() * 0.05, -55 + rng.random() * 0.05, rng.choice(["Dengue", "Leptospirosis"]))
             for i in range(250)]
    rows += [case(400 + i, i % 60, -31.0, -54.0) for i in range(120)]  # one crowded address
    rows += [case(600 + i, i, 10.0, 180.0 * (-1) ** i) for i in range(4)]  # both sides of the date line
    rows += [case(700, 1, 0.0, 0.0), case(701, 1, 0.0, 0.0), case(702, 1, 0.0, 0.0), case(703, 1, None, 1.0), case(704, 1, float("nan"), 1.0),
             case(705, 1, -31.0, -54.0, None), case(706, 1, -31.0, -54.0, "Dengue", "descartado"), (707, "Dengue", "confirmado", None, -31.0, -54.0)]
    found = clusters.case_clusters(spark.createDataFrame(rows, CASES)).collect()
    assert {(r.foco, r.evento, r.casos, str(r.inicio), str(r.fin)) for r in found} == plain_clusters(rows)
    address = next(r for r in found if r.foco == 400)
    assert (address.latitud, address.longitud) == (-31.0, -54.0)
    assert clusters.case_clusters(spark.createDataFrame([], CASES)).collect() == []


def test_reports_find_their_person(spark):
    rows = [(1, "1.234.567-2", "Ana", "Pérez", "1990-01-02"), (2, None, " ANA ", "perez", "1990-1-2"), (2, None, " ANA ", "perez", "1990-1-2"),
            (3, "1.111.111-1", "Ana", "Pérez", "1990-01-02"), (4, "12345670", "Eva", "Sosa", "1980-05-05"), (5, "S/D", "eva", "SOSA", "1980-05-05"),
            (6, None, "Eva", "Sosa", None), (7, "20000002", "Leo", "Rey", "2000-01-01"), (8, "30000008", "Leo", "Rey", "2000-01-01"),
            (9, None, "Leo", "Rey", "2000-01-01"), (10, "1234567-2", "Ana María", "Pérez", "1990-01-02"), (11, None, " ", "x", "2000-01-01")]
    table = spark.createDataFrame(rows, "notification_id long, cedula string, nombre string, apellido string, fecha_nacimiento string")
    ana = 12345672
    assert {r.notification_id: (r.via, r.cedula_id, r.persona) for r in people.identify(table).collect()} == {
        1: ("id", ana, 1), 2: ("nombre", ana, 1), 3: ("nombre", ana, 1), 4: ("grupo", None, 4), 5: ("grupo", None, 4), 6: ("ninguno", None, 6),
        7: ("id", 20000002, 7), 8: ("id", 30000008, 8), 9: ("grupo", None, 9), 10: ("id", ana, 1), 11: ("ninguno", None, 11)}


def test_nowcast_of_a_small_triangle(spark):
    saturday = dt.date(2024, 8, 31)
    sunday = lambda k: saturday - dt.timedelta(6 + 7 * k)
    rows, number = [], iter(range(1000))

    def reports(n, k, delay):
        for _ in range(n):
            onset = sunday(k)
            rows.append((next(number), "Dengue", str(onset), dt.datetime.combine(onset + dt.timedelta(7 * delay + 2), dt.time(8))))

    reports(4, 3, 0), reports(2, 3, 1), reports(6, 2, 0), reports(3, 2, 2), reports(5, 0, 0), reports(9, 20, 13)
    rows.append((2000, "Zika", str(sunday(0)), dt.datetime(2024, 8, 31, 23, 59)))
    rows.append((2001, "Zika", str(sunday(0)), dt.datetime(2024, 9, 1)))
    table = spark.createDataFrame(rows, "notification_id long, evento string, fecha_inicio_sintomas string, timestamp timestamp_ntz")
    found = {(r.evento, r.semana): (r.notificados, r.estimados) for r in nowcast.nowcast(table, saturday).collect()}
    # Growth after one week: 12 of 10 reports; after two: 15 of 12; then none.
    assert len(found) == 24 and found["Dengue", sunday(3)] == (6, 6.0) and found["Dengue", sunday(2)] == (9, 9.0)
    assert found["Dengue", sunday(0)][0] == 5 and math.isclose(found["Dengue", sunday(0)][1], 5 * 12 / 10 * 15 / 12)
    assert found["Dengue", sunday(1)] == (0, 0.0) and found["Zika", sunday(0)] == (1, 1.0)


def test_clusters_send_no_places_through_the_driver(spark):
    from centinela.operators.clusters import case_clusters

    cases = spark.range(4).selectExpr("id AS case_id", "'Dengue' AS evento", "'confirmado' AS estado", "-34.9 + id * 0.005 AS latitud",
                                      "-56.1D AS longitud", "'2024-03-01' AS fecha_inicio_sintomas").selectExpr(
        "case_id", "evento", "estado", "CAST(latitud AS double) AS latitud", "longitud", "fecha_inicio_sintomas")
    found = case_clusters(cases)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r["foco"], r["casos"]) for r in found.collect()] == [(0, 4)]
