"""Addresses by cell risk, and row numbers, against plain Python over rows made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from centinela.operators import localities
from centinela.operators.ranking import number_rows
from centinela.schemas import ADDRESS_SCHEMA

NAN = float("nan")


def square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def test_addresses_fall_in_cells_of_any_shape(spark, monkeypatch):
    triangle = [[10.0, 0.0], [14.0, 0.0], [10.0, 4.0]]  # not closed
    cells = spark.createDataFrame(
        [(3, [square(0.0, 0.0, 1.0)], "high"), (2, [square(1.0, 0.0, 1.0)], "low"), (5, [square(-8.0, -8.0, 7.0), square(-5.0, -5.0, 1.0)], "medium"),
         (7, [triangle], "medium"), (8, [], "high"), (9, None, "high")], "FID int, geometry array<array<array<double>>>, clase_riesgo string")
    points = {(0.5, 0.5): "h", (1.0, 0.5): "l", (0.0, 0.0): "h", (2.0, 1.0): "l", (2.1, 1.0): "", (-4.5, -4.5): "", (-5.0, -4.5): "m",
              (-1.0, -1.0): "m", (11.0, 1.0): "m", (12.0, 2.0): "m", (13.0, 3.0): "", (9.9, 0.0): "", (None, 0.5): "", (0.5, NAN): "", (1e300, 0.0): ""}
    rows = [("Calle", float(i), None, [" Río  Ñu", "rio nu", None][i % 3], "Sur" if i % 2 else "Norte", y, x) for i, (x, y) in enumerate(points)]
    want = {}
    for (_, _, _, place, region, _, _), risk in zip(rows, points.values()):
        want.setdefault((place and "rio nu", region.lower()), Counter())[risk] += 1
    want = {(*k, sum(c.values()), c["h"], c["m"], c["l"], c[""]) for k, c in want.items()}
    table = spark.createDataFrame(rows + rows[:4], ADDRESS_SCHEMA)
    for bound in (localities.MAX_BROADCAST_POINTS, 0):
        monkeypatch.setattr(localities, "MAX_BROADCAST_POINTS", bound)
        assert {tuple(r) for r in localities.risk_by_locality(table, cells).collect()} == want
    assert {r.sin_celda for r in localities.risk_by_locality(table, cells.limit(0)).collect()} == {r[2] for r in want}
    assert localities.risk_by_locality(table.limit(0), cells).collect() == []


def test_rows_are_numbered_in_order_over_all_tasks(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1, 2, 2, 2, 2, rng.randrange(1000)]) for _ in range(3000)]
    table = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    found = number_rows(table, [F.col("v").asc_nulls_first()], "n").collect()
    assert [r.v for r in sorted(found, key=lambda r: r.n)] == sorted(values, key=lambda v: -1 if v is None else v)
    assert sorted(r.n for r in found) == list(range(3000))
    assert number_rows(table.limit(0), [F.col("v")]).collect() == []
