"""Properties of case opening and the series, on the generated tables and on random inputs."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from centinela.operators import  spatial


def _store(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/notif_store.parquet")


def test_presence_never_turns_absent(spark, data_dir):
    grid = spark.read.parquet(f"{data_dir}/sf0.01/grid_cells.parquet")
    cs = spark.read.parquet(f"{data_dir}/sf0.01/case_store.parquet")
    upd = spatial.update_presence(grid, cs)
    assert upd.where((F.col("dengue_SA_before") == 1) & (F.col("dengue_SA") != 1)).count() == 0
    assert upd.where(F.col("dengue_SA_before").isNull() & F.col("dengue_SA").isNotNull()).count() == 0


def python_fold(days):
    opened, last = [], None
    for d in sorted(set(days)):
        if last is None or d - last > 30:
            opened.append(d)
            last = d
    return opened


def python_arrival_fold(reports, days=30):
    """reports: (notification_id, onset day, arrival or None); every report is compared with all cases opened so far."""
    opened = []
    for nid, day, _ in sorted(reports, key=lambda r: (r[2] is None, r[2] or 0, r[0])):
        if all(abs(day - d) > days for d, _ in opened):
            opened.append((day, nid))
    return sorted(opened)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["finalizado", "en proceso"]),
                          st.sampled_from(["PCR", "serología"]),
                          st.sampled_from([None, "positivo", "negativo", "indeterminado"])),
                min_size=1, max_size=30))
def test_tie_group_numbering_matches_a_plain_sort(spark, rows):
    from centinela.operators import labs

    d0 = dt.date(2024, 1, 1)
    data = [("12345672", "Dengue", None if d is None else d0 + dt.timedelta(days=d), e, t, r) for d, e, t, r in rows]
    lab = spark.createDataFrame(data, "cedula string, evento string, fecha_muestra date, estado string, "
                                      "test string, resultado string")
    got = sorted((r["lab_seq"], r["fecha_muestra"], r["estado"], r["test"], r["resultado"])
                 for r in labs.expand_lab_seq(labs.lab_seq_groups(lab)).collect())

    ordered = sorted(data, key=lambda r: ((r[2] is not None, r[2] or d0), r[3], r[4], (r[5] is not None, r[5] or "")))
    assert got == [(i + 1, r[2], r[3], r[4], r[5]) for i, r in enumerate(ordered)]
