"""Forecasts over report histories made up for the tests."""

import datetime as dt

import numpy as np

from centinela.operators import forecast

LAST = 2851  # the week of 2024-08-25
NOTIFS = "notification_id long, evento string, fecha_inicio_sintomas string, timestamp timestamp"


def history(seed=1, disease="Dengue", weeks=330):
    """Reports with a yearly wave; a third arrive a week late."""
    rng, rows = np.random.default_rng(seed), []
    for week in range(LAST - weeks, LAST + 1):
        for _ in range(rng.poisson(15 + 12 * np.sin(2 * np.pi * week / 52))):
            sunday = dt.datetime(1970, 1, 4) + dt.timedelta(7 * week)
            rows.append((disease, str(sunday.date()), sunday + dt.timedelta(7 * int(rng.random() < 0.33))))
    return [(i, *r) for i, r in enumerate(rows)]


def test_forecasts_beat_repeating_the_last_count(spark):
    rows = history()
    table = spark.createDataFrame(rows + rows[:50] + [(-1, "Dengue", "sin dato", dt.datetime(2024, 1, 1)), (-2, "Raro", "2024-01-01", None)], NOTIFS)
    found = forecast.forecast(table, LAST).collect()
    assert len(found) == len({(r.origen, r.horizonte) for r in found}) == 53 * 4
    assert all(0 <= r.inferior <= r.pronostico <= r.superior and r.semana == r.origen + dt.timedelta(7 * r.horizonte) for r in found)
    assert {r.observado is None for r in found if r.semana > dt.date(2024, 8, 31)} == {True}
    past = [r for r in found if r.observado is not None]
    seen = lambda sunday: sum(d == str(sunday) and t.date() <= sunday + dt.timedelta(6) for _, _, d, t in rows)
    assert all(r.observado == sum(d == str(r.semana) for _, _, d, _ in rows) for r in past)
    error = np.mean([abs(r.pronostico - r.observado) for r in past])
    assert error < np.mean([abs(seen(r.origen) - r.observado) for r in past])
    assert 0.7 <= np.mean([r.inferior <= r.observado <= r.superior for r in past]) <= 0.95
    mean = forecast.forecast_errors(spark.createDataFrame(found)).collect()
    assert {r.horizonte: r.semanas for r in mean} == {1: 52, 2: 51, 3: 50, 4: 49}
    assert abs(sum(r.error * r.semanas for r in mean) / len(past) - error) < 1e-9


def test_later_reports_leave_a_forecast_as_it_was(spark):
    rows, origin = history(), dt.date(2024, 3, 3)
    early = [r for r in rows if r[3].date() <= origin + dt.timedelta(6)]
    of = lambda data: {r.horizonte: tuple(r)[4:7] for r in forecast.forecast(spark.createDataFrame(data, NOTIFS), LAST).collect() if r.origen == origin}
    assert of(rows) == of(early) and len(of(rows)) == 4
    assert forecast.forecast(spark.createDataFrame([], NOTIFS), LAST).collect() == []
