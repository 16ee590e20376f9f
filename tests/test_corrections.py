"""Corrections of stored reports by deliveries made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from centinela.operators import corrections
from centinela.schemas import MESSAGE_SCHEMA, payload_schema

STORED = {"nombre": "Ana", "cedula": "1", "latitud": -30.5, "edad": 42, "fecha_inicio_sintomas": "2024-1-5", "evento": "Dengue",
          "fiebre": "S", "plaquetas": 7}


def store_of(spark, ids):
    fields = [f for f in payload_schema().fields if f.name != "timestamp"]
    rows = [(i, "notif_dengue", *[STORED.get(f.name) for f in fields]) for i in ids]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return spark.createDataFrame(rows, f"notification_id long, topic string, {types}").withColumn("timestamp", F.lit(None).cast("timestamp"))


def deliveries(spark, *sent):
    """(key, hour, changed fields or text, topic) as deliveries in the order given."""
    rows = []
    for offset, (key, hour, change, *topic) in enumerate(sent):
        text = change if isinstance(change, str) else json.dumps({**STORED, **change})
        rows.append((*(topic or ["notif_dengue"]), 0, offset, dt.datetime(2024, 9, 1, hour), str(key).encode(), text.encode()))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_only_the_newest_accepted_delivery_corrects(spark):
    store = store_of(spark, [1, 1, 2, 3, 4, 5, 6])
    sent = deliveries(
        spark, (1, 5, {"edad": 43, "fiebre": None, "fecha_inicio_sintomas": "2024-02-01"}), (1, 4, {"nombre": "Eva"}),
        (2, 1, {"edad": 42.0, "latitud": -30.50, "timestamp": "2024-01-01 00:00:00"}), (3, 1, {"edad": 42.5, "plaquetas": "8", "nombre": 5, "latitud": "x"}),
        (4, 1, {"nombre": "Eva"}), (4, 1, {}), (5, 1, {"evento": "Leptospirosis"}, "notif_leptospirosis"), (5, 2, {"evento": "dengue"}),
        (6, 1, '{"evento": "Dengue", "edad": 1e0, "otro": 3}'), (6, 2, '{"evento": "Dengue", "edad": 9} {}'), (99, 1, {"edad": 1}))
    found = corrections.find_corrections(store, sent)
    day = dt.date(2024, 1, 5)
    assert {tuple(r)[:1] + (r.recibida.hour, tuple(r.campos), r.onset_antes, r.onset_ahora) for r in found.collect()} == {
        (1, 5, ("edad", "fecha_inicio_sintomas", "fiebre"), day, dt.date(2024, 2, 1)), (5, 1, ("evento",), day, day), (6, 1, ("edad",), day, day)}
    fixed = corrections.apply_corrections(store, found)
    rows = {r.notification_id: r for r in fixed.collect()}
    assert fixed.columns == store.columns and fixed.count() == 6
    assert (rows[1].edad, rows[1].fiebre, rows[1].nombre, rows[5].topic, rows[6].edad, rows[6].nombre) == (43, None, "Ana", "notif_leptospirosis", 1, "Ana")
    assert rows[3] == store.where("notification_id = 3").first()
    assert corrections.find_corrections(fixed, sent).collect() == []
