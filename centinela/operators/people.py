"""Who a report is about: record linkage by ID, then by name and birth date."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centinela.functions.dates import parse_ymd
from centinela.functions.ids import PLACEHOLDER_ID, clean_id, id_verdict
from centinela.functions.text import plain_text
from centinela.operators.notifications import one_per_notification

NAME_KEY = ["nombre_key", "apellido_key", "birth"]


def identify(notifs: DataFrame) -> DataFrame:
    """(notification_id, via, cedula_id, persona) of every report.

    `via` is the first step that places it: 'id', by its own valid ID; 'nombre',
    because its name and birth date occur with exactly one valid ID; 'grupo', with
    all other reports of that name and birth date; 'ninguno', alone. `persona` is
    the smallest notification_id of the person. Only reports that carry no valid ID
    look for one by name, so two valid IDs never become one person.
    """
    own = clean_id("cedula")
    valid = (id_verdict("own") == "valid") & (F.col("own") != int(PLACEHOLDER_ID.replace(".", "").replace("-", "")))
    reports = one_per_notification(notifs, ["cedula", "nombre", "apellido", "fecha_nacimiento"]).select(
        "notification_id", own.alias("own"), plain_text("nombre").alias("nombre_key"),
        plain_text("apellido").alias("apellido_key"), parse_ymd("fecha_nacimiento").alias("birth")).select(
        "notification_id", F.when(valid, F.col("own")).alias("own"), *NAME_KEY)
    # IDs of a name are compared by their least and greatest: a name of many reports is one row per task.
    owners = reports.where("own IS NOT NULL").groupBy(*NAME_KEY).agg(F.min("own").alias("least"), F.max("own").alias("greatest")).where(
        "least = greatest").select(*NAME_KEY, F.col("least").alias("by_name"))
    named = F.col("nombre_key").isNotNull() & F.col("apellido_key").isNotNull() & F.col("birth").isNotNull()
    via = (F.when(F.col("own").isNotNull(), "id").when(F.col("by_name").isNotNull(), "nombre").when(named, "grupo").otherwise("ninguno"))
    placed = reports.join(owners, NAME_KEY, "left").select(
        "notification_id", via.alias("via"), F.coalesce("own", "by_name").alias("cedula_id"), *NAME_KEY)
    name = F.concat_ws("\u0001", *NAME_KEY)
    person = (F.when(F.col("cedula_id").isNotNull(), F.concat(F.lit("id "), F.col("cedula_id").cast("string")))
              .when(F.col("via") == "grupo", F.concat(F.lit("name "), name)))
    placed = placed.withColumn("person", person)
    first = placed.where("person IS NOT NULL").groupBy("person").agg(F.min("notification_id").alias("first"))
    return placed.join(first, "person", "left").select(
        "notification_id", "via", "cedula_id", F.coalesce("first", "notification_id").alias("persona"))
