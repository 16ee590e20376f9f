"""Corrections that sources send again for reports already stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from centinela.functions.dates import parse_ymd
from centinela.operators import messages as msg
from centinela.operators.notifications import one_per_notification
from centinela.schemas import payload_schema
from centinela.sources.tables import update_by_key

KEY = "notification_id"
LOG_COLUMNS = [KEY, "recibida", "campos", "onset_antes", "onset_ahora"]
# Declared payload fields that a correction can change; the payload's own time is none.
FIELDS = [f for f in payload_schema().fields if f.name != "timestamp"]


def newest_payloads(messages: DataFrame) -> DataFrame:
    """(notification_id, recibida, sent): the newest accepted delivery of each report, with each field's JSON type and value."""
    accepted = msg.classify_deliveries(messages).where("reason IS NULL").select(
        F.col("key_text").try_cast("bigint").alias(KEY), "value_text", F.struct("ktimestamp", *msg.DELIVERY_KEY).alias("arrival"))
    newest = accepted.groupBy(KEY).agg(F.max("arrival").alias("arrival"), F.max_by("value_text", "arrival").alias("text"))
    fields = F.try_variant_get(F.try_parse_json("text"), "$", "map<string,variant>")
    return newest.select(KEY, F.col("arrival.ktimestamp").alias("recibida"), F.transform_values(fields, lambda _, v: F.struct(
        F.coalesce(F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0), F.lit("VOID")).alias("kind"),
        F.try_variant_get(v, "$", "string").alias("text"), F.try_variant_get(v, "$", "double").alias("number"))).alias("sent"))


def corrected(sent: Column, stored: Column, kind: T.DataType) -> Column:
    """A field's value after the correction: JSON null clears it; a missing field or a value of another type leaves it."""
    if isinstance(kind, T.StringType):
        return F.when(sent["kind"] == "VOID", F.lit(None)).when(sent["kind"] == "STRING", sent["text"]).otherwise(stored)
    fits = sent["kind"].isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT")
    if isinstance(kind, T.IntegerType):
        fits = fits & (sent["number"] == F.floor(sent["number"])) & sent["number"].between(-2 ** 31, 2 ** 31 - 1)
    return F.when(sent["kind"] == "VOID", F.lit(None)).when(fits, sent["number"]).otherwise(stored)


def changed_fields(fields: list[T.StructField], kind: T.DataType) -> Column:
    """Names of the fields of one type that the payload in `sent` changes."""
    same = [f.name for f in fields if f.dataType == kind]
    names = F.array(*map(F.lit, same))
    stored = F.map_from_arrays(names, F.array(*[F.col(n) if isinstance(kind, T.StringType) else F.col(n).cast("double") for n in same]))

    def differs(name: Column) -> Column:
        before = F.try_element_at(stored, name)
        return ~corrected(F.try_element_at(F.col("sent"), name), before, kind).eqNullSafe(before)

    return F.filter(names, differs)


def find_corrections(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored reports that their newest delivery changes: LOG_COLUMNS, the new topic and every field's new value."""
    met = one_per_notification(store, [f.name for f in FIELDS]).join(newest_payloads(messages), KEY)
    campos = F.array_sort(F.concat(*[changed_fields(FIELDS, kind) for kind in (T.StringType(), T.IntegerType(), T.DoubleType())]))
    after = {f.name: corrected(F.try_element_at("sent", F.lit(f.name)), F.col(f.name), f.dataType).cast(f.dataType) for f in FIELDS}
    return met.withColumn("campos", campos).where(F.size("campos") > 0).select(
        KEY, "recibida", "campos", parse_ymd("fecha_inicio_sintomas").alias("onset_antes"),
        parse_ymd(after["fecha_inicio_sintomas"]).alias("onset_ahora"), msg.topic_of(after["evento"]).alias("topic"),
        *[value.alias(name) for name, value in after.items()])


def apply_corrections(store: DataFrame, found: DataFrame) -> DataFrame:
    """The store, one row per report, with the result of `find_corrections` taken over."""
    changes = found.select(KEY, *[c for c in found.columns if c in store.columns and c != KEY])
    return update_by_key(one_per_notification(store, store.columns), changes, [KEY]).select(*store.columns)
