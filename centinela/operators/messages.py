"""Notification messages: routing, encoding, decoding, acceptance and keys.

A delivery of the raw stream is (topic, kpartition, koffset, ktimestamp,
key, value) with a binary key (the notification_id as decimal text) and a
binary UTF-8 JSON value. One mistyped field (an age sent as 42.0) is NULL and
never voids the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from centinela.functions.json import is_one_object
from centinela.operators.ranking import rank_in_buckets
from centinela.schemas import DISEASE_TOPICS, SHARED_FIELDS, TOPIC_DISEASE, TOPIC_FIELDS, payload_schema, text_schema

DELIVERY_KEY = ["topic", "kpartition", "koffset"]


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def topic_of(evento: Column | str) -> Column:
    """Topic of a disease name, exact and case-sensitive; NULL for any other value."""
    e = F.col(evento) if isinstance(evento, str) else evento
    return F.try_element_at(_map_literal(DISEASE_TOPICS), e)


def disease_of(topic: Column | str) -> Column:
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.try_element_at(_map_literal(TOPIC_DISEASE), t)


def typed(raw: Column, dtype: T.DataType) -> Column:
    """Type one field read by `text_schema`; NULL where its text doesn't fit."""
    return raw if isinstance(dtype, (T.StringType, T.IntegerType)) else raw.try_cast(dtype)


def parse_payloads(messages: DataFrame, extra: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Add `payload` (typed struct of every declared field), `is_object` and the key and value texts."""
    schema = payload_schema(None, extra)
    value_text = F.col("value").cast("string")
    with_raw = messages.withColumn("value_text", value_text).withColumn("key_text", F.col("key").cast("string")) \
        .withColumn("_raw", F.from_json(value_text, text_schema(schema))).withColumn("is_object", is_one_object(value_text))
    payload = F.struct(*[typed(F.col(f"_raw.{f.name}"), f.dataType).alias(f.name) for f in schema.fields])
    return with_raw.withColumn("payload", F.when(F.col("is_object"), payload)).drop("_raw")


def reject_reason() -> Column:
    """First failing check of a parsed delivery, or NULL when it is accepted."""
    key_ok = F.coalesce(F.col("key_text").rlike(r"^[0-9]+$"), F.lit(False))
    event_ok = F.coalesce(F.col("payload.evento") == disease_of("topic"), F.lit(False))
    return (F.when(~F.col("is_object"), F.lit("unparseable"))
            .when(~key_ok, F.lit("no_key"))
            .when(~event_ok, F.lit("unknown_event")))


def classify_deliveries(messages: DataFrame, extra: list[tuple[str, T.DataType]] | None = None,
                        distinct: bool = True) -> DataFrame:
    """Parsed deliveries (replays once when `distinct`) with `reason` (NULL = accepted)."""
    if distinct:
        messages = messages.dropDuplicates(DELIVERY_KEY)
    return parse_payloads(messages, extra).withColumn("reason", reject_reason())


def accepted_rows(classified: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Accepted deliveries flattened: delivery key, notification_id and payload fields."""
    chosen = fields if fields is not None else [f.name for f in payload_schema().fields]
    return classified.where(F.col("reason").isNull()).select(
        *DELIVERY_KEY, "ktimestamp", F.col("key_text").try_cast("bigint").alias("notification_id"),
        *[F.col(f"payload.{c}").alias(c) for c in chosen])


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Per topic: accepted deliveries (replays once), those with a payload time, and the lag from
    payload time to broker time in hours (mean, exact median and 90th percentile, max).

    Lags are taken in whole minutes (floor). Exact percentiles keep one count
    per distinct lag value in each partial aggregate, so their state is bounded
    by the range of lags, not by the number of messages in a topic.
    """
    accepted = accepted_rows(classify_deliveries(messages), ["timestamp"])
    def epoch(c: str) -> Column:
        return F.col(c).cast("timestamp").cast("double")

    seconds = epoch("ktimestamp") - epoch("timestamp")
    timed = accepted.select("topic", F.floor(seconds / 60).alias("lag_minutes"))
    return timed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("lag_minutes").alias("timed"),
        (F.avg("lag_minutes") / 60).alias("mean_hours"),
        (F.percentile("lag_minutes", 0.5) / 60).alias("median_hours"),
        (F.percentile("lag_minutes", 0.9) / 60).alias("p90_hours"),
        (F.max("lag_minutes") / 60).alias("max_hours"))


def topic_columns(topic: str, extra: list[tuple[str, T.DataType]] | None = None) -> list[str]:
    return [f.name for f in payload_schema(topic, extra).fields]


def route_messages(messages: DataFrame) -> DataFrame:
    """Disease name of each JSON delivery mapped to its topic; anything else is rejected."""
    parsed = parse_payloads(messages.dropDuplicates(DELIVERY_KEY)).where("is_object")
    routed = topic_of(F.col("payload.evento"))
    return parsed.select(*DELIVERY_KEY, F.col("payload.evento").alias("evento"),
                         routed.alias("routed_topic"), routed.isNull().alias("rejected"))


def timestamp_text(ts: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, with the microseconds only when there are any."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def encode_messages(notifs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, unrouted): keyed JSON messages per disease topic, and the notifications with no topic.

    The value holds the shared fields, the topic's own fields and the
    payload time; NULL fields are left out and accents stay unescaped.
    """
    routed = notifs.withColumn("_topic", topic_of("evento"))
    shared = [n for n, _ in SHARED_FIELDS]
    value = None
    for topic, fields in TOPIC_FIELDS.items():
        cols = [F.col(c) for c in shared] + [F.col(n) for n, _ in fields] + [
            timestamp_text(F.col("timestamp")).alias("timestamp")]
        encoded = F.to_json(F.struct(*cols))
        value = (F.when(F.col("_topic") == topic, encoded) if value is None
                 else value.when(F.col("_topic") == topic, encoded))
    messages = routed.where(F.col("_topic").isNotNull()).select(
        F.col("_topic").alias("topic"), F.col("notification_id").cast("string").alias("key"), value.alias("value"))
    unrouted = routed.where(F.col("_topic").isNull()).drop("_topic")
    return messages, unrouted


# Reports without a timestamp are numbered in runs of this many notification IDs per task.
NULL_TIME_BUCKET_IDS = 1_000_000


def sequence_keys(notifs: DataFrame) -> DataFrame:
    """Producer keys '1', '2', ... per topic in (timestamp asc NULL last, notification_id) order.

    Ranked per (topic, hour of timestamp) and offset by the counts of earlier
    hours, so neither a topic nor a busy day is one task. Reports without a
    timestamp come last and are split by ranges of notification_id instead.
    """
    ts = F.col("timestamp")
    hour = F.year(ts) * 100000 + F.dayofyear(ts) * 100 + F.hour(ts)
    bucket = F.struct(F.coalesce(hour, F.lit(10 ** 9)).alias("h"),
                      F.when(ts.isNull(), F.floor(F.col("notification_id") / NULL_TIME_BUCKET_IDS)).alias("i"))
    ranked = rank_in_buckets(notifs.select("topic", "notification_id", "timestamp"), ["topic"], bucket,
                             [F.col("timestamp").asc_nulls_last(), F.col("notification_id").asc()], name="_seq")
    return ranked.select("topic", "notification_id", F.col("_seq").cast("string").alias("seq_key"))


def latest_per_topic(notifs: DataFrame, n: int = 200) -> DataFrame:
    """Newest `n` notifications of each topic (timestamp desc NULL last, then notification_id desc).

    The rank filter is planned as a per-partition top-n before the shuffle,
    so each topic's task receives at most n rows per input partition.
    """
    w = Window.partitionBy("topic").orderBy(F.col("timestamp").desc_nulls_last(), F.col("notification_id").desc())
    return (notifs.select("topic", "notification_id", "timestamp")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n))
