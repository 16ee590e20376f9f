"""Sources and sinks: round trips keep rows and types."""

import json
import os

import pytest

from centinela.operators import messages as msg
from centinela.operators.notifications import one_per_notification
from centinela.schemas import SHARED_FIELDS, TOPIC_FIELDS


def test_published_messages_parse_back_to_the_row(spark, data_dir):
    store = one_per_notification(spark.read.parquet(f"{data_dir}/sf0.001/notif_store.parquet"))
    messages, unrouted = msg.encode_messages(store)
    rows = {r["notification_id"]: r.asDict() for r in store.collect()}
    checked = 0
    for m in messages.collect():
        payload = json.loads(m["value"])
        row = rows[int(m["key"])]
        assert m["topic"] in TOPIC_FIELDS
        own = {n for n, _ in TOPIC_FIELDS[m["topic"]]}
        for k, v in payload.items():
            if k == "timestamp":
                assert v.startswith(row["timestamp"].strftime("%Y-%m-%d %H:%M:%S"))
            elif isinstance(v, float):
                assert v == pytest.approx(row[k])
            else:
                assert v == row[k]
            assert k in own or k in {n for n, _ in SHARED_FIELDS} or k == "timestamp"
        checked += 1
    assert checked > 0 and checked + unrouted.count() == store.count()
    assert all("\\u00" not in m["value"] for m in messages.limit(50).collect())


def test_absent_from_keeps_null_keys_and_reads_only_the_range(spark):
    from centinela.sources.tables import absent_from

    table = spark.createDataFrame([(i,) for i in range(1, 1001)] + [(None,)], "notification_id bigint")
    new = spark.createDataFrame([(5, "a"), (1500, "b"), (None, "c"), (999, "d"), (999, "d")],
                                "notification_id bigint, v string")
    got = sorted((tuple(r) for r in absent_from(new, table, "notification_id").collect()), key=repr)
    assert got == sorted([(1500, "b"), (None, "c")], key=repr)
    empty = new.where("false")
    assert absent_from(empty, table, "notification_id").count() == 0


def test_key_ranges_merge_adjacent_blocks(spark):
    from centinela.sources.tables import KEY_BLOCK, _key_ranges

    ids = [3, KEY_BLOCK + 7, 10 * KEY_BLOCK, 10 * KEY_BLOCK + 1, None]
    new = spark.createDataFrame([(i,) for i in ids], "notification_id bigint")
    assert _key_ranges(new, "notification_id") == [(0, 2 * KEY_BLOCK - 1), (10 * KEY_BLOCK, 11 * KEY_BLOCK - 1)]
    assert _key_ranges(new.where("notification_id IS NULL"), "notification_id") == []
