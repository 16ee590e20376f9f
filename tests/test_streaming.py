"""Streaming jobs: restart from the checkpoint loses and repeats nothing; results equal the batch ones."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from centinela.operators import messages as msg
from centinela.streaming import cases as stream_cases


@pytest.fixture(scope="module")
def deliveries(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/notif_messages.parquet")


def land(df, folder):
    df.write.parquet(folder)


def split_by_time(deliveries, scratch):
    """Two landing folders: later broker times first, then earlier ones, with one replay in both."""
    cut = deliveries.approxQuantile("koffset", [0.5], 0.0)[0]
    late, early = deliveries.where(F.col("koffset") > cut), deliveries.where(F.col("koffset") <= cut)
    replay = late.limit(3)
    land(late, f"{scratch}/landing/a")
    return early.unionByName(replay), f"{scratch}/landing/*/*.parquet"


def batch_accepted(deliveries):
    acc = msg.accepted_rows(msg.classify_deliveries(deliveries), ["evento"])
    return sorted((r["topic"], r["kpartition"], r["koffset"]) for r in acc.collect())


def test_stream_batches_redecide_only_touched_groups(spark, scratch):
    import datetime as dt
    import json

    schema = "topic string, kpartition int, koffset bigint, ktimestamp timestamp_ntz, key binary, value binary"
    t = dt.datetime(2024, 9, 1)

    def delivery(offset, nid, cedula, onset):
        # made-up report for the test
        value = json.dumps({"evento": "Dengue", "cedula": cedula, "fecha_inicio_sintomas": onset})
        return ("notif_dengue", 0, offset, t, str(nid).encode(), value.encode())

    existing = spark.createDataFrame([], "case_id bigint, cedula_id bigint, evento string, onset date")
    opener = stream_cases.StreamCaseOpener(f"{scratch}/stream_cases", existing)
    opener(spark.createDataFrame([delivery(1, 10, "12345672", "2024-02-10"),
                                  delivery(2, 20, "23456783", "2024-03-01")], schema), 0)
    later = spark.createDataFrame([delivery(3, 30, "12345672", "2024-01-21")], schema)
    opener(later, 1)
    opener(later, 1)  # the same batch again, as after a failure before the commit
    got = sorted((r["case_id"], str(r["onset"])) for r in stream_cases.read_stream_cases(
        spark, f"{scratch}/stream_cases").collect())
    # the earlier onset now opens its person's case and covers the 2024-02-10 report; the other group is kept
    assert got == [(20, "2024-03-01"), (30, "2024-01-21")]
