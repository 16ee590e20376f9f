"""Opening cases continuously from stream arrivals.

Case state lives in tables, not in stream state: the stored cases (read
only) and a table of stream candidates, one row per delivery. Each
micro-batch appends its candidates, then recomputes the new cases of the
(person, disease) groups it touched from all candidates of those groups,
so the result after any sequence of batches equals opening every candidate
at once in (onset, notification_id) order. Candidates are stored by hash
bucket of (person, disease), so a batch reads only the buckets it touched.
A late report with an early onset therefore re-decides its group instead
of being judged against cases opened out of order. Each batch writes, to
its own batch_id folders, only the cases of the groups it touched and then
the list of those groups; the current cases of a group are those of the
latest batch that lists it. A batch's output thus grows with what it
touched, not with every case opened so far, a re-run batch writes nothing
twice, and a restart opens nothing twice. No watermark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from centinela.functions.ids import clean_id
from centinela.operators.cases import KEY, open_cases, split_valid
from centinela.operators.messages import DELIVERY_KEY, accepted_rows, classify_deliveries
from centinela.sources.tables import write_once

# Candidates are stored in this many hash buckets of (person, disease); a batch reads only those it touches.
GROUP_BUCKETS = 32


def group_bucket(cedula: str = "cedula", evento: str = "evento"):
    return F.pmod(F.xxhash64(clean_id(cedula), F.col(evento)), F.lit(GROUP_BUCKETS)).cast("int")


def first_delivery_per_notification(candidates: DataFrame) -> DataFrame:
    """One delivery per notification_id: the smallest (topic, kpartition, koffset)."""
    best = F.min(F.struct(*DELIVERY_KEY, "evento", "cedula", "fecha_inicio_sintomas"))
    return candidates.groupBy("notification_id").agg(best.alias("d")).select(
        "notification_id", "d.*")


class StreamCaseOpener:
    """foreachBatch handler keeping candidate and case snapshots under `root`."""

    def __init__(self, root: str, existing: DataFrame, days: int = 30):
        self.root = root.rstrip("/")
        self.existing = existing
        self.days = days

    def _latest(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        try:
            df = spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None
        return df.where(F.col("batch_id") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fields = ["evento", "cedula", "fecha_inicio_sintomas"]
        arrived = (accepted_rows(classify_deliveries(batch), fields).select(*DELIVERY_KEY, "notification_id", *fields)
                   .withColumn("group_bucket", group_bucket()))
        seen = self._latest(spark, "candidates", batch_id)
        if seen is not None:
            arrived = arrived.join(seen.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
        write_once(arrived.repartition("group_bucket"), f"{self.root}/candidates/batch_id={batch_id}",
                   partition_by=["group_bucket"])
        try:
            fresh = spark.read.parquet(f"{self.root}/candidates/batch_id={batch_id}")
        except AnalysisException:
            return  # nothing new arrived in this batch
        buckets = [r[0] for r in fresh.select("group_bucket").distinct().collect()]  # at most GROUP_BUCKETS
        touched = split_valid(fresh)[0].select(*KEY).distinct()
        all_candidates = (spark.read.parquet(f"{self.root}/candidates")
                          .where((F.col("batch_id") <= batch_id) & F.col("group_bucket").isin(*buckets)))
        group_candidates = split_valid(first_delivery_per_notification(all_candidates))[0].join(
            touched, KEY, "left_semi")
        reopened = open_cases(group_candidates, self.existing, self.days)
        # Cases first, then the groups they settle: until the group list is
        # written, readers keep the groups' earlier cases.
        write_once(reopened, f"{self.root}/cases/batch_id={batch_id}")
        write_once(touched, f"{self.root}/groups/batch_id={batch_id}")


def start_stream_case_opening(deliveries: DataFrame, root: str, existing: DataFrame, checkpoint: str,
                              days: int = 30, available_now: bool = True) -> StreamingQuery:
    writer = (deliveries.writeStream.foreachBatch(StreamCaseOpener(root, existing, days))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_cases(spark: SparkSession, root: str) -> DataFrame:
    """Current cases opened from the stream: for each (person, disease), the cases of the latest batch
    that settled it (empty when none was opened)."""
    base = root.rstrip("/")
    try:
        groups = spark.read.parquet(f"{base}/groups")
        cases = spark.read.parquet(f"{base}/cases")
    except AnalysisException:
        return spark.createDataFrame([], "case_id bigint, cedula_id bigint, evento string, onset date, "
                                         "estado string, AE int, SE int")
    latest = groups.groupBy(*KEY).agg(F.max("batch_id").alias("batch_id"))
    columns = [c for c in cases.columns if c != "batch_id"]
    return cases.join(latest, [*KEY, "batch_id"], "left_semi").select(*columns)
