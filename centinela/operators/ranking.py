"""Ranking and running sums that stay spread over many tasks.

A window partitioned only by a coarse group (a topic, a class label, the
whole table) puts the whole group into one task. These helpers
split the group by a bucket column that is monotone with the sort order:
each bucket is ranked on its own, and the per-bucket row counts (one row
per bucket, a small table) give every bucket its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from centinela.session import fresh_path


def rank_in_buckets(df: DataFrame, group: list[str], bucket: Column, order: list[Column],
                    name: str = "rank", bucket_desc: bool = False) -> DataFrame:
    """Add a 1-based gap-free position `name` within each `group`, in `order`.

    `bucket` must not decrease along `order` (or not increase when
    `bucket_desc`), and NULL buckets sort first (last when descending).
    """
    tagged = df.withColumn("_bucket", bucket)
    bucket_order = F.col("_bucket").desc_nulls_last() if bucket_desc else F.col("_bucket").asc_nulls_first()
    counts = tagged.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(g).alias(f"_g_{i}") for i, g in enumerate(group)],
                            F.col("_bucket").alias("_g_bucket"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order)
    ranked = tagged.withColumn("_r", F.row_number().over(inner))
    cond = [F.col(g).eqNullSafe(F.col(f"_g_{i}")) for i, g in enumerate(group)]
    cond.append(F.col("_bucket").eqNullSafe(F.col("_g_bucket")))
    joined = ranked.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_r")).alias(name))


def number_rows(df: DataFrame, order: list[Column], name: str = "row") -> DataFrame:
    """Add the position `name` (0, 1, ...) of each row of the whole table in `order`.

    The sorted table is written once with each row's task and place in it; only the
    row count of each task reaches the driver. Equal rows are dealt over tasks, too.
    """
    path = fresh_path(df.sparkSession, "numbered")
    df.withColumn("_tie", F.rand(0)).orderBy(*order, "_tie").select(
        *df.columns, F.monotonically_increasing_id().alias("_id")).write.parquet(path)
    written = df.sparkSession.read.parquet(path)
    task = F.shiftright("_id", 33)
    counts = dict(written.groupBy(task).count().collect())
    before, total = [], 0
    for t in range(max(counts, default=0) + 1):
        before.append(total)
        total += counts.get(t, 0)
    offset = F.element_at(F.array(*[F.lit(b).cast("bigint") for b in before]), task.cast("int") + 1)
    return written.select(*df.columns, (offset + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias(name))


def bucketed_running_sum(df: DataFrame, group: list[str], order_col: str, value_cols: list[str],
                         bucket: Column, descending: bool = False) -> DataFrame:
    """Running sums of `value_cols` along `order_col` (one row per distinct order value).

    Each output column `cum_<v>` holds the sum over rows at or before the
    current order value. Bucket totals provide the offsets.
    """
    tagged = df.withColumn("_bucket", bucket)
    b_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    o_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    totals = tagged.groupBy(*group, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group).orderBy(b_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"_g_{i}") for i, g in enumerate(group)],
                            F.col("_bucket").alias("_g_bucket"), *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    inner = Window.partitionBy(*group, "_bucket").orderBy(o_order).rowsBetween(Window.unboundedPreceding, 0)
    run = tagged.select(*df.columns, "_bucket", *[F.sum(v).over(inner).alias(f"_r_{v}") for v in value_cols])
    cond = [F.col(g).eqNullSafe(F.col(f"_g_{i}")) for i, g in enumerate(group)]
    cond.append(F.col("_bucket").eqNullSafe(F.col("_g_bucket")))
    joined = run.join(offsets, cond, "inner")
    return joined.select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_r_{v}")).alias(f"cum_{v}")
                                        for v in value_cols])
