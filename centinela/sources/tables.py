"""Lake tables addressed by folder and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as Parquet under `root`."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, path_or_name: str, fmt: str = "parquet") -> DataFrame:
    """A lake table by path, or a catalog table by name when no '/' is given."""
    if "/" not in path_or_name and spark.catalog.tableExists(path_or_name):
        return spark.table(path_or_name)
    return spark.read.format(fmt).load(path_or_name)


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists",
                   partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> str:
    """Write `df` to a new location and return it; snapshots never replace what they read."""
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Keys of a batch are looked up in blocks of this many consecutive integer keys ...
KEY_BLOCK = 1 << 20
# ... as at most this many ranges of blocks; a batch touching more uses one [min, max] range.
MAX_KEY_RANGES = 64


def _key_ranges(new: DataFrame, key: str) -> list[tuple[int, int]]:
    """Inclusive ranges covering the non-NULL integer keys of `new`: runs of adjacent key blocks."""
    blocks = sorted(r[0] for r in new.where(F.col(key).isNotNull())
                    .select(F.floor(F.col(key) / KEY_BLOCK).alias("b")).distinct()
                    .limit(MAX_KEY_RANGES * 4 + 1).collect())
    if len(blocks) > MAX_KEY_RANGES * 4:
        lo, hi = new.agg(F.min(key), F.max(key)).first()
        return [(lo, hi)]
    runs: list[list[int]] = []
    for b in blocks:
        if runs and b == runs[-1][1] + 1:
            runs[-1][1] = b
        else:
            runs.append([b, b])
    if len(runs) > MAX_KEY_RANGES:
        return [(runs[0][0] * KEY_BLOCK, (runs[-1][1] + 1) * KEY_BLOCK - 1)]
    return [(a * KEY_BLOCK, (b + 1) * KEY_BLOCK - 1) for a, b in runs]


def absent_from(new: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Rows of `new` whose integer `key` does not occur in `table` (NULL keys never match, so they stay).

    `new` is a small batch and `table` a large one whose keys grow over time,
    such as the notification store. The table is cut to the key ranges the
    batch touches (runs of key blocks, a bounded number of them) with literal
    bounds before the anti-join; Parquet row-group statistics prune on them,
    so only the parts of the table that can hold a match are read and
    shuffled. A batch spread over many blocks falls back to its [min, max]
    range, which reads more, never less. The ranges cost one small
    aggregate over `new`.
    """
    ranges = _key_ranges(new, key)
    if not ranges:
        return new
    cond = None
    for lo, hi in ranges:
        part = F.col(key).between(F.lit(lo), F.lit(hi))
        cond = part if cond is None else (cond | part)
    return new.join(table.select(key).where(cond), key, "left_anti")


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append rows whose key is not yet in the table at `path`; returns the rows added.

    Reruns with the same input therefore add nothing. The rows to add are
    materialised under the work folder first, so the append never reads the
    table it is writing.
    """
    from centinela.session import fresh_path
    from pyspark.sql.utils import AnalysisException

    try:
        existing = spark.read.parquet(path).select(*key)
    except AnalysisException:
        df.write.parquet(path)  # a new table: every row is new, nothing to stage
        return spark.read.parquet(path)
    staged_path = fresh_path(spark, "staged")
    df.join(existing, on=key, how="left_anti").write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.write.mode("append").parquet(path)
    return staged


def update_by_key(target: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Set the fields present in `changes` on matching `target` rows; other rows and fields unchanged.

    Written as a left join so the result can be saved as a new snapshot.
    """
    changed = [c for c in changes.columns if c not in key]
    renamed = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in changed],
                             F.lit(True).alias("_matched"))
    joined = target.join(renamed, key, "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
        for c in target.columns])


def query_views(spark: SparkSession, frames: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register `frames` as temporary views under their names and run `sql` over them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write left its _SUCCESS marker in `path`."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` to `path` unless a completed write is already there.

    Used for per-batch folders of streaming jobs: a re-run batch has the
    same input, so a committed folder already holds its output. Nothing is
    ever deleted; an interrupted attempt leaves only hidden temporary files.
    """
    spark = df.sparkSession
    if committed(spark, path):
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
