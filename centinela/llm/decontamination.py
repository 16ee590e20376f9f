"""Benchmark decontamination by templates: find test questions in documents, also with numbers and names exchanged.

In a window of words, numbers, units after a number and names (capitalised
words) become typed placeholders; the rest counts in lower case and without
punctuation. A window of a document that equals one of the benchmark in this
form matches if its slots are consistent: each value of the benchmark stands
for one value in the document and the other way round, as after a change of
parameters, rather than in two texts that merely look alike.

Windows are hash-joined on their longest pair of neighbouring ordinary words:
only where a document has such a pair is its window formed and compared. An
item shorter than a window is searched whole. Windows with fewer than
MIN_LITERALS ordinary words, or no two next to each other, say too little as
templates; they match where all their words are the same but for case. An item
of a single word matches only texts that consist of it. NULL and empty texts
match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from centinela.session import fresh_path

WINDOW = 10
MIN_LITERALS = 5
# Benchmark windows are broadcast in parts of at most so many rows, each part joined with all documents.
PART_ROWS = 500_000
BINS = 1 << 16
# Between words: anything but letters, digits, and the points and commas within a number.
GAP = r"(?:[^\p{L}\p{N}.,]|[.,](?!\p{N}))++"
UNITS = ("km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "miles", "mile", "inches", "feet", "hours", "hour", "minutes",
         "minute", "seconds", "days", "weeks", "years", "dollars", "dollar", "euros", "euro", "percent")


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), GAP), "")


def _template(words: Column) -> Column:
    """The words of a window, with `#` for numbers, `%` for units and `@` for names."""
    return F.transform(words, lambda w, i: F.when(w.rlike(r"^\p{N}"), "#")
                       .when(F.lower(w).isin(*UNITS) & F.get(words, i - 1).rlike(r"^\p{N}"), "%")
                       .when(w.rlike(r"^\p{Lu}\p{Ll}"), "@").otherwise(F.lower(w)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every searchable window of the benchmark, with the hash of its longest ordinary pair and the pair's place in it."""
    items = benchmark.select("item_id", _words("text").alias("t")).withColumn("length", F.least(F.size("t"), F.lit(window)))
    windows = items.where("length > 0").select(
        "item_id", "length", F.explode(F.expr(
            "transform(sequence(0, size(t) - length), i -> slice(t, i + 1, length))")).alias("item_words"))
    forms = windows.withColumn("_typed", _template(F.col("item_words"))).withColumn("_exact", F.transform("item_words", F.lower))
    ordinary = lambda w: F.coalesce(~w.isin("#", "%", "@"), F.lit(False))

    def longest_pair(form: str) -> Column:
        after = lambda i: F.get(form, i + 1)
        return F.array_max(F.filter(F.transform(form, lambda w, i: F.when(ordinary(w) & ordinary(after(i)), F.struct(
            (F.length(w) + F.length(after(i))).alias("n"), i.alias("place"), F.xxhash64(w, after(i)).alias("pair")))),
            lambda p: p.isNotNull()))

    alone = F.struct(F.lit(0).alias("n"), F.lit(0).alias("place"), F.xxhash64(F.get("_exact", F.lit(0))).alias("pair"))
    best = forms.withColumn("_best", F.when(F.size(F.filter("_typed", ordinary)) >= MIN_LITERALS, longest_pair("_typed")))
    return best.select("item_id", "length", "item_words", F.col("_best").isNull().alias("exact"),
                       F.when(F.col("_best").isNull(), F.col("_exact")).otherwise(F.col("_typed")).alias("template"),
                       F.coalesce("_best", longest_pair("_exact"), alone).alias("_best")).select(
        "*", "_best.pair", "_best.place").drop("_best")


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(key, doc_id, item_id, n_windows): windows that each document shares with each benchmark item.

    `key` tells apart rows that share a doc_id. The documents are read once and
    never shuffled: where one has a pair of words from the benchmark, only the
    words around that pair are kept, enough for every window that holds it.
    """
    spark = documents.sparkSession
    path = fresh_path(spark, "benchmark-windows")
    benchmark_windows(benchmark, window).write.parquet(path)
    wanted = spark.read.parquet(path)
    parts = wanted.count() // PART_ROWS + 1
    # Most pairs of a text are in no benchmark: the remainders of the wanted hashes, a bounded list, tell so before any words are cut out.
    bins = ", ".join(str(r[0]) for r in wanted.select(F.pmod("pair", F.lit(BINS))).distinct().collect()) or "NULL"
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", _words("text").alias("t"))
    pairs = keyed.select("key", "doc_id", F.inline(F.expr(f"""
        filter(transform(CASE WHEN size(t) > 1 THEN transform(sequence(0, size(t) - 2), i -> xxhash64(lower(t[i]), lower(t[i + 1])))
                              ELSE transform(t, w -> xxhash64(lower(w))) END,
                         (pair, pos) -> CASE WHEN pmod(pair, {BINS}L) IN ({bins}) THEN struct(
                             pair, pos, greatest(pos - {window - 1}, 0) AS first,
                             slice(t, greatest(pos - {window - 1}, 0) + 1, least(pos, {window - 1}) + {window}) AS around) END),
               hit -> hit IS NOT NULL)""")))
    found = None
    for part in range(parts):
        some = wanted.select("pair").distinct().where(F.pmod("pair", F.lit(parts)) == part)
        hits = pairs.join(F.broadcast(some), "pair")
        found = hits if found is None else found.union(hits)
    path = fresh_path(spark, "benchmark-pairs")
    found.write.parquet(path)

    start = F.col("pos") - F.col("place")
    inside = spark.read.parquet(path).join(wanted, "pair").where(
        (start >= 0) & (start - F.col("first") + F.col("length") <= F.size("around"))).select(
        "key", "doc_id", "item_id", "exact", "template", "item_words", start.alias("start"),
        F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("length")).alias("words"))
    form = F.when(F.col("exact"), F.transform("words", F.lower)).otherwise(_template(F.col("words")))
    equal = inside.where(form == F.col("template"))
    slots = F.filter(F.arrays_zip("template", "item_words", "words"), lambda s: s["template"].isin("#", "%", "@"))
    different = lambda *names: F.size(F.array_distinct(F.transform("slots", lambda s: F.struct(*(s[n] for n in names)))))
    consistent = ((different("item_words") == different("item_words", "words"))
                  & (different("words") == different("item_words", "words")))
    return equal.withColumn("slots", slots).where(consistent).groupBy("key", "doc_id", "item_id").agg(
        F.count_distinct("start").alias("n_windows"))


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those that hold a part of a benchmark item."""
    leaks = find_leaks(documents, benchmark).select(F.col("key").alias("leak")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("own"))
    return rows.join(leaks, F.col("own") == F.col("leak"), "left_anti").select("row.*")
