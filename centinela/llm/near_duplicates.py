"""Near duplicates by Order MinHash over shingles of five words, verified by banded alignment.

A text is the sequence of its shingles, each labelled with its occurrence
number. A sketch takes the PICKED smallest shingles under one hash function and
keeps them in text order, so two texts share it only if these shingles and
their order agree: likely after a few edits, unlikely for texts that merely
share passages. Texts that share any of SKETCHES sketches are aligned within a
band around the diagonal, as wide as the similarity sought allows, and linked if
aligned / (all - aligned) shingles reach it. Linked texts form a class.

At a similarity of 0.8 two long texts share none of the sketches with a
probability of about 1e-5. In a text of few shingles one edit changes most
choices of PICKED, so texts of up to FEW shingles have FEW_SKETCHES more, of two
shingles each; with them the probability stays below 5e-5 at any length. Exact
copies are one text throughout.

Texts that share a sketch are compared in three steps, none of which pairs all of them:

1. Each with the most central one, that whose sketches the most texts share. The
   copies of one text are most like their original, so a large group of copies
   becomes one class by one comparison per member.
2. Where up to CROWD texts of several classes share a sketch, in pairs.
3. Where more do, such as texts around one common passage, only those that also share
   one of their rarest shingles. Texts as similar as sought have so many in common
   that the first of them, from the rarest on, comes before as many others in both. So
   no link is lost, and texts that share little but what all share never meet.

A text of fewer than five words is one shingle; NULL counts as an empty text, and
all empty texts are copies of each other.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from centinela.llm.texts import Texts, mix, slices
from centinela.session import fresh_path

SHINGLE = 5
SKETCHES = 30
PICKED = 5
FEW, FEW_SKETCHES, FEW_PICKED = 20, 14, 2
SIMILARITY = 0.8
# Up to so many texts that share a sketch are compared in pairs.
CROWD = 8
# Shingles are counted in 2**COUNTER_BITS groups, a table of fixed size; the counts only order them.
COUNTER_BITS = 21
# Texts to read again are marked in a bitmap of so many bits (16 MB).
MARKS = 1 << 27
# Hash functions are applied to so many values at once.
BLOCK = 1 << 20


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingle hashes of all texts in order, and their number per text."""
    words = texts.words()
    short = np.minimum(texts.doc_words, SHINGLE)
    counts = np.maximum(texts.doc_words - SHINGLE + 1, 1) * (texts.doc_words > 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) + np.repeat(np.cumsum(texts.doc_words) - texts.doc_words - np.cumsum(counts) + counts, counts)
    out = np.zeros(len(owner), dtype=np.uint64)
    for i in range(SHINGLE):
        inside = i < short[owner]
        out[inside] = mix(out[inside] + words[at[inside] + i] + np.uint64(i))
    # Number equal shingles of a text in order.
    own = mix(out ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    new = np.concatenate([[True], own[order][1:] != own[order][:-1]])[:len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    nth = np.empty(len(order), dtype=np.uint64)
    nth[order] = np.arange(len(order)) - first
    return mix(out + nth * np.uint64(0x9E3779B97F4A7C15)), counts


def _sketch(text: np.ndarray, seeds: np.ndarray, picked: int) -> np.ndarray:
    """One sketch per seed: the `picked` smallest shingles, in text order."""
    picked = min(picked, len(text))
    out = np.zeros(len(seeds), dtype=np.uint64)
    step = max(1, BLOCK // max(len(text), 1))
    for begin in range(0, len(seeds), step):
        seed = seeds[begin:begin + step]
        ranks = (text[None, :] ^ seed[:, None]) * np.uint64(0xD6E8FEB86659FD93)
        ranks ^= ranks >> np.uint64(32)
        ranks *= np.uint64(0xD6E8FEB86659FD93)
        smallest = (np.argpartition(ranks, picked - 1, axis=1)[:, :picked] if picked < len(text)
                    else np.broadcast_to(np.arange(len(text)), (len(seed), len(text))))
        value = seed.copy()
        for column in np.sort(smallest, axis=1).T:
            value = mix(value * np.uint64(31) + text[column])
        out[begin:begin + step] = value
    return out


def sketch(text: np.ndarray) -> np.ndarray:
    """Order-preserving sketches of one text's labelled shingles: SKETCHES, and FEW_SKETCHES more for a short text."""
    seeds = mix(np.arange(1, SKETCHES + FEW_SKETCHES + 1, dtype=np.uint64))
    out = _sketch(text, seeds[:SKETCHES], PICKED)
    return out if len(text) > FEW else np.concatenate([out, _sketch(text, seeds[SKETCHES:], FEW_PICKED)])


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned / (all - aligned) shingles of two texts, or 0 where `least` cannot be reached.

    The alignment keeps the order of both texts and stays within a band: at
    `least`, at most (1 - least) / (1 + least) of all shingles are unmatched, which
    bounds how far a match lies off the diagonal.
    """
    total = len(a) + len(b)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = total * (1 - least) / (1 + least) + 1
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if len(j) < least * (total - len(j)):
        return 0.0
    aligned = len(j)
    if np.any(j[1:] < j[:-1]):
        ends: list[int] = []
        for x in j.tolist():
            place = bisect_left(ends, x)
            ends[place:place + 1] = [x]
        aligned = len(ends)
    return aligned / (total - aligned)


def _digest() -> Column:
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sketches(batches):
    for part in slices(batches):
        hashes, counts = shingles(Texts(part.column("text")))
        texts = np.split(hashes, np.cumsum(counts)[:-1])
        values = [sketch(t) if len(t) else t for t in texts]
        ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("digest"), part.column("doc_id"), pa.array(counts, pa.int32()), lists],
                                         names=["digest", "doc_id", "n", "sketches"])


def _verified(batches):
    for batch in slices(batches, "one"):
        close = [similarity(np.frombuffer(x.as_py(), "<u4"), np.frombuffer(y.as_py(), "<u4")) >= SIMILARITY
                 for x, y in zip(batch.column("one"), batch.column("two"))]
        yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))


def distinct_texts(documents: DataFrame) -> DataFrame:
    """(text_no, digest, doc_id, copies, n, sketches) of every distinct text, written once.

    `doc_id` is the smallest ID among its copies, `copies` their number, `n` the number of shingles.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    sketched = documents.select(_digest().alias("digest"), "doc_id", "text").mapInArrow(
        _sketches, f"digest binary, doc_id {kind}, n int, sketches array<bigint>")
    return _written(sketched.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.max("n").alias("n"),
        F.first("sketches").alias("sketches")).withColumn("text_no", F.monotonically_increasing_id()), "texts")


def _marked(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """`rows` (digest, doc_id, ...) without most of those that are not in `chosen` (_digest, _id).

    A bitmap of fixed size tells them apart before whole texts are shuffled. The more
    is chosen, the more others pass; the join that follows is exact.
    """
    place = lambda *key: F.pmod(F.xxhash64(*key), F.lit(MARKS))
    marks = chosen.select(place("_digest", "_id").alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    placed = rows.withColumn("_place", place("digest", "doc_id"))
    bit = F.expr("getbit(CAST(conv(hex(substring(_bits, CAST(bitmap_bit_position(_place) DIV 8 AS INT) + 1, 1)), 16, 10) AS BIGINT), "
                 "CAST(bitmap_bit_position(_place) % 8 AS INT))")
    return placed.join(F.broadcast(marks), F.bitmap_bucket_number("_place") == F.col("_block")).where(bit == 1).select(*rows.columns)


def _sequences_of(needed: DataFrame, texts: DataFrame, documents: DataFrame, name: str, bits: int = 64) -> DataFrame:
    """(text_no, sequence): the shingles in order of the texts in `needed` (text_no), from one copy each, cut to `bits` bits."""
    def sequences(batches):
        for part in slices(batches):
            hashes, counts = shingles(Texts(part.column("text")))
            cut = (hashes >> np.uint64(64 - bits)).astype(f"<u{bits // 8}")
            yield pa.RecordBatch.from_arrays(
                [part.column("text_no"), pa.array([t.tobytes() for t in np.split(cut, np.cumsum(counts)[:-1])], pa.binary())],
                names=["text_no", "sequence"])

    chosen = texts.join(needed, "text_no", "left_semi").select("text_no", F.col("digest").alias("_digest"), F.col("doc_id").alias("_id"))
    chosen = _written(chosen, f"{name}-needed")
    named = _marked(documents.withColumn("digest", _digest()), chosen)
    found = named.join(chosen, (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return _written(found.select("text_no", "text").mapInArrow(sequences, "text_no bigint, sequence binary").groupBy("text_no").agg(
        F.max("sequence").alias("sequence")), f"{name}-sequences")


def _links(pairs: DataFrame, texts: DataFrame, documents: DataFrame, name: str) -> DataFrame:
    """Those of `pairs` (a, b) whose texts align; only texts in a pair are read again."""
    pairs = _written(pairs.distinct(), f"{name}-pairs")
    sequences = _sequences_of(pairs.select(F.explode(F.array("a", "b")).alias("text_no")).distinct(), texts, documents, name, 32)
    both = (pairs.join(sequences.toDF("a", "one"), "a").join(sequences.toDF("b", "two"), "b"))
    return _written(both.mapInArrow(_verified, "a bigint, b bigint"), f"{name}-links")


def _fits(n: Column, m: Column) -> Column:
    return F.least(n, m) >= SIMILARITY * F.greatest(n, m)


def _pairs_within(rows: DataFrame, key: str, also: Column | bool = True) -> DataFrame:
    """Pairs (a, b) of texts of different classes with the same `key`, numbered _1 and _2 in the condition `also`."""
    one, two = (rows.select(key, *(F.col(c).alias(f"{c}_{i}") for c in rows.columns if c != key)) for i in (1, 2))
    return one.join(two, key).where((F.col("text_no_1") < F.col("text_no_2")) & (F.col("class_1") != F.col("class_2"))
                                    & _fits(F.col("n_1"), F.col("n_2")) & also).select(F.col("text_no_1").alias("a"), F.col("text_no_2").alias("b"))


def rarest(sequence: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The shingles by which a text can meet a similar one first, from the rarest on."""
    n = len(sequence)
    order = np.lexsort((sequence, counts[(sequence >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
    return sequence[order[:n - int(np.ceil(SIMILARITY * n - 1e-9)) + 1]]


def _rare_pairs(crowded: DataFrame, texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes among `crowded` (text_no, n, class) that share one of their rarest shingles."""
    sequences = _sequences_of(crowded.select("text_no"), texts, documents, "crowded")

    def count(batches):
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in slices(batches, "sequence"):
            shingle = np.concatenate([np.frombuffer(s.as_py(), "<u8") for s in batch.column("sequence")])
            total += np.bincount((shingle >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["group", "n"])

    found = sequences.select("sequence").mapInArrow(count, "group int, n bigint").groupBy("group").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int32)
    counts[found["group"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)

    def choose(batches):
        for batch in slices(batches, "sequence"):
            chosen = [rarest(np.frombuffer(s.as_py(), "<u8"), counts) for s in batch.column("sequence")]
            size = np.array([len(rare) for rare in chosen])
            row = np.repeat(np.arange(len(size)), size)
            after = batch.column("n").to_numpy()[row] - (np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ("text_no", "n", "class")),
                 pa.array(np.concatenate(chosen).view(np.int64)), pa.array(after, pa.int32())],
                names=["text_no", "n", "class", "shingle", "most"])

    # `most` shingles can be shared if this is the first one that is.
    rare = _written(crowded.join(sequences, "text_no").select("text_no", "n", "class", "sequence").mapInArrow(
        choose, "text_no bigint, n int, class bigint, shingle bigint, most int"), "rare-shingles")
    mixed = rare.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    rare = _written(rare.join(mixed.select("shingle"), "shingle"), "shared-shingles")
    enough = F.least("most_1", "most_2") >= (F.col("n_1") + F.col("n_2")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return _pairs_within(rare, "shingle", enough)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, class): every linked node with the smallest node it is connected to.

    Each step takes the smallest class among a node's neighbours and then the
    class of that class, so chains shorten fast; each step's table is written.
    """
    edges = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    edges = _written(edges.union(edges.select("other", "node")).distinct(), "edges")
    classes = _written(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("class")), "classes")
    while True:
        near = edges.join(classes.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = classes.join(near, "node").select("node", F.least("class", "near").alias("next"), F.col("class").alias("old"))
        jumped = lower.join(classes.toDF("next", "further"), "next").select(
            "node", F.least("next", "further").alias("class"), "old")
        step = _written(jumped, "classes")
        if step.where("class != old").isEmpty():
            return step.select("node", "class")
        classes = step.select("node", "class")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(digest, doc_id, copies, class_digest, class_id) of every distinct text.

    `doc_id` is the smallest ID among its copies; `class_id` and `class_digest`
    name the class's document of smallest ID.
    """
    documents = documents.select("doc_id", "text")
    texts = distinct_texts(documents)
    by_bucket = Window.partitionBy("bucket").orderBy("text_no")
    neighbours = [f("text_no").over(by_bucket) for f in (F.lag, F.lead)]
    members = texts.select("text_no", "n", F.explode("sketches").alias("bucket")).select(
        "*", F.coalesce(*neighbours).alias("other")).where("other IS NOT NULL").drop("other")
    members = _written(members, "shared-sketches")

    size = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    central = members.join(size, "bucket").groupBy("text_no").agg(F.sum("size").alias("weight"))
    pivots = members.join(central, "text_no").groupBy("bucket").agg(F.max(F.struct("weight", "text_no", "n")).alias("pivot"))
    first = members.join(pivots, "bucket").where((F.col("text_no") != F.col("pivot.text_no")) & _fits(F.col("n"), F.col("pivot.n")))
    links = _links(first.select(F.col("text_no").alias("a"), F.col("pivot.text_no").alias("b")), texts, documents, "first")

    grouped = members.join(components(links).toDF("text_no", "class"), "text_no", "left").withColumn(
        "class", F.coalesce("class", "text_no"))
    mixed = grouped.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                          F.count(F.lit(1)).alias("size")).where("low != high")
    rest = _written(grouped.join(mixed.select("bucket", "size"), "bucket"), "mixed-sketches")
    crowded = _written(rest.where(F.col("size") > CROWD).select("text_no", "n", "class").distinct(), "crowded")
    pairs = _pairs_within(rest.where(F.col("size") <= CROWD), "bucket").union(_rare_pairs(crowded, texts, documents))
    more = _links(pairs, texts, documents, "second")

    classes = texts.join(components(links.union(more)).toDF("text_no", "class"), "text_no", "left").select(
        "text_no", "digest", "doc_id", "copies", F.coalesce("class", "text_no").alias("class"))
    classes = _written(classes, "classes-of-texts")
    least = classes.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_no", "digest")).alias("first"))
    return classes.join(least, "class").select(
        "digest", "doc_id", "copies", F.col("first.digest").alias("class_digest"), F.col("first.doc_id").alias("class_id"))


def label_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every document; class_id is the smallest doc_id among its near duplicates."""
    classes = _written(near_duplicate_classes(documents).select("digest", "class_id"), "text-classes")
    return documents.select("doc_id", _digest().alias("digest")).join(classes, "digest").select("doc_id", "class_id")


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """`documents` with one row of each class, that of the smallest doc_id; same columns."""
    chosen = _written(near_duplicate_classes(documents).where("digest = class_digest").select("digest", "class_id", "copies"), "chosen")
    rows = documents.select(F.struct("*").alias("row"), _digest().alias("own"), F.col("doc_id").alias("id"))
    kept = rows.join(chosen, (F.col("own") == F.col("digest")) & F.col("id").eqNullSafe(F.col("class_id")))
    # Only a text with copies can have several rows of the same ID.
    return kept.where("copies = 1").union(kept.where("copies > 1").dropDuplicates(["own"])).select("row.*")
