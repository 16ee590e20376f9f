"""Language-model scores: a hashed maximum-entropy model with a class-factored softmax.

The probability of a token is that of its class given the text before it, times
its own within the class, given the same text. A word's class comes from its last
letters; the end of a text is a class of its own. Both softmaxes are factored into
two-way choices, CLASS_LEVELS for the class and the rest for the word, by the bits
of the word's code; so a probability costs LEVELS terms, not one per word.

Each choice starts from plain frequencies and is moved by hashed features: the
whole word before (n-gram), the one before that (skip) and both together. Their
weights are fitted by gradient steps that Spark tasks work out over all training
texts, each step over its own share of them; texts are scored in numpy.

Words with the same code share its probability by their counts, which takes two
rare words or a rare and a frequent one in most cases. Words never seen in a class
take as much as words seen once have, and count as one. Word counts cover every
training text; the FREQUENT words with the highest counts travel with the tasks,
all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from centinela.llm.texts import Texts, buckets, mix, slices
from centinela.session import fresh_path

CLASS_LEVELS, LEVELS = 5, 20
CLASSES = 1 << CLASS_LEVELS  # class 0 is the end of a text
WEIGHT_BITS, CHUNKS = 21, 32
SURE = 30.0  # log odds of a choice whose other side has no training words
STEPS = 6
FREQUENT = 1 << 17
END = 0


@dataclass(frozen=True)
class Tokens:
    """All tokens of a slice of texts, each text's end included."""

    word: np.ndarray  # hash with the class in its lowest bits
    kind: np.ndarray  # class
    before: np.ndarray  # the word before; END at the start of a text
    skip: np.ndarray
    ends: np.ndarray  # place of each text's end


def tokens(texts: Texts) -> Tokens:
    count = len(texts.start) + len(texts)
    place = np.arange(len(texts.start)) + texts.word_doc
    ends = np.cumsum(texts.doc_words) + np.arange(len(texts))
    tail = lambda n: texts.spans(np.maximum(texts.start, texts.end - n), texts.end)
    word, kind = np.full(count, END, np.int64), np.zeros(count, np.int64)
    kind[place] = 1 + buckets(tail(2), 32) % (CLASSES - 1)
    word[place] = (texts.words().view(np.int64) & ~np.int64(CLASSES - 1)) | kind[place]
    before, skip = np.zeros(count, np.int64), np.zeros(count, np.int64)
    before[1:], skip[2:] = word[:-1], word[:-2]
    skip[before == 0] = 0
    return Tokens(word, kind, before, skip, ends)


def _gather(batches):
    """(word, n) per word of each slice."""
    for part in slices(batches):
        words, n = np.unique(tokens(Texts(part.column("text"))).word, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])


def frequencies(codes: np.ndarray, n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Log odds of every choice by the counts `n` of word codes and the `size` of the classes alone."""
    below = np.zeros(1 << LEVELS)
    below[codes] = n
    odds = np.zeros(1 << LEVELS, np.float32)
    for level in reversed(range(LEVELS)):
        if level == CLASS_LEVELS - 1:
            below = size
        zero, one = below[:1 << level], below[1 << level:]
        with np.errstate(divide="ignore", invalid="ignore"):
            odds[1 << level:2 << level] = np.clip(np.nan_to_num(np.log(one) - np.log(zero), posinf=SURE, neginf=-SURE), -SURE, SURE)
        below = zero + one
    return odds


def choices(found: Tokens, odds: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
    """Per level: the tokens with a real choice, their side (1 or -1), its log odds by frequency and in context, and the weights used."""
    before, skip = mix(found.before.view(np.uint64)), mix(found.skip.view(np.uint64) + np.uint64(1))
    features = (before, skip, mix(before * np.uint64(31) + skip))
    for level in range(LEVELS):
        node = (found.word & ((1 << level) - 1)) + (1 << level)
        plain = odds[node]
        at = np.flatnonzero(np.abs(plain) < SURE)
        node, plain = node[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), plain[at]
        used = [buckets(f[at] ^ node, WEIGHT_BITS) for f in features]
        side = (1 - 2 * (~found.word[at] >> level & 1)).astype(np.float32)
        yield level, at, side, plain * side, (plain + sum(weights[u] for u in used)) * side, used


def _pack(sums: np.ndarray) -> bytes:
    """32-bit floats rounded to 16 bits, upper bytes before lower ones, compressed."""
    # The upper half of a 32-bit float has its sign, exponent and seven more bits, enough for a step.
    short = ((sums.view(np.uint32) + np.uint32(0x8000)) >> np.uint32(16)).astype(">u2")
    return pa.compress(short.reshape(-1, 1).view(np.uint8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    halves = np.frombuffer(pa.decompress(packed, 2 * size, codec="zstd"), np.uint8).reshape(2, -1).astype(np.uint32)
    return (halves[0] << np.uint32(24) | halves[1] << np.uint32(16)).view(np.float32)


@contextmanager
def _shared(spark: SparkSession, value) -> Iterator[Broadcast]:
    """`value` for all tasks; its copies on every machine's disk are removed at the end."""
    found = spark.sparkContext.broadcast(value)
    try:
        yield found
    finally:
        found.destroy()


def fit_weights(texts: DataFrame, odds: Broadcast, damping: float = 0.5) -> np.ndarray:
    """Fit the feature weights to `texts` (text, step).

    In every step each task adds up slope and curvature over its texts of that
    step, Spark adds those of all tasks, and the driver moves every weight by a part
    of the slope over the curvature so far, since the features of a choice share
    the error. All of these have the fixed size of the model.
    """
    spark, size = texts.sparkSession, 1 << WEIGHT_BITS
    weights, curvature = np.zeros(size, np.float32), np.ones(size, np.float32)

    def gradient(current):
        def work(batches):
            # Slope and curvature of a weight lie side by side, as one complex number, so that both are found at once.
            total = np.zeros(size, np.complex64)
            for part in slices(batches):
                for _, _, side, _, score, used in choices(tokens(Texts(part.column("text"))), odds.value, current.value):
                    wrong = 1 / (1 + np.exp(score))
                    both = np.empty(len(wrong), np.complex64)
                    both.real, both.imag = side * wrong, wrong * (1 - wrong)
                    for cells in used:
                        np.add.at(total, cells, both)
            parts = np.split(np.stack([total.real, total.imag]), CHUNKS, axis=1)
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(CHUNKS), pa.int32()),
                                              "sums": [_pack(np.ascontiguousarray(p)) for p in parts]})
        return work

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
                sums[part] = sums.get(part, 0) + _unpack(values, 2 * size // CHUNKS)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()),
                                          "sums": pa.array([v.tobytes() for v in sums.values()], pa.binary())})

    # One task per core, since each sends as much as the model holds.
    tasks = spark.sparkContext.defaultParallelism
    for step in range(STEPS):
        with _shared(spark, weights) as current:
            sums = texts.where(F.col("step") == step).select("text").coalesce(tasks).mapInArrow(
                gradient(current), "part int, sums binary").repartition("part").mapInArrow(add, "part int, sums binary").collect()
        slope = np.zeros(size, np.float32)
        for row in sums:
            cells = slice(row.part * size // CHUNKS, (row.part + 1) * size // CHUNKS)
            slope[cells], more = np.frombuffer(row.sums, np.float32).reshape(2, -1)
            curvature[cells] += more
        weights = weights + damping * np.clip(slope / curvature, -4, 4)
    return weights


def gains(found: Tokens, odds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the text before adds to the log10 probability of each token's class, and of the word within it."""
    out, ratio = np.zeros((2, len(found.word))), np.ones(len(found.word))
    for level, at, _, plain, score, _ in choices(found, odds, weights):
        ratio[at] *= (1 + np.exp(-plain)) / (1 + np.exp(-score))
        # The product of so few levels stays within the range of a float.
        if (level + 1) % CLASS_LEVELS == 0:
            out[int(level >= CLASS_LEVELS)] += np.log10(ratio)
            ratio[:] = 1
    return out[0], out[1]


def _log10(share: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(share, 1e-300))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Scores of every row of `documents`, learned from those that meet `training`.

    Columns: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under smoothed word counts) and score (that of
    the model). An empty or NULL text is its end alone. Words are told apart by a
    59-bit hash and their class.
    """
    spark = documents.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = documents.where(training).select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(STEPS)).alias("step"))
    words = written(texts.select("text").mapInArrow(_gather, "word bigint, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")), "counts")

    size, once, kinds = np.zeros(CLASSES), np.zeros(CLASSES), 0
    for row in words.groupBy((F.col("word").bitwiseAND(CLASSES - 1)).alias("kind")).agg(
            F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count(F.lit(1)).alias("kinds")).collect():
        size[row.kind], once[row.kind], kinds = row.n, row.once, kinds + row.kinds
    total = float(size.sum())
    unseen = (once + 0.5) / (size + once + 1)
    unseen[END] = 0.5 / (size[END] + 1) if size[END] == 0 else 0.0
    smooth = total + 0.5 * (kinds + 1)
    codes = words.groupBy(F.col("word").bitwiseAND((1 << LEVELS) - 1).alias("code")).agg(F.sum("n").alias("n")).toArrow()
    class_score = _log10((size + 0.5) / (size + 0.5).sum())
    often = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    common, count = often["word"].to_numpy(), often["n"].to_numpy().astype(float)
    order = np.argsort(common)
    common, count = common[order], count[order]

    def within(word: np.ndarray, n: np.ndarray) -> np.ndarray:
        kind = word & (CLASSES - 1)
        return _log10(np.where(n > 0, n / np.maximum(size[kind], 1) * (1 - unseen[kind]), unseen[kind]))

    def work(batches):
        weights, common, common_base, common_within = model.value
        for part in slices(batches):
            found = tokens(Texts(part.column("text")))
            at = np.minimum(np.searchsorted(common, found.word), max(len(common) - 1, 0))
            known = common[at] == found.word if len(common) else np.zeros(len(at), bool)
            begin = np.concatenate([[0], found.ends[:-1] + 1])
            add = lambda values: np.add.reduceat(values.astype(np.float64), begin)
            of_class, of_word = gains(found, odds.value, weights)
            own = class_score[found.kind] + of_class
            base = np.zeros(len(at))
            if len(common):
                own += np.where(known, common_within[at] + of_word, 0)
                base = np.where(known, common_base[at], 0)
            rare = np.concatenate([[0], np.cumsum(add(~known))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("doc_id"), pa.array(found.ends - begin + 1),
                 pa.array(add(known).astype(np.int64)), pa.array(add(base)), pa.array(add(own)),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(found.word[~known])),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(of_word[~known].astype(np.float32)))],
                names=["key", "doc_id", "n_tokens", "n_common", "common_base", "common_score", "rare", "gain"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    with _shared(spark, frequencies(codes["code"].to_numpy(), codes["n"].to_numpy(), size + 0.5)) as odds, _shared(
            spark, (fit_weights(texts, odds), common, _log10((count + 0.5) / smooth), within(common, count))) as model:
        scored = written(documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text").mapInArrow(
            work, f"key bigint, doc_id {kind}, n_tokens bigint, n_common bigint, common_base double, common_score double, "
                  "rare array<bigint>, gain array<float>"), "common-scores")
    rare = scored.select("key", "rare", "gain").dropDuplicates(["key"]).select(
        "key", F.explode(F.arrays_zip("rare", "gain")).alias("r")).select("key", F.col("r.rare").alias("word"), "r.gain")
    n = F.coalesce("n", F.lit(0))
    table = lambda values: F.element_at(F.array(*map(F.lit, values.tolist())), (F.col("word").bitwiseAND(CLASSES - 1) + 1).cast("int"))
    seen = F.col("n") / table(np.maximum(size, 1)) * (1 - table(unseen))
    sums = rare.join(words, "word", "left").groupBy("key").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10((n + 0.5) / smooth)).alias("rare_base"),
        F.sum(F.log10(F.greatest(F.coalesce(seen, table(unseen)), F.lit(1e-300)))
              + F.when(F.col("n").isNotNull(), F.col("gain")).otherwise(0.0)).alias("rare_score"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return scored.drop("rare", "gain").join(sums, "key", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + zero("rare_known")).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("common_base") + zero("rare_base")).alias("base_score"),
        (F.col("common_score") + zero("rare_score")).alias("score"))
