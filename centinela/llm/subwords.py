"""Models of hashed subword features that are trained in one task and carried as one weight per bucket.

A bag of features has the mean of its learned vectors as embedding, and a
softmax over that embedding gives the probability of label 1. Up to the
softmax this is linear, so a trained model folds into a weight per feature
bucket and a bias: the log odds of a bag are the mean weight of its features
plus the bias. What tasks carry is of fixed size, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from centinela.llm.texts import slices


@dataclass(frozen=True)
class FeatureWeights:
    weights: np.ndarray  # float32, one per feature bucket
    bias: float
    scale: float = 1.0  # log odds = scale * (bias + mean weight) + shift
    shift: float = 0.0


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column | None,
                    size: int) -> DataFrame:
    """At most `size` labelled documents (text, label), the same ones in every run.

    `usable` is a condition on doc_id (None: all). A document labelled more than once has
    label 1 if any of its labels says so. Only IDs are compared to pick the
    sample, and only those, a bounded number, are broadcast to find the texts.
    """
    known = F.col(label).isNotNull() & F.col("doc_id").isNotNull()
    picked = (labels.where(known if usable is None else known & usable)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    # Rows that repeat a document count once, however many there are.
    return texts.dropDuplicates(["doc_id", "text"]).select("text", F.col("_label").alias("label"))


def fit_in_one_task(sample: DataFrame, fit: Callable[[Iterator[pa.RecordBatch]], FeatureWeights]) -> FeatureWeights:
    """Train on a bounded sample in a single task; only the weights reach the driver.

    An empty sample still trains, on no rows. The order in which rows arrive is
    fixed by sorting, so a rerun gives the same model.
    """
    def work(batches):
        model = fit(batches)
        yield pa.RecordBatch.from_pydict({
            "weights": [model.weights.astype("<f4").tobytes()], "bias": [float(model.bias)],
            "scale": [float(model.scale)], "shift": [float(model.shift)]})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label")
    rows = ordered.mapInArrow(work, "weights binary, bias double, scale double, shift double").collect()
    if not rows:
        return fit_nothing(fit)
    row = rows[0]
    return FeatureWeights(np.frombuffer(row.weights, dtype="<f4"), row.bias, row.scale, row.shift)


def fit_nothing(fit: Callable[[Iterator[pa.RecordBatch]], FeatureWeights]) -> FeatureWeights:
    return fit(iter(()))


def score_texts(documents: DataFrame, model: FeatureWeights,
                score: Callable[[pa.Array, FeatureWeights], np.ndarray]) -> DataFrame:
    """(doc_id, score) of every row, its whole text scored by `score`; texts come in slices of bounded size."""
    def work(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score(part.column("text"), model), pa.float64())],
                names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, score double")


def keep_texts(documents: DataFrame, model: FeatureWeights,
               score: Callable[[pa.Array, FeatureWeights], np.ndarray], least: float) -> DataFrame:
    """The rows of `documents` whose text scores at least `least`, with all their columns."""
    def work(batches):
        for part in slices(batches):
            yield part.filter(pa.array(score(part.column("text"), model) >= least))

    return documents.mapInArrow(work, documents.schema)
