"""Toxicity: subword-bag embeddings in a linear softmax, applied to every word of a text.

A word's bag holds the word and its character n-grams with the borders of the
word; the mean of their learned vectors feeds a softmax. Vectors and softmax
are trained together in numpy on the distinct words of labelled documents,
each aimed at the smoothed share of toxic documents among those that use it.
Misspellings and new inflections of a toxic word share most of its n-grams and
so its score. A document is as toxic as its worst word; a last fit of two
numbers turns that word's log odds into the document's probability.

An empty or NULL text has no words and gets the lowest score. With no labelled
rows, or rows of one label only, every document gets the smoothed share of
label 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from centinela.llm.subwords import FeatureWeights, fit_in_one_task, labelled_sample, probability, score_texts
from centinela.llm.texts import Texts, buckets, slices

BITS = 18
GRAMS = (3, 4, 5, 6)
TRAINING_DOCUMENTS = 4000
# A word's share of toxic documents counts as if so many more documents of the usual share used it.
PRIOR_DOCUMENTS = 5
NO_WORD = -20.0


def _bags(texts: Texts, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of the words `which`, one after the other, and the number of features of each."""
    start, end = texts.start[which] - 1, texts.end[which] + 1
    counts = np.stack([np.ones(len(which), np.int64), *(np.maximum(end - start - n + 1, 0) for n in GRAMS)])
    size = counts.sum(axis=0)
    place = np.cumsum(size) - size  # where the features of a word begin
    out = np.empty(size.sum(), dtype=np.int64)
    out[place] = buckets(texts.spans(start, end), BITS)
    place = place + 1
    for n, count in zip(GRAMS, counts[1:]):
        owner = np.repeat(np.arange(len(which)), count)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = start[owner] + nth
        out[place[owner] + nth] = buckets(texts.spans(at, at + n) + np.uint64(n), BITS)
        place = place + count
    return out, size


def _distinct(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, an occurrence of each, and for all words their place among the distinct."""
    return np.unique(texts.words(), return_index=True, return_inverse=True)


class _Vocabulary:
    """Distinct words of the labelled documents with their bags and document counts."""

    def __init__(self):
        self.place: dict[int, int] = {}
        self.bags: list[np.ndarray] = []
        self.documents: list[np.ndarray] = []  # the distinct words of each document
        self.labels: list[int] = []

    def add(self, column: pa.Array, labels: list[int]) -> None:
        texts = Texts(column)
        hashes, at, inverse = _distinct(texts)
        new = np.array([h not in self.place for h in hashes.tolist()], dtype=bool)
        ids, size = _bags(texts, at[new])
        for h, bag in zip(hashes[new].tolist(), np.split(ids.astype(np.int32), np.cumsum(size)[:-1])):
            self.place[h] = len(self.bags)
            self.bags.append(bag)
        place = np.array([self.place[h] for h in hashes.tolist()], dtype=np.int64)
        ends = np.cumsum(texts.doc_words)
        self.documents += [place[np.unique(inverse[a:b])] for a, b in zip(ends - texts.doc_words, ends)]
        self.labels += labels


def train(words: _Vocabulary, dim: int = 8, epochs: int = 3, rate: float = 0.5, batch: int = 512,
          seed: int = 1) -> FeatureWeights:
    labels = np.array(words.labels, dtype=float)
    usual = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = np.log(usual / (1 - usual))
    if len(np.unique(labels)) < 2 or not words.bags:
        return FeatureWeights(np.zeros(1 << BITS, np.float32), 0.0, 0.0, bias)
    used, toxic = np.zeros(len(words.bags)), np.zeros(len(words.bags))
    for document, label in zip(words.documents, labels):
        used[document] += 1
        toxic[document] += label
    aim = (toxic + PRIOR_DOCUMENTS * usual) / (used + PRIOR_DOCUMENTS)
    weight = np.sqrt(np.minimum(used, 100))

    rng = np.random.default_rng(seed)
    vectors, output = rng.normal(0, 0.1, (dim, 1 << BITS)), rng.normal(0, 1, dim)
    for epoch in range(epochs):
        order = rng.permutation(len(words.bags))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            bags = [words.bags[i] for i in chosen]
            size = np.array([len(b) for b in bags])
            ids = np.concatenate(bags)
            mean = np.stack([np.add.reduceat(v[ids], np.cumsum(size) - size) for v in vectors]) / size
            error = (probability(output @ mean + bias) - aim[chosen]) * weight[chosen]
            step = rate * (1 - (epoch + begin / len(order)) / epochs)
            back = np.repeat(step * error / np.sqrt(size), size)
            for v, o in zip(vectors, output):
                np.add.at(v, ids, -o * back)
            output -= step * 0.01 * (mean @ error)
    weights = (output @ vectors).astype(np.float32)
    odds = np.array([weights[b].mean() for b in words.bags]) + bias
    worst = np.array([odds[d].max() if len(d) else NO_WORD for d in words.documents])
    return FeatureWeights(weights, float(bias), *_calibrate(worst[worst > NO_WORD], labels[worst > NO_WORD]))


def _calibrate(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift of the worst words' log odds that fit the documents' labels (Newton steps, slightly damped)."""
    x = np.stack([worst, np.ones(len(worst))])
    fit = np.zeros(2)
    for _ in range(25):
        p = probability(fit @ x)
        slope = x @ (p - labels) + 0.01 * fit
        curve = (x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(max(fit[0], 0)), float(fit[1])


def score(column: pa.Array, model: FeatureWeights) -> np.ndarray:
    """Probability of label 1 per text, from its worst word."""
    texts = Texts(column)
    worst = np.full(len(texts), NO_WORD)
    if len(texts.start):
        _, at, inverse = _distinct(texts)
        ids, size = _bags(texts, at)
        odds = np.add.reduceat(model.weights[ids], np.cumsum(size) - size, dtype=np.float64) / size + model.bias
        full = np.flatnonzero(texts.doc_words)
        worst[full] = np.maximum.reduceat(odds[inverse], (np.cumsum(texts.doc_words) - texts.doc_words)[full])
    return probability(model.scale * worst + model.shift)


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                 sample: int = TRAINING_DOCUMENTS) -> FeatureWeights:
    """Train on at most `sample` documents whose doc_id meets `usable` and that `labels.toxic` marks."""
    def fit(batches):
        words = _Vocabulary()
        for part in slices(batches):
            words.add(part.column("text"), part.column("label").to_pylist())
        return train(words)

    return fit_in_one_task(labelled_sample(documents, labels, "toxic", usable, sample), fit)


def score_toxicity(documents: DataFrame, model: FeatureWeights) -> DataFrame:
    """(doc_id, score) of every document: the probability that it is toxic."""
    return score_texts(documents, model, score)
