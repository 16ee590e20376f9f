"""Quality classifier: supervised subword embeddings averaged per document.

Features of a document are its words, pairs of neighbouring words (a word
repeated at once counts as one kind of pair, whatever the word) and all
character n-grams of the text, blanks included, each hashed to a learned
vector. The document's vector is the mean over the kinds of feature of their
mean vectors, pairs counting as much as the rest together. It feeds a softmax;
stochastic gradient descent in numpy trains vectors and softmax together, one
document a step.

An empty or NULL text has no features and gets the score of the bias alone.
With no labelled rows, or rows of one label only, every document gets the
smoothed share of label 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from centinela.llm.subwords import FeatureWeights, fit_in_one_task, keep_texts, labelled_sample, probability, score_texts
from centinela.llm.texts import Texts, buckets, mix, slices

BITS = 17
GRAMS = (3, 4)
# What words, pairs and the n-grams of each length weigh in a document's mean.
KINDS = (1 / 6, 1 / 2, 1 / 6, 1 / 6)
REPEATED = np.uint64(0x5EED)
TRAINING_DOCUMENTS = 4000


def _word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its pair with the word before it."""
    words = texts.words()
    before = np.concatenate([[0], words[:-1]]).astype(np.uint64)
    first = np.concatenate([[True], texts.word_doc[1:] != texts.word_doc[:-1]])[:len(words)]
    before[first] = 0
    pairs = np.where(before == words, REPEATED, words + np.uint64(3) * mix(before))
    return buckets(words, BITS), buckets(pairs, BITS)


def _gram_range(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which each text's n-grams start; the blank before and after the text belongs to it."""
    return texts.first - 1, np.maximum(texts.last + 2 - n, texts.first - 1) * (texts.last > texts.first)


def bags(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct feature buckets and their shares, which sum to 1 unless a kind of feature is missing."""
    ids, docs = list(_word_features(texts)), [texts.word_doc] * 2
    for n in GRAMS:
        start, end = _gram_range(texts, n)
        counts = np.maximum(end - start, 0)
        owner = np.repeat(np.arange(len(texts)), counts)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + start[owner]
        ids.append(buckets(texts.grams(n), BITS)[at])
        docs.append(owner)
    share = np.concatenate([k / np.bincount(d, minlength=len(texts))[d] for k, d in zip(KINDS, docs)])
    keys, place = np.unique((np.concatenate(docs) << BITS) + np.concatenate(ids), return_inverse=True)
    shares = np.bincount(place, share, minlength=len(keys)).astype(np.float32)
    cuts = np.searchsorted(keys >> BITS, np.arange(len(texts) + 1))
    return [((keys[a:b] & ((1 << BITS) - 1)).astype(np.int32), shares[a:b]) for a, b in zip(cuts, cuts[1:])]


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dim: int = 8, epochs: int = 4,
          rate: float = 3.0, seed: int = 7) -> FeatureWeights:
    """Fit vectors and softmax; `examples` are bags as `bags` gives them. The rate falls linearly to zero."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = np.array([0.0, np.log(share / (1 - share))])
    if len(np.unique(labels)) < 2:
        return FeatureWeights(np.zeros(1 << BITS, np.float32), float(bias[1]))
    vectors = rng.normal(0, 1 / dim, (1 << BITS, dim))
    output = np.zeros((dim, 2))
    output[:, 1] = rng.normal(0, 1, dim)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            ids, shares = examples[i]
            step = rate * (1 - done / steps)
            done += 1
            if not len(ids):
                continue
            mine = vectors[ids]
            mean = shares @ mine
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[int(labels[i])] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # A feature's share in a long text is tiny; scaled by the text's size it still learns.
            pull = step * np.sqrt(len(ids)) * shares
            vectors[ids] = mine - pull[:, None] * back
    return FeatureWeights((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score(column: pa.Array, model: FeatureWeights) -> np.ndarray:
    """Probability of label 1 per text: the softmax of its mean vector."""
    texts = Texts(column)
    total = np.zeros(len(texts))
    ends = np.cumsum(texts.doc_words)
    for kind, ids in zip(KINDS, _word_features(texts)):
        total += kind * texts.totals(model.weights[ids], ends - texts.doc_words, ends) / np.maximum(texts.doc_words, 1)
    for kind, n in zip(KINDS[2:], GRAMS):
        start, end = _gram_range(texts, n)
        values = model.weights[buckets(texts.grams(n), BITS)]
        total += kind * texts.totals(values, start, end) / np.maximum(end - start, 1)
    return probability(total + model.bias)


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                sample: int = TRAINING_DOCUMENTS) -> FeatureWeights:
    """Train on at most `sample` documents whose doc_id meets `usable` and that `labels.quality` marks."""
    def fit(batches):
        examples, marks = [], []
        for part in slices(batches):
            examples += bags(Texts(part.column("text")))
            marks += part.column("label").to_pylist()
        return train(examples, np.array(marks, dtype=int))

    return fit_in_one_task(labelled_sample(documents, labels, "quality", usable, sample), fit)


def score_quality(documents: DataFrame, model: FeatureWeights) -> DataFrame:
    """(doc_id, score) of every document: the probability that it is of good quality."""
    return score_texts(documents, model, score)


def keep_good(documents: DataFrame, model: FeatureWeights, least: float = 0.5) -> DataFrame:
    """The rows of `documents` whose text is of good quality with a probability of at least `least`."""
    return keep_texts(documents, model, score, least)
