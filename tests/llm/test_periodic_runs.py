"""Periodic runs against a version that compares all words at every distance."""

import random

import numpy as np
import pyarrow as pa

from centinela.llm import periodic_runs
from centinela.llm.texts import AS_WRITTEN, Texts


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start >= period and i - start + period >= least:
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_rest(words):
    repeated = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def repeating_words(rng):
    n = rng.randint(0, 80)
    words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(n)]
    if n and rng.random() < 0.5:
        start = rng.randrange(n)
        period = 1 + (n - start) // rng.randint(2, 9)
        words[start:] = [words[start + i % period] for i in range(n - start)]
    return words


def test_runs_of_many_texts_at_once():
    rng = random.Random(3)
    for _ in range(300):
        documents = [repeating_words(rng) for _ in range(rng.randint(1, 5))]
        texts = Texts(pa.array([" ".join(d) for d in documents]), AS_WRITTEN)
        first = np.cumsum([0, *map(len, documents)])
        assert periodic_runs.word_runs(texts.words(), texts.word_doc).tolist() == [
            [start + first[i], length, period] for i, d in enumerate(documents) for start, length, period in plain_runs(d)]


def test_long_texts_of_few_words():
    for words, run in (([7] * 60_000, [0, 60_000, 1]), ([5, *[1, 2, 3] * 20_000], [1, 60_000, 3])):
        found = periodic_runs.word_runs(np.array(words, dtype=np.uint64), np.zeros(len(words), dtype=np.int64))
        assert found.tolist() == [run]


def test_documents_with_odd_rows(spark):
    line = "all rights reserved by the\tauthor\n"
    texts = [None, "", " \n", "one", "x " * 12, "x " * 11, "X x " * 6, line * 3 + "end", line * 2, "é日 " * 30, "a b c"]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)] + [(4, texts[4], "again"), (None, texts[4], None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.find_runs(table).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted((i is None, i or 0) for i, _, _ in rows)
    for r in found:
        words = (texts[4 if r.doc_id is None else r.doc_id] or "").split()
        assert [tuple(x) for x in r.runs] == plain_runs(words) and r.collapsed == plain_rest(words)
    assert periodic_runs.find_runs(table.where("false")).collect() == []
