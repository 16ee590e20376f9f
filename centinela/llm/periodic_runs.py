"""Periodic runs of words: stretches that repeat themselves, found as maximal pairs of a text's suffixes.

A run is a stretch of consecutive words with a smallest period q (words q apart
are equal) that is at least 2 q and LEAST words long and that no neighbouring word
extends. Such a stretch is a maximal pair: two places q apart from which the same
l >= q words follow, with different words before and after them. So every run is
read off the tree of common prefixes, and nothing has to be extended:

* The suffixes of a text are sorted by prefix doubling. Neighbours that share l
  words form the intervals of the tree.
* The tree is worked through from its deepest interval upwards. Each interval keeps
  its places in order; where two are joined, the places that become neighbours
  share exactly the l words of the interval. They are a run if they are at most l
  apart and belong to different left-word classes (the word before them differs).
* A run of LEAST words has l >= LEAST / 2, so only suffixes that share that many
  words with another one enter the tree, and of these only the families in which
  more than one left-word class occurs.

All texts of a slice are sorted at once in numpy; a text is never cut, and its
memory grows with its own length only. NULL and texts without words have no
runs and collapse to the empty text.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from centinela.llm.texts import AS_WRITTEN, BASE, INVERSE, Texts, mix, powers, slices

LEAST = 12
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of `keys`; equal keys have equal ranks."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), dtype=np.uint64)
    ranks[order] = np.cumsum(np.concatenate([[0], keys[order][1:] != keys[order][:-1]]))
    return ranks


def _triples(ranks: np.ndarray, step: int) -> np.ndarray:
    """The ranks at a place, `step` and 2 `step` further on, as one key of the same order; at most 2**21 ranks."""
    padded = np.concatenate([ranks, np.zeros(2 * step, dtype=np.uint64)])
    n = len(ranks)
    return (ranks << np.uint64(42)) | (padded[step:step + n] << np.uint64(21)) | padded[2 * step:2 * step + n]


def _sorted_suffixes(words: np.ndarray, shared: int) -> np.ndarray:
    """Places whose next `shared` words occur at another place too, in the order of their suffixes."""
    n, depth = len(words), 1
    ranks = _ranks(words)
    while depth < max(shared, 2) and n < 1 << 21:
        ranks, depth = _ranks(_triples(ranks, depth)), 3 * depth
    order = np.argsort(ranks, kind="stable")
    # From here on a rank is the place of a group's first suffix in the order, so single suffixes keep theirs.
    sorted_ranks = ranks[order]
    first = np.concatenate([[True], sorted_ranks[1:] != sorted_ranks[:-1]])
    place = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    ranks = np.zeros(n + 1, dtype=np.int64)
    ranks[order] = place + 1
    open_ = np.flatnonzero(~first | np.concatenate([~first[1:], [False]]))
    while len(open_):
        at = order[open_]
        group, after = ranks[at], ranks[np.minimum(at + depth, n)]
        inner = np.lexsort((after, group))
        at, group, after = at[inner], group[inner], after[inner]
        order[open_] = at
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        ranks[at] = open_[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] + 1
        open_ = open_[~new | np.concatenate([~new[1:], [False]])]
        depth *= 2
    return order


def _shared_words(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are equal from the places `a` and `b` on, by halving with running hashes."""
    n = len(words)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(words) * powers(BASE, n), out=sums[1:])
    back = powers(INVERSE, n + 1)
    found = np.zeros(len(a), dtype=np.int64)
    step = 1 << int(n).bit_length()
    while step:
        x, y = a + found, b + found
        inside = np.flatnonzero((x + step <= n) & (y + step <= n))
        x, y = x[inside], y[inside]
        same = (sums[x + step] - sums[x]) * back[x] == (sums[y + step] - sums[y]) * back[y]
        found[inside[same]] += step
        step >>= 1
    return found


def _candidates(words: np.ndarray, left: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that can belong to a run, in order, and the words each shares with the one before it (0: another family)."""
    none = np.zeros(0, dtype=np.int64)
    order = _sorted_suffixes(words, shared)
    common = np.zeros(len(order) + 1, dtype=np.int64)
    same = np.ones(len(order) - 1, dtype=bool)
    for i in range(shared):
        x, y = order[:-1] + i, order[1:] + i
        same &= (np.maximum(x, y) < len(words)) & (words[np.minimum(x, len(words) - 1)] == words[np.minimum(y, len(words) - 1)])
    pairs = np.flatnonzero(same)
    if not len(pairs):
        return none, none
    common[pairs + 1] = _shared_words(words, order[pairs], order[pairs + 1])
    family = np.cumsum(common[:-1] == 0)
    most = np.maximum(common[:-1], common[1:])
    # The nearest place of the same family must be as close as the words shared are many.
    by_place = np.lexsort((order, family))
    gap = np.where(np.diff(family[by_place]) == 0, np.diff(order[by_place]), len(words))
    near = np.empty(len(order), dtype=np.int64)
    near[by_place] = np.minimum(np.concatenate([[len(words)], gap]), np.concatenate([gap, [len(words)]]))
    chosen = near <= most
    # One left-word class alone has no maximal pair.
    size = family[-1] + 1
    low, high = np.full(size, np.iinfo(np.uint64).max), np.zeros(size, dtype=np.uint64)
    np.minimum.at(low, family[chosen], left[order[chosen]])
    np.maximum.at(high, family[chosen], left[order[chosen]])
    kept = np.flatnonzero(chosen & (low != high)[family])
    if not len(kept):
        return none, none
    # Without the suffixes between them, two share the least that any neighbours on the way share.
    least = np.minimum.reduceat(common[:kept[-1] + 1], np.concatenate([[0], kept[:-1] + 1]))
    least = np.where(np.concatenate([[True], np.diff(family[kept]) != 0]), 0, least)
    return order[kept], least


def _pairs(places: list[int], common: list[int], left: np.ndarray, least: int) -> dict[tuple[int, int], int]:
    """{(start, end): period} of all runs, from the interval tree over sorted suffixes."""
    runs: dict[tuple[int, int], int] = {}
    stack: list[tuple[list[int], int]] = []
    for place, below in zip([*places, -1], [*common, 0]):
        # Intervals that share more than the next suffix does are complete: join them, deepest first.
        while len(stack) > 1 and stack[-1][1] >= max(below, 1):
            small, l = stack.pop()
            large, further = stack.pop()
            if len(small) > len(large):
                small, large = large, small
            for x in small:
                k = bisect_left(large, x)
                for i, j in ((large[k - 1] if k else x, x), (x, large[k] if k < len(large) else x)):
                    if 0 < j - i <= l and j - i + l >= least and left[i] != left[j]:
                        runs[i, j + l] = min(runs.get((i, j + l), l), j - i)
            for x in small:
                insort(large, x)
            stack.append((large, further))
        if below == 0:
            stack.clear()
        stack.append(([place], below))
    return runs


def word_runs(words: np.ndarray, owner: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Runs of all texts as rows (start, length, period), with places counted over all of `words`.

    `words` holds 64-bit hashes, `owner` the number of the text that each word belongs to, rising.
    """
    if not len(words):
        return np.zeros((0, 3), dtype=np.int64)
    # A word of its own ends every text, and words of different texts differ, so no pair leaves its text.
    size = len(words) + owner[-1] + 1
    place = np.arange(len(words)) + owner
    own = mix(np.arange(size, dtype=np.uint64) + np.uint64(1 << 40))
    own[place] = mix(words ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    left = np.concatenate([[np.uint64(0)], own[:-1]])
    places, common = _candidates(own, left, (least + 1) // 2)
    found = _pairs(places.tolist(), common.tolist(), left, least)
    if not found:
        return np.zeros((0, 3), dtype=np.int64)
    rows = np.array(sorted((start, end - start, period) for (start, end), period in found.items()), dtype=np.int64)
    rows[:, 0] = np.searchsorted(place, rows[:, 0])
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapsed(texts: Texts, runs: np.ndarray) -> pa.Array:
    """Each text's words, joined by one blank, without those that a run repeats."""
    n = len(texts.start)
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:n]) == 0)
    # Every word is taken with the blank before it, but for the first of its text.
    owner = texts.word_doc[kept]
    first = np.concatenate([[True], owner[1:] != owner[:-1]])[:len(kept)]
    start, end = texts.start[kept] - ~first, texts.end[kept]
    inside = np.zeros(len(texts.data) + 1, dtype=np.int8)
    inside[start] += 1
    np.subtract.at(inside, end, 1)
    data = texts.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(owner, weights=end - start, minlength=len(texts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def find_runs(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """(doc_id, runs, collapsed): every document's runs, by start and period, and its text without the repetitions.

    `runs` holds (start, length, period) in words, counted from 0. `collapsed` has
    the words left after dropping those that lie in a run after its first period,
    joined by one blank.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def work(batches):
        for part in slices(batches):
            texts = Texts(part.column("text"), AS_WRITTEN)
            runs = word_runs(texts.words(), texts.word_doc, least)
            owner = texts.word_doc[runs[:, 0]]
            first = np.cumsum(texts.doc_words) - texts.doc_words
            rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                              fields=list(RUN_TYPE))
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
                                              _collapsed(texts, runs)], names=["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, runs {RUNS}, collapsed string")
