"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each partition.

Spark deals out the texts; a task splits its texts into words by the
tokenizer's pattern and encodes every distinct word once. Words lie in a table of
token positions. Each step of a recursive query joins neighbouring tokens with
the merge table and contracts each word's leftmost pair of lowest rank, until
no pair is left. (Where merging a pair cannot give rise to one of lower rank,
all its occurrences in the word are contracted in one step, to the same
result.) Decoding joins tokens with the vocabulary and concatenates their bytes
in order.

Words of more than CUT bytes, as in languages written without spaces, are first cut
where no token of the vocabulary can lie across: no merge ever joins what is on the
two sides, so the parts have the tokens of the whole.

The ranks come from a file in tiktoken's format. NULL counts as an empty text,
which has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
from threading import Timer

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from centinela.llm.texts import slices

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words are encoded in groups of about so many bytes, and remembered up to so many; both only bound memory.
GROUP_BYTES = 1 << 18
REMEMBERED = 500_000
# Texts are taken in slices of so many bytes, so that a query has many words to work on.
SLICE = 1 << 21
# Words longer than this are cut; whether tokens lie across a place is judged by so many bytes on either side.
CUT, SIDE = 24, 3
# A worker process gives up its codec when it had no task for so many seconds.
IDLE = 3.0
# Steps of one recursive query; words with pairs left go into the next one.
STEPS = 40

# One contraction a step: for words up to LONG bytes, where it is the faster query.
LONG = 64
MERGE_SHORT = f"""
WITH RECURSIVE step(n, word, pos, token, next, following) AS (
    SELECT 0, word, pos, token, CASE WHEN word = lead(word) OVER w THEN lead(pos) OVER w END,
           CASE WHEN word = lead(word) OVER w THEN lead(token) OVER w END
    FROM positions WINDOW w AS (ORDER BY pos)
    UNION ALL
    SELECT s.n + 1, s.word, s.pos, CASE WHEN s.pos = c.pos THEN c.rank ELSE s.token END,
           CASE WHEN s.pos = c.pos THEN c.next ELSE s.next END,
           CASE WHEN s.pos = c.pos THEN c.following WHEN s.next = c.pos THEN c.rank ELSE s.following END
    FROM step s JOIN (
        SELECT best.word, (best.pair & 4294967295)::INTEGER AS pos, (best.pair >> 32)::INTEGER AS rank, best.absorbed,
               a.next, a.following
        FROM (SELECT word, min(m.rank::BIGINT << 32 | pos) AS pair, arg_min(next, m.rank::BIGINT << 32 | pos) AS absorbed
              FROM step JOIN merges m ON m.first = token AND m.second = following GROUP BY word) best
        JOIN step a ON a.pos = best.absorbed) c ON s.word = c.word
    WHERE s.pos <> c.absorbed)
SELECT word, pos, token, 0 AS n FROM step JOIN (SELECT word, max(n) AS n FROM step GROUP BY word) USING (word, n)"""

# All occurrences of a word's best pair at once where that is safe: a long run of one letter takes few steps.
MERGE_LONG = f"""
WITH RECURSIVE step(n, word, pos, token) AS (
    SELECT 0, word, pos, token FROM positions
    UNION ALL
    SELECT n + 1, word, pos, coalesce(merged, token)
    FROM (SELECT *, coalesce(lag(merged) OVER w, -1) >= 0 AS absorbed
          FROM (SELECT n, word, pos, token,
                       CASE WHEN rank = lowest AND (CASE WHEN every THEN (pos_in_run - 1) % 2 = 0 ELSE pos = leftmost END)
                            THEN rank END AS merged
                FROM (SELECT *, row_number() OVER (PARTITION BY word, run, rank IS NOT DISTINCT FROM lowest
                                                   ORDER BY pos) AS pos_in_run
                      FROM (SELECT *, min(CASE WHEN rank = lowest THEN pos END) OVER (PARTITION BY word) AS leftmost,
                                   sum(CASE WHEN rank = lowest THEN 0 ELSE 1 END) OVER w AS run
                            FROM (SELECT *, min(rank) OVER (PARTITION BY word) AS lowest
                                  FROM (SELECT s.n, s.word, s.pos, s.token, m.rank, m.every
                                        FROM (SELECT *, lead(token) OVER w AS following FROM step
                                              WINDOW w AS (PARTITION BY word ORDER BY pos)) s
                                        LEFT JOIN merges m ON m.first = s.token AND m.second = s.following))
                            WHERE lowest IS NOT NULL AND n < {STEPS}
                            WINDOW w AS (PARTITION BY word ORDER BY pos))))
          WINDOW w AS (PARTITION BY word ORDER BY pos))
    WHERE NOT absorbed)
SELECT word, pos, token, n FROM step QUALIFY n = max(n) OVER (PARTITION BY word) ORDER BY word, pos"""


def _border_keys(data: np.ndarray, before: int, after: int) -> np.ndarray:
    """For every place between two bytes: a 20-bit hash of `before` bytes before and `after` bytes after it."""
    pad = np.concatenate([np.zeros(SIDE, np.uint8), data, np.zeros(SIDE, np.uint8)]).astype(np.uint64)
    n, key = len(data) - 1, np.full(len(data) - 1, before * 8 + after, dtype=np.uint64)
    for i in (*range(SIDE - before + 1, SIDE + 1), *range(SIDE + 1, SIDE + 1 + after)):
        key = (key + pad[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return (key >> np.uint64(9)) & np.uint64((1 << 20) - 1)


class Codec:
    """Encoder and decoder of one task."""

    def __init__(self, ranks: bytes):
        lines = [line.split() for line in ranks.splitlines() if line]
        self.vocabulary = {base64.b64decode(token): int(rank) for token, rank in lines}
        rows = [(self.vocabulary[t[:i]], self.vocabulary[t[i:]], rank) for t, rank in self.vocabulary.items()
                for i in range(1, len(t)) if t[:i] in self.vocabulary and t[i:] in self.vocabulary]
        first, second, rank = np.array(rows, dtype=np.int32).reshape(-1, 3).T
        # A token that is part of a token of lower rank: merging it may bring up a pair to take before others of its kind.
        early = np.union1d(first[rank < first], second[rank < second])
        self.bytes = np.full(256, -1, dtype=np.int32)
        for token, number in self.vocabulary.items():
            if len(token) == 1:
                self.bytes[token[0]] = number
        self.across = self._borders(list(self.vocabulary))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self._fill("merges", first=first, second=second, rank=rank, every=~np.isin(rank, early))
        tokens = sorted(self.vocabulary.items(), key=lambda x: x[1])
        self._fill("vocabulary", token=np.array([r for _, r in tokens], dtype=np.int32),
                   hex=pa.array([t.hex() for t, _ in tokens]))
        self._forget()

    def _fill(self, table: str, **columns) -> None:
        rows = pa.table(columns)
        self.db.register("rows_in", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {table} AS SELECT * FROM rows_in")
        self.db.unregister("rows_in")

    @staticmethod
    def _borders(tokens: list[bytes]) -> np.ndarray:
        """Which hashes of the bytes around a place occur within tokens; several places may share one."""
        size = np.array([len(t) for t in tokens])
        data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        within = np.arange(1, len(data)) - np.repeat(np.cumsum(size) - size, size)[:-1]
        left = np.repeat(size, size)[:-1] - within
        found = np.zeros(1 << 20, dtype=bool)
        for before in range(1, SIDE + 1):
            for after in range(1, SIDE + 1):
                here = (left > 0) & (np.minimum(within, SIDE) == before) & (np.minimum(left, SIDE) == after)
                found[_border_keys(data, before, after)[here]] = True
        return found

    def cut(self, words: list[bytes]) -> list[list[bytes]]:
        """Each word in parts that no token can join."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        joined = np.zeros(len(data) - 1, dtype=bool)
        for before in range(1, SIDE + 1):
            for after in range(1, SIDE + 1):
                joined |= self.across[_border_keys(data, before, after)]
        ends = np.cumsum([len(w) for w in words])
        joined[ends[:-1] - 1] = False
        places = np.concatenate([[0], np.flatnonzero(~joined) + 1, [len(data)]])
        whole = data.tobytes()
        parts = [whole[a:b] for a, b in zip(places.tolist(), places[1:].tolist())]
        last = np.searchsorted(places, ends).tolist()
        return [parts[a:b] for a, b in zip([0, *last], last)]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def _merge(self, words: list[bytes], query: str) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in order, and their number per word."""
        size = np.array([len(w) for w in words], dtype=np.int64)
        word = np.repeat(np.arange(len(words), dtype=np.int32), size)
        pos = np.arange(size.sum(), dtype=np.int32)
        token = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        done = []
        while len(word):
            self._fill("positions", word=word, pos=pos, token=token)
            out = self.db.execute(query).fetchnumpy()
            more = out["n"] == STEPS
            done.append((out["word"][~more], out["pos"][~more], out["token"][~more]))
            word, pos, token = (out[c][more] for c in ("word", "pos", "token"))
        word, pos, token = (np.concatenate(c) for c in zip(*done)) if done else (word, pos, token)
        return token[np.argsort(pos, kind="stable")], np.bincount(word, minlength=len(words))

    def _learn(self, words: set[str]) -> None:
        long = sorted(w for w in words if len(w) * 4 > CUT and len(w.encode()) > CUT)
        if not long:
            return self._learn_whole(words)
        # Parts may end within a character; such bytes are kept as surrogates.
        parts = [[p.decode("utf-8", "surrogateescape") for p in word] for word in self.cut([w.encode() for w in long])]
        self._learn_whole((words.difference(long) | {p for word in parts for p in word}) - self.known.keys())
        cut = [(w, p) for w, p in zip(long, parts) if len(p) > 1]
        ids = np.fromiter((self.known[p] for _, word in cut for p in word), np.int64)
        size = self.length[ids]
        ends = np.cumsum(size)
        new = self.tokens[np.arange(size.sum()) + np.repeat(self.start[ids] - ends + size, size)]
        lengths = np.diff(np.concatenate([[0], ends])[np.cumsum([0, *(len(word) for _, word in cut)])])
        self._remember([w for w, _ in cut], [new], [lengths])

    def _remember(self, words: list[str], tokens: list[np.ndarray], lengths: list[np.ndarray]) -> None:
        self.known.update(zip(words, range(len(self.length), len(self.length) + len(words))))
        self.tokens, self.length = np.concatenate([self.tokens, *tokens]), np.concatenate([self.length, *lengths])
        self.start = np.cumsum(self.length) - self.length

    def _learn_whole(self, words: set[str]) -> None:
        encoded = {w: w.encode("utf-8", "surrogateescape") for w in words}
        for query in (MERGE_SHORT, MERGE_LONG):
            chosen = sorted(w for w, raw in encoded.items() if (len(raw) > LONG) == (query == MERGE_LONG))
            raw = [encoded[w] for w in chosen]
            group = np.cumsum([len(w) for w in raw], dtype=np.int64) // GROUP_BYTES
            found = [self._merge([raw[i] for i in part], query)
                     for part in np.split(np.arange(len(raw)), np.flatnonzero(np.diff(group)) + 1)]
            self._remember(chosen, [tokens.astype(np.int32) for tokens, _ in found], [count for _, count in found])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token IDs of all texts one after the other, and their number per text."""
        words = [regex.findall(PATTERN, t or "") for t in texts]
        flat = [w for text in words for w in text]
        if len(self.known) > REMEMBERED:
            self._forget()
        new = set(flat) - self.known.keys()
        if new:
            self._learn(new)
        which = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        size = self.length[which]
        ends = np.cumsum(size)
        ids = self.tokens[np.arange(size.sum()) + np.repeat(self.start[which] - ends + size, size)]
        borders = np.concatenate([[0], ends])[np.cumsum([0, *map(len, words)])]
        return ids, np.diff(borders)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each text from its token IDs."""
        self._fill("coded", text=np.repeat(np.arange(len(counts), dtype=np.int32), counts),
                   pos=np.arange(len(ids), dtype=np.int32), token=ids)
        rows = self.db.execute("""SELECT text, string_agg(hex, '' ORDER BY pos) FROM coded JOIN vocabulary USING (token)
                                  GROUP BY text""").fetchall()
        found = dict(rows)
        return [bytes.fromhex(found.get(i, "")) for i in range(len(counts))]


_held: dict[bytes, Codec] = {}
_release: list[Timer] = []


def codec(ranks: bytes) -> Codec:
    """The codec of this worker process, kept from one task to the next and given up when none follows."""
    while _release:
        _release.pop().cancel()
    if ranks not in _held:
        _held.clear()
        _held[ranks] = Codec(ranks)
    return _held[ranks]


def task_ended() -> None:
    """Give the codec up after IDLE seconds, unless the process gets another task that needs it."""
    timer = Timer(IDLE, _held.clear)
    timer.daemon = True
    _release.append(timer)
    timer.start()


def read_ranks(path: str) -> bytes:
    """A tokenizer's rank file; read where the job starts and sent along with the tasks (under 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, ranks: bytes) -> DataFrame:
    """`documents` with `ids` (array of int), the tokens of `text`, in place of any column of that name."""
    others = [c for c in documents.columns if c != "ids"]

    def work(batches):
        for part in slices(batches, size=SLICE):
            ids, counts = codec(ranks).encode(part.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*part.select(others).columns, lists], names=[*others, "ids"])
        task_ended()

    chosen = documents.select(*others)
    return chosen.mapInArrow(work, StructType([*chosen.schema, StructField("ids", ArrayType(IntegerType()))]))


def round_trip(documents: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's IDs (as unsigned 32-bit, little-endian) and of its bytes decoded from them."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def work(batches):
        for part in slices(batches, size=SLICE):
            ids, counts = codec(ranks).encode(part.column("text").to_pylist())
            texts = np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])
            decoded = codec(ranks).decode(ids, counts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array([hashlib.sha256(t.tobytes()).hexdigest() for t in texts]),
                 pa.array([hashlib.sha256(t).hexdigest() for t in decoded])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        task_ended()

    return documents.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
