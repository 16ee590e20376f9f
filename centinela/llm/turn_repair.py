"""Conversation structure repair: the cheapest edits that leave an optional system turn, then user and assistant in turn.

Turns have faults: blank (no text), duplicate (role and text seen earlier in the
conversation), truncated (the text does not end in `.`, `!` or `?`). Keeping a turn
costs 0, giving it the role user or assistant 1, deleting it 2, and inserting an
empty turn 5; a truncated turn that stays costs 5 more. Blank and duplicate turns
must go. An audit holds one letter per edit in order (K, R, D, I); of equally
cheap repairs the one with the least audit in ASCII order is taken.

The search is Knuth's lightest derivation. An item says that the first turns of a
stretch were read and which role came last; a deduction reads one more turn or
inserts one, or joins a repaired stretch with the one after it. An agenda pops
items by (cost, turns read, audit). Every deduction adds turns or cost, so what
it yields is never lighter than what it starts from, and an item is final when it
is popped. Two audits of equal cost over the same turns never continue one another
(the longer one would hold more insertions), so what follows keeps their order.

Conversations are ordered by turn (NULL first), role and text, dealt over the
cluster in ranges of that order, and repaired in stretches of at most STRETCH
turns for every role that may come before; then a conversation's stretches are
joined. No task ever holds a whole conversation, only its audit: one byte a turn.
Equal rows travel as one row with a count. A NULL role or text counts as empty; a
role is legal by its first letter; rows with a NULL conv_id are one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from centinela.session import fresh_path

STRETCH = 512
# A text that occurs at many turns of one conversation is looked up in this many parts.
PARTS = 16
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
GONE, CUT, SOUND = "-", "~", "."  # faults of a turn: must go, truncated, none
BLANK_CHARACTERS = r"\x20\x09-\x0D"

Turn = tuple[str, str, int]  # first letter of the role, fault, number of equal rows
Best = dict[str, tuple[int, str]]  # last role -> (cost, audit)


def lightest(axioms: Best, size: int, deduce: Callable[[int, str], Iterable[tuple[int, int, str, str]]]) -> Best:
    """The lightest (cost, audit) of every item that reads all `size` steps.

    `deduce(at, role)` yields (steps read, cost, letters, role) of the deductions from an item.
    """
    agenda = [(cost, 0, audit, role) for role, (cost, audit) in axioms.items()]
    agenda.sort()
    final: set[tuple[int, str]] = set()
    goals: Best = {}
    while agenda:
        cost, at, audit, role = heappop(agenda)
        if (at, role) in final:
            continue
        final.add((at, role))
        if at == size:
            goals[role] = cost, audit
        for steps, more, letters, to in deduce(at, role):
            if (at + steps, to) not in final:
                heappush(agenda, (cost + more, at + steps, audit + letters, to))
    return goals


@lru_cache(maxsize=1 << 10)
def repair_stretch(turns: tuple[Turn, ...]) -> dict[str, Best]:
    """For every role before the stretch: the lightest repair that ends in each role."""
    def deduce(at: int, role: str) -> Iterator[tuple[int, int, str, str]]:
        yield 0, INSERT, "I", AFTER[role]
        if at == len(turns):
            return
        letter, fault, copies = turns[at]
        if fault == GONE:
            yield 1, DELETE * copies, "D" * copies, role
            return
        # Further copies of a turn are duplicates of the first.
        rest, extra = "D" * (copies - 1), DELETE * (copies - 1) + TRUNCATED * (fault == CUT)
        if letter == AFTER[role] or (letter == SYSTEM and role == START):
            yield 1, extra, "K" + rest, letter
        yield 1, RELABEL + extra, "R" + rest, AFTER[role]
        yield 1, DELETE * copies, "D" * copies, role

    return {role: lightest({role: (0, "")}, len(turns), deduce) for role in AFTER}


def join_stretch(before: Best, stretch: dict[str, Best]) -> Best:
    """The lightest repairs of all turns so far and the stretch after them."""
    return lightest(before, 1, lambda at, role: () if at else (
        (1, cost, audit, to) for to, (cost, audit) in stretch[role].items()))


def _illegal(before: str | None, after: str | None) -> int:
    return before is not None and before + after not in ("su", "ua", "au")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The distinct rows of all conversations with their faults, numbered in order by `at`, written once.

    Columns: conv_id, at, turn, role, text, copies, fault and `kind` (blank, duplicate, truncated or NULL).
    """
    spark = turns.sparkSession
    rows = turns.groupBy("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("digest", F.sha2(F.concat_ws(":", "role", "text"), 256))
    # Texts at several turns of a conversation, each with the first of these turns.
    first = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(
        F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select("_conv", "_digest", "first", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"))
    same = (F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")) & (F.col("part") == F.col("_part")))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("turn"), F.lit(PARTS)).cast("int")).join(first, same, "left")

    text = F.col("text")
    kind = (F.when(~text.rlike(f"[^{BLANK_CHARACTERS}]"), "blank")
            .when(F.struct(F.col("turn").isNotNull(), "turn") > F.col("first"), "duplicate")
            .when(~text.rlike(rf"[.!?][{BLANK_CHARACTERS}]*+\z"), "truncated"))
    rows = rows.select("conv_id", "turn", "role", "text", "copies", kind.alias("kind"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    path = fresh_path(spark, "ordered-turns")
    rows.repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text").withColumn(
        "at", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _stretches(ordered: DataFrame) -> DataFrame:
    """(conv_id, stretch, turns): up to STRETCH rows of one conversation in order."""
    fault = F.when(F.col("kind").isin("blank", "duplicate"), GONE).when(F.col("kind") == "truncated", CUT).otherwise(SOUND)
    row = F.struct("at", "turn", F.left("role", F.lit(1)).alias("letter"), fault.alias("fault"), "kind", "copies")
    return ordered.groupBy("conv_id", F.floor(F.col("at") / STRETCH).alias("stretch")).agg(
        F.array_sort(F.collect_list(row)).alias("turns"))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row per conversation from its stretches, which arrive in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv, stretches in groupby(rows, lambda r: r["conv_id"]):
        count = dict.fromkeys(COUNTS, 0)
        best: Best = {START: (0, "")}
        letter = first = last = None
        distinct = 0
        for stretch in stretches:
            turns = stretch["turns"]
            best = join_stretch(best, repair_stretch(tuple((t["letter"], t["fault"], t["copies"]) for t in turns)))
            for t in turns:
                if t["kind"]:
                    count[t["kind"]] += t["copies"] if t["kind"] != "truncated" else 1
                if t["kind"] in (None, "truncated"):
                    count["duplicate"] += t["copies"] - 1
                count["illegal"] += _illegal(letter, t["letter"]) + (t["copies"] - 1)
                letter = t["letter"]
                if t["turn"] is not None and t["turn"] != last:
                    first, last, distinct = t["turn"] if first is None else first, t["turn"], distinct + 1
        count["gaps"] = last - first + 1 - distinct if distinct else 0
        count["cost"], audit = min(best[role] for role in COMPLETE if role in best)
        yield {"conv_id": conv, **count, "audit": audit}


def _batches(rows: Iterable[dict], schema: pa.Schema, most: int = 4096, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most `most` rows and about `size` characters of text."""
    held, characters = [], 0
    for row in rows:
        held.append(row)
        characters += len(row.get("text") or row.get("audit") or "")
        if len(held) >= most or characters >= size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, characters = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def repair_reports(ordered: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of every conversation in `ordered_turns`.

    `gaps` are turn numbers missing between the first and the last, `illegal`
    neighbouring rows whose roles may not follow each other.
    """
    schema = pa.schema([_key_field(ordered), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
    kind = ordered.schema["conv_id"].dataType.simpleString()
    return _stretches(ordered).repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(
        lambda batches: _batches(_reports(batches), schema),
        f"conv_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, audit string")


def _key_field(df: DataFrame) -> pa.Field:
    return pa.field("conv_id", to_arrow_type(df.schema["conv_id"].dataType))


def _repaired(rows: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that a repaired conversation has; its audit comes before its rows."""
    audit, at, role = next(rows)["audit"], 0, START

    def inserted() -> Iterator[tuple[str, str, str]]:
        nonlocal at, role
        while at < len(audit) and audit[at] == "I":
            role, at = AFTER[role], at + 1
            yield "I", ROLES[role], ""

    for row in rows:
        for copy in range(row["copies"]):
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                role = row["role"][:1] if edit == "K" else AFTER[role]
                yield edit, row["role"] if edit == "K" else ROLES[role], row["text"]
    yield from inserted()


def _with_audits(ordered: DataFrame, reports: DataFrame) -> DataFrame:
    audits = reports.select("conv_id", F.lit(-1).cast("bigint").alias("at"), F.lit(None).cast("string").alias("role"),
                            F.lit(None).cast("string").alias("text"), F.lit(0).cast("bigint").alias("copies"), "audit")
    rows = ordered.select("conv_id", "at", "role", "text", "copies", F.lit(None).cast("string").alias("audit"))
    return audits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "at")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str, str]]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv, group in groupby(rows, lambda r: r["conv_id"]):
        yield conv, _repaired(group)


def repaired_turns(ordered: DataFrame, reports: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, edit): the turns of every repaired conversation, numbered from 0."""
    kind = ordered.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([_key_field(ordered), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def work(batches):
        yield from _batches(({"conv_id": conv, "turn": i, "role": role, "text": text, "edit": edit}
                             for conv, turns in _conversations(batches) for i, (edit, role, text) in enumerate(turns)), schema)

    return _with_audits(ordered, reports).mapInArrow(work, f"conv_id {kind}, turn bigint, role string, text string, edit string")


def repaired_digests(ordered: DataFrame, reports: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of every repaired conversation's `role:text` lines, read turn by turn."""
    kind = ordered.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([_key_field(ordered), ("repaired_sha256", pa.string())])

    def work(batches):
        def rows():
            for conv, turns in _conversations(batches):
                digest = hashlib.sha256()
                for i, (_, role, text) in enumerate(turns):
                    digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
                yield {"conv_id": conv, "repaired_sha256": digest.hexdigest()}
        yield from _batches(rows(), schema)

    return _with_audits(ordered, reports).mapInArrow(work, f"conv_id {kind}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of every conversation.

    `turns` holds conv_id, turn, role and text. A conversation whose turns all go has the digest of no text.
    """
    spark = turns.sparkSession
    ordered = ordered_turns(turns)
    path = fresh_path(spark, "turn-repairs")
    repair_reports(ordered).write.parquet(path)
    reports = spark.read.parquet(path)
    digests = repaired_digests(ordered, reports).withColumnRenamed("conv_id", "_conv")
    return reports.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
