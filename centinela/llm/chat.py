"""Chat formatting: the cheapest repair that makes a conversation's roles legal, then one rendered sequence.

Legal is an optional system turn, then user and assistant in turn, user first;
the last turn may be either's. Dynamic programming over these states chooses for
each turn to keep its role or relabel it, to merge it with a turn of the same
role before it, or to insert an empty turn where one is missing, at the lowest
total cost.

Conversations are worked on in blocks of BLOCK turn numbers, so that a very long
one is spread over many tasks: each block gives its cost from every state to
every state, the cheapest way through a conversation's blocks is chosen from
these, and then each block is repaired between its two states. Rows that repeat
a turn exactly count once. Turns without a number come last, unknown and NULL
roles are relabelled at little cost, and a NULL text is an empty turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from centinela.session import fresh_path

BLOCK = 256
ROLES = ("system", "user", "assistant")
START = 3  # the state before the first turn; the others are the role of the last turn
MERGE, INSERT, RELABEL, LABEL = 1.0, 2.0, 3.0, 0.5
NEVER = float("inf")
# Cost of a turn of role `to` after state `since`, and whether an empty turn goes between.
STEP = {(START, 0): 0.0, (START, 1): 0.0, (0, 1): 0.0, (1, 2): 0.0, (2, 1): 0.0,
        (0, 0): MERGE, (1, 1): MERGE, (2, 2): MERGE, (START, 2): INSERT, (0, 2): INSERT}


def _cost(role: str | None, to: int) -> float:
    return 0.0 if role == ROLES[to] else RELABEL if role in ROLES else LABEL


def best_paths(roles: list[str | None], since: int) -> tuple[list[float], list[list[int]]]:
    """From state `since`: the lowest cost to end in each role, and per turn the best role before each role."""
    costs = [0.0 if state == since else NEVER for state in range(4)]
    back = []
    for role in roles:
        ways = [min((costs[old] + STEP.get((old, to), NEVER), old) for old in range(4)) for to in range(3)]
        costs = [way[0] + _cost(role, to) for to, way in enumerate(ways)] + [NEVER]
        back.append([way[1] for way in ways])
    return costs, back


def repair(roles: list[str | None], since: int = START, until: int | None = None) -> list[int]:
    """The role of every turn in the cheapest legal sequence, optionally ending in role `until`."""
    costs, back = best_paths(roles, since)
    role = min(range(3), key=lambda r: costs[r]) if until is None else until
    chosen = []
    for before in reversed(back):
        chosen.append(role)
        role = before[role]
    return chosen[::-1]


def render(texts: list[str], roles: list[int], since: int = START, last: bool = True) -> str:
    """Turns as `<|role|>` line, text and `<|end|>` line; a merged text follows after an empty line."""
    out = []
    for text, role in zip(texts, roles):
        if role == since:
            out.append("\n\n" + text)
        else:
            if since != START:
                out.append("\n<|end|>\n")
            if STEP[since, role] == INSERT:
                out.append("<|user|>\n\n<|end|>\n")
            out.append(f"<|{ROLES[role]}|>\n{text}")
        since = role
    return "".join(out) + ("\n<|end|>\n" if last and out else "")


def _groups(batches: Iterator[pa.RecordBatch], *key: str) -> Iterator[tuple[tuple, list[dict]]]:
    """Rows that follow each other with the same key; the input is sorted by it."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for value, group in groupby(rows, lambda row: tuple(row[k] for k in key)):
        yield value, list(group)


def _turns(rows: list[dict]) -> list[dict]:
    return [next(same) for _, same in groupby(rows, lambda r: (r["turn"], r["role"], r["text"]))]


def _emit(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_relabelled, rendered): every conversation's repaired sequence, one row each."""
    spark = conversations.sparkSession
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit((1 << 62))).cast("bigint")
    chats = conversations.select("conv_id", block.alias("block"), "turn", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    kind = chats.schema["conv_id"].dataType.simpleString()
    key = pa.int64() if kind == "bigint" else pa.string() if kind == "string" else pa.int32()
    costs_schema = pa.schema([("conv_id", key), ("block", pa.int64()), ("costs", pa.list_(pa.float64()))])
    states_schema = pa.schema([("conv_id", key), ("block", pa.int64()), ("since", pa.int32()), ("until", pa.int32()),
                               ("last", pa.bool_())])
    out_schema = pa.schema([("conv_id", key), ("block", pa.int64()), ("n_turns", pa.int32()), ("n_relabelled", pa.int32()),
                            ("rendered", pa.string())])

    def measure(batches):
        for (conv, number), rows in _groups(batches, "conv_id", "block"):
            roles = [t["role"] for t in _turns(rows)]
            costs = [cost for since in range(4) for cost in best_paths(roles, since)[0][:3]]
            yield from _emit([{"conv_id": conv, "block": number, "costs": costs}], costs_schema)

    def choose(batches):
        for (conv,), blocks in _groups(batches, "conv_id"):
            costs, back = [NEVER] * 3 + [0.0], []
            for b in blocks:
                ways = [min((costs[s] + b["costs"][3 * s + to], s) for s in range(4)) for to in range(3)]
                costs = [w[0] for w in ways] + [NEVER]
                back.append([w[1] for w in ways])
            state, out = min(range(3), key=lambda r: costs[r]), []
            for b, before in zip(reversed(blocks), reversed(back)):
                out.append({"conv_id": conv, "block": b["block"], "since": before[state], "until": state, "last": not out})
                state = before[state]
            yield from _emit(out, states_schema)

    def write(batches):
        for (conv, number), rows in _groups(batches, "conv_id", "block"):
            turns, first = _turns(rows), rows[0]
            roles = repair([t["role"] for t in turns], first["since"], first["until"])
            yield from _emit([{
                "conv_id": conv, "block": number, "n_turns": len(turns),
                "n_relabelled": sum(t["role"] != ROLES[r] for t, r in zip(turns, roles)),
                "rendered": render([t["text"] for t in turns], roles, first["since"], first["last"])}], out_schema)

    order = ["conv_id", "block", F.asc_nulls_last("turn"), "role", "text"]
    ordered = chats.repartition("conv_id", "block").sortWithinPartitions(*order)
    path = fresh_path(spark, "conversation-costs")
    ordered.mapInArrow(measure, f"conv_id {kind}, block bigint, costs array<double>").write.parquet(path)
    states = spark.read.parquet(path).repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        choose, f"conv_id {kind}, block bigint, since int, until int, last boolean").toDF("c", "b", "since", "until", "last")
    both = chats.join(states, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))).drop("c", "b")
    blocks = both.repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(
        write, f"conv_id {kind}, block bigint, n_turns int, n_relabelled int, rendered string")
    in_order = F.array_sort(F.collect_list(F.struct("block", "rendered")))
    return blocks.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum("n_relabelled").alias("n_relabelled"),
                                         F.array_join(F.transform(in_order, lambda b: b["rendered"]), "").alias("rendered"))
