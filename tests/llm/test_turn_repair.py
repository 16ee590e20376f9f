"""Conversation repair against a search through all edits. All turns are made up for the test."""

import hashlib
import random

import pytest

from centinela.llm import turn_repair

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def plain_report(rows):
    """Faults and the cheapest, then least edits, from every sequence of edits with up to three insertions in a row."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    best = {"": (0, "", ())}

    def put(table, last, way):
        if last not in table or way[:2] < table[last][:2]:
            table[last] = way

    def insert(table):
        for _ in range(3):
            for last, (cost, audit, out) in list(table.items()):
                put(table, NEXT[last][0], (cost + 5, audit + "I", (*out, NEXT[last] + ":")))
        return table

    best = insert(best)
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, out) in best.items():
            put(after, last, (cost + 2, audit + "D", out))
            if fault in ("", "truncated"):
                more = 5 if fault else 0
                if role[:1] == NEXT[last][0] or (last == "" and role[:1] == "s"):
                    put(after, role[:1], (cost + more, audit + "K", (*out, f"{role}:{text}")))
                put(after, NEXT[last][0], (cost + more + 1, audit + "R", (*out, f"{NEXT[last]}:{text}")))
        best = insert(after)
    cost, audit, out = min(way for last, way in best.items() if last in ("", "a"))
    turns = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("stretch", [4, 512])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    rows = [(conv, rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice(["Yes.", "No", "", None, " \n", "So?\n", "one", "two!"])) for conv in range(60) for _ in range(rng.randint(1, 14))]
    rows += [(None, 1, "user", "Hello."), *[(99, i // 2, "user", "Again.") for i in range(40)]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_conversations(table).collect()}
    assert set(found) == {conv for conv, *_ in rows}
    for conv in found:
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv), key=lambda v: (v[0] is not None, v[0] or 0, *v[1:]))
        assert found[conv] == plain_report(own), own
    assert turn_repair.repair_conversations(table.where("false")).collect() == []


def test_repaired_turns_are_complete(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 3, "user", "Bye."), (2, 0, "user", "")]
    ordered = turn_repair.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = turn_repair.repaired_turns(ordered, turn_repair.repair_reports(ordered)).orderBy("conv_id", "turn").collect()
    assert [tuple(t) for t in turns] == [(1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hello!", "R"), (1, 2, "assistant", "Bye.", "R")]
