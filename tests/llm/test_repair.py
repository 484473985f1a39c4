"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from requestscope.llm import repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, seen int"
LEGAL = re.compile(r"(s?(ua)+)?")


def fault_of(rows, i):
    role, text = rows[i]
    if not (text or "").strip(" \t\n\x0b\x0c\r"):
        return "blank"
    if (role, text) in rows[:i]:
        return "duplicate"
    return None if text.rstrip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated"


def cheapest(rows):
    """(cost, audit, repaired turns) over all ways to edit, with two inserted turns in a row at most."""
    best = None

    def go(i, cost, audit, turns, inserted):
        nonlocal best
        if cost > (best[0] if best else 2 * len(rows)):  # deleting all turns is always possible
            return
        if i == len(rows) and LEGAL.fullmatch("".join((r or "?")[0] for r, _ in turns)):
            best = min(best or (cost, audit, turns), (cost, audit, turns), key=lambda x: x[:2])
        if inserted < 2:
            for role in ("user", "assistant"):
                go(i, cost + 5, audit + "I", [*turns, (role, "")], inserted + 1)
        if i == len(rows):
            return
        fault, (role, text) = fault_of(rows, i), rows[i]
        go(i + 1, cost + 2, audit + "D", turns, 0)
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            go(i + 1, cost + extra, audit + "K", [*turns, (role, text)], 0)
            for new in ("user", "assistant"):
                go(i + 1, cost + 1 + extra, audit + "R", [*turns, (new, text)], 0)

    go(0, 0, "", [], 0)
    return best


def digest(turns):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def table(spark, conversations):
    rows = [(i, turn, role, text, "x", 1) for i, rows in conversations.items() for turn, (role, text) in enumerate(rows)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_edits_are_the_cheapest(spark):
    rng = random.Random(11)
    roles = ["user", "user", "assistant", "assistant", "system", None, "tool"]
    texts = ["Yes.", "No!", "Why?", "Well", " \n", None, "Fine. ", "é?"]
    made = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for i in range(150)}
    made[200] = [("user", "Hi.")] * 5
    got = {r["conv_id"]: r for r in repair.repair_reports(table(spark, made)).collect()}
    assert set(got) == set(made)
    for i, rows in made.items():
        cost, audit, turns = cheapest(rows)
        faults = [fault_of(rows, k) for k in range(len(rows))]
        pairs = [(a[0] or "?")[0] + (b[0] or "?")[0] for a, b in zip(rows, rows[1:])]
        assert (got[i]["cost"], got[i]["audit"], got[i]["repaired_sha256"]) == (cost, audit, digest(turns)), rows
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[i]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs) and got[i]["gaps"] == 0


def test_gaps_and_turns_without_number(spark):
    rows = [(1, 3, "user", "A."), (1, 7, "assistant", "B."), (1, 7, "assistant", "C."), (1, None, "system", "S."),
            (2, None, "user", "A."), (None, 1, "user", "A."), (None, 2, "assistant", "B.")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: (r["gaps"], r["cost"], r["audit"]) for r in repair.repair_reports(df).collect()}
    assert got == {1: (3, 2, "KKDK"), 2: (0, 2, "D"), None: (0, 0, "KK")}
    assert repair.repair_reports(df.limit(0)).count() == 0


def test_repaired_turns(spark):
    rows = {1: [("system", "S."), ("user", "A."), ("user", "B.")], 2: [("user", "A."), ("assistant", "Half of it")]}
    got = sorted(((r["conv_id"], r["edit"], r["role"], r["text"]) for r in repair.repair_turns(table(spark, rows)).collect()
                  if r["conv_id"] == 1), key=lambda r: r[3])
    assert got == [(1, "K", "user", "A."), (1, "R", "assistant", "B."), (1, "K", "system", "S.")]


@pytest.mark.parametrize("turns", [20_000])
def test_settled_edits_leave_memory(turns):
    search, settled, most = repair.Repair(), 0, 0
    for i in range(turns):
        settled += len(list(search.take("ua"[i % 2] if i % 7 else "u", None, (i,))))
        most = max(most, i + 1 - settled)
    settled += len(list(search.finish()))
    assert settled >= turns and most < 100


def test_long_texts_and_long_conversations(spark):
    rows = {1: [(("user", "assistant")[i % 2], f"{i} " + "x" * 3000 + ".") for i in range(3000)], 2: [("user", "y" * 5_000_000 + "."), ("assistant", "z.")]}
    got = {r["conv_id"]: (r["cost"], r["audit"], r["repaired_sha256"]) for r in repair.repair_reports(table(spark, rows)).collect()}
    assert got == {i: (0, "K" * len(turns), digest(turns)) for i, turns in rows.items()}
