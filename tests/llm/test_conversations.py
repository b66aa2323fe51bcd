"""Conversation repair against a search over all cheapest edits."""

import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from shopsignal.llm.conversations import cheapest_edits, repair, repair_report

STATES = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "end"}, "end": {"u": "user"}}


def brute_edits(turns):
    """Dijkstra's search over how much is read and where in the pattern it ends; costs first, then audits."""
    best = {(0, "start"): (0, "")}
    queue = [(0, "", 0, "start")]
    while queue:
        cost, audit, i, state = queue.pop(queue.index(min(queue)))
        if i == len(turns) and state in ("start", "end"):
            return cost, audit
        moves = []
        if i < len(turns):
            moves.append((3, "D", i + 1, state))
            late = turns[i].isupper()
            for initial, after in STATES[state].items() if turns[i] != "-" else ():
                if turns[i].lower() == initial:
                    moves.append((late, "K", i + 1, after))
                elif initial in "ua":
                    moves.append((2 + late, "R", i + 1, after))
        moves += [(2, "I", i, after) for initial, after in STATES[state].items() if initial in "ua"]
        for more, edit, j, after in moves:
            found = (cost + more, audit + edit)
            if found < best.get((j, after), (1 << 30, "")):
                best[j, after] = found
                queue.append((*found, j, after))


def test_edits_equal_brute_force():
    for n in range(5):
        for turns in map("".join, itertools.product("suaxUS-", repeat=n)):
            assert cheapest_edits(turns) == brute_edits(turns), turns


@pytest.mark.parametrize("turns", ["uuaaxsu-AUsauaau", "sssssuaaaaaa", "aaaaaaaauuuuuuuu", "-----s---U", "xX" * 9,
                                   "suauauauauauauaauauauauauaUauuauauaua--ua"])
def test_long_edits_equal_brute_force(turns):
    assert cheapest_edits(turns) == brute_edits(turns)


def expected(rows):
    """Report of one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ")
                   for t, r, x in rows))
    numbers = {t for known, t, _, _ in rows if known}
    codes, seen, counts = "", set(), [0, 0, 0]
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = 0 if not bare else 1 if (role, text) in seen else 2 if bare[-1] not in ".!?" else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes += "-" if fault in (0, 1) else initial.upper() if fault == 2 else initial
        if fault is not None:
            counts[fault] += 1
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit = brute_edits(codes)
    length, out, i = len(audit) - audit.count("D"), [], 0
    for edit in audit:
        if edit != "D":
            role = rows[i][2] if edit == "K" else ("assistant", "user")[(length - len(out)) % 2 == 0]
            out.append(f"{role}:{'' if edit == 'I' else rows[i][3]}")
        i += edit != "I"
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_report_equals_brute_force(spark):
    """Conversations made up for the test, with nulls, blanks, repeated rows and a clashing column."""
    talks = {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello!")],
        2: [(0, "system", "Be brief."), (1, "user", "Why"), (4, "user", "Why"), (5, "assistant", "So.")],
        3: [(None, None, None), (None, "user", "A?"), (2, "assistant", " \t"), (2, "assistant", "B. \n")],
        4: [(0, "assistant", ""), (0, "", "x."), (0, "tool", "é?")],
        5: [(i, ("user", "assistant")[i % 2], f"Turn {i}." if i % 9 else "same") for i in range(150)],
        None: [(7, "user", "Who."), (9, "system", "Late.")],
    }
    rows = [(c, *turn, 1) for c, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long")
    every = turns.select("conv_id").union(spark.range(6, 7).toDF("conv_id"))
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, every).collect()}
    assert found == {c: expected(t) for c, t in {**talks, 6: []}.items()}


def test_repaired_turns_alternate(spark, sf_small):
    turns = spark.read.parquet(f"{sf_small}/conversations.parquet").where("pmod(hash(conv_id, turn), 4) > 0")
    found = repair(turns).withColumn("roles", F.array_join(F.transform("repaired.role", lambda r: F.left(r, F.lit(1))), ""))
    rows = found.collect()
    assert len(rows) == turns.select("conv_id").distinct().count()
    assert all(re.fullmatch("(s?(ua)+)?", r["roles"]) for r in rows)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair(turns).count() == 0 and repair_report(turns, turns).count() == 0
