"""Cheapest repairs of conversations against trying out every edit. All turns are made up."""

from __future__ import annotations

import random
from functools import cache

from pyspark.sql import functions as F

from aerolake.llm import repair

TURNS = "conv_id long, turn long, role string, text string"


def best(kinds):
    """Cost and letters of the cheapest plan, by trying every edit from the end backwards."""
    @cache
    def rest(i, last, inserted):
        turn = "a" if last == "u" else "u"
        found = [(0, "")] if i == len(kinds) and last in ("", "a") else []
        if inserted < 3:
            cost, letters = rest(i, turn, inserted + 1)
            found.append((cost + 2, "I" + letters))
        if i < len(kinds):
            who, fault = "sua "[kinds[i] // 3], kinds[i] % 3
            ways = [("D", last, 3)]
            if fault < 2:
                ways.append(("R", turn, 2 + fault))
                if who == turn or who == "s" and not last:
                    ways.append(("K", who, fault))
            for letter, to, more in ways:
                cost, letters = rest(i + 1, to, 0)
                found.append((cost + more, letter + letters))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_plans_are_cheapest_whatever_the_piece():
    rng = random.Random(5)
    for n in [0, 1, 2, 3, 5, 8, 13, 40] * 12:
        kinds = bytes(rng.choice((*range(12), 3, 6, 3, 6)) for _ in range(n))
        want = best(kinds)
        for piece in (1, 2, 3, 7, 256):
            assert repair.cheapest_edits(kinds, piece) == want


def test_time_grows_with_the_turns():
    cost, audit = repair.cheapest_edits(bytes([3, 6] * 100_000 + [6]))
    # the assistant speaks twice at the end; an empty user turn between is cheapest
    assert cost == 2 and audit == "K" * 200_000 + "IK"


def run(spark, rows):
    turns = spark.createDataFrame(rows, TURNS).withColumns({"audit": F.lit("mine"), "digest": F.lit(1)})
    plans = repair.edit_plans(turns)
    mended = {}
    for r in repair.mended_turns(turns, plans).orderBy("conv_id", "turn").collect():
        mended.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: r for r in plans.collect()}, mended


def test_each_edit(spark):
    plans, mended = run(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 1, "user", "Are you there?"), (2, 2, "assistant", "Yes."),
        (3, 0, "user", "Hi!"), (3, 1, "user", "Hi!"), (3, 4, "assistant", "Yes and"),
        (4, 0, "user", " \n"), (4, None, None, None),
        (None, 0, "user", "Whose is this?"),
    ])
    assert {c: (p["cost"], p["audit"]) for c, p in plans.items()} == {
        1: (0, "KKK"), 2: (2, "KIKK"), 3: (4, "KDK"), 4: (6, "DD"), None: (2, "KI")}
    assert mended == {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")],
        2: [("user", "Hi!"), ("assistant", ""), ("user", "Are you there?"), ("assistant", "Yes.")],
        3: [("user", "Hi!"), ("assistant", "Yes and")],
        None: [("user", "Whose is this?"), ("assistant", "")]}
    assert [plans[3][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 0, 1, 1, 1]
    assert [plans[4][c] for c in ("gaps", "blank", "illegal")] == [0, 2, 1]


def test_long_texts_and_empty_tables(spark):
    text = "word " * 400_000 + "."
    plans, mended = run(spark, [(7, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"{i} {text}") for i in range(6)])
    assert plans[7]["audit"] == "KKKKKK" and [len(t) for _, t in mended[7]] == [len(text) + 2] * 6
    assert run(spark, []) == ({}, {})
    assert repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0
