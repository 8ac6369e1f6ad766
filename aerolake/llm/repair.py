"""Repair of damaged conversations at the least cost.

A sound conversation starts with at most one system turn, then user and
assistant take turns, and the assistant has the last word. ``edit_plans`` finds
the cheapest way there for each conversation, from four edits: keep a turn (K),
give it another role (R), delete it (D), or insert an empty turn (I).

The choice is a shortest path: one step for each turn, one node for each role
that the text so far may end with. Each edge weighs a single whole number. Its
high digits are the cost. Below them every step owns three digits for the
letters of its edits, with zeros behind them, so that of equally cheap plans the
plain minimum is the one whose letters come first in the alphabet.

Long conversations are solved in pieces of ``PIECE`` turns. Between two pieces
only the order of the plans so far matters, and two bits hold it; so the
numbers stay short and the time grows with the number of turns.

Tasks read sorted turns as a stream: of a conversation, they hold one byte for
each turn and never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.rowstream import batched, groups
from aerolake.llm.storage import stored

PIECE = 256
SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}

#: Digits of the letters in alphabetical order; 0 ends a step.
_LETTERS = " DIKR"
_STEP_BITS = 9
_INITIALS = "sua"
_SOUND, _TRUNCATED, _LOST = range(3)
_END = 12


def _next(last: str) -> str:
    """Who speaks after a user, an assistant, a system turn or at the start, if it can't be a system turn."""
    return "a" if last == "u" else "u"


def _edges(last: str, kind: int) -> list[tuple[str, int, int]]:
    """All ways over one turn, or over the end: role that is then last, cost, letters as digits."""
    initial, fault = (_INITIALS + " ")[kind // 3 % 4], kind % 3
    found = []
    for inserted in range(3):
        cost, letters = INSERT * inserted, "I" * inserted
        if kind == _END:
            if last in ("", "a"):
                found.append(("end", cost, letters))
        else:
            found.append((last, cost + DELETE, letters + "D"))
            if fault != _LOST:
                if initial == _next(last) or initial == "s" and not last:
                    found.append((initial, cost + fault * UNFINISHED, letters + "K"))
                found.append((_next(last), cost + REROLE + fault * UNFINISHED, letters + "R"))
        last = _next(last)
    return [(to, cost, int("".join(str(_LETTERS.index(c)) for c in letters.ljust(3)), 8)) for to, cost, letters in found]


_EDGES = {(last, kind): _edges(last, kind) for last in ("", *_INITIALS) for kind in range(_END + 1)}


def cheapest_edits(kinds: bytes, piece: int = PIECE) -> tuple[int, str]:
    """Cost and letters of the best plan for turns given by their kinds."""
    steps = kinds + bytes([_END])
    best = {"": (0, 0)}
    pieces = []
    for first in range(0, len(steps), piece):
        part = steps[first:first + piece]
        place = _STEP_BITS * len(part)
        high = place + 2
        weights = {last: cost << high | order << place for last, (cost, order) in best.items()}
        pieces.append((place, high))
        for kind in part:
            place -= _STEP_BITS
            reached: dict[str, int] = {}
            for last, weight in weights.items():
                for to, cost, letters in _EDGES[last, kind]:
                    total = weight + (cost << high) + (letters << place)
                    if to not in reached or total < reached[to]:
                        reached[to] = total
            weights = reached
        plans = sorted({w & (1 << high) - 1 for w in weights.values()})
        best = {last: (w >> high, plans.index(w & (1 << high) - 1)) for last, w in weights.items()}
        pieces[-1] += (plans,)
    cost, order = best["end"]
    letters = []
    for place, _, plans in reversed(pieces):
        plan, order = plans[order] & (1 << place) - 1, plans[order] >> place
        letters.append("".join(_LETTERS[int(d)] for d in f"{plan:0{place // 3}o}" if d != "0"))
    return cost, "".join(reversed(letters))


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Turns with nulls as one space, and their order within a conversation.

    Turns with the same number are ordered by role, then by the digest of their text.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text).withColumn("digest", F.unhex(F.sha2("text", 256)))
    return rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_PLAN_SCHEMA = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _planned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def plans() -> Iterator[tuple]:
        for conv_id, rows in groups(batches):
            kinds, faults = bytearray(), [0, 0, 0, 0]
            first = last = before = None
            distinct = illegal = 0
            for _, turn, initial, fault in rows:
                if turn is not None:
                    distinct += turn != last
                    first, last = turn if first is None else first, turn
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                faults[fault] += 1
                known = _INITIALS.find(initial) if initial else -1
                kinds.append((known if known >= 0 else 3) * 3 + (0, _LOST, _LOST, _TRUNCATED)[fault])
            cost, audit = cheapest_edits(bytes(kinds))
            yield conv_id, last - first + 1 - distinct if distinct else 0, *faults[1:], illegal, cost, audit

    return batched(plans(), _PLAN_SCHEMA)


def edit_plans(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, and a
    missing role or text counts as one space. Each turn counts for its first
    fault: blank, duplicate (the same role and text came earlier) or truncated
    (it ends in none of ``.!?``). Blank and duplicate turns are always deleted.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    can't follow each other. ``audit`` has one letter for each edit. Turns
    without a conv_id form one conversation; an empty table gives no rows.
    """
    rows, order = _ordered(turns)
    bare = F.rtrim("text", F.lit(SPACES))
    rows = rows.select("conv_id", "turn", "role", "digest", (bare == "").alias("blank"), F.substring(bare, -1, 1).isin(*".!?").alias("finished"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), 1).when(F.col("repeated"), 2).when(~F.col("finished"), 3).otherwise(0)
    judged = (rows.repartition("conv_id").withColumn("repeated", earlier)
              .sortWithinPartitions("conv_id", *order)
              .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))
    return judged.mapInArrow(_planned, _PLAN)


_TURN = "conv_id long, turn long, role string, text string"
_TURN_SCHEMA = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _mended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def turns() -> Iterator[tuple]:
        for conv_id, rows in groups(batches):
            audit, last, place, letter = next(rows)[1], "", 0, 0
            for _, _, role, text in _with_end(rows):
                while letter < len(audit) and audit[letter] == "I":
                    last = _next(last)
                    yield conv_id, place, ROLES[last], ""
                    place, letter = place + 1, letter + 1
                if role is None:
                    break
                if audit[letter] != "D":
                    if audit[letter] == "R":
                        role = ROLES[_next(last)]
                    yield conv_id, place, role, text
                    last, place = role[0], place + 1
                letter += 1

    return batched(turns(), _TURN_SCHEMA)


def _with_end(rows: Iterator[tuple]) -> Iterator[tuple]:
    yield from rows
    yield None, None, None, None


def mended_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) that are left after the edits, numbered from 0.

    ``plans`` comes from ``edit_plans`` over the same turns. The turns of a
    conversation follow each other in one partition of the result.
    """
    rows, order = _ordered(turns)
    plan = plans.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("digest", "binary"), ("text", "string"))])
    both = plan.unionByName(rows.withColumn("audit", F.lit(None).cast("string")))
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
            .select("conv_id", "audit", "role", "text").mapInArrow(_mended, _TURN))


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, rows in groups(batches):
            digest = hashlib.sha256()
            for _, turn, role, text in rows:
                digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return batched(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repair_report(turns: DataFrame) -> DataFrame:
    """``edit_plans`` with a digest of each mended conversation, its turns written as ``role:text`` lines."""
    plans = stored(edit_plans(turns), "edit_plans")
    digests = mended_turns(turns, plans).mapInArrow(_hashed, "conv_id long, repaired_sha256 string")
    found = digests.withColumnRenamed("conv_id", "mended")
    return (plans.join(found, F.col("conv_id").eqNullSafe(F.col("mended")), "left").drop("mended")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
