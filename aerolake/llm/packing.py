"""Packing documents into training sequences of several permitted lengths.

Best fit, longest piece first: a piece goes to the open sequence that it fills
most closely. Where none has room, a new one opens at the permitted length
that will cost least per token, given what is left to fill it with. At the end
every sequence shrinks to the shortest permitted length that holds its contents.
Each block is also packed with every length as the usual one, and the plan that
costs least in all is taken.
Spark deals pieces evenly to tasks; a task packs them in blocks, so its memory
doesn't grow with the table. Only ids and lengths are moved, never texts.

Rows that have a training order keep it: tasks take consecutive ranges, blocks
are small, and sequences are numbered by where their pieces stand on average.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096)
#: Pieces packed together: enough that the few half-empty sequences at the end don't matter.
BLOCK = 100_000
#: The same for rows in training order: no piece moves further than about two blocks.
ORDERED_BLOCK = 2_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, one per token and one for attention."""
    return 128 + length + length * length / 32768


def pack_block(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Best-fit pack pieces no longer than the longest permitted length, at the least cost found.

    Returns each piece's sequence number, its offset there, and the permitted
    length of each sequence.
    """
    lengths = tuple(sorted(lengths))
    usual = [lambda size, at=at: next(n for n in lengths[at:] if n >= size) for at in range(len(lengths))]
    plans = [_best_fit(sizes, lengths, choose) for choose in (_least_cost(sizes, lengths), *usual)]
    return min(plans, key=lambda plan: sum(map(sequence_cost, plan[2])))


def _least_cost(sizes: list[int], lengths: tuple[int, ...]) -> Callable[[int], int]:
    """The length at which to open a sequence for a piece, once all longer pieces are placed.

    A sequence can be filled up only by pieces that fit beside the first one.
    """
    ordered = np.sort(np.array(sizes, dtype=np.int64))
    up_to = np.concatenate([[0], np.cumsum(ordered)])

    @cache
    def choose(size: int) -> int:
        def cost_per_token(length: int) -> float:
            beside = int(up_to[np.searchsorted(ordered, min(size, length - size), side="right")])
            if length - size >= size:
                beside -= size  # the piece itself
            return sequence_cost(length) / max(1, min(length, size + beside))

        return min((n for n in lengths if n >= size), key=cost_per_token)

    return choose


def _best_fit(sizes: list[int], lengths: tuple[int, ...], choose: Callable[[int], int]) -> tuple[list[int], list[int], list[int]]:
    """One plan of a block; ``choose`` gives the length to open for a piece."""
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    open_rooms = 0  # bit r is set while some sequence has r tokens left
    capacity: list[int] = []
    used: list[int] = []
    where, offset = [0] * len(sizes), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            bin_ = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            bin_ = len(capacity)
            capacity.append(choose(size))
            used.append(0)
        where[i], offset[i] = bin_, used[bin_]
        used[bin_] += size
        left = capacity[bin_] - used[bin_]
        room[left].append(bin_)
        open_rooms |= 1 << left
    return where, offset, [next(n for n in lengths if n >= u) for u in used]


def _in_order(where: list[int], capacity: list[int]) -> tuple[list[int], list[int]]:
    """Number the sequences of a block anew, by the mean place of their pieces."""
    order = np.argsort(np.bincount(where, np.arange(len(where))) / np.bincount(where), kind="stable")
    return np.argsort(order)[where].tolist(), np.array(capacity)[order].tolist()


def pack(rows: DataFrame, lengths: tuple[int, ...] = LENGTHS, order: tuple[str, ...] = ()) -> DataFrame:
    """Place every row (doc_id, size) in training sequences.

    ``order`` names further columns that say in which order rows are trained
    on; sequence numbers then follow it.

    Returns one row per piece: doc_id, start and size (tokens of the document),
    sequence, offset in it, and sequence_length. A document longer than the
    longest permitted length is cut into pieces of that length and a rest; one
    without tokens keeps a piece of size 0. Repeated rows are placed one by one.
    """
    longest = max(lengths)
    most = ORDERED_BLOCK if order else BLOCK
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    pieces = (rows.select("doc_id", *order, size.alias("total"), F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(size - 1, F.lit(0)), F.lit(longest).cast("long"))).alias("start"))
              .select("doc_id", *order, "start", F.least(F.lit(longest), F.col("total") - F.col("start")).cast("long").alias("size")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            nonlocal first
            table = pa.Table.from_batches(waiting).combine_chunks()
            where, offset, capacity = pack_block(table["size"].to_pylist(), lengths)
            if order:
                where, capacity = _in_order(where, capacity)
            out = pa.RecordBatch.from_arrays(
                [*(table[c].combine_chunks() for c in ("doc_id", "start", "size")), pa.array([first + w for w in where], pa.int64()),
                 pa.array(offset, pa.int64()), pa.array([capacity[w] for w in where], pa.int32())],
                ["doc_id", "start", "size", "sequence", "offset", "sequence_length"])
            first += len(capacity)
            waiting.clear()
            return out

        for batch in batches:
            for at in range(0, len(batch), most):
                waiting.append(batch.slice(at, most))
                if sum(map(len, waiting)) >= most:
                    yield block()
        if waiting:
            yield block()

    tasks = pieces.count() // BLOCK + 1
    kind = rows.schema["doc_id"].dataType.simpleString()
    dealt = pieces.repartitionByRange(tasks, *order, "start").sortWithinPartitions(*order, "start") if order else pieces.repartition(tasks)
    return dealt.mapInArrow(packed, f"doc_id {kind}, start long, size long, sequence long, offset long, sequence_length int")
