"""Rows as a stream inside a Python task.

``mapInArrow`` hands a task its sorted partition in batches. These helpers turn
the batches into rows and back, so that a task can follow one long group from
row to row without ever holding it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

BATCH_ROWS = 2_000
#: A batch is cut earlier once its texts reach this many characters.
BATCH_CHARACTERS = 1 << 24


def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of each run that shares the first column; read a run before the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    rows = iter(rows)
    while first := list(islice(rows, 1)):
        size, part = 0, first
        for row in islice(rows, BATCH_ROWS):
            part.append(row)
            size += sum(len(v) for v in row if isinstance(v, str))
            if size > BATCH_CHARACTERS:
                break
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
