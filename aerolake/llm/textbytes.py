"""Arrow text columns as flat byte arrays, in pieces of bounded size.

Operators that work on bytes inside a Python task read a batch of texts
through ``byte_chunks``: the texts of a piece lie end to end in one numpy
array, so one vectorised pass serves many short documents, and a batch of
long documents never needs several times its own size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21


def byte_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows holding up to ``limit`` bytes.

    ``offsets`` has one entry more than the run has rows and starts at 0. A
    null counts as an empty text. A longer text makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, n)
        yield row, flat[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop
