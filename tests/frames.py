"""Order-insensitive comparison of a Spark result with an expected frame."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rounded_positions(columns: list[str]) -> set[int]:
    """Positions of columns holding means rounded to two decimals."""
    return {i for i, c in enumerate(columns) if c.startswith(("avg_", "average_")) and "seconds" not in c}


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def _close(a, b, tol: float) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, tol) for x, y in zip(a, b))
    return False


def _rounded_close(a, b) -> bool:
    """Means rounded to two decimals: a value on a rounding boundary may round
    either way, so the two results may differ by one unit in the last place."""
    if a is None or b is None or isinstance(a, str) or isinstance(b, str):
        return a == b
    return abs(a - b) <= 0.01 + 1e-9


def diff_rows(got: list[tuple], want: list[tuple], tol: float = 1e-9,
              rounded: set[int] | None = None) -> list[str]:
    """Differences between two multisets of rows, floats within a tolerance.

    Columns at the ``rounded`` positions hold means rounded to two decimals
    and are matched as such; rows are aligned on the other columns.
    """
    rounded = rounded or set()

    def exact_part(row):
        return tuple(v for i, v in enumerate(row) if i not in rounded)

    got_s = sorted(got, key=lambda r: _key(exact_part(r)) + _key(r))
    want_s = sorted(want, key=lambda r: _key(exact_part(r)) + _key(r))
    problems = []
    if len(got_s) != len(want_s):
        problems.append(f"row count {len(got_s)} != {len(want_s)}")
    for g, w in zip(got_s, want_s):
        if len(g) != len(w) or not all(
            _rounded_close(x, y) if i in rounded else _close(x, y, tol)
            for i, (x, y) in enumerate(zip(g, w))
        ):
            problems.append(f"got {g} want {w}")
            if len(problems) > 8:
                break
    return problems
