"""Row comparison that ignores order and keeps floating-point values exact."""

from __future__ import annotations

import math


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((1, "nan"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def same_rows(got: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    """True when both lists hold the same rows, in any order; otherwise a sample
    of the rows found on only one side."""
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    if g == e:
        return True, ""
    gk = {_key(r) for r in g}
    ek = {_key(r) for r in e}
    only_g = [r for r in g if _key(r) not in ek][:5]
    only_e = [r for r in e if _key(r) not in gk][:5]
    return False, f"{len(g)} vs {len(e)} rows; only in Spark: {only_g}; only in SQL: {only_e}"
