"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import math
from collections.abc import Sequence


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(_norm(v))) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence], tol: float = 1e-9,
                     label: str = "") -> None:
    """Assert two row collections are equal as multisets, doubles within ``tol``."""
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, tol), f"{label}: row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
