"""Comparison helpers for result rows."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list:
    """Rows as sorted tuples with floats cut to seven significant digits."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _split(row):
    exact = tuple(_norm(x) for x in row if not isinstance(x, float))
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def assert_same_rows(got, expected, rel: float = 1e-9) -> None:
    """Same multiset of rows; floats equal within ``rel`` relative (or 1e-12 absolute)."""
    a = sorted((_split(tuple(r)) for r in got), key=repr)
    b = sorted((_split(tuple(r)) for r in expected), key=repr)
    keys_a = sorted((k for k, _ in a), key=repr)
    keys_b = sorted((k for k, _ in b), key=repr)
    if keys_a != keys_b or len(a) != len(b):
        sa, sb = set(keys_a), set(keys_b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only got: {sorted(sa - sb, key=repr)[:5]}; "
            f"only expected: {sorted(sb - sa, key=repr)[:5]}"
        )
    by_key: dict = {}
    for k, f in b:
        by_key.setdefault(k, []).append(f)
    for k, f in a:
        options = by_key[k]
        for i, g in enumerate(options):
            if len(f) == len(g) and all(
                (math.isnan(x) and math.isnan(y)) or abs(x - y) <= max(rel * max(abs(x), abs(y)), 1e-12) for x, y in zip(f, g)
            ):
                options.pop(i)
                break
        else:
            raise AssertionError(f"row {k} {f} has no match among {options[:3]}")


def close(a: float, b: float, rel: float = 1e-9) -> bool:
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
