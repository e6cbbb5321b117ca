"""Reproducible random draws as plain column expressions.

A draw is a pure function of ``(seed, purpose, key)``: the MD5 digest of
``"seed|purpose|key"`` is cut into 52-bit slices and each slice becomes a
uniform number in (0, 1). Because nothing depends on row order or on how Spark
partitions the data, a rerun, a retried task or a run on a different cluster
gives the same values, and any SQL engine with ``md5`` can recompute them.

Each distinct ``purpose`` gives an independent stream, so the fare model, the
capacity model and so on never share a draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLICE_HEX = 13  # 13 hex digits = 52 bits, exact in a double
_SLICES_PER_DIGEST = 2  # a 32-digit MD5 digest holds two slices
_SCALE = float(2**52)


def _digest(seed: int, purpose: str, keys: list[Column]) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)] + [k.cast("string") for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def _slice_to_unit(digest: Column, index: int) -> Column:
    start = 1 + index * _SLICE_HEX
    whole = F.conv(F.substring(digest, start, _SLICE_HEX), 16, 10).cast("double")
    return (whole + F.lit(0.5)) / F.lit(_SCALE)


def uniforms(seed: int, purpose: str, keys: list[Column], n: int) -> list[Column]:
    """``n`` independent U(0, 1) columns for the row identified by ``keys``.

    Slice ``i`` comes from the digest of purpose ``f"{purpose}#{i // 2}"``.
    """
    out = []
    for i in range(n):
        digest = _digest(seed, f"{purpose}#{i // _SLICES_PER_DIGEST}", keys)
        out.append(_slice_to_unit(digest, i % _SLICES_PER_DIGEST))
    return out


def uniform(seed: int, purpose: str, keys: list[Column]) -> Column:
    return uniforms(seed, purpose, keys, 1)[0]


def uniform_between(u: Column, low: float, high: float) -> Column:
    return F.lit(low) + F.lit(high - low) * u


def uniform_int(u: Column, low: int, high: int) -> Column:
    """Integer uniform on ``low..high`` inclusive."""
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int")


def standard_normal(u1: Column, u2: Column) -> Column:
    """Box-Muller transform of two uniforms."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def beta_integer(us: list[Column], a: int) -> Column:
    """Beta(a, b) for whole a and b from ``a + b - 1`` uniforms.

    The a-th smallest of ``a + b - 1`` uniforms follows Beta(a, b).
    """
    return F.element_at(F.sort_array(F.array(*us)), a)


def pick_weighted(u: Column, choices: list[tuple[object, float]]) -> Column:
    """Category whose cumulative weight band holds ``u``; weights sum to 1."""
    expr = None
    cumulative = 0.0
    for i, (value, weight) in enumerate(choices):
        cumulative += weight
        if i == len(choices) - 1:
            expr = F.lit(value) if expr is None else expr.otherwise(F.lit(value))
        else:
            cond = u < F.lit(cumulative)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr
