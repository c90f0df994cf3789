"""Keyed randomness: draws that depend on a key, never on row order.

``rand(seed)`` in Spark depends on how rows fall into partitions, so a
re-run after an executor loss or a repartition gives different draws. Here
every draw is a hash of (seed, purpose, part..., key): the same row always
gets the same number, on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 52) - 1
_TWO_52 = float(1 << 52)


def _parts(parts) -> list[Column]:
    return [p if isinstance(p, Column) else F.lit(p) for p in parts]


def uniform(seed: int, purpose: str, *parts, mode: str = "xxhash") -> Column:
    """A uniform draw in [0, 1) keyed by ``parts`` (columns or literals).

    ``mode='xxhash'`` is the fast default (one 64-bit hash per draw).
    ``mode='md5'`` uses the first 13 hex digits of the md5 of the
    '|'-joined parts, which other SQL engines can reproduce exactly.
    """
    cols = _parts((seed, purpose, *parts))
    if mode == "md5":
        digest = F.md5(F.concat_ws("|", *[c.cast("string") for c in cols]))
        return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long").cast("double") / F.lit(_TWO_52)
    if mode != "xxhash":
        raise ValueError(f"unknown hash mode {mode!r}")
    return F.xxhash64(*cols).bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(_TWO_52)


def gaussian(seed: int, purpose: str, *parts, mode: str = "xxhash") -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, purpose + "#1", *parts, mode=mode)
    u2 = uniform(seed, purpose + "#2", *parts, mode=mode)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
