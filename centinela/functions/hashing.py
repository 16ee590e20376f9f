"""Seeded, partition-independent pseudo-random numbers from md5."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seeded_hash(seed: int, key: Column | str) -> Column:
    """First 16 hex digits of md5('<seed>:<key>') as an exact unsigned integer (decimal(20,0))."""
    text = F.concat(F.lit(f"{seed}:"), _c(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 16), 16, 10).cast("decimal(20,0)")


def seeded_uniform(seed: int, key: Column | str) -> Column:
    """seeded_hash / 2^64: a uniform draw in [0, 1) that depends only on seed and key."""
    text = F.concat(F.lit(f"{seed}:"), _c(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 16), 16, 10).cast("double") / F.lit(float(2 ** 64))
