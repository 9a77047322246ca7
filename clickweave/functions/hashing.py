"""Repeatable pseudo-random numbers from row values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def unit_hash(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the given values.

    Built from an md5 of the values' text, so it is the same on every
    partitioning and machine, and another engine can repeat it.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(c.cast("string"), F.lit("\\N")) for c in cols])
    head = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return head / F.lit(float(16 ** 13))
