"""Keeping expensive expressions evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def select_once(df: DataFrame, keep: list[str], named: dict[str, Column]) -> DataFrame:
    """Selects ``keep`` plus the ``named`` expressions, each evaluated once.

    Catalyst pushes a filter below a projection by substituting the
    projected expressions into it, so a filter on a column derived from a
    parsed JSON body would parse the body again for every reference. The
    expressions are emitted through a one-row ``inline`` generator instead;
    a filter on generated columns stays above the generator, and the
    expressions are computed exactly once.
    """
    row = F.struct(*[expr.alias(name) for name, expr in named.items()])
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(row)))
