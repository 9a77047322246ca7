"""Labelled rows to learn from, and the rows kept apart to measure on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(id_col: str | Column, folds: int) -> Column:
    """The fold of a row, from 0: its id as text, by CRC-32, modulo ``folds``."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(column.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, held_out: Column, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """About ``limit`` labelled documents to learn from: (``text``, ``label``).

    Rows for which ``held_out`` (an expression on ``id``) holds, and those
    without a label, never take part. Which of the others do is decided by a
    hash of the id, so the same rows are taken on every run. The labels taken
    are bounded by ``limit`` and are therefore sent to every task, while the
    texts stay where they are read.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = known.where(F.col("label").isNotNull() & F.col("id").isNotNull() & ~held_out)
    share = limit / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.join(F.broadcast(known.groupBy("id").agg(F.max("label").alias("label"))), "id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label")
