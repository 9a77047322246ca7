"""Exact duplicates by sorting whole texts so that equal ones become neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from clickweave.llm.memory import tidy
from clickweave.session import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 24
_RUNS = ("doc_id long, text_sha256 string, head boolean, keep_id long, keep_chars long, "
         "group_size long, edge long, edge_text string")


@tidy
def _neighbour_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups a sorted partition into runs of equal text by comparing neighbours.

    A run's ids are held until its end; its text is held once. The first and
    the last run may go on in another partition and carry their text along.
    """
    part = TaskContext.get().partitionId()
    ids, digest, last_text, head, first = [], None, None, None, True

    def run(at_end: bool) -> pa.RecordBatch:
        doc_ids = pa.chunked_array(ids).combine_chunks()
        n, edge = len(doc_ids), first or at_end
        fill = lambda value, kind: pa.repeat(pa.scalar(value, kind), n)
        return pa.record_batch([
            doc_ids, fill(digest, pa.string()), pa.array(np.arange(n) == 0),
            fill(head[0], pa.int64()), fill(head[1], pa.int64()), fill(n, pa.int64()),
            fill(2 * part + (not first) if edge else None, pa.int64()),
            pa.array([last_text if edge else None] + [None] * (n - 1), pa.string()),
        ], names=names)

    names = [x.split()[0] for x in _RUNS.split(", ")]
    for batch in batches:
        if not batch.num_rows:
            continue
        text, doc_id, chars, sha = (batch[c] for c in ("norm", "doc_id", "chars", "text_sha256"))
        new = np.ones(len(text), dtype=bool)
        new[1:] = ~pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last_text is None or text[0].as_py() != last_text
        cuts = np.flatnonzero(new)
        until = cuts[0] if len(cuts) else len(text)
        if until:
            ids.append(doc_id[:until])
        if not len(cuts):
            continue
        if ids:
            yield run(False)
            first = False
        if first and len(cuts) > 1:
            ids, digest, last_text = [doc_id[: cuts[1]]], sha[0].as_py(), text[0].as_py()
            head = (doc_id[0].as_py(), chars[0].as_py())
            yield run(False)
            first, cuts = False, cuts[1:]
        if len(cuts) > 1:
            sizes = np.diff(cuts)
            heads = np.repeat(cuts[:-1], sizes)
            rows, take = slice(int(cuts[0]), int(cuts[-1])), pa.array(heads)
            none = pa.nulls(len(heads), pa.int64())
            yield pa.record_batch([
                doc_id[rows], sha[rows], pa.array(heads == np.arange(rows.start, rows.stop)),
                doc_id.take(take), chars.take(take), pa.array(np.repeat(sizes, sizes)),
                none, none.cast(pa.string())], names=names)
        at = int(cuts[-1])
        ids, digest, last_text = [doc_id[at:]], sha[at].as_py(), text[at].as_py()
        head = (doc_id[at].as_py(), chars[at].as_py())
    if ids:
        yield run(True)


def _normal(text_col: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Names for every row the document that stays among those of equal text.

    Texts are equal when identical without their ASCII white space; a null text
    counts as empty, and all empty texts are one group. Of equal texts the row
    with the most characters in its original text stays, then the smallest id;
    a missing id counts as smaller than any other.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space). A repeated
    row counts in ``group_size`` and only one of its copies is ``kept``. Other
    columns of ``docs`` are not looked at. An empty table gives an empty result.

    The rows are range-partitioned on a short prefix of the text, its digest
    and the id, so sampled splitters stay small however long the texts are and
    a text that a third of all rows share is spread over many partitions. Runs
    that cross partitions are joined by comparing the texts at their edges, two
    per partition.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        _normal(text_col).alias("norm"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("chars"))
    rows = rows.select("*", F.sha2("norm", 256).alias("text_sha256"),
                       F.substring("norm", 1, PREFIX_CHARS).alias("prefix"))
    order = ["prefix", "text_sha256", F.desc("chars"), "doc_id"]
    runs = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions("prefix", "text_sha256", "norm", F.desc("chars"), "doc_id")
        .select("norm", "doc_id", "chars", "text_sha256")
        .mapInArrow(_neighbour_runs, _RUNS), "exact_runs")
    best = F.min(F.struct(-F.col("keep_chars"), "keep_id", "edge"))
    edges = (runs.where("edge_text is not null").groupBy("edge_text")
             .agg(best.alias("best"), F.sum("group_size").alias("total"), F.collect_list("edge").alias("edges"))
             .select(F.explode("edges").alias("edge"), F.col("best.keep_id").alias("edge_keep"),
                     F.col("best.edge").alias("edge_best"), "total"))
    return runs.join(F.broadcast(edges), "edge", "left").select(
        "doc_id", F.when(F.col("edge_best").isNull(), F.col("keep_id")).otherwise(F.col("edge_keep")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("head") & F.coalesce(F.col("edge") == F.col("edge_best"), F.lit(True))).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that stay by :func:`exact_duplicates`; of a repeated row, one.

    Rows without an id are judged by their text like all others.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.sha2(_normal(text_col), 256).alias("_digest"),
                       F.char_length(text_col).alias("_chars"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    copy = F.row_number().over(Window.partitionBy(id_col, "_digest").orderBy(F.desc("_chars")))
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest"))
    return (rows.join(kept, same, "left_semi").withColumn("_copy", copy).where("_copy = 1")
            .select("_row.*"))
