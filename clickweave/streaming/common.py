"""Pieces shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

# How long after a message's first arrival a redelivery is still recognised.
REDELIVERY_HORIZON = "7 days"


def drop_redeliveries(messages: DataFrame, horizon: str = REDELIVERY_HORIZON,
                      key: str = "message_id") -> DataFrame:
    """Streaming: skips deliveries whose message id was already seen.

    The state is bounded by arrival time, so a message is never late however
    long ago it was published. A redelivery that arrives more than ``horizon``
    after the first copy counts as a new message.
    """
    arrived = messages.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", horizon)
    return arrived.dropDuplicatesWithinWatermark([key]).drop("_arrived")


def start(df: DataFrame, checkpoint: str, trigger: dict | None = None, *, path: str | None = None,
          fmt: str = "parquet", mode: str = "append", partition_by: list[str] | None = None,
          foreach_batch=None, name: str | None = None) -> StreamingQuery:
    """Starts one sink query with its own checkpoint."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format(fmt).start(path)


def run_stages(stages) -> None:
    """Drains a chain of streams: each stage is a function that starts queries,
    and begins when the one before has read all there is and stopped."""
    for stage in stages:
        await_all(stage())


def start_stages(stages) -> list[StreamingQuery]:
    """Starts a chain of streams for good: all stages run side by side, each
    taking up what the one before has committed."""
    return [query for stage in stages for query in stage()]


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Waits for every query to finish (``availableNow`` drains the source and
    stops) and re-raises the first failure."""
    queries = list(queries)
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _finished_attempt(spark, folder: str) -> str | None:
    """The first attempt folder under ``folder`` that finished (has _SUCCESS)."""
    root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return None
    for attempt in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
        if attempt.isDirectory() and fs.exists(marker):
            return attempt.getPath().toString()
    return None


def _numbered_folders(spark, path: str, prefix: str) -> list[int]:
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            out.append(int(name[len(prefix):]))
    return sorted(out)


def _complete_attempts(spark, path: str, after: int = -1) -> dict[int, str]:
    """batch id -> its first finished attempt, for batches after ``after``."""
    out = {}
    for b in _numbered_folders(spark, path, "batch_id="):
        if b > after:
            done = _finished_attempt(spark, f"{path}/batch_id={b}")
            if done:
                out[b] = done
    return out


def _latest_snapshot(spark, path: str) -> tuple[int, str] | None:
    for upto in reversed(_numbered_folders(spark, f"{path}/_snapshots", "upto=")):
        done = _finished_attempt(spark, f"{path}/_snapshots/upto={upto}")
        if done:
            return upto, done
    return None


def batch_written(spark, path: str, batch_id: int) -> bool:
    """Whether :func:`versioned_writer` has finished a batch."""
    return _finished_attempt(spark, f"{path}/batch_id={batch_id}") is not None


def versioned_writer(path: str):
    """A foreachBatch writer for update-mode aggregations: each micro-batch's
    changed rows go to ``batch_id=N/attempt=<id>``. A batch replayed after a
    failure is skipped if an earlier attempt finished; an unfinished attempt
    is left in place and ignored by readers. Nothing is overwritten."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_written(spark, path, batch_id):
            return
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    return write


def read_versions(spark, path: str, before: int | None = None) -> DataFrame:
    """Every row written by :func:`versioned_writer` that readers still need,
    with its ``batch_id``: the latest snapshot (see :func:`compact_versions`)
    and the finished batches after it, or only those ``before`` a batch."""
    snap = _latest_snapshot(spark, path)
    upto = snap[0] if snap else -1
    parts = []
    done = {b: folder for b, folder in _complete_attempts(spark, path, after=upto).items() if before is None or b < before}
    if done:
        batches = spark.read.option("basePath", path).parquet(*done.values()).drop("attempt")
        parts.append(batches.withColumn("batch_id", F.col("batch_id").cast("bigint")))
    if snap:
        parts.append(spark.read.parquet(snap[1]).withColumn("batch_id", F.col("batch_id").cast("bigint")))
    if not parts:
        raise FileNotFoundError(f"no finished batch under {path}")
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def _newest_rows(df: DataFrame, key_cols: list[str]) -> DataFrame:
    others = [c for c in df.columns if c not in key_cols and c != "batch_id"]
    last = F.max_by(F.struct(*others, "batch_id"), F.col("batch_id"))
    return df.groupBy(*key_cols).agg(last.alias("_v")).select(*key_cols, "_v.*")


def compact_versions(spark, path: str, key_cols: list[str]) -> str | None:
    """Writes the newest row per key over every finished batch as a snapshot
    (``_snapshots/upto=N``), so later reads start from it instead of reading
    every batch since the stream began. Runs beside the stream; nothing is
    deleted, and a snapshot that did not finish is ignored."""
    done = _complete_attempts(spark, path)
    if not done:
        return None
    upto = max(done)
    snap = _latest_snapshot(spark, path)
    if snap and snap[0] >= upto:
        return snap[1]
    rows = _newest_rows(read_versions(spark, path), key_cols)
    rows = rows.where(F.col("batch_id") <= upto)
    out = f"{path}/_snapshots/upto={upto}/attempt={uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(out)
    return out


def latest_versions(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """The newest row per key from :func:`read_versions` (without batch_id)."""
    return _newest_rows(df, key_cols).drop("batch_id")
