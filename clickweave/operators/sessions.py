"""Sessions: a user's events split wherever they are idle longer than a gap.

A user may hold a large share of all events, so sessions are not found with
one window over the whole user. Events are cut into (user, time chunk)
groups; gaps are found inside each chunk, a small per-chunk table decides
whether a chunk's first event continues the previous chunk's last session,
and a prefix sum over that table numbers the sessions. No task ever holds
more than one chunk of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickweave.functions import utc_date


def sessionize(events: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600,
               user: str = "user_id", time: str = "event_datetime") -> DataFrame:
    """Adds ``session_no``: 1 for a user's first session, counting up in time
    order; a new session starts after more than ``gap_seconds`` idle."""
    gap = F.lit(gap_seconds * 1_000_000)
    df = (events.withColumn("_us", F.unix_micros(F.col(time)))
                .withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk_seconds * 1_000_000)).cast("bigint")))
    in_chunk = Window.partitionBy(user, "_chunk").orderBy("_us")
    df = df.withColumn("_prev", F.lag("_us").over(in_chunk))

    chunks = df.groupBy(user, "_chunk").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.sum(F.when(F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") > gap), 1)
              .otherwise(0)).alias("_inner_starts"))
    by_chunk = Window.partitionBy(user).orderBy("_chunk")
    chunks = (chunks
              .withColumn("_continues", F.coalesce(F.col("_first") - F.lag("_last").over(by_chunk) <= gap,
                                                   F.lit(False)))
              .withColumn("_starts", F.col("_inner_starts") + F.when(F.col("_continues"), 0).otherwise(1))
              .withColumn("_before", F.coalesce(F.sum("_starts").over(
                  by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select(user, "_chunk", "_continues", "_before"))

    starts = (F.when(F.col("_prev").isNull(), F.when(F.col("_continues"), 0).otherwise(1))
               .otherwise(F.when(F.col("_us") - F.col("_prev") > gap, 1).otherwise(0)))
    # A range frame counts every row of a timestamp together, so repeated
    # timestamps get one number whatever order the sort leaves them in.
    running = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.join(chunks, [user, "_chunk"])
              .withColumn("session_no", (F.col("_before") + F.sum(starts).over(running)).cast("bigint"))
              .drop("_us", "_chunk", "_prev", "_continues", "_before"))


def sessions_per_user_daily(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per user and UTC day of session start: sessions, their events, and the
    mean session length in seconds (first to last event)."""
    s = sessionize(events.select("user_id", "event_datetime"), gap_seconds)
    per_session = s.groupBy("user_id", "session_no").agg(
        F.min("event_datetime").alias("start"), F.max("event_datetime").alias("end"),
        F.count(F.lit(1)).alias("n"))
    length = (F.unix_micros(F.col("end")) - F.unix_micros(F.col("start"))) / F.lit(1_000_000)
    return (per_session.groupBy("user_id", utc_date(F.col("start")).alias("session_date"))
                       .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("n").alias("n_events"),
                            F.avg(length).alias("avg_session_seconds")))
