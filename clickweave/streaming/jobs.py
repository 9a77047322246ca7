"""The streaming jobs of the shop: raw landing, product views, spend panes
and totals, per-minute sales, push-handler enrichment and anomaly scoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from clickweave.functions import cents, is_number_text, number_value, parse_event_time, utc_date
from clickweave.functions.money import CENTS_TYPE
from clickweave.operators.conform import TYPED_COLUMNS, with_conformed
from clickweave.operators.decode import with_decoded
from clickweave.operators.messages import flatten_item_views, item_views_without_items, with_wire
from clickweave.operators.spend import spend_panes
from clickweave.schemas import ITEM_VIEW_SCHEMA, REJECT_SCHEMA, SCORED_SCHEMA
from clickweave.session import discard, stored
from clickweave.streaming.common import (
    REDELIVERY_HORIZON, batch_written, compact_versions, drop_redeliveries, latest_versions, read_versions, start,
    versioned_writer)

TOTALS_KEPT = 20  # batches whose totals are read one by one before they are put together


# ---------------------------------------------------------------- raw landing

def land_raw(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends each message body, unparsed, once per message id."""
    return start(drop_redeliveries(messages).select("data"), checkpoint, trigger, path=table)


# -------------------------------------------------------------- product views

def item_views(messages: DataFrame) -> DataFrame:
    """Streaming: flat product views, once per message id."""
    views = drop_redeliveries(flatten_item_views(with_wire(messages), keep=["message_id"]))
    return views.select(*[F.col(f.name).cast(f.dataType) for f in ITEM_VIEW_SCHEMA])


def item_views_queries(messages: DataFrame, views_table: str, rejects_table: str, checkpoints: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Flat product views appended to the item-views table; views without
    items go to a rejects table with reason 'no_items'. Copies of a message
    have one body, so they are dropped once little of it is left."""
    wired = with_wire(messages)
    rejects = drop_redeliveries(item_views_without_items(wired, keep=["message_id"])).drop("message_id")
    return [start(item_views(messages), f"{checkpoints}/item_views", trigger, path=views_table),
            start(rejects, f"{checkpoints}/item_view_rejects", trigger, path=rejects_table)]


# ------------------------------------------------------------------- spending

def valid_purchases(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Purchase messages with a user id and a numeric value: seq, message_id,
    publish_time, user_id, value, the parsed event time and the exact amount,
    and the columns in ``keep``. A user id must be a JSON string."""
    w = with_wire(messages)
    user = F.try_variant_get(F.try_parse_json("data"), "$.user_id", "variant")
    value_text = F.col("wire.ecommerce.purchase.value")
    return (w.where(F.col("is_object") & (F.col("wire.event") == "purchase")
                    & (F.schema_of_variant(user) == "STRING")
                    & F.coalesce(is_number_text(value_text), F.lit(False)))
             .select("seq", "message_id", "publish_time", *keep,
                     F.col("wire.user_id").alias("user_id"),
                     number_value(value_text).alias("value"),
                     parse_event_time(F.col("wire.event_datetime")).alias("event_ts"))
             .withColumn("amount", cents(F.col("value")))
             .where(F.col("amount").isNotNull()))


def new_purchases(purchases: DataFrame, order_by: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Streaming: for each message id that a micro-batch brings for the first time, its first copy in ``order_by``.

    To be written in update mode, keeping rows whose ``first_batch`` is their ``last_batch``:
    redeliveries update a message that an earlier batch brought. The ids of all purchases stay in the
    state store, so a copy is recognised however late it comes.
    """
    row = F.struct(*order_by, "user_id", "value")
    return purchases.withColumn("_now", F.current_timestamp()).groupBy("message_id").agg(
        F.min_by(row, F.struct(*order_by)).alias("purchase"),
        F.min("_now").alias("first_batch"), F.max("_now").alias("last_batch"))


def spend_panes_query(messages: DataFrame, table: str, checkpoint: str, every: int = 10, trigger: dict | None = None,
                      order_by: tuple[str, ...] = ("seq",), keep: tuple[str, ...] = ()) -> StreamingQuery:
    """Appends each user's lifetime total after every ``every``-th purchase; read it with ``read_panes``.

    Purchases are taken batch by batch and inside a batch in ``order_by``, whose last
    column is a whole number. What a micro-batch holds of a user is cut into chunks of
    neighbours, so no task needs a whole user. The count and sum so far of every user are
    written with each batch, under the table's ``_totals``; a batch that is repeated after
    a failure starts from those of the batch before it and is written once.
    """
    panes, totals = versioned_writer(table), f"{table}/_totals"
    chunk = F.struct(*order_by[:-1], F.floor(F.col(order_by[-1]) / 10_000).alias("part"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_written(spark, table, batch_id):
            return
        bought = stored(batch.where("first_batch = last_batch").select("purchase.*"), "new_purchases")
        try:
            earlier = _newest_totals(spark, totals, batch_id)
        except FileNotFoundError:
            earlier = None
        found = spend_panes(bought, every, order_by, chunk, earlier, keep)
        own = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_purchases"), F.sum(cents(F.col("value"))).alias("amount"))
        if earlier is not None:
            both = own.unionByName(earlier.join(own.select("user_id"), "user_id", "left_semi"))
            own = both.groupBy("user_id").agg(F.sum("n_purchases").alias("n_purchases"), F.sum("amount").alias("amount"))
        versioned_writer(totals)(own.withColumn("amount", F.col("amount").cast(CENTS_TYPE)), batch_id)
        panes(found, batch_id)
        discard(bought)
        if batch_id % TOTALS_KEPT == TOTALS_KEPT - 1:
            compact_versions(spark, totals, ["user_id"])

    purchases = valid_purchases(messages, tuple(c for c in order_by if c != "seq"))
    return start(new_purchases(purchases, order_by), checkpoint, trigger, mode="update", foreach_batch=write)


def _newest_totals(spark: SparkSession, totals: str, before: int) -> DataFrame:
    return latest_versions(read_versions(spark, totals, before=before), ["user_id"]).select("user_id", "n_purchases", "amount")


def read_panes(spark: SparkSession, table: str) -> DataFrame:
    """The panes that :func:`spend_panes_query` has appended so far."""
    return read_versions(spark, table).drop("batch_id")


def user_spend_query(messages: DataFrame, table: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running count and total per user, kept in the state store and written
    as changed rows per micro-batch (read back with ``latest_versions``)."""
    p = drop_redeliveries(valid_purchases(messages))
    totals = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_purchases"),
                                      F.sum("amount").alias("amount"))
    out = totals.select("user_id", "n_purchases", F.col("amount").cast("double").alias("summed_value"))
    return start(out, checkpoint, trigger, mode="update",
                 foreach_batch=versioned_writer(table))


def purchases_per_minute_query(messages: DataFrame, table: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Per-minute purchase count and value by event time.

    Every purchase counts in its own minute, however late it comes. The state
    is two numbers per minute with sales, half a million minutes a year, and is
    never dropped: a client clock far ahead could otherwise end every minute
    before it."""
    p = drop_redeliveries(valid_purchases(messages).where(F.col("event_ts").isNotNull()))
    per_minute = (p.groupBy(F.window("event_ts", "1 minute"))
                   .agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("amount"))
                   .select(F.col("window.start").alias("window_start"), "n_purchases",
                           F.col("amount").cast("double").alias("summed_value")))
    return start(per_minute, checkpoint, trigger, mode="update",
                 foreach_batch=versioned_writer(table))


# -------------------------------------------------- checked messages and their tables

def check_deliveries(envelopes: DataFrame) -> DataFrame:
    """Push deliveries decoded and validated: the delivery with its ``message_id``, its
    ``reject_reason`` or else the typed event columns."""
    decoded = with_decoded(envelopes).withColumnRenamed("reject_reason", "_undecoded")
    return with_conformed(decoded, "data").withColumn("reject_reason", F.coalesce("_undecoded", "reject_reason")).drop("_undecoded")


def refused_deliveries(checked: DataFrame) -> DataFrame:
    """seq, delivery_attempt, body and the first failing reason."""
    return checked.where("reject_reason is not null").select(*[F.col(f.name).cast(f.dataType) for f in REJECT_SCHEMA])


def follow_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A table that another stream writes, as a stream. The writer's commit log shows
    only committed files, so a chain of streams writes each row once."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return spark.readStream.schema(schema).parquet(table)


def checked_stages(checked: DataFrame, folder: str, trigger: dict | None = None, anomaly_flag=None,
                   scored_columns: tuple[str, ...] = ()) -> list[Callable[[], list[StreamingQuery]]]:
    """The stages of a job that validates each message once and fills several tables from it.

    ``checked`` is a stream of validated messages: the columns to keep of refused ones,
    ``reject_reason`` and the typed event. The first stage writes it to ``<folder>/checked``. The second reads
    that table as it grows and appends accepted events to ``<folder>/events``, by day, refused
    messages to ``<folder>/rejects`` and, given ``anomaly_flag``, purchases to ``<folder>/scored`` with its
    verdict and ``scored_columns``. It maps a DataFrame with tax, shipping and value to the same with a boolean ``anomaly``.

    ``run_stages`` drains them; ``start_stages`` keeps them running side by side, so a message is stored
    and scored as soon as it is checked. Every sink has its own checkpoint under ``<folder>/_checkpoints``.
    """
    spark, checkpoints = checked.sparkSession, f"{folder}/_checkpoints"
    raw = [c for c in checked.columns if c not in TYPED_COLUMNS]

    def tables() -> list[StreamingQuery]:
        rows = follow_table(spark, f"{folder}/checked", checked.schema)
        accepted = rows.where("reject_reason is null")
        events = accepted.select(*TYPED_COLUMNS, utc_date(F.col("event_datetime")).alias("event_date"))
        queries = [
            start(events, f"{checkpoints}/events", trigger, path=f"{folder}/events", partition_by=["event_date"]),
            start(rows.where("reject_reason is not null").select(*raw), f"{checkpoints}/rejects", trigger,
                  path=f"{folder}/rejects")]
        if anomaly_flag is not None:
            queries.append(start(scored_purchases(accepted, anomaly_flag, scored_columns), f"{checkpoints}/scored", trigger,
                                 path=f"{folder}/scored"))
        return queries
    return [lambda: [start(checked, f"{checkpoints}/checked", trigger, path=f"{folder}/checked")], tables]


def scored_purchases(events: DataFrame, anomaly_flag, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns in ``keep``, tax, shipping, value and the model's flag for each purchase event."""
    purchases = events.where(F.col("event") == "purchase").select(
        *keep, *(F.col(f"ecommerce.purchase.{c}").alias(c) for c in ("tax", "shipping", "value")))
    return anomaly_flag(purchases).select(*keep, *[F.col(f.name).cast(f.dataType) for f in SCORED_SCHEMA])


def push_stages(envelopes: DataFrame, folder: str, trigger: dict | None = None, anomaly_flag=None,
                horizon: str = REDELIVERY_HORIZON) -> list[Callable[[], list[StreamingQuery]]]:
    """The push handler as a stream: typed events to a day-partitioned table, refused deliveries to a
    quarantine table and, given ``anomaly_flag``, scored purchases to a third (see :func:`checked_stages`).

    Of the accepted deliveries of one message id only one is kept, whenever they were received;
    a copy is recognised for ``horizon`` after the first one's arrival. Refused deliveries, and those without an id, all stay.
    """
    checked = check_deliveries(envelopes)
    own = F.col("message_id").isNull() | F.col("reject_reason").isNotNull()
    key = F.when(own, F.concat(F.lit("seq:"), "seq")).otherwise(F.concat(F.lit("id:"), "message_id"))
    once = drop_redeliveries(checked.withColumn("_key", key), horizon, "_key").drop("_key", "data")
    return checked_stages(once.withColumn("body", F.when(F.col("reject_reason").isNotNull(), F.col("body"))), folder, trigger, anomaly_flag)


def topic_stages(messages: DataFrame, folder: str, trigger: dict | None = None, anomaly_flag=None,
                 horizon: str = REDELIVERY_HORIZON) -> list[Callable[[], list[StreamingQuery]]]:
    """Stores and scores the messages of a topic, each message id once (see :func:`checked_stages`).
    Scored purchases carry their ``message_id``."""
    checked = with_conformed(drop_redeliveries(messages, horizon), "data")
    return checked_stages(checked.withColumn("data", F.when(F.col("reject_reason").isNotNull(), F.col("data"))), folder, trigger,
                          anomaly_flag, ("message_id",))


def copy_stream(messages: DataFrame, table: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Appends the stream unchanged (the topic's own archive)."""
    return start(messages, checkpoint, trigger, path=table)
