"""Ingestion jobs: the topic as a stream, raw landing, typed views, push
enrichment, product views and the day-partitioned events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickweave.operators import conform as cf
from clickweave.operators import decode as dec
from clickweave.operators import messages as msg
from clickweave.operators.serialize import events_to_messages as serialize_events
from clickweave.operators.strict import conform_strict_json
from clickweave.plans import common as c
from clickweave.schemas import ITEM_VIEW_SCHEMA
from clickweave.session import fresh_dir
from clickweave.sources.sinks import append_rows, create_table_if_missing
from clickweave.sources.tables import scan_days, write_events_by_day
from clickweave.streaming import jobs
from clickweave.streaming.common import await_all, run_stages, start


def stream_source(spark: SparkSession, root: str) -> DataFrame:
    """The topic read as a stream with its declared schema, archived through a
    checkpointed sink and read back."""
    out = fresh_dir(spark, "topic_archive")
    await_all([jobs.copy_stream(c.message_stream(spark, root), f"{out}/table", f"{out}/_checkpoint")])
    return spark.read.parquet(f"{out}/table")


def raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every message body landed once, unparsed, in the append-only raw table."""
    out = fresh_dir(spark, "raw_events")
    await_all([jobs.land_raw(c.message_stream(spark, root), f"{out}/table", f"{out}/_checkpoint")])
    return spark.read.parquet(f"{out}/table")


RAW_VIEW_NAME = "raw_events_typed"


def register_raw_view(spark: SparkSession, raw_table: str, name: str = RAW_VIEW_NAME) -> str:
    """A temporary view of typed events computed from the raw table at read
    time. Both views are SQL text, so every read lists the raw table again
    and validates what it finds: rows landed later show up on the next read,
    and no typed copy is stored."""
    raw_view = f"{name}_raw"
    location = raw_table.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {raw_view} AS SELECT data FROM parquet.`{location}`")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {cf.conformed_sql(raw_view)}")
    return name


def raw_elt_view(spark: SparkSession, root: str) -> DataFrame:
    """Lands the topic into the raw table, then returns the typed events of the SQL view over it."""
    out = fresh_dir(spark, "raw_events")
    await_all([jobs.land_raw(c.message_stream(spark, root), f"{out}/table", f"{out}/_checkpoint")])
    return spark.table(register_raw_view(spark, f"{out}/table"))


def decode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Each push delivery unwrapped: message id, decoded text or the reason it was refused."""
    return dec.decode_envelopes(c.envelopes(spark, root))


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Each message body in its wire form (every leaf text), keyed by seq."""
    return msg.parse_events(c.messages(spark, root))


def conform_events(spark: SparkSession, root: str) -> DataFrame:
    """Each message validated against the events table: typed event or one refusal reason."""
    return cf.conform_events(c.messages(spark, root))


def conform_events_strict_json(spark: SparkSession, root: str) -> DataFrame:
    """Messages of clients that write JSON by hand, validated by the letter of the standard."""
    return conform_strict_json(c.batched(spark, root))


def enrich_weekday(spark: SparkSession, root: str) -> DataFrame:
    """For each JSON-object body, the sent time and its English day name."""
    return cf.enrich_weekday(c.messages(spark, root))


def events_to_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each stored event written back as one compact JSON message body."""
    return serialize_events(c.stored(spark, root))


def filter_item_views(spark: SparkSession, root: str) -> DataFrame:
    """The product-view messages of the topic (event exactly 'view_item')."""
    return msg.filter_item_views(msg.parse_events(c.messages(spark, root)))


def filter_add_to_cart(spark: SparkSession, root: str) -> DataFrame:
    """The add-to-cart messages of the topic (event exactly 'add_to_cart')."""
    return msg.filter_add_to_cart(msg.parse_events(c.messages(spark, root)))


def filter_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The purchase messages of the topic (event exactly 'purchase')."""
    return msg.filter_purchases(msg.parse_events(c.messages(spark, root)))


def flatten_item_views(spark: SparkSession, root: str) -> DataFrame:
    """Each product view as one flat row of six event fields and its first item."""
    return msg.flatten_item_views(msg.with_wire(c.messages(spark, root)), keep=["seq"])


def purchase_values(spark: SparkSession, root: str) -> DataFrame:
    """The value of each purchase message, keyed by user; currencies are not converted."""
    return msg.purchase_values(msg.with_wire(c.messages(spark, root)))


def enrich_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """The push handler as a stream; returns the day-partitioned events table."""
    out = fresh_dir(spark, "push_enrich")
    run_stages(jobs.push_stages(c.envelope_stream(spark, root), out))
    return c.events_with_json(spark.read.parquet(f"{out}/events"), extra=["event_date"])


def enrich_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Refused push deliveries with the first reason each failed."""
    return jobs.refused_deliveries(jobs.check_deliveries(c.envelopes(spark, root)))


def item_views_stream(spark: SparkSession, root: str) -> DataFrame:
    """Runs the product-view stream over the topic and returns the item-views table it wrote."""
    out = fresh_dir(spark, "item_views")
    await_all(jobs.item_views_queries(c.message_stream(spark, root), f"{out}/table",
                                      f"{out}/rejects", f"{out}/_checkpoints"))
    return spark.read.schema(ITEM_VIEW_SCHEMA).parquet(f"{out}/table")


def partitioned_events_sink(spark: SparkSession, root: str) -> DataFrame:
    """Accepted events appended to a table partitioned by event_date."""
    path = fresh_dir(spark, "events_by_day") + "/table"
    accepted = cf.accepted_events(c.messages(spark, root))
    write_events_by_day(accepted, path, mode="append")
    return c.events_with_json(spark.read.parquet(path), extra=["event_date"])


def append_sink(spark: SparkSession, root: str) -> DataFrame:
    """Creates the item-views table with its declared schema if missing, then
    appends the flattened views twice."""
    path = fresh_dir(spark, "item_views_table") + "/table"
    create_table_if_missing(spark, path, ITEM_VIEW_SCHEMA)
    views = msg.flatten_item_views(msg.with_wire(c.messages(spark, root)))
    append_rows(views, path, ITEM_VIEW_SCHEMA)
    append_rows(views, path, ITEM_VIEW_SCHEMA)
    return spark.read.schema(ITEM_VIEW_SCHEMA).parquet(path)


def table_scan_days(spark: SparkSession, root: str, start_day: str | None = "2026-02-02",
                    end_day: str | None = "2026-02-08") -> DataFrame:
    """Stored events of an inclusive range of UTC days, read without
    touching other days."""
    df = scan_days(c.stored(spark, root), start_day, end_day)
    return c.events_with_json(df, extra=["event_date"])


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored event, with its UTC day."""
    return table_scan_days(spark, root, None, None)


def stream_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """One topic feeding the raw, item-view and spend sinks, each a query with
    its own checkpoint; returns the row count of each sink."""
    out = fresh_dir(spark, "fan_out")
    source = c.message_stream(spark, root)
    ck = f"{out}/_checkpoints"
    await_all([
        jobs.land_raw(source, f"{out}/raw", f"{ck}/raw"),
        start(jobs.item_views(source), f"{ck}/item_views", path=f"{out}/item_views"),
        jobs.spend_panes_query(source, f"{out}/spend", f"{ck}/spend"),
    ])
    sinks = {"raw": spark.read.parquet(f"{out}/raw"), "item_views": spark.read.parquet(f"{out}/item_views"),
             "spend": jobs.read_panes(spark, f"{out}/spend")}
    counts = [rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("sink"), "n_rows")
              for name, rows in sinks.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
