"""Related items, credited sales and linked accounts against plain statements of their rules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickweave.operators import accounts, attribution, baskets
from clickweave.plans import shoppers
from clickweave.schemas import EVENT_SCHEMA
from compare import assert_same, spark_rows, sql_rows

JOBS = {
    "related_items": shoppers.RELATED_ITEMS_SQL,
    "revenue_by_item_list": shoppers.REVENUE_BY_ITEM_LIST_SQL,
    "linked_accounts": shoppers.LINKED_ACCOUNTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, name, folder):
    got = getattr(shoppers, name)(spark, f"{data_root}/{folder}")
    assert got.count() > 0
    assert_same(spark_rows(got, got.columns), sql_rows(f"{data_root}/{folder}", JOBS[name], got.columns))


def _purchases(spark, orders):
    """Purchases made up for the test: the item ids of each."""
    rows = [(dt.datetime(2026, 1, 5), "purchase", "u", None, None, None, None,
             (None, ([(None, 1, None, None, None, i, None, 1.0) for i in items], *[None] * 7))) for items in orders]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_an_item_in_every_basket(spark):
    """Item 1 is in all baskets: it comes first for every item, and has ten companions of its own."""
    events = _purchases(spark, [[1, n % 50 + 2, 1, None] for n in range(2000)] + [[99], []])
    found = baskets.related_items(baskets.purchase_baskets(events)).collect()
    assert {(r.item_id, r.related_item_id, r.n_together, r.share) for r in found if r.item_id != 1} == {
        (i, 1, 40, 1.0) for i in range(2, 52)}
    assert [(r.rank, r.related_item_id, r.share) for r in sorted(found) if r.item_id == 1] == [
        (k, k + 1, 0.02) for k in range(1, 11)]


def test_last_view_across_chunks(spark):
    """One heavy user over many days, with chunks of an hour: every line finds the latest view before it."""
    rng, start = random.Random(2), dt.datetime(2026, 1, 5)
    at = lambda: start + dt.timedelta(minutes=rng.randrange(20000))
    views = [("u", rng.randrange(8), at(), rng.choice(["a", "b", "c", None])) for _ in range(600)]
    lines = [("u", rng.choice([None, *range(9)]), at(), 1, 2) for _ in range(500)]
    got = attribution.credit_last_view(
        spark.createDataFrame(lines, "user_id string, item_id long, at timestamp, units int, revenue int"),
        spark.createDataFrame(views, "user_id string, item_id long, at timestamp, item_list_id string"), chunk_seconds=3600)
    assert got.agg(F.sum("n_lines")).first()[0] == len(lines)

    def credited(item, when):
        before = [(t, x) for _, i, t, x in views if i == item and t <= when]
        last = max((t for t, _ in before), default=None)
        return min((x for t, x in before if t == last and x), default=None)
    assert {(r.item_id, r["at"], r.item_list_id) for r in got.collect()} == {(i, t, credited(i, t)) for _, i, t, _, _ in lines}


def test_a_device_of_many_users_and_a_long_chain(spark):
    """20,000 users of one device are one group; 300 users linked one to the next are another."""
    many = [(f"m{i:05}", "shared") for i in range(20000)]
    chain = [(f"c{i + k:03}", f"d{i:03}") for i in range(299) for k in (0, 1)]
    alone = [("z", None), ("z", None), ("Z", "own")]
    events = spark.createDataFrame(many + chain + alone, "user_id string, client_id string").repartition(8)
    groups = accounts.linked_accounts(events).groupBy("group_id", "n_users", "n_clients").count().collect()
    assert {tuple(r) for r in groups} == {
        ("m00000", 20000, 1, 20000), ("c000", 300, 299, 300), ("z", 1, 0, 1), ("Z", 1, 1, 1)}
