"""The remaining named jobs checked against exact counts, plain-Python rules,
round trips and stated bounds."""

import pytest
from pyspark.sql import functions as F

import brute
from compare import duck
from clickweave.plans import anomaly, ingest, reports
from clickweave.sources.tables import read_table


def _accepted_first_deliveries(spark, root):
    rows = read_table(spark, root, "event_messages").collect()
    first = brute.first_deliveries([(r.seq, r.message_id, r.data) for r in rows])
    return [(seq, data) for seq, _, data in first if brute.reject_reason(data) is None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_active_users_within_bound(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = dict(duck(root).sql(
        "SELECT CAST(timezone('UTC', event_datetime) AS DATE), COUNT(DISTINCT user_id) "
        "FROM stored_events GROUP BY 1").fetchall())
    got = {r.event_date: r.n_users_approx for r in reports.approx_active_users_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_bound(spark, sf001):
    values = sorted(v for (v,) in duck(sf001).sql(
        "SELECT ecommerce.purchase.value FROM stored_events WHERE event = 'purchase' "
        "AND ecommerce.purchase.value IS NOT NULL").fetchall())
    n = len(values)
    got = sorted((r.q, r.value) for r in reports.purchase_value_quantiles(spark, sf001).collect())
    assert [q for q, _ in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
    for q, v in got:
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_rejects_rules(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    from clickweave.schemas import REJECT_REASONS
    got = {r.seq: r.reject_reason for r in ingest.enrich_rejects(spark, root).collect()}
    assert set(got.values()) <= set(REJECT_REASONS)
    want = {}
    for r in read_table(spark, root, "push_envelopes").collect():
        _, text, reason = brute.decode_body(r.body)
        reason = reason or brute.reject_reason(text)
        if reason:
            want[r.seq] = reason
    assert got == want


def test_raw_view_reads_new_rows(spark, sf001, tmp_path):
    raw = str(tmp_path / "raw")
    read_table(spark, sf001, "event_messages").select("data").write.parquet(raw)
    name = ingest.register_raw_view(spark, raw, "raw_view_test")
    before = spark.table(name).count()
    accepted = sum(1 for r in read_table(spark, sf001, "event_messages").collect()
                   if brute.reject_reason(r.data) is None)
    assert before == accepted
    good = read_table(spark, sf001, "event_messages").where("seq = 0").select("data")
    good.write.mode("append").parquet(raw)
    assert spark.table(name).count() == before + 1


def test_raw_elt_view_counts(spark, sf001):
    assert ingest.raw_elt_view(spark, sf001).count() == len(_accepted_first_deliveries(spark, sf001))


def test_partitioned_sink_by_day(spark, sf001):
    df = ingest.partitioned_events_sink(spark, sf001)
    accepted = [d for r in read_table(spark, sf001, "event_messages").collect()
                if brute.reject_reason(d := r.data) is None]
    assert df.count() == len(accepted)
    day = df.select("event_date").first()[0]
    one = df.where(F.col("event_date") == F.lit(day))
    assert one.where(F.to_date("event_datetime") != F.lit(day)).count() == 0


def test_append_sink_twice(spark, sf001):
    df = ingest.append_sink(spark, sf001)
    flat = ingest.flatten_item_views(spark, sf001).drop("seq")
    assert df.count() == 2 * flat.count()
    assert df.exceptAll(flat.unionAll(flat)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekday_backfill(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    df = reports.weekday_backfill(spark, root)
    assert df.count() == read_table(spark, root, "stored_events").count()
    assert df.where(F.col("weekday") != F.date_format("event_datetime", "EEEE")).count() == 0
    assert df.where("weekday is null").count() == 0


def test_score_batch_kmeans(spark, sf001):
    got = anomaly.score_batch_kmeans(spark, sf001)
    want = [s for s, d in _accepted_first_deliveries(spark, sf001)
            if brute.load_object(d).get("event") == "purchase"]
    assert sorted(r.seq for r in got.select("seq").collect()) == sorted(want)
    model = anomaly.clustering_model(spark, sf001)
    check = got.withColumn("cid", model.centroid_id())
    assert check.where(~F.col("anomaly").eqNullSafe(
        F.when(F.col("cid") == 1, True).when(F.col("cid") == 2, False))).count() == 0


@pytest.mark.parametrize("job", [anomaly.score_stream_kmeans, anomaly.score_stream_tree])
def test_score_streams(spark, sf001, job):
    got = job(spark, sf001)
    kept = set()
    for r in sorted(read_table(spark, sf001, "push_envelopes").collect()):
        mid, text, reason = brute.decode_body(r.body)
        if reason or brute.reject_reason(text):
            continue
        if brute.load_object(text).get("event") == "purchase":
            kept.add(mid if mid is not None else f"seq:{r.seq}")
    assert got.count() == len(kept)
    if job is anomaly.score_stream_kmeans:
        model = anomaly.clustering_model(spark, sf001)
        flag = F.when(model.centroid_id().isNotNull(), model.centroid_id() == 1)
    else:
        from clickweave.operators import tree as tr
        again = tr.predict(anomaly.anomaly_tree(spark, sf001), got, out="again")
        assert again.where(~F.col("anomaly").eqNullSafe(F.col("again"))).count() == 0
        return
    assert got.where(~F.col("anomaly").eqNullSafe(flag)).count() == 0


def test_cost_by_k_decreases(spark, sf001):
    rows = sorted((r.k, r.cost) for r in anomaly.kmeans_cost_by_k(spark, sf001).collect())
    assert rows[0][0] == 1 and rows[1][1] <= rows[0][1]


def test_retrain_recent_days(spark, sf001):
    fit = anomaly.kmeans_retrain_recent_days(spark, sf001).collect()
    last = duck(sf001).sql("SELECT MAX(CAST(timezone('UTC', event_datetime) AS DATE)) FROM stored_events").fetchall()[0][0]
    n = duck(sf001).sql(
        "SELECT COUNT(*) FROM stored_events WHERE event = 'purchase' AND ecommerce.purchase.tax IS NOT NULL "
        "AND ecommerce.purchase.shipping IS NOT NULL AND ecommerce.purchase.value IS NOT NULL "
        f"AND CAST(timezone('UTC', event_datetime) AS DATE) > DATE '{last}' - INTERVAL 7 DAY").fetchall()[0][0]
    assert sum(r.n_rows for r in fit) == n


def test_stream_source_archives_every_delivery(spark, odd):
    got, want = ingest.stream_source(spark, odd), read_table(spark, odd, "event_messages")
    assert got.columns == ["seq", "message_id", "publish_time", "data"]
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_by_reason_rules(spark, data_root, folder):
    from collections import Counter
    root = f"{data_root}/{folder}"
    want = Counter(brute.reject_reason(r.data) for r in read_table(spark, root, "event_messages").collect())
    assert {tuple(r) for r in reports.rejects_by_reason(spark, root).collect()} == set(want.items())


def test_score_batch_tree_flags_every_purchase(spark, sf001):
    got = anomaly.score_batch_tree(spark, sf001)
    stored = reports.purchase_features(spark, sf001)
    features = got.select("tax", "shipping", "value")
    assert features.exceptAll(stored).count() == 0 and stored.count() == got.count()
    assert got.where("(anomaly is null) <> (tax is null or shipping is null or value is null)").count() == 0
    assert got.where("anomaly and value < 100000").count() == 0 and got.where("value > 800000 and not anomaly").count() == 0
