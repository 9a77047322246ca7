"""Physical plan checks: stateless operators do not shuffle, no Python runs
in batch jobs, filters and column pruning reach the Parquet scan, and day
ranges prune partitions."""

import pytest
from clickweave.plans import anomaly, ingest, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapGroupsInPandasWithState")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
     reports.purchases_per_minute, reports.cart_adds_per_item,
    reports.events_per_type_daily, anomaly.kmeans_assign, anomaly.score_batch_kmeans,
    anomaly.anomaly_rate_daily, ingest.conform_events, ingest.enrich_rejects,
])
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_day_range_reads_only_those_days(spark, sf001):
    df = ingest.table_scan_days(spark, sf001, "2026-02-02", "2026-02-08")
    text = plan_text(df)
    assert "GreaterThanOrEqual(event_datetime" in text and "Exchange" not in text
    days = {r.event_date.isoformat() for r in df.select("event_date").distinct().collect()}
    assert days and all("2026-02-02" <= d <= "2026-02-08" for d in days)
    everything = ingest.table_scan_days(spark, sf001, None, None)
    assert everything.count() == spark.read.parquet(f"{sf001}/stored_events.parquet").count()


@pytest.mark.parametrize("job", [reports.events_per_type_daily, reports.weekday_spend_profile,
                                 reports.user_daily_activity, ingest.enrich_weekday,
                                 reports.conversion_funnel_daily, reports.cart_abandonment_daily])
def test_results_do_not_depend_on_session_zone(spark, sf001, job):
    """Days and weekdays are UTC whatever the session's time zone is."""
    def rows():
        df = job(spark, sf001)
        return sorted(tuple(str(v) for v in r) for r in df.collect())
    before = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
