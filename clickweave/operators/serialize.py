"""Events back to message bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.functions import utc_text


def events_to_messages(events: DataFrame) -> DataFrame:
    """One compact JSON body per stored event, as the collection proxy sends
    it: NULL fields and weekday are left out, the time is written
    'yyyy-MM-dd HH:mm:ss' in UTC and numbers are JSON numbers."""
    body = F.struct(
        utc_text(F.col("event_datetime")).alias("event_datetime"), "event", "user_id",
        "client_id", "page", "page_previous", "ecommerce")
    return events.select(F.to_json(body, {"ignoreNullFields": "true"}).alias("data"))
