"""Which fields raw messages hold, at any depth."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_TYPES = {dict: "object", list: "list", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _refused(constant: str):
    raise ValueError(f"{constant} is not standard JSON")


def fields_of(text: str | None) -> Counter:
    """How often each (path, type) occurs in a body. Any but exactly one object in standard JSON is ('$', 'invalid')."""
    try:
        body = json.loads(text or "", parse_constant=_refused)
    except (ValueError, RecursionError):
        body = None
    if not isinstance(body, dict):
        return Counter({("$", "invalid"): 1})
    found, open_values = Counter(), [("$", body)]
    while open_values:
        path, value = open_values.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            open_values += ((f"{path}.{key}", x) for key, x in value.items())
        elif isinstance(value, list):
            open_values += ((f"{path}[]", x) for x in value)
    return found


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        messages, values, seen = Counter(), Counter(), {}
        for text, at in zip(batch["data"].to_pylist(), batch["at"].to_pylist()):
            own = fields_of(text)
            values.update(own)
            messages.update(own.keys())
            for field in own:
                first, last = seen.get(field, (at, at))
                seen[field] = min(first, at), max(last, at)
        yield pa.record_batch({
            "path": pa.array([p.encode("utf-8", "replace").decode() for p, _ in seen], pa.string()),
            "json_type": pa.array([t for _, t in seen], pa.string()),
            "n_messages": pa.array([messages[f] for f in seen], pa.int64()), "n_values": pa.array([values[f] for f in seen], pa.int64()),
            "first": pa.array([a for a, _ in seen.values()], pa.int64()), "last": pa.array([b for _, b in seen.values()], pa.int64())})


def field_profile(messages: DataFrame, text_col: str = "data", time_col: str = "publish_time") -> DataFrame:
    """Every field of the raw messages with its types: ``path``, ``json_type``, ``n_messages``, ``n_values``, ``first_seen``, ``last_seen``.

    ``path`` is ``$`` for the body, ``.key`` for a key and ``[]`` for the elements of a list. Of a key given twice in one object the last
    value counts. Each batch of messages sends one row per field, however many messages hold it.
    """
    counts = messages.select(F.col(text_col).alias("data"), F.unix_micros(time_col).alias("at")).mapInArrow(
        _batch_counts, "path string, json_type string, n_messages long, n_values long, first long, last long")
    return counts.groupBy("path", "json_type").agg(
        F.sum("n_messages").alias("n_messages"), F.sum("n_values").alias("n_values"),
        F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen"))
