"""Column expressions shared by the jobs. All run inside the JVM."""

from clickweave.functions.text import (
    trim_ws, is_number_text, json_object_sql, number_value, plain_number, plain_numbers,
)
from clickweave.functions.timefmt import (
    parse_event_time, parse_event_time_ntz, utc_date, utc_text, weekday_name,
)
from clickweave.functions.money import cents, cents_to_double
from clickweave.functions.hashing import unit_hash

__all__ = [
    "trim_ws", "is_number_text", "json_object_sql", "number_value", "plain_number", "plain_numbers",
    "parse_event_time", "parse_event_time_ntz", "utc_date", "utc_text", "weekday_name",
    "cents", "cents_to_double", "unit_hash",
]
