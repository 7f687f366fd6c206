"""Column expressions shared by the jobs: normalization, calendar parts, JSON and URLs.

All of them are built from Spark's own functions so they stay inside whole-stage
codegen; only Unicode normalization needs a (vectorized) Pandas UDF.
"""

from tidemark.functions.text import (
    EVENT_TYPES,
    ORDER_STATUSES,
    category_parts,
    clean_spaces,
    event_type_norm,
    nfc,
    status_norm,
    status_rank,
    strip_ws,
)
from tidemark.functions.time import iso_weekday, month_start, utc_date, utc_hour, utc_year
from tidemark.functions.json import is_json_object, json_integer, json_number, json_string, parse_props
from tidemark.functions.url import query_param

__all__ = [
    "EVENT_TYPES", "ORDER_STATUSES", "category_parts", "clean_spaces", "event_type_norm", "nfc",
    "status_norm", "status_rank", "strip_ws", "iso_weekday", "month_start", "utc_date", "utc_hour",
    "utc_year", "is_json_object", "json_integer", "json_number", "json_string", "parse_props", "query_param",
]
