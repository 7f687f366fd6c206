"""Query-string parameters of page addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def query_param(url, name: str) -> Column:
    """First value of parameter ``name`` in the text after the first '?'.

    Parameters split at '&', name and value at the first '='. The value is
    percent-decoded with '+' kept as a plus sign, then trimmed; null when absent.
    Malformed escapes leave the raw value in place.
    """
    query = F.try_element_at(F.split(_col(url), r"\?", 2), F.lit(2))
    params = F.split(query, "&")
    match = F.filter(params, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    first = F.try_element_at(match, F.lit(1))
    raw = F.when(F.locate("=", first) > 0, F.substr(first, F.locate("=", first) + 1))
    raw = F.when(first.isNotNull(), F.coalesce(raw, F.lit("")))
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return strip_ws(F.coalesce(decoded, raw))
