"""String normalization used across the shop's feeds."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order lifecycle, earliest first; a later status wins ties between versions.
ORDER_STATUSES = ["placed", "paid", "shipped", "delivered", "returned", "cancelled"]

# Clickstream event types accepted by the ingest, in normalized form.
EVENT_TYPES = [
    "page_view", "product_view", "search", "add_to_cart",
    "remove_from_cart", "checkout", "login", "purchase",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_spaces(c) -> Column:
    """Trim and collapse every inner run of white space to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def event_type_norm(c="event_type") -> Column:
    """Event type trimmed, lower-cased, with '-' written as '_'."""
    return F.replace(F.lower(strip_ws(c)), F.lit("-"), F.lit("_"))


def status_norm(c="status") -> Column:
    """Order status trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def status_rank(c) -> Column:
    """Position of a normalized status in the lifecycle (1 = placed), 0 when unknown."""
    return F.array_position(F.array(*[F.lit(s) for s in ORDER_STATUSES]), _col(c)).cast("int")


def category_parts(c="category_path", lower: bool = True) -> Column:
    """Category path split at '>' or '/', parts trimmed, empty parts dropped."""
    parts = F.transform(F.split(_col(c), "[>/]"), lambda p: strip_ws(p))
    if lower:
        parts = F.transform(parts, lambda p: F.lower(p))
    parts = F.filter(parts, lambda p: p != F.lit(""))
    return F.when(_col(c).isNull(), F.array().cast("array<string>")).otherwise(parts)


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c) -> Column:
    """Unicode NFC form (composed accents), computed in Arrow batches."""
    return _nfc(_col(c))
