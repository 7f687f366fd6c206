"""Reusable DataFrame operators: dedup, sessions, range joins, as-of lookups, top-k, graphs."""

from tidemark.operators.dedup import first_by, latest_by
from tidemark.operators.rangejoin import time_bucket, time_range_join
from tidemark.operators.sessionize import sessionize
from tidemark.operators.topk import top_k_per_group
from tidemark.operators.components import connected_components
from tidemark.operators.rank import global_position
from tidemark.operators.asof import asof_latest

__all__ = [
    "first_by", "latest_by", "time_bucket", "time_range_join", "sessionize",
    "top_k_per_group", "connected_components", "global_position", "asof_latest",
]
