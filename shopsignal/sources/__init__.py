"""Readers for the web-session export and the order star schema."""

from shopsignal.sources.schemas import SCHEMAS, STAR_TABLES
from shopsignal.sources.lake import (
    read_table,
    Tables,
    session_range_scan,
    relational_scan,
    shard_bounds,
)

__all__ = [
    "SCHEMAS",
    "STAR_TABLES",
    "read_table",
    "Tables",
    "session_range_scan",
    "relational_scan",
    "shard_bounds",
]
