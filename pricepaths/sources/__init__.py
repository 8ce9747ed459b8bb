"""Readers for the landing zone, the job list and the stand-in tables."""

from pricepaths.sources.tables import read_table
from pricepaths.sources.landing import (
    DAILY_FILE_SCHEMA,
    read_daily_files,
    attach_series,
    read_prices,
)

__all__ = [
    "read_table",
    "DAILY_FILE_SCHEMA",
    "read_daily_files",
    "attach_series",
    "read_prices",
]
