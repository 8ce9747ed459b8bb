"""Parsing of file paths, folders and typed symbol lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def file_name(path: Column | str) -> Column:
    """The part of a file URI after its last ``/``."""
    return F.substring_index(_c(path), "/", -1)


def folder_from_path(path: Column | str) -> Column:
    """The part of a file URI up to and including its last ``/``.

    Plain string functions, not regular expressions: this runs on every
    landed line.
    """
    path = _c(path)
    return F.left(path, F.length(path) - F.length(file_name(path)))


def symbol_from_path(path: Column | str) -> Column:
    """Ticker of a ``daily_<SYMBOL>.csv`` URI, trimmed and upper-cased.

    The symbol lives only in the file name, whose case varies between
    downloads, so the name is normalised before it is used as a key.
    """
    name = file_name(_c(path))
    bare = F.when(name.startswith("daily_"), F.substring(name, 7, 1 << 30)).otherwise(name)
    bare = F.when(bare.endswith(".csv"), F.left(bare, F.length(bare) - 4)).otherwise(bare)
    return F.upper(F.trim(bare))


def normalise_folder(folder: Column | str) -> Column:
    """A folder URI with the trailing ``/`` appended when it is missing."""
    folder = _c(folder)
    return F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/")))


def parse_symbol_list(symbols: Column | str) -> Column:
    """Comma-separated tickers as typed -> array of clean, unique tickers.

    Items are trimmed and upper-cased, empty items (a trailing comma, a
    doubled comma) are dropped and only the first of any repeat is kept, so
    the array order is the order in which the symbols were typed.
    """
    items = F.transform(F.split(_c(symbols), ","), lambda s: F.upper(F.trim(s)))
    return F.array_distinct(F.filter(items, lambda s: s != F.lit("")))
