"""Landed daily price files.

A price download writes one ``daily_<SYMBOL>.csv`` per symbol into a folder,
newest line first, with the header ``timestamp,open,high,low,close,volume``.
The same file can land again later with newer lines.  ``quote_lines`` holds
one row per data line of one load of one file, as the fixed-schema CSV reader
returns it, plus the file URI and when that load landed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepaths.functions.symbols import folder_from_path, symbol_from_path

# The six fields of a daily file, bound by position.  Prices are read as
# doubles; ``price_type='float'`` reproduces single-precision readers.
DAILY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

HEADER = "timestamp,open,high,low,close,volume"


def _symbol_glob(symbol: str) -> str:
    # File names vary in case, so each letter matches either case.
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in symbol)


def read_daily_files(
    spark: SparkSession,
    paths: str | Iterable[str],
    price_type: str = "double",
    symbols: Iterable[str] | None = None,
) -> DataFrame:
    """Scan ``daily_<SYMBOL>.csv`` files on any Hadoop URI into quote lines.

    ``paths`` is a folder, a glob or a list of files.  Lines that fail to
    parse (saved service error bodies, repeated headers, ``N/A`` fields) are
    kept with NULL fields and their raw text in ``corrupt_record``, so a bad
    download is visible instead of silently skipped.  ``loaded_at`` is the
    file's modification time.  CSV readers do not expose line numbers, so
    ``line_no`` is NULL; within one load repeated dates carry equal values.

    With ``symbols``, folders are read only for those tickers: each becomes
    a case-insensitive file glob, so only the wanted files are listed and
    read.
    """
    if isinstance(paths, str):
        paths = [paths]
    wanted = sorted({s.strip().upper() for s in symbols if s.strip()}) if symbols is not None else None
    expanded = []
    for p in paths:
        if not p.endswith("/"):
            expanded.append(p)
        elif wanted is None:
            expanded.append(p + "daily_*.csv")
        else:
            expanded += [f"{p}daily_{_symbol_glob(s)}.csv" for s in wanted]
    paths = expanded
    price = T.FloatType() if price_type == "float" else T.DoubleType()
    schema = T.StructType(
        [
            T.StructField("timestamp", T.DateType()),
            T.StructField("open", price),
            T.StructField("high", price),
            T.StructField("low", price),
            T.StructField("close", price),
            T.StructField("volume", T.LongType()),
            T.StructField("corrupt_record", T.StringType()),
        ]
    )
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "corrupt_record")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(list(paths))
    )
    return raw.select(
        F.col("_metadata.file_path").alias("source_path"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("timestamp").alias("trade_date"),
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        "volume",
        "corrupt_record",
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def parse_daily_files(files: DataFrame) -> DataFrame:
    """Quote lines of files held as text: ``source_path``, ``modified_at`` and ``content``.

    Only ``daily_<SYMBOL>.csv`` files are read.  Lines are numbered from 1,
    without empty ones and a header in first place.  A field that does not
    parse is NULL, and a line without six fields has none; both keep their
    text in ``corrupt_record``.
    """
    lines = F.filter(
        F.split("content", "\r?\n"), lambda line, i: (line != "") & ~((i == 0) & (line == HEADER))
    )
    rows = files.where(F.rlike("source_path", F.lit(r"(^|/)daily_[^/]+\.csv$"))).select(
        "source_path", "modified_at", F.posexplode(lines).alias("place", "line")
    )
    fields = F.split("line", ",", -1)
    patterns = {"date": r"^\d{4}-\d{2}-\d{2}$", "double": r"^[+-]?(\d+(\.\d*)?|\.\d+)$", "long": r"^[+-]?\d+$"}
    names = ["trade_date", "open", "high", "low", "close", "volume"]
    kinds = ["date", *["double"] * 4, "long"]
    values, bad = {}, F.size("fields") != 6
    for i, (name, kind) in enumerate(zip(names, kinds)):
        text = F.when(F.size("fields") == 6, F.get("fields", i))
        values[name] = F.when(F.rlike(text, F.lit(patterns[kind])), text.try_cast(kind))
        bad = bad | ((text != "") & values[name].isNull())
    return rows.withColumn("fields", fields).select(
        "source_path",
        (F.col("place") + 1).alias("line_no"),
        *[v.alias(n) for n, v in values.items()],
        F.when(bad, F.col("line")).alias("corrupt_record"),
        F.col("modified_at").alias("loaded_at"),
    )


def only_symbols(prices: DataFrame, symbols: str | Iterable[str]) -> DataFrame:
    """Rows of the given tickers; a string is a comma-separated list as typed.

    Tickers are trimmed and upper-cased.  The filter is an ``IN`` list on
    the symbol column, which Spark pushes below windows on the series key.
    """
    if isinstance(symbols, str):
        symbols = symbols.split(",")
    wanted = sorted({s.strip().upper() for s in symbols if s.strip()})
    return prices.where(F.col("symbol").isin(wanted))


def attach_series(quote_lines: DataFrame) -> DataFrame:
    """Add ``folder`` and ``symbol`` derived from each line's file URI."""
    return quote_lines.withColumn("folder", folder_from_path("source_path")).withColumn(
        "symbol", symbol_from_path("source_path")
    )


def read_prices(quote_lines: DataFrame) -> DataFrame:
    """Dated quote lines with their folder and symbol.

    Rows without a date (error bodies, repeated header lines) are dropped;
    repeated rows stay, once per occurrence.  All other fields are copied as
    they are, NULLs included.
    """
    return attach_series(quote_lines.where(F.col("trade_date").isNotNull())).select(
        "folder",
        "symbol",
        "trade_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "loaded_at",
        "line_no",
    )
