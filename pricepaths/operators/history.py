"""From landed quote lines to the current price history, and its audits.

A *series* is one ``(folder, symbol)``: the history of one file name in one
landing folder.  Files land repeatedly; for every ``(folder, symbol,
trade_date)`` the line of the latest load wins, then the lowest line number,
so re-downloads replace older values, provisional intraday last lines are
revised by later loads and repeated rows collapse.

Skew: one symbol can hold a large share of all lines, so every grouping here
includes ``folder`` and usually ``trade_date``, and per-symbol results are
pre-aggregated per series before they are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepaths.functions.symbols import file_name
from pricepaths.sources.landing import attach_series

SERIES = ["folder", "symbol"]
SERIES_DAY = ["folder", "symbol", "trade_date"]
HISTORY_COLUMNS = [
    "folder",
    "symbol",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "loaded_at",
]


def _latest_first(*keys: str) -> Window:
    # source_path only breaks ties between case variants of one file name.
    return Window.partitionBy(*keys).orderBy(
        F.col("loaded_at").desc(), F.col("line_no").asc_nulls_last(), F.col("source_path")
    )


def with_series(quote_lines: DataFrame) -> DataFrame:
    """Lines with folder and symbol, and of ``source_path`` only the file name.

    The name orders the files of a series as their whole paths would, and the
    rows that are sorted by day stay a fifth smaller.
    """
    return attach_series(quote_lines).withColumn("source_path", file_name("source_path"))


def latest_lines(dated: DataFrame) -> DataFrame:
    """Keep the winning line of every ``(folder, symbol, trade_date)``.

    ``dated`` holds dated lines with folder and symbol attached; all of its
    columns are kept.  The winner has the latest ``loaded_at``, then the
    lowest ``line_no``.  The rule is a maximum, so it does not depend on the
    order in which lines arrive and applying a load twice changes nothing.

    The lines are dealt out before they are sorted, into as many partitions as
    ``spark.sql.shuffle.partitions`` says, so no task sorts a whole file split.
    A year of a series stays together: its lines compress well, and a series
    that lands again and again still spreads over its years.
    """
    partitions = int(dated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dated.withColumn("_year", F.year("trade_date")).repartition(partitions, *SERIES, "_year")
    # The year follows from the date; naming it lets the window use the partitions as they are.
    ranked = dealt.withColumn("_rank", F.row_number().over(_latest_first(*SERIES_DAY, "_year")))
    return ranked.where(F.col("_rank") == 1).drop("_rank", "_year")


def load_price_history(quote_lines: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """One row per ``(folder, symbol, trade_date)``: the latest load's line.

    A NULL close in the kept row stays NULL; it is not filled from an older
    load.  The plan is one shuffle and one sort (see :func:`latest_lines`).
    ``series`` (columns folder, symbol) restricts the work to those series
    with a semi join before the shuffle.
    """
    dated = with_series(quote_lines.where(F.col("trade_date").isNotNull()))
    if series is not None:
        dated = dated.join(series.select(*SERIES).distinct(), SERIES, "left_semi")
    return latest_lines(dated).select(*HISTORY_COLUMNS)


def quarantine_quote_lines(quote_lines: DataFrame) -> DataFrame:
    """Every landed line that cannot be a price observation, with the reason.

    The first reason that applies wins: ``no_date`` (error bodies, repeated
    headers, mangled lines), ``no_close`` and ``nonpositive_close``.
    """
    reason = (
        F.when(F.col("trade_date").isNull(), F.lit("no_date"))
        .when(F.col("close").isNull(), F.lit("no_close"))
        .when(F.col("close") <= 0, F.lit("nonpositive_close"))
    )
    return (
        quote_lines.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("source_path", "loaded_at", "line_no", "trade_date", "reason", "corrupt_record")
    )


def _close_range() -> dict[str, Column]:
    """What :func:`_revised` needs to know about the lines of a day."""
    return {
        "n": F.count(F.lit(1)),
        "n_filled": F.count("close"),
        "lowest": F.min("close"),
        "highest": F.max("close"),
    }


def _revised() -> Column:
    """Whether a day's lines carry two distinct closes, NULL being a value of its own."""
    some_null = (F.col("n_filled") > 0) & (F.col("n_filled") < F.col("n"))
    return F.coalesce(F.col("lowest") < F.col("highest"), F.lit(False)) | some_null


def history_quality(quote_lines: DataFrame) -> DataFrame:
    """Per series: loads, undated lines, repeats, revisions, NULL and zero closes.

    The lines are grouped by day and, on their own, by load, so that no task
    sorts them twice; both are reduced before they move and then summed up
    per series.
    """
    # Sorts a day's lines as the history does: the first line of the latest load is the smallest.
    order = F.struct(
        -F.unix_micros("loaded_at"), F.coalesce(F.col("line_no").cast("bigint"), F.lit(2**63 - 1)), "source_path"
    )
    lines = with_series(quote_lines)
    days = lines.groupBy(*SERIES_DAY).agg(
        F.lit(True).alias("by_day"),
        F.min_by("close", order).alias("kept_close"),
        *[value.alias(name) for name, value in _close_range().items()],
    )
    loads = lines.groupBy(*SERIES, "loaded_at").agg(F.lit(False).alias("by_day")).drop("loaded_at")
    groups = days.unionByName(loads, allowMissingColumns=True)
    by_day = F.col("by_day")
    dated = by_day & F.col("trade_date").isNotNull()
    undated = by_day & F.col("trade_date").isNull()
    return groups.groupBy(*SERIES).agg(
        F.sum(F.when(by_day, F.col("n"))).alias("n_lines"),
        F.count_if(~by_day).alias("n_loads"),
        F.sum(F.when(undated, F.col("n")).otherwise(0)).alias("n_undated"),
        F.count_if(dated).alias("n_dates"),
        F.sum(F.when(dated, F.col("n") - 1).otherwise(0)).alias("n_superseded"),
        F.count_if(dated & _revised()).alias("n_revised"),
        F.count_if(dated & F.col("kept_close").isNull()).alias("n_null_close"),
        F.count_if(dated & (F.col("kept_close") == 0)).alias("n_zero_close"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def load_revisions(quote_lines: DataFrame) -> DataFrame:
    """Dated prices whose close changed between loads of the same file.

    First values come from the earliest load (then lowest line number),
    final values from the line that the history keeps.
    """
    dated = with_series(quote_lines.where(F.col("trade_date").isNotNull()))
    day = Window.partitionBy(*SERIES_DAY)
    earliest = day.orderBy("loaded_at", F.col("line_no").asc_nulls_last(), "source_path")
    # The smallest is the line that the history keeps; found without a second sort.
    last = F.lit(2**63 - 1)
    order = F.struct(
        F.coalesce(-F.unix_micros("loaded_at"), last), F.coalesce(F.col("line_no").cast("bigint"), last), "source_path"
    )
    ranked = (
        dated.withColumn("_place", F.row_number().over(earliest))
        .withColumn("_load", F.dense_rank().over(day.orderBy("loaded_at")))
        .withColumn("n_loads", F.max("_load").over(day).cast("bigint"))
        .withColumn("_final", F.min_by(F.struct("close", "loaded_at"), order).over(day))
        .withColumns({name: value.over(day) for name, value in _close_range().items()})
    )
    return ranked.where((F.col("_place") == 1) & _revised()).select(
        *SERIES_DAY,
        F.col("close").alias("first_close"),
        F.col("_final.close").alias("final_close"),
        F.col("loaded_at").alias("first_loaded_at"),
        F.col("_final.loaded_at").alias("final_loaded_at"),
        "n_loads",
    )


def cross_folder_conflicts(history: DataFrame) -> DataFrame:
    """Symbol-days whose current close differs between folders."""
    filled = history.where(F.col("close").isNotNull())
    per_day = filled.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_folders"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    # History has one row per (folder, symbol, trade_date), so the row count
    # is the folder count.
    return per_day.where((F.col("n_folders") >= 2) & (F.col("min_close") < F.col("max_close"))).select(
        "symbol", "trade_date", F.col("n_folders").cast("bigint"), "min_close", "max_close"
    )


def symbol_coverage(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Listed symbols against landed histories: which have data, where, when."""
    per_series = history.groupBy(*SERIES).agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    per_symbol = per_series.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_folders"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    listed = (
        listings.select(F.upper(F.trim("symbol")).alias("symbol"), "name")
        .groupBy("symbol")
        .agg(F.min("name").alias("name"))
        .withColumn("listed", F.lit(True))
    )
    return listed.join(per_symbol, "symbol", "full").select(
        "symbol",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "name",
        F.coalesce(F.col("n_folders"), F.lit(0)).cast("bigint").alias("n_folders"),
        "first_date",
        "last_date",
    )


def symbol_last_close(history: DataFrame) -> DataFrame:
    """Most recent known close of each symbol across all folders.

    Latest date wins, then latest load, then the smallest folder.  Each
    series is reduced to its own latest close first, so a symbol that spans
    many folders and most of the rows costs no more than any other.
    """
    filled = history.where(F.col("close").isNotNull())
    # A series has one row a date, so both values come from the same row.
    per_series = filled.groupBy(*SERIES).agg(
        F.max_by("loaded_at", "trade_date").alias("loaded_at"),
        F.max_by("close", "trade_date").alias("close"),
        F.max("trade_date").alias("trade_date"),
    )
    across = Window.partitionBy("symbol").orderBy(
        F.col("trade_date").desc(), F.col("loaded_at").desc(), F.col("folder").asc()
    )
    return (
        per_series.withColumn("_rank", F.row_number().over(across))
        .where(F.col("_rank") == 1)
        .select("symbol", "trade_date", "close", "folder")
    )
