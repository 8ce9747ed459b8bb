"""Gaps in the landed history, and jobs whose prices have changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepaths.operators.history import SERIES, SERIES_DAY
from pricepaths.sources.landing import attach_series

PRICES = ["open", "high", "low", "close", "volume"]


def filled_history(history: DataFrame) -> DataFrame:
    """Every series on every market day of its span, with days it lacks taken from other folders.

    A market day is a date on which any series has a row.  A series without a
    close above 0 on one gets the prices of the same symbol in another folder:
    the latest load, then the smallest folder.  ``source`` is own, other or
    none.  ``history`` is a written table, since it is read several times.
    """
    span = F.sequence(F.min("trade_date"), F.max("trade_date"))
    days = (
        history.groupBy(*SERIES)
        .agg(span.alias("span"))
        .select(*SERIES, F.explode("span").alias("trade_date"))
        .join(history.select("trade_date").distinct(), "trade_date", "left_semi")
    )
    priced = history.where(F.col("close") > 0)
    row = F.struct(*PRICES, F.col("folder").alias("from_folder"))
    own = priced.select(*SERIES_DAY, row.alias("own"))
    newest_first = F.struct(F.col("loaded_at").isNull(), -F.unix_micros("loaded_at"), "folder")
    # Where a series lacks a day itself, the best row of the symbol is another folder's.
    other = priced.groupBy("symbol", "trade_date").agg(F.min_by(row, newest_first).alias("other"))
    joined = days.join(own, SERIES_DAY, "left").join(other, ["symbol", "trade_date"], "left")
    source = F.when(F.col("own").isNotNull(), "own").when(F.col("other").isNotNull(), "other").otherwise("none")
    return joined.select(*SERIES_DAY, source.alias("source"), F.coalesce("own", "other").alias("taken")).select(
        *SERIES_DAY, *(f"taken.{name}" for name in PRICES), "source", "taken.from_folder"
    )


def close_versions(quote_lines: DataFrame, series: DataFrame) -> DataFrame:
    """The closes that each day of some ``series`` has had, and from when ``since`` until when they held.

    A day's first version has ``first``, and ``same`` tells whether a version
    has the close that the day has now.  Loads that repeat the close before
    them are no version of their own.
    """
    dated = attach_series(quote_lines.where(F.col("trade_date").isNotNull()))
    line = F.struct(F.col("line_no").isNull(), "line_no", "source_path")
    loads = (
        dated.join(series.select(*SERIES).distinct(), SERIES, "left_semi")
        .groupBy(*SERIES_DAY, F.col("loaded_at").alias("since"))
        .agg(F.min_by("close", line).alias("close"))
    )
    day = Window.partitionBy(*SERIES_DAY)
    by_load = day.orderBy("since")
    return (
        loads.withColumn("first", F.row_number().over(by_load) == 1)
        .withColumn("repeated", F.lag("close").over(by_load).eqNullSafe(F.col("close")))
        .where(F.col("first") | ~F.col("repeated"))
        .withColumn("until", F.lead("since").over(by_load))
        .withColumn("now", F.last("close").over(by_load.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select(*SERIES_DAY, "since", "until", "first", F.col("close").eqNullSafe(F.col("now")).alias("same"))
    )


def outdated_jobs(legs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per job, what has changed in its series since it was submitted.

    ``legs`` has one row per job and series with ``submitted_at``.  Each
    version counts by itself, so one grouping by job is enough.
    """
    submitted = F.col("submitted_at")
    new = F.col("first") & (F.col("since") > submitted)
    held = (F.col("since") <= submitted) & (F.col("until").isNull() | (F.col("until") > submitted))
    changed = held & ~F.col("same")
    counted = legs.join(versions, SERIES).groupBy("job_id").agg(
        F.count_if(held).alias("dates_then"),
        F.count_if(new).alias("new_dates"),
        F.count_if(changed).alias("changed_closes"),
        F.min(F.when(new | changed, F.col("trade_date"))).alias("first_change"),
    )
    return counted.withColumn("outdated", F.col("first_change").isNotNull())
