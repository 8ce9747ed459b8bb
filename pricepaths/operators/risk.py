"""How much portfolios may lose, and how well the scenario model foresaw it.

A portfolio splits its funds equally over its symbols, in fractional shares,
and holds them for ``T`` days.  Losses are compared over simulated paths or
over every past period of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepaths.operators import backtest as bt

#: Upper 95% point of the standard normal distribution; 90% lie within it on both sides.
Z_95 = 1.6448536269514722

#: More than any number of days, so that no two dates of a job get one place (see :func:`period_losses`).
_SPAN = 2**31


def common_dates(legs: DataFrame, history: DataFrame) -> DataFrame:
    """The dates on which every symbol of a job has a close above 0, one row each.

    Columns: job_id, funds, n_symbols (K), days (T), trade_date and ``legs``,
    an array of position, symbol and close in position order (K entries).
    The rows lie together by job and in the order of their dates, so that
    windows over a job's dates move and sort nothing again.
    """
    priced = history.where(F.col("close") > 0).select("folder", "symbol", "trade_date", "close")
    by_position = Window.partitionBy("job_id", "trade_date").orderBy("position")
    all_legs = by_position.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        legs.select("job_id", "position", "folder", "symbol", "n_symbols", "days", "funds")
        .join(priced, ["folder", "symbol"])
        .repartition("job_id")
        .withColumn("legs", F.collect_list(F.struct("position", "symbol", "close")).over(all_legs))
        .withColumn("place", F.row_number().over(by_position))
        .where((F.col("place") == 1) & (F.size("legs") == F.col("n_symbols")))
        .select("job_id", "funds", "n_symbols", "days", "trade_date", "legs")
    )


def _growth(first: str, last: str) -> Column:
    """Mean over the symbols of last close by first close, given as arrays of closes."""
    ratios = F.zip_with(last, first, lambda b, a: b / a)
    return F.aggregate(ratios, F.lit(0.0), lambda total, x: total + x) / F.size(first)


def period_losses(dates: DataFrame) -> DataFrame:
    """The loss of every window of ``T`` successive common dates: job_id, funds, start, loss.

    A frame's distance must be the same for all jobs.  Dates are therefore
    placed so that ``T - 1`` of them always span ``_SPAN``, without rounding:
    adding ``T - 1`` to a date's number adds exactly that to its place.
    """
    job = Window.partitionBy("job_id")
    steps = F.greatest(F.col("days") - 1, F.lit(1))
    place = F.call_function("div", F.col("number") * F.lit(_SPAN), steps.cast("bigint"))
    last = F.first("first").over(job.orderBy("place").rangeBetween(_SPAN, _SPAN))
    windows = (
        dates.select("job_id", "funds", "days", F.col("trade_date").alias("start"), F.col("legs.close").alias("first"))
        .withColumn("number", F.row_number().over(job.orderBy("start")).cast("bigint"))
        .select("job_id", "funds", "days", "start", "first", place.alias("place"))
        .withColumn("last", F.when(F.col("days") > 1, last).otherwise(F.col("first")))
        .where(F.col("last").isNotNull())
    )
    return windows.select("job_id", "funds", "start", (F.col("funds") * (1 - _growth("first", "last"))).alias("loss"))


def path_losses(paths: DataFrame) -> DataFrame:
    """The loss of every scenario, path ``i`` of all symbols together: job_id, funds, path_id, loss.

    ``paths`` holds simulated prices with n_symbols, days, funds and last_close,
    the price of day 1.
    """
    grown = F.sum(F.col("price") / F.col("last_close")) / F.col("n_symbols")
    return (
        paths.where(F.col("day") == F.col("days"))
        .groupBy("job_id", "funds", "n_symbols", "path_id")
        .agg(grown.alias("grown"))
        .select("job_id", "funds", "path_id", (F.col("funds") * (1 - F.col("grown"))).alias("loss"))
    )


def loss_summary(losses: DataFrame, *more: Column) -> DataFrame:
    """Per job: number of losses ``n``, mean, 95% point and the mean from there to the worst.

    The 95% point is the loss at the smallest rank not below 95% of ``n``.
    ``more`` adds aggregates over the same rows.
    """
    job = Window.partitionBy("job_id")
    # Whole numbers, so that no rounding moves the rank.
    least = F.floor((F.count(F.lit(1)).over(job) * 95 + 99) / 100)
    ranked = losses.withColumn("least", least).withColumn("rank", F.row_number().over(job.orderBy("loss")))
    return ranked.groupBy("job_id", "funds").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("loss").alias("mean_loss"),
        F.max(F.when(F.col("rank") == F.col("least"), F.col("loss"))).alias("loss_95"),
        F.avg(F.when(F.col("rank") >= F.col("least"), F.col("loss"))).alias("tail_loss"),
        *more,
    )


def successive_periods(dates: DataFrame) -> DataFrame:
    """Common dates cut into periods of ``T``, from the newest date back.

    Adds ``trial`` (job and period) and ``day`` (1 is the oldest).  An
    incomplete oldest period is dropped.
    """
    job = Window.partitionBy("job_id")
    age = F.row_number().over(job.orderBy(F.col("trade_date").desc())) - 1
    period = F.floor(F.col("age") / F.col("days"))
    return (
        dates.withColumn("age", age)
        .withColumn("complete", F.floor(F.count(F.lit(1)).over(job) / F.col("days")))
        .where(period < F.col("complete"))
        .withColumn("trial", F.concat_ws(":", "job_id", period))
        .withColumn("day", (F.col("days") - F.col("age") % F.col("days")).cast("int"))
        .drop("age", "complete")
    )


def rule_against_holding(periods: DataFrame) -> DataFrame:
    """Per job, the momentum rule compared with holding over its periods.

    ``periods`` is a written result of :func:`successive_periods`, since it is
    read twice.  A period counts as won above a difference of 1e-6 percent.
    """
    held = (
        periods.groupBy("trial", "job_id", "funds")
        .agg(F.min_by("legs.close", "day").alias("first"), F.max_by("legs.close", "day").alias("last"))
        .select("trial", "job_id", "funds", ((_growth("first", "last") - 1) * 100).alias("hold_pct"))
    )
    prices = periods.select("trial", "funds", "n_symbols", "trade_date", "day", F.inline("legs")).withColumnRenamed(
        "close", "price"
    )
    leg = ("trial", "position")
    signals = bt.momentum_signal(bt.path_changes(prices, leg), leg)
    pnl = bt.portfolio_pnl(bt.backtest_ledger(signals, "trial"), held, "trial")
    return (
        held.join(pnl.select("trial", F.col("pnl_pct").alias("rule_pct")), "trial")
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.avg("rule_pct").alias("mean_rule_pct"),
            F.avg("hold_pct").alias("mean_hold_pct"),
            F.count_if(F.col("rule_pct") > F.col("hold_pct") + 1e-6).alias("periods_won"),
            F.min("rule_pct").alias("worst_rule_pct"),
        )
    )


def forecast_calibration(history: DataFrame, ahead: int = 19, least_returns: int = 252) -> DataFrame:
    """How often closes left the range forecast ``ahead`` rows earlier, per series.

    Each forecast fits the model to the returns known on its own day, at least
    ``least_returns`` of them.  The range should hold nine closes in ten.
    """
    series = Window.partitionBy("folder", "symbol").orderBy("trade_date")
    known = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.log(F.col("close") / F.lag("close").over(series))
    deviation = F.col("deviation")
    middle = (F.col("mean") - deviation * deviation / 2) * ahead
    reach = deviation * (Z_95 * ahead**0.5)
    forecasts = (
        history.where(F.col("close") > 0)
        .select("folder", "symbol", "trade_date", "close", step.alias("step"), F.lead("close", ahead).over(series).alias("target"))
        .withColumn("known", F.count("step").over(known))
        .withColumn("mean", F.avg("step").over(known))
        .withColumn("deviation", F.stddev_samp("step").over(known))
        .where((F.col("known") >= least_returns) & F.col("target").isNotNull() & (deviation > 0))
    )
    below = F.col("target") < F.col("close") * F.exp(middle - reach)
    above = F.col("target") > F.col("close") * F.exp(middle + reach)
    counted = forecasts.groupBy("folder", "symbol").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.count_if(below).alias("n_below"), F.count_if(above).alias("n_above")
    )
    return counted.withColumn("miss_share", (F.col("n_below") + F.col("n_above")) / F.col("n_forecasts"))


def sector_performance(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Each sector's mean daily return and the index that compounds it from 100.

    A symbol's close of a date is that of the latest load, then of the smallest
    folder.  Unlisted symbols and listings without a sector are left out.
    """
    listed = listings.where(F.col("sector").isNotNull()).select("symbol", "sector")
    newest = Window.partitionBy("symbol", "trade_date").orderBy(F.col("loaded_at").desc(), "folder")
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    returns = (
        history.where(F.col("close") > 0)
        .join(listed, "symbol")
        .withColumn("place", F.row_number().over(newest))
        .where("place = 1")
        .select("sector", "trade_date", (F.col("close") / F.lag("close").over(by_date) - 1).alias("gain"))
        .where("gain is not null")
    )
    daily = returns.groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.avg("gain").alias("mean_return")
    )
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("index_level", F.product(1 + F.col("mean_return")).over(so_far) * 100)
