"""Daily returns of price series and the model fitted to them.

Every operator takes the series key columns as an argument (``("folder",
"symbol")`` for landed histories, ``("symbol",)`` for stand-in prices), and
every window is partitioned by that key, so the work spreads over series and
no window ever runs in a single partition.  "Previous" means the previous
row of the series, whatever the calendar gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEYS = ("folder", "symbol")


def _by_date(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("trade_date")


def close_series(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The date and close of every history row, the input of return math."""
    return history.select(*keys, "trade_date", "close")


def daily_returns(
    history: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    price_type: str = "double",
) -> DataFrame:
    """close, change, pct_change and log_return per series and day.

    ``change = close - previous close``; ``pct_change = change / previous
    close`` (NULL when that is 0); ``log_return = ln(1 + pct_change)`` (NULL
    when ``1 + pct_change <= 0``).  A NULL close nulls its own row and the
    next one.  With ``price_type='float'`` closes are first rounded to 32-bit
    floats and the change is a float difference, as single-precision readers
    compute it; the ratio and logarithm are taken in double.
    """
    w = _by_date(keys)
    if price_type == "float":
        close = F.col("close").cast("float")
        prev = F.lag(close).over(w)
        change = (close - prev).cast("double")
        prev = prev.cast("double")
        close = close.cast("double")
    else:
        close = F.col("close")
        prev = F.lag(close).over(w)
        change = close - prev
    pct = F.try_divide(change, prev)
    out = history.select(
        *keys,
        "trade_date",
        close.alias("close"),
        change.alias("change"),
        pct.alias("pct_change"),
    )
    return out.withColumn(
        "log_return",
        F.when(F.col("pct_change") > -1.0, F.log1p("pct_change")),
    )


def daily_change(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """close and its change from the previous row of the series."""
    return daily_returns(history, keys).select(*keys, "trade_date", "close", "change")


def daily_pct_change(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Fractional change of the close from the previous row of the series."""
    return daily_returns(history, keys).select(*keys, "trade_date", "pct_change")


def log_returns(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily log return of the close, the quantity the model is fitted to."""
    return daily_returns(history, keys).select(*keys, "trade_date", "log_return")


def first_rows(
    df: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    order: str = "trade_date",
    n: int = 5,
) -> DataFrame:
    """The ``n`` first rows of every series in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark keep a map-side top-n per key before
    the shuffle, so the preview never moves whole series.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*keys).orderBy(order)
    ranked = df.withColumn("row_number", F.row_number().over(w)).where(F.col("row_number") <= n)
    rest = [c for c in df.columns if c not in keys]
    return ranked.select(*keys, "row_number", *rest)


def return_stats(
    returns: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, col: str = "log_return"
) -> DataFrame:
    """Count, mean, sample variance and sample deviation of ``col``.

    NULLs are skipped; the mean is NULL without values and the variance and
    deviation are NULL below two values.  One partial + final aggregate.
    """
    return returns.groupBy(*keys).agg(*_stats_columns(col))


def _stats_columns(col: str):
    return [
        F.count(col).alias("n_returns"),
        F.avg(col).alias("mean"),
        F.var_samp(col).alias("variance"),
        F.stddev_samp(col).alias("stddev"),
    ]


def drift(stats: DataFrame) -> DataFrame:
    """Adds ``drift = mean - 0.5 * variance`` to a statistics table."""
    return stats.withColumn("drift", F.col("mean") - F.lit(0.5) * F.col("variance"))


def _last_close_columns():
    dated_close = F.when(F.col("close").isNotNull(), F.col("trade_date"))
    return [
        F.max(dated_close).alias("last_date"),
        F.max_by("close", dated_close).alias("last_close"),
    ]


def last_close(history: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Latest non-NULL close of each series and its date; a close of 0 counts."""
    return history.groupBy(*keys).agg(*_last_close_columns())


def model_params(
    history: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    price_type: str = "double",
) -> DataFrame:
    """Return statistics, drift and latest close of every series, one row each.

    Statistics and the latest close come from one aggregate over the return
    table, so the history is windowed and aggregated once.
    """
    returns = daily_returns(history, keys, price_type)
    fitted = returns.groupBy(*keys).agg(*_stats_columns("log_return"), *_last_close_columns())
    return drift(fitted).select(
        *keys,
        "n_returns",
        "mean",
        "variance",
        "stddev",
        "drift",
        "last_date",
        "last_close",
    )
