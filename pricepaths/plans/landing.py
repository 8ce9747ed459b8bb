"""Jobs over the landing zone: current histories, audits and return tables.

Each function takes a session and the folder holding the warehouse tables
(``quote_lines``, ``listings``) and returns the job's result.  Jobs that
deliver a table write it below the session's work folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepaths.operators import history as hist
from pricepaths.operators import returns as ret
from pricepaths.plans.workspace import new_run_dir
from pricepaths.sinks.results import write_results
from pricepaths.sources.landing import read_prices as _read_prices
from pricepaths.sources.tables import read_table

SERIES = ("folder", "symbol")


def quote_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The landed quote lines of the warehouse."""
    return read_table(spark, tables, "quote_lines")


def history(spark: SparkSession, tables: str) -> DataFrame:
    """The current price history (latest load wins), as a lazy plan."""
    return hist.load_price_history(quote_lines(spark, tables))


def read_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Dated landed lines with the folder and symbol of their file."""
    return _read_prices(quote_lines(spark, tables))


def load_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build the history, set aside undated lines and write both tables.

    The history is written partitioned by symbol, so readers of a few
    symbols prune to their folders; the undated lines go to a quarantine
    table beside it.
    """
    run = new_run_dir(spark, "price_history")
    lines = quote_lines(spark, tables)
    write_results(
        hist.quarantine_quote_lines(lines).where("reason = 'no_date'"), f"{run}/quarantine"
    )
    # Rebalance lets adaptive execution split the hot symbol over several
    # writers and merge small ones, so each symbol folder gets few files.
    layout = history(spark, tables).hint("rebalance", "symbol").sortWithinPartitions(
        "symbol", "folder", "trade_date"
    )
    write_results(layout, f"{run}/history", partition_by=["symbol"])
    # With the written schema, a symbol that looks like a number keeps its zeros.
    return spark.read.schema(layout.schema).parquet(f"{run}/history").select(*hist.HISTORY_COLUMNS)


def quarantine_quote_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write every line that cannot be a price observation to a side table."""
    run = new_run_dir(spark, "quarantine")
    write_results(hist.quarantine_quote_lines(quote_lines(spark, tables)), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def history_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per series: loads, undated lines, repeats, revisions, NULL and zero closes."""
    return hist.history_quality(quote_lines(spark, tables))


def load_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Dated prices whose close changed between loads, with first and final values."""
    return hist.load_revisions(quote_lines(spark, tables))


def cross_folder_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Symbol-days whose current close differs between landing folders."""
    return hist.cross_folder_conflicts(history(spark, tables))


def symbol_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """The company list matched against landed histories: where and when each symbol has data."""
    return hist.symbol_coverage(read_table(spark, tables, "listings"), history(spark, tables))


def symbol_last_close(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's most recent known close across all folders."""
    return hist.symbol_last_close(history(spark, tables))


def close_series(spark: SparkSession, tables: str) -> DataFrame:
    """Date and close of every history row, the input of all return math."""
    return ret.close_series(history(spark, tables), SERIES)


def daily_change(spark: SparkSession, tables: str) -> DataFrame:
    """Day-to-day change of the close within each series."""
    return ret.daily_change(history(spark, tables), SERIES)


def daily_pct_change(spark: SparkSession, tables: str) -> DataFrame:
    """Fractional day-to-day change of the close within each series."""
    return ret.daily_pct_change(history(spark, tables), SERIES)


def log_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Daily log return of the close, the quantity the model is fitted to."""
    return ret.log_returns(history(spark, tables), SERIES)


def daily_returns(spark: SparkSession, tables: str) -> DataFrame:
    """The return table of every series: close, change, fractional change, log return."""
    return ret.daily_returns(history(spark, tables), SERIES)


def daily_returns_float(spark: SparkSession, tables: str) -> DataFrame:
    """The return table from closes rounded to 32-bit floats, for single-precision parity."""
    return ret.daily_returns(history(spark, tables), SERIES, price_type="float")


def first_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The five oldest rows of every series' return table."""
    return ret.first_rows(daily_returns(spark, tables), SERIES, "trade_date", 5)


def return_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, sample variance and deviation of each series' log returns."""
    return ret.return_stats(daily_returns(spark, tables), SERIES)


def drift(spark: SparkSession, tables: str) -> DataFrame:
    """Drift of each series: mean log return minus half its variance."""
    return ret.drift(return_stats(spark, tables)).select(*SERIES, "drift")


def last_close(spark: SparkSession, tables: str) -> DataFrame:
    """Latest non-NULL close of each series, the start of every simulated path."""
    return ret.last_close(history(spark, tables), SERIES)


def symbol_model_params(spark: SparkSession, tables: str) -> DataFrame:
    """The fitted model of every series: statistics, drift and latest close."""
    return ret.model_params(history(spark, tables), SERIES)
