"""Simulation job lists: parsing, validation and the legs of each job.

A job names a landing folder, a typed list of symbols, the number of days
``T`` to simulate, the number of paths ``N`` and the starting funds.  Each
symbol of a job is a *leg*, numbered by its 1-based ``position`` in the
typed list; that order is also the order in which shared cash is spent
within a day.  Invalid jobs are recorded with a reason instead of failing
the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepaths.functions.draws import seed_tag
from pricepaths.functions.symbols import normalise_folder, parse_symbol_list

# Reasons a job cannot run, in the order in which they are checked.
REASONS = [
    "bad_days",
    "bad_iterations",
    "bad_funds",
    "no_symbols",
    "missing_history",
    "short_history",
]


def parse_jobs(sim_jobs: DataFrame) -> DataFrame:
    """Normalise the folder and parse the symbol list of every job."""
    return sim_jobs.select(
        "job_id",
        "batch_name",
        "ordinal",
        normalise_folder("folder").alias("folder"),
        parse_symbol_list("symbols").alias("symbol_list"),
        "days",
        "iterations",
        "funds",
        "seed",
        "submitted_at",
    )


def job_legs(jobs: DataFrame, params: DataFrame) -> DataFrame:
    """One row per symbol of every parsed job, matched to its series' model.

    ``in_folder`` says whether the job's folder has a series of the symbol;
    ``usable`` whether that series has a deviation and a latest close.  The
    model table has one row per series, so Spark broadcasts it at run time
    when it is small and shuffles both sides when it is not.
    """
    legs = jobs.select(
        "job_id",
        "folder",
        F.posexplode("symbol_list").alias("_pos", "symbol"),
    )
    model = params.select(
        "folder",
        "symbol",
        "n_returns",
        "mean",
        "variance",
        "stddev",
        "drift",
        "last_close",
        F.lit(True).alias("_found"),
    )
    return legs.join(model, ["folder", "symbol"], "left").select(
        "job_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "symbol",
        "folder",
        F.coalesce(F.col("_found"), F.lit(False)).alias("in_folder"),
        F.coalesce(F.col("n_returns"), F.lit(0)).cast("bigint").alias("n_returns"),
        "mean",
        "variance",
        "stddev",
        "drift",
        "last_close",
        (F.col("stddev").isNotNull() & F.col("last_close").isNotNull()).alias("usable"),
    )


def _reason(days, paths, funds, n_symbols, missing, short):
    return (
        F.when(days.isNull() | (days < 1), F.lit("bad_days"))
        .when(paths.isNull() | (paths < 1), F.lit("bad_iterations"))
        .when(funds.isNull() | (funds <= 0), F.lit("bad_funds"))
        .when(n_symbols == 0, F.lit("no_symbols"))
        .when(F.coalesce(missing, F.lit(False)), F.lit("missing_history"))
        .when(F.coalesce(short, F.lit(False)), F.lit("short_history"))
    )


def validate_jobs(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Each parsed job with ``n_symbols``, ``valid`` and the first failing reason."""
    per_job = legs.groupBy("job_id").agg(
        F.max(~F.col("in_folder")).alias("_missing"),
        F.max(F.col("in_folder") & ~F.col("usable")).alias("_short"),
    )
    n_symbols = F.size("symbol_list")
    reason = _reason(
        F.col("days"), F.col("iterations"), F.col("funds"), n_symbols, F.col("_missing"), F.col("_short")
    )
    return (
        jobs.join(per_job, "job_id", "left")
        .withColumn("n_symbols", n_symbols.cast("int"))
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_missing", "_short")
    )


def valid_legs(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs of valid jobs with everything a simulation needs.

    Columns: job_id, position, symbol, folder, n_symbols (K), days (T),
    paths (N), funds, seed_tag, and the series model.  The job-level checks
    are windows over the job's own legs (K rows), so the leg table -- and the
    history and model fit behind it -- is planned once, not once more for a
    separate validation branch.  ``jobs`` is the parsed job list.
    """
    job = Window.partitionBy("job_id")
    flagged = legs.withColumn("_missing", F.max(~F.col("in_folder")).over(job)).withColumn(
        "_short", F.max(F.col("in_folder") & ~F.col("usable")).over(job)
    )
    args = jobs.select(
        "job_id",
        F.size("symbol_list").cast("int").alias("n_symbols"),
        F.col("days").cast("int").alias("days"),
        F.col("iterations").cast("int").alias("paths"),
        "funds",
        seed_tag(
            "seed",
            "job_id",
            "folder",
            F.array_join("symbol_list", ","),
            "days",
            "iterations",
            F.col("funds").try_cast("decimal(38,6)"),
        ).alias("seed_tag"),
    )
    joined = flagged.join(args, "job_id")
    reason = _reason(
        F.col("days"), F.col("paths"), F.col("funds"), F.col("n_symbols"), F.col("_missing"), F.col("_short")
    )
    return joined.where(reason.isNull()).select(
        "job_id",
        "position",
        "symbol",
        "folder",
        "n_symbols",
        "days",
        "paths",
        "funds",
        "seed_tag",
        "n_returns",
        "mean",
        "variance",
        "stddev",
        "drift",
        "last_close",
    )


def select_symbols(legs: DataFrame, history: DataFrame) -> DataFrame:
    """Every history row of every valid leg's series ``(job folder, symbol)``."""
    return legs.select("job_id", "position", "folder", "symbol").join(
        history.select("folder", "symbol", "trade_date", "close"), ["folder", "symbol"]
    ).select("job_id", "position", "symbol", "trade_date", "close")
