"""Simulations straight from daily price files, without a prepared warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepaths.operators import history as hist
from pricepaths.operators import returns as ret
from pricepaths.plans.simulation import plan_jobs_on_model, run_jobs_on_model
from pricepaths.plans.workspace import materialise, new_run_dir
from pricepaths.sources.landing import parse_daily_files
from pricepaths.sources.tables import read_table


def read_daily_files(spark: SparkSession, tables: str) -> DataFrame:
    """The waiting daily price files as quote lines, lines that do not parse included."""
    return parse_daily_files(read_table(spark, tables, "daily_files"))


def simulate_folders(
    quote_lines: DataFrame,
    symbols: str | None = None,
    days: int = 20,
    iterations: int = 10,
    funds: float = 10_000.0,
    seed: int = 0,
) -> DataFrame:
    """Run one simulation per folder: outlook, ledger, and the profit or loss returned.

    ``symbols`` is a comma-separated list; without it a run takes every
    symbol of its folder that has a model and a price.  All tables are written
    below the session's work folder.
    """
    spark = quote_lines.sparkSession
    run = new_run_dir(spark, "simulate_folders")
    params = materialise(ret.model_params(hist.load_price_history(quote_lines)), f"{run}/model")
    usable = params.where(F.col("stddev").isNotNull() & (F.col("last_close") > 0))
    listed = F.array_join(F.array_sort(F.collect_list("symbol")), ",") if symbols is None else F.lit(symbols)
    jobs = usable.groupBy("folder").agg(listed.alias("symbols")).select(
        F.xxhash64("folder").alias("job_id"),
        F.lit("folders").alias("batch_name"),
        F.lit(1).alias("ordinal"),
        "folder",
        "symbols",
        F.lit(days).alias("days"),
        F.lit(iterations).alias("iterations"),
        F.lit(float(funds)).alias("funds"),
        F.lit(seed).cast("long").alias("seed"),
        F.lit(None).cast("timestamp").alias("submitted_at"),
    )
    jobs = materialise(jobs, f"{run}/jobs")
    pnl = run_jobs_on_model(plan_jobs_on_model(jobs, params), f"{run}/results")
    return jobs.select("job_id", "folder", "symbols").join(pnl, "job_id").select(
        "folder", "symbols", "funds", "final_cash", "pnl_pct"
    )


def simulate_daily_files(spark: SparkSession, tables: str) -> DataFrame:
    """One simulation per folder of waiting daily files, with the usual settings."""
    return simulate_folders(read_daily_files(spark, tables))
