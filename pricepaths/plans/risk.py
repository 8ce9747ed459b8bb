"""Jobs that judge portfolios and the scenario model by simulated and past periods.

Each function takes a session and the warehouse folder (``sim_jobs``,
``quote_lines``, ``listings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepaths.operators import risk, weights
from pricepaths.plans.landing import history
from pricepaths.plans.simulation import plan_jobs, plan_on_written_history, simulate
from pricepaths.plans.workspace import materialise, new_run_dir
from pricepaths.sources.tables import read_table


def _common_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Common dates of the valid jobs that hold their portfolio for more than a day."""
    p = plan_on_written_history(spark, tables)
    return risk.common_dates(p.valid_legs.where("days > 1"), p.history)


def portfolio_loss_risk(spark: SparkSession, tables: str) -> DataFrame:
    """What every job's portfolio may lose by its last simulated day."""
    p = plan_jobs(read_table(spark, tables, "quote_lines"), read_table(spark, tables, "sim_jobs"))
    priced = F.min("last_close").over(Window.partitionBy("job_id")) > 0
    legs = p.valid_legs.where("days > 1").withColumn("priced", priced).where("priced").drop("priced")
    legs = materialise(legs, f"{new_run_dir(spark, 'loss_risk')}/legs")
    summary = risk.loss_summary(risk.path_losses(simulate(legs)))
    return summary.select("job_id", "funds", F.col("n").cast("int").alias("paths"), "mean_loss", "loss_95", "tail_loss")


def history_loss_risk(spark: SparkSession, tables: str) -> DataFrame:
    """What every job's portfolio would have lost over each past period of its length."""
    losses = risk.period_losses(_common_dates(spark, tables))
    losses = losses.withColumn("worst", F.max("loss").over(Window.partitionBy("job_id")))
    start = F.min(F.when(F.col("loss") == F.col("worst"), F.col("start")))
    summary = risk.loss_summary(losses, F.max("worst").alias("worst_loss"), start.alias("worst_start"))
    return summary.select(
        "job_id",
        "funds",
        F.col("n").alias("windows"),
        "mean_loss",
        "loss_95",
        "tail_loss",
        "worst_loss",
        "worst_start",
    )


def strategy_vs_holding(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the momentum rule beats holding each job's portfolio, over its whole history."""
    periods = risk.successive_periods(_common_dates(spark, tables))
    return risk.rule_against_holding(materialise(periods, new_run_dir(spark, "strategy_vs_holding")))


def forecast_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """How often past closes fell outside the range forecast twenty days earlier."""
    return risk.forecast_calibration(history(spark, tables))


def sector_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Each sector's daily performance as an index of its listed companies' closes."""
    return risk.sector_performance(history(spark, tables), read_table(spark, tables, "listings"))


def least_risk_weights(spark: SparkSession, tables: str) -> DataFrame:
    """How each job could split its funds over its symbols so that their daily return varies least."""
    p = plan_on_written_history(spark, tables)
    return weights.least_risk_weights(risk.common_dates(p.valid_legs, p.history))
