"""Jobs that keep a landing zone's history whole and its simulation results current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepaths.operators import upkeep
from pricepaths.plans.landing import history
from pricepaths.plans.simulation import written_legs
from pricepaths.plans.workspace import materialise, new_run_dir
from pricepaths.sources.tables import read_table


def fill_history_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Every series without gaps, filled from the same symbol's files in other folders."""
    return upkeep.filled_history(materialise(history(spark, tables), new_run_dir(spark, "history_gaps")))


def outdated_jobs(spark: SparkSession, tables: str) -> DataFrame:
    """Which jobs need a new run because their prices have changed since they were submitted."""
    submitted = read_table(spark, tables, "sim_jobs").select("job_id", "submitted_at")
    legs = written_legs(spark, tables).select("job_id", "folder", "symbol").join(submitted, "job_id")
    return upkeep.outdated_jobs(legs, upkeep.close_versions(read_table(spark, tables, "quote_lines"), legs))
