"""Simulation jobs run as they are submitted on a stream, each exactly once.

Every micro-batch of submitted jobs is validated against the histories and
its valid jobs are run through the whole simulation chain.  Results are
appended to one table; jobs that have a result there are skipped, so a job's
row never changes once emitted and a restart re-runs nothing that was emitted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricepaths.plans.workspace import new_run_dir


def emitted_results(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Every result row emitted so far."""
    try:
        rows = spark.read.parquet(f"{state_dir}/results")
    except AnalysisException:
        return None
    # A job may be submitted twice within a batch.
    return rows.dropDuplicates(["job_id"])


def start_job_stream(
    jobs_stream: DataFrame,
    model: DataFrame,
    state_dir: str,
    run_jobs: Callable[[DataFrame, DataFrame, str], DataFrame],
    available_now: bool = True,
) -> StreamingQuery:
    """Run every submitted job once against the series model table ``model``.

    ``model`` has one row per series (folder, symbol, n_returns, mean,
    variance, stddev, drift, last_close): a table fitted once from the
    landed history, or the one :mod:`pricepaths.streaming.maintain` keeps
    current.  ``run_jobs(jobs, model, run_dir)`` returns the P&L rows of the
    valid jobs, so each micro-batch costs only its own jobs and never
    rescans the landing zone.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = emitted_results(spark, state_dir)
        fresh = batch
        if done is not None:
            fresh = batch.join(done.select("job_id"), "job_id", "left_anti")
        if fresh.isEmpty():
            return
        pnl = run_jobs(fresh, model, new_run_dir(spark, "job_stream"))
        pnl.write.mode("append").parquet(f"{state_dir}/results")

    writer = jobs_stream.writeStream.foreachBatch(apply).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
