"""Incremental and streaming jobs over a warehouse folder.

Streams read the warehouse's Parquet tables as file streams, the way a
landing folder is read as files keep arriving; every job keeps its state in
a folder below the session's work folder (or the ``state_dir`` given), so
calling it again with the same ``state_dir`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepaths.operators import history as hist
from pricepaths.operators import returns as ret

from pricepaths.plans import simulation
from pricepaths.plans.workspace import materialise, new_run_dir
from pricepaths.sources.tables import read_table
from pricepaths.streaming import history as sh
from pricepaths.streaming import jobs as sj
from pricepaths.streaming import maintain as sm


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def _table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the warehouse as a file stream.

    A table stored as a folder of Parquet files is streamed from that
    folder; a table stored as one file is streamed from the warehouse
    folder with a filter on its file name.
    """
    path = f"{tables.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 16)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables)


def _run_history_stream(spark, tables, state_dir, derived):
    query = sm.start_history_stream(_table_stream(spark, tables, "quote_lines"), state_dir, derived)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_price_history(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Maintain the price history from the stream of landed lines."""
    state_dir = state_dir or new_run_dir(spark, "stream_price_history")
    _run_history_stream(spark, tables, state_dir, derived=())
    return sh.current_history(spark, state_dir)


def stream_latest_close(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Keep every symbol's latest close current from the stream of landed lines."""
    state_dir = state_dir or new_run_dir(spark, "stream_latest_close")
    _run_history_stream(spark, tables, state_dir, derived=("latest_close",))
    return sm.latest_close_table(spark, state_dir).select("symbol", "trade_date", "close", "folder")


def stream_return_stats(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Keep every series' fitted model current from the stream of landed lines."""
    state_dir = state_dir or new_run_dir(spark, "stream_return_stats")
    _run_history_stream(spark, tables, state_dir, derived=("model_params",))
    return sm.model_params_table(spark, state_dir).select(
        "folder", "symbol", "n_returns", "mean", "variance", "stddev", "drift", "last_date", "last_close"
    )


def upsert_price_history(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Merge every landed load into the stored history, oldest load first."""
    state_dir = state_dir or new_run_dir(spark, "upsert_price_history")
    return sh.upsert_loads(spark, read_table(spark, tables, "quote_lines"), state_dir)


def compact_history_log(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Store every landed load, fold the batches of each bucket into one and return the rows with their bucket."""
    state_dir = state_dir or new_run_dir(spark, "compact_history_log")
    sh.upsert_loads(spark, read_table(spark, tables, "quote_lines"), state_dir)
    return sh.history_table(state_dir).current(spark).select(*hist.HISTORY_COLUMNS, "bucket")


def _run_on_model(jobs: DataFrame, model: DataFrame, run_dir: str) -> DataFrame:
    return simulation.run_jobs_on_model(simulation.plan_jobs_on_model(jobs, model), run_dir)


def stream_job_results(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Run submitted jobs from the job stream, each exactly once."""
    state_dir = state_dir or new_run_dir(spark, "stream_job_results")
    model = ret.model_params(hist.load_price_history(read_table(spark, tables, "quote_lines")))
    model = materialise(model, new_run_dir(spark, "job_stream_model"))
    query = sj.start_job_stream(_table_stream(spark, tables, "sim_jobs"), model, state_dir, _run_on_model)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    results = sj.emitted_results(spark, state_dir)
    if results is None:
        return spark.createDataFrame([], "job_id bigint, funds double, final_cash double, pnl_pct double")
    return results.select("job_id", "funds", "final_cash", "pnl_pct")
