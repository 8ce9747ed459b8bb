"""Streaming jobs that keep the history and its derived tables current.

Structured Streaming reads the landed quote lines and hands over micro-batches:

* the stored history gets the batch's winning lines (see
  :mod:`pricepaths.streaming.history`);
* derived tables -- each symbol's latest close, each series' fitted model --
  are computed again for the symbols that the batch touched, from the current
  history; the newest batch wins.

Spark's checkpoint keeps the progress.  A batch that runs again after a stop
adds equal rows, so a restart neither loses nor double-counts a load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricepaths.operators.history import SERIES, symbol_last_close
from pricepaths.operators.returns import model_params
from pricepaths.sources.landing import attach_series
from pricepaths.streaming.history import apply_lines, current_history, history_table
from pricepaths.streaming.merged import MergedTable

DERIVED = ("latest_close", "model_params")

_SCHEMAS = {
    "latest_close": "symbol string, trade_date date, close double, folder string",
    "model_params": "folder string, symbol string, n_returns long, mean double, variance double, stddev double, "
    "drift double, last_date date, last_close double",
}


def _derived_table(state_dir: str, name: str) -> MergedTable:
    keys = ["symbol"] if name == "latest_close" else SERIES

    def newest(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("batch"))
        return rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")

    return MergedTable(f"{state_dir}/{name}", _SCHEMAS[name], newest)


def latest_close_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current per-symbol latest close maintained by :func:`start_history_stream`."""
    return _derived_table(state_dir, "latest_close").current(spark).drop("bucket").where(F.col("close").isNotNull())


def model_params_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current per-series model maintained by :func:`start_history_stream`."""
    return _derived_table(state_dir, "model_params").current(spark).drop("bucket")


def apply_batch(
    lines: DataFrame,
    batch_id: int,
    state_dir: str,
    derived: Iterable[str] = DERIVED,
    compact_every: int = 20,
) -> None:
    """Apply one micro-batch of quote lines to the history and derived tables.

    Every ``compact_every`` batches the tables are compacted, so reads stay
    bounded as the stream runs for months.
    """
    spark = lines.sparkSession
    tables = [history_table(state_dir)]
    lines = lines.persist()
    try:
        apply_lines(lines, state_dir, batch_id)
        symbols = attach_series(lines.where(F.col("trade_date").isNotNull())).select("symbol").distinct()
        for name in derived:
            history = current_history(spark, state_dir, symbols)
            # A symbol left without any close gets an empty row, which
            # replaces the close an earlier batch may have given it.
            rows = model_params(history) if name == "model_params" else symbols.join(symbol_last_close(history), "symbol", "left")
            tables.append(_derived_table(state_dir, name))
            tables[-1].add(rows, batch_id)
    finally:
        lines.unpersist()
    if compact_every and batch_id and batch_id % compact_every == 0:
        for table in tables:
            table.compact(spark)


def start_history_stream(
    lines_stream: DataFrame,
    state_dir: str,
    derived: Iterable[str] = DERIVED,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start maintaining the history (and ``derived`` tables) from a stream.

    ``lines_stream`` is a streaming DataFrame of quote lines, typically
    ``spark.readStream.schema(...).parquet(landing_folder)``, where each
    load lands whole.  With ``available_now`` the query processes what has
    landed and stops; otherwise it runs every ``processing_time``.
    """
    derived = tuple(derived)
    writer = lines_stream.writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(df, batch_id, state_dir, derived, compact_every)
    ).option("checkpointLocation", f"{state_dir}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
