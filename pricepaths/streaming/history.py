"""The price history maintained incrementally as file loads keep landing.

Every applied batch of loads adds its winning line per ``(folder, symbol,
trade_date)`` to a merged table (see :mod:`pricepaths.streaming.merged`).
"Latest load wins, then lowest line" is a maximum, so the history does not
depend on arrival order, and a load applied twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepaths.operators.history import HISTORY_COLUMNS, latest_lines, with_series
from pricepaths.plans.workspace import materialise
from pricepaths.streaming.merged import MergedTable, stored

LOAD = ["source_path", "loaded_at"]

_LINE_SCHEMA = (
    "folder string, symbol string, trade_date date, open double, high double, low double, close double, "
    "volume long, loaded_at timestamp, line_no int, source_path string"
)


def history_table(state_dir: str) -> MergedTable:
    """The stored history below ``state_dir``."""
    return MergedTable(f"{state_dir}/history", _LINE_SCHEMA, latest_lines)


def apply_lines(lines: DataFrame, state_dir: str, batch: int) -> None:
    """Apply raw quote lines as batch ``batch``; doing it again changes nothing."""
    dated = with_series(lines.where(F.col("trade_date").isNotNull()))
    history_table(state_dir).add(latest_lines(dated), batch)


def current_history(spark: SparkSession, state_dir: str, symbols: DataFrame | None = None) -> DataFrame:
    """The history as of everything applied so far; of some ``symbols`` only if given."""
    return history_table(state_dir).current(spark, symbols).select(*HISTORY_COLUMNS)


def upsert_loads(spark: SparkSession, quote_lines: DataFrame, state_dir: str, commits: int = 4) -> DataFrame:
    """Merge every load not yet applied into the history kept in ``state_dir``.

    A load is all lines of one ``(source_path, loaded_at)``.  Pending loads
    are applied in ``loaded_at`` order, in about ``commits`` commits of
    similar size.  Each is written first and its loads are recorded as applied
    after that, so a stopped run resumes from the first load that was not
    recorded.  Returns the resulting history.
    """
    if commits < 1:
        raise ValueError("commits must be at least 1")
    applied_dir = f"{state_dir}/applied_loads"
    applied = stored(spark, applied_dir, "source_path string, loaded_at timestamp, batch long")
    last = applied.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    pending = quote_lines.select(*LOAD).distinct().join(applied, LOAD, "left_anti")
    pending = materialise(pending.withColumn("at", F.unix_micros("loaded_at")), f"{state_dir}/pending/{uuid.uuid4().hex}")
    cuts = pending.agg(F.percentile_approx("at", [i / commits for i in range(1, commits + 1)], 10000)).first()[0]
    low = None
    for batch, high in enumerate(sorted(set(cuts or [])), last + 1):
        loads = pending.where(F.col("at") <= high) if low is None else pending.where(F.col("at").between(low + 1, high))
        loads = loads.select(*LOAD)
        apply_lines(quote_lines.join(loads, LOAD, "left_semi"), state_dir, batch)
        loads.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(applied_dir)
        low = high
    history_table(state_dir).compact(spark)
    return current_history(spark, state_dir)
