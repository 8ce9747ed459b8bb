"""Per-day matrix views of scenario tables: arrays in path order, wide columns.

Scenario tables stay long (one row per path and day).  These views give the
classic per-day matrix layout on request; each group holds the ``N`` paths
of one day, so its size is set by the job's arguments, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepaths.operators.scenarios import LEG_KEYS


def paths_to_arrays(
    df: DataFrame,
    value: str = "price",
    keys: Sequence[str] = LEG_KEYS,
    name: str | None = None,
) -> DataFrame:
    """One row per leg and day holding ``value`` of all paths in path order."""
    ordered = F.array_sort(F.collect_list(F.struct("path_id", F.col(value).alias("v"))))
    head = list(dict.fromkeys([*keys, "symbol"]))
    arrays = df.groupBy(*head, "day").agg(ordered.alias("_cells"))
    return arrays.select(
        *head,
        "day",
        F.transform("_cells", lambda c: c["v"]).alias(name or f"{value}s"),
    )


def paths_to_wide(arrays: DataFrame, n_paths: int, col: str = "prices", keys: Sequence[str] = LEG_KEYS) -> DataFrame:
    """Spread an array column into ``c_1 .. c_N`` in one projection."""
    cells = [F.get(F.col(col), i).alias(f"c_{i + 1}") for i in range(n_paths)]
    return arrays.select(*dict.fromkeys([*keys, "symbol"]), "day", *cells)
