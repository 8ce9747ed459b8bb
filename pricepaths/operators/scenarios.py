"""Monte Carlo scenario tables: uniform draws, growth factors, price paths.

The model is a log-normal random walk fitted per series: a day's growth
factor is ``exp(drift + stddev * z)`` with ``z`` standard normal, day 1 is
the latest close and each later day compounds one factor, so ``T`` days hold
``T - 1`` steps.

Layout for scale.  Legs are few and paths are many, so the grid is built in
three steps: legs are split into blocks of a bounded number of paths, the
blocks are dealt out and expanded to paths, and the paths are hash-partitioned
on their key and expanded to days.  No task ever unfolds a whole leg, and the
number of partitions follows the number of rows.  The running product that
compounds a path is a window on the path key, so it runs without another
shuffle, and the work spreads over paths even when a job has a single symbol.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepaths.functions.draws import hash_uniform
from pricepaths.functions.normal import with_normal_quantile

LEG_KEYS = ("job_id", "position")


#: Paths that one task unfolds from a leg at a time.
BLOCK_PATHS = 10_000
#: Rows of a grid partition, some 200 MB with their leg's columns.
PARTITION_ROWS = 2_000_000


def grid_partitions(legs: DataFrame, paths: Column | str = "paths") -> int:
    """Partitions for the ``paths x days`` rows of all ``legs``, at least one for every task slot."""
    rows = legs.agg(F.sum(F.col("days").cast("double") * (F.col(paths) if isinstance(paths, str) else paths))).first()[0]
    least = int(legs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil((rows or 0) / PARTITION_ROWS))


def scenario_draws(
    legs: DataFrame,
    keys: Sequence[str] = LEG_KEYS,
    path_col: str | None = None,
) -> DataFrame:
    """Expand legs to ``paths x days`` rows, each with a uniform draw ``u``.

    ``legs`` carries ``keys``, ``symbol``, ``days``, ``paths`` and
    ``seed_tag``.  ``u`` is a hash of ``(seed_tag, symbol, path_id, day)``:
    the same for every re-run and partitioning, equal for jobs with equal
    arguments and seed, independent otherwise.  With ``path_col`` only that
    one path of each leg is generated (its draws are the same as in the full
    grid), which is all a backtest of one picked path needs.

    The size of the grid is added up first, so ``legs`` should be a table that
    is cheap to read twice.
    """
    if path_col is None:
        partitions = grid_partitions(legs)
        last = F.least(F.col("_first") + (BLOCK_PATHS - 1), F.col("paths"))
        firsts = F.when(F.col("paths") >= 1, F.sequence(F.lit(1), F.col("paths"), F.lit(BLOCK_PATHS)))
        blocks = legs.withColumn("_first", F.explode(firsts))
        blocks = blocks.repartition(partitions, *keys, "_first")
        per_path = blocks.withColumn("path_id", F.explode(F.sequence(F.col("_first"), last))).drop("_first")
    else:
        partitions = grid_partitions(legs, F.lit(1))
        per_path = legs.withColumn("path_id", F.col(path_col).cast("int"))
    per_path = per_path.repartition(partitions, *keys, "path_id")
    grid = per_path.withColumn("day", F.explode(F.sequence(F.lit(1), F.col("days"))))
    return grid.withColumn("u", hash_uniform("seed_tag", "symbol", "path_id", "day"))


def growth_factors(
    draws: DataFrame,
    quantile: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``factor = exp(drift + stddev * quantile(u))`` on every draw.

    ``quantile`` maps a uniform Column to a shock Column: by default the
    native standard normal quantile; any Column function, or a caller's
    ``pandas_udf``, gives shocks from another distribution.
    """
    if quantile is None:
        shocked = with_normal_quantile(draws, "u", "_shock")
    else:
        shocked = draws.withColumn("_shock", quantile(F.col("u")))
    factor = F.exp(F.col("drift") + F.col("stddev") * F.col("_shock"))
    return shocked.withColumn("factor", factor).drop("_shock")


def price_paths(factors: DataFrame, keys: Sequence[str] = LEG_KEYS) -> DataFrame:
    """Compound factors into prices: day 1 = last_close, then times each factor.

    The day-1 factor is reported but never used.  The running product runs
    in day order, so the multiplication order is that of a loop over days.
    """
    path = (
        Window.partitionBy(*keys, "path_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    step = F.when(F.col("day") == 1, F.col("last_close")).otherwise(F.col("factor"))
    return factors.withColumn("price", F.product(step).over(path))


def pick_paths(legs: DataFrame) -> DataFrame:
    """Pick one path uniformly from ``1..paths`` for every leg.

    The pick is a hash of ``(seed_tag, 'pick', symbol)``, so re-runs pick the
    same path and jobs with equal arguments and seed pick equal paths.
    """
    u = hash_uniform("seed_tag", F.lit("pick"), "symbol")
    pick = F.least(F.floor(u * F.col("paths")).cast("int") + 1, F.col("paths"))
    return legs.withColumn("picked_path", pick)


def sample_paths(paths: DataFrame, legs: DataFrame, keys: Sequence[str] = LEG_KEYS) -> DataFrame:
    """The picked path of every leg, selected from an existing paths table.

    Equal to generating only the picked paths, because draws are hashed from
    their keys; use it when the full paths table is already materialised.
    """
    picks = pick_paths(legs).select(*keys, F.col("picked_path").alias("path_id"))
    return paths.join(picks, [*keys, "path_id"], "left_semi")


def laplace_quantile(u: Column) -> Column:
    """Quantile of the Laplace distribution scaled to unit variance.

    An example of a heavier-tailed shock for :func:`growth_factors`.
    """
    centred = u - F.lit(0.5)
    scale = F.lit(1.0 / 2**0.5)
    return -F.signum(centred) * scale * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(centred))
