"""Simulation jobs: validate the job list, simulate, summarise and backtest.

All jobs of the list run together in one distributed plan: ``job_id`` leads
every key, so a batch of thousands of parameter sets is one set of
shuffles, not thousands of small Spark jobs.  Each function takes a session
and the warehouse folder (``sim_jobs``, ``quote_lines``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepaths.operators import backtest as bt
from pricepaths.operators import history as hist
from pricepaths.operators import jobs as jb
from pricepaths.operators import reshape as rs
from pricepaths.operators import returns as ret
from pricepaths.operators import scenarios as sc
from pricepaths.operators import summary as sm
from pricepaths.operators.replay import replay_legs
from pricepaths.plans.workspace import materialise, new_run_dir
from pricepaths.sinks.results import write_results
from pricepaths.sources.tables import read_table

LEG = ["job_id", "position"]


@dataclass
class JobPlan:
    """The lazy tables every simulation job starts from.

    ``history`` is None for plans made over an already fitted model.
    """

    history: DataFrame | None
    jobs: DataFrame
    legs: DataFrame
    checked: DataFrame
    valid_legs: DataFrame


def plan_jobs(quote_lines: DataFrame, sim_jobs: DataFrame) -> JobPlan:
    """Parse and validate ``sim_jobs`` against the histories they name.

    Only series that some job names are built: the landing lines are
    semi-joined to the jobs' ``(folder, symbol)`` pairs before the history
    shuffle.
    """
    jobs = jb.parse_jobs(sim_jobs)
    wanted = jobs.select("folder", F.explode("symbol_list").alias("symbol"))
    history = hist.load_price_history(quote_lines, series=wanted)
    params = ret.model_params(history)
    legs = jb.job_legs(jobs, params)
    checked = jb.validate_jobs(jobs, legs)
    return JobPlan(history, jobs, legs, checked, jb.valid_legs(jobs, legs))


def _plan(spark: SparkSession, tables: str) -> JobPlan:
    """The job plan of a warehouse folder."""
    return plan_jobs(read_table(spark, tables, "quote_lines"), read_table(spark, tables, "sim_jobs"))


def written_legs(spark: SparkSession, tables: str) -> DataFrame:
    """The valid legs of a warehouse folder as a small table, so that simulations can size their grid first."""
    return materialise(_plan(spark, tables).valid_legs, f"{new_run_dir(spark, 'legs')}/legs")


def plan_on_written_history(spark: SparkSession, tables: str) -> JobPlan:
    """The job plan of a warehouse folder, with the jobs' own history and legs written once.

    For jobs that need the model and the actual closes: both are then read
    from a small table, and the landing lines are scanned a single time.
    """
    run = new_run_dir(spark, "job_history")
    p = _plan(spark, tables)
    history = materialise(p.history, f"{run}/history")
    on_model = plan_jobs_on_model(read_table(spark, tables, "sim_jobs"), ret.model_params(history))
    on_model.valid_legs = materialise(on_model.valid_legs, f"{run}/legs")
    on_model.history = history
    return on_model


def simulate(legs: DataFrame, quantile=None) -> DataFrame:
    """All ``N`` paths of every leg: draws, factors and prices."""
    draws = sc.scenario_draws(legs)
    factors = sc.growth_factors(draws) if quantile is None else sc.growth_factors(draws, quantile)
    return sc.price_paths(factors)


def simulate_picked(legs: DataFrame) -> DataFrame:
    """Only the picked path of every leg; equal to selecting it from all paths."""
    return sc.price_paths(
        sc.growth_factors(sc.scenario_draws(sc.pick_paths(legs), path_col="picked_path"))
    )


def outlook_of(legs: DataFrame) -> DataFrame:
    """Worst / average / best case per leg from all of its simulated paths."""
    carried = ["days", "paths", "last_close"]
    return sm.scenario_outlook(sm.path_summary(simulate(legs), carry=carried))


def signals_of(legs: DataFrame) -> DataFrame:
    """Picked paths of ``legs`` with changes, momentum signal and outlook."""
    changes = bt.path_changes(simulate_picked(legs))
    return bt.trade_outlook(bt.momentum_signal(changes))


# -- validation and legs ------------------------------------------------------


def validate_jobs(spark: SparkSession, tables: str) -> DataFrame:
    """Every job's normalised folder, symbol count and first failing reason."""
    return _plan(spark, tables).checked.select("job_id", "folder", "n_symbols", "valid", "reason")


def job_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Every job's ordered legs and whether each has history in the job's folder."""
    return _plan(spark, tables).legs.select("job_id", "position", "symbol", "in_folder", "n_returns")


def select_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """The history rows of every leg of every valid job."""
    p = _plan(spark, tables)
    return jb.select_symbols(p.valid_legs, p.history)


def job_model_params(spark: SparkSession, tables: str) -> DataFrame:
    """The fitted model of the series behind every leg of every valid job."""
    return _plan(spark, tables).valid_legs.select(
        *LEG, "symbol", "n_returns", "mean", "variance", "stddev", "drift", "last_close"
    )


# -- scenarios ----------------------------------------------------------------


def scenario_draws(spark: SparkSession, tables: str) -> DataFrame:
    """The uniform draw behind every simulated day of every path of every valid leg."""
    draws = sc.scenario_draws(written_legs(spark, tables))
    return draws.select(*LEG, "symbol", "path_id", "day", "u")


def growth_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Each draw turned into a daily growth factor of the leg's log-normal model."""
    draws = sc.scenario_draws(written_legs(spark, tables))
    return sc.growth_factors(draws).select(*LEG, "symbol", "path_id", "day", "u", "factor")


def growth_factors_custom(spark: SparkSession, tables: str) -> DataFrame:
    """Growth factors with heavier-tailed (unit-variance Laplace) shocks."""
    draws = sc.scenario_draws(written_legs(spark, tables))
    factors = sc.growth_factors(draws, quantile=sc.laplace_quantile)
    return factors.select(*LEG, "symbol", "path_id", "day", "u", "factor")


def price_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Growth factors compounded into price paths that start at the latest close."""
    paths = simulate(written_legs(spark, tables))
    return paths.select(*LEG, "symbol", "path_id", "day", "factor", "price")


def factor_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """Each simulated day's growth factors of all paths as one array in path order."""
    factors = sc.growth_factors(sc.scenario_draws(written_legs(spark, tables)))
    return rs.paths_to_arrays(factors, "factor", name="factors")


def paths_to_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """Each simulated day's prices of all paths as one array in path order."""
    return rs.paths_to_arrays(simulate(written_legs(spark, tables)), "price", name="prices")


def paths_to_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Prices in columns ``c_1 .. c_10`` for the jobs with ten paths."""
    legs = written_legs(spark, tables).where(F.col("paths") == 10)
    return rs.paths_to_wide(rs.paths_to_arrays(simulate(legs), "price", name="prices"), 10)


def path_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per path: count, mean, deviation, extremes and percentiles of its prices."""
    return sm.path_summary(simulate(written_legs(spark, tables)))


def path_fan(spark: SparkSession, tables: str) -> DataFrame:
    """Per leg and day, the spread of simulated prices across all paths."""
    return sm.path_fan(simulate(written_legs(spark, tables)))


def path_drawdown(spark: SparkSession, tables: str) -> DataFrame:
    """Per simulated path, its worst peak-to-trough fall and when it bottoms."""
    return sm.path_drawdown(simulate(written_legs(spark, tables)))


def scenario_outlook(spark: SparkSession, tables: str) -> DataFrame:
    """Worst / average / best case per leg, written as the outlook table."""
    outlook = outlook_of(written_legs(spark, tables))
    run = new_run_dir(spark, "outlook")
    write_results(outlook, f"{run}/outlook")
    return spark.read.parquet(f"{run}/outlook")


# -- picked paths and signals -----------------------------------------------


def sample_paths(spark: SparkSession, tables: str) -> DataFrame:
    """The one picked path of every leg, the track the strategy trades."""
    picked = simulate_picked(written_legs(spark, tables))
    return picked.select(*LEG, "symbol", "day", "path_id", "price")


def path_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Change and fractional change along each picked path, 0 on day 1."""
    changes = bt.path_changes(simulate_picked(written_legs(spark, tables)))
    return changes.select(*LEG, "symbol", "day", "price", "change", "pct_change")


def momentum_signal(spark: SparkSession, tables: str) -> DataFrame:
    """The momentum signal recurrence along each picked path."""
    changes = bt.path_changes(simulate_picked(written_legs(spark, tables)))
    return bt.momentum_signal(changes).select(*LEG, "symbol", "day", "price", "pct_change", "signal")


def momentum_signal_mean(spark: SparkSession, tables: str) -> DataFrame:
    """The running-mean variant of the momentum signal."""
    changes = bt.path_changes(simulate_picked(written_legs(spark, tables)))
    signals = bt.momentum_signal(changes, mode="mean")
    return signals.select(*LEG, "symbol", "day", "price", "pct_change", "signal")


def trade_outlook(spark: SparkSession, tables: str) -> DataFrame:
    """BUY or SELL for every observation from the sign of its signal."""
    return signals_of(written_legs(spark, tables)).select(
        *LEG, "symbol", "day", "signal", "outlook"
    )


def trade_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """The order in which each job spends its shared cash: by day, then position."""
    return bt.trade_sequence(_plan(spark, tables).valid_legs)


# -- ledger -------------------------------------------------------------------


def _ledger(spark: SparkSession, tables: str) -> DataFrame:
    return bt.backtest_ledger(signals_of(written_legs(spark, tables)))


def backtest_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The simulated trade ledger of every valid job, written as a table."""
    run = new_run_dir(spark, "ledger")
    write_results(_ledger(spark, tables), f"{run}/ledger")
    return spark.read.parquet(f"{run}/ledger")


_BUY_SELL = ["job_id", "seq", "day", "position", "symbol", "price", "signal", "quantity", "market_cost", "cash"]


def ledger_buys(spark: SparkSession, tables: str) -> DataFrame:
    """The purchase decisions of the ledger, zero-share buys included."""
    return bt.ledger_buys(_ledger(spark, tables)).select(*_BUY_SELL, "insufficient_funds")


def ledger_sells(spark: SparkSession, tables: str) -> DataFrame:
    """The ordinary sales of the ledger (not the final liquidation)."""
    return bt.ledger_sells(_ledger(spark, tables)).select(*_BUY_SELL)


def holdings(spark: SparkSession, tables: str) -> DataFrame:
    """Shares of the symbol held after every ledger row."""
    return bt.holdings(_ledger(spark, tables)).select("job_id", "seq", "symbol", "quantity", "held")


def final_liquidation(spark: SparkSession, tables: str) -> DataFrame:
    """The closing sales that turn every holding into cash after the last day."""
    return bt.final_liquidation(_ledger(spark, tables)).select(
        "job_id", "seq", "day", "position", "symbol", "price", "quantity", "market_cost", "cash"
    )


def _job_funds(p: JobPlan) -> DataFrame:
    # From the job list itself: P&L joins it to ledgers, which hold valid
    # jobs only, so no second validation branch enters the plan.
    return p.jobs.select("job_id", "funds")


def portfolio_pnl(spark: SparkSession, tables: str) -> DataFrame:
    """Profit or loss of every valid job, written as one row per job."""
    p = _plan(spark, tables)
    pnl = bt.portfolio_pnl(bt.backtest_ledger(signals_of(p.valid_legs)), _job_funds(p))
    run = new_run_dir(spark, "pnl")
    write_results(pnl, f"{run}/pnl")
    return spark.read.parquet(f"{run}/pnl")


def ledger_first_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The first 252 rows per symbol of each ledger, as a report shows them."""
    return bt.ledger_first_rows(_ledger(spark, tables))


# -- replay on actual history ----------------------------------------------------


def _history_signals(p: JobPlan) -> DataFrame:
    return bt.momentum_signal(bt.path_changes(replay_legs(p.valid_legs, p.history)))


def history_momentum_signal(spark: SparkSession, tables: str) -> DataFrame:
    """The momentum signal replayed on each job's actual last T closes."""
    return _history_signals(plan_on_written_history(spark, tables)).select(
        *LEG, "symbol", "day", "trade_date", "price", "pct_change", "signal"
    )


def _history_ledger(p: JobPlan) -> DataFrame:
    return bt.backtest_ledger(_history_signals(p), extra=["trade_date"])


def history_backtest_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The trade ledger of the rule replayed on each job's actual last T closes."""
    return _history_ledger(plan_on_written_history(spark, tables))


def history_backtest_pnl(spark: SparkSession, tables: str) -> DataFrame:
    """Profit or loss of the rule replayed on each job's actual last T closes."""
    p = plan_on_written_history(spark, tables)
    return bt.portfolio_pnl(_history_ledger(p), _job_funds(p))


# -- many jobs ------------------------------------------------------------------


def trial_pnl_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Spread of P&L over repeated trials of equal job arguments."""
    p = _plan(spark, tables)
    pnl = bt.portfolio_pnl(bt.backtest_ledger(signals_of(p.valid_legs)), _job_funds(p))
    # Arguments from the parsed job list; the P&L holds valid jobs only.
    args = p.jobs.select(
        "job_id",
        "folder",
        F.array_join("symbol_list", ",").alias("symbols"),
        "days",
        "iterations",
        "funds",
    )
    keys = ["folder", "symbols", "days", "iterations", "funds"]
    return (
        args.join(pnl.select("job_id", "pnl_pct"), "job_id")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_trials"),
            F.min("pnl_pct").alias("min_pnl_pct"),
            F.avg("pnl_pct").alias("mean_pnl_pct"),
            F.max("pnl_pct").alias("max_pnl_pct"),
        )
        .where(F.col("n_trials") >= 2)
    )


def run_jobs(quote_lines: DataFrame, sim_jobs: DataFrame, run_dir: str) -> DataFrame:
    """The whole simulation chain for every valid job of ``sim_jobs``.

    Builds the history and model of the series the jobs name, then runs
    :func:`run_jobs_on_model`.  Returns the P&L read back.
    """
    return run_jobs_on_model(plan_jobs(quote_lines, sim_jobs), run_dir)


def run_jobs_on_model(p: JobPlan, run_dir: str) -> DataFrame:
    """Validation, paths, outlook, ledger and P&L of the jobs of a plan.

    Writes, below ``run_dir``: ``legs`` (every leg with its series model),
    ``validation`` (every job with its reason), ``outlook`` (per leg),
    ``ledger`` and ``pnl`` (per job), and returns the P&L read back.  The
    legs are written first: history and model fit run once, and a lost
    executor recomputes the path stages from that table, not from the
    landing files.
    """
    spark = p.jobs.sparkSession
    legs_all = materialise(p.legs, f"{run_dir}/legs")
    checked = materialise(jb.validate_jobs(p.jobs, legs_all), f"{run_dir}/validation")
    legs = jb.valid_legs(p.jobs, legs_all)
    outlook = outlook_of(legs)
    write_results(outlook, f"{run_dir}/outlook")
    write_results(bt.backtest_ledger(signals_of(legs)), f"{run_dir}/ledger")
    ledger = spark.read.parquet(f"{run_dir}/ledger")
    funds = checked.where("valid").select("job_id", "funds")
    write_results(bt.portfolio_pnl(ledger, funds), f"{run_dir}/pnl")
    return spark.read.parquet(f"{run_dir}/pnl")


def plan_jobs_on_model(sim_jobs: DataFrame, params: DataFrame) -> JobPlan:
    """A job plan over an already fitted model table (one row per series)."""
    jobs = jb.parse_jobs(sim_jobs)
    legs = jb.job_legs(jobs, params)
    checked = jb.validate_jobs(jobs, legs)
    return JobPlan(None, jobs, legs, checked, jb.valid_legs(jobs, legs))


def forecast_and_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """History to outlook, ledger and P&L for every valid job."""
    return run_jobs(
        read_table(spark, tables, "quote_lines"),
        read_table(spark, tables, "sim_jobs"),
        new_run_dir(spark, "forecast_and_backtest"),
    )


def write_results_job(spark: SparkSession, tables: str, buckets: int = 16) -> DataFrame:
    """Deliver history, outlook, ledger and P&L as Parquet and CSV folders.

    The ledger lies in ``buckets`` folders by a hash of the job, so a million
    jobs do not make a million files.  Returns one row per delivered table
    with its format, folder and rows.
    """
    run = new_run_dir(spark, "results")
    summary = []

    def deliver(name: str, df: DataFrame, fmt: str, parts: tuple[str, ...] = ()) -> DataFrame:
        path = write_results(df, f"{run}/{name}", format=fmt, partition_by=parts)
        written = spark.read.schema(df.schema).option("header", True).format(fmt).load(path)
        summary.append(
            written.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table"), F.lit(fmt).alias("format"), F.lit(path).alias("path"), "n_rows"
            )
        )
        return written

    layout = _plan(spark, tables).history.hint("rebalance", "symbol").sortWithinPartitions("symbol", "folder", "trade_date")
    history = deliver("history", layout, "parquet", ("symbol",))
    # The model is fitted to the delivered history, so the landing lines are sorted a single time.
    on_history = plan_jobs_on_model(read_table(spark, tables, "sim_jobs"), ret.model_params(history))
    legs = materialise(on_history.valid_legs, f"{run}/legs")
    deliver("outlook", outlook_of(legs), "csv")
    ledger = bt.backtest_ledger(signals_of(legs)).withColumn(
        "job_bucket", F.pmod(F.xxhash64("job_id"), F.lit(buckets)).cast("int")
    )
    ledger = ledger.hint("rebalance", "job_bucket").sortWithinPartitions("job_bucket", "job_id", "seq")
    ledger = deliver("ledger", ledger, "parquet", ("job_bucket",))
    deliver("pnl", bt.portfolio_pnl(ledger, legs.select("job_id", "funds").distinct()), "csv")
    return reduce(DataFrame.unionByName, summary)


def batch_runs(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Run the batches of the job list; see :func:`run_batches`."""
    return run_batches(read_table(spark, tables, "quote_lines"), read_table(spark, tables, "sim_jobs"), state_dir)


def run_batches(quote_lines: DataFrame, sim_jobs: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Run batches of jobs in ordinal order; a failing job ends its batch.

    Statuses follow from validation: in each batch, jobs before the first
    invalid one are ``done``, that one is ``failed`` and later ones are
    ``not_run``.  Done jobs run together in one distributed plan; their
    outlook, ledger and P&L are kept in ``state_dir``, and a later call with
    the same ``state_dir`` only runs the done jobs that have no result yet.
    """
    spark = sim_jobs.sparkSession
    state_dir = state_dir or new_run_dir(spark, "batch_runs")
    p = plan_jobs(quote_lines, sim_jobs)
    run = f"{state_dir}/runs/run-{_token()}"
    legs_all = materialise(p.legs, f"{run}/legs")
    checked = materialise(jb.validate_jobs(p.jobs, legs_all), f"{run}/validation")
    # Each batch's first failing ordinal, as a partial aggregate: a batch
    # with most of the jobs still spreads over many tasks.
    stops = checked.groupBy("batch_name").agg(
        F.min(F.when(~F.col("valid"), F.col("ordinal"))).alias("_stop")
    )
    status = (
        checked.join(stops, "batch_name")
        .withColumn(
            "status",
            F.when(F.col("_stop").isNull() | (F.col("ordinal") < F.col("_stop")), F.lit("done"))
            .when(F.col("ordinal") == F.col("_stop"), F.lit("failed"))
            .otherwise(F.lit("not_run")),
        )
        .select(
            "job_id",
            "batch_name",
            "ordinal",
            "status",
            F.when(F.col("status") == "failed", F.col("reason")).alias("reason"),
        )
    )
    status = materialise(status, f"{run}/status")
    finished = _finished_results(spark, state_dir)
    todo = status.where("status = 'done'").select("job_id")
    if finished is not None:
        todo = todo.join(finished.select("job_id"), "job_id", "left_anti")
    todo = materialise(todo, f"{run}/todo")
    if not todo.isEmpty():
        legs = jb.valid_legs(p.jobs.join(todo, "job_id", "left_semi"), legs_all)
        write_results(outlook_of(legs), f"{run}/outlook")
        write_results(bt.backtest_ledger(signals_of(legs)), f"{run}/ledger")
        ledger = spark.read.parquet(f"{run}/ledger")
        funds = checked.join(todo, "job_id", "left_semi").select("job_id", "funds")
        write_results(bt.portfolio_pnl(ledger, funds), f"{run}/pnl")
    results = _finished_results(spark, state_dir)
    if results is None:
        results = spark.createDataFrame([], "job_id bigint, final_cash double, pnl_pct double")
    return status.join(results, "job_id", "left").select(
        "job_id", "batch_name", "ordinal", "status", "reason", "final_cash", "pnl_pct"
    )


def _token() -> str:
    import uuid

    return uuid.uuid4().hex[:12]


def _finished_results(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """P&L rows of every finished job in ``state_dir``, one per job."""
    try:
        pnl = spark.read.parquet(f"{state_dir}/runs/*/pnl")
    except AnalysisException:
        return None
    # A job's results are a pure function of its arguments, so copies left
    # by an interrupted run are equal; keep one.
    return pnl.groupBy("job_id").agg(
        F.min("final_cash").alias("final_cash"), F.min("pnl_pct").alias("pnl_pct")
    )
