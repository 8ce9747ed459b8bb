"""The named jobs of the library and a command-line runner for them.

``python -m pricepaths JOB TABLES OUTPUT [--format parquet|csv]`` runs one
job over the warehouse folder ``TABLES`` and writes its result to
``OUTPUT``; with ``spark-submit`` the same module is the application.

``python -m pricepaths simulate_folder FOLDER OUTPUT --symbols A,B --days 20
--iterations 10 --funds 10000`` runs one simulation from a folder of
``daily_<SYMBOL>.csv`` files instead, and ``python -m pricepaths run_configs
FOLDER OUTPUT`` runs the jobs listed in the ``*.conf`` files of a folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricepaths.plans import configs, files, landing, risk, simulation, standin, streaming
from pricepaths.sinks.results import write_results
from pricepaths.sources.configs import read_config_files
from pricepaths.sources.landing import read_daily_files

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "read_prices": landing.read_prices,
    "load_price_history": landing.load_price_history,
    "quarantine_quote_lines": landing.quarantine_quote_lines,
    "history_quality": landing.history_quality,
    "load_revisions": landing.load_revisions,
    "cross_folder_conflicts": landing.cross_folder_conflicts,
    "symbol_coverage": landing.symbol_coverage,
    "symbol_last_close": landing.symbol_last_close,
    "close_series": landing.close_series,
    "daily_change": landing.daily_change,
    "daily_pct_change": landing.daily_pct_change,
    "log_returns": landing.log_returns,
    "daily_returns": landing.daily_returns,
    "daily_returns_float": landing.daily_returns_float,
    "first_rows": landing.first_rows,
    "return_stats": landing.return_stats,
    "drift": landing.drift,
    "last_close": landing.last_close,
    "symbol_model_params": landing.symbol_model_params,
    "validate_jobs": simulation.validate_jobs,
    "job_legs": simulation.job_legs,
    "select_symbols": simulation.select_symbols,
    "job_model_params": simulation.job_model_params,
    "scenario_draws": simulation.scenario_draws,
    "growth_factors": simulation.growth_factors,
    "growth_factors_custom": simulation.growth_factors_custom,
    "price_paths": simulation.price_paths,
    "factor_arrays": simulation.factor_arrays,
    "paths_to_arrays": simulation.paths_to_arrays,
    "paths_to_wide": simulation.paths_to_wide,
    "path_summary": simulation.path_summary,
    "path_fan": simulation.path_fan,
    "path_drawdown": simulation.path_drawdown,
    "scenario_outlook": simulation.scenario_outlook,
    "sample_paths": simulation.sample_paths,
    "path_changes": simulation.path_changes,
    "momentum_signal": simulation.momentum_signal,
    "momentum_signal_mean": simulation.momentum_signal_mean,
    "trade_outlook": simulation.trade_outlook,
    "trade_sequence": simulation.trade_sequence,
    "backtest_ledger": simulation.backtest_ledger,
    "ledger_buys": simulation.ledger_buys,
    "ledger_sells": simulation.ledger_sells,
    "holdings": simulation.holdings,
    "final_liquidation": simulation.final_liquidation,
    "portfolio_pnl": simulation.portfolio_pnl,
    "ledger_first_rows": simulation.ledger_first_rows,
    "history_momentum_signal": simulation.history_momentum_signal,
    "history_backtest_ledger": simulation.history_backtest_ledger,
    "history_backtest_pnl": simulation.history_backtest_pnl,
    "trial_pnl_spread": simulation.trial_pnl_spread,
    "forecast_and_backtest": simulation.forecast_and_backtest,
    "write_results": simulation.write_results_job,
    "batch_runs": simulation.batch_runs,
    "upsert_price_history": streaming.upsert_price_history,
    "stream_price_history": streaming.stream_price_history,
    "stream_latest_close": streaming.stream_latest_close,
    "stream_return_stats": streaming.stream_return_stats,
    "stream_job_results": streaming.stream_job_results,
    "read_daily_files": files.read_daily_files,
    "simulate_daily_files": files.simulate_daily_files,
    "compact_history_log": streaming.compact_history_log,
    "portfolio_loss_risk": risk.portfolio_loss_risk,
    "history_loss_risk": risk.history_loss_risk,
    "strategy_vs_holding": risk.strategy_vs_holding,
    "forecast_calibration": risk.forecast_calibration,
    "sector_performance": risk.sector_performance,
    "standin_prices": standin.standin_prices,
    "standin_model_params": standin.standin_model_params,
    "standin_scenario_outlook": standin.standin_scenario_outlook,
    "standin_history_backtest_pnl": standin.standin_history_backtest_pnl,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricepaths", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, "simulate_folder", "run_configs"]))
    parser.add_argument("tables", help="folder holding the warehouse Parquet tables, the daily files to simulate, or the config files to run")
    parser.add_argument("output", help="folder to write the job's result to")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run = parser.add_argument_group("simulate_folder")
    run.add_argument("--symbols", help="comma-separated tickers; all of the folder by default")
    run.add_argument("--days", type=int, default=20)
    run.add_argument("--iterations", type=int, default=10)
    run.add_argument("--funds", type=float, default=10_000.0)
    run.add_argument("--seed", type=int, default=0)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pricepaths-{args.job}").getOrCreate()
    if args.job == "simulate_folder":
        symbols = args.symbols.split(",") if args.symbols else None
        lines = read_daily_files(spark, args.tables.rstrip("/") + "/", symbols=symbols)
        result = files.simulate_folders(lines, args.symbols, args.days, args.iterations, args.funds, args.seed)
    elif args.job == "run_configs":
        jobs = read_config_files(spark, args.tables)
        result = configs.run_configs(jobs, configs.config_quote_lines(jobs))
    else:
        result = JOBS[args.job](spark, args.tables)
    write_results(result, args.output, format=args.format)
