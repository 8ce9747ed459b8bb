"""Price-scenario analytics and momentum backtesting on Spark DataFrames.

The package turns landed daily price files into clean per-series histories,
fits a log-normal return model to each series, simulates repeatable Monte
Carlo price paths, summarises them into worst / average / best outlooks and
replays a momentum trading rule into trade ledgers and profit-and-loss tables.

Every operator is a plain function from DataFrames to DataFrames, so plans
stay lazy and Catalyst sees the whole query.
"""

__version__ = "0.1.0"
