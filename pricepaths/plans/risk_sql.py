"""DuckDB statements of the risk jobs, used as their tests."""

from pricepaths.plans.landing_sql import HISTORY
from pricepaths.plans.simulation_sql import DRAWS, JOBS

# The summary of a table "losses" (job_id, funds, loss, start).
_RANKED = r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY loss) AS rank,
    (count(*) OVER (PARTITION BY job_id) * 95 + 99) // 100 AS least
  FROM losses
)"""

HISTORY_LOSS_RISK_SQL = "WITH " + JOBS + r""",
priced AS (
  SELECT v.job_id, v.funds, v.days, v.n_symbols, v.symbol, h.trade_date, h.close
  FROM vlegs v JOIN history h ON h.folder = v.folder AND h.symbol = v.symbol
  WHERE h.close > 0e0 AND v.days > 1
),
common AS (
  SELECT job_id, trade_date,
    row_number() OVER (PARTITION BY job_id ORDER BY trade_date) AS place
  FROM priced GROUP BY job_id, trade_date, n_symbols HAVING count(*) = n_symbols
),
placed AS (SELECT p.*, c.place FROM priced p JOIN common c USING (job_id, trade_date)),
losses AS (
  SELECT a.job_id, a.funds, a.trade_date AS start, a.funds - a.funds * avg(b.close / a.close) AS loss
  FROM placed a JOIN placed b
    ON a.job_id = b.job_id AND a.symbol = b.symbol AND b.place = a.place + a.days - 1
  GROUP BY a.job_id, a.funds, a.trade_date
)""" + _RANKED + r"""
SELECT job_id, funds, count(*) AS windows, avg(loss) AS mean_loss,
  max(loss) FILTER (WHERE rank = least) AS loss_95,
  avg(loss) FILTER (WHERE rank >= least) AS tail_loss,
  max(loss) AS worst_loss, arg_max(start, loss) AS worst_start
FROM ranked GROUP BY job_id, funds"""

FORECAST_CALIBRATION_SQL = "WITH " + HISTORY + r""",
steps AS (
  SELECT folder, symbol, trade_date, close,
    ln(close / lag(close) OVER series) AS step, lead(close, 19) OVER series AS target
  FROM history WHERE close > 0e0
  WINDOW series AS (PARTITION BY folder, symbol ORDER BY trade_date)
),
fitted AS (
  SELECT *, count(step) OVER known AS n, avg(step) OVER known AS m, stddev_samp(step) OVER known AS s
  FROM steps
  WINDOW known AS (PARTITION BY folder, symbol ORDER BY trade_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ranges AS (
  SELECT folder, symbol, target,
    close * exp(19 * (m - 5e-1 * s * s) - 1.6448536269514722e0 * s * sqrt(19e0)) AS low,
    close * exp(19 * (m - 5e-1 * s * s) + 1.6448536269514722e0 * s * sqrt(19e0)) AS high
  FROM fitted WHERE n >= 252 AND target IS NOT NULL AND s > 0e0
)
SELECT folder, symbol, count(*) AS n_forecasts,
  count(*) FILTER (WHERE target < low) AS n_below, count(*) FILTER (WHERE target > high) AS n_above,
  count(*) FILTER (WHERE target < low OR target > high) / count(*) AS miss_share
FROM ranges GROUP BY folder, symbol"""

SECTOR_PERFORMANCE_SQL = "WITH " + HISTORY + r""",
closes AS (
  SELECT symbol, trade_date, close FROM history WHERE close > 0e0
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC, folder) = 1
),
gains AS (
  SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS gain
  FROM closes
),
daily AS (
  SELECT l.sector, g.trade_date, count(*) AS n_symbols, avg(g.gain) AS mean_return
  FROM gains g JOIN listings l USING (symbol)
  WHERE g.gain IS NOT NULL AND l.sector IS NOT NULL
  GROUP BY l.sector, g.trade_date
)
SELECT *, 100 * exp(sum(ln(1 + mean_return)) OVER (PARTITION BY sector ORDER BY trade_date)) AS index_level
FROM daily"""

PORTFOLIO_LOSS_RISK_SQL = "WITH " + DRAWS + r""",
losses AS (
  SELECT job_id, funds, path_id, funds - funds * avg(price / last_close) AS loss
  FROM paths WHERE day = days AND days > 1
  GROUP BY job_id, funds, path_id HAVING min(last_close) > 0e0
)""" + _RANKED + r"""
SELECT job_id, funds, CAST(count(*) AS INTEGER) AS paths, avg(loss) AS mean_loss,
  max(loss) FILTER (WHERE rank = least) AS loss_95,
  avg(loss) FILTER (WHERE rank >= least) AS tail_loss
FROM ranked GROUP BY job_id, funds"""
