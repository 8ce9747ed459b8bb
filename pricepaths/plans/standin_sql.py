"""DuckDB statements of the stand-in and history-replay jobs, used as their tests."""

from pricepaths.plans.simulation_sql import JOBS, _Z, _uniform

STANDIN_PRICES = r"""
standin_prices AS (
  SELECT
    'S' || CASE WHEN length(CAST(l_suppkey AS VARCHAR)) >= 4 THEN CAST(l_suppkey AS VARCHAR)
                ELSE lpad(CAST(l_suppkey AS VARCHAR), 4, '0') END AS symbol,
    CAST(l_shipdate AS DATE) AS trade_date,
    (CAST(max(px) AS DOUBLE) + CAST(min(px) AS DOUBLE)) / 2e0 AS open,
    CAST(max(px) AS DOUBLE) AS high,
    CAST(min(px) AS DOUBLE) AS low,
    CAST(sum(px) AS DOUBLE) / count(*) AS close,
    CAST(trunc(sum(l_quantity)) AS BIGINT) AS volume
  FROM (SELECT *, 100 - CAST(round(l_discount * 100e0) AS BIGINT) AS px FROM lineitem
        WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_discount IS NOT NULL)
  GROUP BY 1, 2
)"""

STANDIN_MODEL = STANDIN_PRICES + r""",
prev AS (
  SELECT symbol, trade_date, close,
    lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
  FROM standin_prices
),
daily_returns AS (
  SELECT *, CASE WHEN pct_change > -1e0 THEN ln(1e0 + pct_change) END AS log_return
  FROM (SELECT symbol, trade_date, close,
          CASE WHEN prev_close <> 0e0 THEN (close - prev_close) / prev_close END AS pct_change
        FROM prev)
),
model AS (
  SELECT symbol, count(log_return) AS n_returns, avg(log_return) AS mean,
    var_samp(log_return) AS variance, stddev_samp(log_return) AS stddev,
    avg(log_return) - 5e-1 * var_samp(log_return) AS drift,
    max(trade_date) FILTER (WHERE close IS NOT NULL) AS last_date,
    arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS last_close
  FROM daily_returns GROUP BY symbol
)"""

STANDIN_PRICES_SQL = "WITH " + STANDIN_PRICES + "\nSELECT * FROM standin_prices"

STANDIN_MODEL_PARAMS_SQL = "WITH " + STANDIN_MODEL + "\nSELECT * FROM model"

STANDIN_SCENARIO_OUTLOOK_SQL = "WITH " + STANDIN_MODEL + f""",
legs AS (SELECT *, 20 AS days, 10 AS paths, '42' AS seed_tag FROM model
         WHERE stddev IS NOT NULL AND last_close IS NOT NULL),
draws AS (
  SELECT *, {_uniform("concat_ws('|', seed_tag, symbol, path_id, day)")} AS u
  FROM (SELECT *, CAST(unnest(range(1, days + 1)) AS INTEGER) AS day
        FROM (SELECT *, CAST(unnest(range(1, paths + 1)) AS INTEGER) AS path_id FROM legs))
),
shocks AS (
  SELECT *, 0.180625e0 - (u - 5e-1) * (u - 5e-1) AS rc,
    sqrt(-ln(CASE WHEN u - 5e-1 <= 0e0 THEN u ELSE 1e0 - u END)) AS rt
  FROM draws
),
paths AS (
  SELECT *, product(CASE WHEN day = 1 THEN last_close ELSE exp(drift + stddev * ({_Z})) END) OVER (
    PARTITION BY symbol, path_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM shocks
),
per_path AS (
  SELECT symbol, path_id,
    list_sort(list(price))[CAST(floor((5 * count(*) + 99) / 100) AS BIGINT)] AS p05,
    list_sort(list(price))[CAST(floor((50 * count(*) + 99) / 100) AS BIGINT)] AS p50,
    list_sort(list(price))[CAST(floor((95 * count(*) + 99) / 100) AS BIGINT)] AS p95
  FROM paths GROUP BY symbol, path_id
),
per_leg AS (
  SELECT symbol, min(p05) AS worst_price, min(p50) AS average_price, max(p95) AS best_price
  FROM per_path GROUP BY symbol
)
SELECT l.symbol, l.days, l.paths, l.last_close AS start_price,
  p.worst_price, CASE WHEN l.last_close <> 0e0 THEN (p.worst_price - l.last_close) * 100e0 / l.last_close END AS worst_pct,
  p.average_price, CASE WHEN l.last_close <> 0e0 THEN (p.average_price - l.last_close) * 100e0 / l.last_close END AS average_pct,
  p.best_price, CASE WHEN l.last_close <> 0e0 THEN (p.best_price - l.last_close) * 100e0 / l.last_close END AS best_pct
FROM legs l JOIN per_leg p USING (symbol)"""

# The ledger walk over replayed closes, shared by the history backtests.
# Needs a CTE ``replay(pid, position, symbol, day, trade_date, price, days,
# n_symbols, funds)`` of complete portfolios.
_REPLAY_LEDGER = """,
changes AS (
  SELECT *, CASE WHEN prev <> 0e0 THEN (price - prev) / prev END AS pct_change
  FROM (SELECT *, coalesce(lag(price) OVER (PARTITION BY pid, position ORDER BY day), price) AS prev
        FROM replay)
),
sig(pid, position, day, signal) AS (
  SELECT pid, position, day, (0e0 + pct_change) / day FROM changes WHERE day = 1
  UNION ALL
  SELECT c.pid, c.position, c.day, (s.signal + c.pct_change) / c.day
  FROM sig s JOIN changes c ON c.pid = s.pid AND c.position = s.position AND c.day = s.day + 1
),
signals AS (
  SELECT c.*, s.signal, CASE WHEN s.signal >= 0e0 THEN 'BUY' ELSE 'SELL' END AS outlook
  FROM changes c JOIN sig s USING (pid, position, day)
),
steps AS (
  SELECT pid, CAST((day - 1) * n_symbols + position AS BIGINT) AS seq, day, position, symbol, trade_date,
    price, signal, outlook, false AS is_liquidation, funds, n_symbols
  FROM signals
  UNION ALL
  SELECT pid, CAST(days * n_symbols + position AS BIGINT), day, position, symbol, trade_date,
    price, signal, 'SELL', true, funds, n_symbols
  FROM signals WHERE day = days
),
walk(pid, seq, cash, held, quantity, insufficient) AS (
  SELECT pid, 0::BIGINT, funds, list_transform(range(n_symbols), lambda x: 0::BIGINT), 0::BIGINT, false
  FROM (SELECT DISTINCT pid, funds, n_symbols FROM steps)
  UNION ALL
  SELECT pid, seq, cash - q * price, list_transform(held, lambda h, i: CASE WHEN i = position THEN h + q ELSE h END),
    q, insufficient
  FROM (
    SELECT s.pid, s.seq, s.position, s.price, w.cash, w.held,
      CASE WHEN s.outlook = 'BUY' THEN
             CASE WHEN w.cash > s.price AND s.price > 0e0 THEN CAST(floor(
               (CASE WHEN s.signal = 0e0 THEN s.funds / s.n_symbols ELSE w.cash / s.n_symbols END) / s.price
             ) AS BIGINT) ELSE 0::BIGINT END
           ELSE -greatest(w.held[s.position], 0::BIGINT) END AS q,
      s.outlook = 'BUY' AND NOT (w.cash > s.price) AS insufficient
    FROM walk w JOIN steps s ON s.pid = w.pid AND s.seq = w.seq + 1
  )
),
ledger AS (
  SELECT s.pid, s.seq, s.day, s.position, s.symbol, s.trade_date, s.price, s.signal, s.outlook,
    w.quantity, abs(w.quantity) * s.price AS market_cost, w.cash, s.is_liquidation,
    w.insufficient AS insufficient_funds, s.funds
  FROM steps s JOIN walk w USING (pid, seq)
),
pnl AS (
  SELECT pid, any_value(funds) AS funds, arg_max(cash, seq) AS final_cash,
    (arg_max(cash, seq) - any_value(funds)) * 100e0 / any_value(funds) AS pnl_pct
  FROM ledger GROUP BY pid
)"""

_JOB_REPLAY = JOBS + """,
recent AS (
  SELECT v.job_id AS pid, v.position, v.symbol, v.days, v.n_symbols, v.funds, h.trade_date, h.close,
    row_number() OVER (PARTITION BY v.job_id, v.position ORDER BY h.trade_date DESC) AS age
  FROM vlegs v JOIN history h ON h.folder = v.folder AND h.symbol = v.symbol
),
kept AS (SELECT * FROM recent WHERE age <= days),
complete AS (
  SELECT pid FROM (
    SELECT pid, position, any_value(n_symbols) AS k, count(*) = any_value(days)
      AND count(*) FILTER (WHERE close IS NULL OR close = 0e0) = 0 AS ok
    FROM kept GROUP BY pid, position)
  GROUP BY pid HAVING count(*) FILTER (WHERE ok) = any_value(k)
),
replay AS (
  SELECT pid, position, symbol, CAST(days - age + 1 AS INTEGER) AS day, trade_date, close AS price,
    days, n_symbols, funds
  FROM kept WHERE pid IN (SELECT pid FROM complete)
)""" + _REPLAY_LEDGER

HISTORY_MOMENTUM_SIGNAL_SQL = "WITH RECURSIVE " + _JOB_REPLAY + """
SELECT pid AS job_id, position, symbol, day, trade_date, price, pct_change, signal FROM signals"""

HISTORY_BACKTEST_LEDGER_SQL = "WITH RECURSIVE " + _JOB_REPLAY + """
SELECT pid AS job_id, seq, day, position, symbol, trade_date, price, signal, outlook, quantity,
  market_cost, cash, is_liquidation, insufficient_funds
FROM ledger"""

HISTORY_BACKTEST_PNL_SQL = "WITH RECURSIVE " + _JOB_REPLAY + """
SELECT pid AS job_id, funds, final_cash, pnl_pct FROM pnl"""

STANDIN_HISTORY_BACKTEST_PNL_SQL = "WITH RECURSIVE " + STANDIN_PRICES + """,
portfolios AS (
  SELECT CAST(floor(s_suppkey / 3) AS BIGINT) AS pid, CAST(s_suppkey % 3 + 1 AS INTEGER) AS position,
    'S' || CASE WHEN length(CAST(s_suppkey AS VARCHAR)) >= 4 THEN CAST(s_suppkey AS VARCHAR)
                ELSE lpad(CAST(s_suppkey AS VARCHAR), 4, '0') END AS symbol,
    10000e0 AS funds, 20 AS days
  FROM supplier WHERE s_suppkey IS NOT NULL
),
sized AS (SELECT *, CAST(count(*) OVER (PARTITION BY pid) AS INTEGER) AS n_symbols FROM portfolios),
kept AS (
  SELECT p.*, s.trade_date, s.close,
    row_number() OVER (PARTITION BY p.pid, p.position ORDER BY s.trade_date DESC) AS age
  FROM sized p JOIN standin_prices s USING (symbol)
  QUALIFY age <= p.days
),
complete AS (
  SELECT pid FROM (
    SELECT pid, position, any_value(n_symbols) AS k, count(*) = any_value(days) AS ok
    FROM kept GROUP BY pid, position)
  GROUP BY pid HAVING count(*) FILTER (WHERE ok) = any_value(k)
),
replay AS (
  SELECT pid, position, symbol, CAST(days - age + 1 AS INTEGER) AS day, trade_date, close AS price,
    days, n_symbols, funds
  FROM kept WHERE pid IN (SELECT pid FROM complete)
)""" + _REPLAY_LEDGER + """
SELECT pid AS portfolio_id, funds, final_cash, pnl_pct FROM pnl"""
