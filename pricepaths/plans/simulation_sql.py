"""DuckDB statements of the simulation jobs, used as their tests.

Each constant computes the same rows as the job of the same name in
:mod:`pricepaths.plans.simulation`.  Draws use the same key hash, so the
random tables are comparable value by value; the signal and the ledger are
recursive CTEs that walk days and trade sequence numbers.
"""

from pricepaths.plans.landing_sql import MODEL

# Parsed jobs: normalised folder, symbol list cleaned and de-duplicated.
JOBS = MODEL + r""",
jobs AS (
  SELECT job_id, batch_name, ordinal,
    CASE WHEN folder LIKE '%/' THEN folder ELSE folder || '/' END AS folder,
    symbols, days, iterations, funds, seed
  FROM sim_jobs
),
typed AS (
  SELECT job_id, folder, upper(trim(item)) AS symbol, idx
  FROM (SELECT job_id, folder,
          unnest(string_split(symbols, ',')) AS item,
          generate_subscripts(string_split(symbols, ','), 1) AS idx
        FROM jobs)
),
cleaned AS (
  SELECT job_id, folder, symbol, idx FROM typed WHERE symbol <> ''
  QUALIFY row_number() OVER (PARTITION BY job_id, symbol ORDER BY idx) = 1
),
legs AS (
  SELECT c.job_id, c.folder, c.symbol,
    CAST(row_number() OVER (PARTITION BY c.job_id ORDER BY c.idx) AS INTEGER) AS position,
    m.symbol IS NOT NULL AS in_folder,
    coalesce(m.n_returns, 0) AS n_returns,
    m.mean, m.variance, m.stddev, m.drift, m.last_close,
    m.stddev IS NOT NULL AND m.last_close IS NOT NULL AS usable
  FROM cleaned c LEFT JOIN model m ON m.folder = c.folder AND m.symbol = c.symbol
),
leg_flags AS (
  SELECT job_id, bool_or(NOT in_folder) AS missing, bool_or(in_folder AND NOT usable) AS short
  FROM legs GROUP BY job_id
),
checked AS (
  SELECT j.*, CAST(coalesce(n.n, 0) AS INTEGER) AS n_symbols,
    CASE WHEN j.days IS NULL OR j.days < 1 THEN 'bad_days'
         WHEN j.iterations IS NULL OR j.iterations < 1 THEN 'bad_iterations'
         WHEN j.funds IS NULL OR j.funds <= 0e0 THEN 'bad_funds'
         WHEN coalesce(n.n, 0) = 0 THEN 'no_symbols'
         WHEN f.missing THEN 'missing_history'
         WHEN f.short THEN 'short_history' END AS reason
  FROM jobs j
  LEFT JOIN (SELECT job_id, count(*) AS n FROM legs GROUP BY job_id) n USING (job_id)
  LEFT JOIN leg_flags f USING (job_id)
),
vlegs AS (
  SELECT l.job_id, l.position, l.symbol, l.folder, c.n_symbols,
    c.days, c.iterations AS paths, c.funds,
    CASE WHEN c.seed IS NULL THEN 'job' || CAST(c.job_id AS VARCHAR)
      ELSE concat_ws('|', c.seed, c.folder,
        string_agg(l.symbol, ',') OVER (PARTITION BY l.job_id ORDER BY l.position
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
        c.days, c.iterations, TRY_CAST(c.funds AS DECIMAL(38,6))) END AS seed_tag,
    l.n_returns, l.mean, l.variance, l.stddev, l.drift, l.last_close
  FROM legs l JOIN checked c USING (job_id)
  WHERE c.reason IS NULL
)"""


def _uniform(key: str) -> str:
    return (
        f"((CAST(('0x' || substr(md5({key}), 1, 13)) AS BIGINT) + 5e-1) / 4503599627370496e0)"
    )


# Wichura's AS 241 normal quantile of column u, coefficients highest power first.
_Z = r"""
CASE WHEN u <= 0e0 OR u >= 1e0 THEN NULL
WHEN abs(u - 5e-1) <= 0.425e0 THEN (u - 5e-1) *
 (((((((2.5090809287301226727e3 * rc + 3.3430575583588128105e4) * rc + 6.7265770927008700853e4) * rc
   + 4.5921953931549871457e4) * rc + 1.3731693765509461125e4) * rc + 1.9715909503065514427e3) * rc
   + 1.3314166789178437745e2) * rc + 3.3871328727963666080e0)
 / (((((((5.2264952788528545610e3 * rc + 2.8729085735721942674e4) * rc + 3.9307895800092710610e4) * rc
   + 2.1213794301586595867e4) * rc + 5.3941960214247511077e3) * rc + 6.8718700749205790830e2) * rc
   + 4.2313330701600911252e1) * rc + 1e0)
ELSE (CASE WHEN u < 5e-1 THEN -1e0 ELSE 1e0 END) * (CASE WHEN rt <= 5e0 THEN
 (((((((7.74545014278341407640e-4 * (rt - 1.6e0) + 2.27238449892691845833e-2) * (rt - 1.6e0)
   + 2.41780725177450611770e-1) * (rt - 1.6e0) + 1.27045825245236838258e0) * (rt - 1.6e0)
   + 3.64784832476320460504e0) * (rt - 1.6e0) + 5.76949722146069140550e0) * (rt - 1.6e0)
   + 4.63033784615654529590e0) * (rt - 1.6e0) + 1.42343711074968357734e0)
 / (((((((1.05075007164441684324e-9 * (rt - 1.6e0) + 5.47593808499534494600e-4) * (rt - 1.6e0)
   + 1.51986665636164571966e-2) * (rt - 1.6e0) + 1.48103976427480074590e-1) * (rt - 1.6e0)
   + 6.89767334985100004550e-1) * (rt - 1.6e0) + 1.67638483018380384940e0) * (rt - 1.6e0)
   + 2.05319162663775882187e0) * (rt - 1.6e0) + 1e0)
ELSE
 (((((((2.01033439929228813265e-7 * (rt - 5e0) + 2.71155556874348757815e-5) * (rt - 5e0)
   + 1.24266094738807843860e-3) * (rt - 5e0) + 2.65321895265761230930e-2) * (rt - 5e0)
   + 2.96560571828504891230e-1) * (rt - 5e0) + 1.78482653991729133580e0) * (rt - 5e0)
   + 5.46378491116411436990e0) * (rt - 5e0) + 6.65790464350110377720e0)
 / (((((((2.04426310338993978564e-15 * (rt - 5e0) + 1.42151175831644588870e-7) * (rt - 5e0)
   + 1.84631831751005468180e-5) * (rt - 5e0) + 7.86869131145613259100e-4) * (rt - 5e0)
   + 1.48753612908506148525e-2) * (rt - 5e0) + 1.36929880922735805310e-1) * (rt - 5e0)
   + 5.99832206555887937690e-1) * (rt - 5e0) + 1e0)
END) END"""

DRAWS = JOBS + f""",
per_path AS (
  SELECT *, CAST(unnest(range(1, paths + 1)) AS INTEGER) AS path_id FROM vlegs
),
draws AS (
  SELECT *, {_uniform("concat_ws('|', seed_tag, symbol, path_id, day)")} AS u
  FROM (SELECT *, CAST(unnest(range(1, days + 1)) AS INTEGER) AS day FROM per_path)
),
shocks AS (
  SELECT *, 0.180625e0 - (u - 5e-1) * (u - 5e-1) AS rc,
    sqrt(-ln(CASE WHEN u - 5e-1 <= 0e0 THEN u ELSE 1e0 - u END)) AS rt
  FROM draws
),
factors AS (
  SELECT * EXCLUDE (rc, rt), exp(drift + stddev * ({_Z})) AS factor FROM shocks
),
paths AS (
  SELECT *, product(CASE WHEN day = 1 THEN last_close ELSE factor END) OVER (
    PARTITION BY job_id, position, path_id ORDER BY day
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM factors
)"""

SUMMARY = DRAWS + """,
path_summary AS (
  SELECT job_id, position, symbol, path_id,
    CAST(count(*) AS INTEGER) AS n_days, avg(price) AS mean, stddev_samp(price) AS stddev,
    min(price) AS min,
    list_sort(list(price))[CAST(floor((5 * count(*) + 99) / 100) AS BIGINT)] AS p05,
    list_sort(list(price))[CAST(floor((50 * count(*) + 99) / 100) AS BIGINT)] AS p50,
    list_sort(list(price))[CAST(floor((95 * count(*) + 99) / 100) AS BIGINT)] AS p95,
    max(price) AS max
  FROM paths GROUP BY job_id, position, symbol, path_id
)"""

PICKED = JOBS + f""",
picks AS (
  SELECT *, least(CAST(floor({_uniform("concat_ws('|', seed_tag, 'pick', symbol)")} * paths) AS INTEGER) + 1,
                  paths) AS path_id
  FROM vlegs
),
draws AS (
  SELECT *, {_uniform("concat_ws('|', seed_tag, symbol, path_id, day)")} AS u
  FROM (SELECT *, CAST(unnest(range(1, days + 1)) AS INTEGER) AS day FROM picks)
),
shocks AS (
  SELECT *, 0.180625e0 - (u - 5e-1) * (u - 5e-1) AS rc,
    sqrt(-ln(CASE WHEN u - 5e-1 <= 0e0 THEN u ELSE 1e0 - u END)) AS rt
  FROM draws
),
factors AS (
  SELECT * EXCLUDE (rc, rt), exp(drift + stddev * ({_Z})) AS factor FROM shocks
),
sampled AS (
  SELECT *, product(CASE WHEN day = 1 THEN last_close ELSE factor END) OVER (
    PARTITION BY job_id, position ORDER BY day
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM factors
),
changes AS (
  SELECT *, price - prev AS change, CASE WHEN prev <> 0e0 THEN (price - prev) / prev END AS pct_change
  FROM (SELECT *, coalesce(lag(price) OVER (PARTITION BY job_id, position ORDER BY day), price) AS prev
        FROM sampled)
),
sig(job_id, position, day, signal) AS (
  SELECT job_id, position, day, (0e0 + pct_change) / day FROM changes WHERE day = 1
  UNION ALL
  SELECT c.job_id, c.position, c.day, (s.signal + c.pct_change) / c.day
  FROM sig s JOIN changes c ON c.job_id = s.job_id AND c.position = s.position AND c.day = s.day + 1
),
signals AS (
  SELECT c.*, s.signal, CASE WHEN s.signal >= 0e0 THEN 'BUY' ELSE 'SELL' END AS outlook
  FROM changes c JOIN sig s USING (job_id, position, day)
)"""

# The ledger walks every job's steps in seq order, carrying cash and the
# list of shares held per position.
LEDGER = PICKED + """,
steps AS (
  SELECT job_id, CAST((day - 1) * n_symbols + position AS BIGINT) AS seq, day, position, symbol,
    price, signal, outlook, false AS is_liquidation, funds, n_symbols
  FROM signals
  UNION ALL
  SELECT job_id, CAST(days * n_symbols + position AS BIGINT), day, position, symbol,
    price, signal, 'SELL', true, funds, n_symbols
  FROM signals WHERE day = days
),
walk(job_id, seq, cash, held, quantity, insufficient) AS (
  SELECT job_id, 0::BIGINT, funds, list_transform(range(n_symbols), lambda x: 0::BIGINT), 0::BIGINT, false
  FROM (SELECT DISTINCT job_id, funds, n_symbols FROM steps)
  UNION ALL
  SELECT job_id, seq, cash - q * price, list_transform(held, lambda h, i: CASE WHEN i = position THEN h + q ELSE h END),
    q, insufficient
  FROM (
    SELECT s.job_id, s.seq, s.position, s.price, w.cash, w.held,
      CASE WHEN s.outlook = 'BUY' THEN
             CASE WHEN w.cash > s.price AND s.price > 0e0 THEN CAST(floor(
               (CASE WHEN s.signal = 0e0 THEN s.funds / s.n_symbols ELSE w.cash / s.n_symbols END) / s.price
             ) AS BIGINT) ELSE 0::BIGINT END
           ELSE -greatest(w.held[s.position], 0::BIGINT) END AS q,
      s.outlook = 'BUY' AND NOT (w.cash > s.price) AS insufficient
    FROM walk w JOIN steps s ON s.job_id = w.job_id AND s.seq = w.seq + 1
  )
),
ledger AS (
  SELECT s.job_id, s.seq, s.day, s.position, s.symbol, s.price, s.signal, s.outlook,
    w.quantity, abs(w.quantity) * s.price AS market_cost, w.cash, s.is_liquidation,
    w.insufficient AS insufficient_funds
  FROM steps s JOIN walk w USING (job_id, seq)
)"""

VALIDATE_JOBS_SQL = "WITH " + JOBS + """
SELECT job_id, folder, n_symbols, reason IS NULL AS valid, reason FROM checked"""

JOB_LEGS_SQL = "WITH " + JOBS + """
SELECT job_id, position, symbol, in_folder, n_returns FROM legs"""

SELECT_SYMBOLS_SQL = "WITH " + JOBS + """
SELECT v.job_id, v.position, v.symbol, h.trade_date, h.close
FROM vlegs v JOIN history h ON h.folder = v.folder AND h.symbol = v.symbol"""

JOB_MODEL_PARAMS_SQL = "WITH " + JOBS + """
SELECT job_id, position, symbol, n_returns, mean, variance, stddev, drift, last_close FROM vlegs"""

SCENARIO_DRAWS_SQL = "WITH " + DRAWS + """
SELECT job_id, position, symbol, path_id, day, u FROM draws"""

GROWTH_FACTORS_SQL = "WITH " + DRAWS + """
SELECT job_id, position, symbol, path_id, day, u, factor FROM factors"""

PRICE_PATHS_SQL = "WITH " + DRAWS + """
SELECT job_id, position, symbol, path_id, day, factor, price FROM paths"""

FACTOR_ARRAYS_SQL = "WITH " + DRAWS + """
SELECT job_id, position, symbol, day, list(factor ORDER BY path_id) AS factors
FROM factors GROUP BY job_id, position, symbol, day"""

PATHS_TO_ARRAYS_SQL = "WITH " + DRAWS + """
SELECT job_id, position, symbol, day, list(price ORDER BY path_id) AS prices
FROM paths GROUP BY job_id, position, symbol, day"""

PATHS_TO_WIDE_SQL = "WITH " + DRAWS + """,
arrays AS (
  SELECT job_id, position, symbol, day, list(price ORDER BY path_id) AS p
  FROM paths WHERE paths = 10 GROUP BY job_id, position, symbol, day
)
SELECT job_id, position, symbol, day, p[1] AS c_1, p[2] AS c_2, p[3] AS c_3, p[4] AS c_4,
  p[5] AS c_5, p[6] AS c_6, p[7] AS c_7, p[8] AS c_8, p[9] AS c_9, p[10] AS c_10
FROM arrays"""

PATH_SUMMARY_SQL = "WITH " + SUMMARY + "\nSELECT * FROM path_summary"

SCENARIO_OUTLOOK_SQL = "WITH " + SUMMARY + """,
per_leg AS (
  SELECT job_id, position, min(p05) AS worst_price, min(p50) AS average_price, max(p95) AS best_price
  FROM path_summary GROUP BY job_id, position
)
SELECT v.job_id, v.position, v.symbol, v.days, v.paths, v.last_close AS start_price,
  p.worst_price, CASE WHEN v.last_close <> 0e0 THEN (p.worst_price - v.last_close) * 100e0 / v.last_close END AS worst_pct,
  p.average_price, CASE WHEN v.last_close <> 0e0 THEN (p.average_price - v.last_close) * 100e0 / v.last_close END AS average_pct,
  p.best_price, CASE WHEN v.last_close <> 0e0 THEN (p.best_price - v.last_close) * 100e0 / v.last_close END AS best_pct
FROM vlegs v JOIN per_leg p USING (job_id, position)"""

SAMPLE_PATHS_SQL = "WITH RECURSIVE " + PICKED + """
SELECT job_id, position, symbol, day, path_id, price FROM sampled"""

PATH_CHANGES_SQL = "WITH RECURSIVE " + PICKED + """
SELECT job_id, position, symbol, day, price, change, pct_change FROM changes"""

MOMENTUM_SIGNAL_SQL = "WITH RECURSIVE " + PICKED + """
SELECT job_id, position, symbol, day, price, pct_change, signal FROM signals"""

MOMENTUM_SIGNAL_MEAN_SQL = "WITH RECURSIVE " + PICKED + """
SELECT job_id, position, symbol, day, price, pct_change,
  CASE WHEN count(pct_change) OVER w = count(*) OVER w THEN avg(pct_change) OVER w END AS signal
FROM changes
WINDOW w AS (PARTITION BY job_id, position ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TRADE_OUTLOOK_SQL = "WITH RECURSIVE " + PICKED + """
SELECT job_id, position, symbol, day, signal, outlook FROM signals"""

TRADE_SEQUENCE_SQL = "WITH " + JOBS + """
SELECT job_id, CAST((day - 1) * n_symbols + position AS BIGINT) AS seq, day, position, symbol
FROM (SELECT *, CAST(unnest(range(1, days + 1)) AS INTEGER) AS day FROM vlegs)"""

BACKTEST_LEDGER_SQL = "WITH RECURSIVE " + LEDGER + "\nSELECT * FROM ledger"

LEDGER_BUYS_SQL = "WITH RECURSIVE " + LEDGER + """
SELECT job_id, seq, day, position, symbol, price, signal, quantity, market_cost, cash, insufficient_funds
FROM ledger WHERE outlook = 'BUY'"""

LEDGER_SELLS_SQL = "WITH RECURSIVE " + LEDGER + """
SELECT job_id, seq, day, position, symbol, price, signal, quantity, market_cost, cash
FROM ledger WHERE outlook = 'SELL' AND NOT is_liquidation"""

HOLDINGS_SQL = "WITH RECURSIVE " + LEDGER + """
SELECT job_id, seq, symbol, quantity,
  sum(quantity) OVER (PARTITION BY job_id, position ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held
FROM ledger"""

FINAL_LIQUIDATION_SQL = "WITH RECURSIVE " + LEDGER + """
SELECT job_id, seq, day, position, symbol, price, quantity, market_cost, cash
FROM ledger WHERE is_liquidation"""

PORTFOLIO_PNL_SQL = "WITH RECURSIVE " + LEDGER + """,
final AS (SELECT job_id, arg_max(cash, seq) AS final_cash FROM ledger GROUP BY job_id)
SELECT c.job_id, c.funds, f.final_cash, (f.final_cash - c.funds) * 100e0 / c.funds AS pnl_pct
FROM checked c JOIN final f USING (job_id)"""

LEDGER_FIRST_ROWS_SQL = "WITH RECURSIVE " + LEDGER + """
SELECT l.* FROM ledger l JOIN checked c USING (job_id) WHERE l.seq <= 252 * c.n_symbols"""

FORECAST_AND_BACKTEST_SQL = PORTFOLIO_PNL_SQL

TRIAL_PNL_SPREAD_SQL = "WITH RECURSIVE " + LEDGER + """,
final AS (SELECT job_id, arg_max(cash, seq) AS final_cash FROM ledger GROUP BY job_id),
pnl AS (
  SELECT c.job_id, (f.final_cash - c.funds) * 100e0 / c.funds AS pnl_pct
  FROM checked c JOIN final f USING (job_id)
),
args AS (
  SELECT c.job_id, c.folder, string_agg(l.symbol, ',' ORDER BY l.position) AS symbols,
    c.days, c.iterations, c.funds
  FROM checked c JOIN legs l USING (job_id)
  WHERE c.reason IS NULL
  GROUP BY c.job_id, c.folder, c.days, c.iterations, c.funds
)
SELECT folder, symbols, days, iterations, funds, count(*) AS n_trials,
  min(pnl_pct) AS min_pnl_pct, avg(pnl_pct) AS mean_pnl_pct, max(pnl_pct) AS max_pnl_pct
FROM args JOIN pnl USING (job_id)
GROUP BY folder, symbols, days, iterations, funds
HAVING count(*) >= 2"""

BATCH_RUNS_SQL = "WITH RECURSIVE " + LEDGER + """,
final AS (SELECT job_id, arg_max(cash, seq) AS final_cash FROM ledger GROUP BY job_id),
stops AS (
  SELECT *, min(CASE WHEN reason IS NOT NULL THEN ordinal END) OVER (PARTITION BY batch_name) AS stop
  FROM checked
),
status AS (
  SELECT job_id, batch_name, ordinal, funds,
    CASE WHEN stop IS NULL OR ordinal < stop THEN 'done'
         WHEN ordinal = stop THEN 'failed' ELSE 'not_run' END AS status,
    CASE WHEN ordinal = stop THEN reason END AS reason
  FROM stops
)
SELECT s.job_id, s.batch_name, s.ordinal, s.status, s.reason,
  CASE WHEN s.status = 'done' THEN f.final_cash END AS final_cash,
  CASE WHEN s.status = 'done' THEN (f.final_cash - s.funds) * 100e0 / s.funds END AS pnl_pct
FROM status s LEFT JOIN final f USING (job_id)"""

PATH_FAN_SQL = "WITH " + DRAWS + """
SELECT job_id, position, symbol, day, CAST(count(*) AS INTEGER) AS n_paths, avg(price) AS mean,
  min(price) AS min,
  list_sort(list(price))[CAST(floor((5 * count(*) + 99) / 100) AS BIGINT)] AS p05,
  list_sort(list(price))[CAST(floor((50 * count(*) + 99) / 100) AS BIGINT)] AS p50,
  list_sort(list(price))[CAST(floor((95 * count(*) + 99) / 100) AS BIGINT)] AS p95,
  max(price) AS max
FROM paths GROUP BY job_id, position, symbol, day"""

PATH_DRAWDOWN_SQL = "WITH " + DRAWS + """,
dd AS (
  SELECT *, CASE WHEN peak <> 0e0 THEN price / peak - 1e0 END AS drawdown
  FROM (SELECT *, max(price) OVER (PARTITION BY job_id, position, path_id ORDER BY day
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM paths)
)
SELECT job_id, position, symbol, path_id, min(drawdown) AS max_drawdown,
  CAST(arg_min(day, (drawdown, day)) AS INTEGER) AS trough_day,
  arg_min(peak, (drawdown, day)) AS peak_price
FROM dd GROUP BY job_id, position, symbol, path_id"""
