"""DuckDB statements of the landing-zone jobs, used as their tests.

Each constant computes the same rows as the job of the same name in
:mod:`pricepaths.plans.landing`, over views named after the warehouse
tables.  They are independent statements of the rules, used by the tests.
Literals carry an exponent so that DuckDB reads them as doubles.
"""

# Landed lines with the folder and upper-cased symbol of their file.
LINES = r"""
lines AS (
  SELECT *,
    regexp_extract(source_path, '^(.*/)', 1) AS folder,
    upper(trim(regexp_replace(regexp_replace(
      regexp_extract(source_path, '([^/]*)$', 1), '^daily_', ''), '\.csv$', ''))) AS symbol
  FROM quote_lines
)"""

# The current history: per folder, symbol and date the latest load's line.
HISTORY = LINES + r""",
history AS (
  SELECT folder, symbol, trade_date, open, high, low, close, volume, loaded_at
  FROM lines
  WHERE trade_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY folder, symbol, trade_date
    ORDER BY loaded_at DESC, line_no ASC NULLS LAST, source_path) = 1
)"""

RETURNS = HISTORY + r""",
prev AS (
  SELECT folder, symbol, trade_date, close,
    lag(close) OVER (PARTITION BY folder, symbol ORDER BY trade_date) AS prev_close
  FROM history
),
returns AS (
  SELECT folder, symbol, trade_date, close,
    close - prev_close AS change,
    CASE WHEN prev_close <> 0e0 THEN (close - prev_close) / prev_close END AS pct_change
  FROM prev
),
daily_returns AS (
  SELECT *, CASE WHEN pct_change > -1e0 THEN ln(1e0 + pct_change) END AS log_return
  FROM returns
)"""

MODEL = RETURNS + r""",
model AS (
  SELECT folder, symbol,
    count(log_return) AS n_returns,
    avg(log_return) AS mean,
    var_samp(log_return) AS variance,
    stddev_samp(log_return) AS stddev,
    avg(log_return) - 5e-1 * var_samp(log_return) AS drift,
    max(trade_date) FILTER (WHERE close IS NOT NULL) AS last_date,
    arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS last_close
  FROM daily_returns
  GROUP BY folder, symbol
)"""

READ_PRICES_SQL = "WITH " + LINES + """
SELECT folder, symbol, trade_date, open, high, low, close, volume, loaded_at, line_no
FROM lines WHERE trade_date IS NOT NULL"""

LOAD_PRICE_HISTORY_SQL = "WITH " + HISTORY + "\nSELECT * FROM history"

QUARANTINE_QUOTE_LINES_SQL = """
SELECT source_path, loaded_at, line_no, trade_date,
  CASE WHEN trade_date IS NULL THEN 'no_date'
       WHEN close IS NULL THEN 'no_close'
       ELSE 'nonpositive_close' END AS reason,
  corrupt_record
FROM quote_lines
WHERE trade_date IS NULL OR close IS NULL OR close <= 0e0"""

HISTORY_QUALITY_SQL = "WITH " + HISTORY + r""",
raw AS (
  SELECT folder, symbol,
    count(*) AS n_lines,
    count(DISTINCT loaded_at) AS n_loads,
    count(*) FILTER (WHERE trade_date IS NULL) AS n_undated,
    count(DISTINCT trade_date) AS n_dates,
    count(trade_date) - count(DISTINCT trade_date) AS n_superseded
  FROM lines GROUP BY folder, symbol
),
per_day AS (
  SELECT folder, symbol, trade_date,
    count(DISTINCT close) + CASE WHEN count(*) > count(close) THEN 1 ELSE 0 END AS n_values
  FROM lines WHERE trade_date IS NOT NULL GROUP BY folder, symbol, trade_date
),
revised AS (
  SELECT folder, symbol, count(*) FILTER (WHERE n_values > 1) AS n_revised
  FROM per_day GROUP BY folder, symbol
),
kept AS (
  SELECT folder, symbol,
    count(*) FILTER (WHERE close IS NULL) AS n_null_close,
    count(*) FILTER (WHERE close = 0e0) AS n_zero_close,
    min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM history GROUP BY folder, symbol
)
SELECT r.folder, r.symbol, r.n_lines, r.n_loads, r.n_undated, r.n_dates, r.n_superseded,
  coalesce(v.n_revised, 0) AS n_revised,
  coalesce(k.n_null_close, 0) AS n_null_close,
  coalesce(k.n_zero_close, 0) AS n_zero_close,
  k.first_date, k.last_date
FROM raw r
LEFT JOIN revised v USING (folder, symbol)
LEFT JOIN kept k USING (folder, symbol)"""

LOAD_REVISIONS_SQL = "WITH " + LINES + r""",
dated AS (SELECT * FROM lines WHERE trade_date IS NOT NULL),
per_day AS (
  SELECT folder, symbol, trade_date,
    count(DISTINCT close) + CASE WHEN count(*) > count(close) THEN 1 ELSE 0 END AS n_values,
    count(DISTINCT loaded_at) AS n_loads
  FROM dated GROUP BY folder, symbol, trade_date
),
first_row AS (
  SELECT folder, symbol, trade_date, close AS first_close, loaded_at AS first_loaded_at
  FROM dated
  QUALIFY row_number() OVER (PARTITION BY folder, symbol, trade_date
    ORDER BY loaded_at ASC, line_no ASC NULLS LAST, source_path) = 1
),
final_row AS (
  SELECT folder, symbol, trade_date, close AS final_close, loaded_at AS final_loaded_at
  FROM dated
  QUALIFY row_number() OVER (PARTITION BY folder, symbol, trade_date
    ORDER BY loaded_at DESC, line_no ASC NULLS LAST, source_path) = 1
)
SELECT p.folder, p.symbol, p.trade_date, f.first_close, l.final_close,
  f.first_loaded_at, l.final_loaded_at, p.n_loads
FROM per_day p
JOIN first_row f USING (folder, symbol, trade_date)
JOIN final_row l USING (folder, symbol, trade_date)
WHERE p.n_values >= 2"""

CROSS_FOLDER_CONFLICTS_SQL = "WITH " + HISTORY + """
SELECT symbol, trade_date, count(DISTINCT folder) AS n_folders,
  min(close) AS min_close, max(close) AS max_close
FROM history WHERE close IS NOT NULL
GROUP BY symbol, trade_date
HAVING count(DISTINCT folder) >= 2 AND min(close) < max(close)"""

SYMBOL_COVERAGE_SQL = "WITH " + HISTORY + """,
landed AS (
  SELECT symbol, count(DISTINCT folder) AS n_folders,
    min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM history GROUP BY symbol
),
listed AS (
  SELECT upper(trim(symbol)) AS symbol, min(name) AS name FROM listings GROUP BY 1
)
SELECT coalesce(l.symbol, h.symbol) AS symbol, l.symbol IS NOT NULL AS listed, l.name,
  coalesce(h.n_folders, 0) AS n_folders, h.first_date, h.last_date
FROM listed l FULL OUTER JOIN landed h ON l.symbol = h.symbol"""

SYMBOL_LAST_CLOSE_SQL = "WITH " + HISTORY + """
SELECT symbol, trade_date, close, folder
FROM history WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol
  ORDER BY trade_date DESC, loaded_at DESC, folder ASC) = 1"""

CLOSE_SERIES_SQL = "WITH " + HISTORY + "\nSELECT folder, symbol, trade_date, close FROM history"

DAILY_CHANGE_SQL = "WITH " + RETURNS + "\nSELECT folder, symbol, trade_date, close, change FROM daily_returns"

DAILY_PCT_CHANGE_SQL = "WITH " + RETURNS + "\nSELECT folder, symbol, trade_date, pct_change FROM daily_returns"

LOG_RETURNS_SQL = "WITH " + RETURNS + "\nSELECT folder, symbol, trade_date, log_return FROM daily_returns"

DAILY_RETURNS_SQL = "WITH " + RETURNS + "\nSELECT * FROM daily_returns"

DAILY_RETURNS_FLOAT_SQL = "WITH " + HISTORY + r""",
prev AS (
  SELECT folder, symbol, trade_date, CAST(close AS FLOAT) AS close,
    lag(CAST(close AS FLOAT)) OVER (PARTITION BY folder, symbol ORDER BY trade_date) AS prev_close
  FROM history
),
returns AS (
  SELECT folder, symbol, trade_date, CAST(close AS DOUBLE) AS close,
    CAST(close - prev_close AS DOUBLE) AS change,
    CASE WHEN prev_close <> 0 THEN CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) END
      AS pct_change
  FROM prev
)
SELECT *, CASE WHEN pct_change > -1e0 THEN ln(1e0 + pct_change) END AS log_return FROM returns"""

FIRST_ROWS_SQL = "WITH " + RETURNS + """
SELECT folder, symbol,
  CAST(row_number() OVER (PARTITION BY folder, symbol ORDER BY trade_date) AS INTEGER) AS row_number,
  trade_date, close, change, pct_change, log_return
FROM daily_returns
QUALIFY row_number() OVER (PARTITION BY folder, symbol ORDER BY trade_date) <= 5"""

RETURN_STATS_SQL = "WITH " + MODEL + "\nSELECT folder, symbol, n_returns, mean, variance, stddev FROM model"

DRIFT_SQL = "WITH " + MODEL + "\nSELECT folder, symbol, drift FROM model"

LAST_CLOSE_SQL = "WITH " + MODEL + "\nSELECT folder, symbol, last_date, last_close FROM model"

SYMBOL_MODEL_PARAMS_SQL = "WITH " + MODEL + "\nSELECT * FROM model"
