"""DuckDB statements of the upkeep jobs, used as their tests."""

from pricepaths.plans.landing_sql import HISTORY
from pricepaths.plans.simulation_sql import JOBS

FILL_HISTORY_GAPS_SQL = "WITH " + HISTORY + r""",
spans AS (
  SELECT folder, symbol, min(trade_date) AS low, max(trade_date) AS high FROM history GROUP BY folder, symbol
),
grid AS (
  SELECT s.folder, s.symbol, d.trade_date
  FROM spans s JOIN (SELECT DISTINCT trade_date FROM history) d ON d.trade_date BETWEEN s.low AND s.high
)
SELECT g.folder, g.symbol, g.trade_date, p.open, p.high, p.low, p.close, p.volume,
  CASE WHEN p.folder IS NULL THEN 'none' WHEN p.folder = g.folder THEN 'own' ELSE 'other' END AS source,
  p.folder AS from_folder
FROM grid g LEFT JOIN history p ON p.symbol = g.symbol AND p.trade_date = g.trade_date AND p.close > 0e0
QUALIFY row_number() OVER (
  PARTITION BY g.folder, g.symbol, g.trade_date
  ORDER BY coalesce(p.folder = g.folder, false) DESC, p.loaded_at DESC NULLS LAST, p.folder) = 1"""

OUTDATED_JOBS_SQL = "WITH " + JOBS + r""",
submitted AS (
  SELECT v.job_id, v.folder, v.symbol, s.submitted_at FROM vlegs v JOIN sim_jobs s USING (job_id)
),
known AS (
  SELECT s.job_id, l.symbol, l.trade_date, l.close
  FROM submitted s JOIN lines l ON l.folder = s.folder AND l.symbol = s.symbol
  WHERE l.trade_date IS NOT NULL AND l.loaded_at <= s.submitted_at
  QUALIFY row_number() OVER (
    PARTITION BY s.job_id, l.symbol, l.trade_date
    ORDER BY l.loaded_at DESC, l.line_no ASC NULLS LAST, l.source_path) = 1
),
compared AS (
  SELECT s.job_id, h.trade_date, k.job_id IS NULL AS is_new,
    k.job_id IS NOT NULL AND k.close IS DISTINCT FROM h.close AS changed
  FROM submitted s
  JOIN history h ON h.folder = s.folder AND h.symbol = s.symbol
  LEFT JOIN known k ON k.job_id = s.job_id AND k.symbol = h.symbol AND k.trade_date = h.trade_date
)
SELECT job_id, count(*) FILTER (WHERE NOT is_new) AS dates_then, count(*) FILTER (WHERE is_new) AS new_dates,
  count(*) FILTER (WHERE changed) AS changed_closes,
  min(trade_date) FILTER (WHERE is_new OR changed) AS first_change,
  bool_or(is_new OR changed) AS outdated
FROM compared GROUP BY job_id"""
