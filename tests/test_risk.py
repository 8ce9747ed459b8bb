"""Risk jobs against SQL and against small cases worked out by hand; all prices are made up."""

import datetime
import os

import pytest

from oracle import assert_same_rows
from pricepaths.operators import risk
from pricepaths.plans import risk as R
from pricepaths.plans import risk_sql as RS

JOBS = [
    (R.portfolio_loss_risk, RS.PORTFOLIO_LOSS_RISK_SQL),
    (R.history_loss_risk, RS.HISTORY_LOSS_RISK_SQL),
    (R.forecast_calibration, RS.FORECAST_CALIBRATION_SQL),
    (R.sector_performance, RS.SECTOR_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_equals_sql(spark, data_dir, job, sql, folder):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, tables), sql, tables) >= 0


def _dates(spark, a, b, days):
    """Common dates of one job with two symbols; a close of 0 makes a date no common one."""
    start = datetime.date(2024, 1, 1)
    history = [
        ("f/", symbol, start + datetime.timedelta(n), float(close))
        for symbol, closes in (("QQX", a), ("QQY", b))
        for n, close in enumerate(closes)
    ]
    legs = [(1, p, "f/", s, 2, days, 100.0) for p, s in enumerate(("QQX", "QQY"), 1)]
    return risk.common_dates(
        spark.createDataFrame(legs, "job_id long, position int, folder string, symbol string, n_symbols int, days int, funds double"),
        spark.createDataFrame(history, "folder string, symbol string, trade_date date, close double"),
    )


def test_losses_of_overlapping_periods(spark):
    dates = _dates(spark, [10, 5, 10, 20], [10, 0, 20, 10], 2)
    got = [(r.start.day, round(r.loss, 9)) for r in risk.period_losses(dates).orderBy("start").collect()]
    assert got == [(1, -50.0), (3, -25.0)]


@pytest.mark.parametrize("days, losses", [(1, [0.0] * 4), (3, [-100.0, 75.0]), (4, [0.0]), (5, [])])
def test_losses_of_periods_of_any_length(spark, days, losses):
    dates = _dates(spark, [10, 40, 20, 10], [10, 40, 20, 10], days)
    got = [round(r.loss, 9) for r in risk.period_losses(dates).orderBy("start").collect()]
    assert got == losses


def test_rank_of_the_95_percent_point(spark):
    losses = spark.createDataFrame([(1, 1.0, float(x)) for x in range(1, 41)], "job_id long, funds double, loss double")
    row = risk.loss_summary(losses).first()
    assert (row.n, row.mean_loss, row.loss_95, row.tail_loss) == (40, 20.5, 38.0, 39.0)


def test_rule_against_holding(spark):
    # Three dates, periods of two: the oldest date is left over.
    dates = _dates(spark, [7, 10, 20], [7, 10, 10], 2)
    row = risk.rule_against_holding(risk.successive_periods(dates)).first()
    # Day 1, signals 0: 5 shares of QQX at 10, 5 of QQY at 10, no cash left.
    # Day 2 has no cash to buy; selling gives 5 * 20 + 5 * 10.
    assert (row.periods, row.mean_hold_pct, row.mean_rule_pct, row.periods_won) == (1, 50.0, 50.0, 0)
