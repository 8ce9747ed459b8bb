"""Gap filling and outdated jobs against SQL and hand-worked cases; all prices are made up."""

import datetime
import os

import pytest

from oracle import assert_same_rows
from pricepaths.operators import upkeep
from pricepaths.plans import upkeep as U
from pricepaths.plans import upkeep_sql as US

JOBS = [(U.fill_history_gaps, US.FILL_HISTORY_GAPS_SQL), (U.outdated_jobs, US.OUTDATED_JOBS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_equals_sql(spark, data_dir, job, sql, folder):
    tables = os.path.join(data_dir, folder)
    assert assert_same_rows(job(spark, tables), sql, tables) > 0


def _date(day):
    return datetime.date(2024, 1, day)


def _time(day):
    return datetime.datetime(2024, 2, day)


def test_gaps_are_filled_from_the_newest_load_of_another_folder(spark):
    rows = [
        ("a/", "QQX", _date(1), 1.0, _time(1)),
        ("a/", "QQX", _date(2), 0.0, _time(1)),
        ("a/", "QQX", _date(5), 5.0, _time(1)),
        ("b/", "QQX", _date(2), 2.0, _time(3)),
        ("c/", "QQX", _date(2), 3.0, _time(2)),
        ("b/", "QQY", _date(3), 9.0, _time(1)),
    ]
    history = spark.createDataFrame(rows, "folder string, symbol string, trade_date date, close double, loaded_at timestamp")
    history = history.selectExpr("*", "close AS open", "close AS high", "close AS low", "1L AS volume")
    filled = upkeep.filled_history(history).where("folder = 'a/'").orderBy("trade_date").collect()
    assert [(r.trade_date.day, r.close, r.source, r.from_folder) for r in filled] == [
        (1, 1.0, "own", "a/"),
        (2, 2.0, "other", "b/"),
        (3, None, "none", None),
        (5, 5.0, "own", "a/"),
    ]


def test_a_close_that_came_back_is_not_changed(spark):
    path = "file:/landing/a/daily_QQX.csv"
    # Day 1 had 1, then 2, then 1 again; day 2 lost its close; day 3 landed late.
    loads = [(1, 1, 1.0), (1, 2, 2.0), (1, 4, 1.0), (2, 1, 7.0), (2, 4, None), (3, 4, 3.0)]
    lines = spark.createDataFrame(
        [(path, day, _date(day), close, _time(at)) for day, at, close in loads],
        "source_path string, line_no int, trade_date date, close double, loaded_at timestamp",
    )
    legs = spark.createDataFrame(
        [(at, "file:/landing/a/", "QQX", _time(at)) for at in (1, 2, 5)],
        "job_id long, folder string, symbol string, submitted_at timestamp",
    )
    found = upkeep.outdated_jobs(legs, upkeep.close_versions(lines, legs)).orderBy("job_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 2, 1, 1, _date(2), True),
        (2, 2, 1, 2, _date(1), True),
        (5, 3, 0, 0, None, False),
    ]
