"""Simulations straight from daily files; all prices are made up for the tests."""

import datetime
import os

from pricepaths.jobs import main
from pricepaths.plans.files import simulate_folders
from pricepaths.sources.landing import HEADER, parse_daily_files

LANDED = datetime.datetime(2024, 3, 1)


def _file(prices):
    days = [f"2024-01-{d:02d},1,2,0.5,{p},100" for d, p in enumerate(prices, 1)]
    return "\n".join([HEADER, *reversed(days)]) + "\n"


def test_every_line_is_kept(spark):
    content = f"{HEADER}\r\n2024-01-03,1,2,.5,1.5,7\r\n\r\n2024-01-02,1,,1,N/A,\r\n{HEADER}\r\n2024-01-0"
    rows = [("x/daily_AB.csv", LANDED, content), ("x/companylist.csv", LANDED, "a,b"), ("x/daily_C.csv", LANDED, "")]
    lines = parse_daily_files(spark.createDataFrame(rows, "source_path string, modified_at timestamp, content string"))
    got = [tuple(r)[1:9] for r in lines.orderBy("line_no").collect()]
    assert got == [
        (1, datetime.date(2024, 1, 3), 1.0, 2.0, 0.5, 1.5, 7, None),
        (2, datetime.date(2024, 1, 2), 1.0, None, 1.0, None, None, "2024-01-02,1,,1,N/A,"),
        (3, None, None, None, None, None, None, HEADER),
        (4, None, None, None, None, None, None, "2024-01-0"),
    ]


def test_one_run_per_folder_with_models(spark):
    rows = [
        ("s/a/daily_QQX.csv", LANDED, _file([10, 11, 10.5, 12])),
        ("s/a/daily_QQY.csv", LANDED, _file([3, 3, 3, 3])),
        ("s/a/daily_QQZ.csv", LANDED, _file([3])),
        ("s/b/daily_QQZ.csv", LANDED, _file([5])),
    ]
    files = spark.createDataFrame(rows, "source_path string, modified_at timestamp, content string")
    lines = parse_daily_files(files)
    got = simulate_folders(lines, days=5, iterations=3, funds=500.0).collect()
    assert [(r.folder, r.symbols, r.funds) for r in got] == [("s/a/", "QQX,QQY", 500.0)]
    assert abs(got[0].pnl_pct - (got[0].final_cash - 500) / 5) < 1e-9
    assert simulate_folders(lines, days=5, iterations=3, funds=500.0).collect() == got


def test_command_line_runs_a_folder(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for symbol in ("QQX", "QQY"):
        with open(f"{scratch}/in/daily_{symbol}.csv", "w") as out:
            out.write(_file([10, 11, 10.5, 12]))
    main(["simulate_folder", f"{scratch}/in", f"{scratch}/out", "--symbols", "qqy", "--days", "4", "--funds", "100"])
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert [(r.symbols, r.funds) for r in got] == [("qqy", 100.0)] and got[0].final_cash > 0
