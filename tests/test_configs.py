"""Jobs read from config files; the files are made up for the tests."""

import json
import os

from pricepaths.jobs import main

TEXT = r"""{
  // a comment with "quotes" and [brackets]
  "jobs": [
    {"class": "Run", "args": [
      # where the prices are
      "file:///prices/#1, [old]/",
      "QQX,QQY"
      "20"
      "10"
      "1.0E7"
    ]},
    {"args": ["a \"b\" \\ é // x", "", "", "ten", "5"]}
  ]
}"""


def test_command_line_runs_config_files(spark, scratch):
    os.makedirs(f"{scratch}/prices")
    with open(f"{scratch}/prices/daily_QQX.csv", "w") as out:
        out.write("timestamp,open,high,low,close,volume\n" + "".join(f"2024-01-0{d},1,2,1,{p},9\n" for d, p in ((4, 11), (3, 12), (2, 10))))
    args = [[f"{scratch}/{f}", "qqx", "5", "3", "100"] for f in ("prices", "absent", "prices")]
    with open(f"{scratch}/nightly.conf", "w") as out:
        json.dump({"jobs": [{"args": a} for a in args]}, out)
    main(["run_configs", scratch, f"{scratch}/out"])
    got = spark.read.parquet(f"{scratch}/out").orderBy("place").collect()
    assert [(r.batch_name, r.status, r.reason) for r in got] == [
        ("nightly", "done", None), ("nightly", "failed", "missing_history"), ("nightly", "not_run", None)
    ]
    assert got[0].final_cash > 0
