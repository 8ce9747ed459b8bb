"""A tiny warehouse with odd rows, run through every job and its SQL twin."""

import datetime
import os

import pytest
from pyspark.sql import types as T

UTC = datetime.timezone.utc
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("corrupt_record", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
JOB_SCHEMA = (
    "job_id long, batch_name string, ordinal int, folder string, symbols string, days int, "
    "iterations int, funds double, seed long, submitted_at timestamp"
)


def _series(path, loaded_at, closes, start=datetime.date(2024, 1, 1)):
    """Lines of one load, newest first, for consecutive days from ``start``."""
    n = len(closes)
    rows = []
    for i, close in enumerate(reversed(closes)):
        day = start + datetime.timedelta(days=n - 1 - i)
        rows.append((path, i + 1, day, 1.0, 2.0, 0.5, close, 1000 + i, None, loaded_at))
    return rows


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge-warehouse"))
    f = "hdfs:///landing/desk-a/"
    g = "file:///mnt/quotes/desk-b/"
    t0 = datetime.datetime(2024, 3, 1, 18, 0, tzinfo=UTC)
    t1 = datetime.datetime(2024, 3, 2, 18, 0, tzinfo=UTC)
    rows = []
    rows += _series(f + "daily_AAA.csv", t0, [10.0 + 0.1 * i for i in range(40)])
    # A later load revises the newest close and adds a day whose close is missing.
    rows += _series(f + "daily_AAA.csv", t1, [10.0 + 0.1 * i for i in range(39)] + [15.5, None])
    # The same load landed twice.
    rows += _series(f + "daily_BBB.csv", t0, [20.0, 20.5, 19.0, 0.0, 18.0, 18.5, 19.5] * 4)
    rows += _series(f + "daily_BBB.csv", t0, [20.0, 20.5, 19.0, 0.0, 18.0, 18.5, 19.5] * 4)
    # A lower-case file name in another folder, and a one-row history.
    rows += _series(g + "daily_aaa.csv", t0, [11.0 + 0.2 * (i % 5) for i in range(30)])
    rows += _series(g + "daily_CCC.csv", t0, [7.0])
    # An error body saved as a price file (made up for the test).
    rows.append((g + "daily_DDD.csv", 1, None, None, None, None, None, None, '{"Note": "limit"}', t1))
    lines = spark.createDataFrame(rows, QUOTE_SCHEMA)
    lines.coalesce(1).write.parquet(os.path.join(folder, "quote_lines.parquet"))
    submitted = datetime.datetime(2024, 3, 3, tzinfo=UTC)
    jobs = [
        (1, "b1", 1, f, "AAA", 1, 1, 100.0, 5, submitted),
        (2, "b1", 2, f.rstrip("/"), " aaa, bbb ,AAA,", 12, 12, 5000.0, None, submitted),
        (3, "b1", 3, g, "AAA", 20, 10, 1000.0, 7, submitted),
        (4, "b2", 1, g, "CCC", 5, 3, 1000.0, 1, submitted),
        (5, "b2", 2, g, "AAA", 20, 10, 1000.0, 7, submitted),
        (6, "b3", 1, f, "ZZZ", 5, 3, 1000.0, 1, submitted),
        (7, "b3", 2, f, "AAA", 0, 3, 1000.0, 1, submitted),
        (8, "b4", 1, f, ",", 5, 3, 1000.0, 1, submitted),
        (9, "b4", 2, f, "BBB", 5, 0, 1000.0, 1, submitted),
        (10, "b5", 1, g, "AAA", 25, 10, 1000.0, 7, submitted),
        (11, "b5", 2, g, "AAA", 25, 10, 1000.0, 7, submitted),
        (12, "b5", 3, f, "BBB,AAA", 3, 2, -1.0, 1, submitted),
    ]
    spark.createDataFrame(jobs, JOB_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "sim_jobs.parquet"))
    spark.createDataFrame([("AAA", "Alpha"), (" eee", "Echo")], "symbol string, name string").coalesce(
        1
    ).write.parquet(os.path.join(folder, "listings.parquet"))
    return folder


def test_odd_warehouse_reasons(spark, warehouse):
    from pricepaths.plans import simulation

    got = {r["job_id"]: r["reason"] for r in simulation.validate_jobs(spark, warehouse).collect()}
    assert got == {
        1: None, 2: None, 3: None, 4: "short_history", 5: None, 6: "missing_history",
        7: "bad_days", 8: "no_symbols", 9: "bad_iterations", 10: None, 11: None, 12: "bad_funds",
    }
    wide = simulation.paths_to_wide(spark, warehouse)
    assert wide.columns[-2:] == ["c_9", "c_10"]
    arrays = {r["day"]: r["prices"] for r in simulation.paths_to_arrays(spark, warehouse).where("job_id = 2 and position = 1").collect()}
    assert len(arrays[1]) == 12 and len(set(arrays[1])) == 1
