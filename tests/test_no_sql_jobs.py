"""Jobs whose output has no SQL statement: brute force and round trips."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pricepaths.plans import simulation


def _laplace(u):
    c = u - 0.5
    return -math.copysign(1.0, c) * math.log(1.0 - 2.0 * abs(c)) / math.sqrt(2.0) if c != 0 else 0.0


def test_custom_shocks_equal_a_brute_force_recomputation(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    factors = simulation.growth_factors_custom(spark, tables)
    model = simulation.job_model_params(spark, tables).select("job_id", "position", "drift", "stddev")
    rows = factors.join(model, ["job_id", "position"]).collect()
    assert rows
    for r in rows:
        want = math.exp(r["drift"] + r["stddev"] * _laplace(r["u"]))
        assert r["factor"] == pytest.approx(want, rel=1e-13)
    normal = simulation.growth_factors(spark, tables).select("job_id", "position", "path_id", "day", "u")
    joined = factors.join(normal.withColumnRenamed("u", "u_normal"), ["job_id", "position", "path_id", "day"])
    assert joined.where(F.col("u") != F.col("u_normal")).count() == 0


def test_delivered_tables_round_trip(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    delivered = {r["table"]: r for r in simulation.write_results_job(spark, tables).collect()}
    assert set(delivered) == {"history", "outlook", "ledger", "pnl"}
    history = spark.read.parquet(delivered["history"]["path"])
    plan = simulation._plan(spark, tables)
    assert history.count() == plan.history.count() == delivered["history"]["n_rows"]
    assert os.path.isdir(os.path.join(delivered["history"]["path"].replace("file:", ""), "symbol=" + history.first()["symbol"]))
    pnl = spark.read.option("header", True).option("inferSchema", True).csv(delivered["pnl"]["path"])
    want = {r["job_id"]: r["final_cash"] for r in simulation.forecast_and_backtest(spark, tables).collect()}
    got = {int(r["job_id"]): float(r["final_cash"]) for r in pnl.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)
    ledger = spark.read.parquet(delivered["ledger"]["path"])
    assert ledger.count() == delivered["ledger"]["n_rows"] == simulation._ledger(spark, tables).count()


def test_delivery_fits_its_model_to_the_delivered_history(spark, data_dir, monkeypatch):
    plans = []

    def materialise(df, path):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    monkeypatch.setattr(simulation, "materialise", materialise)
    simulation.write_results_job(spark, os.path.join(data_dir, "sf0.001"))
    assert len(plans) == 1
    assert "WindowGroupLimit" not in plans[0] and "quote_lines" not in plans[0]
