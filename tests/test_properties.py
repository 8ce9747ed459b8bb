"""Laws of the scenario and backtest operators, checked on generated legs."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from pricepaths.operators import backtest as bt
from pricepaths.operators import scenarios as sc


def _legs(spark, rows):
    return spark.createDataFrame(
        rows,
        "job_id long, position int, symbol string, days int, paths int, seed_tag string, "
        "drift double, stddev double, last_close double, funds double, n_symbols int",
    )


def _paths(legs):
    return sc.price_paths(sc.growth_factors(sc.scenario_draws(legs)))


def test_day_one_is_last_close_and_zero_volatility_is_deterministic(spark):
    legs = _legs(spark, [(1, 1, "AAA", 15, 4, "7", 0.001, 0.0, 50.0, 1000.0, 1),
                         (2, 1, "BBB", 3, 2, "7", 0.0, 0.02, 0.0, 1000.0, 1)])
    rows = _paths(legs).collect()
    for r in rows:
        if r["job_id"] == 1:
            assert r["price"] == pytest.approx(50.0 * math.exp(0.001 * (r["day"] - 1)), rel=1e-12)
        else:
            assert r["price"] == 0.0
    assert len(rows) == 15 * 4 + 3 * 2


def test_results_do_not_depend_on_partitioning(spark):
    legs = _legs(spark, [(j, p, f"S{p}", 12, 5, str(j % 2), 0.0005, 0.02, 90.0 + p, 1e4, 3)
                         for j in range(1, 6) for p in range(1, 4)])
    one = {(r["job_id"], r["position"], r["path_id"], r["day"]): r["price"] for r in _paths(legs.coalesce(1)).collect()}
    many = {(r["job_id"], r["position"], r["path_id"], r["day"]): r["price"] for r in _paths(legs.repartition(7)).collect()}
    assert one == many


def test_equal_seed_gives_equal_draws_and_other_seeds_differ(spark):
    legs = _legs(spark, [(1, 1, "AAA", 5, 3, "11", 0.0, 0.01, 10.0, 1e4, 1),
                         (2, 1, "AAA", 5, 3, "11", 0.0, 0.01, 10.0, 1e4, 1),
                         (3, 1, "AAA", 5, 3, "job3", 0.0, 0.01, 10.0, 1e4, 1)])
    draws = sc.scenario_draws(legs).select("job_id", "path_id", "day", "u").collect()
    by_job = {}
    for r in draws:
        by_job.setdefault(r["job_id"], {})[(r["path_id"], r["day"])] = r["u"]
    assert by_job[1] == by_job[2]
    assert by_job[1] != by_job[3]


def test_draws_are_uniform_and_factors_log_normal(spark):
    legs = _legs(spark, [(1, 1, "AAA", 100, 200, "3", 0.001, 0.03, 10.0, 1e4, 1)])
    factors = sc.growth_factors(sc.scenario_draws(legs)).select("u", "factor").collect()
    us = sorted(r["u"] for r in factors)
    n = len(us)
    ks = max(max((i + 1) / n - u, u - i / n) for i, u in enumerate(us))
    assert all(0.0 < u < 1.0 for u in us)
    assert ks < 1.95 / math.sqrt(n)
    logs = [math.log(r["factor"]) for r in factors]
    mean = sum(logs) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in logs) / (n - 1))
    assert abs(mean - 0.001) < 4 * 0.03 / math.sqrt(n)
    assert abs(sd - 0.03) < 0.03 * 4 / math.sqrt(2 * n)


def test_consecutive_days_are_uncorrelated(spark):
    legs = _legs(spark, [(1, 1, "AAA", 50, 100, "5", 0.0, 0.01, 10.0, 1e4, 1)])
    draws = sc.scenario_draws(legs).select("path_id", "day", "u").collect()
    u = {(r["path_id"], r["day"]): r["u"] for r in draws}
    pairs = [(u[(p, d)], u[(p, d + 1)]) for p in range(1, 101) for d in range(1, 50)]
    n = len(pairs)
    mx = sum(a for a, _ in pairs) / n
    my = sum(b for _, b in pairs) / n
    cov = sum((a - mx) * (b - my) for a, b in pairs)
    var = math.sqrt(sum((a - mx) ** 2 for a, _ in pairs) * sum((b - my) ** 2 for _, b in pairs))
    assert abs(cov / var) < 4 / math.sqrt(n)


def test_picks_are_uniform(spark):
    legs = _legs(spark, [(j, 1, "AAA", 1, 10, f"job{j}", 0.0, 0.01, 10.0, 1e4, 1) for j in range(2000)])
    counts = {r["picked_path"]: r["count"] for r in sc.pick_paths(legs).groupBy("picked_path").count().collect()}
    assert set(counts) <= set(range(1, 11))
    expected = 2000 / 10
    chi2 = sum((counts.get(k, 0) - expected) ** 2 / expected for k in range(1, 11))
    assert chi2 < 27.88  # chi-square critical value, 9 degrees of freedom, level 0.001


def test_ledger_laws_on_random_tracks(spark):
    legs = _legs(spark, [(j, p, f"S{p}", 30, 3, f"job{j}", 0.0, 0.05, 20.0 + 10 * p, 5000.0, 4)
                         for j in range(1, 21) for p in range(1, 5)])
    picked = sc.price_paths(sc.growth_factors(sc.scenario_draws(sc.pick_paths(legs), path_col="picked_path")))
    signals = bt.momentum_signal(bt.path_changes(picked))
    ledger = bt.holdings(bt.backtest_ledger(signals)).orderBy("job_id", "seq").collect()
    assert len(ledger) == 20 * 31 * 4
    by_job = {}
    for r in ledger:
        by_job.setdefault(r["job_id"], []).append(r)
    for rows in by_job.values():
        cash = 5000.0
        for r in rows:
            assert r["held"] >= 0
            assert r["market_cost"] == pytest.approx(abs(r["quantity"]) * r["price"])
            if r["outlook"] == "BUY":
                assert r["quantity"] >= 0
                assert r["insufficient_funds"] == (not cash > r["price"])
            cash = cash - r["quantity"] * r["price"]
            assert r["cash"] == pytest.approx(cash, rel=1e-12, abs=1e-9)
        assert all(r["held"] == 0 for r in rows if r["is_liquidation"])
        assert [r["seq"] for r in rows] == list(range(1, 31 * 4 + 1))


def test_mean_signal_is_running_mean_and_recursive_divides_again(spark):
    rows = [(1, 1, "A", d, p) for d, p in enumerate([10.0, 11.0, 9.9, 10.89, 10.89], start=1)]
    legs = spark.createDataFrame(rows, "job_id long, position int, symbol string, day int, price double")
    changes = bt.path_changes(legs)
    rec = [r["signal"] for r in bt.momentum_signal(changes).orderBy("day").collect()]
    mean = [r["signal"] for r in bt.momentum_signal(changes, mode="mean").orderBy("day").collect()]
    pct = [0.0, 0.1, -0.1, 0.1, 0.0]
    m, want = 0.0, []
    for d, x in enumerate(pct, start=1):
        m = (m + x) / d
        want.append(m)
    assert rec == pytest.approx(want, abs=1e-12)
    assert mean == pytest.approx([sum(pct[:d]) / d for d in range(1, 6)], abs=1e-12)


def test_null_change_nulls_every_later_signal(spark):
    rows = [(1, 1, "A", 1, 10.0), (1, 1, "A", 2, 0.0), (1, 1, "A", 3, 5.0), (1, 1, "A", 4, 6.0)]
    legs = spark.createDataFrame(rows, "job_id long, position int, symbol string, day int, price double")
    sig = [r["signal"] for r in bt.momentum_signal(bt.path_changes(legs)).orderBy("day").collect()]
    assert sig[0] == 0.0 and sig[1] is not None
    assert sig[2] is None and sig[3] is None
    outlook = [r["outlook"] for r in bt.trade_outlook(bt.momentum_signal(bt.path_changes(legs))).orderBy("day").collect()]
    assert outlook[2:] == ["SELL", "SELL"]


def test_laplace_shocks_have_unit_variance(spark):
    df = spark.range(1, 20000).select(((F.col("id") - 0.5) / 19999.0).alias("u"))
    z = [r["z"] for r in df.select(sc.laplace_quantile(F.col("u")).alias("z")).collect()]
    var = sum(x * x for x in z) / len(z)
    assert var == pytest.approx(1.0, rel=0.02)
    assert NormalDist().inv_cdf(0.5) == 0.0


def test_sampling_from_all_paths_equals_generating_the_pick(spark):
    legs = _legs(spark, [(j, p, f"S{p}", 8, 6, f"job{j}", 0.0, 0.02, 50.0, 1e4, 2)
                         for j in range(1, 9) for p in range(1, 3)])
    full = sc.sample_paths(_paths(legs), legs)
    direct = sc.price_paths(sc.growth_factors(sc.scenario_draws(sc.pick_paths(legs), path_col="picked_path")))
    cols = ["job_id", "position", "path_id", "day", "price"]
    assert sorted(tuple(r) for r in full.select(*cols).collect()) == sorted(
        tuple(r) for r in direct.select(*cols).collect()
    )
