"""Known-good figures of the model and the momentum rule, reproduced exactly."""

import datetime
import math
from statistics import NormalDist

import pytest

from pricepaths.functions.draws import hash_uniform
from pricepaths.functions.normal import normal_quantile
from pricepaths.operators import backtest as bt
from pricepaths.operators import returns as ret
from pricepaths.operators import scenarios as sc


def test_float_returns_match_known_digits(spark):
    closes = [89.813, 89.625, 91.688, 91.125, 90.188]
    days = [datetime.date(1999, 11, d) for d in (22, 23, 24, 26, 29)]
    history = spark.createDataFrame(
        [("f/", "MSFT", d, c) for d, c in zip(days, closes)],
        "folder string, symbol string, trade_date date, close double",
    )
    rows = ret.daily_returns(history, price_type="float").orderBy("trade_date").collect()
    assert rows[0]["change"] is None and rows[0]["log_return"] is None
    expected = [
        (-0.18800354, -0.002093277505804041, -0.002095471473418915),
        (2.0630035, 0.023018170600156904, 0.02275724888423533),
        (-0.56300354, -0.00614042751834165, -0.00615935747519754),
        (-0.93699646, -0.010282540027006173, -0.010335770552782527),
    ]
    for row, (change, pct, log_return) in zip(rows[1:], expected):
        assert row["change"] == pytest.approx(change, rel=1e-7)
        assert row["pct_change"] == pytest.approx(pct, rel=1e-15)
        assert row["log_return"] == pytest.approx(log_return, rel=1e-13)


def test_drift_and_deviation_identities(spark):
    stats = spark.createDataFrame(
        [(1.0144483073271711e-4, 4.511899231076514e-4)], "mean double, variance double"
    )
    row = ret.drift(stats).first()
    assert row["drift"] == pytest.approx(-1.241501308211086e-4, rel=1e-15)
    assert math.sqrt(4.511899231076514e-4) == pytest.approx(0.021241231675862192, rel=1e-15)


def test_growth_factor_golden(spark):
    draws = spark.createDataFrame(
        [(7.563548659245546e-5, 0.0327378789637775, 0.00626383329827962)],
        "drift double, stddev double, u double",
    )
    assert sc.growth_factors(draws).first()["factor"] == 0.9215776135302319


def test_normal_quantile_equals_the_stdlib_algorithm(spark):
    us = [1e-300, 1e-20, 1e-10, 1e-5, 0.001, 0.02425, 0.075, 0.3, 0.5, 0.5 + 1e-9, 0.7, 0.925,
          0.97575, 0.999, 1 - 1e-10, 1 - 1e-16]
    df = spark.createDataFrame([(u,) for u in us], "u double")
    got = [r["z"] for r in df.select("u", normal_quantile("u").alias("z")).orderBy("u").collect()]
    want = [NormalDist().inv_cdf(u) for u in sorted(us)]
    for g, w in zip(got, want):
        assert g == pytest.approx(w, rel=1e-15, abs=1e-15)


def test_normal_quantile_outside_unit_interval_is_null(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-0.5,), (None,)], "u double")
    assert all(r["z"] is None for r in df.select(normal_quantile("u").alias("z")).collect())


def test_key_hashed_draws_are_the_documented_values(spark):
    df = spark.createDataFrame([("42", "S0000", 1, 1), ("42", "S0000", 1, 2)], "s string, sym string, p int, d int")
    got = [r["u"] for r in df.select(hash_uniform("s", "sym", "p", "d").alias("u")).orderBy("d").collect()]
    assert got == [0.35791905998714457, 0.9501224629929196]


MATRIX = {
    1: [147.7382310386384, 152.44825724026444, 150.62817424904205, 151.3056242219476],
    2: [149.57309488489616, 146.94372665656476, 144.39749699725647, 143.73321953105386],
    3: [151.38360286904722, 148.17021606888645, 149.00135167825218, 156.29962733093882],
    4: [143.93718738358982, 144.78228352084327, 144.68636798388823, 149.1660503436783],
    5: [148.10418911170942, 152.19283708684793, 149.40161433218884, 146.19719683832446],
    6: [151.51272810879016, 153.2640550593828, 147.66921778183877, 147.26748850075634],
}
START = 149.6199951171875


# Price tracks of a known 20-day run; positions AMZN 1, AAPL 2, MSFT 3.
TRACKS = [
    (1745.530029296875, 263.19000244140625, 149.6199951171875),
    (1821.1505181370044, 245.86861972824198, 151.51272810879016),
    (1842.0135754749651, 236.26625334697493, 153.2640550593828),
    (1907.220146046128, 247.32655790614575, 147.66921778183877),
    (1972.7715829167523, 244.26782556068173, 147.26748850075634),
    (1994.071770222609, 253.2189474651591, 144.31455586087606),
    (1994.2138320221031, 237.6563380159748, 143.54340814327054),
    (2019.9112511464944, 237.96931824156454, 142.29968570007847),
    (1995.7709519117618, 244.51648211516803, 142.50286804611562),
    (1980.7407165829306, 238.2054404982603, 145.24852981758028),
    (1770.6761004314574, 243.07697107036714, 143.5419340713539),
    (1834.739585534063, 241.70242201788227, 143.75985101142336),
    (1879.1428802094172, 258.35531059537425, 140.40340522632485),
    (1905.9185583861854, 263.62091737609353, 148.2504573042822),
    (1823.1254368937944, 279.93822874993515, 148.4925006079745),
    (1771.3343008127158, 291.19639873865896, 142.51259154580487),
    (1720.7059778289665, 291.57635599582824, 142.95215598987642),
    (1775.108971138221, 315.07294959087864, 146.29724832856883),
    (1798.5537952264597, 345.16677271885436, 141.6084479027531),
    (1840.1019323865196, 332.8855455149993, 141.75591456319827),
]
QUANTITIES = [
    (1, 12, 22), (0, -12, 10), (0, 0, 7), (0, 2, -39), (1, -2, 0), (0, 7, 0), (0, -7, 0),
    (0, 0, 0), (-2, 13, 15), (0, -13, 17), (0, 7, -32), (1, -7, 18), (0, 6, -18), (1, 5, 6),
    (-2, 6, 9), (0, 3, -15), (0, 4, 6), (0, 2, 3), (0, 0, -9), (0, -26, 0),
]
SIDES = ["BBB", "BSB", "BSB", "BBS", "BSS", "BBS", "BSS", "BSS", "SBB", "SSB", "SBS", "BSB",
         "BBS", "BBB", "SBB", "SBS", "SBB", "BBB", "BBS", "BSS"]
CASH = [1804.550048828125, 3239.8462044791268, 2166.9978190634474, 7431.4441967428675,
        5947.208264947478, 4174.675632691364, 5838.269998803187, 5838.269998803187,
        4513.554614437792, 5141.000334016311, 8032.803426807066, 5302.303477192559,
        6279.43290769416, 2165.9070186018143, 2796.096014418022, 4060.195691389118,
        2036.177331466547, 967.1396872990833, 2241.6157184238614, 10896.639901813844]


def _legs(spark, tracks, symbols, funds=10000.0):
    rows = [
        (7, pos + 1, sym, day + 1, prices[pos], funds, len(symbols))
        for day, prices in enumerate(tracks)
        for pos, sym in enumerate(symbols)
    ]
    return spark.createDataFrame(
        rows,
        "job_id long, position int, symbol string, day int, price double, funds double, n_symbols int",
    )


def _ledger(spark, tracks, symbols):
    signals = bt.momentum_signal(bt.path_changes(_legs(spark, tracks, symbols)))
    return signals, bt.backtest_ledger(signals).orderBy("seq").collect()


def test_known_signals(spark):
    signals, _ = _ledger(spark, TRACKS, ["AMZN", "AAPL", "MSFT"])
    amzn = [r["signal"] for r in signals.where("position = 1").orderBy("day").collect()][:4]
    assert amzn[0] == 0.0
    assert amzn[1:] == pytest.approx(
        [0.021661182440553723, 0.011039052943434985, 0.011609666873831307], rel=1e-15
    )


def test_known_ledger_is_exact(spark):
    _, ledger = _ledger(spark, TRACKS, ["AMZN", "AAPL", "MSFT"])
    assert len(ledger) == 63
    for day in range(20):
        rows = ledger[day * 3 : day * 3 + 3]
        assert tuple(r["quantity"] for r in rows) == QUANTITIES[day]
        assert "".join(r["outlook"][0] for r in rows) == SIDES[day]
        assert rows[-1]["cash"] == CASH[day]
    tail = ledger[60:]
    assert all(r["is_liquidation"] and r["outlook"] == "SELL" and r["quantity"] == 0 for r in tail)
    assert ledger[-1]["cash"] == 10896.639901813844
    pnl = bt.portfolio_pnl(
        spark.createDataFrame(ledger), spark.createDataFrame([(7, 10000.0)], "job_id long, funds double")
    ).first()
    assert pnl["pnl_pct"] == pytest.approx(8.966399018138436, rel=1e-13)


@pytest.mark.parametrize(
    "prices, day1, day2, liquidation, cash_before, cash_after, short",
    [
        ((10.0, 10.0, 10.0), (333, 333, 333), (0, 0, 0), (-333, -333, -333), 10.0, 10000.0,
         [True, True, True]),
        ((100.0, 100.0, 2000.0), (33, 33, 1), (33, 0, 0), (-66, -33, -1), -1900.0, 10000.0,
         [False, True, True]),
    ],
    ids=["cash_equal_to_price_buys_nothing", "overdraft"],
)
def test_flat_price_edge_cases(spark, prices, day1, day2, liquidation, cash_before, cash_after, short):
    _, ledger = _ledger(spark, [prices, prices], ["A", "B", "C"])
    assert tuple(r["quantity"] for r in ledger[0:3]) == day1
    assert tuple(r["quantity"] for r in ledger[3:6]) == day2
    assert tuple(r["quantity"] for r in ledger[6:9]) == liquidation
    assert ledger[5]["cash"] == pytest.approx(cash_before)
    assert ledger[8]["cash"] == pytest.approx(cash_after)
    assert [r["insufficient_funds"] for r in ledger[3:6]] == short
