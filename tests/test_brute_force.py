"""The signal and ledger folds against plain-Python replays on random tracks."""

import math
import random

import pytest

from pricepaths.operators import backtest as bt


def _signal(pcts):
    out, m = [], 0.0
    for d, p in enumerate(pcts, start=1):
        m = None if m is None or p is None else (m + p) / d
        out.append(m)
    return out


def test_signal_fold_equals_the_recurrence(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for leg in range(40):
        t = rng.randint(1, 60)
        pcts = [0.0] + [rng.choice([0.0, None if rng.random() < 0.05 else rng.gauss(0, 0.02)]) for _ in range(t - 1)]
        want[leg] = _signal(pcts)
        rows += [(1, leg, "S", d, 10.0, p) for d, p in enumerate(pcts, start=1)]
    df = spark.createDataFrame(rows, "job_id long, position int, symbol string, day int, price double, pct_change double")
    got = {}
    for r in bt.momentum_signal(df).collect():
        got.setdefault(r["position"], {})[r["day"]] = r["signal"]
    for leg, values in want.items():
        assert [got[leg][d] for d in range(1, len(values) + 1)] == values


def _ledger(tracks, funds):
    k, days = len(tracks), len(tracks[0])
    cash, held, out = funds, [0] * k, []
    signals = []
    for prices in tracks:
        pcts = [0.0] + [(prices[d] - prices[d - 1]) / prices[d - 1] for d in range(1, days)]
        signals.append(_signal(pcts))
    steps = [(d, p, False) for d in range(days) for p in range(k)] + [(days - 1, p, True) for p in range(k)]
    for d, p, liquidation in steps:
        price, signal = tracks[p][d], signals[p][d]
        if not liquidation and signal is not None and signal >= 0:
            q = math.floor((funds / k if signal == 0 else cash / k) / price) if cash > price else 0
        else:
            q = -held[p] if held[p] > 0 else 0
        held[p] += q
        cash -= q * price
        out.append((q, cash))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_ledger_fold_equals_a_plain_replay(spark, seed):
    rng = random.Random(seed)
    rows, want = [], {}
    for job in range(25):
        k, t = rng.randint(1, 4), rng.randint(1, 30)
        tracks = []
        for _ in range(k):
            price, track = rng.choice([5.0, 50.0, 400.0, 2500.0]), []
            for _ in range(t):
                if rng.random() < 0.6:
                    price = max(0.5, price * math.exp(rng.gauss(0, 0.05)))
                track.append(price)
            tracks.append(track)
        funds = rng.choice([1000.0, 10000.0])
        want[job] = _ledger(tracks, funds)
        rows += [(job, p + 1, f"S{p}", d + 1, tracks[p][d], funds, k) for p in range(k) for d in range(t)]
    legs = spark.createDataFrame(
        rows, "job_id long, position int, symbol string, day int, price double, funds double, n_symbols int"
    )
    ledger = bt.backtest_ledger(bt.momentum_signal(bt.path_changes(legs))).collect()
    got = {}
    for r in ledger:
        got.setdefault(r["job_id"], []).append((r["seq"], r["quantity"], r["cash"]))
    for job, expected in want.items():
        rows_ = [(q, c) for _, q, c in sorted(got[job])]
        assert [q for q, _ in rows_] == [q for q, _ in expected]
        assert [c for _, c in rows_] == pytest.approx([c for _, c in expected], rel=1e-12, abs=1e-9)


def test_ledger_of_portfolios_that_cross_batches_is_the_same(spark):
    # Invented prices; every third portfolio has one day only and one has no id.
    rows = [
        (job or None, p, "S", d, 10.0 + (job * 7 + d * p) % 5, (-1.0) ** (d // 2) if d > 1 else 0.0, 500.0, 2)
        for job in range(30) for d in range(1, 2 if job % 3 == 0 else 8) for p in (1, 2)
    ]
    signals = spark.createDataFrame(
        rows, "job_id long, position int, symbol string, day int, price double, signal double, funds double, n_symbols int"
    )
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole = sorted(bt.backtest_ledger(signals).collect(), key=str)
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        assert sorted(bt.backtest_ledger(signals).collect(), key=str) == whole
    finally:
        spark.conf.set(key, before)
    assert len(whole) == len(rows) + 2 * 30
    final = {r["job_id"]: r for r in sorted(whole, key=lambda r: r["seq"])}
    for job, last in final.items():
        trades = [r for r in whole if r["job_id"] == job]
        assert last["is_liquidation"] and last["cash"] == 500.0 - sum(r["quantity"] * r["price"] for r in trades)
        assert all(sum(r["quantity"] for r in trades if r["position"] == p) == 0 for p in (1, 2))
