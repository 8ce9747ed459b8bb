"""Momentum backtest of price tracks with one shared cash balance.

Input is any table of dense days ``1..T`` per leg (a simulated picked path
or an actual history), keyed by a portfolio key such as ``job_id`` plus
``position``.  The rule: the signal of day ``d`` is ``(signal of d-1 +
pct_change of d) / d`` starting from 0; BUY when it is ``>= 0`` and SELL the
whole holding otherwise; after the last day every holding is sold.

Everything up to the signal is declarative.  The ledger itself is a strict
sequence -- each purchase is floored from the cash that earlier trades in
other symbols left -- so it is one fold over each portfolio's rows in
order.  A task folds its portfolios one after the other and keeps only the
holdings and the latest day of the current one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEG_KEYS = ("job_id", "position")

#: Days after which a momentum signal has left no trace in later ones: dividing
#: by as many growing day numbers takes any double below the smallest one.
MEMORY = 192


def path_changes(prices: DataFrame, keys: Sequence[str] = LEG_KEYS) -> DataFrame:
    """change and pct_change along each leg; both are exactly 0 on day 1."""
    w = Window.partitionBy(*keys).orderBy("day")
    prev = F.coalesce(F.lag("price").over(w), F.col("price"))
    change = F.col("price") - prev
    return prices.withColumn("change", change).withColumn(
        "pct_change", F.try_divide(F.col("change"), prev)
    )


def momentum_signal(
    changes: DataFrame, keys: Sequence[str] = LEG_KEYS, mode: str = "recursive"
) -> DataFrame:
    """Adds ``signal`` per leg and day.

    ``mode='recursive'``: ``signal[d] = (signal[d-1] + pct_change[d]) / d``
    with ``signal[0] = 0`` -- the running value is divided again every day,
    so the latest change dominates.  A NULL change nulls that day and every
    later one.  Each day folds the last ``MEMORY`` changes of its leg, so the
    time grows with the days and not with their square.

    ``mode='mean'``: the arithmetic mean of pct_change over days ``1..d``,
    NULL when any of them is NULL.
    """
    if mode == "mean":
        w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        complete = F.count("pct_change").over(w) == F.count(F.lit(1)).over(w)
        return changes.withColumn("signal", F.when(complete, F.avg("pct_change").over(w)))
    if mode != "recursive":
        raise ValueError("mode must be 'recursive' or 'mean'")

    leg = Window.partitionBy(*keys).orderBy("day")
    recent = F.collect_list(F.struct("day", "pct_change")).over(leg.rowsBetween(1 - MEMORY, Window.currentRow))
    folded = F.aggregate(recent, F.lit(0.0), lambda m, x: (m + x["pct_change"]) / x["day"])
    # An unknown change leaves every later signal unknown.
    known = ~F.max(F.col("pct_change").isNull()).over(leg.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return changes.withColumn("signal", F.when(known, folded))


def trade_outlook(signals: DataFrame) -> DataFrame:
    """``BUY`` when the signal is 0 or above, ``SELL`` when below or NULL."""
    return signals.withColumn(
        "outlook", F.when(F.col("signal") >= 0, F.lit("BUY")).otherwise(F.lit("SELL"))
    )


def trade_sequence(legs: DataFrame, key: str = "job_id") -> DataFrame:
    """The order in which shared cash is spent: by day, then by position.

    ``legs`` has ``key``, position, symbol, n_symbols (K) and days (T);
    ``seq = (day - 1) * K + position``.
    """
    days = legs.withColumn("day", F.explode(F.sequence(F.lit(1), F.col("days"))))
    seq = (F.col("day") - 1).cast("bigint") * F.col("n_symbols") + F.col("position")
    return days.select(key, seq.alias("seq"), "day", "position", "symbol")


LEDGER_COLUMNS = [
    "seq",
    "day",
    "position",
    "symbol",
    "price",
    "signal",
    "outlook",
    "quantity",
    "market_cost",
    "cash",
    "is_liquidation",
    "insufficient_funds",
]


def _ledger_schema(key: str, key_type: T.DataType, extra: Sequence[tuple[str, T.DataType]]):
    fields = [
        T.StructField(key, key_type),
        T.StructField("seq", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
    ]
    fields += [T.StructField(name, dtype) for name, dtype in extra]
    fields += [
        T.StructField("price", T.DoubleType()),
        T.StructField("signal", T.DoubleType()),
        T.StructField("outlook", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("market_cost", T.DoubleType()),
        T.StructField("cash", T.DoubleType()),
        T.StructField("is_liquidation", T.BooleanType()),
        T.StructField("insufficient_funds", T.BooleanType()),
    ]
    return T.StructType(fields)


def _make_fold(key: str, names: list[str]):
    """The ledger fold over sorted rows of whole portfolios; nested so workers need no package."""

    def fold(batches):
        import math

        import numpy as np
        import pyarrow as pa

        def numbers(rows, name):
            # Missing numbers become NaN, which spreads through the cash like any unknown price.
            return rows.column(name).to_numpy(zero_copy_only=False).astype("float64")

        def ledger(rows, quantity, cash, short, closing):
            day, position, k = (rows.column(c).to_numpy(zero_copy_only=False).astype("int64") for c in ("day", "position", "n_symbols"))
            quantity = np.array(quantity, dtype="int64")
            buys = (numbers(rows, "signal") >= 0) & (not closing)
            columns = {name: rows.column(name) for name in names if name in rows.schema.names} | {
                "seq": pa.array((day - (not closing)) * k + position),
                "outlook": pa.array(np.where(buys, "BUY", "SELL").tolist(), pa.string()),
                "quantity": pa.array(quantity),
                "market_cost": pa.array(np.abs(quantity) * numbers(rows, "price"), from_pandas=True),
                "cash": pa.array(np.array(cash, dtype="float64"), from_pandas=True),
                "is_liquidation": pa.array([closing] * len(quantity), pa.bool_()),
                "insufficient_funds": pa.array(short, pa.bool_()),
            }
            return pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)

        cash, held = 0.0, {}
        today = None  # rows of the open portfolio's latest day, traded already
        for batch in batches:
            if not batch.num_rows:
                continue
            start = today.num_rows if today is not None else 0
            rows = pa.Table.from_batches([today, batch] if start else [batch]).combine_chunks().to_batches()[0]
            owners = rows.column(key).dictionary_encode("encode").indices.to_pylist()
            day, position = rows.column("day").to_pylist(), rows.column("position").to_pylist()
            price, signal, funds = (numbers(rows, c).tolist() for c in ("price", "signal", "funds"))
            k = rows.column("n_symbols").to_pylist()
            quantities, balances, short = [], [], []
            sold, sold_quantities, sold_balances = [], [], []
            first = 0  # where the latest day of the open portfolio starts
            for i in range(start, len(owners)):
                if i == 0 or owners[i] != owners[i - 1]:
                    for j in range(first, i):
                        qty = -held.pop(position[j], 0)
                        cash -= qty * price[j]
                        sold.append(j)
                        sold_quantities.append(qty)
                        sold_balances.append(cash)
                    cash, held, first = funds[i], {}, i
                elif day[i] != day[i - 1]:
                    first = i
                qty, poor = 0, False
                if signal[i] >= 0:
                    if not cash > price[i]:
                        poor = True
                    elif price[i] > 0:
                        qty = math.floor((funds[i] if signal[i] == 0 else cash) / k[i] / price[i])
                    # A free share has no finite purchase size; buy nothing.
                    held[position[i]] = held.get(position[i], 0) + qty
                else:
                    qty = -held.pop(position[i], 0)
                cash -= qty * price[i]
                quantities.append(qty)
                balances.append(cash)
                short.append(poor)
            yield ledger(rows.slice(start), quantities, balances, short, False)
            if sold:
                yield ledger(rows.take(pa.array(sold)), sold_quantities, sold_balances, [False] * len(sold), True)
            today = rows.slice(first)
        if today is not None:
            quantities, balances = [], []
            for place, paid in zip(today.column("position").to_pylist(), numbers(today, "price").tolist()):
                quantities.append(-held.pop(place, 0))
                cash -= quantities[-1] * paid
                balances.append(cash)
            yield ledger(today, quantities, balances, [False] * len(balances), True)

    return fold


def backtest_ledger(
    signals: DataFrame,
    key: str = "job_id",
    extra: Sequence[str] = (),
) -> DataFrame:
    """The trade ledger of every portfolio, ``(T + 1) * K`` rows each.

    ``signals`` has ``key``, day, position, symbol, price, signal, funds and
    n_symbols (K), with dense days ``1..T`` for each position.  BUY when the
    signal is ``>= 0``: if cash is above the price, buy ``floor(budget /
    price)`` shares with ``budget = funds / K`` when the signal is exactly 0
    and ``cash / K`` otherwise; else buy nothing and flag
    ``insufficient_funds``.  SELL sells the symbol's whole holding, never
    short.  After day T, one liquidation SELL per position at day T's price.
    ``cash = previous cash - quantity * price``; it may go negative.
    ``extra`` columns (such as ``trade_date``) are carried to the ledger.
    """
    key_type = signals.schema[key].dataType
    extra_fields = [(c, signals.schema[c].dataType) for c in extra]
    schema = _ledger_schema(key, key_type, extra_fields)
    needed = [key, "day", "position", "symbol", "price", "signal", "funds", "n_symbols", *extra]
    # One pass over sorted rows: millions of short portfolios cost no more than a few long ones.
    return (
        signals.select(*needed)
        .repartition(key)
        .sortWithinPartitions(key, "day", "position")
        .mapInArrow(_make_fold(key, schema.names), schema)
    )


def ledger_buys(ledger: DataFrame) -> DataFrame:
    """Purchase decisions, zero-share buys for lack of cash included."""
    return ledger.where(F.col("outlook") == "BUY")


def ledger_sells(ledger: DataFrame) -> DataFrame:
    """Ordinary sales (not the final liquidation)."""
    return ledger.where((F.col("outlook") == "SELL") & ~F.col("is_liquidation"))


def final_liquidation(ledger: DataFrame) -> DataFrame:
    """The closing sales after the last day, one per position."""
    return ledger.where(F.col("is_liquidation"))


def holdings(ledger: DataFrame, key: str = "job_id") -> DataFrame:
    """Shares of the row's symbol held after every ledger row."""
    w = (
        Window.partitionBy(key, "position")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ledger.withColumn("held", F.sum("quantity").over(w))


def portfolio_pnl(ledger: DataFrame, funds: DataFrame, key: str = "job_id") -> DataFrame:
    """Starting funds, final cash (cash of the last row) and percentage change."""
    final = ledger.groupBy(key).agg(F.max_by("cash", "seq").alias("final_cash"))
    return funds.select(key, "funds").join(final, key).select(
        key,
        "funds",
        "final_cash",
        ((F.col("final_cash") - F.col("funds")) * F.lit(100.0) / F.col("funds")).alias("pnl_pct"),
    )


def ledger_first_rows(ledger: DataFrame, key: str = "job_id", per_symbol: int = 252) -> DataFrame:
    """The first ``per_symbol * K`` rows of each ledger, as a report shows them."""
    k = F.max("position").over(Window.partitionBy(key))
    return (
        ledger.withColumn("_k", k)
        .where(F.col("seq") <= F.lit(per_symbol) * F.col("_k"))
        .drop("_k")
    )
