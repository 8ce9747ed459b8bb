"""Portfolio weights with the smallest risk."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

WEIGHTS = (
    "job_id long, position int, symbol string, weight double, n_returns long, equal_stddev double, least_stddev double"
)


def least_risk(products: np.ndarray) -> np.ndarray:
    """Weights of 0 or above that add up to 1 and have the smallest ``w' products w``.

    This is the point nearest to the origin in the hull of the return series
    (Wolfe's method): take in the series that lowers the risk most, then move
    to the best mix of those taken, leaving out any whose weight falls to 0.
    """
    scale = products.diagonal().max() or 1.0
    products = products / scale
    taken = [int(products.diagonal().argmin())]
    weights = np.zeros(len(products))
    weights[taken] = 1.0
    # Without rounding no set of series comes up twice, since each has less risk than the one before.
    seen: set[frozenset[int]] = set()
    while frozenset(taken) not in seen:
        seen.add(frozenset(taken))
        slope = products @ weights
        risk, best = weights @ slope, int(slope.argmin())
        if best in taken or slope[best] >= risk - 1e-15:
            break
        taken = [*taken, best]
        while True:
            size = len(taken)
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = products[np.ix_(taken, taken)], 0.0
            goal = np.linalg.lstsq(system, np.append(np.zeros(size), 1.0), rcond=None)[0][:size]
            now = weights[taken]
            falling = goal <= 1e-14
            if not falling.any():
                weights[taken] = goal / goal.sum()
                break
            steps = np.full(size, np.inf)
            steps[falling] = now[falling] / np.maximum(now[falling] - goal[falling], 1e-300)
            moved = now + min(steps.min(), 1.0) * (goal - now)
            moved[steps.argmin()] = 0.0
            weights[taken] = np.maximum(moved, 0.0)
            taken = [i for i in taken if weights[i] > 0.0]
    return weights


def least_risk_weights(dates: DataFrame) -> DataFrame:
    """Per job and position the weight with which the daily return of the portfolio varies least.

    ``dates`` are a job's common dates (see :func:`pricepaths.operators.risk.common_dates`).
    A job needs more returns than symbols.  Each job is solved by itself, from
    its dates times symbols closes.
    """

    def solve(dates: pd.DataFrame) -> pd.DataFrame:
        dates = dates.sort_values("trade_date")
        closes = np.array(dates["closes"].tolist(), float)
        returns = closes[1:] / closes[:-1] - 1
        count, symbols = len(returns), closes.shape[1]
        if count <= symbols:
            return pd.DataFrame(columns=[c.split()[0] for c in WEIGHTS.split(", ")])
        centred = returns - returns.mean(axis=0)
        weights = least_risk(centred.T @ centred)

        def deviation(weights: np.ndarray) -> float:
            return float(np.sqrt(((centred @ weights) ** 2).sum() / (count - 1)))

        return pd.DataFrame(
            {
                "job_id": dates["job_id"].iloc[0],
                "position": np.asarray(dates["positions"].iloc[0], np.int32),
                "symbol": dates["symbols"].iloc[0],
                "weight": weights,
                "n_returns": count,
                "equal_stddev": deviation(np.full(symbols, 1 / symbols)),
                "least_stddev": deviation(weights),
            }
        )

    columns = dates.selectExpr(
        "job_id", "trade_date", "legs.position AS positions", "legs.symbol AS symbols", "legs.close AS closes"
    )
    return columns.groupBy("job_id").applyInPandas(solve, WEIGHTS)
