"""Weights of the lowest volatility: conditions of an optimum on stored tables, and small cases made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricebook.plans import analytics as A
from pricebook.plans import performance as PF


def test_open_positions_get_the_best_mix(spark, sf001):
    rows = {r.ticker: r for r in PF.lowest_risk_weights(spark, sf001).collect()}
    assert set(rows) == {r.ticker for r in A.allocation_shares(spark, sf001).collect()}
    free = [t for t, r in rows.items() if r.is_free]
    dates = {r.date: n for n, r in enumerate(A.portfolio_performance(spark, sf001).collect())}
    returns = np.zeros((len(dates), len(free)))
    counts = dict.fromkeys(rows, 0)
    for r in A.daily_returns(spark, sf001).where(F.col("ticker").isin(list(rows))).collect():
        if r.date in dates:
            counts[r.ticker] += 1
            if r.ticker in free:
                returns[dates[r.date], free.index(r.ticker)] = r["return"]
    assert set(free) == {t for t, n in counts.items() if n >= 0.9 * len(dates)} and free
    mix = returns @ [rows[t].target_share for t in free]
    assert all(np.cov(returns[:, i], mix)[0, 1] >= 0.999 * mix.var(ddof=1) for i in range(len(free)))
    assert sum(rows[t].target_share for t in free) == pytest.approx(1)
    assert sum(rows[t].trade_value for t in free) == pytest.approx(0, abs=1e-6 * sum(rows[t].market_value for t in free))
    assert [rows[t].target_volatility for t in free] == pytest.approx([mix.std(ddof=1) * 252 ** 0.5] * len(free))
