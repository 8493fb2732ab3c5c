"""Statements, money-weighted returns and return attribution: reference SQL, worked examples and plain versions.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebook.operators import accounts as C
from pricebook.plans import analytics as A
from pricebook.plans import performance as PF
from pricebook.plans import performance_sql as S

from compare import assert_same_rows

HOLDINGS = "ticker string, date date, close double, position decimal(38,9), market_value double, cash_flow double"


def holdings(spark, rows):
    return spark.createDataFrame([(t, d, c, None if p is None else Decimal(p), None if p is None else c * p, f) for t, d, c, p, f in rows], HOLDINGS)


def test_statements_match_reference_sql(spark, sf0001, odd):
    assert sum(assert_same_rows(PF.account_statement(spark, d), d, S.ACCOUNT_STATEMENT) for d in (sf0001, odd)) > 0


def test_statements_fill_months_without_prices(spark):
    rows = [("A", dt.date(2024, 1, 3), 10.0, 2, None), ("A", dt.date(2024, 1, 9), 12.0, 1, None), ("A", dt.date(2024, 1, 31), 15.0, 1, None),
            ("A", dt.date(2024, 4, 2), 20.0, None, None), ("B", dt.date(2024, 5, 2), 1.0, 3, None)]
    found = {(r.ticker, r.month.month): tuple(r)[2:] for r in C.account_statement(C.payments(holdings(spark, rows))).collect()}
    assert found == {("A", 1): (0, 8, 7, 15), ("A", 2): (15, 0, 0, 15), ("A", 3): (15, 0, 0, 15), ("A", 4): (15, -20, 5, 0),
                     ("A", 5): (0, 0, 0, 0), ("B", 5): (0, 3, 0, 3)}


def test_yearly_rates():
    assert C.yearly_rate([0, 730], [100, -121]) == pytest.approx(0.1)
    assert C.yearly_rate([0, 365], [100, -50]) == pytest.approx(-0.5)
    assert C.yearly_rate([0, 365], [100, -100]) == pytest.approx(0, abs=1e-12)
    assert C.yearly_rate([0, 365, 730], [100, -230, 132]) == pytest.approx(0.1)  # 0.2 fits as well
    assert C.yearly_rate([0, 365, 730], [100, -170, 72]) == pytest.approx(-0.1)  # -0.2 fits as well
    assert C.yearly_rate([0, 365, 730], [100, -100, 100]) is None
    assert C.yearly_rate([5], [3]) is C.yearly_rate([], []) is C.yearly_rate([0, 9], [100, 5]) is None


def test_random_rates_are_the_roots_closest_to_zero():
    rng = np.random.default_rng(5)
    rates = np.r_[np.linspace(-0.95, 0, 4000), np.linspace(0, 9, 20_000)[1:]]
    for _ in range(60):
        days = np.sort(rng.choice(2000, rng.integers(2, 9), replace=False))
        amounts = rng.normal(size=len(days)) * 100
        worth = (amounts / (1 + rates[:, None]) ** ((days - days[0]) / 365)).sum(axis=1)
        changes = np.flatnonzero(np.sign(worth[1:]) != np.sign(worth[:-1]))
        found = C.yearly_rate(days, amounts)
        if len(changes):
            nearest = min((rates[changes] + rates[changes + 1]) / 2, key=abs)
            assert found == pytest.approx(nearest, abs=1e-3)
        else:
            assert found is None or not rates[0] < found < rates[-1]


def test_returns_of_money_in_stored_tables(spark, sf0001):
    """Gains equal those of the statements, and each rate makes the payments worth nothing."""
    paid = C.payments(A.running_cost(spark, sf0001)).collect()
    gains, flows, last = defaultdict(float), defaultdict(lambda: defaultdict(float)), {}
    for r in PF.account_statement(spark, sf0001).collect():
        gains[r.ticker] += r.gain
    for r in sorted(paid, key=lambda r: r.date):
        last[r.ticker] = r
        for name in (r.ticker, C.ALL_TICKERS):
            flows[name][r.date] += r.paid_in
    for r in last.values():
        for name in (r.ticker, C.ALL_TICKERS):
            flows[name][r.date] -= r.market_value
    gains[C.ALL_TICKERS] = sum(gains.values())
    found = {r.ticker: r for r in PF.money_weighted_returns(spark, sf0001).collect()}
    assert found.keys() == flows.keys() == gains.keys() and any(r.yearly_return is not None for r in found.values())
    for name, r in found.items():
        assert (r.first_date, r.last_date) == (min(flows[name]), max(flows[name]))
        assert r.gain == pytest.approx(gains[name], rel=1e-9, abs=1e-6)
        if r.yearly_return is not None:
            worth = [a / (1 + r.yearly_return) ** ((d - r.first_date).days / 365) for d, a in flows[name].items()]
            assert abs(sum(worth)) <= 1e-6 * sum(map(abs, worth))


def test_contributions_add_up(spark, sf0001):
    rows, sums = PF.return_attribution(spark, sf0001).collect(), defaultdict(lambda: [0.0, 0.0])
    assert len({(r.date, r.region, r.sector) for r in rows}) == len(rows)
    for r in rows:
        if r.contribution is not None and r.value_share is not None:
            sums[r.date][0] += r.contribution
            sums[r.date][1] += r.value_share
    returns = {r.date: r.portfolio_return for r in A.portfolio_returns(spark, sf0001).collect()}
    assert {r.date for r in rows} == returns.keys()
    assert sums and all(v == pytest.approx([returns[d], 1]) for d, v in sums.items() if returns[d] is not None)


def test_a_group_counts_on_the_day_after_it_was_held(spark):
    days = [dt.date(2024, 1, n) for n in (1, 2, 3)]
    held = holdings(spark, [("A", days[0], 100.0, 1, 0.0), ("B", days[0], 50.0, 2, 0.0), ("A", days[1], 110.0, 1, 0.0),
                            ("B", days[1], 45.0, 2, 0.0), ("A", days[2], 110.0, 1, None)])
    totals = held.groupBy("date").agg(F.sum("market_value").alias("total_value"), F.sum("cash_flow").alias("cash_flow"))
    listed = spark.createDataFrame([("A", "UK", "x", None, "i", "e"), ("A", "UK", "x", "Tech", "i", "e"), ("A", None, "a", "Other", "i", "e"), ("B", "", "b", "", "i", "e")],
                                   "ticker string, region string, company string, sector string, industry string, exchange string")
    found = {(r.date.day, r.region, r.sector): (r.market_value, r.value_share, r.contribution) for r in
             C.return_attribution(held, totals, C.ticker_sectors(listed)).collect()}
    assert found == {(2, "UK", "Tech"): (110, 0.55, 0.05), (2, "unknown", "unknown"): (90, 0.45, -0.05),
                     (3, "UK", "Tech"): (110, 1, None), (3, "unknown", "unknown"): (0, 0, None)}
