"""Realized gains, drawdowns, index comparison, risk contributions and regional markets.

Each query against its reference SQL on stored tables, and against worked examples and plain loops. All rows are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pricebook.operators import performance as X
from pricebook.plans import analytics as A
from pricebook.plans import performance as PF
from pricebook.plans import performance_sql as S
from pricebook.plans import universe as UV

from compare import assert_same_rows

CASES = [
    (PF.realized_gains, S.REALIZED_GAINS),
    (PF.portfolio_drawdowns, S.PORTFOLIO_DRAWDOWNS),
    (PF.index_relative_performance, S.INDEX_RELATIVE_PERFORMANCE),
    (PF.risk_contributions, S.RISK_CONTRIBUTIONS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, odd, query, sql):
    assert sum(assert_same_rows(query(spark, tables_dir), tables_dir, sql) for tables_dir in (sf001, odd)) > 0


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def trades(spark, rows):
    return spark.createDataFrame([(t, d, v if v is None else Decimal(v)) for t, d, v in rows], "ticker string, date date, volume decimal(38,9)")


def prices(spark, closes):
    return spark.createDataFrame([("A", day(n), c) for n, c in closes.items()], "ticker string, date date, close double")


def falls(spark, growth):
    performance = spark.createDataFrame([(day(n), None if g is None else g - 1) for n, g in growth.items()], "date date, cumulative_return double")
    totals = spark.createDataFrame([(day(n),) for n in range(9)], "date date")
    found = X.drawdowns(performance, totals).orderBy("peak_date").collect()
    return [tuple((d - day(0)).days if d else None for d in r[:3]) + (round(r.depth, 9), r.days) for r in found]


def test_drawdowns_end_at_the_old_high(spark):
    assert falls(spark, {1: 1.5, 2: 1.0, 3: 1.25, 4: 1.75}) == [(1, 4 - 2, 4, round(-1 / 3, 9), 2)]
    assert falls(spark, {1: 1.5, 2: 0.75, 3: 0.75, 4: 1.5, 5: 1.25}) == [(1, 2, 4, -0.5, 2), (4, 5, None, round(-1 / 6, 9), 1)]
    assert falls(spark, {1: None, 2: 0.5, 3: 1.0}) == [(0, 2, 3, -0.5, 1)]
    assert falls(spark, {1: 1.0, 2: 1.25}) == falls(spark, {}) == []


def test_an_index_counts_from_its_latest_close_up_to_the_start(spark):
    performance = spark.createDataFrame([(day(n), 0.25) for n in (3, 4)], "date date, cumulative_return double")
    totals = spark.createDataFrame([(day(n),) for n in (2, 3, 4)], "date date")
    indices = spark.createDataFrame([("East", "^E"), ("West", "^W"), ("None", "^N")], "region string, index_ticker string")
    closes = spark.createDataFrame([("^E", day(1), 100.0), ("^E", day(3), 110.0), ("^W", day(3), 7.0)], "ticker string, date date, close double")
    found = {(r.region, (r.date - day(0)).days): r.index_return and round(r.index_return, 9)
             for r in X.index_relative_performance(performance, totals, indices, closes).collect()}
    assert found == {("East", 3): 0.1, ("East", 4): 0.1, ("West", 3): None, ("West", 4): None, ("None", 3): None, ("None", 4): None}


def test_risk_shares_sum_to_one(spark, sf001):
    rows = PF.risk_contributions(spark, sf001).collect()
    assert sum(r.risk_share for r in rows) == pytest.approx(1)
    one = spark.createDataFrame([("A", 1.0)], "ticker string, value_share double")
    returns = spark.createDataFrame([("A", day(1), 0.1), ("A", day(2), 0.3)], "ticker string, date date, return double")
    dates = spark.createDataFrame([(day(n),) for n in (1, 2, 3)], "date date")
    assert X.risk_contributions(one, returns, dates).first().risk_share == pytest.approx(1)
    assert X.risk_contributions(one, returns, dates.limit(1)).first().risk_share is None


def test_regional_markets_compound_the_mean_return(spark):
    listed = spark.createDataFrame([("East", "A"), ("East", "A"), ("East", "B"), ("West", "B"), ("North", "Z")], "region string, ticker string")
    returns = spark.createDataFrame([("A", day(1), 0.1), ("B", day(1), 0.3), ("B", day(2), 0.5)], "ticker string, date date, return double")
    markets = X.regional_market_performance(listed, returns)
    found = {(r.region, (r.date - day(0)).days): (r.tickers, round(r.market_return, 9), round(r.cumulative_return, 9)) for r in markets.collect()}
    assert found == {("East", 1): (2, 0.2, 0.2), ("East", 2): (1, 0.5, 0.8), ("West", 1): (1, 0.3, 0.3), ("West", 2): (1, 0.5, 0.95)}
    east = X.regional_market_stats(markets).where("region = 'East'").first()
    assert (east.days, round(east.mean_daily_return, 9), round(east.std_daily_return, 9), round(east.annualized_volatility, 9)) == (2, 0.35, 0.212132034, 3.367491648)
    assert east.annualized_return == pytest.approx(1.8 ** 126 - 1)


def test_regional_markets_of_stored_tables_match_a_plain_version(spark, sf0001):
    regions, sums = defaultdict(set), defaultdict(list)
    for r in UV.build_instruments(spark, sf0001).collect():
        regions[r.ticker].add(r.region)
    for r in A.daily_returns(spark, sf0001).collect():
        for region in regions.get(r.ticker, ()):
            sums[region, r.date].append(r["return"])
    expected, level = {}, defaultdict(lambda: 1.0)
    for (region, date), found in sorted(sums.items()):
        level[region] *= 1 + sum(found) / len(found)
        expected[region, date] = (len(found), level[region] - 1)
    rows = PF.regional_market_performance(spark, sf0001).collect()
    assert len(rows) == len(expected) > 0
    assert all(r.tickers == expected[r.region, r.date][0] and r.cumulative_return == pytest.approx(expected[r.region, r.date][1], rel=1e-9, abs=1e-9) for r in rows)
