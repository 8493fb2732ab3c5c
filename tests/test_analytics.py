"""Analytics queries against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from pricebook.plans import analytics as A
from pricebook.plans import analytics_sql as S

from compare import assert_same_rows

CASES = [
    ("clean_prices", S.CLEAN_PRICES),
    ("daily_returns", S.DAILY_RETURNS),
    ("read_ledger", S.READ_LEDGER),
    ("normalize_trades", S.NORMALIZE_TRADES),
    ("held_tickers", S.HELD_TICKERS),
    ("held_prices", S.HELD_PRICES),
    ("positions_as_of", S.POSITIONS_AS_OF),
    ("value_positions", S.VALUE_POSITIONS),
    ("running_cost", S.RUNNING_COST),
    ("component_gains", S.COMPONENT_GAINS),
    ("current_holdings", S.CURRENT_HOLDINGS),
    ("portfolio_totals", S.PORTFOLIO_TOTALS),
    ("portfolio_returns", S.PORTFOLIO_RETURNS),
    ("ticker_stats", S.TICKER_STATS),
    ("portfolio_stats", S.PORTFOLIO_STATS),
    ("held_stats", S.HELD_STATS),
    ("current_stats", S.CURRENT_STATS),
    ("lowest_mean_tickers", S.LOWEST_MEAN_TICKERS),
    ("risk_return_profile", S.RISK_RETURN_PROFILE),
    ("allocation_shares", S.ALLOCATION_SHARES),
    ("holding_period_stats", S.HOLDING_PERIOD_STATS),
    ("split_adjusted_prices", S.SPLIT_ADJUSTED_PRICES),
    ("dividend_total_returns", S.DIVIDEND_TOTAL_RETURNS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, sql):
    for tables_dir in (sf001, odd):
        assert_same_rows(getattr(A, name)(spark, tables_dir), tables_dir, sql)


def test_performance_is_sorted(spark, sf001):
    assert_same_rows(A.portfolio_performance(spark, sf001), sf001, S.PORTFOLIO_PERFORMANCE, ordered=True)
