"""A hand-worked portfolio: three tickers over five days, three trades.

All prices and trades here are made up for the test. Expected values were
worked out by hand from the definitions of each relation.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pricebook.operators import bars as B
from pricebook.operators import portfolio as P
from pricebook.operators import risk as R
from pricebook.schemas import BAR_FEED, TRADE_LEDGER
from pricebook.sources.ledger import read_ledger

DAYS = [dt.date(2024, 1, d) for d in (4, 5, 8, 9, 10)]
CLOSES = {
    "AAA": [100, 110, 120, 90, 100],
    "BBB": [50, 50, 40, 50, 60],
    "CCC": [10, None, 20, 0, 10],
}


@pytest.fixture(scope="module")
def example(spark):
    landed = dt.datetime(2024, 1, 11, 7, 0, tzinfo=dt.timezone.utc)
    rows = []
    for ticker, closes in CLOSES.items():
        for day, close in zip(DAYS, closes):
            c = None if close is None else float(close)
            rows.append((1, landed, ticker, day, c, c, c, c, 1000, 0.0, 0.0))
    feed = spark.createDataFrame(rows, BAR_FEED)
    ledger = spark.createDataFrame(
        [
            ("AAA", "buy", "2024-01-05 15:00:00", "2", "shares"),
            ("BBB", "buy", "2024-01-06 10:30:00.5", "5", "shares"),
            ("AAA", "sell", "2024-01-09 16:00:00.25", "2", "shares"),
        ],
        TRADE_LEDGER,
    )
    prices = B.clean_prices(B.price_table_view(B.price_rows(feed)))
    trades = P.normalize_trades(read_ledger(ledger))
    returns = B.daily_returns(B.held_prices(prices, trades))
    holdings = P.holdings(returns, trades)
    performance = P.portfolio_performance(P.portfolio_returns(P.portfolio_totals(holdings)))
    stats = R.ticker_stats(B.daily_returns(prices))
    return {"feed": feed, "trades": trades, "holdings": holdings, "performance": performance, "stats": stats}


def _close(a, b, rel=1e-8):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=1e-12))


def test_row_id(spark, example):
    row = B.add_row_id(example["feed"]).where("ticker = 'AAA' AND date = DATE'2024-01-04'").first()
    assert bytes(row.unique_row_id).hex() == "b5bde1ae9730700106c935983a01ab6c"


def test_weekend_trade_moves_to_monday(example):
    dates = sorted(r.date for r in example["trades"].collect())
    assert dates == [dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 1, 9)]


def test_holdings(example):
    got = {(r.ticker, r.date.day): r for r in example["holdings"].collect()}
    expected = {
        ("AAA", 5): (110, 1 / 10, 2, 220, 220, 220),
        ("AAA", 8): (120, 1 / 11, 2, 0, 240, 220),
        ("AAA", 9): (90, -1 / 4, 0, -180, 0, 40),
        ("AAA", 10): (100, 1 / 9, 0, 0, 0, 40),
        ("BBB", 8): (40, -1 / 5, 5, 200, 200, 200),
        ("BBB", 9): (50, 1 / 4, 5, 0, 250, 200),
        ("BBB", 10): (60, 1 / 5, 5, 0, 300, 200),
    }
    assert set(got) == set(expected)
    for key, (close, ret, position, cash_flow, value, cost) in expected.items():
        r = got[key]
        assert r.close == close and _close(r["return"], ret)
        assert float(r.position) == position
        assert _close(r.cash_flow, cash_flow) and _close(r.market_value, value) and _close(r.cost, cost)


def test_performance(example):
    rows = example["performance"].collect()
    assert [r.date.day for r in rows] == [8, 9, 10]
    assert [r.total_cost for r in rows] == [420, 240, 240]
    assert [r.total_value for r in rows] == [440, 250, 300]
    assert [r.net_value for r in rows] == [20, 10, 60]
    for r, ret, cum in zip(rows, [1 / 21, -1 / 26, 1 / 5], [1 / 21, 2 / 273, 19 / 91]):
        assert _close(r.portfolio_return, ret) and _close(r.cumulative_return, cum)
    assert _close(rows[0].log_return, 0.046520016, rel=1e-7)


def test_ticker_and_portfolio_stats(example):
    stats = {r.ticker: r for r in example["stats"].collect()}
    expected = {
        "AAA": (0.013005051, 0.175531209, 0.0, 2.786471565),
        "BBB": (0.0625, 0.205649378, 9.736750480e4, 3.264582669),
        "CCC": (0.25, 1.060660172, 0.0, 16.837458240),
    }
    for ticker, values in expected.items():
        r = stats[ticker]
        got = (r.mean_daily_return, r.std_daily_return, r.annualized_return, r.annualized_volatility)
        assert all(_close(g, e, rel=1e-7) or abs(g - e) < 1e-9 for g, e in zip(got, values)), (ticker, got)
    p = R.portfolio_stats(example["performance"]).first()
    got = (p.mean_daily_return, p.std_daily_return, p.annualized_return, p.annualized_volatility)
    for g, e in zip(got, (0.069719170, 0.120757144, 8.270057818e6, 1.916960236)):
        assert _close(g, e, rel=1e-7)
    assert p.ticker == "historical portfolio"


def test_current_gains_and_profile(example):
    current = P.current_holdings(example["holdings"]).collect()
    assert [(r.ticker, float(r.position), r.individual_gain, r.market_value, r.cost, r.current_gain) for r in current] == [
        ("BBB", 5.0, 100.0, 300.0, 200.0, 100.0)
    ]
    gains = {(r.ticker, r.date.day): r for r in P.component_gains(example["holdings"]).collect()}
    assert gains[("AAA", 9)].net_value == -40 and gains[("AAA", 9)].current_value is None
    held = R.held_stats(example["stats"], example["trades"])
    current_df = P.current_holdings(example["holdings"])
    profile = R.risk_return_profile(
        held, R.current_stats(held, current_df), R.portfolio_stats(example["performance"]),
        R.lowest_mean_tickers(example["stats"]),
    )
    tags = sorted(r.tag for r in profile.collect())
    assert tags == ["all comp", "all comp", "current comp", "historical", "tickers", "tickers", "tickers"]
    shares = {r.ticker: r for r in R.allocation_shares(P.latest_holdings(example["holdings"])).collect()}
    assert shares["BBB"].value_share == 1.0 and shares["BBB"].gain_share == 1.0


def _returns(spark, second_day_cash_flow):
    totals = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 100.0, 100.0, 100.0, 0.0), (dt.date(2024, 1, 2), 0.0, second_day_cash_flow, 0.0, 0.0)],
        "date date, total_cost double, cash_flow double, total_value double, net_value double",
    )
    return P.portfolio_returns(totals).first()


def test_selling_everything_gives_minus_one_and_null_log(spark):
    # Sold at 120 after a price move: g = 0 / (100 - 120), so the return is -1 and ln is undefined.
    row = _returns(spark, -120.0)
    assert row.portfolio_return == -1.0 and row.log_return is None


def test_zero_denominator_gives_null_returns(spark):
    row = _returns(spark, -100.0)
    assert row.portfolio_return is None and row.log_return is None


def test_fused_holdings_match_the_worked_example(spark, example):
    prices = B.clean_prices(B.price_table_view(B.price_rows(example["feed"])))
    fused = P.holdings_from_prices(B.held_prices(prices, example["trades"]), example["trades"])
    assert fused.exceptAll(example["holdings"]).count() == 0
    assert example["holdings"].exceptAll(fused).count() == 0
