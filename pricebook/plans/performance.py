"""Realized gains, drawdowns, statements, comparisons with indices and markets, and sources of risk and return over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators import accounts as C
from pricebook.operators import bars as B
from pricebook.operators import lots as L
from pricebook.operators import performance as X
from pricebook.operators import portfolio as P
from pricebook.operators import risk as R
from pricebook.operators import weights as W
from pricebook.plans import analytics as A
from pricebook.plans import universe as UV
from pricebook.sources import tables as T


def realized_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realized gain of every closed lot, oldest shares first.

    Only bars of trading days in the ledger are read on, so the latest version is sought for a few of them.
    """
    nets = L.net_trades(A.normalize_trades(spark, tables_dir))
    traded = T.bar_feed(spark, tables_dir).join(nets.select("ticker", "date"), ["ticker", "date"], "left_semi")
    return L.realized_gains(nets, B.clean_prices(B.price_rows(traded)))


def _daily(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Holdings, stored once for the branches that read them, daily totals and performance."""
    holdings = T.stored(A.running_cost(spark, tables_dir), "holdings")
    totals = P.portfolio_totals(holdings)
    return holdings, totals, P.portfolio_performance(P.portfolio_returns(totals))


def portfolio_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fall of the portfolio below its previous high."""
    _, totals, performance = _daily(spark, tables_dir)
    return X.drawdowns(performance, totals)


def index_relative_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The portfolio against the index of each region it holds."""
    holdings, totals, performance = _daily(spark, tables_dir)
    indices = T.stored(X.held_indices(holdings, T.instruments(spark, tables_dir), UV.read_index_catalog(spark, tables_dir)), "indices")
    feed = T.index_feed(spark, tables_dir).join(indices.selectExpr("index_ticker as ticker"), "ticker", "left_semi")
    return X.index_relative_performance(performance, totals, indices, B.clean_prices(B.price_rows(feed)))


def _open_positions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Shares of the open positions, their daily returns, and the portfolio's performance."""
    holdings, _, performance = _daily(spark, tables_dir)
    shares = T.stored(R.allocation_shares(P.latest_holdings(holdings)), "shares")
    feed = T.bar_feed(spark, tables_dir).join(shares, "ticker", "left_semi")
    return shares, B.daily_returns(B.clean_prices(B.price_rows(feed))), performance


def risk_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each open position's part in the risk of today's portfolio."""
    return X.risk_contributions(*_open_positions(spark, tables_dir))


def lowest_risk_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the open positions with the lowest volatility, and what to buy and sell to get there."""
    shares, returns, performance = _open_positions(spark, tables_dir)
    return W.lowest_risk_weights(shares, T.stored(returns, "returns"), T.stored(performance, "performance"))


def regional_market_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each region's index constituents performed together."""
    instruments = T.stored(UV.build_instruments(spark, tables_dir).select("region", "ticker").distinct(), "constituents")
    feed = T.bar_feed(spark, tables_dir).join(instruments.select("ticker").distinct(), "ticker", "left_semi")
    return X.regional_market_performance(instruments, B.daily_returns(B.clean_prices(B.price_rows(feed))))


def regional_market_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-return profile of each regional market."""
    return X.regional_market_stats(regional_market_performance(spark, tables_dir))


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement of each component: opening value, money paid in, gain and closing value."""
    return C.account_statement(T.stored(C.payments(A.running_cost(spark, tables_dir)), "payments"))


def money_weighted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly return that the money in each component, and in all together, earned."""
    return C.money_weighted_returns(T.stored(C.payments(A.running_cost(spark, tables_dir)), "payments"))


def return_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which regions and sectors earned the portfolio's return each day."""
    holdings = T.stored(A.running_cost(spark, tables_dir), "holdings")
    totals = T.stored(P.portfolio_totals(holdings), "totals")
    return C.return_attribution(holdings, totals, C.ticker_sectors(UV.insert_new_instruments(spark, tables_dir)))
