"""Analytics over a folder of stored tables: prices, returns, holdings, performance, statistics.

Each function takes ``(spark, tables_dir)``, reads ``bar_feed`` and
``trade_ledger`` from the folder, and returns a lazy DataFrame. The price rows
are the latest complete version of each landed bar, exactly what the stored
price table holds after every batch has been merged (see ``operators.bars``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators import bars as B
from pricebook.operators import portfolio as P
from pricebook.operators import risk as R
from pricebook.sources import tables as T
from pricebook.sources.ledger import read_ledger as _type_ledger


# Inputs ----------------------------------------------------------------------

def price_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows (published columns) of the whole feed."""
    return B.price_table_view(B.price_rows(T.bar_feed(spark, tables_dir)))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered ledger, typed."""
    return _type_ledger(T.trade_ledger(spark, tables_dir))


def normalize_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades dated on weekdays with signed volumes."""
    return P.normalize_trades(read_ledger(spark, tables_dir))


def held_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker the portfolio has ever traded."""
    return P.held_tickers(T.trade_ledger(spark, tables_dir))


# Prices and returns -----------------------------------------------------------

def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows with a usable close."""
    return B.clean_prices(price_table(spark, tables_dir))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple and log daily returns of every ticker."""
    return B.daily_returns(clean_prices(spark, tables_dir))


def held_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole price history of the tickers the portfolio ever traded."""
    return B.held_prices(clean_prices(spark, tables_dir), normalize_trades(spark, tables_dir))


def held_clean_prices(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean prices of the tickers the portfolio ever traded, and the normalized trades.

    The landed feed is cut to the traded tickers (a broadcast semi-join on the
    scan side) before the latest-version aggregate, so only the portfolio's
    bars are shuffled. Versions and prices are per ticker, so the result
    equals filtering afterwards.
    """
    trades = normalize_trades(spark, tables_dir)
    feed = B.held_prices(T.bar_feed(spark, tables_dir), trades)
    return B.clean_prices(B.price_table_view(B.price_rows(feed))), trades


def held_returns(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Daily returns of the tickers the portfolio ever traded, and the normalized trades."""
    prices, trades = held_clean_prices(spark, tables_dir)
    return B.daily_returns(prices), trades


# Holdings -------------------------------------------------------------------

def positions_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares held and traded per held ticker and return row."""
    prices, trades = held_clean_prices(spark, tables_dir)
    return P.positions_from_prices(prices, trades)


def value_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions valued at the close, with the day's cash flow."""
    prices, trades = held_clean_prices(spark, tables_dir)
    return P.value_positions_from_prices(prices, trades)


def running_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holdings relation: returns, positions and cost from one window per ticker."""
    prices, trades = held_clean_prices(spark, tables_dir)
    return P.holdings_from_prices(prices, trades)


def component_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net value of every component over time."""
    return P.component_gains(running_cost(spark, tables_dir))


def current_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open positions on the latest date."""
    return P.current_holdings(running_cost(spark, tables_dir))


def portfolio_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily portfolio totals."""
    return P.portfolio_totals(running_cost(spark, tables_dir))


def portfolio_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cash-flow-adjusted portfolio returns."""
    return P.portfolio_returns(portfolio_totals(spark, tables_dir))


def portfolio_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-by-day performance with cumulative return, sorted by date."""
    return P.portfolio_performance(portfolio_returns(spark, tables_dir))


# Statistics -----------------------------------------------------------------

def ticker_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-return statistics of every ticker."""
    return R.ticker_stats(daily_returns(spark, tables_dir))


def portfolio_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-return statistics of the whole portfolio."""
    return R.portfolio_stats(portfolio_performance(spark, tables_dir))


def held_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every ticker ever traded.

    The statistics cover whole histories, so they are computed on the traded
    tickers' prices only; per-ticker figures do not depend on other tickers.
    """
    returns, trades = held_returns(spark, tables_dir)
    return R.held_stats(R.ticker_stats(returns), trades)


def current_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the tickers currently held with a known market value."""
    prices, trades = held_clean_prices(spark, tables_dir)
    held = R.held_stats(R.ticker_stats(B.daily_returns(prices)), trades)
    return R.current_stats(held, P.current_holdings(P.holdings_from_prices(prices, trades)))


def lowest_mean_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison set: 950 tickers with the lowest mean daily return."""
    return R.lowest_mean_tickers(ticker_stats(spark, tables_dir))


def risk_return_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged risk-return table for the dashboard."""
    return profile_of(spark, tables_dir, T.stored(running_cost(spark, tables_dir), "holdings"))


def profile_of(spark: SparkSession, tables_dir: str, holdings_df: DataFrame) -> DataFrame:
    """The risk-return table beside stored holdings; the statistics of all tickers are stored for its three branches."""
    stats = T.stored(ticker_stats(spark, tables_dir), "ticker-stats")
    held = R.held_stats(stats, normalize_trades(spark, tables_dir))
    current = R.current_stats(held, P.current_holdings(holdings_df))
    performance = P.portfolio_performance(P.portfolio_returns(P.portfolio_totals(holdings_df)))
    return R.risk_return_profile(held, current, R.portfolio_stats(performance), R.lowest_mean_tickers(stats))


def allocation_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio-share and gain-breakdown chart data."""
    return R.allocation_shares(P.latest_holdings(running_cost(spark, tables_dir)))


def holding_period_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-return statistics of each held ticker over the days its position was open."""
    return R.holding_period_stats(running_cost(spark, tables_dir))


def split_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable closes and volumes restated for later stock splits."""
    return B.split_adjusted_prices(price_table(spark, tables_dir))


def dividend_total_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price and dividend-inclusive returns of every ticker."""
    return B.dividend_total_returns(clean_prices(spark, tables_dir))
