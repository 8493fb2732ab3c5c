"""Risk-return statistics and the dashboard's comparison tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.schemas import STATS_COLUMNS

# Trading days in a year, used to annualise daily figures.
PERIODS_PER_YEAR = 252

# Size of the dashboard's comparison set of tickers.
COMPARISON_TICKERS = 950

PORTFOLIO_LABEL = "historical portfolio"


def _stats_columns(mean, std, log_sum, n, periods: int) -> list:
    annual = F.exp(F.try_divide(log_sum * F.lit(float(periods)), n.cast("double"))) - F.lit(1.0)
    return [
        mean.alias("mean_daily_return"),
        std.alias("std_daily_return"),
        annual.alias("annualized_return"),
        (std * F.lit(float(periods) ** 0.5)).alias("annualized_volatility"),
    ]


def ticker_stats(returns: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per ticker: mean and sample deviation of daily returns, annualised return and volatility.

    ``n`` counts return rows, not calendar days; a ticker with one valid price
    has no return rows and so no statistics. A hash aggregate with map-side
    partial sums.
    """
    agg = returns.groupBy("ticker").agg(
        F.avg("return").alias("m"),
        F.stddev_samp("return").alias("s"),
        F.sum("log_return").alias("ls"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select("ticker", *_stats_columns(F.col("m"), F.col("s"), F.col("ls"), F.col("n"), periods))


def portfolio_stats(performance: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """The same four figures for the whole portfolio, in one row labelled ``historical portfolio``.

    A global aggregate always yields one row; with no performance rows every
    figure is NULL.
    """
    agg = performance.agg(
        F.avg("portfolio_return").alias("m"),
        F.stddev_samp("portfolio_return").alias("s"),
        F.sum("log_return").alias("ls"),
        F.count(F.lit(1)).alias("n"),
    )
    n = F.when(F.col("n") > 0, F.col("n"))
    return agg.select(F.lit(PORTFOLIO_LABEL).alias("ticker"), *_stats_columns(F.col("m"), F.col("s"), F.col("ls"), n, periods))


def holding_period_stats(holdings_df: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per held ticker: the four statistics over the days a position was open only.

    A day counts when the position at its close is not zero. Complements
    ``held_stats``, which covers each ticker's whole price history.
    """
    held_days = holdings_df.where(F.col("position") != 0).select(
        "ticker", "return", F.log(F.lit(1.0) + F.col("return")).alias("log_return")
    )
    return ticker_stats(held_days, periods)


def held_stats(stats: DataFrame, trades: DataFrame) -> DataFrame:
    """Statistics of every ticker ever traded, over its whole price history."""
    traded = trades.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return stats.join(traded, "ticker", "left_semi").select(*STATS_COLUMNS)


def current_stats(held: DataFrame, current: DataFrame) -> DataFrame:
    """Statistics of the tickers currently held with a known market value."""
    open_positions = current.where(F.col("market_value").isNotNull()).select("ticker")
    return held.join(open_positions, "ticker", "left_semi").select(*STATS_COLUMNS)


def lowest_mean_tickers(stats: DataFrame, k: int = COMPARISON_TICKERS) -> DataFrame:
    """The k tickers with the lowest mean daily return, ties by ticker.

    A top-k: each partition keeps its own k best rows before the final merge,
    so only k rows per partition are exchanged.
    """
    return stats.orderBy(F.col("mean_daily_return").asc_nulls_last(), F.col("ticker").asc()).limit(k)


def risk_return_profile(held: DataFrame, current: DataFrame, portfolio: DataFrame, comparison: DataFrame) -> DataFrame:
    """Components, current components, the portfolio and comparison tickers in one tagged table."""
    parts = [
        (held, "all comp"),
        (current, "current comp"),
        (portfolio, "historical"),
        (comparison, "tickers"),
    ]
    tagged = [df.select(*STATS_COLUMNS, F.lit(tag).alias("tag")) for df, tag in parts]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def allocation_shares(latest: DataFrame) -> DataFrame:
    """Each open position's fraction of total market value and of total current gain.

    Takes the open positions with their date (``portfolio.latest_holdings``).
    The totals are windows over these few rows. A share is NULL when its total is 0 or NULL.
    """
    day = Window.partitionBy("date")
    totals = latest.select("*", F.sum("market_value").over(day).alias("total_value"), F.sum("current_gain").over(day).alias("total_gain"))
    return totals.select(
        "ticker",
        "market_value",
        F.try_divide(F.col("market_value"), F.when(F.col("total_value") != 0, F.col("total_value"))).alias("value_share"),
        "current_gain",
        F.try_divide(F.col("current_gain"), F.when(F.col("total_gain") != 0, F.col("total_gain"))).alias("gain_share"),
    )
