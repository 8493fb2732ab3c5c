"""The portfolio's course seen closer: falls below its high, indices beside it, what causes its risk, regional markets.

Portfolio and index windows run over at most one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.operators.risk import PERIODS_PER_YEAR


def drawdowns(performance: DataFrame, totals: DataFrame) -> DataFrame:
    """Every fall of the portfolio below its previous high: peak_date, trough_date, recovery_date, depth and days.

    Growth counts from 1 on the first date of ``totals``. A day at the high and the days below it that follow are one
    run. Reaching the old high exactly ends a fall; a fall that lasts to the end has no recovery_date.
    """
    growth = performance.where("cumulative_return is not null").select("date", (1 + F.col("cumulative_return")).alias("growth"))
    first = totals.agg(F.min("date").alias("date")).where("date is not null").withColumn("growth", F.lit(1.0))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = growth.unionByName(first).withColumn("high", F.max("growth").over(so_far))
    below = F.col("growth") < F.col("high")
    runs = days.withColumn("run", F.count_if(~below).over(so_far)).groupBy("run").agg(
        F.min("date").alias("peak_date"), F.min(F.when(below, F.struct("growth", "date"))).alias("low"),
        F.max("high").alias("high"), F.count_if(below).alias("days"))
    next_high = F.lead("peak_date").over(Window.orderBy("run"))
    return runs.withColumn("recovery_date", next_high).where("days > 0").select(
        "peak_date", F.col("low.date").alias("trough_date"), "recovery_date",
        (F.col("low.growth") / F.col("high") - 1).alias("depth"), "days")


def held_indices(holdings: DataFrame, instruments: DataFrame, catalog: DataFrame) -> DataFrame:
    """region and index_ticker of every region the portfolio ever held an instrument of."""
    regions = instruments.join(holdings.select("ticker").distinct(), "ticker", "left_semi").select("region").distinct()
    return catalog.where("index_ticker is not null").join(regions, "region").select("region", "index_ticker").distinct()


def index_relative_performance(performance: DataFrame, totals: DataFrame, indices: DataFrame,
                               index_prices: DataFrame) -> DataFrame:
    """Cumulative return of the portfolio, of each index of ``indices``, and their difference, day by day.

    An index counts with its latest close up to the day, from its latest close up to the first date of ``totals``;
    without such a close its return is NULL. Closes and days are interleaved in one window per index.
    """
    listed = indices.agg(F.collect_list(F.struct("region", "index_ticker"))).scalar()  # as many as the catalog has regions
    no_close, no_return = F.lit(None).cast("double").alias("close"), F.lit(None).cast("double").alias("portfolio_return")
    start = totals.agg(F.min("date").alias("date")).where("date is not null").select("date", F.lit(1).alias("kind"), no_return)
    days = performance.select("date", F.lit(2).alias("kind"), F.col("cumulative_return").alias("portfolio_return"))
    days = days.unionByName(start).select("*", no_close, F.inline(listed))
    closes = index_prices.withColumnRenamed("ticker", "index_ticker").join(indices, "index_ticker").select(
        "date", F.lit(0).alias("kind"), no_return, "close", "region", "index_ticker")

    index = Window.partitionBy("region", "index_ticker")
    so_far = index.orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = days.unionByName(closes).withColumn("level", F.last("close", ignorenulls=True).over(so_far))
    base = F.max(F.when(F.col("kind") == 1, F.col("level"))).over(index)
    return level.withColumn("index_return", F.col("level") / base - 1).where("kind = 2").select(
        "date", "region", "index_ticker", "portfolio_return", "index_return",
        (F.col("portfolio_return") - F.col("index_return")).alias("relative_return"))


def risk_contributions(shares: DataFrame, returns: DataFrame, performance: DataFrame) -> DataFrame:
    """How much of the risk of today's portfolio each open position causes: value_share, risk_share, volatility_contribution.

    Today's portfolio is taken as held on all dates of ``performance``, with 0 where a ticker has no return. As the
    portfolio's deviations from its mean add up to zero, those days add nothing to a ticker's covariance, and only
    the returns that exist are read and grouped.
    """
    weights = shares.select("ticker", "value_share")
    held = returns.join(weights, "ticker").join(performance.select("date"), "date", "left_semi").select(
        "ticker", "date", "return", (F.col("value_share") * F.col("return")).alias("weighted"))
    daily = performance.select("date").join(held.groupBy("date").agg(F.sum("weighted").alias("r")), "date", "left").select(
        "date", F.coalesce("r", F.lit(0.0)).alias("r"))
    everyday = Window.partitionBy()  # one row a day
    varies = F.max("r").over(everyday) > F.min("r").over(everyday)
    daily = daily.select("date", (F.col("r") - F.avg("r").over(everyday)).alias("deviation"),
                         F.when(varies, F.var_samp("r").over(everyday)).alias("variance"), F.count("*").over(everyday).alias("days"))
    covariance = F.try_divide(F.sum(F.col("return") * F.col("deviation")), F.max("days") - 1)
    whole = daily.agg(F.max("variance").alias("variance"))
    by_ticker = held.join(daily, "date").groupBy("ticker").agg(covariance.alias("covariance"))
    share = F.when(F.col("variance").isNotNull(), F.col("value_share") * F.coalesce("covariance", F.lit(0.0)) / F.col("variance"))
    return weights.join(by_ticker, "ticker", "left").withColumn("variance", whole.scalar()).select(
        "ticker", "value_share", share.alias("risk_share"),
        (share * F.sqrt("variance") * PERIODS_PER_YEAR ** 0.5).alias("volatility_contribution"))


def regional_market_performance(instruments: DataFrame, returns: DataFrame) -> DataFrame:
    """Per region and date: constituents with a return, their plain mean return, and its compound since the first date.

    A ticker listed in two regions counts in both, and once in each. Days without its return leave it out.
    """
    constituents = instruments.select("region", "ticker").distinct()
    daily = returns.join(constituents, "ticker").groupBy("region", "date").agg(
        F.count("*").alias("tickers"), F.avg("return").alias("market_return"))
    so_far = Window.partitionBy("region").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_return", F.product(1 + F.col("market_return")).over(so_far) - 1)


def regional_market_stats(markets: DataFrame) -> DataFrame:
    """Risk-return figures of each regional market over its return days, annualized over 252 days a year."""
    deviation = F.stddev_samp("market_return")
    return markets.groupBy("region").agg(
        F.count("*").alias("days"), F.avg("market_return").alias("mean_daily_return"), deviation.alias("std_daily_return"),
        (F.pow(1 + F.max_by("cumulative_return", "date"), PERIODS_PER_YEAR / F.count("*")) - 1).alias("annualized_return"),
        (deviation * PERIODS_PER_YEAR ** 0.5).alias("annualized_volatility"))
