"""Backtest of holding the tickers that rose most over the past year.

A month counts by its last closes only, so a ticker has at most one row a month, and ranking a month sorts one row
per ticker of the market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK_MONTHS = 12
HELD_PART = 10  # one ticker in ten


def month_closes(prices: DataFrame) -> DataFrame:
    """Each ticker's close on its last date in each calendar month."""
    return prices.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(F.max_by("close", "date").alias("close"))


def ranked_candidates(closes: DataFrame) -> DataFrame:
    """Per month, every ticker with a close in the month before and a year before that: score, earned, held.

    The score is the rise over that year, so it knows nothing of the month itself. A ticker without a close in the month
    earns 0. Held is the best tenth, rounded up; ties go to the lower ticker.
    """
    ticker = Window.partitionBy("ticker").orderBy("number")
    year_before = F.max("close").over(ticker.rangeBetween(-LOOKBACK_MONTHS, -LOOKBACK_MONTHS))
    next_close = F.max("close").over(ticker.rangeBetween(1, 1))
    month = Window.partitionBy("month")
    numbered = closes.withColumn("number", F.year("month") * 12 + F.month("month"))
    scored = numbered.select(
        "ticker", F.add_months("month", 1).alias("month"), (F.col("close") / year_before).alias("score"),
        F.coalesce(next_close / F.col("close") - 1, F.lit(0.0)).alias("earned"))
    latest = closes.agg(F.max("month")).scalar()
    place = F.row_number().over(month.orderBy(F.desc("score"), "ticker"))
    return scored.where(F.col("score").isNotNull() & (F.col("month") <= latest)).withColumn(
        "held", place <= F.ceil(F.count("*").over(month) / HELD_PART))


def backtest(candidates: DataFrame) -> DataFrame:
    """Per month: candidates and held tickers, the mean return of either, turnover, and growth since the first month."""
    so_far = Window.orderBy("month")  # one row a month
    months = candidates.select("month").distinct().withColumn("previous", F.lag("month").over(so_far))
    held_before = F.lag("month").over(Window.partitionBy("ticker", "held").orderBy("month"))
    is_new = ~F.coalesce(F.col("held_before") == F.col("previous"), F.lit(False))
    monthly = candidates.withColumn("held_before", held_before).join(months, "month").groupBy("month").agg(
        F.count("*").alias("candidates"), F.count_if("held").alias("held"),
        F.avg(F.when(F.col("held"), F.col("earned"))).alias("strategy_return"), F.avg("earned").alias("market_return"),
        F.avg(F.when(F.col("held"), is_new.cast("double"))).alias("turnover"))
    return monthly.select(
        "*", F.product(1 + F.col("strategy_return")).over(so_far).alias("strategy_growth"),
        F.product(1 + F.col("market_return")).over(so_far).alias("market_growth"))
