"""Ticker statistics kept up to date month by month.

Count, mean, squared deviations and log sum of a month's returns can be merged with those of other months. With
each month's last close beside them, a month can be worked out again without the prices before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.columns import safe_ln
from pricebook.operators.risk import PERIODS_PER_YEAR


def restart_months(landed: DataFrame) -> DataFrame:
    """ticker and start, the first month that the landed bars touch; later returns may rest on their closes."""
    return landed.groupBy("ticker").agg(F.trunc(F.min("date"), "month").alias("start"))


def closes_before(moments: DataFrame, starts: DataFrame) -> DataFrame:
    """The last close before each ticker's start, dated the day before it."""
    return moments.join(starts, "ticker").where("month < start").groupBy("ticker", "start").agg(
        F.max_by("last_close", "month").alias("close")).select("ticker", F.date_sub("start", 1).alias("date"), "close")


def month_moments(prices: DataFrame, before: DataFrame) -> DataFrame:
    """One row per ticker and month of ``prices``; ``before`` holds the close that a ticker's first return rests on."""
    by_date = Window.partitionBy("ticker").orderBy("date")
    rows = prices.select("ticker", "date", "close", F.lit(True).alias("counts")).unionByName(before.withColumn("counts", F.lit(False)))
    ratio = F.try_divide("close", F.lag("close").over(by_date))
    daily = rows.select("ticker", "date", "close", "counts", (ratio - 1).alias("return"), safe_ln(ratio).alias("log_return"))
    return daily.where("counts").groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count("return").alias("n"), F.avg("return").alias("mean"), (F.var_pop("return") * F.count("return")).alias("squares"),
        F.sum("log_return").alias("log_sum"), F.max_by("close", "date").alias("last_close"))


def merged_stats(moments: DataFrame) -> DataFrame:
    """The four risk-return figures of each ticker, as ``risk.ticker_stats`` gives them for its whole history."""
    n, mean = F.col("n"), F.col("total") / F.col("n")
    deviation = F.sqrt(F.try_divide(F.greatest(F.lit(0.0), F.col("squares") - n * mean * mean), n - 1))
    sums = moments.where("n > 0").groupBy("ticker").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("mean")).alias("total"),
        F.sum(F.col("squares") + F.col("n") * F.col("mean") * F.col("mean")).alias("squares"), F.sum("log_sum").alias("log_sum"))
    return sums.select(
        "ticker", mean.alias("mean_daily_return"), deviation.alias("std_daily_return"),
        (F.exp(F.col("log_sum") * float(PERIODS_PER_YEAR) / n) - 1).alias("annualized_return"),
        (deviation * PERIODS_PER_YEAR ** 0.5).alias("annualized_volatility"))
