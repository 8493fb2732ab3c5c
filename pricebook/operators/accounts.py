"""What the investor paid in and earned: monthly statements, money-weighted returns, and where returns came from.

Money is paid in when the position of a priced day differs from that of the ticker's priced day before, at the close.
So shares traded on a day without a price are paid for at the next one, and nothing is lost between statements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_TICKERS = "historical portfolio"
UNKNOWN = "unknown"


def payments(holdings: DataFrame) -> DataFrame:
    """ticker, date, paid_in (negative if taken out) and market_value of every row of the holdings; NULLs count as 0."""
    position = F.coalesce("position", F.lit(0).cast("decimal(38,9)"))
    before = F.lag(position, 1).over(Window.partitionBy("ticker").orderBy("date"))
    change = F.when(before.isNull(), position).otherwise(position - before)
    return holdings.select("ticker", "date", (F.col("close") * change.cast("double")).alias("paid_in"),
                           F.coalesce("market_value", F.lit(0.0)).alias("market_value"))


def account_statement(paid: DataFrame) -> DataFrame:
    """One row per ticker and month from its first one to the latest of any ticker, from ``payments``.

    gain is what closing_value exceeds opening_value and paid_in by. A month without prices keeps its opening value.
    """
    by_month = paid.groupBy("ticker", F.trunc("date", "month").alias("first")).agg(
        F.sum("paid_in").alias("paid"), F.max_by("market_value", "date").alias("closing_value"))
    months = Window.partitionBy("ticker").orderBy("first")
    latest = paid.agg(F.trunc(F.max("date"), "month")).scalar()
    until = F.coalesce(F.add_months(F.lead("first").over(months), -1), latest)
    filled = by_month.withColumn("before", F.lag("closing_value", 1, 0.0).over(months)).withColumn("until", until).withColumn(
        "month", F.explode(F.sequence("first", "until", F.expr("interval 1 month"))))
    priced = F.col("month") == F.col("first")
    return filled.select("ticker", "month", F.when(priced, F.col("before")).otherwise(F.col("closing_value")).alias("opening_value"),
                         F.when(priced, F.col("paid")).otherwise(0.0).alias("paid_in"), "closing_value").select(
        "ticker", "month", "opening_value", "paid_in",
        (F.col("closing_value") - F.col("opening_value") - F.col("paid_in")).alias("gain"), "closing_value")


def first_root(amounts: np.ndarray, times: np.ndarray) -> float | None:
    """The smallest v >= 0 at which the sum of amounts * exp(-v * times) is 0; times begin with 0 and ascend.

    Intervals are halved from the left. One is left out if the bounds of the positive and of the negative terms show
    that no root is in it, and searched by its ends' signs if the bounds of the slope show that it has one at most.
    """
    def sides(v: float) -> tuple[float, float, float, float]:
        terms = amounts * np.exp(-v * times)
        slopes = terms * times
        return terms[terms > 0].sum(), -terms[terms < 0].sum(), slopes[slopes > 0].sum(), -slopes[slopes < 0].sum()

    if len(amounts) < 2:
        return None
    # Beyond this the first amount outweighs all others together.
    beyond = max(0.0, np.log(np.abs(amounts[1:]).sum() / abs(amounts[0])) / times[1]) + 1.0
    waiting = [(0.0, beyond)]
    while waiting:
        low, high = waiting.pop()
        gains, losses, up, down = sides(low)
        least_gains, least_losses, least_up, least_down = sides(high)
        if least_gains > losses or least_losses > gains:
            continue
        middle = (low + high) / 2
        if not low < middle < high or high - low < 1e-14:
            return low
        if least_up > down or least_down > up:
            at_low, at_high = gains - losses, least_gains - least_losses
            if at_low == 0:
                return low
            if at_low * at_high > 0:
                continue
            while low < middle < high:
                gains, losses, _, _ = sides(middle)
                low, high = (middle, high) if (gains - losses) * at_low > 0 else (low, middle)
                middle = (low + high) / 2
            return middle
        waiting += [(middle, high), (low, middle)]
    return None


def yearly_rate(days: np.ndarray, amounts: np.ndarray) -> float | None:
    """The rate closest to 0 at which ``amounts``, paid in on ``days``, are worth nothing in total; None if there is none."""
    order = np.argsort(days)
    days, amounts = np.asarray(days, float)[order], np.asarray(amounts, float)[order]
    if len(days) < 2:
        return None
    years = (days[-1] - days[0]) / 365
    times = (days - days[0]) / (days[-1] - days[0])
    above, below = first_root(amounts, times), first_root(amounts[::-1], 1 - times[::-1])
    with np.errstate(over="ignore"):
        rates = [np.expm1(v / years) for v in (above, None if below is None else -below) if v is not None]
    rates = [float(rate) for rate in rates if np.isfinite(rate) and rate > -1]
    return min(rates, key=abs, default=None)


def rate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        rates = [yearly_rate(days, amounts) for days, amounts in zip(rows["days"], rows["amounts"])]
        yield rows.drop(columns=["days", "amounts"]).assign(yearly_return=pd.Series(rates, rows.index, "Float64"))


def money_weighted_returns(paid: DataFrame) -> DataFrame:
    """Gain and yearly return of the money in each ticker and in all together, from ``payments``.

    On a ticker's last day its market value counts as taken out. Of several fitting rates the one closest to 0 is
    returned, and NULL if none fits, any fits, or a double cannot hold it. A group has at most one amount a day.
    """
    last = F.lead("date").over(Window.partitionBy("ticker").orderBy("date")).isNull()
    flows = paid.select("ticker", "date", (F.col("paid_in") - F.when(last, F.col("market_value")).otherwise(0.0)).alias("amount"))
    total = flows.groupBy("date").agg(F.sum("amount").alias("amount")).select(F.lit(ALL_TICKERS).alias("ticker"), "date", "amount")
    moved = F.when(F.col("amount") != 0, F.struct(F.unix_date("date").alias("day"), "amount"))
    grouped = flows.withColumn("all", F.lit(False)).unionByName(total.withColumn("all", F.lit(True))).groupBy("all", "ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), (-F.sum("amount")).alias("gain"),
        F.collect_list(moved).alias("moved"))
    return grouped.select("ticker", "first_date", "last_date", "gain", F.col("moved.day").alias("days"),
                          F.col("moved.amount").alias("amounts")).mapInPandas(
        rate_batches, "ticker string, first_date date, last_date date, gain double, yearly_return double")


def ticker_sectors(instruments: DataFrame) -> DataFrame:
    """ticker, region and sector; of several instruments the first by region, company, sector, industry and exchange."""
    order = F.struct(*(F.struct(F.col(c).isNull(), F.col(c)) for c in ("region", "company", "sector", "industry", "exchange")))
    first = instruments.groupBy("ticker").agg(F.min_by(F.struct("region", "sector"), order).alias("first"))
    return first.select("ticker", "first.region", "first.sector")


def return_attribution(holdings: DataFrame, totals: DataFrame, sectors: DataFrame) -> DataFrame:
    """Value, cash flow and contribution to the portfolio's return per date, region and sector.

    A date's contributions add up to the portfolio's return, and its value shares to 1. The value of the date before
    is brought to the next date as a row of its own, so no group is joined with itself.
    """
    def named(column: str) -> Column:
        return F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit(UNKNOWN)).alias(column)

    def value(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0.0)).alias(column)

    groups = holdings.join(sectors, "ticker", "left").groupBy("date", named("region"), named("sector")).agg(
        value("market_value"), value("cash_flow"))
    days = Window.orderBy("date")  # one row a day
    dates = totals.select("date", "total_value", F.lead("date").over(days).alias("next_date"), F.lag("date").over(days).alias("prev_date"),
                          (F.lag("total_value").over(days) + F.col("cash_flow")).alias("invested"))
    none = F.lit(0.0)
    today = groups.withColumn("value_before", none)
    before = groups.join(dates.select("date", "next_date"), "date").where("next_date is not null").select(
        F.col("next_date").alias("date"), "region", "sector", none.alias("market_value"), none.alias("cash_flow"),
        F.col("market_value").alias("value_before"))
    both = today.unionByName(before).groupBy("date", "region", "sector").agg(
        *(F.sum(c).alias(c) for c in ("market_value", "cash_flow", "value_before")))
    return both.join(dates.where("prev_date is not null"), "date").select(
        "date", "region", "sector", "market_value", "cash_flow", F.try_divide("market_value", "total_value").alias("value_share"),
        F.try_divide(F.col("market_value") - F.col("value_before") - F.col("cash_flow"), F.col("invested")).alias("contribution"))
