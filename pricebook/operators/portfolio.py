"""Positions, cash flows, holdings and portfolio performance.

Positions are running sums of trades per ticker. Instead of joining every bar
to every earlier trade of its ticker (bars x trades pairs, then an aggregate),
trades are summed per (ticker, day) and interleaved with the ticker's price
rows in one window ordered by (date, kind): a trade row sorts just before the
price row of its own day. Running sums over that window give the position;
the row just before a price row gives the shares traded that day; the last
close before the row gives the daily return. ``holdings_from_prices`` does all
of this, and the running cost, on one partitioning by ticker, so the held
prices are shuffled once; each window partition is bounded by one ticker's
trading days plus its trade days. ``positions_as_of`` and ``holdings`` take
already computed returns instead.

Portfolio-wide daily figures are aggregated per date first. Only then do the
day-over-day windows (which have no partition key and run in one task) see the
data: one row per trading day, about 250 a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.columns import SHARES, safe_ln, utc_date, weekday_date

_TRADE, _RETURN = 0, 1


def normalize_trades(ledger: DataFrame) -> DataFrame:
    """Date each trade on a weekday and sign its volume.

    The date is the UTC calendar date of the timestamp, with Saturday and Sunday
    moved to the next Monday (holidays stay). ``buy`` keeps the volume, ``sell``
    negates it, any other type (case and spaces count) gives NULL.
    """
    volume = F.col("volume")
    signed = F.when(F.col("type") == "buy", volume).when(F.col("type") == "sell", -volume)
    return ledger.select(
        "ticker",
        weekday_date(utc_date("timestamp")).alias("date"),
        signed.cast(SHARES).alias("volume"),
    )


def held_tickers(delivered_ledger: DataFrame) -> DataFrame:
    """Every ticker text the ledger ever names, closed positions and invalid rows included."""
    return delivered_ledger.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def _position_events(returns: DataFrame, trades: DataFrame) -> DataFrame:
    """Return rows of traded tickers with position, same-day trades and earlier-trade counts."""
    usable = trades.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    day_trades = usable.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count("volume").alias("n_volumes"),
        F.sum("volume").alias("day_volume"),
    )
    held = returns.join(usable.select("ticker").distinct(), "ticker", "left_semi")
    events = held.select(
        "ticker",
        "date",
        F.lit(_RETURN).alias("kind"),
        "close",
        "return",
        F.lit(0).cast("long").alias("n_trades"),
        F.lit(0).cast("long").alias("n_volumes"),
        F.lit(None).cast(SHARES).alias("day_volume"),
    ).unionByName(
        day_trades.select(
            "ticker",
            "date",
            F.lit(_TRADE).alias("kind"),
            F.lit(None).cast("double").alias("close"),
            F.lit(None).cast("double").alias("return"),
            "n_trades",
            "n_volumes",
            "day_volume",
        )
    )
    order = Window.partitionBy("ticker").orderBy("date", "kind")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = (F.lag("kind").over(order) == _TRADE) & (F.lag("date").over(order) == F.col("date"))
    return (
        events.select(
            "ticker",
            "date",
            "kind",
            "close",
            "return",
            F.sum("n_trades").over(running).alias("joined_trades"),
            F.sum("n_volumes").over(running).alias("joined_volumes"),
            F.sum("day_volume").over(running).alias("running_volume"),
            F.when(same_day, F.lag("n_trades").over(order)).otherwise(F.lit(0)).alias("day_trades"),
            F.when(same_day, F.lag("n_volumes").over(order)).otherwise(F.lit(0)).alias("day_volumes"),
            F.when(same_day, F.lag("day_volume").over(order)).alias("day_volume"),
        )
        .where((F.col("kind") == _RETURN) & (F.col("joined_trades") > 0))
        .select(
            "date",
            "ticker",
            "close",
            "return",
            F.when(F.col("joined_volumes") > 0, F.col("running_volume")).cast(SHARES).alias("position"),
            F.when(F.col("day_volumes") > 0, F.col("day_volume")).cast(SHARES).alias("traded"),
            (F.col("joined_trades") - F.col("day_trades")).alias("earlier_trades"),
        )
    )


def _position_events_from_prices(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """The same rows as ``_position_events`` computed from clean prices in one window.

    Price rows and per-day trade sums of the traded tickers are interleaved and
    ordered by (date, kind). The previous close is the last non-NULL close
    before the row (trade rows carry none), so the return and the positions
    come out of one window partitioned by ticker: the held prices are shuffled
    once instead of once for the return and once more for the positions.
    """
    usable = trades.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    day_trades = usable.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count("volume").alias("n_volumes"),
        F.sum("volume").alias("day_volume"),
    )
    held = prices.join(usable.select("ticker").distinct(), "ticker", "left_semi")
    day = F.struct("n_trades", "n_volumes", "day_volume").alias("day")
    rows = held.select("ticker", "date", "close").unionByName(day_trades.select("ticker", "date", day), allowMissingColumns=True)
    # Dealt out before the columns of a trade are spread, so that a price row is shuffled with its close only.
    events = rows.repartition("ticker").select(
        "ticker",
        "date",
        F.when(F.col("day").isNull(), _RETURN).otherwise(_TRADE).alias("kind"),
        "close",
        F.coalesce("day.n_trades", F.lit(0)).alias("n_trades"),
        F.coalesce("day.n_volumes", F.lit(0)).alias("n_volumes"),
        "day.day_volume",
    )
    order = Window.partitionBy("ticker").orderBy("date", "kind")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    same_day = (F.lag("kind").over(order) == _TRADE) & (F.lag("date").over(order) == F.col("date"))
    ratio = F.try_divide(F.col("close"), F.col("prev_close"))
    return (
        events.select(
            "ticker",
            "date",
            "kind",
            "close",
            F.last("close", ignorenulls=True).over(before).alias("prev_close"),
            F.sum("n_trades").over(running).alias("joined_trades"),
            F.sum("n_volumes").over(running).alias("joined_volumes"),
            F.sum("day_volume").over(running).alias("running_volume"),
            F.when(same_day, F.lag("n_trades").over(order)).otherwise(F.lit(0)).alias("day_trades"),
            F.when(same_day, F.lag("n_volumes").over(order)).otherwise(F.lit(0)).alias("day_volumes"),
            F.when(same_day, F.lag("day_volume").over(order)).alias("day_volume"),
        )
        .where((F.col("kind") == _RETURN) & F.col("prev_close").isNotNull() & (F.col("joined_trades") > 0))
        .select(
            "date",
            "ticker",
            "close",
            (ratio - F.lit(1.0)).alias("return"),
            F.when(F.col("joined_volumes") > 0, F.col("running_volume")).cast(SHARES).alias("position"),
            F.when(F.col("day_volumes") > 0, F.col("day_volume")).cast(SHARES).alias("traded"),
            (F.col("joined_trades") - F.col("day_trades")).alias("earlier_trades"),
        )
    )


def positions_from_prices(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """``positions_as_of`` computed straight from clean prices, with one shuffle of the held prices."""
    return _position_events_from_prices(prices, trades).select(
        "date", "ticker", "close", "return", "position", "traded"
    )


def value_positions_from_prices(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """``value_positions`` computed straight from clean prices."""
    return _valued(_position_events_from_prices(prices, trades))


def holdings_from_prices(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """The holdings relation straight from clean prices and normalized trades.

    The return, position and cost windows share one partitioning by ticker, so
    the portfolio's prices are shuffled once.
    """
    return running_cost(_valued(_position_events_from_prices(prices, trades)))


def positions_as_of(returns: DataFrame, trades: DataFrame) -> DataFrame:
    """For each return row of a traded ticker: shares held at that date and shares traded that day.

    Rows before the ticker's first trade are dropped. A trade on a day without a
    return row moves the position from the next row on but never shows in
    ``traded``.
    """
    return _position_events(returns, trades).select("date", "ticker", "close", "return", "position", "traded")


def _valued(events: DataFrame) -> DataFrame:
    # Trades of the day are paid at the close; earlier trades add 0. The sum is
    # NULL only when every joined trade is of that day and has no volume.
    paid = F.col("close") * F.col("traded").cast("double")
    cash_flow = F.when(F.col("traded").isNotNull(), paid).when(F.col("earlier_trades") > 0, F.lit(0.0))
    return events.select(
        "date",
        "ticker",
        "close",
        "return",
        "position",
        cash_flow.alias("cash_flow"),
        (F.col("close") * F.col("position").cast("double")).alias("market_value"),
    )


def value_positions(returns: DataFrame, trades: DataFrame) -> DataFrame:
    """Market value of each held position at the close, and the cash paid or received that day."""
    return _valued(_position_events(returns, trades))


def running_cost(valued: DataFrame) -> DataFrame:
    """Holdings: adds ``cost``, the cumulative net cash invested per ticker (NULL terms skipped).

    Uses the same partitioning and ordering as the position window, so Spark
    adds no further shuffle.
    """
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return valued.select(
        "date",
        "ticker",
        "close",
        "return",
        "position",
        "cash_flow",
        "market_value",
        F.sum("cash_flow").over(w).alias("cost"),
    )


def holdings(returns: DataFrame, trades: DataFrame) -> DataFrame:
    """The holdings relation from returns of held tickers and normalized trades."""
    return running_cost(value_positions(returns, trades))


def component_gains(holdings_df: DataFrame) -> DataFrame:
    """Net value per component and day; ``current_value`` is hidden once the position is closed."""
    net = F.col("market_value") - F.col("cost")
    return holdings_df.select(
        "date",
        "ticker",
        "close",
        "return",
        net.alias("net_value"),
        F.when(F.col("position") != 0, net).alias("current_value"),
        "position",
    )


def latest_holdings(holdings_df: DataFrame) -> DataFrame:
    """Open positions on the latest date of the whole holdings relation, with that date.

    Each ticker is first cut to its last row, on the partitioning of the holdings; the latest date is then sought
    among one row per ticker ever held.
    """
    gain = F.col("market_value") - F.col("cost")
    last = holdings_df.groupBy("ticker").agg(F.max(F.struct("date", "position", "market_value", "cost")).alias("last"))
    latest = F.max("date").over(Window.partitionBy())
    return (
        last.select("ticker", "last.*")
        .withColumn("latest", latest)
        .where("date = latest")
        .select(
            "date",
            "ticker",
            "position",
            gain.alias("individual_gain"),
            "market_value",
            "cost",
            F.when(F.col("position") != 0, gain).alias("current_gain"),
        )
        .where(F.col("current_gain").isNotNull())
    )


def current_holdings(holdings_df: DataFrame) -> DataFrame:
    """Open positions on the latest date of the whole holdings relation."""
    return latest_holdings(holdings_df).drop("date")


def portfolio_totals(holdings_df: DataFrame) -> DataFrame:
    """Per date: total cost, cash flow and market value over the components priced that day."""
    return (
        holdings_df.groupBy("date")
        .agg(
            F.sum("cost").alias("total_cost"),
            F.sum("cash_flow").alias("cash_flow"),
            F.sum("market_value").alias("total_value"),
        )
        .select(
            "date",
            "total_cost",
            "cash_flow",
            "total_value",
            (F.col("total_value") - F.col("total_cost")).alias("net_value"),
        )
    )


def portfolio_returns(totals: DataFrame) -> DataFrame:
    """Daily return with the day's cash flow added to the previous value: g = value / (prev + flow).

    An undefined ratio (zero or NULL denominator) gives NULL for both returns;
    a ratio at or below zero gives NULL only for the log return. The first date
    has no previous value and is dropped.
    """
    w = Window.orderBy("date")
    prev_value = F.lag("total_value").over(w)
    prev_date = F.lag("date").over(w)
    staged = totals.select("*", prev_value.alias("prev_value"), prev_date.alias("prev_date")).where(
        F.col("prev_date").isNotNull()
    )
    g = F.try_divide(F.col("total_value"), F.col("prev_value") + F.col("cash_flow"))
    return staged.select(
        "date",
        "total_cost",
        "cash_flow",
        "total_value",
        "net_value",
        (g - F.lit(1.0)).alias("portfolio_return"),
        safe_ln(g).alias("log_return"),
    )


def portfolio_performance(daily: DataFrame) -> DataFrame:
    """Day-by-day performance with the cumulative return, sorted by date.

    cumulative_return = exp(running sum of non-NULL log returns) - 1, NULL
    until the first non-NULL log return.
    """
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = F.when(
        F.count("log_return").over(w) > 0, F.exp(F.sum("log_return").over(w)) - F.lit(1.0)
    )
    return daily.select(
        "date",
        "total_cost",
        "total_value",
        "net_value",
        "portfolio_return",
        "log_return",
        cumulative.alias("cumulative_return"),
    ).orderBy("date")
