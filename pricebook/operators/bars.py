"""Landed bars to the price table, and the price relations the analytics read.

The price table holds one row per (ticker, date): the latest complete version
of the bar in landing order (``landed_at``, then ``batch_id``). Picking that
version is a last-writer-wins merge, so it is computed as a hash aggregate of
``max(struct(landed_at, batch_id, measures...))`` per bar. That aggregate is
combined map-side before the shuffle, so a bar landed many times (restated
histories, replays) costs one shuffled row per map task rather than one per
landing, and no key holds more rows than the number of landings of one bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.columns import (
    DOUBLE_MEASURES,
    MEASURES,
    bar_row_id,
    has_measure,
    nan_to_null,
    safe_ln,
    utc_date,
)
from pricebook.schemas import PRICE_COLUMNS

FEED_COLUMNS = ["batch_id", "landed_at", "ticker", "date"] + MEASURES


def keep_completed_bars(feed: DataFrame) -> DataFrame:
    """Drop landed rows with every measure missing, or dated on or after their landing day.

    The landing day is the UTC date of ``landed_at``: each batch runs with its
    own as-of date, so a bar for the day still trading is never kept. NaN is
    kept in the rows that stay; repeats stay.
    """
    return feed.where((F.col("date") < utc_date("landed_at")) & has_measure()).select(*FEED_COLUMNS)


def conform_bars(kept: DataFrame) -> DataFrame:
    """Conform kept rows to the batch schema: NaN measures become NULL, volume stays a long."""
    return kept.select(
        "batch_id",
        "landed_at",
        "ticker",
        "date",
        *[nan_to_null(m).alias(m) if m in DOUBLE_MEASURES else F.col(m).cast("long").alias(m) for m in MEASURES],
    )


def add_row_id(df: DataFrame) -> DataFrame:
    """Prepend ``unique_row_id``, the merge key of the price table."""
    return df.select(bar_row_id().alias("unique_row_id"), *df.columns)


def latest_versions(conformed: DataFrame, *others: str) -> DataFrame:
    """One row per (ticker, date): the measures of its latest landing, with that landing.

    Rows of one bar inside one batch are identical, so (landed_at, batch_id)
    decides every comparison and the result does not depend on row order.
    Columns in ``others`` follow from the bar and are kept.
    """
    winner = F.max(F.struct("landed_at", "batch_id", *MEASURES)).alias("v")
    return (
        conformed.groupBy(*others, "ticker", "date")
        .agg(winner)
        .select(
            bar_row_id().alias("unique_row_id"),
            "ticker",
            "date",
            *[F.col(f"v.{m}").alias(m) for m in MEASURES],
            F.col("v.landed_at").alias("landed_at"),
            F.col("v.batch_id").alias("batch_id"),
            *others,
        )
    )


def landed_versions(feed: DataFrame) -> DataFrame:
    """Every complete version of every bar, as the price table merges them."""
    return conform_bars(keep_completed_bars(feed))


def price_rows(feed: DataFrame) -> DataFrame:
    """The price table over a whole feed, with the landing of each row."""
    return latest_versions(landed_versions(feed))


def price_table_view(prices: DataFrame) -> DataFrame:
    """The published columns of the price table."""
    return prices.select(*PRICE_COLUMNS)


def clean_prices(prices: DataFrame) -> DataFrame:
    """Price rows with a usable close (not NULL, not NaN, above zero) and the columns the analytics read."""
    close = nan_to_null("close")
    return prices.where(close > 0).select("ticker", "date", "close", "volume", "dividends", "stock_splits")


def held_prices(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Whole price history of every ticker the portfolio ever traded.

    A semi-join against the distinct traded tickers: the small side is chosen
    for broadcast by Spark's size estimate, and re-planned at run time by
    adaptive execution when the estimate is wrong.
    """
    tickers = trades.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return prices.join(tickers, "ticker", "left_semi")


def daily_returns(prices: DataFrame) -> DataFrame:
    """Simple and log return of each valid close against the ticker's previous valid close.

    A per-ticker window: a ticker has at most one row per trading day, so a
    window partition is bounded by the calendar (about 15,000 rows for 60
    years), however much the data grows.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    return (
        prices.select("ticker", "date", "close", prev.alias("prev_close"))
        .where(F.col("prev_close").isNotNull())
        .select(
            "ticker",
            "date",
            "close",
            (F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0)).alias("return"),
            safe_ln(F.try_divide(F.col("close"), F.col("prev_close"))).alias("log_return"),
        )
    )


def split_adjusted_prices(prices: DataFrame) -> DataFrame:
    """Closes and volumes restated for the stock splits that followed them.

    A bar's split factor is the product of the split ratios (``stock_splits``
    above zero) of the ticker's later bars; the adjusted close divides by it
    and the adjusted volume multiplies by it. Factors come from every stored
    bar, output rows are the usable closes. The window runs from the newest bar
    back, so that the product grows by one factor a row.
    """
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    ratio = F.when(nan_to_null("stock_splits") > 0, F.col("stock_splits"))
    factor = F.coalesce(F.product(ratio).over(later), F.lit(1.0))
    staged = prices.select("ticker", "date", "close", "volume", factor.alias("split_factor"))
    return staged.where(nan_to_null("close") > 0).select(
        "ticker",
        "date",
        "close",
        (F.col("close") / F.col("split_factor")).alias("adjusted_close"),
        "volume",
        (F.col("volume").cast("double") * F.col("split_factor")).alias("adjusted_volume"),
        "split_factor",
    )


def dividend_total_returns(prices: DataFrame) -> DataFrame:
    """Daily price return and total return, the latter adding the day's dividend per share to the close.

    ``prices`` are clean prices; a missing or NaN dividend counts as none.
    Same per-ticker window as ``daily_returns``.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    dividend = F.coalesce(nan_to_null("dividends"), F.lit(0.0))
    staged = prices.select("ticker", "date", "close", dividend.alias("dividends"), F.lag("close").over(w).alias("prev"))
    return staged.where(F.col("prev").isNotNull()).select(
        "ticker",
        "date",
        "close",
        "dividends",
        (F.try_divide(F.col("close"), F.col("prev")) - F.lit(1.0)).alias("return"),
        (F.try_divide(F.col("close") + F.col("dividends"), F.col("prev")) - F.lit(1.0)).alias("total_return"),
    )
