"""Landing and coverage audits over landed bars, prices and trades.

All audits are aggregations keyed by batch, by bar or by ticker. Distinct
counts are built as two-level aggregations (first to the distinct key, then
counted) so Spark combines rows map-side at each level; no audit collects a
group's rows into one task. A batch may hold a third of all rows (a backfill);
its per-batch figures are still partial sums combined after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.columns import (
    DOUBLE_MEASURES,
    MEASURES,
    has_measure,
    nan_to_null,
    parse_ledger_timestamp,
    parse_ledger_volume,
    utc_date,
)
from pricebook.operators.bars import conform_bars, keep_completed_bars

# Relative standard deviation asked of the distinct-count sketches: tight enough
# that an estimate lies within 5% of the truth for well over 95% of batches.
SKETCH_RSD = 0.01

# Quantiles of daily returns reported for tail-risk views.
RETURN_QUANTILES = [0.01, 0.05, 0.5, 0.95, 0.99]


def _normalized_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with NaN measures as NULL and flags for incomplete and empty rows."""
    return feed.select(
        "batch_id",
        "landed_at",
        "ticker",
        "date",
        *[nan_to_null(m).alias(m) if m in DOUBLE_MEASURES else F.col(m) for m in MEASURES],
        (F.col("date") >= utc_date("landed_at")).alias("incomplete"),
        (~has_measure()).alias("empty"),
    )


def batch_figures(feed: DataFrame) -> DataFrame:
    """Per batch: every landing figure that depends on the batch's own rows only."""
    norm = _normalized_feed(feed)
    whole_rows = norm.groupBy(*norm.columns).agg(F.count(F.lit(1)).alias("copies"))
    bars = whole_rows.groupBy("batch_id", "ticker", "date").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("incomplete"), F.col("copies")).otherwise(0)).alias("incomplete_rows"),
        F.sum(F.when(F.col("empty"), F.col("copies")).otherwise(0)).alias("empty_rows"),
    )
    return bars.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("ticker").alias("tickers"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.sum("incomplete_rows").alias("incomplete_rows"),
        F.sum("empty_rows").alias("empty_rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def first_landings(feed: DataFrame) -> DataFrame:
    """Per bar: its earliest kept landing (landed_at, batch_id) in landing order."""
    norm = _normalized_feed(feed)
    return (
        norm.where(~F.col("incomplete") & ~F.col("empty"))
        .groupBy("ticker", "date")
        .agg(F.min(F.struct("landed_at", "batch_id")).alias("first"))
        .select("ticker", "date", F.col("first.landed_at").alias("landed_at"), F.col("first.batch_id").alias("batch_id"))
    )


SUMMARY_COLUMNS = [
    "batch_id",
    "landed_at",
    "rows",
    "bars",
    "tickers",
    "repeated_rows",
    "incomplete_rows",
    "empty_rows",
    "new_bars",
    "min_date",
    "max_date",
]


def with_new_bars(figures: DataFrame, firsts: DataFrame) -> DataFrame:
    """Adds new_bars: the number of bars whose first kept landing is the batch."""
    counts = firsts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_bars"))
    return figures.join(counts, "batch_id", "left").select(
        *[
            F.coalesce(F.col("new_bars"), F.lit(0).cast("long")).alias("new_bars") if c == "new_bars" else F.col(c)
            for c in SUMMARY_COLUMNS
        ]
    )


def landing_batch_summary(feed: DataFrame) -> DataFrame:
    """Per landed batch: size, distinct bars and tickers, repeated, incomplete and empty rows, new bars.

    ``new_bars`` counts the batch's kept bars (neither incomplete nor empty)
    whose earliest kept landing, in landing order, is this batch.
    """
    return with_new_bars(batch_figures(feed), first_landings(feed))


def _bar_landings(feed: DataFrame) -> DataFrame:
    """One row per (ticker, date, batch): the kept version it landed, NaN as NULL."""
    conformed = conform_bars(keep_completed_bars(feed))
    return conformed.groupBy("ticker", "date", "batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.max(F.struct(*MEASURES)).alias("m"),
    )


def bar_versions(feed: DataFrame) -> DataFrame:
    """Per bar: first and last landing, number of batches, distinct versions and first-arrival lag."""
    per_bar = _bar_landings(feed).groupBy("ticker", "date").agg(
        F.min(F.struct("landed_at", "batch_id")).alias("first"),
        F.max(F.struct("landed_at", "batch_id")).alias("last"),
        F.count(F.lit(1)).alias("batches"),
        F.count_distinct("m").alias("versions"),
    )
    return per_bar.select(
        "ticker",
        "date",
        F.col("first.batch_id").alias("first_batch_id"),
        F.col("first.landed_at").alias("first_landed_at"),
        F.col("last.batch_id").alias("last_batch_id"),
        F.col("last.landed_at").alias("last_landed_at"),
        "batches",
        "versions",
        F.datediff(utc_date("first.landed_at"), F.col("date")).alias("lag_days"),
    )


def price_corrections(feed: DataFrame) -> DataFrame:
    """Every landing that changed an already delivered bar, with the measures it changed.

    A window per bar over its landings in landing order; a window partition
    holds one bar's landings, so its size is bounded by how often one bar is
    re-delivered, not by the size of the feed.
    """
    landings = _bar_landings(feed)
    w = Window.partitionBy("ticker", "date").orderBy("landed_at", "batch_id")
    prev = F.lag("m").over(w)
    staged = landings.select(
        "ticker",
        "date",
        "batch_id",
        "landed_at",
        "m",
        prev.alias("p"),
        F.lag("batch_id").over(w).alias("prev_batch_id"),
    ).where(F.col("prev_batch_id").isNotNull())
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"m.{c}").eqNullSafe(F.col(f"p.{c}")), F.lit(c)) for c in MEASURES])
    )
    return (
        staged.select(
            "ticker",
            "date",
            "batch_id",
            "landed_at",
            "prev_batch_id",
            F.col("p.close").alias("prev_close"),
            F.col("m.close").alias("close"),
            changed.alias("changed"),
        )
        .where(F.size("changed") > 0)
    )


def ticker_coverage(prices: DataFrame) -> DataFrame:
    """Per ticker: span of usable prices, number of bars, longest gap and days since its last bar."""
    w = Window.partitionBy("ticker").orderBy("date")
    gaps = prices.select("ticker", "date", F.datediff(F.col("date"), F.lag("date").over(w)).alias("gap"))
    per_ticker = gaps.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.max("gap").alias("longest_gap_days"),
    )
    latest = prices.select(F.max("date")).scalar()
    return per_ticker.select(
        "ticker",
        "first_date",
        "last_date",
        "bars",
        F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
        F.datediff(latest, F.col("last_date")).alias("days_since_last"),
    )


def approx_batch_cardinality(feed: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per batch: exact row count and sketch estimates of distinct tickers and distinct bars.

    HyperLogLog++ sketches merge map-side, so a batch of any size costs one
    small sketch per task. Estimates are clamped to [1, rows].
    """
    agg = feed.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ticker", rsd).alias("t"),
        F.approx_count_distinct(F.xxhash64("ticker", "date"), rsd).alias("b"),
    )

    def clamp(c: str):
        return F.least(F.greatest(F.col(c), F.lit(1)), F.col("rows")).cast("double")

    return agg.select("batch_id", "landed_at", "rows", clamp("t").alias("approx_tickers"), clamp("b").alias("approx_bars"))


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ticker: exact count of returns and approximate 1/5/50/95/99% quantiles.

    ``percentile_approx`` keeps a mergeable sketch per ticker with rank error
    about n / accuracy.
    """
    agg = returns.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("return", RETURN_QUANTILES, accuracy).alias("q"),
    )
    names = ["q01", "q05", "q50", "q95", "q99"]
    return agg.select("ticker", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def ledger_problems(delivered: DataFrame, prices: DataFrame) -> DataFrame:
    """Every delivered ledger row with the list of its problems, empty where the analytics can use it.

    Problems, in order: null_ticker, bad_type, bad_timestamp, bad_volume,
    bad_volume_type, unknown_ticker (no usable price at all).
    """
    priced = prices.select("ticker").distinct().select("ticker", F.lit(True).alias("priced"))
    joined = delivered.join(priced, "ticker", "left")
    volume = parse_ledger_volume("volume")
    problems = F.array_compact(
        F.array(
            F.when(F.col("ticker").isNull(), F.lit("null_ticker")),
            F.when(~F.coalesce(F.col("type").isin("buy", "sell"), F.lit(False)), F.lit("bad_type")),
            F.when(parse_ledger_timestamp("timestamp").isNull(), F.lit("bad_timestamp")),
            F.when(volume.isNull() | (volume < 0), F.lit("bad_volume")),
            F.when(~F.coalesce(F.col("volume_type") == "shares", F.lit(False)), F.lit("bad_volume_type")),
            F.when(F.col("ticker").isNotNull() & F.col("priced").isNull(), F.lit("unknown_ticker")),
        )
    )
    return joined.select("ticker", "type", "timestamp", "volume", "volume_type", problems.alias("problems"))


def ledger_rejects(delivered: DataFrame, prices: DataFrame) -> DataFrame:
    """Delivered ledger rows the analytics cannot use as typed, with every problem found."""
    return ledger_problems(delivered, prices).where(F.size("problems") > 0)


def unpriced_trades(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Usable trades dated on a day without a usable price for their ticker, with the reason.

    Prices are first cut to the traded tickers (a semi-join against a small,
    distinct ticker list), so the anti-join only shuffles the portfolio's
    price rows.
    """
    usable = trades.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("volume").isNotNull())
    held = prices.join(usable.select("ticker").distinct(), "ticker", "left_semi").select("ticker", "date")
    spans = held.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    missing = usable.join(held, ["ticker", "date"], "left_anti")
    reason = (
        F.when(F.col("first_date").isNull(), F.lit("no_prices"))
        .when(F.col("date") < F.col("first_date"), F.lit("before_first"))
        .when(F.col("date") > F.col("last_date"), F.lit("after_last"))
        .otherwise(F.lit("gap"))
    )
    return missing.join(spans, "ticker", "left").select("ticker", "date", "volume", reason.alias("reason"))


# Calendar days without a usable price after which a tracked instrument counts as stale.
STALE_AFTER_DAYS = 10


def stale_instruments(instruments: DataFrame, coverage: DataFrame, stale_after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Stored instruments whose ticker has no usable price in the last ``stale_after_days`` days, or none at all.

    ``coverage`` is ``ticker_coverage``; its ``days_since_last`` counts from the
    latest usable price date over all tickers.
    """
    return (
        instruments.join(coverage.select("ticker", "last_date", "days_since_last"), "ticker", "left")
        .where(F.col("last_date").isNull() | (F.col("days_since_last") > stale_after_days))
        .select("ticker", "company", "region", "last_date", "days_since_last")
    )
