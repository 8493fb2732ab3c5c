"""Load jobs: keep the stored price table, ledger and tracked universe current.

The jobs take explicit storage paths. The ``(spark, tables_dir)`` functions at
the bottom run each job against a fresh folder under the session's checkpoint
root, seeded from the stored tables, and return what the job stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import bars as B
from pricebook.operators import portfolio as P
from pricebook.session import fresh_folder
from pricebook.sources import landing as L
from pricebook.sources import price_table as PT
from pricebook.sources import tables as T
from pricebook.schemas import TRACKED_TICKERS

ALL_LIST = "all"
PORTFOLIO_LIST = "portfolio"


def universe(tracked: DataFrame, list_name: str = ALL_LIST) -> DataFrame:
    """Distinct tickers of one stored list."""
    return tracked.where(F.col("list_name") == list_name).select("ticker").where(F.col("ticker").isNotNull()).distinct()


# Jobs -------------------------------------------------------------------------

def upsert_batches(spark: SparkSession, feed: DataFrame, table_path: str) -> None:
    """Merge landed rows (any number of batches) into the price table.

    Incomplete and empty rows are dropped, each bar is reduced to its latest
    landing, and only the months those bars fall in are rewritten.
    """
    PT.merge_into_price_table(spark, table_path, B.landed_versions(feed))


def refresh_prices_job(spark: SparkSession, feed: DataFrame, tracked: DataFrame, table_path: str,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Load one half-open date range of bars for the tracked universe; rerunning changes nothing.

    Returns the stored rows of the universe inside the range.
    """
    lo, hi = PT.validate_range(start, end)
    tickers = universe(tracked)
    rows = feed.join(tickers, "ticker", "left_semi")
    if lo is not None:
        rows = rows.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    PT.merge_into_price_table(spark, table_path, B.landed_versions(rows))
    stored = PT.read_price_table(spark, table_path)
    return PT.stored_rows(stored, tickers, start, end).select(*PT.PRICE_COLUMNS)


def read_tracked(spark: SparkSession, path: str) -> DataFrame:
    """The stored ticker lists; none if there are none yet."""
    return T.read_replaced(spark, path, TRACKED_TICKERS)


def sync_portfolio_job(spark: SparkSession, delivered_ledger: DataFrame, feed: DataFrame | None, state_root: str,
                       added_at=None) -> DataFrame:
    """Replace the stored ledger, load whole histories of untracked ledger tickers, and track them.

    State under ``state_root``: ``ledger``, ``tracked_tickers`` and ``prices``.
    Returns one row per newly tracked ticker with the number of price rows
    loaded for it. Without ``feed`` their histories are left to a later load. New tickers join lists ``all`` and ``portfolio``; the
    instrument dimension is not touched. A second run on the new state
    returns no rows and changes nothing.
    """
    run = f"{state_root}/reports/{uuid.uuid4().hex[:12]}"
    tracked_path = f"{state_root}/tracked_tickers"
    prices_path = f"{state_root}/prices"
    stamp = F.current_timestamp() if added_at is None else F.lit(added_at).cast("timestamp")

    tracked = read_tracked(spark, tracked_path)
    held = P.held_tickers(delivered_ledger)
    new = held.join(universe(tracked), "ticker", "left_anti")
    new.write.parquet(f"{run}/new_tickers")
    new = spark.read.parquet(f"{run}/new_tickers")

    if feed is not None:
        PT.add_histories(spark, prices_path, B.landed_versions(feed.join(new, "ticker", "left_semi")), new)
    loaded = PT.read_price_table(spark, prices_path).join(new, "ticker", "left_semi").groupBy("ticker").count()
    result = new.join(loaded, "ticker", "left").select(
        "ticker", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("bars_loaded")
    )
    result.write.parquet(f"{run}/loaded_bars")

    missing_portfolio = held.join(universe(tracked, PORTFOLIO_LIST), "ticker", "left_anti")
    additions = new.select(F.lit(ALL_LIST).alias("list_name"), "ticker").unionByName(
        missing_portfolio.select(F.lit(PORTFOLIO_LIST).alias("list_name"), "ticker")
    )
    updated = tracked.unionByName(additions.withColumn("added_at", stamp))
    T.replace_table(updated, tracked_path)
    T.replace_table(delivered_ledger, f"{state_root}/ledger")
    return spark.read.parquet(f"{run}/loaded_bars")


def seed_state(spark: SparkSession, tables_dir: str, state_root: str) -> None:
    """Copy the stored tracked lists into a job's state folder."""
    T.tracked_tickers(spark, tables_dir).write.mode("overwrite").parquet(f"{state_root}/tracked_tickers")


# Queries over stored tables -------------------------------------------------

def upsert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed batch into an empty price table and read it back."""
    root = fresh_folder(spark, "upsert_prices")
    upsert_batches(spark, T.bar_feed(spark, tables_dir), f"{root}/prices")
    return PT.published(PT.read_price_table(spark, f"{root}/prices"))


def write_price_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the price rows as a new month-partitioned table and read it back with its month."""
    root = fresh_folder(spark, "write_price_table")
    PT.write_price_table(B.landed_versions(T.bar_feed(spark, tables_dir)), f"{root}/prices")
    return PT.read_price_table(spark, f"{root}/prices").select(*PT.PRICE_COLUMNS, "month")


def scan_price_history(spark: SparkSession, tables_dir: str, list_name: str = PORTFOLIO_LIST,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored price rows of one tracked list, whole history or a half-open date range."""
    root = fresh_folder(spark, "scan_price_history")
    upsert_batches(spark, T.bar_feed(spark, tables_dir), f"{root}/prices")
    stored = PT.read_price_table(spark, f"{root}/prices")
    return PT.scan_price_history(stored, universe(T.tracked_tickers(spark, tables_dir), list_name), start, end)


def refresh_prices(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Load the tracked universe's bars (whole history unless a range is given) into a new price table."""
    root = fresh_folder(spark, "refresh_prices")
    return refresh_prices_job(
        spark, T.bar_feed(spark, tables_dir), T.tracked_tickers(spark, tables_dir), f"{root}/prices", start, end
    )


def sync_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync the delivered ledger against the stored universe, in a fresh state folder."""
    root = fresh_folder(spark, "sync_portfolio")
    seed_state(spark, tables_dir, root)
    return sync_portfolio_job(spark, T.trade_ledger(spark, tables_dir), T.bar_feed(spark, tables_dir), root)


def write_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every batch as CSV in its own folder and read all landed files back."""
    root = fresh_folder(spark, "landing")
    L.write_landing_csv(T.bar_feed(spark, tables_dir), root)
    return L.read_landing_csv(spark, root)

