"""Keep a lasting price table current: apply each landing once, whatever its bars' age, and record what it changed.

State below a warehouse root: ``prices``, the record ``applied_landings``, and ``landing_plans``. A run first
stores its plan, the record rows to come, named after the length of the record. If it is interrupted, the next
run finds that plan and finishes it; merging the same landings again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.functions.columns import MEASURES, utc_date
from pricebook.operators import bars as B
from pricebook.operators import moments as M
from pricebook.schemas import RETURN_MOMENTS, SEARCHED_TICKERS
from pricebook.session import fresh_folder, path_exists
from pricebook.sources import price_table as PT
from pricebook.sources import tables as T

RECORD_SCHEMA = "batch_id long, landed_at timestamp, inserted long, changed long, unchanged long, table_bars long"


def applied_landings(spark: SparkSession, root: str) -> DataFrame:
    """The record of applied landings, one row per batch."""
    path = f"{root}/applied_landings"
    if path_exists(spark, path):
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    return spark.createDataFrame([], RECORD_SCHEMA)


def landing_effects(batches: DataFrame, landed: DataFrame, stored: DataFrame) -> DataFrame:
    """What each batch changes if ``landed`` rows are applied in landing order to the ``stored`` table.

    Each version of a bar is compared with the one before it; copies within a batch count once. Stored rows of months
    without landed bars are not read, and all versions of a bar meet in one shuffle, with a 64-bit hash of their measures.
    """
    # A hash passes over NULLs, so it also takes in which measures are missing.
    values = F.xxhash64(*MEASURES, *(F.col(m).isNull() for m in MEASURES)).alias("values")
    new = B.landed_versions(landed)
    months = [r.month for r in new.select(F.trunc("date", "month").alias("month")).distinct().collect()]
    old = stored.where(F.col("month").isin(months)).select(
        "ticker", "date", F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("long").alias("batch_id"), values)
    every = old.unionByName(new.select("ticker", "date", "landed_at", "batch_id", values)).repartition("ticker", "date")
    order = Window.partitionBy("ticker", "date").orderBy("landed_at", "batch_id")  # the stored row has neither and comes first
    versions = every.groupBy("ticker", "date", "landed_at", "batch_id").agg(F.max("values").alias("values")).withColumn(
        "before", F.lag(F.struct("values")).over(order)).where("batch_id is not null")
    same = F.col("values").eqNullSafe(F.col("before.values"))
    effects = versions.groupBy("batch_id").agg(
        F.count_if(F.col("before").isNull()).alias("inserted"),
        F.count_if(F.col("before").isNotNull() & ~same).alias("changed"),
        F.count_if(F.col("before").isNotNull() & same).alias("unchanged"))
    counted = batches.join(effects, "batch_id", "left").na.fill(0, ["inserted", "changed", "unchanged"])
    so_far = F.sum("inserted").over(Window.orderBy("landed_at", "batch_id"))  # one row a batch
    return counted.select("batch_id", "landed_at", "inserted", "changed", "unchanged",
                          (so_far + F.lit(stored.count())).alias("table_bars"))


def load_missing_histories(spark: SparkSession, root: str, recorded: DataFrame, tickers: DataFrame, run: int) -> None:
    """Merge the ``recorded`` rows of tickers without stored bars; a merge that was interrupted is finished first.

    Tickers searched for once are remembered while they stay tracked, so the feed is read again only for others.
    """
    prices, staging = f"{root}/prices", f"{root}/prices_staging/histories-after-{run}"
    if path_exists(spark, f"{staging}/merged/_SUCCESS"):
        PT.merge_into_price_table(spark, prices, B.landed_versions(recorded.limit(0)), staging)
    searched = T.read_replaced(spark, f"{root}/searched_tickers", SEARCHED_TICKERS)
    known = searched.join(tickers, "ticker", "left_semi")
    missing = T.stored(tickers.join(PT.read_price_table(spark, prices), "ticker", "left_anti").join(known, "ticker", "left_anti"),
                       "missing-histories")
    if not missing.isEmpty():
        PT.merge_into_price_table(spark, prices, B.landed_versions(recorded.join(missing, "ticker", "left_semi")), staging)
    if not missing.isEmpty() or known.count() < searched.count():
        T.replace_table(known.unionByName(missing), f"{root}/searched_tickers")


def apply_new_landings_job(spark: SparkSession, root: str, feed: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Apply every landing of ``feed`` that is not recorded yet, for ``tickers`` if given; returns the new record rows.

    Tickers without stored bars first get theirs from the recorded landings.
    """
    done = applied_landings(spark, root)
    if tickers is not None and not done.isEmpty():
        load_missing_histories(spark, root, feed.join(done, "batch_id", "left_semi"), tickers, done.count())
    plan_path = f"{root}/landing_plans/after-{done.count()}"
    wanted = feed if tickers is None else feed.join(tickers, "ticker", "left_semi")
    if not path_exists(spark, f"{plan_path}/_SUCCESS"):
        recorded = F.broadcast(done.select("batch_id"))  # one row a batch, so the feed need not be shuffled for it
        batches = feed.select("batch_id", "landed_at").distinct().join(recorded, "batch_id", "left_anti")
        if batches.isEmpty():
            return done.limit(0)
        landed = wanted.join(recorded, "batch_id", "left_anti")
        effects = landing_effects(batches, landed, PT.read_price_table(spark, f"{root}/prices"))
        effects.write.mode("overwrite").parquet(plan_path)
    plan = spark.read.schema(RECORD_SCHEMA).parquet(plan_path)
    PT.merge_into_price_table(spark, f"{root}/prices", B.landed_versions(wanted.join(plan.select("batch_id"), "batch_id", "left_semi")))
    plan.write.mode("append").parquet(f"{root}/applied_landings")
    return plan


def refresh_ticker_stats_job(spark: SparkSession, root: str, landed: DataFrame) -> DataFrame:
    """Bring the stored moments of returns up to date after ``landed`` rows were merged; returns every ticker's statistics.

    Only tickers with landed bars are worked out again, each from the first month touched, and only those months of
    the price table are read. A correction of an old bar restarts its ticker there. Repeating it changes nothing.
    """
    path = f"{root}/return_moments"
    moments = T.read_replaced(spark, path, RETURN_MOMENTS)
    starts = T.stored(M.restart_months(B.keep_completed_bars(landed)), "restart-months")
    first = starts.agg(F.min("start")).first()[0]
    if first is not None:
        touched = PT.read_price_table(spark, f"{root}/prices").where(F.col("month") >= F.lit(first)).join(starts, "ticker")
        fresh = M.month_moments(B.clean_prices(touched.where("date >= start")), M.closes_before(moments, starts))
        kept = moments.join(starts, "ticker", "left").where("start is null or month < start")
        moments = T.replace_table(kept.select(fresh.columns).unionByName(fresh), path)
    return M.merged_stats(moments)


def refresh_ticker_stats(spark: SparkSession, tables_dir: str, recent_days: int = 7) -> DataFrame:
    """Statistics of every ticker after two runs on one warehouse: all landings up to the last days, then the others."""
    root = fresh_folder(spark, "moments")
    for landed in split_by_landing(T.bar_feed(spark, tables_dir), recent_days):
        PT.merge_into_price_table(spark, f"{root}/prices", B.landed_versions(landed))
        stats = refresh_ticker_stats_job(spark, root, landed)
    return stats


def split_by_landing(feed: DataFrame, recent_days: int) -> tuple[DataFrame, DataFrame]:
    """Rows landed before the last ``recent_days`` days of the feed, and the others."""
    landed_day = utc_date("landed_at")
    last = feed.select(F.max(landed_day)).first()[0]
    if last is None:
        return feed, feed
    cutoff = F.lit(last - dt.timedelta(days=recent_days))
    return feed.where(landed_day < cutoff), feed.where(landed_day >= cutoff)


def apply_new_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record after two runs on one warehouse: the landings up to the last week, then those since."""
    root, feed = fresh_folder(spark, "landings"), T.bar_feed(spark, tables_dir)
    apply_new_landings_job(spark, root, split_by_landing(feed, 7)[0])
    apply_new_landings_job(spark, root, feed)
    return applied_landings(spark, root)
