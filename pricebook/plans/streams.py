"""Streaming jobs run as scheduled catch-ups over the stored bar feed.

Each function streams the feed's landed files from ``tables_dir`` with
``trigger(availableNow=True)`` into a fresh folder under the checkpoint root,
waits for the catch-up to finish, and returns the table the stream keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.session import fresh_folder
from pricebook.sources import price_table as PT
from pricebook.streaming import bars as S


def stream_price_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price table kept by the streaming upsert."""
    root = fresh_folder(spark, "stream_prices")
    query = S.stream_price_batches(S.landed_bar_stream(spark, f"{tables_dir}/bar_feed.parquet"), f"{root}/prices",
                                   f"{root}/checkpoint")
    query.awaitTermination()
    return PT.published(PT.read_price_table(spark, f"{root}/prices"))


def stream_quarantine_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table kept by the streaming job."""
    root = fresh_folder(spark, "stream_quarantine")
    query = S.stream_quarantine_bars(S.landed_bar_stream(spark, f"{tables_dir}/bar_feed.parquet"), f"{root}/quarantine",
                                     f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(S.quarantined_schema()).parquet(f"{root}/quarantine")


def stream_landing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-batch landing audit kept by the streaming job."""
    root = fresh_folder(spark, "stream_summary")
    query = S.stream_landing_summary(S.landed_bar_stream(spark, f"{tables_dir}/bar_feed.parquet"), f"{root}/state",
                                     f"{root}/checkpoint")
    query.awaitTermination()
    return S.read_landing_summary(spark, f"{root}/state")
