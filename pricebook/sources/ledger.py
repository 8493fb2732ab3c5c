"""The delivered trade ledger: every value arrives as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import parse_ledger_timestamp, parse_ledger_volume
from pricebook.schemas import TRADE_LEDGER


def read_ledger(delivered: DataFrame) -> DataFrame:
    """Type the delivered ledger.

    ticker, type and volume_type are kept exactly as written. The timestamp is
    read as UTC from ``YYYY-MM-DD HH:MM:SS[.f{1,6}]``; the volume is a decimal
    with at most nine fraction digits. Anything else becomes NULL, so the data
    checks can count it. Exact repeats stay separate trades.
    """
    return delivered.select(
        F.col("ticker"),
        F.col("type"),
        parse_ledger_timestamp("timestamp").alias("timestamp"),
        parse_ledger_volume("volume").alias("volume"),
        F.col("volume_type"),
    )


def read_ledger_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered ledger file, a JSON array of objects whose values are all strings."""
    raw = spark.read.schema(TRADE_LEDGER).option("multiLine", True).json(path)
    return read_ledger(raw)
