"""Landed bar batches as CSV files, and provider history delivered wide.

Each batch lands in its own folder, ``batch=<batch_id>_<first date>_<last date>``,
holding CSV files with one header row and the nine batch columns. A value
holding a comma, a quote or a line break is quoted, with quotes doubled. Text
keeps its white space, and empty text is told from a missing value by its
quotes. The newest folder of a batch replaces any other with another date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricebook.functions.columns import utc_date
from pricebook.schemas import BAR_COLUMNS, BATCH

BATCH_FOLDER = "batch"
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = CSV_OPTIONS | {"emptyValue": '""'}
# Quoted empty text must not read as the missing value, so it reads as a character that no text holds.
EMPTY_TEXT = "\x00"
READ_OPTIONS = CSV_OPTIONS | {"emptyValue": EMPTY_TEXT, "multiLine": "true", "mode": "PERMISSIVE"}


def batch_folders(feed: DataFrame) -> DataFrame:
    """Adds the landing folder name of each row's batch: batch id and its first and last date.

    The date range comes from a per-batch aggregate joined back on batch_id;
    it has one row per batch, so the join is planned as a broadcast when the
    number of batches is small and as a shuffle join otherwise.
    """
    spans = feed.groupBy("batch_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    name = F.concat_ws(
        "_",
        F.col("batch_id").cast("string"),
        F.date_format("first", "yyyy-MM-dd"),
        F.date_format("last", "yyyy-MM-dd"),
    )
    return feed.join(spans, "batch_id").withColumn(BATCH_FOLDER, name).drop("first", "last")


def write_landing_csv(feed: DataFrame, root: str, extra_columns: list[str] | None = None) -> None:
    """Land every batch of ``feed`` under ``root``, one folder per batch, replacing those folders."""
    columns = [name for name, _ in BAR_COLUMNS] + (extra_columns or [])
    staged = batch_folders(feed).select(*columns, BATCH_FOLDER)
    # Range partitioning on (batch, ticker, date): a batch holding a large share
    # of all rows (a backfill) is split over several tasks, and each task writes
    # files for a contiguous run of batches.
    partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        staged.repartitionByRange(partitions, BATCH_FOLDER, "ticker", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy(BATCH_FOLDER)
        .csv(root)
    )


LANDED_SCHEMA = StructType(BATCH.fields + [StructField(BATCH_FOLDER, StringType(), True)])


def read_landing_csv(spark: SparkSession, root: str) -> DataFrame:
    """Scan every landed batch with the fixed nine-column schema.

    The header row is skipped; values beyond the ninth are ignored; a field
    that is empty or does not convert is NULL. batch_id comes from the folder. Of several
    folders of a batch the newest counts; it is found from the listing of files, not their content.
    """
    raw = spark.read.schema(LANDED_SCHEMA).options(**READ_OPTIONS).csv(root)
    batch_id = F.regexp_extract(F.col(BATCH_FOLDER), r"^(-?[0-9]+)_", 1).cast(LongType())
    files = spark.read.format("binaryFile").load(root).select(
        "modificationTime", F.regexp_extract("path", f"/{BATCH_FOLDER}=([^/]+)/", 1).alias(BATCH_FOLDER))
    landed = F.struct("modificationTime", BATCH_FOLDER)
    newest = files.groupBy(batch_id.alias("id")).agg(F.max(landed)[BATCH_FOLDER].alias(BATCH_FOLDER)).select(BATCH_FOLDER)
    columns = [F.when(F.col(name) != EMPTY_TEXT, F.col(name)).when(F.col(name).isNotNull(), F.lit("")).alias(name)
               if BATCH[name].dataType == StringType() else name for name, _ in BAR_COLUMNS]
    return raw.join(newest, BATCH_FOLDER, "left_semi").select(batch_id.alias("batch_id"), *columns)


WIDE_FIELDS = ["Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]
LONG_FIELDS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def wide_column(field: str, ticker: str) -> str:
    """Column name of one (field, ticker) pair in a wide history."""
    return f"{field}|{ticker}"


def prices_wide_to_long(wide: DataFrame, tickers: list[str], date_column: str = "Date") -> DataFrame:
    """Reshape one-column-per-(field, ticker) history into one row per ticker and date.

    ``inline`` over an array of per-ticker structs is a narrow projection: each
    wide row yields its tickers' rows in place, with no shuffle.
    """
    per_ticker = [
        F.struct(
            F.lit(t).alias("ticker"),
            *[F.col(f"`{wide_column(f, t)}`").cast("double").alias(lf) for f, lf in zip(WIDE_FIELDS, LONG_FIELDS)],
        )
        for t in tickers
    ]
    date = F.col(date_column)
    day = utc_date(date) if dict(wide.dtypes)[date_column] == "timestamp" else date.cast("date")
    return wide.select(day.alias("date"), F.inline(F.array(*per_ticker))).select(
        "ticker", "date", *LONG_FIELDS
    )
