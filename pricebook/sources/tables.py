"""Scans of the stored Parquet tables, each with its declared schema.

A folder of tables holds one ``<name>.parquet`` per table. Reading with the
declared schema (instead of inferring it) keeps column types stable, and the
column pruning and filters of later operators reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricebook.schemas import STORED
from pricebook.session import fresh_folder, path_exists, remove_own_folder

COMPRESSION = "zstd"  # stored rows are written once and read several times


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    reader = spark.read
    if name in STORED:
        reader = reader.schema(STORED[name])
    return reader.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows below the shared folder and read them back, so that several readers share one computation."""
    path = f"{fresh_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path``, which ``df`` may read from, and return it.

    The new rows are complete in a folder beside the table before the old ones go. If the run stops in
    between, ``finish_replacement`` puts them in place.
    """
    spark, staged = df.sparkSession, f"{path}_next"
    df.write.mode("overwrite").parquet(staged, compression=COMPRESSION)
    spark.read.schema(df.schema).parquet(staged).write.mode("overwrite").parquet(path, compression=COMPRESSION)
    remove_own_folder(spark, staged)
    return spark.read.schema(df.schema).parquet(path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a replacement that stopped after the old rows went: the table lacks its mark of success."""
    staged = f"{path}_next"
    if path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{path}/_SUCCESS"):
        spark.read.parquet(staged).write.mode("overwrite").parquet(path)


def read_replaced(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table kept by ``replace_table``; no rows if it was never written."""
    finish_replacement(spark, path)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def bar_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_feed")


def index_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_feed")


def trade_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_ledger")


def tracked_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracked_tickers")


def instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instruments")


def index_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_catalog")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_hits")
