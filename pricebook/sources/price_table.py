"""The stored price table: Parquet partitioned by month, ordered by ticker and date inside a month.

Layout: ``<path>/month=YYYY-MM-01/part-*.parquet``. Each row carries the
landing (``landed_at``, ``batch_id``) that delivered its values, which makes
the merge a last-writer-wins reduction: merging a batch keeps, per bar, the
row of the latest landing among the stored row and the incoming rows. The
result does not depend on the order batches arrive in, and merging the same
batch twice changes nothing. The row id is the MD5 of the bar, which does not
compress, so it is worked out when the table is read instead of being stored.

A merge rewrites only the months its batch touches. The merged months are
first written to a staging folder beside the table; only then are the
table's months replaced from it with a dynamic partition overwrite. If the
job dies during the replacement, rerunning the same merge redoes it from the
same inputs with the same result.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pricebook.functions.columns import MEASURES, bar_row_id
from pricebook.operators.bars import latest_versions
from pricebook.schemas import PRICE_COLUMNS, PRICE_TABLE
from pricebook.session import path_exists, remove_own_folder
from pricebook.sources.tables import COMPRESSION

# What is stored of a version; the row id is made from the bar.
VERSION_COLUMNS = [name for name in PRICE_TABLE.fieldNames() if name != "unique_row_id"]
STORED_SCHEMA = StructType([PRICE_TABLE[name] for name in VERSION_COLUMNS] + [StructField("month", DateType(), True)])


def with_month(prices: DataFrame) -> DataFrame:
    return prices.withColumn("month", F.trunc("date", "month"))


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with its row ids and its month column; an absent table reads as empty."""
    rows = spark.read.schema(STORED_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STORED_SCHEMA)
    return rows.select(bar_row_id().alias("unique_row_id"), "*")


def read_partitions(spark: SparkSession, path: str, schema, column: str, values: list) -> DataFrame:
    """Rows of a partitioned Parquet table for the given partition values; other partitions are not opened."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(column).isin(values))


def read_months(spark: SparkSession, path: str, months: list) -> DataFrame:
    """Stored price rows of the given months."""
    return read_partitions(spark, path, STORED_SCHEMA, "month", months)


def _latest_in_order(versions: DataFrame) -> DataFrame:
    """The latest version of every bar, range-partitioned by (month, ticker, date) and sorted inside each task.

    The versions are dealt out by range before the latest is sought, so that one
    shuffle and one sort serve both. Each task then writes files holding a
    contiguous run of (month, ticker), so files of one month hold disjoint,
    ordered ticker ranges, and a month's rows are spread over as many tasks as
    its size needs: adaptive execution joins small ranges, as no number of
    partitions is given.
    """
    ordered = ["month", "ticker", "date"]
    dealt = with_month(versions.select(*VERSION_COLUMNS)).repartitionByRange(*ordered)
    return latest_versions(dealt, "month").drop("unique_row_id").sortWithinPartitions(*ordered)


def _write_months(rows: DataFrame, path: str, mode: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("month").parquet(path, compression=COMPRESSION)


def write_price_table(versions: DataFrame, path: str) -> None:
    """Write the latest of the given versions of each bar as the table at ``path``; only the months they cover are replaced."""
    _write_months(_latest_in_order(versions), path, "dynamic")


def stage_merge(spark: SparkSession, path: str, incoming: DataFrame, staging: str) -> bool:
    """Write the merged months (stored rows of the touched months plus ``incoming``) under ``staging``.

    Returns False when there is nothing to apply. A staging folder that
    already holds a completed merge is kept as it is. The whole folder is
    written, which leaves a ``_SUCCESS`` marker at its top (a dynamic partition
    overwrite does not).
    """
    merged_path = f"{staging}/merged"
    if path_exists(spark, f"{merged_path}/_SUCCESS"):
        return True
    months = [r["month"] for r in with_month(incoming).select("month").distinct().collect()]
    if not months:
        return False
    stored = read_months(spark, path, months).select(*VERSION_COLUMNS)
    merged = _latest_in_order(stored.unionByName(incoming.select(*VERSION_COLUMNS)))
    _write_months(merged, merged_path, "static")
    return True


def apply_staged_merge(spark: SparkSession, path: str, staging: str) -> None:
    """Replace the table's months with the staged merged months; safe to repeat.

    The staged files are in the table's layout already, so their rows are only put in order inside each task.
    """
    merged = spark.read.schema(STORED_SCHEMA).parquet(f"{staging}/merged")
    _write_months(merged.sortWithinPartitions("month", "ticker", "date"), path, "dynamic")


def merge_into_price_table(spark: SparkSession, path: str, incoming: DataFrame, staging: str | None = None) -> None:
    """Upsert ``incoming`` versions of bars, each with its landing, into the table at ``path``.

    A bar may come in any number of versions. Only the months present in
    ``incoming`` are read and rewritten; the other months keep their files
    untouched. The merged months are staged under ``staging`` before the table's
    months are replaced. A caller that names the staging folder after its run (a
    stream passes its epoch) makes a rerun after a crash resume from the
    completed staged months, so a month that was half replaced is restored from
    the staged copy rather than re-merged.
    """
    staging = staging or f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    if not path_exists(spark, f"{staging}/merged/_SUCCESS") and not path_exists(spark, path):
        write_price_table(incoming, path)
        return
    if stage_merge(spark, path, incoming, staging):
        apply_staged_merge(spark, path, staging)
    remove_own_folder(spark, staging)


def add_histories(spark: SparkSession, path: str, incoming: DataFrame, tickers: DataFrame) -> None:
    """Store the ``incoming`` versions of bars of ``tickers`` that are new to the table.

    While the table holds none of their bars, new files beside those of each month are enough, and no month is
    rewritten. If it holds some, as after an interrupted run, the bars are merged.
    """
    if not path_exists(spark, path) or not read_price_table(spark, path).join(tickers, "ticker", "left_semi").isEmpty():
        merge_into_price_table(spark, path, incoming)
    else:
        _latest_in_order(incoming).write.mode("append").partitionBy("month").parquet(path, compression=COMPRESSION)


def published(table: DataFrame) -> DataFrame:
    """The published columns of stored price rows."""
    return table.select(*PRICE_COLUMNS)


def scan_price_history(table: DataFrame, tickers: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored rows of a ticker list: whole history, or ``start <= date < end``.

    Both bounds or neither must be given, as ``YYYY-MM-DD``. With bounds, the
    month filter prunes partitions and the date filter reaches the Parquet
    scan; the ticker list is a semi-join.
    """
    return stored_rows(table, tickers, start, end).select("ticker", "date", *MEASURES)


def stored_rows(table: DataFrame, tickers: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored rows (all columns) of a ticker list inside an optional half-open date range."""
    lo, hi = validate_range(start, end)
    rows = table.join(tickers.select("ticker").where(F.col("ticker").isNotNull()).distinct(), "ticker", "left_semi")
    if lo is not None:
        rows = rows.where(
            (F.col("month") >= F.trunc(F.lit(lo), "month"))
            & (F.col("month") < F.lit(hi))
            & (F.col("date") >= F.lit(lo))
            & (F.col("date") < F.lit(hi))
        )
    return rows


def validate_range(start: str | None, end: str | None):
    """Parse a half-open date range; a single bound or a malformed date is an error."""
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    if start is None:
        return None, None
    if not all(re.fullmatch(r"\d{4}-\d\d-\d\d", bound) for bound in (start, end) if isinstance(bound, str)):
        raise ValueError(f"bounds must be YYYY-MM-DD dates: {start!r}, {end!r}")
    try:
        lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
        hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    except ValueError as exc:
        raise ValueError(f"bounds must be YYYY-MM-DD dates: {start!r}, {end!r}") from exc
    return lo, hi
