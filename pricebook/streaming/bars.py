"""Structured Streaming jobs over landed bar batches.

Landed batches arrive as files in a landing folder; each job reads them as a
file stream and keeps its progress in a checkpoint, so a stopped job resumes
with the files it has not processed, and ``trigger(availableNow=True)`` runs
a scheduled catch-up over whatever has landed since the last run.

No job uses a watermark: a correction of any age must still replace the
stored bar. Every sink is idempotent per micro-batch, so a micro-batch that
is replayed after a failure (including a lost executor) leaves the same
result:

- prices: the price-table merge keeps, per bar, the row of the latest landing,
  which is unchanged by merging the same rows again;
- quarantine: the file sink commits each micro-batch exactly once;
- landing summary: raw rows are stored under (epoch, batch_id) partitions that
  a replay overwrites, the first landing of each bar is a min-merge, and the
  summary rows of the affected batches are recomputed from those two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricebook.functions.columns import has_measure, utc_date
from pricebook.operators import audit as U
from pricebook.operators.bars import landed_versions
from pricebook.schemas import BAR_FEED
from pricebook.session import is_file, path_exists, remove_own_folder
from pricebook.sources import price_table as PT

QUARANTINE_COLUMNS = [f.name for f in BAR_FEED.fields] + ["reason"]


def landed_bar_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed bar files at ``path``, a folder of them or a single file, as a stream with the bar feed schema."""
    reader = spark.readStream.schema(BAR_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):  # a stream reads folders, so pick the file out of its own
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


# Prices ----------------------------------------------------------------------

def stream_price_batches(landed: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of landed bars into the month-partitioned price table."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        PT.merge_into_price_table(batch.sparkSession, table_path, landed_versions(batch),
                                  staging=f"{checkpoint}/staging/{epoch_id}")

    return _start(landed.writeStream.foreachBatch(upsert), checkpoint, available_now).start()


# Quarantine ----------------------------------------------------------------

def quarantine_reason():
    """`empty` when every measure is missing, else `incomplete` when dated on or after the landing day."""
    return F.when(~has_measure(), F.lit("empty")).when(F.col("date") >= utc_date("landed_at"), F.lit("incomplete"))


def quarantined(feed: DataFrame) -> DataFrame:
    """Landed rows that cannot reach the price table, with the reason; repeats kept."""
    return feed.select("*", quarantine_reason().alias("reason")).where(F.col("reason").isNotNull()).select(
        *QUARANTINE_COLUMNS
    )


def quarantined_schema() -> StructType:
    return StructType(BAR_FEED.fields + [StructField("reason", StringType())])


def stream_quarantine_bars(landed: DataFrame, quarantine_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append every quarantined landed row to a Parquet table through the exactly-once file sink."""
    writer = quarantined(landed).writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now).start(quarantine_path)


# Landing summary -----------------------------------------------------------

LANDED_SCHEMA = StructType(BAR_FEED.fields + [StructField("epoch", LongType())])
FIRSTS_SCHEMA = "ticker string, date date, landed_at timestamp, batch_id long, month date"
SUMMARY_SCHEMA = (
    "landed_at timestamp, rows long, bars long, tickers long, repeated_rows long, incomplete_rows long, "
    "empty_rows long, new_bars long, min_date date, max_date date, batch_id long"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions that ``df`` covers.

    Its rows should be dealt out by these columns: each task writes a file for every partition it has rows of.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def update_landing_summary(batch: DataFrame, epoch_id: int, state_root: str) -> None:
    """Fold one micro-batch of landed rows into the landing-summary state."""
    spark = batch.sparkSession
    landed_path = f"{state_root}/landed"
    firsts_path = f"{state_root}/first_landings"
    summary_path = f"{state_root}/summary"
    staging = f"{state_root}/staging/{epoch_id}"

    # 1. Keep the raw rows; a replay of this epoch overwrites the same partitions.
    dealt = batch.repartitionByRange("batch_id", "ticker", "date")
    _overwrite_partitions(dealt.withColumn("epoch", F.lit(epoch_id)), landed_path, "epoch", "batch_id")
    if not path_exists(spark, landed_path):
        return
    landed = spark.read.schema(LANDED_SCHEMA).parquet(landed_path)
    rows = landed.where(F.col("epoch") == epoch_id).drop("epoch")
    if rows.isEmpty():
        return

    # 2. Min-merge the first landing of each bar, for the months this epoch
    #    touches. The merged months and the batches to recount are staged first;
    #    a rerun of the epoch after a crash resumes from them.
    affected_path = f"{staging}/affected"
    if not path_exists(spark, f"{staging}/firsts/_SUCCESS"):
        incoming = U.first_landings(rows).withColumn("month", F.trunc("date", "month"))
        incoming.write.mode("overwrite").parquet(f"{staging}/incoming")
        incoming = spark.read.schema(FIRSTS_SCHEMA).parquet(f"{staging}/incoming")
        months = [r.month for r in incoming.select("month").distinct().collect()]
        stored = PT.read_partitions(spark, firsts_path, FIRSTS_SCHEMA, "month", months)
        merged = (
            stored.unionByName(incoming)
            .repartitionByRange("month", "ticker", "date")
            .groupBy("month", "ticker", "date")
            .agg(F.min(F.struct("landed_at", "batch_id")).alias("f"))
            .select("ticker", "date", "f.landed_at", "f.batch_id", "month")
        )
        # Batches that lose a bar to an earlier landing must be recounted too.
        moved = stored.alias("o").join(merged.alias("n"), ["ticker", "date"]).where(
            F.col("o.batch_id") != F.col("n.batch_id")
        )
        moved.select(F.col("o.batch_id").alias("batch_id")).distinct().write.mode("overwrite").parquet(affected_path)
        merged.write.mode("overwrite").parquet(f"{staging}/firsts")
    affected = spark.read.schema("batch_id long").parquet(affected_path).unionByName(rows.select("batch_id")).distinct()
    _overwrite_partitions(spark.read.schema(FIRSTS_SCHEMA).parquet(f"{staging}/firsts"), firsts_path, "month")

    # 3. Recompute the summary rows of every affected batch from the stored state.
    batch_rows = landed.join(affected, "batch_id", "left_semi").drop("epoch")
    batch_months = [r.month for r in batch_rows.select(F.trunc("date", "month").alias("month")).distinct().collect()]
    firsts = PT.read_partitions(spark, firsts_path, FIRSTS_SCHEMA, "month", batch_months).join(
        affected, "batch_id", "left_semi")
    summary = U.with_new_bars(U.batch_figures(batch_rows), firsts)
    summary.write.mode("overwrite").parquet(f"{staging}/summary")
    _overwrite_partitions(spark.read.parquet(f"{staging}/summary"), summary_path, "batch_id")
    remove_own_folder(spark, staging)


def read_landing_summary(spark: SparkSession, state_root: str) -> DataFrame:
    return _read(spark, f"{state_root}/summary", SUMMARY_SCHEMA).select(*U.SUMMARY_COLUMNS)


def stream_landing_summary(landed: DataFrame, state_root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Maintain one landing-audit row per batch as landed rows stream in."""

    def fold(batch: DataFrame, epoch_id: int) -> None:
        update_landing_summary(batch, epoch_id, state_root)

    return _start(landed.writeStream.foreachBatch(fold), checkpoint, available_now).start()
