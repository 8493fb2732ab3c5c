"""Symbol resolution and the tracked universe over a folder of stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import portfolio as P
from pricebook.operators import universe as V
from pricebook.plans import loads as LD
from pricebook.plans.loads import ALL_LIST, read_tracked, universe
from pricebook.schemas import INSTRUMENTS
from pricebook.session import fresh_folder, path_exists, remove_own_folder
from pricebook.sources import pages as G
from pricebook.sources import tables as T


def read_index_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per region of the stored catalog."""
    return V.read_index_catalog(T.index_catalog(spark, tables_dir))


def extract_constituents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituents table rows of every fetched page."""
    return _cells(spark, tables_dir).drop("headers")


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.extract_constituents(G.parse_pages(T.listing_pages(spark, tables_dir)))


def extraction_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages without a constituents table, and pages without one symbol and one name column."""
    parsed = G.parse_pages(T.listing_pages(spark, tables_dir))
    columns = V.listing_column_problems(parsed).select(
        "page_id", F.lit(None).cast("string").alias("region"), F.lit("ambiguous listing columns").alias("problem")
    )
    return G.page_problems(parsed).unionByName(columns)


def select_listing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol and company cell of every constituents row."""
    return V.select_listing_columns(_cells(spark, tables_dir))


def normalize_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search symbols of every constituents row."""
    return V.normalize_symbols(select_listing_columns(spark, tables_dir))


def clean_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search names of every constituents row."""
    return V.clean_company_names(select_listing_columns(spark, tables_dir))


def _listings(spark: SparkSession, tables_dir: str, latest_only: bool = True) -> DataFrame:
    pages = T.listing_pages(spark, tables_dir)
    if latest_only:
        pages = V.latest_fetch(pages)
    cells = G.extract_constituents(G.parse_pages(pages))
    listings = V.listings_from_cells(cells)
    return listings.join(pages.select("page_id", "url"), "page_id")


def constituent_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized listings of the latest fetch of every page."""
    return _listings(spark, tables_dir).select("region", "url", "page_id", "row_no", "ticker", "company", "search_name")


def align_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search hit conformed to the 13 match fields and a score."""
    return V.align_candidates(T.search_hits(spark, tables_dir))


def _resolution(spark: SparkSession, tables_dir: str):
    listings = constituent_listings(spark, tables_dir)
    hits = T.search_hits(spark, tables_dir)
    candidates = V.align_candidates(hits)
    latest = V.latest_searches(hits)
    matches = V.match_candidates(listings, candidates, latest)
    return listings, hits, candidates, latest, matches


def match_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol hits paired with equal name hits, per listing."""
    return _resolution(spark, tables_dir)[4]


def best_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's winning hit."""
    listings, _, _, _, matches = _resolution(spark, tables_dir)
    return V.best_candidate(listings, matches)


def build_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument rows of the resolved listings."""
    return V.build_instruments(best_candidate(spark, tables_dir))


def insert_new_instruments_job(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Append the incoming instruments whose ticker the dimension at ``path`` lacks; stored rows never change.

    An absent dimension is created. The new rows are staged before they are
    appended, so the append never reads the folder it writes to.
    """
    stored = spark.read.schema(INSTRUMENTS).parquet(path) if path_exists(spark, path) else spark.createDataFrame(
        [], INSTRUMENTS)
    inserts = V.new_instruments(stored, incoming)
    staged = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    inserts.select(*INSTRUMENTS.fieldNames()).write.parquet(staged)
    spark.read.schema(INSTRUMENTS).parquet(staged).write.mode("append").parquet(path)
    remove_own_folder(spark, staged)
    return spark.read.schema(INSTRUMENTS).parquet(path)


def insert_new_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension (copied to a fresh folder) after appending the resolved instruments."""
    root = fresh_folder(spark, "instruments")
    T.instruments(spark, tables_dir).write.parquet(f"{root}/instruments")
    return insert_new_instruments_job(spark, f"{root}/instruments", build_instruments(spark, tables_dir))


def extend_universe_job(spark: SparkSession, tracked_path: str, tickers: DataFrame, added_at=None) -> DataFrame:
    """Store list `all` as the sorted distinct union of the old list and ``tickers``; other lists stay.

    Tickers already in the list keep their stored rows; only new tickers are
    added. Returns the new list, one row per ticker in ascending order.
    """
    stamp = F.current_timestamp() if added_at is None else F.lit(added_at).cast("timestamp")
    tracked = read_tracked(spark, tracked_path)
    old = universe(tracked, ALL_LIST)
    new = tickers.select("ticker").where(F.col("ticker").isNotNull()).distinct().join(old, "ticker", "left_anti")
    updated = tracked.unionByName(new.select(F.lit(ALL_LIST).alias("list_name"), "ticker", stamp.alias("added_at")))
    T.replace_table(updated, tracked_path)
    return V.extend_universe(universe(read_tracked(spark, tracked_path), ALL_LIST), spark.createDataFrame([], "ticker string"))


def extend_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List `all` extended with the resolved tickers and stored, in a copy of the stored lists."""
    root = fresh_folder(spark, "universe")
    LD.seed_state(spark, tables_dir, root)
    return extend_universe_job(spark, f"{root}/tracked_tickers", build_instruments(spark, tables_dir))


def missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger tickers the tracked universe does not cover."""
    return V.missing_tickers(T.trade_ledger(spark, tables_dir), universe(T.tracked_tickers(spark, tables_dir)))


def region_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers resolved from more than one region."""
    return V.region_overlap(build_instruments(spark, tables_dir))


def unresolved_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings symbol resolution could not map."""
    listings, hits, candidates, latest, matches = _resolution(spark, tables_dir)
    return V.unresolved_listings(listings, V.best_candidate(listings, matches), hits, candidates, latest)


def constituent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership changes between consecutive fetches of each page."""
    pages = T.listing_pages(spark, tables_dir)
    parsed = G.parse_pages(pages)
    lacking = G.page_problems(parsed).select("page_id")
    fetches = pages.join(lacking, "page_id", "left_anti").select("url", "region", "page_id", "fetched_at")
    listings = V.normalize_symbols(V.select_listing_columns(G.extract_constituents(parsed)))
    return V.constituent_changes(fetches, listings)


def held_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker the ledger names."""
    return P.held_tickers(T.trade_ledger(spark, tables_dir))
