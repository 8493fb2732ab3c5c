"""Index constituents to provider symbols, the instrument dimension and the tracked universe.

Resolution joins each listing's symbol search to its name search on all 13
hit fields and keeps the best pair. Every step is a join or an aggregate keyed
by listing, search or ticker; the per-listing pick is a hash aggregate of
``max(struct(rank key, payload))``, not a sort of each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from pricebook.functions.columns import company_search_name, search_symbol
from pricebook.schemas import HIT_FIELDS

# Header texts of the symbol column (exact case) and of the company-name column
# (compared in lower case).
SYMBOL_HEADERS = ["Symbol", "Ticker", "Ticker symbol"]
NAME_HEADERS = ["security", "company", "company name", "name"]

CATALOG_ENTRY = StructType(
    [StructField("link", StringType()), StructField("ticker", StringType()), StructField("name", StringType())]
)


def read_index_catalog(catalog: DataFrame) -> DataFrame:
    """One row per region key of each catalog object: link, index symbol and index name."""
    parsed = F.from_json(F.col("content"), MapType(StringType(), CATALOG_ENTRY))
    return catalog.select("catalog_id", F.explode(parsed).alias("region", "entry")).select(
        "catalog_id",
        "region",
        F.col("entry.link").alias("link"),
        F.col("entry.ticker").alias("index_ticker"),
        F.col("entry.name").alias("index_name"),
    )


def latest_fetch(pages: DataFrame) -> DataFrame:
    """Only the latest fetch of each url (highest fetched_at, then page_id)."""
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("k")).select(
        F.col("k.page_id").alias("page_id")
    )
    return pages.join(latest, "page_id", "left_semi")


def _named(wanted):
    """The headers for which ``wanted`` holds."""
    return F.filter("headers", wanted)


def _symbol_headers():
    return _named(lambda h: h.isin(SYMBOL_HEADERS))


def _name_headers():
    return _named(lambda h: F.lower(h).isin(NAME_HEADERS))


def select_listing_columns(cells: DataFrame) -> DataFrame:
    """Symbol and company cell text of each row, for pages with exactly one column of each."""
    symbol, name = _symbol_headers(), _name_headers()
    return cells.where((F.size(symbol) == 1) & (F.size(name) == 1)).select(
        "page_id",
        "region",
        "row_no",
        F.try_element_at("cells", symbol[0]).alias("symbol"),
        F.try_element_at("cells", name[0]).alias("company"),
    )


def listing_column_problems(parsed: DataFrame) -> DataFrame:
    """Parsed pages with a table but not exactly one symbol and one name column, with both counts."""
    pages = parsed.where(F.col("row_no").isNull() & F.col("problem").isNull())
    counts = pages.select("page_id", F.size(_symbol_headers()).alias("n_symbol"), F.size(_name_headers()).alias("n_name"))
    return counts.where((F.col("n_symbol") != 1) | (F.col("n_name") != 1))


def normalize_symbols(listings: DataFrame) -> DataFrame:
    """Search symbol of each listed symbol: no exchange prefix or spaces, `.L` in region UK."""
    return listings.select("page_id", "region", "row_no", search_symbol("symbol", "region").alias("ticker"), "company")


def clean_company_names(listings: DataFrame) -> DataFrame:
    """Search name of each listed company: text before the first parenthesis, stripped."""
    return listings.select("page_id", "row_no", "company", company_search_name("company").alias("search_name"))


def listings_from_cells(cells: DataFrame) -> DataFrame:
    """Listings with normalized ticker and search name, from extracted table rows."""
    selected = select_listing_columns(cells)
    return selected.select(
        "page_id",
        "region",
        "row_no",
        search_symbol("symbol", "region").alias("ticker"),
        "company",
        company_search_name("company").alias("search_name"),
    )


_HITS = "array<map<string,string>>"


def _has_key(field: str):
    return lambda hit: F.map_contains_key(hit, F.lit(field))


def align_candidates(hits: DataFrame) -> DataFrame:
    """One row per hit of each non-empty response: 13 fields as text and the score.

    A field absent from every hit of a response is '' in all its rows; absent
    from some hits only, it is NULL there. Presence is decided per response
    before the hits are exploded, so no shuffle is needed.
    """
    parsed = hits.select("search_id", "query", "fetched_at", F.from_json("response", _HITS).alias("hits"))
    present = [F.exists("hits", _has_key(f)).alias(f"has_{f}") for f in HIT_FIELDS]
    exploded = parsed.select("search_id", "query", "fetched_at", *present, F.posexplode("hits").alias("pos", "hit"))
    fields = [
        F.when(F.col(f"has_{f}"), F.try_element_at("hit", F.lit(f))).otherwise(F.lit("")).alias(f) for f in HIT_FIELDS
    ]
    return exploded.select(
        "search_id",
        "query",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("hit_no"),
        *fields,
        F.try_element_at("hit", F.lit("score")).try_cast("double").alias("score"),
    )


def latest_searches(hits: DataFrame) -> DataFrame:
    """search_id of the latest search (highest fetched_at, then search_id) of each query text."""
    return hits.groupBy("query").agg(F.max(F.struct("fetched_at", "search_id")).alias("k")).select(
        "query", F.col("k.search_id").alias("search_id")
    )


def match_candidates(listings: DataFrame, candidates: DataFrame, latest: DataFrame) -> DataFrame:
    """Each listing's symbol hits paired with equal hits (all 13 fields, NULLs equal) of its name search."""
    current = candidates.join(latest.select("search_id"), "search_id", "left_semi")
    symbol_hits = listings.select("page_id", "row_no", F.col("ticker").alias("query")).join(current, "query").select(
        "page_id", "row_no", "hit_no", *HIT_FIELDS, F.col("score").alias("symbol_score")
    )
    name_hits = listings.select("page_id", "row_no", F.col("search_name").alias("query")).join(current, "query").select(
        F.col("page_id").alias("n_page_id"),
        F.col("row_no").alias("n_row_no"),
        F.col("hit_no").alias("name_hit_no"),
        *[F.col(f).alias(f"n_{f}") for f in HIT_FIELDS],
        F.col("score").alias("name_score"),
    )
    cond = [symbol_hits.page_id == name_hits.n_page_id, symbol_hits.row_no == name_hits.n_row_no] + [
        symbol_hits[f].eqNullSafe(name_hits[f"n_{f}"]) for f in HIT_FIELDS
    ]
    return symbol_hits.join(name_hits, cond, "left").select(
        "page_id", "row_no", "hit_no", *HIT_FIELDS, "symbol_score", "name_hit_no", "name_score"
    )


def _desc_nulls_last(c: Column) -> list[Column]:
    return [c.isNotNull(), F.coalesce(c, F.lit(0.0))]


def best_candidate(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Each listing's winning hit (name score, then symbol score, then hit numbers); NULLs without any."""
    rank = F.struct(
        *_desc_nulls_last(F.col("name_score")),
        *_desc_nulls_last(F.col("symbol_score")),
        (-F.col("hit_no")).alias("h"),
        F.col("name_hit_no").isNotNull().alias("nh_known"),
        (-F.coalesce(F.col("name_hit_no"), F.lit(0))).alias("nh"),
    )
    payload = F.struct("symbol", "longname", "exchange", "sector", "industry")
    winners = matches.groupBy("page_id", "row_no").agg(F.max(F.struct(rank.alias("r"), payload.alias("p"))).alias("w"))
    return listings.select("page_id", "row_no", "region").join(winners, ["page_id", "row_no"], "left").select(
        "page_id",
        "row_no",
        "region",
        *[F.col(f"w.p.{c}").alias(c) for c in ["symbol", "longname", "exchange", "sector", "industry"]],
    )


def build_instruments(best: DataFrame) -> DataFrame:
    """Instrument rows from resolved listings: symbol as ticker, long name as company."""
    return best.where(F.col("symbol").isNotNull()).select(
        F.col("symbol").alias("ticker"),
        F.col("longname").alias("company"),
        "region",
        "sector",
        "industry",
        "exchange",
    )


_DIMENSION = ["ticker", "company", "region", "sector", "industry", "exchange"]


def new_instruments(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One incoming row per ticker the stored dimension lacks.

    Among incoming rows of a new ticker the one with the lowest region, then
    company, sector, industry and exchange (NULLs last) is picked, by a hash
    aggregate of ``min(struct(key, row))``.
    """
    new = incoming.join(stored.select("ticker").distinct(), "ticker", "left_anti")
    order = []
    for c in _DIMENSION[1:]:
        order += [F.col(c).isNull(), F.col(c)]
    key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    picked = new.groupBy("ticker").agg(F.min(F.struct(key.alias("k"), F.struct(*_DIMENSION[1:]).alias("v"))).alias("m"))
    return picked.select("ticker", *[F.col(f"m.v.{c}").alias(c) for c in _DIMENSION[1:]])


def insert_new_instruments(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The dimension after an insert-only merge on ticker: stored rows unchanged, one row per new ticker."""
    return stored.select(*_DIMENSION).unionByName(new_instruments(stored, incoming))


def extend_universe(old: DataFrame, tickers: DataFrame) -> DataFrame:
    """Sorted distinct union of the old universe and new tickers; NULLs left out."""
    return (
        old.select("ticker")
        .unionByName(tickers.select("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
        .orderBy("ticker")
    )


def missing_tickers(held: DataFrame, universe: DataFrame) -> DataFrame:
    """Held tickers the universe does not cover, compared exactly."""
    return held.select("ticker").where(F.col("ticker").isNotNull()).distinct().join(universe, "ticker", "left_anti")


def region_overlap(instruments: DataFrame) -> DataFrame:
    """Tickers resolved in two or more regions: the sorted regions and the number of listings."""
    return (
        instruments.groupBy("ticker")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"), F.count(F.lit(1)).alias("listings"))
        .where(F.size("regions") >= 2)
    )


def unresolved_listings(listings: DataFrame, best: DataFrame, hits: DataFrame, candidates: DataFrame,
                        latest: DataFrame) -> DataFrame:
    """Listings without a winning symbol, with how their two searches went."""
    counts = candidates.groupBy("search_id").agg(F.count(F.lit(1)).alias("hits"))
    latest_counts = latest.join(counts, "search_id", "left").select(
        "query", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")
    )
    searched = hits.select("query").distinct().withColumn("searched", F.lit(True))
    unresolved = best.where(F.col("symbol").isNull()).select("page_id", "row_no")
    base = listings.join(unresolved, ["page_id", "row_no"], "left_semi")
    sym = latest_counts.select(F.col("query").alias("ticker"), F.col("hits").alias("symbol_hits"))
    name = latest_counts.select(F.col("query").alias("search_name"), F.col("hits").alias("name_hits"))
    sym_searched = searched.select(F.col("query").alias("ticker"), F.col("searched").alias("symbol_searched"))
    return (
        base.join(sym_searched, "ticker", "left")
        .join(sym, "ticker", "left")
        .join(name, "search_name", "left")
        .select(
            "page_id",
            "row_no",
            "region",
            "url",
            "ticker",
            "company",
            "search_name",
            F.coalesce(F.col("symbol_searched"), F.lit(False)).alias("symbol_searched"),
            F.coalesce(F.col("symbol_hits"), F.lit(0)).cast("long").alias("symbol_hits"),
            F.coalesce(F.col("name_hits"), F.lit(0)).cast("long").alias("name_hits"),
        )
    )


def constituent_changes(fetches: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers added to or removed from a page between consecutive fetches of its url.

    ``fetches`` are the fetches that have the constituents table (url, region,
    page_id, fetched_at); ``listings`` their normalized rows. Each fetch is
    compared with the previous one of its url; both set differences are
    anti-joins keyed by (page, ticker).
    """
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    ordered = fetches.select("url", "region", "page_id", "fetched_at", F.lag("page_id").over(w).alias("prev_page_id"))
    pairs = ordered.where(F.col("prev_page_id").isNotNull())
    sets = listings.where(F.col("ticker").isNotNull() & (F.col("ticker") != "")).select("page_id", "ticker").distinct()
    current = pairs.join(sets, "page_id")
    previous = pairs.join(sets.withColumnRenamed("page_id", "prev_page_id"), "prev_page_id")
    added = current.join(
        sets.withColumnRenamed("page_id", "prev_page_id"), ["prev_page_id", "ticker"], "left_anti"
    ).withColumn("change", F.lit("added"))
    removed = previous.join(sets, ["page_id", "ticker"], "left_anti").withColumn("change", F.lit("removed"))
    cols = ["url", "region", "page_id", "fetched_at", "prev_page_id", "ticker", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))
