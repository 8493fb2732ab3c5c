"""Explicit schemas of the stored tables and of the relations the jobs publish."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pricebook.functions.columns import SHARES


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


BAR_COLUMNS = [
    ("ticker", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
]

# Landed bars: one row per bar per landing batch.
BAR_FEED = _struct([("batch_id", LongType()), ("landed_at", TimestampType())] + BAR_COLUMNS)

# One landed batch, as CSV: the nine bar columns.
BATCH = _struct(BAR_COLUMNS)

# The stored price table: one row per (ticker, date) with its latest complete
# version and the landing that delivered it.
PRICE_TABLE = _struct(
    [("unique_row_id", BinaryType())]
    + BAR_COLUMNS
    + [("landed_at", TimestampType()), ("batch_id", LongType())]
)
PRICE_COLUMNS = ["unique_row_id"] + [name for name, _ in BAR_COLUMNS]

# The ledger as delivered: every value is text.
TRADE_LEDGER = _struct([(c, StringType()) for c in ["ticker", "type", "timestamp", "volume", "volume_type"]])

# The ledger as typed.
LEDGER = _struct(
    [
        ("ticker", StringType()),
        ("type", StringType()),
        ("timestamp", TimestampType()),
        ("volume", SHARES),
        ("volume_type", StringType()),
    ]
)

INSTRUMENTS = _struct(
    [(c, StringType()) for c in ["ticker", "company", "region", "sector", "industry", "exchange"]]
)

# Mergeable moments of a ticker's returns in one month, with its last close.
RETURN_MOMENTS = _struct(
    [("ticker", StringType()), ("month", DateType()), ("n", LongType())]
    + [(c, DoubleType()) for c in ["mean", "squares", "log_sum", "last_close"]]
)

SEARCHED_TICKERS = _struct([("ticker", StringType())])

TRACKED_TICKERS = _struct([("list_name", StringType()), ("ticker", StringType()), ("added_at", TimestampType())])

INDEX_CATALOG = _struct([("catalog_id", LongType()), ("file_name", StringType()), ("content", StringType())])

LISTING_PAGES = _struct(
    [
        ("page_id", LongType()),
        ("region", StringType()),
        ("url", StringType()),
        ("fetched_at", TimestampType()),
        ("html", StringType()),
    ]
)

SEARCH_HITS = _struct(
    [
        ("search_id", LongType()),
        ("query", StringType()),
        ("fetched_at", TimestampType()),
        ("response", StringType()),
    ]
)

# The 13 descriptive fields of a symbol-search hit, in their documented order.
HIT_FIELDS = [
    "exchange",
    "shortname",
    "quoteType",
    "symbol",
    "index",
    "typeDisp",
    "longname",
    "exchDisp",
    "sector",
    "sectorDisp",
    "industry",
    "industryDisp",
    "isYahooFinance",
]

STATS_COLUMNS = ["ticker", "mean_daily_return", "std_daily_return", "annualized_return", "annualized_volatility"]

STORED = {
    "bar_feed": BAR_FEED,
    "index_feed": BAR_FEED,
    "trade_ledger": TRADE_LEDGER,
    "instruments": INSTRUMENTS,
    "tracked_tickers": TRACKED_TICKERS,
    "index_catalog": INDEX_CATALOG,
    "listing_pages": LISTING_PAGES,
    "search_hits": SEARCH_HITS,
}
