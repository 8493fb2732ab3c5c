"""Reference SQL (DuckDB dialect) for the data checks, over the stored tables as views."""

from __future__ import annotations

from pricebook.plans.analytics_sql import (
    CLEAN_PRICES_CTE,
    CURRENT_CTE,
    HOLDINGS_CTE,
    LEDGER_CTE,
    PERFORMANCE_CTE,
    PRICE_ROWS_CTE,
    RETURNS_CTE,
    STATS_CTE,
    TRADES_CTE,
    _with,
)

_ALL = (PRICE_ROWS_CTE, CLEAN_PRICES_CTE, RETURNS_CTE, LEDGER_CTE, TRADES_CTE, HOLDINGS_CTE, PERFORMANCE_CTE,
        STATS_CTE, CURRENT_CTE)


def _nulls(relation: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{relation}' AS relation, '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS failures "
        f"FROM {relation}"
        for c in columns
    )


CHECK_NOT_NULL = _with(LEDGER_CTE, TRADES_CTE) + "\n" + _nulls("ledger", ["ticker", "type", "timestamp", "volume"]) + \
    "\nUNION ALL\n" + _nulls("trades", ["ticker", "date", "volume"])

CHECK_UNIQUE = _with(PRICE_ROWS_CTE) + """
SELECT unhex(md5(concat_ws('', ticker, strftime(date, '%Y-%m-%d')))) AS unique_row_id,
       min(ticker) AS ticker, min(date) AS date, count(*) AS occurrences
FROM completed_bars
GROUP BY 1
HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES = _with(*_ALL) + """
SELECT 'ledger' AS relation, 'type' AS "column", type AS value, count(*) AS failures
FROM ledger WHERE type IS NOT NULL AND type NOT IN ('buy', 'sell') GROUP BY type
UNION ALL
SELECT 'ledger', 'volume_type', volume_type, count(*)
FROM ledger WHERE volume_type IS NOT NULL AND volume_type <> 'shares' GROUP BY volume_type
UNION ALL
SELECT 'portfolio_stats', 'ticker', ticker, count(*)
FROM portfolio_stats WHERE ticker IS NOT NULL AND ticker <> 'historical portfolio' GROUP BY ticker"""


def _orphans(child: str, child_source: str, column: str, parent: str, parent_source: str) -> str:
    return (
        f"SELECT '{child}' AS child, '{column}' AS \"column\", '{parent}' AS parent, count(*) AS failures "
        f"FROM {child_source} c WHERE c.{column} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent_source} p WHERE p.{column} = c.{column})"
    )


CHECK_RELATIONSHIP = _with(*_ALL) + "\n" + "\nUNION ALL\n".join(
    [
        _orphans("trades", "trades", "ticker", "ledger", "ledger"),
        _orphans("prices", "clean_prices", "ticker", "bars", "price_rows"),
        _orphans("prices", "clean_prices", "date", "bars", "price_rows"),
        _orphans("holdings", "holdings", "ticker", "trades", "trades"),
        _orphans("ticker_stats", "ticker_stats", "ticker", "returns", "ticker_returns"),
        _orphans("held_stats", "held_stats", "ticker", "trades", "trades"),
    ]
)


def _false(relation: str, source: str, expression: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, '{expression}' AS expression, "
        f"count(*) FILTER (WHERE NOT ({expression})) AS failures FROM {source}"
    )


CHECK_EXPRESSION = _with(*_ALL) + "\n" + "\nUNION ALL\n".join(
    [
        _false("ledger", "ledger", "volume >= 0"),
        _false("prices", "clean_prices", "close >= 0"),
        _false("returns", "ticker_returns", "close >= 0"),
        _false("holdings", "holdings", "close >= 0"),
        _false("gains", "holdings", "close >= 0"),
    ]
)

CHECK_LEDGER_SOURCE = _with(LEDGER_CTE) + """
SELECT "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null_ticker' AS "check", count(*) FILTER (WHERE ticker IS NULL) AS failures FROM ledger
  UNION ALL SELECT 'not_null_type', count(*) FILTER (WHERE type IS NULL) FROM ledger
  UNION ALL SELECT 'not_null_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM ledger
  UNION ALL SELECT 'not_null_volume', count(*) FILTER (WHERE volume IS NULL) FROM ledger
  UNION ALL SELECT 'volume_non_negative', count(*) FILTER (WHERE volume < 0) FROM ledger
  UNION ALL SELECT 'accepted_type', count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('buy', 'sell')) FROM ledger
  UNION ALL SELECT 'accepted_volume_type', count(*) FILTER (WHERE volume_type IS NOT NULL AND volume_type <> 'shares') FROM ledger
)"""

CHECK_BARS_SOURCE = _with(PRICE_ROWS_CTE) + """
SELECT "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null_unique_row_id' AS "check", count(*) FILTER (WHERE unique_row_id IS NULL) AS failures FROM price_rows
  UNION ALL SELECT 'not_null_ticker', count(*) FILTER (WHERE ticker IS NULL) FROM price_rows
  UNION ALL SELECT 'not_null_date', count(*) FILTER (WHERE date IS NULL) FROM price_rows
  UNION ALL SELECT 'unique_unique_row_id', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM price_rows WHERE unique_row_id IS NOT NULL GROUP BY unique_row_id HAVING count(*) > 1)
)"""
