"""Reference SQL (DuckDB dialect) for the load jobs' stored results."""

from __future__ import annotations

from pricebook.plans.analytics_sql import PRICE_ROWS_CTE, _with

WRITE_PRICE_TABLE = _with(PRICE_ROWS_CTE) + """
SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM price_rows"""

REFRESH_PRICES = _with(PRICE_ROWS_CTE) + """
SELECT * FROM price_rows
WHERE ticker IN (SELECT ticker FROM tracked_tickers WHERE list_name = 'all')"""

SCAN_PRICE_HISTORY = _with(PRICE_ROWS_CTE) + """
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits FROM price_rows
WHERE ticker IN (SELECT ticker FROM tracked_tickers WHERE list_name = 'portfolio')"""

SYNC_PORTFOLIO = _with(PRICE_ROWS_CTE) + """,
new_tickers AS (
  SELECT DISTINCT ticker FROM trade_ledger
  WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM tracked_tickers WHERE list_name = 'all')
)
SELECT n.ticker, count(p.ticker) AS bars_loaded
FROM new_tickers n LEFT JOIN price_rows p ON p.ticker = n.ticker
GROUP BY n.ticker"""

WRITE_LANDING_CSV = """
SELECT batch_id, ticker, date, open, high, low, close, volume, dividends, stock_splits FROM bar_feed"""
