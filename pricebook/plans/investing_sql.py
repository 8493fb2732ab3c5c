"""Reference SQL (DuckDB dialect) for hand-typed trades and the momentum backtest, by plain look-ups."""

from __future__ import annotations

from pricebook.functions.columns import WHITESPACE_CLASS
from pricebook.plans.analytics_sql import CLEAN_PRICES_CTE, PRICE_ROWS_CTE


def _loose(text: str) -> str:
    stripped = f"regexp_replace({text}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
    return f"translate({stripped}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


LOAD_CUSTOM_PORTFOLIO = "WITH " + PRICE_ROWS_CTE + "," + CLEAN_PRICES_CTE + rf""",
tickers AS (SELECT DISTINCT ticker, {_loose('ticker')} AS key FROM clean_prices),
alike AS (SELECT key, min(ticker) AS only_ticker FROM tickers GROUP BY key HAVING count(*) = 1),
typed AS (
  SELECT l.*, coalesce(t.ticker, a.only_ticker) AS symbol,
         CASE WHEN {_loose('l.type')} IN ('buy', 'sell') THEN {_loose('l.type')} END AS side,
         CASE WHEN regexp_full_match(l."timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
              THEN CAST(try_cast(l."timestamp" AS TIMESTAMP) AS DATE) END AS day,
         CASE WHEN regexp_full_match(l.volume, '-?[0-9]+(\.[0-9]{{1,9}})?') AND try_cast(l.volume AS DECIMAL(38, 9)) >= 0
              THEN CAST(try_cast(l.volume AS DECIMAL(38, 9)) AS DOUBLE) END AS amount,
         {_loose('l.volume_type')} AS kind
  FROM trade_ledger l LEFT JOIN tickers t ON t.ticker = l.ticker LEFT JOIN alike a ON a.key = {_loose('l.ticker')}
),
dated AS (
  SELECT *, CAST(day + CASE isodow(day) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS DATE) AS trade_date FROM typed
),
bought AS (
  SELECT *, CASE kind WHEN 'shares' THEN amount WHEN 'value' THEN amount /
            (SELECT arg_max(close, date) FROM clean_prices p WHERE p.ticker = symbol AND p.date <= trade_date) END AS shares
  FROM dated
)
SELECT ticker, type, "timestamp", volume, volume_type, symbol, side, trade_date, shares,
       symbol IS NOT NULL AND side IS NOT NULL AND trade_date IS NOT NULL AND shares IS NOT NULL AS accepted
FROM bought"""

BACKTEST_MOMENTUM = "WITH " + PRICE_ROWS_CTE + "," + CLEAN_PRICES_CTE + """,
closes AS (
  SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close FROM clean_prices GROUP BY ALL
),
candidates AS (
  SELECT CAST(a.month + INTERVAL 1 MONTH AS DATE) AS month, a.ticker, a.close / b.close AS score, coalesce(c.close / a.close - 1, 0) AS earned
  FROM closes a
  JOIN closes b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 12 MONTH
  LEFT JOIN closes c ON c.ticker = a.ticker AND c.month = a.month + INTERVAL 1 MONTH
  WHERE a.month < (SELECT max(month) FROM closes)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, ticker) <= ceil(count(*) OVER (PARTITION BY month) / 10.0) AS is_held,
         dense_rank() OVER (ORDER BY month) AS n
  FROM candidates
),
monthly AS (
  SELECT r.month, count(*) AS candidates, count(*) FILTER (is_held) AS held, avg(earned) FILTER (is_held) AS strategy_return,
         avg(earned) AS market_return,
         avg(CASE WHEN EXISTS (SELECT 1 FROM ranked p WHERE p.is_held AND p.ticker = r.ticker AND p.n = r.n - 1) THEN 0 ELSE 1 END)
           FILTER (is_held) AS turnover
  FROM ranked r GROUP BY r.month
)
SELECT *, product(1 + strategy_return) OVER (ORDER BY month) AS strategy_growth, product(1 + market_return) OVER (ORDER BY month) AS market_growth
FROM monthly"""
