"""Reference SQL (DuckDB dialect) for the landing, coverage and ledger audits."""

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
    _NAN_FREE,
    _with,
)

_UTC_DAY = "CAST(landed_at AT TIME ZONE 'UTC' AS DATE)"
_MEASURES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]

KEEP_COMPLETED_BARS = f"""
SELECT * FROM bar_feed
WHERE date < {_UTC_DAY}
  AND coalesce(CASE WHEN isnan(open) THEN NULL ELSE open END, CASE WHEN isnan(high) THEN NULL ELSE high END,
               CASE WHEN isnan(low) THEN NULL ELSE low END, CASE WHEN isnan(close) THEN NULL ELSE close END,
               CAST(volume AS DOUBLE), CASE WHEN isnan(dividends) THEN NULL ELSE dividends END,
               CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END) IS NOT NULL"""

CONFORM_BARS = _with(PRICE_ROWS_CTE) + "\nSELECT * FROM completed_bars"

ADD_ROW_ID = """
SELECT unhex(md5(concat_ws('', ticker, strftime(date, '%Y-%m-%d')))) AS unique_row_id, batch_id, ticker, date
FROM bar_feed"""

LANDING_BATCH_SUMMARY = f"""
WITH norm AS (
  SELECT batch_id, landed_at, ticker, date,
{_NAN_FREE},
         date >= {_UTC_DAY} AS incomplete
  FROM bar_feed
),
flagged AS (
  SELECT *, coalesce(open, high, low, close, CAST(volume AS DOUBLE), dividends, stock_splits) IS NULL AS empty
  FROM norm
),
firsts AS (
  SELECT batch_id, count(*) AS new_bars FROM (
    SELECT batch_id, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at, batch_id) AS rn
    FROM flagged WHERE NOT incomplete AND NOT empty
  ) WHERE rn = 1 GROUP BY batch_id
),
distinct_rows AS (
  SELECT batch_id, count(*) AS d FROM (SELECT DISTINCT * FROM norm) GROUP BY batch_id
),
summary AS (
  SELECT batch_id, max(landed_at) AS landed_at, count(*) AS rows,
         count(DISTINCT (ticker, date)) AS bars, count(DISTINCT ticker) AS tickers,
         count(*) FILTER (WHERE incomplete) AS incomplete_rows,
         count(*) FILTER (WHERE empty) AS empty_rows,
         min(date) AS min_date, max(date) AS max_date
  FROM flagged GROUP BY batch_id
)
SELECT s.batch_id, s.landed_at, s.rows, s.bars, s.tickers, s.rows - d.d AS repeated_rows,
       s.incomplete_rows, s.empty_rows, coalesce(f.new_bars, 0) AS new_bars, s.min_date, s.max_date
FROM summary s JOIN distinct_rows d USING (batch_id) LEFT JOIN firsts f USING (batch_id)"""

_PER_BATCH = """
per_batch AS (
  SELECT DISTINCT ticker, date, batch_id, landed_at, open, high, low, close, volume, dividends, stock_splits
  FROM completed_bars
)"""

BAR_VERSIONS = _with(PRICE_ROWS_CTE, _PER_BATCH) + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at, batch_id) AS rn_first,
            row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, batch_id DESC) AS rn_last
  FROM per_batch
),
versions AS (
  SELECT ticker, date, count(*) AS versions FROM (
    SELECT DISTINCT ticker, date, open, high, low, close, volume, dividends, stock_splits FROM per_batch
  ) GROUP BY ticker, date
)
SELECT f.ticker, f.date, f.batch_id AS first_batch_id, f.landed_at AS first_landed_at,
       l.batch_id AS last_batch_id, l.landed_at AS last_landed_at,
       (SELECT count(*) FROM per_batch p WHERE p.ticker = f.ticker AND p.date = f.date) AS batches,
       v.versions,
       CAST(CAST(f.landed_at AT TIME ZONE 'UTC' AS DATE) - f.date AS INTEGER) AS lag_days
FROM ordered f
JOIN ordered l ON l.ticker = f.ticker AND l.date = f.date AND l.rn_last = 1
JOIN versions v ON v.ticker = f.ticker AND v.date = f.date
WHERE f.rn_first = 1"""

_CHANGED = ", ".join(f"CASE WHEN {m} IS DISTINCT FROM p_{m} THEN '{m}' END" for m in _MEASURES)
_LAGS = ", ".join(f"lag({m}) OVER w AS p_{m}" for m in _MEASURES)

PRICE_CORRECTIONS = _with(PRICE_ROWS_CTE, _PER_BATCH) + f""",
lagged AS (
  SELECT *, lag(batch_id) OVER w AS prev_batch_id, {_LAGS}
  FROM per_batch
  WINDOW w AS (PARTITION BY ticker, date ORDER BY landed_at, batch_id)
),
changes AS (
  SELECT ticker, date, batch_id, landed_at, prev_batch_id, p_close AS prev_close, close,
         list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
  FROM lagged WHERE prev_batch_id IS NOT NULL
)
SELECT * FROM changes WHERE len(changed) > 0"""

TICKER_COVERAGE = _with(PRICE_ROWS_CTE, CLEAN_PRICES_CTE) + """,
gaps AS (
  SELECT ticker, date, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM clean_prices
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       CAST(max(gap) AS INTEGER) AS longest_gap_days,
       CAST((SELECT max(date) FROM clean_prices) - max(date) AS INTEGER) AS days_since_last
FROM gaps GROUP BY ticker"""

LEDGER_REJECTS = _with(PRICE_ROWS_CTE, CLEAN_PRICES_CTE) + r""",
checked AS (
  SELECT ticker, type, "timestamp", volume, volume_type,
         list_filter([
           CASE WHEN ticker IS NULL THEN 'null_ticker' END,
           CASE WHEN type IS NULL OR type NOT IN ('buy', 'sell') THEN 'bad_type' END,
           CASE WHEN NOT coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'), false)
                  OR try_cast("timestamp" AS TIMESTAMP) IS NULL THEN 'bad_timestamp' END,
           CASE WHEN NOT coalesce(regexp_full_match(volume, '-?[0-9]+(\.[0-9]{1,9})?'), false)
                  OR try_cast(volume AS DECIMAL(38, 9)) IS NULL OR try_cast(volume AS DECIMAL(38, 9)) < 0 THEN 'bad_volume' END,
           CASE WHEN volume_type IS NULL OR volume_type <> 'shares' THEN 'bad_volume_type' END,
           CASE WHEN ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM clean_prices) THEN 'unknown_ticker' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM trade_ledger
)
SELECT * FROM checked WHERE len(problems) > 0"""

UNPRICED_TRADES = _with(PRICE_ROWS_CTE, CLEAN_PRICES_CTE, LEDGER_CTE, TRADES_CTE) + """,
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM clean_prices GROUP BY ticker)
SELECT t.ticker, t.date, t.volume,
       CASE WHEN s.ticker IS NULL THEN 'no_prices'
            WHEN t.date < s.first_date THEN 'before_first'
            WHEN t.date > s.last_date THEN 'after_last'
            ELSE 'gap' END AS reason
FROM trades t LEFT JOIN spans s ON s.ticker = t.ticker
WHERE t.ticker IS NOT NULL AND t.date IS NOT NULL AND t.volume IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_prices p WHERE p.ticker = t.ticker AND p.date = t.date)"""

QUARANTINED_ROWS = f"""
SELECT * FROM (
  SELECT *,
         CASE WHEN coalesce(CASE WHEN isnan(open) THEN NULL ELSE open END, CASE WHEN isnan(high) THEN NULL ELSE high END,
                            CASE WHEN isnan(low) THEN NULL ELSE low END, CASE WHEN isnan(close) THEN NULL ELSE close END,
                            CAST(volume AS DOUBLE), CASE WHEN isnan(dividends) THEN NULL ELSE dividends END,
                            CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END) IS NULL THEN 'empty'
              WHEN date >= {_UTC_DAY} THEN 'incomplete' END AS reason
  FROM bar_feed
) WHERE reason IS NOT NULL"""

STALE_INSTRUMENTS = _with(PRICE_ROWS_CTE, CLEAN_PRICES_CTE) + """,
spans AS (SELECT ticker, max(date) AS last_date FROM clean_prices GROUP BY ticker)
SELECT i.ticker, i.company, i.region, s.last_date,
       CAST((SELECT max(date) FROM clean_prices) - s.last_date AS INTEGER) AS days_since_last
FROM instruments i LEFT JOIN spans s ON s.ticker = i.ticker
WHERE s.last_date IS NULL OR (SELECT max(date) FROM clean_prices) - s.last_date > 10"""


_USABLE = "WITH rejected AS (" + LEDGER_REJECTS + """)
SELECT * FROM trade_ledger d WHERE NOT EXISTS (
  SELECT 1 FROM rejected r WHERE r.ticker IS NOT DISTINCT FROM d.ticker AND r.type IS NOT DISTINCT FROM d.type
    AND r."timestamp" IS NOT DISTINCT FROM d."timestamp" AND r.volume IS NOT DISTINCT FROM d.volume
    AND r.volume_type IS NOT DISTINCT FROM d.volume_type)"""


def _measures(result: str, columns: list[str], keys: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{result}' AS result, {keys}, '{c}' AS measure, CAST(\"{c}\" AS DOUBLE) AS value FROM {result}" for c in columns)


_STATS = ["mean_daily_return", "std_daily_return", "annualized_return", "annualized_volatility"]

# The accepted rows take the place of the delivered ledger in the common expressions.
PUBLISHED_MEASURES = "WITH accepted AS (" + _USABLE + "),\n" + ",".join(
    cte.replace("FROM trade_ledger", "FROM accepted")
    for cte in (PRICE_ROWS_CTE, CLEAN_PRICES_CTE, RETURNS_CTE, LEDGER_CTE, TRADES_CTE, HOLDINGS_CTE, PERFORMANCE_CTE, STATS_CTE, CURRENT_CTE)
) + """,
component_gains AS (
  SELECT *, market_value - cost AS net_value, CASE WHEN position <> 0 THEN market_value - cost END AS current_value FROM holdings
),
portfolio_performance AS (SELECT * FROM performance)
""" + "\nUNION ALL\n".join([
    _measures("component_gains", ["close", "return", "net_value", "current_value", "position"], "ticker, date"),
    _measures("current_holdings", ["position", "individual_gain", "market_value", "cost", "current_gain"], "ticker, NULL"),
    _measures("portfolio_performance", ["total_cost", "total_value", "net_value", "portfolio_return", "log_return", "cumulative_return"], "NULL, date"),
    *(_measures(name, _STATS, "ticker, NULL") for name in ("ticker_stats", "portfolio_stats", "held_stats"))])
