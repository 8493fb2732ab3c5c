"""Reference SQL (DuckDB dialect) for the analytics queries.

Each constant computes one query straight from the stored tables, registered as
views under their table names. The formulations are deliberately the literal
ones: the latest bar version by ``row_number``, and positions by joining each
return row to every earlier trade of its ticker. They serve as independent
checks of the Spark plans, which compute the same results differently.
"""

from __future__ import annotations

_NAN_FREE = ",\n".join(
    f"    CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in ["open", "high", "low", "close"]
) + ",\n    volume,\n" + ",\n".join(
    f"    CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in ["dividends", "stock_splits"]
)

# Completed landed bars with NaN as NULL, and the latest version of each bar.
PRICE_ROWS_CTE = f"""
kept_bars AS (
  SELECT batch_id, landed_at, ticker, date,
{_NAN_FREE}
  FROM bar_feed
  WHERE date < CAST(landed_at AT TIME ZONE 'UTC' AS DATE)
),
completed_bars AS (
  SELECT * FROM kept_bars
  WHERE coalesce(open, high, low, close, CAST(volume AS DOUBLE), dividends, stock_splits) IS NOT NULL
),
price_rows AS (
  SELECT unhex(md5(concat_ws('', ticker, strftime(date, '%Y-%m-%d')))) AS unique_row_id,
         ticker, date, open, high, low, close, volume, dividends, stock_splits
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, batch_id DESC) AS rn
    FROM completed_bars
  ) WHERE rn = 1
)"""

CLEAN_PRICES_CTE = """
clean_prices AS (
  SELECT ticker, date, close, volume, dividends, stock_splits FROM price_rows WHERE close > 0
)"""

RETURNS_CTE = """
ticker_returns AS (
  SELECT ticker, date, close, close / prev - 1 AS "return", ln(close / prev) AS log_return
  FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM clean_prices)
  WHERE prev IS NOT NULL
)"""

LEDGER_CTE = r"""
ledger AS (
  SELECT ticker, type,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN timezone('UTC', try_cast("timestamp" AS TIMESTAMP)) END AS "timestamp",
         CASE WHEN regexp_full_match(volume, '-?[0-9]+(\.[0-9]{1,9})?')
              THEN try_cast(volume AS DECIMAL(38, 9)) END AS volume,
         volume_type
  FROM trade_ledger
)"""

TRADES_CTE = """
trades AS (
  SELECT ticker,
         CAST(d + CASE isodow(d) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS DATE) AS date,
         CASE WHEN type = 'buy' THEN volume WHEN type = 'sell' THEN -volume END AS volume
  FROM (SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS d FROM ledger)
)"""

HOLDINGS_CTE = """
valued AS (
  SELECT r.date, r.ticker, r.close, r."return",
         sum(t.volume) AS position,
         sum(CASE WHEN t.date = r.date THEN t.volume END) AS traded,
         sum(CASE WHEN t.date = r.date THEN r.close * CAST(t.volume AS DOUBLE) ELSE 0 END) AS cash_flow
  FROM ticker_returns r JOIN trades t ON t.ticker = r.ticker AND t.date <= r.date
  GROUP BY r.date, r.ticker, r.close, r."return"
),
holdings AS (
  SELECT date, ticker, close, "return", position, cash_flow,
         close * CAST(position AS DOUBLE) AS market_value,
         sum(cash_flow) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cost
  FROM valued
)"""

PERFORMANCE_CTE = """
totals AS (
  SELECT date, sum(cost) AS total_cost, sum(cash_flow) AS cash_flow, sum(market_value) AS total_value,
         sum(market_value) - sum(cost) AS net_value
  FROM holdings GROUP BY date
),
daily AS (
  SELECT date, total_cost, cash_flow, total_value, net_value,
         g - 1 AS portfolio_return,
         CASE WHEN g > 0 THEN ln(g) END AS log_return
  FROM (
    SELECT *, total_value / nullif(prev_value + cash_flow, 0) AS g
    FROM (SELECT *, lag(total_value) OVER (ORDER BY date) AS prev_value,
                    lag(date) OVER (ORDER BY date) AS prev_date FROM totals)
    WHERE prev_date IS NOT NULL
  )
),
performance AS (
  SELECT date, total_cost, total_value, net_value, portfolio_return, log_return,
         CASE WHEN count(log_return) OVER w > 0 THEN exp(sum(log_return) OVER w) - 1 END AS cumulative_return
  FROM daily
  WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

CURRENT_CTE = """
current_holdings AS (
  SELECT ticker, position, market_value - cost AS individual_gain, market_value, cost,
         CASE WHEN position <> 0 THEN market_value - cost END AS current_gain
  FROM holdings
  WHERE date = (SELECT max(date) FROM holdings)
    AND CASE WHEN position <> 0 THEN market_value - cost END IS NOT NULL
)"""

STATS_CTE = """
ticker_stats AS (
  SELECT ticker, avg("return") AS mean_daily_return, stddev_samp("return") AS std_daily_return,
         exp(sum(log_return) * 252.0 / count(*)) - 1 AS annualized_return,
         stddev_samp("return") * sqrt(252.0) AS annualized_volatility
  FROM ticker_returns GROUP BY ticker
),
held_stats AS (
  SELECT * FROM ticker_stats WHERE ticker IN (SELECT ticker FROM trades WHERE ticker IS NOT NULL)
),
portfolio_stats AS (
  SELECT 'historical portfolio' AS ticker, avg(portfolio_return) AS mean_daily_return,
         stddev_samp(portfolio_return) AS std_daily_return,
         exp(sum(log_return) * 252.0 / nullif(count(*), 0)) - 1 AS annualized_return,
         stddev_samp(portfolio_return) * sqrt(252.0) AS annualized_volatility
  FROM performance
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_PRICES = (PRICE_ROWS_CTE, CLEAN_PRICES_CTE)
_HOLDINGS = _PRICES + (RETURNS_CTE, LEDGER_CTE, TRADES_CTE, HOLDINGS_CTE)

CLEAN_PRICES = _with(*_PRICES) + "\nSELECT * FROM clean_prices"

DAILY_RETURNS = _with(*_PRICES, RETURNS_CTE) + "\nSELECT * FROM ticker_returns"

READ_LEDGER = _with(LEDGER_CTE) + "\nSELECT * FROM ledger"

NORMALIZE_TRADES = _with(LEDGER_CTE, TRADES_CTE) + "\nSELECT * FROM trades"

HELD_TICKERS = "SELECT DISTINCT ticker FROM trade_ledger WHERE ticker IS NOT NULL"

HELD_PRICES = (
    _with(*_PRICES, LEDGER_CTE, TRADES_CTE)
    + "\nSELECT * FROM clean_prices WHERE ticker IN (SELECT ticker FROM trades WHERE ticker IS NOT NULL)"
)

POSITIONS_AS_OF = _with(*_HOLDINGS) + "\nSELECT date, ticker, close, \"return\", position, traded FROM valued"

VALUE_POSITIONS = (
    _with(*_HOLDINGS)
    + "\nSELECT date, ticker, close, \"return\", position, cash_flow, close * CAST(position AS DOUBLE) AS market_value FROM valued"
)

RUNNING_COST = _with(*_HOLDINGS) + "\nSELECT * FROM holdings"

COMPONENT_GAINS = _with(*_HOLDINGS) + """
SELECT date, ticker, close, "return", market_value - cost AS net_value,
       CASE WHEN position <> 0 THEN market_value - cost END AS current_value, position
FROM holdings"""

CURRENT_HOLDINGS = _with(*_HOLDINGS, CURRENT_CTE) + "\nSELECT * FROM current_holdings"

PORTFOLIO_TOTALS = _with(*_HOLDINGS, PERFORMANCE_CTE) + "\nSELECT * FROM totals"

PORTFOLIO_RETURNS = _with(*_HOLDINGS, PERFORMANCE_CTE) + "\nSELECT * FROM daily"

PORTFOLIO_PERFORMANCE = _with(*_HOLDINGS, PERFORMANCE_CTE) + "\nSELECT * FROM performance ORDER BY date"

TICKER_STATS = _with(*_HOLDINGS, PERFORMANCE_CTE, STATS_CTE) + "\nSELECT * FROM ticker_stats"

PORTFOLIO_STATS = _with(*_HOLDINGS, PERFORMANCE_CTE, STATS_CTE) + "\nSELECT * FROM portfolio_stats"

HELD_STATS = _with(*_HOLDINGS, PERFORMANCE_CTE, STATS_CTE) + "\nSELECT * FROM held_stats"

CURRENT_STATS = (
    _with(*_HOLDINGS, PERFORMANCE_CTE, STATS_CTE, CURRENT_CTE)
    + "\nSELECT * FROM held_stats WHERE ticker IN (SELECT ticker FROM current_holdings WHERE market_value IS NOT NULL)"
)

LOWEST_MEAN_TICKERS = (
    _with(*_HOLDINGS, PERFORMANCE_CTE, STATS_CTE)
    + "\nSELECT * FROM ticker_stats ORDER BY mean_daily_return, ticker LIMIT 950"
)

RISK_RETURN_PROFILE = _with(*_HOLDINGS, PERFORMANCE_CTE, STATS_CTE, CURRENT_CTE) + """
SELECT *, 'all comp' AS tag FROM held_stats
UNION ALL
SELECT *, 'current comp' AS tag FROM held_stats
WHERE ticker IN (SELECT ticker FROM current_holdings WHERE market_value IS NOT NULL)
UNION ALL
SELECT *, 'historical' AS tag FROM portfolio_stats
UNION ALL
SELECT * FROM (SELECT *, 'tickers' AS tag FROM ticker_stats ORDER BY mean_daily_return, ticker LIMIT 950)"""

ALLOCATION_SHARES = _with(*_HOLDINGS, CURRENT_CTE) + """
SELECT ticker, market_value,
       market_value / nullif(sum(market_value) OVER (), 0) AS value_share,
       current_gain,
       current_gain / nullif(sum(current_gain) OVER (), 0) AS gain_share
FROM current_holdings"""

PRICE_TABLE = _with(PRICE_ROWS_CTE) + "\nSELECT * FROM price_rows"

HOLDING_PERIOD_STATS = _with(*_HOLDINGS) + """
SELECT ticker, avg("return") AS mean_daily_return, stddev_samp("return") AS std_daily_return,
       exp(sum(ln(1 + "return")) * 252.0 / count(*)) - 1 AS annualized_return,
       stddev_samp("return") * sqrt(252.0) AS annualized_volatility
FROM holdings WHERE position <> 0 GROUP BY ticker"""

SPLIT_ADJUSTED_PRICES = _with(PRICE_ROWS_CTE) + """,
factors AS (
  SELECT ticker, date, close, volume,
         coalesce(product(CASE WHEN stock_splits > 0 THEN stock_splits END) OVER (
           PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS split_factor
  FROM price_rows
)
SELECT ticker, date, close, close / split_factor AS adjusted_close, volume,
       CAST(volume AS DOUBLE) * split_factor AS adjusted_volume, split_factor
FROM factors WHERE close > 0"""

DIVIDEND_TOTAL_RETURNS = _with(*_PRICES) + """
SELECT ticker, date, close, dividends, close / prev - 1 AS "return", (close + dividends) / prev - 1 AS total_return
FROM (
  SELECT ticker, date, close, coalesce(dividends, 0.0) AS dividends,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
  FROM clean_prices
) WHERE prev IS NOT NULL"""
