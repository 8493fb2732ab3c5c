"""Reference SQL (DuckDB dialect) for realized gains, drawdowns, index comparison and risk contributions.

The literal formulations: lots by joining all openings with all closings of a ticker, index closes by looking up the
latest one for each day, and covariances over every ticker and date.
"""

from __future__ import annotations

from pricebook.plans import analytics_sql as A

_HOLDINGS = (A.PRICE_ROWS_CTE, A.CLEAN_PRICES_CTE, A.RETURNS_CTE, A.LEDGER_CTE, A.TRADES_CTE, A.HOLDINGS_CTE, A.PERFORMANCE_CTE)

REALIZED_GAINS = "WITH " + ",".join((A.PRICE_ROWS_CTE, A.CLEAN_PRICES_CTE, A.LEDGER_CTE, A.TRADES_CTE)) + """,
nets AS (
  SELECT ticker, date, CAST(sum(volume) AS DECIMAL(38, 9)) AS volume FROM trades
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL
  GROUP BY ticker, date HAVING sum(volume) <> 0
),
held AS (
  SELECT *, sum(volume) OVER (PARTITION BY ticker ORDER BY date) - volume AS before FROM nets
),
parts AS (
  SELECT *, CASE WHEN sign(before) = -sign(volume) THEN least(abs(before), abs(volume)) ELSE 0 END AS closing FROM held
),
counted AS (
  SELECT *, sum(closing) OVER w AS closed_to, sum(abs(volume) - closing) OVER w AS opened_to
  FROM parts WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
lots AS (
  SELECT o.ticker, o.date AS opened, c.date AS closed, o.volume < 0 AS is_short,
         least(o.opened_to, c.closed_to) - greatest(o.opened_to - abs(o.volume) + o.closing, c.closed_to - c.closing) AS shares
  FROM counted o JOIN counted c ON c.ticker = o.ticker
)
SELECT l.ticker, opened, closed, CAST(shares AS DECIMAL(38, 9)) AS shares, is_short,
       a.close AS open_price, b.close AS close_price,
       CAST(shares AS DOUBLE) * (b.close - a.close) * CASE WHEN is_short THEN -1 ELSE 1 END AS gain
FROM lots l
LEFT JOIN clean_prices a ON a.ticker = l.ticker AND a.date = opened
LEFT JOIN clean_prices b ON b.ticker = l.ticker AND b.date = closed
WHERE shares > 0"""

PORTFOLIO_DRAWDOWNS = "WITH " + ",".join(_HOLDINGS) + """,
growth AS (
  SELECT date, 1 + cumulative_return AS g FROM performance WHERE cumulative_return IS NOT NULL
  UNION ALL SELECT min(date), 1.0 FROM totals HAVING min(date) IS NOT NULL
),
days AS (
  SELECT date, g, (SELECT max(g) FROM growth e WHERE e.date <= d.date) AS high FROM growth d
),
below AS (
  SELECT *, (SELECT max(date) FROM days p WHERE p.g >= p.high AND p.date < d.date) AS peak_date FROM days d WHERE g < high
)
SELECT peak_date, arg_min(date, (g, date)) AS trough_date,
       (SELECT min(date) FROM days r WHERE r.g >= r.high AND r.date > b.peak_date) AS recovery_date,
       min(g) / max(high) - 1 AS depth, count(*) AS days
FROM below b GROUP BY peak_date"""

INDEX_RELATIVE_PERFORMANCE = "WITH " + ",".join(_HOLDINGS) + """,
catalog AS (
  SELECT region, json_extract_string(content, '$."' || region || '".ticker') AS index_ticker
  FROM (SELECT content, unnest(json_keys(content)) AS region FROM index_catalog)
),
indices AS (
  SELECT DISTINCT region, index_ticker FROM catalog
  WHERE index_ticker IS NOT NULL
    AND region IN (SELECT region FROM instruments WHERE ticker IN (SELECT ticker FROM holdings))
),
index_closes AS (
  SELECT ticker, date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, batch_id DESC) AS rn
    FROM index_feed
    WHERE date < CAST(landed_at AT TIME ZONE 'UTC' AS DATE)
      AND coalesce(CASE WHEN isnan(open) THEN NULL ELSE open END, CASE WHEN isnan(high) THEN NULL ELSE high END,
                   CASE WHEN isnan(low) THEN NULL ELSE low END, CASE WHEN isnan(close) THEN NULL ELSE close END,
                   CAST(volume AS DOUBLE), CASE WHEN isnan(dividends) THEN NULL ELSE dividends END,
                   CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END) IS NOT NULL
  ) WHERE rn = 1 AND close > 0 AND NOT isnan(close)
),
compared AS (
  SELECT p.date, region, index_ticker, cumulative_return AS portfolio_return,
         (SELECT arg_max(close, date) FROM index_closes c WHERE c.ticker = index_ticker AND c.date <= p.date)
         / (SELECT arg_max(close, date) FROM index_closes c
            WHERE c.ticker = index_ticker AND c.date <= (SELECT min(date) FROM totals)) - 1 AS index_return
  FROM performance p, indices
)
SELECT *, portfolio_return - index_return AS relative_return FROM compared"""

RISK_CONTRIBUTIONS = "WITH " + ",".join((*_HOLDINGS, A.CURRENT_CTE)) + """,
shares AS (
  SELECT ticker, market_value / nullif(sum(market_value) OVER (), 0) AS value_share FROM current_holdings
),
grid AS (
  SELECT s.ticker, value_share, p.date, coalesce(r."return", 0) AS r
  FROM shares s CROSS JOIN performance p LEFT JOIN ticker_returns r ON r.ticker = s.ticker AND r.date = p.date
),
whole AS (SELECT *, sum(value_share * r) OVER (PARTITION BY date) AS portfolio FROM grid),
parts AS (
  SELECT ticker, any_value(value_share) AS value_share,
         any_value(value_share) * covar_samp(r, portfolio) / nullif(var_samp(portfolio), 0) AS risk_share,
         stddev_samp(portfolio) * sqrt(252.0) AS volatility
  FROM whole GROUP BY ticker
)
SELECT ticker, s.value_share, risk_share, risk_share * volatility AS volatility_contribution
FROM shares s LEFT JOIN parts USING (ticker)"""


ACCOUNT_STATEMENT = "WITH " + ",".join(_HOLDINGS) + """,
paid AS (
  SELECT ticker, date, coalesce(market_value, 0) AS market_value,
         close * CAST(coalesce(position, 0) - coalesce(lag(position) OVER (PARTITION BY ticker ORDER BY date), 0) AS DOUBLE) AS paid
  FROM holdings
),
months AS (
  SELECT ticker, CAST(unnest(generate_series(date_trunc('month', min(date)),
         (SELECT date_trunc('month', max(date)) FROM holdings), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM holdings GROUP BY ticker
),
closing AS (
  SELECT ticker, month,
         (SELECT arg_max(market_value, date) FROM paid p WHERE p.ticker = m.ticker AND p.date < month + INTERVAL 1 MONTH) AS closing_value,
         coalesce((SELECT arg_max(market_value, date) FROM paid p WHERE p.ticker = m.ticker AND p.date < month), 0) AS opening_value,
         coalesce((SELECT sum(paid) FROM paid p WHERE p.ticker = m.ticker AND date_trunc('month', p.date) = month), 0) AS paid_in
  FROM months m
)
SELECT ticker, month, opening_value, paid_in, closing_value - opening_value - paid_in AS gain, closing_value FROM closing"""
