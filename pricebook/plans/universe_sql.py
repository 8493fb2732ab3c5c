"""Reference SQL (DuckDB dialect) for the universe queries that need no HTML parsing."""

from __future__ import annotations

from pricebook.schemas import HIT_FIELDS

READ_INDEX_CATALOG = """
SELECT catalog_id, e.key AS region,
       json_extract_string(e.value, '$.link') AS link,
       json_extract_string(e.value, '$.ticker') AS index_ticker,
       json_extract_string(e.value, '$.name') AS index_name
FROM index_catalog, json_each(content) AS e"""

MISSING_TICKERS = """
SELECT DISTINCT ticker FROM trade_ledger
WHERE ticker IS NOT NULL
  AND ticker NOT IN (SELECT ticker FROM tracked_tickers WHERE list_name = 'all')"""

_FIELD_COLUMNS = ",\n       ".join(
    f"""CASE WHEN list_has_any(keys_any, ['{f}']) THEN
         CASE WHEN json_type(h.hit, '$."{f}"') = 'NULL' THEN NULL
              WHEN json_exists(h.hit, '$."{f}"') THEN json_extract_string(h.hit, '$."{f}"') END
       ELSE '' END AS "{f}\""""
    for f in HIT_FIELDS
)

ALIGN_CANDIDATES = f"""
WITH hits AS (
  SELECT search_id, query, fetched_at, CAST(u.hit AS JSON) AS hit, u.pos AS hit_no, keys_any
  FROM (
    SELECT search_id, query, fetched_at, arr,
           list_distinct(flatten(list_transform(arr, lambda x: json_keys(x)))) AS keys_any
    FROM (SELECT *, CAST(try_cast(response AS JSON) AS JSON[]) AS arr FROM search_hits)
    WHERE arr IS NOT NULL AND len(arr) > 0
  ) s,
  unnest(arr) WITH ORDINALITY AS u(hit, pos)
)
SELECT search_id, query, fetched_at, CAST(hit_no AS INTEGER) AS hit_no,
       {_FIELD_COLUMNS},
       try_cast(json_extract_string(h.hit, '$.score') AS DOUBLE) AS score
FROM hits h"""
