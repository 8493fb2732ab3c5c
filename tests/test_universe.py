"""Symbol resolution: reference SQL on the stored tables, and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricebook.operators import universe as V
from pricebook.plans import universe as U
from pricebook.plans import universe_sql as S
from pricebook.sources import pages as G
from pricebook.sources import tables as T
from pricebook.sources.pages import parse_constituents

from compare import assert_same_rows

CASES = [
    (U.read_index_catalog, S.READ_INDEX_CATALOG),
    (U.missing_tickers, S.MISSING_TICKERS),
    (U.align_candidates, S.ALIGN_CANDIDATES),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, odd, query, sql):
    for tables_dir in (sf001, odd):
        assert_same_rows(query(spark, tables_dir), tables_dir, sql)


# Made-up constituents page for the test: prefixes, entities, a nested table,
# spans and a decoy table before the real one.
PAGE = """<html><body>
<table class="wikitable sortable"><tr><th>Ticker</th><th>Name</th></tr><tr><td>XX</td><td>Decoy</td></tr></table>
<table id="constituents"><thead><tr><th>Symbol</th><th>Company</th><th>Sector</th></tr></thead><tbody>
<tr><td>SSE: 600 519</td><td><a href="/a">Acme &amp; Sons (Class A)</a></td><td rowspan="2">Tech</td></tr>
<tr><td>&nbsp;A:B:C </td><td>Foo<table><tr><td>inner</td></tr></table> Bar</td></tr>
<tr><td colspan="2">wide</td><td>Energy</td></tr>
</tbody></table></body></html>"""


def test_parse_constituents_spans_entities_and_nesting():
    headers, rows = parse_constituents(PAGE, "Americas")
    assert headers == ["Symbol", "Company", "Sector"]
    assert rows == [
        {"Symbol": "SSE: 600 519", "Company": "Acme & Sons (Class A)", "Sector": "Tech"},
        {"Symbol": "A:B:C", "Company": "Fooinner Bar", "Sector": "Tech"},
        {"Symbol": "wide", "Company": "wide", "Sector": "Energy"},
    ]
    # The class-selected table is used only in its region.
    assert parse_constituents(PAGE, "Latin_Amerika") == (["Ticker", "Name"], [{"Ticker": "XX", "Name": "Decoy"}])
    assert parse_constituents("<p>no tables</p>", "Americas") is None


def test_pages_without_table_are_reported_not_fatal(spark):
    pages = spark.createDataFrame(
        [(1, "UK", PAGE), (2, "UK", "<html><body>moved</body></html>")], "page_id long, region string, html string"
    )
    parsed = G.parse_pages(pages)
    assert G.extract_constituents(parsed).count() == 3
    assert [r.page_id for r in G.page_problems(parsed).collect()] == [2]


def test_symbol_and_name_normalisation(spark):
    rows = spark.createDataFrame(
        [
            (1, "Americas", 1, "SSE: 600 519", "Acme (Class A)"),
            (1, "Americas", 2, "A:B:C", " Plain Name  "),
            (2, "UK", 1, "BT.A", "British (x) (y)"),
        ],
        "page_id long, region string, row_no int, symbol string, company string",
    )
    symbols = {r.row_no + 10 * r.page_id: r.ticker for r in V.normalize_symbols(rows).collect()}
    assert symbols == {11: "600519", 12: "B", 21: "BT.A.L"}
    names = {r.row_no + 10 * r.page_id: r.search_name for r in V.clean_company_names(rows).collect()}
    assert names == {11: "Acme", 12: "Plain Name", 21: "British"}


def _hit(symbol, score, **extra):
    base = {"exchange": "X", "shortname": symbol, "quoteType": "EQUITY", "symbol": symbol, "index": "quotes",
            "typeDisp": "Equity", "longname": symbol + " Inc", "exchDisp": "X", "sector": "S", "sectorDisp": "S",
            "industry": "I", "industryDisp": "I", "isYahooFinance": True, "score": score}
    base.update(extra)
    return base


def test_best_candidate_prefers_hits_found_by_name(spark):
    t0 = dt.datetime(2026, 1, 1)
    # Made-up search responses: symbol search finds X (90) and Y (10); name search finds Y (5) and Z (99).
    hits = spark.createDataFrame(
        [
            (1, "ACME", t0, json.dumps([_hit("X", 90), _hit("Y", 10)])),
            (2, "Acme", t0, json.dumps([_hit("Y", 5), _hit("Z", 99)])),
            (3, "ONLYNAME", t0, json.dumps([])),
            (4, "Only Name", t0, json.dumps([_hit("Q", 50)])),
        ],
        "search_id long, query string, fetched_at timestamp, response string",
    )
    listings = spark.createDataFrame(
        [(1, 1, "R", "ACME", "Acme"), (1, 2, "R", "ONLYNAME", "Only Name")],
        "page_id long, row_no int, region string, ticker string, search_name string",
    )
    candidates = V.align_candidates(hits)
    matches = V.match_candidates(listings, candidates, V.latest_searches(hits))
    best = {r.row_no: r.symbol for r in V.best_candidate(listings, matches).collect()}
    assert best == {1: "Y", 2: None}


def test_align_candidates_pads_fields_missing_from_a_whole_response(spark):
    t0 = dt.datetime(2026, 1, 1)
    fund = _hit("F", 1.5)
    del fund["sector"]
    partial = _hit("P", 2.0)
    del partial["industry"]
    hits = spark.createDataFrame(
        [(1, "F", t0, json.dumps([fund])), (2, "P", t0, json.dumps([partial, _hit("Q", None)])), (3, "N", t0, None)],
        "search_id long, query string, fetched_at timestamp, response string",
    )
    rows = {(r.search_id, r.hit_no): r for r in V.align_candidates(hits).collect()}
    assert set(rows) == {(1, 1), (2, 1), (2, 2)}
    assert rows[(1, 1)].sector == ""
    assert rows[(2, 1)].industry is None and rows[(2, 2)].industry == "I"
    assert rows[(1, 1)].isYahooFinance == "true"
    assert rows[(2, 2)].score is None


def test_insert_new_instruments_keeps_stored_rows(spark):
    schema = "ticker string, company string, region string, sector string, industry string, exchange string"
    stored = spark.createDataFrame([("A", "Old", "UK", None, None, "L")], schema)
    incoming = spark.createDataFrame(
        [("A", "New", "Americas", "s", "i", "N"), ("B", "Bee", "Nordics", "s", "i", "H"),
         ("B", "Bee", "Americas", None, "i", "N")],
        schema,
    )
    merged = V.insert_new_instruments(stored, incoming)
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows == [("A", "Old", "UK", None, None, "L"), ("B", "Bee", "Americas", None, "i", "N")]
    again = V.insert_new_instruments(merged, incoming)
    assert again.count() == 2


def test_constituent_changes_replay_to_latest_set(spark, sf001):
    changes = U.constituent_changes(spark, sf001)
    assert set(changes.columns) >= {"url", "page_id", "prev_page_id", "ticker", "change"}
    assert changes.where(~F.col("change").isin("added", "removed")).count() == 0


def test_style_and_script_text_is_not_visible():
    page = '<table id="constituents"><tr><th>Symbol</th></tr><tr><td><style>.x{a:b}</style>AAA<script>f()</script></td></tr></table>'
    assert parse_constituents(page, "UK") == (["Symbol"], [{"Symbol": "AAA"}])


def test_tickers_of_several_regions(spark, sf001):
    regions, listings = {}, {}
    for r in U.build_instruments(spark, sf001).collect():
        regions.setdefault(r.ticker, set()).add(r.region)
        listings[r.ticker] = listings.get(r.ticker, 0) + 1
    expected = {t: (sorted(found), listings[t]) for t, found in regions.items() if len(found) > 1}
    assert expected and {r.ticker: (r.regions, r.listings) for r in U.region_overlap(spark, sf001).collect()} == expected


def test_the_universe_grows_by_the_resolved_tickers(spark, sf001):
    old = {r.ticker for r in T.tracked_tickers(spark, sf001).where("list_name = 'all'").collect()}
    new = {r.ticker for r in U.build_instruments(spark, sf001).select("ticker").collect()}
    assert [r.ticker for r in U.extend_universe(spark, sf001).collect()] == sorted((old | new) - {None})
