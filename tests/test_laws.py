"""Invariants that tie the audits and the resolution queries together."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pricebook.operators import audit as U
from pricebook.operators import bars as B
from pricebook.operators import risk as R
from pricebook.operators.bars import price_rows, price_table_view
from pricebook.plans import analytics as A
from pricebook.plans import universe as UV
from pricebook.sources import tables as T


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_new_bars_sum_to_price_table(spark, tables_dir):
    feed = T.bar_feed(spark, tables_dir)
    new_bars = U.landing_batch_summary(feed).agg(F.sum("new_bars")).first()[0]
    assert new_bars == price_rows(feed).count()


def test_versions_and_lag(spark, tables_dir):
    versions = U.bar_versions(T.bar_feed(spark, tables_dir))
    assert versions.where(F.col("versions") > F.col("batches")).count() == 0
    assert versions.where(F.col("lag_days") < 1).count() == 0
    assert versions.count() == price_rows(T.bar_feed(spark, tables_dir)).count()


def test_corrections_against_versions_and_prices(spark, tables_dir):
    feed = T.bar_feed(spark, tables_dir)
    corrections = U.price_corrections(feed)
    per_bar = corrections.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("n"))
    versions = U.bar_versions(feed).join(per_bar, ["ticker", "date"], "left")
    assert versions.where(F.coalesce(F.col("n"), F.lit(0)) < F.col("versions") - 1).count() == 0
    last = corrections.groupBy("ticker", "date").agg(F.max(F.struct("landed_at", "batch_id", "close")).alias("m"))
    prices = price_table_view(price_rows(feed))
    joined = last.join(prices, ["ticker", "date"])
    assert joined.count() == last.count()
    assert joined.where(~F.col("m.close").eqNullSafe(F.col("close"))).count() == 0


def test_unresolved_and_resolved_cover_every_listing(spark, tables_dir):
    listings = UV.constituent_listings(spark, tables_dir)
    best = UV.best_candidate(spark, tables_dir)
    unresolved = UV.unresolved_listings(spark, tables_dir).select("page_id", "row_no")
    resolved = best.where(F.col("symbol").isNotNull()).select("page_id", "row_no")
    both = unresolved.unionByName(resolved)
    assert both.count() == listings.count()
    assert both.distinct().count() == listings.count()
    assert UV.build_instruments(spark, tables_dir).count() == resolved.count()


def test_changes_replay_to_latest_set(spark, tables_dir):
    changes = UV.constituent_changes(spark, tables_dir).collect()
    listings = UV.normalize_symbols(spark, tables_dir).collect()
    pages = {r.page_id: r for r in T.listing_pages(spark, tables_dir).collect()}
    problems = {r.page_id for r in UV.extraction_problems(spark, tables_dir).where("problem = 'no constituents table'").collect()}
    sets: dict[int, set] = {p: set() for p in pages if p not in problems}
    for r in listings:
        if r.ticker:
            sets.setdefault(r.page_id, set()).add(r.ticker)
    by_url: dict[str, list] = {}
    for pid in sets:
        by_url.setdefault(pages[pid].url, []).append(pid)
    for url, pids in by_url.items():
        pids.sort(key=lambda p: (pages[p].fetched_at, p))
        current = set(sets[pids[0]])
        for pid in pids[1:]:
            for c in changes:
                if c.page_id == pid:
                    (current.add if c.change == "added" else current.discard)(c.ticker)
            assert current == sets[pid], (url, pid)


def test_results_do_not_depend_on_row_order(spark, tables_dir):
    feed = T.bar_feed(spark, tables_dir)
    shuffled = feed.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    a, b = price_rows(feed), price_rows(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stats = R.ticker_stats(B.daily_returns(B.clean_prices(price_rows(shuffled))))
    base = A.ticker_stats(spark, tables_dir)
    rows = {r.ticker: r for r in stats.collect()}
    for r in base.collect():
        other = rows[r.ticker]
        for c in ("mean_daily_return", "std_daily_return", "annualized_return", "annualized_volatility"):
            x, y = r[c], other[c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
