"""End-to-end jobs: the check gate, published marts and the run reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pricebook.__main__ import main
from pricebook.functions.columns import parse_ledger_timestamp, parse_ledger_volume
from pricebook.operators import bars as B
from pricebook.operators import portfolio as P
from pricebook.plans import analytics as A
from pricebook.plans import audits_sql
from pricebook.plans import jobs as J
from pricebook.plans import landings as N
from pricebook.plans import loads as LD
from pricebook.schemas import TRACKED_TICKERS, TRADE_LEDGER
from pricebook.sources import price_table as PT
from pricebook.sources import tables as T
from pricebook.sources.ledger import read_ledger

from compare import assert_same_rows


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _clean_ledger(spark, tables_dir):
    """The delivered ledger without the rows that fail a declared source check."""
    ledger = T.trade_ledger(spark, tables_dir)
    volume = parse_ledger_volume("volume")
    return ledger.where(
        F.col("ticker").isNotNull()
        & F.col("type").isin("buy", "sell")
        & parse_ledger_timestamp("timestamp").isNotNull()
        & volume.isNotNull()
        & (volume >= 0)
        & (F.col("volume_type") == "shares")
    )


# Made up for the tests: one usable trade, and one with a type no ledger should have.
USABLE = ("AAA", "buy", "2026-01-05 10:00:00", "2", "shares")
UNUSABLE = ("AAA", "BUY", "2026-01-05 10:00:00", "2", "shares")


def test_failed_ledger_checks_skip_dependent_marts(spark, sf0001, scratch):
    spark.createDataFrame([USABLE, UNUSABLE], TRADE_LEDGER).write.parquet(f"{scratch}/ledger")
    LD.upsert_batches(spark, T.bar_feed(spark, sf0001), f"{scratch}/prices")
    report = {r.relation: r for r in J.publish_marts_job(spark, scratch).collect()}
    assert {name for name in J.MART_SOURCES if report[name].status == "built"} == {"ticker_stats"}


def test_an_interrupted_replacement_keeps_every_list(spark, scratch):
    path = f"{scratch}/tracked_tickers"
    lists = spark.createDataFrame([("all", "AAA", None), ("portfolio", "AAA", None)], TRACKED_TICKERS)
    lists.limit(1).write.parquet(path)
    lists.write.parquet(f"{path}_next")
    assert LD.read_tracked(spark, path).count() == 1  # the old table is whole, so it stands
    os.remove(f"{path}/_SUCCESS")  # as when a run stops while it replaces the table
    _same(LD.read_tracked(spark, path), lists)
    more = lists.unionByName(spark.createDataFrame([("all", "BBB", None)], TRACKED_TICKERS))
    T.replace_table(more, path)
    assert LD.read_tracked(spark, path).count() == 3 and not os.path.exists(f"{path}_next")


def test_first_load_then_refresh_on_one_warehouse(spark, sf0001, scratch):
    for job in ("first_load", "daily_refresh"):
        assert main([job, sf0001, "--root", scratch, "--out", f"{scratch}/out/{job}"]) == 0
    tracked = LD.universe(LD.read_tracked(spark, f"{scratch}/tracked_tickers"))
    stored = PT.published(PT.read_price_table(spark, f"{scratch}/prices"))
    _same(stored, A.price_table(spark, sf0001).join(tracked, "ticker", "left_semi").select(stored.columns))
    checks = {r.check: r.failures for r in spark.read.parquet(f"{scratch}/reports/quality").collect()}
    ledger = read_ledger(T.trade_ledger(spark, sf0001))
    assert len(checks) == 80
    assert all(J.read_mart(spark, scratch, name).count() for name in J.MART_SOURCES)
    fresh = f"{scratch}/fresh"
    N.apply_new_landings_job(spark, fresh, T.bar_feed(spark, sf0001), tracked)
    _same(N.applied_landings(spark, scratch), N.applied_landings(spark, fresh))
    assert checks["not_null_ledger_volume"] == ledger.where("volume is null").count()
    assert checks["accepted_values_ledger_type"] == ledger.where("type not in ('buy', 'sell')").count()


def test_everything_published_matches_reference_sql(spark, odd, sf001):
    for tables_dir in (odd, sf001):
        assert_same_rows(J.publish_accepted_trades(spark, tables_dir), tables_dir, audits_sql.PUBLISHED_MEASURES)


def test_clean_ledger_publishes_every_mart(spark, sf001, scratch):
    clean = _clean_ledger(spark, sf001)
    clean.write.parquet(f"{scratch}/ledger")
    LD.upsert_batches(spark, T.bar_feed(spark, sf001), f"{scratch}/prices")
    report = {r.relation: r for r in J.publish_marts_job(spark, scratch).collect()}
    assert all(report[name].status == "built" for name in J.MART_SOURCES), report
    trades = P.normalize_trades(read_ledger(clean))
    returns = B.daily_returns(B.held_prices(A.clean_prices(spark, sf001), trades))
    expected = P.holdings(returns, trades)
    _same(J.read_mart(spark, scratch, "holdings"), expected)


def test_first_load_and_refresh_reports(spark, sf0001):
    first = {(r.step, r.relation): r for r in J.first_load(spark, sf0001).collect()}
    assert first[("backfill", "instruments")].rows > 0
    assert first[("backfill", "prices")].rows > 0
    refresh = {(r.step, r.relation): r for r in J.daily_refresh(spark, sf0001).collect()}
    assert ("refresh", "prices") in refresh and ("checks", "quality_report") in refresh
