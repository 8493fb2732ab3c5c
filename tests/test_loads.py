"""Load jobs: stored results against reference SQL; merges are idempotent and touch only their months."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pricebook.operators.bars import landed_versions, price_rows, price_table_view
from pricebook.plans import loads as LD
from pricebook.plans import loads_sql as S
from pricebook.plans.analytics_sql import PRICE_TABLE
from pricebook.sources import landing as L
from pricebook.sources import price_table as PT
from pricebook.sources import tables as T

from compare import assert_same_rows

CASES = [
    (LD.upsert_prices, PRICE_TABLE),
    (LD.write_price_table, S.WRITE_PRICE_TABLE),
    (LD.refresh_prices, S.REFRESH_PRICES),
    (LD.scan_price_history, S.SCAN_PRICE_HISTORY),
    (LD.sync_portfolio, S.SYNC_PORTFOLIO),
    (LD.write_landing_csv, S.WRITE_LANDING_CSV),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_by_batch_equals_whole_feed_and_replays_change_nothing(spark, odd, scratch):
    feed = T.bar_feed(spark, odd)
    table = f"{scratch}/prices"
    ids = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    half = ids[len(ids) // 2]
    LD.upsert_batches(spark, feed.where(F.col("batch_id") >= half), table)
    LD.upsert_batches(spark, feed.where(F.col("batch_id") < half), table)
    expected = price_table_view(price_rows(feed))
    _same(PT.published(PT.read_price_table(spark, table)), expected)
    months_before = {p: os.path.getmtime(p) for p in glob.glob(f"{table}/month=*")}
    LD.upsert_batches(spark, feed.where(F.col("batch_id") == ids[-1]), table)
    _same(PT.published(PT.read_price_table(spark, table)), expected)
    touched = {r.month for r in PT.with_month(feed.where(F.col("batch_id") == ids[-1])).select("month").distinct().collect()}
    for path, mtime in months_before.items():
        month = path.rsplit("=", 1)[1]
        if all(str(m) != month for m in touched):
            assert os.path.getmtime(path) == mtime, path


def test_range_bounds(spark, sf001):
    assert LD.refresh_prices(spark, sf001, "2020-01-01", "2020-01-01").count() == 0
    with pytest.raises(ValueError):
        LD.refresh_prices(spark, sf001, "2020-01-01", None)
    with pytest.raises(ValueError):
        LD.scan_price_history(spark, sf001, "portfolio", "2020-1-1", "2020-02-01")
    rows = LD.scan_price_history(spark, sf001, "portfolio", "2020-01-01", "2020-02-01").collect()
    assert rows and all(str(r.date) >= "2020-01-01" and str(r.date) < "2020-02-01" for r in rows)


def test_sync_twice_adds_nothing(spark, sf001, scratch):
    LD.seed_state(spark, sf001, scratch)
    first = LD.sync_portfolio_job(spark, T.trade_ledger(spark, sf001), T.bar_feed(spark, sf001), scratch)
    assert first.count() > 0
    lists = LD.read_tracked(spark, f"{scratch}/tracked_tickers")
    held = {r.ticker for r in T.trade_ledger(spark, sf001).where("ticker IS NOT NULL").collect()}
    for name in ("all", "portfolio"):
        assert held <= {r.ticker for r in lists.where(F.col("list_name") == name).collect()}
    stored_rows = lists.count()
    second = LD.sync_portfolio_job(spark, T.trade_ledger(spark, sf001), T.bar_feed(spark, sf001), scratch)
    assert second.count() == 0
    assert LD.read_tracked(spark, f"{scratch}/tracked_tickers").count() == stored_rows


def test_landing_csv_round_trip_with_quotes(spark, scratch):
    # Made-up landed rows: a ticker holding a comma and a quote, NULL and NaN measures.
    rows = spark.createDataFrame(
        [(1, None, 'A,"B"', dt.date(2024, 1, 2), 1.5, None, float("nan"), 0.1 + 0.2, None, 0.0, 0.0)],
        "batch_id long, landed_at timestamp, ticker string, date date, open double, high double, low double, "
        "close double, volume long, dividends double, stock_splits double",
    )
    L.write_landing_csv(rows, scratch)
    got = L.read_landing_csv(spark, scratch).collect()
    assert len(got) == 1
    r = got[0]
    assert r.ticker == 'A,"B"' and r.high is None and r.low != r.low and r.close == 0.1 + 0.2 and r.volume is None
    assert glob.glob(f"{scratch}/batch=1_2024-01-02_2024-01-02/*.csv")


def test_a_batch_landed_again_counts_with_its_newest_folder(spark, scratch):
    schema = ("batch_id long, landed_at timestamp, ticker string, date date, open double, high double, low double, "
              "close double, volume long, dividends double, stock_splits double")
    for batch, day in ((1, 2), (2, 2), (1, 3)):  # made-up bars
        L.write_landing_csv(spark.createDataFrame([(batch, None, "A", dt.date(2024, 1, day), *[1.0] * 4, 1, 0.0, 0.0)], schema), scratch)
    assert sorted((r.batch_id, r.date.day) for r in L.read_landing_csv(spark, scratch).collect()) == [(1, 3), (2, 2)]


def test_interrupted_merge_resumes_from_staged_months(spark, odd, scratch):
    feed = T.bar_feed(spark, odd)
    table, staging = f"{scratch}/prices", f"{scratch}/staging"
    ids = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    LD.upsert_batches(spark, feed.where(F.col("batch_id") < ids[-1]), table)
    last = price_rows(feed.where(F.col("batch_id") == ids[-1]))
    assert PT.stage_merge(spark, table, last, staging)
    # A crash while months are being replaced: one touched month is gone from the table.
    month = PT.with_month(last).select("month").first().month
    shutil.rmtree(f"{table}/month={month}")
    PT.merge_into_price_table(spark, table, last, staging=staging)
    _same(PT.published(PT.read_price_table(spark, table)), price_table_view(price_rows(feed)))


def test_histories_of_new_tickers_leave_stored_files_alone(spark, odd, scratch):
    feed, table = T.bar_feed(spark, odd), f"{scratch}/prices"
    first = feed.agg(F.min("ticker")).first()[0]
    LD.upsert_batches(spark, feed.where(F.col("ticker") == first), table)
    before = set(glob.glob(f"{table}/month=*/*.parquet"))
    others = feed.where(F.col("ticker") != first)
    for _ in range(2):  # again, as after a run that stopped before it was recorded
        PT.add_histories(spark, table, landed_versions(others), others.select("ticker").distinct())
        _same(PT.published(PT.read_price_table(spark, table)), price_table_view(price_rows(feed)))
        if before:
            assert before <= set(glob.glob(f"{table}/month=*/*.parquet"))
            before = set()


def test_a_merge_sorts_and_writes_few_files_a_month(spark, scratch):
    days = [dt.date(2024, m, d) for m in range(1, 7) for d in range(1, 21)]  # made-up bars, each landed in two versions
    rows = [(b, dt.datetime(2025, 1, b), f"T{t}", d, *[float(b)] * 4, 1, 0.0, 0.0) for b in (1, 2) for t in range(9) for d in days]
    feed = spark.createDataFrame(rows, T.STORED["bar_feed"]).repartition(16)
    LD.upsert_batches(spark, feed, f"{scratch}/prices")
    files = glob.glob(f"{scratch}/prices/month=*/*.parquet")
    assert len(files) <= 6 + 4
    stored = [(r.ticker, r.date) for r in spark.read.parquet(files[0]).collect()]
    assert stored == sorted(stored) and PT.read_price_table(spark, f"{scratch}/prices").where("batch_id = 2").count() == 9 * len(days)


def test_row_ids_are_made_when_the_table_is_read(spark, sf0001, scratch):
    feed = T.bar_feed(spark, sf0001)
    LD.upsert_batches(spark, feed, f"{scratch}/prices")
    LD.upsert_batches(spark, feed.where("batch_id % 2 = 0"), f"{scratch}/prices")
    assert "unique_row_id" not in spark.read.parquet(f"{scratch}/prices").columns
    _same(PT.published(PT.read_price_table(spark, f"{scratch}/prices")), price_table_view(price_rows(feed)))
