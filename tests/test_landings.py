"""Landings on a lasting price table, the CSV landing, and streams over a folder; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from pricebook.operators import bars as B
from pricebook.operators import risk as R
from pricebook.plans import analytics_sql
from pricebook.plans import landings as N
from pricebook.schemas import BAR_FEED
from pricebook.session import path_exists
from pricebook.sources import landing as L
from pricebook.sources import price_table as PT
from pricebook.sources import tables as T
from pricebook.streaming import bars as S

from compare import assert_same_rows


def bar(batch, landed, ticker, date, close, volume=1):
    values = {"batch_id": batch, "landed_at": dt.datetime.fromisoformat(landed), "ticker": ticker,
              "date": dt.date.fromisoformat(date), "close": close, "volume": volume}
    return tuple(values.get(f.name) for f in BAR_FEED.fields)


ROWS = [
    bar(1, "2026-01-05", "A", "2025-01-02", 1.0), bar(1, "2026-01-05", "A", "2025-01-02", 1.0), bar(1, "2026-01-05", "B", "2026-01-02", 5.0),
    bar(2, "2026-01-06", "A", "2026-01-05", 2.0), bar(2, "2026-01-06", "A", "2026-01-06", 9.0), bar(2, "2026-01-06", "B", "2026-01-02", float("nan"), None),
    bar(3, "2026-03-09", "A", "2025-01-02", 1.5), bar(3, "2026-03-09", "B", "2026-01-02", 5.0),
    bar(4, "2026-03-10", "B", "2026-03-10", 7.0),
]


def record(df):
    return sorted((r.batch_id, r.inserted, r.changed, r.unchanged, r.table_bars) for r in df.collect())


def test_landings_are_applied_once_however_runs_are_split(spark, scratch):
    feed = spark.createDataFrame(ROWS, BAR_FEED)
    N.apply_new_landings_job(spark, f"{scratch}/once", feed)
    for last in (1, 1, 2, 4):  # a repeated run, then a pause of two months and a correction to a year-old bar
        N.apply_new_landings_job(spark, f"{scratch}/split", feed.where(feed.batch_id <= last))
    expected = [(1, 2, 0, 0, 2), (2, 1, 0, 0, 3), (3, 0, 1, 1, 3), (4, 0, 0, 0, 3)]
    tables = []
    for run in ("once", "split"):
        assert record(N.applied_landings(spark, f"{scratch}/{run}")) == expected
        tables.append(sorted(map(tuple, PT.published(PT.read_price_table(spark, f"{scratch}/{run}/prices")).collect())))
    assert tables[0] == tables[1] and len(tables[0]) == 3


def test_an_interrupted_run_is_finished(spark, scratch, monkeypatch):
    feed = spark.createDataFrame(ROWS, BAR_FEED)
    merge = PT.merge_into_price_table

    def merge_and_stop(*args, **kwargs):
        merge(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(PT, "merge_into_price_table", merge_and_stop)
    try:
        N.apply_new_landings_job(spark, scratch, feed)
    except InterruptedError:
        assert not path_exists(spark, f"{scratch}/applied_landings")
    monkeypatch.setattr(PT, "merge_into_price_table", merge)
    N.apply_new_landings_job(spark, scratch, feed)
    assert record(N.applied_landings(spark, scratch))[0] == (1, 2, 0, 0, 2)


def test_a_ticker_tracked_later_gets_its_earlier_bars(spark, scratch):
    feed = spark.createDataFrame(ROWS, BAR_FEED)
    tickers = spark.createDataFrame([("A",), ("B",)], "ticker string")
    N.apply_new_landings_job(spark, scratch, feed.where("batch_id <= 2"), tickers.where("ticker = 'B'"))
    for last in (2, 4):  # without a new landing, then with some
        N.apply_new_landings_job(spark, scratch, feed.where(feed.batch_id <= last), tickers)
        closes = {(r.ticker, str(r.date)): r.close for r in PT.read_price_table(spark, f"{scratch}/prices").collect()}
        assert closes == {("A", "2025-01-02"): 1.0 if last == 2 else 1.5, ("A", "2026-01-05"): 2.0, ("B", "2026-01-02"): 5.0}


def test_landed_text_comes_back_unchanged(spark, scratch):
    tickers = [" AAA ", "", "a\nb", 'say "x", y', '""']
    rows = [bar(7, "2026-01-05", t, "2026-01-02", 1.0) for t in tickers]
    L.write_landing_csv(spark.createDataFrame(rows, BAR_FEED), scratch)
    assert sorted(r.ticker for r in L.read_landing_csv(spark, scratch).collect()) == sorted(tickers)
    again = [bar(7, "2026-01-05", "new", "2026-01-01", 1.0)]
    L.write_landing_csv(spark.createDataFrame(again, BAR_FEED), scratch)
    assert [r.ticker for r in L.read_landing_csv(spark, scratch).collect()] == ["new"]


def test_streams_read_a_file_and_a_folder_alike(spark, sf0001, scratch):
    T.bar_feed(spark, sf0001).repartition(3).write.parquet(f"{scratch}/feed")
    counts = []
    for i, path in enumerate((f"{sf0001}/bar_feed.parquet", f"{scratch}/feed")):
        S.stream_quarantine_bars(S.landed_bar_stream(spark, path), f"{scratch}/q{i}", f"{scratch}/c{i}").awaitTermination()
        counts.append(spark.read.schema(S.quarantined_schema()).parquet(f"{scratch}/q{i}").count())
    assert counts[0] == counts[1] > 0


def test_merged_statistics_match_reference_sql(spark, sf001, odd):
    for tables_dir in (sf001, odd):
        assert_same_rows(N.refresh_ticker_stats(spark, tables_dir), tables_dir, analytics_sql.TICKER_STATS)


def test_a_correction_restarts_its_ticker_where_it_lands(spark, scratch):
    days = [dt.date(2025, 11, 3) + dt.timedelta(days=9 * i) for i in range(12)]
    landed = [(1, dt.datetime(2026, 3, 1), t, d, 10.0 + i + len(t) * (i % 3)) for t in ("A", "BB") for i, d in enumerate(days)]
    # Made-up corrections: a close in the middle of the history, one that takes a month's only close away, and a first bar.
    later = [(2, dt.datetime(2026, 3, 2), "A", days[4], 99.0), (2, dt.datetime(2026, 3, 2), "A", days[0], None), (2, dt.datetime(2026, 3, 2), "C", days[5], 5.0)]

    def feed(rows):
        return spark.createDataFrame([(b, at, t, d, 1.0, None, None, c, 1, None, None) for b, at, t, d, c in rows], BAR_FEED)

    for rows in (landed, later, later):
        PT.merge_into_price_table(spark, f"{scratch}/prices", B.price_rows(feed(rows)))
        found = N.refresh_ticker_stats_job(spark, scratch, feed(rows)).collect()
    prices = B.clean_prices(PT.read_price_table(spark, f"{scratch}/prices"))
    expected = {r.ticker: r for r in R.ticker_stats(B.daily_returns(prices)).collect()}
    assert {r.ticker for r in found} == expected.keys() == {"A", "BB"}
    assert all(r[c] == pytest.approx(expected[r.ticker][c]) for r in found for c in r.asDict() if c != "ticker")


def test_a_value_that_moves_to_another_measure_is_a_change(spark, scratch):
    rows = [tuple({"batch_id": b, "landed_at": dt.datetime(2026, 1, b), "ticker": "A", "date": dt.date(2025, 1, 2), m: 5.0}.get(f.name)
                  for f in BAR_FEED.fields) for b, m in ((5, "open"), (6, "high"), (7, "high"))]
    N.apply_new_landings_job(spark, scratch, spark.createDataFrame(rows, BAR_FEED))
    assert record(N.applied_landings(spark, scratch)) == [(5, 1, 0, 0, 1), (6, 0, 1, 0, 1), (7, 0, 0, 1, 1)]
