"""Plan shapes the design relies on: JVM-only analytics, no pairwise joins, pruned scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from pricebook.operators import bars as B
from pricebook.operators import portfolio as P
from pricebook.operators import quality as Q
from pricebook.plans import analytics as A
from pricebook.plans import landings as N
from pricebook.plans import loads as LD
from pricebook.plans import universe as UV
from pricebook.sources import price_table as PT
from pricebook.sources import tables as T

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInArrow", "FlatMapGroupsInPandas")
PAIRWISE_JOINS = ("NestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_only_in_the_page_parser(spark, sf0001):
    plan = _plan(UV.extract_constituents(spark, sf0001))
    assert "MapInPandas" in plan
    assert not any(node in plan for node in PYTHON_NODES if node != "MapInPandas")


def test_stored_price_scan_prunes_months_and_pushes_dates(spark, sf0001, scratch):
    LD.upsert_batches(spark, T.bar_feed(spark, sf0001), f"{scratch}/prices")
    stored = PT.read_price_table(spark, f"{scratch}/prices")
    scan = PT.scan_price_history(stored, LD.universe(T.tracked_tickers(spark, sf0001), "portfolio"),
                                 "2020-01-01", "2020-03-01")
    text = scan._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PartitionFilters: [isnotnull(month" in text
    assert "GreaterThanOrEqual(date,2020-01-01)" in text and "LessThan(date,2020-03-01)" in text


def test_feed_scan_reads_only_needed_columns(spark, sf0001):
    text = A.held_tickers(spark, sf0001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<ticker:string>" in text


def _shuffled(df) -> list[set[str]]:
    """The columns that each shuffle of the plan carries."""
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [set(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)]


def test_holdings_shuffle_only_the_close_of_a_price_row(spark, sf0001):
    trades, prices = A.normalize_trades(spark, sf0001), B.clean_prices(spark.createDataFrame([], PT.STORED_SCHEMA))
    carried = [columns for columns in _shuffled(P.holdings_from_prices(prices, trades)) if "close" in columns]
    assert carried and all(columns <= {"ticker", "date", "close", "day"} for columns in carried)


def test_landing_effects_shuffle_no_measures(spark, sf0001):
    feed, stored = T.bar_feed(spark, sf0001), spark.createDataFrame([], PT.STORED_SCHEMA)
    carried = _shuffled(N.landing_effects(feed.select("batch_id", "landed_at").distinct(), feed, stored))
    assert carried and not any(columns & {"open", "close", "volume"} for columns in carried)


def test_repeated_row_ids_are_counted_without_shuffling_them(spark):
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]  # made-up bars
    bars = B.add_row_id(spark.createDataFrame([(t, d) for t in "AB" for d in days] + [("A", days[1])], "ticker string, date date"))
    checks = Q.bars_source_checks(bars)
    assert {r.check: r.failures for r in checks.collect()}["unique_unique_row_id"] == 3 + 2
    assert not any("unique_row_id" in columns for columns in _shuffled(checks))
