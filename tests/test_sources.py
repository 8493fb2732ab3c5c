"""Source readers: the delivered JSON ledger and the index catalog."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from pricebook.operators import universe as V
from pricebook.sources.ledger import read_ledger_json


def test_ledger_json_array_is_typed(spark, scratch):
    # Made-up ledger file: a JSON array whose values are all strings.
    trades = [
        {"ticker": "AAA", "type": "buy", "timestamp": "2023-11-05 20:21:02.34", "volume": "2.5", "volume_type": "shares"},
        {"ticker": "AAA", "type": "sell", "timestamp": "2023-11-06 09:00:00.1", "volume": "1e2", "volume_type": "shares"},
        {"ticker": "^IDX", "type": "BUY", "timestamp": "2023-02-30 10:00:00", "volume": "-3", "volume_type": "Shares"},
        {"ticker": None, "type": "buy", "timestamp": "yesterday", "volume": "", "volume_type": None},
    ]
    path = f"{scratch}/portfolio.json"
    with open(path, "w") as fh:
        json.dump(trades, fh, indent=2)
    rows = read_ledger_json(spark, path).collect()
    assert len(rows) == 4
    first, second, third, fourth = rows
    assert first.timestamp == dt.datetime(2023, 11, 5, 20, 21, 2, 340000) and first.volume == decimal.Decimal("2.5")
    assert second.volume is None and second.timestamp == dt.datetime(2023, 11, 6, 9, 0, 0, 100000)
    assert third.ticker == "^IDX" and third.type == "BUY" and third.timestamp is None
    assert third.volume == decimal.Decimal("-3") and third.volume_type == "Shares"
    assert fourth.ticker is None and fourth.timestamp is None and fourth.volume is None


def test_catalog_object_to_rows(spark):
    # Made-up catalog object keyed by region.
    content = json.dumps({
        "UK": {"link": "https://example.test/uk", "ticker": "^UKX", "name": "UK 100"},
        "Latin_Amerika": {"link": "https://example.test/la", "name": "LatAm 40"},
    })
    catalog = spark.createDataFrame([(1, "index.json", content)], "catalog_id long, file_name string, content string")
    rows = {r.region: r for r in V.read_index_catalog(catalog).collect()}
    assert set(rows) == {"UK", "Latin_Amerika"}
    assert rows["UK"].index_ticker == "^UKX" and rows["Latin_Amerika"].index_ticker is None
