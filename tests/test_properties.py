"""Column expressions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import decimal
import re
import sys

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricebook.functions.columns import (
    company_search_name,
    parse_ledger_timestamp,
    parse_ledger_volume,
    search_symbol,
    strip_space,
)

# Every character Python counts as white space, plus characters that look like
# space but are not (zero-width space, word joiner), letters, colons and parentheses.
SPACES = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
ALPHABET = SPACES + ["\u200b", "\u2060", ":", "(", ")", "A", "b", "7", ".", "\u00e9"]

texts = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=12), min_size=50, max_size=120)


def py_symbol(text: str, region: str) -> str:
    segment = text.split(":")[1] if ":" in text else text
    bare = segment.strip().replace(" ", "")
    return bare + ".L" if region == "UK" else bare


def py_search_name(text: str) -> str:
    return text.split("(")[0].strip()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts, uk=st.booleans())
def test_symbol_and_name_rules(spark, values, uk):
    region = "UK" if uk else "Americas"
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select(
        "i",
        search_symbol("v", F.lit(region)).alias("symbol"),
        company_search_name("v").alias("name"),
        strip_space("v").alias("stripped"),
    ).collect()
    for r in rows:
        v = values[r.i]
        assert r.symbol == py_symbol(v, region), (repr(v), r.symbol)
        assert r.name == py_search_name(v), (repr(v), r.name)
        assert r.stripped == v.strip(), (repr(v), r.stripped)


VOLUME_TEXT = st.text(alphabet=st.sampled_from(list("0123456789-.e+ ")), max_size=14)
TIMESTAMP_TEXT = st.builds(
    lambda y, mo, d, h, mi, s, frac, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.integers(0, 61), st.sampled_from(["", ".1", ".25", ".123456", ".1234567", "."]), st.sampled_from([" ", "T"]),
)


def py_volume(text: str):
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,9})?", text):
        return None
    value = decimal.Decimal(text)
    return None if abs(value) >= decimal.Decimal(10) ** 29 else value.quantize(decimal.Decimal("1e-9"))


def py_timestamp(text: str):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?", text)
    if not m:
        return None
    try:
        micros = int((m.group(8) or "0").ljust(6, "0"))
        return dt.datetime(*(int(m.group(i)) for i in range(1, 7)), micros)
    except ValueError:
        return None


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(volumes=st.lists(VOLUME_TEXT, min_size=50, max_size=100), stamps=st.lists(TIMESTAMP_TEXT, min_size=50, max_size=100))
def test_ledger_parsing_rules(spark, volumes, stamps):
    n = max(len(volumes), len(stamps))
    rows = [(i, volumes[i] if i < len(volumes) else None, stamps[i] if i < len(stamps) else None) for i in range(n)]
    df = spark.createDataFrame(rows, "i int, v string, t string")
    out = df.select("i", parse_ledger_volume("v").alias("v"), parse_ledger_timestamp("t").alias("t")).collect()
    for r in out:
        _, v, t = rows[r.i]
        assert r.v == (py_volume(v) if v is not None else None), (v, r.v)
        assert r.t == (py_timestamp(t) if t is not None else None), (t, r.t)
