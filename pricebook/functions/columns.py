"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# The seven measures of a daily bar, in their stored order.
MEASURES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
DOUBLE_MEASURES = ["open", "high", "low", "close", "dividends", "stock_splits"]

# Share counts are exact decimals with nine fraction digits.
SHARES = DecimalType(38, 9)

MICROS_PER_DAY = 86_400_000_000

# White space stripped from listed names and symbols: the characters Python's
# str.isspace() accepts, which include the no-break space and the other Unicode
# space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Delivered ledger text: timestamps `YYYY-MM-DD HH:MM:SS` with an optional
# fraction of one to six digits; share counts with an optional minus sign and at
# most nine fraction digits.
LEDGER_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
LEDGER_VOLUME_PATTERN = r"^-?[0-9]+(\.[0-9]{1,9})?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL and numbers pass unchanged."""
    return F.nanvl(col(c), F.lit(None).cast(DoubleType()))


def any_not_null(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [c.isNotNull() for c in columns])


def has_measure() -> Column:
    """True when at least one of the seven measures holds a number (NaN counts as missing)."""
    return any_not_null([nan_to_null(m) if m != "volume" else F.col(m) for m in MEASURES])


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def bar_row_id(ticker: str | Column = "ticker", date: str | Column = "date") -> Column:
    """16-byte MD5 of the ticker text followed by the ISO date, no separator; NULL parts are empty."""
    return F.unhex(F.md5(F.concat_ws("", col(ticker), F.date_format(col(date), "yyyy-MM-dd"))))


def weekday_date(d: str | Column) -> Column:
    """Saturday and Sunday move to the following Monday; other days stay."""
    d = col(d)
    return F.when(F.dayofweek(d).isin(1, 7), F.next_day(d, "Mon")).otherwise(d)


def parse_ledger_timestamp(text: str | Column) -> Column:
    """Ledger timestamp text read as a UTC instant; anything malformed or impossible is NULL."""
    text = col(text)
    return F.when(
        text.rlike(LEDGER_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_ledger_volume(text: str | Column) -> Column:
    """Ledger share count as decimal(38,9); exponents, words and empty text are NULL."""
    text = col(text)
    return F.when(text.rlike(LEDGER_VOLUME_PATTERN), text.try_cast(SHARES))


def strip_space(text: str | Column) -> Column:
    """Strip outer white space, Unicode space separators included."""
    return F.regexp_replace(col(text), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def search_symbol(symbol: str | Column, region: str | Column) -> Column:
    """Listed symbol to search symbol.

    The text between the first and second colon when there is a colon (so an
    exchange prefix goes), outer white space stripped, inner spaces removed, and
    `.L` appended in region UK.
    """
    segment = F.substring_index(F.substring_index(col(symbol), ":", 2), ":", -1)
    bare = F.replace(strip_space(segment), F.lit(" "), F.lit(""))
    return F.when(col(region) == "UK", F.concat(bare, F.lit(".L"))).otherwise(bare)


def company_search_name(company: str | Column) -> Column:
    """The listed name before its first parenthesis, outer white space stripped."""
    return strip_space(F.substring_index(col(company), "(", 1))


def safe_ln(x: Column) -> Column:
    """Natural log, NULL where the argument is not positive."""
    return F.when(x > 0, F.log(x))
