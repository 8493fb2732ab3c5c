"""Data checks over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import bars as B
from pricebook.operators import portfolio as P
from pricebook.operators import quality as Q
from pricebook.operators import risk as R
from pricebook.plans import analytics as A
from pricebook.sources import tables as T


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the ledger and trade columns that must be filled."""
    ledger = A.read_ledger(spark, tables_dir)
    return _union(
        [
            Q.check_not_null(ledger, "ledger", ["ticker", "type", "timestamp", "volume"]),
            Q.check_not_null(P.normalize_trades(ledger), "trades", ["ticker", "date", "volume"]),
        ]
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar row ids repeated among completed landed bars, before they are merged."""
    kept = B.add_row_id(B.keep_completed_bars(T.bar_feed(spark, tables_dir)))
    return Q.check_unique(kept, "unique_row_id", ["ticker", "date"])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the accepted lists of trade type, volume type and the portfolio label."""
    ledger = A.read_ledger(spark, tables_dir)
    return _union(
        [
            Q.check_accepted_values(ledger, "ledger", "type", ["buy", "sell"]),
            Q.check_accepted_values(ledger, "ledger", "volume_type", ["shares"]),
            Q.check_accepted_values(A.portfolio_stats(spark, tables_dir), "portfolio_stats", "ticker",
                                    [R.PORTFOLIO_LABEL]),
        ]
    )


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values without a parent row, for the six declared links."""
    relations = derived_relations(A.read_ledger(spark, tables_dir), A.price_table(spark, tables_dir), store=False)
    return Q.check_relationships(relations, [
        ("trades", "ticker", "ledger", "ticker"),
        ("prices", "ticker", "bars", "ticker"),
        ("prices", "date", "bars", "date"),
        ("holdings", "ticker", "trades", "ticker"),
        ("ticker_stats", "ticker", "returns", "ticker"),
        ("held_stats", "ticker", "trades", "ticker"),
    ])


def check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where a declared non-negativity expression is false."""
    holdings = A.running_cost(spark, tables_dir)
    prices = A.clean_prices(spark, tables_dir)
    return _union(
        [
            Q.check_expression(A.read_ledger(spark, tables_dir), "ledger", "volume >= 0"),
            Q.check_expression(prices, "prices", "close >= 0"),
            Q.check_expression(B.daily_returns(prices), "returns", "close >= 0"),
            Q.check_expression(holdings, "holdings", "close >= 0"),
            Q.check_expression(P.component_gains(holdings), "gains", "close >= 0"),
        ]
    )


def check_ledger_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven source checks of the delivered ledger."""
    return Q.ledger_source_checks(A.read_ledger(spark, tables_dir))


def check_bars_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four source checks of the merged price table."""
    return Q.bars_source_checks(A.price_table(spark, tables_dir))


def derived_relations(ledger: DataFrame, price_table: DataFrame, store: bool = True) -> dict[str, DataFrame]:
    """The two sources and every derived relation, keyed by name.

    With ``store``, derived relations that take a shuffle and that several others or several checks read are stored once.
    The price table should be stored already.
    """
    keep = T.stored if store else lambda df, _: df
    trades = P.normalize_trades(ledger)
    prices = B.clean_prices(price_table)
    returns = B.daily_returns(prices)  # the shuffle takes less room than the rows
    holdings = keep(P.holdings_from_prices(B.held_prices(prices, trades), trades), "holdings")
    performance = P.portfolio_performance(P.portfolio_returns(P.portfolio_totals(holdings)))
    stats = keep(R.ticker_stats(returns), "ticker-stats")
    return {
        "ledger": ledger,
        "bars": price_table,
        "trades": trades,
        "prices": prices,
        "returns": returns,
        "holdings": holdings,
        "gains": P.component_gains(holdings),
        "current": P.current_holdings(holdings),
        "performance": performance,
        "ticker_stats": stats,
        "portfolio_stats": R.portfolio_stats(performance),
        "held_stats": R.held_stats(stats, trades),
    }


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 80 declared checks: relation, check, kind, column, failures, passed."""
    return Q.run_checks(derived_relations(A.read_ledger(spark, tables_dir), T.stored(A.price_table(spark, tables_dir), "bars")), Q.DECLARED_CHECKS).select(
        "relation", "check", "kind", "column", F.col("failures").cast("long").alias("failures"), "passed"
    )
