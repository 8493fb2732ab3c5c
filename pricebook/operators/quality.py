"""Declared data checks: not-null, unique, accepted values, relationships and expressions.

Each check returns its violations (or their count) as a DataFrame, never a
driver-side value, so a report over many checks is one union of small
aggregates. Checks on one relation share a single scan: all of its not-null,
accepted-value and expression counts are ``count_if`` terms of one global
aggregate, unpivoted into rows afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot_counts(df: DataFrame, labels: list[tuple], counts: list[Column], label_names: list[str]) -> DataFrame:
    """One global aggregate of several counts, returned as one row per label."""
    agg = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)])
    rows = F.array(
        *[
            F.struct(*[F.lit(v).alias(n) for v, n in zip(label, label_names)], F.col(f"c{i}").alias("failures"))
            for i, label in enumerate(labels)
        ]
    )
    return agg.select(F.inline(rows))


def check_not_null(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """Rows (relation, column, failures): how many rows hold NULL in each column."""
    return _unpivot_counts(
        df,
        [(relation, c) for c in columns],
        [F.count_if(F.col(c).isNull()) for c in columns],
        ["relation", "column"],
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """The violating rows of a not-null check."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, carry: list[str] | None = None) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their number of rows."""
    carry = carry or []
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(*[F.min(c).alias(c) for c in carry], F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def repeated_row_ids(bars: DataFrame) -> DataFrame:
    """One row (failures): bar rows whose row id occurs more than once.

    The id is made from ticker and date, so it occurs as often as its bar. Bars are counted by day of the month, in one
    row per ticker and month, which partial counts reduce before the shuffle; ids themselves would all be shuffled.
    """
    day = F.coalesce(F.day("date"), F.lit(0))
    days = bars.where("unique_row_id is not null").groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        *[F.count_if(day == d).alias(f"d{d}") for d in range(32)])
    repeated = sum((F.when(F.col(f"d{d}") > 1, F.col(f"d{d}")).otherwise(0) for d in range(32)), F.lit(0))
    return days.agg(F.coalesce(F.sum(repeated), F.lit(0)).cast("long").alias("failures"))


def check_accepted_values(df: DataFrame, relation: str, column: str, values: list[str]) -> DataFrame:
    """Rows (relation, column, value, failures) per distinct value outside the list; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column"), "value", "failures")
    )


def check_relationships(relations: dict[str, DataFrame], links: list[tuple[str, str, str, str]]) -> DataFrame:
    """Rows (child, column, parent, failures): child rows whose non-NULL value is nowhere in the parent's field.

    ``links`` hold child, column, parent and parent field. The values of all linked columns are tagged with
    their place and counted together, so each relation is read once and all links share one aggregate,
    whose partial counts have a row per distinct value and task.
    """
    places = sorted({(child, column) for child, column, _, _ in links} | {(parent, name) for _, _, parent, name in links})
    tagged = [
        relations[relation].select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("place"), F.col(column).cast("string").alias("value"))
            for i, (owner, column) in enumerate(places) if owner == relation])))
        for relation in dict(places)
    ]
    counts = reduce(DataFrame.unionByName, tagged).where("value is not null").groupBy("value").agg(
        *[F.count_if(F.col("place") == i).alias(f"n{i}") for i in range(len(places))])
    n = {place: F.col(f"n{i}") for i, place in enumerate(places)}
    orphans = [F.coalesce(F.sum(F.when(n[parent, name] == 0, n[child, column])), F.lit(0)) for child, column, parent, name in links]
    return _unpivot_counts(counts, [link[:3] for link in links], orphans, ["child", "column", "parent"])


def check_expression(df: DataFrame, relation: str, expression: str) -> DataFrame:
    """One row (relation, expression, failures): rows where the SQL expression is false; NULL passes."""
    failing = F.count_if(F.coalesce(~F.expr(expression), F.lit(False)))
    return df.agg(failing.alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit(expression).alias("expression"), "failures"
    )


def with_passed(checks: DataFrame) -> DataFrame:
    return checks.withColumn("passed", F.col("failures") == 0)


def ledger_source_checks(ledger: DataFrame) -> DataFrame:
    """The seven declared checks of the typed ledger, one row each: check, failures, passed."""
    labels = [
        ("not_null_ticker",),
        ("not_null_type",),
        ("not_null_timestamp",),
        ("not_null_volume",),
        ("volume_non_negative",),
        ("accepted_type",),
        ("accepted_volume_type",),
    ]
    counts = [
        F.count_if(F.col("ticker").isNull()),
        F.count_if(F.col("type").isNull()),
        F.count_if(F.col("timestamp").isNull()),
        F.count_if(F.col("volume").isNull()),
        F.count_if(F.col("volume") < 0),
        F.count_if(F.col("type").isNotNull() & ~F.col("type").isin("buy", "sell")),
        F.count_if(F.col("volume_type").isNotNull() & (F.col("volume_type") != "shares")),
    ]
    return with_passed(_unpivot_counts(ledger, labels, counts, ["check"]))


def bars_source_checks(price_table: DataFrame) -> DataFrame:
    """The four declared checks of the stored price table, one row each: check, failures, passed."""
    nulls = _unpivot_counts(
        price_table,
        [("not_null_unique_row_id",), ("not_null_ticker",), ("not_null_date",)],
        [F.count_if(F.col(c).isNull()) for c in ["unique_row_id", "ticker", "date"]],
        ["check"],
    )
    repeated = repeated_row_ids(price_table).select(F.lit("unique_unique_row_id").alias("check"), "failures")
    return with_passed(nulls.unionByName(repeated))


@dataclass
class CheckSpec:
    """One declared check of one relation."""

    relation: str
    kind: str  # not_null, unique, accepted_values, relationship, expression
    column: str
    values: list[str] = field(default_factory=list)
    parent: str | None = None
    parent_field: str | None = None
    expression: str | None = None

    @property
    def name(self) -> str:
        if self.kind == "accepted_values":
            return f"accepted_values_{self.relation}_{self.column}"
        if self.kind == "relationship":
            return f"relationships_{self.relation}_{self.column}__{self.parent}_{self.parent_field or self.column}"
        if self.kind == "expression":
            return f"expression_is_true_{self.relation}_{self.expression}"
        return f"{self.kind}_{self.relation}_{self.column}"


def run_checks(relations: dict[str, DataFrame], specs: list[CheckSpec]) -> DataFrame:
    """Run declared checks; one row per check: relation, check, kind, column, failures, passed.

    Not-null, accepted-value and expression checks of a relation are folded
    into one aggregate over that relation, and all relationships into one over
    their relations; uniqueness adds one aggregate each.
    """
    parts: list[DataFrame] = []
    by_relation: dict[str, list[CheckSpec]] = {}
    for spec in specs:
        by_relation.setdefault(spec.relation, []).append(spec)
    for relation, rel_specs in by_relation.items():
        df = relations[relation]
        scalar_specs = [s for s in rel_specs if s.kind in ("not_null", "accepted_values", "expression")]
        if scalar_specs:
            counts = []
            for s in scalar_specs:
                c = F.col(s.column)
                if s.kind == "not_null":
                    counts.append(F.count_if(c.isNull()))
                elif s.kind == "accepted_values":
                    counts.append(F.count_if(c.isNotNull() & ~c.isin(s.values)))
                else:
                    counts.append(F.count_if(F.coalesce(~F.expr(s.expression), F.lit(False))))
            labels = [(s.relation, s.name, s.kind, s.column) for s in scalar_specs]
            parts.append(_unpivot_counts(df, labels, counts, ["relation", "check", "kind", "column"]))
        for s in rel_specs:
            if s.kind == "unique":
                failures = repeated_row_ids(df) if s.column == "unique_row_id" else check_unique(df, s.column).agg(
                    F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("failures")
                )
                parts.append(failures.select(
                    *[F.lit(v).alias(n) for n, v in (("relation", s.relation), ("check", s.name), ("kind", s.kind), ("column", s.column))],
                    "failures"))
    links = {(s.relation, s.column, s.parent): s for s in specs if s.kind == "relationship"}
    if links:
        names = F.create_map(*[F.lit(v) for (child, column, parent), s in links.items() for v in (f"{child}.{column}.{parent}", s.name)])
        found = check_relationships(relations, [(*link, s.parent_field or s.column) for link, s in links.items()])
        parts.append(found.select(
            F.col("child").alias("relation"), names[F.concat_ws(".", "child", "column", "parent")].alias("check"),
            F.lit("relationship").alias("kind"), "column", "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_passed(out)


def _not_null(relation: str, columns: list[str]) -> list[CheckSpec]:
    return [CheckSpec(relation, "not_null", c) for c in columns]


def _rel(relation: str, column: str, parent: str, parent_field: str | None = None) -> CheckSpec:
    return CheckSpec(relation, "relationship", column, parent=parent, parent_field=parent_field)


_STATS = ["ticker", "mean_daily_return", "std_daily_return", "annualized_return", "annualized_volatility"]

# The 80 declared checks, by relation.
DECLARED_CHECKS: list[CheckSpec] = (
    _not_null("ledger", ["ticker", "type", "timestamp", "volume"])
    + [
        CheckSpec("ledger", "expression", "volume", expression="volume >= 0"),
        CheckSpec("ledger", "accepted_values", "type", values=["buy", "sell"]),
        CheckSpec("ledger", "accepted_values", "volume_type", values=["shares"]),
    ]
    + _not_null("bars", ["unique_row_id", "ticker", "date"])
    + [CheckSpec("bars", "unique", "unique_row_id")]
    + _not_null("trades", ["ticker", "date", "volume"])
    + [_rel("trades", "ticker", "ledger")]
    + _not_null("prices", ["ticker", "date"])
    + [_rel("prices", "ticker", "bars"), _rel("prices", "date", "bars")]
    + [CheckSpec("prices", "expression", "close", expression="close >= 0")]
    + _not_null("returns", ["ticker", "date", "close"])
    + [_rel("returns", "ticker", "prices"), _rel("returns", "date", "prices")]
    + [CheckSpec("returns", "expression", "close", expression="close >= 0")]
    + _not_null("holdings", ["date", "ticker", "close", "return", "position", "cash_flow", "market_value", "cost"])
    + [_rel("holdings", "date", "prices"), _rel("holdings", "ticker", "prices"), _rel("holdings", "ticker", "trades")]
    + [CheckSpec("holdings", "expression", "close", expression="close >= 0")]
    + _not_null("gains", ["date", "ticker", "close", "return", "net_value", "position"])
    + [_rel("gains", "date", "holdings"), _rel("gains", "ticker", "holdings")]
    + [CheckSpec("gains", "expression", "close", expression="close >= 0")]
    + _not_null("current", ["ticker", "position", "individual_gain", "market_value", "cost", "current_gain"])
    + [_rel("current", "ticker", "holdings")]
    + _not_null("performance", ["date", "total_cost", "total_value", "net_value", "portfolio_return", "cumulative_return"])
    + [_rel("performance", "date", "holdings")]
    + _not_null("ticker_stats", _STATS)
    + [_rel("ticker_stats", "ticker", "returns")]
    + _not_null("portfolio_stats", _STATS)
    + [CheckSpec("portfolio_stats", "accepted_values", "ticker", values=["historical portfolio"])]
    + _not_null("held_stats", _STATS)
    + [_rel("held_stats", "ticker", "ticker_stats"), _rel("held_stats", "ticker", "trades")]
)

# Checks on the two sources; they run before anything is published from them.
SOURCE_RELATIONS = {"ledger", "bars"}
