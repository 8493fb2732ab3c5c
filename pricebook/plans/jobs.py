"""End-to-end jobs over a warehouse folder.

Layout of a warehouse root:

- ``prices/``            month-partitioned price table (see ``sources.price_table``)
- ``ledger/``            the delivered ledger, as text
- ``tracked_tickers/``   stored ticker lists (``all``, regions, ``portfolio``)
- ``instruments/``       instrument dimension
- ``marts/<name>/``      published result tables
- ``reports/<run>/``     check results and run reports

Jobs never read the clock for data decisions: the as-of day is the UTC date
of the latest landing they are given.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import audit as U
from pricebook.operators import bars as B
from pricebook.operators import portfolio as P
from pricebook.operators import quality as Q
from pricebook.operators import risk as R
from pricebook.operators import universe as V
from pricebook.plans import analytics as A
from pricebook.plans import checks as C
from pricebook.plans import landings as N
from pricebook.plans import loads as LD
from pricebook.plans import universe as UV
from pricebook.schemas import TRADE_LEDGER
from pricebook.session import fresh_folder, remove_own_folder
from pricebook.sources import pages as G
from pricebook.sources import price_table as PT
from pricebook.sources import tables as T
from pricebook.sources.ledger import read_ledger

REPORT_SCHEMA = "step string, relation string, status string, rows long, detail string"

# Result tables and the sources each depends on.
MART_SOURCES = {
    "ticker_stats": {"bars"},
    "gains": {"bars", "ledger"},
    "current": {"bars", "ledger"},
    "performance": {"bars", "ledger"},
    "portfolio_stats": {"bars", "ledger"},
    "held_stats": {"bars", "ledger"},
}


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path, compression=T.COMPRESSION)
    return df.sparkSession.read.parquet(path)


# Publishing --------------------------------------------------------------------

def stored_ledger(spark: SparkSession, root: str, name: str = "ledger") -> DataFrame:
    """The typed ledger of a warehouse."""
    return read_ledger(T.read_replaced(spark, f"{root}/{name}", TRADE_LEDGER))


def source_checks(spark: SparkSession, root: str, ledger_name: str = "ledger") -> DataFrame:
    """The eleven source checks of the stored ledger and price table: source, check, failures, passed."""
    ledger = stored_ledger(spark, root, ledger_name)
    prices = PT.published(PT.read_price_table(spark, f"{root}/prices"))
    return Q.ledger_source_checks(ledger).select(F.lit("ledger").alias("source"), "*").unionByName(
        Q.bars_source_checks(prices).select(F.lit("bars").alias("source"), "*")
    )


def publish_marts_job(spark: SparkSession, root: str, skip_on_failed_checks: bool = True,
                      ledger_name: str = "ledger") -> DataFrame:
    """Rebuild the staging views and the six result tables from the stored prices and ledger.

    Source checks run first; a result whose source failed a check is skipped
    (reported, not built), unless ``skip_on_failed_checks`` is False. The
    holdings and ticker statistics are written once and read back by the
    tables built from them. Returns the run report.
    """
    run = uuid.uuid4().hex[:12]
    checks = _write(source_checks(spark, root, ledger_name), f"{root}/reports/{run}/source_checks")
    failed = {r.source for r in checks.where(~F.col("passed")).select("source").distinct().collect()}
    blocked = failed if skip_on_failed_checks else set()

    trades = P.normalize_trades(stored_ledger(spark, root, ledger_name))
    prices = B.clean_prices(PT.published(PT.read_price_table(spark, f"{root}/prices")))
    returns = B.daily_returns(prices)
    for name, df in (("prices", prices), ("trades", trades), ("returns", returns)):
        df.createOrReplaceTempView(name)

    rows: list[tuple] = [("checks", "source_checks", "failed" if failed else "passed", checks.count(),
                          ",".join(sorted(failed)) or None)]
    built: dict[str, DataFrame] = {}
    marts = f"{root}/marts"
    if "bars" not in blocked:
        built["ticker_stats"] = _write(R.ticker_stats(returns), f"{marts}/ticker_stats")
    if not blocked:
        holdings = _write(P.holdings_from_prices(B.held_prices(prices, trades), trades), f"{marts}/holdings")
        holdings.createOrReplaceTempView("holdings")
        built["gains"] = _write(P.component_gains(holdings), f"{marts}/gains")
        built["current"] = _write(P.current_holdings(holdings), f"{marts}/current")
        performance = _write(
            P.portfolio_performance(P.portfolio_returns(P.portfolio_totals(holdings))), f"{marts}/performance"
        )
        built["performance"] = performance
        built["portfolio_stats"] = _write(R.portfolio_stats(performance), f"{marts}/portfolio_stats")
        built["held_stats"] = _write(R.held_stats(built["ticker_stats"], trades), f"{marts}/held_stats")
    for name, sources in MART_SOURCES.items():
        if name in built:
            rows.append(("publish", name, "built", built[name].count(), f"{marts}/{name}"))
        else:
            rows.append(("publish", name, "skipped", None, "failed checks: " + ",".join(sorted(sources & failed))))
    return _report(spark, rows)


def publish_accepted_job(spark: SparkSession, root: str) -> DataFrame:
    """Set unusable ledger rows aside and publish all result tables from the others.

    ``accepted_ledger`` and ``ledger_rejects`` (with each row's problems) are written beside the stored ledger,
    which stays as delivered. The accepted rows go through the same source checks. Returns the run report.
    """
    delivered = T.read_replaced(spark, f"{root}/ledger", TRADE_LEDGER)
    prices = B.clean_prices(PT.published(PT.read_price_table(spark, f"{root}/prices")))
    judged = U.ledger_problems(delivered, prices)
    accepted = T.replace_table(judged.where(F.size("problems") == 0).drop("problems"), f"{root}/accepted_ledger")
    rejects = T.replace_table(judged.where(F.size("problems") > 0), f"{root}/ledger_rejects")
    rows = [("ledger", "accepted_ledger", "accepted", accepted.count(), None),
            ("ledger", "ledger_rejects", "set aside", rejects.count(), None)]
    return _report(spark, rows).unionByName(publish_marts_job(spark, root, ledger_name="accepted_ledger"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """All 80 declared checks over the stored sources and the relations derived from them."""
    prices = PT.published(PT.read_price_table(spark, f"{root}/prices"))
    return Q.run_checks(C.derived_relations(stored_ledger(spark, root), prices), Q.DECLARED_CHECKS)


# Loads ---------------------------------------------------------------------------

def resolve_universe_job(spark: SparkSession, root: str, catalog: DataFrame, pages: DataFrame, hits: DataFrame) -> DataFrame:
    """Resolve every region's constituents, merge the instruments, and reset the tracked lists to them; returns the run report."""
    regions = V.read_index_catalog(catalog).select("region").distinct()
    pages = V.latest_fetch(pages.join(regions, "region", "left_semi"))
    parsed = G.parse_pages(pages)
    listings = V.listings_from_cells(G.extract_constituents(parsed)).join(pages.select("page_id", "url"), "page_id")
    candidates = V.align_candidates(hits)
    best = V.best_candidate(listings, V.match_candidates(listings, candidates, V.latest_searches(hits)))
    resolved = _write(V.build_instruments(best), f"{root}/reports/{uuid.uuid4().hex[:12]}/resolved")

    merged = UV.insert_new_instruments_job(spark, f"{root}/instruments", resolved)

    tracked = LD.read_tracked(spark, f"{root}/tracked_tickers")
    stamp = F.current_timestamp()
    region_lists = resolved.select(F.col("region").alias("list_name"), "ticker").distinct()
    universe = V.extend_universe(spark.createDataFrame([], "ticker string"), resolved)
    reset = (
        tracked.where(F.col("list_name") == LD.PORTFOLIO_LIST)
        .unionByName(region_lists.withColumn("added_at", stamp))
        .unionByName(universe.select(F.lit(LD.ALL_LIST).alias("list_name"), "ticker").withColumn("added_at", stamp))
    )
    T.replace_table(reset, f"{root}/tracked_tickers")

    problems = G.page_problems(parsed).count()
    return _report(
        spark,
        [
            ("backfill", "instruments", "merged", merged.count(), None),
            ("backfill", "universe", "reset", universe.count(), None),
            ("backfill", "pages", "problems" if problems else "parsed", problems, None),
        ],
    )


def load_prices_job(spark: SparkSession, root: str, feed: DataFrame, step: str) -> DataFrame:
    """Apply every landing not recorded yet for the tracked universe; returns the run report."""
    tracked = LD.universe(LD.read_tracked(spark, f"{root}/tracked_tickers"))
    landings = N.apply_new_landings_job(spark, root, feed, tracked)
    loaded = landings.select(F.coalesce(F.sum(F.col("inserted") + F.col("changed")), F.lit(0))).first()[0]
    return _report(spark, [(step, "prices", "loaded", loaded, f"{landings.count()} landings")])


def backfill_market_job(spark: SparkSession, root: str, catalog: DataFrame, pages: DataFrame, hits: DataFrame,
                        feed: DataFrame) -> DataFrame:
    """Reset the universe to every region's constituents and load their whole histories, landing by landing."""
    return resolve_universe_job(spark, root, catalog, pages, hits).unionByName(load_prices_job(spark, root, feed, "backfill"))


def publish_and_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish all result tables from the accepted ledger rows, and run all checks on the stored sources."""
    published = publish_accepted_job(spark, root)
    checks = _write(quality_job(spark, root), f"{root}/reports/quality")
    failing = checks.where(~F.col("passed")).count()
    return published.unionByName(
        _report(spark, [("checks", "quality_report", "failed" if failing else "passed", failing, None)]))


def daily_refresh_job(spark: SparkSession, root: str, delivered_ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Sync the portfolio, apply every landing since the last run for the tracked universe, publish and check."""
    synced = LD.sync_portfolio_job(spark, delivered_ledger, feed, root)
    report = _report(spark, [("sync", "new_tickers", "loaded", synced.count(), None)])
    return report.unionByName(load_prices_job(spark, root, feed, "refresh")).unionByName(publish_and_check_job(spark, root))


def first_load_job(spark: SparkSession, root: str, catalog: DataFrame, pages: DataFrame, hits: DataFrame,
                   feed: DataFrame, delivered_ledger: DataFrame, stored_instruments: DataFrame | None = None,
                   stored_lists: DataFrame | None = None) -> DataFrame:
    """First run with every option on: create storage, resolve the universe, sync the portfolio, load, publish and check.

    The portfolio joins the universe before prices are loaded, so the record of landings covers its bars too.
    """
    if stored_instruments is not None:
        stored_instruments.write.mode("overwrite").parquet(f"{root}/instruments")
    if stored_lists is not None:
        stored_lists.write.mode("overwrite").parquet(f"{root}/tracked_tickers")
    resolved = resolve_universe_job(spark, root, catalog, pages, hits)
    synced = LD.sync_portfolio_job(spark, delivered_ledger, None, root)
    report = resolved.unionByName(_report(spark, [("sync", "new_tickers", "tracked", synced.count(), None)]))
    return report.unionByName(load_prices_job(spark, root, feed, "backfill")).unionByName(publish_and_check_job(spark, root))


# Incremental publishing ------------------------------------------------------

def touched_tickers(new_landings: DataFrame, old_ledger: DataFrame | None, new_ledger: DataFrame) -> DataFrame:
    """Tickers whose per-ticker results may change: new kept bars, or trades that differ."""
    from_bars = B.keep_completed_bars(new_landings).select("ticker")
    if old_ledger is None:
        from_trades = new_ledger.select("ticker")
    else:
        changed = old_ledger.exceptAll(new_ledger).unionByName(new_ledger.exceptAll(old_ledger))
        from_trades = changed.select("ticker")
    return from_bars.unionByName(from_trades).where(F.col("ticker").isNotNull()).distinct()


def incremental_publish_job(spark: SparkSession, root: str, new_landings: DataFrame,
                            new_ledger: DataFrame | None = None) -> DataFrame:
    """Apply new landings (and a new ledger) and update the stored results for the touched tickers only.

    Returns, positions, cost and ticker statistics are per ticker, so only the
    touched tickers' rows are recomputed (over their whole history, since
    positions and cost are running sums) and swapped into the stored
    holdings and statistics. The portfolio-wide tables are then rebuilt from
    the holdings: one row per date, a small aggregate.
    """
    marts = f"{root}/marts"
    run = f"{root}/_runs/{uuid.uuid4().hex}"
    old_ledger = T.read_replaced(spark, f"{root}/ledger", TRADE_LEDGER)
    ledger_text = new_ledger if new_ledger is not None else old_ledger
    touched = _write(touched_tickers(new_landings, old_ledger, ledger_text), f"{run}/touched")

    PT.merge_into_price_table(spark, f"{root}/prices", B.landed_versions(new_landings))
    if new_ledger is not None:
        T.replace_table(new_ledger, f"{root}/ledger")

    trades = P.normalize_trades(stored_ledger(spark, root))
    stored_prices = PT.published(PT.read_price_table(spark, f"{root}/prices"))
    prices = B.clean_prices(stored_prices.join(touched, "ticker", "left_semi"))
    returns = B.daily_returns(prices)
    fresh_stats = R.ticker_stats(returns)
    fresh_holdings = P.holdings_from_prices(B.held_prices(prices, trades), trades)

    for name in MART_SOURCES | {"holdings": None}:
        T.finish_replacement(spark, f"{marts}/{name}")
    old_stats = spark.read.parquet(f"{marts}/ticker_stats")
    old_holdings = spark.read.parquet(f"{marts}/holdings")
    kept_stats = old_stats.join(touched, "ticker", "left_anti").select(*fresh_stats.columns)
    kept_holdings = old_holdings.join(touched, "ticker", "left_anti").select(*fresh_holdings.columns)
    stats = T.replace_table(kept_stats.unionByName(fresh_stats), f"{marts}/ticker_stats")
    holdings = T.replace_table(kept_holdings.unionByName(fresh_holdings), f"{marts}/holdings")

    T.replace_table(P.component_gains(holdings), f"{marts}/gains")
    T.replace_table(P.current_holdings(holdings), f"{marts}/current")
    performance = T.replace_table(
        P.portfolio_performance(P.portfolio_returns(P.portfolio_totals(holdings))), f"{marts}/performance")
    T.replace_table(R.portfolio_stats(performance), f"{marts}/portfolio_stats")
    T.replace_table(R.held_stats(stats, trades), f"{marts}/held_stats")
    recomputed = touched.count()
    remove_own_folder(spark, run)
    return _report(spark, [("incremental", "touched_tickers", "recomputed", recomputed, None)])


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/marts/{name}")


#: Published tables by the name under which their rows are reported.
PUBLISHED = {
    "component_gains": "gains",
    "current_holdings": "current",
    "portfolio_performance": "performance",
    "ticker_stats": "ticker_stats",
    "portfolio_stats": "portfolio_stats",
    "held_stats": "held_stats",
}


def published_measures(spark: SparkSession, root: str) -> DataFrame:
    """Everything published, one row per row and measure: result, ticker, date, measure and value."""
    def long_rows(result: str, mart: DataFrame) -> DataFrame:
        keys = [F.col(c) if c in mart.columns else F.lit(None).cast(kind).alias(c) for c, kind in (("ticker", "string"), ("date", "date"))]
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in mart.columns if c not in ("ticker", "date")]
        return mart.select(F.lit(result).alias("result"), *keys, F.inline(F.array(*measures)))

    return reduce(DataFrame.unionByName, [long_rows(result, read_mart(spark, root, name)) for result, name in PUBLISHED.items()])


# Dashboard ---------------------------------------------------------------------

DASHBOARD_SCHEMA = "chart string, label string, date date, measure string, value double"


def dashboard_feeds(holdings: DataFrame, risk_profile: DataFrame, shares: DataFrame,
                    performance: DataFrame) -> DataFrame:
    """The five dashboard charts as one long table: chart, label, date, measure, value."""
    value_share = shares.select(
        F.lit("portfolio_shares").alias("chart"), F.col("ticker").alias("label"), F.lit(None).cast("date").alias("date"),
        F.lit("value_share").alias("measure"), F.col("value_share").alias("value"))
    gain_share = shares.select(
        F.lit("gain_breakdown").alias("chart"), F.col("ticker").alias("label"), F.lit(None).cast("date").alias("date"),
        F.lit("gain_share").alias("measure"), F.col("gain_share").alias("value"))
    net = P.component_gains(holdings).select(
        F.lit("component_net_value").alias("chart"), F.col("ticker").alias("label"), "date",
        F.lit("net_value").alias("measure"), F.col("net_value").alias("value"))
    cumulative = performance.select(
        F.lit("cumulative_value").alias("chart"), F.lit("portfolio").alias("label"), "date",
        F.lit("cumulative_return").alias("measure"), F.col("cumulative_return").alias("value"))
    risk = risk_profile.select(
        F.lit("risk_return").alias("chart"), F.concat_ws(" / ", "tag", "ticker").alias("label"),
        F.lit(None).cast("date").alias("date"),
        F.explode(F.array(
            F.struct(F.lit("annualized_return").alias("m"), F.col("annualized_return").alias("v")),
            F.struct(F.lit("annualized_volatility").alias("m"), F.col("annualized_volatility").alias("v")),
        )).alias("p"),
    ).select("chart", "label", "date", F.col("p.m").alias("measure"), F.col("p.v").alias("value"))
    return value_share.unionByName(gain_share).unionByName(net).unionByName(cumulative).unionByName(risk)


# Queries over stored tables -------------------------------------------------

def _seed(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    root = fresh_folder(spark, purpose)
    T.trade_ledger(spark, tables_dir).write.mode("overwrite").parquet(f"{root}/ledger")
    LD.upsert_batches(spark, T.bar_feed(spark, tables_dir), f"{root}/prices")
    return root


def publish_marts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the result tables of the warehouse at ``root``, or of a new one; returns the run report."""
    return publish_marts_job(spark, root or _seed(spark, tables_dir, "publish"))


def publish_accepted(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish from the usable ledger rows only and set the others aside; returns the run report."""
    return publish_accepted_job(spark, root or _seed(spark, tables_dir, "accepted"))


def publish_accepted_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish from the usable ledger rows into a new warehouse; returns every published figure."""
    root = _seed(spark, tables_dir, "accepted")
    publish_accepted_job(spark, root)
    return published_measures(spark, root)


def quality_report_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 80 checks over a freshly stored price table and ledger."""
    return quality_job(spark, _seed(spark, tables_dir, "quality"))


def backfill_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill into a new warehouse seeded with the stored instruments and lists."""
    root = fresh_folder(spark, "backfill")
    T.instruments(spark, tables_dir).write.parquet(f"{root}/instruments")
    T.tracked_tickers(spark, tables_dir).write.parquet(f"{root}/tracked_tickers")
    return backfill_market_job(spark, root, T.index_catalog(spark, tables_dir), T.listing_pages(spark, tables_dir),
                               T.search_hits(spark, tables_dir), T.bar_feed(spark, tables_dir))


def first_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """First load of a warehouse, at ``root`` or in a new folder, from every stored table."""
    root = root or fresh_folder(spark, "first_load")
    return first_load_job(
        spark, root, T.index_catalog(spark, tables_dir), T.listing_pages(spark, tables_dir),
        T.search_hits(spark, tables_dir), T.bar_feed(spark, tables_dir), T.trade_ledger(spark, tables_dir),
        T.instruments(spark, tables_dir), T.tracked_tickers(spark, tables_dir),
    )


def daily_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """A scheduled refresh of the warehouse at ``root``.

    Without one, a new warehouse with the stored lists and all landings up to the last week is refreshed.
    """
    feed = T.bar_feed(spark, tables_dir)
    if root:
        return daily_refresh_job(spark, root, T.trade_ledger(spark, tables_dir), feed)
    root = fresh_folder(spark, "daily_refresh")
    LD.seed_state(spark, tables_dir, root)
    N.apply_new_landings_job(spark, root, N.split_by_landing(feed, 7)[0], LD.universe(T.tracked_tickers(spark, tables_dir)))
    return daily_refresh_job(spark, root, T.trade_ledger(spark, tables_dir), feed)


def incremental_publish(spark: SparkSession, tables_dir: str, recent_days: int = 7) -> DataFrame:
    """Publish everything landed before the last ``recent_days`` days, then apply the rest incrementally.

    Returns the holdings after the incremental update; they equal a full
    rebuild over the whole feed.
    """
    feed = T.bar_feed(spark, tables_dir)
    earlier, recent = N.split_by_landing(feed, recent_days)
    root = fresh_folder(spark, "incremental")
    T.trade_ledger(spark, tables_dir).write.mode("overwrite").parquet(f"{root}/ledger")
    LD.upsert_batches(spark, earlier, f"{root}/prices")
    publish_marts_job(spark, root, skip_on_failed_checks=False)
    incremental_publish_job(spark, root, recent)
    return read_mart(spark, root, "holdings")


def dashboard_feeds_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five dashboard charts computed from the stored feed and ledger."""
    holdings = T.stored(A.running_cost(spark, tables_dir), "holdings")
    performance = P.portfolio_performance(P.portfolio_returns(P.portfolio_totals(holdings)))
    shares = R.allocation_shares(P.latest_holdings(holdings))
    return dashboard_feeds(holdings, A.profile_of(spark, tables_dir, holdings), shares, performance)
