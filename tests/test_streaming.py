"""Streaming jobs: final tables equal the batch results, across stops, restarts and replays."""

from __future__ import annotations

import glob
import os

from pricebook.operators import audit as U
from pricebook.operators.bars import price_rows, price_table_view
from pricebook.sources import price_table as PT
from pricebook.sources import tables as T
from pricebook.streaming import bars as S


def _land_in_parts(spark, tables_dir, folder, parts):
    """Split the stored feed by landing order into several landed files."""
    feed = T.bar_feed(spark, tables_dir)
    order = feed.select("batch_id", "landed_at").distinct().orderBy("landed_at", "batch_id").collect()
    chunk = max(1, len(order) // parts)
    groups = [order[i:i + chunk] for i in range(0, len(order), chunk)]
    for i, group in enumerate(groups):
        ids = [r.batch_id for r in group]
        feed.where(feed.batch_id.isin(ids)).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return len(groups)


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _drop_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_price_stream_survives_restart_and_replay(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    n = _land_in_parts(spark, sf0001, landing, 4)
    table, checkpoint = f"{scratch}/prices", f"{scratch}/ck"
    stream = S.landed_bar_stream(spark, landing + "/*", max_files_per_trigger=1)
    S.stream_price_batches(stream, table, checkpoint).awaitTermination()
    assert n >= 2
    # Replay the last micro-batch, as after a failure before its commit.
    _drop_last_commit(checkpoint)
    S.stream_price_batches(S.landed_bar_stream(spark, landing + "/*", max_files_per_trigger=1), table,
                           checkpoint).awaitTermination()
    expected = price_table_view(price_rows(T.bar_feed(spark, sf0001)))
    _same(PT.published(PT.read_price_table(spark, table)), expected)


def test_landing_summary_stream_matches_batch_audit(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    _land_in_parts(spark, sf0001, landing, 3)
    state, checkpoint = f"{scratch}/state", f"{scratch}/ck"
    first = sorted(glob.glob(landing + "/part-*"))
    # Stop after the first landed part, then resume with the rest.
    stream = S.landed_bar_stream(spark, first[0], max_files_per_trigger=1)
    S.stream_landing_summary(stream, state, f"{scratch}/ck0").awaitTermination()
    S.stream_landing_summary(S.landed_bar_stream(spark, landing + "/*", max_files_per_trigger=1), state,
                             checkpoint).awaitTermination()
    _drop_last_commit(checkpoint)
    S.stream_landing_summary(S.landed_bar_stream(spark, landing + "/*", max_files_per_trigger=1), state,
                             checkpoint).awaitTermination()
    _same(S.read_landing_summary(spark, state), U.landing_batch_summary(T.bar_feed(spark, sf0001)))


def test_quarantine_stream_is_exactly_once(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    _land_in_parts(spark, sf0001, landing, 3)
    out, checkpoint = f"{scratch}/q", f"{scratch}/ck"
    for _ in range(2):
        S.stream_quarantine_bars(S.landed_bar_stream(spark, landing + "/*", max_files_per_trigger=1), out,
                                 checkpoint).awaitTermination()
    got = spark.read.schema(S.quarantined_schema()).parquet(out)
    _same(got, S.quarantined(T.bar_feed(spark, sf0001)))


def test_landing_summary_keeps_few_files(spark, sf0001, scratch):
    T.bar_feed(spark, sf0001).repartition(12).write.parquet(f"{scratch}/landing")
    S.stream_landing_summary(S.landed_bar_stream(spark, f"{scratch}/landing"), f"{scratch}/state", f"{scratch}/ck").awaitTermination()
    for table in ("landed/epoch=*", "first_landings"):
        parts = glob.glob(f"{scratch}/state/{table}/*=*")
        assert len(glob.glob(f"{scratch}/state/{table}/*=*/*.parquet")) <= len(parts) + 4
    _same(S.read_landing_summary(spark, f"{scratch}/state"), U.landing_batch_summary(T.bar_feed(spark, sf0001)))
