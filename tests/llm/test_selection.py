"""Deduplication, quality, language, archive and vector operators on small rows made up for the tests."""

import gzip
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricebook.llm import common, exact_dedup, language, near_dedup, neighbours, quality, warc
from pricebook.llm.common import drop_repeated_rows
from pricebook.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, node int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 1, "x", 5) for i, t in texts], DOCS)


def sentence(rng, words=60):
    return " ".join(rng.choice(("river", "stone", "green", "house", "walks", "under", "light", "seven", "paper", "cloud")) + str(rng.randrange(99)) for _ in range(words))


def test_equal_texts_keep_the_largest_id(spark):
    texts = [(1, "Same"), (2, "sAME"), (3, "É"), (4, "é"), (5, None), (6, ""), (None, "same"), (None, "alone"), (8, "x" * 200_000)]
    rows = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    result = {i: rows[i, hashlib.sha256((t or "").encode().lower()).hexdigest()] for i, t in texts if i}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in result.items()} == {
        1: (2, 3, False), 2: (2, 3, True), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True), 8: (8, 1, True)}
    assert sorted(r.kept for r in rows.values() if r.doc_id is None) == [False, True]


def test_history_removes_members_and_groups_the_rest(spark):
    old = exact_dedup.digest_history(exact_dedup.text_digests(documents(spark, [(1, "seen"), (2, "other")])))
    rows = exact_dedup.exact_duplicates(documents(spark, [(10, "Seen"), (11, "new"), (12, "NEW"), (13, "once")]), old).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in rows} == {10: (1, False), 11: (12, False), 12: (12, True), 13: (13, True)}


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_fills_every_slot_once(n):
    lanes = np.random.default_rng(n).integers(0, 1 << 63, (n, 4)).astype(np.uint64)
    levels, slots = exact_dedup.perfect_levels(lanes)
    assert sorted(slots) == list(range(n))
    if n:
        assert (exact_dedup.find_slots(lanes, levels) == slots).all()


def test_a_common_text_is_probed_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PROBE_ROWS", 10)
    rows = exact_dedup.exact_duplicates(documents(spark, [(i, "same" if i % 3 else f"t{i}") for i in range(90)])).collect()
    assert sum(r.kept for r in rows) == 31 and {r.group_size for r in rows} == {1, 60}


def brute_components(texts, width):
    sets, parent = {}, {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j: j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
        parent[i] = i

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 200])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rng, texts = random.Random(3), [(900, None), (901, ""), (902, " \t"), (903, "One two"), (904, "one  TWO"), (905, "one\xa0two")]
    for base in range(12):
        words = sentence(rng, 80).split()
        for copy in range(rng.choice((1, 2, 9))):
            own = list(words)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = "edited"
            texts.append((base * 20 + copy, " ".join(own)))
    rows = near_dedup.near_duplicates(documents(spark, texts), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_a_large_bucket_and_family_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK_ROWS", 16)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(near_dedup, "SHARED_TEXTS", 2)
    rng, texts = random.Random(8), []
    passage = sentence(rng, 60)  # shared by texts that are no copies of each other
    for base in range(3):
        words = sentence(rng, 90).split()
        for copy in range(50):  # each copy differs a little from the one before, so the first and the last are far apart
            words[rng.randrange(90)] = f"edit{base}x{copy}"
            texts.append((base * 100 + copy, " ".join(words)))
    texts += [(1000 + i, f"{passage} {sentence(rng, 25)}") for i in range(60)]
    rows = near_dedup.near_duplicates(documents(spark, texts), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts, 4)


def test_links_grow_with_the_rows_of_a_bucket():
    """Three texts that differ, and many that look like each of them."""
    width = near_dedup.SEEDS.shape[1]
    different = np.repeat(np.arange(3, dtype=np.uint8)[:, None], width, axis=1)
    marks = np.r_[different, np.repeat((np.arange(width) % 3).astype(np.uint8)[None], 100, axis=0)]
    n = len(marks)
    batch = pa.record_batch([pa.array([5] * n), pa.array([5] * n), pa.array([1] * n), pa.array(range(n)),
                             pa.array([m.tobytes() for m in marks])], ["bucket", "key", "chunks", "node", "marks"])
    links = pa.Table.from_batches(near_dedup.leaders([batch], least=0.3))
    assert links.num_rows < n
    assert {*links["a"].to_pylist(), *links["b"].to_pylist()} == set(range(n))


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 102), (101, 102), (7, 7), (5, 6)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_stages_keep_one_row_and_all_columns(spark):
    rng = random.Random(1)
    long = sentence(rng, 100)
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, "A b"), (3, long), (4, long + " end"), (None, "a b"), (5, None)])
    kept = exact_dedup.drop_exact_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 4, 5]
    assert sorted((r.doc_id or 0) for r in near_dedup.drop_near_duplicates(spark, docs, "").collect()) == [0, 1, 3, 5]
    assert drop_repeated_rows(docs)[0].count() == 6


def test_different_texts_may_share_an_id(spark):
    rng = random.Random(4)
    first, second, third = (sentence(rng, 100) for _ in range(3))
    docs = documents(spark, [(1, first), (1, second), (1, second), (2, first), (2, third)])
    for stage in (exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates):
        assert sorted(r.text for r in stage(spark, docs, "").collect()) == sorted((first, second, third))
    assert drop_repeated_rows(docs)[0].count() == 4


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.quality_scores(none, labels).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, lambda rows: rows.vec_id % 2 == 0).count() == 0


def test_quality_is_learned_from_pairs(spark):
    rng = random.Random(2)
    texts = [(i, sentence(rng) if i % 3 else rng.choice((sentence(rng).upper() + "!!", "buy " * 60))) for i in range(600)]
    docs = documents(spark, [*texts, (1000, None), (1001, ""), (None, "plain text")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i, _ in texts] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    rows = quality.quality_scores(docs, labels).collect()
    assert len(rows) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    for r in rows:
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    assert {r.score for r in quality.quality_scores(docs, labels.where("quality = 1")).collect()} == {0.5}


def test_selecting_by_quality_shuffles_no_texts(spark, monkeypatch, scratch):
    rng, plans = random.Random(6), {}
    docs = documents(spark, [(i, sentence(rng) if i % 3 else sentence(rng).upper() + "!!") for i in range(300)])
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    def recorded(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return common.stored(df, purpose)

    monkeypatch.setattr(quality, "stored", recorded)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the labels were a large table
    try:
        kept = {r.doc_id for r in quality.drop_low_quality(spark, docs, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == {i for i in range(300) if i % 3}
    assert "SortMergeJoin" not in plans["labelled-signs"] and "hashpartitioning" not in plans["labelled-signs"]


def test_language_evidence_is_combined(spark):
    english, german = "the house and the river were under the light ", "der fluss und das haus waren unter dem licht "
    names, pairs = language.learn_languages(spark.createDataFrame(
        [(1, english, "en"), (2, german, "de"), (3, None, "de"), (4, "x", None)], "doc_id long, text string, lang string"))
    assert names == ["de", "en"]
    rows = [(i, "en", "org", "a.org", "w.a.org", f"<p>{english}</p><script>der das und</script>") for i in range(60)]
    rows += [(100 + i, "de", "de", "b.de", "w.b.de", german) for i in range(60)]
    rows += [(200, "en", "org", "a.org", "w.a.org", german * 3), (201, None, "de", "b.de", "w.b.de", "123"), (202, None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "id long, declared string, suffix string, domain string, host string, html string")
    pages = pages.withColumn("evidence", language.text_evidence(names, pairs, markup=True)(F.col("html")))
    found = {r.id: r for r in language.fuse(pages.cache(), names).collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == "en" and found[100 + i].language == "de" for i in range(60))
    assert found[200].language == "de"  # the text outweighs a wrong declaration
    assert found[201].language == "de"  # without text, address and host decide
    assert found[202].language in names


def test_rare_languages_are_known_and_kept(spark, monkeypatch, scratch):
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 5)
    english = [(i, f"the house and the river were under the light {i}", "en", "s") for i in range(300)]
    finnish = [(1000 + i, f"{word} taloa ja joki olivat valon alla", "fi", "s") for i, word in enumerate(("kaksi", "kolme", "neljä"))]
    known = spark.createDataFrame(english + finnish, "doc_id long, text string, lang string, source string")
    known.write.parquet(f"{scratch}/documents.parquet")
    assert language.learn_languages(known)[0] == ["en", "fi"]
    new = [(2000, "der fluss und das haus waren unter dem licht", "de", "s"), (2001, finnish[0][1], "en", "s")]
    kept = language.drop_wrong_language(spark, known.unionByName(spark.createDataFrame(new, known.schema)), scratch)
    assert {r.doc_id for r in kept.collect()} == {*range(300), 1000, 1001, 1002, 2000}


def test_audit_finds_damaged_and_missing_records(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"<p>{i}</p>" * 9) for i in range(40)] + [(None, None, None)],
                                  "page_id long, url string, html string").coalesce(1)
    records = warc.warc_records(pages)
    packed = [r.content for r in records.collect()]
    warc.write_archive(records, f"{scratch}/a")
    damaged = F.when(F.expr("content = first"), F.expr("concat(content, X'00')")).otherwise(F.col("content"))
    changed = records.withColumn("first", F.lit(bytes(packed[17]))).select("file", damaged.alias("content"))
    warc.write_archive(changed.where(F.col("content") != F.lit(bytes(packed[40]))), f"{scratch}/b")
    rows = {r.position: r for r in warc.audit_replicas(spark, f"{scratch}/a", f"{scratch}/b").collect()}
    assert set(rows) == {17, 40} and rows[40].second_sha256 is None
    file = bytes(warc.read_archive(spark, f"{scratch}/a").first().content)
    record = file[rows[17].start: rows[17].end]
    assert record == bytes(packed[17]) and hashlib.sha256(record).hexdigest() == rows[17].first_sha256
    text = gzip.decompress(file).decode()  # empty members between records do not disturb readers
    assert text.count("WARC/1.1\r\n") == 41 and "WARC-Target-URI: http://h/17\r\n" in text
    assert warc.audit_replicas(spark, f"{scratch}/a", f"{scratch}/a").count() == 0


def test_audit_matches_intact_records_after_damage(spark, scratch):
    records = [gzip.compress(f"record {i} made up for the test".encode(), mtime=0) for i in range(900)]
    mark = warc.EMPTY_MEMBER
    changed = records[:300] + [b"added"] + records[300:500] + records[501:]  # record 500 is lost
    second = mark.join(changed).replace(records[100] + mark, records[100] + mark[:9] + b"\0" + mark[10:])  # joins 100 and 101
    moved = [*records[:10], *records[11:600], records[10], *records[600:]]
    for name, contents in (("a", [mark.join(records)] * 2), ("b", [second, mark.join(moved)])):
        files = [(i, bytearray(c)) for i, c in enumerate(contents)]
        warc.write_archive(spark.createDataFrame(files, "file long, content binary"), f"{scratch}/{name}")
    rows = warc.audit_replicas(spark, f"{scratch}/a", f"{scratch}/b").collect()
    found = sorted((r.file, r.position, r.first_sha256 is None, r.second_sha256 is None) for r in rows)
    assert found == [(0, 100, False, False), (0, 101, False, True), (0, 299, True, False), (0, 500, False, True),
                     (1, 10, False, True), (1, 599, True, False)]


def test_few_vectors_are_all_neighbours(spark):
    points = np.random.default_rng(6).normal(size=(25, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    for n in (12, 25):
        found = neighbours.nearest_neighbours(vectors.where(F.col("vec_id") < n), lambda rows: rows.vec_id < 5)
        assert found.count() == 5 * min(20, n - 1)


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(900, 16))
    points[500:560] = points[500]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (None, [1.0] * 16)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit("x"))
    found = {}
    for r in neighbours.nearest_neighbours(vectors, lambda v: v.vec_id % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for query, got in found.items():
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:20]
        assert sorted(got) == list(range(1, 21)) and all(scores[i] == s for i, s in got.values())
        assert [(-s, i) for i, s in (got[k] for k in sorted(got))] == sorted((-s, i) for i, s in got.values())
        hits += len(set(best.tolist()) & {i for i, _ in got.values()})
    assert hits >= 0.9 * 20 * len(found)


def test_stages_return_clashing_columns_unchanged(spark):
    rows = [(1, "same text", "a", 7, "x"), (1, "same text", "a", 7, "x"), (2, "Same text", "b", 8, "y"), (3, "other", "c", 9, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string, row_key long, `row` string")
    found = exact_dedup.drop_exact_duplicates(spark, docs, "")
    assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == rows[2:]
    assert sorted(map(tuple, near_dedup.drop_near_duplicates(spark, docs, "").collect())) == [rows[0], rows[3]]


@pytest.mark.parametrize("score", [quality.junk_signs, language.text_evidence(["en"], np.zeros((1, 1 << 16), np.float32), markup=False)])
def test_scoring_texts_frees_what_a_worker_kept_for_another_stage(score, monkeypatch):
    returned = []
    monkeypatch.setattr(common, "return_free_memory", lambda: returned.append(True))
    monkeypatch.setitem(common._kept, -1, {"tokenizer": "vocabulary and known words"})
    assert len(score.func(pa.array(["A short text.", None]))) == 2
    assert -1 not in common._kept and returned == [True]
    score.func(pa.array(["Nothing is left to free."]))
    assert returned == [True]
