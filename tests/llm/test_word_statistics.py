"""Resampling, source divergence and repeated passages against plain-Python statements of what they compute.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from pricebook.llm import repeats, resampling, source_divergence

#: The last three columns are there to clash with names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n long, score double, rank string"
VOCABULARY = ("der Fluß", "river", "Stone", "HOUSE", "über", "walks", "l'été", "7up", "x_y", "naïve", "日本", "light", "Seven", "paper\t", "cloud\n")


def sentence(rng, words):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(i, sentence(rng, rng.choice((3, 25, 60))), rng.choice(("en", "de", None)), rng.choice("abc")) for i in range(90)]
    shared = sentence(rng, 40)
    made += [(100 + i, f"{sentence(rng, i)} {shared} {sentence(rng, 9)}", "en", "a") for i in range(12)]
    made += [(120, made[3][1], "en", "b"), (121, made[3][1], "fr", "only"), (122, None, "fr", None), (123, "", None, "empty"), (124, " \n\t", "xx", "d")]
    return made + [(130, "word " * 30_000, "en", "long"), (131, "x" * 200_000, "en", "long"), (-7, shared.upper(), "de", "a")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 0.5, "r") for r in rows], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_ranks(rows, target, longest, buckets, percent):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i: i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = {i: features(text) for i, text, *_ in rows}
    source, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    all_source, all_wanted = source.total() + buckets, wanted.total() + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in range(buckets)}
    out = {}
    for i, (_, f) in found.items():
        h, weight = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16), sum(map(gain.get, f))
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in out if found[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(order[: len(order) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_match_a_plain_version(spark, rows, longest):
    target = ["Stone house, stone HOUSE", None, "river light"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.importance_ranks(frame(spark, rows), wanted, longest=longest, buckets=97, percent=30)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_ranks(rows, target, longest, 97, 30)


def test_ranks_prefer_texts_like_the_target(spark):
    docs = [(i, " ".join(("quark", "boson", "lepton")[i % 3:] + ("sunny", "beach") if i % 2 else ("sunny", "beach", "hotel")) * 12, "en", "s") for i in range(60)]
    target = spark.createDataFrame([("quark boson lepton " * 50,)], "text string")
    drawn = resampling.importance_ranks(frame(spark, docs), target, longest=1).where("rank is not null").collect()
    assert len(drawn) == 6 and all(r.doc_id % 2 for r in drawn)


def test_rows_without_id_are_never_drawn_and_repeated_ids_are_drawn_each(spark):
    text = "one two three " * 10
    got = resampling.importance_ranks(frame(spark, [(None, text, "en", "s"), (4, text, "en", "s"), (4, text, "en", "s")]),
                                      spark.createDataFrame([], "text string"), percent=100).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in got) == [(0, 0), (4, 1), (4, 2)]


def plain_divergence(rows, least_docs, top):
    counts, in_docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]
        of = {source: {t: c[t] for t in kept} for (other, source), c in counts.items() if other == lang}

        def shares(c):
            return {t: 1 + 10**9 * (n + 1) // (sum(c.values()) + len(kept)) for t, n in c.items()}

        whole, p = shares({t: sum(c[t] for c in of.values()) for t in kept}), {s: shares(c) for s, c in of.items()}
        for source in of:
            pairs = [(sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in of if o != source]
            terms = [((p[source][t] - q) ** 2 // q, t) for t, q in whole.items() if of[source][t] and p[source][t] > q]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda v: (-v[0], v[1].encode()))[:top])):
                found = sorted(found, key=lambda v: (-v[0], v[1].encode()))
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("cells", [source_divergence.BLOCK_CELLS, 7])
def test_divergence_matches_a_plain_version(spark, rows, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    got = source_divergence.source_divergence(frame(spark, [*rows, rows[0], rows[0]]), least_docs=3, top=4).collect()
    expected = plain_divergence([*rows, rows[0], rows[0]], 3, 4)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def plain_cuts(rows, words):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows]
    first, out = {}, []
    for i, found in texts:
        for at in range(len(found) - words + 1) if i is not None else ():
            key = tuple(found[at: at + words])
            first[key] = min(i, first.get(key, i))
    for i, found in texts:
        cut = {j for at in range(len(found) - words + 1) if i is not None and first[tuple(found[at: at + words])] < i for j in range(at, at + words)}
        out.append((i or 0, " ".join(w for j, w in enumerate(found) if j not in cut), len(found), len(cut)))
    return sorted(out)


@pytest.mark.parametrize("words,part_runs", [(13, repeats.PART_RUNS), (13, 3), (4, 5), (50, 1)])
def test_repeats_match_a_plain_version(spark, rows, monkeypatch, words, part_runs):
    monkeypatch.setattr(repeats, "PART_RUNS", part_runs)
    # Beside the rows: one without id, two that share an id but not their text, and one that repeats whole.
    more = [*rows, (None, rows[95][1], "en", "s"), (95, rows[97][1], "en", "s"), rows[100], rows[100]]
    got = sorted((r.doc_id or 0, r.text, r.n_words, r.n_removed) for r in repeats.without_repeats(frame(spark, more), words).collect())
    assert got == plain_cuts(more, words)
    assert sum(r[3] > 0 for r in got) > 5 or words == 50


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, [])
    assert resampling.importance_ranks(empty, empty).count() == 0
    assert source_divergence.source_divergence(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
