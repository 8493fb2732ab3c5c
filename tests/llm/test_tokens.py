"""Tokenization operators against the tokenizer libraries, on small rows with odd texts made up for the tests."""

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricebook.llm import byte_bpe, packing, token_counts, token_files
from pricebook.llm.tokens import new_word_encoder, tokenizer_file, word_encoder

WORDS, BYTES, RANKS = "word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
TEXTS = ["", None, " ", "It's  a test.\n\n The END!", "<|endoftext|> is text", "été\tÀ\x85 b\x1c", "a" * 3000,
         "Ab cd. " * 900, "twice", "twice", "é  x 12,5", "ß İ ς Σ"]
SCHEMA = "doc_id long, text string, ids string, start int, length string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i - 20, text, "x", 1, "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)


@lru_cache
def library(name):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(name):
    return [e.ids for e in library(name).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t'.,!1aAsétÉ́\x1c\x85 ΣİĠ", max_size=25))
def test_word_cache_changes_no_ids(name, text):
    got = np.frombuffer(word_encoder(tokenizer_file(name)).encode([text])[0], "<u4").tolist()
    assert got == library(name).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="  \n\n\0\r.,)#$\"'|<>1aBst\u00e9", max_size=25))
def test_marks_and_line_ends_change_no_ids(name, text):
    got = np.frombuffer(word_encoder(tokenizer_file(name)).encode([text])[0], "<u4").tolist()
    assert got == library(name).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_a_word_is_remembered_once_whatever_mark_follows(name):
    encoder = new_word_encoder(tokenizer_file(name), "<u4")
    words = [a + b + c for a in "bdfg" for b in "aeiou" for c in "klmn"]
    encoder.encode([" ".join(word + mark for word in words) for mark in ("", ",", ".", "!", "###")])
    assert len(encoder.known) <= len(words) + 10


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=700))
def test_elias_fano_returns_every_value(gaps):
    values = np.cumsum(gaps).astype(np.int64)
    coded = token_files.EliasFano(token_files.EliasFano.encode(values))
    assert coded.values().tolist() == values.tolist()
    assert [coded[i] for i in range(len(values))] == values.tolist()


def test_token_files_hold_all_documents_in_order(spark, docs, scratch):
    twice = docs.unionByName(docs.selectExpr("cast(null as long) doc_id", "text", "ids", "start", "length").where("text = 'a b'"))
    token_files.write_token_files(twice, f"{scratch}/files", tokenizer_file(WORDS), 2)
    rows = token_files.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect()
    start = 0
    for i, (row, ids) in enumerate(zip(rows, library_ids(WORDS), strict=True)):
        ids = [*ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (7 * i - 20, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_segment_selects_one_document():
    documents = [np.arange(n, dtype="<u2").tobytes() for n in (3, 1, 600, 2)]
    segment = token_files.Segment(token_files.Segment.encode([None, -5, 9, 9], documents, 2, 0, 0) + token_files.MAGIC.encode())
    assert segment.doc_ids() == [None, -5, 9, 9]
    assert [segment.document(i).tobytes() for i in range(4)] == documents
    with pytest.raises(ValueError):
        token_files.Segment(b"cut short")


@pytest.mark.parametrize("block_ids", [1, 7, 64, 1 << 20])
def test_counts_join_documents_across_blocks_and_files(spark, docs, scratch, block_ids):
    token_counts.write_flat_files(docs.coalesce(1), f"{scratch}/flat", tokenizer_file(WORDS), 49407)
    rows = token_counts.count_tokens(spark, f"{scratch}/flat", 49407, block_ids).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(map(len, library_ids(WORDS)))
    assert sorted(r.document for r in rows) == list(range(len(TEXTS)))


def test_documents_may_run_over_file_ends(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "FILE_BYTES", 10)
    batch = pa.record_batch([pa.array(["one two three four five six seven", "", "eight", None])], ["text"])
    chunks = [c["ids"][0].as_py() for c in token_counts.flat_chunks([batch], tokenizer_file(WORDS), 49407)]
    assert len(chunks) == 3 and len(chunks[0]) == 10
    token_counts.write_chunks(spark.createDataFrame([(bytearray(c),) for c in chunks], "ids binary").coalesce(1), f"{scratch}/f")
    rows = token_counts.count_tokens(spark, f"{scratch}/f", 49407, 3).orderBy("document").collect()
    assert [r.n_tokens for r in rows] == [7, 0, 1, 0]


def test_rank_queue_encodes_as_the_library(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rank_file = tokenizer_file(RANKS)
    rows = byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [encoding.encode_ordinary(t or "") for t in TEXTS]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in TEXTS]


@lru_cache
def rank_queue():
    return byte_bpe.RankQueue(tokenizer_file(RANKS))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="abcehinorst\u00e9", max_size=100), max_size=5))
def test_merges_take_the_leftmost_of_equal_ranks(words):
    ranks, expected = rank_queue().ranks, []
    for word in map(str.encode, words):
        parts = [word[i: i + 1] for i in range(len(word))]
        while True:
            joined = [(ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            if not joined or min(joined)[0] == 1 << 30:
                break
            i = min(joined)[1]
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        expected.append([ranks[p] for p in parts])
    assert rank_queue().merge([word.encode() for word in words]) == expected


def test_pieces_are_packed_whole_and_without_gaps(docs):
    rows = packing.packed_documents(docs, keep_ids=True).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist(), r.ids_crc32))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    for i, ids in enumerate(library_ids(BYTES)):
        own = sorted(pieces[7 * i - 20])
        assert [x for p in own for x in p[2]] == [*ids, 0]
        assert all(len(p[2]) == packing.CAPACITY for p in own[1:])
        assert all(checksum(p[2]) == p[3] for p in own)
    assert len(sequences) == -(-sum(r.length for r in rows) // packing.CAPACITY)


def test_open_bins_are_merged_over_tasks(spark):
    items = spark.range(4000).selectExpr("id", "cast(1 + id % 700 as long) length").repartition(40)
    rows = packing.pack(items).groupBy("sequence_id").agg({"length": "sum"}).collect()
    total = sum(1 + i % 700 for i in range(4000))
    assert max(r[1] for r in rows) <= 2048 and sum(r[1] for r in rows) == total
    assert len(rows) <= 1.02 * total / 2048 + 1


def test_few_short_items_are_joined_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_ITEMS", 600)
    items = spark.range(0, 2000, 1, 16).selectExpr("id", "cast(if(id % 125 = 0, 600, 1600) as long) length")  # 16 short ones
    lengths = sorted(r[1] for r in packing.pack(items).groupBy("sequence_id").agg({"length": "sum"}).collect())
    assert sum(lengths) == 16 * 600 + 1984 * 1600 and lengths[0] + lengths[1] > packing.CAPACITY


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    rank_file = tokenizer_file(RANKS)
    assert byte_bpe.decode(byte_bpe.encode(none, rank_file), rank_file).count() == 0
    assert packing.packed_documents(none).count() == 0
    token_files.write_token_files(none, f"{scratch}/a", tokenizer_file(WORDS), 2)
    assert token_files.read_token_files(spark, f"{scratch}/a").count() == 0
    token_counts.write_flat_files(none, f"{scratch}/b", tokenizer_file(WORDS), 49407)
    assert token_counts.count_tokens(spark, f"{scratch}/b", 49407).count() == 0
