"""Binary token files: concatenated ids with Elias-Fano coded document boundaries.

A file holds one segment, little-endian throughout:

    ids        n_ids unsigned integers of ``width`` bytes, documents one after the other
    ends       Elias-Fano sequence: the end offset of each document
    doc_ids    Elias-Fano sequence: each doc_id less the first
    footer     FOOTER: sizes, order among the files, first doc_id, documents without doc_id
    MAGIC

An Elias-Fano sequence of n rising values below u takes about 2 + log2(u / n) bits a value. Its select
directory, one 32-bit position per SAMPLE values, finds a value by reading a few bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.common import free_other_stages, sized, stored, table, text_slices
from pricebook.llm.tokens import id_type, tokenizer_file, word_encoder
from pricebook.session import fresh_folder

MAGIC = "EFTOKEN1"
FOOTER = struct.Struct("<qqqqqqqqq")
SAMPLE = 256
SEGMENT_BYTES = 16 << 20


class EliasFano:
    """A sequence of non-falling, non-negative integers, read from its coded bytes."""

    HEAD = struct.Struct("<qqqq")

    def __init__(self, data: bytes):
        self.n, self.low_bits, low_bytes, high_bytes = self.HEAD.unpack_from(data)
        at = self.HEAD.size
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes)
        self.samples = np.frombuffer(data, "<u4", -(-self.n // SAMPLE), at + low_bytes + high_bytes)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        marks = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        marks[ones] = 1
        high = np.packbits(marks, bitorder="little")
        return (cls.HEAD.pack(n, low_bits, len(low), len(high)) + low.tobytes() + high.tobytes()
                + ones[::SAMPLE].astype("<u4").tobytes())

    def lows(self, start: int, end: int) -> np.ndarray:
        first = start * self.low_bits
        bits = np.unpackbits(self.low[first // 8: -(-end * self.low_bits // 8)], bitorder="little")
        bits = bits[first % 8:][: (end - start) * self.low_bits].reshape(end - start, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """The value at ``i``: jump to the sampled mark before it and count on from there."""
        position, ahead = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, skip = divmod(position, 8)
        while True:
            marks = np.flatnonzero(np.unpackbits(self.high[byte: byte + 64], bitorder="little")[skip:])
            if len(marks) > ahead:
                return ((byte * 8 + skip + int(marks[ahead]) - i) << self.low_bits) + int(self.lows(i, i + 1)[0])
            ahead, byte, skip = ahead - len(marks), byte + 64, 0

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return ((ones - np.arange(self.n)) << self.low_bits) + self.lows(0, self.n)


class Segment:
    """One file's content."""

    def __init__(self, data: bytes | pa.Buffer):
        if bytes(data[-len(MAGIC):]) != MAGIC.encode():
            raise ValueError("not a token file, or cut short")
        at = len(data) - len(MAGIC) - FOOTER.size
        width, self.part, self.sequence, n_ids, self.unnamed, self.first_id, ends, doc_ids, self.n_docs = FOOTER.unpack_from(data, at)
        self.ids = np.frombuffer(data, f"<u{width}", n_ids)
        self.ends = EliasFano(data[at - doc_ids - ends: at - doc_ids])
        self.named = EliasFano(data[at - doc_ids: at])

    @staticmethod
    def encode(doc_ids: list[int | None], documents: list[bytes], width: int, part: int, sequence: int) -> bytes:
        unnamed = sum(i is None for i in doc_ids)
        named = np.array(doc_ids[unnamed:], np.int64)
        first = int(named[0]) if len(named) else 0
        ends = EliasFano.encode(np.cumsum([len(d) // width for d in documents]))
        coded_ids = EliasFano.encode(named - first)
        ids = b"".join(documents)
        return b"".join((ids, ends, coded_ids, FOOTER.pack(
            width, part, sequence, len(ids) // width, unnamed, first, len(ends), len(coded_ids), len(documents))))

    def doc_ids(self) -> list[int | None]:
        return [None] * self.unnamed + (self.named.values() + self.first_id).tolist()

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document, found by select alone."""
        return self.ids[self.ends[i - 1] if i else 0: self.ends[i]]


def encode_segments(batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int,
                    dtype: str) -> Iterator[pa.RecordBatch]:
    encoder, end = word_encoder(tokenizer_json, dtype), np.array(end_id, dtype).tobytes()
    part, sequence = TaskContext.get().partitionId(), 0
    doc_ids, documents, size = [], [], 0

    def segment() -> pa.RecordBatch:
        data = Segment.encode(doc_ids, documents, len(end), part, sequence)
        return pa.record_batch([pa.array([data], pa.binary())], ["segment"])

    for rows in text_slices(batches):
        doc_ids += rows["doc_id"].to_pylist()
        documents += (new := [ids + end for ids in encoder.encode(rows["text"].to_pylist())])
        size += sum(map(len, new))
        if size >= SEGMENT_BYTES:
            yield segment()
            doc_ids, documents, size, sequence = [], [], 0, sequence + 1
    if documents:
        yield segment()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text, add ``end_id`` to each, and write the documents in ascending doc_id order.

    Ids take two bytes if the vocabulary allows it. Null texts count as empty; documents without doc_id come first.
    """
    encode = partial(encode_segments, tokenizer_json=tokenizer_json, end_id=end_id, dtype=id_type(tokenizer_json, end_id))
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    segments = ordered.sortWithinPartitions("doc_id").mapInArrow(encode, "segment binary")
    # The text writer writes a value's bytes as they are, then the record end: a file is a segment and MAGIC.
    segments.select(F.col("segment").cast("string")).write.option("lineSep", MAGIC).option("maxRecordsPerFile", 1).text(path)


def read_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and number of ids of each file, from its last bytes."""
    free_other_stages()
    for batch in batches:
        footers = [FOOTER.unpack_from(tail) for tail in batch["tail"].to_pylist()]
        part, sequence, n_ids = ([f[i] for f in footers] for i in (1, 2, 3))
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (part, sequence, n_ids)], ["part", "sequence", "n_ids"])


def read_documents(batches: Iterable[pa.RecordBatch], checksums: bool) -> Iterator[pa.RecordBatch]:
    free_other_stages()
    for batch in batches:
        for content in batch["content"]:
            s = Segment(content.as_buffer())
            ends, doc_ids = s.ends.values(), s.doc_ids()
            starts = np.concatenate([[0], ends[:-1]])
            for a in range(0, s.n_docs, 1000):
                b = min(a + 1000, s.n_docs)
                ids = [s.ids[x:y].astype("<u4").tobytes() for x, y in zip(starts[a:b], ends[a:b])]
                yield pa.record_batch(
                    [pa.array(doc_ids[a:b], pa.int64()), pa.array(starts[a:b]), pa.array(ends[a:b] - starts[a:b]),
                     pa.array(map(crc32, ids), pa.int64()) if checksums else pa.array(ids, pa.binary()),
                     pa.array([s.part] * (b - a)), pa.array([s.sequence] * (b - a))],
                    ["doc_id", "local_start", "n_tokens", "ids_crc32" if checksums else "ids", "part", "sequence"])


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (32-bit little-endian) of every document.

    With ``checksums`` the CRC-32 of the ids, ids_crc32, takes their place.
    """
    files = spark.read.format("binaryFile").load(path)
    size = FOOTER.size + len(MAGIC)
    totals = stored(files.select(F.substring("content", -size, size).alias("tail")).mapInArrow(
        read_totals, "part long, sequence long, n_ids long"), "token-totals")  # one row a file
    before = Window.orderBy("part", "sequence").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", "sequence", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    value = "ids_crc32" if checksums else "ids"
    documents = files.select("content").mapInArrow(
        partial(read_documents, checksums=checksums),
        f"doc_id long, local_start long, n_tokens long, {value} {'long' if checksums else 'binary'}, part long, sequence long")
    return documents.join(sized(bases, 24), ["part", "sequence"]).select(
        "doc_id", (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", value)


def token_offsets(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 2,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back where each one's ids lie, with their checksum."""
    path = f"{fresh_folder(spark, 'token-files')}/files"
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file(tokenizer, tokenizer_dir), end_id)
    return read_token_files(spark, path, checksums=True)
