"""Count tokens per document in flat token files that have no index, by searching for the end-of-document id.

A file is a stream of little-endian ids and nothing else. It is searched block by block, all ids of a block at
once. A document may begin in one block, or file, and end in a later one: each block reports the ids after its
last end, and a running sum over the blocks of a stream carries them to the next end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricebook.llm.common import table, text_slices
from pricebook.llm.tokens import tokenizer_file, word_encoder
from pricebook.session import fresh_folder

BLOCK_IDS = 1 << 20
FILE_BYTES = 32 << 20
FILL = "ÿÿ"  # two bytes in Latin-1: the id 65535, which ends each file and belongs to no document


def flat_chunks(batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The stream of a partition's ids in pieces of FILE_BYTES, cut wherever the size is reached."""
    encoder, end, waiting = word_encoder(tokenizer_json, "<u2"), np.array(end_id, "<u2").tobytes(), bytearray()
    for rows in text_slices(batches):
        for ids in encoder.encode(rows["text"].to_pylist()):
            waiting += ids + end
        while len(waiting) >= FILE_BYTES:
            yield pa.record_batch([pa.array([bytes(waiting[:FILE_BYTES])], pa.binary())], ["ids"])
            del waiting[:FILE_BYTES]
    if waiting:
        yield pa.record_batch([pa.array([bytes(waiting)], pa.binary())], ["ids"])


def write_flat_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write all texts' ids, each text followed by ``end_id``, as flat files of 16-bit ids."""
    if Tokenizer.from_str(tokenizer_json).get_vocab_size() >= 1 << 16:
        raise ValueError("flat files hold ids below 65535")
    chunks = docs.select(F.col("text").cast("string")).mapInArrow(
        partial(flat_chunks, tokenizer_json=tokenizer_json, end_id=end_id), "ids binary")
    write_chunks(chunks, path)


def write_chunks(chunks: DataFrame, path: str) -> None:
    """One file per row of ``chunks`` (ids), in the order of each task's rows."""
    (chunks.select(F.col("ids").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", FILL)
     .option("maxRecordsPerFile", 1).text(path))


def scan_blocks(batches: Iterable[pa.RecordBatch], end_id: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    """Per block: its ends, the ids up to the first, the ids after the last, and the lengths in between."""
    names = ["path", "block", "ends", "head", "tail", "lengths"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            ids = np.frombuffer(content.as_buffer(), "<u2")[:-1]
            for block, start in enumerate(range(0, len(ids), block_ids)):
                part = ids[start: start + block_ids]
                ends = np.flatnonzero(part == end_id) + 1
                head = int(ends[0]) if len(ends) else 0
                tail = len(part) - (int(ends[-1]) if len(ends) else 0)
                values = [path, block, len(ends), head, tail, np.diff(ends)]
                yield pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names)


def count_tokens(spark: SparkSession, path: str, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document: stream, document (place in its stream, from 0) and n_tokens without the end id.

    A stream is what one task wrote. Ids after a stream's last end belong to no document.
    """
    blocks = (
        spark.read.format("binaryFile").load(path).select("path", "content")
        .mapInArrow(partial(scan_blocks, end_id=end_id, block_ids=block_ids),
                    "path string, block long, ends long, head long, tail long, lengths array<long>")
        .withColumn("stream", F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("long"))
        .withColumn("file", F.regexp_extract("path", r"-c(\d+)\.[^/]*$", 1).cast("long")))
    before = Window.partitionBy("stream").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    # Open ids so far, and those that were open at the last end: their difference is what the next end closes.
    open_ids = F.coalesce(F.sum("tail").over(before), F.lit(0))
    carried = blocks.withColumn("open", open_ids).withColumn("earlier", F.coalesce(F.sum("ends").over(before), F.lit(0)))
    closed = F.coalesce(F.max(F.when(F.col("ends") > 0, F.col("open"))).over(before), F.lit(0))
    lengths = F.concat(F.array(F.col("head") + F.col("open") - F.col("closed")), F.col("lengths"))
    documents = carried.withColumn("closed", closed).where("ends > 0").select(
        "stream", "earlier", F.posexplode(lengths).alias("place", "length"))
    return documents.select("stream", (F.col("earlier") + F.col("place")).alias("document"),
                            (F.col("length") - 1).alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json",
                          end_token: str = "<|endoftext|>", tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as flat token files and count each one's tokens from the files alone."""
    tokenizer_json = tokenizer_file(tokenizer, tokenizer_dir)
    end_id = Tokenizer.from_str(tokenizer_json).token_to_id(end_token)
    path = f"{fresh_folder(spark, 'flat-tokens')}/files"
    write_flat_files(table(spark, tables_dir, "documents"), path, tokenizer_json, end_id)
    return count_tokens(spark, path, end_id)
