"""Web archives in WARC form, and a Merkle audit that locates where two replicas of an archive differ.

An archive is a folder of gzip files, ``file=N/...``. Each record is a gzip member of its own, followed by an
empty member. Readers of gzip skip the empty ones; the audit uses them as marks, so it finds record borders
without unpacking, even next to damage.

The audit hashes records, ranges of records, and ranges of ranges. The digests themselves decide where a range
ends, so that ranges agree again soon after a record that was lost, added or joined to the next.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.common import stored, text_slices

EMPTY_MEMBER = gzip.compress(b"", mtime=0)
FAN_OUT = 16  # mean number of members of a range
LEVELS = 3
NODES = "file long, level int, position long, parent long, start long, end long, digest binary"
DIFFERENCES = "file long, replica int, position long, gap long, place long, start long, end long, digest binary"


def record_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches, "html"):
        records = []
        for page_id, url, html in zip(*(rows[c].to_pylist() for c in ("page_id", "url", "html"))):
            body = (html or "").encode()
            digest = hashlib.sha256(body).hexdigest()
            address = "".join((url or "").split())
            head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{page_id}>\r\n"
                    f"WARC-Target-URI: {address}\r\nWARC-Block-Digest: sha256:{digest}\r\n"
                    f"Content-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
            records.append(gzip.compress(head.encode() + body + b"\r\n\r\n", 3, mtime=0))
        yield pa.record_batch([pa.array(records, pa.binary())], ["content"])


def warc_records(pages: DataFrame) -> DataFrame:
    """file and content: one packed WARC record per page (page_id, url, html); nulls count as empty."""
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(record_batches, "content binary").select(F.spark_partition_id().alias("file"), "content")


def write_archive(contents: DataFrame, path: str) -> None:
    """Write packed records, or runs of them with the marks between, into one folder per ``file``."""
    rows = contents.select("file", F.col("content").cast("string"))
    # The text writer copies each value's bytes and ends it with the mark.
    (rows.write.partitionBy("file").option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """file and content of each archive file, without the mark at its end."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("file", F.expr(f"substring(content, 1, length(content) - {len(EMPTY_MEMBER)})").alias("content"))


def hash_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each archive file (level 0) and the ranges above them, each with the number of its parent."""
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            offset, nodes = 0, []
            for record in content.as_buffer().to_pybytes().split(EMPTY_MEMBER):
                nodes.append((offset, offset + len(record), hashlib.sha256(record).digest()))
                offset += len(record) + len(EMPTY_MEMBER)
            rows = []
            for level in range(LEVELS):
                ranges = [[]]
                for position, node in enumerate(nodes):
                    if ranges[-1] and ranges[-1][-1][2][0] < 256 // FAN_OUT:
                        ranges.append([])
                    ranges[-1].append(node)
                    rows.append((file, level, position, len(ranges) - 1, *node))
                nodes = [(r[0][0], r[-1][1], hashlib.sha256(b"".join(n[2] for n in r)).digest()) for r in ranges]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                  ["file", "level", "position", "parent", "start", "end", "digest"])


def unmatched(rows: pa.Table) -> pa.Table:
    """Align the two replicas' nodes in order by digest; keep those without a partner.

    Nodes between the same two matches share a ``gap`` and are counted there by ``place``.
    """
    rows = rows.sort_by([("replica", "ascending"), ("position", "ascending")])
    replicas, positions, digests = (rows[c].to_pylist() for c in ("replica", "position", "digest"))
    border = replicas.count(0)
    picked, gaps, places = [], [], []
    for kind, a, b, c, d in SequenceMatcher(None, digests[:border], digests[border:], autojunk=False).get_opcodes():
        if kind != "equal":
            sides = range(a, b), range(border + c, border + d)
            first = next(i for side in sides for i in side)
            for side in sides:
                picked += side
                gaps += [2 * positions[first] + replicas[first]] * len(side)
                places += range(len(side))
    kept = rows.take(pa.array(picked, pa.int64()))
    return pa.table({"file": kept["file"], "replica": kept["replica"], "position": kept["position"], "gap": pa.array(gaps, pa.int64()),
                     "place": pa.array(places, pa.int64()), "start": kept["start"], "end": kept["end"], "digest": kept["digest"]})


def audit_replicas(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Records in which two replicas differ: file, position, start, end, first_sha256, second_sha256.

    ``position`` and the byte offsets ``start`` and ``end`` are those in the first replica, or in the second if
    the first lacks the record. A record that one replica lacks has a null digest there. Where several records in a
    row differ, they are paired in order. Intact records match wherever they have moved to by damage before them.
    Equal archives give no rows.
    """
    replicas = [read_archive(spark, path).mapInArrow(hash_ranges, NODES).withColumn("replica", F.lit(i))
                for i, path in enumerate((first, second))]
    nodes = stored(replicas[0].unionByName(replicas[1]), "range-digests")
    differing = None
    for level in reversed(range(LEVELS)):
        rows = nodes.where(F.col("level") == level)
        if differing is None:
            rows = rows.withColumn("gap", F.lit(0))
        else:
            branches = differing.select("file", "replica", F.col("position").alias("parent"), "gap")
            rows = rows.join(branches, ["file", "replica", "parent"])
        differing = stored(rows.groupBy("file", "gap").applyInArrow(unmatched, DIFFERENCES), "differing-ranges")
    sides = [F.max(F.when(F.col("replica") == i, F.struct("digest", "position", "start", "end"))) for i in (0, 1)]
    pairs = differing.groupBy("file", "gap", "place").agg(sides[0].alias("a"), sides[1].alias("b"))
    return pairs.select(
        "file", *(F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("position", "start", "end")),
        F.lower(F.hex("a.digest")).alias("first_sha256"), F.lower(F.hex("b.digest")).alias("second_sha256"))
