"""Token ids in a binary format with random access to every token.

Documents are sorted by id, encoded, and written as segments. A segment holds
the ids as directly addressable codes: each id is cut into bytes, lowest
first, as many as it needs. Level 0 has the first byte of every id, level 1
the second byte of those that have one, and so on. Each level has a bitmap
that says which of its entries go on in the next level and, for every 512
entries, how many did so before; a token is found by one rank per level,
without decoding its neighbours.

Segment layout, little-endian:

    4s magic "DAC1", u4 tokens, u4 documents, u4 levels
    i8 x documents   document ids       u1 x documents   1: the id is null
    u4 x documents   tokens per document
    per level: u4 entries, u1 x entries, bitmap (entries / 8 bytes, rounded
    up), u4 x (entries / 512, rounded up) ones before each 512 entries

Segments are rows of a Parquet table (shard, first_token, n_tokens, segment);
shards and, within one, first_token follow the order of the document ids.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import PieceMemo, documents, scratch_path, tokenizer_file, worker_store

MAGIC, STEP = b"DAC1", 512
TOKENIZER, END_ID = "word_bpe_49k.json", 2
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SEGMENTS = "shard int, first_token long, n_tokens long, segment binary"
READ_BACK = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack_segment(ids: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> bytes:
    """One segment of the documents whose ids follow each other in ``ids``."""
    levels, rest = [], ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 255
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(rest), STEP)))[:-1]]) if len(rest) else []
        levels += [struct.pack("<I", len(rest)), (rest & 255).astype("u1").tobytes(),
                   np.packbits(more, bitorder="little").tobytes(), np.asarray(before, "<u4").tobytes()]
        rest = rest[more] >> 8
    return b"".join([struct.pack("<4sIII", MAGIC, len(ids), len(doc_ids), len(levels) // 4),
                     np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array([d is None for d in doc_ids], "u1").tobytes(),
                     np.array(lengths, "<u4").tobytes(), *levels])


class Segment:
    """Reads a packed segment."""

    def __init__(self, data: bytes):
        magic, self.n_tokens, n_docs, n_levels = struct.unpack_from("<4sIII", data)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at = 16

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, n, at)
            at += part.nbytes
            return part

        self.doc_ids = [None if null else int(d) for d, null in zip(take("<i8", n_docs), take("u1", n_docs))]
        self.lengths = take("<u4", n_docs)
        self.levels = []
        for _ in range(n_levels):
            n = int(take("<u4", 1)[0])
            self.levels.append((take("u1", n), take("u1", -(-n // 8)), take("<u4", -(-n // STEP))))

    def token(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for k, (codes, more, before) in enumerate(self.levels):
            value |= int(codes[i]) << 8 * k
            if not more[i // 8] >> i % 8 & 1:
                break
            whole = i // STEP * STEP
            i = int(before[i // STEP]) + int(np.unpackbits(more[whole // 8:i // 8 + 1], bitorder="little")[:i - whole].sum())
        return value

    def ids(self) -> np.ndarray:
        """All ids."""
        value = np.zeros(0, "<u4")
        for codes, more, _ in reversed(self.levels):
            upper, value = value, codes.astype("<u4")
            value[np.unpackbits(more, count=len(codes), bitorder="little").astype(bool)] |= upper << 8
        return value


def encoder(definition: str):
    """A function from a text to its ids as little-endian unsigned 32-bit
    bytes. The tokenizer drops white space and never joins what it separates,
    so words are encoded one by one and remembered."""
    store = worker_store("token ids")
    if store.get("definition") != definition:
        store.update(definition=definition, memo=PieceMemo(definition, lambda ids: np.array(ids, "<u4").tobytes()))
    memo = store["memo"]
    return lambda text: b"".join(map(memo.__getitem__, WORDS.findall(text or "")))


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int = END_ID, segment_tokens: int = 1 << 19) -> None:
    """Encode the texts of ``docs`` in ascending doc_id order (nulls first,
    equal ids by text), append ``end_id`` to each, and write the segments to
    ``path``. A segment ends with the document that brings it to
    ``segment_tokens``. A null text is empty; no row is left out."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = struct.pack("<I", end_id)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(shared.value), TaskContext.get().partitionId()
        parts, doc_ids, lengths, held, first = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            data = pack_segment(np.frombuffer(b"".join(parts), "<u4"), doc_ids, lengths)
            return pa.RecordBatch.from_pylist([{"shard": shard, "first_token": first, "n_tokens": held, "segment": data}],
                                              pa.schema([("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("segment", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                lengths.append(len(parts[-1]) // 4)
                held += lengths[-1]
                if held >= segment_tokens:
                    yield flush()
                    first += held
                    parts, doc_ids, lengths, held = [], [], [], 0
        if doc_ids:
            yield flush()

    tie = F.xxhash64("text")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(F.col("doc_id").asc_nulls_first(), tie)
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), tie)
     .mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The segments at ``path`` with ``start``, the number of tokens in all
    segments before. Only one total per shard is gathered for it; shards are
    as many as the tasks that wrote them."""
    store = spark.read.schema(SEGMENTS).parquet(path)
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    return store.join(F.broadcast(starts), "shard").withColumn("start", F.col("shard_start") + F.col("first_token"))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (tokens of all documents
    before it), n_tokens and the crc32 of its ids, all read from the files."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                segment = Segment(data.as_py())
                ids, ends = memoryview(segment.ids().tobytes()), np.cumsum(segment.lengths, dtype="i8")
                begins = ends - segment.lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment.doc_ids, pa.int64()), pa.array(start + begins, pa.int64()), pa.array(segment.lengths, pa.int64()),
                     pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(begins, ends)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_store(spark, path).select("start", "segment").mapInArrow(unpack, READ_BACK)


def store_and_read(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as a token store in the shared folder and read it back."""
    path = scratch_path(docs.sparkSession, "token_store")
    write_token_store(docs, path, tokenizer_file(TOKENIZER))
    return stored_documents(docs.sparkSession, path)


def document_token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the written token store."""
    return store_and_read(documents(spark, sf_dir))
