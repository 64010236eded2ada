"""Documents that contain passages of a benchmark, small changes included.

Words are hashed, and a few fixed masks pick some of the words in a window
(spaced seeds), so a window still matches when a word that the mask leaves out
was replaced. The masked hashes of the benchmark and of the documents are
joined; around every hit the two texts are laid against each other, and the
longest stretch with at least four fifths equal words decides.

The benchmark is dealt into blocks of a bounded size, and each block is joined
to all documents in their own tasks: documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents

MASKS = ("11011011", "1101000111", "111001011", "101111001")
OFFSETS = [[k for k, c in enumerate(mask) if c == "1"] for mask in MASKS]
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], "u8")
BASE = 0x100000001B3
BITS = 22
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
OVERLAPS = "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_same long"


class WordHasher:
    """Hashes of the lower-cased words (letters and digits) of a text."""

    def __init__(self):
        self.grow(1 << 16)

    def grow(self, n: int) -> None:
        self.powers = np.multiply.accumulate(np.full(n, BASE, "u8"))
        self.inverse = np.multiply.accumulate(np.full(n, pow(BASE, -1, 1 << 64), "u8"))

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").lower().encode(), "u1")
        if len(data) >= len(self.powers):
            self.grow(2 * len(data))
        edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(data * self.powers[:len(data)], dtype="u8")])
        h = (sums[ends] - sums[starts]) * self.inverse[starts]
        h = (h ^ h >> np.uint64(32)) * FACTORS[0]
        return h ^ h >> np.uint64(29)


def seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the hash of every window."""
    for mask, offsets in zip(MASKS, OFFSETS):
        n = max(0, len(words) - len(mask) + 1)
        h = np.full(n, len(offsets) * len(mask), "u8")
        for factor, at in zip(FACTORS, offsets):
            h += words[at:at + n] * factor
        yield h ^ h >> np.uint64(31)


class SeedIndex:
    """The masked hashes of some benchmark items, sorted, with their places."""

    def __init__(self, items: list[tuple[int | None, str | None]], least_words: int):
        hasher = WordHasher()
        self.least_words = least_words
        self.ids, words = [i for i, _ in items], [hasher(t) for _, t in items]
        self.ends = np.cumsum([len(w) for w in words], dtype="i8")
        self.words = np.concatenate([np.zeros(0, "u8"), *words])
        found = [(h, end - len(w) + np.arange(len(h))) for w, end in zip(words, self.ends) for h in seeds(w)]
        hashes = np.concatenate([np.zeros(0, "u8"), *(h for h, _ in found)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], np.concatenate([np.zeros(0, "i8"), *(p for _, p in found)])[order]
        self.filter = np.zeros(1 << BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - BITS)] = True

    def overlaps(self, words: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(item, word of the text, word of the item, words, equal words) of
        the best overlap with each item that has one."""
        lines = []
        for h in seeds(words):
            at = np.flatnonzero(self.filter[h >> np.uint64(64 - BITS)])
            if len(at):
                first, last = np.searchsorted(self.hashes, h[at], "left"), np.searchsorted(self.hashes, h[at], "right")
                n = last - first
                place = self.places[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
                item = np.searchsorted(self.ends, place, "right")
                lines.append(np.stack([item, place - np.repeat(at, n)], 1))
        best: dict[int, tuple[int, int, int, int, int]] = {}
        for item, shift in np.unique(np.concatenate(lines), axis=0).tolist() if lines else ():
            begin, end = int(self.ends[item - 1]) if item else 0, int(self.ends[item])
            a, b = max(begin, shift), min(end, shift + len(words))
            same = words[a - shift:b - shift] == self.words[a:b]
            score = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])  # a stretch has 4 of 5 equal if it ends no lower than it begins
            starts = np.searchsorted(-np.minimum.accumulate(score), -score)  # of the longest such stretch to each end
            to = int((np.arange(len(score)) - starts).argmax())
            start = int(starts[to])
            found = (item, a - shift + start, a - begin + start, to - start, int(same[start:to].sum()))
            if to - start >= min(self.least_words, end - begin) and found[4] > best.get(item, (0,) * 5)[4]:
                best[item] = found
        return list(best.values())


def seed_indexes(benchmark: DataFrame, least_words: int, block_bytes: int) -> Iterator[SeedIndex]:
    """The benchmark in blocks of about ``block_bytes`` of text each."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for k in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).select("item_id", "text").distinct()
        yield SeedIndex([tuple(r) for r in part.collect()], least_words)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, block_bytes: int = 8_000_000) -> DataFrame:
    """One row per document and benchmark item that overlap: doc_id, item_id,
    the first word of the overlap in either text (from 0), its length n_words
    and the number of equal words n_same.

    An overlap is a stretch of at least ``least_words`` words, or a whole
    shorter item, with at least four fifths equal words. Items shorter than
    the shortest mask (8 words) are too short to tell and match nothing. Null
    texts match nothing; repeated rows of ``docs`` each give their rows,
    repeated benchmark rows count once; other columns are ignored.
    """
    out = None
    for index in seed_indexes(benchmark, least_words, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, hasher = shared.value, WordHasher()
            for batch in batches:
                found = [(doc_id, index.ids[o[0]], *o[1:]) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)) for o in index.overlaps(hasher(text.as_py()))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 6)], [c.split()[0] for c in OVERLAPS.split(", ")])

        part = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, OVERLAPS)
        out = part if out is None else out.unionByName(part)
    return out


def clean_of(shared: Broadcast):
    """A function of a text column: whether it overlaps nothing in the index."""

    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index, hasher = shared.value, WordHasher()
        for batch in texts:
            yield pd.Series([not index.overlaps(hasher(t)) for t in batch], dtype=bool)

    return clean


def without_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, block_bytes: int = 8_000_000) -> DataFrame:
    """The rows of ``docs`` that overlap no benchmark item (see ``find_overlaps``)."""
    for index in seed_indexes(benchmark, least_words, block_bytes):
        docs = docs.where(clean_of(docs.sparkSession.sparkContext.broadcast(index))(docs["text"]))
    return docs


def read_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that leak benchmark items, with the place and size of each overlap."""
    return find_overlaps(documents(spark, sf_dir), read_benchmark(spark, sf_dir))
