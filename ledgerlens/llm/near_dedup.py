"""Near-duplicate groups of documents by word shingles.

Documents are first put together by equal shingle sets, so copies cost nothing
from then on. The others meet by locality-sensitive hashing with tensored
tables: two small collections of minhash pairs are computed, and a table is
keyed by one pair of the first and one of the second, so 7 + 7 pairs serve 49
tables.

Buckets are not compared pair by pair. Each table elects a pivot per bucket, by
one of several random orders, and members are linked to pivots if their full
shingle sets are similar enough: first to the pivot they meet most often, then
to those whose group is still another one. Sets that share a bucket and are in
different groups even then are all compared: pair by pair in small buckets, and
in blocks in crowded ones, where many texts share a long passage. That last
step takes time with the square of a crowd's size, as nothing less finds every
link between texts that are all nearly similar enough.
Groups are the connected components of all links, found by joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, written

SIDE, PAIR, ORDERS = 7, 2, 8
#: Buckets of more sets are crowded; size of the parts that crowds are dealt into.
FEW, PART_SETS, PART_BYTES = 32, 1000, 16_000_000
HASHES = 2 * SIDE * PAIR
RANDOM = np.random.default_rng(20240229)
FACTORS = RANDOM.integers(1, 1 << 63, HASHES, dtype="u8") * np.uint64(2) + np.uint64(1)
SHIFTS = RANDOM.integers(0, 1 << 63, HASHES, dtype="u8")
BASE = 0x100000001B3
MIX = np.uint64(0x9E3779B97F4A7C15)
IN_WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
SKETCH = "doc_id long, row_key long, n_shingles long, node long, signature array<int>"


def word_hashes(text: str, powers: dict) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z."""
    data = np.frombuffer(text.encode().lower(), "u1")
    if len(data) >= len(powers.get("up", ())):
        n = max(1 << 16, 2 * len(data))
        powers["up"] = np.multiply.accumulate(np.full(n, BASE, "u8"))
        powers["down"] = np.multiply.accumulate(np.full(n, pow(BASE, -1, 1 << 64), "u8"))
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((data + np.uint64(1)) * powers["up"][:len(data)], dtype="u8")])
    h = (sums[ends] - sums[starts]) * powers["down"][starts]
    h = (h ^ h >> np.uint64(32)) * MIX
    return h ^ h >> np.uint64(29)


def shingle_set(text: str | None, size: int, powers: dict) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is
    one run, a text without words has none."""
    words = word_hashes(text or "", powers)
    run = min(size, len(words))
    if not run:
        return words
    h = np.full(len(words) - run + 1, run, "u8")
    for k in range(run):
        h = (h ^ words[k:k + len(h)]) * MIX
        h ^= h >> np.uint64(31)
    return np.unique(h)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minhashes of a set, in pieces so that huge sets need little memory."""
    best = np.full(HASHES, np.iinfo("u8").max, "u8")
    for at in range(0, len(shingles), 8192):
        part = shingles[at:at + 8192]
        for k in range(HASHES):
            best[k] = min(best[k], (part * FACTORS[k] + SHIFTS[k]).min())
    return (best >> np.uint64(32)).astype("u4").view("i4")


def row_key() -> Column:
    """Tells rows apart that differ in id or text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``docs``: the number of shingles, a number for their set
    (``node``, null if empty) and its signature."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers: dict = {}
        for batch in batches:
            found = []
            for text in batch.column(2):
                s = shingle_set(text.as_py(), size, powers)
                node = int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None
                found.append((len(s), node, signature(s) if len(s) else None))
            columns = zip(*found) if found else [[]] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32()))))],
                                             ["doc_id", "row_key", "n_shingles", "node", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key(), "text").mapInArrow(rows, SKETCH)


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the ``wanted`` nodes, each from the text of one row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers: dict = {}
        for batch in batches:
            sets = [shingle_set(t.as_py(), size, powers).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])

    return docs.select(row_key(), "text").join(wanted, "row_key").dropDuplicates(["row_key"]).select("node", "text").mapInArrow(rows, "node long, shingles binary")


def bucketed(sets: DataFrame, *columns: str) -> DataFrame:
    """A row for each table a set is in, with the key of its bucket there."""
    pair = lambda side, k: [F.col("signature")[(side * SIDE + k) * PAIR + i] for i in range(PAIR)]
    keys = F.array(*(F.xxhash64(F.lit(i * SIDE + j), *pair(0, i), *pair(1, j)) for i in range(SIDE) for j in range(SIDE)))
    return sets.select("node", *columns, F.explode(keys).alias("key"))


def pairs_with_pivots(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of a set and the pivot of a bucket it is in, with the
    number of tables where they meet. The pivot comes first in one of ORDERS
    random orders, each of which flips other bits of the nodes' numbers."""
    keys = bucketed(sets)
    flips = F.xxhash64(F.col("key").bitwiseAND(ORDERS - 1))
    rank = F.col("node").bitwiseXOR(flips)
    pivots = keys.groupBy("key").agg(F.min(rank).alias("first"), F.max(rank).alias("last")).where("first != last").select("key", F.col("first").bitwiseXOR(flips).alias("pivot"))
    return (keys.join(pivots, "key").where("node != pivot")
            .groupBy(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).agg(F.count("*").alias("tables")))


def open_buckets(sets: DataFrame) -> DataFrame:
    """(key, node, root, n, first) of the sets in buckets that hold several
    groups (``root``), with the bucket's size and its smallest node."""
    keys = bucketed(sets, "root")
    several = (keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("first"), F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low != high").select("key", "n", "first"))
    return keys.join(several, "key")


def pairs_across_groups(buckets: DataFrame) -> DataFrame:
    """All pairs of sets that share a bucket but no group."""
    side = lambda name: buckets.select("key", F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    return side("x").join(side("y"), "key").where("x_root < y_root").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def links_in_crowds(buckets: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the groups in crowded buckets.

    Crowded buckets that share a set make up one crowd, so every set is in one
    crowd only and meets each of the others once, not once a table. A crowd is
    dealt into parts, and each two parts are compared in full by a task of
    their own. Of the links from a set to one group, one is returned.
    """
    crowds = components(buckets.select(F.col("node").alias("a"), F.col("first").alias("b"))).withColumnRenamed("root", "crowd")
    members = written(crowds.join(roots.select("node", "root"), "node").join(sets, "node"), "crowds")
    parts = members.groupBy("crowd").agg(F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum(F.octet_length("shingles")) / PART_BYTES)).alias("parts"))
    dealt = members.join(parts, "crowd").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.select("crowd", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node", "root", "shingles")

    def compare(rows: pa.Table) -> pa.Table:
        part, node, root = (rows[c].to_numpy() for c in ("part", "node", "root"))
        found = [np.zeros((2, 0), "i8")]
        shingles = [np.frombuffer(s.as_py(), "u8") for s in rows["shingles"]]
        lengths = np.array([len(s) for s in shingles])
        numbers = np.unique(np.concatenate(shingles), return_inverse=True)[1]
        ends = np.cumsum(lengths)
        right = np.flatnonzero(part == part.max())
        left = np.flatnonzero(part == part.min())
        members = np.concatenate([numbers[ends[y] - lengths[y]:ends[y]] for y in right])
        starts = np.cumsum(lengths[right]) - lengths[right]
        mark = np.zeros(len(numbers), "u1")
        for x in left:
            other = root[right] != root[x]
            if other.any():
                own = numbers[ends[x] - lengths[x]:ends[x]]
                mark[own] = 1
                shared = np.add.reduceat(mark[members], starts, dtype="i4")
                mark[own] = 0
                like = right[other & (shared >= similarity * (lengths[x] + lengths[right] - shared) - 1e-9)]
                like = like[np.unique(root[like], return_index=True)[1]]
                found.append(np.stack([np.minimum(node[x], node[like]), np.maximum(node[x], node[like])]))
        a, b = np.concatenate(found, 1)
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("crowd", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def plausible(pairs: DataFrame, sets: DataFrame, least_shared: int) -> DataFrame:
    """The pairs with at least ``least_shared`` equal minhashes."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("signature").alias(f"{name}_signature"))
    agree = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda same: same))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(agree >= least_shared).select(*pairs.columns)


def linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets have at least the given Jaccard similarity."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def check(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, "u8"), np.frombuffer(y, "u8")
            if min(len(x), len(y)) < similarity * max(len(x), len(y)) - 1e-9:
                return False
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            return shared >= similarity * (len(x) + len(y) - shared) - 1e-9

        return pd.Series([check(x, y) for x, y in zip(left, right)], dtype=bool)

    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("a_set", "b_set")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest
    node it is connected with. In turns, every node hands its smallest
    neighbour to the larger ones and to the smaller ones, until only stars are
    left; the number of turns grows with the logarithm of the longest path."""
    edges, before = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))  # larger neighbours
        edges = edges.where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = written(edges.where("a != b").distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state


def grouped(docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """doc_id, row_key, n_shingles, root (a number for the group, null without
    shingles) and component_id of each row of ``docs``."""
    sketch = written(sketches(docs, shingle_words), "sketches")
    signatures = written(sketch.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"), F.first("signature").alias("signature")), "shingle_sets")
    met = written(pairs_with_pivots(signatures), "met_pairs")
    involved = signatures.join(met.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    involved = written(involved.select("node", "row_key", "signature"), "involved_signatures")
    sets = written(full_sets(docs, involved.select("node", "row_key"), shingle_words), "involved_sets")

    # Sets 0.8 alike share 22.4 of 28 minhashes on average, and fewer than 13 about once in 100,000 pairs.
    least_shared = int(HASHES * similarity * 0.6)
    pairs = written(plausible(met, involved, least_shared), "candidates")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "tables"))
    best = both.groupBy("a").agg(F.max(F.struct("tables", "b")).alias("best"))
    first = best.select(F.least("a", "best.b").alias("a"), F.greatest("a", "best.b").alias("b")).distinct()
    links = written(linked(first, sets, similarity), "similar_pairs")

    def with_roots(sets: DataFrame, links: DataFrame) -> DataFrame:
        return sets.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))

    roots = with_roots(involved, links)
    root = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    rest = pairs.join(root("a"), "a").join(root("b"), "b").where("a_root != b_root").select("a", "b")
    links = links.unionByName(written(linked(rest, sets, similarity), "similar_pairs"))
    roots = written(with_roots(involved, links).select("node", "root", "signature"), "roots")
    buckets = written(open_buckets(roots), "open_buckets")
    across = plausible(pairs_across_groups(buckets.where(F.col("n") <= FEW)), involved, least_shared).join(pairs, ["a", "b"], "left_anti")
    links = links.unionByName(written(linked(across, sets, similarity), "similar_pairs"))
    crowded = buckets.where(F.col("n") > FEW)
    if not crowded.isEmpty():
        links = links.unionByName(written(links_in_crowds(crowded, roots, sets, similarity), "similar_pairs"))

    members = with_roots(signatures.select("node", "least_id"), links)
    groups = members.join(members.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    found = sketch.select("doc_id", "row_key", "n_shingles", "node").join(groups.select("node", "root", "component_id"), "node", "left")
    return found.withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))).drop("node")


def group_documents(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles (distinct runs of
    ``shingle_words`` words), component_id (the smallest doc_id that links
    lead to, itself included) and kept (it is that document).

    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``similarity``. Null texts and texts without words have no
    shingles and are linked with nothing. Rows with a null id belong to groups
    but never stand for one with an id; a group of null ids only has a null
    component_id and keeps its rows. Repeated rows give repeated results;
    other columns are ignored.
    """
    return (grouped(docs, shingle_words, similarity).select("doc_id", "n_shingles", "component_id")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def one_of_each(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one that has its
    smallest id. Rows without shingles stay, equal ones once."""
    found = grouped(docs, shingle_words, similarity).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = found.groupBy(F.coalesce("root", "row_key").alias("group")).agg(F.min("row_key").alias("row_key")).select("row_key").distinct()
    return docs.select(F.struct("*").alias("row"), row_key()).join(chosen, "row_key").dropDuplicates(["row_key"]).select("row.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of words."""
    return group_documents(documents(spark, sf_dir), shingle_words=2)
