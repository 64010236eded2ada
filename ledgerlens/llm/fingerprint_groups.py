"""Near-duplicate groups of documents by SimHash fingerprints.

Fingerprints that differ in a few bits are found with vantage-point trees. A
node of such a tree holds a fingerprint and a distance; what lies nearer goes
to one side, the rest to the other. By the triangle inequality only
fingerprints close to that border can have partners on the other side, so only
they are looked up there as well.

The top of each tree, built from a sample, deals the fingerprints to shards,
with those near a border sent as guests to the shards they overlap. Each shard
is then searched by a task of its own, with the same kind of tree, down to
small leaves whose fingerprints are compared one by one. There is one tree for
each quarter of the bits: two fingerprints with up to 3 different bits are equal
in one quarter, so a border drawn by the distance in that quarter never comes
between them and has no guests. Only crowds that are equal in a whole quarter
are divided by the distance in all bits.

At most 43,745 fingerprints lie within 3 bits of any one, so no crowd of texts,
however alike, makes a leaf that can't be divided further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, written
from ledgerlens.llm.near_dedup import components

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
BITS_OF = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1, bitorder="little").astype("i8")
PLACES = np.arange(0, 2048, 256)
#: Fingerprints read to build the tops of the trees, and in a shard if possible.
SAMPLE, SHARD, SHARDS = 65_536, 20_000, 4096
#: Fingerprints in a leaf whose members are all compared; pairs compared at once.
LEAF, AT_ONCE = 512, 1 << 20


def fingerprint(text: str | None, size: int) -> int:
    """SimHash over all runs of ``size`` words, A-Z taken as a-z: a bit is set
    if it is in over half of the runs' XXH64 values."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    run = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - run + 1].tolist()
    ends = ends[run - 1:].tolist()
    counts = np.zeros((8, 256), "i8")
    for at in range(0, len(starts), 65_536):
        runs = [joined[a:b] for a, b in zip(starts[at:at + 65_536], ends[at:at + 65_536])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), "<u8", len(runs))
        counts += np.bincount((hashes.view("u1").reshape(-1, 8) + PLACES).ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ BITS_OF).ravel() * 2 > len(starts)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, fingerprint) of each row of ``docs``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), size) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, fingerprint long")


def blocks(radius: int) -> list[np.uint64]:
    """Masks that part the 64 bits so that fingerprints with up to ``radius``
    different bits are equal in one of them."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return [np.uint64((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]


def distances(points: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask).astype("i8")


class Border:
    """A node of a tree: distance up to ``cut`` from ``vantage``, in the bits of
    ``mask``, is inside. Partners differ by at most ``reach`` in that distance."""

    def __init__(self, vantage: np.uint64, mask: np.uint64, reach: int, cut: int):
        self.vantage, self.mask, self.reach, self.cut = vantage, mask, reach, cut

    def sides(self, points: np.ndarray, guest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Members of the inner and of the outer side, with who is a guest
        there. Residents near the border visit the outer side only, which
        suffices for each pair to meet; guests visit both if they must."""
        d = distances(points, self.vantage, self.mask)
        inner = np.where(guest, d <= self.cut + self.reach, d <= self.cut)
        yield points[inner], guest[inner]
        outer = d > self.cut - self.reach
        yield points[outer], guest[outer] | (d[outer] <= self.cut)


def best_border(points: np.ndarray, guest: np.ndarray, block: np.uint64, radius: int) -> Border | None:
    """The border, of those around a few of ``points``, that leaves the fewest
    pairs to compare; None if none saves a fifth of them. Each resident is
    compared with all members, so guests count on every side they visit.
    Distances in all bits are tried only where those in ``block`` don't help."""
    vantages = points[np.linspace(0, len(points) - 1, 5).astype(int)]
    for mask, reach in ((block, 0), (ALL, radius)):
        best, least = None, 0.8 * len(points) * np.count_nonzero(~guest)
        for vantage in vantages:
            d = distances(points, vantage, mask)
            everyone, residents = (np.cumsum(np.bincount(x, minlength=65)) for x in (d, d[~guest]))
            guests = np.concatenate([(everyone - residents)[reach:], np.full(reach, np.count_nonzero(guest))])
            nearer = np.concatenate([np.zeros(reach, "i8"), everyone[:65 - reach]])
            cost = residents * (residents + guests).astype(float) + (residents[-1] - residents) * (len(points) - nearer).astype(float)
            cut = int(cost.argmin())
            if cost[cut] < least:
                best, least = Border(vantage, mask, reach, cut), cost[cut]
        if best:
            return best
    return None


def dealer(sample: np.ndarray, guest: np.ndarray, block: np.uint64, radius: int, most: float) -> Callable:
    """A function that deals (points, guest) to numbered shards, each with at
    most about ``most`` of the sample."""
    border = best_border(sample, guest, block, radius) if len(sample) > most else None
    if border is None:
        return lambda points, guest, number=1: [(number, points, guest)]
    deeper = [dealer(*side, block, radius, most) for side in border.sides(sample, guest)]

    def deal(points: np.ndarray, guest: np.ndarray, number: int = 1) -> list:
        return [x for k, (side, (p, g)) in enumerate(zip(deeper, border.sides(points, guest))) if len(p) for x in side(p, g, 2 * number + k)]

    return deal


def join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (a smaller member of the same group, or itself) after linking a with b."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further


def leaf_links(points: np.ndarray, guest: np.ndarray, radius: int) -> np.ndarray:
    """Links that join what is within ``radius``: each member with the first of
    its group, so a crowd gives no more links than it has members."""
    residents, root = np.flatnonzero(~guest), np.arange(len(points))
    step = max(1, AT_ONCE // max(1, len(residents)))
    for at in range(0, len(points), step):
        a, b = np.nonzero(np.bitwise_count(points[at:at + step, None] ^ points[None, residents]) <= radius)
        root = join_up(root, a + at, residents[b])
    linked = np.flatnonzero(root != np.arange(len(points)))
    return np.stack([points[linked], points[root[linked]]])


def tree_links(points: np.ndarray, guest: np.ndarray, block: np.uint64, radius: int) -> Iterator[np.ndarray]:
    """Links among ``points``, found by dividing them until leaves are small."""
    todo = [(points, guest)]
    while todo:
        points, guest = todo.pop()
        if guest.all():
            continue
        border = best_border(points, guest, block, radius) if len(points) > LEAF else None
        if border is None:
            yield leaf_links(points, guest, radius)
        else:
            todo += border.sides(points, guest)


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(a, b): links whose connected components are those of all pairs of
    distinct ``prints`` (fingerprint) with at most ``radius`` different bits."""
    total = prints.count()
    share = min(0.25, SAMPLE / max(1, total))
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20))).toPandas()
    sample = np.sort(sample["fingerprint"].to_numpy("i8")).view("u8")
    most = share * max(SHARD, total / SHARDS)
    masks = blocks(radius)
    deals = [dealer(sample, np.zeros(len(sample), bool), block, radius, most) for block in masks]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view("u8")
            for block, deal in enumerate(deals if len(points) else []):
                numbers, members, guest = zip(*deal(points, np.zeros(len(points), bool)))
                shard, members = np.repeat(numbers, [len(m) for m in members]), np.concatenate(members)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(members), block)), pa.array(shard), pa.array(members.view("i8")), pa.array(np.concatenate(guest))],
                                                 ["block", "shard", "fingerprint", "guest"])

    def search(rows: pa.Table) -> pa.Table:
        points, order = np.unique(rows["fingerprint"].to_numpy().view("u8"), return_index=True)
        found = tree_links(points, rows["guest"].to_numpy()[order], masks[rows["block"][0].as_py()], radius)
        a, b = np.concatenate([np.zeros((2, 0), "u8"), *found], axis=1).view("i8")
        return pa.table({"a": a, "b": b})

    dealt = prints.select("fingerprint").mapInArrow(send, "block long, shard long, fingerprint long, guest boolean")
    return dealt.groupBy("block", "shard").applyInArrow(search, "a long, b long")


def group_documents(docs: DataFrame, shingle_words: int = 5, radius: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id (the smallest doc_id that links lead to, itself included).

    Documents are linked if their fingerprints over runs of ``shingle_words``
    words differ in at most ``radius`` bits. A shorter text is one run; null
    texts and texts without words have fingerprint zero and are linked like any
    other. Rows with a null id belong to groups but never name one; a group of
    null ids only has a null component_id. Repeated rows give repeated results;
    other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    least = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    groups = components(link_fingerprints(least, radius))
    members = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    named = members.join(members.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents by runs of three words, and their groups."""
    return group_documents(documents(spark, sf_dir), shingle_words=3)
