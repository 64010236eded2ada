"""Ranked search of documents by the words they share with a text.

The index is stratified by document length: documents with the same length
normaliser form a stratum, and within a stratum the postings of a term are
grouped by how often it occurs there. All postings of such a group weigh the
same, so a weight is computed once per group. The heaviest group of each term
bounds what any document of a stratum can score. Strata are visited in
descending order of that bound, until no further one can reach the results.

Documents are dealt to shards by their id, and each shard is searched for a
block of queries by a task of its own, so neither a frequent term nor a large
set of queries has to fit into one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, written

#: Letters and digits, and everything beyond ASCII; in UTF-8 these are the same bytes.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Size of the filter of wanted terms, in bits; whatever the queries, it takes 1 MB.
FILTER_BITS = 1 << 23
#: Postings in a shard, and terms of the queries in a block.
SHARD_POSTINGS, BLOCK_TERMS = 1_000_000, 1_000_000


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in their order, A-Z taken as a-z."""
    return TERM.findall((text or "").encode().lower())


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term), each once."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, t.decode()) for i, text in zip(batch.column(0).to_pylist(), batch.column(1)) for t in set(terms(text.as_py()))]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), pa.array([t for _, t in found], pa.string())], ["item_id", "term"])

    return queries.select(queries["item_id"].cast("long").alias("item_id"), "text").mapInArrow(rows, "item_id long, term string").distinct()


def wanted_filter(wanted: DataFrame) -> np.ndarray:
    """Bits set at the hashes of the ``wanted`` terms. What it lets through by
    chance is sorted out when the index is built."""
    words = np.zeros(FILTER_BITS // 64, "i8")
    places = wanted.select(F.pmod(F.xxhash64("term"), F.lit(FILTER_BITS)).alias("place"))
    found = places.groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toPandas()
    words[found["word"].to_numpy("i8")] = found["bits"].to_numpy("i8")
    return np.unpackbits(words.view("u1"), bitorder="little")


def counted_terms(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """doc_id, n (terms of the text, repeats included) and the ``wanted`` terms
    of each document with their occurrences. Of several rows with one id, one
    counts."""
    bits = np.packbits(wanted).tobytes()

    class Wanted(dict):
        def __init__(self):
            self.bits = np.unpackbits(np.frombuffer(bits, "u1"))

        def __missing__(self, term: bytes) -> bool:
            found = bool(self.bits[xxhash.xxh64_intdigest(term, 42) % FILTER_BITS])
            if len(self) >= 1_000_000:
                self.clear()
            self[term] = found
            return found

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Wanted()
        for batch in batches:
            n, found = [], []
            for text in batch.column(1):
                every = terms(text.as_py())
                n.append(len(every))
                found.append(sorted((t.decode(), c) for t, c in Counter(every).items() if known[t]))
            columns = pa.array(n, pa.int64()), pa.array([[t for t, _ in f] for f in found], pa.list_(pa.string())), pa.array([[c for _, c in f] for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "terms", "counts"])

    counted = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(rows, "doc_id long, n long, terms array<string>, counts array<long>")
    return counted.groupBy("doc_id").agg(F.min(F.struct("n", "terms", "counts")).alias("found")).select("doc_id", "found.*")


def build_index(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The index of ``docs`` for the ``wanted`` terms (term), the weights of
    these terms, and the number of shards.

    Index: shard, term, m (length normaliser), tf, impact and doc_ids, the
    documents of that stratum in which the term occurs tf times. Every document
    counts towards m and the weights, with all its terms.
    """
    counted = written(counted_terms(docs, wanted_filter(wanted)), "counted_terms")
    size = counted.agg(F.count_if(F.col("n") > 0).alias("N"), F.coalesce(F.sum("n"), F.lit(0)).alias("L"), F.coalesce(F.sum(F.size("terms")), F.lit(0)).alias("postings")).first()
    shards = size.postings // SHARD_POSTINGS + 12
    postings = (counted.select("doc_id", F.expr(f"50 + (50 * n * {size.N}L) div {max(size.L, 1)}L").alias("m"), F.explode(F.arrays_zip("terms", "counts")).alias("p"))
                .select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), F.col("p.terms").alias("term"), "m", F.col("p.counts").alias("tf"), "doc_id"))
    groups = postings.groupBy("shard", "term", "m", "tf").agg(F.collect_list("doc_id").alias("doc_ids"))
    index = written(groups.withColumn("impact", F.expr("(1000000000 * tf) div (1000 * tf + 20 * m)")), "search_index")
    held = index.groupBy("term").agg(F.sum(F.size("doc_ids")).alias("df")).join(wanted, "term", "left_semi")
    weights = held.select("term", F.floor(1000 * F.log((2 * F.lit(size.N) + 2) / (2 * F.col("df") + 1))).alias("weight"))
    return index, weights, shards


class Shard:
    """The index of one shard, ready to be searched."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("term", "ascending"), ("m", "ascending"), ("tf", "descending")]).combine_chunks()
        lists = rows["doc_ids"].combine_chunks()
        self.docs, self.members = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        self.sizes = np.diff(lists.offsets.to_numpy())
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.impact = rows["impact"].to_numpy()
        self.strata, self.stratum = np.unique(rows["m"].to_numpy(), return_inverse=True)
        names = rows["term"].combine_chunks().dictionary_encode()
        firsts = np.flatnonzero(np.diff(names.indices.to_numpy(), prepend=-1))
        self.groups = dict(zip(names.dictionary.to_pylist(), zip(firsts, np.append(firsts[1:], len(rows)))))
        new_term = np.zeros(len(rows), bool)
        new_term[firsts] = True
        self.heaviest = new_term | (np.diff(self.stratum, prepend=-1) != 0)

    def search(self, query: list[tuple[str, int]], most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best documents for terms with their weights."""
        spans = [(*self.groups[t], w) for t, w in query if t in self.groups]
        scores = np.zeros(len(self.docs), "i8")
        if spans:
            groups = np.concatenate([np.arange(a, b) for a, b, _ in spans])
            value = self.impact[groups] * np.repeat([w for *_, w in spans], [b - a for a, b, _ in spans])
            stratum, top = self.stratum[groups], self.heaviest[groups]
            bound = np.zeros(len(self.strata), "i8")
            np.add.at(bound, stratum[top], value[top])
            order = np.argsort(-bound, kind="stable")
            at, step, least = 0, 8, 1
            while at < len(order) and bound[order[at]] >= least:
                visited = np.zeros(len(self.strata), bool)
                visited[order[at:at + step]] = True
                now = visited[stratum]
                sizes, starts = self.sizes[groups[now]], self.starts[groups[now]]
                places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                np.add.at(scores, self.members[places], np.repeat(value[now], sizes))
                if len(scores) > most:
                    least = max(1, np.partition(scores, -most)[-most])
                at, step = at + step, 2 * step
        best = np.lexsort((self.docs, -scores))[:most]
        best = best[scores[best] > 0]
        return self.docs[best], scores[best]


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` best documents for each
    of the ``queries`` (item_id, text), of those that share a term with it.

    Scores are whole numbers: rare terms weigh more, repeats add less and less,
    and long documents need more of them. Equal scores rank by doc_id. Null and
    empty texts have no terms: such documents are never found and such queries
    find nothing. Rows of queries with one item_id are one query; of documents
    with one doc_id one is searched, and those without an id are left out.
    Other columns are ignored.
    """
    wanted = written(query_terms(queries.where("item_id is not null")), "query_terms")
    index, weights, shards = build_index(docs, wanted.select("term").distinct())
    blocks = wanted.count() // BLOCK_TERMS + 1
    asked = wanted.join(weights, "term").withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    asked = written(asked.groupBy("block", "item_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("terms")), "weighted_queries")
    sent = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    of_block = asked.select(F.col("block").alias("block"), F.explode("terms.term").alias("term")).distinct()
    found = index.join(of_block, "term").groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        results = [(np.zeros(0, "i8"),) * 3]
        if len(rows) and len(queries):
            shard = Shard(rows)
            for item, query in zip(queries["item_id"].to_pylist(), queries["terms"].to_pylist()):
                ids, scores = shard.search([(t["term"], t["weight"]) for t in query], most)
                results.append((np.full(len(ids), item), ids, scores))
        return pa.table(dict(zip(("item_id", "doc_id", "score"), map(np.concatenate, zip(*results)))))

    best = found.applyInArrow(search, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= most)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best documents for the text of every benchmark item."""
    return best_documents(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
