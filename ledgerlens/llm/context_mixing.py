"""Log probability of documents under a language model learned from others.

Texts are read in order. Each word has a binary code, and every bit is predicted
from contexts that include the word before; logistic mixing adds the predictions
up (see ``word_contexts``). While a document is read, its own words become
likelier; how fast is itself mixed from several rates.

All but the frequent words share one code. Which of them it is follows from their
counts, among texts with the same kind of letters first, then overall, and what
these leave goes to the spelling, which is mixed bit by bit as well: several
predictors count the bits that followed the last one, two, three ... letters.
Those contexts end where the word starts, so each word is spelled once for all
the places where it stands.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import word_contexts
from ledgerlens.llm.common import documents, written

ORDERS, BITS, RATE = 5, 19, 0.002
SLICE = 1 << 14
#: Texts are taken apart in pieces of about so many bytes, and read so many at a time.
PIECE, TEXTS = 1 << 24, 256
#: Most words with codes of their own; and the levels of words known once and twice.
HEAD, ONCE, TWICE = 200_000, 8, 12
#: Words of its own that a document must show before they outweigh the model.
STRENGTHS = np.array([30.0, 300.0, 3000.0, 1e7])
#: Letters that tell kinds of text apart; texts with none of them are kind 0.
LETTERS = ("äöüß", "éèêçàù", "ñóíáú", "абвеиностр")
KINDS = len(LETTERS) + 1
MULTIPLY = np.uint64(0x9E3779B97F4A7C15)


def kind_of(text: str) -> int:
    """The kind whose letters are most frequent."""
    counts = [0 if text.isascii() else sum(map(text.count, letters)) for letters in LETTERS]
    return 1 + counts.index(max(counts)) if any(counts) else 0


def kinds_of(texts: pa.Array) -> np.ndarray:
    kinds = np.zeros(len(texts), "i4")
    for k in np.flatnonzero(~pc.string_is_ascii(texts.fill_null("")).to_numpy(zero_copy_only=False)):
        kinds[k] = kind_of(texts[k].as_py())
    return kinds


def pieces_of(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows in pieces whose texts take about PIECE bytes."""
    for batch in batches:
        size = TEXTS * max(1, PIECE * batch.num_rows // (TEXTS * max(1, batch.column(column).nbytes)))
        yield from (batch.slice(at, size) for at in range(0, batch.num_rows, size))


def tokens_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of texts, A-Z in lower case, each text closed by its end (an
    empty word); and how many words the texts before each one have, and all."""
    closed = pc.binary_join_element_wise(texts.fill_null(""), "", " ")
    split = pc.ascii_split_whitespace(pc.ascii_lower(closed))
    words, ends = split.flatten().cast(pa.binary()), split.offsets.to_numpy()[1:]
    keep = pc.binary_length(words).to_numpy() > 0  # a text that starts with a space has an empty word there
    keep[ends - 1] = True
    return words.filter(pa.array(keep)), np.append(0, np.cumsum(keep)[ends - 1])


def summed(rows: DataFrame, fill: Callable[[Iterator[pa.RecordBatch], np.ndarray], None], size: int, pack: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the tables of ``size`` counts that ``fill`` makes of the rows of
    each task. They are added up slice by slice; ``pack`` makes the totals small."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, "i4")
        fill(batches, table)
        pieces = [(k, p.astype(np.min_scalar_type(p.max())).tobytes()) for k, p in enumerate(table.reshape(-1, SLICE)) if p.any()]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in pieces], pa.int32()), pa.array([p for _, p in pieces], pa.binary())], ["slice", "counts"])

    def add(pieces: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, "i8")
        for p in pieces["counts"]:
            total += np.frombuffer(p.as_py(), f"u{len(p.as_py()) // SLICE}")
        return pa.table({"slice": pieces["slice"][:1], "counts": pa.array([pack(total).tobytes()], pa.binary())})

    kind = "slice int, counts binary"
    table = pack(np.zeros(size, "i8")).reshape(-1, SLICE)
    for k, piece in rows.mapInArrow(count, kind).groupBy("slice").applyInArrow(add, kind).collect():
        table[k] = np.frombuffer(piece, table.dtype)
    return table.reshape(-1)


# Spelling


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each closed by a space, and hashes of the last
    1 .. ORDERS bytes before each one within its word."""
    data = np.frombuffer(b"".join(w + b" " for w in words), "u1")
    lengths = np.array([len(w) + 1 for w in words])
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    contexts, h = np.empty((ORDERS, len(data)), "u8"), np.zeros(len(data), "u8")
    for k in range(1, ORDERS + 1):
        before = np.zeros(len(data), "u8")
        before[k:] = data[:-k]
        h = (h + np.where(place >= k, before + np.uint64(1), np.uint64(0)) + np.uint64(k)) * MULTIPLY
        h ^= h >> np.uint64(29)
        contexts[k - 1] = h
    return data, contexts


def bits_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight bits of each byte, and for each the bits before it (bit, byte)."""
    bits, nodes = np.empty((8, len(data)), "u1"), np.ones((8, len(data)), "u4")
    for k in range(8):
        bits[k] = data >> (7 - k) & 1
        if k < 7:
            nodes[k + 1] = nodes[k] << np.uint32(1) | bits[k]
    return bits, nodes


def slots_of(context: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The slots of all bits in the table of one order. A table that is used for
    many bits at a time stays in the processor's cache."""
    slots = (context >> np.uint64(32)).astype("u4") ^ nodes * np.uint32(0x85EBCA6B)
    return (slots * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype("i8")


def count_bits(words: list[bytes], table: np.ndarray) -> None:
    """Add to ``table`` (order, slot, bit) what followed each context."""
    data, contexts = spelled(words)
    bits, nodes = bits_of(data)
    for counts, context in zip(table, contexts):
        np.add.at(counts.reshape(-1), (slots_of(context, nodes) * 2 + bits).reshape(-1), np.int32(1))


def opinions(table: np.ndarray) -> np.ndarray:
    """What each slot says of its next bit: the log odds of a 1, 0 if unseen."""
    seen = table.astype("f4") + np.float32(0.2)
    return np.log(seen[..., 1] / seen[..., 0])


def mixed(words: list[bytes], table: np.ndarray, weights: np.ndarray, learn: bool) -> np.ndarray:
    """Log10 probability of the spelling of each word, from the opinions in
    ``table``. With ``learn``, ``table`` has the counts: the words are taken
    out of those they were part of, and the weights (gate, order) follow the
    errors. The gate is the bit's number and how many orders have an opinion."""
    data, contexts = spelled(words)
    bits, nodes = bits_of(data)
    answers = np.empty((8, ORDERS, len(data)), "f4")
    for order, context in enumerate(contexts):
        slots = slots_of(context, nodes)
        if learn:
            own = np.stack([1 - bits, bits], -1).astype("i4")
            answers[:, order] = opinions(table[order].view("i8").reshape(-1).take(slots).view("i4").reshape(own.shape) - own)
        else:
            answers[:, order] = table[order].take(slots)
    cost = np.zeros(len(data), "f4")
    for k, (bit, known) in enumerate(zip(bits, answers)):
        gate = k * (ORDERS + 1) + sum((o != 0).view("u1") for o in known).astype("i8")
        odds = np.clip(sum(w.take(gate) * k for w, k in zip(weights.T.astype("f4"), known)), -16, 16)
        cost -= np.log(1 + np.exp(np.where(bit == 1, -odds, odds)))
        if learn:
            error, n = (bit - 1 / (1 + np.exp(-odds))) * known, np.bincount(gate, minlength=len(weights))
            step = np.stack([np.bincount(gate, error[o], len(weights)) for o in range(ORDERS)], 1)
            weights += RATE * step / np.sqrt(n + 1)[:, None]
    starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
    return np.add.reduceat(cost.astype("f8"), starts) / np.log(10) if words else np.zeros(0)


def batches_of(batches: Iterator[pa.RecordBatch], size: int = 4000) -> Iterator[list[bytes]]:
    words = (w.as_py() for batch in batches for w in batch.column(0))
    while part := list(itertools.islice(words, size)):
        yield part


def learn_spelling(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bit counts and mixing weights from the words of the training texts. Each
    task counts its words; the tables, of one fixed size, are added up slice
    by slice. Then each task lets the weights follow its words, and the mean
    of the tasks' weights is taken."""
    words = vocabulary.where("known > 0").select("word")

    def fill(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> None:
        for part in batches_of(batches):
            count_bits(part, table.reshape(ORDERS, 1 << BITS, 2))

    table = summed(words, fill, ORDERS * 2 << BITS, lambda total: np.minimum(total, 2**31 - 1).astype("i4")).reshape(ORDERS, 1 << BITS, 2)
    shared = vocabulary.sparkSession.sparkContext.broadcast(table)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n = np.full((8 * (ORDERS + 1), ORDERS), 1.5 / ORDERS), 0
        for part in batches_of(batches):
            mixed(part, shared.value, weights, learn=True)
            n += len(part)
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([weights.tobytes()], pa.binary())], ["n", "weights"])

    found = [(n, np.frombuffer(w).reshape(-1, ORDERS)) for n, w in words.mapInArrow(follow, "n long, weights binary").collect()]
    total = sum(n for n, _ in found)
    return table, sum(w * n for n, w in found) / total if total else np.full((8 * (ORDERS + 1), ORDERS), 1.5 / ORDERS)


# Words in their places


class Reader(NamedTuple):
    """The frequent words in order, their codes, and what each adds to the base score."""

    words: pa.Array
    codes: word_contexts.Codes
    base: np.ndarray

    def numbered(self, batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]:
        """Rows with the numbers of their words, the row of each word, and the words."""
        for piece in pieces_of(batches, column):
            words, starts = tokens_of(piece.column(column))
            ids = pc.index_in(words, value_set=self.words).fill_null(len(self.words)).to_numpy().astype("i8")
            for at in range(0, piece.num_rows, TEXTS):
                part = starts[at : at + TEXTS + 1]
                here = slice(part[0], part[-1])
                yield piece.slice(at, TEXTS), ids[here], np.repeat(np.arange(len(part) - 1), np.diff(part)), words[here]


def counted(words: pa.Array, doc: np.ndarray, n: int) -> tuple[pa.Array, pa.Array]:
    """The distinct words of each of ``n`` texts, and how often each occurs there."""
    words = words.dictionary_encode()
    size = max(1, len(words.dictionary))
    key, times = np.unique(doc * size + words.indices.to_numpy(), return_counts=True)
    starts = pa.array(np.searchsorted(key, np.arange(n + 1) * size), pa.int32())
    return pa.ListArray.from_arrays(starts, words.dictionary.take(pa.array(key % size))), pa.ListArray.from_arrays(starts, pa.array(times, pa.int64()))


def learn_contexts(texts: DataFrame, reader: Broadcast, tokens: float) -> tuple[np.ndarray, np.ndarray]:
    """Packed counts of what follows each word, and the mixing weights. Both are
    learned from every place in the training texts: tasks count their texts, then
    let the weights follow them, and are heard by how much evidence they saw."""
    size = word_contexts.table_size(tokens)

    def fill(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> None:
        for _, ids, doc, _ in reader.value.numbered(batches):
            word_contexts.count(reader.value.codes, ids, doc, table.reshape(-1, 2))

    table = summed(texts, fill, size * 2, word_contexts.packed).view("u2")
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, evidence = word_contexts.START.copy(), word_contexts.no_evidence()
        for _, ids, doc, _ in reader.value.numbered(batches):
            word_contexts.follow(reader.value.codes, ids, doc, shared.value, weights, evidence)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (evidence, evidence @ weights.T[..., None])], ["evidence", "weighted"])

    evidence, weighted = word_contexts.no_evidence(), word_contexts.no_evidence() @ word_contexts.START.T[..., None]
    for e, w in texts.mapInArrow(follow, "evidence binary, weighted binary").collect():
        evidence += np.frombuffer(e).reshape(evidence.shape)
        weighted += np.frombuffer(w).reshape(weighted.shape)
    return table, np.linalg.solve(evidence, weighted)[..., 0].T


# Words and documents


def log_rising(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """ln x (x+1) ... (x+n-1), for n from 1 on."""
    out = np.log(x)
    for k in range(1, 8):
        more = np.flatnonzero(n > k)
        out[more] += np.log(x[more] + k)
    many = np.flatnonzero(n > 8)
    log_gamma = lambda z: (z - 0.5) * np.log(z) - z + 1 / (12 * z) - 1 / (360 * z**3)
    out[many] += log_gamma(x[many] + n[many]) - log_gamma(x[many] + 8)
    return out


class Sums:
    """What the words of a document that are not frequent add to its results:
    base score, known tokens, and for each strength the log of their
    probabilities among such words."""

    def __init__(self, totals: np.ndarray, rare: np.ndarray, discount: float):
        self.all_tokens, self.all_types = totals[:, -1]
        self.tokens, self.types = rare  # by kind, all together last
        self.discount = discount  # taken off every count and left to the spelling

    def rows(self, counts: np.ndarray, spelling: np.ndarray, kind: np.ndarray, n: np.ndarray) -> np.ndarray:
        """``counts``: of each word by kind; ``n``: its occurrences in a document of ``kind``."""
        all_tokens, all_types, c = self.tokens[-1], self.types[-1], counts.sum(1)
        base = n * np.log10((c + 0.5) / (self.all_tokens + 0.5 * (self.all_types + 1)))
        p = 10.0 ** np.maximum(spelling, -280)
        if all_tokens:
            p = (np.maximum(c - self.discount, 0) + self.discount * all_types * p) / all_tokens
        own, tokens, types = counts[np.arange(len(n)), kind], self.tokens[kind], self.types[kind]
        p = np.where(tokens > 0, (np.maximum(own - self.discount, 0) + self.discount * types * p) / np.maximum(tokens, 1), p)
        p = np.maximum(p, 1e-290)
        once, often = np.log(p), np.flatnonzero(n > 1)
        out = np.stack([base, n * (c > 0), *(once + np.log(s) for s in STRENGTHS)], 1)
        for k, s in enumerate(STRENGTHS):
            out[often, 2 + k] = log_rising(s * p[often], n[often])
        return out


def held_out() -> Column:
    """Documents that nothing is learned from: a fifth, by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, k0 .. , known): every word of all documents, its occurrences in
    training documents by kind of text, and in all of them."""
    most = 1_000_000

    def added(found: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(found).group_by(["word", "kind"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "kind", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Table] = []
        for batch in pieces_of(batches, 0):
            words, starts = tokens_of(batch.column(0))
            kinds = np.where(batch.column(1).to_numpy(zero_copy_only=False), -1, kinds_of(batch.column(0)))
            each = np.repeat(kinds, np.diff(starts))
            for kind in np.unique(kinds):
                seen = words.filter(pa.array(each == kind)).value_counts()
                n = len(seen)
                found.append(pa.table({"word": seen.field(0), "kind": pa.array(np.full(n, kind, "i4")), "n": seen.field(1) if kind >= 0 else pa.array(np.zeros(n, "i8"))}))
            if sum(map(len, found)) > most:
                found = [added(found)]
                if len(found[0]) > most:
                    yield from found.pop().to_batches()
        if found:
            yield from added(found).to_batches()

    found = docs.select("text", held_out()).mapInArrow(count, "word binary, kind int, n long")
    by_kind = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"k{k}") for k in range(KINDS)]
    return found.groupBy("word").agg(*by_kind, F.sum("n").alias("known"))


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id; held_out; n_tokens, words and the
    end; n_known, those seen in training; train_tokens; base_score, the log10
    probability by smoothed word counts; score, that of the model; and
    bits_per_byte, the model's bits for each byte of the text.

    The model learns from all documents but the held-out fifth. A null text is
    empty: it has only its end. A null id is not held out; repeated rows are
    documents of their own; other columns are ignored.
    """
    spark, columns = docs.sparkSession, [f"k{k}" for k in range(KINDS)]
    vocabulary = written(count_words(docs), "vocabulary")
    # Words by how often they are known. The highest levels that HEAD words reach are the frequent ones; a word seen once is never one.
    level, seen = F.floor(F.log2(F.col("known") + 1) * 8), [*columns, "known"]
    levels = vocabulary.groupBy(level.alias("level")).agg(F.count(F.lit(1)), *(F.sum(c) for c in seen), *(F.sum((F.col(c) > 0).cast("long")) for c in seen)).orderBy(F.desc("level")).collect()
    reach = itertools.accumulate(r[1] for r in levels)
    least = min((r[0] for r, n in zip(levels, reach) if n <= HEAD and r[0] > ONCE), default=1 << 30)
    totals, rare_totals = (np.array([r[2:] for r in levels if r[0] < below], "f8").reshape(-1, 2, KINDS + 1).sum(0) for below in (1 << 31, least))
    once, twice = (sum(r[1] for r in levels if r[0] == at) for at in (ONCE, TWICE))
    discount = (once + 0.5) / (once + 2 * twice + 1)  # what words seen once are worth, by how many were seen twice

    head = vocabulary.where(level >= least).select("word", "known").toArrow().sort_by("word")
    known = head["known"].to_numpy()
    base = np.log10((known + 0.5) / (totals[0, -1] + 0.5 * (totals[1, -1] + 1)))
    reader = spark.sparkContext.broadcast(Reader(head["word"].combine_chunks(), word_contexts.Codes.of(np.append(known, rare_totals[0, -1] + 1)), np.append(base, 0)))
    shared = spark.sparkContext.broadcast(learn_contexts(docs.where(~held_out()).select("text"), reader, totals[0, -1]))
    counts, weights = learn_spelling(vocabulary)
    model = spark.sparkContext.broadcast((opinions(counts), weights))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, weights = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(mixed(part.column(0).to_pylist(), table, weights, learn=False))], [*part.schema.names, "spelling"])

    schema = f"word binary, {', '.join(f'{c} long' for c in columns)}, known long, spelling double"
    spelled = written(vocabulary.where(level < least).mapInArrow(spell, schema), "spelled_words")

    width = 2 + len(STRENGTHS)
    parts = [f"s{k}" for k in range(width)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, codes, base = reader.value
        row = TaskContext.get().partitionId() << 33
        for batch, ids, doc, tokens in reader.value.numbered(batches, 2):
            n, texts, other = batch.num_rows, batch.column(2), ids == len(words)
            p, before = np.exp(word_contexts.likelihoods(codes, ids, doc, *shared.value)), word_contexts.earlier(ids, doc)
            each = [base.take(ids), ~other, *(np.log(s * p + before) for s in STRENGTHS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + n), pa.int64()), batch.column(0), batch.column(1), pa.array(np.bincount(doc, minlength=n)), pc.binary_length(texts.fill_null("")).cast(pa.int64()),
                 pa.array(kinds_of(texts)), pa.array(np.bincount(doc[other], minlength=n)), *counted(tokens.filter(pa.array(other)), doc[other], n), *(pa.array(np.bincount(doc, x, n)) for x in each)],
                ["row", "doc_id", "held_out", "n_tokens", "n_bytes", "kind", "n_rare", "rare", "rare_n", *parts])
            row += n

    schema = f"row long, doc_id long, held_out boolean, n_tokens long, n_bytes long, kind int, n_rare long, rare array<binary>, rare_n array<long>, {', '.join(f'{p} double' for p in parts)}"
    scored = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text").mapInArrow(read, schema), "scored_documents")

    def add_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        adder = Sums(totals, rare_totals, discount)
        for batch in batches:
            c = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
            each = adder.rows(np.stack([c[k] for k in columns], 1), c["spelling"], c["kind"], c["n"])
            rows, inverse = np.unique(c["row"], return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(np.bincount(inverse, each[:, k], len(rows))) for k in range(width))], ["row", *parts])

    rare = scored.select("row", "kind", F.explode(F.arrays_zip("rare", "rare_n")).alias("w")).select("row", "kind", F.col("w.rare").alias("word"), F.col("w.rare_n").alias("n"))
    rare = (rare.join(spelled, "word").select("row", "kind", "n", *columns, "spelling")
            .mapInArrow(add_rare, f"row long, {', '.join(f'{p} double' for p in parts)}").groupBy("row").agg(*(F.sum(p).alias(f"r{p}") for p in parts)))
    whole = scored.drop("rare", "rare_n").join(rare, "row", "left").fillna(0.0, [f"r{p}" for p in parts])
    gamma = lambda z: (z - 0.5) * F.log(z) - z + 1 / (12 * z)

    def mixture(prefix: str, n: Column) -> Column:
        """Log of the mean over the strengths, which count equally, of the product
        over ``n`` words of their parts / (strength + words so far)."""
        logs = [F.col(f"{prefix}{k + 2}") - (gamma(n + F.lit(float(s))) - gamma(F.lit(float(s)))) for k, s in enumerate(STRENGTHS)]
        best = F.greatest(*logs)
        return best + F.log(sum((F.exp(x - best) for x in logs), F.lit(0.0)) / len(STRENGTHS))

    score = (mixture("s", F.col("n_tokens")) + mixture("rs", F.col("n_rare")) - float(np.log(KINDS))) / float(np.log(10))
    return (whole.withColumn("score", score)
            .select("doc_id", "held_out", "n_tokens", F.round(F.col("s1") + F.col("rs1")).cast("long").alias("n_known"), F.lit(int(totals[0, -1])).cast("long").alias("train_tokens"),
                    (F.col("s0") + F.col("rs0")).alias("base_score"), "score", (-F.col("score") * float(np.log2(10)) / F.greatest(F.col("n_bytes"), F.lit(1))).alias("bits_per_byte")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, for filtering by perplexity."""
    return score_documents(documents(spark, sf_dir))
