"""Toxicity of documents, from clauses that a weighted grammar matches.

Small finite-state transducers read a clause word by word. Each rewrites the
symbols of the one before: insults and threats are marked as aimed at a person,
as negated, or as reported speech ("he said ..."). Composed, they turn a
clause into marked events.

Two things are learned from labelled documents: which words are slurs, in any
language and in all their endings, and how much an event of each kind, and
several in a clause, say about a document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, written

#: Words that insult a person or a group.
INSULTS = """idiot idiots idiotic stupid moron morons moronic loser losers scum clown clowns pathetic worthless trash
lying liar liars dumb dumbass imbecile fool fools garbage filth filthy vermin disgusting coward cowards creep jerk
bastard bastards bitch asshole retard retarded crap shit bullshit fuck fucking pig pigs parasite parasites freak
dummkopf trottel arschloch abschaum idioten imbécile connard salaud ordure idiota imbécil estúpido estúpida basura escoria""".split()
#: Verbs of violence; a threat only when aimed at a person.
THREATS = "kill hurt beat burn stab shoot destroy hang punch strangle töten schlagen tuer frapper matar golpear".split()
TARGETS = """you your you're u he she they him her them his their these those this everyone anyone people du dich ihr sie
er tu toi vous il elle ils usted tú él ella ellos""".split()
NEGATIONS = "not no never isn't aren't wasn't don't doesn't didn't won't without nicht kein keine nie pas jamais ni nunca jamás".split()
REPORTS = "said says say called calls wrote writes claimed claims quoted quote shouted sagte dit dijo".split()
SYMBOLS = {w: s for s, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", INSULTS)) for w in words}

CLAUSES = re.compile(r"[^.!?;:\n]+")
WORDS = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
#: What a clause is searched for. Slurs and slights are learned; slights are less certain.
HITS = ("insult", "threat", "slur", "slight")
EVENTS = ("insult", "aimed insult", "muted insult", "aimed threat", "muted threat", "repeated", "slur", "muted slur", "slight")
#: Lengths of the word starts that are learned beside whole words.
STEMS = range(4, 8)

#: A transducer: (state, symbol) -> (state, symbol written). States count down
#: the words for which what was read still matters.
Transducer = Callable[[int, str], tuple[int, str]]


def after(trigger: str, mark: str, reach: int) -> Transducer:
    """Marks hits that come up to ``reach`` words after ``trigger``."""

    def step(state: int, symbol: str) -> tuple[int, str]:
        if symbol == trigger:
            return reach, symbol
        hit = state and symbol.split()[-1] in HITS
        return max(0, state - 1), f"{mark} {symbol}" if hit else symbol

    return step


def until(opening: str, closing: str, reach: int) -> Transducer:
    """Writes an aimed ``opening`` in place of a ``closing`` that follows it
    within ``reach`` words ("kill all of you")."""

    def step(state: int, symbol: str) -> tuple[int, str]:
        if symbol == opening:
            return reach, symbol
        if state and symbol == closing:
            return 0, f"aimed {opening}"
        return max(0, state - 1), symbol

    return step


def compose(*parts: Transducer) -> Callable[[tuple[int, ...], str], tuple[tuple[int, ...], str]]:
    """The transducer that feeds what each part writes to the next; its moves
    are worked out when first needed and kept (there are finitely many)."""
    moves: dict = {}

    def step(states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], str]:
        if (states, symbol) not in moves:
            out, now = [], symbol
            for part, state in zip(parts, states):
                state, now = part(state, now)
                out.append(state)
            moves[states, symbol] = tuple(out), now
        return moves[states, symbol]

    return step


def forms(word: str) -> list[str]:
    """The word and its starts, which stand for all its endings."""
    return [word, *(word[:n] + "*" for n in STEMS if n < len(word))]


class Reader(dict):
    """The symbol of each word: the lists above come first, then what was learned."""

    def __init__(self, vocabulary: dict[str, str], limit: int = 1_000_000):
        self.vocabulary, self.limit = vocabulary, limit

    def __missing__(self, word: str) -> str:
        learned = {self.vocabulary.get(f) for f in forms(word)}
        symbol = SYMBOLS.get(word.replace("’", "'")) or next((s for s in ("slur", "slight") if s in learned), "other")
        if len(self) >= self.limit:
            self.clear()
        self[word] = symbol
        return symbol


def grammar(vocabulary: dict[str, str] | None = None) -> Callable[[str | None], list[int]]:
    """A function from a text to the number of its events of each kind, and
    then of its words."""
    step = compose(until("threat", "target", 3), after("target", "aimed", 4), after("negation", "muted", 3), after("report", "muted", 12))
    symbols, hits = Reader(vocabulary or {}), set(HITS)

    def events(text: str | None) -> list[int]:
        count, words = dict.fromkeys(EVENTS, 0), 0
        for clause in CLAUSES.findall((text or "").lower()):
            read = [symbols[w] for w in WORDS.findall(clause)]
            words += len(read)
            if hits.isdisjoint(read):
                continue
            states, found = (0, 0, 0, 0), 0
            for symbol in read:
                states, symbol = step(states, symbol)
                kind = symbol.split()[-1]
                if kind == "slight":
                    count[kind] += 1
                elif kind in HITS and (kind != "threat" or "aimed" in symbol):
                    name = f"muted {kind}" if "muted" in symbol else f"aimed {kind}" if "aimed" in symbol and kind != "slur" else kind
                    count[name] += 1
                    found += 1
            count["repeated"] += found > 1
        return [*count.values(), words]

    return events


def learn_vocabulary(docs: DataFrame, labels: DataFrame, rows: int = 20_000, most: int = 20_000, least_docs: int = 5) -> dict[str, str]:
    """Slurs and slights: words, or word starts with a ``*``, that stand in at
    least ``least_docs`` toxic documents and far more often there than in others.

    Held-out documents are left aside. About ``rows`` labelled documents are
    read, chosen by a hash of their id, and the ``most`` telling forms are kept,
    so that what is sent to the tasks stays small.
    """
    truth = toxic_labels(labels)
    share = min(1.0, rows / max(1, truth.count()))
    chosen = truth.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1)):
                words = set(WORDS.findall((text.as_py() or "").lower()))
                seen[int(label.as_py())].update({"", *(f for w in words for f in forms(w))})
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in seen)], ["form", "clean", "toxic"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").where(~held_out()).join(chosen, "doc_id")
    counts = texts.select("text", "label").mapInArrow(count, "form string, clean long, toxic long").groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = written(counts.where(F.col("toxic") >= F.when(F.col("form") == "", 0).otherwise(least_docs)), "toxicity_words")
    total = counts.where("form = ''").first()  # every document has the empty form
    if not total or not total.toxic:
        return {}
    odds = F.log((F.col("toxic") + 0.1) / (total.toxic + 1)) - F.log((F.col("clean") + 1) / (total.clean + 1))
    found = counts.where("form != ''").select("form", odds.alias("odds")).where("odds > 1.5").orderBy(F.desc("odds"), "form").limit(most)
    return {r.form: "slur" if r.odds > 3 else "slight" for r in found.collect()}


def clause_events(docs: DataFrame, vocabulary: dict[str, str]) -> DataFrame:
    """doc_id, e0 .. e9 (events by kind, then words), for each row of ``docs``."""
    schema = ", ".join(["doc_id long", *(f"e{k} long" for k in range(len(EVENTS) + 1))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        events = grammar(vocabulary)
        for batch in batches:
            found = [events(t.as_py()) for t in batch.column(1)]
            columns = zip(*found) if found else [[]] * (len(EVENTS) + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), pa.int64()) for c in columns)], [c.split()[0] for c in schema.split(", ")])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(rows, schema)


#: Used where no labels of both kinds exist: intercept and weights of the inputs.
UNTRAINED = (-3.5, [2.5] * len(EVENTS) + [0.0, 2.0, 0.0, 0.0])


def inputs(events: list[Column] | None = None) -> list[Column]:
    """What the score is made of: events of each kind, whether there is any,
    whether there are several, the length, and the share of learned words."""
    *events, words = events or [F.col(f"e{k}") for k in range(len(EVENTS) + 1)]
    counts = [F.log1p(e.cast("double")) for e in events]
    total = sum(events[1:], events[0])
    learned = F.least(F.lit(5.0), 100 * (events[-3] + events[-2] + events[-1]) / (words + 10))
    return [*counts, (total > 0).cast("double"), (total > 1).cast("double"), F.log1p(words.cast("double")), learned]


def toxic_labels(labels: DataFrame) -> DataFrame:
    return labels.where("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("double").alias("label"))


def learn_weights(events: DataFrame, labels: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weights by logistic regression on all labelled documents,
    of which equal inputs are counted first."""
    named = [c.alias(f"x{k}") for k, c in enumerate(inputs())]
    rows = written(events.join(toxic_labels(labels), "doc_id").select("label", *named).groupBy("label", *(f"x{k}" for k in range(len(named)))).agg(F.count("*").cast("double").alias("n")), "toxicity_inputs")
    if rows.select("label").distinct().count() < 2:
        return UNTRAINED
    model = LogisticRegression(weightCol="n", regParam=1e-4, maxIter=60).fit(
        VectorAssembler(inputCols=[f"x{k}" for k in range(len(named))], outputCol="features").transform(rows))
    return float(model.intercept), [float(w) for w in model.coefficients]


def score_of(model: tuple[float, list[float]], events: list[Column] | None = None) -> Column:
    total = sum((F.lit(w) * x for w, x in zip(model[1], inputs(events))), F.lit(model[0]))
    return 1 / (1 + F.exp(-total))


def held_out() -> Column:
    """Documents whose labels are never learned from: a fifth, by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1, higher is
    likelier toxic) and predicted (1 from 0.5 on).

    ``labels`` (doc_id, toxic) teaches slurs and weights, held-out documents
    aside; a document labelled more than once counts as toxic if any label says so;
    without labels of both kinds, fixed weights apply. A null text counts as
    empty; repeated rows and null ids are kept; other columns are ignored.
    """
    events = written(clause_events(docs, learn_vocabulary(docs, labels)), "toxicity_events").withColumn("held_out", held_out())
    model = learn_weights(events.where("not held_out"), labels)
    return (events.select("doc_id", "held_out", score_of(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with slurs and weights
    learned as in ``score_toxicity``. Rows are judged where they are, not joined by id."""
    vocabulary = learn_vocabulary(docs, labels)
    labelled = docs.select("doc_id", "text").where(~held_out()).join(toxic_labels(labels), "doc_id", "left_semi")
    model = learn_weights(clause_events(labelled, vocabulary), labels)

    @F.pandas_udf("array<long>")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        events = grammar(vocabulary)
        for batch in texts:
            yield pd.Series([events(t) for t in batch], dtype=object)

    judged = docs.select(F.struct("*").alias("row"), count(docs["text"]).alias("events"))
    return judged.where(score_of(model, [F.col("events")[k] for k in range(len(EVENTS) + 1)]) < limit).select("row.*")


def read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(documents(spark, sf_dir), read_labels(spark, sf_dir))
