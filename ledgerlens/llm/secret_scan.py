"""Secrets in text: fixed patterns, and values that would be hard to guess.

Three fixed patterns find assigned credentials, cloud access keys and long
hexadecimal strings. Beyond them, a value that stands where a credential would
(after "password is", in a URL's user part, after "Bearer") is reported if
guessing it would take many tries. The number of tries is that of the cheapest
way to put the value together from known words, dates, repeats, walks over
the keyboard and single characters, found by dynamic programming. Words are
known from lists and from the corpus itself, where more documents make a word
easier to guess; what stands in a credential's place does not count there.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Places where a credential stands; the last group that took part is its value.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private|account)[_ -]?key|credentials?)["'`]?\s*(?::=|=>|[:=]|\bis\b)\s*["'`]?([^\s"'`,;<>]{6,})"""
    r"""|\bbearer\s+([^\s"'`,;<>]{6,})|\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:([^\s/@]{6,})@""", re.I | re.A)
HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "://")

#: Words common in passwords, most common first.
WORDS = """password love admin welcome monkey dragon master sunshine princess football baseball shadow superman
michael jennifer jordan hunter summer winter spring autumn secret login hello freedom whatever trustno killer
soccer batman ginger cookie pepper flower orange purple silver golden diamond computer internet server system
root user guest test demo default changeme temp qwerty letmein abc access office company london paris berlin
money lucky happy angel baby family friend forever heart star tiger eagle lion horse dog cat fish bird blue
green black white red pass word key token the and you my is me""".split()
#: Words that follow "password is" in plain sentences.
ABOUT = """required incorrect correct wrong invalid valid expired missing needed optional stored encrypted hashed
protected hidden shared created changed updated reset entered accepted rejected empty blank unknown not too never always""".split()
RANKS = {w: k + 1 for k, w in enumerate(dict.fromkeys(WORDS + ABOUT))}
LONGEST = 24
PLAIN = str.maketrans("@4310$5!7", "aaeiossit")
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
PLACE = {c: (x + y / 2, y) for y, row in enumerate(KEYBOARD) for x, c in enumerate(row)}
DATES = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
LETTERS = re.compile(r"[^\W\d_]{3,}")


def spans_from(value: str, low: str, at: int, ranks: Mapping[str, int]) -> Iterator[tuple[int, float]]:
    """Ways to go on from ``at``: where the span ends, log10 of its guesses."""
    c = value[at]
    yield at + 1, math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33) + 0.3 * c.isupper()
    for end in range(at + 2, min(at + LONGEST, len(low)) + 1):
        part = low[at:end]
        rank = ranks.get(part) or 4 * ranks.get(part.translate(PLAIN), 0)
        if rank:
            yield end, math.log10(2 * rank * (1 if value[at:end] == part else 3))
    if date := DATES.match(low, at):
        yield date.end(), math.log10(130 * (366 if date.end() - at > 4 else 1))
    end, turns, last = at + 1, 0, None
    while end < len(low) and low[end] in PLACE and low[end - 1] in PLACE:
        (x, y), (u, v) = PLACE[low[end - 1]], PLACE[low[end]]
        if abs(u - x) > 1 or abs(v - y) > 1 or (u, v) == (x, y):
            break
        turns, last, end = turns + ((u - x, v - y) != last), (u - x, v - y), end + 1
        if end - at >= 3:
            yield end, math.log10(47 * (end - at)) + 0.8 * turns
        if end - at >= 64:  # a longer walk is priced as several
            break


def guesses_log10(value: str, ranks: Mapping[str, int] = RANKS) -> float:
    """Log10 of the tries it takes to guess ``value`` by its cheapest
    segmentation, given the ranks of known words."""
    low, n = value.lower(), len(value)
    if len(low) != n:  # a letter whose lower case is longer
        low = value
    best = [0.0] + [math.inf] * n
    for at in range(n):
        for end, cost in spans_from(value, low, at, ranks):
            best[end] = min(best[end], best[at] + cost)
        for unit in range(1, min(8, at) + 1):  # the unit before ``at`` again and again
            if low.startswith(low[at - unit:at], at) and (at < 2 * unit or low[at - 2 * unit:at - unit] != low[at - unit:at]):
                end = at + unit
                while low.startswith(low[at - unit:at], end):
                    end += unit
                best[end] = min(best[end], best[at] + math.log10(1 + (end - at) // unit))
    return best[n]


def known_words(docs: DataFrame, one_in: int = 20_000) -> dict[str, int]:
    """Rank of every word that stands in at least one of ``one_in`` documents,
    most common first, after the listed ones.

    All documents are counted. What comes back is bounded however many there
    are: ``one_in`` times the words of an average document at the very most.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                low = text.as_py().lower()
                if any(h in low for h in HINTS):
                    low = CONTEXT.sub(" ", low)
                seen.update(w for w in set(LETTERS.findall(low)) if len(w) <= LONGEST)
                if len(seen) > 500_000:
                    yield table(seen)
                    seen = Counter()
        yield table(seen)

    words = docs.select("text").where("text is not null").mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = words.where(F.col("n") * one_in >= docs.count()).toPandas().sort_values(["n", "word"], ascending=[False, True])["word"]
    return {w: len(RANKS) + k + 1 for k, w in enumerate(found)} | RANKS


def scan(text: str | None, least: float, ranks: Mapping[str, int] = RANKS) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]], float]:
    """Base spans as (start, kind, end), added spans, and the highest log10 of
    guesses of a credential-context value (0: none)."""
    text = text or ""
    low = text.lower()
    base = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    added, most = [], 0.0
    if any(h in low for h in HINTS):
        base += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            value = text[start:end].rstrip(".!?)]}")
            cost = guesses_log10(value, ranks) if len(value) >= 6 else 0.0
            most = max(most, cost)
            if cost >= least and not any(a < start + len(value) and start < b for a, _, b in base):
                added.append((start, start + len(value)))
    return sorted(base), added, most


def joined(spans: list[tuple[int, int, int]]) -> str:
    kinds = ("assign", "access", "hex", "guess")
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)


def find_secrets(docs: DataFrame, least_guesses_log10: float = 9.0, words: Mapping[str, int] | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id; n_assign, n_access and n_hex, the
    spans of the fixed patterns; base_sha256, the SHA-256 of those spans;
    spans, all spans as kind:start:end (characters, end exclusive) by start;
    n_guess, the added ones; guesses_log10, that of the hardest value in a
    credential's place (0: none).

    An added span is a value that needs 10 ** ``least_guesses_log10`` tries or
    more and overlaps no fixed-pattern span. ``words`` are the ranks of known
    words (default: those of ``known_words(docs)``). A null text counts as empty;
    repeated rows and null ids are kept; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(dict(known_words(docs) if words is None else words))
    kinds = ["doc_id long", "n_assign long", "n_access long", "n_hex long", "base_sha256 string", "spans string", "n_guess long", "guesses_log10 double"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1):
                base, added, most = scan(text.as_py(), least_guesses_log10, ranks.value)
                count = [0, 0, 0]
                for _, k, _ in base:
                    count[k] += 1
                out.append((*count, hashlib.sha256(joined(base).encode()).hexdigest(), joined(sorted(base + [(a, 3, b) for a, b in added])), len(added), most))
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64(), pa.float64()]
            columns = zip(*out) if out else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), t) for c, t in zip(columns, types))], [k.split()[0] for k in kinds])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(rows, ", ".join(kinds))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, for redaction before training."""
    return find_secrets(documents(spark, sf_dir))
