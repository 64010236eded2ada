"""Line-first cleaning of documents.

Lines are judged one by one: those that look like navigation, symbol noise,
shouting or boilerplate are taken out, and a document that loses too much of
its text that way is rejected. Two document rules come before: too few words,
and too many words inside repeated three-word sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture rather than text.
BOILERPLATE = r"(?i)\b(?:cookie policy|privacy policy|terms of (?:use|service)|click here|read more|sign up|log in|subscribe (?:now|to)|share (?:this|on)|all rights reserved|skip to content|enable javascript|lorem ipsum)\b"

PHRASE_SHARE = 0.2
#: One to three words without a closing mark, or a line that breaks off.
LINK = rf"^\s*(?:{WORD}\s+){{0,2}}{WORD}(?<![.!?:;,\"')\]])\s*$|(?:\.\.\.|…)\s*$"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Windows are hashed and sorted with their places in the lower bits, so
    equal ones become neighbours; the work per text is n log n.
    """

    def count(hashes: Column, low: Column) -> Column:
        place = lambda x: x.bitwiseAND(low)
        at = lambda x: F.get(hashes, place(x).cast("int"))
        ranked = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))
        same = lambda x, other: F.coalesce(at(x) == at(other), F.lit(False))
        repeated = let(ranked, lambda r: F.filter(r, lambda x, k: same(x, F.get(r, k - 1)) | same(x, F.get(r, k + 1))))
        places = F.sort_array(F.transform(repeated, place))
        return let(places, lambda p: total(F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))).cast("long"))))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        let(windows, lambda h: let(F.pow(F.lit(2.0), F.ceil(F.log2(F.size(h) + 1.0))).cast("long") - 1, lambda m: count(h, m))))


def line_fails(line: Column, noise_share: float) -> Column:
    """Noise has many separators and symbols, shouting is mostly capitals, and
    phrases of page furniture make up much of a boilerplate line."""
    noise = F.length(line) - F.length(F.translate(line, SYMBOLS + "!", ""))
    without = lambda pattern: F.length(F.regexp_replace(line, pattern, ""))
    shouted = line.rlike(r"\p{Lu}{3}") & line.rlike(rf"(?:{WORD}\s+){{3}}{WORD}") & (F.length(line) - without(r"\p{Lu}") > 0.7 * (F.length(line) - without(r"\p{L}")))
    return (noise > noise_share * F.length(line)) | shouted | (line.rlike(BOILERPLATE) & (F.length(line) - without(BOILERPLATE) > PHRASE_SHARE * F.length(line)))


def passing(lines: Column, noise_share: float) -> Column:
    """The lines that pass. Menus and lists of teasers are lines like links,
    one after the other, empty lines between them or not."""

    def keep(links: Column) -> Column:
        def beside(i: Column, step: int) -> Column:
            at = lambda k: F.get(links, i + k)
            return F.coalesce(F.coalesce(at(step), at(2 * step)), F.lit(False))

        return F.filter(lines, lambda x, i: ~(F.coalesce(F.get(links, i), F.lit(False)) & (beside(i, 1) | beside(i, -1))) & ~line_fails(x, noise_share))

    return let(F.transform(lines, lambda x: F.when(x.rlike(WORD), x.rlike(LINK))), keep)


def judge(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, most_lost: float = 0.5, noise_share: float = 0.05) -> DataFrame:
    """``docs`` with the column ``quality`` (in place of one of that name), a struct of: n_words;
    word_chars, characters in words; n_symbols; n_dup_lines, lines with a word
    that equal an earlier line; n_repeat_words, words in repeated three-word
    windows; base_failed, by the rules on words; clean_text, the lines that
    pass; lost_share, the share of characters in the others; kept.

    A null text counts as empty. Every row is judged by itself, so repeated
    rows and null ids change nothing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def measured(words: Column, lines: Column) -> Column:
        joined, full = F.array_join(words, ""), F.filter(lines, lambda x: x.rlike(WORD))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(joined).cast("long").alias("word_chars"),
            (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(full, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.array_join(passing(lines, noise_share), "\n").alias("clean_text"))

    found = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: let(F.split(text, "\n"), lambda x: measured(w, x)))
    q = F.col("quality")
    failed = (q.n_words < least_words) | (q.n_repeat_words > most_repeated * q.n_words)
    lost = 1 - F.length(q.clean_text) / F.greatest(F.length(text), F.lit(1))
    return (docs.withColumn("quality", found)
            .withColumn("quality", q.withField("base_failed", failed).withField("lost_share", lost).withField("kept", ~failed & (lost <= most_lost))))


def clean_documents(docs: DataFrame, **rules: float) -> DataFrame:
    """The documents that are kept, with failing lines taken out."""
    judged = judge(docs.select(F.struct("*").alias("row"), "text"), **rules).where("quality.kept")
    return judged.select(*(F.col("quality.clean_text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")
    return judge(documents(spark, sf_dir).select("doc_id", "text")).select("doc_id", *(f"quality.{c}" for c in columns))
