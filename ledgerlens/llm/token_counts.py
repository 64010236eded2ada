"""Exact token counts of whole documents, huge ones included.

Ordinary texts are cut before every run of white space that follows a word; a
byte-level tokenizer always starts a new token there, so the counts of the
pieces add up, and repeated pieces are encoded once per worker.

Huge texts are encoded in overlapping chunks. Two neighbouring chunks are
spliced where both start a word at the same character. Words are found from
left to right without looking back, so from such a character on both chunks
agree; it must lie far enough from either chunk's edge that no special string
and no look-ahead is cut. If the overlap holds no such character, it is
widened, and in the end both chunks are encoded as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import ODD_SPACE, PieceMemo, documents, tokenizer_file, worker_store

PIECES = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
TOKENIZER = "byte_bpe_50k.json"


def word_starts(encoding) -> dict[int, int]:
    """Character at which each word of an encoding starts -> tokens before it."""
    found, last = {}, object()
    for k, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is None or word != last:
            found.setdefault(start, k)
        last = word
    return found


def count_in_chunks(tokenizer, text: str, chunk: int = 16_000, overlap: int = 256) -> int:
    """Number of tokens of ``text``, encoded in overlapping chunks."""
    guard = 1 + max([len(t.content) for t in tokenizer.get_added_tokens_decoder().values()], default=0)
    encode = lambda a, b: tokenizer.encode(text[a:b], add_special_tokens=False)
    total, start, end = 0, 0, min(chunk, len(text))
    left, skipped = encode(start, end), 0  # tokens of ``left`` before ``skipped`` are counted
    while end < len(text):
        ours, wide, splice = word_starts(left), overlap, None
        while splice is None and wide < end - start:
            begin = end - wide
            right = encode(begin, min(begin + chunk + wide, len(text)))
            theirs = word_starts(right)
            splice = next(((ours[begin + p - start], theirs[p]) for p in sorted(theirs)
                           if guard <= p <= wide - guard and ours.get(begin + p - start, -1) > skipped), None)
            wide *= 2
        if splice:
            total += splice[0] - skipped
            skipped, left, start, end = splice[1], right, begin, min(begin + chunk + wide // 2, len(text))
        else:
            end = min(end + max(chunk, end - start), len(text))
            left = encode(start, end)
    return total + len(left.ids) - skipped


def counter(definition: str, huge: int):
    """A function from a text to its number of tokens."""
    store = worker_store("token counts")
    if store.get("definition") != definition:
        from tokenizers import processors

        memo = PieceMemo(definition, len)
        memo.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        store.update(definition=definition, memo=memo)
    memo = store["memo"]

    def count(text: str | None) -> int:
        if not text:
            return 0
        if len(text) > huge:
            return count_in_chunks(memo.tokenizer, text)
        if ODD_SPACE.search(text):
            return len(memo.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(memo.__getitem__, PIECES.findall(text)))

    return count


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024, huge: int = 50_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens).

    ``definition`` is the JSON text of a byte-level tokenizer without a
    normalizer. Texts over ``huge`` characters are counted in chunks. A null
    text counts as empty (0 bytes, 0 tokens); repeated rows and null ids are
    kept; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(shared.value, huge)
        for batch in texts:
            yield pd.Series([count(t) for t in batch], dtype="int64")

    text = F.coalesce(docs["text"], F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, and which exceed a 1,024-token context."""
    return count_tokens(documents(spark, sf_dir), tokenizer_file(TOKENIZER))
