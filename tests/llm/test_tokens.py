"""Token counts and the binary token store against direct encoding."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import token_counts, token_store
from ledgerlens.llm.common import PieceMemo, tokenizer_file

DOCS = "doc_id long, text string, n_tokens string"
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "Two  spaces\t\tand\n\n a tab ", "it's we're 'S don't' o'", "naïve café — déjà vu... ÀÉ!",
    "a  b  c\x1cd\x85 e", "end<|endoftext|>of <|endoftext|> text|>", "数字１２ и слово, ΟΔΟΣ ΟΔΟΣ.", "x²3 12,345.67 #tag## $$$%%",
    "é ́e", "🙂🙂 ok🙂", "same text", "same text", "word " * 3000, "a" * 30_000,
    "\u0130... \u0130- \u0130\" A\u0130! \u0131.",
]


@pytest.fixture(scope="module")
def byte_level():
    return Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def word_level():
    return Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))


def noise(seed: int, n: int) -> str:
    """Made-up text for the test."""
    pick = random.Random(seed)
    return "".join(pick.choice(["a", "be", "The", " ", "  ", "\n", "1", "22", ".", "'s", "é", "!", "<|endoftext|>", "\t", " x", "ж"]) for _ in range(n))


def test_counts_equal_direct_encoding(spark, byte_level):
    texts = [*ODD_TEXTS, *(noise(k, 400) for k in range(40))]
    rows = [(k if k != 3 else None, t, "clash") for k, t in enumerate(texts)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, DOCS), tokenizer_file("byte_bpe_50k.json"), limit=100, huge=5000).collect()
    assert sorted((3 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in got) == [
        (k, len((t or "").encode()), n := len(byte_level.encode(t or "", add_special_tokens=False).ids), n > 100) for k, t in enumerate(texts)]


def test_chunked_counts_widen_until_the_chunks_agree(byte_level):
    for text in [*(noise(k, 3000) for k in range(10)), "a" * 3000, "word " * 900, "x" * 700 + " y " + "z" * 900, "\n" * 2500 + "end"]:
        for chunk, overlap in ((100, 40), (257, 64), (1000, 30)):
            assert token_counts.count_in_chunks(byte_level, text, chunk, overlap) == len(byte_level.encode(text, add_special_tokens=False).ids)


def test_pieces_give_the_ids_of_the_whole_text(word_level):
    memo = PieceMemo(tokenizer_file("word_bpe_49k.json"), list, limit=50)
    for text in [*(t or "" for t in ODD_TEXTS), *(noise(k, 500) for k in range(40))]:
        assert sum((memo[w] for w in token_store.WORDS.findall(text)), []) == word_level.encode(text, add_special_tokens=False).ids


def test_segment_reads_any_token():
    ids = np.random.default_rng(1).choice([0, 1, 255, 256, 65_535, 65_536, 2**31], 3000).astype("u4")
    segment = token_store.Segment(token_store.pack_segment(ids, [5, None], [1000, 2000]))
    assert (segment.ids() == ids).all() and segment.doc_ids == [5, None] and list(segment.lengths) == [1000, 2000]
    assert all(segment.token(i) == ids[i] for i in [*range(0, 3000, 7), 511, 512, 513, 2999])
    empty = token_store.Segment(token_store.pack_segment(np.zeros(0, "u4"), [], []))
    assert len(empty.ids()) == 0


def test_store_round_trip(spark, word_level, scratch_dir):
    rows = [(k if k != 3 else None, t, "clash") for k, t in enumerate(ODD_TEXTS)] + [(7, "repeated id", "x")]
    path = f"{scratch_dir}/token_store_test"
    token_store.write_token_store(spark.createDataFrame(rows, DOCS).repartition(3), path, tokenizer_file("word_bpe_49k.json"), segment_tokens=50)
    got = sorted(token_store.stored_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: -1 if d is None else d)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]
    wanted = sorted((-1 if d is None else d, zlib.crc32(np.array(word_level.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes())) for d, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in got) == wanted


def test_no_documents(spark, scratch_dir):
    empty = spark.createDataFrame([], DOCS)
    assert token_counts.count_tokens(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
    token_store.write_token_store(empty, f"{scratch_dir}/empty_store", tokenizer_file("word_bpe_49k.json"))
    assert token_store.stored_documents(spark, f"{scratch_dir}/empty_store").count() == 0
