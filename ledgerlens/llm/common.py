"""Helpers shared by the text operators: inputs, shared folders, tokenizers."""

from __future__ import annotations

import os
import re
import sys
import types
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.sinks import output_root

ODD_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder of this run's own in the session's shared output folder."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to the shared folder and read again: later
    steps start from files that survive the loss of any executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer definition in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def worker_store(key: str) -> dict:
    """A dict that lives as long as the Python worker process, so what one
    task has learned serves the next one. Kept in a module of its own because
    functions shipped by value get new globals with every task."""
    home = sys.modules.setdefault("_ledgerlens_worker_store", types.ModuleType("_ledgerlens_worker_store"))
    return home.__dict__.setdefault(key, {})


class PieceMemo(dict):
    """Remembers what a tokenizer makes of short pieces of text.

    ``pack`` turns a list of ids into a value that ``+`` joins (a count or
    bytes). Callers pass pieces between which no token can reach. A piece that
    ends in punctuation after a Latin letter is taken apart there, because
    both tokenizers used here always start anew at that point (but for U+0130,
    whose lower case ends in a combining dot); pieces with a special string stay whole. Bounded: cleared when it holds ``limit`` pieces.
    """

    SPLIT = re.compile(r"(.*[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u012F\u0131-\u024F])([!-@\[-`{-~]+)", re.S)

    def __init__(self, definition: str, pack, limit: int = 1_200_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pack, self.limit = pack, limit

    def __missing__(self, piece: str):
        parts = None if any(s in piece for s in self.special) else self.SPLIT.fullmatch(piece)
        if parts:
            value = self[parts[1]] + self[parts[2]]
        else:
            value = self.pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 48:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value
