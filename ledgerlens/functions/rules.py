"""Ordered keyword-rule classifiers as Spark column expressions.

A rule set is a list of (label, patterns); the first label with a pattern
found anywhere in the lower-cased text wins. Rules compile to one
``CASE WHEN rlike`` chain evaluated inside the JVM (no Python per row).

Word boundaries: ``\\b`` in a pattern is rewritten into explicit
look-arounds over a stated character class, so the meaning of a boundary
is fixed by the rule set (for example Unicode letters, digits and
underscore, with or without combining marks) instead of by the regex
engine's defaults; ``\\d`` always means an ASCII digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters for boundaries: Unicode letters, decimal digits, underscore.
WORD = r"\p{L}\p{Nd}_"
# The same with combining marks (vowel signs of Indic scripts are marks).
WORD_WITH_MARKS = r"\p{L}\p{M}\p{Nd}_"


def with_boundaries(pattern: str, word: str = WORD) -> str:
    """Rewrite ``\\b`` and ``\\d`` of a pattern into explicit classes."""
    w = f"[{word}]"
    boundary = f"(?:(?<={w})(?!{w})|(?<!{w})(?={w}))"
    return pattern.replace(r"\b", boundary).replace(r"\d", "[0-9]")


def rule_label(text: Column, rules: Sequence[tuple[str, Sequence[str]]], word: str = WORD,
               default: str | None = None) -> Column:
    """First label whose patterns match ``text`` (already normalised)."""
    out = None
    for label, patterns in rules:
        rx = "|".join(f"(?:{with_boundaries(p, word)})" for p in patterns)
        cond = text.rlike(rx)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if default is not None else out
