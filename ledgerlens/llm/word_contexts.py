"""How likely the next word of a text is after the one before it.

Every frequent word has a binary code, shorter the more frequent it is; all
other words share one more code, and what they are is told apart elsewhere. Each
bit of a code is predicted by what followed in all texts and by what followed
the word before. Logistic mixing adds both opinions up. Its weights are chosen
by how often the context was seen, and follow the mistakes.

What follows in all texts is known exactly, from the words' frequencies. What
follows a word is counted in a table of hashed contexts, which grows with the
training texts up to 2 ** MOST_BITS slots, as every task holds it. Contexts that
meet in a slot are counted together; the weights learn how far such counts help.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FEWEST_BITS, MOST_BITS, TOKENS_A_SLOT = 18, 22, 4
#: Words whose codes are unfolded at a time: their arrays fit into a processor's cache.
CHUNK = 1 << 13
#: Counts are kept as one byte: exact below EXACT, then eight steps for each doubling.
EXACT = 64
COUNTS = np.where(np.arange(256) < EXACT, np.arange(256), EXACT * 2.0 ** ((np.arange(256) - EXACT) / 8))
SEEN = [1, 2, 4, 8, 16, 64, 256]
GATES = len(SEEN) + 1
#: Weights (predictor, gate) before any text is seen, and the evidence they count for.
START, PRIOR = np.repeat([[1.0], [0.0]], GATES, axis=1), 20.0
UNSEEN = 0.2
ONE_BIT = np.uint32(1)


class Answers(NamedTuple):
    """By bit and the counts of ones and zeros, as one number: the log odds of
    that bit, and the gate: how often the context was seen."""

    odds: np.ndarray
    gate: np.ndarray

    @classmethod
    def of(cls, own: int) -> Answers:
        """With ``own`` = 1, the bit itself is taken out of its count."""
        odds, gate = [], []
        for bit in (0, 1):
            counts = [c.reshape(-1) for c in np.meshgrid(COUNTS, COUNTS, indexing="ij")][::-1]
            counts[bit] = np.maximum(counts[bit] - own, 0)
            odds.append(np.log((counts[bit] + UNSEEN) / (counts[1 - bit] + UNSEEN)))
            gate.append(np.digitize(counts[0] + counts[1], SEEN))
        return cls(np.concatenate(odds).astype("f4"), np.concatenate(gate).astype("u1"))


SCORING, LEARNING = Answers.of(0), Answers.of(1)


class Codes(NamedTuple):
    """The bits of all words one after the other: where each word's start, and
    for every bit a hash of its place in the code tree with the bit itself last,
    and its log odds by the frequencies of words, with and without the word itself."""

    starts: np.ndarray
    marks: np.ndarray
    usual: np.ndarray
    others: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Codes:
        """Shortest codes for words of these frequencies."""
        n = len(counts)
        above, side, total = np.zeros(2 * n - 1, "i8"), np.zeros(2 * n - 1, "i8"), np.zeros(2 * n - 1)
        total[:n] = counts
        heap = [(int(c), k) for k, c in enumerate(counts)]
        heapq.heapify(heap)
        for inner in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left] = above[right] = inner
            side[right], total[inner] = 1, a + b
            heapq.heappush(heap, (a + b, inner))
        word = at = np.arange(n)
        found = [(word[:0], at[:0])]
        while len(word := word[at < 2 * n - 2]):
            at = at[at < 2 * n - 2]
            found.append((word, at))
            at = above[at]
        word, at = map(np.concatenate, zip(*found))
        at = at[np.argsort(word, kind="stable")]
        taken, other = total[at], total[above[at]] - total[at]
        odds = [np.log((np.maximum(taken - own, 0) + UNSEEN) / (other + UNSEEN)).astype("f4") for own in (0, 1)]
        return cls(np.concatenate([[0], np.cumsum(np.bincount(word, minlength=n))]), (above[at].astype("u4") * np.uint32(0xC2B2AE35) & ~ONE_BIT) + side[at].astype("u4"), *odds)


def no_evidence() -> np.ndarray:
    """Evidence by gate for START alone."""
    return np.tile(PRIOR * np.eye(len(START)), (GATES, 1, 1))


def table_size(tokens: float) -> int:
    """Slots of the table, a power of two."""
    return 1 << int(np.clip(np.ceil(np.log2(tokens / TOKENS_A_SLOT + 1)), FEWEST_BITS, MOST_BITS))


def unfolded(codes: Codes, ids: np.ndarray, doc: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The code bits of the words of texts, ``doc`` being the text of each word:
    (words, where each code starts, number in ``codes``, bit, slot)."""
    before = np.ones(len(ids), "u4")
    before[1:] += np.where(doc[1:] == doc[:-1], ids[:-1] + 1, 0).astype("u4")
    before *= np.uint32(0x9E3779B1)
    before ^= before >> np.uint32(15)
    shift = np.uint32(33 - size.bit_length())
    for at in range(0, len(ids), CHUNK):
        part = slice(at, at + CHUNK)
        first = codes.starts.take(ids[part])
        length = codes.starts.take(ids[part] + 1) - first
        starts = np.cumsum(length) - length
        where = np.repeat(first - starts, length)
        where += np.arange(len(where))
        marks = codes.marks.take(where)
        bit = marks & ONE_BIT
        slot = np.repeat(before[part], length)
        slot ^= marks - bit
        slot *= np.uint32(0x27D4EB2F)
        slot >>= shift
        if len(where):
            yield part, starts, where, bit, slot


def count(codes: Codes, ids: np.ndarray, doc: np.ndarray, table: np.ndarray) -> None:
    """Add the bits of texts to ``table`` (slot, bit)."""
    for *_, bit, slot in unfolded(codes, ids, doc, len(table)):
        np.add.at(table.reshape(-1), (slot * np.uint32(2) + bit).astype("i8"), np.int32(1))


def packed(counts: np.ndarray) -> np.ndarray:
    """Counts as bytes, see COUNTS."""
    return np.where(counts < EXACT, counts, np.minimum(np.rint(EXACT + 8 * np.log2(np.maximum(counts, EXACT) / EXACT)), 255)).astype("u1")


def likelihoods(codes: Codes, ids: np.ndarray, doc: np.ndarray, table: np.ndarray, weights: np.ndarray, evidence: np.ndarray | None = None) -> np.ndarray:
    """Natural log of the probability of each word's code after the word before.
    ``table`` has both packed counts of a slot as one number. With ``evidence``
    the weights follow the texts first."""
    if evidence is not None:
        follow(codes, ids, doc, table, weights, evidence)
    out, light = np.zeros(len(ids)), weights.astype("f4")
    share, opinion = light[0].take(SCORING.gate), light[1].take(SCORING.gate) * SCORING.odds
    for part, starts, where, bit, slot in unfolded(codes, ids, doc, len(table)):
        seen = (table.take(slot) + (bit << np.uint32(16))).astype("i8")
        odds = share.take(seen) * codes.usual.take(where) + opinion.take(seen)
        wrong = np.exp(-np.clip(odds, -16, 16, out=odds))
        wrong += 1
        out[part] = -np.add.reduceat(np.log(wrong), starts)
    return out


def follow(codes: Codes, ids: np.ndarray, doc: np.ndarray, table: np.ndarray, weights: np.ndarray, evidence: np.ndarray) -> None:
    """Let the weights follow the errors made in texts that are among those
    counted: each bit is taken out of its counts. ``evidence`` is by gate,
    predictor and predictor."""
    for _, _, where, bit, slot in unfolded(codes, ids, doc, len(table)):
        seen = (table.take(slot) + (bit << np.uint32(16))).astype("i8")
        gate = LEARNING.gate.take(seen)
        order = np.argsort(gate, kind="stable")
        known = np.stack([codes.others.take(where).take(order), LEARNING.odds.take(seen).take(order)])
        slope, ends = np.zeros((GATES, len(weights))), np.cumsum(np.bincount(gate, minlength=GATES))
        for g, (a, b) in enumerate(zip([0, *ends], ends)):
            if a < b:
                here, (usual, after) = known[:, a:b], weights[:, g].astype("f4")
                error = 1 - 1 / (1 + np.exp(-np.clip(usual * here[0] + after * here[1], -16, 16)))
                evidence[g] += here * (error * (1 - error)) @ here.T
                slope[g] = here @ error
        weights += np.linalg.solve(evidence, slope[..., None])[..., 0].T


def earlier(ids: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How often each word has occurred before in its text."""
    key = doc * (int(ids.max(initial=0)) + 1) + ids
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=-1))
    out = np.empty(len(ids), "i8")
    out[order] = np.arange(len(ids)) - np.repeat(new, np.diff(new, append=len(ids)))
    return out
