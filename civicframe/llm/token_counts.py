"""Counting tokens with finite-state transducers whose state maps are composed in parallel.

A first transducer of eight states reads a text as a row of character classes and
marks where a piece begins. The text is cut into chunks of equal length, all read at
once: each chunk gives a map from the state before it to the state after it. A prefix
scan composes these maps, which yields the state that each chunk really starts in.
At the end of a piece, the transition emits the number of tokens that the automaton
of the vocabulary makes of it.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.bpe_automaton import TokenAutomaton, compiled
from civicframe.llm.frames import Memo, per_text
from civicframe.llm.pieces import COMMON, LETTERS, NUMBERS, SPACES, is_common

#: Classes of characters. A space that a piece may begin with, and other white space, count
#: as ``JOIN`` and ``LONE`` where something else follows, as ``SPACE`` elsewhere. An apostrophe
#: is ``SHORT`` before s, t, m or d and ``LONG`` before re, ve or ll.
LETTER, NUMBER, SIGN, SPACE, JOIN, LONE, SHORT, LONG = range(8)
#: States by what came before: the kind of the open piece, or the letters that a contraction lacks.
FRESH, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_SPACE, AFTER_JOIN, LACKS_1, LACKS_2 = range(8)
#: Lines are states, columns classes; +8 where the character begins a piece.
TRANSITIONS = np.array(
    [
        [9, 10, 11, 12, 13, 8, 14, 15],
        [1, 10, 11, 12, 13, 8, 14, 15],
        [9, 2, 11, 12, 13, 8, 14, 15],
        [9, 10, 3, 12, 13, 8, 3, 3],
        [9, 10, 11, 4, 13, 8, 14, 15],
        [1, 2, 3, 12, 13, 8, 3, 3],
        [0, 0, 0, 0, 0, 0, 0, 0],
        [6, 6, 6, 6, 6, 6, 6, 6],
    ],
    dtype=np.uint8,
).T.copy()
CHUNK = 256


def _class_table() -> np.ndarray:
    table = np.full(max(COMMON) + 1, SIGN, dtype=np.uint8)
    for kind, members in ((LETTER, LETTERS), (NUMBER, NUMBERS), (SPACE, SPACES)):
        pattern = re.compile(f"[{members}]")
        table[[c for c in COMMON if pattern.match(chr(c))]] = kind
    return table


CLASSES = _class_table()


def classes_of(codes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The class of each character; ``last`` marks the last one of each text."""
    kinds = CLASSES[codes]
    after = np.roll(codes, -1)
    after[last] = 32
    spaces = np.flatnonzero((kinds == SPACE) & (CLASSES[after] != SPACE))
    kinds[spaces] = np.where(codes[spaces] == 32, JOIN, LONE)
    quotes = np.flatnonzero(codes == ord("'"))
    for at, one in zip(quotes.tolist(), after[quotes].tolist()):
        two = int(after[at + 1]) if at + 1 < len(after) else 32
        if chr(one) in "stmd":
            kinds[at] = SHORT
        elif chr(one) + chr(two) in ("re", "ve", "ll"):
            kinds[at] = LONG
    return kinds


def piece_starts(kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces begin, by chunks whose state maps a prefix scan composes; ``first`` begins each text."""
    size = len(kinds)
    chunks = -(-size // CHUNK)
    # A text begins afresh: its first character has a column of its own, the one of the state FRESH.
    symbols = np.zeros(chunks * CHUNK, dtype=np.uint8)
    symbols[:size] = kinds
    symbols[first] += 8
    by_step = symbols.reshape(chunks, CHUNK).T.copy()
    moves = np.vstack([TRANSITIONS, np.repeat(TRANSITIONS[:, :1], 8, axis=1)]).ravel()
    state_after = moves & 7

    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    for step in by_step:
        maps = state_after[(step.astype(np.intp) * 8)[:, None] + maps]
    reach = 1
    while reach < chunks:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.intp)

    begins = np.empty((CHUNK, chunks), dtype=bool)
    for step, out in zip(by_step, begins):
        move = moves[step.astype(np.intp) * 8 + state]
        np.greater(move, 7, out=out)
        state = (move & 7).astype(np.intp)
    return np.flatnonzero(begins.T.ravel()[:size])


class TokenCounter:
    """Counts the tokens of whole texts without making their ids."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton
        self.tokens_of = Memo(lambda piece: len(automaton.run(piece)))

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; strings of special tokens count as one token."""
        counts = np.zeros(len(texts), dtype=np.int64)
        parts, owners = [], []
        for at, text in enumerate(texts):
            if not is_common(text):
                counts[at] = len(self.automaton.encode(text))
            elif "<" in text:
                found = self.automaton.special_pattern.split(text)
                counts[at] = len(found) // 2
                parts += found[::2]
                owners += [at] * (len(found) // 2 + 1)
            else:
                parts.append(text)
                owners.append(at)
        kept = [(p, o) for p, o in zip(parts, owners) if p]
        if kept:
            parts, owners = zip(*kept)
            ends = np.cumsum([len(p) for p in parts])
            joined = "".join(parts)
            codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
            firsts = np.concatenate([[0], ends[:-1]])
            starts = piece_starts(classes_of(codes, ends - 1), firsts)
            bounds = [*starts.tolist(), len(joined)]
            emitted = [self.tokens_of[joined[a:b]] for a, b in pairwise(bounds)]
            of_part = np.add.reduceat(np.array(emitted), np.searchsorted(starts, firsts))
            np.add.at(counts, np.array(owners), of_part)
        return counts


def count_tokens(docs: DataFrame, spec: Broadcast, limit: int = 1024) -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every text.

    One row for each row of ``docs``, repeated and null ids included; null and empty
    texts have no bytes and no tokens.
    """

    def start():
        counter = TokenCounter(compiled(spec.value))
        return lambda texts: ([len(t.encode()) for t in texts], counter.count(texts))

    counts = per_text(docs, "n_bytes long, n_tokens long", start)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
