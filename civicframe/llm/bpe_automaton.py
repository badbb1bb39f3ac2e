"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton starts with one state and an arc for each byte. Each merge
``u + v``, in order of rank, adds a gadget: the arcs labelled ``u`` now lead to a
copy of their target that lacks the arc ``v``, and an arc ``uv`` leads to where
``u`` and ``v`` led. What it accepts in the end are exactly the token sequences
that the merges produce, one for each text. A state depends only on the last
token read, and it differs from the state it was copied from by the arcs it
lacks. So the compiled tables hold, for each token, its two parts and the gadget
that made it, and for each pair of tokens the gadget that cut it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

from tokenizers import Tokenizer

from civicframe.llm.frames import Memo
from civicframe.llm.pieces import BYTE_LETTERS, SPACED_PIECES, is_common

#: Bytes that the cache of encoded pieces may hold. Finding a path takes far longer than looking one up,
#: and a corpus has several hundred thousand different words that come back.
PIECE_BYTES = 96 << 20


class TokenAutomaton:
    """Encodes and decodes as the vocabulary in ``spec`` (a tokenizer's JSON file) prescribes."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        vocab, merges = config["model"]["vocab"], config["model"]["merges"]
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        size = max(*vocab.values(), *special.values(), 0) + 1
        self.left, self.right, self.gadget = list(range(size)), list(range(size)), [-1] * size
        self.cut: dict[int, int] = {}
        self.size = size
        arcs = {name: token for name, token in vocab.items() if len(name) == 1}
        for rank, merge in enumerate(merges):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            u, v, uv = vocab[first], vocab[second], vocab[first + second]
            if first in arcs and second in arcs and self._open(u, v, rank):
                self.left[uv], self.right[uv], self.gadget[uv] = u, v, rank
                self.cut[u * size + v] = rank
                arcs[first + second] = uv
        self.follows = lru_cache(1 << 20)(self._open)
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        self.labels = [b""] * size
        for name, token in vocab.items():
            self.labels[token] = bytes(map(letters.__getitem__, name))
        for name, token in special.items():
            self.labels[token] = name.encode("utf-8")
        self.trie, self.shorter = self._trie(arcs.values())
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.splitter = Tokenizer.from_str(spec).pre_tokenizer
        self.pieces = Memo(self.run, PIECE_BYTES)

    def _open(self, before: int, token: int, limit: int = 1 << 60) -> bool:
        """Whether the state after ``before`` had an arc ``token`` ahead of gadget ``limit``."""
        while True:
            if self.cut.get(before * self.size + token, limit) < limit:
                return False
            made, other = self.gadget[before], self.gadget[token]
            if made < 0 and other < 0:
                return True
            if made > other:  # this state is a copy of the one after the last part
                before, limit = self.right[before], made
            else:  # this arc was made where its first part had one
                token, limit = self.left[token], other + 1

    def _trie(self, tokens: Iterable[int]) -> tuple[dict, list[int]]:
        """The bytes of the tokens one after the other, and for each token the longest other one that it begins with.

        Each node holds, at -1, the longest token on the way to it; that is -1 if there is none.
        """
        root, shorter = {-1: -1}, [-1] * self.size
        for token in sorted(tokens, key=lambda token: len(self.labels[token])):
            node, longest = root, -1
            for byte in self.labels[token]:
                longest = node[-1]
                node = node.setdefault(byte, {-1: longest})
            shorter[token], node[-1] = longest, token
        return root, shorter

    def run(self, piece: str) -> tuple[int, ...]:
        """The labels on the one accepted path for a pre-split piece.

        Each step tries the longest token first, then the shorter ones that it begins with.
        No prefix has two paths, so a position that was left is never reached again.
        """
        root, shorter, labels, follows = self.trie, self.shorter, self.labels, self.follows
        data, at = piece.encode("utf-8"), 0
        size, path = len(data), []
        while at < size:
            node = root
            for byte in data[at:]:
                if byte not in node:
                    break
                node = node[byte]
            token = node[-1]
            while token < 0 or path and not follows(path[-1], token):
                if token < 0:  # nothing fits here, so the last token was too long
                    token = path.pop()
                    at -= len(labels[token])
                token = shorter[token]
            path.append(token)
            at += len(labels[token])
        return tuple(path)

    def split(self, text: str) -> list[str]:
        """The pieces of a text without special tokens."""
        if is_common(text):
            return SPACED_PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; strings of special tokens count as those tokens."""
        ids: list[int] = []
        for part in self.special_pattern.split(text) if self.special and "<" in text else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.extend(chain.from_iterable(map(self.pieces.__getitem__, self.split(part))))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that the labels of ``ids`` spell."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def compiled(spec: str) -> TokenAutomaton:
    """The automaton of a vocabulary, compiled once in each Python worker."""
    return TokenAutomaton(spec)
