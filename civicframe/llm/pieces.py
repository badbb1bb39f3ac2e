"""Splitting text into the pieces that byte-pair merges are applied to.

``re`` knows no Unicode categories, but is twice as fast as engines that do. So
the letters and numbers of the common blocks are spelled out as classes, and
``is_common`` tells whether a text stays within them.
"""

from __future__ import annotations

import re
from unicodedata import category

#: Latin, Greek and Cyrillic letters with their marks, and general punctuation.
COMMON = [*range(0x530), *range(0x2000, 0x2070)]
SPACES = "\\t-\\r \\x85\\xa0\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f"


def _members(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in COMMON if category(chr(c))[0] == kind)


LETTERS, NUMBERS = _members("L"), _members("N")

_UNCOMMON = re.compile("[^\\x00-\\u052f\\u2000-\\u206f]")

#: Contractions; letters, numbers or other signs, each with one leading space; white space.
SPACED_PIECES = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
#: Contractions, letters, single digits and other signs; white space is dropped.
WORD_PIECES = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")


def is_common(text: str) -> bool:
    return text.isascii() or not _UNCOMMON.search(text)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (chr(256 + n) for n in range(256))
    return {b: chr(b) if b in printable else next(others) for b in range(256)}


BYTE_LETTERS = _byte_letters()


def byte_text(piece: str) -> str:
    """``piece`` in the alphabet of a byte-level vocabulary, one letter for each byte."""
    return piece.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
