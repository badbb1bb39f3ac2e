"""String expressions, all evaluated inside the JVM (no Python workers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions._util import ColumnOrName, to_col

# Java regex classes: \s is ASCII white space, \p{L} any letter of any script.
_EDGE_SPACE = r"^\s+|\s+$"
_INNER_SPACE = r"\s+"
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_space(c: ColumnOrName) -> Column:
    """Remove surrounding white space (tabs and newlines too, unlike ``F.trim``)."""
    return F.regexp_replace(to_col(c), _EDGE_SPACE, "")


def normalize_name(c: ColumnOrName) -> Column:
    """Trim, collapse inner white space to one space and lower-case.

    Used to make hand-typed category names (species, industries) comparable:
    ``"  Pin   OAK "`` becomes ``"pin oak"``. Null stays null.
    """
    return F.lower(F.regexp_replace(strip_space(c), _INNER_SPACE, " "))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Letters are Unicode letters of any script; every other character is kept,
    so ``Douglas-fir`` gives ``Douglas-Fir`` and ``o'brien's OAK`` gives
    ``O'Brien'S Oak``. Unlike ``F.initcap`` a word starts after any non-letter,
    not only after a space. The text is split into alternating letter and
    non-letter runs, each run is cased, and the runs are joined again.
    """
    runs = F.regexp_extract_all(to_col(c), F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.when(to_col(c).isNotNull(), F.array_join(cased, ""))


def replace_literal(c: ColumnOrName, search: str, replacement: str) -> Column:
    """Replace every occurrence of a literal substring (no regex, no URL encoding)."""
    return F.replace(to_col(c), F.lit(search), F.lit(replacement))


def zero_pad(c: ColumnOrName, width: int = 2) -> Column:
    """Prefix ``width`` zeros and keep the last ``width`` characters.

    ``1`` gives ``01`` and ``123`` gives ``23``; ``F.lpad`` would keep the
    first characters instead.
    """
    return F.right(F.concat(F.lit("0" * width), to_col(c).cast("string")), F.lit(width))


def concat_key(*parts: ColumnOrName) -> Column:
    """Concatenate key parts; any null part makes the key null (unlike ``concat_ws``)."""
    return F.concat(*[to_col(p).cast("string") for p in parts])
