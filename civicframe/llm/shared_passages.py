"""Removing passages that an earlier document has too, found by recompression.

Recompression shortens texts in rounds. First each run of one word becomes a single symbol. Then, in
every round, pairs of neighbouring symbols do: the names of symbols are dealt to a left and a right side, and
each left symbol followed by a right one merges with it. A name is a function of what
it replaces, so all tasks name the same run or pair alike without meeting. Whether two symbols merge
depends on their names alone, so equal passages get equal symbols, except at their edges.

For each symbol the rounds keep track of the words that decided it. A window of words
is filed under one of the symbols that its own words decide: the one with the least name, where names of long
symbols come first, as two unrelated texts rarely share these. Equal windows therefore share a name. Neighbouring windows with one name form a segment; segments whose name only
one document has are done with, equal ones are the same passage, and the windows of the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.frames import Memo, text_blocks, written
from civicframe.llm.near_copies import word_hashes

#: Rounds of pairs. After 6 rounds a symbol stands for 6 words on average, and its own words and their
#: neighbours nearly always fit into a window.
ROUNDS = 6

_ONE, _TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The names of pairs of names."""
    value = first * _ONE + second
    value = (value ^ value >> np.uint64(32)) * _TWO
    return value ^ value >> np.uint64(29)


def recompress(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols left of a sequence of words: their names, and the first and last + 1 of the words that decide each.

    Both bounds never fall from one symbol to the next. The names of symbols that replace 6 words or
    more are less than all others, those of 3 to 5 words less than those of 2, and those of single words are greatest.
    """
    size = len(names)
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    ends = np.append(starts[1:], size)
    many = (ends - starts).astype(np.uint64)
    names = np.where(many > 1, named(names[starts], many), names[starts])
    words = np.ones(len(names), dtype=np.int64)  # a run counts as one, since it says little
    first, last = starts - 1, ends + 1  # a run is known by the words beside it
    for turn in range(ROUNDS):
        right = (names >> np.uint64(40 + turn) & np.uint64(1)).astype(bool)
        merged = np.append(~right[:-1] & right[1:], False)
        gone = np.concatenate([[False], merged[:-1]])
        # A symbol left alone is decided by its neighbour on the side where it could have merged, too.
        before, after = np.concatenate([[-1], first[:-1]]), np.append(last[1:], size + 1)
        first = np.where(right, before, first)
        last = np.where(merged, after, np.where(right, last, after))
        names = np.where(merged, named(names, np.append(names[1:], names[:1])), names)
        words = np.where(merged, words + np.append(words[1:], 0), words)
        names, words, first, last = names[~gone], words[~gone], first[~gone], last[~gone]
    rank = np.searchsorted([-6, -3, -2], -words).astype(np.uint64)
    return names >> np.uint64(2) | rank << np.uint64(62), first, last


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last]`` for each of the ranges, none of them empty."""
    power = np.frexp((last - first).astype(float))[1] - 1  # of two, the largest that fits
    least, level = np.empty(len(first), dtype=values.dtype), values
    for at in range(int(power.max(initial=0)) + 1):
        own = np.flatnonzero(power == at)
        least[own] = np.minimum(level[first[own]], level[last[own] - (1 << at)])
        if len(level) > 1 << at:
            level = np.minimum(level[: -(1 << at)], level[1 << at :])
    return least


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """A name for each ``width`` neighbouring words."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        names = named(names[:-step], names[step:])
        reach += step
    return names


def window_keys(names: np.ndarray, width: int) -> np.ndarray:
    """The name under which each window is filed: the least one that its words decide, of symbols or else of words."""
    symbols, first, last = recompress(names)
    starts = np.arange(len(names) - width + 1)
    low, high = np.searchsorted(first, starts), np.searchsorted(last, starts + width, side="right")
    keys = np.empty(len(starts), dtype=np.uint64)
    some = low < high
    keys[some] = least_between(symbols, low[some], high[some])
    rest = starts[~some]
    keys[~some] = least_between(names, rest, rest + width)
    return keys


def _joined(texts: list[str | None], hashes: Memo) -> tuple[np.ndarray, np.ndarray]:
    """The names of the words of all texts with a separator before, between and after them, and where each text starts."""
    found, starts, size = [np.array([1], dtype=np.uint64)], [], 1
    for at, text in enumerate(texts):
        words = (text or "").encode().split()
        found.append(np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words)))
        found.append(np.array([at + 2], dtype=np.uint64))
        starts.append(size)
        size += len(words) + 1
    return np.concatenate(found), np.array([*starts, size])


def segments(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``row``, ``start``, ``windows``, ``key`` and ``digest`` of each segment; short texts have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for block in (b for batch in batches for b in text_blocks(batch)):
            names, starts = _joined(block.column("text").to_pylist(), hashes)
            if len(names) < width:
                continue
            keys, windows = window_keys(names, width), window_names(names, width)
            places = np.arange(len(keys))
            owner = np.searchsorted(starts, places, side="right") - 1
            inside = (owner >= 0) & (places + width < starts[np.minimum(owner + 1, len(starts) - 1)])
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])
            new[1:] |= inside[1:] != inside[:-1]
            first = np.flatnonzero(new)
            many = np.diff(np.append(first, len(keys)))
            offsets = (places - np.repeat(first, many)).astype(np.uint64)
            digests = np.add.reduceat(named(windows, offsets), first)
            good = inside[first]
            first, rows = first[good], owner[first[good]]
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.column(c).take(pa.array(rows)) for c in ("doc_id", "row")),
                    pa.array((first - starts[rows]).astype(np.int32)),
                    pa.array(many[good].astype(np.int32)),
                    pa.array(keys[first].view(np.int64)),
                    pa.array(digests[good].view(np.int64)),
                ],
                ["doc_id", "row", "start", "windows", "key", "digest"],
            )

    return texts.mapInArrow(cut, "doc_id long, row int, start int, windows int, key long, digest long")


def _windows(found: DataFrame, width: int) -> DataFrame:
    """``key``, ``digest``, ``doc_id``, ``at`` and ``window``, a name, of all windows in the segments to ``compare``."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for block in (b for batch in batches for b in text_blocks(batch)):
            parts = []
            for doc_id, text, compare in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text", "compare"))):
                words = text.encode().split()
                for s in compare:
                    own = words[s["start"] : s["start"] + s["windows"] + width - 1]
                    names = window_names(np.fromiter(map(hashes.__getitem__, own), dtype=np.uint64, count=len(own)), width)
                    same = [np.full(len(names), v) for v in (s["key"], s["digest"], doc_id)]
                    parts.append((*same, np.arange(len(names), dtype=np.int32), names.view(np.int64)))
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "digest", "doc_id", "at", "window"])

    return found.mapInArrow(name, "key long, digest long, doc_id long, at int, window long")


def later_spans(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``row`` and ``spans`` (first word and last + 1) of what earlier documents have too.

    ``texts`` has ``doc_id``, ``row`` (which tells texts with one id apart) and ``text``.
    """
    found = written(segments(texts, width))
    ids = F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    mixed = (F.min("digest") != F.max("digest")).alias("mixed")
    keys = written(found.groupBy("key").agg(*ids, mixed).where("earliest < latest").drop("latest"))
    shared = written(found.join(keys, "key"))

    # Equal segments are the same passage, so all but those of its first document go. What is left of segments
    # that only share a name is compared window by window, with one segment for each passage.
    place = F.struct("doc_id", "row", "start", "windows")
    kinds = written(shared.where("mixed").groupBy("key", "digest").agg(F.min(place).alias("first")))
    known = kinds.select("key", "digest", F.col("first.doc_id").alias("own"))
    judged = shared.join(known, ["key", "digest"], "left").withColumn("own", F.coalesce("own", "earliest"))
    whole = judged.where("doc_id > own").select(
        "doc_id", "row", F.col("start").alias("from"), (F.col("start") + F.col("windows") + width - 1).alias("to")
    )

    segment = F.struct("key", "digest", "first.start", "first.windows")
    lists = kinds.groupBy("first.doc_id", "first.row").agg(F.collect_list(segment).alias("compare"))
    windows = written(_windows(texts.join(lists, ["doc_id", "row"]).select("doc_id", "text", "compare"), width))
    several = windows.groupBy("key", "window").agg(*ids).where("earliest < latest").drop("latest")
    again = windows.join(written(several), ["key", "window"]).where("doc_id > earliest").select("key", "digest", "at")
    first = shared.where("mixed").join(again, ["key", "digest"]).join(known, ["key", "digest"]).where("doc_id = own")
    start = F.col("start") + F.col("at")
    parts = first.select("doc_id", "row", start.alias("from"), (start + width).alias("to"))
    return whole.unionByName(parts).groupBy("doc_id", "row").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def without_shared_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Removes every word covered by ``width`` words in a row that a document with a smaller id has too.

    One row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words left, joined by one
    space) and ``kept_sha256``. Words are separated by ASCII white space and otherwise compared as they are. Passages
    are judged on the input, so the first document that has one keeps it, and so do several rows with its id. Null and
    empty texts have no words. Rows without an id stay whole, and nothing is removed because of them. An
    empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("row"), "text")
    spans = later_spans(texts.where("doc_id is not null and text is not null"), width)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in text_blocks(batch)):
            sizes, removed, kept = [], [], []
            for text, spans in zip(block.column("text").to_pylist(), block.column("spans").to_pylist()):
                words, parts, at = (text or "").encode().split(), [], 0
                for first, last in sorted((s["from"], s["to"]) for s in spans or []):
                    parts += words[at:first]
                    at = max(at, last)
                parts += words[at:]
                sizes.append(len(words))
                removed.append(len(words) - len(parts))
                kept.append(b" ".join(parts))
            digests = [sha256(k).hexdigest() for k in kept]
            columns = [pa.array(sizes), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"]
            )

    schema = "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    return texts.join(spans, ["doc_id", "row"], "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)
