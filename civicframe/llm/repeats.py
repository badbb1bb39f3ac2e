"""Removing long passages that occur more than once, with run-length compressed text indexes.

Two equal passages of ``width`` bytes have the same smallest hash among their short
substrings. So texts are cut into segments whose passages share that hash, and only
segments with equal hashes can repeat each other. Equal segments repeat as a whole. One of
each kind of the others goes into an index: a Burrows-Wheeler transform, of which the
ends of runs are sampled. Within a run all passages go on to the left in the same way, so each
long match begins at the end of a run. Streaming the matches sampled there over the
text marks every byte that a repeated passage covers.

A passage that very many texts share gives more segments with one hash than an index takes. These
segments are cut again by the smallest hash among longer substrings. Equal passages still share it, but
passages that only lie beside a common one no longer do. Each time fewer passages are left in doubt, and in the
end the substrings are as long as the passages, so that equal hashes alone tell which of them repeat.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.llm.frames import text_blocks, written

#: Bytes of the substrings whose smallest hash first assigns a passage, and bytes of text in one index.
SEED, INDEX_BYTES = 64, 500_000
#: No byte of UTF-8 has this value, so it ends a segment.
END = 0xFF


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def substring_hashes(data: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of each substring of ``width`` bytes."""
    hashes = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        reach += step
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def segments_of(data: bytes, width: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The segments of a text of at least ``width`` bytes: starts, numbers of passages, keys, and if they may repeat themselves.

    A segment's passages start one byte apart and have the same smallest hash, the segment's key. Two
    of them can only be equal if the segment has that hash in two places, be it in one passage or one after the other.
    """
    hashes = substring_hashes(data, seed)
    # The low bits make room for positions: the first and the last place of the smallest hash.
    places, low = np.arange(len(hashes), dtype=np.uint64), np.uint64((1 << 24) - 1)
    high = hashes & ~low
    first = sliding_least(high | (places & low), width - seed + 1)
    last = sliding_least(high | (~places & low), width - seed + 1)
    place = places[: len(first)] + ((first - places[: len(first)]) & low)
    least = hashes[place]
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    passages = np.diff(np.append(starts, len(least)))
    twice = np.logical_or.reduceat((first & low) != (~last & low), starts) | (place[starts] != place[starts + passages - 1])
    return starts, passages, least[starts].view(np.int64), twice


def text_segments(texts: DataFrame, width: int, seed: int) -> DataFrame:
    """``row``, ``starts``, ``passages``, ``key``, ``twice`` and ``digest`` of every segment; shorter texts have none.

    Equal segments of one text, as a line gives that it repeats over and over, are one row with several starts.
    """

    def cut(batches):
        for batch in batches:
            for row, data in zip(batch.column("row"), batch.column("bytes")):
                data = data.as_py()
                starts, passages, keys, twice = segments_of(data, width, seed)
                ends = (starts + passages + width - 1).tolist()
                digests = b"".join(blake2b(data[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends))
                digests = np.frombuffer(digests, dtype=np.int64)
                order = np.lexsort((starts, digests, keys))
                first = np.flatnonzero(np.append(True, (np.diff(keys[order]) != 0) | (np.diff(digests[order]) != 0)))
                places = pa.LargeListArray.from_arrays(np.append(first, len(order)), starts[order])
                columns = [column[order[first]] for column in (passages, keys, twice, digests)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), row.as_py())), places.cast(pa.list_(pa.int64())), *map(pa.array, columns)],
                    ["row", "starts", "passages", "key", "twice", "digest"],
                )

    long = texts.where(F.octet_length("bytes") >= width)
    return long.mapInArrow(cut, "row long, starts array<long>, passages long, key long, twice boolean, digest long")


def sorted_ranks(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the values and the rank of each; equal values have equal ranks."""
    size = len(packed)
    if size < 1 << 21:  # a value of 42 bits and its place fit into one number, which sorts much faster
        both = np.sort(packed << np.uint64(21) | np.arange(size, dtype=np.uint64))
        order, values = (both & np.uint64((1 << 21) - 1)).astype(np.int64), both >> np.uint64(21)
    else:
        order = np.argsort(packed)
        values = packed[order]
    rank = np.empty(size, dtype=np.int32)
    rank[order] = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
    return order, rank


def covered(segments: list[bytes], width: int) -> list[list[tuple[int, int]]]:
    """The spans of each segment that passages of ``width`` bytes cover which the segments hold more than once."""
    text = np.frombuffer(b"".join(s + bytes([END]) for s in segments), dtype=np.uint8)
    size, longest = len(text), max(map(len, segments))
    ends = np.cumsum([len(s) + 1 for s in segments])

    # Sort the suffixes by their first 5 bytes, then by twice as many again and again.
    first = np.concatenate([text, np.zeros(4, dtype=np.uint8)]).astype(np.uint64)
    packed = np.zeros(size, dtype=np.uint64)
    for at in range(5):
        packed = packed << np.uint64(8) | first[at : at + size]
    bits = np.uint64(21 if size < 1 << 21 else 32)
    levels, reach = [], 5
    while True:
        order, rank = sorted_ranks(packed)
        levels.append((reach, rank))
        if reach > longest or rank[order[-1]] == size - 1:
            break
        packed = rank.astype(np.uint64) << bits
        packed[:-reach] |= rank[reach:].astype(np.uint64) + np.uint64(1)
        reach *= 2

    # Where the byte before the suffix changes, one run of the transform ends and another begins.
    # Segments begin apart from each other, so each of their ends is a run of its own.
    before = text[order - 1]
    heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == END)) + 1
    samples = np.unique(np.concatenate([[0, size - 1], heads - 1, heads]))
    longest_match = np.zeros(len(samples), dtype=np.int64)
    for step in (-1, 1):
        near = samples + step
        inside = (near >= 0) & (near < size)
        a, b = order[samples[inside]], order[near[inside]]
        length = np.zeros(len(a), dtype=np.int64)
        for reach, rank in reversed(levels):
            x, y = a + length, b + length
            fits = (x < size) & (y < size)
            same = np.zeros(len(a), dtype=bool)
            same[fits] = rank[x[fits]] == rank[y[fits]]
            length[same] += reach
        open_matches = np.ones(len(a), dtype=bool)
        for _ in range(4):  # what is left is shorter than the smallest level
            x, y = np.minimum(a + length, size - 1), np.minimum(b + length, size - 1)
            open_matches &= (text[x] == text[y]) & (a + length < size) & (b + length < size)
            length += open_matches
        longest_match[inside] = np.maximum(longest_match[inside], length)

    at = order[samples]
    stop = np.minimum(at + longest_match, ends[np.searchsorted(ends, at, side="right")] - 1)
    return _spans(at, stop, width, size, ends)


def _spans(at: np.ndarray, stop: np.ndarray, width: int, size: int, ends: np.ndarray) -> list[list[tuple[int, int]]]:
    """Merges the matches of ``width`` bytes or more and deals them out to the segments."""
    long = stop - at >= width
    change = np.bincount(at[long], minlength=size + 1) - np.bincount(stop[long], minlength=size + 1)
    inside = np.concatenate([[False], np.cumsum(change) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    found: list[list[tuple[int, int]]] = [[] for _ in ends]
    owners = np.searchsorted(ends, edges[:, 0], side="right")
    begins = np.concatenate([[0], ends[:-1]])
    for owner, (a, b) in zip(owners.tolist(), edges.tolist()):
        found[owner].append((a - int(begins[owner]), b - int(begins[owner])))
    return found


def unbroken(spans: Column) -> Column:
    """The unbroken runs (``from``, ``to``) that an array of such spans makes up."""
    empty = F.array().cast("array<struct<from:bigint,to:bigint>>")

    def add(runs, s):
        last = F.element_at(runs, -1)
        longer = F.array(F.struct(last["from"].alias("from"), F.greatest(last["to"], s["to"]).alias("to")))
        joins = (F.size(runs) > 0) & (s["from"] <= F.get(runs, F.size(runs) - 1)["to"])
        return F.when(joins, F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), longer)).otherwise(F.concat(runs, F.array(s)))

    return F.aggregate(F.array_sort(spans), empty, add)


def merged_spans(spans: DataFrame) -> DataFrame:
    """``row`` and ``spans``, an array of the unbroken runs that the ``from`` and ``to`` of each row make up."""
    return spans.groupBy("row").agg(unbroken(F.collect_set(F.struct("from", "to"))).alias("spans"))


def repeated_spans(texts: DataFrame, width: int, seed: int) -> DataFrame:
    """``row``, ``from`` and ``to`` (first and last + 1) of the bytes in repeated passages.

    ``texts`` has ``row``, a number for each text that only identical rows share, and ``bytes``.
    """
    found = written(text_segments(texts, width, seed))
    mixed = (F.min("digest") != F.max("digest")) | F.max("twice")
    keys = found.groupBy("key").agg(F.sum(F.size("starts")).alias("many"), mixed.alias("mixed")).where("many > 1 or mixed")
    shared = written(found.join(written(keys.select("key", "mixed")), "key"))
    span = lambda first, last: F.struct(first.cast("long").alias("from"), last.cast("long").alias("to"))
    length = F.col("passages") + width - 1
    if seed == width:  # all passages with one key are equal
        return shared.select("row", F.inline(unbroken(F.transform("starts", lambda s: span(s, s + length)))))

    # Segments that are equal repeat as a whole. One of each kind may overlap segments of other kinds; what it
    # holds twice itself adds nothing then, so each segment meets one array: a single span, or those that it alone has.
    kinds = written(
        shared.groupBy("key", "digest").agg(
            F.sum(F.size("starts")).alias("many"),
            F.first("mixed").alias("mixed"),
            F.min(F.struct("row", F.get("starts", F.lit(0)).alias("start"), "passages")).alias("at"),
        )
    )
    length = F.col("at.passages") + width - 1
    whole = kinds.where("many > 1").select("key", "digest", F.array(span(F.lit(0), length)).alias("spans"))
    sizes = written(kinds.where("mixed").groupBy("key").agg(F.sum(length).alias("size")))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    flags = (F.col("many") > 1).alias("whole"), (F.col("size") > INDEX_BYTES).alias("crowded")
    segment = F.struct("key", "digest", "at.start", length.alias("length"), *flags)
    lists = kinds.where("mixed").join(sizes, "key").groupBy("at.row").agg(F.collect_list(segment).alias("segments"))

    def cut(batches):
        for batch in batches:
            for data, segments in zip(batch.column("bytes"), batch.column("segments")):
                data, segments = data.as_py(), segments.as_py()
                columns = {
                    "key": pa.array([s["key"] for s in segments], pa.int64()),
                    "digest": pa.array([s["digest"] for s in segments], pa.int64()),
                    "whole": pa.array([s["whole"] for s in segments]),
                    "crowded": pa.array([s["crowded"] for s in segments]),
                    "bytes": pa.array([data[s["start"] : s["start"] + s["length"]] for s in segments], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    pieces = texts.join(lists, "row").select("bytes", "segments")
    pieces = written(pieces.mapInArrow(cut, "key long, digest long, whole boolean, crowded boolean, bytes binary"))

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["key", "digest"])
        spans = covered(rows["bytes"].tolist(), width)
        spans = [[{"from": a, "to": b} for a, b in own] for own in spans]
        return rows[["key", "digest"]].assign(spans=spans)[[bool(own) and not w for own, w in zip(spans, rows["whole"])]]

    index = F.pmod(F.xxhash64("key"), F.lit(1 + total // INDEX_BYTES)).alias("index")
    single = pieces.where("not crowded").select("key", "digest", "whole", "bytes", index)
    partial = single.groupBy("index").applyInPandas(mark, "key long, digest long, spans array<struct<from:long,to:long>>")
    crowded = pieces.where("crowded").select("key", "digest", "whole", "bytes", F.xxhash64("key", "digest").alias("row"))
    if not crowded.isEmpty():
        again = merged_spans(repeated_spans(crowded.select("row", "bytes"), width, width - (width - seed) // 4))
        again = crowded.where("not whole").select("row", "key", "digest").distinct().join(again, "row").select("key", "digest", "spans")
        partial = partial.unionByName(again)
    found = shared.select("row", "starts", "key", "digest").join(whole.unionByName(partial), ["key", "digest"])
    moved = F.transform("starts", lambda s: F.transform("spans", lambda own: span(s + own["from"], s + own["to"])))
    return found.select("row", F.inline(unbroken(F.flatten(moved))))


def without_repeats(docs: DataFrame, width: int = 400, carried: tuple[str, ...] = ()) -> DataFrame:
    """Removes every byte covered by ``width`` bytes that also start elsewhere in the texts.

    One row for each row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (unbroken runs
    removed), ``kept`` (the bytes left, which may end inside a character) and ``kept_sha256``. Passages are
    judged on the input, so all copies go; matches don't cross texts. Null and empty texts have no bytes.
    The ``carried`` columns stay as they are.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carried, "text").select("*", row)
    data = texts.select("row", F.encode("text", "UTF-8").alias("bytes"))
    spans = merged_spans(repeated_spans(data, width, min(SEED, width)))

    def remove(batches):
        for batch in (block for whole in batches for block in text_blocks(whole)):
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, at, parts, count = (text.as_py() or "").encode(), 0, [], 0
                for first, last in sorted((s["from"], s["to"]) for s in spans.as_py() or []):
                    if first > at or not count:
                        parts.append(data[at:first])
                        count += 1
                    at = max(at, last)
                parts.append(data[at:])
                kept.append(b"".join(parts))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                runs.append(count)
            digests = [sha256(k).hexdigest() for k in kept]
            columns = [pa.array(sizes), pa.array(removed), pa.array(runs), pa.array(kept, pa.binary()), pa.array(digests)]
            names = ["doc_id", *carried, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names[: 1 + len(carried)]), *columns], names)

    fields = [f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in ("doc_id", *carried)]
    schema = ", ".join(fields) + ", n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return texts.join(spans, "row", "left").select("doc_id", *carried, "text", "spans").mapInArrow(remove, schema)
