"""Packing tokenized documents into training sequences of a fixed length, by best fit.

Documents are sorted by length and matched with gaps, the unfilled ends of sequences, in
supersteps. Documents of one length are interchangeable, and so are gaps of one size. So a
superstep takes the documents of one length, longest first, sweeps from their length to
the next larger gaps, hands these out by the rank of a document within its length, and
updates the gaps. The sweep needs only the number of documents of each length, at most as
many counts as a sequence has tokens. Ranks are counted, and places looked up, on the cluster.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicframe.llm.frames import Memo, settled
from civicframe.llm.pieces import WORD_PIECES, byte_text

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Rows that one task ranks.
RANKED_TOGETHER = 50_000


class WordTokenizer:
    """Ids of lower-cased words; each word is looked up in the tokenizer once and then remembered."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        model = self.tokenizer.model
        self.packed = Memo(lambda word: np.array([t.id for t in model.tokenize(byte_text(word))], "<u4").tobytes())
        # Characters that normalization may combine, or lower-case by what follows them.
        self.plain = re.compile("[\\x00-\\u02ff\\u2010-\\u2027\\u2030-\\u205e]*")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if not (text.isascii() or self.plain.fullmatch(text)) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.packed.__getitem__, WORD_PIECES.findall(text.lower())))


@lru_cache(2)
def _tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)


def cut_documents(docs: DataFrame, spec: Broadcast, capacity: int, end_id: int) -> DataFrame:
    """The pieces of at most ``capacity`` tokens that each document gives, with a checksum of their ids.

    A document is its ids followed by ``end_id``, so null and empty texts give one token.
    """

    def cut(batches):
        tokenizer, end = _tokenizer(spec.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` documents of each length, as runs of documents.

    Each line is (length, rank of the first document, first sequence, documents per
    sequence, offset in the sequence): the next documents by rank fill one sequence
    after the other.
    """
    moves: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    opened = 0

    def add(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            placed = min(left, many * each)
            moves.append((length, rank, first, each, capacity - gap))
            full, rest = divmod(placed, each)
            add(gap - each * length, first, full)
            if rest:
                add(gap - rest * length, first + full, 1)
            add(gap, first + full + (rest > 0), many - full - (rest > 0))
            rank, left = rank + placed, left - placed
    return np.array(moves, dtype=np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every sequence is filled from 0 without gaps."""
    pieces = settled(pieces)
    buckets = 1 + pieces.count() // RANKED_TOGETHER
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    counts = settled(keyed.groupBy("length", "bucket").agg(F.count("*").alias("many")))
    by_length = {r.length: r.many for r in counts.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    moves = pieces.sparkSession.sparkContext.broadcast(best_fit(by_length, capacity))

    before = Window.partitionBy("length").orderBy("bucket")
    offsets = counts.select("length", "bucket", (F.sum("many").over(before) - F.col("many")).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.withColumn("rank", F.row_number().over(within)).join(offsets, ["length", "bucket"])

    def place(batches):
        length, rank, first, each, offset = moves.value.T
        order = np.lexsort((rank, length))
        starts = (length << 48 | rank)[order]
        for batch in batches:
            size, own = (batch.column(c).to_numpy() for c in ("length", "rank"))
            move = order[np.searchsorted(starts, size << 48 | own, side="right") - 1]
            sequence, slot = np.divmod(own - rank[move], each[move])
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(first[move] + sequence), pa.array(offset[move] + slot * size)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rank = (F.col("before") + F.col("rank") - 1).cast("long").alias("rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", rank).mapInArrow(
        place, PIECES + ", sequence_id long, offset long"
    )


def pack_documents(docs: DataFrame, spec: Broadcast, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Places every document in sequences of at most ``capacity`` tokens, in as few as best fit needs.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Only documents longer than ``capacity``
    are cut. Null and empty texts take one token; repeated rows are packed as often as they occur;
    an empty table gives an empty result.
    """
    return place_pieces(cut_documents(docs, spec, capacity, end_id), capacity)
