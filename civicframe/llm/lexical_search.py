"""Ranked word search: the documents that fit each of many search texts best.

A document is a vector of the impacts of its words, a search text one of word weights, and the score
their product. Documents are dealt out by the length of their vectors, longest first, so
that neighbours form buckets of about equal length. The first buckets give each search text
a score that its last hit must reach. By Cauchy-Schwarz a product is no larger than the product of the
lengths, which rules out whole buckets for a text. Within a bucket only the lists of
the text's heaviest words are read; the lengths of what is left of both vectors bound the rest of the product.
The few documents that may still reach the score are scored again in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicframe.llm.frames import per_text, settled

#: Characters of search texts that are looked for at a time; a longer one is looked for alone.
SEARCH_CHARS = 2_000_000
#: Documents in one bucket, and the share of a text's squared length that its heaviest words make up.
BUCKET, FOCUS = 4096, 0.6
#: The documents whose scores set the first bounds: those with the longest vectors.
FIRST = 20_000

#: Letters and digits of ASCII, in lower case, and all bytes of other characters; the rest separates words.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0x20 for b in range(256)
)
HITS = "item int, doc_id long, score long"


def words(text: str) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a text, with A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split()


def word_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_words`` and the documents' words that the vocabulary has: ``places`` there and ``counts``."""

    def start():
        def count(texts):
            sizes, places, counts = [], [], []
            for text in texts:
                found = words(text)
                known = sorted((vocabulary[w], c) for w, c in Counter(found).items() if w in vocabulary)
                sizes.append(len(found))
                places.append(np.array([p for p, _ in known], dtype=np.int32).tobytes())
                counts.append(np.array([c for _, c in known], dtype=np.int32).tobytes())
            return sizes, places, counts

        return count

    return per_text(docs, "n_words long, places binary, counts binary", start)


class Corpus:
    """What scores need to know of all documents: their number, their words' number, and each word's weight."""

    def __init__(self, n_docs: int, n_words: int, holders: np.ndarray):
        self.n_docs, self.n_words = n_docs, n_words
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders], dtype=np.int64)


def _statistics(vectors: DataFrame, vocabulary: int) -> Corpus:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            places = np.frombuffer(b"".join(batch.column("places").to_pylist()), dtype=np.int32)
            total += np.bincount(places, minlength=vocabulary)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["place", "holders"])

    n_docs, n_words = vectors.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    rows = vectors.select("places").mapInArrow(count, "place long, holders long")
    holders = np.zeros(vocabulary, dtype=np.int64)
    for row in rows.groupBy("place").agg(F.sum("holders").alias("holders")).toLocalIterator():
        holders[row.place] = row.holders  # one number for each word of the search texts
    return Corpus(n_docs, n_words, holders)


def _unpacked(batch: pa.RecordBatch, corpus: Corpus) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``rows``, ``places`` and ``impacts`` of all words of a batch."""
    places = batch.column("places").to_pylist()
    many = [len(p) // 4 for p in places]
    rows, sizes = np.repeat(np.arange(len(many)), many), np.repeat(batch.column("n_words").to_numpy(), many)
    counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), dtype=np.int32).astype(np.int64)
    length = 25 + 75 * sizes * corpus.n_docs // max(corpus.n_words, 1)
    return rows, np.frombuffer(b"".join(places), dtype=np.int32), 1_000_000_000 * counts // (1000 * counts + 8 * length)


def with_length(vectors: DataFrame, corpus: Corpus) -> DataFrame:
    """``vectors`` and the ``length`` of each: words count as impact times the root of their weight."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, impacts = _unpacked(batch, corpus)
            squares = impacts.astype(float) ** 2 * corpus.weights[places]
            length = np.sqrt(np.bincount(rows, squares, minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length)], [*batch.schema.names, "length"])

    schema = "doc_id long, n_words long, places binary, counts binary, length double"
    return vectors.mapInArrow(measure, schema).where("length > 0")


class Bucket:
    """Documents of about equal length with a list of rows and impacts for each word."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus):
        rows, places, impacts = _unpacked(batch, corpus)
        order = np.argsort(places, kind="stable")
        self.rows, self.impacts = rows[order], impacts[order]
        self.starts = np.searchsorted(places[order], np.arange(len(corpus.weights) + 1))
        self.ids, self.lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        self.weights = corpus.weights

    def hits(self, places: np.ndarray, repeats: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``top`` documents that score ``least`` or more for the words at ``places``."""
        weights = self.weights[places]
        squares = repeats.astype(float) ** 2 * weights  # of the search text, whose words count as the root of their weight
        order = np.argsort(-squares, kind="stable")
        left = squares.sum()
        if math.sqrt(left) * self.lengths.max() < least * (1 - 1e-9):
            return self.ids[:0], self.ids[:0]

        # Whole scores for the heaviest words, and what these leave of both squared lengths.
        scores, rests = np.zeros(len(self.ids), dtype=np.int64), self.lengths**2
        enough, done = (1 - FOCUS) * left, 0
        for at in order:
            if least and left <= enough:
                break
            own = slice(self.starts[places[at]], self.starts[places[at] + 1])
            rows, impacts = self.rows[own], self.impacts[own]
            scores[rows] += repeats[at] * weights[at] * impacts
            rests[rows] -= impacts.astype(float) ** 2 * weights[at]
            left, done = left - squares[at], done + 1
        slack = 1e-6 * self.lengths**2  # rounding
        reach = scores + np.sqrt(max(left, 0.0) * (np.maximum(rests, 0) + slack))
        found = np.flatnonzero((reach >= least * (1 - 1e-9)) & (reach > 0))

        # The other words of those that may reach the score.
        for at in order[done:]:
            own = slice(self.starts[places[at]], self.starts[places[at] + 1])
            where = np.searchsorted(self.rows[own], found)
            where[where == own.stop - own.start] = 0
            if own.stop > own.start:
                same = self.rows[own][where] == found
                scores[found[same]] += repeats[at] * weights[at] * self.impacts[own][where[same]]
        found = found[(scores[found] >= max(least, 1))]
        found = found[np.lexsort((self.ids[found], -scores[found]))][:top]
        return found, scores[found]


def _hits(rows: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray, corpus: Corpus, top: int) -> DataFrame:
    """The best documents of each bucket for each of ``queries``, whose last hits score ``least`` or more."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, dtype=np.int64) for _ in queries]
        bounds = least.copy()
        for whole in batches:
            for first in range(0, whole.num_rows, BUCKET):
                bucket, found = Bucket(whole.slice(first, BUCKET), corpus), []
                for item, (places, repeats) in enumerate(queries):
                    rows, scores = bucket.hits(places, repeats, int(bounds[item]), top)
                    if len(rows):
                        found.append((np.full(len(rows), item, dtype=np.int32), bucket.ids[rows], scores))
                        best[item] = np.sort(np.concatenate([best[item], scores]))[-top:]
                        if len(best[item]) == top:
                            bounds[item] = max(bounds[item], best[item][0])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["item", "doc_id", "score"])

    return rows.mapInArrow(search, HITS)


def _best(hits: DataFrame, top: int) -> DataFrame:
    """The ``top`` hits of each item and their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return hits.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= top)


def _search(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """``item`` (a place in ``texts``), ``rank``, ``doc_id`` and ``score``."""
    vocabulary: dict[bytes, int] = {}
    queries = []
    for text in texts:
        counts = Counter(words(text))
        places = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in counts], dtype=np.int64)
        queries.append((places, np.array(list(counts.values()), dtype=np.int64)))
    vectors = settled(word_vectors(docs, vocabulary))
    corpus = _statistics(vectors, len(vocabulary))

    # Vectors of equal length are told apart by their ids, so that no task gets all copies of a text.
    rows = with_length(vectors.where("doc_id is not null"), corpus)
    order = [F.desc("length"), F.xxhash64("doc_id")]
    rows = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    least = np.zeros(len(texts), dtype=np.int64)
    edge = rows.select("length").orderBy(F.desc("length")).limit(FIRST).agg(F.min("length")).first()[0]
    first = _best(_hits(rows.where(F.col("length") >= F.lit(edge)), queries, least, corpus, top), top)
    for row in first.where(F.col("rank") == top).select("item", "score").collect():  # a number for each text
        least[row.item] = row.score
    return _best(_hits(rows, queries, least, corpus, top), top).select("item", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each text of ``items``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased. With N documents that
    have words, L words in all of them, and df documents holding a word, the word's weight is
    floor(1000 ln((2 N + 2) / (2 df + 1))). It counts 1e9 tf div (1000 tf + 8 m) times for a document of n words that
    holds it tf times, with m = 25 + 75 n N div L. A score adds this up over the words of the item, repeats included.

    Only documents with a score above 0 are listed, equal scores by ascending id. Null and empty texts have no
    words, so they are neither found nor find anything; an empty table gives no rows. Documents without an id
    count, but aren't listed. Rows that repeat an id are ranked one by one; repeated rows of ``items`` are one search.
    """
    single = items.where("text is not null").select("item_id", "text").distinct()
    single = settled(single.withColumn("size", F.char_length("text").cast("long")))
    blocks = 1 + (single.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]) // SEARCH_CHARS
    found = None
    for block in range(blocks):
        rows = single.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        keys = docs.sparkSession.createDataFrame(
            [(at, r.item_id) for at, r in enumerate(rows)], f"item int, item_id {single.schema['item_id'].dataType.simpleString()}"
        )
        part = _search(docs, [r.text for r in rows], top).join(keys, "item").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found
