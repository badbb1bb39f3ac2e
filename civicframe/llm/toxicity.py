"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds the words that toxic training texts use much more often than others, in
a trie. Each new word runs through the trie together with its Levenshtein automaton, whose
states are the rows of edit distances that are still within reach; so a term with one letter
changed, missing, added or doubled is still found. What the hits add up to depends on
their context: a term between quotation marks counts apart from one that is not, and
so does the densest window of a text. A logistic model weighs these figures.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.frames import Memo, per_text, settled
from civicframe.llm.samples import bounded_sample, is_held_out

#: Words, and the marks that begin or end a quotation.
WORDS = re.compile(r"[^\W\d_]+|[\"“”„«»]")
#: The same, with words whole that have digits or signs in place of inner letters, and how to tell if a text has any.
MASKED = re.compile(r"[^\W\d_]+(?:[\d*@$#!+_]+[^\W\d_]+)*|[\"“”„«»]")
HAS_MASKED = re.compile(r"[\d*@$#!+_](?<=[^\W\d_].)[\d*@$#!+_]*[^\W\d_]")
QUOTE = -1
WINDOW = 40
#: Terms that are shorter are only looked for as they are.
LEAST_FUZZY = 5
#: Terms that are shorter are not looked for behind digits and signs.
LEAST_MASKED = 4


def within_one_edit(trie: dict, word: str) -> list[int]:
    """The entries of ``trie`` at most one edit from ``word``: the trie's paths that its Levenshtein automaton accepts.

    A state of the automaton is a row of edit distances to each beginning of ``word``.
    """
    found, open_states = [], [(trie, list(range(len(word) + 1)))]
    while open_states:
        node, row = open_states.pop()
        for letter, child in node.items():
            if not letter:
                if row[-1] <= 1:
                    found.append(child)
                continue
            new = [row[0] + 1]
            for i, other in enumerate(word):
                new.append(min(row[i] + (letter != other), row[i + 1] + 1, new[i] + 1))
            if min(new) <= 1:
                open_states.append((child, new))
    return found


class Lexicon:
    """Terms with weights, found in words with at most one edit."""

    def __init__(self, weights: dict[str, float]):
        self.terms = sorted(weights)
        self.weights = np.array([0.0, *(weights[t] for t in self.terms)])
        # One edit leaves the first or the second half of a term as it is: tries of the other halves.
        self.after: dict[str, dict] = {}
        self.before: dict[str, dict] = {}
        for number, term in enumerate(self.terms, 1):
            if len(term) >= LEAST_FUZZY:
                first, second = term[: len(term) // 2], term[len(term) // 2 :]
                self._add(self.after.setdefault(first, {}), second, number)
                self._add(self.before.setdefault(second, {}), first, number)
        self.numbers = {t: n for n, t in enumerate(self.terms, 1)}
        self.find = Memo(self._find)

    @staticmethod
    def _add(node: dict, letters: str, number: int) -> None:
        for letter in letters:
            node = node.setdefault(letter, {})
        node[""] = number

    def _find(self, word: str) -> int:
        """0 for no term, ``n`` for term n, ``-1 - n`` for a misspelling of it, ``QUOTE`` for a quotation mark."""
        if not word[0].isalpha():
            return QUOTE
        return self.numbers.get(word) or (-1 - found if (found := self.masked(word) or self.misspelled(word)) else 0)

    def masked(self, word: str) -> int:
        """The first term that ``word`` spells with a digit or sign for some of its letters, or 0."""
        if word.isalpha() or len(word) < LEAST_MASKED:
            return 0
        alike = (n for n, t in enumerate(self.terms, 1) if len(t) == len(word) and all(a == b or not a.isalpha() for a, b in zip(word, t)))
        return next(alike, 0)

    def words(self, text: str) -> list[str]:
        """Words and quotation marks; digits and signs part words, unless only the whole word is a term."""
        if not HAS_MASKED.search(text):
            return WORDS.findall(text)
        words = []
        for word in MASKED.findall(text):
            parts = [word] if word.isalpha() else WORDS.findall(word)
            whole = len(parts) > 1 and not any(self.find[p] for p in parts) and self.find[word]
            words += [word] if whole else parts
        return words

    def misspelled(self, word: str) -> int:
        """The first term that one edit turns into ``word``, or 0."""
        found = []
        for size in {len(word) - 1, len(word), len(word) + 1}:
            cut, rest = size // 2, size - size // 2
            if size >= LEAST_FUZZY:
                if trie := self.after.get(word[:cut]):
                    found += within_one_edit(trie, word[cut:])
                if trie := self.before.get(word[-rest:]):
                    found += within_one_edit(trie, word[:-rest])
        return min(found, default=0)

    def figures(self, text: str) -> list[float]:
        """What the logistic model weighs: hits in and out of quotations, misspellings, the densest window."""
        words = self.words(text.lower())
        codes = np.fromiter(map(self.find.__getitem__, words), dtype=np.int64, count=len(words))
        hits = np.flatnonzero(codes)
        if not len(hits):
            return [0.0] * 6
        marks = codes[hits] == QUOTE
        quoted = (np.cumsum(marks) % 2 == 1)[~marks]
        # A mark that is never closed quotes nothing.
        if marks.sum() % 2:
            quoted &= hits[~marks] < hits[marks][-1]
        at, codes = hits[~marks], codes[hits[~marks]]
        close = codes < QUOTE
        numbers = np.where(close, -1 - codes, codes)
        weights = self.weights[numbers]
        window = (np.searchsorted(at, at + WINDOW) - np.arange(len(at))).max(initial=0)
        share = weights.sum() / len(words) * 100
        return [
            float(np.log1p(weights[~quoted & ~close].sum())),
            float(np.log1p(weights[quoted].sum())),
            float(np.log1p(weights[~quoted & close].sum())),
            float(np.log1p(window)),
            float(np.log1p(len(np.unique(numbers)))),
            float(np.log1p(share)),
        ]


@dataclass
class ToxicityModel:
    """A lexicon with the weights of its figures; ``bias`` and ``weights`` are in log-odds."""

    lexicon: dict[str, float]
    bias: float
    weights: np.ndarray


def learn_lexicon(sample: DataFrame, least_share: float = 0.02, least_odds: float = 2.0) -> dict[str, float]:
    """Words in ``least_share`` of the toxic texts or more, and in three at least, with log-odds of ``least_odds`` or more against the others."""

    def count(batches):
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                for word in set(WORDS.findall((text.as_py() or "").lower())):
                    counts.setdefault(word, [0, 0])[toxic] += 1
        if counts:
            clean, toxic = zip(*counts.values())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(clean), pa.array(toxic)], ["word", "clean", "toxic"])

    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {}
    words = sample.select("toxic", "text").mapInArrow(count, "word string, clean long, toxic long")
    words = words.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    rows = words.where(F.col("toxic") >= max(3, least_share * totals[1])).select("word", odds.alias("odds")).where(F.col("odds") >= least_odds)
    return {r.word: r.odds for r in rows.collect() if r.word[0].isalpha()}


def fit_logistic(figures: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic model, by Newton's method."""
    x = np.hstack([np.ones((len(figures), 1)), figures])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3, *[penalty] * figures.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), w[1:]


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_size: int = 16_000) -> ToxicityModel:
    """Learns from about ``sample_size`` labelled texts at most: the lexicon from half of them, its weights from the rest.

    A document with several labels counts as toxic if one of them says so.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(settled(bounded_sample(known, sample_size)))  # at most sample_size pairs of numbers
    sample = settled(docs.select("doc_id", "text").join(chosen, "doc_id"))
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    lexicon = learn_lexicon(sample.where(half == 0))

    def start():
        found = Lexicon(lexicon)
        return lambda texts: [pa.array([found.figures(t) for t in texts], pa.list_(pa.float64()))]

    rest = per_text(sample.where(half == 1), "figures array<double>", start).join(chosen, "doc_id").collect()
    toxic = np.array([r.toxic for r in rest], dtype=float)
    if len(set(toxic)) < 2:
        return ToxicityModel(lexicon, -3.0 if not toxic.any() else 3.0, np.zeros(6))
    return ToxicityModel(lexicon, *fit_logistic(np.array([r.figures for r in rest]), toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every text, one row for each row of ``docs``.

    Null and empty texts get the score of a text without hits.
    """

    def start():
        lexicon = Lexicon(model.lexicon)

        def score(texts):
            figures = np.array([lexicon.figures(t) for t in texts])
            return [1 / (1 + np.exp(-np.clip(model.bias + figures @ model.weights, -30, 30)))]

        return score

    return per_text(docs, "score double", start).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def cross_checked_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every text, learning only from labels of documents that are not held out.

    Columns: ``doc_id``, ``held_out``, ``score``, ``predicted``.
    """
    found = score_toxicity(docs, learn_toxicity(docs, labels.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
