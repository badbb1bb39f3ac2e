"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A trigram's vector binds the vectors of
its letters, each permuted by its place; a text's profile bundles the vectors of its
trigrams. A language's prototype bundles those of its training texts, and a text
belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.frames import per_text
from civicframe.llm.samples import bounded_sample, is_held_out

DIMENSIONS = 512
#: Tasks that share a sample; each returns one vector per language, however many files the sample comes from.
LEARNING_TASKS = 24
NO_LETTERS = "und"
_NOT_LETTERS = regex.compile(r"\P{L}+")


class Profiles:
    """Makes profiles of texts; remembers the vectors of at most ``limit`` trigrams."""

    def __init__(self, dimensions: int = DIMENSIONS, limit: int = 60_000):
        self.dimensions, self.limit = dimensions, limit
        self._reset()

    def _reset(self) -> None:
        self.codes = np.zeros(0, dtype=np.uint64)
        self.order = np.zeros(0, dtype=np.intp)
        self.vectors = np.zeros((0, self.dimensions), dtype=np.float32)

    def letter(self, code: int) -> np.ndarray:
        """The random vector of a letter, the same in every process."""
        return np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.float32), self.dimensions)

    def _vectors_of(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.codes, codes)
        known = at < len(self.codes)
        known[known] = self.codes[at[known]] == codes[known]
        if not known.all():
            if len(self.codes) + len(codes) > self.limit:
                self._reset()
                known[:] = False
            new = codes[~known]
            letters = {c: self.letter(c) for part in (42, 21, 0) for c in (new >> part & 0x1FFFFF).tolist()}
            bound = [
                np.roll(letters[c >> 42], 2) * np.roll(letters[c >> 21 & 0x1FFFFF], 1) * letters[c & 0x1FFFFF]
                for c in new.tolist()
            ]
            self.vectors = np.vstack([self.vectors, np.array(bound, dtype=np.float32)])
            merged = np.concatenate([self.codes, new])
            rows = np.concatenate([self.order, np.arange(len(self.order), len(merged))])
            sorting = np.argsort(merged)
            self.codes, self.order = merged[sorting], rows[sorting]
            at = np.searchsorted(self.codes, codes)
        return self.vectors[self.order[at]]

    def profile(self, text: str) -> np.ndarray | None:
        """The bundled trigram vectors of a whole text, or None if it has no letter.

        Words are lower-cased and stand between spaces, so single letters have trigrams too.
        """
        letters = _NOT_LETTERS.sub(" ", text.lower()).strip()
        if not letters:
            return None
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        trigrams, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
        return counts.astype(np.float32) @ self._vectors_of(trigrams)


def learn_prototypes(labelled: DataFrame, sample_size: int = 8_000) -> dict[str, np.ndarray]:
    """A prototype of unit length for each value of ``lang``, from about ``sample_size`` rows at most.

    Each text counts alike, however long it is. Rows without a language or a letter teach nothing.
    """
    sample = bounded_sample(labelled.where("lang is not null"), sample_size)

    def bundle(batches):
        profiles, sums = Profiles(), {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                if (vector := profiles.profile(text.as_py() or "")) is not None:
                    sums[lang] = sums.get(lang, 0) + vector / max(float(np.linalg.norm(vector)), 1e-9)
        if sums:
            values = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), values], ["lang", "vector"])

    totals: dict[str, np.ndarray] = {}
    rows = sample.select("lang", "text").repartition(LEARNING_TASKS)
    for row in rows.mapInArrow(bundle, "lang string, vector array<double>").collect():
        totals[row.lang] = totals.get(row.lang, 0) + np.array(row.vector)
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(totals.items()) if np.linalg.norm(v) > 0}


def identify_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], carried: tuple[str, ...] = ()
) -> DataFrame:
    """``lang_pred``, ``score`` (its cosine, 0 at least) and ``has_letters`` of every text, one row for each row of ``docs``.

    ``doc_id`` and the ``carried`` columns stay as they are.

    Null texts and texts without a letter, or all texts if there are no prototypes, are ``und``
    with score 0. Of languages with equal scores, the first in the alphabet is named.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32)

    def start():
        profiles = Profiles()

        def predict(texts):
            found, scores, letters = [], [], []
            for text in texts:
                vector = profiles.profile(text)
                letters.append(vector is not None)
                if not names or vector is None or not vector.any():
                    found.append(NO_LETTERS)
                    scores.append(0.0)
                    continue
                cosines = matrix @ (vector / np.linalg.norm(vector))
                best = int(cosines.argmax())
                found.append(names[best])
                scores.append(float(min(1.0, max(0.0, cosines[best]))))
            return found, pa.array(scores, pa.float64()), letters

        return predict

    return per_text(docs, "lang_pred string, score double, has_letters boolean", start, carried)


def cross_checked_languages(docs: DataFrame, sample_size: int = 8_000) -> DataFrame:
    """Predicts the language of every text, learning only from rows that are not held out.

    Columns: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.
    """
    found = identify_languages(docs, learn_prototypes(docs.where(~is_held_out()), sample_size))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
