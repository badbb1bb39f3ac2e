"""Finding licence statements through a positional index of their rarest words.

Each licence has templates, the usual wordings of its notices and of its own text, with a
key phrase that must be there. The rarest word of each template, by document frequency in the corpus,
is its anchor. Wherever the anchor stands in a text, the other template words are looked
for at their positions relative to it. Only texts that hold an anchor are read by position.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.llm.frames import ascii_lower

#: Whatever is neither an ASCII letter or digit nor beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A wording of a licence; ``key`` is the part that every statement in this wording has."""

    label: str
    wording: str
    key: str


#: Phrases that count wherever they stand, word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
GPL_NOTICE = "gnu general public license as published by the free software foundation"
TEMPLATES = (
    Template("agpl-3", "licensed under the gnu affero general public license version 3", "affero general public license"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("bsd", "licensed under the bsd 3 clause license", "bsd"),
    Template("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mpl-2", "licensed under the mozilla public license version 2 0", "mozilla public license"),
    # Notices in files, and the sentences by which a licence's own text is known.
    Template("bsd", "bsd 2 clause license", "bsd 2 clause license"),
    Template("bsd", "bsd 3 clause license", "bsd 3 clause license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification", "use in source and binary forms"),
    Template("cc-by", "creative commons attribution 3 0", "creative commons attribution 3"),
    Template("cc-by", "creative commons attribution 4 0", "creative commons attribution 4"),
    Template("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike"),
    Template("gpl-2", f"{GPL_NOTICE} version 2 of the license", f"{GPL_NOTICE} version 2"),
    Template("gpl-2", f"{GPL_NOTICE} either version 2 of the license", f"{GPL_NOTICE} either version 2"),
    Template("gpl-3", f"{GPL_NOTICE} version 3 of the license", f"{GPL_NOTICE} version 3"),
    Template("gpl-3", f"{GPL_NOTICE} either version 3 of the license", f"{GPL_NOTICE} either version 3"),
    # The Boost and Open Font licences begin alike, but go on with other words than these.
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "any person obtaining a copy of this software"),
)
#: The part of a template's words that must stand in their places.
LEAST_MATCH = 0.6


def rarest_words(padded: DataFrame, templates: tuple[Template, ...]) -> dict[str, str]:
    """The word of each template's key phrase that the fewest texts hold; ties go to the first in the alphabet."""
    words = sorted({w for t in templates for w in t.key.split()})
    held = padded.agg(*[F.count(F.when(F.col("padded").contains(f" {w} "), 1)).alias(w) for w in words]).first()
    return {t.key: min(sorted(set(t.key.split())), key=lambda w: held[w]) for t in templates}


def _places(words: Column, padded: Column, phrase: list[str], anchor: str) -> Column:
    """Starts of ``phrase`` if it stood whole around each ``anchor``, as positions from 0."""
    at = phrase.index(anchor)
    found = F.transform(words, lambda w, i: F.when(w == anchor, i - at))
    none = F.array().cast("array<int>")
    return F.when(padded.contains(f" {anchor} "), F.filter(found, lambda i: i.isNotNull())).otherwise(none)


def _hits(words: Column, start: Column, phrase: list[str]) -> Column:
    """How many words of ``phrase`` stand in their places from ``start``."""
    return reduce(add, [F.when(F.get(words, start + i) == word, 1).otherwise(0) for i, word in enumerate(phrase)])


def _verified(words: Column, starts: Column, phrase: list[str]) -> Column:
    """The ``starts`` from which ``phrase`` stands word for word."""
    return F.filter(starts, lambda i: (i >= 0) & (_hits(words, i, phrase) == len(phrase)))


def _best_match(words: Column, starts: Column, template: Template) -> Column:
    """The largest part of the template's words in their places around its key phrase, which stands at ``starts``."""
    terms, key = template.wording.split(), template.key.split()
    offset = next(i for i in range(len(terms)) if terms[i : i + len(key)] == key)
    matches = F.transform(starts, lambda i: _hits(words, i - offset, terms) / len(terms))
    return F.coalesce(F.array_max(matches), F.lit(0.0))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """The licences that each text states, one row for each row of ``docs``.

    Columns: ``doc_id``; ``n_words``; ``n_base``, the places where one of ``PHRASES`` stands, with
    ``first_word`` and ``last_word``, the least and greatest of their starts (null without any);
    ``base_labels``, their labels; ``labels``, these and the labels of templates found; ``score``,
    the best match of a template from 0 to 1, and 1 for a phrase. Labels are distinct, sorted and joined
    by commas, empty without any. Null and empty texts have no words.
    """
    words_only = F.regexp_replace(ascii_lower(F.coalesce("text", F.lit(""))), SEPARATORS, " ")
    padded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(F.lit(" "), F.trim(words_only), F.lit(" ")).alias("padded"))
    anchors = rarest_words(padded, templates)

    text, words = F.col("padded"), F.col("words")
    rows = padded.withColumn("words", F.when(text == "  ", F.array().cast("array<string>")).otherwise(F.split(F.trim(text), " ")))
    base, scores = [], []
    for phrase, label in PHRASES.items():
        anchor = next(anchors[t.key] for t in templates if t.label == label and t.key in phrase)
        base.append(_verified(words, _places(words, text, phrase.split(), anchor), phrase.split()))
    for template in templates:
        key = template.key.split()
        starts = _verified(words, _places(words, text, key, anchors[template.key]), key)
        scores.append(_best_match(words, starts, template))

    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.array(*base).alias("base"), F.array(*scores).alias("scores")
    )
    places = F.flatten("base")
    phrase_labels = F.array_compact(
        F.array(*[F.when(F.size(F.get("base", F.lit(i))) > 0, F.lit(label)) for i, label in enumerate(PHRASES.values())])
    )
    matched = F.array_compact(
        F.array(*[F.when(F.get("scores", F.lit(i)) >= LEAST_MATCH, F.lit(t.label)) for i, t in enumerate(templates)])
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        joined(phrase_labels).alias("base_labels"),
        joined(F.concat(phrase_labels, matched)).alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.array_max("scores")).alias("score"),
    )
