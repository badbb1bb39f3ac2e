"""Languages, toxicity and licences on texts made up for the tests."""

import random

from civicframe.llm.languages import Profiles, identify_languages, learn_prototypes
from civicframe.llm.licenses import scan_licenses
from civicframe.llm.toxicity import Lexicon, learn_toxicity, score_toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ech"]}


def prose(rng, syllables, many=40):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(many))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, SYLLABLES[lang]), lang) for i in range(80) for lang in SYLLABLES]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "kalomi", None)], "doc_id long, text string, lang string")
    found = {(r.doc_id, r.lang): (r.lang_pred, r.score) for r in identify_languages(docs, learn_prototypes(docs), ("lang",)).collect()}
    assert all(found[i, lang][0] == lang for i, _, lang in rows)
    assert found[900, "aa"] == found[901, "bb"] == ("und", 0.0) and found[902, None][0] == "aa"
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_numerals_are_no_letters(make_docs):
    docs = make_docs([(1, "½ ②"), (2, "① 2 ٣ Ⅳ"), (3, "2 x"), (4, "_²_")])
    found = identify_languages(docs, {"aa": Profiles().profile("x")}).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "aa", 4: "und"}


def test_misspelled_terms_are_found():
    lexicon = Lexicon({"nuisance": 2.0, "pest": 1.0})
    assert [lexicon._find(w) for w in ("nuisance", "nuisanse", "nuisnce", "nuuisance", "xuisance", "nuisanxx", "pest", "pesd")] == [1, -2, -2, -2, -2, 0, 2, 0]


def test_terms_with_digits_and_signs_for_letters_are_found():
    lexicon = Lexicon({"nuisance": 2.0, "pest": 1.0})
    texts = ["a nu1sance", "a n*is*nce", "p3st", "p**t", "nuisance!you", "b3st", "a1b", "x86 c3po"]
    assert [[c for w in lexicon.words(t) if (c := lexicon.find[w])] for t in texts] == [[-2], [-2], [-3], [-3], [1], [], [], []]
    assert lexicon.figures("a p3st") != lexicon.figures("a b3st") == [0.0] * 6


def test_toxic_texts_score_higher(spark, make_docs):
    rng = random.Random(2)
    texts = [prose(rng, SYLLABLES["aa"]) + (" nuisance pest" * 3 if i % 3 == 0 else "") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = make_docs([*texts, None, "", "quite a nuisanse, a nuisance, a pest"])
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert found == {i: int(i < 240 and i % 3 == 0 or i == 242) for i in range(243)}
    assert score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).where("score between 0 and 1").count() == 243


def test_licences_are_found_by_position(make_docs):
    texts = [None, "", "Released under the MIT License.", "the mit of license", "x Apache-License, version 2 y; CC BY-NC 4.0",
             "Licensed under the GNU General Public License, version 3", "under the mit license under the mit license"]
    found = {r.doc_id: tuple(r)[1:7] for r in scan_licenses(make_docs(texts)).collect()}
    assert found == {
        0: (0, 0, None, None, "", ""), 1: (0, 0, None, None, "", ""), 2: (5, 1, 1, 1, "mit", "mit"), 3: (4, 0, None, None, "", ""),
        4: (11, 2, 1, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), 5: (9, 0, None, None, "", "gpl-3"), 6: (8, 2, 0, 4, "mit", "mit"),
    }


def test_usual_notices_and_licence_texts_are_found(make_docs):
    gpl = "under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} version {} of the License, or"
    permission = "Permission is hereby granted, free of charge, to any person {}obtaining a copy of {} software and"
    texts = {
        "MIT License\n\nCopyright (c) A. Person\n\n" + permission.format("", "this"): "mit",
        permission.format("or organization ", "the"): "",
        "BSD 3-Clause License": "bsd",
        "Redistribution and use in source and binary forms, with or without\n# modification, are permitted": "bsd",
        gpl.format("", ", either", 3): "gpl-3",
        gpl.format("", "; either", 2): "gpl-2",
        gpl.format("", ";", 2): "gpl-2",
        gpl.format("Lesser ", ", either", 3): "",
        gpl.format("Affero ", ", either", 3): "agpl-3",
        "under a Creative Commons Attribution 4.0 International License": "cc-by",
        "the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
        "a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "with permission, free of charge, to any person": "",
    }
    found = {r.doc_id: (r.labels, r.n_base) for r in scan_licenses(make_docs(list(texts))).collect()}
    assert found == {i: (label, 0) for i, label in enumerate(texts.values())}
