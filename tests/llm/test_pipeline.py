"""The stages of the corpus pipeline one after the other, on texts made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, many=90):
    return " ".join("".join(random.Random(f"{seed} {i}").choices("abcdefgh", k=6)) for i in range(many))


@pytest.fixture
def survivors(spark, tmp_path):
    """Ids and texts after all stages before packing, each written and read again."""

    def run(rows):
        docs = spark.createDataFrame([(i, t, "aa", "made up", len(t or "")) for i, t in rows], SCHEMA)
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            stage(spark, docs, "").write.parquet(str(tmp_path / str(number)))
            docs = spark.read.parquet(str(tmp_path / str(number)))
        return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)

    return run


def test_one_row_of_equal_or_near_texts_stays(survivors):
    text = [prose(i) for i in range(9)]
    rows = [(1, text[1]), (1, text[1]), (1, text[1].upper())]  # repeated rows
    rows += [(None, text[2]), (2, text[2]), (None, text[3]), (None, text[3]), (None, text[4])]  # null ids
    rows += [(5, text[5]), (5, text[6]), (6, text[5])]  # an id used for two texts, one of them a copy
    rows += [(7, text[7]), (7, text[8] + " more"), (3, text[8]), (None, text[4] + " more")]  # the same with near copies
    found = survivors(rows)
    assert [(i, t.lower()) for i, t in found] == sorted(
        [(1, text[1]), (2, text[2]), (None, text[3]), (5, text[6]), (6, text[5]), (7, text[7]), (3, text[8])]
        + [(i, t) for i, t in found if i is None and t.startswith(text[4])],
        key=str,
    )
    assert sum(t.startswith(text[4]) for _, t in found) == 1


def test_texts_stay_without_languages_to_learn_from(spark):
    rows = [(1, "some words", None, "made up", 10), (2, "12 !", None, "made up", 4), (3, None, None, "made up", 0)]
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert [tuple(r) for r in found.collect()] == rows[:1]


def test_passages_of_over_fifty_words_are_cut_from_all_texts(spark):
    # Made up: 55 words of 5 letters and a space are 329 bytes.
    passage = " ".join("".join(random.Random(f"shared {i}").choices("abcdefgh", k=5)) for i in range(55))
    texts = [f"{prose(i)}{i} {passage} {i}{prose(-i)}" for i in range(1, 4)] + [prose(9)]
    docs = spark.createDataFrame([(i, t, "aa", "made up", len(t)) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()}
    assert found == {i: t.replace(f" {passage} ", "") for i, t in enumerate(texts)}
