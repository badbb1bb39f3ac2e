"""Equal texts, near copies, near vectors and repeated passages against brute force, on made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from civicframe.llm import cover_tree, repeats
from civicframe.llm import near_copies as near
from civicframe.llm.cover_tree import near_vectors
from civicframe.llm.exact_copies import find_copies


def grouped(ids, linked):
    """The smallest id that links reach from each id."""
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if root[b] < root[a] and linked(a, b):
                    root[a] = root[b]
    return root


def words(rng, many):
    return " ".join(rng.choices([a + b + c for a in "bdfg" for b in "aeiou" for c in "lmnr"], k=many))


def test_equal_texts_share_the_largest_id(spark, make_docs):
    long = "".join(random.Random(1).choices("abc", k=20000))
    texts = [None, "", "Same ÄÖ", "same ÄÖ", "same äÖ", long, long[:9999] + "x" + long[10000:], long.upper(), long, " "]
    rows = [*enumerate(texts), (None, "alone"), (None, "same ÄÖ"), (3, "same ÄÖ")]
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_copies(make_docs(rows)).collect())
    want = [(0, 1, 2, False), (1, 1, 2, True), (2, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (None, 3, 4, False)]
    want += [(4, 4, 1, True), (5, 8, 3, False), (6, 6, 1, True), (7, 8, 3, False), (8, 8, 3, True), (9, 9, 1, True)]
    assert found == Counter([*want, (None, None, 1, True)])


def test_near_copies_equal_brute_force_in_blocks_too(spark, make_docs, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 10)
    monkeypatch.setattr(near, "SHARED", 2)
    rng = random.Random(2)
    texts = [None, "", "one", "one", "two words", words(rng, 60)]
    for _ in range(45):
        copy = texts[5].split()
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = words(rng, 1)
        texts.append(" ".join(copy))
    sets = [frozenset(tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))) if (w := (t or "").split()) else frozenset() for t in texts]
    want = grouped(range(len(texts)), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_copies(make_docs(texts), width=4).collect()}
    assert found == {i: (len(sets[i]), want[i], want[i] == i) for i in want}


def test_texts_that_share_a_template_are_no_candidates(spark, make_docs):
    rng = random.Random(6)
    template = words(rng, 60)
    texts = [template + " " + words(rng, 50) for _ in range(300)]  # two of them have about a third of their shingles in common
    sketches = near.sketch_documents(make_docs([*texts, template + " one", template + " two"]), 4)
    assert {(r.a, r.b) for r in near.candidate_links(sketches, 80).collect()} == {(301, 300)}


@pytest.mark.parametrize(("node", "strip_bytes"), [(4096, 32 << 20), (8, 32 << 20), (8, 2 * 8 * 8 * 4)])
def test_near_vectors_equal_brute_force(spark, monkeypatch, node, strip_bytes):
    monkeypatch.setattr(cover_tree, "NODE", node)
    monkeypatch.setattr(cover_tree, "STRIP_BYTES", strip_bytes)
    rng = random.Random(3)
    rows = [(0, None), (1, [0.0] * 4), (2, [1.0, None, 0.0, 0.0]), (3, [math.nan, 1.0, 0.0, 0.0]), (4, []), (5, [1.0, 0.0])]
    rows += [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(6, 90)] + [(90, [2.0, 0.0]), (91, [3.0, 0.0])]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    good = {i: v for i, v in rows if i > 4}
    linked = lambda a, b: len(good[a]) == len(good[b]) and cosine(good[a], good[b]) >= 0.95
    want = {i: (0, i) for i in range(5)}
    want |= {i: (sum(linked(i, j) for j in good if j != i), c) for i, c in grouped(list(good), linked).items()}
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want


def test_many_nodes_make_few_strips():
    centres = np.random.default_rng(7).normal(size=(100, 16))
    groups, nodes = cover_tree.strips_of([Row(top=t, parts=1) for t in range(100)], centres, 16)
    assert nodes == 13 and len(set(groups.values())) == 8


@pytest.mark.parametrize("index_bytes", [repeats.INDEX_BYTES, 1500])
def test_repeated_passages_equal_brute_force(spark, make_docs, monkeypatch, index_bytes):
    monkeypatch.setattr(repeats, "INDEX_BYTES", index_bytes)
    rng = random.Random(4)
    passage = words(rng, 60)
    texts = [None, "", "short", passage, words(rng, 30) + passage[20:200], passage[50:] + "é" + words(rng, 9), "ab " * 90, words(rng, 80)]
    # One passage in many texts, some of which also share a few bytes beside it.
    texts += [words(rng, 20) + rng.choice(["", " beside"]) + passage[20:200] + rng.choice(["", "after it"]) + words(rng, 20) for _ in range(40)]
    data, width = [(t or "").encode() for t in texts], 100
    counts = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    want = {}
    for at, d in enumerate(data):
        gone = {j for i in range(len(d) - width + 1) if counts[d[i : i + width]] > 1 for j in range(i, i + width)}
        want[at] = (bytes(b for i, b in enumerate(d) if i not in gone), sum(i - 1 not in gone for i in gone))
    found = repeats.without_repeats(make_docs(texts), width).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in found} == want


def test_repeated_passages_go_from_400_bytes_on(spark, make_docs):
    passage = words(random.Random(8), 101)[:400]
    texts = [f"A{passage}B", f"C{passage}D", f"E{passage[::-1][1:]}F", f"G{passage[::-1][1:]}H"]  # the last two share 399 bytes
    found = repeats.without_repeats(make_docs(texts)).collect()
    want = {0: ("AB", 400), 1: ("CD", 400), 2: (texts[2], 0), 3: (texts[3], 0)}
    assert {r.doc_id: (bytes(r.kept).decode(), r.n_removed) for r in found} == want


@pytest.mark.parametrize("period", [99 - repeats.SEED + at for at in (0, 1, 2, 3)])
def test_lines_repeated_within_one_text_are_found(spark, make_docs, period):
    width, line = 100, "".join(random.Random(5).choices("abcdefgh", k=period))
    text = "start " + line * 5 + " end"
    counts = Counter(text[i : i + width] for i in range(len(text) - width + 1))
    gone = {j for i in range(len(text) - width + 1) if counts[text[i : i + width]] > 1 for j in range(i, i + width)}
    (found,) = repeats.without_repeats(make_docs([text]), width).collect()
    assert gone and bytes(found.kept).decode() == "".join(c for i, c in enumerate(text) if i not in gone)


def test_a_line_repeated_in_one_text_gives_few_segments(spark):
    # Substrings nearly as long as the passages: each period of the line has its own segments, which are all equal.
    texts = spark.createDataFrame([(1, bytearray(b"the same line " * 200))], "row long, bytes binary")
    found = repeats.text_segments(texts, 100, 98).collect()
    assert len(found) < 30 and sum(r.passages * len(r.starts) for r in found) == 14 * 200 - 99


def test_equal_passages_give_one_span_each(spark):
    texts = [(i, bytearray(b"the same line " * 40)) for i in range(5)]
    found = repeats.repeated_spans(spark.createDataFrame(texts, "row long, bytes binary"), 100, repeats.SEED).collect()
    assert len(found) == len(set(found)) and {r.row for r in found} == set(range(5))
