"""Ranked word search, whitened components and passages of earlier documents, against brute force on made-up rows."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from civicframe.llm import lexical_search as lexical
from civicframe.llm.shared_passages import without_shared_passages
from civicframe.llm.whitening import whiten


def made_up_words(rng, many, letters="bdfg"):
    return " ".join(rng.choices([a + b + c for a in letters for b in "aeiou" for c in "lmnr"], k=many))


# --- passages of earlier documents --------------------------------------------------------------------


def without_windows(rows, width):
    """(id, words, words removed, digest) of each row, by comparing all windows."""
    found = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in found:
        for at in range(len(words) - width + 1):
            if i is not None:
                window = tuple(words[at : at + width])
                first[window] = min(first.get(window, i), i)
    result = Counter()
    for i, words in found:
        starts = [a for a in range(len(words) - width + 1) if i is not None and first[tuple(words[a : a + width])] < i]
        gone = {p for a in starts for p in range(a, a + width)}
        kept = b" ".join(w for p, w in enumerate(words) if p not in gone)
        result[i, len(words), len(gone), sha256(kept).hexdigest()] += 1
    return result


def passages_found(docs, width):
    return Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in without_shared_passages(docs, width).collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_passages_of_earlier_documents_equal_brute_force(spark, make_docs, seed):
    rng = random.Random(seed)
    passage, long = made_up_words(rng, 70), made_up_words(rng, 3000)
    texts = [None, "", " \n", "short", passage, "é x " + passage + " end", long, long, "ha " * 300, "ho " + "ha " * 200]
    texts += ["ha ho " * 100, "ho ha " * 80, passage.upper(), long[2000:9000] + passage[40:] + made_up_words(rng, 20)]
    # One passage in many texts, cut at different places, and copies with a word or two changed.
    texts += [made_up_words(rng, 20) + " " + " ".join(passage.split()[rng.randrange(9) : 70 - rng.randrange(9)]) for _ in range(40)]
    for _ in range(30):
        copy = texts[-1].split()
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    ids = rng.sample(range(-50, 500), len(texts))
    rows = [*zip(ids, texts), (ids[4], passage), (ids[6], passage + " more"), (None, passage), (None, long)]
    for width in (50, 12):
        assert passages_found(make_docs(rows), width) == without_windows(rows, width)


def test_an_empty_table_has_no_passages(make_docs, spark):
    docs = make_docs([(1, "x")]).where("doc_id > 1")
    assert without_shared_passages(docs).count() == 0


# --- ranked word search -------------------------------------------------------------------------------


def ranked(documents, items, top):
    """The best documents of each item by scoring all of them."""
    terms = lambda text: [
        re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]
    found = [(i, terms(t)) for i, t in documents]
    n_docs, n_words = sum(bool(w) for _, w in found), sum(len(w) for _, w in found)
    holders = Counter(w for _, words in found for w in set(words))
    result = []
    for item, text in set(items):
        scores = []
        for i, words in found:
            counts = Counter(words)
            m = 100 - 75 + 75 * len(words) * n_docs // max(n_words, 1)
            score = 0
            for t in terms(text):
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                    score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
            if score and i is not None:
                scores.append((-score, i))
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("bucket", [7, lexical.BUCKET])
def test_ranked_documents_equal_brute_force(spark, make_docs, monkeypatch, bucket):
    monkeypatch.setattr(lexical, "BUCKET", bucket)
    monkeypatch.setattr(lexical, "FIRST", 20)
    rng = random.Random(5)
    texts = [None, "", "...", "Über-bal BAL bal", "über bal", "ÜBER Bal", made_up_words(rng, 20_000)]
    texts += [made_up_words(rng, rng.randrange(1, 60), rng.choice(["bd", "bdfg", "g"])) for _ in range(150)]
    texts += [texts[20]] * 15  # ties
    items = [(i, made_up_words(rng, 8)) for i in range(12)] + [(0, "bal"), (20, None), (21, ""), (22, "Über bal bal"), (23, "nowhere")]
    items += [(24, texts[20]), (24, texts[20]), (25, texts[20] + " " + texts[30])]
    documents = [*enumerate(texts), (None, texts[20])]
    table = spark.createDataFrame(items, "item_id int, text string")
    found = lexical.search_documents(make_docs(documents), table, top=5).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found) == ranked(documents, items, 5)


def test_search_of_and_for_nothing(spark, make_docs):
    items = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    empty = make_docs([(1, "x")]).where("doc_id > 1")
    assert lexical.search_documents(empty, items).count() == 0
    assert lexical.search_documents(make_docs([None, "", "some"]), items.where("item_id > 1")).count() == 0
    assert lexical.search_documents(make_docs([None, ""]), items).count() == 0


# --- whitened components --------------------------------------------------------------------------------


def test_components_equal_a_dense_solution(spark):
    rng = np.random.default_rng(6)
    mixed = rng.normal(size=(400, 7)) @ np.diag([3, 2, 1.5, 1, 0.8, 0.5, 0]) @ rng.normal(size=(7, 7)) + 5
    rows = [(i, v.tolist(), 1) for i, v in enumerate(mixed)]
    rows += [(i + 1000, rows[0][1], 2) for i in range(300)]  # copies count once
    odd = [(2000, None, 1), (2001, [1.0, None] + [0.0] * 5, 1), (2002, [math.nan] * 7, 1), (2003, [math.inf] * 7, 1), (2004, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component int")
    found = whiten(table, components=4).collect()

    grid = np.floor(np.array([v for _, v, _ in rows]) * 64).astype(int) + 1_000_000
    kinds = np.unique(grid, axis=0)
    n, sums = len(kinds), kinds.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(kinds.T.astype(float), bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    white = (grid - sums / n) @ vectors / np.sqrt(values)
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    place = {i: at for at, (i, _, _) in enumerate(rows)}
    signs = {r.component: math.copysign(1, r.whitened * white[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        at, c = place[r.vec_id], r.component - 1
        assert math.isclose(r.whitened * signs[r.component], white[at, c], rel_tol=1e-7, abs_tol=1e-7)
        assert math.isclose(r.explained, values[c] / np.trace(np.cov(kinds.T.astype(float), bias=True)), rel_tol=1e-9)
        assert r.deviation == sum(int(n * x - s) ** 2 for x, s in zip(grid[at].tolist(), sums.tolist()))


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    apart = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.5, 2.0]), (3, [4.0]), (4, [5.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in apart) == [(i, 1, 1.0) for i in (1, 2, 3, 4)]
