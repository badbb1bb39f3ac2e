"""Encoding, counting and packing against the tokenizers library, on texts made up for the tests."""

import hashlib
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest
from tokenizers import Tokenizer

from civicframe.llm.bpe_automaton import TokenAutomaton
from civicframe.llm.encoding import decode_documents, encode_documents, round_trip_digests
from civicframe.llm.frames import tokenizer_spec
from civicframe.llm.packing import best_fit, pack_documents
from civicframe.llm.token_counts import count_tokens


def odd_texts():
    rng = random.Random(5)
    parts = ["'", "s", "'re", " ", "\n", "  ", "a", "Word", "1", "!", "é", "<|endoftext|>", "日本", "🙂", "́", "Σ", "\x00", " "]
    made = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    return [None, "", " ", "the same", "the same", "antidisestablishmentarianism " * 900, *made]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_and_counts_equal_the_library(spark, make_docs):
    texts, own = odd_texts(), library("byte_bpe_50k.json")
    spec, docs = tokenizer_spec(spark, None, "byte_bpe_50k.json"), make_docs(texts)
    want = [own.encode(t or "", add_special_tokens=False).ids for t in texts]
    tokens = encode_documents(docs, spec)
    assert {r.doc_id: r.tokens for r in tokens.collect()} == dict(enumerate(want))
    assert {r.doc_id: r.text for r in decode_documents(tokens, spec).collect()} == {i: t or "" for i, t in enumerate(texts)}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, spec).collect()}
    assert counts == {i: (len((t or "").encode()), len(w), len(w) > 1024) for i, (t, w) in enumerate(zip(texts, want))}
    digest = {r.doc_id: (r.ids_sha256, r.decoded_sha256) for r in round_trip_digests(docs, spec).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert digest == {i: (sha(",".join(map(str, w))), sha(t or "")) for i, (t, w) in enumerate(zip(texts, want))}


def test_words_that_come_back_are_encoded_once():
    own, made = library("byte_bpe_50k.json"), Counter()
    automaton = TokenAutomaton(own.to_str())
    automaton.pieces.make = lambda piece: made.update([piece]) or automaton.run(piece)
    text = " ".join(map("".join, product("abcdefghilmnoprstuvé", repeat=4)))
    want = own.encode(text, add_special_tokens=False).ids
    assert automaton.encode(text) == want and automaton.encode(text) == want
    assert len(made) == 20**4 and made.total() == len(made)


def test_packing_keeps_every_token_once(spark, make_docs):
    texts, own = odd_texts(), library("word_bpe_49k.json")
    found = pack_documents(make_docs(texts), tokenizer_spec(spark, None, "word_bpe_49k.json"), capacity=64).collect()
    want, sequences = Counter(), defaultdict(list)
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at : at + 64]
            want[i, piece, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    assert Counter(tuple(r)[:5] for r in found) == want
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 1


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_places_every_document(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(1, 33): rng.randrange(1, 50) for _ in range(12)}
    moves = best_fit(counts, 32).tolist()
    used = defaultdict(list)
    for length, many in counts.items():
        for rank in range(many):
            _, start, first, each, offset = max(m for m in moves if m[0] == length and m[1] <= rank)
            used[first + (rank - start) // each].append((offset + (rank - start) % each * length, length))
    for places in map(sorted, used.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 32


def test_empty_tables_give_empty_results(spark, make_docs):
    empty = make_docs(["x"]).limit(0)
    assert count_tokens(empty, tokenizer_spec(spark, None, "byte_bpe_50k.json")).count() == 0
    assert pack_documents(empty, tokenizer_spec(spark, None, "word_bpe_49k.json")).count() == 0
