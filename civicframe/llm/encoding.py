"""Encoding documents into tokens and decoding them again."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

from civicframe.llm.bpe_automaton import compiled
from civicframe.llm.frames import per_text


def encode_documents(docs: DataFrame, spec: Broadcast) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of ids) of every text, in the vocabulary of ``spec``.

    One row for each row of ``docs``, repeated and null ids included; null and empty
    texts have no tokens. An empty table gives an empty table.
    """

    def start():
        automaton = compiled(spec.value)
        return lambda texts: [pa.array(map(automaton.encode, texts), pa.list_(pa.int32()))]

    return per_text(docs, "tokens array<int>", start)


def decode_documents(tokens: DataFrame, spec: Broadcast) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``tokens``; a null list gives an empty text."""

    def decode(batches):
        automaton = compiled(spec.value)
        for batch in batches:
            texts = [automaton.decode(ids or []) for ids in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, spec: Broadcast) -> DataFrame:
    """Encodes and decodes every text and returns digests of both results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas),
    ``decoded_sha256`` (decoded text in UTF-8). Null and empty texts have no tokens.
    Neither ids nor decoded texts leave the task that made them.
    """

    def start():
        automaton = compiled(spec.value)
        names = [str(i) for i in range(automaton.size)]

        def digests(texts):
            counts, listed, decoded = [], [], []
            for text in texts:
                ids = automaton.encode(text)
                counts.append(len(ids))
                listed.append(sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                decoded.append(sha256(automaton.decode(ids).encode()).hexdigest())
            return counts, listed, decoded

        return digests

    return per_text(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
