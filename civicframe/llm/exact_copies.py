"""Finding equal texts by deterministic naming of their blocks.

Texts are cut into blocks of a fixed size. Each task sorts and numbers its distinct blocks,
which names each block by an integer. Then adjacent pairs of names are named in the same
way, level by level, until one name is left for each text. Names are positions in sorted
lists and not hashes, so two texts of one length get the same name only if they are equal.

A text that differs from all others in its length, first or last bytes is told apart by
these alone and needs no further names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.llm.frames import ascii_lower, settled

BLOCK_BYTES = 4096
EDGE_BYTES = 48


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """``rows`` with ``name`` in place of ``content``: its place among the sorted distinct values of all tasks."""
    distinct = rows.select(*content).distinct().sortWithinPartitions(*content)
    names = settled(distinct.withColumn("name", F.monotonically_increasing_id()))
    return rows.join(names, content).drop(*content)


def text_names(texts: DataFrame) -> DataFrame:
    """``row`` and ``level``, ``name`` of each text: equal exactly for equal texts among those of one length.

    ``texts`` has ``row`` (a key) and ``text``.
    """
    text = F.encode("text", "UTF-8")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("text") - 1, F.lit(0)), F.lit(BLOCK_BYTES))
    blocks = texts.select("row", text.alias("bytes"), F.posexplode(starts).alias("at", "start"))
    block = F.substring("bytes", F.col("start") + 1, F.lit(BLOCK_BYTES))
    level = settled(_named(settled(blocks.select("row", "at", block.alias("block"))), ["block"]))
    done, depth = None, 0
    while True:
        sizes = level.groupBy("row").agg(F.max("at").alias("last"), F.max("name").alias("name"))
        single = sizes.where("last = 0").select("row", F.lit(depth).alias("level"), "name")
        done = single if done is None else done.unionByName(single)
        open_rows = level.join(sizes.where("last > 0").select("row"), "row", "left_semi")
        if open_rows.isEmpty():
            return done
        odd = F.col("at") % 2 == 1
        pairs = open_rows.groupBy("row", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("second"),
        )
        level, depth = settled(_named(pairs, ["first", "second"])), depth + 1


def text_digest(text: str) -> Column:
    """The SHA-256 of a text column as ``find_copies`` compares it: A-Z lower-cased, null as empty."""
    return F.sha2(F.encode(ascii_lower(F.coalesce(text, F.lit(""))), "UTF-8"), 256)


def find_copies(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``, with the document that stands for all equal texts.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.
    Columns: ``doc_id``, ``keep_id`` (the largest id of the equal texts), ``group_size`` (their
    rows), ``kept`` (whether this is the row that stays) and ``text_sha256``. Rows that repeat
    an id with the same text count in ``group_size`` and share one decision. A null id
    stays only where no equal text has an id.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    # Tells rows apart, also those that repeat an id with another text.
    row = F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row")
    data = F.encode("text", "UTF-8")
    edges = [
        F.octet_length("text").alias("size"),
        F.substring(data, 1, EDGE_BYTES).alias("head"),
        F.substring(data, -EDGE_BYTES, EDGE_BYTES).alias("tail"),
    ]
    rows = settled(texts.select("doc_id", row, *edges, F.sha2(data, 256).alias("text_sha256")))
    # Counts are settled before they are joined back, so that Spark can split the join where very many rows are alike.
    alike = settled(rows.groupBy("size", "head", "tail").agg(F.count("*").alias("many")).where("many > 1").drop("many"))
    open_rows = rows.join(alike, ["size", "head", "tail"], "left_semi").select("row").distinct()
    names = settled(text_names(texts.select(row, "text").join(open_rows, "row", "left_semi")))

    named = rows.select("doc_id", "row", "size", "text_sha256").join(names, "row", "left")
    sizes = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    groups = settled(named.where("name is not null").groupBy("size", "level", "name").agg(*sizes))
    found = named.join(groups, ["size", "level", "name"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
