"""Finding documents with nearly the same word shingles by SetSketch registers.

A text is the set of its shingles. Each register of its sketch keeps the smallest of the
exponential random values that the shingles get, as a truncated power of ``BASE``; so
sketches merge by maximum, and equal registers show how similar two sets are. Texts that
agree in a band of registers are candidates. Within a group of candidates the counts of
equal, greater and smaller registers give the likeliest similarity of each pair, and
pairs that come near the threshold are compared shingle by shingle.

No task gets a whole group: groups are split into blocks that share some members. What
these leave apart from the largest part of its group is then compared with every block.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.components import connected_components
from civicframe.llm.frames import Memo, per_text, settled, written

#: 36 bands of 6 registers miss a pair with similarity 0.8 once in about 50,000 cases.
BANDS, BAND_SIZE, BASE = 36, 6, 1.1
REGISTERS = BANDS * BAND_SIZE
#: The rate of the exponential values, so that registers of tiny sets aren't all truncated to 0.
RATE = 20.0
#: Documents that are compared with each other in one task, and members that all blocks of a group share.
BLOCK, SHARED = 1000, 64

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes() -> Memo:
    """64-bit hashes of words, remembered."""
    return Memo(lambda word: int.from_bytes(blake2b(word, digest_size=8).digest(), "little"))


def shingles(text: str, width: int, hashes: Memo) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one none.

    Words are lower-cased in A-Z and separated by ASCII white space.
    """
    words = text.encode().lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    if not len(values):
        return values
    width = min(width, len(values))
    total = np.zeros(len(values) - width + 1, dtype=np.uint64)
    for at in range(width):
        total = total * _STEP + values[at : at + len(total)]
        total ^= total >> np.uint64(29)
    return np.unique(total)


def registers(elements: np.ndarray) -> np.ndarray:
    """The sketch of a set of at least one element."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(elements), 1024):
        np.minimum(least, (_FACTORS[:, None] * elements[None, at : at + 1024]).min(axis=1), out=least)
    values = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64.001) / RATE
    return np.clip(1 - np.log(values) / np.log(BASE), 0, 255).astype(np.uint8)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a digest of the set) and ``registers`` of every text."""

    def start():
        hashes = word_hashes()

        def sketch(texts):
            sets = [shingles(t, width, hashes) for t in texts]
            digests = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            return [len(s) for s in sets], digests, [registers(s).tobytes() if len(s) else b"" for s in sets]

        return sketch

    return per_text(docs, "n_shingles long, set_id binary, registers binary", start)


def candidate_links(sketches: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the documents which agree in a band and are likely similar, directly or by way of others.

    Where more than ``BLOCK`` documents agree in a band, all of them are linked to the smallest id.
    """

    def bands(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            found = np.frombuffer(b"".join(batch.column("registers").to_pylist()), dtype=np.uint8)
            keys = np.zeros((len(ids), BANDS, 8), dtype=np.uint8)
            keys[:, :, :BAND_SIZE] = found.reshape(len(ids), BANDS, BAND_SIZE)
            keys[:, :, BAND_SIZE] = np.arange(BANDS)
            columns = [pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(ids, BANDS))]
            yield pa.RecordBatch.from_arrays(columns, ["band", "a"])

    rows = sketches.select("doc_id", "registers").mapInArrow(bands, "band long, a long")
    # Documents that agree in several bands are compared in one of them.
    members = F.bit_xor(F.xxhash64("a")).alias("members")
    shared = rows.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("many"), members).where("many > 1")
    shared = written(shared.groupBy("b", "many", "members").agg(F.min("band").alias("band")))
    agreeing = written(rows.join(shared.select("band", "b", "many"), "band"))
    common = agreeing.where((F.col("many") > BLOCK) & (F.col("a") != F.col("b"))).select("a", "b")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(likely_links(rows, percent), columns=["a", "b"], dtype="int64")

    few = agreeing.where(F.col("many") <= BLOCK)
    bundle = F.pmod(F.xxhash64("band"), F.lit(1 + few.count() // (20 * BLOCK))).alias("bundle")
    few = few.select("band", F.col("a").alias("doc_id"), bundle).join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id")
    return few.groupBy("bundle").applyInPandas(link, "a long, b long").unionByName(common).distinct()


def likely_links(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Pairs of ids that connect the rows of each ``band`` which are likely similar."""
    rows = rows.sort_values(["band", "doc_id"])
    ids, sizes, band = (rows[c].to_numpy() for c in ("doc_id", "n_shingles", "band"))
    sketches = np.frombuffer(b"".join(rows.registers), dtype=np.uint8).reshape(len(ids), REGISTERS)
    starts = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
    ends = np.append(starts[1:], len(ids))
    first = np.repeat(starts, ends - starts)
    near = np.concatenate(
        [likely_near(sketches, sizes, first[at : at + BLOCK], np.arange(at, min(at + BLOCK, len(ids))), percent) for at in range(0, len(ids), BLOCK)]
    )
    near[starts] = True
    links = [np.column_stack([ids[near], ids[first[near]]])]

    # What isn't near the first one may be near others.
    for at in np.flatnonzero((np.add.reduceat(~near, starts) > 0) & (ends - starts > 2)):
        own = np.arange(starts[at], ends[at])
        rest, reached = own[~near[own]], own[near[own]][1:].tolist()
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            i = reached.pop()
            found = likely_near(sketches, sizes, i, rest, percent)
            links.append(np.column_stack([ids[rest[found]], np.full(found.sum(), ids[i])]))
            reached += rest[found].tolist()
            rest = rest[~found]
    links = np.concatenate(links)
    return links[links[:, 0] != links[:, 1]]


def likely_near(sketches: np.ndarray, sizes: np.ndarray, i: np.ndarray | int, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether each row of ``j`` may be ``percent`` similar to row ``i``, by sizes and sketches."""
    near = np.minimum(sizes[i], sizes[j]) * 100 >= percent * np.maximum(sizes[i], sizes[j])
    if near.any():
        i = i[near] if np.ndim(i) else i
        near[near] = likely_similarity(sketches[i], sketches[j[near]], sizes[i], sizes[j[near]]) >= percent / 100 - 0.14
    return near


def likely_similarity(first: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity, on a grid from 0.5, of one set with others, from their registers and sizes."""
    greater, equal = (first > others).sum(axis=1), (first == others).sum(axis=1)
    u = size / (size + sizes)
    grid = np.linspace(0.5, 1, 26)[:, None]
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    more, less = chance(u - (1 - u) * grid), chance((1 - u) - u * grid)
    same = np.clip(1 - more - less, 1e-9, 1)
    fit = greater * np.log(more) + equal * np.log(same) + (REGISTERS - greater - equal) * np.log(less)
    return grid[fit.argmax(axis=0), 0]


def linked_members(members: pd.DataFrame, width: int, percent: int, hashes: Memo) -> list[tuple[int, int]]:
    """Pairs (id, smaller id) that join the members of one group which verified links connect."""
    members = members.drop_duplicates("doc_id").sort_values("doc_id")
    ids, sizes, texts = (members[c].to_numpy() for c in ("doc_id", "n_shingles", "text"))
    sketches = np.frombuffer(b"".join(members.registers), dtype=np.uint8).reshape(len(ids), REGISTERS)
    likely = []
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        rest = rest[np.minimum(sizes[rest], sizes[i]) * 100 >= percent * np.maximum(sizes[rest], sizes[i])]
        if len(rest):
            found = likely_similarity(sketches[i], sketches[rest], sizes[i], sizes[rest])
            near = found >= percent / 100 - 0.14
            likely.append(np.column_stack([found[near], np.full(near.sum(), i), rest[near]]))
    root, sets = list(range(len(ids))), lru_cache(1000)(lambda i: shingles(texts[i] or "", width, hashes))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    left = len(ids) - 1
    pairs = np.concatenate(likely) if likely else np.zeros((0, 3))
    for _, i, j in pairs[np.argsort(-pairs[:, 0], kind="stable")].tolist():
        a, b = top(int(i)), top(int(j))
        if a != b:
            shared = len(np.intersect1d(sets(int(i)), sets(int(j)), assume_unique=True))
            if 100 * shared >= percent * (sizes[int(i)] + sizes[int(j)] - shared):
                root[max(a, b)] = min(a, b)
                left -= 1
                if not left:
                    break
    return [(int(ids[i]), int(ids[top(i)])) for i in range(len(ids)) if top(i) != i]


def _verified_links(members: DataFrame, keys: list[str], width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` found among the rows with equal ``keys`` and ``component``."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = word_hashes()
        links = [x for _, group in rows.groupby("component") for x in linked_members(group, width, percent, hashes)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    columns = {*keys, "component", "doc_id", "n_shingles", "registers", "text"}
    return members.select(*sorted(columns)).groupBy(*keys).applyInPandas(compare, "a long, b long")


def _spread(key: str, parts) -> F.Column:
    """A part from 0 to ``parts`` - 1 for each id."""
    return F.pmod(F.xxhash64(F.lit(key), "doc_id"), parts)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups the documents that links of ``percent`` or more similar shingle sets connect.

    One row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    reach, its own included) and ``kept`` (whether it is that one). Texts without words, null ones included, have
    no shingles and link with nothing; neither do rows without an id. Rows that repeat an id share its fate.
    """
    sketches = settled(sketch_documents(docs, width))
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    alike = usable.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    single = settled(usable.join(alike, "set_id").select("doc_id", "first", "n_shingles", "registers"))
    copies = single.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    single = single.where("doc_id = first").drop("first")

    found = connected_components(candidate_links(single, percent))
    groups = found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    groups = groups.join(sizes, "component").withColumnRenamed("id", "doc_id").join(single, "doc_id")
    members = written(groups.join(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id"))

    # Small groups share tasks; large ones are cut into blocks with some members in common.
    bundles = 1 + members.where(F.col("size") <= BLOCK).count() // BLOCK
    bundle = F.pmod(F.xxhash64("component"), F.lit(bundles)).alias("bundle")
    links = _verified_links(members.where(F.col("size") <= BLOCK).select("*", bundle), ["bundle"], width, percent)
    large = members.where(F.col("size") > BLOCK)
    if not large.isEmpty():
        blocks = F.ceil(F.col("size") / BLOCK)
        every = F.sequence(F.lit(0), blocks - 1)
        shared = _spread("shared", F.col("size")) < SHARED
        block = F.explode(F.when(shared, every).otherwise(F.array(_spread("block", blocks)))).alias("block")
        first = settled(_verified_links(large.select("*", block), ["component", "block"], width, percent))
        links = links.unionByName(first).unionByName(_links_of_the_rest(large, first, width, percent))
    stars = connected_components(links.unionByName(copies))
    result = sketches.select("doc_id", "n_shingles").join(stars.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("component").isNull().alias("kept"))


def _links_of_the_rest(large: DataFrame, links: DataFrame, width: int, percent: int) -> DataFrame:
    """Compares what isn't yet linked with the largest part of its group with all members, block by block."""
    parts = connected_components(links).withColumnRenamed("id", "doc_id").withColumnRenamed("component", "part")
    parts = large.select("doc_id", "component").join(parts, "doc_id", "left")
    parts = settled(parts.select("doc_id", "component", F.coalesce("part", "doc_id").alias("part")))
    counts = parts.groupBy("component", "part").agg(F.count("*").alias("many"))
    main = counts.groupBy("component").agg(F.max_by("part", F.struct("many", "part")).alias("main"))
    rest = parts.join(main, "component").where("part != main")
    rest_sizes = rest.groupBy("component").agg(F.count("*").alias("rest_size"))
    rows = large.join(rest_sizes, "component").join(rest.select("doc_id", F.lit(True).alias("rest")), "doc_id", "left")
    blocks, rests = F.ceil(F.col("size") / BLOCK), F.ceil(F.col("rest_size") / BLOCK)
    every_block, every_rest = F.sequence(F.lit(0), blocks - 1), F.sequence(F.lit(0), rests - 1)
    own_block = F.transform(every_rest, lambda r: F.struct(_spread("block", blocks).alias("block"), r.alias("part")))
    as_rest = F.transform(every_block, lambda b: F.struct(b.alias("block"), _spread("rest", rests).alias("part")))
    tiles = F.when(F.col("rest"), F.array_union(own_block, as_rest)).otherwise(own_block)
    tiled = rows.select("*", F.explode(tiles).alias("tile")).select("*", "tile.block", "tile.part")
    return _verified_links(tiled, ["component", "block", "part"], width, percent)
