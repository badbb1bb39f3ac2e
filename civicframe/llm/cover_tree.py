"""Finding vectors within a cosine threshold of each other by traversing two cover trees at once.

Vectors of unit length are dealt to the nearest of some centres that lie far apart: the top level
of a cover tree. Each further level halves the radius of its nodes. Two nodes are compared
only if their centres are no farther apart than their radii and the threshold allow, first between the
top nodes and then, in the task that gets them, level by level down to the vectors.

A task gets two strips of several top nodes that lie close together and compares all their nodes. So a
node is sent once for each strip near it and not once for each node.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.components import connected_components
from civicframe.llm.frames import settled
from civicframe.llm.samples import bounded_sample

#: Vectors in one node that a task gets; top nodes at most; vectors below which a node is not divided.
NODE, MOST_TOPS, LEAF = 4096, 256, 512
#: Bytes of vectors in one strip at most, unless a single node has more, and strips that smaller tables are cut into.
STRIP_BYTES, STRIPS = 32 << 20, 8


def spread_out(points: np.ndarray, many: int) -> np.ndarray:
    """``many`` of ``points`` at most, each the farthest from those before it."""
    chosen, distance = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(many, len(points)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def divide(points: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """The children of a node, as (rows, centre, radius): nearest to centres that cover it with about half its radius."""
    centres = spread_out(points[rows], 8)
    nearest = (points[rows] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
    children = []
    for at, centre in enumerate(centres):
        own = rows[nearest == at]
        if len(own):
            children.append((own, centre, float(np.linalg.norm(points[own] - centre, axis=1).max())))
    return children


def near_pairs(first: np.ndarray, second: np.ndarray, cosine: float, same: bool):
    """Yields the rows (i, j) of both arrays with at least that ``cosine``, in blocks; for the ``same`` array, i < j."""
    limit = math.sqrt(2 - 2 * cosine) + 1e-9
    whole = lambda points: (np.arange(len(points)), points.mean(axis=0), 2.0)
    open_pairs = [(whole(first), whole(second))]
    while open_pairs:
        (a, centre_a, radius_a), (b, centre_b, radius_b) = open_pairs.pop()
        if np.linalg.norm(centre_a - centre_b) > radius_a + radius_b + limit:
            continue
        if len(a) <= LEAF and len(b) <= LEAF or max(radius_a, radius_b) <= limit:
            for at in range(0, len(a), LEAF):
                part = a[at : at + LEAF]
                i, j = np.nonzero(first[part] @ second[b].T >= cosine)
                i, j = part[i], b[j]
                yield (i[i < j], j[i < j]) if same else (i, j)
            continue
        # Only the larger node is divided, unless one of its children would be the node itself.
        if len(a) >= len(b) and len(children := divide(first, a)) > 1:
            open_pairs += [(child, (b, centre_b, radius_b)) for child in children]
        elif len(children := divide(second, b)) > 1:
            open_pairs += [((a, centre_a, radius_a), child) for child in children]
        else:
            open_pairs += [((a[h], centre_a, 0.0), (b, centre_b, radius_b)) for h in np.array_split(np.arange(len(a)), 2)]


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Joins the trees of each pair (i, j); afterwards ``root`` holds the root of every row again."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _unit(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector in length 1, of usable vectors."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x))
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("values")).where(finite & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", "values", norm.alias("norm")).where("norm > 0 and norm < double('infinity')")
    return rows.select("vec_id", F.transform("values", lambda x: x / F.col("norm")).alias("unit"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Groups the vectors that links of at least ``cosine`` connect; vectors of other lengths don't link.

    One row for each row of ``vectors``: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id that links reach, its own included) and ``kept`` (whether it is that one). Vectors that are null,
    zero or hold null or non-finite components link with nothing, nor do rows without an id. Rows that repeat
    an id count as one vector, the largest of them.
    """
    units = _unit(vectors).groupBy("vec_id").agg(F.max("unit").alias("unit"))
    kinds = settled(units.groupBy("unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("many")))
    copies = settled(units.join(kinds, "unit").select("vec_id", "first", "many"))
    centres = {}
    for width, many in kinds.groupBy(F.size("unit")).count().collect():
        sample = bounded_sample(kinds.where(F.size("unit") == width), 8 * MOST_TOPS, "first").select("unit").collect()
        centres[width] = spread_out(np.array([r.unit for r in sample]), min(MOST_TOPS, 1 + many // NODE))
    nodes = settled(_top_nodes(kinds, centres))
    links = settled(_links_between(nodes, centres, cosine))

    direct = links.groupBy("first").agg(F.sum("links").alias("links"))
    edges = links.where("first != root").select(F.col("first").alias("a"), F.col("root").alias("b"))
    same = copies.where("vec_id != first").select(F.col("vec_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(edges.unionByName(same)).withColumnRenamed("id", "vec_id")
    counts = copies.join(direct, "first", "left").select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("many") - 1).alias("n_links"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(counts, "vec_id", "left").join(found, "vec_id", "left")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def _top_nodes(kinds: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Rows of at most about ``NODE`` vectors with the same nearest centre: their ids, counts, vectors and radius."""

    def assign(batches):
        for batch in batches:
            tops, far = [], []
            for unit in batch.column("unit").to_pylist():
                own = centres[len(unit)]
                distance = np.linalg.norm(own - np.array(unit), axis=1)
                tops.append(int(distance.argmin()))
                far.append(float(distance.min()))
            sizes = [len(u) for u in batch.column("unit").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, (sizes, tops, far))], [*batch.schema.names, "width", "top", "distance"]
            )

    schema = "first long, many long, unit array<double>, width long, top long, distance double"
    rows = settled(kinds.select("first", "many", "unit").mapInArrow(assign, schema))
    parts = rows.groupBy("width", "top").agg(F.ceil(F.count("*") / NODE).alias("parts"), F.max("distance").alias("radius"))
    part = F.pmod(F.xxhash64("first"), "parts").alias("part")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        key = group.iloc[0]
        values = [np.stack(group["unit"]).tobytes(), group["first"].to_numpy().tobytes(), group["many"].to_numpy().tobytes()]
        names = ["width", "top", "part", "parts", "radius", "units", "ids", "counts"]
        return pd.DataFrame([[*(key[n] for n in names[:5]), *values]], columns=names)

    packed = "width long, top long, part long, parts long, radius double, units binary, ids binary, counts binary"
    return rows.join(parts, ["width", "top"]).select("*", part).groupBy("width", "top", "part").applyInPandas(pack, packed)


def strips_of(tops: list, centres: np.ndarray, width: int) -> tuple[dict[int, int], int]:
    """The group of each top node, and how many nodes a strip has.

    A group is one strip of whole top nodes, each nearest to the one before, or a single top node of any number of strips.
    """
    parts = {t.top: t.parts for t in tops}
    nodes = max(1, min(math.ceil(sum(parts.values()) / STRIPS), STRIP_BYTES // (8 * width * NODE)))
    groups, group, size, last = {}, 0, 0, min(parts)
    while len(groups) < len(parts):
        last = min((t for t in parts if t not in groups), key=lambda t: float(np.linalg.norm(centres[t] - centres[last])))
        if size and size + parts[last] > nodes:
            group, size = group + 1, 0
        groups[last], size = group, size + parts[last]
    return groups, nodes


def _links_between(nodes: DataFrame, centres: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """For each two strips and vector with links there: ``first``, its number of ``links`` and one id for all that links connect."""
    limit = math.sqrt(2 - 2 * cosine)
    tops = nodes.groupBy("width", "top").agg(F.first("radius").alias("radius"), F.first("parts").alias("parts")).collect()
    near, groups, tiles = set(), [], {}
    for width, own in centres.items():
        same_width = [t for t in tops if t.width == width]
        group, size = strips_of(same_width, own, width)
        strips = {group[t.top]: math.ceil(t.parts / size) for t in same_width}
        groups += [(width, t.top, group[t.top], size) for t in same_width]
        for a in same_width:
            for b in same_width:
                if np.linalg.norm(own[a.top] - own[b.top]) <= a.radius + b.radius + limit:
                    near.add((width, a.top, b.top))
                    if group[a.top] <= group[b.top]:
                        g, h = group[a.top], group[b.top]
                        tiles[width, g, h] = (width, g, h, strips[g], strips[h])
    if not tiles:
        return nodes.sparkSession.createDataFrame([], "first long, links long, root long")

    spark, each = nodes.sparkSession, lambda many: F.explode(F.sequence(F.lit(0), F.col(many) - 1))
    pairs = spark.createDataFrame(list(tiles.values()), "width long, g long, h long, g_strips long, h_strips long")
    pairs = pairs.select("*", each("g_strips").alias("i")).select("*", each("h_strips").alias("j")).where("g < h or i <= j")
    end = lambda group, strip: F.struct(F.col(group).alias("group"), F.col(strip).alias("strip"))
    ends = F.array_distinct(F.array(end("g", "i"), end("h", "j")))
    pairs = pairs.select("width", "g", "h", "i", "j", F.inline(ends))
    placed = nodes.join(F.broadcast(spark.createDataFrame(groups, "width long, top long, group long, size long")), ["width", "top"])
    placed = placed.withColumn("strip", F.floor(F.col("part") / F.col("size")))
    joined = placed.join(F.broadcast(pairs), ["width", "group", "strip"])
    keys, columns = ["width", "g", "h", "i", "j"], ["group", "strip", "top", "units", "ids", "counts"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        width, g, _, i, _ = (int(rows[k].iloc[0]) for k in keys)
        ids, counts = (np.concatenate([np.frombuffer(v, dtype=np.int64) for v in rows[c]]) for c in ("ids", "counts"))
        units = [np.frombuffer(u, dtype=float).reshape(-1, width) for u in rows["units"]]
        starts = np.cumsum([0, *map(len, units)])
        first = ((rows["group"] == g) & (rows["strip"] == i)).tolist()
        links, root, top = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids)), rows["top"].tolist()
        for a in range(len(units)):
            for b in range(len(units)):
                # Within one strip each two nodes meet once; of two strips, each node of one meets those of the other.
                meet = a <= b if all(first) else first[a] and not first[b]
                if meet and (width, top[a], top[b]) in near:
                    for x, y in near_pairs(units[a], units[b], cosine, a == b):
                        if len(x):
                            x, y = x + starts[a], y + starts[b]
                            np.add.at(links, x, counts[y])
                            np.add.at(links, y, counts[x])
                            join_roots(root, x, y)
        linked = np.flatnonzero(links)
        return pd.DataFrame({"first": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    return joined.select(*keys, *columns).groupBy(*keys).applyInPandas(compare, "first long, links long, root long")
