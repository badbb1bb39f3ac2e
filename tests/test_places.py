"""Trees in shapes, nearest trees, neighbouring districts and problems that meet, against brute force."""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from civicframe.operators.spatial import cubes_within, nearest_neighbours, shapes_by_cell, touching_shapes, with_shapes
from civicframe.plans import places, trees
from civicframe.sources.readers import read_table


def rings_of(text):
    """The polygons of a well-formed text, each a list of rings."""
    body = re.sub(r"^\s*MULTIPOLYGON\s*\(|\)\s*$", "", text)
    polygons = re.findall(r"\(\s*(\([^()]*\)(?:\s*,\s*\([^()]*\))*)\s*\)", body)
    return [[[tuple(map(float, p.split())) for p in ring.split(",")] for ring in re.findall(r"\(([^()]*)\)", polygon)] for polygon in polygons]


def in_ring(ring, x, y):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
            odd = not odd
    return odd


def in_shape(polygons, x, y):
    return any(in_ring(p[0], x, y) and not any(in_ring(hole, x, y) for hole in p[1:]) for p in polygons)


#: Made-up shapes: one with a hole that holds another shape, two parts, a neighbour that touches in a corner, unreadable ones.
SHAPES = [
    (1, "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2)), ((20 0,  24 0, 22 6, 20 0)))"),
    (2, "MULTIPOLYGON(((2.5 2.5, 3.5 2.5, 3.5 3.5, 2.5 3.5, 2.5 2.5)))"),
    (3, "MULTIPOLYGON (((10 10, 15 10, 15 15, 10 10)))"),
    (4, "MULTIPOLYGON (((6 6, 8 6, 8 8, 6 8, 6 6)))"),
    (5, "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 1"),
    (6, None),
    (7, "MULTIPOLYGON EMPTY"),
    (8, "POINT (1 1)"),
]


def test_points_lie_in_shapes_but_not_in_their_holes(spark):
    rng = random.Random(1)
    points = [(i, rng.uniform(-2, 26), rng.uniform(-2, 17)) for i in range(600)] + [(900, math.nan, 1.0), (901, None, 1.0)]
    shapes = spark.createDataFrame(SHAPES, "shape int, geometry string")
    found = with_shapes(spark.createDataFrame(points, "id int, x double, y double"), shapes, "shape", "x", "y")
    readable = {i: rings_of(g) for i, g in SHAPES[:4]}
    want = {i: {s for s, p in readable.items() if x == x and x is not None and in_shape(p, x, y)} for i, x, y in points}
    assert {r.id: set(r.shape_ids) for r in found.collect()} == want


def test_only_cells_at_an_edge_hold_edges(spark):
    cells, size = shapes_by_cell(spark.createDataFrame(SHAPES[:1], "shape int, geometry string"), "shape")
    found = {(r.cx, r.cy): r.shapes for r in cells.collect()}
    cell = lambda x, y: found.get((int(x // size), int(y // size)))
    assert [(s.id, s.outline, s.holes) for s in cell(7, 7)] == [(1, None, None)]
    assert cell(3, 3) is None and cell(10, 5)[0].outline and cell(2, 3)[0].holes


def test_shapes_touch_at_edges_corners_and_from_within(spark):
    shapes = spark.createDataFrame(SHAPES, "shape int, geometry string")
    assert {(r.id, r.other) for r in touching_shapes(shapes, "shape").collect()} == {(1, 3), (3, 1), (1, 4), (4, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tree_location_check_equals_brute_force(spark, data_root, tmp_path, folder):
    census, boundaries = (read_table(spark, os.path.join(data_root, folder), n) for n in ("trees", "boundaries"))
    census = census.limit(1500)
    shapes = {}
    for r in boundaries.collect():
        if re.fullmatch(r"\s*\d+\s*", r.borough_cd_id or "") and (r.geometry or "").startswith("MULTIPOLYGON"):
            shapes.setdefault(int(r.borough_cd_id), []).extend(rings_of(r.geometry))
    want = Counter()
    for r in census.select("tree_id", "cb_num", "latitude", "longitude").distinct().collect():
        if in_shape(shapes.get(r.cb_num, []), r.longitude, r.latitude):
            want[r.cb_num, "own"] += 1
        else:
            want[r.cb_num, "other" if any(in_shape(p, r.longitude, r.latitude) for p in shapes.values()) else "none"] += 1
    found = places.tree_location_check(spark, census, boundaries, str(tmp_path / "out")).collect()
    got = {(r.cb_num, k): r[f"n_in_{k}"] for r in found for k in ("own", "other", "none") if r[f"n_in_{k}"]}
    assert got == dict(want)
    elsewhere = spark.read.parquet(str(tmp_path / "out")).where("place != 'own'").count()
    assert elsewhere == sum(n for (_, k), n in want.items() if k != "own")


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, v) for v in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_points_equal_brute_force(spark):
    rng = random.Random(2)
    # A dense cluster, lone points far away (one beyond the date line), points at one place, and a kind with one point.
    points = [(i, "a", 40.7 + rng.gauss(0, 0.001), -74 + rng.gauss(0, 0.001)) for i in range(250)]
    points += [(1000 + i, "a", rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(40)] + [(1100, "a", 0.0, 179.9), (1101, "a", 0.0, -179.9)]
    points += [(1200 + i, "b", 1.0, 2.0) for i in range(4)] + [(1300, "b", 1.5, 2.0), (1400, "c", 1.0, 2.0), (1500, None, 1.0, 2.0)]
    table = spark.createDataFrame(points, "tree int, kind string, lat double, lon double")
    found = {r.tree: (r.nearest_id, r.distance_m) for r in nearest_neighbours(table, "tree", "kind", "lat", "lon").collect()}
    assert len(found) == len(points)
    for i, kind, lat, lon in points:
        others = [(metres((lat, lon), (p, q)), j) for j, k, p, q in points if j != i and k == kind and kind]
        nearest, distance = found[i]
        if not others:
            assert (nearest, distance) == (None, None)
        else:
            assert distance == pytest.approx(min(others)[0], rel=1e-9, abs=1e-6) and nearest == min(others)[1]


def test_nearest_of_repeated_rows_and_missing_ids(spark):
    points = [(1, "a", 1.0, 1.0), (1, "a", 1.0, 1.0), (2, "a", 1.5, 1.0), (None, "a", 3.0, 1.0), (3, "a", 3.5, 1.0), (None, "a", 1.5, 1.0)]
    points += [(4, "a", None, 1.0), (5, "a", math.nan, 1.0), (6, "b", 1.0, 1.0), (6, "b", 1.0, 1.0), (None, "c", 1.0, 1.0)]
    table = spark.createDataFrame(points, "tree int, kind string, lat double, lon double")
    found = Counter((r.tree, r.nearest_id, r.distance_m and round(r.distance_m)) for r in nearest_neighbours(table, "tree", "kind", "lat", "lon").collect())
    half_a_degree = 55598
    want = {(1, 2, half_a_degree): 2, (2, 1, half_a_degree): 1, (None, 1, half_a_degree): 1, (3, None, half_a_degree): 1}
    assert found == want | {(None, None, None): 2, (4, None, None): 1, (5, None, None): 1, (6, None, None): 2}
    assert nearest_neighbours(table.limit(0), "tree", "kind", "lat", "lon").count() == 0


def test_points_alone_at_their_place_are_not_joined_back(spark):
    table = spark.range(200).selectExpr("id", "'a' kind", "id / 100 lat", "pmod(id * 7, 31) / 10 lon")
    found = nearest_neighbours(table, "id", "kind", "lat", "lon")
    assert found.where("nearest_id is not null").count() == 200
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1  # of the points that share a place


def test_most_points_look_into_one_cube_along_an_axis(spark):
    cubes = spark.range(1000).select(F.size(cubes_within(F.col("id") / 100, F.lit(0.1))).alias("many"))
    assert cubes.agg(F.avg("many")).first()[0] < 1.5


def test_neighbour_clusters_are_mutual(spark, data_root):
    tables = [read_table(spark, os.path.join(data_root, "sf0.001"), n) for n in ("snap", "districts", "boundaries")]
    rows = places.snap_neighbour_clusters(*tables).collect()
    assert len({(r.cd, r.Yr) for r in rows}) == len(rows) > 0
    for r in rows:
        same_year = [x.recipients for x in rows if x.Yr == r.Yr]
        mean = sum(same_year) / len(same_year)
        if r.n_neighbours:
            variance = sum((x - mean) ** 2 for x in same_year) / len(same_year)
            assert r.local_i == pytest.approx((r.recipients - mean) * (r.neighbour_mean - mean) / variance, rel=1e-9)


def test_problem_sets_equal_brute_force(spark, data_root):
    census = read_table(spark, os.path.join(data_root, "sf0.001"), "trees")
    baskets = [
        {t.strip(" ") for t in r.problems.split(",")} - {""}
        for r in census.select("tree_id", "problems").distinct().where(F.col("problems").isNotNull()).collect()
    ]
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    want = {",".join(s): c for s, c in counts.items() if len(s) > 1 and 100 * c >= len(baskets)}
    found = trees.tree_problem_sets(census).collect()
    assert {r.problems: r.n_trees for r in found} == want
    for r in found[:50]:
        by_chance = math.prod(counts[(t,)] / len(baskets) for t in r.problems.split(","))
        assert r.lift == pytest.approx(r.n_trees / len(baskets) / by_chance, rel=1e-9)
