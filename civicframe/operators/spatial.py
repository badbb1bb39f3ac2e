"""Joins by place: points in shapes, the nearest of many points, and shapes that touch."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.functions.geometry import edges, inside, polygons
from civicframe.operators.stats import materialized

EARTH_RADIUS = 6_371_008.8  # metres
#: Rows and columns of cells over the extent of all shapes.
CELLS = 256
#: Width of the cubes in which near points are looked for, as a multiple of the radius.
CUBE_WIDTH = 6


def _edges(shapes: DataFrame, id_column: str, geometry: str) -> DataFrame:
    """``id``, ``polygon``, ``ring`` (0 is the outline) and an ``edge`` in each row; unreadable shapes have none."""
    parts = shapes.select(F.col(id_column).alias("id"), F.posexplode(polygons(geometry)).alias("polygon", "rings"))
    rings = parts.select("id", "polygon", F.posexplode("rings").alias("ring", "points"))
    return rings.select("id", "polygon", "ring", F.explode(edges(F.col("points"))).alias("edge"))


def _cells(low, high, size: float):
    return F.sequence(F.floor(low / size), F.floor(high / size))


def _cell_size(lines: DataFrame) -> float:
    """A cell size that suits the extent of all edges; one row reaches the driver."""
    widths = [F.max(f"edge.{c}1") - F.min(f"edge.{c}1") for c in "xy"]
    widest = lines.agg(F.greatest(*widths)).first()[0]
    return widest / CELLS if widest else 1.0


def shapes_by_cell(shapes: DataFrame, id_column: str, geometry: str = "geometry") -> tuple[DataFrame, float]:
    """The shapes that reach into each cell of a grid, and the cell size.

    Columns: ``cx``, ``cy`` and ``shapes``, an array of ``id``, ``outline`` and ``holes`` for each polygon there. They hold
    only the edges in the cell's row that don't lie left of it, which is enough to tell whether a point of the cell is inside.
    Where no edge can pass through the cell, all of its points are inside or none: both are null, or the polygon is left out.
    """
    lines = _edges(shapes, id_column, geometry)
    size = _cell_size(lines)
    e = F.col("edge")
    rows = _cells(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2), size)
    rings = lines.select("*", F.explode(rows).alias("cy")).groupBy("id", "polygon", "ring", "cy").agg(
        F.collect_list("edge").alias("edges"),
        F.min(F.least(e.x1, e.x2)).alias("left"),
        F.max(F.greatest(e.x1, e.x2)).alias("right"),
    )
    own = lambda c: F.max(F.when(F.col("ring") == 0, F.col(c)))
    parts = rings.groupBy("id", "polygon", "cy").agg(
        own("left").alias("left"),
        own("right").alias("right"),
        F.flatten(F.collect_list(F.when(F.col("ring") == 0, F.col("edges")))).alias("outline"),
        F.collect_list(F.when(F.col("ring") > 0, F.col("edges"))).alias("holes"),
    )
    cells = parts.where("left is not null").select("*", F.explode(_cells(F.col("left"), F.col("right"), size)).alias("cx"))
    column = lambda x: F.floor(x / size)
    ahead = lambda ring: F.filter(ring, lambda s: column(F.greatest(s.x1, s.x2)) >= F.col("cx"))
    near = cells.withColumn("outline", ahead("outline")).withColumn("holes", F.transform("holes", ahead))
    passes = lambda ring: F.exists(ring, lambda s: column(F.least(s.x1, s.x2)) <= F.col("cx"))
    centre = ((F.col("cx") + 0.5) * size, (F.col("cy") + 0.5) * size)
    near = near.withColumn("passed", passes("outline") | F.exists("holes", passes))
    near = near.where(F.col("passed") | _in_polygon(F.col("outline"), F.col("holes"), *centre))
    edges_of = [F.when(F.col("passed"), F.col(c)).alias(c) for c in ("outline", "holes")]
    return near.groupBy("cx", "cy").agg(F.collect_list(F.struct("id", *edges_of)).alias("shapes")), size


def _in_polygon(outline: Column, holes: Column, x: Column, y: Column) -> Column:
    return inside(outline, x, y) & ~F.exists(holes, lambda hole: inside(hole, x, y))


def with_shapes(points: DataFrame, shapes: DataFrame, id_column: str, x: str, y: str, name: str = "shape_ids") -> DataFrame:
    """``points`` with the ids of all shapes that each lies in, an array without repeats.

    Points meet only the shapes that reach into their cell, in one row for each cell, so no point is multiplied.
    Points on an edge may count either way. Points without coordinates lie in no shape.
    """
    cells, size = shapes_by_cell(shapes, id_column)
    place = points.withColumn("cx", F.floor(F.col(x) / size)).withColumn("cy", F.floor(F.col(y) / size))
    lies_in = lambda s: s.outline.isNull() | _in_polygon(s.outline, s.holes, F.col(x), F.col(y))
    found = F.array_distinct(F.transform(F.filter("shapes", lies_in), lambda s: s.id))
    joined = place.join(cells, ["cx", "cy"], "left")
    return joined.withColumn(name, F.coalesce(found, F.array())).drop("cx", "cy", "shapes")


def touching_shapes(shapes: DataFrame, id_column: str, geometry: str = "geometry") -> DataFrame:
    """``id`` and ``other``, both ways, of shapes that have a point in common: edges that meet, or one in the other."""
    lines = _edges(shapes, id_column, geometry)
    size = _cell_size(lines)
    e = F.col("edge")
    columns = _cells(F.least(e.x1, e.x2), F.greatest(e.x1, e.x2), size)
    rows = _cells(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2), size)
    placed = lines.select("id", "edge", F.explode(columns).alias("cx")).select("*", F.explode(rows).alias("cy"))
    other = placed.select(F.col("id").alias("other"), F.col("edge").alias("f"), "cx", "cy")

    f = F.col("f")
    side = lambda s, px, py: F.signum((s.x2 - s.x1) * (py - s.y1) - (s.y2 - s.y1) * (px - s.x1))
    apart = (
        (F.greatest(e.x1, e.x2) < F.least(f.x1, f.x2)) | (F.greatest(f.x1, f.x2) < F.least(e.x1, e.x2))
        | (F.greatest(e.y1, e.y2) < F.least(f.y1, f.y2)) | (F.greatest(f.y1, f.y2) < F.least(e.y1, e.y2))
    )
    meet = (side(e, f.x1, f.y1) * side(e, f.x2, f.y2) <= 0) & (side(f, e.x1, e.y1) * side(f, e.x2, e.y2) <= 0)
    crossing = placed.join(other, ["cx", "cy"]).where(F.col("id") != F.col("other")).where(~apart & meet).select("id", "other")

    # A shape within another one has no edge in common with it, but its corners lie inside.
    corners = lines.groupBy("id", "polygon").agg(F.min("edge").alias("edge")).select("id", F.col("edge.x1").alias("x"), F.col("edge.y1").alias("y"))
    within = with_shapes(corners, shapes, id_column, "x", "y").select("id", F.explode("shape_ids").alias("other")).where("id != other")
    pairs = crossing.unionByName(within)
    return pairs.unionByName(pairs.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()


def cubes_within(position: Column, reach: Column) -> Column:
    """Along one axis, the numbers of the cubes that hold points within ``reach`` of a position: one or two."""
    width = CUBE_WIDTH * reach
    return F.array_distinct(F.array(F.floor((position - reach) / width), F.floor((position + reach) / width)))


def _sized(df: DataFrame) -> DataFrame:
    """``df`` kept on the executors' disks and counted, so that Spark knows its size when it plans the next join.

    A table below the session's broadcast limit then goes to the other one, which is not shuffled.
    """
    kept = df.persist(StorageLevel.DISK_ONLY)
    kept.count()
    return kept


def _position(latitude: str, longitude: str) -> dict[str, Column]:
    """The point on a sphere of radius 1, by axis."""
    phi, theta = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}


def _nearest_places(places: DataFrame, kinds: DataFrame) -> DataFrame:
    """The nearest other place of its kind for each place with one id: ``kind``, ``lat``, ``lon``, ``id``, ``copies``, ``other``, ``h``.

    ``places`` have ``first``, ``last`` and ``copies``, the smallest and largest id and the rows there, and from ``kinds`` the
    ``number`` of their kind, which takes less room than its text, and the ``radius`` within which they look first.
    """
    place, cube = ["number", "lat", "lon"], ["cx", "cy", "cz"]
    open_places, found, growth = places.where("first = last").select(*place, "radius"), None, 1
    while found is None or not open_places.isEmpty():
        reach = F.col("radius") * growth
        asking = open_places.select("*", *[cubes_within(p, reach).alias(f"c{axis}") for axis, p in _position("lat", "lon").items()])
        for c in cube:
            asking = asking.withColumn(c, F.explode(c))
        cubes = [F.floor(p / (CUBE_WIDTH * reach)).alias(f"c{axis}") for axis, p in _position("lat", "lon").items()]
        others = places.select("number", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), F.col("first").alias("other"), "copies", *cubes)
        half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)
        distance = half("lat", "lat2") + F.cos(F.radians("lat")) * F.cos(F.radians("lat2")) * half("lon", "lon2")
        # Each place meets itself too, with no h, so those that find no other one stay in the result and can look again.
        apart = (F.col("lat") != F.col("lat2")) | (F.col("lon") != F.col("lon2"))
        within = asking.join(others, ["number", *cube]).where(2 * F.sqrt(distance) <= reach)
        pairs = within.select(*place, "other", "copies", F.when(apart, distance).alias("h"))
        itself = F.col("h").isNull()
        near = pairs.groupBy(*place).agg(
            F.max(F.when(itself, F.col("other"))).alias("id"),
            F.max(F.when(itself, F.col("copies"))).alias("copies"),
            F.min(F.when(~itself, F.struct("h", "other"))).alias("best"),
        )
        near = materialized(near.join(kinds, "number"))
        open_places.unpersist()
        done = near.where("best is not null").select("kind", "lat", "lon", "id", "copies", "best.other", "best.h")
        found = done if found is None else found.unionByName(done)
        open_places, growth = _sized(near.where("best is null").select(*place, "radius")), growth * 4
    open_places.unpersist()
    return found


def nearest_neighbours(points: DataFrame, id_column: str, kind: str, latitude: str, longitude: str) -> DataFrame:
    """The nearest other point of the same ``kind`` for each point, and its great-circle distance in metres.

    Columns: the id, ``kind``, ``nearest_id`` (the smallest of equally near ones) and ``distance_m``; both null where the kind
    has no other point. Points at one place are 0 apart.

    Each place looks for others within a small radius first: in a grid of cubes six times as wide, these mostly lie in one or
    two cubes and in 8 at most, so few copies of a place are moved. Only pairs within the radius are compared further. Only
    places that find none look again within a radius four times as large, and so on, so dense areas are done with before the
    cubes hold many points. The first radius follows from each kind's extent and number of places.

    A place with one row stands for its point, so only the rows of places with several are joined back.
    """
    columns = {"id": id_column, "kind": kind, "lat": latitude, "lon": longitude}
    rows = materialized(points.select(*[F.col(column).alias(name) for name, column in columns.items()]))
    place = ["kind", "lat", "lon"]
    usable = F.expr("kind is not null and lat is not null and lon is not null and not isnan(lat) and not isnan(lon)")
    least = materialized(
        rows.where(usable).groupBy(*place).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("copies"))
    )

    extent = F.greatest(*[F.max(p) - F.min(p) for p in _position("lat", "lon").values()])
    kinds = least.groupBy("kind").agg(F.count("*").alias("places"), extent.alias("extent"))
    radius = F.when(F.col("places") > 1, F.greatest("extent", F.lit(1e-9)) / F.sqrt("places") / 4).alias("radius")
    kinds = _sized(materialized(kinds.select("kind", F.monotonically_increasing_id().alias("number"), radius)))
    # Rows that are alike lie together, so the joins by cube have less to move once it is compressed.
    places = materialized(least.join(kinds, "kind").sortWithinPartitions("number", "lat", "lon"))
    found = _nearest_places(places.where("radius is not null"), kinds)
    kinds.unpersist()

    several = _sized(least.where("copies > 1").select(*place, "first", "last"))
    crowd = materialized(rows.join(several, place))
    several.unpersist()
    second = crowd.where("id > first").groupBy(*place).agg(F.min("id").alias("other")).withColumn("h", F.lit(0.0))
    nearest = second.unionByName(found.where("copies > 1").select(*place, "other", "h"))
    of_crowd = F.when(F.expr("first = last or id = first"), F.col("other")).otherwise(F.col("first")).alias("other")

    none = [F.lit(None).cast(rows.schema["id"].dataType).alias("other"), F.lit(None).cast("double").alias("h")]
    result = found.where("copies = 1").select("id", "kind", "other", "h")
    result = result.unionByName(crowd.join(nearest, place, "left").select("id", "kind", of_crowd, "h"))
    result = result.unionByName(places.where("copies = 1 and (radius is null or first is null)").select(F.col("first").alias("id"), "kind", *none))
    result = result.unionByName(rows.where(~usable).select("id", "kind", *none))
    metres = 2 * EARTH_RADIUS * F.asin(F.sqrt(F.when(F.col("h") < 1, F.col("h")).when(F.col("h") >= 1, 1.0)))
    return result.select(F.col("id").alias(id_column), F.col("kind").alias(kind), F.col("other").alias("nearest_id"), metres.alias("distance_m"))
