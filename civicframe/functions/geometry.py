"""Polygons written as text, and points in them, with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions._util import ColumnOrName, to_col


def polygons(c: ColumnOrName) -> Column:
    """The polygons of a ``MULTIPOLYGON`` or ``POLYGON`` text: arrays of rings, which are arrays of points ``x``, ``y``.

    The first ring of a polygon is its outline, the others are holes. Null if the text can't be read: other kinds of
    geometry, text that was cut off, points without two numbers and rings that don't close.
    """
    text = F.regexp_replace(to_col(c), r"\s+", " ")
    many = F.regexp_extract(text, r"(?i)^ ?MULTIPOLYGON ?\( ?\( ?\((.*)\) ?\) ?\) ?$", 1)
    body = F.when(many != "", many).otherwise(F.regexp_extract(text, r"(?i)^ ?POLYGON ?\( ?\((.*)\) ?\) ?$", 1))
    part = lambda values, at: F.get(values, F.lit(at)).try_cast("double")

    def point(t: Column) -> Column:
        values = F.split(F.trim(t), " ")
        return F.struct(part(values, 0).alias("x"), part(values, 1).alias("y"))

    ring = lambda t: F.transform(F.split(t, ","), point)
    polygon = lambda t: F.transform(F.split(t, r"\) ?, ?\("), ring)
    found = F.transform(F.split(body, r"\) ?\) ?, ?\( ?\("), polygon)
    closed = lambda r: (F.size(r) >= 4) & (F.element_at(r, 1) == F.element_at(r, -1))
    good = F.forall(found, lambda p: F.forall(p, lambda r: closed(r) & F.forall(r, lambda q: q.x.isNotNull() & q.y.isNotNull())))
    return F.when(good, found)


def edges(ring: Column) -> Column:
    """The edges of a ring of points: structs ``x1``, ``y1``, ``x2``, ``y2``."""
    ends = lambda a, b: F.struct(a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2"))
    last = F.size(ring) - 1
    return F.zip_with(F.slice(ring, 1, last), F.slice(ring, 2, last), ends)


def inside(ring_edges: Column, x: Column, y: Column) -> Column:
    """Whether a line from the point to the right crosses an odd number of edges. Edges above or below it may be left out."""

    def crossed(odd: Column, e: Column) -> Column:
        at = e.x1 + (e.x2 - e.x1) * (y - e.y1) / (e.y2 - e.y1)
        return odd != F.when((e.y1 > y) != (e.y2 > y), x < at).otherwise(F.lit(False))

    return F.aggregate(ring_edges, F.lit(False), crossed)
