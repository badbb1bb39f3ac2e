"""Connected components of a graph that may have very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, of every vertex that has an edge and isn't smallest itself.

    ``edges`` has the columns ``a`` and ``b`` in any direction. Each round links the larger neighbours of every
    vertex, then its smaller ones, to the smallest; the rounds grow with the logarithm of a component's
    diameter. They end when every vertex has one smaller neighbour and no larger one, or only larger ones.

    A task never needs all neighbours of a vertex together: the smallest ones are written before they are
    joined back, so that Spark can split the join where a vertex has very many neighbours. Spark packs small files
    into few tasks when it reads them, so the rounds of a small graph make few shuffle files.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = written(edges.where("a != b").select(high, low).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smaller = F.count_if(F.col("b") < F.col("a"))
        unfinished = (smaller > 1) | ((smaller == 1) & (F.count("*") > 1))
        least = F.least(F.min("b"), F.col("a")).alias("least")
        least = written(both.groupBy("a").agg(least, unfinished.alias("unfinished")))
        if least.where("unfinished").isEmpty():
            return stars.toDF("id", "component")
        larger = both.where("b > a").join(least.select("a", "least"), "a")
        larger = written(larger.select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = written(larger.groupBy("a").agg(F.min("b").alias("least")))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = written(smaller.unionByName(least.toDF("a", "b")).where("a != b").distinct())
