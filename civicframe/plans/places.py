"""Where trees and districts lie: trees against district shapes, nearest trees, map tiles, neighbouring districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions import normalize_name, recode, safe_ratio
from civicframe.operators.spatial import nearest_neighbours, touching_shapes, with_shapes
from civicframe.plans.districts import district_keys, shape_ids
from civicframe.plans.snap import snap_district_ranking
from civicframe.plans.trees import ALIVE, HEALTH_SCORE, distinct_trees
from civicframe.sources.readers import read_table
from civicframe.sources.store import new_name, table_location


def tree_places(trees: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every tree with its recorded district, its coordinates, the ``shape_ids`` it lies in, and its ``place``.

    ``place`` is ``own`` if one of the shapes is that of the recorded district, ``other`` if all are others, else ``none``.
    """
    shapes = shape_ids(boundaries).where("borough_cd_id is not null")
    points = distinct_trees(trees, "cb_num", "latitude", "longitude")
    found = with_shapes(points, shapes, "borough_cd_id", "longitude", "latitude")
    own = F.array_contains("shape_ids", F.col("cb_num"))
    place = F.when(own, "own").when(F.size("shape_ids") > 0, "other").otherwise("none")
    return found.withColumn("place", place)


def tree_location_check(spark: SparkSession, trees: DataFrame, boundaries: DataFrame, out_dir: str) -> DataFrame:
    """Trees per recorded district that lie in its shape, only in others, and in none.

    Writes all trees to the new folder ``out_dir``, a subfolder for each ``place``, so ``place=other`` and
    ``place=none`` list the trees that lie outside their own shape. The counts are taken from there.
    """
    tree_places(trees, boundaries).write.partitionBy("place").parquet(out_dir)
    placed = spark.read.schema("tree_id bigint, cb_num int, place string").parquet(out_dir)
    count = lambda place: F.count_if(F.col("place") == place).alias(f"n_in_{place}")
    return placed.groupBy("cb_num").agg(F.count("*").alias("n_trees"), count("own"), count("other"), count("none"))


def tree_nearest_same_species(trees: DataFrame) -> DataFrame:
    """The nearest other live tree of the same species for every live tree, and how far away it is."""
    alive = trees.where((F.col("status") == ALIVE) & F.col("spc_common").isNotNull())
    rows = distinct_trees(alive, "spc_common", "latitude", "longitude").withColumn("spc_common", normalize_name("spc_common"))
    found = nearest_neighbours(rows, "tree_id", "spc_common", "latitude", "longitude")
    return found.withColumnRenamed("nearest_id", "nearest_tree_id")


def tree_map_tiles(trees: DataFrame, first_zoom: int = 10, last_zoom: int = 18) -> DataFrame:
    """Trees, live trees and their health index in every web-map tile of each zoom level that holds a tree.

    Trees are counted once, for the smallest tiles; larger ones add up the four they split into. Trees
    beyond 85 degrees of latitude, outside -180 to below 180 degrees of longitude or without a place are left out.
    """
    usable = (F.abs("latitude") <= 85) & (F.col("longitude") >= -180) & (F.col("longitude") < 180)
    rows = distinct_trees(trees.where(usable), "latitude", "longitude", "status", "health")
    tiles, phi = float(1 << last_zoom), F.radians("latitude")
    alive, score = F.col("status") == ALIVE, recode("health", HEALTH_SCORE)
    smallest = rows.groupBy(
        F.floor(tiles * (F.col("longitude") + 180) / 360).alias("x"),
        F.floor(tiles * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / F.pi()) / 2).alias("y"),
    ).agg(F.count("*").alias("n"), F.count_if(alive).alias("alive"), F.coalesce(F.sum(F.when(alive, score)), F.lit(0)).alias("scores"))
    zooms = smallest.select("*", F.explode(F.sequence(F.lit(first_zoom), F.lit(last_zoom))).alias("zoom"))
    larger = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), last_zoom - F.col("zoom"))).cast("int").alias(c)
    return zooms.groupBy("zoom", larger("x"), larger("y")).agg(
        F.sum("n").alias("n_trees"), F.sum("alive").alias("n_alive"), safe_ratio(F.sum("scores"), F.sum("alive")).alias("health_index")
    )


def snap_neighbour_clusters(snap: DataFrame, districts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Each district's September recipients beside the mean of its neighbours', and how alike they are.

    Neighbours are districts whose shapes have a point in common. ``local_i`` is a local Moran statistic: positive
    where a district and its neighbours are both above or both below the mean of all districts of that year.
    """
    ranked = snap_district_ranking(snap, districts, boundaries).where("bc_snap_recipients is not null")
    keys = district_keys(districts).select("cd", "boro_cd").distinct()
    facts = ranked.join(keys, "cd").select("cd", "Yr", "boro_cd", F.col("bc_snap_recipients").alias("recipients"))
    near = touching_shapes(shape_ids(boundaries).where("borough_cd_id is not null"), "borough_cd_id")
    around = facts.select("Yr", F.col("boro_cd").alias("other"), F.col("recipients").alias("beside"))
    pairs = facts.join(near, facts["boro_cd"] == near["id"]).join(around, ["Yr", "other"])
    means = pairs.groupBy("cd", "Yr").agg(F.count("*").alias("n_neighbours"), F.avg("beside").alias("neighbour_mean"))
    year = Window.partitionBy("Yr")  # one row for each district
    mean, variance = F.avg("recipients").over(year), F.var_pop("recipients").over(year)
    scaled = facts.select("cd", "Yr", "recipients", mean.alias("mean"), variance.alias("variance")).join(means, ["cd", "Yr"], "left")
    product = (F.col("recipients") - F.col("mean")) * (F.col("neighbour_mean") - F.col("mean"))
    return scaled.select(
        "cd",
        "Yr",
        "recipients",
        F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
        "neighbour_mean",
        safe_ratio(product, F.col("variance")).alias("local_i"),
    )


def tree_location_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = table_location(spark, data_dir, f"tree_places/{new_name()}")
    return tree_location_check(spark, read_table(spark, data_dir, "trees"), read_table(spark, data_dir, "boundaries"), out_dir)


def tree_nearest_same_species_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_nearest_same_species(read_table(spark, data_dir, "trees"))


def tree_map_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_map_tiles(read_table(spark, data_dir, "trees"))


def snap_neighbour_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_neighbour_clusters(*[read_table(spark, data_dir, n) for n in ("snap", "districts", "boundaries")])
