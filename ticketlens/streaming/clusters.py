"""Clustering of located tickets as they arrive.

Both jobs run from ``foreachBatch``, and a retried batch overwrites what its first
attempt wrote.  Tickets are never collected.

``streaming_kmeans`` is mini-batch k-means.  Its model is a snapshot of k centres per batch: every batch assigns each point
to its nearest centre and moves each centre to the count-weighted mean of
its old position and its new points.

``evolving_clusters`` is density clustering on a grid, as in D-Stream (Chen and Tu, 2007).
The stream keeps the located points and, for every grid cell and day, their number and
sums.  These are few however many tickets arrive, and all else follows from them, so clusters do
not depend on how the records are cut into batches:

* a cell with more than ``min_neighbours`` points within ``lifetime`` days becomes a
  micro-cluster, which takes these points and those that follow; its centre is their mean and moves with them;
* it expires when ``lifetime`` days pass without a point; points after that begin anew;
* in each period (a third of ``lifetime``) live micro-clusters closer than ``1.5 * radius`` are
  linked, and a linked component is a cluster, named by its oldest micro-cluster;
* points of a sparse cell join the nearest micro-cluster of their period within ``radius``; all others are noise, with the label -1.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampNTZType
from pyspark.sql.window import Window

from ..operators.ml import nearest_centre
from ..session import checkpointed
from .sinks import read_batch, snapshot_before, write_batch

CENTRES = StructType([StructField("cluster", LongType(), True), StructField("lon", DoubleType(), True),
                      StructField("lat", DoubleType(), True), StructField("tickets", LongType(), True)])


def located_points(batch: DataFrame) -> DataFrame:
    """Rows with both coordinates present and non-zero."""
    return batch.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()
                       & (F.col("lon") != 0) & (F.col("lat") != 0))


def _initial_centres(spark, pts: DataFrame, k: int, seed: int) -> DataFrame:
    model = KMeans(k=k, seed=seed, weightCol="w", maxIter=20, featuresCol="features").fit(
        VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(pts))
    rows = [(i, float(c[0]), float(c[1]), 0) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, CENTRES)


def kmeans_writer(locate, k: int, centres_folder: str, seed: int = 42):
    """A ``foreachBatch`` function updating k centres from each batch of located tickets.

    ``locate(batch)`` adds ``lon`` and ``lat`` to a batch of records.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pts = (located_points(locate(batch)).groupBy("lon", "lat")
               .agg(F.count(F.lit(1)).cast("double").alias("w")).cache())
        prev = snapshot_before(spark, centres_folder, batch_id, CENTRES)
        if pts.limit(1).count() == 0:
            if prev is not None:
                write_batch(prev, centres_folder, batch_id)
            pts.unpersist()
            return
        if prev is None:
            prev = _initial_centres(spark, pts, k, seed)
        centres = sorted((r["cluster"], r["lon"], r["lat"], r["tickets"]) for r in prev.collect())
        stats = (pts.withColumn("_i", nearest_centre([(c[1], c[2]) for c in centres]))
                 .groupBy("_i").agg(F.sum(F.col("lon") * F.col("w")).alias("_sx"),
                                    F.sum(F.col("lat") * F.col("w")).alias("_sy"),
                                    F.sum("w").alias("_sw")))
        old = spark.createDataFrame([(i, *c) for i, c in enumerate(centres)],
                                    "_i int, cluster long, lon double, lat double, tickets long")
        n_old, n_new = F.col("tickets").cast("double"), F.coalesce(F.col("_sw"), F.lit(0.0))
        total = n_old + n_new
        moved = old.join(stats, "_i", "left").select(
            "cluster",
            F.when(total > 0, (F.col("lon") * n_old + F.coalesce("_sx", F.lit(0.0))) / total)
             .otherwise(F.col("lon")).alias("lon"),
            F.when(total > 0, (F.col("lat") * n_old + F.coalesce("_sy", F.lit(0.0))) / total)
             .otherwise(F.col("lat")).alias("lat"),
            total.cast("long").alias("tickets"))
        write_batch(moved, centres_folder, batch_id)
        pts.unpersist()

    return write


POINTS = StructType([StructField("summons_number", LongType(), True),
                     StructField("recorded_at", TimestampNTZType(), True),
                     StructField("lon", DoubleType(), True), StructField("lat", DoubleType(), True),
                     StructField("x", LongType(), True), StructField("y", LongType(), True),
                     StructField("day", IntegerType(), True)])
PLACE_DAYS = StructType([*POINTS.fields[-3:], StructField("n", LongType(), True),
                         StructField("lon", DoubleType(), True), StructField("lat", DoubleType(), True)])
_CELL_BITS = 22


def places_writer(locate, radius: float, points_folder: str, days_folder: str):
    """A ``foreachBatch`` function that stores each batch's located points, and their sums per grid cell and day."""
    side = radius / math.sqrt(2.0)  # all points of a cell lie within ``radius`` of each other

    def write(batch: DataFrame, batch_id: int) -> None:
        cells = {"x": F.floor(F.col("lon") / side).cast("long"), "y": F.floor(F.col("lat") / side).cast("long"),
                 "day": F.unix_date(F.col("recorded_at").cast("date"))}
        write_batch(located_points(locate(batch)).withColumns(cells).select(*POINTS.fieldNames()), points_folder, batch_id)
        points = read_batch(batch.sparkSession, points_folder, batch_id, POINTS)
        write_batch(points.groupBy("x", "y", "day").agg(F.count("*").alias("n"), F.sum("lon").alias("lon"),
                                                        F.sum("lat").alias("lat")), days_folder, batch_id)

    return write


def _link(group: pd.DataFrame, reach: float) -> np.ndarray:
    """Each row's linked component, as the smallest row of it; rows closer than ``reach`` are linked."""
    cells = pd.DataFrame({"row": range(len(group)), "lon": group["lon"].to_numpy(), "lat": group["lat"].to_numpy()})
    cells["x"], cells["y"] = np.floor(cells["lon"] / reach).astype(int), np.floor(cells["lat"] / reach).astype(int)
    links = []
    for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1)):
        near = cells.merge(cells.assign(x=cells["x"] - dx, y=cells["y"] - dy), on=["x", "y"])
        close = np.hypot(near["lon_x"] - near["lon_y"], near["lat_x"] - near["lat_y"]) < reach
        links.append(near.loc[close, ["row_x", "row_y"]].to_numpy())
    a, b = np.concatenate(links).T
    root = np.arange(len(group))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        root = new[new]
        while (root != root[root]).any():
            root = root[root]
    return root


def evolve_clusters(days: DataFrame, radius: float, min_neighbours: int, lifetime: int) -> tuple[DataFrame, DataFrame]:
    """Micro-clusters per period, and the labels of every cell and day, from the sums per cell and day.

    Returns ``(period, micro_cluster, x, y, lon, lat, n, born, seen, cluster)`` and ``(x, y, day, micro_cluster, cluster)``.
    A period is a third of ``lifetime``.  Both depend on the places' days alone, not on how they arrived.
    """
    period = max(1, lifetime // 3)

    def of(day):
        return F.floor(day / F.lit(period)).cast("long")

    days = days.groupBy("x", "y", "day").agg(*[F.sum(c).alias(c) for c in ("n", "lon", "lat")])
    cell = Window.partitionBy("x", "y").orderBy("day")
    fresh = F.coalesce(F.col("day") - F.lag("day").over(cell) > lifetime, F.lit(True)).cast("int")
    recent = F.sum("n").over(cell.rangeBetween(1 - lifetime, 0))
    stays = days.withColumns({"fresh": fresh, "recent": recent}).withColumn("stay", F.sum("fresh").over(cell))
    stay = Window.partitionBy("x", "y", "stay")
    born = F.min(F.when(F.col("recent") > min_neighbours, F.col("day"))).over(stay)
    # The oldest of several micro-clusters has the smallest id.
    half = 1 << (_CELL_BITS - 1)
    number = ((F.col("born").cast("long") * (1 << _CELL_BITS) + F.col("x") + half) * (1 << _CELL_BITS) + F.col("y") + half)
    stays = checkpointed(stays.withColumns({"born": born, "seen": F.max("day").over(stay)}).withColumn(
        "micro_cluster", F.when(F.col("day") > F.col("born") - lifetime, number)).drop("fresh", "recent", "stay"))

    own = stays.where(F.col("micro_cluster").isNotNull()).withColumn("period", of(F.greatest("day", "born")))
    kept = ["micro_cluster", "x", "y", "born", "seen"]
    alive = own.select(*kept).distinct().withColumn(
        "period", F.explode(F.sequence(of(F.col("born")), of(F.col("seen") + lifetime))))
    sums = own.groupBy("micro_cluster", "period").agg(*[F.sum(c).alias(c) for c in ("n", "lon", "lat")])
    so_far = Window.partitionBy("micro_cluster").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    n, lon, lat = (F.sum(c).over(so_far) for c in ("n", "lon", "lat"))
    centres = alive.join(sums, ["micro_cluster", "period"], "left").select(
        "period", *kept, n.alias("n"), (lon / n).alias("lon"), (lat / n).alias("lat"))

    def label(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("micro_cluster", ignore_index=True)
        return group.assign(cluster=group["micro_cluster"].to_numpy()[_link(group, 1.5 * radius)])

    # One group holds the live micro-clusters of a period: at most a few for each grid cell, however many points there are.
    micro = checkpointed(centres.groupBy("period").applyInPandas(
        label, StructType([*centres.schema.fields, StructField("cluster", LongType())])))

    placed = own.join(micro.select("period", "micro_cluster", "cluster"), ["period", "micro_cluster"]).select(
        "x", "y", "day", "micro_cluster", "cluster")
    steps = F.array(*[F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y")) for dx in range(-2, 3) for dy in range(-2, 3)])
    around = micro.withColumn("step", F.explode(steps)).select(
        "period", (F.col("x") + F.col("step.x")).alias("x"), (F.col("y") + F.col("step.y")).alias("y"),
        "micro_cluster", "cluster", F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
    lone = stays.where(F.col("micro_cluster").isNull()).select("x", "y", "day", "n", "lon", "lat", of(F.col("day")).alias("period"))
    distance = F.hypot(F.col("lon") / F.col("n") - F.col("_lon"), F.col("lat") / F.col("n") - F.col("_lat"))
    joined = (lone.join(around, ["period", "x", "y"]).withColumn("distance", distance).where(F.col("distance") <= radius)
              .groupBy("x", "y", "day").agg(F.min(F.struct("distance", "micro_cluster", "cluster")).alias("near"))
              .select("x", "y", "day", "near.micro_cluster", "near.cluster"))
    return micro, placed.unionByName(joined)


def label_points(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Every point with the micro-cluster and cluster of its cell and day, or null and -1."""
    return points.join(labels, ["x", "y", "day"], "left").select(
        "summons_number", "recorded_at", "lon", "lat", "micro_cluster", F.coalesce("cluster", F.lit(-1)).alias("cluster"))
