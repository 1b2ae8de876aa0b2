"""Positions in a global or per-group order, however large one group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir


def with_positions(rows: DataFrame, order: list[Column], group: str | None = None,
                   position: str = "position", total: str = "total") -> DataFrame:
    """Add each row's place from 0 in ``order`` (within ``group``) and the group's number of rows.

    The rows are dealt by ranges of (group, order) and sorted, so a large group
    spreads over many tasks; then the tasks' counts are added up.  Between the two
    steps the sorted rows are stored in the shared work folder, which also keeps
    the places fixed when a task is run again.  Null groups are a group.
    """
    spark = rows.sparkSession
    keys = [F.col(group)] if group else []
    slot = F.monotonically_increasing_id()
    path = fresh_dir(spark, "ranked")
    rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).withColumn(
        "_slot", slot).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_task", F.shiftright("_slot", 33))
    named = F.col(group) if group else F.lit(0)
    counts = stored.groupBy("_task", named.alias("_group")).agg(F.count("*").alias("_n"), F.min("_slot").alias("_first"))
    before = Window.partitionBy("_group").orderBy("_task")
    starts = counts.select(
        F.col("_task").alias("_t"), F.col("_group").alias("_g"), "_first",
        (F.sum("_n").over(before) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_group")).alias(total))
    return (stored.join(starts, (F.col("_task") == F.col("_t")) & named.eqNullSafe(F.col("_g")))
            .withColumn(position, F.col("_before") + F.col("_slot") - F.col("_first"))
            .select(*[c for c in rows.columns if c not in (position, total)], position, total))
