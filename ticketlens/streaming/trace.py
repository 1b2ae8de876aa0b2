"""Per-record running count and running mean, continued across micro-batches.

Inside a micro-batch the running values come from ordered prefix sums
(range-partitioned, so one busy key still spreads over many tasks).  The
totals per key at the end of the previous batch - one small row per key -
are added back, and the new totals are written as the next snapshot.  A
retried batch reads the same earlier snapshot and overwrites its own output,
so it writes nothing twice.  Batches must arrive in the record order, as a
file source fed in arrival order delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ..operators.common import broadcast_if_small
from ..operators.rolling import ordered_prefix_sums
from .sinks import snapshot_before, write_batch


def _totals_schema(keys_schema: list[StructField]) -> StructType:
    return StructType(keys_schema + [StructField("_n", LongType(), True),
                                     StructField("_s", LongType(), True)])


def trace_writer(value: str, keys: list[str], order: list[str], columns: list[str],
                 trace_folder: str, totals_folder: str):
    """A ``foreachBatch`` function writing the trace rows and the running totals per key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key_fields = [batch.schema[k] for k in keys]
        schema = _totals_schema(key_fields)
        before = snapshot_before(spark, totals_folder, batch_id, schema)
        if before is None:
            before = spark.createDataFrame([], schema)
        pref = ordered_prefix_sums(batch.withColumn("_v", F.col(value).cast("long")), order, "_v", keys)
        prev = broadcast_if_small(before.select(*[F.col(k).alias(f"_p_{k}") for k in keys], "_n", "_s"))
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_p_{k}"))
            cond = c if cond is None else cond & c
        j = pref.join(prev, cond, "left")
        count = F.col("position") + F.coalesce(F.col("_n"), F.lit(0))
        total = F.col("cum_sum") + F.coalesce(F.col("_s"), F.lit(0))
        trace = j.select(*[F.col(c) for c in columns],
                         count.cast("long").alias("running_count"),
                         (total / count).cast(DoubleType()).alias(f"running_mean_{value}"))
        write_batch(trace, trace_folder, batch_id)
        here = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                       F.sum(F.col(value).cast("long")).alias("_s"))
        after = (before.unionByName(here).groupBy(*keys)
                 .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
        write_batch(after, totals_folder, batch_id)

    return write
