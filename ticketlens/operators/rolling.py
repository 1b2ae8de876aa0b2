"""Running and rolling statistics in a global order, computed with prefix sums.

A window ``ORDER BY ... ROWS BETWEEN n-1 PRECEDING`` over the whole table
would run in a single task and re-aggregate every frame.  Instead the rows
are range-partitioned on the order (so even one huge key spreads over many
tasks), prefix sums are taken inside each partition, and the totals of
earlier partitions - a table with one row per partition and key - are added
back.  A rolling frame of n rows is then the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from ..session import checkpointed
from .common import broadcast_if_small

_LOCAL = ["_ln", "_ls", "_lq"]
RUN = 500


def _local_prefix_sums(keys: list[str], value: str):
    """Per-partition prefix count, sum and sum of squares of ``value`` within each key run.

    Rows arrive sorted by key and order, possibly in several Arrow batches;
    the running totals of the last key carry over from one batch to the next.
    """

    def run(batches):
        carry_key, carry = None, (0, 0, 0)
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_ln=pd.Series(dtype="int64"), _ls=pd.Series(dtype="int64"),
                                 _lq=pd.Series(dtype="int64"))
                continue
            v = pdf[value].astype("int64")
            sq = v * v
            if keys:
                groups = [pdf[k] for k in keys]
                n = pdf.groupby(groups, sort=False).cumcount().astype("int64") + 1
                s = v.groupby(groups, sort=False).cumsum()
                q = sq.groupby(groups, sort=False).cumsum()
                first = tuple(pdf[k].iloc[0] for k in keys)
                cont = np.ones(len(pdf), dtype=bool)
                for k, val in zip(keys, first):
                    cont &= (pdf[k] == val).to_numpy()
                if carry_key != first:
                    cont[:] = False
            else:
                n = pd.Series(np.arange(1, len(pdf) + 1, dtype="int64"), index=pdf.index)
                s, q = v.cumsum(), sq.cumsum()
                cont = np.full(len(pdf), carry_key is not None)
            pdf = pdf.assign(_ln=n + cont * carry[0], _ls=s + cont * carry[1],
                             _lq=q + cont * carry[2])
            last = pdf.iloc[-1]
            carry_key = tuple(last[k] for k in keys) if keys else ()
            carry = (int(last["_ln"]), int(last["_ls"]), int(last["_lq"]))
            yield pdf

    return run


def ordered_prefix_sums(df: DataFrame, order: list[str], value: str, keys: list[str] | None = None,
                        partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based within the key, in ``order``), ``cum_sum`` and ``cum_sq``.

    ``value`` must be a non-null integer column.  Null keys form their own
    group.  The output is checkpointed once, so the range partitioning that
    the offsets refer to is fixed.
    """
    keys = list(keys or [])
    spark = df.sparkSession
    if partitions is None:
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # Non-null surrogate keys: a null flag and the value (0 when null).
    key_cols = []
    for k in keys:
        df = df.withColumn(f"_isnull_{k}", F.col(k).isNull()).withColumn(
            f"_key_{k}", F.coalesce(F.col(k), F.lit(0).cast(df.schema[k].dataType)))
        key_cols += [f"_isnull_{k}", f"_key_{k}"]
    sort_cols = key_cols + order
    ranged = (df.repartitionByRange(partitions, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id()))
    schema = StructType(ranged.schema.fields + [StructField(c, LongType(), False) for c in _LOCAL])
    local = checkpointed(ranged.mapInPandas(_local_prefix_sums(key_cols, value), schema))
    totals = local.groupBy("_pid", *key_cols).agg(
        F.max("_ln").alias("_tn"), F.max("_ls").alias("_ts"), F.max("_lq").alias("_tq"))
    before = Window.partitionBy(*key_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *key_cols,
        F.coalesce(F.sum("_tn").over(before), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_ts").over(before), F.lit(0)).alias("_os"),
        F.coalesce(F.sum("_tq").over(before), F.lit(0)).alias("_oq"))
    out = local.join(broadcast_if_small(offsets), ["_pid", *key_cols])
    out = out.select(
        *df.columns,
        (F.col("_ln") + F.col("_on")).cast("long").alias("position"),
        (F.col("_ls") + F.col("_os")).cast("long").alias("cum_sum"),
        (F.col("_lq") + F.col("_oq")).cast("long").alias("cum_sq"))
    return out.drop(*key_cols)


def _rows_before(pref: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """Add ``_before``: the values of ``columns`` ``n`` positions earlier, null for the first ``n`` rows.

    Positions that differ by a multiple of ``n`` form short runs, in which the row
    wanted is the one before.  A run is cut after ``RUN`` rows and its last row also
    starts the next one, so runs stay short for any ``n`` and no row needs a join.
    """
    place = F.col("position") - 1
    stretch = F.floor(place / F.lit(RUN * n)).cast("long")
    closing = place % (RUN * n) >= (RUN - 1) * n
    runs = F.when(closing, F.array(stretch, stretch + 1)).otherwise(F.array(stretch))
    run = Window.partitionBy("_run", F.col("position") % n).orderBy("position")
    return (pref.withColumn("_own", stretch).withColumn("_run", F.explode(runs))
            .withColumn("_before", F.lag(F.struct(*columns)).over(run))
            .where("_run = _own").drop("_own", "_run"))


def rolling_stats(df: DataFrame, order: list[str], value: str, n: int | Callable[[int], int]) -> DataFrame:
    """Mean and sample variance of ``value`` over the last ``n`` rows in ``order``.

    ``n`` may be a function of the number of rows.  Rows at positions below ``n``
    get nulls.  Sums stay integral until the final division, so there is no
    cancellation error in the variance.
    """
    pref = ordered_prefix_sums(df, order, value)
    if callable(n):
        n = n(pref.count())
    if n < 2:
        raise ValueError("the rolling frame needs at least 2 rows")
    framed = _rows_before(pref, n, ["cum_sum", "cum_sq"])
    full = F.col("position") >= n
    s = F.col("cum_sum") - F.coalesce("_before.cum_sum", F.lit(0))
    q = F.col("cum_sq") - F.coalesce("_before.cum_sq", F.lit(0))
    dec = "decimal(38,0)"
    num = F.lit(n).cast(dec) * q.cast(dec) - s.cast(dec) * s.cast(dec)
    return framed.select(
        *df.columns, "position",
        F.when(full, s / F.lit(float(n))).alias("rolling_mean"),
        F.when(full, num.cast("double") / F.lit(float(n) * (n - 1))).alias("rolling_var"))


def running_mean_trace(df: DataFrame, order: list[str], value: str, keys: list[str]) -> DataFrame:
    """Per row: its 1-based position within its key and the mean of ``value`` so far."""
    pref = ordered_prefix_sums(df, order, value, keys)
    return pref.select(*df.columns, F.col("position").alias("running_count"),
                       (F.col("cum_sum") / F.col("position")).alias("running_mean"))
