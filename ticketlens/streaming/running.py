"""Running statistics over the ticket stream, kept in Spark's state store.

Each operator turns a streaming DataFrame into a streaming aggregate whose
final value equals the same aggregate over the whole table, however the
records are split into micro-batches.  Null keys form one group.  All
aggregates are combinable (count, sum, min, max, central moments, max of a
struct), so the state per key is a few numbers and every micro-batch is
reduced map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ..functions.dates import us_date


def running_count(sdf: DataFrame, keys: list[str], out: str = "rows") -> DataFrame:
    """Rows per key, repeats included."""
    return sdf.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def running_mean(sdf: DataFrame, value: str, keys: list[str], order: list[str]) -> DataFrame:
    """``n``, ``mean_<value>`` and ``latest_<value>`` per key.

    The latest value is the one of the row with the greatest ``order``
    columns; rows tied on them go to the larger value.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order], F.col(value))).alias("_latest")
    agg = sdf.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.avg(value).alias(f"mean_{value}"), latest)
    return agg.select(*keys, "n", f"mean_{value}", F.col(f"_latest.{value}").alias(f"latest_{value}"))


def running_variance(sdf: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """``n``, ``mean``, ``var_pop`` and ``var_samp`` per key; all three null below two values.

    For an integral ``value`` the state is the exact count, sum and sum of
    squares, so the result is the same for every split into micro-batches
    (merged floating-point moments would differ in the last bits).  The
    squares are summed as 64-bit integers: exact while n * max(value)^2
    stays below 9.2e18.
    """
    enough = F.col("n") >= 2
    if isinstance(sdf.schema[value].dataType, IntegralType):
        v = F.col(value).cast("long")
        agg = sdf.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(v).alias("_s"),
                                     F.sum(v * v).alias("_q"))
        dec = "decimal(38,0)"
        n, s1, q = F.col("n").cast(dec), F.col("_s").cast(dec), F.col("_q").cast(dec)
        num = (n * q - s1 * s1).cast("double")
        return agg.select(*keys, "n", F.when(enough, F.col("_s") / F.col("n")).alias("mean"),
                          F.when(enough, num / (n * n).cast("double")).alias("var_pop"),
                          F.when(enough, num / (n * (n - 1)).cast("double")).alias("var_samp"))
    agg = sdf.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("_mean"),
                                 F.var_pop(value).alias("_vp"), F.var_samp(value).alias("_vs"))
    return agg.select(*keys, "n", F.when(enough, F.col("_mean")).alias("mean"),
                      F.when(enough, F.col("_vp")).alias("var_pop"),
                      F.when(enough, F.col("_vs")).alias("var_samp"))


def running_extremes(sdf: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Largest and smallest ``value`` per key."""
    return sdf.groupBy(*keys).agg(F.max(value).alias(f"max_{value}"), F.min(value).alias(f"min_{value}"))


def running_value_counts(sdf: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Rows per key and value: the state behind a running mode."""
    return sdf.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("rows"))


def mode_from_counts(counts: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Per key, the non-null value with most rows (ties to the smallest) and its row count.

    Both are null for a key that has no non-null value.
    """
    best = F.max(F.when(F.col(value).isNotNull(), F.struct(F.col("rows"), -F.col(value)))).alias("_m")
    return counts.groupBy(*keys).agg(best).select(
        *keys, (-F.col("_m.col2")).cast(counts.schema[value].dataType).alias(f"mode_{value}"),
        F.col("_m.rows").alias("mode_rows"))


def daily_counts_with_watermark(sdf: DataFrame, delay_days: int = 2, date_col: str = "issue_date",
                                arrival_col: str = "recorded_at") -> DataFrame:
    """Rows per issue day with event time and a watermark of ``delay_days``.

    Rows without an issue day, or issued after the day they were recorded,
    are ignored: a mistyped future date would otherwise move the watermark
    and drop every later record.  A row counts while its day has not ended
    more than ``delay_days`` before the latest issue day seen so far; the
    state of days behind the watermark is dropped.  The watermark is held
    one extra day back because Spark compares it with the start of the day.
    """
    day = us_date(date_col)
    events = (sdf.withColumn("issue_day", day)
              .where(F.col("issue_day").isNotNull() & (F.col("issue_day") <= F.to_date(arrival_col)))
              .withColumn("_event", F.to_timestamp("issue_day"))
              .withWatermark("_event", f"{delay_days + 1} days"))
    return events.groupBy("_event").agg(F.count(F.lit(1)).alias("tickets"))


def days_from_event_counts(counts: DataFrame) -> DataFrame:
    return counts.select(F.to_date("_event").alias("issue_day"), "tickets")
