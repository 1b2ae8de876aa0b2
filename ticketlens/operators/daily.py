"""The daily table and the per-day features of the high-volume-day models.

Tickets are reduced to one row per issue day by a hash aggregate; everything
after that works on a few thousand day rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import us_date
from .enrich import WEATHER_NUMBERS, WEATHER_TEXTS, weather_by_day

DAILY_WEATHER = ["temp", "humidity", "snowdepth", "conditions", "description"]


def daily_rollup(tickets: DataFrame, weather: DataFrame) -> DataFrame:
    """Tickets per parsed issue day with that day's weather and day of year."""
    days = (tickets.withColumn("issue_day", us_date("issue_date"))
            .where(F.col("issue_day").isNotNull())
            .groupBy("issue_day").agg(F.count(F.lit(1)).alias("num_tix")))
    w = weather_by_day(weather).select(F.col("day").alias("_wday"), *DAILY_WEATHER)
    return (days.join(F.broadcast(w), F.col("issue_day") == F.col("_wday"), "left")
            .select("issue_day", "num_tix", *DAILY_WEATHER,
                    F.dayofyear("issue_day").alias("day_of_year")))


def first_tickets(tickets: DataFrame, columns: list[str]) -> DataFrame:
    """Per issue day, ``columns`` of the day's ticket with the smallest number."""
    return (tickets.where(F.col("issue_day").isNotNull()).groupBy("issue_day")
            .agg(F.min_by(F.struct(*columns), F.col("summons_number")).alias("_first"))
            .select("issue_day", "_first.*"))


def daily_features(daily: DataFrame, period: float = 365.25, threshold: int = 9000,
                   edges: tuple[int, int, int] = (4000, 8000, 10000)) -> DataFrame:
    """Cyclic day-of-year encoding, weather, high-volume label and volume class."""
    angle = F.lit(2 * math.pi) * F.col("day_of_year") / F.lit(float(period))
    n = F.col("num_tix")
    cls = (F.when(n < edges[0], 1).when(n < edges[1], 2).when(n < edges[2], 3).otherwise(4))
    return (daily.where(F.col("temp").isNotNull() & F.col("humidity").isNotNull())
            .select("issue_day", "num_tix", F.sin(angle).alias("day_sin"),
                    F.cos(angle).alias("day_cos"), "temp", "humidity",
                    (n > threshold).cast("int").alias("label"),
                    cls.cast("int").alias("volume_class")))


def split_roles(days: DataFrame, seed: int = 42, test_percent: int = 33) -> DataFrame:
    """'train' or 'test' per day from an MD5 hash of seed and date.

    The role of a day depends only on the seed and that day, never on
    partitioning or on which other days exist.
    """
    text = F.concat(F.lit(f"{seed}:"), F.date_format("issue_day", "yyyy-MM-dd"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    role = F.when(F.pmod(h, F.lit(100)) < test_percent, F.lit("test")).otherwise(F.lit("train"))
    return days.withColumn("role", role)


def time_series_folds(days: DataFrame, folds: int = 5) -> DataFrame:
    """Walk-forward folds: fold i trains on positions 1..n-(folds-i)t, tests on the next t.

    The ordering window runs over the day table, one row per day, which stays
    small at any ticket volume.
    """
    pos = days.select("issue_day").withColumn(
        "pos", F.row_number().over(Window.orderBy("issue_day")))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    pos = pos.withColumn("n", n).withColumn("t", F.floor(F.col("n") / F.lit(folds + 1)))
    per_fold = pos.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    train_end = F.col("n") - (F.lit(folds) - F.col("fold")) * F.col("t")
    role = (F.when(F.col("pos") <= train_end, F.lit("train"))
            .when(F.col("pos") <= train_end + F.col("t"), F.lit("test")))
    return (per_fold.withColumn("role", role).where(F.col("role").isNotNull())
            .select(F.col("fold").cast("int").alias("fold"), "issue_day", "role"))


def volume_mean_baseline(days: DataFrame) -> DataFrame:
    """Training mean of daily counts as the forecast, and its test mean squared error.

    The mean is a window aggregate over the day rows, so the whole result is
    one aggregate with no join.
    """
    is_train, is_test = F.col("role") == "train", F.col("role") == "test"
    mean = F.avg(F.when(is_train, F.col("num_tix"))).over(Window.partitionBy())
    scored = days.withColumn("_prediction", mean)
    return scored.agg(
        F.count_if(is_train).alias("train_days"),
        F.count_if(is_test).alias("test_days"),
        F.max("_prediction").alias("prediction"),
        F.avg(F.when(is_test, F.pow(F.col("num_tix") - F.col("_prediction"), 2))).alias("mse"))


__all__ = ["daily_rollup", "first_tickets", "daily_features", "split_roles",
           "time_series_folds", "volume_mean_baseline", "WEATHER_NUMBERS", "WEATHER_TEXTS"]
