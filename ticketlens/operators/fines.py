"""Scheduled fines per violation code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARIFF_COLUMNS = {"other": "fine_other_streets", "core": "fine_96th_below"}


def with_fine(tickets: DataFrame, fines: DataFrame, tariff: str = "other",
              code_col: str = "violation_code", out: str = "fine") -> DataFrame:
    """Add the scheduled fine in whole dollars; unknown or null codes cost 0.

    The fine schedule has one row per violation code (a fixed, ~100-row
    table), so it is broadcast and the tickets are never shuffled.
    """
    schedule = fines.select(F.col("violation_code").alias("_code"),
                            F.col(TARIFF_COLUMNS[tariff]).alias("_fine"))
    joined = tickets.join(F.broadcast(schedule), F.col(code_col) == F.col("_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_fine"), F.lit(0))).drop("_code", "_fine")
