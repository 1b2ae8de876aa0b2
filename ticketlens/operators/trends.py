"""How the versions of a record follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(records: DataFrame, key: str = "summons_number", version_col: str = "recorded_at") -> DataFrame:
    """Add ``version``, ``valid_to`` and ``changed`` to every distinct row.

    Versions are in order of ``version_col``, then of the remaining columns.  Equal rows
    lie next to each other in that order, so one shuffle and one sort serve to drop
    repeats, number the versions and compare each with the one before.
    """
    others = [c for c in records.columns if c not in (key, version_col)]
    in_order = Window.partitionBy(key).orderBy(version_col, *[F.col(c).asc_nulls_first() for c in others])
    repeated = F.lag(F.struct(version_col, *others)).over(in_order).eqNullSafe(F.struct(version_col, *others))
    rows = records.withColumn("_repeated", repeated).where("NOT _repeated").drop("_repeated")
    before = F.lag(F.struct(*others)).over(in_order)
    numbered = rows.select("*", F.row_number().over(in_order).alias("version"),
                           F.lead(version_col).over(in_order).alias("valid_to"), before.alias("_before"))
    changed = F.array_compact(F.array(*[
        F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in others]))
    return numbered.withColumn("changed", changed).drop("_before")
