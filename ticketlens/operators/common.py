"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Row limit under which a derived lookup table is broadcast after an explicit
# count.  Above it the join is left to the planner (sort-merge, or AQE's own
# size-checked broadcast at run time).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it; callers pass an already small table."""
    return F.broadcast(df) if df.count() <= limit else df


def share_of_max(df: DataFrame, value: str, out: str) -> DataFrame:
    """``value`` divided by its largest value over all rows (null when that is 0).

    Meant for already-aggregated rows (one per borough), so the unpartitioned
    window sees a handful of rows.
    """
    top = F.max(value).over(Window.partitionBy())
    return df.withColumn(out, F.when(top != 0, F.col(value) / top))


def count_rows_by(df: DataFrame, col: str, out: str = "rows") -> DataFrame:
    """Rows per distinct value, null forming one group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
