"""Current version of each ticket from repeated and amended records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_versions(records: DataFrame, key: str = "summons_number",
                    version_col: str = "recorded_at") -> DataFrame:
    """One row per ``key``: the row with the latest ``version_col``.

    Ties are broken by the remaining columns in table order (nulls lowest,
    strings by code point), so exact repeats collapse and the result does not
    depend on input order.  The rank-1 filter lets Spark keep only each key's
    best row within every map task before the shuffle (a partial window
    group limit), so a key with very many rows is reduced map-side.
    Running it on its own output returns it unchanged.
    """
    rest = [c for c in records.columns if c not in (key, version_col)]
    order = [F.col(version_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in rest]]
    ranked = records.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")
