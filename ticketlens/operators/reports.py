"""Reports over ticket records: boroughs, frequencies, ranks, profiles and validation.

Ranked reports use ``row_number() <= k`` over a window; Spark plans this with
a per-partition group limit before the shuffle, so only the top candidates of
each partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType
from pyspark.sql.window import Window

from ..functions.dates import fiscal_year_start, us_date
from ..functions.places import county_to_borough
from .common import broadcast_if_small, share_of_max
from .fines import with_fine


# -- boroughs ---------------------------------------------------------------

def borough_totals(tickets: DataFrame, boroughs: DataFrame, fines: DataFrame | None = None) -> DataFrame:
    """Tickets (and fine revenue when ``fines`` is given) per known borough, with its stats.

    Only boroughs listed in ``boroughs`` count; the five-row table is broadcast.
    """
    t = tickets.withColumn("borough", county_to_borough("violation_county"))
    aggs = [F.count(F.lit(1)).alias("tickets")]
    if fines is not None:
        t = with_fine(t, fines)
        aggs.append(F.sum("fine").cast("long").alias("revenue"))
    stats = boroughs.select(F.col("borough").alias("_bname"), "area_km2", "population")
    counted = t.groupBy("borough").agg(*aggs)
    return counted.join(F.broadcast(stats), F.col("borough") == F.col("_bname")).drop("_bname")


def borough_fine_revenue(tickets: DataFrame, fines: DataFrame, boroughs: DataFrame) -> DataFrame:
    t = borough_totals(tickets, boroughs, fines)
    t = (t.withColumn("revenue_per_km2", F.try_divide(F.col("revenue"), F.col("area_km2")))
         .withColumn("revenue_per_capita", F.try_divide(F.col("revenue"), F.col("population"))))
    t = share_of_max(t, "revenue", "revenue_share")
    t = share_of_max(t, "revenue_per_km2", "per_km2_share")
    t = share_of_max(t, "revenue_per_capita", "per_capita_share")
    return t.select("borough", "tickets", "revenue", "revenue_per_km2", "revenue_per_capita",
                    "revenue_share", "per_km2_share", "per_capita_share")


def borough_ticket_density(tickets: DataFrame, boroughs: DataFrame) -> DataFrame:
    t = borough_totals(tickets, boroughs)
    t = t.withColumn("tickets_per_km2", F.try_divide(F.col("tickets"), F.col("area_km2")))
    t = share_of_max(t, "tickets_per_km2", "share")
    return t.select("borough", "tickets", "tickets_per_km2", "share")


# -- frequencies and ranks ----------------------------------------------------

def value_counts(df: DataFrame, col: str, out: str = "tickets") -> DataFrame:
    """Rows per non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def ranked(counts: DataFrame, count_col: str, value_col: str, first: int, last: int,
           by: list[str] | None = None) -> DataFrame:
    """Ranks ``first``..``last`` by count descending, ties by value ascending."""
    w = Window.partitionBy(*(by or [])).orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where((F.col("rank") >= first) & (F.col("rank") <= last)))


def unpivot_columns(df: DataFrame, cols: list[str], name_col: str = "column_name",
                    value_col: str = "value") -> DataFrame:
    """One row per (input row, column) holding the column's name and its value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col))
                      for c in cols])
    return df.select(F.inline(pairs))


def top_values(df: DataFrame, cols: list[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, in one scan."""
    long = unpivot_columns(df, cols).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("tickets"))
    return (ranked(counts, "tickets", "value", 1, k, by=["column_name"])
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "tickets"))


def value_counts_profile(df: DataFrame) -> DataFrame:
    """Rows per distinct non-null value of every string column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long = unpivot_columns(df, cols).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def issue_date_histogram(tickets: DataFrame) -> DataFrame:
    d = tickets.withColumn("issue_day", us_date("issue_date")).where(F.col("issue_day").isNotNull())
    return d.groupBy("issue_day").agg(F.count(F.lit(1)).alias("tickets"))


def large_groups(df: DataFrame, key: str, more_than: int, count_col: str) -> DataFrame:
    """Rows whose non-null ``key`` has more than ``more_than`` rows, with that count.

    The per-key counts (one row per key) are broadcast if they are few, so rows
    of a very frequent key stay where they are.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) > more_than)
              .withColumnRenamed(key, "_k"))
    return df.join(broadcast_if_small(counts.cache()), F.col(key) == F.col("_k")).drop("_k")


# -- profiles and validation ---------------------------------------------------

def distinct_with_counts(records: DataFrame, keep: list[str], out: str = "_copies") -> DataFrame:
    """``keep`` of each distinct row, with the number of identical input rows.

    Rows are told apart by ``keep`` and a 128-bit digest of all columns, nulls
    included, so only these few values are shuffled.  Exact repeats collapse before
    the shuffle, so even a row repeated a huge number of times moves only
    once per partition.
    """
    columns = [F.col(c) for c in records.columns]
    digest = [F.xxhash64(F.lit(half), *columns, *[c.isNull() for c in columns]).alias(f"_digest{half}") for half in (1, 2)]
    return (records.select(*keep, *digest).groupBy(*keep, "_digest1", "_digest2")
            .agg(F.count(F.lit(1)).alias(out)).drop("_digest1", "_digest2"))


def table_profile(records: DataFrame) -> DataFrame:
    """One-row health summary: counts, repeats and time range."""
    rows = distinct_with_counts(records, ["summons_number", "issue_date", "recorded_at"]).withColumn("_day", us_date("issue_date"))
    copies = F.col("_copies")
    return rows.agg(
        F.sum(copies).cast("long").alias("rows"),
        F.count_distinct("summons_number").alias("distinct_summons"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.min("_day").alias("first_issue_day"),
        F.max("_day").alias("last_issue_day"),
        F.coalesce(F.sum(F.when(F.col("_day").isNull(), copies)), F.lit(0)).cast("long")
        .alias("bad_issue_dates"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"))


def with_date_checks(records: DataFrame, late_days: int = 14) -> DataFrame:
    """Flags per record: unreadable issue date, day outside its file's span, late arrival."""
    day = F.col("issue_day")
    span_start = fiscal_year_start(F.col("fiscal_year") - 1)
    span_end = F.make_date(F.col("fiscal_year"), F.lit(6), F.lit(30))
    due = F.col("issue_day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_days))
    return (records.withColumn("issue_day", us_date("issue_date"))
            .withColumn("bad_date", day.isNull())
            .withColumn("out_of_span", day.isNotNull() & ((day < span_start) | (day > span_end)))
            .withColumn("late", day.isNotNull() & (F.col("recorded_at") > due)))


def late_arrival_report(records: DataFrame) -> DataFrame:
    """Per fiscal-year file: rows, distinct rows, amended numbers, bad dates, late rows."""
    distinct_rows = distinct_with_counts(records, ["summons_number", "fiscal_year", "issue_date", "recorded_at"])
    checked = with_date_checks(distinct_rows)
    copies = F.col("_copies")

    def copies_if(flag):
        return F.coalesce(F.sum(F.when(F.col(flag), copies)), F.lit(0)).cast("long")

    per_year = checked.groupBy("fiscal_year").agg(
        F.sum(copies).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        copies_if("bad_date").alias("bad_dates"),
        copies_if("out_of_span").alias("out_of_span"),
        copies_if("late").alias("late"))
    # A number is amended when it has more than one distinct row anywhere.
    versions = distinct_rows.groupBy("summons_number").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.collect_set("fiscal_year").alias("_years"))
    amended = (versions.where(F.col("_versions") > 1)
               .select(F.explode("_years").alias("_fy"))
               .groupBy("_fy").agg(F.count(F.lit(1)).alias("amended")))
    return (per_year.join(amended, F.col("fiscal_year") == F.col("_fy"), "left")
            .select("fiscal_year", "rows", "distinct_rows",
                    F.coalesce("amended", F.lit(0).cast("long")).alias("amended"),
                    "bad_dates", "out_of_span", "late"))


def quarantined_rows(records: DataFrame) -> DataFrame:
    """Records with an unreadable issue date or a day outside their file's span."""
    checked = with_date_checks(records)
    return (checked.where(F.col("bad_date") | F.col("out_of_span"))
            .withColumn("reason", F.when(F.col("bad_date"), F.lit("bad_date"))
                        .otherwise(F.lit("out_of_span")))
            .drop("bad_date", "out_of_span", "late"))


NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def numeric_feature_columns(df: DataFrame) -> DataFrame:
    """Per column: how many non-null values are not numbers, in one aggregate."""
    rows, aggs = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            t = F.regexp_replace(F.col(f.name), r"^\s+|\s+$", "")
            aggs.append(F.count_if(F.col(f.name).isNotNull() & ~t.rlike(NUMERIC_TEXT)).alias(f.name))
            rows.append((f.name, "text"))
        elif isinstance(f.dataType, NumericType):
            rows.append((f.name, "number"))
        elif isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType)):
            rows.append((f.name, "time"))
        else:
            rows.append((f.name, "other"))
    counted = df.agg(*aggs) if aggs else None
    parts = []
    for name, kind in rows:
        if kind == "text":
            n = F.col(name)
            parts.append(F.struct(F.lit(name).alias("column_name"), (n == 0).alias("numeric"),
                                  n.cast("long").alias("non_numeric_values")))
        elif kind == "number":
            parts.append(F.struct(F.lit(name).alias("column_name"), F.lit(True).alias("numeric"),
                                  F.lit(0).cast("long").alias("non_numeric_values")))
        else:
            parts.append(F.struct(F.lit(name).alias("column_name"), F.lit(False).alias("numeric"),
                                  F.lit(None).cast("long").alias("non_numeric_values")))
    base = counted if counted is not None else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*parts)))


# -- approximate summaries for the full history -------------------------------

def approx_distinct_plates_by_borough(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct plates per borough; fixed-size state per group."""
    t = records.withColumn("borough", county_to_borough("violation_county"))
    return t.groupBy("borough").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("plate_id", rsd).alias("distinct_plates"))


def approx_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival delay, in hours, per fiscal year."""
    day = us_date("issue_date")
    t = records.withColumn("_day", day).where(F.col("_day").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, cast(_day as timestamp_ntz), recorded_at)")
    t = t.withColumn("delay_hours", micros / F.lit(3_600_000_000.0))
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("fiscal_year", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def heavy_hitters(df: DataFrame, key: str, k: int = 50, out: str = "tickets") -> DataFrame:
    """The ``k`` most frequent non-null keys with their counts.

    Counting runs as a hash aggregate with map-side combining, so the shuffle
    carries one row per distinct key and partition; the counts are exact,
    which is within any error bound, and only the top ``k`` reach the output.
    """
    counts = value_counts(df, key, out)
    return ranked(counts, out, key, 1, k).drop("rank")
