"""Ticket records: ingest, current versions, issue times and cleaned text columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.dates import us_date
from ..functions.places import borough_code, county_to_borough, house_number
from ..functions.streets import street_label, suffix_lookup as suffix_table, with_street_key
from ..functions.times import (issued_at, minute_of_day as minute_expr, ticket_time,
                               ticket_time_as_written, ticket_time_strict)
from ..operators.fines import with_fine
from ..operators.versions import latest_versions
from ..session import fresh_dir
from ..sources.files import read_sorted_csv, write_partitions_resumable, write_sorted_csv
from ..sources.tables import read_table
from ..sources.upserts import CurrentTable
from . import sqlparts as q


def current_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every ticket (see :func:`latest_summons_versions`)."""
    return latest_versions(read_table(spark, base_dir, "summonses"))


def latest_summons_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per summons number: the newest record, ties to the greatest row, from a stored table of current tickets."""
    table = CurrentTable(spark, fresh_dir(spark, "current-tickets"))
    table.merge(read_table(spark, base_dir, "summonses"), "summonses")
    return table.read()


def compact_current_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the records into a table of current tickets, one fiscal year after the other, and compact it."""
    table = CurrentTable(spark, fresh_dir(spark, "current-tickets"))
    records = read_table(spark, base_dir, "summonses")
    for year in sorted(r[0] for r in records.select("fiscal_year").distinct().collect()):
        table.merge(records.where(F.col("fiscal_year") == year), f"fiscal year {year}")
    table.compact()
    return table.read()


LATEST_SUMMONS_VERSIONS_SQL = f"WITH {q.CURRENT_CTE} SELECT * FROM current_tickets"
COMPACT_CURRENT_TICKETS_SQL = LATEST_SUMMONS_VERSIONS_SQL


def _times(spark, base_dir, reading, with_day: bool) -> DataFrame:
    t = read_table(spark, base_dir, "summonses").withColumn("issue_day", us_date("issue_date"))
    t = t.withColumn("issued_at", issued_at("issue_day", reading("violation_time")))
    cols = ["summons_number", "issue_date", "violation_time"]
    return t.select(*cols, *(["issue_day"] if with_day else []), "issued_at")


def ticket_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue timestamps with a correct twelve-hour clock (lenient reading)."""
    return _times(spark, base_dir, ticket_time, True)


def ticket_times_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue timestamps by the historical lenient rule, to reproduce old results."""
    return _times(spark, base_dir, ticket_time_as_written, False)


def ticket_times_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue timestamps only for well-formed twelve-hour clock text."""
    return _times(spark, base_dir, ticket_time_strict, False)


_T = "upper(regexp_replace(violation_time, '^\\s+|\\s+$', '', 'g'))"
_SHORT = f"(length({_T}) = 3 OR regexp_full_match({_T}, '[0-9]{{3}}[AP]'))"
_H_RAW = f"(CASE WHEN {_SHORT} THEN substr({_T}, 1, 1) ELSE substr({_T}, 1, 2) END)"
_M_RAW = f"(CASE WHEN {_SHORT} THEN substr({_T}, 2, 2) ELSE substr({_T}, 3, 2) END)"
_SFX = (f"(CASE WHEN regexp_full_match({_T}, '[0-9]{{3}}[AP]') THEN substr({_T}, 4, 1) "
        f"WHEN NOT {_SHORT} THEN substr({_T}, 5, 1) END)")
_H24 = f"({q.digits_or_zero(_H_RAW)} % 24)"
_H = (f"(CASE WHEN {_SFX} = 'P' AND {_H24} < 12 THEN {_H24} + 12 "
      f"WHEN {_SFX} = 'A' AND {_H24} = 12 THEN 0 ELSE {_H24} END)")
_M = q.digits_or_zero(_M_RAW)
_DAY = q.us_date("issue_date")

ISSUED_AT = f"""
  CASE WHEN {_DAY} IS NULL THEN NULL
       WHEN violation_time IS NULL OR {_T} = 'NAN' THEN CAST({_DAY} AS TIMESTAMP)
       WHEN length({_T}) < 3 OR {_M} > 59 THEN NULL
       ELSE CAST({_DAY} AS TIMESTAMP) + to_hours({_H}) + to_minutes({_M}) END"""

TICKET_TIMES_SQL = f"""
SELECT summons_number, issue_date, violation_time, {_DAY} AS issue_day, {ISSUED_AT} AS issued_at
FROM summonses"""

_W = "violation_time"
_WH = (f"(({q.digits_or_zero(f'(CASE WHEN length({_W}) = 3 THEN substr({_W}, 1, 1) ELSE substr({_W}, 1, 2) END)')}"
       f" + CASE WHEN length({_W}) >= 5 AND substr({_W}, 5, 1) = 'P' THEN 12 ELSE 0 END) % 24)")
_WM = q.digits_or_zero(f"(CASE WHEN length({_W}) = 3 THEN substr({_W}, 2, 2) ELSE substr({_W}, 3, 2) END)")

TICKET_TIMES_AS_WRITTEN_SQL = f"""
SELECT summons_number, issue_date, violation_time,
  CASE WHEN {_DAY} IS NULL THEN NULL
       WHEN {_W} IS NULL THEN CAST({_DAY} AS TIMESTAMP)
       WHEN length({_W}) < 3 OR {_WM} > 59 THEN NULL
       ELSE CAST({_DAY} AS TIMESTAMP) + to_hours({_WH}) + to_minutes({_WM}) END AS issued_at
FROM summonses"""

_SP = f"lpad({_W}, 5, '0')"
_SH = f"CAST(substr({_SP}, 1, 2) AS INTEGER)"
_SM = f"CAST(substr({_SP}, 3, 2) AS INTEGER)"
_SPM = f"(upper(substr({_SP}, 5, 1)) = 'P')"
TICKET_TIMES_STRICT_SQL = f"""
SELECT summons_number, issue_date, violation_time,
  CASE WHEN {_DAY} IS NOT NULL AND regexp_full_match({_W}, '[0-9]{{3,4}}[AaPp]')
            AND {_SH} BETWEEN 1 AND 12 AND {_SM} <= 59
       THEN CAST({_DAY} AS TIMESTAMP)
            + to_hours(CASE WHEN NOT {_SPM} AND {_SH} = 12 THEN 0
                            WHEN {_SPM} AND {_SH} < 12 THEN {_SH} + 12 ELSE {_SH} END)
            + to_minutes({_SM}) END AS issued_at
FROM summonses"""


def minute_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute of the day per distinct clock text, with its row count."""
    t = read_table(spark, base_dir, "summonses")
    return (t.groupBy("violation_time").agg(F.count(F.lit(1)).alias("rows"))
            .select("violation_time", minute_expr("violation_time").alias("minute_of_day"), "rows"))


MINUTE_OF_DAY_SQL = """
SELECT violation_time,
  CASE WHEN regexp_matches(violation_time, '^[0-2][0-9][0-6][0-9][AP]') THEN
    CAST(substr(violation_time, 1, 2) AS INTEGER) * 60 + CAST(substr(violation_time, 3, 2) AS INTEGER)
    + CASE WHEN substr(violation_time, 5, 1) = 'P' AND CAST(substr(violation_time, 1, 2) AS INTEGER) < 12 THEN 720
           WHEN substr(violation_time, 5, 1) = 'A' AND CAST(substr(violation_time, 1, 2) AS INTEGER) = 12 THEN -720
           ELSE 0 END END AS minute_of_day,
  count(*) AS rows
FROM summonses GROUP BY violation_time"""


def county_boroughs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borough name and code per distinct county spelling, with its row count."""
    t = read_table(spark, base_dir, "summonses")
    return (t.groupBy("violation_county").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("borough", county_to_borough("violation_county"))
            .select("violation_county", "borough", borough_code("borough").alias("borough_code"),
                    "rows"))


COUNTY_BOROUGHS_SQL = f"""
SELECT violation_county, {q.borough('violation_county')} AS borough,
  {q.borough_code(q.borough('violation_county'))} AS borough_code, count(*) AS rows
FROM summonses GROUP BY violation_county"""


def suffix_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Abbreviation to preferred long spelling."""
    return suffix_table(read_table(spark, base_dir, "street_suffixes"))


SUFFIX_LOOKUP_SQL = """
SELECT abbreviation, spellings[1] AS long_form, CAST(len(spellings) AS INTEGER) AS spellings_count
FROM street_suffixes"""


def expand_street_suffixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street key per distinct ticket street name, with its row count."""
    t = read_table(spark, base_dir, "summonses")
    names = t.groupBy("street_name").agg(F.count(F.lit(1)).alias("rows"))
    keyed = with_street_key(names, "street_name", read_table(spark, base_dir, "street_suffixes"))
    return keyed.select("street_name", "street_key", "rows")


_SK_JOIN, _SK = q.street_key_join("n", "street_name")
EXPAND_STREET_SUFFIXES_SQL = f"""
SELECT n.street_name, {_SK} AS street_key, n.rows
FROM (SELECT street_name, count(*) AS rows FROM summonses GROUP BY street_name) n {_SK_JOIN}"""


def abbreviate_streets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centreline label per distinct ticket street name, with its row count."""
    t = read_table(spark, base_dir, "summonses")
    return (t.groupBy("street_name").agg(F.count(F.lit(1)).alias("rows"))
            .select("street_name", street_label("street_name").alias("street_label"), "rows"))


ABBREVIATE_STREETS_SQL = f"""
SELECT street_name, {q.street_label('street_name')} AS street_label, count(*) AS rows
FROM summonses GROUP BY street_name"""


def clean_house_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer house number per distinct house-number text, with its row count."""
    t = read_table(spark, base_dir, "summonses")
    return (t.groupBy("house_number").agg(F.count(F.lit(1)).alias("rows"))
            .select("house_number", house_number("house_number").alias("house"), "rows"))


CLEAN_HOUSE_NUMBERS_SQL = f"""
SELECT house_number, {q.house_number('house_number')} AS house, count(*) AS rows
FROM summonses GROUP BY house_number"""


def ticket_fines(spark: SparkSession, base_dir: str, tariff: str = "other") -> DataFrame:
    """Scheduled fine per ticket record (unknown codes 0)."""
    t = read_table(spark, base_dir, "summonses")
    f = with_fine(t, read_table(spark, base_dir, "fines"), tariff)
    return f.select("summons_number", "recorded_at", "violation_code", "fine")


TICKET_FINES_SQL = """
SELECT s.summons_number, s.recorded_at, s.violation_code,
  CAST(coalesce(f.fine_other_streets, 0) AS INTEGER) AS fine
FROM summonses s LEFT JOIN fines f ON f.violation_code = s.violation_code"""


# -- ingest ------------------------------------------------------------------------

def cleaned_records(records: DataFrame) -> DataFrame:
    """Text placeholders to null: trimmed strings, empty or 'nan' is null; 0 precinct/year is null."""
    out = []
    for f in records.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            s = F.regexp_replace(c, r"^\s+|\s+$", "")
            c = F.when((s != F.lit("")) & (F.lower(s) != F.lit("nan")), s)
        elif f.name in ("issuer_precinct", "vehicle_year"):
            c = F.when(c != 0, c)
        out.append(c.alias(f.name))
    cleaned = records.select(*out)
    cols = list(records.columns)
    at = cols.index("issue_date") + 1
    return cleaned.select(*cols[:at], us_date("issue_date").alias("issue_day"), *cols[at:])


def ingest_records(records: DataFrame, target: str, load: str | None = None) -> DataFrame:
    """Write cleaned records partitioned by fiscal year; each year that they hold is replaced.

    A stopped load called again under the same ``load`` name keeps its finished years.

    Returns the per-year report: rows and rows whose issue day is null.  Each call
    writes its report to a new folder below ``target`` with ``-reports`` added.
    """
    cleaned = cleaned_records(records)
    write_partitions_resumable(cleaned, target, "fiscal_year", load)
    back = records.sparkSession.read.parquet(target)
    report = f"{target.rstrip('/')}-reports/{uuid.uuid4().hex[:12]}"
    back.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("issue_day").isNull()).alias("null_issue_days")).write.parquet(report)
    return records.sparkSession.read.parquet(report)


def ingest_summonses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the ticket records into a typed table partitioned by fiscal year; return the table."""
    target = fresh_dir(spark, "summonses")
    ingest_records(read_table(spark, base_dir, "summonses"), target)
    cols = cleaned_records(read_table(spark, base_dir, "summonses")).columns
    return spark.read.parquet(target).select(*cols)


def _clean_sql(c: str) -> str:
    return (f"CASE WHEN {q.strip(c)} <> '' AND lower({q.strip(c)}) <> 'nan' "
            f"THEN {q.strip(c)} END AS {c}")


_INT_NULL0 = {"issuer_precinct", "vehicle_year"}
_STRINGS = [c for c in q.SUMMONS_COLUMNS if c not in
            ("summons_number", "violation_code", "issuer_precinct", "vehicle_year", "fiscal_year",
             "recorded_at")]


def _ingest_col(c: str) -> str:
    if c in _STRINGS:
        return _clean_sql(c)
    if c in _INT_NULL0:
        return f"nullif({c}, 0) AS {c}"
    return c


_INGEST_COLS = []
for _c in q.SUMMONS_COLUMNS:
    _INGEST_COLS.append(_ingest_col(_c))
    if _c == "issue_date":
        _INGEST_COLS.append(f"{q.us_date(q.strip('issue_date'))} AS issue_day")
INGEST_SUMMONSES_SQL = "SELECT " + ",\n  ".join(_INGEST_COLS) + "\nFROM summonses"


def export_sorted_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every record as header CSV in issue-day order to a new folder; return positions."""
    target = fresh_dir(spark, "summonses-by-date")
    t = read_table(spark, base_dir, "summonses").withColumn("issue_day", us_date("issue_date"))
    order = [F.col("issue_day").asc_nulls_last(), F.col("summons_number").asc(),
             F.col("recorded_at").asc()]
    write_sorted_csv(t, target, order)
    return read_sorted_csv(spark, target).select(
        "position", F.col("summons_number").cast("long").alias("summons_number"), F.to_date("issue_day").alias("issue_day"),
        F.col("recorded_at").cast("timestamp_ntz").alias("recorded_at"))


EXPORT_SORTED_BY_DATE_SQL = f"""
SELECT row_number() OVER (ORDER BY {_DAY} ASC NULLS LAST, summons_number, recorded_at) AS position,
  summons_number, {_DAY} AS issue_day, recorded_at
FROM summonses"""
