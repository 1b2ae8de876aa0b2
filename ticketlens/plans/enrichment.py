"""Enrichment jobs: weather, schools, businesses and permitted events on every ticket record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import us_date, us_datetime
from ..functions.places import first_precinct
from ..functions.streets import with_street_key
from ..operators import enrich as E
from ..session import fresh_dir
from ..sources.files import write_partitions_resumable
from ..sources.tables import Tables
from . import sqlparts as q
from .tickets import current_tickets

_DAY = q.us_date("s.issue_date")
_WEATHER_CTE = """w AS (
  SELECT CAST(try_strptime(datetime, '%Y-%m-%d') AS DATE) AS day, max(temp) AS temp,
    max(humidity) AS humidity, max(coalesce(snowdepth, 0)) AS snowdepth, max(windspeed) AS windspeed,
    min(conditions) AS conditions, min(description) AS description
  FROM weather WHERE regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(datetime, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1)"""


def _write_and_read(df: DataFrame, label: str) -> DataFrame:
    return _written(df, fresh_dir(df.sparkSession, label))


def _written(df: DataFrame, target: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def run_enrich_weather(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Write the weather-enriched ticket table, and beside it the weather days listed more than once.

    Returns that report, which lies in ``target`` with ``-repeated-days`` added.
    """
    t = Tables(spark, base_dir)
    E.enrich_weather(t.summonses, t.weather).write.mode("errorifexists").parquet(target)
    return _written(E.repeated_weather_days(t.weather), f"{target.rstrip('/')}-repeated-days")


def enrich_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticket record with its issue day's weather."""
    target = fresh_dir(spark, "with-weather")
    run_enrich_weather(spark, base_dir, target)
    return spark.read.parquet(target).select("summons_number", "recorded_at", "issue_day",
                                             *E.WEATHER_COLUMNS)


ENRICH_WEATHER_SQL = f"""
WITH {_WEATHER_CTE}
SELECT s.summons_number, s.recorded_at, {_DAY} AS issue_day, w.temp, w.humidity, w.snowdepth,
  w.windspeed, w.conditions, w.description
FROM summonses s LEFT JOIN w ON w.day = {_DAY}"""


def school_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schools per (street key, police precinct)."""
    t = Tables(spark, base_dir)
    return E.school_counts(t.schools, t.street_suffixes)


_SCH_JOIN, _SCH_KEY = q.street_key_join("a", "addr_street", "sx")
_SCHOOL_COUNTS_CTE = f"""sc AS (
  SELECT {_SCH_KEY} AS street, a.police_precinct AS precinct,
    count(a.location_category_description) AS schools
  FROM (SELECT *, regexp_replace(primary_address_line_1, '^[^ ]* ?', '') AS addr_street FROM schools) a
  {_SCH_JOIN}
  WHERE {_SCH_KEY} IS NOT NULL AND a.police_precinct IS NOT NULL
  GROUP BY 1, 2)"""
SCHOOL_COUNTS_SQL = f"WITH {_SCHOOL_COUNTS_CTE} SELECT street, precinct, schools FROM sc"


def enrich_schools(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticket record with the number of schools on its street in its precinct."""
    t = Tables(spark, base_dir)
    out = _write_and_read(E.enrich_schools(t.summonses, t.schools, t.street_suffixes), "with-schools")
    return out.select("summons_number", "recorded_at", "street_key", "issuer_precinct", "schools")


_TK_JOIN, _TK = q.street_key_join("s", "street_name", "tk")
ENRICH_SCHOOLS_SQL = f"""
WITH {_SCHOOL_COUNTS_CTE}
SELECT s.summons_number, s.recorded_at, {_TK} AS street_key, s.issuer_precinct,
  coalesce(sc.schools, 0) AS schools
FROM summonses s {_TK_JOIN}
LEFT JOIN sc ON sc.street = {_TK} AND sc.precinct = s.issuer_precinct"""


def active_business_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active licences per (street key, borough)."""
    t = Tables(spark, base_dir)
    return E.active_business_counts(t.businesses, t.street_suffixes)


_BIZ_JOIN, _BIZ_KEY = q.street_key_join("b", "address_street_name", "bx")
_BUSINESS_COUNTS_CTE = f"""bc AS (
  SELECT {_BIZ_KEY} AS street, upper({q.strip('b.address_borough')}) AS borough,
    count(DISTINCT b.license_nbr) AS businesses
  FROM businesses b {_BIZ_JOIN}
  WHERE b.license_type = 'Business' AND b.license_status = 'Active' AND b.address_state = 'NY'
    AND upper(b.address_borough) IS DISTINCT FROM 'OUTSIDE NYC'
    AND {_BIZ_KEY} IS NOT NULL AND b.address_borough IS NOT NULL
  GROUP BY 1, 2)"""
ACTIVE_BUSINESS_COUNTS_SQL = f"WITH {_BUSINESS_COUNTS_CTE} SELECT street, borough, businesses FROM bc"


def enrich_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticket record with the number of active businesses on its street in its borough."""
    t = Tables(spark, base_dir)
    out = _write_and_read(E.enrich_businesses(t.summonses, t.businesses, t.street_suffixes),
                          "with-businesses")
    return out.select("summons_number", "recorded_at", "street_key", "borough", "businesses")


ENRICH_BUSINESSES_SQL = f"""
WITH {_BUSINESS_COUNTS_CTE}
SELECT s.summons_number, s.recorded_at, {_TK} AS street_key, {q.borough('s.violation_county')} AS borough,
  coalesce(bc.businesses, 0) AS businesses
FROM summonses s {_TK_JOIN}
LEFT JOIN bc ON bc.street = {_TK} AND bc.borough = {q.borough('s.violation_county')}"""


def permit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct permitted events per (first precinct, start day)."""
    return E.permit_counts(Tables(spark, base_dir).permits)


_FIRST_PRECINCT = ("(CASE WHEN regexp_full_match(" + q.strip("split_part(police_precinct, ',', 1)")
                   + ", '[0-9]{1,9}') THEN CAST(" + q.strip("split_part(police_precinct, ',', 1)")
                   + " AS INTEGER) END)")
_PERMIT_COUNTS_CTE = f"""pc AS (
  SELECT {_FIRST_PRECINCT} AS precinct, CAST({q.us_datetime('start_date_time')} AS DATE) AS day,
    count(DISTINCT event_id) AS events
  FROM permits
  WHERE {_FIRST_PRECINCT} IS NOT NULL AND {q.us_datetime('start_date_time')} IS NOT NULL
  GROUP BY 1, 2)"""
PERMIT_COUNTS_SQL = f"WITH {_PERMIT_COUNTS_CTE} SELECT precinct, day, events FROM pc"


def enrich_permits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticket record with the number of events that started in its precinct on its day."""
    t = Tables(spark, base_dir)
    out = _write_and_read(E.enrich_permits(t.summonses, t.permits), "with-events")
    return out.select("summons_number", "recorded_at", "issuer_precinct", "issue_day", "events")


ENRICH_PERMITS_SQL = f"""
WITH {_PERMIT_COUNTS_CTE}
SELECT s.summons_number, s.recorded_at, s.issuer_precinct, {_DAY} AS issue_day,
  coalesce(pc.events, 0) AS events
FROM summonses s LEFT JOIN pc ON pc.precinct = s.issuer_precinct AND pc.day = {_DAY}"""


ENRICHED_COLUMNS = ["summons_number", "recorded_at", "issued_at", "borough", *E.WEATHER_COLUMNS,
                    "schools", "businesses", "events"]


def _enriched(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.enrich_all(records if records is not None else t.summonses, t.weather, t.schools,
                        t.businesses, t.permits, t.street_suffixes)


def run_enrich_all(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Write the enriched table (all input columns kept) and check its row count.

    Returns the weather days listed more than once, written as in :func:`run_enrich_weather`.
    """
    t = Tables(spark, base_dir)
    _enriched(spark, base_dir).write.mode("errorifexists").parquet(target)
    written, read = spark.read.parquet(target).count(), t.summonses.count()
    if written != read:
        raise RuntimeError(f"enrichment wrote {written} rows for {read} input rows")
    return _written(E.repeated_weather_days(t.weather), f"{target.rstrip('/')}-repeated-days")


def enrich_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full one-pass enrichment of every ticket record."""
    target = fresh_dir(spark, "enriched")
    run_enrich_all(spark, base_dir, target)
    return spark.read.parquet(target).select(*ENRICHED_COLUMNS)


_STRICT = ("(CASE WHEN {d} IS NOT NULL AND regexp_full_match(s.violation_time, '[0-9]{{3,4}}[AaPp]') "
           "AND CAST(substr(lpad(s.violation_time, 5, '0'), 1, 2) AS INTEGER) BETWEEN 1 AND 12 "
           "AND CAST(substr(lpad(s.violation_time, 5, '0'), 3, 2) AS INTEGER) <= 59 "
           "THEN CAST({d} AS TIMESTAMP) + to_hours(CASE "
           "WHEN upper(substr(lpad(s.violation_time, 5, '0'), 5, 1)) = 'A' "
           "AND CAST(substr(lpad(s.violation_time, 5, '0'), 1, 2) AS INTEGER) = 12 THEN 0 "
           "WHEN upper(substr(lpad(s.violation_time, 5, '0'), 5, 1)) = 'P' "
           "AND CAST(substr(lpad(s.violation_time, 5, '0'), 1, 2) AS INTEGER) < 12 "
           "THEN CAST(substr(lpad(s.violation_time, 5, '0'), 1, 2) AS INTEGER) + 12 "
           "ELSE CAST(substr(lpad(s.violation_time, 5, '0'), 1, 2) AS INTEGER) END) "
           "+ to_minutes(CAST(substr(lpad(s.violation_time, 5, '0'), 3, 2) AS INTEGER)) END)").format(d=_DAY)

ENRICH_ALL_SQL = f"""
WITH {_WEATHER_CTE}, {_SCHOOL_COUNTS_CTE}, {_BUSINESS_COUNTS_CTE}, {_PERMIT_COUNTS_CTE},
t AS (SELECT s.*, {_STRICT} AS issued_at, {q.borough('s.violation_county')} AS borough, {_TK} AS street_key
      FROM summonses s {_TK_JOIN})
SELECT t.summons_number, t.recorded_at, t.issued_at, t.borough, w.temp, w.humidity, w.snowdepth,
  w.windspeed, w.conditions, w.description, coalesce(sc.schools, 0) AS schools,
  coalesce(bc.businesses, 0) AS businesses, coalesce(pc.events, 0) AS events
FROM t
LEFT JOIN w ON w.day = CAST(t.issued_at AS DATE)
LEFT JOIN sc ON sc.street = t.street_key AND sc.precinct = t.issuer_precinct
LEFT JOIN bc ON bc.street = t.street_key AND bc.borough = t.borough
LEFT JOIN pc ON pc.precinct = t.issuer_precinct AND pc.day = CAST(t.issued_at AS DATE)"""


def run_enrich_by_year(spark: SparkSession, base_dir: str, target: str, load: str | None = None) -> list:
    """Enrich and write one partition per fiscal year; years that the same ``load`` has finished are skipped.

    Dimensions are matched against all of their years, so a late ticket still
    finds its day.  Returns the years written by this call.
    """
    return write_partitions_resumable(_enriched(spark, base_dir), target, "fiscal_year", load)


def enrich_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full enrichment written per fiscal year, read back whole."""
    target = fresh_dir(spark, "enriched-by-year")
    run_enrich_by_year(spark, base_dir, target)
    return spark.read.parquet(target).select("fiscal_year", *ENRICHED_COLUMNS)


ENRICH_BY_YEAR_SQL = ENRICH_ALL_SQL.replace(
    "SELECT t.summons_number, t.recorded_at, t.issued_at",
    "SELECT t.fiscal_year, t.summons_number, t.recorded_at, t.issued_at")


def recent_permits(spark: SparkSession, base_dir: str, since: str = "2022-01-01") -> DataFrame:
    """Permitted events starting on or after ``since``, with parsed times and first precinct.

    The filter sits on the parsed start; on a table partitioned or sorted by
    start, the scan prunes the older events.
    """
    p = Tables(spark, base_dir).permits
    p = p.select("event_id", "event_type", us_datetime("start_date_time").alias("start_at"),
                 us_datetime("end_date_time").alias("end_at"),
                 first_precinct("police_precinct").alias("first_precinct"))
    return p.where(F.col("start_at") >= F.lit(since).cast("timestamp_ntz"))


RECENT_PERMITS_SQL = f"""
SELECT event_id, event_type, {q.us_datetime('start_date_time')} AS start_at,
  {q.us_datetime('end_date_time')} AS end_at, {_FIRST_PRECINCT} AS first_precinct
FROM permits WHERE {q.us_datetime('start_date_time')} >= TIMESTAMP '2022-01-01'"""


def event_day_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per precinct: mean tickets on days with a permitted event starting there, against other days."""
    t = Tables(spark, base_dir)
    cells = (current_tickets(spark, base_dir).withColumn("_day", us_date("issue_date"))
             .where(F.col("issuer_precinct").isNotNull() & F.col("_day").isNotNull())
             .groupBy("issuer_precinct", "_day").agg(F.count(F.lit(1)).alias("tickets")))
    events = E.permit_counts(t.permits).select(F.col("precinct").alias("_p"), F.col("day").alias("_d"),
                                               F.lit(True).alias("_event"))
    c = cells.join(events, (F.col("issuer_precinct") == F.col("_p")) & (F.col("_day") == F.col("_d")),
                   "left")
    ev = F.coalesce(F.col("_event"), F.lit(False))
    out = c.groupBy("issuer_precinct").agg(
        F.count_if(ev).alias("event_days"), F.count_if(~ev).alias("other_days"),
        F.avg(F.when(ev, F.col("tickets"))).alias("tickets_event_day"),
        F.avg(F.when(~ev, F.col("tickets"))).alias("tickets_other_day"))
    return out.withColumn("uplift", F.try_divide(F.col("tickets_event_day"), F.col("tickets_other_day")))


EVENT_DAY_UPLIFT_SQL = f"""
WITH {q.CURRENT_CTE}, {_PERMIT_COUNTS_CTE},
cells AS (SELECT issuer_precinct, {q.us_date('issue_date')} AS day, count(*) AS tickets
          FROM current_tickets WHERE issuer_precinct IS NOT NULL AND {q.us_date('issue_date')} IS NOT NULL
          GROUP BY 1, 2),
m AS (SELECT c.*, pc.precinct IS NOT NULL AS ev FROM cells c
      LEFT JOIN pc ON pc.precinct = c.issuer_precinct AND pc.day = c.day)
SELECT issuer_precinct, count(*) FILTER (WHERE ev) AS event_days, count(*) FILTER (WHERE NOT ev) AS other_days,
  avg(tickets) FILTER (WHERE ev) AS tickets_event_day, avg(tickets) FILTER (WHERE NOT ev) AS tickets_other_day,
  (avg(tickets) FILTER (WHERE ev)) / (avg(tickets) FILTER (WHERE NOT ev)) AS uplift
FROM m GROUP BY issuer_precinct"""


def school_street_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per precinct, the share of current tickets written on streets with a school there."""
    t = Tables(spark, base_dir)
    cur = current_tickets(spark, base_dir).where(F.col("issuer_precinct").isNotNull())
    cur = with_street_key(cur, "street_name", t.street_suffixes)
    counts = E.school_counts(t.schools, t.street_suffixes).where(F.col("schools") > 0)
    flagged = E.attach_schools(cur, counts)
    return (flagged.groupBy("issuer_precinct").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("schools") > 0).alias("school_street_tickets"))
        .withColumn("share", F.col("school_street_tickets") / F.col("tickets")))


_CK_JOIN, _CK = q.street_key_join("c", "street_name", "ck")
SCHOOL_STREET_TICKETS_SQL = f"""
WITH {q.CURRENT_CTE}, {_SCHOOL_COUNTS_CTE}
SELECT c.issuer_precinct, count(*) AS tickets, count(*) FILTER (WHERE sc.schools > 0) AS school_street_tickets,
  (count(*) FILTER (WHERE sc.schools > 0)) / count(*) AS share
FROM current_tickets c {_CK_JOIN}
LEFT JOIN sc ON sc.street = {_CK} AND sc.precinct = c.issuer_precinct
WHERE c.issuer_precinct IS NOT NULL
GROUP BY c.issuer_precinct"""
