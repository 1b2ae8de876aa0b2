"""Jobs on when and where tickets are written, how records change, and where they arrive late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import fiscal_year_start, us_date
from ..functions.places import BOROUGH_SPELLINGS, county_to_borough
from ..functions.streets import with_street_key
from ..functions.times import issued_at, ticket_time
from ..operators.fines import with_fine
from ..operators.trends import version_history
from ..sources.tables import read_table
from . import sqlparts as q
from .reports import _LATE, _SPAN
from .tickets import ISSUED_AT, current_tickets

BOROUGHS = [name for name, _, _ in BOROUGH_SPELLINGS]
_DAY = q.us_date("issue_date")
_BORO = q.borough("violation_county")
_KNOWN_BORO = f"{_BORO} IN ({', '.join(repr(b) for b in BOROUGHS)})"


def _in_span(day: str) -> Column:
    """The day lies in the record's fiscal year or the one before, so it is no typing error."""
    return ((F.col(day) >= fiscal_year_start(F.col("fiscal_year") - 1))
            & (F.col(day) < fiscal_year_start(F.col("fiscal_year") + 1)))


def fine_revenue_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tickets and scheduled fines per borough and hour of issue; an unreadable time is a null hour."""
    t = current_tickets(spark, base_dir).select(
        county_to_borough("violation_county").alias("borough"), "violation_code",
        F.hour(issued_at(us_date("issue_date"), ticket_time("violation_time"))).alias("hour"))
    return (with_fine(t.where(F.col("borough").isin(BOROUGHS)), read_table(spark, base_dir, "fines"))
            .groupBy("borough", "hour").agg(F.count("*").alias("tickets"), F.sum("fine").cast("long").alias("revenue")))


FINE_REVENUE_BY_HOUR_SQL = f"""
WITH {q.CURRENT_CTE}
SELECT borough, hour, count(*) AS tickets, CAST(sum(coalesce(f.fine_other_streets, 0)) AS BIGINT) AS revenue
FROM (SELECT {_BORO} AS borough, CAST(hour({ISSUED_AT}) AS INTEGER) AS hour, violation_code
      FROM current_tickets WHERE {_KNOWN_BORO}) t
LEFT JOIN fines f ON f.violation_code = t.violation_code
GROUP BY borough, hour"""


def precinct_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per issuing precinct and weekday (1 is Monday), averaged over the weeks in which the precinct wrote any."""
    t = current_tickets(spark, base_dir).withColumn("day", us_date("issue_date"))
    days = (t.where(F.col("issuer_precinct").isNotNull() & _in_span("day"))
            .groupBy("issuer_precinct", "day").agg(F.count("*").alias("n")))
    per_weekday = F.array(*[F.sum(F.when(F.weekday("day") == i, F.col("n")).otherwise(0)) for i in range(7)])
    each = days.groupBy("issuer_precinct").agg(
        F.count_distinct(F.trunc("day", "week")).alias("active_weeks"), per_weekday.alias("week"))
    return (each.select("issuer_precinct", "active_weeks", F.posexplode("week").alias("at", "tickets"))
            .select("issuer_precinct", (F.col("at") + 1).alias("weekday"), "tickets", "active_weeks",
                    (F.col("tickets") / F.col("active_weeks")).alias("mean_tickets")))


PRECINCT_WEEKDAY_PROFILE_SQL = f"""
WITH {q.CURRENT_CTE},
t AS (SELECT issuer_precinct, {_DAY} AS day FROM current_tickets
      WHERE issuer_precinct IS NOT NULL AND {_DAY} IS NOT NULL AND NOT {_SPAN}),
w AS (SELECT issuer_precinct, count(DISTINCT date_trunc('week', day)) AS active_weeks FROM t GROUP BY issuer_precinct)
SELECT w.issuer_precinct, CAST(d.weekday AS INTEGER) AS weekday, count(t.day) AS tickets, any_value(active_weeks) AS active_weeks,
  count(t.day) / any_value(active_weeks) AS mean_tickets
FROM w CROSS JOIN range(1, 8) d(weekday)
LEFT JOIN t ON t.issuer_precinct = w.issuer_precinct AND isodow(t.day) = d.weekday
GROUP BY w.issuer_precinct, d.weekday"""


def late_arrival_streets(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """Per fiscal year, the streets with records that arrived over ``days`` days after issue, ranked by their number.

    Ranks come from the few distinct counts of a year, so its streets are never sorted in one task.
    """
    t = read_table(spark, base_dir, "summonses").select(
        "fiscal_year", "street_name", "recorded_at", us_date("issue_date").alias("day")).where("day IS NOT NULL")
    late = F.col("recorded_at") > F.col("day").cast("timestamp_ntz") + F.expr(f"INTERVAL {int(days)} DAYS")
    streets = (with_street_key(t, "street_name", read_table(spark, base_dir, "street_suffixes"))
               .where(F.col("street_key").isNotNull()).groupBy("fiscal_year", "street_key")
               .agg(F.count("*").alias("records"), F.count_if(late).alias("late")).where("late > 0"))
    above = Window.partitionBy("fiscal_year").orderBy(F.desc("late")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (streets.groupBy("fiscal_year", "late").agg(F.count("*").alias("streets"))
             .select("fiscal_year", "late", (F.coalesce(F.sum("streets").over(above), F.lit(0)) + 1).alias("late_rank")))
    return streets.join(ranks, ["fiscal_year", "late"]).select(
        "fiscal_year", "street_key", "records", "late", (F.col("late") / F.col("records")).alias("late_share"), "late_rank")


_KEY_JOIN, _KEY = q.street_key_join("s", "street_name")
LATE_ARRIVAL_STREETS_SQL = f"""
WITH c AS (
  SELECT fiscal_year, {_KEY} AS street_key, count(*) AS records, count(*) FILTER (WHERE {_LATE}) AS late
  FROM summonses s {_KEY_JOIN} WHERE {_DAY} IS NOT NULL AND {_KEY} IS NOT NULL GROUP BY 1, 2)
SELECT fiscal_year, street_key, records, late, late / records AS late_share,
  rank() OVER (PARTITION BY fiscal_year ORDER BY late DESC) AS late_rank
FROM c WHERE late > 0"""


def same_day_repeat_tickets(spark: SparkSession, base_dir: str,
                            placeholders: tuple[str, ...] = ("BLANKPLATE",)) -> DataFrame:
    """Plates with several current tickets for one violation on one day, and the fines of all but one of them."""
    t = current_tickets(spark, base_dir).withColumn("issue_day", us_date("issue_date")).where(
        F.col("plate_id").isNotNull() & ~F.col("plate_id").isin(*placeholders)
        & F.col("violation_code").isNotNull() & F.col("issue_day").isNotNull())
    groups = (with_street_key(t, "street_name", read_table(spark, base_dir, "street_suffixes"))
              .groupBy("plate_id", "issue_day", "violation_code")
              .agg(F.count("*").alias("tickets"), F.array_size(F.collect_set("street_key")).cast("long").alias("streets"),
                   F.sort_array(F.collect_list("summons_number")).alias("summons_numbers")).where("tickets > 1"))
    return with_fine(groups, read_table(spark, base_dir, "fines")).select(
        *groups.columns, ((F.col("tickets") - 1) * F.col("fine")).cast("long").alias("fines_at_stake"))


SAME_DAY_REPEAT_TICKETS_SQL = f"""
WITH {q.CURRENT_CTE},
g AS (
  SELECT plate_id, {_DAY} AS issue_day, violation_code, count(*) AS tickets, count(DISTINCT {_KEY}) AS streets,
    list(summons_number ORDER BY summons_number) AS summons_numbers
  FROM current_tickets s {_KEY_JOIN}
  WHERE plate_id <> 'BLANKPLATE' AND violation_code IS NOT NULL AND {_DAY} IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(*) > 1)
SELECT g.*, CAST((tickets - 1) * coalesce(f.fine_other_streets, 0) AS BIGINT) AS fines_at_stake
FROM g LEFT JOIN fines f ON f.violation_code = g.violation_code"""


def summons_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every ticket, with the time until which it was valid and the columns that it changed."""
    return version_history(read_table(spark, base_dir, "summonses"))


_OTHERS = [c for c in q.SUMMONS_COLUMNS if c not in ("summons_number", "recorded_at")]
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _OTHERS)
SUMMONS_VERSION_HISTORY_SQL = f"""
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(recorded_at) OVER w AS valid_to,
  CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed
FROM (SELECT DISTINCT * FROM summonses)
WINDOW w AS (PARTITION BY summons_number ORDER BY recorded_at, {", ".join(f"{c} NULLS FIRST" for c in _OTHERS)})"""


def borough_month_vs_last_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tickets per borough and month beside those of the same month a year earlier."""
    t = current_tickets(spark, base_dir).withColumn("day", us_date("issue_date")).where(_in_span("day"))
    months = (t.select(county_to_borough("violation_county").alias("borough"), F.trunc("day", "month").alias("month"))
              .where(F.col("borough").isin(BOROUGHS)).groupBy("borough", "month").agg(F.count("*").alias("tickets")))
    same_month = Window.partitionBy("borough", F.month("month")).orderBy("month")
    before = F.when(F.lag("month").over(same_month) == F.add_months("month", -12), F.lag("tickets").over(same_month))
    return months.withColumn("tickets_year_before", before).withColumn(
        "change", F.col("tickets") / F.col("tickets_year_before") - 1)


BOROUGH_MONTH_VS_LAST_YEAR_SQL = f"""
WITH {q.CURRENT_CTE},
m AS (SELECT {_BORO} AS borough, CAST(date_trunc('month', {_DAY}) AS DATE) AS month, count(*) AS tickets
      FROM current_tickets WHERE {_KNOWN_BORO} AND {_DAY} IS NOT NULL AND NOT {_SPAN} GROUP BY 1, 2)
SELECT m.borough, m.month, m.tickets, b.tickets AS tickets_year_before, m.tickets / b.tickets - 1 AS change
FROM m LEFT JOIN m b ON b.borough = m.borough AND b.month = m.month - INTERVAL 1 YEAR"""
