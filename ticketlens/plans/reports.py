"""Reports on current tickets and on the raw record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import us_date
from ..functions.places import county_to_borough
from ..functions.streets import with_street_key
from ..operators import reports as R
from ..operators.fines import with_fine
from ..session import fresh_dir
from ..sources.tables import read_table
from . import sqlparts as q
from .tickets import current_tickets

_DAY = q.us_date("issue_date")
_BORO = q.borough("violation_county")


def borough_fine_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled fines of current tickets per borough: total, per km², per resident, shares."""
    return R.borough_fine_revenue(current_tickets(spark, base_dir), read_table(spark, base_dir, "fines"),
                                  read_table(spark, base_dir, "borough_stats"))


BOROUGH_FINE_REVENUE_SQL = f"""
WITH {q.CURRENT_CTE},
per AS (
  SELECT b.borough, count(*) AS tickets, CAST(sum(coalesce(f.fine_other_streets, 0)) AS BIGINT) AS revenue,
         any_value(b.area_km2) AS area_km2, any_value(b.population) AS population
  FROM current_tickets t
  JOIN borough_stats b ON b.borough = {q.borough('t.violation_county')}
  LEFT JOIN fines f ON f.violation_code = t.violation_code
  GROUP BY b.borough),
m AS (SELECT *, revenue / area_km2 AS revenue_per_km2, revenue / population AS revenue_per_capita FROM per)
SELECT borough, tickets, revenue, revenue_per_km2, revenue_per_capita,
  CASE WHEN max(revenue) OVER () <> 0 THEN revenue / max(revenue) OVER () END AS revenue_share,
  CASE WHEN max(revenue_per_km2) OVER () <> 0 THEN revenue_per_km2 / max(revenue_per_km2) OVER () END AS per_km2_share,
  CASE WHEN max(revenue_per_capita) OVER () <> 0 THEN revenue_per_capita / max(revenue_per_capita) OVER () END AS per_capita_share
FROM m"""


def borough_ticket_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tickets per borough and per km², with the share of the densest borough."""
    return R.borough_ticket_density(current_tickets(spark, base_dir),
                                    read_table(spark, base_dir, "borough_stats"))


BOROUGH_TICKET_DENSITY_SQL = f"""
WITH {q.CURRENT_CTE},
per AS (
  SELECT b.borough, count(*) AS tickets, count(*) / any_value(b.area_km2) AS tickets_per_km2
  FROM current_tickets t JOIN borough_stats b ON b.borough = {q.borough('t.violation_county')}
  GROUP BY b.borough)
SELECT borough, tickets, tickets_per_km2,
  CASE WHEN max(tickets_per_km2) OVER () <> 0 THEN tickets_per_km2 / max(tickets_per_km2) OVER () END AS share
FROM per"""


def violation_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tickets, fine and revenue per priced violation code."""
    fines = read_table(spark, base_dir, "fines").select(
        F.col("violation_code").alias("_code"), F.col("fine_other_streets").alias("fine"))
    counts = (current_tickets(spark, base_dir).where(F.col("violation_code").isNotNull())
              .groupBy("violation_code").agg(F.count(F.lit(1)).alias("tickets")))
    return (counts.join(F.broadcast(fines), F.col("violation_code") == F.col("_code"))
            .select("violation_code", "tickets", "fine",
                    (F.col("tickets") * F.col("fine")).cast("long").alias("revenue")))


VIOLATION_CODE_COUNTS_SQL = f"""
WITH {q.CURRENT_CTE}
SELECT t.violation_code, count(*) AS tickets, any_value(f.fine_other_streets) AS fine,
  CAST(count(*) * any_value(f.fine_other_streets) AS BIGINT) AS revenue
FROM current_tickets t JOIN fines f ON f.violation_code = t.violation_code
GROUP BY t.violation_code"""


def registration_state_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tickets per registration state with the base-2 logarithm of the count."""
    counts = R.value_counts(current_tickets(spark, base_dir), "registration_state")
    return counts.withColumn("log2_tickets", F.log2("tickets"))


REGISTRATION_STATE_DISTRIBUTION_SQL = f"""
WITH {q.CURRENT_CTE}
SELECT registration_state, count(*) AS tickets, log2(count(*)) AS log2_tickets
FROM current_tickets WHERE registration_state IS NOT NULL GROUP BY registration_state"""


def top_vehicle_values(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` makes, body types, colours and boroughs of current tickets."""
    t = current_tickets(spark, base_dir).withColumn("borough", county_to_borough("violation_county"))
    return R.top_values(t, ["vehicle_make", "vehicle_body_type", "vehicle_color", "borough"], k)


TOP_VEHICLE_VALUES_SQL = f"""
WITH {q.CURRENT_CTE},
long AS (
  SELECT 'vehicle_make' AS column_name, vehicle_make AS value FROM current_tickets
  UNION ALL SELECT 'vehicle_body_type', vehicle_body_type FROM current_tickets
  UNION ALL SELECT 'vehicle_color', vehicle_color FROM current_tickets
  UNION ALL SELECT 'borough', {_BORO} FROM current_tickets),
c AS (SELECT column_name, value, count(*) AS tickets FROM long WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY tickets DESC, value) AS INTEGER) AS rank FROM c)
SELECT column_name, rank, value, tickets FROM r WHERE rank <= 20"""


def _after_placeholder(spark, base_dir, col: str, k: int = 20) -> DataFrame:
    counts = R.value_counts(current_tickets(spark, base_dir), col)
    ranked = R.ranked(counts, "tickets", col, 2, k + 1)
    return ranked.select(F.col("rank").cast("int").alias("rank"), col, "tickets")


def top_plates_after_placeholder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plates ranked 2 to 21 by current tickets (rank 1 is the placeholder plate)."""
    return _after_placeholder(spark, base_dir, "plate_id")


def top_issuers_after_placeholder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issuer codes ranked 2 to 21 by current tickets (rank 1 is the placeholder code)."""
    return _after_placeholder(spark, base_dir, "issuer_code")


def _after_placeholder_sql(col: str) -> str:
    return f"""
WITH {q.CURRENT_CTE},
c AS (SELECT {col}, count(*) AS tickets FROM current_tickets WHERE {col} IS NOT NULL GROUP BY {col}),
r AS (SELECT CAST(row_number() OVER (ORDER BY tickets DESC, {col}) AS INTEGER) AS rank, {col}, tickets FROM c)
SELECT rank, {col}, tickets FROM r WHERE rank BETWEEN 2 AND 21"""


TOP_PLATES_AFTER_PLACEHOLDER_SQL = _after_placeholder_sql("plate_id")
TOP_ISSUERS_AFTER_PLACEHOLDER_SQL = _after_placeholder_sql("issuer_code")


def vehicle_year_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model years ranked 2 to 21 by current tickets, listed in year order."""
    counts = R.value_counts(current_tickets(spark, base_dir), "vehicle_year")
    ranked = R.ranked(counts, "tickets", "vehicle_year", 2, 21)
    return ranked.select("vehicle_year", F.col("rank").cast("int").alias("rank"), "tickets").orderBy(
        "vehicle_year")


VEHICLE_YEAR_RANKS_SQL = f"""
WITH {q.CURRENT_CTE},
c AS (SELECT vehicle_year, count(*) AS tickets FROM current_tickets WHERE vehicle_year IS NOT NULL GROUP BY vehicle_year),
r AS (SELECT vehicle_year, CAST(row_number() OVER (ORDER BY tickets DESC, vehicle_year) AS INTEGER) AS rank, tickets FROM c)
SELECT vehicle_year, rank, tickets FROM r WHERE rank BETWEEN 2 AND 21 ORDER BY vehicle_year"""


def issue_date_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tickets per calendar issue day, in calendar order."""
    return R.issue_date_histogram(current_tickets(spark, base_dir)).orderBy("issue_day")


ISSUE_DATE_HISTOGRAM_SQL = f"""
WITH {q.CURRENT_CTE}
SELECT {_DAY} AS issue_day, count(*) AS tickets FROM current_tickets
WHERE {_DAY} IS NOT NULL GROUP BY 1 ORDER BY 1"""


def value_counts_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per distinct value of every text column of the ticket records."""
    return R.value_counts_profile(read_table(spark, base_dir, "summonses"))


_TEXT_COLS = ["plate_id", "registration_state", "plate_type", "issue_date", "vehicle_body_type",
              "vehicle_make", "issuing_agency", "issuer_code", "violation_time", "violation_county",
              "house_number", "street_name", "intersecting_street", "from_hours_in_effect",
              "to_hours_in_effect", "vehicle_color"]
VALUE_COUNTS_PROFILE_SQL = ("SELECT column_name, value, count(*) AS rows FROM (\n"
                            + "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM summonses"
                                                    for c in _TEXT_COLS)
                            + ") WHERE value IS NOT NULL GROUP BY ALL")


def large_precinct_tickets(spark: SparkSession, base_dir: str, more_than: int = 1000) -> DataFrame:
    """Records of issuing precincts with more than ``more_than`` records."""
    t = read_table(spark, base_dir, "summonses")
    big = R.large_groups(t, "issuer_precinct", more_than, "precinct_rows")
    return big.select("summons_number", "recorded_at", "issuer_precinct", "precinct_rows")


LARGE_PRECINCT_TICKETS_SQL = """
WITH c AS (SELECT issuer_precinct, count(*) AS precinct_rows FROM summonses
           WHERE issuer_precinct IS NOT NULL GROUP BY issuer_precinct HAVING count(*) > 1000)
SELECT s.summons_number, s.recorded_at, s.issuer_precinct, c.precinct_rows
FROM summonses s JOIN c ON c.issuer_precinct = s.issuer_precinct"""


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row health summary of the ticket records."""
    return R.table_profile(read_table(spark, base_dir, "summonses"))


TABLE_PROFILE_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT summons_number) AS distinct_summons,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM summonses)) AS repeated_rows,
  min({_DAY}) AS first_issue_day, max({_DAY}) AS last_issue_day,
  count(*) FILTER (WHERE {_DAY} IS NULL) AS bad_issue_dates,
  min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM summonses"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation per fiscal-year file; bad-date and out-of-span rows go to a quarantine table."""
    records = read_table(spark, base_dir, "summonses")
    R.quarantined_rows(records).write.mode("errorifexists").parquet(fresh_dir(spark, "quarantine"))
    return R.late_arrival_report(records)


_SPAN = (f"({_DAY} IS NOT NULL AND ({_DAY} < make_date(fiscal_year - 2, 7, 1) "
         f"OR {_DAY} > make_date(fiscal_year, 6, 30)))")
_LATE = f"({_DAY} IS NOT NULL AND recorded_at > CAST({_DAY} AS TIMESTAMP) + INTERVAL 14 DAY)"
LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM summonses),
amended_numbers AS (SELECT summons_number FROM d GROUP BY summons_number HAVING count(*) > 1),
amended AS (SELECT fiscal_year, count(DISTINCT summons_number) AS amended FROM d
            WHERE summons_number IN (SELECT summons_number FROM amended_numbers) GROUP BY fiscal_year),
dr AS (SELECT fiscal_year, count(*) AS distinct_rows FROM d GROUP BY fiscal_year),
base AS (SELECT fiscal_year, count(*) AS rows,
           count(*) FILTER (WHERE {_DAY} IS NULL) AS bad_dates,
           count(*) FILTER (WHERE {_SPAN}) AS out_of_span,
           count(*) FILTER (WHERE {_LATE}) AS late
         FROM summonses GROUP BY fiscal_year)
SELECT base.fiscal_year, rows, distinct_rows, coalesce(amended, 0) AS amended, bad_dates, out_of_span, late
FROM base JOIN dr USING (fiscal_year) LEFT JOIN amended USING (fiscal_year)"""


def numeric_feature_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ticket columns are wholly numeric."""
    return R.numeric_feature_columns(read_table(spark, base_dir, "summonses"))


def approx_distinct_plates_by_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct plates per borough over all records (HyperLogLog++)."""
    return R.approx_distinct_plates_by_borough(read_table(spark, base_dir, "summonses"))


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per fiscal year."""
    return R.approx_delay_quantiles(read_table(spark, base_dir, "summonses"))


def heavy_hitter_streets(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The most ticketed street keys over all records."""
    t = with_street_key(read_table(spark, base_dir, "summonses").select("street_name"), "street_name",
                        read_table(spark, base_dir, "street_suffixes"))
    return R.heavy_hitters(t, "street_key", k)


def repeat_plates(spark: SparkSession, base_dir: str, at_least: int = 10,
                  placeholders: tuple[str, ...] = ("BLANKPLATE",)) -> DataFrame:
    """Plates with at least ``at_least`` current tickets: fines, states, first and last day."""
    t = current_tickets(spark, base_dir)
    t = t.where(F.col("plate_id").isNotNull() & ~F.col("plate_id").isin(list(placeholders)))
    t = with_fine(t, read_table(spark, base_dir, "fines")).withColumn("_day", us_date("issue_date"))
    return (t.groupBy("plate_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("fine").cast("long").alias("revenue"),
        F.count_distinct("registration_state").alias("states"),
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day"))
        .where(F.col("tickets") >= at_least))


REPEAT_PLATES_SQL = f"""
WITH {q.CURRENT_CTE}
SELECT t.plate_id, count(*) AS tickets, CAST(sum(coalesce(f.fine_other_streets, 0)) AS BIGINT) AS revenue,
  count(DISTINCT t.registration_state) AS states,
  min({q.us_date('t.issue_date')}) AS first_day, max({q.us_date('t.issue_date')}) AS last_day
FROM current_tickets t LEFT JOIN fines f ON f.violation_code = t.violation_code
WHERE t.plate_id IS NOT NULL AND t.plate_id NOT IN ('BLANKPLATE')
GROUP BY t.plate_id HAVING count(*) >= 10"""


def precinct_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tickets and scheduled fines per issuing precinct and issue month."""
    t = current_tickets(spark, base_dir).withColumn("_day", us_date("issue_date"))
    t = t.where(F.col("issuer_precinct").isNotNull() & F.col("_day").isNotNull())
    t = with_fine(t, read_table(spark, base_dir, "fines"))
    return (t.groupBy("issuer_precinct", F.trunc("_day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum("fine").cast("long").alias("revenue")))


PRECINCT_MONTHLY_REVENUE_SQL = f"""
WITH {q.CURRENT_CTE}
SELECT t.issuer_precinct, CAST(date_trunc('month', {q.us_date('t.issue_date')}) AS DATE) AS month,
  count(*) AS tickets, CAST(sum(coalesce(f.fine_other_streets, 0)) AS BIGINT) AS revenue
FROM current_tickets t LEFT JOIN fines f ON f.violation_code = t.violation_code
WHERE t.issuer_precinct IS NOT NULL AND {q.us_date('t.issue_date')} IS NOT NULL
GROUP BY 1, 2"""
