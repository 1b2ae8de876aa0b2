"""Enrichment of tickets with weather, schools, businesses and permitted events.

Each dimension is first reduced to one row per join key (a small table), then
joined to the tickets.  The weather table has one row per calendar day, a
domain-bounded size, and is broadcast.  School, business and event counts
have one row per key (street and precinct, street and borough, precinct and
day), far fewer than the tickets; each is cached and counted, and broadcast
only when the count is under a limit, else joined by the planner's shuffle
join.
No ticket row is dropped or multiplied: every join is a left join on a key
that is unique on the dimension side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date, us_date, us_datetime
from ..functions.places import county_to_borough, first_precinct
from ..functions.streets import street_from_address, with_street_key
from ..functions.times import issued_at, ticket_time_strict
from .common import broadcast_if_small

WEATHER_NUMBERS = ["temp", "humidity", "snowdepth", "windspeed"]
WEATHER_TEXTS = ["conditions", "description"]
WEATHER_COLUMNS = WEATHER_NUMBERS + WEATHER_TEXTS


def weather_by_day(weather: DataFrame) -> DataFrame:
    """One row per calendar day.

    Null snow depth counts as 0; a day listed several times takes the maximum
    of each number and the smallest text.
    """
    w = (weather.withColumn("day", iso_date("datetime"))
         .where(F.col("day").isNotNull())
         .withColumn("snowdepth", F.coalesce(F.col("snowdepth"), F.lit(0.0))))
    aggs = [F.max(c).alias(c) for c in WEATHER_NUMBERS] + [F.min(c).alias(c) for c in WEATHER_TEXTS]
    return w.groupBy("day").agg(*aggs)


def repeated_weather_days(weather: DataFrame) -> DataFrame:
    """Weather days that occur more than once, with their number of rows."""
    return (weather.withColumn("day", iso_date("datetime")).where(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def attach_weather(tickets: DataFrame, weather: DataFrame, day_col: str) -> DataFrame:
    """Add the six weather columns of ``day_col``'s weather; unmatched days get nulls."""
    daily = weather_by_day(weather).withColumnRenamed("day", "_wday")
    joined = tickets.join(F.broadcast(daily), F.col(day_col) == F.col("_wday"), "left")
    return joined.drop("_wday")


def enrich_weather(tickets: DataFrame, weather: DataFrame) -> DataFrame:
    """Tickets with ``issue_day`` and that day's weather."""
    return attach_weather(tickets.withColumn("issue_day", us_date("issue_date")), weather, "issue_day")


def school_counts(schools: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Schools with a known category per (street key, police precinct)."""
    s = schools.withColumn("_addr_street", street_from_address("primary_address_line_1"))
    s = with_street_key(s, "_addr_street", suffixes, out_col="street")
    s = s.where(F.col("street").isNotNull() & F.col("police_precinct").isNotNull())
    return (s.groupBy("street", F.col("police_precinct").alias("precinct"))
            .agg(F.count("location_category_description").alias("schools")))


def active_business_counts(businesses: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Distinct active licences per (street key, borough)."""
    active = businesses.where(
        (F.col("license_type") == "Business") & (F.col("license_status") == "Active")
        & (F.col("address_state") == "NY")
        & ~F.upper("address_borough").eqNullSafe(F.lit("OUTSIDE NYC")))
    b = with_street_key(active, "address_street_name", suffixes, out_col="street")
    b = b.withColumn("borough", F.upper(F.regexp_replace("address_borough", r"^\s+|\s+$", "")))
    b = b.where(F.col("street").isNotNull() & F.col("borough").isNotNull())
    return b.groupBy("street", "borough").agg(F.count_distinct("license_nbr").alias("businesses"))


def permit_counts(permits: DataFrame) -> DataFrame:
    """Distinct events per (first listed precinct, start day); end times are not used."""
    p = (permits.withColumn("precinct", first_precinct("police_precinct"))
         .withColumn("day", F.to_date(us_datetime("start_date_time")))
         .where(F.col("precinct").isNotNull() & F.col("day").isNotNull()))
    return p.groupBy("precinct", "day").agg(F.count_distinct("event_id").alias("events"))


def attach_schools(tickets: DataFrame, counts: DataFrame, street_col: str = "street_key",
                   precinct_col: str = "issuer_precinct") -> DataFrame:
    c = counts.select(F.col("street").alias("_s_street"), F.col("precinct").alias("_s_prec"),
                      F.col("schools").alias("_schools"))
    j = tickets.join(broadcast_if_small(c.cache()), (F.col(street_col) == F.col("_s_street"))
                     & (F.col(precinct_col) == F.col("_s_prec")), "left")
    return j.withColumn("schools", F.coalesce("_schools", F.lit(0).cast("long"))).drop(
        "_s_street", "_s_prec", "_schools")


def attach_businesses(tickets: DataFrame, counts: DataFrame, street_col: str = "street_key",
                      borough_col: str = "borough") -> DataFrame:
    c = counts.select(F.col("street").alias("_b_street"), F.col("borough").alias("_b_boro"),
                      F.col("businesses").alias("_businesses"))
    j = tickets.join(broadcast_if_small(c.cache()), (F.col(street_col) == F.col("_b_street"))
                     & (F.col(borough_col) == F.col("_b_boro")), "left")
    return j.withColumn("businesses", F.coalesce("_businesses", F.lit(0).cast("long"))).drop(
        "_b_street", "_b_boro", "_businesses")


def attach_events(tickets: DataFrame, counts: DataFrame, day_col: str,
                  precinct_col: str = "issuer_precinct") -> DataFrame:
    c = counts.select(F.col("precinct").alias("_e_prec"), F.col("day").alias("_e_day"),
                      F.col("events").alias("_events"))
    j = tickets.join(broadcast_if_small(c.cache()), (F.col(precinct_col) == F.col("_e_prec"))
                     & (F.col(day_col) == F.col("_e_day")), "left")
    return j.withColumn("events", F.coalesce("_events", F.lit(0).cast("long"))).drop(
        "_e_prec", "_e_day", "_events")


def enrich_schools(tickets: DataFrame, schools: DataFrame, suffixes: DataFrame) -> DataFrame:
    t = with_street_key(tickets, "street_name", suffixes)
    return attach_schools(t, school_counts(schools, suffixes))


def enrich_businesses(tickets: DataFrame, businesses: DataFrame, suffixes: DataFrame) -> DataFrame:
    t = with_street_key(tickets, "street_name", suffixes)
    t = t.withColumn("borough", county_to_borough("violation_county"))
    return attach_businesses(t, active_business_counts(businesses, suffixes))


def enrich_permits(tickets: DataFrame, permits: DataFrame) -> DataFrame:
    t = tickets.withColumn("issue_day", us_date("issue_date"))
    return attach_events(t, permit_counts(permits), "issue_day")


def enrich_all(tickets: DataFrame, weather: DataFrame, schools: DataFrame,
               businesses: DataFrame, permits: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The full enrichment in one pass over the tickets.

    Adds ``issued_at`` (strict twelve-hour reading), ``borough``, the six
    weather columns and the school, business and event counts.  Weather and
    events are matched on the date of ``issued_at``; a ticket without it
    keeps its row with null weather and 0 events.
    """
    cols = tickets.columns
    t = (tickets
         .withColumn("issued_at", issued_at(us_date("issue_date"), ticket_time_strict("violation_time")))
         .withColumn("borough", county_to_borough("violation_county"))
         .withColumn("_issued_day", F.to_date("issued_at")))
    t = with_street_key(t, "street_name", suffixes, out_col="_street_key")
    t = attach_weather(t, weather, "_issued_day")
    t = attach_schools(t, school_counts(schools, suffixes), street_col="_street_key")
    t = attach_businesses(t, active_business_counts(businesses, suffixes), street_col="_street_key")
    t = attach_events(t, permit_counts(permits), "_issued_day")
    added = ["issued_at", "borough"] + WEATHER_COLUMNS + ["schools", "businesses", "events"]
    return t.select(*cols, *added)
