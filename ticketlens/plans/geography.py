"""Geography jobs: segment ranges, geocoding, density grids, borough maps, location clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geo as G
from ..operators.ml import kmeans_locations
from ..session import fresh_dir
from ..sources.tables import Tables
from . import sqlparts as q
from .reports import borough_ticket_density


def segment_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned house-number range and signed coordinates per street segment."""
    return G.segment_coordinates(Tables(spark, base_dir).street_segments)


_NUMS = "regexp_extract_all(averaged_long_lat, '[-+]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)')"
_SEG_CTE = f"""seg AS (
  SELECT segment_id, st_label,
    least({q.house_number('l_low_hn')}, {q.house_number('r_low_hn')}) AS low_hn,
    greatest({q.house_number('l_high_hn')}, {q.house_number('r_high_hn')}) AS high_hn,
    CASE WHEN len({_NUMS}) = 2 THEN TRY_CAST({_NUMS}[1] AS DOUBLE) END AS lon,
    CASE WHEN len({_NUMS}) = 2 THEN TRY_CAST({_NUMS}[2] AS DOUBLE) END AS lat
  FROM street_segments)"""
SEGMENT_COORDINATES_SQL = f"WITH {_SEG_CTE} SELECT * FROM seg"


def segments_by_street(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered list of house-number ranges per street label."""
    return G.segments_by_street(Tables(spark, base_dir).street_segments)


def run_geocode(spark: SparkSession, base_dir: str, target: str) -> None:
    """Write the geocoded ticket table, keeping every input column."""
    t = Tables(spark, base_dir)
    G.geocode(t.summonses, t.street_segments).write.mode("errorifexists").parquet(target)


def geocoded(spark: SparkSession, base_dir: str) -> DataFrame:
    target = fresh_dir(spark, "geocoded")
    run_geocode(spark, base_dir, target)
    return spark.read.parquet(target)


def geocode_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longitude and latitude of each ticket from its street and house number."""
    return geocoded(spark, base_dir).select("summons_number", "recorded_at", "street_label", "house",
                                            "segment_id", "lon", "lat")


_GEO_CTE = f"""{_SEG_CTE},
g AS (
  SELECT s.*, {q.street_label('s.street_name')} AS street_label, {q.house_number('s.house_number')} AS house,
    row_number() OVER () AS _row
  FROM summonses s),
m AS (
  SELECT g._row, max(seg.segment_id) AS segment_id
  FROM g JOIN seg ON seg.st_label = g.street_label AND g.house BETWEEN seg.low_hn AND seg.high_hn
  GROUP BY g._row),
geo AS (SELECT g.*, m.segment_id, seg.lon, seg.lat FROM g LEFT JOIN m USING (_row)
        LEFT JOIN seg ON seg.segment_id = m.segment_id)"""
GEOCODE_TICKETS_SQL = f"""WITH {_GEO_CTE}
SELECT summons_number, recorded_at, street_label, house, segment_id, lon, lat FROM geo"""


def _places(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Geocoded tickets with only the columns that a count by place needs; nothing is written."""
    t = Tables(spark, base_dir)
    return G.geocode(t.summonses.select("street_name", "house_number", *columns), t.street_segments)


def density_grid(spark: SparkSession, base_dir: str, cell: float = 0.005) -> DataFrame:
    """Located tickets per square grid cell."""
    return G.density_grid(_places(spark, base_dir), cell)


DENSITY_GRID_SQL = f"""WITH {_GEO_CTE}
SELECT CAST(floor(lon / 0.005) AS BIGINT) AS cell_x, CAST(floor(lat / 0.005) AS BIGINT) AS cell_y,
  count(*) AS tickets
FROM geo WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2"""


def precinct_density_grid(spark: SparkSession, base_dir: str, cell: float = 0.005) -> DataFrame:
    """Located tickets per issuing precinct and grid cell."""
    located = _places(spark, base_dir, "issuer_precinct").where(F.col("issuer_precinct").isNotNull())
    return G.density_grid(located, cell, by=["issuer_precinct"])


PRECINCT_DENSITY_GRID_SQL = f"""WITH {_GEO_CTE}
SELECT issuer_precinct, CAST(floor(lon / 0.005) AS BIGINT) AS cell_x,
  CAST(floor(lat / 0.005) AS BIGINT) AS cell_y, count(*) AS tickets
FROM geo WHERE lon IS NOT NULL AND lat IS NOT NULL AND issuer_precinct IS NOT NULL GROUP BY 1, 2, 3"""


def borough_polygons(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per polygon ring of each borough outline."""
    return G.borough_polygons(Tables(spark, base_dir).borough_shapes)


BOROUGH_POLYGONS_SQL = """
SELECT shape_id, upper(regexp_replace(properties.borough, '^\\s+|\\s+$', '', 'g')) AS borough,
  CAST(r.i - 1 AS INTEGER) AS ring_index, CAST(len(coordinates[r.i]) AS INTEGER) AS n_points,
  coordinates[r.i] AS ring
FROM borough_shapes, (SELECT unnest(range(1, 1000)) AS i) r
WHERE r.i <= len(coordinates)"""


def choropleth_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each borough outline with its borough's ticket density and share of the densest."""
    density = borough_ticket_density(spark, base_dir).select(
        F.col("borough").alias("_metric_borough"), "tickets_per_km2", "share")
    shapes = G.shapes_with_metrics(Tables(spark, base_dir).borough_shapes, density, "_metric_borough")
    return shapes.select("shape_id", F.col("_metric_borough").alias("borough"), "tickets_per_km2", "share")


def kmeans_ticket_locations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """k centres of located tickets, each with the number of tickets nearest to it."""
    return kmeans_locations(_places(spark, base_dir), k)
