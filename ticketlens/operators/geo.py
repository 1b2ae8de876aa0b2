"""Geography: segment ranges, geocoding by house number, density grids, borough shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.places import coordinate_pair, house_number
from ..functions.streets import street_label
from .common import broadcast_if_small


def segment_coordinates(segments: DataFrame) -> DataFrame:
    """Numeric house-number range and signed (lon, lat) per street segment.

    ``low_hn`` is the smaller cleaned low bound of the two sides and
    ``high_hn`` the larger cleaned high bound, ignoring nulls.
    """
    lon, lat = coordinate_pair("averaged_long_lat")
    return segments.select(
        "segment_id", "st_label",
        F.least(house_number("l_low_hn"), house_number("r_low_hn")).alias("low_hn"),
        F.greatest(house_number("l_high_hn"), house_number("r_high_hn")).alias("high_hn"),
        lon.alias("lon"), lat.alias("lat"))


def segments_by_street(segments: DataFrame) -> DataFrame:
    """One row per street label with its segments' ranges ordered by segment id."""
    seg = segment_coordinates(segments)
    item = F.struct(F.col("segment_id"), F.col("low_hn"), F.col("high_hn"))
    return (seg.groupBy("st_label")
            .agg(F.sort_array(F.collect_list(item)).alias("segments"))
            .select("st_label", F.size("segments").alias("n_segments"), "segments"))


def painted_ranges(segments: DataFrame) -> DataFrame:
    """Non-overlapping house-number intervals per street, each with its winning segment.

    Segments of one street may overlap; a house in several ranges belongs to
    the segment with the largest id.  The street's range bounds cut the
    number line into elementary intervals; each takes the largest covering
    segment.  The result is at most twice the size of the segment table and
    its intervals never overlap, so a ticket matches at most one of them.
    """
    seg = segment_coordinates(segments).where(
        F.col("low_hn").isNotNull() & F.col("high_hn").isNotNull()
        & (F.col("low_hn") <= F.col("high_hn")))
    points = (seg.select("st_label", F.col("low_hn").alias("p"))
              .union(seg.select("st_label", (F.col("high_hn") + 1).alias("p")))
              .distinct())
    w = Window.partitionBy("st_label").orderBy("p")
    pieces = (points.withColumn("next_p", F.lead("p").over(w))
              .where(F.col("next_p").isNotNull())
              .select("st_label", F.col("p").alias("lo"), (F.col("next_p") - 1).alias("hi")))
    s = seg.select(F.col("st_label").alias("_label"), "segment_id", "low_hn", "high_hn", "lon", "lat")
    cover = pieces.join(s, (F.col("st_label") == F.col("_label"))
                        & (F.col("low_hn") <= F.col("lo")) & (F.col("high_hn") >= F.col("hi")))
    best = F.max(F.struct("segment_id", "lon", "lat")).alias("_w")
    return (cover.groupBy("st_label", "lo", "hi").agg(best)
            .select("st_label", "lo", "hi", F.col("_w.segment_id").alias("segment_id"),
                    F.col("_w.lon").alias("lon"), F.col("_w.lat").alias("lat")))


def geocode(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``street_label``, ``house``, ``segment_id``, ``lon`` and ``lat`` to each ticket.

    A segment matches when its label equals the ticket's street label and its
    range holds the house number; the largest matching segment id wins.
    The painted intervals (a bounded lookup, counted before it is broadcast)
    are joined once, so tickets are not shuffled and never multiply.
    """
    ranges = painted_ranges(segments).select(
        F.col("st_label").alias("_label"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
        F.col("segment_id"), F.col("lon"), F.col("lat"))
    ranges = broadcast_if_small(ranges.cache())
    t = (tickets.withColumn("street_label", street_label("street_name"))
         .withColumn("house", house_number("house_number")))
    cond = ((F.col("street_label") == F.col("_label"))
            & (F.col("house") >= F.col("_lo")) & (F.col("house") <= F.col("_hi")))
    return t.join(ranges, cond, "left").drop("_label", "_lo", "_hi")


def density_grid(located: DataFrame, cell: float = 0.005, by: list[str] | None = None) -> DataFrame:
    """Tickets per square grid cell of ``cell`` degrees, optionally per extra keys."""
    keys = list(by or [])
    cx = F.floor(F.col("lon") / F.lit(cell)).cast("long").alias("cell_x")
    cy = F.floor(F.col("lat") / F.lit(cell)).cast("long").alias("cell_y")
    pts = located.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return pts.groupBy(*keys, cx, cy).agg(F.count(F.lit(1)).alias("tickets"))


def borough_polygons(shapes: DataFrame) -> DataFrame:
    """One row per polygon ring of each borough shape."""
    return shapes.select(
        "shape_id",
        F.upper(F.regexp_replace("properties.borough", r"^\s+|\s+$", "")).alias("borough"),
        F.posexplode("coordinates").alias("ring_index", "ring"),
    ).select("shape_id", "borough", F.col("ring_index").cast("int").alias("ring_index"),
             F.size("ring").alias("n_points"), "ring")


def shapes_with_metrics(shapes: DataFrame, metrics: DataFrame, borough_col: str = "borough") -> DataFrame:
    """Each outline shape joined to its borough's metric row by upper-cased name."""
    s = shapes.select("shape_id", F.upper(F.regexp_replace("properties.borough", r"^\s+|\s+$", ""))
                      .alias("_shape_borough"))
    j = s.join(F.broadcast(metrics), F.col("_shape_borough") == F.col(borough_col))
    return j.drop("_shape_borough")
