"""Declared schemas of the input tables; nothing is inferred at read time."""

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

SUMMONSES = _schema(
    ("summons_number", L), ("plate_id", S), ("registration_state", S), ("plate_type", S),
    ("issue_date", S), ("violation_code", I), ("vehicle_body_type", S), ("vehicle_make", S),
    ("issuing_agency", S), ("issuer_precinct", I), ("issuer_code", S), ("violation_time", S),
    ("violation_county", S), ("house_number", S), ("street_name", S),
    ("intersecting_street", S), ("from_hours_in_effect", S), ("to_hours_in_effect", S),
    ("vehicle_color", S), ("vehicle_year", I), ("fiscal_year", I),
    ("recorded_at", TimestampNTZType()),
)

FINES = _schema(("violation_code", I), ("violation_description", S),
                ("fine_96th_below", I), ("fine_other_streets", I))

WEATHER = _schema(
    ("datetime", S), ("name", S), ("tempmax", D), ("tempmin", D), ("temp", D),
    ("humidity", D), ("precip", D), ("snow", D), ("snowdepth", D), ("windspeed", D),
    ("conditions", S), ("description", S),
)

SCHOOLS = _schema(("location_code", S), ("location_name", S), ("primary_address_line_1", S),
                  ("location_category_description", S), ("police_precinct", I),
                  ("borough_code", S))

BUSINESSES = _schema(
    ("license_nbr", S), ("license_type", S), ("license_status", S), ("industry", S),
    ("business_name", S), ("address_building", S), ("address_street_name", S),
    ("address_city", S), ("address_state", S), ("address_zip", S), ("address_borough", S),
    ("license_creation_date", S),
)

PERMITS = _schema(
    ("event_id", L), ("event_name", S), ("start_date_time", S), ("end_date_time", S),
    ("event_agency", S), ("event_type", S), ("event_borough", S), ("event_location", S),
    ("event_street_side", S), ("street_closure_type", S), ("community_board", S),
    ("police_precinct", S),
)

STREET_SEGMENTS = _schema(
    ("segment_id", L), ("st_label", S), ("l_low_hn", S), ("l_high_hn", S), ("r_low_hn", S),
    ("r_high_hn", S), ("averaged_long_lat", S), ("borough_code", I),
)

STREET_SUFFIXES = _schema(("abbreviation", S), ("spellings", ArrayType(S)))

BOROUGH_STATS = _schema(("borough", S), ("area_km2", D), ("population", L))

BOROUGH_SHAPES = StructType([
    StructField("shape_id", L, True),
    StructField("properties", StructType([StructField("borough", S, True),
                                          StructField("boro_code", I, True)]), True),
    StructField("coordinates", ArrayType(ArrayType(ArrayType(D))), True),
])

TABLES = {
    "summonses": SUMMONSES,
    "fines": FINES,
    "weather": WEATHER,
    "schools": SCHOOLS,
    "businesses": BUSINESSES,
    "permits": PERMITS,
    "street_segments": STREET_SEGMENTS,
    "street_suffixes": STREET_SUFFIXES,
    "borough_stats": BOROUGH_STATS,
    "borough_shapes": BOROUGH_SHAPES,
}
