"""Boroughs, precincts, house numbers and coordinates from dirty text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# County spellings on tickets.  Codes in the "exact" lists match as stored;
# those in the "any case" lists match after upper-casing.  Nothing is trimmed.
BOROUGH_SPELLINGS = [
    # borough, exact codes, codes matched in any case
    ("BROOKLYN", ["K", "BK"], ["KINGS"]),
    ("BRONX", ["BX"], ["BRONX", "ABX"]),
    ("STATEN ISLAND", ["R", "ST"], ["RICH", "RICHM"]),
    ("MANHATTAN", ["NY", "MN", "MS"], []),
    ("QUEENS", ["Q", "QN"], ["QNS", "QUEEN"]),
]

# Numeric borough codes; every other value, null included, is 5.
BOROUGH_CODES = [("MANHATTAN", 1), ("BRONX", 2), ("BROOKLYN", 3), ("QUEENS", 4)]


def county_to_borough(c) -> Column:
    """Borough name for a ticket's county text; unknown values pass through."""
    c = _col(c)
    out = None
    for borough, exact, any_case in BOROUGH_SPELLINGS:
        cond = c.isin(exact)
        if any_case:
            cond = cond | F.upper(c).isin(any_case)
        out = F.when(cond, F.lit(borough)) if out is None else out.when(cond, F.lit(borough))
    return out.otherwise(c)


def borough_code(borough) -> Column:
    b = _col(borough)
    out = None
    for name, code in BOROUGH_CODES:
        out = F.when(b == name, F.lit(code)) if out is None else out.when(b == name, F.lit(code))
    return out.otherwise(F.lit(5))


def first_precinct(c) -> Column:
    """The integer before the first comma of a precinct list, else null."""
    head = F.regexp_replace(F.substring_index(_col(c), ",", 1), r"^\s+|\s+$", "")
    return F.when(head.rlike(r"^[0-9]{1,9}$"), head.try_cast("int"))


def house_number(c) -> Column:
    """Integer house number: the trimmed text before the first '.' or '-', 1-9 digits."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    head = F.regexp_extract(t, r"^([^.\-]*)", 1)
    return F.when(head.rlike(r"^[0-9]{1,9}$"), head.try_cast("long"))


_SIGNED_DECIMAL = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def coordinate_pair(c) -> tuple[Column, Column]:
    """(lon, lat) from text holding exactly two signed decimals, e.g. '[-73.9, 40.7]'."""
    nums = F.regexp_extract_all(_col(c), F.lit(_SIGNED_DECIMAL), 0)
    two = F.size(nums) == 2
    lon = F.when(two, F.try_element_at(nums, F.lit(1)).try_cast("double"))
    lat = F.when(two, F.try_element_at(nums, F.lit(2)).try_cast("double"))
    return lon, lat
