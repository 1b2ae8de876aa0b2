"""Reusable pieces of the DuckDB statements that state what the jobs return."""

from __future__ import annotations

SUMMONS_COLUMNS = [
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date",
    "violation_code", "vehicle_body_type", "vehicle_make", "issuing_agency", "issuer_precinct",
    "issuer_code", "violation_time", "violation_county", "house_number", "street_name",
    "intersecting_street", "from_hours_in_effect", "to_hours_in_effect", "vehicle_color",
    "vehicle_year", "fiscal_year", "recorded_at",
]

_TIEBREAK = ", ".join(f"{c} DESC NULLS LAST" for c in SUMMONS_COLUMNS
                      if c not in ("summons_number", "recorded_at"))

# Current tickets: newest recorded_at per number, then the greatest remaining columns.
CURRENT_CTE = f"""current_tickets AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY summons_number
                                 ORDER BY recorded_at DESC, {_TIEBREAK}) AS _rn
    FROM summonses) WHERE _rn = 1)"""


def us_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)")


def us_datetime(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, "
            f"'[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]') "
            f"THEN try_strptime(upper({c}), '%m/%d/%Y %I:%M:%S %p') END)")


def borough(c: str) -> str:
    return (f"(CASE WHEN {c} IN ('K', 'BK') OR upper({c}) = 'KINGS' THEN 'BROOKLYN' "
            f"WHEN {c} = 'BX' OR upper({c}) IN ('BRONX', 'ABX') THEN 'BRONX' "
            f"WHEN {c} IN ('R', 'ST') OR upper({c}) IN ('RICH', 'RICHM') THEN 'STATEN ISLAND' "
            f"WHEN {c} IN ('NY', 'MN', 'MS') THEN 'MANHATTAN' "
            f"WHEN {c} IN ('Q', 'QN') OR upper({c}) IN ('QNS', 'QUEEN') THEN 'QUEENS' "
            f"ELSE {c} END)")


def borough_code(b: str) -> str:
    return (f"(CASE {b} WHEN 'MANHATTAN' THEN 1 WHEN 'BRONX' THEN 2 WHEN 'BROOKLYN' THEN 3 "
            f"WHEN 'QUEENS' THEN 4 ELSE 5 END)")


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def squish_upper(c: str) -> str:
    return f"nullif(regexp_replace({strip(f'upper({c})')}, ' +', ' ', 'g'), '')"


def street_key_join(table: str, col: str, alias: str = "sk") -> tuple[str, str]:
    """FROM-clause join to the suffix table and the key expression, for ``table.col``."""
    sq = squish_upper(f"{table}.{col}")
    join = (f"LEFT JOIN (SELECT abbreviation, spellings[1] AS long_form FROM street_suffixes "
            f"WHERE spellings[1] IS NOT NULL) {alias} "
            f"ON {alias}.abbreviation = regexp_extract({sq}, '([^ ]+)$', 1)")
    key = (f"(CASE WHEN {alias}.long_form IS NOT NULL "
           f"THEN regexp_replace({sq}, '[^ ]+$', '') || {alias}.long_form ELSE {sq} END)")
    return join, key


def street_label(c: str) -> str:
    words = f"string_split({squish_upper(c)}, ' ')"
    word = ("CASE WHEN i > 1 AND w IN ('DRIVE', 'DRV') THEN 'DR' "
            "WHEN i > 1 AND w = 'PLACE' THEN 'PL' WHEN i > 1 AND w = 'AVENUE' THEN 'AVE' "
            "WHEN i > 1 AND w = 'STREET' THEN 'ST' "
            "WHEN regexp_full_match(w, '[0-9]+(ST|ND|RD|TH)') THEN regexp_extract(w, '^([0-9]+)', 1) "
            "ELSE w END")
    return f"array_to_string(list_transform({words}, lambda w, i: {word}), ' ')"


def house_number(c: str) -> str:
    head = f"regexp_extract({strip(c)}, '^([^.\\-]*)', 1)"
    return f"(CASE WHEN regexp_full_match({head}, '[0-9]{{1,9}}') THEN CAST({head} AS BIGINT) END)"


def digits_or_zero(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN CAST({c} AS INTEGER) ELSE 0 END)"
