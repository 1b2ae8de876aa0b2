"""Street-name normalisation.

Two forms are used:

* the *street key* (:func:`street_key`): upper case, trimmed, single spaces,
  with the last word's suffix abbreviation spelled out (``W 52 ST`` to
  ``W 52 STREET``).  Tickets, schools and businesses meet on this key.
* the *street label* (:func:`street_label`): the short centreline form used by
  street segments (``West 21st Street`` to ``WEST 21 ST``).

The suffix dictionary is a small, fixed-domain table (postal suffix
abbreviations, a few hundred at most), so it is joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish_upper(c) -> Column:
    """Upper case, leading and trailing white space removed, space runs collapsed.

    Empty text becomes null.
    """
    s = F.regexp_replace(F.regexp_replace(F.upper(_col(c)), r"^\s+|\s+$", ""), " +", " ")
    return F.when(s != F.lit(""), s)


def last_word(c) -> Column:
    return F.regexp_extract(_col(c), r"([^ ]+)$", 1)


def suffix_lookup(suffixes: DataFrame) -> DataFrame:
    """Abbreviation to its preferred long form (the first listed spelling)."""
    return suffixes.select(
        "abbreviation",
        F.try_element_at("spellings", F.lit(1)).alias("long_form"),
        F.size("spellings").alias("spellings_count"),
    )


def with_street_key(df: DataFrame, source_col: str, suffixes: DataFrame,
                    out_col: str = "street_key") -> DataFrame:
    """Add the street key of ``source_col``.

    The last space-separated word is replaced by its long form when it equals
    an abbreviation exactly; no other word changes.
    """
    lookup = (suffix_lookup(suffixes)
              .where(F.col("long_form").isNotNull())
              .select(F.col("abbreviation").alias("_abbr"), F.col("long_form").alias("_long")))
    base = df.withColumn("_sq", squish_upper(source_col)).withColumn("_last", last_word("_sq"))
    joined = base.join(F.broadcast(lookup), F.col("_last") == F.col("_abbr"), "left")
    head = F.regexp_replace(F.col("_sq"), r"[^ ]+$", "")
    key = F.when(F.col("_long").isNotNull(), F.concat(head, F.col("_long"))).otherwise(F.col("_sq"))
    return joined.withColumn(out_col, key).drop("_sq", "_last", "_abbr", "_long")


def street_from_address(c) -> Column:
    """Everything after the first space of an address; a one-word address gives ''."""
    return F.regexp_replace(_col(c), r"^[^ ]* ?", "")


# Words that the centreline labels abbreviate; only words after the first change.
LABEL_ABBREVIATIONS = [
    ("DRIVE", "DR"),
    ("DRV", "DR"),
    ("PLACE", "PL"),
    ("AVENUE", "AVE"),
    ("STREET", "ST"),
]


def street_label(c) -> Column:
    """Centreline label form of a street name.

    Upper case, trimmed, single spaces; DRIVE/DRV, PLACE, AVENUE and STREET
    after the first word become DR, PL, AVE and ST; ordinals lose their
    letters (1ST to 1, 42ND to 42).  Only whole words change.
    """
    s = squish_upper(c)
    for long_word, short_word in LABEL_ABBREVIATIONS:
        s = F.regexp_replace(s, rf" {long_word}(?= |$)", f" {short_word}")
    return F.regexp_replace(s, r"(^| )([0-9]+)(?:ST|ND|RD|TH)(?= |$)", "$1$2")
