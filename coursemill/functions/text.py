"""Predicates and normalization for names and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(value: Column) -> Column:
    """Check that `value` is neither null nor empty; spaces count as text. Never returns null."""
    return value.isNotNull() & (value != "")


def is_not_blank(value: Column) -> Column:
    """Check that `value` contains a non-space character. Never returns null."""
    return has_text(F.rtrim(value))


def normalize_name(name: Column) -> Column:
    """Lowercase a name and trim trailing spaces, to match a case-insensitive database collation."""
    return F.lower(F.rtrim(name))


def tidy_name(name: Column) -> Column:
    """Normalize a person's name to Unicode NFKC, lowercase it and remove all whitespace."""
    # Spark has no built-in NFKC function, but it bundles ICU, whose compatibility composition is NFKC.
    composed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(True)
    )
    # The reflection call is slow, so skip it for ASCII and common Chinese characters, which it leaves unchanged.
    normalized = F.when(name.rlike(r"[^\x00-\x7F\u4E00-\u9FFF]"), composed).otherwise(
        name
    )
    return F.regexp_replace(F.lower(normalized), r"(?U)\s+", "")
