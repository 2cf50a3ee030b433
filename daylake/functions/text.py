"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits(c: Column) -> Column:
    """Only the digits of a value; null when it has none."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def trim_lower(c: Column) -> Column:
    return F.lower(F.trim(c))


def empty_as_null(c: Column) -> Column:
    return F.when(c != "", c)


def is_all_zero_id(c: Column) -> Column:
    """True when every digit of an identifier is zero (zeroed advertising ids)."""
    return F.regexp_replace(c, r"[^0-9]", "").rlike(r"^0+$")


def decimal_text(c: Column) -> Column:
    """Digits with at most one '.' or ',' decimal mark, as a double; null otherwise."""
    t = F.trim(c)
    ok = t.rlike(r"^(\d+[.,]?\d*|[.,]\d+)$")
    return F.when(ok, F.regexp_replace(t, ",", ".").try_cast("double"))


def flag_text(c: Column) -> Column:
    """true/1 as true and false/0 as false, trimmed and case-folded; null otherwise."""
    t = trim_lower(c)
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


# ICU ships with Spark for collations; its composing normaliser gives Unicode NFC.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfc(c: Column) -> Column:
    """Unicode NFC form of a string, computed in the JVM; null stays null."""
    return F.when(c.isNotNull(), F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), c, F.lit(False)))
