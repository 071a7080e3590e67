"""Value-level cleaning rules shared by the silver tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default labels used by the customer table.
UNKNOWN_STAFF = "desconhecido"
NOT_SPECIFIED = "not specified"
CHURNED = "churn"
ACTIVE = "ativo"

# Exact placeholder texts that stand for "no value".
PLACEHOLDER_DESCRIPTIONS = ("-", "XXX", "sad", "Teste")
PLACEHOLDER_DOSAGES = ("N/A", "")


def fill_default(c: Column, value) -> Column:
    """NULL becomes ``value``; NaN is left alone (unlike ``fillna``)."""
    return F.coalesce(c, F.lit(value))


def normalize_category(c: Column, default: str = NOT_SPECIFIED) -> Column:
    """Lower-case, untrimmed; NULL becomes ``default``."""
    return F.coalesce(F.lower(c), F.lit(default))


def null_after(c: Column, cutoff: Column) -> Column:
    """A value later than ``cutoff`` becomes NULL; the row stays."""
    return F.when(c <= cutoff, c)


def null_placeholders(c: Column, values: Iterable[str]) -> Column:
    """Exact (case- and space-sensitive) placeholder texts become NULL."""
    return F.when(~c.isin(*values), c)


def presence_status(c: Column, present: str = CHURNED, absent: str = ACTIVE) -> Column:
    return F.when(c.isNotNull(), F.lit(present)).otherwise(F.lit(absent))


def age_years(birth: Column, today: Column) -> Column:
    """Completed calendar years from ``birth`` to ``today``, truncated toward zero.

    Computed on zone-less timestamps so daylight-saving shifts cannot move a
    birthday; who was born on 29 February completes a year on 1 March, or on 29 February in leap years.
    """
    return F.timestamp_diff("YEAR", birth.cast("timestamp_ntz"), today.cast("timestamp_ntz")).cast("int")
