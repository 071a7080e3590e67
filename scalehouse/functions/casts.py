"""Casting landing text to typed values.

Blank text means "no value": ``''`` becomes NULL before a date, timestamp,
number or flag cast, with no trimming first. Anything else that does not
cast fails the job (ANSI casts), so bad data is never silently nulled.
Timestamps are zone-less; a trailing ``Z`` or offset is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRUE_TEXT = ("true", "t")
FALSE_TEXT = ("false", "f")
# Forms that text must have before it is cast; Spark alone would also take "2024" as a date or "170d" as a number.
FORMS = {
    "date": r"^\d{4}-\d{2}-\d{2}\z",
    "timestamp_ntz": r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z",
    "double": r"^[+-]?(\d+(\.\d*)?|\.\d+)\z",
}


def blank_as_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def cast_blank_as_null(c: Column, kind: str) -> Column:
    """``''`` becomes NULL, then a strict cast to ``kind``."""
    if kind == "boolean":
        return flag_text(blank_as_null(c))
    text = blank_as_null(c)
    if kind in FORMS:
        text = F.when(~text.rlike(FORMS[kind]), F.raise_error(F.concat(F.lit(f"invalid {kind} text: "), c))).otherwise(text)
    return text.cast(kind)


def flag_text(c: Column) -> Column:
    """Strict boolean from text: true/false/t/f in any case; other text fails."""
    lowered = F.lower(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(lowered.isin(*TRUE_TEXT), F.lit(True))
        .when(lowered.isin(*FALSE_TEXT), F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit("invalid boolean text: "), c)).cast("boolean"))
    )


def castable(c: Column, kind: str) -> Column:
    """Whether non-blank text ``c`` passes the cast used by ``cast_blank_as_null``."""
    if kind == "boolean":
        return F.lower(c).isin(*TRUE_TEXT, *FALSE_TEXT)
    return c.try_cast(kind).isNotNull() & c.rlike(FORMS.get(kind, ""))
