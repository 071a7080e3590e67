"""DataFrame-level operators: the reusable steps the table builders compose.

Each takes and returns a DataFrame and is built from the column functions
in ``scalehouse.functions`` and the operators beside this module, so the
builders and these operators share one definition of every rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar, casts, cleaning
from . import outliers, sequence
from .rules import keep_valid, require_in_range, require_not_after, require_null_or_not_after
from .rules import require_not_null as not_null_rule

c = F.col


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{source: target}`` in output order."""
    return df.select(*[c(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strict casts (bad input fails the job); flags accept true/false/t/f text."""
    def strict(name: str, kind: str) -> Column:
        return casts.flag_text(c(name)) if kind == "boolean" else c(name).cast(kind)

    return df.withColumns({name: strict(name, kind) for name, kind in types.items()})


def cast_blank_as_null(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """``''`` becomes NULL, then a strict cast, per column."""
    return df.withColumns({name: casts.cast_blank_as_null(c(name), kind) for name, kind in types.items()})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NULL becomes the column's constant (NaN is left alone)."""
    return df.withColumns({name: cleaning.fill_default(c(name), value) for name, value in defaults.items()})


def normalize_category(df: DataFrame, cols: Sequence[str], default: str = cleaning.NOT_SPECIFIED) -> DataFrame:
    return df.withColumns({name: cleaning.normalize_category(c(name), default) for name in cols})


def null_future(df: DataFrame, cols: Sequence[str], cutoff: Column) -> DataFrame:
    """Values after ``cutoff`` become NULL; rows stay."""
    return df.withColumns({name: cleaning.null_after(c(name), cutoff) for name in cols})


def null_sentinels(df: DataFrame, cols: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Exact placeholder texts become NULL."""
    return df.withColumns({name: cleaning.null_placeholders(c(name), values) for name in cols})


def presence_status(df: DataFrame, col: str, out: str, present: str = cleaning.CHURNED, absent: str = cleaning.ACTIVE) -> DataFrame:
    return df.withColumn(out, cleaning.presence_status(c(col), present, absent))


def age_years(df: DataFrame, birth: str, today: Column, out: str = "age") -> DataFrame:
    return df.withColumn(out, cleaning.age_years(c(birth), today))


def week_start(df: DataFrame, ts: str, out: str = "week_start_date") -> DataFrame:
    return df.withColumn(out, calendar.week_start(c(ts)))


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return keep_valid(df, [not_null_rule(f"missing_{n}", c(n)) for n in cols])


def filter_range(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Inclusive ranges per column; NULL is dropped."""
    return keep_valid(df, [require_in_range(f"{n}_out_of_range", c(n), lo, hi) for n, (lo, hi) in bounds.items()])


def filter_not_future(df: DataFrame, cols: Sequence[str], cutoff: Column) -> DataFrame:
    """Keep values up to the cutoff; NULL is dropped."""
    return keep_valid(df, [require_not_after(f"future_{n}", c(n), cutoff) for n in cols])


def filter_null_or_not_future(df: DataFrame, cols: Sequence[str], cutoff: Column) -> DataFrame:
    """Keep values up to the cutoff; NULL is kept."""
    return keep_valid(df, [require_null_or_not_after(f"future_{n}", c(n), cutoff) for n in cols])


def weekly_counts(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows per key and Monday week, NULL values included."""
    return df.groupBy(c(key), calendar.week_start(c(ts)).alias("week_start_date")).agg(
        F.count(F.lit(1)).alias("num_weighins")
    )


def filter_weekly_outliers(
    df: DataFrame, key: str, ts: str, value: str, k: float = outliers.WEEKLY_DEVIATIONS, tolerance: float = outliers.TOLERANCE
) -> DataFrame:
    """Keep values within ``k`` sample deviations (plus ``tolerance``) of their key-week mean."""
    return outliers.weekly_filter(df, key, ts, value, k, tolerance)


def attach_quartiles(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows with their key's exact quartiles and IQR fences joined back."""
    return df.join(outliers.iqr_bounds(outliers.quartiles(df, key, value)).drop("readings"), key)


def filter_iqr_outliers(df: DataFrame, key: str, value: str, k: float = outliers.IQR_MULTIPLIER) -> DataFrame:
    return outliers.iqr_filter(df, key, value, k)


def sequence_number(df: DataFrame, key: str, order: Sequence[str], out: str = "weighin_number") -> DataFrame:
    """Number each key's rows from 1 in ``order`` (first column a timestamp)."""
    return sequence.bucketed_row_number(df, [key], [c(o) for o in order], F.to_date(c(order[0])), out, null_keys=True)


def lag_delta(df: DataFrame, key: str, order: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """``cols`` maps a value column to an output column: value minus the previous
    row's value for the same key, NULL becoming 0. Expects ``prev_<value>``
    columns from ``with_previous``."""
    return df.withColumns({out: F.coalesce(c(v) - c(f"prev_{v}"), F.lit(0.0)) for v, out in cols.items()})


def lag_pct_change(df: DataFrame, key: str, order: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """100 x (value - previous) / previous; NULL if either is NULL or previous is 0.
    Expects ``prev_<value>`` columns from ``with_previous``."""
    return df.withColumns(
        {out: F.lit(100.0) * (c(v) - c(f"prev_{v}")) / F.nullif(c(f"prev_{v}"), F.lit(0.0)) for v, out in cols.items()}
    )


def with_previous(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``prev_<value>``: the previous row's values for the same key under ``order``."""
    return sequence.bucketed_lag(df, [key], order, F.to_date(c(order[0])), values)
