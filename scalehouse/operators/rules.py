"""Row validity rules.

A silver table keeps a row only when every one of its rules holds. The same
rule list names the first rule a dropped row fails, so the quarantine of
rejected rows can never disagree with what silver kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule names in the order checks are reported.
RULE_ORDER = (
    "missing_id",
    "missing_customer",
    "missing_name",
    "missing_created",
    "future_created",
    "age_out_of_range",
    "height_out_of_range",
    "future_start",
    "future_end",
    "future_updated",
    "future_deleted",
)


@dataclass(frozen=True)
class Rule:
    """A named condition a row must satisfy; NULL counts as failing."""

    name: str
    holds: Column

    @property
    def passed(self) -> Column:
        return F.coalesce(self.holds, F.lit(False))


def require_not_null(name: str, c: Column) -> Rule:
    return Rule(name, c.isNotNull())


def require_in_range(name: str, c: Column, low, high) -> Rule:
    """Inclusive range; NULL fails."""
    return Rule(name, c.between(low, high))


def require_not_after(name: str, c: Column, cutoff: Column) -> Rule:
    """The value exists and is not later than the cutoff."""
    return Rule(name, c <= cutoff)


def require_null_or_not_after(name: str, c: Column, cutoff: Column) -> Rule:
    """The value is missing or not later than the cutoff."""
    return Rule(name, c.isNull() | (c <= cutoff))


def _ordered(rules: Iterable[Rule]) -> list[Rule]:
    return sorted(rules, key=lambda r: RULE_ORDER.index(r.name) if r.name in RULE_ORDER else len(RULE_ORDER))


def all_pass(rules: Sequence[Rule]) -> Column:
    result = F.lit(True)
    for rule in rules:
        result = result & rule.passed
    return result


def first_failed(rules: Sequence[Rule]) -> Column:
    """The name of the first failing rule in report order, NULL if all hold."""
    expr = None
    for rule in _ordered(rules):
        expr = (F.when(~rule.passed, F.lit(rule.name)) if expr is None else expr.when(~rule.passed, F.lit(rule.name)))
    return expr if expr is not None else F.lit(None).cast("string")


def keep_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows for which every rule holds.

    A filter already drops rows whose condition is NULL, so the bare
    conditions are used: they stay simple comparisons that Spark can push
    into a Parquet scan (range and date checks skip row groups).
    """
    if not rules:
        return df
    condition = rules[0].holds
    for rule in rules[1:]:
        condition = condition & rule.holds
    return df.filter(condition)


def rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing at least one rule, with the first failed rule in ``rule``."""
    if not rules:
        return df.limit(0).withColumn("rule", F.lit(None).cast("string"))
    return df.filter(~all_pass(rules)).withColumn("rule", first_failed(rules))
