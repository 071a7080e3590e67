"""Joins with catalogues and other small dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

def join_catalogue(rows: DataFrame, catalogue: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Attach catalogue attributes to assignment rows by id.

    Inner by default: rows whose id is missing from the catalogue, and
    entries never assigned, are absent; NULL ids never match; an id listed
    twice in the catalogue yields a row per entry. Spark picks the join from the
    sizes it measures.
    """
    return rows.join(catalogue, on, how)
