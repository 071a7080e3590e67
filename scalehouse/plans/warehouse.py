"""The warehouse jobs: full rebuild and single-layer rebuild.

Layers are built in order, each from the stored tables of the layer below,
so silver reads typed columnar bronze (filters and column pruning reach the
Parquet scan, and the JSON documents are parsed once, by bronze) and gold
reads silver. Every table is published atomically (see ``sources.tables``);
a run stopped part-way leaves each table at its old or new version, never a
mix, and a rerun completes the rest.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import Clock, job_clock, run_id, warehouse_root
from ..sources.tables import name_table, path_exists, raw_path, table_exists, write_table
from .layers import LANDING_TABLES, LAYER_TABLES, Layers

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)

# Tables of the layer below that each layer reads.
INPUTS = {
    "silver": [("bronze", name) for name in LAYER_TABLES["bronze"]],
    "gold": [("silver", name) for name in LAYER_TABLES["silver"]],
}


def default_warehouse(spark: SparkSession, raw_root: str) -> str:
    """A warehouse folder for one landing folder, under the session's warehouse root."""
    # an address such as s3://... is already absolute
    address = raw_root.rstrip("/") if "://" in raw_root else os.path.abspath(raw_root)
    tag = hashlib.sha1(address.encode()).hexdigest()[:10]
    return f"{warehouse_root(spark)}/{os.path.basename(raw_root.rstrip('/'))}-{tag}"


def _layers_for(spark: SparkSession, layer: str, clock: Clock, raw_root: str, root: str) -> Layers:
    if layer == "bronze":
        return Layers(spark, clock, raw_root=raw_root)
    return Layers(spark, clock, raw_root=raw_root, stored_root=root, read_stored_from=layer)


def _publish_layer(spark: SparkSession, layer: str, clock: Clock, raw_root: str, root: str, run: str, named: bool = True) -> list[tuple]:
    """Write every table of one layer; returns (layer, table, rows) in table order.

    Tables of a layer do not depend on each other, so their jobs are
    submitted together from driver threads and share the cluster; the
    layer finishes when all of them are committed.
    """
    layers = _layers_for(spark, layer, clock, raw_root, root)
    frames = {name: layers.table(name) for name in LAYER_TABLES[layer]}

    def publish(name: str) -> tuple:
        folder = write_table(frames[name], root, layer, name, run)
        if named:
            name_table(spark, layer, name, folder)
        return (layer, name, spark.read.parquet(folder).count())

    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        return list(pool.map(publish, frames))


def check_inputs(spark: SparkSession, layer: str, raw_root: str, root: str) -> None:
    """Fail before writing anything when an input of ``layer`` is missing."""
    if layer == "bronze":
        missing = [n for n in LANDING_TABLES if not path_exists(spark, raw_path(raw_root, n))]
    else:
        missing = [f"{lay}.{n}" for lay, n in INPUTS[layer] if not table_exists(spark, root, lay, n)]
    if missing:
        raise FileNotFoundError(f"cannot rebuild {layer}: missing input tables {missing}")


def warehouse_full_rebuild(spark: SparkSession, raw_root: str, root: str, as_of=None, named: bool = True, layers=("bronze", "silver", "gold")) -> DataFrame:
    """Rebuild bronze, silver and gold, or the first of these ``layers``, from the landing tables under one clock.

    Returns one row per written table: layer, table name and row count. Unless ``named`` is false, SQL users then read these tables
    by name.
    """
    clock = job_clock(spark, as_of)
    run = run_id()
    check_inputs(spark, "bronze", raw_root, root)
    written = []
    for layer in layers:
        written += _publish_layer(spark, layer, clock, raw_root, root, run, named)
    return spark.createDataFrame(written, REPORT_SCHEMA)


def rebuild_layer(spark: SparkSession, raw_root: str, root: str, layer: str, as_of=None) -> DataFrame:
    """Rebuild one layer from the stored tables of the layer below (bronze from landing).

    Other layers are untouched. Returns table name and row count per table.
    """
    if layer not in LAYER_TABLES:
        raise ValueError(f"unknown layer {layer!r}")
    clock = job_clock(spark, as_of)
    check_inputs(spark, layer, raw_root, root)
    written = _publish_layer(spark, layer, clock, raw_root, root, run_id())
    return spark.createDataFrame(written, REPORT_SCHEMA).select("table_name", "row_count")


def describe_columns(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """One row per column of a named table: position, type, rows of the table and rows where the column is NULL."""
    table = spark.table(f"{layer}.{name}")
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *(F.count(f"`{column}`").alias(f"_{i}") for i, column in enumerate(table.columns)))
    columns = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("data_type"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(f"_{i}")).alias("null_rows"),
        )
        for i, (column, kind) in enumerate(table.dtypes)
    ]
    return counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(F.array(*columns)))


def warehouse_data_dictionary(spark: SparkSession, raw_root: str, root: str, as_of=None) -> DataFrame:
    """Rebuild the warehouse and describe every column of its tables, read by the names that SQL users see."""
    warehouse_full_rebuild(spark, raw_root, root, as_of)
    described = [describe_columns(spark, layer, name) for layer, names in LAYER_TABLES.items() for name in names]
    return reduce(DataFrame.unionByName, described)
