"""Reading landing tables and publishing warehouse tables.

Landing tables are Parquet files named ``<root>/<table>.parquet`` and are read
with the declared schemas of ``schemas.RAW_SCHEMAS``.

Warehouse tables live at ``<root>/<layer>/<table>``. Each write goes to a new
snapshot folder ``<table>/_snapshots/<run id>``; Spark's job commit writes
the ``_SUCCESS`` marker only after every file is in place, and readers always
open the newest snapshot that has it. A table is therefore replaced
atomically: readers see the old version until the new one is complete, a
job stopped part-way leaves an uncommitted snapshot that nobody reads, and a
rerun simply commits a newer one. Older snapshots are kept for time travel
and rollback; pruning them is a storage-retention decision left to operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import run_id
from .schemas import RAW_SCHEMAS

LAYERS = ("bronze", "silver", "gold")
SNAPSHOTS = "_snapshots"
COMMITTED = "_SUCCESS"


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a landing table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def committed_snapshot(spark: SparkSession, path: str) -> str | None:
    """The newest committed snapshot folder of a table, or None."""
    fs, hpath = _hadoop_fs(spark, f"{path}/{SNAPSHOTS}")
    if not fs.exists(hpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()), reverse=True)
    for name in names:
        folder = f"{path}/{SNAPSHOTS}/{name}"
        marker_fs, marker = _hadoop_fs(spark, f"{folder}/{COMMITTED}")
        if marker_fs.exists(marker):
            return folder
    return None


def table_exists(spark: SparkSession, root: str, layer: str, name: str) -> bool:
    return committed_snapshot(spark, table_path(root, layer, name)) is not None


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Scan the current version of a warehouse table."""
    path = table_path(root, layer, name)
    snapshot = committed_snapshot(spark, path)
    if snapshot is None:
        raise FileNotFoundError(f"table {layer}.{name} has no committed version under {path}")
    return spark.read.parquet(snapshot)


def write_table(df: DataFrame, root: str, layer: str, name: str, run: str | None = None) -> str:
    """Replace a warehouse table with ``df``; returns the committed snapshot folder."""
    folder = f"{table_path(root, layer, name)}/{SNAPSHOTS}/{run or run_id()}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def name_table(spark: SparkSession, layer: str, name: str, folder: str) -> None:
    """Let SQL read the version in ``folder`` as ``<layer>.<name>``.

    A name that exists already moves to the new version in one step; no data is dropped.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    address = folder.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(f"{layer}.{name}"):
        spark.sql(f"ALTER TABLE {layer}.{name} SET LOCATION '{address}'")
        spark.catalog.refreshTable(f"{layer}.{name}")
    else:
        spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{address}'")


# --- keyed tables ----------------------------------------------------------

BUCKET = "_bucket"
# Hash buckets of a keyed table; a batch rewrites only the buckets it touches.
# Size it so one bucket of a large table still fits one task (about 1 GB).
DEFAULT_BUCKETS = 64


def key_bucket(keys: list[str], buckets: int):
    """The storage bucket of a key: a stable hash of the key columns."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def period_bucket(key: str, buckets: int = 1):
    """The storage bucket of an object id: the 12 days in which it was created, cut into ``buckets`` by a hash.

    Object ids begin with their creation time. New rows and late changes to them thus fall into the latest few buckets, however
    long the table's history is. Other ids share the first period.
    """
    created = F.conv(F.substring(key, 1, 3), 16, 10).cast("int")
    period = F.when(F.col(key).rlike(r"^[0-9a-f]{24}\z"), created).otherwise(0)
    return (period * buckets + F.pmod(F.xxhash64(key), F.lit(buckets))).cast("int")


def read_touched_buckets(spark: SparkSession, path: str, schema, touched: list[int]) -> DataFrame | None:
    """Rows of a keyed table in the given buckets (partition-pruned), or None if it does not exist."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).filter(F.col(BUCKET).isin(touched))


def replace_buckets(rows: DataFrame, path: str) -> None:
    """Replace the buckets present in ``rows`` (which carries ``_bucket``); other buckets stay.

    Rows are shuffled by bucket first so each bucket is written by one task as one
    file, instead of every task writing a small file into every bucket.
    """
    write_buckets(rows.repartition(BUCKET), path)


def write_buckets(rows: DataFrame, path: str) -> None:
    """Replace the buckets present in ``rows``, which are dealt by bucket already.

    ``rows`` may read from ``path``: Spark writes all new files beside the table and removes the old ones when it commits them.
    """
    rows.write.partitionBy(BUCKET).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def upsert_by_key(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: list[str],
    buckets: int = DEFAULT_BUCKETS,
    replaced: DataFrame | None = None,
    bucket: Column | None = None,
) -> None:
    """Replace all rows of the given keys in a bucket-partitioned Parquet table.

    Every existing row whose key is in ``replaced`` (default: the keys of
    ``updates``) is dropped and ``updates`` is inserted; a key may have many
    rows. Only the buckets holding such a key are read and rewritten, so a
    small batch costs in proportion to the buckets it touches, not to the
    table. Replaying the same updates rewrites the same rows. ``bucket`` replaces the hash of the keys.
    """
    bucket = key_bucket(keys, buckets) if bucket is None else bucket
    staged = updates.withColumn(BUCKET, bucket)
    replaced_keys = (replaced if replaced is not None else updates).select(*keys).distinct()
    replaced_keys = replaced_keys.withColumn(BUCKET, bucket)
    touched = [r[BUCKET] for r in replaced_keys.select(BUCKET).distinct().collect()]
    schema = T.StructType([*updates.schema.fields, T.StructField(BUCKET, T.IntegerType(), True)])
    current = read_touched_buckets(spark, path, schema, touched)
    if current is not None:
        kept = current.join(replaced_keys.drop(BUCKET), keys, "left_anti")
        staged = kept.unionByName(staged)
    if touched:
        replace_buckets(staged, path)


BATCH = "_batch"


def store_batch(rows: DataFrame, path: str, keys: list[str], batch: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Add a batch of rows to a table partitioned by batch and bucket, one file per bucket; storing it again replaces it."""
    staged = rows.withColumn(BATCH, F.lit(batch)).withColumn(BUCKET, key_bucket(keys, buckets))
    staged.repartition(BUCKET).write.partitionBy(BATCH, BUCKET).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """A bucket-partitioned keyed table without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET, BATCH)
