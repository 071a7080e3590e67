"""Incremental maintenance: merging new batches instead of rebuilding.

All merges are keyed and idempotent: the surviving row for a key is chosen
by a total order, so merging a batch twice, or batches in any order, gives
the same table as one full rebuild. Merged tables are partitioned by a hash
bucket of the key; a batch reads and replaces only the buckets holding its
keys (see ``sources.tables.upsert_by_key``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..config import Clock, checkpoint_root
from ..functions.calendar import week_start
from ..operators.rules import all_pass
from ..operators.sequence import dedupe_latest
from ..sources.schemas import WEIGHIN_COLUMNS, WEIGHIN_SUMMARY_COLUMNS
from ..sources.tables import (
    BATCH,
    BUCKET,
    DEFAULT_BUCKETS,
    key_bucket,
    path_exists,
    period_bucket,
    read_keyed,
    read_touched_buckets,
    replace_buckets,
    store_batch,
    table_path,
    upsert_by_key,
    write_buckets,
)
from . import bronze as B
from . import gold as G
from . import silver as S

c = F.col


# --- customers -------------------------------------------------------------


def merge_customer_batch(spark: SparkSession, path: str, batch_raw: DataFrame, clock: Clock, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one batch of landing customer versions into the silver customer table at ``path``.

    The table is partitioned by a hash bucket of ``customer_id``; only the
    buckets holding a customer of the batch are read, their winners are
    chosen again among the stored row and the new versions (the same total
    order as the full build), and those buckets are replaced.
    """
    incoming = S.typed_customer(B.snapshot(batch_raw, "customer_raw"), clock).filter(c("customer_id").isNotNull())
    staged = incoming.select(*S.CUSTOMER_COLUMNS).withColumn(BUCKET, key_bucket(["customer_id"], buckets))
    touched = [r[BUCKET] for r in staged.select(BUCKET).distinct().collect()]
    current = read_touched_buckets(spark, path, staged.schema, touched)
    if current is not None:
        checkpoint_root(spark)
        staged = staged.unionByName(current)
    winners = dedupe_latest(staged, ["customer_id"], S.customer_version_order())
    if current is not None:
        winners = winners.checkpoint(eager=True)
    replace_buckets(winners, path)


def customer_upsert_merge(
    spark: SparkSession, batches: Iterable[DataFrame], root: str, clock: Clock, table: str = "silver_customer_merged"
) -> DataFrame:
    """Merge landing batches one by one into a stored customer table; returns its final state."""
    path = table_path(root, "silver", table)
    for batch in batches:
        merge_customer_batch(spark, path, batch, clock)
    return read_keyed(spark, path).select(*S.CUSTOMER_COLUMNS)


# --- weigh-ins -------------------------------------------------------------

def emission_order() -> list:
    """Latest emission first; the record id breaks ties."""
    return [c("emitted_at").desc(), c("_airbyte_ab_id").desc()]


def latest_versions(shredded_with_sync: DataFrame) -> DataFrame:
    """The latest emission of each weigh-in id (greatest emission time, then record id)."""
    rows = shredded_with_sync.filter(c("id").isNotNull()).withColumnRenamed("_airbyte_emitted_at", "emitted_at")
    return dedupe_latest(rows, ["id"], emission_order())


def merge_weighin_batch(spark: SparkSession, path: str, batch_raw: DataFrame, clock: Clock | None = None, buckets: int = 1) -> None:
    """Upsert one batch into the weigh-in version table: the latest version of every id seen.

    The table is partitioned by the 12 days in which an id was created, each cut into ``buckets``, and only buckets
    holding an id of the batch are read and rewritten: new weigh-ins leave the history as it is. With a ``clock``, invalid latest
    versions stay in the table with ``is_valid`` false, so an older version
    arriving later cannot resurrect the document. Stored and new versions meet in one shuffle by bucket, from which the buckets are written.
    The batch's latest versions wait on the executors' disks, as their buckets must be known before stored versions are read; so
    its documents are parsed once.
    """
    latest = latest_versions(B.shred_weighins(batch_raw, with_sync=True)).select(*WEIGHIN_COLUMNS, "emitted_at", "_airbyte_ab_id")
    latest = latest.withColumn(BUCKET, period_bucket("id", buckets)).persist(StorageLevel.DISK_ONLY)
    try:
        touched = [r[BUCKET] for r in latest.select(BUCKET).distinct().collect()]
        current = read_touched_buckets(spark, path, latest.schema, touched)
        staged = latest if current is None else latest.unionByName(current)
        winners = dedupe_latest(staged.repartition(BUCKET), [BUCKET, "id"], emission_order())
        if clock is not None:
            winners = winners.withColumn("is_valid", all_pass(S.weighins_rules(winners, clock)))
        write_buckets(winners, path)
    finally:
        latest.unpersist()


def weighin_incremental_merge(
    spark: SparkSession, batches: Iterable[DataFrame], root: str, clock: Clock, table: str = "silver_weighins_merged"
) -> DataFrame:
    """Merge synced weigh-in batches into a table keyed by document id; returns the valid rows."""
    path = table_path(root, "silver", table)
    for batch in batches:
        merge_weighin_batch(spark, path, batch, clock)
    state = read_keyed(spark, path)
    return state.filter(c("is_valid")).select(*WEIGHIN_SUMMARY_COLUMNS, "emitted_at")


# --- fact restatement ------------------------------------------------------


def fact_incremental_restatement(
    spark: SparkSession, batches: Iterable[DataFrame], root: str, clock: Clock, table: str = "gold_fact_weighins_restated"
) -> DataFrame:
    """Keep the weigh-in fact current by recomputing only the owners each batch touches.

    Silver readings are stored batch by batch in owner-bucket partitions. A batch is known by a digest of its rows, so repeating
    one after a stop replaces its readings instead of doubling them;
    after each batch the fact rows of every owner in it are recomputed from
    that owner's readings so far (reading only the touched buckets) and
    replace the owner's previous rows. A customer's fact depends only on
    their own readings, so the result equals a full rebuild.
    """
    readings_path = table_path(root, "silver", f"{table}_readings")
    fact_path = table_path(root, "gold", table)
    checkpoint_root(spark)
    for batch in batches:
        counted = _rows_by_owner(batch)
        readings = S.silver_weighins(B.shred_weighins(batch, columns=B.READING_COLUMNS), clock).withColumnRenamed("owner_id", "customer_id")
        store_batch(readings, readings_path, ["customer_id"], _batch_name(counted))
        owners = counted.filter(c("customer_id").isNotNull()).select("customer_id")
        touched = [r[BUCKET] for r in owners.select(key_bucket(["customer_id"], DEFAULT_BUCKETS).alias(BUCKET)).distinct().collect()]
        readings = (
            read_keyed_buckets(spark, readings_path, touched)
            .join(owners, "customer_id", "left_semi")
            .withColumnRenamed("customer_id", "owner_id")
            # The fact joins kept readings with each day's last one. Spark would drop missing days on one side of that join only,
            # and so screen all readings once for each side.
            .filter(F.to_date("created_at").isNotNull())
        )
        recomputed = G.fact_with_ids(readings)
        upsert_by_key(spark, recomputed, fact_path, ["customer_id"], replaced=owners)
    return read_keyed(spark, fact_path).select(*G.FACT_COLUMNS)


def _rows_by_owner(batch: DataFrame) -> DataFrame:
    """Each owner in a batch, also a missing one, with the number and the digest of their rows."""
    hashed = batch.withColumn("_hash", F.xxhash64(*[c(f"`{n}`") for n in batch.columns]).cast("decimal(38,0)"))
    owned = B.shred_weighins(hashed, columns=["owner_id"], keep=["_hash"])
    # the steps that use it would otherwise parse the batch again each time
    return owned.groupBy(c("owner_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("rows"), F.sum("_hash").alias("digest")).checkpoint()


def _batch_name(counted: DataFrame) -> str:
    """A name that follows from a batch's rows, in whatever order they come."""
    rows, total = counted.agg(F.sum("rows"), F.sum("digest")).first()
    return f"{rows or 0}-rows-{hashlib.sha1(str(total).encode()).hexdigest()[:16]}"


def read_keyed_buckets(spark: SparkSession, path: str, touched: list[int]) -> DataFrame:
    """Rows of a bucket-partitioned table in the given buckets, without the bucket column."""
    return spark.read.parquet(path).filter(c(BUCKET).isin(touched)).drop(BUCKET, BATCH)


# --- weekly export ---------------------------------------------------------


def _week_digests(df: DataFrame) -> DataFrame:
    """An order-independent fingerprint of each week's rows."""
    row_hash = F.xxhash64(*[c(n) for n in df.columns if n != "week_start_date"])
    return df.groupBy("week_start_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("_digest")
    )


def fact_weighins_weekly_export(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact as one folder per Monday week, replacing only weeks that changed.

    Changed weeks are rewritten with dynamic partition overwrite; weeks that
    became empty are cleared with a static-partition overwrite of no rows,
    so reading every folder gives exactly the current fact.
    """
    rows = fact.withColumn("week_start_date", week_start(c("weighin_date"))).select(
        "week_start_date", *G.FACT_COLUMNS
    )
    table = "weekly_export_" + hashlib.sha1(path.encode()).hexdigest()[:12]
    if path_exists(spark, path):
        old = _week_digests(spark.read.schema(rows.schema).parquet(path).select(*rows.columns))
        new = _week_digests(rows)
        changed = new.join(old, ["week_start_date", "_rows", "_digest"], "left_anti").select("week_start_date")
        emptied = [r.week_start_date for r in old.join(new, "week_start_date", "left_anti").select("week_start_date").collect()]
    else:
        changed = rows.select("week_start_date").distinct()
        emptied = []
    (
        rows.join(changed, "week_start_date", "left_semi")
        .select(*G.FACT_COLUMNS, "week_start_date")
        .write.partitionBy("week_start_date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )
    if emptied:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "week_start_date")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}, week_start_date date) USING parquet "
            f"PARTITIONED BY (week_start_date) LOCATION '{path}'"
        )
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in rows.schema.fields if f.name != "week_start_date")
        for week in emptied:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (week_start_date = DATE'{week.isoformat()}') SELECT {nothing} WHERE false")
    return spark.read.schema(rows.schema).parquet(path).select("week_start_date", *G.FACT_COLUMNS)

