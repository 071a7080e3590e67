"""Streaming weigh-in jobs over a landing folder of synced documents.

All read the landing folder as a Parquet file stream with the
declared schema and keep their progress in a checkpoint folder, so a job
stopped at any point (even mid-batch) resumes where it left off without
losing or duplicating rows:

* ``start_ingest`` appends validated silver readings through Spark's file
  sink, whose commit log makes each micro-batch's files visible exactly once;
* ``start_dedup_latest`` keeps the latest emission of every weigh-in id in a stored table, into which each micro-batch is
  merged, so a late re-emission still replaces an earlier one;
* ``start_weekly_stats`` keeps per customer-week counts and mean weight in
  state; a late reading updates its own week whenever it arrives;
* ``start_lapse_watch`` appends the times at which customers weighed in, from which ``weighin_lapses`` reports
  who has fallen silent;
* ``start_loss_watch`` appends readings, from which ``rapid_losses`` reports who is losing weight too fast.

By default a job takes what has landed and ends; with ``every`` (such as "1 minute") it keeps running and
looks for new documents at that interval.

The keyed jobs upsert each micro-batch's keys into a table partitioned by a bucket of the key (id, or customer and
week), rewriting only the buckets the micro-batch touches; replaying a
micro-batch after a restart rewrites the same keys with the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..config import Clock, checkpoint_root
from ..functions.calendar import MICROS_PER_DAY, ntz_micros, week_start
from ..operators.rolling import trailing_max
from ..operators.sequence import bucketed_row_number
from ..plans import bronze as B
from ..plans import gold as G
from ..plans import silver as S
from ..plans.incremental import merge_weighin_batch
from ..sources.schemas import RAW_WEIGHINS, WEIGHIN_SUMMARY_COLUMNS
from ..sources.tables import read_keyed, table_path, upsert_by_key

c = F.col


def read_landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_WEIGHINS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(writer: DataStreamWriter, checkpoint: str, every: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str, clock: Clock, files_per_batch: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Shred and validate new documents, appending all 107 silver columns to ``output``."""
    silver = S.silver_weighins(B.bronze_weighins(read_landing_stream(spark, landing, files_per_batch)), clock)
    return _start(silver.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, every)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of an ingest output, as the 20 summary columns."""
    return spark.read.parquet(output).select(*WEIGHIN_SUMMARY_COLUMNS)


def start_dedup_latest(
    spark: SparkSession, landing: str, root: str, checkpoint: str, table: str = "weighins_latest", files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest synced version of every weigh-in document id."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_weighin_batch(batch.sparkSession, table_path(root, "silver", table), batch)

    return _start(read_landing_stream(spark, landing, files_per_batch).writeStream.foreachBatch(merge), checkpoint, every)


def read_latest(spark: SparkSession, root: str, table: str = "weighins_latest") -> DataFrame:
    return read_keyed(spark, table_path(root, "silver", table)).select(*WEIGHIN_SUMMARY_COLUMNS, "emitted_at")


def start_weekly_stats(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    clock: Clock,
    table: str = "weekly_stats_live",
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per customer-week reading counts and mean weight of silver readings."""
    silver = S.silver_weighins(B.bronze_weighins(read_landing_stream(spark, landing, files_per_batch)), clock)
    weekly = (
        silver.filter(c("owner_id").isNotNull() & c("created_at").isNotNull())
        .groupBy(c("owner_id").alias("customer_id"), week_start(c("created_at")).alias("week_start_date"))
        .agg(F.count(F.lit(1)).alias("num_weighins"), F.avg("weight_kg").alias("weekly_avg_weight"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the upsert reads it several times
        upsert_by_key(batch.sparkSession, batch, table_path(root, "silver", table), ["customer_id", "week_start_date"])
        batch.unpersist()

    return _start(weekly.writeStream.outputMode("update").foreachBatch(merge), checkpoint, every)


def read_weekly_stats(spark: SparkSession, root: str, table: str = "weekly_stats_live") -> DataFrame:
    return read_keyed(spark, table_path(root, "silver", table)).select(
        "customer_id", "week_start_date", "num_weighins", "weekly_avg_weight"
    )


def start_lapse_watch(
    spark: SparkSession, landing: str, output: str, checkpoint: str, clock: Clock, files_per_batch: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Append customer and time of every valid weigh-in to ``output``."""
    silver = S.silver_weighins(B.shred_weighins(read_landing_stream(spark, landing, files_per_batch), columns=B.READING_COLUMNS), clock)
    times = silver.where(c("owner_id").isNotNull()).select(c("owner_id").alias("customer_id"), "created_at")
    return _start(times.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, every)


def weighin_lapses(spark: SparkSession, output: str, clock: Clock, days: int = 14) -> DataFrame:
    """Spells of more than ``days`` days without a weigh-in, up to the clock's time.

    A spell that is still open has no ``next_weighin``. As spells follow from all times that the watch has stored, a late
    weigh-in corrects them whenever it arrives. Each customer's days are reduced to their first and last
    weigh-in first, so ``days`` must be at least 1.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    times = spark.read.schema("customer_id string, created_at timestamp_ntz").parquet(output).where(c("created_at") <= clock.now)
    daily = times.groupBy("customer_id", F.to_date("created_at").alias("day")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last_weighin")
    )
    following = F.lead("first").over(Window.partitionBy("customer_id").orderBy("day"))
    spells = daily.withColumn("next_weighin", following)
    length = ntz_micros(F.coalesce("next_weighin", clock.now)) - ntz_micros(c("last_weighin"))
    return spells.where(length > days * MICROS_PER_DAY).select("customer_id", "last_weighin", "next_weighin", (length / MICROS_PER_DAY).alias("silent_days"))


def start_loss_watch(
    spark: SparkSession, landing: str, output: str, checkpoint: str, clock: Clock, files_per_batch: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Append every valid weigh-in that has an owner to ``output``, for ``rapid_losses``."""
    silver = S.silver_weighins(B.shred_weighins(read_landing_stream(spark, landing, files_per_batch), columns=B.READING_COLUMNS), clock)
    return _start(G.owned_readings(silver).writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, every)


def rapid_losses(spark: SparkSession, output: str, percent: float = 5.0, days: int = 28) -> DataFrame:
    """Times in which customers were losing weight dangerously fast: customer_id, first_alert, last_alert, greatest_loss_percent.

    A reading is alarming if it lies at least ``percent`` below the customer's greatest one of the last ``days`` days; unbroken
    alarming readings make one alert. Outlying readings, such as those of another person, are left out first. Alerts follow from all
    readings that the watch has stored, so one still open is reported, and a late weigh-in corrects it whenever it arrives.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    schema = "owner_id string, created_at timestamp_ntz, id string, weight_kg double, skeletal_muscle_kg double, body_fat_percent double"
    checkpoint_root(spark)
    fact = G.fact_from_owned(spark.read.schema(schema).parquet(output))
    readings = fact.where("weight_kg > 0").groupBy("customer_id", "weighin_date").agg(F.avg("weight_kg").alias("weight_kg"))
    # the steps after each checkpoint read its rows several times, and would screen all readings again each time
    readings = readings.checkpoint()
    loss = 100 * (c("peak") - c("weight_kg")) / c("peak")
    losses = trailing_max(readings, "customer_id", "weighin_date", "weight_kg", days, "peak").select("customer_id", "weighin_date", loss.alias("loss"))
    losses = losses.checkpoint()
    order, day = [c("weighin_date")], F.to_date("weighin_date")
    numbered = bucketed_row_number(losses, ["customer_id"], order, day, "place")
    alarming = bucketed_row_number(numbered.where(c("loss") >= percent - 1e-9), ["customer_id"], order, day, "alarm")
    # within an unbroken run both numbers rise together
    runs = alarming.groupBy("customer_id", (c("place") - c("alarm")).alias("run"))
    found = runs.agg(F.min("weighin_date").alias("first_alert"), F.max("weighin_date").alias("last_alert"), F.max("loss").alias("greatest_loss_percent"))
    return found.drop("run")
