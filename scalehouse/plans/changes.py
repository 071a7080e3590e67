"""What a rebuild changed, and removing customers from a warehouse."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import run_id
from ..sources.tables import read_table, write_table
from .layers import GOLD_TABLES, LAYER_TABLES, Layers

c = F.col

#: Columns that name the customer a row belongs to.
CUSTOMER_KEYS = ("CustomerId", "customerId", "customer_id", "owner_id")


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that ``new`` has more or less often than ``old``, each as often as it was added or removed, with a column ``change``.

    Both sides are counted per distinct row in one grouping, so equal rows meet without a join and repeats can't multiply.
    """
    both = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    counted = both.groupBy(*[f"`{n}`" for n in old.columns]).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(c("_n") > 0, "added").otherwise("removed")
    return counted.select(F.explode(F.array_repeat(change, F.abs("_n").cast("int"))).alias("change"), *[f"`{n}`" for n in old.columns])


def warehouse_changes(old: Layers, new: Layers, path: str) -> DataFrame:
    """Write the rows of each gold table that differ between two states, and count them per table and customer.

    The rows of a table go to its folder below ``path``, replacing those of the last comparison.
    """
    counts = []
    for name in GOLD_TABLES:
        folder = f"{path}/{name}"
        changed_rows(old.table(name), new.table(name)).write.mode("overwrite").parquet(folder)
        counts.append(
            new.spark.read.parquet(folder)
            .groupBy(F.lit(name).alias("table_name"), "customer_id")
            .agg(F.count_if(c("change") == "added").alias("added_rows"), F.count_if(c("change") == "removed").alias("removed_rows"))
        )
    return reduce(DataFrame.unionByName, counts)


def erase_customers(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """Remove every row of the given customers (customer_id) from all tables of the warehouse at ``root``.

    Returns layer, table_name, removed_rows and remaining_rows. Each table is replaced as a whole, so readers see it with or
    without these customers; after a stop, a further run with the same customers finishes the rest. Earlier versions of the
    tables still hold the customers until the storage's retention removes them.
    """
    erased = customers.select(c("customer_id").alias("_erased")).where("_erased is not null").distinct()
    run = run_id()

    def erase(table: tuple[str, str]) -> tuple[str, str, int, int]:
        layer, name = table
        before = read_table(spark, root, layer, name)
        rows = before.count()
        key = next((k for k in before.columns if k in CUSTOMER_KEYS), None)
        if key is None:
            return layer, name, 0, rows
        write_table(before.join(erased, c(key) == c("_erased"), "left_anti"), root, layer, name, run)
        remaining = read_table(spark, root, layer, name).count()
        return layer, name, rows - remaining, remaining

    with ThreadPoolExecutor(max_workers=4) as pool:
        report = list(pool.map(erase, [(layer, name) for layer, names in LAYER_TABLES.items() for name in names]))
    return spark.createDataFrame(report, "layer string, table_name string, removed_rows long, remaining_rows long")
