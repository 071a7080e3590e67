"""Effect of medicines on weight: customers who start one against similar customers who never took it."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col

#: Days for which a reading tells a customer's weight, and after which a change is measured.
RECENT, LATER = 28, 84
#: Kilograms within which most starts find their control.
NEAR = 1.0
#: Rows of either side that one search takes at most, on average.
GROUP_ROWS = 100_000


def _days(count: str | int):
    return F.make_dt_interval(F.lit(count) if isinstance(count, int) else c(count))


def weight_changes(fact: DataFrame, days: DataFrame) -> DataFrame:
    """What every customer weighed on the given days (column ``day``), and how much more twelve weeks later.

    One row per customer, day and stretch of that day (``begin`` included, ``end`` not) in which neither weight changes; none while
    either is unknown. A weight is the last reading of the past 28 days, the least of those taken at the same time.

    Readings are looked at day by day: what earlier days pass on is one reading per customer, so an account with very many
    readings is spread over its days. A reading is passed on up to the customer's next day with readings, and only to wanted days;
    these are few, as many as the calendar has, so every task gets a copy of them.
    """
    wanted = days.select("day", F.explode(F.array(F.lit(0), F.lit(LATER))).alias("shift")).withColumn("seen", F.date_add("day", c("shift")))
    readings = (
        fact.where("customer_id is not null and weighin_date is not null and weight_kg is not null")
        .groupBy("customer_id", c("weighin_date").alias("taken")).agg(F.min("weight_kg").alias("weight"))
        .withColumn("seen", c("taken").cast("date"))
    )
    wanted = F.broadcast(wanted)
    same_day = readings.join(wanted, "seen").select("customer_id", "day", "shift", c("taken").alias("at"), "taken", "weight")
    following = F.lead("seen").over(Window.partitionBy("customer_id").orderBy("seen"))
    passed_on = (
        readings.groupBy("customer_id", "seen").agg(F.max(F.struct("taken", "weight")).alias("last"))
        .withColumn("until", F.least(F.date_add("seen", RECENT), following))
        .select("customer_id", "last", F.explode(F.sequence(F.date_add("seen", 1), "until")).alias("seen"))
        .join(wanted, "seen")
        .select("customer_id", "day", "shift", F.date_add("day", c("shift")).cast("timestamp_ntz").alias("at"), "last.*")
    )
    moved = same_day.unionByName(passed_on).select(
        "customer_id", "day", "shift", (c("at") - _days("shift")).alias("begin"), "taken",
        F.struct("weight", (c("taken") + _days(RECENT) - _days("shift")).alias("until")).alias("state"),
    )
    moments = Window.partitionBy("customer_id", "day").orderBy("begin", "taken")
    so_far = moments.rowsBetween(Window.unboundedPreceding, 0)
    known = moved.select(
        "customer_id", "day", "begin",
        F.last(F.when(c("shift") == 0, c("state")), ignorenulls=True).over(so_far).alias("now"),
        F.last(F.when(c("shift") == LATER, c("state")), ignorenulls=True).over(so_far).alias("then"),
        F.coalesce(F.lead("begin").over(moments), F.date_add("day", 1).cast("timestamp_ntz")).alias("next"),
    )
    return (
        known.where("now is not null and then is not null")
        .select("customer_id", "day", "begin", F.least("next", "now.until", "then.until").alias("end"), c("now.weight").alias("weight"),
                (c("then.weight") - c("now.weight")).alias("change"))
        .where("begin < end")
    )


def nearest_control(starts: pa.Table, others: pa.Table) -> pa.Table:
    """For each start, the customer of nearest weight at that moment who never took the medicine; none if there is no such customer.

    Distances count in whole grams, and of equal ones the least customer id wins. The search moves outwards from the start's own
    weight and ends as soon as everything further out lies further away.
    """
    others = others.sort_by("customer_id")
    order = np.argsort(others["weight"].to_numpy(), kind="stable")
    weight, begin, end = (others[name].to_numpy()[order] for name in ("weight", "begin", "end"))
    taken = others["medicines"].combine_chunks()
    owners, n = pc.list_parent_indices(taken).to_numpy(), len(order)
    medicines = taken.flatten()
    free: dict[str, np.ndarray] = {}
    rows, picks, gaps = [], [], []
    for row, (medicine, at, own) in enumerate(zip(starts["medicine_id"].to_pylist(), starts["at"].to_numpy(), starts["weight"].to_numpy())):
        if medicine not in free:
            never = np.ones(n, dtype=bool)
            never[owners[pc.equal(medicines, medicine).to_numpy(zero_copy_only=False)]] = False
            free[medicine] = never[order]
        middle, reach = int(np.searchsorted(weight, own)), 32
        while True:
            low, high = max(0, middle - reach), min(n, middle + reach)
            fit = low + np.flatnonzero(free[medicine][low:high] & (begin[low:high] <= at) & (at < end[low:high]))
            beyond = min(own - weight[low - 1] if low else math.inf, weight[high] - own if high < n else math.inf)
            gap = np.floor(np.abs(weight[fit] - own) * 1000 + 0.5)
            if len(fit) and gap.min() < np.floor(beyond * 1000 + 0.5):
                best = np.lexsort((order[fit], gap))[0]
                rows.append(row)
                picks.append(order[fit[best]])
                gaps.append(int(gap[best]))
                break
            if low == 0 and high == n:
                break
            reach *= 4
    found, control = starts.take(pa.array(rows, pa.int64())), others.take(pa.array(picks, pa.int64()))
    return pa.table({
        "medicine_id": found["medicine_id"], "customer_id": found["customer_id"], "grams": pa.array(gaps, pa.int64()),
        "control": control["customer_id"], "control_change": control["change"],
    })


def _search(starts: DataFrame, others: DataFrame, width: float | None) -> DataFrame:
    """The nearest control of each start among customers in reach: at least half of ``width``, or everyone if that is None.

    Both sides meet by day, gender and weight. Where many rows meet, each side is dealt into parts of bounded size and every
    part of one meets every part of the other, so no group outgrows a task.
    """
    def cell(weight):
        return F.lit(0).cast("long") if width is None else F.floor(weight / width)

    where = ["day", "customer_gender", "cell"]
    cells = F.array_distinct(F.array(cell(c("weight") - (width or 0) / 2), cell(c("weight") + (width or 0) / 2)))
    left = starts.withColumn("cell", F.explode(cells))
    right = others.withColumn("cell", cell(c("weight")))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*where).agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias(name))

    sizes = parts(left, "start_parts").join(parts(right, "other_parts"), where)

    def deal(rows: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("customer_id", "change", "weight"), c(own)).cast("int")
        dealt = rows.join(sizes, where).withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), c(other) - 1)))
        return dealt.toDF(*dealt.columns)  # new columns: both sides hold those of sizes

    keys = [*where, "start_parts", "other_parts"]
    left = deal(left, "start_parts", "other_parts").groupBy(*keys)
    right = deal(right, "other_parts", "start_parts").groupBy(*keys)
    found = left.cogroup(right).applyInArrow(
        nearest_control, "medicine_id string, customer_id string, grams long, control string, control_change double"
    )
    return found.groupBy("medicine_id", "customer_id").agg(F.min(F.struct("grams", "control", "control_change")).alias("best"))


def medicine_effect_matched(prescriptions: DataFrame, silver_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Per medicine, the weight change over twelve weeks of customers who start it, against that of their controls.

    The control of a start is the customer of the same gender who never took the medicine and whose weight at that moment
    was nearest; one customer may serve several starts. Starts without a known weight at both times, without a customer
    record or without a control don't count.
    """
    known = prescriptions.where("customer_id is not null and medicine_id is not null")
    first = known.groupBy("medicine_id", "customer_id").agg(F.min("created_at").alias("at")).where("at is not null").withColumn("day", c("at").cast("date"))
    taken = known.groupBy("customer_id").agg(F.collect_set("medicine_id").alias("medicines"))
    people = (
        weight_changes(fact, first.select("day").distinct())
        .join(silver_customer.where("customer_gender is not null").select("customer_id", "customer_gender"), "customer_id")
        .join(taken, "customer_id", "left")
        .withColumn("medicines", F.coalesce("medicines", F.array().cast("array<string>")))
        .checkpoint()
    )
    starts = first.join(people.drop("medicines"), ["customer_id", "day"]).where("begin <= at and at < end").drop("begin", "end").checkpoint()
    near = _search(starts, people, NEAR).where(c("best.grams") < NEAR * 500).checkpoint()
    far = _search(starts.join(near, ["medicine_id", "customer_id"], "left_anti"), people, None)
    pairs = starts.join(near.unionByName(far), ["medicine_id", "customer_id"])
    own, control = F.avg("change"), F.avg("best.control_change")
    return pairs.groupBy("medicine_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.round(own, 9).alias("mean_change"), F.round(control, 9).alias("control_change"),
        F.round(own - control, 9).alias("effect"),
    )
