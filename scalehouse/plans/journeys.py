"""How customers fare over time: clashing meal plans, plateaus of weight, staying times and orders of treatment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import Clock
from ..functions.calendar import week_start
from ..operators.joins import join_catalogue

c = F.col


# --- meal plans that overlap -------------------------------------------------


def conflicting_meal_plans(assignments: DataFrame) -> DataFrame:
    """Pairs of different meal plans that one customer follows at the same time.

    An assignment without an end date runs on; plans that only touch don't conflict. The first of a pair starts first, on ties
    the one with the smaller assignment id. Two plans overlap exactly if the later one starts while the earlier one runs. So every plan is
    listed under each month in which it runs and a plan of the same customer starts, and only looked up by plans that start in that
    month: the work follows the overlaps, not the square of a customer's assignments.
    """
    rows = assignments.where(c("start_date").isNotNull() & c("meal_plan_id").isNotNull()).distinct()
    plans = rows.select(
        "customer_id", F.struct("start_date", c("customer_meal_plan_id").alias("assignment"), c("meal_plan_id").alias("plan")).alias("own"), "end_date"
    )
    month = F.trunc(c("own.start_date").cast("date"), "month")
    starts = plans.withColumn("month", month)
    latest = plans.groupBy("customer_id").agg(F.max("own.start_date").alias("latest"))
    until = F.least(F.coalesce("end_date", "latest"), c("latest")).cast("date")
    running = (
        plans.join(latest, "customer_id")
        .where(c("end_date").isNull() | (c("end_date") > c("own.start_date")))
        .select("customer_id", c("own").alias("first"), c("end_date").alias("first_end"), F.explode(F.sequence(month, F.trunc(until, "month"), F.expr("interval 1 month"))).alias("month"))
    )
    pairs = running.join(starts, ["customer_id", "month"]).where(
        (c("first") < c("own")) & (c("first.plan") != c("own.plan")) & (c("first_end").isNull() | (c("own.start_date") < c("first_end")))
        & (c("end_date").isNull() | (c("own.start_date") < c("end_date")))
    )
    return pairs.select(
        "customer_id",
        c("first.assignment").alias("first_assignment"),
        c("first.plan").alias("first_plan"),
        c("own.assignment").alias("second_assignment"),
        c("own.plan").alias("second_plan"),
        c("own.start_date").alias("overlap_start"),
        F.least("first_end", "end_date").alias("overlap_end"),  # ignores a missing end
    )


# --- plateaus of weight ------------------------------------------------------

#: Weeks that a trend needs, what one more trend must save in squared kilograms, and the slope of a plateau in kg per week.
SHORTEST, PENALTY, FLAT = 3, 1.0, 0.1
#: Sums of squares closer than this are equal.
EQUAL = 1e-6


def trend_runs(weeks: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, float | None]]:
    """Cut weekly weights into runs, each with its own straight line: (first, last, slope), positions inclusive.

    The squared residuals plus ``PENALTY`` per run are the least possible. Among equal sums the fewest runs win, then the longest
    first run, then the longest second, and so on.
    """
    n = len(weeks)
    x, y = weeks - weeks[0], weights - weights.mean()
    count, sx, sy, sxx, sxy, syy = (np.append(0.0, np.cumsum(v)) for v in (np.ones(n), x, y, x * x, x * y, y * y))

    def line(first, end):
        """Squared residuals and slope of the least-squares line through the points from ``first`` to before ``end``."""
        k = np.maximum(count[end] - count[first], 1)
        mx, my = (sx[end] - sx[first]) / k, (sy[end] - sy[first]) / k
        vxx, vxy, vyy = sxx[end] - sxx[first] - k * mx * mx, sxy[end] - sxy[first] - k * mx * my, syy[end] - syy[first] - k * my * my
        slope = np.divide(vxy, vxx, out=np.zeros_like(vxy), where=vxx > 0)
        return np.maximum(vyy - slope * vxy, 0), slope

    if n < 2 * SHORTEST:
        cuts = [0, n]
    else:
        at = np.arange(n + 1)
        cost = np.where(at[None, :] - at[:, None] >= SHORTEST, line(at[:, None], at[None, :])[0] + PENALTY, np.inf)
        # least[k][i]: the least sum for the points from i on, cut into k runs
        least = [np.where(at == n, 0.0, np.inf)]
        while len(least) * PENALTY < min([s[0] for s in least[1:]], default=np.inf) + EQUAL and len(least) <= n // SHORTEST:
            least.append((cost + least[-1][None, :]).min(axis=1))
        allowed = min(s[0] for s in least) + EQUAL
        runs = next(k for k, s in enumerate(least) if s[0] <= allowed)
        cuts, spent = [0], 0.0
        for left in range(runs - 1, -1, -1):
            sums = spent + cost[cuts[-1]] + least[left]
            end = int(np.flatnonzero(sums <= allowed)[-1])
            spent += cost[cuts[-1], end]
            cuts.append(end)
    found = []
    for first, end in zip(cuts, cuts[1:]):
        dx = weeks[first:end] - weeks[first:end].mean()
        slope = float((dx * weights[first:end]).sum() / (dx * dx).sum()) if end - first > 1 else None
        found.append((first, end - 1, slope))
    return found


def weight_plateaus(fact: DataFrame, clock: Clock) -> DataFrame:
    """When each customer's weight trend changed, and when it stood still.

    Readings become one mean weight per Monday week first, so a customer's series is as long as the calendar, however many readings
    an account has. Its weeks are then cut into runs of at least three with a straight trend each (see ``trend_runs``). A
    plateau is a run of at least three weeks whose trend is at most 0.1 kg a week up or down.
    """
    weekly = fact.where(c("weighin_date") <= clock.now).groupBy("customer_id", week_start(c("weighin_date")).alias("week")).agg(F.avg("weight_kg").alias("weight"))
    series = weekly.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("week", "weight"))).alias("points"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            points = batch["points"]
            flat, ends = points.flatten(), points.offsets.to_numpy() - points.offsets[0].as_py()
            days, weights = flat.field("week").cast(pa.int32()).to_numpy(), flat.field("weight").to_numpy()
            for customer, a, b in zip(batch["customer_id"].to_pylist(), ends[:-1], ends[1:]):
                for first, last, slope in trend_runs(days[a:b] / 7, weights[a:b]):
                    rows.append((customer, int(days[a + first]), int(days[a + last]), last - first + 1, slope))
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
            columns = [pa.array(v, t) for v, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            columns[1:3] = [v.cast(pa.date32()) for v in columns[1:3]]
            yield pa.RecordBatch.from_arrays(columns, names=["customer_id", "start_week", "end_week", "weeks", "slope"])

    runs = series.mapInArrow(run, "customer_id string, start_week date, end_week date, weeks long, slope double")
    slope = F.round("slope", 9)
    return runs.select(
        "customer_id", "start_week", "end_week", "weeks", slope.alias("slope_kg_per_week"),
        F.coalesce((c("weeks") >= SHORTEST) & (F.abs(slope) <= FLAT), F.lit(False)).alias("plateau"),
    )


# --- how long customers stay -------------------------------------------------


def churn_survival_curves(silver_customer: DataFrame, clock: Clock) -> DataFrame:
    """Share of customers still there after each number of days, by plan and by acquisition channel.

    Customers who haven't churned are counted for as long as they have been there, and no longer (the Kaplan-Meier estimate).
    Everything after the first count works on one row per group and number of days.
    """
    stay = F.date_diff(F.coalesce("churn_date", clock.today), "first_start_date")
    groups = F.array(*(F.struct(F.lit(name).alias("dimension"), c(name).alias("value")) for name in ("customer_plan", "origin_channel_group")))
    daily = (
        silver_customer.select(stay.alias("days"), c("churn_date").isNotNull().alias("gone"), F.inline(groups))
        .where(c("days") >= 0)
        .groupBy("dimension", "value", "days")
        .agg(F.count(F.lit(1)).alias("stays"), F.count_if("gone").alias("churned"))
    )
    own = Window.partitionBy("dimension", "value")
    at_risk = daily.withColumn("at_risk", F.sum("stays").over(own.orderBy(F.desc("days"))))
    kept = F.product(1 - c("churned") / c("at_risk")).over(own.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.where("churned > 0").select("dimension", "value", "days", "at_risk", "churned", kept.alias("survival"))


# --- orders of treatment -----------------------------------------------------


def treatment_events(assignments: DataFrame, catalogue: DataFrame, on: str, kind: str, category: str) -> DataFrame:
    """One event (customer_id, at, event) per assignment and matching catalogue entry, named by the entry's category."""
    rows = assignments.select("customer_id", c("created_at").alias("at"), c(on).alias("_id"))
    entries = catalogue.select(c("objectives_id" if on == "objective" else on).alias("_id"), c(category).alias("_category"))
    name = F.lower(F.concat(F.lit(f"{kind}: "), F.coalesce("_category", F.lit("not specified"))))
    return join_catalogue(rows, entries, "_id").select("customer_id", "at", name.alias("event"))


def treatment_pathways(events: DataFrame, share: int = 50, least: int = 2) -> DataFrame:
    """Sequences of events that many customers had in this order, whatever lay between.

    Many means at least ``least`` customers and one in ``share`` of those with any event. Events of one moment have no order, so
    they can't follow each other. Found by projecting the customers' histories on ever longer common beginnings.
    """
    moments = events.where("customer_id is not null and at is not null").groupBy("customer_id", "at").agg(F.collect_set("event").alias("events"))
    histories = moments.groupBy("customer_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "events"))), lambda m: m["events"]).alias("sequence"))
    customers = histories.count()
    needed = max(least, -(-customers // share))
    spark = events.sparkSession
    if customers < needed:
        return spark.createDataFrame([], "pathway string, steps int, customers long")
    # half a customer less, so that rounding can't raise the number needed
    search = PrefixSpan(minSupport=(needed - 0.5) / customers, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(histories.select("sequence"))
    single = found.where(F.forall("sequence", lambda moment: F.size(moment) == 1))
    return single.select(F.array_join(F.flatten("sequence"), " > ").alias("pathway"), F.size("sequence").alias("steps"), c("freq").alias("customers"))
