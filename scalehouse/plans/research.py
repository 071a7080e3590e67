"""Weigh-in histories released for research, without anything that would reveal a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .gold import MEASURES

c = F.col


def research_weighins(fact: DataFrame, dim_customer: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """One row per fact row of a known customer, with a pseudonym, coarse profile and days since the first weigh-in.

    Customers whose (gender, ten-year age band) is shared by fewer than ``k`` lose both; if fewer than ``k``
    customers are masked like this, their rows are left out. So every profile in the release belongs to at least
    ``k`` customers. Pseudonyms can't be recomputed from customer ids without ``secret``.
    """
    first = fact.groupBy("customer_id").agg(F.to_date(F.min("weighin_date")).alias("_first"))
    age = c("customer_age")
    profile = dim_customer.select(
        "customer_id", F.trim("customer_gender").alias("gender"), F.when(age >= 0, 10 * F.floor(age / 10)).cast("int").alias("age_band")
    )
    people = first.join(profile, "customer_id")
    # one row per profile: a few genders by a dozen age bands
    sizes = people.groupBy(c("gender").alias("_g"), c("age_band").alias("_b")).agg(F.count(F.lit(1)).alias("_size"))
    masked = sizes.where(c("_size") < k).agg(F.sum("_size")).first()[0] or 0
    people = people.join(sizes, c("gender").eqNullSafe(c("_g")) & c("age_band").eqNullSafe(c("_b")))
    if masked < k:
        people = people.where(c("_size") >= k)
    shared = c("_size") >= k
    released = people.select(
        "customer_id", "_first", F.when(shared, c("gender")).alias("gender"), F.when(shared, c("age_band")).alias("age_band")
    )
    return fact.join(released, "customer_id").select(
        F.sha2(F.concat(F.lit(secret), c("customer_id")), 256).alias("pseudonym"),
        "gender",
        "age_band",
        F.datediff(F.to_date("weighin_date"), c("_first")).alias("day"),
        *MEASURES,
    )
