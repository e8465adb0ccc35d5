"""How far single claims move the Chain Ladder reserve of their account and group."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.config import DEFAULT, BookConfig
from lossdev.operators.triangle import with_assumptions
from lossdev.sources.schemas import MONEY_SUM

COHORT = ["account_id", "rating_group", "accident_year"]
SEGMENT = ["account_id", "rating_group"]


def claim_influence(days: DataFrame, by_group: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Each paid claim's effect on its segment's reserve: the reserve as it is, and as it would be without the claim.

    ``days`` holds what was paid per claim and day, with the claim's cohort. A claim changes one row of the triangle
    only, so no triangle is built again: the segment's sums behind its factors and its diagonal are kept, and the
    claim's own share is taken out of them. Claims stay one row each, and meet one short row of their cohort.

    A factor that is needed and missing makes a reserve null. A cohort without other payments drops out; a segment
    without any has a reserve of 0. Payments past the last age are in ``paid`` but never in the triangle.
    """
    n, step = len(config.ages), config.age_step
    ages = range(1, n + 1)
    year = F.greatest(F.year("transaction_date"), F.col("accident_year"), F.lit(config.first_year))
    age = year - F.col("accident_year") + 1
    latest = F.least(F.lit(config.valuation_year) - F.col("accident_year") + 1, F.lit(n))
    none = F.lit(0).cast(MONEY_SUM)

    # By each age: what the claim was paid (own_), and on how many payments (had_).
    sums = [F.coalesce(F.sum(F.when(age <= i, F.col("paid"))), none).cast(MONEY_SUM).alias(f"own_{i}") for i in ages]
    counts = [F.coalesce(F.sum(F.when(age <= i, F.col("payments"))), F.lit(0)).alias(f"had_{i}") for i in ages]
    paid = with_assumptions(days.where("payments > 0"), by_group)
    claims = paid.groupBy("claim_id", *COHORT).agg(F.sum("paid").cast(MONEY_SUM).alias("paid"), *sums, *counts)

    # The triangle, one row for each cohort: a cell is there from the first payment to the latest age.
    cells = claims.groupBy(*COHORT).agg(
        *[F.sum(f"own_{i}").cast(MONEY_SUM).alias(f"all_{i}") for i in ages], *[F.sum(f"had_{i}").alias(f"n_{i}") for i in ages]
    )
    cells = cells.withColumn("latest", latest)
    linked = lambda i: (F.col(f"n_{i}") > 0) & (F.col("latest") > i)
    ends = lambda i: (F.col(f"n_{i}") > 0) & (F.col("latest") == i)
    total = lambda what, where: F.coalesce(F.sum(F.when(where, F.col(what))), none).cast(MONEY_SUM)
    segments = cells.groupBy(*SEGMENT).agg(
        *[total(f"all_{i}", linked(i)).alias(f"from_{i}") for i in ages[:-1]],
        *[total(f"all_{i + 1}", linked(i)).alias(f"to_{i}") for i in ages[:-1]],
        *[total(f"all_{i}", ends(i)).alias(f"end_{i}") for i in ages],
        *[F.count_if(ends(i)).alias(f"cohorts_{i}") for i in ages],
    )

    def reserve(from_, to, end, cohorts):
        """The segment's reserve from its sums at each age."""
        projected, begun = F.lit(0.0), F.lit(0)
        for i in ages[:-1]:  # each age's factor carries on everything that ends at or before it
            begun = begun + cohorts(i)
            factor = F.try_divide(to(i).cast("double"), from_(i).cast("double"))
            projected = F.when(begun > 0, (projected + end(i).cast("double")) * factor).otherwise(0.0)
        return projected - reduce(add, (end(i) for i in ages[:-1])).cast("double")

    col = lambda prefix: lambda i: F.col(f"{prefix}_{i}")
    alone = lambda i: F.col(f"had_{i}") == F.col(f"n_{i}")  # the cell goes with the claim
    share = lambda i, k: F.when(linked(i), F.when(alone(i), F.col(f"all_{k}")).otherwise(F.col(f"own_{k}"))).otherwise(none)
    without = reserve(
        lambda i: F.col(f"from_{i}") - share(i, i),
        lambda i: F.col(f"to_{i}") - share(i, i + 1),
        lambda i: F.col(f"end_{i}") - F.when(ends(i), F.col(f"own_{i}")).otherwise(none),
        lambda i: F.col(f"cohorts_{i}") - F.when(ends(i) & alone(i), 1).otherwise(0),
    )
    known = cells.join(segments.withColumn("reserve", reserve(col("from"), col("to"), col("end"), col("cohorts"))), SEGMENT)
    rows = claims.join(known, COHORT).select("claim_id", *COHORT, "paid", "reserve", without.alias("reserve_without"))
    return rows.withColumn("influence", F.col("reserve") - F.col("reserve_without"))
