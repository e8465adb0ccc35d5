"""Case reserves over time: what stood on each claim at each year end, and how that turned out.

``claim_days`` holds one row per claim and day of valid transactions, with the claim's cohort and close date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossdev.config import DEFAULT, BookConfig
from lossdev.sources.schemas import MONEY_SUM

COHORT = ["account_id", "rating_group", "accident_year"]


def standing_estimates(claim_days: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Each claim's latest estimate at each year end from the first one on, while the claim is open.

    A claim is first reduced to its last estimate of each year, so it has few rows however many transactions it has.
    """
    year = F.greatest(F.year("transaction_date"), F.lit(config.first_year))
    last = claim_days.where("case_reserve is not null").groupBy("claim_id", *COHORT, "close_date", year.alias("since")).agg(
        F.max("case_reserve")["amount"].alias("estimate")
    )
    following = F.lead("since").over(Window.partitionBy("claim_id").orderBy("since"))
    until = F.least(F.coalesce(following - 1, F.lit(config.valuation_year)), F.year("close_date") - 1)
    return last.withColumn("until", until).where("since <= until").select(
        "claim_id", *COHORT, F.explode(F.sequence("since", "until")).alias("eval_year"), "estimate"
    )


def incurred_triangle(claim_days: DataFrame, paid_triangle: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Paid, outstanding and incurred per cohort and age, from the cohort's first payment or estimate on."""
    step, span = config.age_step, config.last_age // config.age_step
    begun = F.min(F.greatest(F.year("transaction_date"), F.col("accident_year"), F.lit(config.first_year)))
    cohorts = claim_days.where("payments > 0 or case_reserve is not null").groupBy(*COHORT).agg(begun.alias("begun"))
    end = F.least(F.lit(config.valuation_year), F.col("accident_year") + span - 1)
    grid = cohorts.where(F.col("begun") <= end).select(*COHORT, F.explode(F.sequence("begun", end)).alias("eval_year"))
    outstanding = standing_estimates(claim_days, config).groupBy(*COHORT, "eval_year").agg(F.sum("estimate").alias("case_outstanding"))
    age = ((F.col("eval_year") - F.col("accident_year") + 1) * step).cast("int")
    cells = grid.join(outstanding, [*COHORT, "eval_year"], "left").withColumn("dev_age_months", age)
    cells = cells.join(paid_triangle.select(*COHORT, "dev_age_months", "cumulative_paid"), [*COHORT, "dev_age_months"], "left")
    paid, case = (F.coalesce(c, F.lit(0)).cast(MONEY_SUM) for c in ("cumulative_paid", "case_outstanding"))
    return cells.select(*COHORT, "dev_age_months", paid.alias("cumulative_paid"), case.alias("case_outstanding"), (paid + case).cast(MONEY_SUM).alias("incurred"))


def runoff(claim_days: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """For each year end before the valuation and each open claim with an estimate: that estimate, what was paid
    since and what is still expected, which is nothing once the claim is closed."""
    standing = standing_estimates(claim_days, config)
    now = standing.where(F.col("eval_year") == config.valuation_year).select("claim_id", F.col("estimate").alias("reserve_now"))
    paid = claim_days.where("payments > 0").groupBy("claim_id", F.year("transaction_date").alias("year")).agg(F.sum("paid").alias("paid"))
    earlier = F.explode(F.sequence(F.lit(config.first_year), F.col("year") - 1)).alias("eval_year")
    since = paid.where(F.col("year") > config.first_year).select("claim_id", "paid", earlier).groupBy("claim_id", "eval_year").agg(F.sum("paid").alias("paid_since"))
    then = standing.where(F.col("eval_year") < config.valuation_year)
    return then.join(since, ["claim_id", "eval_year"], "left").join(now, "claim_id", "left").select(
        "claim_id", *COHORT, F.col("eval_year").alias("snapshot_year"), F.col("estimate").alias("reserve_then"),
        F.coalesce("paid_since", F.lit(0)).alias("paid_since"), F.coalesce("reserve_now", F.lit(0)).alias("reserve_now"),
    )


def runoff_totals(claims: DataFrame, *by: str) -> DataFrame:
    """``runoff`` summed by the given columns; the shortfall is positive where too little was reserved."""
    sums = [F.sum(c).cast(MONEY_SUM).alias(c) for c in ("reserve_then", "paid_since", "reserve_now")]
    short = F.col("paid_since") + F.col("reserve_now") - F.col("reserve_then")
    return claims.groupBy("snapshot_year", *by).agg(F.count("*").alias("claims"), *sums).withColumn("shortfall", short.cast(MONEY_SUM))


def payment_forecast(booked: DataFrame, diagonal: DataFrame, cdfs: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Each cohort's booked reserve spread over the coming years as its group's payments develop."""
    step, last = config.age_step, config.last_age
    shares = cdfs.groupBy("account_id", "rating_group").agg(F.map_from_entries(F.collect_list(F.struct("dev_age_months", F.try_divide(F.lit(1.0), F.col("cdf"))))).alias("p"))
    rows = booked.select(*COHORT, "reserve").join(diagonal.where(F.col("latest_dev_age_months") < last), COHORT).join(shares, ["account_id", "rating_group"])
    rows = rows.select("*", F.explode(F.sequence("latest_dev_age_months", F.lit(last - step), F.lit(step))).alias("age"))
    p = lambda age: F.try_element_at("p", age)
    part = lambda share: F.when(F.col("reserve") == 0, 0.0).otherwise(F.col("reserve") * F.try_divide(share, 1 - p(F.col("latest_dev_age_months"))))
    return rows.select(
        *COHORT, (F.col("accident_year") + F.col("age") / step).cast("int").alias("payment_year"),
        part(p(F.col("age") + step) - p(F.col("age"))).alias("expected_payment"), part(1 - p(F.col("age") + step)).alias("reserve_left"),
    )
