"""Reporting measures over the marts and results: booked totals and ratios,
method comparisons, payout pattern, claim KPIs, aging, workload and densities.

Each measure is an aggregate at a stated grain; ratios are ratios of totals,
never means of row ratios, and DIVIDE-style ratios are NULL on a 0 divisor.
Methods, scenarios and runs are alternative estimates and are never summed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from lossdev.config import BASE, BORNHUETTER_FERGUSON, DEFAULT, BookConfig
from lossdev.functions.columns import months_crossed, safe_ratio
from lossdev.sources.schemas import MONEY_SUM

COHORT = ["account_id", "rating_group", "accident_year"]


def _sum_or_null(c: str):
    """Sum skipping NULLs; NULL when no term is non-NULL (Spark's ``sum``)."""
    return F.sum(c)


def booked(results: DataFrame, method: str = BORNHUETTER_FERGUSON) -> DataFrame:
    return results.where((F.col("scenario") == BASE) & (F.col("method") == method))


def booked_totals(results: DataFrame) -> DataFrame:
    """Booked (Base, Bornhuetter-Ferguson) ultimate, reserve and paid per account and year."""
    t = booked(results).groupBy("account_id", "accident_year").agg(
        _sum_or_null("ultimate").alias("total_ultimate_booked"), _sum_or_null("reserve").alias("total_reserve_booked")
    )
    return t.withColumn("total_paid_booked", F.col("total_ultimate_booked") - F.col("total_reserve_booked"))


def premium_and_expense(premium_rates: DataFrame, by_group: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Earned premium in currency units and booked expense per account and year."""
    j = premium_rates.join(by_group.select("rating_group", "expense_ratio"), "rating_group", "inner")
    prem = F.col("earned_premium_000").cast("double") * config.premium_units
    return j.groupBy("account_id", "accident_year").agg(
        F.sum(prem).alias("total_earned_premium"), F.sum(prem * F.col("expense_ratio")).alias("total_expense_booked")
    )


def booked_ratios(totals: DataFrame, premium: DataFrame) -> DataFrame:
    """Loss, expense and combined ratio of totals, on pairs present on either side."""
    j = totals.join(premium, ["account_id", "accident_year"], "full")
    ulr = safe_ratio(F.col("total_ultimate_booked"), F.col("total_earned_premium"))
    er = safe_ratio(F.col("total_expense_booked"), F.col("total_earned_premium"))
    return j.select(
        "account_id",
        "accident_year",
        ulr.alias("ultimate_loss_ratio_booked"),
        er.alias("expense_ratio_booked"),
        (ulr + er).alias("combined_ratio_booked"),
    )


def method_comparison(results: DataFrame) -> DataFrame:
    """Base ultimate and reserve of each method per account and year."""
    return (
        results.where(F.col("scenario") == BASE)
        .groupBy("account_id", "accident_year", "method")
        .agg(F.sum("ultimate").alias("ultimate_base"), F.sum("reserve").alias("reserve_base"))
    )


def method_spread(comparison: DataFrame) -> DataFrame:
    """Largest minus smallest method total, after totalling to account and year."""
    return comparison.groupBy("account_id", "accident_year").agg(
        (F.max("ultimate_base") - F.min("ultimate_base")).alias("method_spread")
    )


def payout_pattern(tri: DataFrame, results: DataFrame, method: str = BORNHUETTER_FERGUSON) -> DataFrame:
    """Paid at each age over the ultimates of only the cohorts that reached it,
    for one method."""
    ult = booked(results, method).select(*COHORT, "ultimate")
    j = tri.select(*COHORT, "dev_age_months", "cumulative_paid").join(ult, COHORT, "left")
    agg = j.groupBy("account_id", "dev_age_months").agg(
        F.sum(F.col("cumulative_paid").cast("double")).alias("paid"), F.sum("ultimate").alias("ultimate")
    )
    return agg.withColumn("pct_of_ultimate_paid", safe_ratio(F.col("paid"), F.col("ultimate")))


def exception_summary(exceptions: DataFrame) -> DataFrame:
    """Exception counts by table and rule, with table subtotals and a grand total."""
    return exceptions.rollup("source_table", "rule_name").agg(F.count("*").alias("exception_count"))


def claim_kpis(facts_with_durations: DataFrame) -> DataFrame:
    """Claim count, severity, closures and mean durations per account and group."""
    closed = F.count_if(F.col("status") == "Closed")
    n = F.count("*")
    return facts_with_durations.groupBy("account_id", "rating_group").agg(
        n.alias("claim_count"),
        (F.sum(F.col("cumulative_paid").cast("double")) / n).alias("average_severity"),
        closed.alias("closed_claim_count"),
        (closed / n).alias("closure_rate"),
        F.avg("time_to_settle_days").alias("avg_time_to_settle_days"),
        F.avg("open_claim_age_days").alias("avg_open_claim_age_days"),
    )


def open_claim_aging(facts: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Open claims by month boundaries crossed since report, in four buckets, with shares."""
    m = months_crossed("report_date", config.valuation_date)
    o = facts.where((F.col("status") == "Open") & F.col("report_date").isNotNull()).withColumn("m", m)
    buckets = {
        "open_0_3": F.col("m") <= 3,
        "open_3_6": (F.col("m") > 3) & (F.col("m") <= 6),
        "open_6_12": (F.col("m") > 6) & (F.col("m") <= 12),
        "open_12_plus": F.col("m") > 12,
    }
    agg = o.groupBy("account_id", "rating_group").agg(*[F.count_if(c).alias(k) for k, c in buckets.items()])
    total = sum((F.col(k) for k in buckets), F.lit(0))
    return agg.select(
        "account_id",
        "rating_group",
        *buckets.keys(),
        *[safe_ratio(F.col(k), total).alias(k.replace("open_", "share_")) for k in buckets],
    )


def triangle_matrix(tri: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """The triangle wide: one column of cumulative paid per age, plus the row
    total of increments. The pivot values are fixed, so no extra pass is needed."""
    wide = tri.groupBy(*COHORT).pivot("dev_age_months", list(config.ages)).agg(F.first("cumulative_paid"))
    totals = tri.groupBy(*COHORT).agg(F.sum("incremental_paid").cast("decimal(38,2)").alias("incremental_total"))
    return wide.select(*COHORT, *[F.col(str(a)).cast(MONEY_SUM).alias(f"cum_{a}") for a in config.ages]).join(
        totals, COHORT
    )


def handler_workload(facts: DataFrame, handlers: DataFrame) -> DataFrame:
    """Claims and paid per handler and group, busiest first."""
    agg = (
        facts.where(F.col("handler_id").isNotNull())
        .groupBy("handler_id", "rating_group")
        .agg(F.count("*").alias("claim_count"), F.sum("cumulative_paid").cast("decimal(38,2)").alias("total_paid"))
    )
    return (
        agg.join(handlers.select("handler_id", "name"), "handler_id", "left")
        .select("handler_id", "name", "rating_group", "claim_count", "total_paid")
        .orderBy(F.col("claim_count").desc(), F.col("handler_id").asc())
    )


# ---------------------------------------------------------------- kernel density

DENSITY_KEY = ["measure", "account_id", "rating_group"]
DENSITY_SCHEMA = StructType(
    [
        StructField("measure", StringType()),
        StructField("account_id", StringType()),
        StructField("rating_group", StringType()),
        StructField("day", IntegerType()),
        StructField("density", DoubleType()),
    ]
)


# Days that one task smooths at a time, and the bandwidths beyond which the kernel is 0 in double precision.
PIECE_DAYS = 4_096
REACH = 39


def duration_density(durations: DataFrame) -> DataFrame:
    """Kernel density of settle times and open ages per measure, account and group.

    Bandwidth is the normal-reference rule ``1.06 * min(sd, iqr / 1.34) * n^-0.2``
    (sd alone when that is 0; no rows when it is still 0 or undefined). Values
    are reduced to a per-day histogram in Spark first. The days from the smallest to
    the largest value are cut into pieces, and each piece gets the part of the histogram
    that reaches it, so a single odd date costs its empty days and no more.
    """
    values = durations.select(
        "account_id",
        "rating_group",
        F.inline(
            F.array(
                F.struct(F.lit("time_to_settle_days").alias("measure"), F.col("time_to_settle_days").alias("x")),
                F.struct(F.lit("open_claim_age_days").alias("measure"), F.col("open_claim_age_days").alias("x")),
            )
        ),
    ).where(F.col("x").isNotNull())
    stats = values.groupBy(*DENSITY_KEY).agg(
        F.count("*").alias("n"),
        F.stddev_samp("x").alias("sd"),
        F.percentile("x", [0.25, 0.75]).alias("q"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    iqr = F.col("q")[1] - F.col("q")[0]
    spread = F.least(F.col("sd"), iqr / 1.34)
    spread = F.when(spread == 0, F.col("sd")).otherwise(spread)
    h = 1.06 * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    bw = stats.select(*DENSITY_KEY, "n", h.alias("h"), "low", "high").where(F.col("h").isNotNull() & (F.col("h") > 0) & ~F.isnan("h"))
    hist = values.groupBy(*DENSITY_KEY, "x").agg(F.count("*").alias("c"))

    piece = lambda day: F.floor(day / PIECE_DAYS)
    pieces = lambda first, last: F.explode(F.sequence(piece(first), piece(last))).alias("piece")
    reach = F.ceil(F.col("h") * REACH)
    near = hist.join(bw, DENSITY_KEY).select("*", pieces(F.greatest(F.col("x") - reach, F.col("low")), F.least(F.col("x") + reach, F.col("high"))))
    # Every piece has a row, so that days which no value reaches have their density of 0.
    every = bw.select("*", F.col("low").alias("x"), F.lit(0).cast("long").alias("c"), pieces(F.col("low"), F.col("high")))

    # Defined here so that it ships to executors by value.
    def smooth(rows: pd.DataFrame) -> pd.DataFrame:
        """The density on each day of one piece, from the counts of the values that reach it."""
        first, last = max(rows["low"].iloc[0], rows["piece"].iloc[0] * PIECE_DAYS), min(rows["high"].iloc[0], (rows["piece"].iloc[0] + 1) * PIECE_DAYS - 1)
        days, h, n = np.arange(first, last + 1), float(rows["h"].iloc[0]), float(rows["n"].iloc[0])
        total, x, c = np.zeros(len(days)), rows["x"].to_numpy(float), rows["c"].to_numpy(float)
        for at in range(0, len(x), 256):
            total += c[at : at + 256] @ np.exp(-0.5 * ((days - x[at : at + 256, None]) / h) ** 2)
        key = {k: rows[k].iloc[0] for k in DENSITY_KEY}
        return pd.DataFrame(key | {"day": days.astype(np.int32), "density": total / (n * h * math.sqrt(2 * math.pi))})

    return near.unionByName(every).groupBy(*DENSITY_KEY, "piece").applyInPandas(smooth, DENSITY_SCHEMA)
