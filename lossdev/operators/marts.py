"""Marts: claim and transaction facts, the rate index, the paid triangle and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.config import DEFAULT, BookConfig
from lossdev.functions.columns import date_lit, whole_months
from lossdev.operators.cleaning import handler_of_pool
from lossdev.sources.schemas import MONEY, MONEY_SUM

COHORT = ["account_id", "rating_group", "accident_year"]


def daily_totals(txns: DataFrame) -> DataFrame:
    """Paid, number of payments and last case reserve of each claim and day.

    A claim with very many transactions is spread by day here, and what follows
    sees at most one row for each of its days.
    """
    is_pay = F.col("transaction_type") == "Payment"
    is_cre = F.col("transaction_type") == "CaseReserveEstimate"
    return txns.groupBy("claim_id", "transaction_date").agg(
        F.sum(F.when(is_pay, F.col("amount"))).alias("paid"),
        F.count_if(is_pay).alias("payments"),
        F.max(F.when(is_cre, F.struct("transaction_date", "transaction_id", "amount"))).alias("case_reserve"),
    )


def yearly_totals(days: DataFrame) -> DataFrame:
    """``daily_totals`` with their claims' cohort and close date, summed by claim and year. Each is dated by its first day in the year."""
    return days.groupBy("claim_id", *COHORT, "close_date", F.year("transaction_date").alias("year")).agg(
        F.min("transaction_date").alias("transaction_date"), F.sum("paid").alias("paid"), F.sum("payments").alias("payments"), F.max("case_reserve").alias("case_reserve")
    ).drop("year")


def single_totals(txns: DataFrame) -> DataFrame:
    """Each transaction in the form of ``daily_totals``, for totals per claim: these need no step by day, as stored
    transactions of a claim lie together and are summed before they move."""
    is_pay = F.coalesce(F.col("transaction_type") == "Payment", F.lit(False))
    estimate = F.when(F.col("transaction_type") == "CaseReserveEstimate", F.struct("transaction_date", "transaction_id", "amount"))
    return txns.select("claim_id", F.when(is_pay, F.col("amount")).alias("paid"), is_pay.cast("int").alias("payments"), estimate.alias("case_reserve"))


def daily_payments(days: DataFrame) -> DataFrame:
    """What was paid on each claim and day, in the form of single payments."""
    return days.where("payments > 0").select(*COHORT, "transaction_date", F.lit("Payment").alias("transaction_type"), F.col("paid").alias("amount"))


def claim_totals(days: DataFrame) -> DataFrame:
    """Paid to date, payment count and latest case reserve per claim: the latest
    date counts, then the greatest transaction id, then the larger amount."""
    return days.groupBy("claim_id").agg(
        F.sum("paid").cast(MONEY_SUM).alias("cumulative_paid"),
        F.sum("payments").alias("payment_count"),
        F.max("case_reserve").getField("amount").cast(MONEY).alias("latest_case_reserve"),
    )


def claim_paid(totals: DataFrame) -> DataFrame:
    """Claims with at least one valid payment: exact sum and count of payments."""
    return totals.where("payment_count > 0").select("claim_id", "cumulative_paid", "payment_count")


def latest_case_reserve(totals: DataFrame) -> DataFrame:
    """Claims with a valid case reserve estimate, and the latest one's amount."""
    return totals.where("latest_case_reserve is not null").select("claim_id", "latest_case_reserve")


def claim_fact(claims: DataFrame, totals: DataFrame, pools: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """One row per clean claim with paid, payment count, latest case reserve,
    whole months from accident to valuation and the assigned handler, picked from
    the ``pools`` of the rating groups."""
    j = claims.join(totals, "claim_id", "left").join(pools, "rating_group", "left")
    v = date_lit(config.valuation_date)
    return j.select(
        "claim_id",
        "account_id",
        "rating_group",
        "rating_group_was_missing",
        "accident_year",
        "accident_date",
        "report_date",
        "report_date_was_imputed",
        "close_date",
        "status",
        F.coalesce("cumulative_paid", F.lit(0).cast(MONEY_SUM)).alias("cumulative_paid"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("latest_case_reserve", F.lit(0)).cast(MONEY).alias("latest_case_reserve"),
        whole_months("accident_date", v).alias("dev_age_months_at_valuation"),
        handler_of_pool().alias("handler_id"),
    )


def kept_facts(facts: DataFrame, pools: DataFrame) -> DataFrame:
    """Stored rows of ``claim_fact`` whose claims didn't change, with handlers from the present ``pools``."""
    return facts.drop("handler_id").join(pools, "rating_group", "left").select(*[c for c in facts.columns if c != "handler_id"], handler_of_pool().alias("handler_id"))


def transaction_fact(valid: DataFrame) -> DataFrame:
    """The valid transactions as the fact table (they already carry their claim's keys)."""
    return valid.select(
        "transaction_id",
        "claim_id",
        "account_id",
        "rating_group",
        "accident_year",
        "transaction_date",
        "transaction_type",
        "amount",
    )


def rate_index(premium_rates: DataFrame) -> DataFrame:
    """Add the running product of (1 + rate change) per account and group by year.

    ``product`` skips NULL rates and is NULL until the first non-NULL one."""
    w = (
        Window.partitionBy("account_id", "rating_group")
        .orderBy("accident_year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return premium_rates.withColumn(
        "cumulative_rate_index", F.product(F.lit(1.0) + F.col("rate_change").cast("double")).over(w)
    )


def paid_triangle(valid: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Cumulative and incremental paid per cohort at each year end up to valuation.

    Payments are first summed per cohort and payment year (map-side partial
    sums: the ledger shrinks to at most six rows per cohort before any
    shuffle). Each year's sum then counts toward every later evaluation year
    of its cohort, and a small window takes increments.
    """
    y0, yv, last = config.first_year, config.valuation_year, config.last_age
    span = last // config.age_step
    pays = valid.where(F.col("transaction_type") == "Payment")
    first_eval = F.greatest(F.year("transaction_date"), F.col("accident_year"), F.lit(y0))
    by_year = pays.groupBy(*COHORT, first_eval.alias("pay_year")).agg(F.sum("amount").alias("paid"))
    final_eval = F.least(F.lit(yv), F.col("accident_year") + span - 1)
    spread = by_year.where(F.col("pay_year") <= final_eval).withColumn(
        "eval_year", F.explode(F.sequence(F.col("pay_year"), final_eval))
    )
    cells = spread.groupBy(*COHORT, "eval_year").agg(F.sum("paid").cast(MONEY_SUM).alias("cumulative_paid"))
    age = ((F.col("eval_year") - F.col("accident_year") + 1) * config.age_step).cast("int")
    w = Window.partitionBy(*COHORT).orderBy("dev_age_months")
    return (
        cells.select(*COHORT, age.alias("dev_age_months"), "cumulative_paid")
        .withColumn(
            "incremental_paid",
            (F.col("cumulative_paid") - F.coalesce(F.lag("cumulative_paid").over(w), F.lit(0))).cast(MONEY_SUM),
        )
        .select(*COHORT, "dev_age_months", "incremental_paid", "cumulative_paid")
    )


def accident_year_dim(claims: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Accident years of the book; mature when developed to the last age at valuation."""
    span = config.last_age // config.age_step
    return (
        claims.select("accident_year")
        .distinct()
        .withColumn("is_mature", (F.lit(config.valuation_year) - F.col("accident_year") + 1) >= span)
    )


def calendar(date: str) -> dict[str, Column]:
    """The calendar attributes of a date column."""
    return {
        "Year": F.year(date),
        "MonthNo": F.month(date),
        "Month": F.date_format(date, "MMMM"),
        "QuarterNo": F.quarter(date),
        "Quarter": F.concat(F.lit("Qtr "), F.quarter(date).cast("string")),
        "Day": F.dayofmonth(date),
    }


def date_dim(claims: DataFrame, dated: DataFrame) -> DataFrame:
    """A daily calendar over the whole years that any claim or transaction date spans."""
    years = claims.select(
        F.least("accident_date", "report_date", "close_date").alias("lo"),
        F.greatest("accident_date", "report_date", "close_date").alias("hi"),
    ).unionByName(dated.select(F.col("transaction_date").alias("lo"), F.col("transaction_date").alias("hi")))
    bounds = years.agg(F.year(F.min("lo")).alias("y0"), F.year(F.max("hi")).alias("y1")).where(
        F.col("y0").isNotNull()
    )
    days = bounds.select(
        F.explode(
            F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)))
        ).alias("Date")
    )
    return days.select("Date", *[value.alias(name) for name, value in calendar("Date").items()])


def durations(config: BookConfig = DEFAULT) -> dict[str, Column]:
    """Days to settle a closed claim; age in days of an open claim at valuation."""
    return {
        "time_to_settle_days": F.when(F.col("status") == "Closed", F.datediff("close_date", "report_date")).cast("int"),
        "open_claim_age_days": F.when(F.col("status") == "Open", F.datediff(date_lit(config.valuation_date), "report_date")).cast("int"),
    }


def claim_durations(claims: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """The durations of each clean claim."""
    return claims.select("claim_id", "account_id", "rating_group", "status", *[value.alias(name) for name, value in durations(config).items()])
