"""Jobs that test the book's own figures: each takes a session and the folder of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.operators import case_reserves, influence, reliability, reports
from lossdev.plans.book import Book


def reserve_standard_error(spark: SparkSession, folder: str) -> DataFrame:
    """Chain Ladder reserve of each cohort with its standard error."""
    b = Book(spark, folder)
    return reliability.reserve_standard_error(b.triangle_assumed, b.diagonal, b.ldfs, b.config)


def reserve_distribution(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """How bad each account's reserve could get, and what a cover would recover on average."""
    return reliability.reserve_distribution(reserve_standard_error(spark, folder), Book(spark, folder).globals, seed)


def claim_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each claim moves the Chain Ladder reserve of its account and group."""
    b = Book(spark, folder)
    return influence.claim_influence(b.claim_days, b.by_group, b.config)


def backtest_ultimates(spark: SparkSession, folder: str) -> DataFrame:
    """Ultimates projected at earlier year ends against what was later paid."""
    b = Book(spark, folder)
    seen = reliability.first_seen(b.clean_claims, b.raw_txns)
    return reliability.backtest_ultimates(b.triangle_assumed, seen, b.rate_index, b.by_group, b.globals, b.config)


def backtest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How far each method's projections were off in total, per account."""
    return reliability.backtest_scores(backtest_ultimates(spark, folder))


def payments_above_reserve(spark: SparkSession, folder: str, multiple: float = 1) -> DataFrame:
    """Payments larger than the claim's own last estimate: likely keying errors."""
    return reliability.payments_above_reserve(Book(spark, folder).valid, multiple)


def payments_above_reserve_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How many logged keying errors that check finds, and how many of its finds are errors, at four multiples."""
    b = Book(spark, folder)
    return reliability.score_payments(reliability.payments_above_reserve(b.valid), b.table("issue_log"))


def incurred_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Paid plus outstanding case reserves of each cohort at each age."""
    b = Book(spark, folder)
    b.sum_days_by_year()
    return case_reserves.incurred_triangle(b.claim_days, b.triangle, b.config)


def unreported_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each cohort's booked ultimate isn't on known claims: the ultimate less what is incurred."""
    b = Book(spark, folder)
    b.sum_days_by_year()
    incurred = case_reserves.incurred_triangle(b.claim_days, b.triangle, b.config)
    latest = incurred.groupBy(*case_reserves.COHORT).agg(F.max_by("incurred", "dev_age_months").cast("double").alias("incurred"))
    booked = reports.booked(b.results()).select(*case_reserves.COHORT, "ultimate").join(latest, case_reserves.COHORT)
    return booked.withColumn("not_on_known_claims", F.col("ultimate") - F.col("incurred"))


def case_reserve_runoff(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates at earlier year ends against what the same claims cost afterwards, per account and group."""
    b = Book(spark, folder)
    b.sum_days_by_year()
    return case_reserves.runoff_totals(case_reserves.runoff(b.claim_days, b.config), "account_id", "rating_group")


def case_reserve_runoff_by_handler(spark: SparkSession, folder: str) -> DataFrame:
    """The same figures per claims handler."""
    b = Book(spark, folder)
    b.sum_days_by_year()
    return case_reserves.runoff_totals(case_reserves.runoff(b.claim_days, b.config).join(b.handler_assignment, "claim_id"), "handler_id")


def payment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When each cohort's booked reserve will be paid."""
    b = Book(spark, folder)
    return case_reserves.payment_forecast(reports.booked(b.results()), b.diagonal, b.cdfs, b.config)


def payments_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Expected payments per account and calendar year."""
    return payment_forecast(spark, folder).groupBy("account_id", "payment_year").agg(F.sum("expected_payment").alias("expected_payment"))
