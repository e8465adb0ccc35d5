"""Jobs on the stored run history of a book: each takes a session and the folder of its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.config import METHODS
from lossdev.operators import contracts, history, reports
from lossdev.plans.book import Book
from lossdev.sources.tables import read_table


def _view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    log, registry = read_table(spark, folder, "promotion_log"), read_table(spark, folder, "run_registry")
    return history.stored_view(read_table(spark, folder, name), registry, history.promoted_run_id(log, registry))


def history_results(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results of all completed runs, the promoted run's marked."""
    return _view(spark, folder, "stored_results")


def history_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cover valuations of all completed runs, the promoted run's marked."""
    return _view(spark, folder, "stored_valuations")


def history_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Stored parameters of all completed runs, the promoted run's marked."""
    return _view(spark, folder, "stored_parameters")


def history_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The run registry with the promotion log's decisions in place of its own flags."""
    return _view(spark, folder, "run_registry")


def promoted_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Booked figures per account and year as the promoted run stored them."""
    b = Book(spark, folder)
    return history.promoted_report(history_results(spark, folder), reports.premium_and_expense(b.premium_rates, b.by_group, b.config))


def promoted_run_heading(spark: SparkSession, folder: str) -> DataFrame:
    """Id, label and time of the promoted run, to stand above its report."""
    return history_registry(spark, folder).where("is_promoted").select("run_id", "label", "run_timestamp")


def promoted_run_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's cover figures from the promoted run's stored valuations."""
    return history.stored_cover(history_valuations(spark, folder))


def _pair(spark: SparkSession, folder: str, before: str | None, after: str | None) -> tuple[str | None, str | None]:
    """The runs to compare: by default the promoted one and the one that was promoted before it."""
    log, registry = read_table(spark, folder, "promotion_log"), read_table(spark, folder, "run_registry")
    history.require_runs(registry, *[run for run in (before, after) if run is not None])
    now = history.promoted_run_id(log, registry)
    return (before if before is not None else history.run_before(log, registry, now)), (after if after is not None else now)


def compare_runs(spark: SparkSession, folder: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """How far ultimate and reserve moved from one stored run to another; no rows where a default run is lacking."""
    before, after = _pair(spark, folder, before, after)
    results = history_results(spark, folder)
    known = results if before is not None and after is not None else results.limit(0)
    return history.compare_results(known, before or "", after or "")


def changed_parameters(spark: SparkSession, folder: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """The parameters that differ between the two runs of ``compare_runs``."""
    before, after = _pair(spark, folder, before, after)
    parameters = history_parameters(spark, folder)
    known = parameters if before is not None and after is not None else parameters.limit(0)
    return history.compare_parameters(known, before or "", after or "")


def validate_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """The declared data tests on the stored results, valuations, parameters and registry, with their failures."""
    methods, missing, values = list(METHODS), contracts.not_null, contracts.accepted_values
    tests = {
        "run_registry": ([missing("run_id"), missing("invocation_id"), missing("is_promoted"), values("trend_source", ["Assumed", "Estimated"])], ("run_id",)),
        "stored_parameters": ([missing("run_id"), missing("parameter_name")], ()),
        "stored_results": (
            [missing("run_id"), missing("ultimate"), values("rating_group", ["A", "B", "C"]), values("scenario", ["Base", "Extension"]), values("method", methods)],
            ("run_id", "account_id", "rating_group", "accident_year", "method", "scenario"),
        ),
        "stored_valuations": (
            [missing("run_id"), missing("scenario"), missing("adc_limit"), values("booked_method", methods)],
            ("run_id", "account_id", "scenario", "booked_method"),
        ),
    }
    found = reduce(DataFrame.unionByName, [contracts.table_tests(name, read_table(spark, folder, name), *spec) for name, spec in tests.items()])
    columns = F.replace("column_name", F.lit(","), F.lit(", "))
    return found.select(F.col("model").alias("table_name"), F.col("test_type").alias("test"), columns.alias("tested_columns"), "failures", "success")


def book_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, paid, premium and booked reserve of the whole book in one table, with subtotals."""
    b = Book(spark, folder)
    paid = b.claim_totals.where("payment_count > 0")
    return history.book_overview(b.clean_claims, paid, b.premium_rates, history_results(spark, folder), b.by_group, b.config.premium_units)
