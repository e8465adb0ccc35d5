"""Declared data tests on staging, marts, seeds and run history.

All tests of a table run in one pass over it: each is a conditional count, and
a unique key is tested by counting rows per key on the way. Kinds: unique,
not_null, accepted_values, range and relationships, plus the single-promotion
test of the run history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.config import METHODS

Test = tuple[str, str, Column]  # column, kind, condition of a failing row


def not_null(col: str) -> Test:
    return col, "not_null", F.col(col).isNull()


def accepted_values(col: str, values: list) -> Test:
    return col, "accepted_values", ~F.col(col).isin(*values)


def in_range(col: str, low=None, high=None) -> Test:
    below = F.lit(False) if low is None else F.col(col) < low
    above = F.lit(False) if high is None else F.col(col) > high
    return col, "range", below | above


def _results(counts: DataFrame, tests: list[tuple[str, str, str, str]]) -> DataFrame:
    """One row per test from a single row of failure counts f0, f1, ...; tests are (name, model, column, kind)."""
    fields = ("test_name", "model", "column_name", "test_type")
    rows = [
        F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, test)], F.coalesce(f"f{i}", F.lit(0)).cast("bigint").alias("failures"))
        for i, test in enumerate(tests)
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn("success", F.col("failures") == 0)


def table_tests(model: str, df: DataFrame, tests: list[Test], key: tuple[str, ...] = ()) -> DataFrame:
    """Results of ``tests`` and, with ``key``, of its uniqueness (failures: keys with several rows)."""
    failing = [F.count_if(fails).alias(f"f{i}") for i, (_, _, fails) in enumerate(tests)]
    names = [(f"{kind}_{model}_{column}", model, column, kind) for column, kind, _ in tests]
    if key:
        per_key = df.groupBy(*[F.col(k).alias(f"key_{k}") for k in key]).agg(F.count("*").alias("n"), *failing)
        failing = [F.sum(f"f{i}").alias(f"f{i}") for i in range(len(tests))] + [F.count_if(F.col("n") > 1).alias(f"f{len(tests)}")]
        names.append((f"unique_{model}_{'_'.join(key)}", model, ",".join(key), "unique"))
        df = per_key
    return _results(df.agg(*failing), names)


def relationship(model: str, df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows whose ``col`` isn't null and has no row in ``parent``."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    orphans = df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
    return _results(orphans.agg(F.count("*").alias("f0")), [(f"relationships_{model}_{col}", model, col, "relationships")])


def stored_run_tests(stored: dict[str, DataFrame | None], registry: DataFrame) -> list[DataFrame]:
    """Tests of the stored results, cover valuations and parameters of completed runs, as far as there are any."""
    tests = {
        "fct_reserve_results": (
            [not_null("paid_to_date"), in_range("paid_to_date", low=0), accepted_values("method", list(METHODS))],
            ("run_id", "account_id", "rating_group", "accident_year", "method", "scenario"),
        ),
        "fct_reinsurance_valuation": (
            [in_range("recovery", low=0), in_range("adc_limit", low=0), accepted_values("booked_method", list(METHODS))],
            ("run_id", "account_id", "booked_method", "scenario"),
        ),
        "fct_reserving_run_parameters": ([not_null("parameter_name")], ("run_id", "parameter_name", "account_id", "rating_group")),
    }
    found = [(name, stored[name], *spec) for name, spec in tests.items() if stored.get(name) is not None]
    return [t for name, df, rows, key in found for t in (table_tests(name, df, rows, key), relationship(name, df, "run_id", registry, "run_id"))]


def run_contract_tests(book, registry: DataFrame, stored: dict[str, DataFrame | None] | None = None) -> DataFrame:
    """Every declared test with its failure count; ``book`` is a ``Book`` and
    ``stored`` holds the tables of the run history by name."""
    cfg = book.config
    groups = [*cfg.rating_groups, cfg.unclassified]
    types = accepted_values("transaction_type", list(cfg.transaction_types))
    claims, txns, handlers = book.claim_fact, book.transaction_fact, book.table("claims_handlers")
    header = [not_null("claim_id"), not_null("accident_date"), accepted_values("status", list(cfg.statuses)), accepted_values("rating_group", list(cfg.rating_groups))]
    amounts = [accepted_values("dev_age_months", list(cfg.ages)), in_range("cumulative_paid", low=0), in_range("incremental_paid", low=0)]
    promoted = registry.agg(F.count_if("is_promoted").alias("n")).select(F.when(F.col("n") > 1, 1).otherwise(0).alias("f0"))
    tests = [
        table_tests("stg_claims_header", book.raw_claims, header),
        table_tests("stg_claims_transactions", book.raw_txns, [types]),
        table_tests("clean_claims", book.clean_claims, [not_null("rating_group"), accepted_values("rating_group", groups)], ("claim_id",)),
        table_tests("fct_claim", claims, [not_null("account_id"), in_range("cumulative_paid", low=0), in_range("payment_count", low=0)], ("claim_id",)),
        relationship("fct_claim", book.handler_assignment, "handler_id", handlers, "handler_id"),
        table_tests("fct_claim_transactions", txns, [not_null("amount"), types], ("transaction_id",)),
        relationship("fct_claim_transactions", txns, "claim_id", book.clean_claims, "claim_id"),
        table_tests("fct_triangle_cell", book.triangle, amounts, ("account_id", "rating_group", "accident_year", "dev_age_months")),
        table_tests("fct_premium_rate", book.rate_index, [in_range("rate_change", -cfg.rate_band, cfg.rate_band)], ("account_id", "accident_year", "rating_group")),
        table_tests("fct_data_quality_exceptions", book.exceptions, [not_null("detail")]),
        table_tests("assumptions_by_group", book.by_group, [not_null("plan_loss_ratio")], ("rating_group",)),
        table_tests("assumptions_global", book.table("assumptions_global"), [], ("parameter",)),
        table_tests("dim_claims_handler", handlers, [], ("handler_id",)),
        table_tests("dim_rating_group", book.table("rating_groups"), [], ("rating_group",)),
        table_tests("dim_development_age", book.table("development_ages"), [], ("dev_age_months",)),
        table_tests("dim_reserving_run", registry, [accepted_values("trend_source", ["Assumed", "Estimated"])], ("run_id",)),
        _results(promoted, [("at_most_one_promoted_run", "dim_reserving_run", "is_promoted", "single_promotion")]),
    ]
    return reduce(DataFrame.unionByName, tests + stored_run_tests(stored or {}, registry))
