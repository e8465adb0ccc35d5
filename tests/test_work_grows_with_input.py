"""Large tables: rows move once, nothing is sorted before it moves, and small tables that many branches read are kept."""

import re
from datetime import date as D

from pyspark.sql import functions as F

from lossdev.operators import case_reserves, cleaning, marts
from lossdev.plans import jobs, studies
from lossdev.plans.book import Book


def test_headers_are_dealt_by_claim_before_they_are_reduced(spark, sf0001):
    plan = cleaning.reduce_headers(Book(spark, sf0001).raw_claims)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]


def test_claim_counts_are_computed_once(spark, sf0001):
    plan = Book(spark, sf0001).claim_counts._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan and "Aggregate" not in plan


def test_ranking_and_header_join_share_one_shuffle(spark, monkeypatch):
    """Most rows belong to one claim, which is spread over many tasks; the flags are those of a small table."""
    rows = [(f"t{i:04}", "busy" if i % 3 else f"c{i % 90}", D(2024, 1, 1 + i % 9), "Payment", str(i % 40)) for i in range(900)]
    rows += [(f"u{i}", "busy", D(2024, 1, 1), "Payment", "7") for i in range(300)] + [("v", "unknown", D(2024, 1, 1), "Payment", "7")]
    table = spark.createDataFrame([(*r, None, None) for r in rows], "transaction_id string, claim_id string, transaction_date date, transaction_type string, amount string, _loaded_at timestamp, _source_file string")
    heads = [(c, "a", "A", 2024, D(2023, 12, 1)) for c in ["busy", *(f"c{i}" for i in range(90))]]
    claims = spark.createDataFrame(heads, "claim_id string, account_id string, rating_group string, accident_year int, report_date date")
    plain = sorted(map(str, cleaning.flag_transactions(table, claims).collect()))
    monkeypatch.setattr(cleaning, "SPLIT_ROWS", 10)
    monkeypatch.setattr(cleaning, "LARGE_SHARE", 0.1)
    flagged = cleaning.flag_transactions(table, claims.hint("merge"))
    assert sorted(map(str, flagged.collect())) == plain
    plan = cleaning.flag_transactions(table, claims.hint("merge"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(claim_id#\d+, _range#\d+, \d+\)", plan)) == 2  # the ledger and the headers
    assert not re.search(r"hashpartitioning\(claim_id#\d+, \d+\)", plan)


def test_contract_tests_rank_the_ledger_once(spark, sf0001):
    assert "row_number" not in jobs.mart_contract_tests(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()


def test_claims_are_summed_in_one_shuffle(spark):
    rows = [(f"t{i}", f"c{i % 7}", D(2024, 1, 1 + i % 5), ("Payment", "CaseReserveEstimate", None)[i % 3], i) for i in range(200)]
    valid = spark.createDataFrame(rows, "transaction_id string, claim_id string, transaction_date date, transaction_type string, amount int").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    totals = marts.claim_totals(marts.single_totals(valid))
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    by_day = marts.claim_totals(marts.daily_totals(valid))
    assert totals.dtypes == by_day.dtypes and sorted(totals.collect()) == sorted(by_day.collect())


def test_case_reserves_read_the_ledger_once(spark, sf0001):
    for job in (studies.case_reserve_runoff_by_handler, studies.unreported_reserve):
        assert "transaction_type" not in job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()


def test_years_give_the_run_off_of_days(spark):
    rows = [(f"t{i:03}", f"c{i % 7}", D(2018 + i % 8, 1 + i % 12, 1 + i % 28), ("Payment", "CaseReserveEstimate")[i // 7 % 2], i) for i in range(400)]
    valid = spark.createDataFrame(rows, "transaction_id string, claim_id string, transaction_date date, transaction_type string, amount int").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    heads = spark.createDataFrame([(f"c{i}", "a", "A", 2018, D(2023, 6, 1) if i % 3 == 0 else None) for i in range(7)], "claim_id string, account_id string, rating_group string, accident_year int, close_date date")
    days = marts.daily_totals(valid).join(heads, "claim_id")
    found, expected = (sorted(case_reserves.runoff(df).collect()) for df in (marts.yearly_totals(days), days))
    assert found == expected and len(found) > 20
