"""Slices of every fact, per-claim totals and the declared tests of stored runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lossdev.operators import marts, slices
from lossdev.plans import jobs
from lossdev.plans.book import Book
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def book(spark, sf0001):
    return Book(spark, sf0001)


def test_totals_summed_by_day_equal_those_of_the_valid_transactions(spark, odd):
    book = Book(spark, odd)
    pays = book.valid.where("transaction_type = 'Payment'").groupBy("claim_id").agg(F.sum("amount").cast("decimal(28,2)"), F.count("*"))
    assert rows_of_spark(marts.claim_paid(book.claim_totals)) == rows_of_spark(pays)
    last = F.max(F.struct("transaction_date", "transaction_id", "amount"))["amount"]
    reserves = book.valid.where("transaction_type = 'CaseReserveEstimate'").groupBy("claim_id").agg(last)
    assert rows_of_spark(marts.latest_case_reserve(book.claim_totals)) == rows_of_spark(reserves)


def test_payments_by_year_add_up(book):
    by_year = slices.star_slice(book, "transaction_fact", ["Year"]).agg(F.sum("total_paid")).first()[0]
    assert by_year == slices.star_slice(book, "claim_fact", []).first().total_paid


def test_every_fact_can_be_sliced(book):
    choice = {"paid_triangle": {"dev_age_months": 12}, "reserve_results": {"scenario": "Base", "method": "ChainLadder"}, "cover_valuation": {"scenario": "Breakeven", "booked_method": "ChainLadder"}}
    for fact in slices.FACTS:
        by = ["rule_name"] if fact == "exceptions" else ["account_id"]
        assert slices.star_slice(book, fact, by, choice.get(fact)).count() > 0


def test_methods_and_missing_dates_are_refused(book):
    with pytest.raises(ValueError, match="scenario, method"):
        slices.star_slice(book, "reserve_results", ["label"])
    with pytest.raises(ValueError, match="no date"):
        slices.star_slice(book, "premium", ["Year"])


def test_stored_run_equals_booked_totals_and_passes_its_tests(spark, sf0001, tmp_path):
    history = str(tmp_path)
    jobs.reserving_run(spark, sf0001, label="close", when=dt.datetime(2031, 1, 2, tzinfo=dt.timezone.utc), history=history)
    where = {"scenario": "Base", "method": "BornhuetterFerguson"}
    found = jobs.star_slice(spark, sf0001, ["run_id", "run_label"], where, "reserve_results", history=history).collect()
    assert [r.run_label for r in found] == ["close"]
    assert found[0].ultimate == pytest.approx(jobs.booked_totals(spark, sf0001).agg(F.sum("total_ultimate_booked")).first()[0])
    tests = jobs.mart_contract_tests(spark, sf0001, history).where("model in ('fct_reserve_results', 'fct_reinsurance_valuation', 'fct_reserving_run_parameters')")
    assert {r.failures for r in tests.collect()} == {0} and tests.count() == 13
