"""Invariants of the cleaning, marts and projections on the book's own tables,
plus run ids, parameters, promotion and the writing jobs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lossdev.operators import runs
from lossdev.plans import jobs
from lossdev.plans.book import Book
from lossdev.sources.tables import read_written


@pytest.fixture(scope="module")
def book(spark, sf001):
    return Book(spark, sf001)


def test_valid_plus_quarantined_is_input(book):
    n = book.raw_txns.count()
    assert book.valid.count() + book.quarantine.count() == n
    assert book.flagged.where(F.col("is_valid").isNull()).count() == 0


def test_quarantine_rules_never_empty(book):
    q = book.quarantine
    assert q.where(F.size("rules_triggered") == 0).count() == 0
    assert q.where(F.col("rule_name").isNull()).count() == 0


def test_one_clean_header_per_claim(book):
    cc = book.clean_claims
    assert cc.count() == cc.select("claim_id").distinct().count()
    assert cc.count() == book.raw_claims.select("claim_id").distinct().count()


def test_triangle_increments_add_up_and_paid_never_falls(book):
    tri = book.triangle
    tot = tri.groupBy("account_id", "rating_group", "accident_year").agg(
        F.sum("incremental_paid").alias("s"), F.max_by("cumulative_paid", "dev_age_months").alias("last")
    )
    assert tot.where(F.col("s") != F.col("last")).count() == 0
    assert tri.where(F.col("incremental_paid") < 0).count() == 0


def test_transaction_fact_claims_are_in_claim_fact(book):
    missing = book.transaction_fact.join(book.claim_fact, "claim_id", "left_anti")
    assert missing.count() == 0


def test_results_laws(book):
    r = book.results()
    base = r.where("scenario = 'Base'").select("account_id", "rating_group", "accident_year", "method", F.col("ultimate").alias("b"))
    ext = r.where("scenario = 'Extension'").select("account_id", "rating_group", "accident_year", "method", F.col("ultimate").alias("e"))
    j = base.join(ext, ["account_id", "rating_group", "accident_year", "method"])
    assert j.where(F.col("e") < F.col("b") - 1e-6).count() == 0
    assert r.where(F.col("ultimate").isNotNull() & (F.col("reserve") < -1e-6)).count() == 0
    per_cohort = r.groupBy("account_id", "rating_group", "accident_year").count()
    assert per_cohort.where("count != 6").count() == 0


def test_results_do_not_depend_on_other_accounts(spark, sf001, book):
    one = book.raw_claims.select("account_id").distinct().orderBy("account_id").first()[0]
    tables = {
        n: book.table(n).where(F.col("account_id") == one)
        for n in ["claims_header", "earned_premium", "rate_changes"]
    }
    ids = book.raw_claims.where(F.col("account_id") == one).select("claim_id")
    tables["claims_transactions"] = book.raw_txns.join(ids, "claim_id", "left_semi")
    alone = Book(spark, sf001, tables=tables).results().collect()
    together = book.results().where(F.col("account_id") == one).collect()
    key = lambda r: (r.rating_group, r.accident_year, r.method, r.scenario)
    a, t = sorted(alone, key=key), sorted(together, key=key)
    assert [key(r) for r in a] == [key(r) for r in t]
    for x, y in zip(a, t):
        assert x.ultimate == pytest.approx(y.ultimate, rel=1e-9)


def test_cover_recovery_within_limit(book):
    v = book.cover_valuation().collect()
    assert v
    terms = {(r.account_id, r.booked_method): r.terms for r in book.stress_terms().collect()}
    for r in v:
        if r.recovery is not None:
            assert -1e-6 <= r.recovery <= r.adc_limit + 1e-6
        if r.scenario == "Breakeven" and r.adc_limit and r.inflation_shock > 0:
            # The answer is the midpoint of the last bracket, at most 2 / 2**22
            # below a shock that exhausts the cover.
            t = terms[(r.account_id, r.booked_method)]
            above = sum(x.u * (1 + r.inflation_shock + 2 / 2**22) ** x.lag for x in t)
            assert min(max(above - r.attachment, 0), r.adc_limit) == pytest.approx(r.adc_limit, rel=1e-12)
            assert r.recovery <= r.adc_limit


def test_run_ids_format(spark):
    t = dt.datetime(2026, 3, 5, 14, 30, 7, tzinfo=dt.timezone.utc)
    assert runs.new_run_id("assumed", t) == "run_20260305_143007_assumed"
    assert runs.new_invocation_id(t) == "inv_20260305_143007"
    rows = runs.run_rows(spark, t, "BOTH").collect()
    assert [r.trend_source for r in rows] == ["Assumed", "Estimated"]
    assert all(r.is_promoted is False for r in rows)
    with pytest.raises(ValueError):
        runs.parse_trend_source("sideways")


def test_run_parameters_shape(spark, book):
    p = runs.run_parameters("r1", book.by_group, dict(book.globals, loss_trend=0.07), book.severity_trend)
    rows = p.collect()
    glob = [r for r in rows if r.rating_group is None and r.account_id is None]
    assert len(glob) == 8
    assert [r.value for r in glob if r.parameter_name == "loss_trend"] == [0.07]
    assert sum(1 for r in rows if r.parameter_name == "estimated_loss_trend") == book.severity_trend.count()


def test_reserving_run_appends_and_promotion_switches(spark, sf001):
    hist = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t1 = dt.datetime(2031, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    out = jobs.reserving_run(spark, sf001, "assumed", label="first", when=t1, history=hist)
    assert out.select("run_id").distinct().collect()[0][0] == "run_20310102_030405_assumed"
    for table in ["fct_reserve_results", "fct_reinsurance_valuation", "fct_reserving_run_parameters", "dim_reserving_run"]:
        assert os.path.isdir(os.path.join(hist, table))
    with pytest.raises(ValueError, match="already exists"):
        jobs.reserving_run(spark, sf001, "assumed", when=t1, history=hist)
    t2 = t1 + dt.timedelta(seconds=1)
    jobs.reserving_run(spark, sf001, "assumed", trend_override=0.08, when=t2, history=hist)
    jobs.promote_run(spark, sf001, "run_20310102_030405_assumed", history=hist)
    reg = jobs.registry(spark, sf001, hist)
    assert [r.run_id for r in reg.where("is_promoted").collect()] == ["run_20310102_030405_assumed"]
    jobs.promote_run(spark, sf001, "run_20310102_030406_assumed", history=hist)
    reg = jobs.registry(spark, sf001, hist)
    assert [r.run_id for r in reg.where("is_promoted").collect()] == ["run_20310102_030406_assumed"]
    with pytest.raises(ValueError, match="unknown run id"):
        jobs.promote_run(spark, sf001, "run_nope", history=hist)
    params = spark.read.parquet(os.path.join(hist, "fct_reserving_run_parameters"))
    used = params.where("run_id = 'run_20310102_030406_assumed' AND parameter_name = 'loss_trend'").collect()
    assert [r.value for r in used] == [0.08]


def test_land_raw_extract_keeps_rows_and_blanks_null_amounts(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = jobs.land_raw_extract(spark, odd, out)
    raw = Book(spark, odd).raw_txns
    assert landed.count() == raw.count()
    assert landed.where(F.col("amount").isNull()).count() == 0
    assert landed.where(F.col("amount") == "").count() == raw.where(F.col("amount").isNull() | (F.col("amount") == "")).count()
    for name in ["claims_header", "earned_premium", "rate_changes"]:
        assert read_written(spark, out, name).count() == Book(spark, odd).table(name).count()
