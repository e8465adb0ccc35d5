"""Reports on stored runs and studies of the reserves' reliability."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lossdev.config import BookConfig
from lossdev.operators import history, reliability, triangle
from lossdev.plans import jobs, stored_runs, stored_runs_sql, studies
from tests.compare import duck, norm, rows_of_duck, rows_of_spark

STATED = {
    stored_runs.history_results: stored_runs_sql.HISTORY_RESULTS,
    stored_runs.promoted_run_report: stored_runs_sql.PROMOTED_RUN_REPORT,
    stored_runs.compare_runs: stored_runs_sql.COMPARE_RUNS,
    stored_runs.book_overview: stored_runs_sql.BOOK_OVERVIEW,
    studies.payments_above_reserve: stored_runs_sql.PAYMENTS_ABOVE_RESERVE,
    studies.incurred_triangle: stored_runs_sql.INCURRED_TRIANGLE,
    studies.case_reserve_runoff: stored_runs_sql.CASE_RESERVE_RUNOFF,
    studies.reserve_standard_error: stored_runs_sql.RESERVE_STANDARD_ERROR,
}


def near(rows):
    """Sums of floats in another order differ in their last digits."""
    return sorted((tuple(round(v, 3) if isinstance(v, float) and abs(v) > 1 else float(f"{v:.5g}") if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job", STATED, ids=lambda f: f.__name__)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, job, which):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    columns, expected = rows_of_duck(duck(folder), STATED[job])
    assert columns == df.columns and len(expected) > 0
    assert near(rows_of_spark(df)) == near(expected)


def test_all_views_agree_on_one_promoted_run(spark, odd):
    views = [f(spark, odd).where("is_promoted").select("run_id").distinct().collect() for f in (
        stored_runs.history_results, stored_runs.history_valuations, stored_runs.history_parameters, stored_runs.history_registry)]
    assert views[0] == views[1] == views[2] == views[3] and len(views[0]) == 1


def runs(spark):
    registry = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "run_id string")
    log = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "a"), (5, "a"), (6, "stopped")], "promotion_seq long, run_id string")
    return registry, log


def test_promotions_of_known_runs_count(spark):
    registry, log = runs(spark)
    assert history.promoted_run_id(log, registry) == "a" and history.run_before(log, registry, "a") == "c"
    assert history.promoted_run_id(log.where("run_id = 'stopped'"), registry) is None
    with pytest.raises(ValueError, match="unknown run id: x"):
        history.require_runs(registry, "a", "x")


def test_swapped_runs_flip_the_sign_and_null_is_a_value(spark, sf0001):
    before, after = (r[0] for r in stored_runs.history_results(spark, sf0001).select("run_id").distinct().orderBy("run_id").limit(2).collect())
    there, back = (stored_runs.compare_runs(spark, sf0001, *pair).collect() for pair in ((before, after), (after, before)))
    change = lambda rows, sign: {r[:4]: norm(r["reserve_change"] and sign * r["reserve_change"]) for r in rows}
    assert change(there, 1) == change(back, -1) and any(change(there, 1).values())
    rows = [("a", "p", 1.0), ("b", "p", None), ("a", "q", None), ("b", "q", None), ("b", "r", None), ("a", "s", 2.0), ("b", "s", 2.0)]
    table = spark.createDataFrame([(r, n, None, None, v) for r, n, v in rows], "run_id string, parameter_name string, account_id string, rating_group string, value double")
    found = {r["parameter_name"]: (r["values_before"], r["values_after"]) for r in history.compare_parameters(table, "a", "b").collect()}
    assert found == {"p": ([1.0], [None]), "r": ([], [None])}


def test_declared_tests_count_planted_faults(spark, tmp_path):
    columns = {
        "run_registry": "run_id string, invocation_id string, trend_source string, run_timestamp timestamp, label string, is_promoted boolean",
        "stored_parameters": "run_id string, parameter_name string, account_id string, rating_group string, value double",
        "stored_valuations": "run_id string, account_id string, booked_method string, scenario string, adc_limit double",
        "stored_results": "run_id string, account_id string, rating_group string, accident_year int, method string, scenario string, ultimate double",
    }
    rows = {
        "run_registry": [("a", None, "Assumed", None, None, True), ("a", "i", "other", None, None, None), ("b", "i", None, None, None, False)],
        "stored_parameters": [(None, "p", None, None, 1.0)],
        "stored_valuations": [("a", "K", "ChainLadder", "s", None), ("a", "K", "ChainLadder", "s", 1.0), ("a", "K", "chainladder", "s", 1.0)],
        "stored_results": [("a", "K", "A", 2020, "ChainLadder", "Base", None)] * 3 + [("a", "K", "D", 2020, "x", "base", 1.0)],
    }
    for name in rows:
        spark.createDataFrame(rows[name], columns[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = stored_runs.validate_run_history(spark, str(tmp_path)).collect()
    assert len(found) == 18 and all(r["success"] == (r["failures"] == 0) for r in found)
    assert {(r["table_name"], r["test"], r["tested_columns"]): r["failures"] for r in found if r["failures"]} == {
        ("run_registry", "not_null", "invocation_id"): 1, ("run_registry", "not_null", "is_promoted"): 1, ("run_registry", "accepted_values", "trend_source"): 1,
        ("run_registry", "unique", "run_id"): 1, ("stored_parameters", "not_null", "run_id"): 1, ("stored_valuations", "not_null", "adc_limit"): 1,
        ("stored_valuations", "accepted_values", "booked_method"): 1, ("stored_valuations", "unique", "run_id, account_id, scenario, booked_method"): 1,
        ("stored_results", "not_null", "ultimate"): 3, ("stored_results", "accepted_values", "rating_group"): 1, ("stored_results", "accepted_values", "scenario"): 1,
        ("stored_results", "accepted_values", "method"): 1, ("stored_results", "unique", "run_id, account_id, rating_group, accident_year, method, scenario"): 1,
    }


def test_forecast_payments_add_up_to_the_booked_reserve(spark, sf001):
    rows = studies.payment_forecast(spark, sf001)
    assert rows.where("expected_payment < -1e-6").isEmpty()
    key = ["account_id", "rating_group", "accident_year"]
    booked = {r[:3]: r["reserve"] for r in jobs.reserve_results(spark, sf001).where("scenario = 'Base' and method = 'BornhuetterFerguson' and accident_year > 2020").select(*key, "reserve").collect()}
    found = {r[:3]: r["total"] for r in rows.groupBy(*key).agg(F.sum("expected_payment").alias("total")).collect()}
    assert found == {k: v if v is None else pytest.approx(v) for k, v in booked.items()} and any(found.values())
    ends = rows.where("payment_year = accident_year + 5").collect()
    assert ends and all(r["reserve_left"] is None or abs(r["reserve_left"]) < 1e-6 for r in ends)


def test_each_book_has_its_own_history(spark, sf0001, odd):
    """Both books share the warehouse; a run of one never shows in the other."""
    made = jobs.reserving_run(spark, sf0001, "assumed", when=dt.datetime(2031, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)).first()["run_id"]
    assert jobs.promote_run(spark, sf0001).where("is_promoted").first()["run_id"] == made
    other = jobs.promote_run(spark, odd)
    assert other.where(other["run_id"] == made).isEmpty() and other.where("is_promoted").count() >= 1


def test_standard_error_worked_out_by_hand(spark):
    """Three years at ages 12 to 36 of a book with three ages."""
    config = BookConfig(ages=(12, 24, 36))
    cells = [(2023, 12, 100), (2023, 24, 150), (2023, 36, 165), (2024, 12, 200), (2024, 24, 320), (2025, 12, 150)]
    tri = spark.createDataFrame([("K", "A", *c) for c in cells], "account_id string, rating_group string, accident_year int, dev_age_months int, cumulative_paid int")
    found = reliability.reserve_standard_error(tri, triangle.latest_diagonal(tri), triangle.development_factors(tri, config), config)
    rows = {r["accident_year"]: r for r in found.collect()}
    f, g = 470 / 300, 165 / 150
    assert rows[2025]["ultimate"] == pytest.approx(150 * f * g) and rows[2024]["reserve"] == pytest.approx(320 * g - 320)
    assert rows[2023]["standard_error"] == 0 and rows[2024]["standard_error"] is None  # one year and no earlier variances


def test_payments_meet_the_last_estimate_of_an_earlier_day(spark):
    case, pay = "CaseReserveEstimate", "Payment"
    rows = [
        ("t1", "a", 1, case, 100), ("t2", "a", 2, pay, 101), ("t3", "a", 3, case, 500), ("t4", "a", 3, pay, 102), ("t5", "a", 4, pay, 400),
        ("t6", "b", 1, pay, 9), ("t7", "b", 2, case, 0), ("t8", "b", 3, pay, 1), ("t9", "b", 4, case, 50), ("u1", "b", 4, case, 5), ("u2", "b", 5, pay, 6), ("u2", "b", 5, pay, 6),
    ]
    table = spark.createDataFrame([(t, c, "K", dt.date(2024, 1, d), kind, a) for t, c, d, kind, a in rows], "transaction_id string, claim_id string, account_id string, transaction_date date, transaction_type string, amount int")
    table = table.withColumn("amount", table["amount"].cast("decimal(18,2)"))
    found = reliability.payments_above_reserve(table)
    assert sorted((r["transaction_id"], r["prior_reserve"], r["ratio"]) for r in found.collect()) == [("t2", 100, 1.01), ("t4", 100, 1.02), ("t8", 0, None), ("u2", 5, 1.2), ("u2", 5, 1.2)]
    log = spark.createDataFrame([("claims_transactions", k, "decimal_point_error") for k in ("t8", "t5", "t5")], "table_name string, key string, issue_type string")
    scores = {r["multiple"]: (r["flagged"], r["logged"], r["matched"], r["recall"], r["precision"]) for r in reliability.score_payments(found, log, (1, 2)).collect()}
    assert scores == {1: (4, 2, 1, 0.5, 0.25), 2: (1, 2, 1, 0.5, 1.0)}
