"""The raw checks, their suite and their scores on a small extract. All rows are made up for the test."""

import datetime as dt

import pytest

from lossdev.operators import checks
from lossdev.sources import schemas

DAY = dt.date(2024, 3, 1)


def table(spark, schema, rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(name) for name in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def extract(spark):
    claim = {"account_id": "K", "rating_group": "A", "accident_year": 2024, "accident_date": DAY, "report_date": DAY, "status": "Open"}
    claims = [{**claim, "claim_id": "C1"}, {**claim, "claim_id": "C2"}, {**claim, "claim_id": "C2", "rating_group": None}, {**claim, "claim_id": "C3", "report_date": None, "status": "open"}]
    pay = {"claim_id": "C1", "transaction_date": DAY, "transaction_type": "Payment"}
    txns = [
        *[{**pay, "transaction_id": f"same{i}", "amount": "10.00"} for i in range(3)],
        {**pay, "transaction_id": "text", "amount": "TBC"},
        {**pay, "transaction_id": "minus", "amount": "-5"},
        {**pay, "transaction_id": "lost", "amount": "7", "claim_id": "C9"},
        {**pay, "transaction_id": "early", "amount": "8", "transaction_date": DAY - dt.timedelta(1)},
        {**pay, "transaction_id": "kind", "amount": "9", "transaction_type": "payment"},
    ]
    cell = {"account_id": "K", "accident_year": 2024, "rating_group": "A"}
    premium = table(spark, schemas.EARNED_PREMIUM, [cell])
    rates = table(spark, schemas.RATE_CHANGES, [cell])
    return table(spark, schemas.CLAIMS_HEADER, claims), table(spark, schemas.CLAIMS_TRANSACTIONS, txns), premium, rates


def test_suite_counts_each_defect(extract):
    found = {r["check"]: r.unexpected_count for r in checks.run_check_suite(*extract).collect()}
    assert set(found) == set(checks.CHECK_ISSUE_TYPES)
    assert {c: n for c, n in found.items() if n} == {
        "claim_id_unique": 2, "rating_group_not_null": 1, "report_date_not_null": 1, "status_valid_set": 1,
        "earned_premium_not_null": 1, "transaction_type_valid_set": 1, "amount_is_numeric": 1, "no_orphan_claim_id": 1,
        "payment_amount_positive": 1, "no_date_violations": 1, "no_duplicate_transactions": 1,
    }


def test_keys_name_the_failing_rows(extract):
    keys = {}
    for r in checks.flagged_keys(*extract).where("table_name = 'claims_transactions'").collect():
        keys.setdefault(r["check"], set()).add(r.key)
    assert keys == {
        "transaction_type_valid_set": {"kind"}, "amount_is_numeric": {"text"}, "no_orphan_claim_id": {"lost"},
        "payment_amount_positive": {"minus"}, "no_date_violations": {"early"}, "no_duplicate_transactions": {"same0", "same1", "same2"},
    }


def test_scores_compare_keys_with_the_defect_log(spark, extract):
    """Two copies were planted and three rows are flagged; one of two planted texts is found."""
    log = [("claims_transactions", "duplicate_transaction", k) for k in ("same1", "same2")]
    log += [("claims_transactions", "text_placeholder", k) for k in ("text", "unseen")]
    truth = spark.createDataFrame(log, "table_name string, issue_type string, key string")
    found = {r["check"]: (r.recall, r.precision) for r in checks.score_checks(checks.flagged_keys(*extract), truth).collect()}
    assert found["no_duplicate_transactions"] == (1.0, 0.67)
    assert found["amount_is_numeric"] == (0.5, 1.0)
    assert found["payment_log_zscore_bounded"] == (None, None)


def test_log_outlier_is_flagged_within_its_group(spark, extract):
    """Forty payments of 100 and one of a million: only the last lies beyond four deviations."""
    rows = [{"transaction_id": str(i), "claim_id": "C1", "transaction_type": "Payment", "amount": "100" if i else "1000000"} for i in range(41)]
    found = checks.payment_log_outliers(table(spark, schemas.CLAIMS_TRANSACTIONS, rows), extract[0])
    assert [r.transaction_id for r in found.where("flagged").collect()] == ["0"]
