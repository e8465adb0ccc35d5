"""Edge cases of the cleaning rules on small rows built here (made-up claims and amounts)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lossdev.operators import cleaning, marts
from lossdev.sources import schemas

D = dt.date
TS = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)
TS2 = dt.datetime(2026, 2, 6, tzinfo=dt.timezone.utc)


def headers(spark, rows):
    return spark.createDataFrame([r + (TS, "f.csv") if len(r) == 8 else r for r in rows], schemas.CLAIMS_HEADER)


def txns(spark, rows):
    return spark.createDataFrame([r + (TS, "t.csv") for r in rows], schemas.CLAIMS_TRANSACTIONS)


def test_plain_decimal_parsing(spark):
    texts = ["1e3", "+5", ".5", " 5", "1.0\n", "0.005", "-0.005", "1,234", "12.50", "-3", "", None, "12345678901234567890"]
    t = txns(spark, [(f"TX-{i}", "CLM-1", D(2024, 1, 1), "Payment", x) for i, x in enumerate(texts)])
    got = {r.transaction_id: r.amount_numeric for r in cleaning.parse_amounts(t).collect()}
    want = [None, None, None, None, None, Decimal("0.01"), Decimal("-0.01"), None, Decimal("12.50"), Decimal("-3.00"), None, None, None]
    assert [got[f"TX-{i}"] for i in range(len(texts))] == want


def test_rule_priority_and_conservation(spark):
    h = headers(spark, [("CLM-1", "A1", "A", 2024, D(2024, 1, 1), D(2024, 1, 5), None, "Open")])
    t = txns(
        spark,
        [
            ("TX-1", "clm-1", D(2026, 3, 1), "Payment", "N/A"),  # orphan, non-numeric, late
            ("TX-2", "CLM-1", D(2024, 1, 2), "Payment", "-5"),  # negative and before report
            ("TX-3", "CLM-1", D(2024, 2, 1), "Payment", "10"),
            ("TX-4", "CLM-1", D(2024, 2, 1), "Payment", "10"),  # copy of TX-3
            ("TX-5", "CLM-1", None, "CaseReserveEstimate", "0"),  # no date
            ("TX-6", "CLM-1", D(2024, 3, 1), "CaseReserveEstimate", "-7"),  # negative reserve is fine
        ],
    )
    f = cleaning.flag_transactions(t, cleaning.clean_claims(h))
    q = {r.transaction_id: (r.rules_triggered, r.rule_name) for r in cleaning.quarantine_transactions(f).collect()}
    assert q["TX-1"] == (["orphan_claim_id", "non_numeric_amount", "date_out_of_bounds"], "orphan_claim_id")
    assert q["TX-2"] == (["negative_or_zero_payment", "date_out_of_bounds"], "negative_or_zero_payment")
    assert q["TX-4"] == (["duplicate_transaction"], "duplicate_transaction")
    assert q["TX-5"][1] == "date_out_of_bounds"
    valid = {r.transaction_id for r in cleaning.valid_transactions(f).collect()}
    assert valid == {"TX-3", "TX-6"}
    assert len(valid) + len(q) == 6


def test_header_reduction_and_median_imputation(spark):
    h = headers(
        spark,
        [
            ("CLM-1", "A1", "A", 2024, D(2024, 1, 1), D(2024, 1, 21), None, "Open"),  # lag 20
            ("CLM-2", "A1", "A", 2024, D(2024, 1, 1), D(2024, 1, 22), None, "Open"),  # lag 21
            ("CLM-3", "A1", "A", 2024, D(2024, 3, 1), None, None, "Open"),  # imputed: median 20.5 -> 20
            ("CLM-4", "A1", None, 2024, D(2024, 3, 1), None, None, "Open"),  # no group: account median
            ("CLM-5", "A1", "A", 2024, D(2024, 1, 1), D(2024, 1, 21), None, "Open"),
            ("CLM-5", "A1", "A", 2024, D(2024, 1, 1), D(2024, 1, 21), D(2024, 6, 1), "Closed", TS2, "g.csv"),
        ],
    )
    c = {r.claim_id: r for r in cleaning.clean_claims(h).collect()}
    assert len(c) == 5
    assert c["CLM-5"].status == "Closed" and c["CLM-5"].close_date == D(2024, 6, 1)
    assert c["CLM-3"].report_date == D(2024, 3, 21) and c["CLM-3"].report_date_was_imputed
    assert c["CLM-4"].rating_group == "Unclassified" and c["CLM-4"].rating_group_was_missing
    assert c["CLM-4"].report_date == D(2024, 3, 21)
    assert not c["CLM-1"].report_date_was_imputed


def test_premium_interpolation_and_rate_correction(spark):
    prem = spark.createDataFrame(
        [("A1", 2022, "B", Decimal("1200.4"), TS, "p"), ("A1", 2023, "B", None, TS, "p"), ("A1", 2024, "B", Decimal("1500.8"), TS, "p"),
         ("A1", 2025, "B", None, TS, "p")],
        schemas.EARNED_PREMIUM,
    )
    rates = spark.createDataFrame(
        [("A1", 2022, "B", Decimal("2.0"), TS, "r"), ("A1", 2023, "B", Decimal("0.25"), TS, "r"), ("A1", 2024, "B", None, TS, "r")],
        schemas.RATE_CHANGES,
    )
    r = {x.accident_year: x for x in cleaning.clean_premium_rates(prem, rates).collect()}
    assert r[2023].earned_premium_000 == Decimal("1350.6000") and r[2023].earned_premium_was_missing
    assert r[2025].earned_premium_000 is None and r[2025].earned_premium_was_missing
    assert r[2022].rate_change == Decimal("0.02") and r[2022].rate_change_was_corrected
    assert r[2023].rate_change == Decimal("0.25") and not r[2023].rate_change_was_corrected
    assert r[2024].rate_change is None and not r[2024].rate_change_was_corrected
    idx = {x.accident_year: x.cumulative_rate_index for x in marts.rate_index(cleaning.clean_premium_rates(prem, rates)).collect()}
    assert idx[2025] == idx[2024] == idx[2023] == 1.02 * 1.25


def test_as_of_snapshot_law(spark):
    h = headers(
        spark,
        [("CLM-1", "A1", "A", 2024, D(2024, 1, 1), D(2024, 1, 5), D(2025, 3, 1), "Closed"),
         ("CLM-2", "A1", "A", 2024, D(2024, 12, 1), D(2025, 2, 1), None, "Open")],
    )
    t = txns(spark, [("TX-1", "CLM-2", D(2024, 12, 20), "Payment", "5")])
    claims = cleaning.clean_claims(h)
    at_d, tx = cleaning.as_of_snapshot(claims, t, D(2024, 12, 31))
    snap = {r.claim_id: r for r in at_d.collect()}
    assert snap["CLM-1"].status == "Open" and snap["CLM-1"].close_date is None
    assert snap["CLM-2"].report_date is None
    later, _ = cleaning.as_of_snapshot(claims, t, D(2025, 6, 30))
    assert set(snap) <= {r.claim_id for r in later.collect()}
    assert tx.count() == 1


def test_whole_months(spark):
    from lossdev.functions.columns import whole_months

    r = spark.range(1).select(
        whole_months(F.lit(D(2024, 1, 31)).cast("date"), F.lit(D(2024, 2, 29)).cast("date")).alias("a"),
        whole_months(F.lit(D(2024, 1, 15)).cast("date"), F.lit(D(2025, 12, 31)).cast("date")).alias("b"),
    ).collect()[0]
    assert (r.a, r.b) == (0, 23)


def test_large_groups_of_copies_are_ranked_in_ranges(spark, monkeypatch):
    """A third of all rows are copies of one payment; nulls count as equal."""
    rows = [(f"t{i * 37 % 900:04}", "c", None if i % 2 else "Payment", "1") for i in range(900)] + [(f"u{i}", f"c{i % 400}", "Payment", None) for i in range(1200)]
    rows += [("t0001", "c", None, "1"), (None, "c", None, "1")]
    table = spark.createDataFrame([(t, c, None, k, a, "x") for t, c, k, a in rows], "transaction_id string, claim_id string, transaction_date date, transaction_type string, amount string, _range string")
    table = table.drop("_range")
    plain = sorted(map(str, cleaning.rank_duplicates(table).collect()))
    monkeypatch.setattr(cleaning, "SPLIT_ROWS", 10)
    monkeypatch.setattr(cleaning, "LARGE_SHARE", 0.1)
    ranked = cleaning.rank_duplicates(table)
    assert sorted(map(str, ranked.collect())) == plain
    assert "_range" in ranked._jdf.queryExecution().optimizedPlan().toString()
