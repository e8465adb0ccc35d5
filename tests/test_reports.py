"""Portfolio reports on a few made-up cohorts whose answers can be worked out by hand."""

import datetime as dt
import math

import pytest

from lossdev.operators import marts, reports, triangle

COHORT = "account_id string, rating_group string, accident_year int"


@pytest.fixture(scope="module")
def premium(spark):
    """Thousands of earned premium; 2022 has premium but no results."""
    return spark.createDataFrame([("K", "A", 2023, 2.0), ("K", "B", 2023, 1.0), ("K", "A", 2022, 4.0)], f"{COHORT}, earned_premium_000 double")


@pytest.fixture(scope="module")
def groups(spark):
    return spark.createDataFrame([("A", 0.25), ("B", 0.1)], "rating_group string, expense_ratio double")


def test_exceptions_with_subtotals(spark):
    rows = spark.createDataFrame([("t", "x"), ("t", "x"), ("t", "y"), ("u", "x")], "source_table string, rule_name string")
    found = {(r.source_table, r.rule_name): r.exception_count for r in reports.exception_summary(rows).collect()}
    assert found == {("t", "x"): 2, ("t", "y"): 1, ("u", "x"): 1, ("t", None): 3, ("u", None): 1, (None, None): 4}


@pytest.mark.parametrize("piece", [4096, 3])
def test_density_is_a_sum_of_bells_on_whole_days(spark, monkeypatch, piece):
    """Also when the days are cut into pieces."""
    monkeypatch.setattr(reports, "PIECE_DAYS", piece)
    days = [10, 12, 12, 20]
    rows = spark.createDataFrame([("K", "A", d, None) for d in days] + [("K", "B", 5, None)], "account_id string, rating_group string, time_to_settle_days int, open_claim_age_days int")
    found = {r.day: r.density for r in reports.duration_density(rows).collect()}
    # Quartiles 11.5 and 14, so the range between them (2.5 / 1.34) is under the standard deviation.
    h = 1.06 * (2.5 / 1.34) * 4**-0.2
    want = {t: sum(math.exp(-(((t - x) / h) ** 2) / 2) for x in days) / (4 * h * math.sqrt(2 * math.pi)) for t in range(10, 21)}
    assert found == pytest.approx(want)


def test_a_single_odd_date_leaves_the_other_densities_alone(spark):
    days = [*range(50)] * 3 + [-700_000]
    rows = spark.createDataFrame([("K", "A", d, None) for d in days], "account_id string, rating_group string, time_to_settle_days int, open_claim_age_days int")
    found = reports.duration_density(rows)
    assert found.count() == 700_050 and found.where("density > 0 and day between -699000 and -1000").isEmpty()
    h = 1.06 * (25 / 1.34) * 151**-0.2  # quartiles 12 and 37
    want = sum(math.exp(-(((25 - x) / h) ** 2) / 2) for x in days) / (151 * h * math.sqrt(2 * math.pi))
    assert found.where("day = 25").first()["density"] == pytest.approx(want)


def test_calendar_covers_whole_years(spark):
    day = dt.date
    claims = spark.createDataFrame([(day(2023, 5, 1), day(2023, 6, 1), None)], "accident_date date, report_date date, close_date date")
    txns = spark.createDataFrame([(day(2024, 2, 29),)], "transaction_date date")
    dates = marts.date_dim(claims, txns)
    assert dates.count() == dates.distinct().count() == 365 + 366
    assert tuple(dates.where("Date = '2024-02-29'").first()) == (day(2024, 2, 29), 2024, 2, "February", 1, "Qtr 1", 29)


def test_link_ratios_stand_beside_the_pooled_factor(spark):
    paid = [("K", "A", 2022, 12, 100.0), ("K", "A", 2022, 24, 150.0), ("K", "A", 2023, 12, 300.0), ("K", "A", 2023, 24, 330.0)]
    tri = spark.createDataFrame(paid, f"{COHORT}, dev_age_months int, cumulative_paid double")
    found = {r.accident_year: (r.age_from, r.ratio, r.pooled_ldf) for r in triangle.link_ratios(tri, triangle.development_factors(tri)).collect()}
    assert found == {2022: (12, pytest.approx(1.5), pytest.approx(1.2)), 2023: (12, pytest.approx(1.1), pytest.approx(1.2))}


def test_claim_clock_ages_payments_from_their_own_accident(spark):
    day = dt.date
    rows = [("K", "A", 2022, day(2022, 12, 1), day(2023, 2, 1), 10.0), ("K", "A", 2022, day(2022, 1, 1), day(2024, 6, 1), 5.0)]
    payments = spark.createDataFrame(rows, f"{COHORT}, accident_date date, transaction_date date, amount double")
    cells = {r.dev_age_months: (r.incremental_paid, r.cumulative_paid) for r in triangle.clock_triangle(payments).collect()}
    assert cells[12] == (10.0, 10.0) and cells[36] == (5.0, 15.0)
    assert all(v == (None, None) for age, v in cells.items() if age not in (12, 36))
