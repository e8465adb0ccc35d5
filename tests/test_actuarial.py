"""The actuarial operators on small cases worked out by hand, with round numbers chosen so that each step can be followed."""

import pytest
from pyspark.sql import functions as F

from lossdev.operators import reinsurance, triangle

SEGMENT = "account_id string, rating_group string"
PAID = f"{SEGMENT}, accident_year int, dev_age_months int, cumulative_paid double"


def paid(spark, years):
    """A triangle from {year: paid at 12, 24, ... months}."""
    return spark.createDataFrame([("K", "B", y, 12 * i, float(v)) for y, row in years.items() for i, v in enumerate(row, 1)], PAID)


def test_factors_weigh_years_by_volume_and_chain_to_the_last_age(spark):
    tri = paid(spark, {2020: [80, 120, 150, 165, 165, 198], 2024: [20, 80]})
    links = triangle.development_factors(tri)
    assert {r.age_from: r.ldf for r in links.collect()} == pytest.approx({12: 200 / 100, 24: 1.25, 36: 1.1, 48: 1.0, 60: 1.2})
    chained = {r.dev_age_months: r.cdf for r in triangle.cumulative_factors(links).collect()}
    assert chained == pytest.approx({12: 3.3, 24: 1.65, 36: 1.32, 48: 1.2, 60: 1.2, 72: 1.0})


def test_a_gap_in_the_chain_stops_the_job(spark):
    with pytest.raises(Exception, match="missing development factor"):
        triangle.cumulative_factors(triangle.development_factors(paid(spark, {2023: [7, 8, 9]}))).collect()


@pytest.mark.parametrize(("years", "points", "trend"), [((2021, 2022, 2023), 3, 0.25), ((2021,), 1, None)])
def test_severity_trend_at_the_common_age(spark, years, points, trend):
    """Mean claims of 200, 250 and 312.50 at 24 months; the older years are also known at 36."""
    rows = {2021: [300, 800, 900], 2022: [200, 500, 700], 2023: [900, 2500]}
    claims = {2021: 4, 2022: 2, 2023: 8}
    tri = paid(spark, {y: rows[y] if len(years) > 1 else rows[y][:2] for y in years})
    counts = spark.createDataFrame([("K", "B", y, claims[y]) for y in years], f"{SEGMENT}, accident_year int, n bigint")
    mature = triangle.mature_years(tri, 3)
    common = triangle.common_maturity(tri, mature)
    assert common.first().common_age == 24
    found = triangle.severity_trend(tri, tri, mature, common, counts).first()
    assert found.n_points == points
    assert found.trend == (None if trend is None else pytest.approx(trend))


BASIS = (
    f"{SEGMENT}, accident_year int, paid_to_date double, latest_dev_age_months int, cdf double, on_level_premium double, "
    "tf double, z double, is_mature boolean, n_mature_years int, plan_loss_ratio double, ext_tail_factor double"
)


def basis(spark, tail=1.25):
    return spark.createDataFrame(
        [("K", "B", 2024, 900.0, 24, 1.2, 1485.0, 1.1, 0.5, True, 1, 0.6, tail), ("K", "B", 2025, 400.0, 12, 2.0, 1600.0, 1.0, 0.5, False, 1, 0.6, tail)], BASIS
    )


def cover(spark):
    terms = {"adc_attachment_pct": 1.1, "adc_exhaustion_pct": 1.5, "adc_rate_on_line": 0.1}
    booked = spark.createDataFrame([("K", "BornhuetterFerguson", "Base", 200.0)], "account_id string, method string, scenario string, reserve double")
    return reinsurance.cover_terms(booked, terms)


def test_cover_pays_between_attachment_and_exhaustion(spark):
    c = cover(spark).first()
    assert [c.attachment, c.exhaustion, c.adc_limit, c.premium] == pytest.approx([220, 300, 80, 8])
    pay = lambda reserve: reinsurance.recovery(F.lit(reserve), F.lit(220.0), F.lit(80.0))
    assert list(spark.range(1).select(pay(210.0), pay(250.0), pay(400.0)).first()) == pytest.approx([0, 30, 80])


def test_breakeven_is_the_shock_that_exhausts_the_cover(spark):
    unpaid = lambda lag, amount: spark.createDataFrame([("K", "BornhuetterFerguson", [(lag, amount)])], "account_id string, booked_method string, terms array<struct<lag:double,u:double>>")
    found = reinsurance.breakeven_shock(unpaid(1.0, 200.0), cover(spark))
    assert found.first().breakeven_shock == pytest.approx(0.5, abs=1e-5)
    value = reinsurance.cover_valuation(unpaid(1.0, 200.0), cover(spark), found, 0.2).collect()
    assert {r.scenario: r.recovery for r in value} == pytest.approx({"Assumed stress": 20, "Breakeven": 80}, rel=1e-4)
    assert reinsurance.breakeven_shock(unpaid(0.0, 310.0), cover(spark)).first().breakeven_shock == 0.0
    with pytest.raises(Exception, match="breakeven shock above"):
        reinsurance.breakeven_shock(unpaid(0.0, 200.0), cover(spark)).collect()
