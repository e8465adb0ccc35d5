"""The simulated distribution of reserves, against the lognormal's own figures."""

from math import erf, exp, log, sqrt

import pytest

from lossdev.operators import reliability

TERMS = {"adc_attachment_pct": 1.1, "adc_exhaustion_pct": 1.5}
SCHEMA = "account_id string, rating_group string, accident_year int, reserve double, standard_error double, p50 string"


def below(x, mean, deviation):
    """Share of a lognormal below x."""
    variance = log(1 + (deviation / mean) ** 2)
    return 0.5 * (1 + erf((log(x / mean) + variance / 2) / sqrt(2 * variance)))


def excess(x, mean, deviation):
    """Mean of what a lognormal exceeds x by."""
    variance = log(1 + (deviation / mean) ** 2)
    normal = lambda z: 0.5 * (1 + erf(z / sqrt(2)))
    d = (log(mean / x) + variance / 2) / sqrt(variance)
    return mean * normal(d) - x * normal(d - sqrt(variance))


def test_distribution(spark):
    rows = [
        ("one", "A", 2024, 1000.0, 400.0, "x"), ("one", "A", 2020, 0.0, 0.0, "x"),
        ("sure", "A", 2024, 500.0, 0.0, "x"), ("sure", "B", 2024, 100.0, 0.0, "x"),
        ("open", "A", 2024, 500.0, None, "x"), ("open", "B", 2024, 100.0, 5.0, "x"),
        ("less", "A", 2024, -1000.0, 400.0, "x"),
    ]
    errors = spark.createDataFrame(rows, SCHEMA)
    simulate = lambda df, seed=42: {r[0]: tuple(r)[1:] for r in reliability.reserve_distribution(df, TERMS, seed).collect()}
    found = simulate(errors)
    booked, *points, attach, exhaust, recovery = found["one"]
    assert booked == 1000
    for point, share, room in zip(points, (0.5, 0.75, 0.95, 0.995), (0.01, 0.01, 0.01, 0.002), strict=True):
        assert abs(below(point, 1000, 400) - share) < room
    assert attach == pytest.approx(1 - below(1100, 1000, 400), abs=0.01)
    assert exhaust == pytest.approx(1 - below(1500, 1000, 400), abs=0.01)
    assert recovery == pytest.approx(excess(1100, 1000, 400) - excess(1500, 1000, 400), abs=4)
    assert found["sure"] == (600, 600, 600, 600, 600, 0, 0, 0)
    assert found["open"] == (None,) * 8
    assert found["less"][0] == -1000 and found["less"][1] < 0
    assert simulate(errors.repartition(5)) == found
    assert simulate(errors, 7)["one"] != found["one"]
    assert simulate(errors.limit(0)) == {}


def test_accounts_are_simulated_in_several_tasks(spark):
    """Accounts have few rows each, but much work."""
    rows = [(f"account {i}", "A", 2024, 1000.0, 400.0, "x") for i in range(40)]
    found = reliability.reserve_distribution(spark.createDataFrame(rows, SCHEMA), TERMS)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
