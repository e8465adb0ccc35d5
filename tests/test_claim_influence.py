"""The effect of single claims on the reserve, against a triangle built again without each claim."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from lossdev.operators import influence

SCHEMA = ("claim_id string, transaction_date date, paid decimal(18,2), payments long, account_id string, rating_group string, accident_year int, "
          "own_1 string, latest string")  # fmt: skip


def reserve(payments):
    """Chain Ladder reserve of (claim, accident year, payment year, amount) rows, by hand; None where a factor is missing."""
    cells = {}
    for year in {p[1] for p in payments}:
        for age in range(1, min(2025 - year + 1, 6) + 1):
            seen = [p[3] for p in payments if p[1] == year and max(p[2], year, 2020) - year + 1 <= age]
            if seen:
                cells[year, age] = sum(seen)
    factors = {}
    for age in range(1, 6):
        pairs = [(cells[y, a], cells[y, a + 1]) for y, a in cells if a == age and (y, a + 1) in cells]
        below = sum(p[0] for p in pairs)
        factors[age] = float(sum(p[1] for p in pairs)) / float(below) if below else None
    total = 0.0
    for year in {y for y, _ in cells}:
        latest = max(a for y, a in cells if y == year)
        needed = [factors[a] for a in range(latest, 6)]
        if None in needed:
            return None
        ultimate = float(cells[year, latest])
        for factor in needed:
            ultimate *= factor
        total += ultimate - float(cells[year, latest])
    return total


def made_up(seed, claims, years):
    draw = random.Random(seed)
    rows = []
    for c in range(claims):
        year = draw.choice(years)
        for _ in range(draw.randint(1, 3)):
            rows.append((f"{seed}-{c}", year, min(2025, year + draw.randint(0, 7)), Decimal(draw.randint(100, 99999)) / 100))
    return rows


def test_equals_a_triangle_without_the_claim(spark):
    # The first book is full, the second has few claims, so that cohorts and factors go with them, the third a single claim.
    books = {"full": made_up(1, 60, range(2018, 2026)), "thin": made_up(2, 7, range(2020, 2026)), "one": [("3-0", 2020, 2021, Decimal(5))], "old": [("4-0", 2010, 2021, Decimal(5))]}
    days = [(c, dt.date(paid, 1 + i % 12, 1), amount, 1, account, "A", year, "x", "y") for account, rows in books.items() for i, (c, year, paid, amount) in enumerate(rows)]
    days += [("dropped", dt.date(2024, 1, 1), Decimal(1), 1, "full", "Unclassified", 2024, "x", "y"), ("unpaid", dt.date(2024, 1, 1), None, 0, "full", "A", 2024, "x", "y")]
    groups = spark.createDataFrame([("A",)], "rating_group string")
    found = {r["claim_id"]: r for r in influence.claim_influence(spark.createDataFrame(days, SCHEMA), groups).collect()}
    assert set(found) == {p[0] for p in itertools.chain(*books.values())}
    for rows in books.values():
        whole = reserve(rows)
        for claim in {p[0] for p in rows}:
            without = reserve([p for p in rows if p[0] != claim])
            row = found[claim]
            assert row["paid"] == sum(p[3] for p in rows if p[0] == claim)
            assert row["reserve"] == (whole if whole is None else pytest.approx(whole, abs=1e-6)), claim
            assert row["reserve_without"] == (without if without is None else pytest.approx(without, abs=1e-6)), claim
            assert (row["influence"] is None) == (whole is None or without is None)


def test_no_claims(spark):
    assert influence.claim_influence(spark.createDataFrame([], SCHEMA), spark.createDataFrame([("A",)], "rating_group string")).count() == 0
