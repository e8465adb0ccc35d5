"""A made-up book whose figures can be worked out by hand.

One claim for each accident year from 2020 to 2025 pays 100 in its first year and 100 in its second, so paid
doubles from 12 to 24 months and stays. Each year earns a premium of 1,000, and nothing trends.
"""

import datetime as dt
from decimal import Decimal

import pytest

from lossdev.operators import marts
from lossdev.plans import jobs
from lossdev.sources import schemas, tables
from lossdev.sources.tables import read_written

YEARS = range(2020, 2026)
GLOBALS = {
    "loss_trend": 0.0, "cred_full": 4.0, "cred_mature_years": 3.0, "ext_tail_lag_years": 1.0, "ext_inflation_shock": 0.1,
    "adc_attachment_pct": 1.05, "adc_exhaustion_pct": 1.3, "adc_rate_on_line": 0.1,
}


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    folder, day, load = str(tmp_path_factory.mktemp("book")), dt.date, (dt.datetime(2026, 1, 5), "extract")
    headers = [(f"C{y}", "K", "A", y, day(y, 1, 2), day(y, 1, 3), None, "Open", *load) for y in YEARS]
    headers.append(("C-none", "K", None, 2024, day(2024, 1, 2), day(2024, 1, 3), None, "Open", *load))
    payments = [(f"T{y}-{i}", f"C{y}", day(y + i, 3, 1), "Payment", "100.00", *load) for y in YEARS for i in (0, 1) if y + i < 2026]
    payments += [("T-copy", "C2020", day(2020, 3, 1), "Payment", "100.00", *load), ("T-bad", "C2021", day(2021, 3, 1), "Payment", "N/A", *load)]
    rows = {
        "claims_header": headers,
        "claims_transactions": payments,
        "earned_premium": [("K", y, "A", Decimal(1), *load) for y in YEARS],
        "rate_changes": [("K", y, "A", Decimal(0), *load) for y in YEARS],
        "assumptions_by_group": [("A", 0.6, 1.1, 0.25)],
        "assumptions_global": [(k, v, "") for k, v in GLOBALS.items()],
        "claims_handlers": [("H1", "N", "e", "Claims Handler", "A")],
        "run_registry": [],
    }
    for name, given in rows.items():
        spark.createDataFrame(given, schemas.ALL_TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_year(df, *columns):
    return {r["accident_year"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_basis_of_each_cohort(spark, book):
    found = by_year(jobs.reserving_basis(spark, book), "paid_to_date", "latest_dev_age_months", "cdf", "on_level_premium", "tf", "z", "is_mature")
    for year in YEARS:
        paid, cdf = (100, 2) if year == 2025 else (200, 1)
        assert found[year] == pytest.approx((paid, 12 * (2026 - year), cdf, 1000, 1, 0.75**0.5, year < 2023))
    assert by_year(jobs.mature_claim_counts(spark, book), "n") == {2020: (1,), 2021: (1,), 2022: (1,)}


def test_tail_and_inflation(spark, book):
    tail = {r["dev_age_months"]: r["cdf_tail"] for r in jobs.tail_adjustment(spark, book).collect()}
    assert tail == pytest.approx({12: 2.2, 24: 1.1, 36: 1.1, 48: 1.1, 60: 1.1, 72: 1.1})
    stress = by_year(jobs.inflation_stress(spark, book), "payment_lag_years", "uplift")
    assert {y: stress[y] for y in YEARS} == {y: pytest.approx((y - 2019, 1.1 ** (y - 2019))) for y in YEARS}


def test_cover_pays_up_to_its_limit(spark, book):
    row = jobs.cover_summary(spark, book, "ChainLadder").first()
    stressed = 120 * 1.1**6 + sum(20 * 1.1**lag for lag in range(1, 6))
    terms = ("booked_reserve", "attachment", "exhaustion", "adc_limit", "premium", "stressed_reserve", "recovery", "net_benefit")
    assert [row[c] for c in terms] == pytest.approx([100, 105, 130, 25, 2.5, stressed, 25, 22.5])


def test_exceptions_name_what_was_repaired_or_set_aside(spark, book):
    found = {(r["source_table"], r["key"]) for r in jobs.exception_log(spark, book).collect()}
    # Of two copies the one with the greater id is set aside.
    assert found == {("claims_transactions", "T2020-0"), ("claims_transactions", "T-bad"), ("claims_header", "C-none")}


def test_a_copied_payment_distorts_its_cells(spark, book):
    cells = {(r["accident_year"], r["dev_age_months"]): (r["diff"], r["pct"]) for r in jobs.triangle_distortion(spark, book).collect() if r["diff"]}
    assert cells == {(2020, 12): (100, 100), (2020, 24): (100, 50)}


def test_totals_of_stored_runs_are_read_not_made_again(spark, book, tmp_path):
    totals = lambda: sorted(map(tuple, jobs.run_totals(spark, book, str(tmp_path)).collect()))
    first = totals()
    assert len(first) == 12 and len({r[0] for r in first}) == 2  # two runs, three methods, two scenarios
    assert {r[4:] for r in first if r[2:4] == ("ChainLadder", "Base")} == {(1200.0, 100.0)}
    assert totals() == first


def test_marts_stay_readable_when_a_rebuild_stops(spark, book, tmp_path, monkeypatch):
    cells = jobs.build_marts(spark, book, str(tmp_path))
    assert {(r["accident_year"], r["dev_age_months"]): int(r["cumulative_paid"]) for r in cells.collect()} == {
        (y, 12 * k): 100 if k == 1 else 200 for y in YEARS for k in range(1, 2027 - y)}
    before = sorted(map(str, read_written(spark, str(tmp_path), "claim_fact").collect()))
    assert len(before) == 7

    def stops(*_):
        raise OSError("disk gone")

    monkeypatch.setattr(marts, "paid_triangle", stops)
    with pytest.raises(OSError):
        jobs.build_marts(spark, book, str(tmp_path))
    assert sorted(map(str, read_written(spark, str(tmp_path), "claim_fact").collect())) == before


@pytest.fixture
def with_load(spark, book, tmp_path):
    """Stores the book with further claims and payments of a second load; returns its folder."""
    load = (dt.datetime(2026, 2, 1), "extract")

    def store(headers, payments):
        folder, more = str(tmp_path / "loaded"), {"claims_header": headers, "claims_transactions": payments}
        for name in ("claims_header", "claims_transactions", "earned_premium", "rate_changes", "claims_handlers"):
            rows = spark.createDataFrame([(*r, *load) for r in more.get(name, [])], schemas.ALL_TABLES[name])
            spark.read.parquet(f"{book}/{name}.parquet").unionByName(rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return store


def test_a_load_moves_its_cohorts_and_updates_the_marts(spark, with_load, tmp_path):
    day = dt.date
    headers = [("C-new", "K", "A", 2024, day(2024, 5, 1), day(2024, 5, 2), None, "Open")]
    payments = [("T-new", "C-new", day(2025, 3, 1), "Payment", "50.00"), ("T-again", "C2022", day(2022, 3, 1), "Payment", "100.00"), ("T-none", None, day(2022, 3, 1), "Payment", "1")]
    folder, out = with_load(headers, payments), str(tmp_path / "marts")
    moved = [tuple(r) for r in jobs.load_movement(spark, folder, out=out).collect()]
    assert moved == [("K", "A", 2024, 1, 2, 1, 2, Decimal("200.00"), Decimal("250.00"), 1000.0, 1000.0)]
    assert [tuple(r) for r in read_written(spark, out, "changed_claims").collect()] == [("C-new", "added")]
    assert {r[0] for r in read_written(spark, out, "touched_claims").collect()} == {"C-new", "C2022", None}
    rebuilt = str(tmp_path / "rebuilt")
    jobs.build_marts(spark, folder, rebuilt)
    for name in ("clean_claims", "flag_transactions", "valid_transactions", "quarantine_transactions", "clean_premium_rates", "claim_fact", "exception_log", "paid_triangle"):
        a, b = (sorted(map(str, read_written(spark, at, name).collect())) for at in (out, rebuilt))
        assert a == b, name


def test_a_load_writes_transactions_of_its_claims_only(spark, with_load, tmp_path, monkeypatch):
    """Two loads, and a third time with so many claims that all transactions are written again; each equals a rebuild."""
    out, day = str(tmp_path / "marts"), dt.date(2025, 3, 1)
    folder = with_load([], [("T-a", "C2022", day, "Payment", "50.00"), ("T-b", None, day, "Payment", "1")])
    written = lambda: spark.read.option("recursiveFileLookup", True).parquet(f"{out}/versions/flag_transactions").count()
    ledger = spark.read.parquet(f"{folder}/claims_transactions.parquet")
    of_claim = ledger.where("claim_id = 'C2022'").count()
    jobs.load_changed_claims(spark, folder, out=out)
    assert written() == ledger.count() - 2 + of_claim + 1
    more = [("T-c", "C2022", day, "Payment", "50.00", dt.datetime(2026, 3, 1), "extract"), ("T-d", "C2021", day, "Payment", "7", dt.datetime(2026, 3, 1), "extract")]
    spark.createDataFrame(more, schemas.CLAIMS_TRANSACTIONS).write.mode("append").parquet(f"{folder}/claims_transactions.parquet")
    jobs.build_marts(spark, folder, str(tmp_path / "rebuilt"))
    for few in (tables.FEW_CLAIMS, 0):
        monkeypatch.setattr(tables, "FEW_CLAIMS", few)
        jobs.load_changed_claims(spark, folder, out=out)
        for name in ("flag_transactions", "valid_transactions", "quarantine_transactions", "claim_fact", "transaction_fact", "paid_triangle"):
            a, b = (sorted(map(str, read_written(spark, at, name).collect())) for at in (out, str(tmp_path / "rebuilt")))
            assert a == b, name


def test_a_load_of_repeats_moves_nothing(spark, with_load):
    folder = with_load([], [("T2020-0", "C2020", dt.date(2020, 3, 1), "Payment", "100.00")])
    assert jobs.load_movement(spark, folder).count() == 0
