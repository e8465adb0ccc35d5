"""Raw tables landed from CSV files. The dirty texts are made up for the tests."""

import csv

import pytest
from pyspark.sql import functions as F

from lossdev.plans import jobs
from lossdev.sources import schemas
from lossdev.sources.tables import read_written

TEXTS = [
    "12.50", "N/A", "-", "", " 7.00 ", "1,234.50", 'say "what"', '"', '""', "line\nbreak", "cr\r\nlf", "\rlone", "\\", 'back\\"slash', "tab\t",
    "#note", "naïve ✓", "'", "null", "NULL", "x" * 5000, ",", "a,b\n\"c\"", "1e5",
]


def write_extract(folder, transactions, header=None):
    """The four files, quoted where a text needs it; an empty text is quoted, None leaves its field empty."""
    folder.mkdir()
    for name, schema in schemas.RAW_TABLES.items():
        names = [f.name for f in schema.fields if not f.name.startswith("_")]
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
            writer.writerow(header if header and name == "claims_transactions" else names)
            writer.writerows(transactions if name == "claims_transactions" else [])


def test_every_text_lands_as_it_stood(spark, tmp_path):
    rows = [(f"TX-{i}", f"CLM {t}", "2024-05-06", "Payment", t) for i, t in enumerate(TEXTS)]
    rows += [rows[3], ("TX-x", "C", None, "Payment", None)]
    write_extract(tmp_path / "in", rows)
    landed = jobs.land_csv_extract(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    found = landed.select("transaction_id", "claim_id", F.col("transaction_date").cast("string"), "transaction_type", "amount").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([*rows[:-1], (*rows[-1][:4], "")], key=repr)
    assert {r[0] for r in landed.select("_source_file").distinct().collect()} == {"claims_transactions.csv"}
    assert landed.where("_loaded_at is null").isEmpty() and landed.schema == schemas.CLAIMS_TRANSACTIONS


def test_a_changed_header_stops_the_landing_and_leaves_the_old_tables(spark, tmp_path):
    first = [("TX-1", "C", "2024-05-06", "Payment", "1")]
    write_extract(tmp_path / "a", first)
    jobs.land_csv_extract(spark, str(tmp_path / "a"), str(tmp_path / "out"))
    write_extract(tmp_path / "b", first * 2, ["claim_id", "transaction_id", "transaction_date", "transaction_type", "amount"])
    with pytest.raises(Exception, match="(?i)header"):
        jobs.land_csv_extract(spark, str(tmp_path / "b"), str(tmp_path / "out"))
    assert read_written(spark, str(tmp_path / "out"), "claims_transactions").count() == 1
    write_extract(tmp_path / "c", first * 3)
    jobs.land_csv_extract(spark, str(tmp_path / "c"), str(tmp_path / "out"))
    assert read_written(spark, str(tmp_path / "out"), "claims_transactions").count() == 3
