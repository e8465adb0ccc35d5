"""Incremental landing picks up each extract file once, across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from lossdev.streaming.landing import land_new_files


def _write_csv(path, rows):
    with open(path, "w") as f:
        f.write("transaction_id,claim_id,transaction_date,transaction_type,amount\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_files_land_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, chk = (os.path.join(base, d) for d in ("in", "out", "chk"))
    os.makedirs(src)
    # Made-up extract rows for the test; one has a blank amount and one a placeholder.
    _write_csv(os.path.join(src, "part1.csv"), [("TX-1", "CLM-1", "2024-01-02", "Payment", "10.50"),
                                                 ("TX-2", "CLM-1", "2024-01-03", "Payment", "")])
    land_new_files(spark, "claims_transactions", src, out, chk).awaitTermination()
    _write_csv(os.path.join(src, "part2.csv"), [("TX-3", "CLM-2", "2024-02-01", "Payment", "N/A")])
    land_new_files(spark, "claims_transactions", src, out, chk).awaitTermination()
    land_new_files(spark, "claims_transactions", src, out, chk).awaitTermination()
    landed = spark.read.parquet(out)
    assert landed.count() == 3
    assert landed.where(F.col("amount") == "").count() == 1
    assert {r._source_file for r in landed.collect()} == {"part1.csv", "part2.csv"}
