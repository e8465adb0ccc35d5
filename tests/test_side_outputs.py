"""Tables that accompany a main result: staged premium and rates, snapshot transactions, keys behind the raw checks."""

import datetime as dt

from pyspark.sql import functions as F

from lossdev.plans import jobs
from lossdev.sources.tables import read_table


def test_staging_keeps_every_row(spark, odd):
    for job, name in ((jobs.stage_premium, "earned_premium"), (jobs.stage_rates, "rate_changes")):
        assert job(spark, odd).count() == read_table(spark, odd, name).count() > 0


def test_snapshot_transactions_end_at_its_date(spark, sf0001):
    day = dt.date(2023, 6, 30)
    found = jobs.as_of_transactions(spark, sf0001, day)
    raw = read_table(spark, sf0001, "claims_transactions")
    assert found.agg(F.max("transaction_date")).first()[0] <= day
    assert found.count() == raw.where(F.col("transaction_date") <= F.lit(day)).count()


def test_keys_name_the_rows_behind_each_check(spark, sf0001):
    keys = jobs.raw_check_keys(spark, sf0001)
    assert keys.columns == ["check", "table_name", "key"]
    failing = jobs.numeric_amount_check(spark, sf0001).select("transaction_id").distinct().count()
    assert keys.where("check = 'amount_is_numeric'").select("key").distinct().count() == failing > 0
