"""Stored reserving runs: retries, shared storage and checks before the first write."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lossdev.plans import jobs
from lossdev.plans.book import Book, load_globals
from lossdev.config import GLOBAL_PARAMETERS
from lossdev.sources.tables import read_written

WHEN = dt.datetime(2030, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)


def test_stopped_run_can_be_made_again_on_any_file_system(spark, sf0001, tmp_path, monkeypatch):
    history, append = f"file://{tmp_path}/history", jobs.append_table

    def stops(df, folder, name, *rest):
        if name == "fct_reinsurance_valuation":
            raise OSError("disk gone")
        return append(df, folder, name, *rest)

    monkeypatch.setattr(jobs, "append_table", stops)
    with pytest.raises(OSError):
        jobs.reserving_run(spark, sf0001, "assumed", when=WHEN, history=history)
    assert jobs.read_history(spark, history, "fct_reserve_results") is None
    monkeypatch.setattr(jobs, "append_table", append)
    made = jobs.reserving_run(spark, sf0001, "assumed", when=WHEN, history=history)
    stored = jobs.read_history(spark, history, "fct_reserve_results")
    assert sorted(map(str, stored.select(made.columns).collect())) == sorted(map(str, made.collect()))


def test_estimated_run_logs_no_assumed_trend(spark, sf0001, tmp_path):
    jobs.reserving_run(spark, sf0001, "estimated", when=WHEN, history=str(tmp_path))
    rows = jobs.read_history(spark, str(tmp_path), "fct_reserving_run_parameters").where("parameter_name like '%loss_trend'").collect()
    assert [r.value for r in rows if r.parameter_name == "loss_trend"] == [None]
    assert all(r.value is not None for r in rows if r.parameter_name != "loss_trend")


def test_nothing_is_written_when_a_trend_cannot_be_estimated(spark, sf0001, tmp_path, monkeypatch):
    trend = spark.createDataFrame([("K", "B", None, 1)], "account_id string, rating_group string, trend double, n_points int")
    monkeypatch.setattr(Book, "severity_trend", trend)
    with pytest.raises(ValueError, match="1 segments, such as K/B"):
        jobs.reserving_run(spark, sf0001, "both", when=WHEN, history=str(tmp_path))
    assert read_written(spark, str(tmp_path), "fct_reserve_results") is None


def test_global_parameters_are_found_in_a_long_table(spark):
    rows = spark.range(5000).select(F.concat(F.lit("other"), "id").alias("parameter"), F.lit(0.0).alias("value"))
    given = spark.createDataFrame([(p, 1.5) for p in GLOBAL_PARAMETERS], "parameter string, value double")
    assert load_globals(rows.union(given)) == dict.fromkeys(GLOBAL_PARAMETERS, 1.5)
