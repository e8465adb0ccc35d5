"""Run history: run ids, parameters, append-only results and promotion.

Results, cover valuations and parameters are appended partitioned by
``run_id``; the registry row is written last, so a stopped run leaves no
registry row and can simply be rerun. Promotion appends to a log instead of
updating rows: the promoted run is the latest entry, so exactly one run is
promoted after any promotion, and a reader sees either the old or the new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from lossdev.config import GLOBAL_PARAMETERS, GROUP_PARAMETERS
from lossdev.sources.schemas import RUN_REGISTRY

SOURCES = {"assumed": "Assumed", "estimated": "Estimated"}


def parse_trend_source(source: str) -> list[str]:
    """'assumed', 'estimated' or 'both', in any case, as the list of sources."""
    s = (source or "").strip().lower()
    if s == "both":
        return ["assumed", "estimated"]
    if s in SOURCES:
        return [s]
    raise ValueError(f"trend source must be 'assumed', 'estimated' or 'both', not {source!r}")


def run_stamp(when: dt.datetime) -> str:
    """``yyyyMMdd_HHmmss`` of a time, in UTC."""
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return when.strftime("%Y%m%d_%H%M%S")


def new_run_id(source: str, when: dt.datetime) -> str:
    return f"run_{run_stamp(when)}_{source.lower()}"


def new_invocation_id(when: dt.datetime) -> str:
    return f"inv_{run_stamp(when)}"


def run_rows(spark: SparkSession, when: dt.datetime, source: str, label: str | None = None) -> DataFrame:
    """Registry rows for one engine call, unpromoted."""
    ts = when if when.tzinfo is not None else when.replace(tzinfo=dt.timezone.utc)
    inv = new_invocation_id(when)
    rows = [(new_run_id(s, when), inv, SOURCES[s], ts, label, False) for s in parse_trend_source(source)]
    return spark.createDataFrame(rows, RUN_REGISTRY)


def reject_existing(new_runs: DataFrame, registry: DataFrame) -> None:
    """Fail when a new run id is already in the registry (nothing is written)."""
    clash = registry.join(new_runs.select("run_id"), "run_id", "left_semi").select("run_id").distinct().limit(5).collect()
    if clash:
        raise ValueError(f"run id already exists: {', '.join(r.run_id for r in clash)}")


def run_parameters(run_id: str, by_group: DataFrame, globals_used: dict[str, float | None],
                   estimated: DataFrame | None) -> DataFrame:
    """Long rows of every parameter of a run: per-group, global (with the trend
    actually used as ``loss_trend``, or NULL where estimates took its place) and the estimated trend per account and group."""
    spark = by_group.sparkSession
    per_group = by_group.select(
        F.lit(None).cast("string").alias("account_id"),
        "rating_group",
        F.inline(F.array(*[F.struct(F.lit(p).alias("parameter_name"), F.col(p).cast("double").alias("value")) for p in GROUP_PARAMETERS])),
    )
    glob = spark.range(1).select(
        F.lit(None).cast("string").alias("account_id"),
        F.lit(None).cast("string").alias("rating_group"),
        F.inline(
            F.array(
                *[F.struct(F.lit(p).alias("parameter_name"), F.lit(globals_used[p]).cast("double").alias("value")) for p in GLOBAL_PARAMETERS]
            )
        ),
    )
    out = per_group.unionByName(glob)
    if estimated is not None:
        out = out.unionByName(
            estimated.select(
                "account_id",
                "rating_group",
                F.lit("estimated_loss_trend").alias("parameter_name"),
                F.col("trend").cast("double").alias("value"),
            )
        )
    return out.select(F.lit(run_id).alias("run_id"), "parameter_name", "account_id", "rating_group", "value")


PROMOTION_LOG = StructType(
    [StructField("run_id", StringType(), False), StructField("promoted_at", TimestampType(), False)]
)


def promotion_row(spark: SparkSession, run_id: str, when: dt.datetime) -> DataFrame:
    ts = when if when.tzinfo is not None else when.replace(tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(run_id, ts)], PROMOTION_LOG)


def latest_promotion(promotions: DataFrame | None) -> str | None:
    """The run id of the latest entry of the promotion log (one value)."""
    if promotions is None:
        return None
    row = promotions.agg(F.max_by("run_id", "promoted_at").alias("promoted_id")).first()
    return row.promoted_id if row else None


def apply_promotions(registry: DataFrame, promoted_id: str | None) -> DataFrame:
    """The registry with ``is_promoted`` true exactly on ``promoted_id`` when the
    promotion log names one, else the registry's own flags (NULL reads as false)."""
    flag = (
        F.coalesce("is_promoted", F.lit(False))
        if promoted_id is None
        else (F.col("run_id") == F.lit(promoted_id))
    )
    return registry.withColumn("is_promoted", flag)


def promote(registry: DataFrame, run_id: str) -> DataFrame:
    """Registry rows with ``is_promoted`` true exactly where run_id is ``run_id``;
    fails on an unknown id."""
    if not registry.where(F.col("run_id") == run_id).limit(1).collect():
        raise ValueError(f"unknown run id: {run_id}")
    return registry.withColumn("is_promoted", F.col("run_id") == F.lit(run_id))


def promoted_run(registry: DataFrame) -> DataFrame:
    """Label and timestamp of the promoted run; each NULL unless the promoted rows
    hold exactly one distinct value (NULL counting as a value). Always one row."""
    p = registry.where(F.coalesce("is_promoted", F.lit(False)))
    # A struct around the value makes count_distinct count NULL as a value.
    labels = F.count_distinct(F.struct("label"))
    stamps = F.count_distinct(F.struct("run_timestamp"))
    return p.agg(
        F.when(labels == 1, F.first("label")).alias("promoted_run_label"),
        F.when(stamps == 1, F.first("run_timestamp")).alias("promoted_run_timestamp"),
    )


def check_single_promotion(registry: DataFrame) -> DataFrame:
    """One row with the count when two or more rows are promoted; else none."""
    return registry.agg(F.count_if(F.coalesce("is_promoted", F.lit(False))).alias("promoted_count")).where(
        F.col("promoted_count") >= 2
    )


def run_totals(results: DataFrame) -> DataFrame:
    """Account totals of ultimate and reserve per run, method and scenario."""
    return results.groupBy("run_id", "account_id", "method", "scenario").agg(
        F.sum("ultimate").alias("total_ultimate"), F.sum("reserve").alias("total_reserve")
    )
