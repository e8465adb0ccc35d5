"""How far the reserves and the payments behind them can be trusted.

Standard errors of the Chain Ladder reserve, a backtest of the reserving methods on the book's own past,
and payments that exceed what was still expected on their claim.
"""

from __future__ import annotations

import zlib
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.config import DEFAULT, BookConfig
from lossdev.functions.columns import safe_ratio
from lossdev.operators import reserving, triangle

COHORT = ["account_id", "rating_group", "accident_year"]
SEGMENT = ["account_id", "rating_group"]


# ---------------------------------------------------------------- standard error


def factor_variances(tri: DataFrame, ldfs: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Per account and group a map from age to (f, v, s): the development factor from it, the variance round that
    factor and the paid total it rests on.

    The variance needs two years. At the last age but one there is often a single year; it then gets the least of
    the two variances before it and their continued ratio.
    """
    links = triangle.link_pairs(tri, config).join(ldfs.select(*SEGMENT, "age_from", "ldf"), [*SEGMENT, "age_from"])
    paid, f = F.col("paid_from").cast("double"), F.col("ldf")
    gap = F.try_divide(F.col("paid_to").cast("double"), paid) - f
    known = F.count(gap) == F.count("*")
    v = F.when(known & (F.count("*") > 1), F.try_divide(F.sum(paid * gap * gap), F.count("*") - 1))
    ages = links.groupBy(*SEGMENT, "age_from").agg(F.first("ldf").alias("f"), v.alias("v"), F.sum(paid).alias("s"), F.count("*").alias("n"))
    maps = ages.groupBy(*SEGMENT).agg(F.map_from_entries(F.collect_list(F.struct("age_from", F.struct("f", "v", "s", "n")))).alias("ages"))
    last, step = config.last_age - config.age_step, config.age_step
    before, recent = (F.try_element_at("ages", F.lit(last - k * step))["v"] for k in (2, 1))
    carried = F.when(before == 0, 0.0).when(before.isNotNull() & recent.isNotNull(), F.least(F.try_divide(recent * recent, before), before, recent))
    fixed = lambda age, x: F.struct(x["f"].alias("f"), F.when((age == last) & (x["n"] == 1), carried).otherwise(x["v"]).alias("v"), x["s"].alias("s"))
    return maps.select(*SEGMENT, F.transform_values("ages", fixed).alias("ages"))


def reserve_standard_error(tri: DataFrame, diagonal: DataFrame, ldfs: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Each cohort's Chain Ladder ultimate and reserve with the reserve's standard error by Mack's formula.

    A factor or variance that is missing on the way to the last age makes null what rests on it.
    """
    last, step = config.last_age, config.age_step
    paid = F.col("paid_to_date").cast("double")
    start = F.struct(paid.alias("paid"), (paid * 0).alias("spread"))  # a plain 0 would make the sum's type one without nulls

    def move(state: Column, age: Column) -> Column:
        at = F.try_element_at("ages", age)
        share = F.try_divide(at["v"], at["f"] * at["f"]) * (F.try_divide(F.lit(1.0), state["paid"]) + F.try_divide(F.lit(1.0), at["s"]))
        return F.struct((state["paid"] * at["f"]).alias("paid"), (state["spread"] + share).alias("spread"))

    ahead = F.when(F.col("latest_dev_age_months") < last, F.sequence("latest_dev_age_months", F.lit(last - step), F.lit(step)))
    end = F.aggregate(F.coalesce(ahead, F.array().cast("array<int>")), start, move)
    found = diagonal.join(factor_variances(tri, ldfs, config), SEGMENT, "left").select(*COHORT, F.col("paid_to_date").cast("double").alias("paid_to_date"), end.alias("end"))
    return found.select(
        *COHORT, "paid_to_date", F.col("end.paid").alias("ultimate"), (F.col("end.paid") - F.col("paid_to_date")).alias("reserve"),
        (F.col("end.paid") * F.sqrt("end.spread")).alias("standard_error"),
    )


# ---------------------------------------------------------------- distribution

DISTRIBUTION = ("booked_reserve", "p50", "p75", "p95", "p99_5", "attach_probability", "exhaust_probability", "expected_recovery")


def reserve_distribution(errors: DataFrame, globals_: dict[str, float], seed: int = 42, draws: int = 200_000) -> DataFrame:
    """Distribution of what each account still has to pay, and what an adverse development cover recovers on average.

    ``errors`` is ``reserve_standard_error``. A cohort's outcome is lognormal with that mean and deviation, mirrored
    where the reserve is negative, and fixed where either is 0; cohorts are independent. Each account is simulated on
    its own, from the seed and its name, so a row depends neither on other accounts nor on where it is computed. A
    task holds two numbers for each draw. A reserve or error that is null makes all of the account's figures null.

    The accounts' rows are few but each costs much work, so they are dealt to a fixed number of tasks, which adaptive
    execution doesn't merge for their small size.
    """
    attach, exhaust = globals_["adc_attachment_pct"], globals_["adc_exhaustion_pct"]

    def simulate(key: tuple, cohorts: pd.DataFrame) -> pd.DataFrame:
        cohorts = cohorts.sort_values(["rating_group", "accident_year"])
        mean, deviation = (cohorts[c].to_numpy("float64") for c in ("reserve", "standard_error"))
        if np.isnan(mean + deviation).any():
            return pd.DataFrame([[key[0], *[None] * len(DISTRIBUTION)]])
        random = np.random.default_rng([seed, zlib.crc32(str(key[0]).encode())])
        certain = (mean == 0) | (deviation == 0)
        outcome = np.full(draws, mean[certain].sum())
        for m, s in zip(mean[~certain], deviation[~certain], strict=True):
            variance = np.log1p((s / m) ** 2)
            outcome += np.sign(m) * random.lognormal(np.log(abs(m)) - variance / 2, np.sqrt(variance), draws)
        booked = mean.sum()
        low, high = attach * booked, exhaust * booked
        recovered = np.minimum(np.maximum(outcome - low, 0), high - low).mean()
        points = np.quantile(outcome, [0.5, 0.75, 0.95, 0.995])
        return pd.DataFrame([[key[0], booked, *points, (outcome > low).mean(), (outcome > high).mean(), recovered]])

    tasks = int(errors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = errors.select(*COHORT, "reserve", "standard_error").repartition(tasks, "account_id")
    return rows.groupBy("account_id").applyInPandas(simulate, "account_id string, " + ", ".join(f"{c} double" for c in DISTRIBUTION))


# ---------------------------------------------------------------- backtest


def first_seen(claims: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """Claims per cohort and the year in which they were first known: reported, or named by a transaction."""
    moved = raw_txns.groupBy("claim_id").agg(F.min("transaction_date").alias("moved"))
    year = F.year(F.least("report_date", "moved"))
    return claims.join(moved, "claim_id", "left").groupBy(*COHORT, year.alias("seen")).agg(F.count("*").alias("n")).where("seen is not null")


def backtest_ultimates(tri: DataFrame, seen: DataFrame, rate_idx: DataFrame, by_group: DataFrame, globals_: dict[str, float], config: BookConfig = DEFAULT) -> DataFrame:
    """Base ultimates as the methods would have projected them at each earlier year end, against what was later paid.

    ``tri`` holds groups with assumptions only, ``seen`` is ``first_seen``. The snapshot year is a part of the account
    key, so that every snapshot goes through the usual operators in one plan and none sees another's rows. What was
    paid at the oldest year's age of the snapshot is the measure. Missing inputs or factors make a projection null.
    """
    y0, yv, step = config.first_year, config.valuation_year, config.age_step
    snapshots = F.explode(F.array(*[F.lit(y) for y in range(y0 + 1, yv)])).alias("snapshot")
    tagged = F.struct("snapshot", "account_id").alias("account_id")
    at, top = F.col("account_id.snapshot"), (F.col("account_id.snapshot") - y0 + 1) * step

    def known(df: DataFrame, year: Column) -> DataFrame:
        """``df`` once for each snapshot at which ``year`` has ended, the snapshot in its account key."""
        rows = df.select("*", snapshots).where(year <= F.col("snapshot"))
        return rows.select(tagged, *[c for c in df.columns if c != "account_id"])

    then = known(tri, F.col("accident_year") + F.col("dev_age_months") / step - 1)
    factors = triangle.development_factors(then, config)
    w = Window.partitionBy(*SEGMENT).orderBy(F.desc("age_from")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chain = F.when(F.count("ldf").over(w) == (top - F.col("age_from")) / step, F.product("ldf").over(w))
    cdfs = factors.select(*SEGMENT, F.col("age_from").alias("latest_dev_age_months"), chain.alias("cdf"))
    cdfs = cdfs.union(factors.select(*SEGMENT).distinct().select(*SEGMENT, top, F.lit(1.0)))
    diagonal, mature = triangle.latest_diagonal(then), triangle.mature_years(then, int(globals_["cred_mature_years"]))
    counts = known(seen, F.col("seen")).join(mature, ["account_id", "accident_year"], "left_semi")
    z = reserving.credibility_weight(diagonal, counts, globals_["cred_full"]).select(*SEGMENT, "z")
    rates = known(rate_idx, F.col("accident_year"))
    latest = F.max(F.when(F.col("accident_year") == at, F.col("cumulative_rate_index"))).over(Window.partitionBy(*SEGMENT))
    premium = F.col("earned_premium_000").cast("double") * config.premium_units * F.try_divide(latest, F.col("cumulative_rate_index"))
    basis = (
        diagonal.withColumn("paid_to_date", F.col("paid_to_date").cast("double"))
        .join(cdfs, [*SEGMENT, "latest_dev_age_months"], "left")
        .join(rates.select(*COHORT, premium.alias("on_level_premium")), COHORT, "left")
        .join(z, SEGMENT, "left")
        .join(mature.withColumn("is_mature", F.lit(True)), ["account_id", "accident_year"], "left")
        .join(mature.groupBy("account_id").agg(F.count("*").alias("n_mature_years")), "account_id", "left")
        .join(by_group.select("rating_group", "plan_loss_ratio", "ext_tail_factor"), "rating_group", "left")
        .withColumn("is_mature", F.coalesce("is_mature", F.lit(False)))
        .withColumn("tf", F.pow(F.lit(1.0 + globals_["loss_trend"]), (at - F.col("accident_year")).cast("double")))
    )
    projected = reserving.scenario_ultimates(basis, reserving.base_and_extension(globals_)[:1], config)
    later = tri.select(*COHORT, F.col("dev_age_months").alias("age"), F.col("cumulative_paid").cast("double").alias("actual_paid"))
    rows = projected.where(F.col("accident_year") > y0).select(
        at.alias("snapshot_year"), F.col("account_id.account_id").alias("account_id"), "rating_group", "accident_year", "method",
        F.col("paid_to_date").alias("paid_at_snapshot"), F.col("ultimate").alias("projected_ultimate"), top.alias("age"),
    )
    return rows.join(later, [*COHORT, "age"]).select(
        "snapshot_year", *COHORT, "method", "paid_at_snapshot", "projected_ultimate", "actual_paid",
        (safe_ratio(F.col("projected_ultimate"), F.col("actual_paid")) - 1).alias("error"),
    )


def backtest_scores(backtest: DataFrame) -> DataFrame:
    """Total projected against total actual paid per account and method, over the cohorts that have a projection."""
    rows = backtest.where("projected_ultimate is not null").groupBy("account_id", "method")
    sums = rows.agg(F.count("*").alias("projections"), F.sum("projected_ultimate").alias("total_projected"), F.sum("actual_paid").alias("total_actual"))
    return sums.withColumn("error", safe_ratio(F.col("total_projected"), F.col("total_actual")) - 1)


# ---------------------------------------------------------------- payments above the reserve


def payments_above_reserve(valid: DataFrame, multiple: float = 1) -> DataFrame:
    """Payments larger than ``multiple`` times the claim's last estimate from an earlier day.

    A claim is first reduced to its days, so that a claim with very many transactions is looked through day by day
    and its payments stay spread over many tasks. Of one day's estimates the one with the greatest id counts, then
    the larger one. Payments without an earlier estimate are left out.
    """
    estimate = F.when(F.col("transaction_type") == "CaseReserveEstimate", F.struct("transaction_id", "amount"))
    payment = F.when(F.col("transaction_type") == "Payment", F.col("amount"))
    days = valid.groupBy("claim_id", "transaction_date").agg(F.max(estimate)["amount"].alias("estimate"), F.max(payment).alias("largest"))
    before = Window.partitionBy("claim_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("prior_reserve", F.last("estimate", ignorenulls=True).over(before))
    days = days.where(above("largest", multiple)).select("claim_id", "transaction_date", "prior_reserve")
    rows = valid.where(F.col("transaction_type") == "Payment").join(days, ["claim_id", "transaction_date"]).where(above("amount", multiple))
    return rows.select(
        "transaction_id", "claim_id", "account_id", "transaction_date", "amount", "prior_reserve",
        safe_ratio(F.col("amount"), F.col("prior_reserve")).alias("ratio"),
    )


def above(amount: str, multiple: float) -> Column:
    return F.col(amount) > F.col("prior_reserve") * F.lit(Decimal(str(multiple)))


def score_payments(found: DataFrame, issue_log: DataFrame, multiples: tuple[float, ...] = (1, 2, 5, 10)) -> DataFrame:
    """Recall and precision of ``payments_above_reserve`` against the logged keying errors at several multiples.

    ``found`` must come from a multiple no larger than any of these.
    """
    each = F.explode(F.array(*[F.lit(float(m)) for m in multiples])).alias("multiple")
    keys = issue_log.where("table_name = 'claims_transactions' and issue_type = 'decimal_point_error'").select(F.col("key").alias("id"), each)
    ids = found.select(F.col("transaction_id").alias("id"), "amount", "prior_reserve", each).where(F.col("amount").cast("double") > F.col("prior_reserve").cast("double") * F.col("multiple"))
    both = ids.select("id", "multiple", F.lit(1).alias("flagged"), F.lit(0).alias("logged")).union(keys.select("id", "multiple", F.lit(0), F.lit(1)))
    both = both.groupBy("multiple", "id").agg(F.max("flagged").alias("flagged"), F.max("logged").alias("logged"))
    sums = both.groupBy("multiple").agg(F.sum("flagged").alias("flagged"), F.sum("logged").alias("logged"), F.sum(F.col("flagged") * F.col("logged")).alias("matched"))
    ratio = lambda whole: safe_ratio(F.col("matched"), F.col(whole))
    return sums.select("multiple", "flagged", "logged", "matched", ratio("logged").alias("recall"), ratio("flagged").alias("precision"))
