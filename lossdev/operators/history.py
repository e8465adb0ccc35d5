"""Stored reserving runs read back: which run is promoted, reports on it, and the difference of two runs.

The promotion log decides, not the registry's own flags: the promoted run is that of the latest decision
whose run is in the registry. A run that stopped before its registry row was written stays invisible.
Runs and decisions are few, so their ids may be read into the driver; results never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.config import ASSUMED_STRESS, BASE, BORNHUETTER_FERGUSON, BREAKEVEN, METHODS
from lossdev.functions.columns import safe_ratio

MOVEMENT_KEY = ["account_id", "rating_group", "method", "scenario"]


def promotions(log: DataFrame, registry: DataFrame) -> DataFrame:
    """The decisions of ``log`` whose run is in ``registry``."""
    return log.join(registry.select("run_id").distinct(), "run_id", "left_semi")


def promoted_run_id(log: DataFrame, registry: DataFrame) -> str | None:
    """The run of the decision with the highest sequence number, or None where no run is promoted."""
    return promotions(log, registry).agg(F.max_by("run_id", "promotion_seq")).first()[0]


def run_before(log: DataFrame, registry: DataFrame, run_id: str | None) -> str | None:
    """The run that was promoted last before ``run_id``, the promoted run, came to be so."""
    made = promotions(log, registry)
    last = made.where(F.col("run_id") == run_id).agg(F.max("promotion_seq")).first()[0]
    return made.where((F.col("run_id") != run_id) & (F.col("promotion_seq") < last)).agg(F.max_by("run_id", "promotion_seq")).first()[0]


def stored_view(table: DataFrame, registry: DataFrame, promoted: str | None) -> DataFrame:
    """Rows of completed runs, each once, with ``is_promoted`` true on the promoted run's. Rows that differ anywhere all stay."""
    rows = table.drop("is_promoted").join(registry.select("run_id").distinct(), "run_id", "left_semi")
    return rows.distinct().withColumn("is_promoted", F.coalesce(F.col("run_id") == F.lit(promoted), F.lit(False)))


def booked(results: DataFrame) -> Column:
    return (results["scenario"] == BASE) & (results["method"] == BORNHUETTER_FERGUSON)


def promoted_report(results: DataFrame, premium: DataFrame) -> DataFrame:
    """Booked figures of the promoted run per account and year; ``results`` is its view, ``premium`` has premium and expense.

    The spread compares the Base ultimates of the three methods, each summed over rating groups first.
    """
    key = ["account_id", "accident_year"]
    totals = [F.sum(F.when((F.col("scenario") == BASE) & (F.col("method") == m), F.col("ultimate"))).alias(f"ultimate_{i}") for i, m in enumerate(METHODS)]
    reserve = F.sum(F.when(booked(results), F.col("reserve"))).alias("reserve_booked")
    ultimates = [F.col(f"ultimate_{i}") for i in range(len(METHODS))]
    sums = results.where("is_promoted").groupBy(*key).agg(*totals, reserve)
    ultimate = ultimates[METHODS.index(BORNHUETTER_FERGUSON)]
    loss, expense = safe_ratio(ultimate, F.col("total_earned_premium")), safe_ratio(F.col("total_expense_booked"), F.col("total_earned_premium"))
    return sums.join(premium, key, "left").select(
        *key, ultimate.alias("ultimate_booked"), "reserve_booked", (ultimate - F.col("reserve_booked")).alias("paid_booked"),
        (F.greatest(*ultimates) - F.least(*ultimates)).alias("method_spread"),
        loss.alias("loss_ratio"), expense.alias("expense_ratio"), (loss + expense).alias("combined_ratio"),
    )


def stored_cover(valuations: DataFrame, method: str = BORNHUETTER_FERGUSON) -> DataFrame:
    """The promoted run's cover for each account: terms, outcome under the assumed stress and breakeven inflation."""
    rows = valuations.where(F.col("is_promoted") & (F.col("booked_method") == method))
    terms = ["booked_reserve", "attachment", "exhaustion", "adc_limit", "premium", "stressed_reserve", "recovery", "net_benefit"]
    even = rows.where(F.col("scenario") == BREAKEVEN).select("account_id", "booked_method", F.col("inflation_shock").alias("breakeven_inflation_rate"))
    return rows.where(F.col("scenario") == ASSUMED_STRESS).select("account_id", "booked_method", *terms).join(even, ["account_id", "booked_method"], "left")


def require_runs(registry: DataFrame, *run_ids: str) -> None:
    """Raises ValueError where the registry lacks one of the runs."""
    known = {r["run_id"] for r in registry.where(F.col("run_id").isin(*run_ids)).select("run_id").distinct().collect()}
    if missing := [r for r in run_ids if r not in known]:
        raise ValueError(f"unknown run id: {', '.join(map(str, missing))}")


def compare_results(results: DataFrame, before: str, after: str) -> DataFrame:
    """Ultimate and reserve of two runs and the reserve's change, per account, group, method and scenario."""
    of = lambda run, column: F.sum(F.when(F.col("run_id") == run, F.col(column)))
    sums = {f"{c}_{name}": of(run, c) for c in ("ultimate", "reserve") for name, run in (("before", before), ("after", after))}
    both = results.where(F.col("run_id").isin(before, after)).groupBy(*MOVEMENT_KEY).agg(*[v.alias(k) for k, v in sums.items()])
    return both.withColumn("reserve_change", F.col("reserve_after") - F.col("reserve_before"))


def compare_parameters(parameters: DataFrame, before: str, after: str) -> DataFrame:
    """The parameters whose values differ between two runs; null is a value, and so is having no row.

    A run may hold several values of one parameter, so sets of values are compared.
    """
    value = F.struct("value")  # collect_set skips nulls, but not structs that hold one
    of = lambda run: F.sort_array(F.collect_set(F.when(F.col("run_id") == run, value)))
    sides = parameters.where(F.col("run_id").isin(before, after)).groupBy("parameter_name", "account_id", "rating_group")
    pairs = sides.agg(of(before).alias("before"), of(after).alias("after")).where("before != after")
    values = lambda side: F.transform(side, lambda x: x["value"]).alias(f"values_{side}")
    return pairs.select("parameter_name", "account_id", "rating_group", values("before"), values("after"))


def book_overview(claims: DataFrame, paid: DataFrame, premium_rates: DataFrame, results: DataFrame, by_group: DataFrame, premium_units: int = 1000) -> DataFrame:
    """Claims, paid, premium and booked reserve side by side, with totals per account and group, account and year, and account.

    Each source is summed to its own rows per account, group and year before they meet, so none multiplies another.
    In total rows the columns that are summed over are null.
    """
    key, kinds = ["account_id", "rating_group", "accident_year"], {
        "claims": "bigint", "open_claims": "bigint", "paid": "decimal(38,2)", "earned_premium": "double", "ultimate_booked": "double", "reserve_booked": "double",
    }

    def part(df: DataFrame, **sums: Column) -> DataFrame:
        found = df.groupBy(*key).agg(*[v.alias(k) for k, v in sums.items()])
        return found.select(*key, *[(F.col(k) if k in sums else F.lit(None)).cast(kind).alias(k) for k, kind in kinds.items()])

    per_claim = claims.join(paid.select("claim_id", "cumulative_paid"), "claim_id", "left")
    sources = part(per_claim, claims=F.count("*"), open_claims=F.count_if(F.col("status") == "Open"), paid=F.sum("cumulative_paid"))
    sources = sources.unionByName(part(premium_rates, earned_premium=F.sum(F.col("earned_premium_000").cast("double") * premium_units)))
    now = results.where(F.col("is_promoted") & booked(results))
    sources = sources.unionByName(part(now, ultimate_booked=F.sum("ultimate"), reserve_booked=F.sum("reserve")))
    sources = sources.join(by_group.select("rating_group"), "rating_group", "left_semi")
    account, group, year = (F.col(k) for k in key)
    sets = sources.groupingSets([[account, group, year], [account, group], [account, year], [account]], account, group, year)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    total = sets.agg(count("claims"), count("open_claims"), F.sum("paid").cast("double").alias("paid"), *[F.sum(c).alias(c) for c in ("earned_premium", "ultimate_booked", "reserve_booked")])
    return total.withColumn("loss_ratio", safe_ratio(F.col("ultimate_booked"), F.col("earned_premium"))).select(*key, *kinds, "loss_ratio")
