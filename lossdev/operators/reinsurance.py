"""Adverse development cover: terms, stressed reserve, recovery and breakeven shock.

A cover is valued per account and candidate booked method. The unpaid amount
of each cohort does not depend on the shock, so an account's stressed reserve
is ``sum over lags of unpaid(lag) * (1 + s) ^ lag`` with one term per distinct
payment lag, at most one per development age. Those few terms are collected
per (account, method), and the bisection for the breakeven shock is a fold
over a fixed number of steps inside one expression: no driver loop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.config import ASSUMED_STRESS, BREAKEVEN, METHODS

ACCOUNT_METHOD = ["account_id", "booked_method"]


def cover_terms(results: DataFrame, globals_: dict[str, float]) -> DataFrame:
    """Booked reserve (sum of Base reserves, NULL if any is NULL) and the layer it sets."""
    base = results.where(F.col("scenario") == "Base").where(F.col("method").isin(*METHODS))
    booked = base.groupBy("account_id", F.col("method").alias("booked_method")).agg(
        F.when(F.count("reserve") == F.count("*"), F.sum("reserve")).alias("booked_reserve")
    )
    att = F.col("booked_reserve") * F.lit(globals_["adc_attachment_pct"])
    exh = F.col("booked_reserve") * F.lit(globals_["adc_exhaustion_pct"])
    return booked.select(
        *ACCOUNT_METHOD,
        "booked_reserve",
        att.alias("attachment"),
        exh.alias("exhaustion"),
        (exh - att).alias("adc_limit"),
        ((exh - att) * F.lit(globals_["adc_rate_on_line"])).alias("premium"),
    )


def unpaid_terms(stressed_base: DataFrame) -> DataFrame:
    """Per (account, method): the array of (lag, unpaid) terms, NULL if any
    cohort's unpaid is NULL.

    ``stressed_base`` holds scenario ultimates with the tail on and shock 0,
    whose ``ultimate - paid_to_date`` is the shock-free unpaid amount.
    """
    unpaid = stressed_base.select(
        "account_id",
        F.col("method").alias("booked_method"),
        "lag",
        (F.col("ultimate") - F.col("paid_to_date")).alias("u"),
    )
    by_lag = unpaid.groupBy(*ACCOUNT_METHOD, "lag").agg(
        F.sum("u").alias("u"), (F.count("u") == F.count("*")).alias("complete")
    )
    return by_lag.groupBy(*ACCOUNT_METHOD).agg(
        F.sort_array(F.collect_list(F.struct("lag", "u"))).alias("terms"),
        F.min(F.col("complete").cast("int")).alias("complete"),
    ).select(*ACCOUNT_METHOD, F.when(F.col("complete") == 1, F.col("terms")).alias("terms"))


def reserve_at(terms: Column, shock: Column) -> Column:
    """The stressed reserve at ``shock``: fold of ``u * (1 + shock) ^ lag`` over the terms."""
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t["u"] * F.pow(F.lit(1.0) + shock, t["lag"]))


def recovery(stressed_reserve: Column, attachment: Column, limit: Column) -> Column:
    """``min(max(stressed - attachment, 0), limit)``, NULL when an input is NULL."""
    return F.when(
        stressed_reserve.isNotNull() & attachment.isNotNull() & limit.isNotNull(),
        F.least(F.greatest(stressed_reserve - attachment, F.lit(0.0)), limit),
    )


def stressed_reserve(terms: DataFrame, shocks: list[float]) -> DataFrame:
    """The account's total reserve per method at each shock (tail on throughout)."""
    s = terms.select("*", F.explode(F.array(*[F.lit(float(x)) for x in shocks])).alias("inflation_shock"))
    return s.select(*ACCOUNT_METHOD, "inflation_shock", reserve_at(F.col("terms"), F.col("inflation_shock")).alias("stressed_reserve"))


def bisection_steps(low: float, high: float, tol: float) -> int:
    """Steps a bisection halving ``high - low`` needs to reach ``tol``."""
    return max(0, math.ceil(math.log2((high - low) / tol)))


def breakeven_shock(terms: DataFrame, cover: DataFrame, low: float = 0.0, high: float = 2.0,
                    tol: float = 1e-6) -> DataFrame:
    """The shock at which the cover's recovery reaches its limit, by bisection.

    0 if exhausted already at ``low``; the job fails, naming the account and
    method, if ``high`` is not enough. The answer is the final midpoint.
    """
    j = cover.join(terms, ACCOUNT_METHOD, "left")
    att, lim, t = F.col("attachment"), F.col("adc_limit"), F.col("terms")

    def gap(s: Column) -> Column:
        return F.least(F.greatest(reserve_at(t, s) - att, F.lit(0.0)), lim) - lim

    n = bisection_steps(low, high, tol)
    start = F.struct(F.lit(float(low)).alias("lo"), F.lit(float(high)).alias("hi"))

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2
        below = gap(mid) < 0
        return F.struct(
            F.when(below, mid).otherwise(acc["lo"]).alias("lo"), F.when(below, acc["hi"]).otherwise(mid).alias("hi")
        )

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(n)), start, step)
    answer = (folded["lo"] + folded["hi"]) / 2
    unreachable = F.raise_error(
        F.concat(
            F.lit("breakeven shock above "),
            F.lit(str(high)),
            F.lit(" for account "),
            F.col("account_id"),
            F.lit(", method "),
            F.col("booked_method"),
        )
    )
    value = (
        F.when(t.isNull() | att.isNull() | lim.isNull(), F.lit(None).cast("double"))
        .when(gap(F.lit(float(high))) < 0, unreachable.cast("double"))
        .when(gap(F.lit(float(low))) >= 0, F.lit(float(low)))
        .otherwise(answer)
    )
    return j.select(*ACCOUNT_METHOD, value.alias("breakeven_shock"))


def cover_recovery(terms: DataFrame, cover: DataFrame, shock: float) -> DataFrame:
    """Stressed reserve, recovery and net benefit at one shock."""
    j = cover.join(terms, ACCOUNT_METHOD, "left")
    sr = F.when(F.col("terms").isNotNull(), reserve_at(F.col("terms"), F.lit(float(shock))))
    rec = recovery(sr, F.col("attachment"), F.col("adc_limit"))
    return j.select(
        *ACCOUNT_METHOD,
        sr.alias("stressed_reserve"),
        rec.alias("recovery"),
        (rec - F.col("premium")).alias("net_benefit"),
    )


def cover_valuation(terms: DataFrame, cover: DataFrame, breakeven: DataFrame, shock: float) -> DataFrame:
    """Two rows per cover: at the assumed stress and at the breakeven shock."""
    j = cover.join(terms, ACCOUNT_METHOD, "left").join(breakeven, ACCOUNT_METHOD, "left")
    rows = F.array(
        F.struct(F.lit(ASSUMED_STRESS).alias("scenario"), F.lit(float(shock)).alias("inflation_shock")),
        F.struct(F.lit(BREAKEVEN).alias("scenario"), F.col("breakeven_shock").alias("inflation_shock")),
    )
    s = j.select("*", F.inline(rows))
    sr = F.when(
        F.col("terms").isNotNull() & F.col("inflation_shock").isNotNull(), reserve_at(F.col("terms"), F.col("inflation_shock"))
    )
    rec = recovery(sr, F.col("attachment"), F.col("adc_limit"))
    return s.select(
        *ACCOUNT_METHOD,
        "scenario",
        "inflation_shock",
        sr.alias("stressed_reserve"),
        "booked_reserve",
        "attachment",
        "exhaustion",
        "adc_limit",
        "premium",
        rec.alias("recovery"),
        (rec - F.col("premium")).alias("net_benefit"),
    )
