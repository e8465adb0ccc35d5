"""Triangle analytics: development factors, diagonals, maturity and severity trend,
plus the naive claim-clock triangle used to measure how dirty data distorts it.

Inputs are long triangles, one row per (account, group, accident year, age).
All windows are per cohort or per (account, group): at most a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossdev.config import DEFAULT, BookConfig
from lossdev.functions.columns import lenient_number, whole_months

COHORT = ["account_id", "rating_group", "accident_year"]
SEGMENT = ["account_id", "rating_group"]


def with_assumptions(df: DataFrame, by_group: DataFrame) -> DataFrame:
    """Keep rows of rating groups that have assumptions (drops ``Unclassified``)."""
    return df.join(by_group.select("rating_group"), "rating_group", "left_semi")


def link_pairs(tri: DataFrame, config: BookConfig) -> DataFrame:
    """Each cohort's consecutive age pairs (a, a + step) with both values."""
    w = Window.partitionBy(*COHORT).orderBy("dev_age_months")
    return (
        tri.select(*COHORT, "dev_age_months", "cumulative_paid")
        .withColumn("next_age", F.lead("dev_age_months").over(w))
        .withColumn("next_paid", F.lead("cumulative_paid").over(w))
        .where(F.col("next_age") == F.col("dev_age_months") + config.age_step)
        .select(
            *COHORT,
            F.col("dev_age_months").alias("age_from"),
            F.col("next_age").alias("age_to"),
            F.col("cumulative_paid").alias("paid_from"),
            F.col("next_paid").alias("paid_to"),
        )
    )


def development_factors(tri: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Volume-weighted age-to-age factors: sum of paid at a + step over sum at a,
    across the years of the account and group having both ages."""
    return (
        link_pairs(tri, config)
        .groupBy(*SEGMENT, "age_from", "age_to")
        .agg(F.sum("paid_to").alias("s_to"), F.sum("paid_from").alias("s_from"))
        .select(
            *SEGMENT,
            F.col("age_from").cast("int").alias("age_from"),
            F.col("age_to").cast("int").alias("age_to"),
            F.try_divide(F.col("s_to").cast("double"), F.col("s_from").cast("double")).alias("ldf"),
        )
    )


def cumulative_factors(ldfs: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Factor from each age to the last age: the product of the factors from it
    onward, 1.0 at the last age. An age whose chain to the last age has a
    missing link fails the job, naming the account, group and age."""
    last, step = config.last_age, config.age_step
    w = (
        Window.partitionBy(*SEGMENT)
        .orderBy(F.col("age_from").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    needed = ((F.lit(last) - F.col("age_from")) / step).cast("int")
    have = F.count("ldf").over(w)
    chained = ldfs.select(
        *SEGMENT,
        F.col("age_from").alias("dev_age_months"),
        F.when(have == needed, F.product("ldf").over(w)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("missing development factor after age "),
                    F.col("age_from").cast("string"),
                    F.lit(" for account "),
                    F.col("account_id"),
                    F.lit(", group "),
                    F.col("rating_group"),
                )
            )
        ).cast("double").alias("cdf"),
    )
    terminal = ldfs.select(*SEGMENT).distinct().select(
        *SEGMENT, F.lit(last).cast("int").alias("dev_age_months"), F.lit(1.0).alias("cdf")
    )
    return chained.unionByName(terminal)


def latest_diagonal(tri: DataFrame) -> DataFrame:
    """Each cohort's most developed cell."""
    return tri.groupBy(*COHORT).agg(
        F.max("dev_age_months").alias("latest_dev_age_months"),
        F.max_by("cumulative_paid", "dev_age_months").alias("paid_to_date"),
    )


def mature_years(tri: DataFrame, n_years: int) -> DataFrame:
    """The ``n_years`` oldest accident years of each account (all if fewer)."""
    years = tri.select("account_id", "accident_year").distinct()
    w = Window.partitionBy("account_id").orderBy("accident_year")
    return years.withColumn("r", F.dense_rank().over(w)).where(F.col("r") <= n_years).drop("r")


def common_maturity(tri: DataFrame, mature: DataFrame) -> DataFrame:
    """Per account, the smallest over its mature years of each year's largest age."""
    per_year = tri.groupBy("account_id", "accident_year").agg(F.max("dev_age_months").alias("top"))
    j = mature.join(per_year, ["account_id", "accident_year"], "left")
    guarded = F.when(F.col("top").isNotNull(), F.col("top")).otherwise(
        F.raise_error(
            F.concat(
                F.lit("mature year "),
                F.col("accident_year").cast("string"),
                F.lit(" has no triangle row in account "),
                F.col("account_id"),
            )
        )
    )
    return j.groupBy("account_id").agg(F.min(guarded.cast("int")).alias("common_age"))


def mature_claim_counts(claim_fact_df: DataFrame, mature: DataFrame, by_group: DataFrame) -> DataFrame:
    """Claims (paid or not) per account, group and mature year. Counts are taken
    first, so only the small count table meets the mature years."""
    counts = with_assumptions(claim_fact_df, by_group).groupBy(*COHORT).agg(F.count("*").alias("n"))
    return counts.join(mature, ["account_id", "accident_year"], "left_semi").select(*COHORT, "n")


def severity_trend(
    tri: DataFrame, segments: DataFrame, mature: DataFrame, common: DataFrame, counts: DataFrame
) -> DataFrame:
    """Yearly severity trend per account and group: ``exp(slope) - 1`` of the
    least-squares line of ln(paid per claim at the common age) on year.
    NULL with fewer than two points or two mature years."""
    at_common = tri.join(common, "account_id").where(F.col("dev_age_months") == F.col("common_age"))
    points = (
        at_common.join(mature, ["account_id", "accident_year"], "left_semi")
        .join(counts.where(F.col("n") > 0), COHORT, "inner")
        .select(*COHORT, F.ln(F.col("cumulative_paid").cast("double") / F.col("n")).alias("ln_sev"))
    )
    fit = points.groupBy(*SEGMENT).agg(
        F.count("*").cast("int").alias("n_points"),
        F.regr_slope("ln_sev", F.col("accident_year").cast("double")).alias("slope"),
    )
    n_mature = mature.groupBy("account_id").agg(F.count("*").alias("n_mature"))
    return (
        segments.select(*SEGMENT)
        .distinct()
        .join(fit, SEGMENT, "left")
        .join(n_mature, "account_id", "left")
        .select(
            *SEGMENT,
            F.coalesce("n_points", F.lit(0)).cast("int").alias("n_points"),
            F.when(
                (F.coalesce("n_points", F.lit(0)) >= 2) & (F.coalesce("n_mature", F.lit(0)) >= 2),
                F.expm1("slope"),
            ).alias("trend"),
        )
    )


def link_ratios(tri: DataFrame, ldfs: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Each cohort's own age-to-age ratios beside its segment's pooled factor."""
    own = link_pairs(tri, config).select(
        *COHORT,
        F.col("age_from").cast("int").alias("age_from"),
        F.try_divide(F.col("paid_to").cast("double"), F.col("paid_from").cast("double")).alias("ratio"),
    )
    pooled = ldfs.select(*SEGMENT, "age_from", F.col("ldf").alias("pooled_ldf"))
    return own.join(pooled, [*SEGMENT, "age_from"], "left").select(*COHORT, "age_from", "ratio", "pooled_ldf")


# ---------------------------------------------------------------- claim-clock triangle


def clock_triangle(payments: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """A triangle that ages each payment from its own accident date.

    ``payments`` has the cohort keys, accident_date, transaction_date and a
    double ``amount``. Age is ``step * ceil(max(whole months, 1) / step)``;
    later ages drop out. Every cohort gets every age; empty ages stay NULL.
    """
    step, last = config.age_step, config.last_age
    m = whole_months("accident_date", "transaction_date")
    age = (F.ceil(F.greatest(m, F.lit(1)) / step) * step).cast("int")
    sums = (
        payments.withColumn("dev_age_months", age)
        .where(F.col("dev_age_months") <= last)
        .groupBy(*COHORT, "dev_age_months")
        .agg(F.sum("amount").alias("incremental_paid"))
    )
    grid = sums.select(*COHORT).distinct().withColumn(
        "dev_age_months", F.explode(F.array(*[F.lit(a) for a in config.ages]))
    )
    full = grid.join(sums, [*COHORT, "dev_age_months"], "left")
    w = Window.partitionBy(*COHORT).orderBy("dev_age_months").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(
        *COHORT,
        "dev_age_months",
        "incremental_paid",
        F.when(F.col("incremental_paid").isNotNull(), F.sum("incremental_paid").over(w)).alias("cumulative_paid"),
    )


def raw_clock_payments(raw_txns: DataFrame, reduced_headers: DataFrame) -> DataFrame:
    """Raw payments as a lenient reader takes them: exact claim match, raw group
    present, a date, and an amount reading as a positive number; copies kept."""
    amount = lenient_number("amount")
    heads = reduced_headers.where(F.col("rating_group").isNotNull()).select(
        "claim_id", *COHORT, "accident_date"
    )
    return (
        raw_txns.where((F.col("transaction_type") == "Payment") & F.col("transaction_date").isNotNull())
        .select("claim_id", "transaction_date", amount.alias("amount"))
        .where(F.col("amount") > 0)
        .join(heads, "claim_id", "inner")
    )


def clean_clock_payments(valid: DataFrame, claims: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Valid payments aged the same way, with clean groups (``Unclassified`` dropped)."""
    heads = claims.where(F.col("rating_group") != config.unclassified).select("claim_id", "accident_date")
    return (
        valid.where((F.col("transaction_type") == "Payment") & (F.col("amount") > 0))
        .select(*COHORT, "claim_id", "transaction_date", F.col("amount").cast("double").alias("amount"))
        .join(heads, "claim_id", "inner")
    )


def triangle_distortion(raw_tri: DataFrame, clean_tri: DataFrame) -> DataFrame:
    """Cell by cell difference of the raw and the clean claim-clock triangles."""
    key = [*COHORT, "dev_age_months"]
    r = raw_tri.select(*key, F.col("cumulative_paid").alias("raw_cumulative"))
    c = clean_tri.select(*key, F.col("cumulative_paid").alias("clean_cumulative"))
    diff = F.col("raw_cumulative") - F.col("clean_cumulative")
    return r.join(c, key, "full").select(
        *key,
        "raw_cumulative",
        "clean_cumulative",
        diff.alias("diff"),
        F.try_divide(diff * 100, F.when(F.col("clean_cumulative") != 0, F.col("clean_cumulative"))).alias("pct"),
    )
