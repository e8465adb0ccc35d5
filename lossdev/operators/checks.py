"""Checks on the raw extract, their suite and their scoring against a defect log.

Every check returns the failing rows with a ``key`` column, so the suite can
count them and keep every flagged key. Matching is exact: case and blanks
count. Value checks skip NULLs; only the not-null checks flag them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.config import DEFAULT, BookConfig
from lossdev.functions.columns import PLAIN_DECIMAL, date_lit, key_of_cell, plain_decimal
from lossdev.operators.cleaning import DUPLICATE_KEY, reduce_headers

HEADER, TXNS, PREMIUM, RATES = "claims_header", "claims_transactions", "earned_premium", "rate_changes"


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` occurring on two or more rows, with their count ``n``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n")).where(F.col("n") > 1)


def duplicate_claim_rows(raw_claims: DataFrame) -> DataFrame:
    """Header rows whose claim_id occurs more than once."""
    dup = check_unique(raw_claims, ["claim_id"]).select("claim_id")
    return raw_claims.join(dup, "claim_id", "left_semi")


def null_field_checks(raw_claims: DataFrame, raw_premium: DataFrame) -> DataFrame:
    """Raw rows missing a required value: header group or report date, premium."""
    g = raw_claims.where(F.col("rating_group").isNull()).select(
        F.lit(HEADER).alias("table_name"), F.lit("rating_group").alias("column_name"), F.col("claim_id").alias("key")
    )
    r = raw_claims.where(F.col("report_date").isNull()).select(
        F.lit(HEADER).alias("table_name"), F.lit("report_date").alias("column_name"), F.col("claim_id").alias("key")
    )
    p = raw_premium.where(F.col("earned_premium_000").isNull()).select(
        F.lit(PREMIUM).alias("table_name"), F.lit("earned_premium_000").alias("column_name"), key_of_cell().alias("key")
    )
    return g.unionByName(r).unionByName(p)


def allowed_value_checks(raw_claims: DataFrame, raw_txns: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Raw values outside the allowed sets (NULLs skipped)."""

    def outside(df: DataFrame, table: str, column: str, allowed: tuple[str, ...], key: str) -> DataFrame:
        return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed)).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(key).alias("key"),
            F.col(column).alias("value"),
        )

    return (
        outside(raw_claims, HEADER, "rating_group", config.rating_groups, "claim_id")
        .unionByName(outside(raw_claims, HEADER, "status", config.statuses, "claim_id"))
        .unionByName(outside(raw_txns, TXNS, "transaction_type", config.transaction_types, "transaction_id"))
    )


def range_checks(raw_premium: DataFrame, raw_rates: DataFrame, raw_txns: DataFrame,
                 config: BookConfig = DEFAULT) -> DataFrame:
    """Premium not above 0, rate outside the band, numeric payment not above 0."""
    p = raw_premium.where(F.col("earned_premium_000") <= 0).select(
        F.lit(PREMIUM).alias("table_name"),
        F.lit("earned_premium_000").alias("column_name"),
        key_of_cell().alias("key"),
        F.col("earned_premium_000").cast("double").alias("value"),
    )
    band = F.lit(config.rate_band)
    r = raw_rates.where((F.col("rate_change") < -band) | (F.col("rate_change") > band)).select(
        F.lit(RATES).alias("table_name"),
        F.lit("rate_change").alias("column_name"),
        key_of_cell().alias("key"),
        F.col("rate_change").cast("double").alias("value"),
    )
    amount = plain_decimal("amount")
    t = (
        raw_txns.where(F.col("transaction_type") == "Payment")
        .withColumn("v", amount)
        .where(F.col("v") <= 0)
        .select(
            F.lit(TXNS).alias("table_name"),
            F.lit("amount").alias("column_name"),
            F.col("transaction_id").alias("key"),
            F.col("v").cast("double").alias("value"),
        )
    )
    return p.unionByName(r).unionByName(t)


def numeric_amount_check(raw_txns: DataFrame) -> DataFrame:
    """Non-NULL amount text that is not a plain signed decimal."""
    return raw_txns.where(F.col("amount").isNotNull() & ~F.col("amount").rlike(PLAIN_DECIMAL)).select(
        "transaction_id", "amount"
    )


def orphan_transaction_check(raw_txns: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Transactions whose claim_id matches no header row."""
    return raw_txns.join(raw_claims.select("claim_id"), "claim_id", "left_anti").select("transaction_id", "claim_id")


def transaction_date_bounds_check(raw_txns: DataFrame, raw_claims: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Matched transactions dated after valuation or before a raw report date of
    their claim. Headers are reduced to the latest report date per claim first,
    so a claim with several header rows flags its transactions once."""
    heads = raw_claims.groupBy("claim_id").agg(F.max("report_date").alias("latest_report"))
    v = date_lit(config.valuation_date)
    d = F.col("transaction_date")
    return (
        raw_txns.join(heads, "claim_id", "inner")
        .where((d > v) | F.coalesce(d < F.col("latest_report"), F.lit(False)))
        .select("transaction_id", "claim_id", "transaction_date")
    )


def duplicate_transaction_groups(raw_txns: DataFrame) -> DataFrame:
    """Groups of two or more rows with equal claim, date, type and amount text
    (NULLs equal), with all member ids sorted. Ids are gathered for such groups only."""
    return (
        duplicate_members(raw_txns)
        .groupBy(*DUPLICATE_KEY)
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("transaction_id")).alias("transaction_ids"))
    )


def duplicate_members(raw_txns: DataFrame) -> DataFrame:
    """Every transaction in a duplicate group."""
    groups = check_unique(raw_txns, DUPLICATE_KEY).select(*[F.col(c).alias(f"g_{c}") for c in DUPLICATE_KEY])
    cond = [F.col(c).eqNullSafe(F.col(f"g_{c}")) for c in DUPLICATE_KEY]
    return raw_txns.join(groups, cond, "left_semi")


def payment_log_outliers(raw_txns: DataFrame, raw_claims: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """z-score of ln(amount) of positive numeric raw payments within their
    account and raw group (NULL is its own group); flagged beyond the bound.

    Moments are aggregated per (account, group) and joined back, rather than a
    window over a few huge partitions.
    """
    heads = reduce_headers(raw_claims).select("claim_id", "account_id", "rating_group")
    pays = (
        raw_txns.where(F.col("transaction_type") == "Payment")
        .withColumn("v", plain_decimal("amount"))
        .where(F.col("v") > 0)
        .join(heads, "claim_id", "inner")
        .withColumn("ln_v", F.ln(F.col("v").cast("double")))
    )
    stats = pays.groupBy(F.col("account_id").alias("s_account"), F.col("rating_group").alias("s_group")).agg(
        F.avg("ln_v").alias("mu"), F.stddev_samp("ln_v").alias("sd")
    )
    cond = [F.col("account_id") == F.col("s_account"), F.col("rating_group").eqNullSafe(F.col("s_group"))]
    j = pays.join(stats, cond, "inner")
    z = F.try_divide(F.col("ln_v") - F.col("mu"), F.when(F.col("sd") != 0, F.col("sd")))
    bound = F.lit(config.log_z_bound)
    return j.select(
        "transaction_id",
        "claim_id",
        "account_id",
        "rating_group",
        z.alias("log_z"),
        F.coalesce((z < -bound) | (z > bound), F.lit(False)).alias("flagged"),
    )


# ---------------------------------------------------------------- suite and scoring

# Raw check name -> mapped defect type of the planted-defect log ('-' when the
# check targets no planted defect).
CHECK_ISSUE_TYPES = {
    "claim_id_unique": "-",
    "rating_group_not_null": "missing_rating_group",
    "rating_group_valid_set": "-",
    "report_date_not_null": "missing_report_date",
    "status_valid_set": "-",
    "earned_premium_not_null": "missing_value",
    "earned_premium_positive": "-",
    "rate_change_plausible_band": "magnitude_error",
    "transaction_type_valid_set": "-",
    "amount_is_numeric": "text_placeholder",
    "no_orphan_claim_id": "orphan_claim_id",
    "payment_amount_positive": "negative_payment",
    "no_date_violations": "date_out_of_bounds",
    "no_duplicate_transactions": "duplicate_transaction",
    "payment_log_zscore_bounded": "decimal_point_error",
}


# Raw check name -> the raw table it checks.
CHECK_TABLES = {
    **{c: HEADER for c in ("claim_id_unique", "rating_group_not_null", "rating_group_valid_set", "report_date_not_null", "status_valid_set")},
    **{c: PREMIUM for c in ("earned_premium_not_null", "earned_premium_positive")},
    "rate_change_plausible_band": RATES,
    **{c: TXNS for c in ("transaction_type_valid_set", "amount_is_numeric", "no_orphan_claim_id", "payment_amount_positive",
                         "no_date_violations", "no_duplicate_transactions", "payment_log_zscore_bounded")},
}


def failed_checks(df: DataFrame, table: str, key: Column, checks: dict[str, Column]) -> DataFrame:
    """(check, table_name, key) for every check that a row fails, in one pass over ``df``."""
    names = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in checks.items()]))
    return df.select(F.explode(names).alias("check"), F.lit(table).alias("table_name"), key.alias("key"))


def flagged_keys(raw_claims: DataFrame, raw_txns: DataFrame, raw_premium: DataFrame, raw_rates: DataFrame,
                 config: BookConfig = DEFAULT, duplicates: bool = True) -> DataFrame:
    """The side table of (check, table_name, key) for every failing row of the fifteen raw checks.

    ``duplicates``: list the members of duplicate groups too, for which all transactions are grouped and joined.
    """

    def outside(column: str, allowed: tuple[str, ...]) -> Column:
        return ~F.col(column).isin(*allowed)

    headers = {
        "rating_group_not_null": F.col("rating_group").isNull(),
        "rating_group_valid_set": outside("rating_group", config.rating_groups),
        "report_date_not_null": F.col("report_date").isNull(),
        "status_valid_set": outside("status", config.statuses),
    }
    premium = {"earned_premium_not_null": F.col("earned_premium_000").isNull(), "earned_premium_positive": F.col("earned_premium_000") <= 0}
    rates = {"rate_change_plausible_band": F.abs("rate_change") > F.lit(config.rate_band)}
    day = F.col("transaction_date")
    late_or_early = (day > date_lit(config.valuation_date)) | F.coalesce(day < F.col("latest_report"), F.lit(False))
    txns = {
        "transaction_type_valid_set": outside("transaction_type", config.transaction_types),
        "amount_is_numeric": ~F.col("amount").rlike(PLAIN_DECIMAL),
        "payment_amount_positive": (F.col("transaction_type") == "Payment") & (plain_decimal("amount") <= 0),
        "no_orphan_claim_id": F.col("known").isNull(),
        "no_date_violations": F.col("known") & late_or_early,
    }
    known = raw_claims.groupBy("claim_id").agg(F.max("report_date").alias("latest_report")).withColumn("known", F.lit(True))
    claim, txn = F.col("claim_id"), F.col("transaction_id")
    parts = [
        failed_checks(raw_claims, HEADER, claim, headers),
        failed_checks(duplicate_claim_rows(raw_claims), HEADER, claim, {"claim_id_unique": F.lit(True)}),
        failed_checks(raw_premium, PREMIUM, key_of_cell(), premium),
        failed_checks(raw_rates, RATES, key_of_cell(), rates),
        failed_checks(raw_txns.join(known, "claim_id", "left"), TXNS, txn, txns),
        *([failed_checks(duplicate_members(raw_txns), TXNS, txn, {"no_duplicate_transactions": F.lit(True)})] if duplicates else []),
        failed_checks(payment_log_outliers(raw_txns, raw_claims, config), TXNS, txn, {"payment_log_zscore_bounded": F.col("flagged")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_check_suite(raw_claims: DataFrame, raw_txns: DataFrame, raw_premium: DataFrame, raw_rates: DataFrame,
                    config: BookConfig = DEFAULT) -> DataFrame:
    """One row per check: table, mapped defect type, success and failing count.

    The duplicate check counts groups, the others rows.
    """
    keys = flagged_keys(raw_claims, raw_txns, raw_premium, raw_rates, config, duplicates=False)
    counts = keys.groupBy("check").agg(F.count("*").alias("failing"))
    groups = check_unique(raw_txns, DUPLICATE_KEY).agg(F.count("*").alias("failing"))
    counts = counts.unionByName(groups.withColumn("check", F.lit("no_duplicate_transactions")))
    names = [F.struct(F.lit(c).alias("check"), F.lit(CHECK_TABLES[c]).alias("table_name"), F.lit(t).alias("issue_type")) for c, t in CHECK_ISSUE_TYPES.items()]
    j = keys.sparkSession.range(1).select(F.inline(F.array(*names))).join(counts, "check", "left")
    n = F.coalesce("failing", F.lit(0)).cast("bigint")
    return j.select("check", "table_name", "issue_type", (n == 0).alias("success"), n.alias("unexpected_count"))


def score_checks(keys: DataFrame, issue_log: DataFrame) -> DataFrame:
    """Recall and precision of the ten targeted checks on distinct keys."""
    targeted = {c: t for c, t in CHECK_ISSUE_TYPES.items() if t != "-"}
    spark = keys.sparkSession
    mapping = spark.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.lit(t).alias("issue_type"), F.lit(CHECK_TABLES[c]).alias("table_name"))
                    for c, t in targeted.items()
                ]
            )
        )
    )
    truth = (
        issue_log.select("table_name", "issue_type", "key")
        .distinct()
        .join(mapping, ["table_name", "issue_type"], "inner")
        .select("check", "key", F.lit(True).alias("is_true"))
    )
    flagged = keys.join(mapping, "check", "left_semi").select("check", "key").distinct().withColumn("is_flag", F.lit(True))
    both = truth.join(flagged, ["check", "key"], "full")
    agg = both.groupBy("check").agg(
        F.count_if(F.col("is_true")).alias("true_count"),
        F.count_if(F.col("is_flag")).alias("flagged_count"),
        F.count_if(F.col("is_true") & F.col("is_flag")).alias("true_positives"),
    )
    j = mapping.drop("table_name").join(agg, "check", "left").fillna(0, ["true_count", "flagged_count", "true_positives"])

    def ratio(num: str, den: str):
        return F.round(F.try_divide(F.col(num).cast("double"), F.when(F.col(den) != 0, F.col(den).cast("double"))), 2)

    return j.select(
        "check",
        "issue_type",
        F.col("true_count").cast("bigint").alias("true_count"),
        F.col("flagged_count").cast("bigint").alias("flagged_count"),
        F.col("true_positives").cast("bigint").alias("true_positives"),
        ratio("true_positives", "true_count").alias("recall"),
        ratio("true_positives", "flagged_count").alias("precision"),
    )
