"""Cleaning the raw extract: staging, claim headers, transaction rules, premium and rates.

The transaction rules never repair a row: a row either passes all five
quarantine rules and becomes a valid transaction, or it is quarantined with
every rule it breaks, so valid plus quarantined rows are always the input.
Header, premium and rate problems are repaired and each repair is flagged.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossdev.config import DEFAULT, BookConfig
from lossdev.functions.columns import date_lit, key_of_cell, md5_bucket, plain_decimal, plain_text
from lossdev.sources.schemas import MONEY, PREMIUM, RATE

HEADER_COLUMNS = [
    "claim_id",
    "account_id",
    "rating_group",
    "accident_year",
    "accident_date",
    "report_date",
    "close_date",
    "status",
]

CLEAN_CLAIM_COLUMNS = [
    "claim_id",
    "account_id",
    "rating_group",
    "rating_group_was_missing",
    "accident_year",
    "accident_date",
    "report_date",
    "report_date_was_imputed",
    "close_date",
    "status",
]

# Quarantine rules in priority order: (rule name, flag column).
QUARANTINE_RULES = [
    ("orphan_claim_id", "is_orphan"),
    ("non_numeric_amount", "is_non_numeric"),
    ("negative_or_zero_payment", "is_negative_or_zero_payment"),
    ("date_out_of_bounds", "is_date_out_of_bounds"),
    ("duplicate_transaction", "is_duplicate"),
]

CELL_KEY = ["account_id", "accident_year", "rating_group"]


# ---------------------------------------------------------------- staging


def stage_claims(raw_claims: DataFrame) -> DataFrame:
    """Typed header rows exactly as given, lineage columns dropped, repeats kept."""
    return raw_claims.select(*HEADER_COLUMNS)


def stage_premium(raw_premium: DataFrame) -> DataFrame:
    return raw_premium.select("account_id", "accident_year", "rating_group", "earned_premium_000")


def stage_rates(raw_rates: DataFrame) -> DataFrame:
    return raw_rates.select("account_id", "accident_year", "rating_group", "rate_change")


# ---------------------------------------------------------------- headers


def reduce_headers(raw_claims: DataFrame) -> DataFrame:
    """One raw header per claim_id: the latest load wins, then the greatest
    close date, status, report date and rating group, NULLs lowest.

    Few claims repeat, so rows are first dealt by claim: a struct maximum sorts its
    input, and sorting before the shuffle would spill whole files for nothing.
    """
    order = ["_loaded_at", "close_date", "status", "report_date", "rating_group"]
    rest = ["account_id", "accident_year", "accident_date"]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("h")
    return raw_claims.repartition("claim_id").groupBy("claim_id").agg(best).select("claim_id", *[F.col(f"h.{c}").alias(c) for c in rest + order[1:]])


def report_lag_medians(reduced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Median report lag in days per (account, group) and per account.

    ``percentile`` is exact and interpolates between the two middle values; it
    keeps a count per distinct lag, and lags take few values, so it stays
    small however many claims an account has. Half is rounded to even.
    """
    known = reduced.where(F.col("report_date").isNotNull()).select(
        "account_id", "rating_group", F.datediff("report_date", "accident_date").alias("lag")
    )
    by_group = (
        known.where(F.col("rating_group").isNotNull())
        .groupBy("account_id", "rating_group")
        .agg(F.bround(F.percentile("lag", 0.5), 0).cast("int").alias("m_group"))
    )
    by_account = known.groupBy("account_id").agg(F.bround(F.percentile("lag", 0.5), 0).cast("int").alias("m_account"))
    return by_group, by_account


def clean_claims(raw_claims: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """One clean header per claim.

    Repeated rows are reduced (``reduce_headers``); a missing group becomes
    ``Unclassified`` and is flagged; a missing report date becomes the accident
    date plus the median report lag of the claim's account and group, or of
    the whole account when the group has none. Only the few claims without a
    report date meet the (small) median tables in a join.
    """
    reduced = reduce_headers(raw_claims)
    by_group, by_account = report_lag_medians(reduced)
    has_date = reduced.where(F.col("report_date").isNotNull()).withColumn("report_date_was_imputed", F.lit(False))
    missing = (
        reduced.where(F.col("report_date").isNull())
        .join(by_group, ["account_id", "rating_group"], "left")
        .join(by_account, ["account_id"], "left")
        .withColumn("m", F.coalesce("m_group", "m_account"))
        .withColumn("report_date", F.date_add("accident_date", F.col("m")))
        .withColumn("report_date_was_imputed", F.col("report_date").isNotNull())
        .drop("m", "m_group", "m_account")
    )
    both = has_date.unionByName(missing)
    return both.select(
        "claim_id",
        "account_id",
        F.coalesce("rating_group", F.lit(config.unclassified)).alias("rating_group"),
        F.col("rating_group").isNull().alias("rating_group_was_missing"),
        "accident_year",
        "accident_date",
        "report_date",
        "report_date_was_imputed",
        "close_date",
        "status",
    )


# ---------------------------------------------------------------- transactions


def parse_amounts(raw_txns: DataFrame, config: BookConfig = DEFAULT, *more: str) -> DataFrame:
    """Keep the amount text as ``amount_raw`` and add ``amount_numeric`` where
    the whole text is a plain signed decimal. Columns named in ``more`` are kept too."""
    dtype = MONEY if config.amount_scale == 2 else f"decimal(18,{config.amount_scale})"
    return raw_txns.select(
        "transaction_id",
        "claim_id",
        "transaction_date",
        "transaction_type",
        F.col("amount").alias("amount_raw"),
        plain_decimal("amount", dtype).alias("amount_numeric"),
        "_loaded_at",
        "_source_file",
        *more,
    )


DUPLICATE_KEY = ["claim_id", "transaction_date", "transaction_type", "amount"]


# From this many transactions on, very large groups of copies are looked for, and ranked in so many ranges.
SPLIT_ROWS = 1_000_000
RANGES = 64
# Each task sorts about so many transactions, twice. With few large tasks both sorts would go to disk.
TASK_ROWS = 400_000
# A group with this share of all rows is surely found; there are at most 1 / share groups to split.
LARGE_SHARE = 1e-3


def rank_duplicates(raw_txns: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Add ``dedup_rank``: position by transaction_id among rows with equal claim,
    date, type and amount text (NULLs equal). Rank 1 is the original.

    The window is partitioned on all four columns, so one claim with very many
    transactions is still spread over many tasks by date and amount. A large group
    of copies is dealt into ranges of transaction ids: each is ranked on its own,
    after the number of rows in the ranges before it. Rows that repeat the
    transaction id as well share a range.
    """
    return _dealt_and_ranked(raw_txns, amount_col)[0].select(*raw_txns.columns, "dedup_rank")


def _dealt_and_ranked(raw_txns: DataFrame, amount_col: str) -> tuple[DataFrame, list[str]]:
    """``rank_duplicates`` with rows dealt by claim and ``_range``, so that a join on both needs no further shuffle.

    ``_range`` is 0 but for the returned claims, which may hold a large share of all rows: theirs go up to 2 * RANGES.
    """
    key = ["claim_id", "transaction_date", "transaction_type", amount_col]
    rank = lambda *more: F.row_number().over(Window.partitionBy(*key, *more).orderBy("transaction_id"))
    n_rows = raw_txns.count()
    if n_rows < SPLIT_ROWS:
        return raw_txns.withColumn("dedup_rank", rank()).withColumn("_range", F.lit(0)), []
    code = F.xxhash64(*key)
    codes, claims = raw_txns.select(code.alias("code"), "claim_id").freqItems(["code", "claim_id"], LARGE_SHARE).first()
    busy = [c for c in claims if c is not None]
    # A null claim matches no header, so its rows can go anywhere.
    spread = F.coalesce(F.col("claim_id").isin(*busy), F.lit(True))
    large = spread & code.isin(*codes)
    rows = raw_txns.where(large)
    # Ids with the smallest hashes are an even draw; where the ranges are cut affects the load of tasks, not the ranks.
    drawn = sorted(r[0] for r in rows.where("transaction_id is not null").select("transaction_id").orderBy(F.xxhash64("transaction_id")).limit(32 * RANGES).collect())
    cuts = F.array(*[F.lit(i) for i in sorted(set(drawn[::32]))]).cast("array<string>")
    in_order = F.size(F.filter(cuts, lambda cut: cut < F.col("transaction_id")))
    part = F.when(large, in_order).when(spread, RANGES + 1 + F.pmod(code, F.lit(RANGES)).cast("int")).otherwise(0).alias("_range")
    before = F.sum("count").over(Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = rows.groupBy(*key, part).count().select(*[F.col(k).alias(f"_{k}") for k in key], F.col("_range").alias("_at"), before.alias("_before"))
    ranked = raw_txns.select("*", part).repartition(math.ceil(n_rows / TASK_ROWS), "claim_id", "_range").withColumn("dedup_rank", rank("_range"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    # At most RANGES / LARGE_SHARE short rows.
    ranked = ranked.join(F.broadcast(sizes), [*same, F.col("_range") == F.col("_at")], "left")
    return ranked.select(*raw_txns.columns, "_range", (F.col("dedup_rank") + F.coalesce("_before", F.lit(0))).alias("dedup_rank")), busy


def not_a_real_payment():
    """A payment of zero or less."""
    return F.coalesce((F.col("transaction_type") == "Payment") & (F.col("amount_numeric") <= 0), F.lit(False))


def flag_transactions(raw_txns: DataFrame, claims: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Every raw transaction with the five quarantine flags and ``is_valid``.

    The claim's account, group, accident year and (possibly imputed) report
    date come from the clean header with exactly the same claim_id. A NULL
    transaction date counts as out of bounds, so every row is either valid or
    quarantined.
    """
    ranked, busy = _dealt_and_ranked(raw_txns, "amount")
    # Parsed after the rows have moved, so that each amount moves once.
    ranked = parse_amounts(ranked, config, "dedup_rank", "_range")
    ranges = F.when(F.col("claim_id").isin(*busy), F.sequence(F.lit(0), F.lit(2 * RANGES))).otherwise(F.array(F.lit(0)))
    heads = claims.select(
        "claim_id",
        "account_id",
        "rating_group",
        "accident_year",
        F.col("report_date").alias("header_report_date"),
        F.lit(True).alias("_matched"),
        F.explode(ranges).alias("_range"),
    )
    j = ranked.join(heads, ["claim_id", "_range"], "left")
    v = date_lit(config.valuation_date)
    flags = {
        "is_orphan": F.col("_matched").isNull(),
        "is_non_numeric": F.col("amount_numeric").isNull(),
        "is_negative_or_zero_payment": not_a_real_payment(),
        "is_date_out_of_bounds": F.col("transaction_date").isNull()
        | (F.col("transaction_date") > v)
        | F.coalesce(F.col("transaction_date") < F.col("header_report_date"), F.lit(False)),
        "is_duplicate": F.col("dedup_rank") > 1,
    }
    any_flag = None
    for c in flags.values():
        any_flag = c if any_flag is None else (any_flag | c)
    return j.select(
        "transaction_id",
        "claim_id",
        "transaction_date",
        "transaction_type",
        "amount_raw",
        "amount_numeric",
        F.col("dedup_rank").cast("int").alias("dedup_rank"),
        "account_id",
        "rating_group",
        "accident_year",
        "header_report_date",
        *[c.alias(name) for name, c in flags.items()],
        (~any_flag).alias("is_valid"),
    )


def valid_transactions(flagged: DataFrame) -> DataFrame:
    """Rows passing every rule, with their clean claim's keys and a numeric amount."""
    return flagged.where("is_valid").select(
        "transaction_id",
        "claim_id",
        "account_id",
        "rating_group",
        "accident_year",
        "transaction_date",
        "transaction_type",
        F.col("amount_numeric").alias("amount"),
    )


def first_copies(raw_txns: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """One row per group of copies among the transactions that pass every rule which needs no claim header.

    With ``since_report`` this gives the valid transactions. Rows are dealt by claim
    and day, which serves the copies here and totals per claim and day after them.
    """
    fit = F.col("amount_numeric").isNotNull() & (F.col("transaction_date") <= date_lit(config.valuation_date)) & ~not_a_real_payment()
    first = F.min(F.struct("transaction_id"))
    copies = parse_amounts(raw_txns.repartition("claim_id", "transaction_date"), config).where(fit).groupBy("claim_id", "transaction_date", "transaction_type", "amount_raw", "amount_numeric")
    return copies.agg(first.getField("transaction_id").alias("transaction_id")).withColumnRenamed("amount_numeric", "amount").drop("amount_raw")


def since_report(dated: DataFrame, claims: DataFrame, *columns: str) -> DataFrame:
    """Rows of known claims whose ``transaction_date`` isn't before the claim's report date, with the claim's ``columns``."""
    joined = dated.join(claims.select("claim_id", "report_date", *columns), "claim_id")
    return joined.where(F.coalesce(F.col("transaction_date") >= F.col("report_date"), F.lit(True))).drop("report_date")


def quarantine_transactions(flagged: DataFrame) -> DataFrame:
    """Rows failing a rule, with all rules broken in priority order and the first."""
    rules = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in QUARANTINE_RULES]))
    return (
        flagged.where(~F.col("is_valid"))
        .withColumn("rules_triggered", rules)
        .select(
            "transaction_id",
            "claim_id",
            "transaction_date",
            "transaction_type",
            "amount_raw",
            "rules_triggered",
            F.get("rules_triggered", 0).alias("rule_name"),
        )
    )


# ---------------------------------------------------------------- premium and rates


def _reduce_cells(df: DataFrame, value: str) -> DataFrame:
    """One row per (account, year, group): latest load, then the larger value, NULLs lowest."""
    best = F.max(F.struct(F.col("_loaded_at"), F.col(value))).alias("b")
    return df.groupBy(*CELL_KEY).agg(best).select(*CELL_KEY, F.col(f"b.{value}").alias(value))


def clean_premium_rates(raw_premium: DataFrame, raw_rates: DataFrame, config: BookConfig = DEFAULT) -> DataFrame:
    """Premium and rate per cell, aligned, with both repairs flagged.

    A missing premium becomes the mean of the previous and next rows of its
    account and group (by year) when both exist. A rate outside the band is
    divided by 100 once. Windows run per (account, group): a handful of rows.
    """
    prem = _reduce_cells(raw_premium, "earned_premium_000")
    rate = _reduce_cells(raw_rates, "rate_change")
    j = prem.join(rate, CELL_KEY, "full")
    w = Window.partitionBy("account_id", "rating_group").orderBy("accident_year")
    prev_p, next_p = F.lag("earned_premium_000").over(w), F.lead("earned_premium_000").over(w)
    filled = F.when(
        F.col("earned_premium_000").isNull(), ((prev_p + next_p) / 2).cast(PREMIUM)
    ).otherwise(F.col("earned_premium_000"))
    band = F.lit(config.rate_band)
    outside = F.col("rate_change").isNotNull() & ~F.col("rate_change").between(-band, band)
    return j.select(
        "account_id",
        "accident_year",
        "rating_group",
        filled.cast(PREMIUM).alias("earned_premium_000"),
        F.col("earned_premium_000").isNull().alias("earned_premium_was_missing"),
        F.when(outside, F.col("rate_change") / 100).otherwise(F.col("rate_change")).cast(RATE).alias("rate_change"),
        outside.alias("rate_change_was_corrected"),
    )


# ---------------------------------------------------------------- handlers


def handler_pools(handlers: DataFrame) -> DataFrame:
    """Each group's sorted pool of claims-handler ids (a seed-sized table)."""
    return (
        handlers.where((F.col("role") == "Claims Handler") & F.col("assigned_rating_group").isNotNull())
        .groupBy(F.col("assigned_rating_group").alias("rating_group"))
        .agg(F.sort_array(F.collect_list("handler_id")).alias("pool"))
        .where(F.size("pool") > 0)
    )


def handler_of_pool():
    """The handler of a claim, by a stable MD5 hash of its id, from its group's ``pool``; NULL without a pool."""
    return F.element_at("pool", md5_bucket("claim_id", F.size("pool")) + 1)


def assign_handlers(claims: DataFrame, handlers: DataFrame) -> DataFrame:
    """A handler per classified claim, picked from its group's pool by a stable
    MD5 hash of the claim id. Groups without a pool get no row."""
    pools = handler_pools(handlers)
    return claims.select("claim_id", "rating_group").join(pools, "rating_group", "inner").select(
        "claim_id", handler_of_pool().alias("handler_id")
    )


# ---------------------------------------------------------------- exception log


def exception_log(quarantine: DataFrame, claims: DataFrame, premium_rates: DataFrame) -> DataFrame:
    """One message per quarantined transaction (its primary rule) and per repair
    of a header, premium or rate cell. Numbers are printed as plain decimals."""
    q = quarantine.select(
        F.lit("claims_transactions").alias("source_table"),
        F.col("transaction_id").alias("key"),
        "rule_name",
        F.concat(
            F.col("rule_name"),
            F.lit(": claim "),
            F.coalesce("claim_id", F.lit("null")),
            F.lit(", date "),
            F.coalesce(F.col("transaction_date").cast("string"), F.lit("null")),
            F.lit(", type "),
            F.coalesce("transaction_type", F.lit("null")),
            F.lit(", amount '"),
            F.coalesce("amount_raw", F.lit("null")),
            F.lit("'; rules "),
            F.array_join("rules_triggered", ","),
        ).alias("detail"),
    )
    group_rows = claims.where("rating_group_was_missing").select(
        F.lit("claims_header").alias("source_table"),
        F.col("claim_id").alias("key"),
        F.lit("rating_group_missing").alias("rule_name"),
        F.lit("rating group missing; labelled Unclassified").alias("detail"),
    )
    date_rows = claims.where("report_date_was_imputed").select(
        F.lit("claims_header").alias("source_table"),
        F.col("claim_id").alias("key"),
        F.lit("report_date_imputed").alias("rule_name"),
        F.concat(
            F.lit("report date missing; imputed as "),
            F.col("report_date").cast("string"),
            F.lit(", "),
            F.datediff("report_date", "accident_date").cast("string"),
            F.lit(" days after the accident date"),
        ).alias("detail"),
    )
    cell_key = key_of_cell()
    prem_rows = premium_rates.where("earned_premium_was_missing").select(
        F.lit("premium_rate").alias("source_table"),
        cell_key.alias("key"),
        F.lit("earned_premium_missing").alias("rule_name"),
        F.concat(
            F.lit("earned premium (000) missing; "),
            F.when(
                F.col("earned_premium_000").isNotNull(),
                F.concat(F.lit("filled with "), plain_text("earned_premium_000", 4)),
            ).otherwise(F.lit("left null: no neighbour on both sides")),
        ).alias("detail"),
    )
    rate_rows = premium_rates.where("rate_change_was_corrected").select(
        F.lit("premium_rate").alias("source_table"),
        cell_key.alias("key"),
        F.lit("rate_change_magnitude_corrected").alias("rule_name"),
        F.concat(
            F.lit("rate change "),
            plain_text(F.col("rate_change") * 100, 8),
            F.lit(" outside the plausible band; divided by 100 to "),
            plain_text("rate_change", 8),
        ).alias("detail"),
    )
    return q.unionByName(group_rows).unionByName(date_rows).unionByName(prem_rows).unionByName(rate_rows)


# ---------------------------------------------------------------- as-of snapshot


def as_of_snapshot(claims: DataFrame, raw_txns: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """The book as known at ``as_of``: transactions dated by then, and claims
    reported by then or having such a transaction, with later close and report
    dates removed and the status re-derived."""
    d = date_lit(as_of)
    txns = raw_txns.where(F.col("transaction_date") <= d)
    seen = txns.select("claim_id").distinct()
    reported = claims.where(F.col("report_date") <= d)
    via_txn = claims.where(~F.coalesce(F.col("report_date") <= d, F.lit(False))).join(seen, "claim_id", "left_semi")
    kept = reported.unionByName(via_txn)
    close = F.when(F.col("close_date") <= d, F.col("close_date"))
    snap = kept.select(
        "claim_id",
        "account_id",
        "rating_group",
        "accident_year",
        "accident_date",
        F.when(F.col("report_date") <= d, F.col("report_date")).alias("report_date"),
        close.alias("close_date"),
        F.when(close.isNotNull(), F.lit("Closed")).otherwise(F.lit("Open")).alias("status"),
    )
    return snap, txns
