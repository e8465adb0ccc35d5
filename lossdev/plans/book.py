"""A reserving book read from a folder of tables, with every derived table as a
lazily built DataFrame.

``Book`` wires the operators together once, so that each derived table is one
DataFrame shared by everything downstream of it (Spark then reuses its
exchanges). The small cohort-level tables that many branches read (premium
cells, the triangle, claim counts, the basis, the cover terms) are checkpointed to the
cluster's checkpoint folder: that cuts their lineage, so downstream plans stay
small and a lost executor never recomputes the ledger for them.
Ledger-sized tables are never materialized this way.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.config import DEFAULT, GLOBAL_PARAMETERS, BookConfig
from lossdev.operators import cleaning, marts, reinsurance, reserving, triangle
from lossdev.operators.reserving import Scenario
from lossdev.session import ensure_checkpoint_dir
from lossdev.sources.tables import read_table

COHORT = ["account_id", "rating_group", "accident_year"]
SEGMENT = ["account_id", "rating_group"]


def load_globals(assumptions_global: DataFrame) -> dict[str, float]:
    """The global parameters by name. Fails when one of the eight is absent."""
    wanted = assumptions_global.where(F.col("parameter").isin(*GLOBAL_PARAMETERS))
    values = {r.parameter: r.value for r in wanted.groupBy("parameter").agg(F.max("value").alias("value")).collect()}
    missing = [p for p in GLOBAL_PARAMETERS if p not in values or values[p] is None]
    if missing:
        raise ValueError(f"missing global assumptions: {', '.join(missing)}")
    return {p: float(values[p]) for p in GLOBAL_PARAMETERS}


def load_assumptions(by_group: DataFrame, globals_: dict[str, float]) -> DataFrame:
    """One row per rating group with its own and every global parameter as columns."""
    return by_group.select(
        "rating_group", "plan_loss_ratio", "ext_tail_factor", "expense_ratio",
        *[F.lit(globals_[p]).cast("double").alias(p) for p in GLOBAL_PARAMETERS],
    )


class Book:
    """Raw tables of one book and everything derived from them."""

    def __init__(self, spark: SparkSession, folder: str, config: BookConfig = DEFAULT,
                 tables: dict[str, DataFrame] | None = None, cut_lineage: bool = True):
        self.spark = spark
        self.cut_lineage = cut_lineage
        self.folder = folder
        self.config = config
        self._given = dict(tables or {})
        self._memo: dict[tuple, DataFrame] = {}

    # ------------------------------------------------------------ inputs

    def table(self, name: str) -> DataFrame:
        if name not in self._given:
            self._given[name] = read_table(self.spark, self.folder, name)
        return self._given[name]

    @property
    def raw_claims(self) -> DataFrame:
        return self.table("claims_header")

    @property
    def raw_txns(self) -> DataFrame:
        return self.table("claims_transactions")

    @property
    def raw_premium(self) -> DataFrame:
        return self.table("earned_premium")

    @property
    def raw_rates(self) -> DataFrame:
        return self.table("rate_changes")

    @property
    def by_group(self) -> DataFrame:
        return self.table("assumptions_by_group")

    @cached_property
    def globals(self) -> dict[str, float]:
        return load_globals(self.table("assumptions_global"))

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize a small derived table and cut its lineage."""
        if not self.cut_lineage:
            return df
        ensure_checkpoint_dir(self.spark)
        # Cached first, so the checkpoint writes what the count computed.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out

    # ------------------------------------------------------------ cleaning

    @cached_property
    def reduced_headers(self) -> DataFrame:
        return cleaning.reduce_headers(self.raw_claims)

    @cached_property
    def clean_claims(self) -> DataFrame:
        return cleaning.clean_claims(self.raw_claims, self.config)

    @cached_property
    def flagged(self) -> DataFrame:
        return cleaning.flag_transactions(self.raw_txns, self.clean_claims, self.config)

    @cached_property
    def valid(self) -> DataFrame:
        return cleaning.valid_transactions(self.flagged)

    @cached_property
    def quarantine(self) -> DataFrame:
        return cleaning.quarantine_transactions(self.flagged)

    @cached_property
    def premium_rates(self) -> DataFrame:
        return self._keep(cleaning.clean_premium_rates(self.raw_premium, self.raw_rates, self.config))

    @cached_property
    def handler_assignment(self) -> DataFrame:
        return cleaning.assign_handlers(self.clean_claims, self.table("claims_handlers"))

    @cached_property
    def exceptions(self) -> DataFrame:
        return cleaning.exception_log(self.quarantine, self.clean_claims, self.premium_rates)

    # ------------------------------------------------------------ marts

    def use_stored(self, clean_claims: DataFrame, flag_transactions: DataFrame) -> None:
        """Derive all marts from these stored tables: for a job that reads many marts, which would each clean the ledger anew."""
        self.clean_claims, self.flagged = clean_claims, flag_transactions
        self.claim_totals = marts.claim_totals(marts.single_totals(self.valid))
        self.triangle = self._keep(marts.paid_triangle(self.valid, self.config))

    @cached_property
    def claim_days(self) -> DataFrame:
        """Totals of the valid transactions per claim and day, with the claim's cohort and close date."""
        days = marts.daily_totals(cleaning.first_copies(self.raw_txns, self.config))
        return cleaning.since_report(days, self.clean_claims, *COHORT, "close_date")

    def sum_days_by_year(self) -> None:
        """Reduce ``claim_days`` to a row per claim and year, written once: for a job that reads them several times and
        needs years only, as the triangle and the case reserves do. The ledger then moves once."""
        path = f"{ensure_checkpoint_dir(self.spark)}/claim-years-{uuid.uuid4()}"
        years = marts.yearly_totals(self.claim_days)
        years.write.parquet(path, compression="zstd")
        self.claim_days = self.spark.read.schema(years.schema).parquet(path)

    @cached_property
    def claim_totals(self) -> DataFrame:
        """Totals of the valid transactions per claim. They are summed per day first, so the
        header join sees a claim's days and not its transactions."""
        return marts.claim_totals(self.claim_days)

    @cached_property
    def claim_fact(self) -> DataFrame:
        return marts.claim_fact(self.clean_claims, self.claim_totals, cleaning.handler_pools(self.table("claims_handlers")), self.config)

    @cached_property
    def transaction_fact(self) -> DataFrame:
        return marts.transaction_fact(self.valid)

    @cached_property
    def rate_index(self) -> DataFrame:
        return marts.rate_index(self.premium_rates)

    @cached_property
    def triangle(self) -> DataFrame:
        return self._keep(marts.paid_triangle(marts.daily_payments(self.claim_days), self.config))

    @cached_property
    def durations(self) -> DataFrame:
        return marts.claim_durations(self.clean_claims, self.config)

    # ------------------------------------------------------------ triangle analytics

    @cached_property
    def triangle_assumed(self) -> DataFrame:
        """The triangle of groups with assumptions (``Unclassified`` dropped)."""
        return triangle.with_assumptions(self.triangle, self.by_group)

    @cached_property
    def ldfs(self) -> DataFrame:
        return triangle.development_factors(self.triangle_assumed, self.config)

    @cached_property
    def cdfs(self) -> DataFrame:
        return triangle.cumulative_factors(self.ldfs, self.config)

    @cached_property
    def diagonal(self) -> DataFrame:
        return triangle.latest_diagonal(self.triangle_assumed)

    @cached_property
    def mature(self) -> DataFrame:
        return triangle.mature_years(self.triangle_assumed, int(self.globals["cred_mature_years"]))

    @cached_property
    def common_age(self) -> DataFrame:
        return triangle.common_maturity(self.triangle_assumed, self.mature)

    @cached_property
    def claim_counts(self) -> DataFrame:
        # One clean header per claim_fact row: counting headers avoids the ledger.
        return self._keep(triangle.mature_claim_counts(self.clean_claims, self.mature, self.by_group))

    @cached_property
    def severity_trend(self) -> DataFrame:
        return triangle.severity_trend(self.triangle_assumed, self.diagonal, self.mature, self.common_age, self.claim_counts)

    # ------------------------------------------------------------ reserving basis

    @cached_property
    def chain_ladder(self) -> DataFrame:
        return reserving.chain_ladder(self.diagonal, self.cdfs)

    @cached_property
    def on_level(self) -> DataFrame:
        return reserving.on_level_premium(self.rate_index, self.config)

    @cached_property
    def credibility(self) -> DataFrame:
        return reserving.credibility_weight(self.diagonal, self.claim_counts, self.globals["cred_full"])

    def trend_factors(self, trends: DataFrame | None = None, loss_trend: float | None = None) -> DataFrame:
        lt = self.globals["loss_trend"] if loss_trend is None else loss_trend
        return reserving.trend_factors(self.diagonal, lt, trends, self.config)

    def basis(self, trends: DataFrame | None = None, loss_trend: float | None = None) -> DataFrame:
        """Everything the projections need per cohort, plus the segment's
        assumptions and the account's number of mature years."""
        key = ("basis", id(trends), loss_trend)
        if key not in self._memo:
            n_mature = self.mature.groupBy("account_id").agg(F.count("*").alias("n_mature_years"))
            b = (
                self.chain_ladder.select(*COHORT, "paid_to_date", "latest_dev_age_months", "cdf")
                .join(self.on_level.select(*COHORT, "on_level_premium"), COHORT, "left")
                .join(self.trend_factors(trends, loss_trend).select(*COHORT, "tf"), COHORT, "left")
                .join(self.credibility.select(*SEGMENT, "z"), SEGMENT, "left")
                .join(self.mature.withColumn("is_mature", F.lit(True)), ["account_id", "accident_year"], "left")
                .join(n_mature, "account_id", "left")
                .join(self.by_group.select("rating_group", "plan_loss_ratio", "ext_tail_factor"), "rating_group", "left")
                .withColumn("is_mature", F.coalesce("is_mature", F.lit(False)))
                .withColumn("n_mature_years", F.coalesce("n_mature_years", F.lit(0)))
            )
            self._memo[key] = self._keep(b)
        return self._memo[key]

    # ------------------------------------------------------------ projections

    def reported_scenarios(self) -> list[Scenario]:
        return reserving.base_and_extension(self.globals)

    def ultimates(self, scenarios: list[Scenario], trends: DataFrame | None = None,
                  loss_trend: float | None = None) -> DataFrame:
        return reserving.scenario_ultimates(self.basis(trends, loss_trend), scenarios, self.config)

    def results(self, trends: DataFrame | None = None, loss_trend: float | None = None,
                scenarios: list[Scenario] | None = None) -> DataFrame:
        """Reserve results with ratios (Base and Extension unless scenarios are given)."""
        sc = scenarios if scenarios is not None else self.reported_scenarios()
        key = ("results", id(trends), loss_trend, tuple(sc))
        if key not in self._memo:
            u = self.ultimates(sc, trends, loss_trend)
            self._memo[key] = reserving.reserve_ratios(u, self.premium_rates, self.by_group, self.config)
        return self._memo[key]

    # ------------------------------------------------------------ cover

    def stress_terms(self, trends: DataFrame | None = None, loss_trend: float | None = None) -> DataFrame:
        """Per (account, method) the (lag, unpaid) terms with the tail on."""
        key = ("terms", id(trends), loss_trend)
        if key not in self._memo:
            tail_on = Scenario("stress", True, 0.0, self.globals["ext_tail_lag_years"])
            u = reserving.scenario_ultimates(self.basis(trends, loss_trend), [tail_on], self.config)
            self._memo[key] = self._keep(reinsurance.unpaid_terms(u))
        return self._memo[key]

    def cover(self, trends: DataFrame | None = None, loss_trend: float | None = None) -> DataFrame:
        return reinsurance.cover_terms(self.results(trends, loss_trend), self.globals)

    def breakeven(self, trends: DataFrame | None = None, loss_trend: float | None = None) -> DataFrame:
        return reinsurance.breakeven_shock(self.stress_terms(trends, loss_trend), self.cover(trends, loss_trend))

    def cover_valuation(self, trends: DataFrame | None = None, loss_trend: float | None = None) -> DataFrame:
        return reinsurance.cover_valuation(
            self.stress_terms(trends, loss_trend),
            self.cover(trends, loss_trend),
            self.breakeven(trends, loss_trend),
            self.globals["ext_inflation_shock"],
        )
