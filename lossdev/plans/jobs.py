"""One job per query: each takes a session and the folder of input tables and
returns the query's DataFrame, with the query's columns in order.

Jobs that write (landing, mart rebuilds, reserving runs, promotion) write to
the session's warehouse folder unless an output folder is passed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.config import BORNHUETTER_FERGUSON
from lossdev.operators import checks, cleaning, contracts, loads, marts, reinsurance, reports, reserving, runs, slices, triangle
from lossdev.operators.reserving import RESULT_COLUMNS, Scenario
from lossdev.plans.book import Book, load_assumptions as assumptions_table
from lossdev.session import warehouse_dir
from lossdev.sources import schemas, tables
from lossdev.sources.tables import append_table, of_claims, publish, read_csv_table, read_table, read_written, replace_claims, write_version

COHORT = ["account_id", "rating_group", "accident_year"]


def _out(spark: SparkSession, out: str | None, sub: str) -> str:
    return out if out is not None else os.path.join(warehouse_dir(spark), sub)


# ---------------------------------------------------------------- raw checks


def check_unique_claims(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(Book(spark, folder).raw_claims, ["claim_id"]).select("claim_id", "n")


def null_field_checks(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return checks.null_field_checks(b.raw_claims, b.raw_premium)


def allowed_value_checks(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return checks.allowed_value_checks(b.raw_claims, b.raw_txns, b.config)


def range_checks(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return checks.range_checks(b.raw_premium, b.raw_rates, b.raw_txns, b.config)


def numeric_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.numeric_amount_check(Book(spark, folder).raw_txns)


def orphan_transaction_check(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return checks.orphan_transaction_check(b.raw_txns, b.raw_claims)


def transaction_date_bounds_check(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return checks.transaction_date_bounds_check(b.raw_txns, b.raw_claims, b.config)


def duplicate_transaction_groups(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_transaction_groups(Book(spark, folder).raw_txns)


def payment_log_outliers(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return checks.payment_log_outliers(b.raw_txns, b.raw_claims, b.config)


def raw_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return checks.run_check_suite(b.raw_claims, b.raw_txns, b.raw_premium, b.raw_rates, b.config)


def raw_check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The side table of the suite: (check, table_name, key) for every flagged key."""
    b = Book(spark, folder)
    return checks.flagged_keys(b.raw_claims, b.raw_txns, b.raw_premium, b.raw_rates, b.config)


def score_raw_checks(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    keys = checks.flagged_keys(b.raw_claims, b.raw_txns, b.raw_premium, b.raw_rates, b.config)
    return checks.score_checks(keys, b.table("issue_log"))


# ---------------------------------------------------------------- cleaning


def stage_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.stage_claims(Book(spark, folder).raw_claims)


def stage_premium(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.stage_premium(Book(spark, folder).raw_premium)


def stage_rates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.stage_rates(Book(spark, folder).raw_rates)


def clean_claims(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).clean_claims.select(*cleaning.CLEAN_CLAIM_COLUMNS)


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_amounts(Book(spark, folder).raw_txns)


def rank_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    t = Book(spark, folder).raw_txns
    return cleaning.rank_duplicates(t).select(
        "transaction_id", "claim_id", "transaction_date", "transaction_type", "amount", F.col("dedup_rank").cast("int")
    )


def flag_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).flagged


def valid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).valid


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).quarantine


def clean_premium_rates(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).premium_rates


def assign_handlers(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).handler_assignment


def exception_log(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).exceptions


def as_of_snapshot(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return as_of_snapshot_tables(spark, folder, as_of)[0]


def as_of_transactions(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """The transactions that belong to ``as_of_snapshot``: those dated on or before its date."""
    return as_of_snapshot_tables(spark, folder, as_of)[1]


def as_of_snapshot_tables(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 12, 31)):
    """The snapshot's claims and its transactions dated on or before ``as_of``."""
    b = Book(spark, folder)
    return cleaning.as_of_snapshot(b.clean_claims, b.raw_txns, as_of)


# ---------------------------------------------------------------- landing and marts


def land_raw_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the four raw tables under their declared schemas, replacing the landing
    tables; a NULL amount lands as the empty string. Returns the landed transactions."""
    return _land(spark, {name: read_table(spark, folder, name) for name in schemas.RAW_TABLES}, _out(spark, out, "landing"))


def land_csv_extract(spark: SparkSession, extract: str, out: str | None = None) -> DataFrame:
    """``land_raw_extract`` from CSV files: ``extract`` holds a file, or a folder of files, named after each
    table and ending in ``.csv``. No row is dropped and no text is changed."""
    return _land(spark, {name: read_csv_table(spark, os.path.join(extract, f"{name}.csv"), name) for name in schemas.RAW_TABLES}, _out(spark, out, "landing"))


def _land(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    paths = {}
    for name, df in tables.items():
        paths[name] = write_version(_as_landed(name, df), dest, name)
    publish(spark, dest, paths)
    return spark.read.schema(schemas.CLAIMS_TRANSACTIONS).parquet(paths["claims_transactions"])


def _as_landed(name: str, df: DataFrame) -> DataFrame:
    """A raw table under its declared types; a null amount becomes empty text."""
    if name == "claims_transactions":
        df = df.withColumn("amount", F.coalesce("amount", F.lit("")))
    # A cast that changes nothing would still keep Spark from seeing that two branches read the same rows.
    return df.select([F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType) for f in schemas.RAW_TABLES[name].fields])


def build_marts(spark: SparkSession, folder: str, out: str | None = None, landed: str | None = None) -> DataFrame:
    """Rebuild every cleaned table and mart from the landed raw tables and replace
    their stored contents, all at once at the end. Returns the stored paid triangle.

    The landed tables are read from ``landed``; without it the raw tables of
    ``folder`` are landed first.
    """
    source = landed
    if source is None:
        source = _out(spark, None, "landing")
        land_raw_extract(spark, folder, source)
    b = Book(spark, folder, tables={name: read_written(spark, source, name) for name in schemas.RAW_TABLES})
    return store_marts(b, _out(spark, out, "marts"))["paid_triangle"]


def store_marts(b: Book, dest: str, loaded: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write every cleaned table and mart of a book to ``dest`` and publish them together; returns them as stored.

    ``loaded`` brings marts that ``dest`` already holds up to date: it names the claims with transactions in the newest
    load. Only transactions of these claims, and of claims whose clean header changed, are ranked, flagged and written
    again; the others stay where they are stored. The result is that of a full rebuild.
    """
    spark, paths, stored = b.spark, {}, {}

    def write(name: str, df: DataFrame) -> DataFrame:
        """Downstream tables read the written one, so each is computed once."""
        paths[name] = write_version(df, dest, name)
        stored[name] = spark.read.schema(df.schema).parquet(paths[name])
        return stored[name]

    claims, pools, replaced = write("clean_claims", b.clean_claims), cleaning.handler_pools(b.table("claims_handlers")), None
    if loaded is None:
        flagged = cleaning.flag_transactions(b.raw_txns, claims, b.config)
    else:
        changed = write("changed_claims", loads.changed_claims(read_written(spark, dest, "clean_claims"), claims))
        touched = write("touched_claims", changed.select("claim_id").union(loaded.select("claim_id")).distinct())
        flagged = cleaning.flag_transactions(of_claims(b.raw_txns, touched, "left_semi"), of_claims(claims, touched, "left_semi"), b.config)
        flagged, replaced = _since_rebuild(spark, dest, flagged, touched)

    def write_ledger(name: str, df: DataFrame) -> DataFrame:
        """Write rows by transaction: all, or those of the replaced claims beside the stored ones. Returns what was written."""
        rows = write(name, df)
        if replaced is not None:
            whole = tables.published(spark, dest, name)[name]
            paths.update({name: whole, name + tables.NEWER: paths[name], name + tables.REPLACED: replaced_at})
            stored[name] = replace_claims(spark.read.schema(df.schema).parquet(whole), replaced, rows)
        return rows

    if replaced is not None:
        replaced_at = write_version(replaced, dest, "replaced_claims")
        replaced = spark.read.schema(replaced.schema).parquet(replaced_at)
    flagged, rates = write_ledger("flag_transactions", flagged), write("clean_premium_rates", b.premium_rates)
    valid = write_ledger("valid_transactions", cleaning.valid_transactions(flagged))
    write_ledger("quarantine_transactions", cleaning.quarantine_transactions(flagged))
    write("assign_handlers", cleaning.assign_handlers(claims, b.table("claims_handlers")))
    write("rate_index", marts.rate_index(rates))
    write("exception_log", cleaning.exception_log(stored["quarantine_transactions"], claims, rates))
    write("accident_year_dim", marts.accident_year_dim(claims, b.config))
    again = claims if replaced is None else of_claims(claims, replaced, "left_semi")
    facts = marts.claim_fact(again, marts.claim_totals(marts.single_totals(valid)), pools, b.config)
    if replaced is not None:
        facts = replace_claims(marts.kept_facts(read_written(spark, dest, "claim_fact"), pools), replaced, facts)
    write("claim_fact", facts)
    write_ledger("transaction_fact", marts.transaction_fact(valid))
    write("paid_triangle", marts.paid_triangle(stored["valid_transactions"], b.config))
    publish(spark, dest, paths)
    return stored


def _since_rebuild(spark: SparkSession, dest: str, flagged: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The flagged transactions of all claims touched since the stored ones were written whole, and these claims.

    With too many such claims it is time to write all transactions again: they are returned whole, and no claims.
    """
    at = tables.published(spark, dest, "flag_transactions")
    replaced = touched
    if "flag_transactions" + tables.REPLACED in at:
        replaced = touched.union(spark.read.parquet(at["flag_transactions" + tables.REPLACED])).distinct()
    if replaced.count() > tables.FEW_CLAIMS:
        return replace_claims(read_written(spark, dest, "flag_transactions"), touched, flagged), None
    if replaced is not touched:
        flagged = replace_claims(spark.read.schema(flagged.schema).parquet(at["flag_transactions" + tables.NEWER]), touched, flagged)
    return flagged, replaced


def load_marts(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None, out: str | None = None) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The stored marts before and after the load at ``loaded_at`` (the latest by default), which they now include.

    ``out`` holds marts of all earlier loads; where nothing is stored there, or without ``out``, these are built first.
    """
    b = Book(spark, folder)
    raw = {name: _as_landed(name, b.table(name)) for name in schemas.RAW_TABLES}
    at = F.lit(loaded_at or loads.latest_load(raw)).cast("timestamp")
    state = lambda seen: Book(spark, folder, tables={name: df.where(seen) for name, df in raw.items()})
    dest = _out(spark, out, f"loads/{uuid.uuid4()}")
    before = {name: read_written(spark, dest, name) for name in ("clean_claims", "flag_transactions", "claim_fact", "clean_premium_rates")}
    if None in before.values():
        before = store_marts(state(F.col(loads.LOADED) < at), dest)
    named = raw["claims_transactions"].where(F.col(loads.LOADED) == at)
    return before, store_marts(state(F.col(loads.LOADED) <= at), dest, named)


def load_movement(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Bring the stored marts up to date with a load and list the cohorts that it moved: see ``load_marts``."""
    before, after = ((m["claim_fact"], m["clean_premium_rates"]) for m in load_marts(spark, folder, loaded_at, out))
    return loads.cohort_movement(before, after)


def load_changed_claims(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """The claims whose clean header that load changed."""
    return load_marts(spark, folder, loaded_at, out)[1]["changed_claims"]


def load_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return assumptions_table(b.by_group, b.globals)


def claim_paid(spark: SparkSession, folder: str) -> DataFrame:
    return marts.claim_paid(Book(spark, folder).claim_totals)


def latest_case_reserve(spark: SparkSession, folder: str) -> DataFrame:
    return marts.latest_case_reserve(Book(spark, folder).claim_totals)


def claim_fact(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).claim_fact


def transaction_fact(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).transaction_fact


def rate_index(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).rate_index


def paid_triangle(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).triangle


def accident_year_dim(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return marts.accident_year_dim(b.clean_claims, b.config)


def date_dim(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return marts.date_dim(b.clean_claims, b.claim_days)


def mature_claim_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).claim_counts


def claim_durations(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).durations


# ---------------------------------------------------------------- triangle analytics


def development_factors(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).ldfs


def cumulative_factors(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).cdfs


def latest_diagonal(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).diagonal.select(*COHORT, "latest_dev_age_months", "paid_to_date")


def mature_years(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).mature


def common_maturity(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).common_age


def severity_trend(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).severity_trend


def link_ratios(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return triangle.link_ratios(b.triangle_assumed, b.ldfs, b.config)


def claim_clock_triangle(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return triangle.clock_triangle(triangle.raw_clock_payments(b.raw_txns, b.reduced_headers), b.config)


def triangle_distortion(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    raw = triangle.clock_triangle(triangle.raw_clock_payments(b.raw_txns, b.reduced_headers), b.config)
    clean = triangle.clock_triangle(triangle.clean_clock_payments(b.valid, b.clean_claims, b.config), b.config)
    return triangle.triangle_distortion(raw, clean)


# ---------------------------------------------------------------- reserving


def on_level_premium(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).on_level


def trend_factors(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).trend_factors()


def chain_ladder(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).chain_ladder


def credibility_weight(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).credibility


def experience_indication(spark: SparkSession, folder: str) -> DataFrame:
    return reserving.experience_frame(Book(spark, folder).basis())


def _elr(b: Book) -> DataFrame:
    ei = reserving.experience_frame(b.basis())
    return (
        ei.join(b.credibility.select("account_id", "rating_group", "z"), ["account_id", "rating_group"], "left")
        .join(b.by_group.select("rating_group", "plan_loss_ratio"), "rating_group", "left")
        .select("account_id", "rating_group", "z", "ei", "plan_loss_ratio")
        .withColumn("elr", reserving.blend(F.col("z"), F.col("ei"), F.col("plan_loss_ratio")))
    )


def blended_loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _elr(Book(spark, folder))


def _ec(b: Book) -> DataFrame:
    basis = b.basis().select(*COHORT, "paid_to_date", "cdf", "on_level_premium", "tf")
    return basis.join(_elr(b).select("account_id", "rating_group", "elr"), ["account_id", "rating_group"], "left").withColumn(
        "ec_ultimate", reserving.expected_claims(F.col("on_level_premium"), F.col("elr"), F.col("tf"))
    )


def expected_claims(spark: SparkSession, folder: str) -> DataFrame:
    return _ec(Book(spark, folder)).select(*COHORT, "ec_ultimate")


def bornhuetter_ferguson(spark: SparkSession, folder: str) -> DataFrame:
    e = _ec(Book(spark, folder))
    return e.select(
        *COHORT, reserving.bornhuetter_ferguson(F.col("paid_to_date"), F.col("ec_ultimate"), F.col("cdf")).alias("bf_ultimate")
    )


BASIS_COLUMNS = [*COHORT, "paid_to_date", "latest_dev_age_months", "cdf", "on_level_premium", "tf", "z", "is_mature"]


def reserving_basis(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).basis().select(*BASIS_COLUMNS)


def tail_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return (
        b.cdfs.join(b.by_group.select("rating_group", F.col("ext_tail_factor").alias("tail_factor")), "rating_group", "inner")
        .select("account_id", "rating_group", "dev_age_months", "cdf", "tail_factor")
        .withColumn("cdf_tail", F.col("cdf") * F.col("tail_factor"))
    )


def inflation_stress(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    lag = reserving.payment_lag_years(F.col("latest_dev_age_months"), F.lit(b.globals["ext_tail_lag_years"]), b.config)
    return b.basis().select(
        *COHORT,
        lag.alias("payment_lag_years"),
        F.pow(F.lit(1.0 + b.globals["ext_inflation_shock"]), lag).alias("uplift"),
    )


def scenario_ultimates(spark: SparkSession, folder: str, scenarios: list[Scenario] | None = None) -> DataFrame:
    b = Book(spark, folder)
    sc = scenarios if scenarios is not None else b.reported_scenarios()
    return b.ultimates(sc).select("scenario", *COHORT, "method", "paid_to_date", "ultimate")


def reserve_ratios(spark: SparkSession, folder: str, scenarios: list[Scenario] | None = None) -> DataFrame:
    return Book(spark, folder).results(scenarios=scenarios).select(*RESULT_COLUMNS)


def reserve_results(spark: SparkSession, folder: str, trends: DataFrame | None = None) -> DataFrame:
    return Book(spark, folder).results(trends).select(*RESULT_COLUMNS)


def what_if_grid(spark: SparkSession, folder: str, shocks: list[float] | None = None,
                 tails: tuple[bool, ...] = (True, False)) -> DataFrame:
    b = Book(spark, folder)
    sc = reserving.what_if_scenarios(b.globals, shocks, tails)
    u = reserving.scenario_ultimates(b.basis(), sc, b.config, keep=("use_tail",))
    r = reserving.reserve_ratios(u, b.premium_rates, b.by_group, b.config)
    return r.select(*RESULT_COLUMNS, "shock", "use_tail")


# ---------------------------------------------------------------- cover


def cover_terms(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).cover()


def stressed_reserve(spark: SparkSession, folder: str, shocks: list[float] | None = None) -> DataFrame:
    b = Book(spark, folder)
    s = shocks if shocks is not None else [b.globals["ext_inflation_shock"]]
    return reinsurance.stressed_reserve(b.stress_terms(), s)


def cover_recovery(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return reinsurance.cover_recovery(b.stress_terms(), b.cover(), b.globals["ext_inflation_shock"])


def breakeven_shock(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).breakeven()


def cover_valuation(spark: SparkSession, folder: str) -> DataFrame:
    return Book(spark, folder).cover_valuation()


def cover_summary(spark: SparkSession, folder: str, method: str | list[str] | None = None) -> DataFrame:
    chosen = [method] if isinstance(method, str) else list(method or [])
    m = chosen[0] if len(chosen) == 1 else BORNHUETTER_FERGUSON
    v = Book(spark, folder).cover_valuation().where(F.col("booked_method") == m)
    terms = ["booked_reserve", "attachment", "exhaustion", "adc_limit", "premium", "stressed_reserve", "recovery", "net_benefit"]
    stress = v.where(F.col("scenario") == "Assumed stress").select("account_id", "booked_method", *terms)
    be = v.where(F.col("scenario") == "Breakeven").select(
        "account_id", "booked_method", F.col("inflation_shock").alias("breakeven_inflation_rate")
    )
    return stress.join(be, ["account_id", "booked_method"], "left")


# ---------------------------------------------------------------- run history


def _history(spark: SparkSession, folder: str, out: str | None) -> str:
    """Where runs are stored: ``out``, or else a folder of the warehouse that belongs to the tables in ``folder`` alone."""
    book = f"{os.path.basename(folder.rstrip('/'))}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
    return _out(spark, out, os.path.join("reserving_history", book))


def registry(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Earlier runs: the given registry plus runs this library appended, with
    promotions from the promotion log applied."""
    reg = read_table(spark, folder, "run_registry")
    hist = _history(spark, folder, history)
    mine = read_written(spark, hist, "dim_reserving_run")
    if mine is not None:
        reg = reg.unionByName(mine.select(*reg.columns))
    return runs.apply_promotions(reg, runs.latest_promotion(read_written(spark, hist, "promotions")))


def run_ids(spark: SparkSession, folder: str, when: dt.datetime | None = None, source: str = "both",
            label: str | None = None) -> DataFrame:
    t = when or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    new = runs.run_rows(spark, t, source, label)
    runs.reject_existing(new, read_table(spark, folder, "run_registry"))
    return new


def run_parameters(spark: SparkSession, folder: str, run_id: str = "run_parameters_preview",
                   trend_used: float | None = None) -> DataFrame:
    b = Book(spark, folder)
    used = dict(b.globals)
    if trend_used is not None:
        used["loss_trend"] = float(trend_used)
    return runs.run_parameters(run_id, b.by_group, used, b.severity_trend)


def reserving_run(spark: SparkSession, folder: str, source: str = "assumed", trend_override: float | None = None,
                  label: str | None = None, when: dt.datetime | None = None, history: str | None = None) -> DataFrame:
    """Make one reserving run per trend source and store its results, cover
    valuation, parameters and, last, its unpromoted registry row.

    Everything that can fail on the input is checked before the first write: a
    run id already in the registry, and severity trends that cannot be
    estimated. Stored rows carry the attempt that wrote them, and the registry
    row names the attempt that was completed, so rows of a stopped call are
    never read (see ``read_history``) and the call can simply be made again.
    """
    from lossdev.session import ensure_checkpoint_dir

    t = when or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    hist = _history(spark, folder, history)
    new = runs.run_rows(spark, t, source, label)
    runs.reject_existing(new, registry(spark, folder, hist))
    ensure_checkpoint_dir(spark)
    b = Book(spark, folder)
    rows = new.collect()
    if any(row.trend_source == "Estimated" for row in rows):
        missing = b.severity_trend.where(F.col("trend").isNull())
        if count := missing.count():
            names = ", ".join(f"{r.account_id}/{r.rating_group}" for r in missing.limit(5).collect())
            raise ValueError(f"severity trend cannot be estimated for {count} segments, such as {names}")
    attempt, out = str(uuid.uuid4()), None
    for row in rows:
        used: dict[str, float | None] = dict(b.globals)
        if row.trend_source == "Estimated":
            used["loss_trend"] = None
            results, valuation = b.results(b.severity_trend), b.cover_valuation(b.severity_trend)
        else:
            lt = None if trend_override is None else float(trend_override)
            used["loss_trend"] = b.globals["loss_trend"] if lt is None else lt
            results, valuation = b.results(loss_trend=lt), b.cover_valuation(loss_trend=lt)
        tagged = results.select(F.lit(row.run_id).alias("run_id"), *RESULT_COLUMNS).checkpoint()
        params = runs.run_parameters(row.run_id, b.by_group, used, b.severity_trend)
        stored = {
            "fct_reserve_results": tagged,
            "fct_reinsurance_valuation": valuation.select(F.lit(row.run_id).alias("run_id"), "*"),
            "fct_reserving_run_parameters": params,
            "dim_reserving_run": new.where(F.col("run_id") == row.run_id),
        }
        for name, df in stored.items():
            append_table(df.withColumn("attempt", F.lit(attempt)), hist, name)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def read_history(spark: SparkSession, history: str, name: str) -> DataFrame | None:
    """Rows of stored table ``name`` that belong to completed runs, or None when there are none yet."""
    rows, done = read_written(spark, history, name), read_written(spark, history, "dim_reserving_run")
    if rows is None or done is None:
        return None
    return rows.join(done.select("run_id", "attempt"), ["run_id", "attempt"], "left_semi").drop("attempt")


def promote_run(spark: SparkSession, folder: str, run_id: str | None = None, history: str | None = None,
                when: dt.datetime | None = None) -> DataFrame:
    """Make ``run_id`` the promoted run by appending to the promotion log; returns
    the registry as it reads afterwards. Defaults to the latest run."""
    hist = _history(spark, folder, history)
    reg = registry(spark, folder, hist)
    rid = run_id if run_id is not None else reg.agg(F.max_by("run_id", "run_timestamp")).first()[0]
    promoted = runs.promote(reg, rid)
    t = when or dt.datetime.now(dt.timezone.utc)
    append_table(runs.promotion_row(spark, rid, t).coalesce(1), hist, "promotions")
    return promoted


def promoted_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.promoted_run(read_table(spark, folder, "run_registry"))


def check_single_promotion(spark: SparkSession, folder: str) -> DataFrame:
    return runs.check_single_promotion(read_table(spark, folder, "run_registry"))


def run_totals(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Account totals of every completed run in the book's history; where none is stored yet, one run per trend source is made."""
    stored = read_history(spark, _history(spark, folder, history), "fct_reserve_results")
    return runs.run_totals(stored if stored is not None else reserving_run(spark, folder, source="both", history=history))


# ---------------------------------------------------------------- reports


def booked_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.booked_totals(Book(spark, folder).results())


def premium_and_expense(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return reports.premium_and_expense(b.premium_rates, b.by_group, b.config)


def booked_ratios(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return reports.booked_ratios(
        reports.booked_totals(b.results()), reports.premium_and_expense(b.premium_rates, b.by_group, b.config)
    )


def method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.method_comparison(Book(spark, folder).results())


def method_spread(spark: SparkSession, folder: str) -> DataFrame:
    return reports.method_spread(reports.method_comparison(Book(spark, folder).results()))


def payout_pattern(spark: SparkSession, folder: str, method: str = BORNHUETTER_FERGUSON) -> DataFrame:
    b = Book(spark, folder)
    return reports.payout_pattern(b.triangle_assumed, b.results(), method)


def exception_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exception_summary(Book(spark, folder).exceptions)


def claim_kpis(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return reports.claim_kpis(triangle.with_assumptions(b.claim_fact, b.by_group).withColumns(marts.durations(b.config)))


def open_claim_aging(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return reports.open_claim_aging(triangle.with_assumptions(b.clean_claims, b.by_group), b.config)


def triangle_matrix(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return reports.triangle_matrix(b.triangle_assumed, b.config)


def handler_workload(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return reports.handler_workload(b.claim_fact, b.table("claims_handlers"))


def duration_density(spark: SparkSession, folder: str) -> DataFrame:
    b = Book(spark, folder)
    return reports.duration_density(triangle.with_assumptions(b.durations, b.by_group))


def star_slice(spark: SparkSession, folder: str, by: list[str] | None = None, where: dict[str, object] | None = None,
               fact: str = "claim_fact", date_role: str | None = None, history: str | None = None) -> DataFrame:
    """A fact sliced through the star schema: by default claim count and paid by
    rating group label, maturity and handler name. With ``history``, results and
    cover valuations are those of the runs stored there, and can be sliced by run."""
    stored = {"reserve_results": "fct_reserve_results", "cover_valuation": "fct_reinsurance_valuation"}
    rows, given = None, {}
    if history is not None and fact in stored:
        rows, given = read_history(spark, history, stored[fact]), {"run_registry": registry(spark, folder, history)}
        if rows is None:
            raise ValueError(f"no completed run in {history}")
    book = Book(spark, folder, tables=given)
    return slices.star_slice(book, fact, by or ["label", "is_mature", "handler_name"], where, date_role, rows)


def mart_contract_tests(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    names = ("fct_reserve_results", "fct_reinsurance_valuation", "fct_reserving_run_parameters")
    stored = {name: read_history(spark, _history(spark, folder, history), name) for name in names}
    b, work = Book(spark, folder), _out(spark, None, "contract_tests")
    keep = lambda name, df: spark.read.schema(df.schema).parquet(write_version(df, work, name))
    claims = keep("clean_claims", b.clean_claims)
    b.use_stored(claims, keep("flag_transactions", cleaning.flag_transactions(b.raw_txns, claims, b.config)))
    return contracts.run_contract_tests(b, registry(spark, folder, history), stored)
