"""Filter or group any fact through the star schema's dimensions.

A slice joins only the dimensions that its ``by`` columns and filters name, so
an unused dimension costs nothing. Dimensions are small tables; the planner
broadcasts them when their size allows. A report-wide filter keeps only
rating groups with assumptions, which hides ``Unclassified``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.operators import marts

# Dimension columns a slice can group or filter by, and which dimension gives them.
DIMENSION_COLUMNS = {
    "label": "rating_groups",
    "description": "rating_groups",
    "is_mature": "accident_year_dim",
    "handler_name": "claims_handlers",
    "sequence_order": "development_ages",
    "run_label": "run_registry",
    "trend_source": "run_registry",
}


@dataclass(frozen=True)
class Fact:
    """A fact's rows (from a book), its measures in SQL, its date columns, and the
    columns across which its measures must not be added."""

    rows: Callable[..., DataFrame]
    measures: dict[str, str]
    dates: tuple[str, ...] = ()
    separate: tuple[str, ...] = ()


FACTS = {
    "claim_fact": Fact(
        lambda book: book.claim_fact,
        {"claim_count": "count(*)", "total_paid": "sum(cumulative_paid)"},
        dates=("accident_date", "report_date", "close_date"),
    ),
    "transaction_fact": Fact(
        lambda book: book.transaction_fact,
        {"transaction_count": "count(*)", "total_paid": "sum(amount) filter (where transaction_type = 'Payment')"},
        dates=("transaction_date",),
    ),
    "paid_triangle": Fact(
        lambda book: book.triangle,
        {"cumulative_paid": "sum(cumulative_paid)", "incremental_paid": "sum(incremental_paid)"},
        separate=("dev_age_months",),
    ),
    "premium": Fact(lambda book: book.premium_rates, {"earned_premium_000": "sum(earned_premium_000)"}),
    "exceptions": Fact(lambda book: book.exceptions, {"exception_count": "count(*)"}),
    "reserve_results": Fact(
        lambda book: book.results(),
        {"ultimate": "sum(ultimate)", "reserve": "sum(reserve)"},
        separate=("run_id", "scenario", "method"),
    ),
    "cover_valuation": Fact(
        lambda book: book.cover_valuation(),
        {"recovery": "sum(recovery)", "premium": "sum(premium)", "net_benefit": "sum(net_benefit)"},
        separate=("run_id", "scenario", "booked_method"),
    ),
}


def _dimension(book, name: str) -> tuple[DataFrame, str]:
    """A dimension's columns and the key that joins it."""
    if name == "rating_groups":
        return book.table(name).select("rating_group", "label", "description"), "rating_group"
    if name == "accident_year_dim":
        return marts.accident_year_dim(book.clean_claims, book.config), "accident_year"
    if name == "claims_handlers":
        return book.table(name).select("handler_id", F.col("name").alias("handler_name")), "handler_id"
    if name == "development_ages":
        return book.table(name).select("dev_age_months", "sequence_order"), "dev_age_months"
    return book.table(name).select("run_id", F.col("label").alias("run_label"), "trend_source"), "run_id"


def star_slice(book, fact: str, by: list[str], where: dict[str, object] | None = None,
               date_role: str | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Group ``fact`` (a name in ``FACTS``) by ``by`` after applying ``where`` (column -> value or list of values).

    Calendar columns such as ``Year`` belong to ``date_role``, one of the fact's
    date columns and by default the first. ``rows`` replaces the fact's own rows,
    for instance with those of stored runs. Measures are never added across
    methods, scenarios, runs or ages: name such a column in ``by``, or choose one value.
    """
    spec, where = FACTS[fact], where or {}
    df = spec.rows(book) if rows is None else rows
    many = (list, tuple, set)
    single = {*by, *[c for c, value in where.items() if not isinstance(value, many)]}
    if mixed := [c for c in spec.separate if c in df.columns and c not in single]:
        raise ValueError(f"{fact} can't be added across {', '.join(mixed)}: group by it or choose one value")
    if "rating_group" in df.columns:
        df = df.join(book.by_group.select("rating_group"), "rating_group", "left_semi")
    named = {*by, *where}
    for name in sorted({DIMENSION_COLUMNS[c] for c in named if c in DIMENSION_COLUMNS}):
        dimension, key = _dimension(book, name)
        if key not in df.columns:
            raise ValueError(f"{fact} has no {key}, so it can't be sliced by {name}")
        df = df.join(dimension, key, "left")
    role = date_role or next(iter(spec.dates), None)
    if dated := {c: value for c, value in marts.calendar(role or "date").items() if c in named}:
        if role not in spec.dates:
            raise ValueError(f"{fact} has no date {role}")
        df = df.withColumns(dated)
    for column, value in where.items():
        df = df.where(F.col(column).isin(*value) if isinstance(value, many) else F.col(column) == value)
    return df.groupBy(*by).agg(*[F.expr(sql).alias(name) for name, sql in spec.measures.items()])
