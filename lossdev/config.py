"""Fixed settings of a reserving book.

Everything the cleaning rules, triangle and projections treat as a constant
lives here, so that another book (another valuation date, other ages or
groups) only needs another ``BookConfig``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class BookConfig:
    # The date the book is valued at; later transactions are out of bounds.
    valuation_date: dt.date = dt.date(2025, 12, 31)
    # First calendar year of the triangle's evaluation diagonals.
    first_year: int = 2020
    # Development ages in months, youngest to oldest.
    ages: tuple[int, ...] = (12, 24, 36, 48, 60, 72)
    # A rate change outside [-band, band] is taken as keyed 100 times too large.
    rate_band: float = 0.25
    # Allowed values of the raw extract.
    rating_groups: tuple[str, ...] = ("A", "B", "C")
    statuses: tuple[str, ...] = ("Open", "Closed")
    transaction_types: tuple[str, ...] = ("Payment", "CaseReserveEstimate")
    # Label given to a claim whose rating group is missing.
    unclassified: str = "Unclassified"
    # Premium is stored in thousands of currency units.
    premium_units: int = 1000
    # Scale of parsed money amounts.
    amount_scale: int = 2
    # Bound of the raw log-amount z-score check.
    log_z_bound: float = 4.0

    @property
    def valuation_year(self) -> int:
        return self.valuation_date.year

    @property
    def last_age(self) -> int:
        return self.ages[-1]

    @property
    def age_step(self) -> int:
        return self.ages[1] - self.ages[0]


DEFAULT = BookConfig()

# Names of the three reserving methods and of the two reported scenarios.
CHAIN_LADDER = "ChainLadder"
EXPECTED_CLAIMS = "ExpectedClaims"
BORNHUETTER_FERGUSON = "BornhuetterFerguson"
METHODS = (CHAIN_LADDER, EXPECTED_CLAIMS, BORNHUETTER_FERGUSON)
BASE = "Base"
EXTENSION = "Extension"
ASSUMED_STRESS = "Assumed stress"
BREAKEVEN = "Breakeven"

# The eight global parameters a reserving run needs.
GLOBAL_PARAMETERS = (
    "loss_trend",
    "cred_full",
    "cred_mature_years",
    "ext_tail_lag_years",
    "ext_inflation_shock",
    "adc_attachment_pct",
    "adc_exhaustion_pct",
    "adc_rate_on_line",
)
# The per-group parameters of assumptions_by_group.
GROUP_PARAMETERS = ("plan_loss_ratio", "ext_tail_factor", "expense_ratio")
