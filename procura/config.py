"""Business rules and their defaults.

The defaults are the procurement department's published rules: the reporting
cut-off date, the scorecard weights and status cut-offs, inventory alert levels,
value bands and the KPI targets with the figures originally reported for them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Orders received on or before this date are closed; later or never-received
# orders are open.
DEFAULT_AS_OF = dt.date(2025, 4, 30)


@dataclass(frozen=True)
class QuotationRules:
    # A compliant quote qualifies for selection up to 2% above the negotiated price.
    selection_tolerance: Decimal = Decimal("0.02")
    # Canonical payment terms; raw values match after removing white space and case.
    payment_terms: tuple[str, ...] = ("30 days", "45 days", "60 days", "Advance 30%")


@dataclass(frozen=True)
class InventoryRules:
    usage_days: int = 30      # issued quantity is spread over this many days
    alert_days: int = 7       # a cover below this raises a replenishment alert
    reorder_days: int = 14    # proposals fill the stock up to this cover
    # Stock-health bands on days of cover: (upper bound inclusive, label).
    health_bands: tuple[tuple[int, str], ...] = ((3, "Critical"), (7, "Low"), (14, "Adequate"))
    health_above: str = "Surplus"


@dataclass(frozen=True)
class ScoringRules:
    """Weights of the composite vendor score (delivery counts twice, 0.25 + 0.10)."""

    price: Decimal = Decimal("0.30")
    delivery: Decimal = Decimal("0.35")
    quality: Decimal = Decimal("0.20")
    responsiveness: Decimal = Decimal("0.10")
    gst: Decimal = Decimal("0.05")
    gst_verified_points: Decimal = Decimal("10")
    gst_unverified_points: Decimal = Decimal("5")
    preferred_from: Decimal = Decimal("8.00")
    approved_from: Decimal = Decimal("6.50")


@dataclass(frozen=True)
class ValueBands:
    high_from: Decimal = Decimal("500000")
    medium_from: Decimal = Decimal("100000")


@dataclass(frozen=True)
class DuplicateRules:
    """How much two orders for one site, vendor and category may differ to count as one order entered twice."""

    days: int = 7
    quantity: Decimal = Decimal("0.05")  # share of the larger quantity
    price: Decimal = Decimal("0.01")     # share of the larger price


@dataclass(frozen=True)
class LatenessRules:
    # A vendor with this many past deliveries is judged by them and by its category in equal parts.
    prior_orders: int = 5


@dataclass(frozen=True)
class Rules:
    as_of: dt.date = DEFAULT_AS_OF
    fiscal_year_start: dt.date = dt.date(2024, 4, 1)  # of the year that spend is explained for
    demand_until: dt.date = dt.date(2025, 1, 31)      # demand is forecast for the months after this day
    quotations: QuotationRules = field(default_factory=QuotationRules)
    inventory: InventoryRules = field(default_factory=InventoryRules)
    scoring: ScoringRules = field(default_factory=ScoringRules)
    value_bands: ValueBands = field(default_factory=ValueBands)
    duplicates: DuplicateRules = field(default_factory=DuplicateRules)
    lateness: LatenessRules = field(default_factory=LatenessRules)


DEFAULT_RULES = Rules()

# Accuracy traffic light of a category: green from 96%, yellow from 90%, else red.
ACCURACY_GREEN_FROM = Decimal("96")
ACCURACY_YELLOW_FROM = Decimal("90")

# Categories saving at least this much against the mean quote are flagged.
SAVING_THRESHOLD = Decimal("15")

# Order KPIs against targets: (metric, target, lower is better).
PO_KPI_TARGETS = (
    ("on_time_pct", Decimal("90"), False),
    ("three_way_match_pct", Decimal("90"), False),
    ("amended_pct", Decimal("16"), True),
)
