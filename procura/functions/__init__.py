"""Column expressions shared by the operators: exact rounding, percentages, labels."""

from procura.functions.rounding import (
    lakhs,
    pct,
    round_half_up,
    round_ratio,
)
from procura.functions.text import normalise_match, normalise_payment_terms

__all__ = [
    "lakhs",
    "normalise_match",
    "normalise_payment_terms",
    "pct",
    "round_half_up",
    "round_ratio",
]
