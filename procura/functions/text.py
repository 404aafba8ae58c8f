"""Cleaning of free-typed labels in the raw feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from typed labels.
_BLANKS = " \t\r\n"


def trim_blanks(col: Column) -> Column:
    return F.trim(col, F.lit(_BLANKS))


def normalise_match(col: Column) -> Column:
    """Three-way match outcome as 'Pass' or 'Fail' whatever its case and outer blanks.

    Null and any other value give null.
    """
    v = F.lower(trim_blanks(col))
    return F.when(v == "pass", F.lit("Pass")).when(v == "fail", F.lit("Fail"))


def normalise_payment_terms(col: Column, canonical: tuple[str, ...]) -> Column:
    """The canonical payment term equal to the value once white space and case are ignored."""
    squeezed = F.lower(F.regexp_replace(col, r"\s+", ""))
    out = None
    for term in canonical:
        key = term.replace(" ", "").lower()
        out = (F.when(squeezed == key, F.lit(term)) if out is None
               else out.when(squeezed == key, F.lit(term)))
    return out
