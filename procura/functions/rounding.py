"""Exact decimal rounding.

Rates and means are rounded half away from zero from their exact value, never
from a binary double or from a quotient already cut to a fixed number of
digits. A ratio n/d is rounded to k places on integers:

    q = floor((2 * |n| * 10^k + |d|) / (2 * |d|)),   result = sign(n * d) * q / 10^k

All arithmetic stays inside Spark's decimal types, so these helpers are plain
column expressions that run in whole-stage generated code.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)


def _units(col: Column, scale: int) -> Column:
    """A decimal of the given scale as an integer count of its smallest unit."""
    if scale == 0:
        return col.cast(_INT)
    return (col * F.lit(10**scale)).cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimals, exactly.

    a - a % b is a multiple of b, so the decimal quotient is an exact integer.
    """
    return ((a - a % b) / b).cast(_INT)


def round_ratio(numer: Column, denom: Column, places: int, *, numer_scale: int = 0,
                denom_scale: int = 0, precision: int = 38) -> Column:
    """numer / denom rounded half away from zero to `places`, as decimal(precision, places).

    `numer_scale` and `denom_scale` are the decimal scales of the inputs (0 for
    integers). The result is null when the denominator is null or zero.
    """
    n = _units(numer, numer_scale)
    d = _units(denom, denom_scale)
    shift = places + denom_scale - numer_scale
    abs_n, abs_d = F.abs(n), F.abs(d)
    if shift >= 0:
        top = F.lit(2) * abs_n * F.lit(10**shift) + abs_d
        bottom = F.lit(2) * abs_d
    else:
        top = F.lit(2) * abs_n + abs_d * F.lit(10 ** (-shift))
        bottom = F.lit(2) * abs_d * F.lit(10 ** (-shift))
    safe_bottom = F.when(bottom != 0, bottom)
    q = _floor_div(top.cast(_INT), safe_bottom.cast(_INT))
    signed = F.when((F.signum(n) * F.signum(d)) < 0, -q).otherwise(q)
    scaled = signed * F.lit(Decimal(1).scaleb(-places)) if places > 0 else signed
    return scaled.cast(T.DecimalType(precision, places))


def pct(part: Column, whole: Column, places: int = 1, precision: int = 4) -> Column:
    """100 * part / whole, rounded half away from zero; null when whole is 0."""
    return round_ratio(F.lit(100) * part.cast(_INT), whole, places, precision=precision)


def round_half_up(col: Column, places: int, precision: int = 38) -> Column:
    """Round an exact decimal half away from zero (Spark's `round` on decimals)."""
    return F.round(col, places).cast(T.DecimalType(precision, places))


def lakhs(inr: Column, scale: int = 2) -> Column:
    """Rupees as lakhs (1 lakh = 100,000 INR), rounded half away from zero to 2 places."""
    return round_ratio(inr, F.lit(100000), 2, numer_scale=scale)


def mean_of(total: Column, count: Column, places: int, *, total_scale: int = 0,
            precision: int = 38) -> Column:
    """An exact mean from its sum and count, rounded half away from zero."""
    return round_ratio(total, count, places, numer_scale=total_scale, precision=precision)


# The same exact rounding written as SQL text, for reference queries run by an
# independent SQL engine (DuckDB) in tests.

def sql_round_ratio(numer: str, denom: str, places: int, *, numer_scale: int = 0,
                    denom_scale: int = 0, precision: int = 38, dialect: str = "duckdb") -> str:
    """SQL text of round_ratio; `dialect` is "duckdb" or "spark"."""
    integer = "HUGEINT" if dialect == "duckdb" else "DECIMAL(38,0)"
    n = f"CAST(({numer}) * {10**numer_scale} AS {integer})"
    d = f"CAST(({denom}) * {10**denom_scale} AS {integer})"
    shift = places + denom_scale - numer_scale
    if shift >= 0:
        top, bottom = f"(2 * abs({n}) * {10**shift} + abs({d}))", f"(2 * abs({d}))"
    else:
        top = f"(2 * abs({n}) + abs({d}) * {10**(-shift)})"
        bottom = f"(2 * abs({d}) * {10**(-shift)})"
    div = "//" if dialect == "duckdb" else "div"
    q = f"({top} {div} NULLIF({bottom}, 0))"
    signed = f"(CASE WHEN sign({n}) * sign({d}) < 0 THEN -{q} ELSE {q} END)"
    unit = format(Decimal(1).scaleb(-places), "f")
    return f"CAST(CAST({signed} AS DECIMAL(30,0)) * {unit} AS DECIMAL({precision},{places}))"


def sql_pct(part: str, whole: str, places: int = 1, precision: int = 4, dialect: str = "duckdb") -> str:
    return sql_round_ratio(f"100 * ({part})", whole, places, precision=precision, dialect=dialect)


def sql_lakhs(inr: str, dialect: str = "duckdb") -> str:
    return sql_round_ratio(inr, "100000", 2, numer_scale=2, dialect=dialect)


def sql_half_even_div(numer: str, denom: str) -> str:
    """numer / denom rounded half to even, for integers with denom > 0."""
    a = f"abs({numer})"
    q = f"({a} // ({denom}))"
    r = f"({a} % ({denom}))"
    bump = f"(CASE WHEN 2 * {r} > ({denom}) OR (2 * {r} = ({denom}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(sign({numer}) * ({q} + {bump}))"
