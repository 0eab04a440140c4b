"""Small builders for the DuckDB SQL that sits beside each analysis.

The DuckDB SQL states what an analysis returns in a second engine, so tests can compare the
Spark result with it.  DuckDB divides decimals as doubles, so ratios that are rounded are
computed here with integer arithmetic instead: for an integer numerator ``n`` and divisor ``d``,
half-away-from-zero rounding of ``n / d`` is ``sign(n) * sign(d) * ((2|n| + |d|) // (2|d|))``.
"""

from __future__ import annotations

# Exact amount of one invoice row.
AMOUNT = "(unit_price * quantity)"


def hugeint(expr: str) -> str:
    return f"CAST({expr} AS HUGEINT)"


def round_div(n: str, d: str) -> str:
    """Integer ``n / d`` rounded half away from zero; null when ``d`` is zero or null."""
    return (
        f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs(NULLIF({d}, 0)))))"
    )


def money_ratio(total: str, divisor: str, places: int) -> str:
    """A 2-place decimal ``total`` over an integer ``divisor``, rounded to ``places``, as DOUBLE."""
    n = hugeint(f"({total}) * 100")
    d = hugeint(f"({divisor}) * {10 ** (2 - places)}")
    return f"CAST({round_div(n, d)} AS DOUBLE) / {10 ** places}"


def money(expr: str, places: int = 2) -> str:
    """Round a decimal half away from zero and report it as DOUBLE."""
    return f"CAST(round({expr}, {places}) AS DOUBLE)"
