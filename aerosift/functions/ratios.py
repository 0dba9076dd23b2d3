"""SQL expressions for report ratios that safely handle division by zero."""

from __future__ import annotations


def ratio(dividend: str, divisor: str) -> str:
    """Return SQL for the unrounded quotient, which is null if the divisor is 0."""
    return f"try_divide(double({dividend}), {divisor})"


def ratio_or_zero(dividend: str, divisor: str) -> str:
    """Return SQL for the unrounded quotient, which is 0 if the divisor is 0."""
    return f"coalesce({ratio(dividend, divisor)}, 0D)"


def rounded_ratio(dividend: str, count: str) -> str:
    """Return SQL for the exact quotient, rounded half away from zero to two decimal places.

    The result is null if the count is 0. Decimal division followed by ``round`` would round twice.
    It is also about twenty times slower than integer division, so decimal operands are used only
    outside the bigint range.
    """
    scaled_dividend = f"abs({dividend}) * 200BD + {count}"
    divisor = f"(2 * nullif({count}, 0))"
    hundredths = f"coalesce(try_cast({scaled_dividend} AS bigint) DIV {divisor}, ({scaled_dividend}) DIV {divisor})"
    return f"if({dividend} < 0, -0.01, 0.01) * {hundredths}"


def percentage(part: str, total: str, decimal_type: str) -> str:
    """Return SQL for ``100 * part / total`` to two decimal places, which is 0 if the total is 0."""
    return f"try_cast(coalesce({rounded_ratio(f'100BD * {part}', total)}, 0) AS {decimal_type})"
