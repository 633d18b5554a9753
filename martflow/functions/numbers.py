"""NaN and infinity handling for floating-point columns."""

from __future__ import annotations


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"if(abs({value}) < double('infinity'), {value}, NULL)"


def finite_sum(value: str) -> str:
    """Return SQL for the sum of the finite values, or 0 if there are none."""
    return f"coalesce(sum({finite_or_null(value)}), 0)"
