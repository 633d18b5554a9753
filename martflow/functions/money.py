"""Money arithmetic. Amounts are exact decimals and are rounded once, after aggregation."""

from __future__ import annotations

MONEY = "decimal(18,2)"
# For totals over many accounts or days.
WIDE_MONEY = "decimal(28,2)"

# The integer columns from ``split_amount`` and the multipliers that convert them to roubles.
_PART_MULTIPLIERS = {"_high": "10000000", "_cents": "0.01", "_fraction": "0.00000001"}


def round_to_cents(amount: str, money_type: str = MONEY) -> str:
    """Return SQL that rounds an amount to cents (half away from zero), treating null as 0.

    Nulls are coalesced before the cast so that an overflow is never masked as zero.
    """
    return f"CAST(coalesce({amount}, 0) AS {money_type})"


def sum_where(condition: str, amount: str = "amount_rub") -> str:
    """Return SQL for the unrounded sum of ``amount`` over rows matching ``condition``."""
    return f"sum({amount}) FILTER (WHERE {condition})"


def split_amount(amount: str = "amount_rub") -> dict[str, str]:
    """Return SQL that losslessly splits an amount with up to eight decimals into three integers.

    Two parts are 0 for most amounts, so their sums take half the shuffle bytes of a wide decimal.
    """
    high = f"bigint({amount} * 0.0000001)"
    remainder = (
        f"bigint(CAST({amount} - {high} * 10000000BD AS decimal(16,8)) * 100000000)"
    )
    return dict(
        zip(
            _PART_MULTIPLIERS,
            (high, f"{remainder} div 1000000", f"{remainder} % 1000000"),
        )
    )


def sum_parts_where(condition: str) -> str:
    """Like ``sum_where``, but sums the ``split_amount`` columns and yields 0 if no rows match."""
    sums = (
        f"CAST(sum(if({condition}, {part}, 0)) AS decimal(19,0)) * {multiplier}"
        for part, multiplier in _PART_MULTIPLIERS.items()
    )
    return f"CAST({' + '.join(sums)} AS decimal(38,8))"
