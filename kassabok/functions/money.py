"""Exact money: signed cents in DECIMAL columns, rounding of typed amounts, warning text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassabok.sources.schemas import AMOUNT, BALANCE, TOTAL

# Largest size a stored amount (DECIMAL(10,2)) can hold.
MAX_AMOUNT = Decimal("99999999.99")

# Text that starts every negative-balance warning message ("Saldo negativt" is Swedish for
# "negative balance"); the balance follows with two decimals and its sign.
WARNING_PREFIX = "Saldo negativt: "


def zero(dtype=AMOUNT) -> Column:
    return F.lit(Decimal("0.00")).cast(dtype)


def as_total(c: Column) -> Column:
    """Cast a sum to DECIMAL(20,2); under ANSI mode an overflow raises."""
    return c.cast(TOTAL)


def as_balance(c: Column) -> Column:
    return c.cast(BALANCE)


def income_part(amount: Column) -> Column:
    """The amount when it is income (zero counts as income), else 0.00."""
    return F.when(amount >= 0, amount).otherwise(zero())


def expense_part(amount: Column) -> Column:
    """The size of the amount when it is an expense, else 0.00."""
    return F.when(amount < 0, -amount).otherwise(zero())


def rounded_size(amount: Column) -> Column:
    """Round a typed DOUBLE to cents, halves away from zero as written in decimal, and take
    its size. Null when the value is null, NaN, infinite or too large to hold in cents."""
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return F.when(finite, F.abs(amount.try_cast("decimal(38,2)")))


def stored_amount(size: Column) -> Column:
    """A rounded size as a stored amount, or null when it does not fit DECIMAL(10,2)."""
    return F.when(size <= F.lit(MAX_AMOUNT), size.cast(AMOUNT))


def warning_message(balance: Column) -> Column:
    """'Saldo negativt: ' followed by the balance with two decimals and its minus sign."""
    return F.concat(F.lit(WARNING_PREFIX), balance.cast(BALANCE).cast("string"))
