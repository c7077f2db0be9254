"""Business rules of the customer profile: net revenue, resolution time, value tier and risk."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from custlens.functions.text import as_column, trim_whitespace

MICROS_PER_DAY = 86_400_000_000

# Value tier bounds (inclusive): revenue at or above HIGH is 'High', at or above MEDIUM is 'Medium'.
HIGH_REVENUE = 10_000
MEDIUM_REVENUE = 1_000
# Risk bounds (strict): mean satisfaction below LOW_SATISFACTION or mean resolution above SLOW_DAYS.
LOW_SATISFACTION = 3
SLOW_DAYS = 7
# active_flag values (trimmed, lower-cased) that mark an inactive account.
INACTIVE_FLAGS = ("false", "0", "n", "no")


def net_revenue(amount: str | Column, discount_pct: str | Column) -> Column:
    """amount x (100 - discount) / 100 of two plain-decimal texts, as a double; null when the amount is null.

    A null discount counts as 0. The product is exact for numbers of up to 34 digits together, and then rounded once. Most are short
    and multiplied as they are; of others, the digits are multiplied as whole numbers and the point is set afterwards.
    Still longer ones are multiplied as doubles, once the discount is taken from 100.
    """
    amount, discount = as_column(amount), F.coalesce(as_column(discount_pct), F.lit("0"))
    # Texts this short lose no digit in these types.
    short = (F.length(amount) <= 10) & (F.length(discount) <= 9)
    exact = amount.try_cast("decimal(20,9)") * ((F.lit(100) - discount.try_cast("decimal(17,8)")) * F.lit(Decimal("0.01")))
    whole = lambda text: F.replace(text, F.lit("."), F.lit("")).try_cast("decimal(38,0)")
    places = lambda text: F.when(F.contains(text, F.lit(".")), F.length(text) - F.instr(text, ".")).otherwise(0)
    hundred = F.rpad(F.lit("100"), places(discount) + 3, "0").try_cast("decimal(38,0)")
    fits = F.length(amount) + F.length(discount) + 3 <= 38
    digits = F.try_multiply(whole(amount), hundred - whole(discount)).cast("string")
    by_digits = F.concat(digits, F.lit("E-"), (places(amount) + places(discount) + 2).cast("string")).try_cast("double")
    rest = F.coalesce((F.lit(100) - discount.try_cast("decimal(38,28)")).cast("double"), 100 - discount.cast("double"))
    return F.when(short, exact.cast("double")).otherwise(F.coalesce(F.when(fits, by_digits), amount.cast("double") * rest / 100))


def resolution_days(created: str | Column, resolved: str | Column) -> Column:
    """Whole days from created to resolved, floored, so one hour early gives -1."""
    micros = F.timestamp_diff("MICROSECOND", as_column(created), as_column(resolved))
    return F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY))


def value_tier(total: str | Column, high: float = HIGH_REVENUE, medium: float = MEDIUM_REVENUE) -> Column:
    total = as_column(total)
    return F.when(total >= high, "High").when(total >= medium, "Medium").otherwise("Low")


def is_inactive(active_flag: str | Column) -> Column:
    """True when the flag, trimmed and lower-cased, says the account is inactive; never null."""
    flag = F.lower(trim_whitespace(as_column(active_flag)))
    return F.coalesce(flag.isin(list(INACTIVE_FLAGS)), F.lit(False))


def low_satisfaction(avg_score: str | Column, bound: float = LOW_SATISFACTION) -> Column:
    return F.coalesce(as_column(avg_score) < bound, F.lit(False))


def slow_resolution(avg_days: str | Column, bound: float = SLOW_DAYS) -> Column:
    return F.coalesce(as_column(avg_days) > bound, F.lit(False))


def risk_flag(
    avg_score: str | Column,
    avg_days: str | Column,
    active_flag: str | Column,
    satisfaction_bound: float = LOW_SATISFACTION,
    days_bound: float = SLOW_DAYS,
) -> Column:
    """Unhappy, slowly served or inactive; a missing input never raises the flag."""
    return (
        low_satisfaction(avg_score, satisfaction_bound)
        | slow_resolution(avg_days, days_bound)
        | is_inactive(active_flag)
    )
