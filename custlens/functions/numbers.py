"""Parsing of numbers typed as text, and sums that do not depend on the order of rows.

A number is the text with surrounding Unicode white space removed, read as a plain decimal:
an optional minus sign, digits, and an optional point followed by digits. Thousands separators,
words, percent signs, exponents, infinities and missing values give null. There is no limit on the
number of digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from custlens.functions import sql_text
from custlens.functions.text import MISSING_TOKENS, WHITESPACE_CHARS, as_column, null_if_missing, trim_whitespace

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

# Doubles are summed as decimals, those of each size by themselves: below the bound, with so many decimal places. Spark widens
# a sum by ten digits, so it cannot overflow below 10^10 rows.
EXACT_SUM_PLACES = ((1e-4, 28), (1e13, 15), (1e22, 6), (1e28, 0))


def exact_parts(value: Column) -> list[Column]:
    """A double as parts of which one holds it and the others are null. Sums of each part are exact, but for the last one's.

    The last part holds values of 10^28 and more, which are added as doubles.
    """
    size, parts, below = F.abs(value), [], F.lit(False)
    for bound, places in EXACT_SUM_PLACES:
        parts.append(F.when(~below & (size < bound), value).cast(DecimalType(28, places)))
        below = size < bound
    return [*parts, F.when(~below, value)]


def total_of_parts(sums: list[Column]) -> Column:
    """The total, as a double, of sums of :func:`exact_parts`; 0 when all are null."""
    first, *others = [F.coalesce(s.cast("double"), F.lit(0.0)) for s in sums]
    return sum(others, first)


def exact_sum(c: str | Column) -> Column:
    """Sum of a column of doubles, the same in any order of rows; null when there are none.

    Only values of 10^28 and more are added as doubles.
    """
    value = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(value) > 0, total_of_parts([F.sum(part) for part in exact_parts(value)]))


def exact_mean(c: str | Column) -> Column:
    """Mean of a column of doubles, the same in any order of rows; null when there are none."""
    return F.when(F.count(c) > 0, exact_sum(c) / F.count(c))


def number_text(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The trimmed text when it is a plain decimal and no missing value, else null."""
    # No default missing token is a plain decimal, so those need no separate check; a custom token
    # list that contains a number gets one.
    if any(re.fullmatch(PLAIN_DECIMAL, t.strip()) for t in tokens):
        c = null_if_missing(c, tokens)
    if isinstance(c, str):
        return F.expr(sql_text.number_text(sql_text.quote_name(c), WHITESPACE_CHARS, PLAIN_DECIMAL))
    trimmed = trim_whitespace(as_column(c))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed)


def parse_double(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Parse a plain decimal as a double; missing values give null."""
    return number_text(c, tokens).try_cast("double")
