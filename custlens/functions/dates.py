"""Parsing of the export date fields.

Accepted forms, each judged row by row and without a time zone:
``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` and ``M/d/yyyy``
(month first, one or two digits). Date-only forms give midnight. Impossible calendar
dates, missing values and any other text give null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from custlens.functions import sql_text
from custlens.functions.text import MISSING_TOKENS, as_column, null_if_missing

# \z rather than $, which also matches before a final line break.
ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
MONTH_FIRST_FORM = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _make(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    return F.call_function(
        "try_make_timestamp_ntz",
        year.cast("int"),
        month.cast("int"),
        day.cast("int"),
        hour.cast("int"),
        minute.cast("int"),
        second.cast("decimal(8,6)"),
    )


def parse_date(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Parse one export date field into ``timestamp_ntz``; unparseable values give null."""
    if isinstance(c, str):
        return F.expr(sql_text.parse_date(sql_text.quote_name(c), tokens, ISO_FORM, MONTH_FIRST_FORM))
    text = null_if_missing(as_column(c), tokens)
    zero = F.lit(0)
    has_time = F.length(text) > 10
    iso = _make(
        F.substring(text, 1, 4),
        F.substring(text, 6, 2),
        F.substring(text, 9, 2),
        F.when(has_time, F.substring(text, 12, 2)).otherwise(zero),
        F.when(has_time, F.substring(text, 15, 2)).otherwise(zero),
        F.when(has_time, F.substring(text, 18, 2)).otherwise(zero),
    )
    parts = F.split(text, "/")
    month_first = _make(parts.getItem(2), parts.getItem(0), parts.getItem(1), zero, zero, zero)
    return F.when(text.rlike(ISO_FORM), iso).when(text.rlike(MONTH_FIRST_FORM), month_first)
