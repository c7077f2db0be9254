"""Text rules shared by every job: missing-value tokens, Unicode trimming and title case.

All helpers return Spark ``Column`` expressions, so they run inside whole-stage
code generation on the executors; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from custlens.functions import sql_text

# Texts the exports use for "no value". They are compared exactly: no trimming, case matters.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")

# Every Unicode White_Space character: tab to carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space. Java regex syntax.
WHITESPACE_CLASS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# The same characters as a plain set, for trimming without a regular expression.
WHITESPACE_CHARS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "\u2028\u2029\u202f\u205f\u3000"
_LETTER_RUNS = r"\p{L}+|\P{L}+"
_ASCII_LETTERS = r"^[A-Za-z]+$"
_ONE_CHAR = r"(?s)."


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_TOKEN_ARRAYS: dict[tuple, Column] = {}


def _token_array(tokens: tuple[str, ...]) -> Column:
    # One array literal per Spark context and token list, shared by every expression that tests it.
    key = (id(SparkContext._active_spark_context), tokens)
    if key not in _TOKEN_ARRAYS:
        _TOKEN_ARRAYS[key] = F.array(*[F.lit(t) for t in tokens])
    return _TOKEN_ARRAYS[key]


def is_missing(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the value is null or exactly one of the missing-value tokens; never null."""
    if isinstance(c, str):
        return F.expr(sql_text.is_missing(sql_text.quote_name(c), tokens))
    c = as_column(c)
    tokens = tuple(tokens)
    if not tokens:
        return c.isNull()
    return c.isNull() | F.array_contains(_token_array(tokens), c)


def null_if_missing(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The value itself, or null when it is missing."""
    if isinstance(c, str):
        return F.expr(sql_text.null_if_missing(sql_text.quote_name(c), tokens))
    c = as_column(c)
    tokens = tuple(tokens)
    if not tokens:
        return c
    return F.when(~F.array_contains(_token_array(tokens), c), c)


def trim_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space (tab and no-break space included)."""
    if isinstance(c, str):
        return F.expr(sql_text.trim_whitespace(sql_text.quote_name(c), WHITESPACE_CHARS))
    return F.btrim(as_column(c), F.lit(WHITESPACE_CHARS))


def _single_char_case(fn, ch: Column) -> Column:
    # A character whose case mapping is longer than one character (such as 'ß' -> 'SS') stays as is.
    mapped = fn(ch)
    return F.when(F.length(mapped) == 1, mapped).otherwise(ch)


def _title_run(run: Column) -> Column:
    first = F.substring(run, 1, 1)
    rest = run.substr(F.lit(2), F.length(run))
    per_char_rest = F.array_join(
        F.transform(F.regexp_extract_all(rest, F.lit(_ONE_CHAR), 0), lambda ch: _single_char_case(F.lower, ch)),
        "",
    )
    return (
        F.when(run.rlike(_ASCII_LETTERS), F.concat(F.upper(first), F.lower(rest)))
        .when(run.rlike(r"^\p{L}"), F.concat(_single_char_case(F.upper, first), per_char_rest))
        .otherwise(run)
    )


def _ascii_title_case(c: Column) -> Column:
    # initcap starts a word only after a space: mark every non-letter with a following space,
    # capitalise, then drop exactly those marks again.
    marked = F.regexp_replace(c, "([^A-Za-z])", "$1 ")
    return F.regexp_replace(F.initcap(marked), "([^A-Za-z]) ", "$1")


def title_case(c: str | Column) -> Column:
    """Title-case every maximal run of letters, one character at a time.

    The first letter of each run is upper-cased and the rest lower-cased; every non-letter,
    padding included, is kept, so the length never changes and applying it twice is a no-op.
    Pure ASCII text takes a code-generated path; other text is mapped character by character.
    """
    c = as_column(c)
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 0)
    per_char = F.array_join(F.transform(runs, _title_run), "")
    return F.when(F.length(c) == F.octet_length(c), _ascii_title_case(c)).when(c.isNotNull(), per_char)
