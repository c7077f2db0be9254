"""The column rules as Spark SQL text, for expressions over plain column names.

Building an expression through the Column API costs a round trip to the JVM per function call;
the same rule written as SQL text is sent once. Both forms compute the same values, and the tests
check them against each other.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    out = []
    for ch in value:
        if ch == "'" or ch == "\\":
            out.append("\\" + ch)
        elif ord(ch) < 32 or ord(ch) > 126:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def token_list(tokens: Iterable[str]) -> str:
    return "(" + ", ".join(sql_string(t) for t in tokens) + ")"


def is_missing(x: str, tokens: Iterable[str]) -> str:
    tokens = list(tokens)
    if not tokens:
        return f"({x} IS NULL)"
    return f"({x} IS NULL OR {x} IN {token_list(tokens)})"


def null_if_missing(x: str, tokens: Iterable[str]) -> str:
    tokens = list(tokens)
    if not tokens:
        return x
    return f"(CASE WHEN {x} IN {token_list(tokens)} THEN NULL ELSE {x} END)"


def trim_whitespace(x: str, chars: str) -> str:
    return f"btrim({x}, {sql_string(chars)})"


def number_text(x: str, chars: str, pattern: str) -> str:
    t = trim_whitespace(x, chars)
    return f"(CASE WHEN {t} RLIKE {sql_string(pattern)} THEN {t} END)"


def parse_date(x: str, tokens: Iterable[str], iso: str, month_first: str) -> str:
    t = null_if_missing(x, tokens)

    def part(start: int) -> str:
        return f"CAST(CASE WHEN length({t}) > 10 THEN substring({t}, {start}, 2) ELSE '0' END AS INT)"

    iso_value = (
        f"try_make_timestamp_ntz(CAST(substring({t}, 1, 4) AS INT), CAST(substring({t}, 6, 2) AS INT), "
        f"CAST(substring({t}, 9, 2) AS INT), {part(12)}, {part(15)}, "
        f"CAST(CASE WHEN length({t}) > 10 THEN substring({t}, 18, 2) ELSE '0' END AS DECIMAL(8,6)))"
    )
    mdy_value = (
        f"try_make_timestamp_ntz(CAST(split({t}, '/')[2] AS INT), CAST(split({t}, '/')[0] AS INT), "
        f"CAST(split({t}, '/')[1] AS INT), 0, 0, CAST(0 AS DECIMAL(8,6)))"
    )
    return (f"(CASE WHEN {t} RLIKE {sql_string(iso)} THEN {iso_value} "
            f"WHEN {t} RLIKE {sql_string(month_first)} THEN {mdy_value} END)")
