"""Exports with keys and names replaced by pseudonyms, on which every job gives the same figures."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.text import MISSING_TOKENS, is_missing, title_case, trim_whitespace
from custlens.sources.exports import Exports

BLOCK_BYTES = 64


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the text's UTF-8 bytes in lower-case hex; null for null.

    The secret's bytes become part of the query plan, so plans and event logs of the job must stay as private as the secret.
    """
    key = secret.encode()
    if len(key) > BLOCK_BYTES:
        raise ValueError(f"The secret must be of at most {BLOCK_BYTES} bytes.")
    key = key.ljust(BLOCK_BYTES, b"\0")
    pad = lambda byte: F.lit(bytearray(k ^ byte for k in key))
    inner = F.sha2(F.concat(pad(0x36), F.encode(text, "UTF-8")), 256)
    return F.sha2(F.concat(pad(0x5C), F.unhex(inner)), 256)


def _key(c: Column, secret: str) -> Column:
    """Padding stays around the pseudonym of a key, because some jobs trim keys and others don't."""
    plain = trim_whitespace(c)
    start = F.instr(c, plain)
    after = F.substring(c, start + F.length(plain), F.length(c))
    return F.concat(F.substring(c, F.lit(1), start - 1), keyed_hash(plain, secret), after)


def _name(c: Column, secret: str) -> Column:
    """Names that differ only in case are one name after cleaning, so they share a pseudonym."""
    return keyed_hash(title_case(c), secret)


#: How each column of the customers, orders and tickets is replaced; all others stay.
REPLACED: tuple[dict[str, Callable[[Column, str], Column]], ...] = (
    {"customer_id": _key, "customer_name": _name, "account_owner": keyed_hash},
    {"customer_id": _key, "order_id": _key, "sales_rep": keyed_hash},
    {"customer_id": _key, "ticket_id": _key},
)


def pseudonymised(exports: Exports, secret: str, tokens: Iterable[str] = MISSING_TOKENS) -> Exports:
    """The three exports with all rows and columns; missing values stay as they are.

    One secret always gives the same pseudonyms. Without it, they can't be traced back by trying all possible keys.
    """
    def replace(df: DataFrame, columns: dict[str, Callable[[Column, str], Column]]) -> DataFrame:
        return df.withColumns({c: F.when(is_missing(c, tokens), F.col(c)).otherwise(new(F.col(c), secret)) for c, new in columns.items()})

    return Exports(*[replace(df, columns) for df, columns in zip(exports, REPLACED, strict=True)])
