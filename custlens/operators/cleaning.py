"""Cleaning of the raw exports into typed tables.

* Orders: the customer key is trimmed, numbers and dates are parsed, net revenue is added and
  only the first row (smallest ``source_row``) of every order id is kept.
* Customers: names are title-cased and signup dates parsed; nothing is trimmed or deduplicated.
* Tickets: dates and the satisfaction score are parsed and resolution days added; no deduplication.

Columns that an export has beyond its schema are carried along behind the known ones. Missing-value tokens become null everywhere. Net revenue is worked out in decimals and kept as a double.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from custlens.functions import sql_text
from custlens.functions.dates import parse_date
from custlens.functions.numbers import number_text, parse_double
from custlens.functions.rules import net_revenue, resolution_days
from custlens.functions.text import MISSING_TOKENS, null_if_missing, title_case, trim_whitespace
from custlens.sources.exports import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, TICKETS_SCHEMA, conform

_ORDER_PASS_THROUGH = ("currency", "product_category", "sales_channel", "payment_status", "delivery_status",
                       "sales_rep", "source_system")
_TICKET_PASS_THROUGH = ("ticket_id", "customer_id", "severity", "status", "ticket_type", "product_area",
                        "assigned_team", "reopened_flag", "sla_hours")


def _others(raw: DataFrame, schema: StructType, made: str, tokens: Iterable[str]) -> list[Column]:
    """The columns of an export that its schema doesn't name, but for one that cleaning ``made`` itself."""
    out = []
    for field in raw.schema.fields:
        if field.name not in (*schema.names, made):
            plain = F.col(sql_text.quote_name(field.name))
            value = null_if_missing(field.name, tokens) if isinstance(field.dataType, StringType) else plain
            out.append((title_case(value) if field.name == "customer_name" else value).alias(field.name))
    return out


def order_customer_key(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The order's customer key: null when missing, else stripped of surrounding Unicode white space."""
    return trim_whitespace(null_if_missing(c, tokens))


def with_number_texts(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Raw orders whose amount and discount hold only plain decimals: trimmed text, or null."""
    return raw.withColumns({c: number_text(c, tokens) for c in ("order_amount", "discount_pct")})


def order_numbers(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Per raw order row: amount, discount (0 by default) and quantity as doubles."""
    return raw.select(
        "source_row",
        parse_double("order_amount", tokens).alias("order_amount"),
        F.coalesce(parse_double("discount_pct", tokens), F.lit(0.0)).alias("discount_pct"),
        parse_double("quantity", tokens).alias("quantity"),
    )


def typed_orders(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Every raw order row typed, with its net revenue, not yet deduplicated."""
    return with_number_texts(conform(raw, ORDERS_SCHEMA, others=True), tokens).select(
        "source_row",
        null_if_missing("order_id", tokens).alias("order_id"),
        order_customer_key("customer_id", tokens).alias("customer_id"),
        parse_date("order_date", tokens).alias("order_date"),
        F.col("order_amount").cast("double").alias("order_amount"),
        *[null_if_missing(c, tokens).alias(c) for c in _ORDER_PASS_THROUGH[:2]],
        parse_double("quantity", tokens).alias("quantity"),
        F.coalesce(F.col("discount_pct").cast("double"), F.lit(0.0)).alias("discount_pct"),
        *[null_if_missing(c, tokens).alias(c) for c in _ORDER_PASS_THROUGH[2:]],
        net_revenue("order_amount", "discount_pct").alias("net_revenue"),
        *_others(raw, ORDERS_SCHEMA, "net_revenue", tokens),
    )


def keep_first(df: DataFrame, key: str, order_by: str = "source_row") -> DataFrame:
    """Keep the first row, by ``order_by``, of every ``key``; null keys form one group.

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so a hot
    key sends at most one row per input partition across the network.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_first_rank", rank).where(F.col("_first_rank") == 1).drop("_first_rank")


def dedupe_orders_keep_first(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """The surviving ``source_row`` of every order id (missing ids form one null group)."""
    return (
        raw.groupBy(null_if_missing("order_id", tokens).alias("order_id"))
        .agg(F.min("source_row").alias("source_row"))
    )


def first_raw_orders(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """The raw order rows that survive deduplication: the first row of every order id. A missing id is null.

    The id itself is the key, so it is shuffled once.
    """
    return keep_first(raw.withColumn("order_id", null_if_missing("order_id", tokens)), "order_id")


def clean_orders(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Typed orders, the first row of every order id; nothing else is dropped.

    Deduplication runs on the raw key first, so only surviving rows are parsed, and parsing runs
    after the shuffle, spread over all shuffle partitions.
    """
    return typed_orders(first_raw_orders(raw, tokens), tokens)


def clean_customers(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Typed customer master: title-cased names, parsed signup dates, nothing trimmed or removed."""
    known, cols = conform(raw, CUSTOMERS_SCHEMA, others=True), []
    for name in CUSTOMERS_SCHEMA.names:
        if name == "source_row":
            cols.append(F.col(name))
        elif name == "customer_name":
            cols.append(title_case(null_if_missing(name, tokens)).alias(name))
        elif name == "signup_date":
            cols.append(parse_date(name, tokens).alias(name))
        else:
            cols.append(null_if_missing(name, tokens).alias(name))
    return known.select(*cols, *_others(raw, CUSTOMERS_SCHEMA, "", tokens))


def clean_tickets(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Typed ticket table with ``resolution_days``; keys are kept as exported, rows are not deduplicated."""
    others = _others(raw, TICKETS_SCHEMA, "resolution_days", tokens)
    raw = conform(raw, TICKETS_SCHEMA, others=True)
    created = parse_date("created_date", tokens)
    resolved = parse_date("resolved_date", tokens)
    return raw.select(
        "source_row",
        null_if_missing("ticket_id", tokens).alias("ticket_id"),
        null_if_missing("customer_id", tokens).alias("customer_id"),
        created.alias("created_date"),
        resolved.alias("resolved_date"),
        *[null_if_missing(c, tokens).alias(c) for c in _TICKET_PASS_THROUGH[2:7]],
        parse_double("satisfaction_score", tokens).alias("satisfaction_score"),
        *[null_if_missing(c, tokens).alias(c) for c in _TICKET_PASS_THROUGH[7:]],
        resolution_days(created, resolved).alias("resolution_days"),
        *others,
    )


def parse_source_dates(customers: DataFrame, orders: DataFrame, tickets: DataFrame,
                       tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """One row per raw row and date field: (dataset, field, source_row, parsed)."""
    def one(df: DataFrame, dataset: str, field: str) -> DataFrame:
        return df.select(F.lit(dataset).alias("dataset"), F.lit(field).alias("field"), "source_row",
                         parse_date(field, tokens).alias("parsed"))
    return (
        one(customers, "crm_customers", "signup_date")
        .unionByName(one(orders, "billing_orders", "order_date"))
        .unionByName(one(tickets, "support_tickets", "created_date"))
        .unionByName(one(tickets, "support_tickets", "resolved_date"))
    )
