"""Data-quality audits of the raw exports, counted before any cleaning.

Each table's checks are computed in a single aggregation (one scan), then unpivoted into
(dataset, check, count) rows. Duplicate counts treat every missing key as one value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.dates import parse_date
from custlens.functions.numbers import number_text, parse_double
from custlens.functions.text import MISSING_TOKENS, is_missing, null_if_missing
from custlens.operators.cleaning import dedupe_orders_keep_first, order_customer_key
from custlens.operators.reports import known_customer_ids, unattributed_orders


def _duplicates(key: Column) -> Column:
    # Rows minus distinct key values; the struct makes all null keys one value.
    return F.count(F.lit(1)) - F.count_distinct(F.struct(key.alias("k")))


def _long(dataset: str, counts: DataFrame) -> DataFrame:
    checks = counts.columns
    return counts.select([F.col(c).cast("bigint").alias(c) for c in checks]).unpivot(
        [], checks, "check", "count").select(F.lit(dataset).alias("dataset"), "check", "count")


def data_quality_report(customers: DataFrame, orders: DataFrame, tickets: DataFrame,
                        tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Ten pre-cleaning checks over raw orders, customers and tickets as (dataset, check, count)."""
    amount = parse_double("order_amount", tokens)
    o = orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _duplicates(null_if_missing("order_id", tokens)).alias("duplicate_order_id"),
        F.count_if(is_missing("customer_id", tokens)).alias("missing_customer_id"),
        F.count_if(amount.isNull() | (amount < 0)).alias("invalid_order_amounts"),
    )
    c = customers.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _duplicates(null_if_missing("customer_id", tokens)).alias("duplicate_customer_id"),
        F.count_if(is_missing("customer_id", tokens)).alias("missing_customer_id"),
    )
    t = tickets.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_missing("resolved_date", tokens)).alias("missing_resolved_date"),
        F.count_if(parse_double("satisfaction_score", tokens).isNull())
        .alias("invalid_satisfaction_score"),
    )
    return _long("orders", o).unionByName(_long("customers", c)).unionByName(_long("tickets", t))


def _unparseable(field: str, tokens: Iterable[str]) -> Column:
    return ~is_missing(field, tokens) & parse_date(field, tokens).isNull()


def extended_quality_counts(customers: DataFrame, orders: DataFrame, tickets: DataFrame,
                            clean_orders_typed: DataFrame, clean_customers: DataFrame,
                            tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Invalid dates, quantities and discounts, excluded duplicates and unattributed orders."""
    quantity = parse_double("quantity", tokens)
    discount = parse_double("discount_pct", tokens)
    o = orders.agg(
        F.count_if(_unparseable("order_date", tokens)).alias("invalid_order_date"),
        F.count_if(quantity.isNull() | (quantity <= 0) | (quantity != F.floor(quantity))).alias("invalid_quantity"),
        F.count_if(~is_missing("discount_pct", tokens) & (discount.isNull() | (discount < 0) | (discount > 100)))
        .alias("invalid_discount"),
        _duplicates(null_if_missing("order_id", tokens)).alias("excluded_duplicate_rows"),
    )
    u = unattributed_orders(clean_orders_typed, clean_customers).agg(
        F.sum("orders").alias("unattributed_orders"))
    c = customers.agg(F.count_if(_unparseable("signup_date", tokens)).alias("invalid_signup_date"))
    created = parse_date("created_date", tokens)
    resolved = parse_date("resolved_date", tokens)
    t = tickets.agg(
        F.count_if(_unparseable("created_date", tokens)).alias("invalid_created_date"),
        F.count_if(_unparseable("resolved_date", tokens)).alias("invalid_resolved_date"),
        F.count_if(created.isNotNull() & resolved.isNotNull() & (resolved < created))
        .alias("resolved_before_created"),
    )
    return (
        _long("orders", o).unionByName(_long("orders", u))
        .unionByName(_long("customers", c)).unionByName(_long("tickets", t))
    )


def _reasons(*flags: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))


def order_problems(orders: DataFrame, customers: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Every raw order row with at least one problem: its reasons in a fixed order, and the system it came from.

    The first row of each order id comes from an aggregate and is found again by its row number, so the many rows
    without an id never meet in one task. Known customers are a distinct key set joined on the trimmed order key.
    """
    keyed = orders.select(
        "*",
        null_if_missing("order_id", tokens).alias("_order_key"),
        order_customer_key("customer_id", tokens).alias("_customer_key"),
    )
    firsts = dedupe_orders_keep_first(orders, tokens).select("source_row", F.lit(True).alias("_first"))
    known = known_customer_ids(customers.select(null_if_missing("customer_id", tokens).alias("customer_id")))
    known = known.select(F.col("customer_id").alias("_known_key"))
    joined = (
        keyed.join(firsts, "source_row", "left")
        .join(known, F.col("_customer_key") == F.col("_known_key"), "left")
    )
    amount = parse_double("order_amount", tokens)
    reasons = _reasons(
        ("missing_order_id", F.col("_order_key").isNull()),
        ("duplicate_order_id", F.col("_first").isNull()),
        ("missing_customer_id", F.col("_customer_key").isNull()),
        ("unknown_customer", F.col("_customer_key").isNotNull() & F.col("_known_key").isNull()),
        ("invalid_order_amount", amount.isNull() | (amount < 0)),
        ("invalid_order_date", parse_date("order_date", tokens).isNull()),
    )
    found = joined.select("source_row", null_if_missing("source_system", tokens).alias("source_system"), reasons.alias("reasons"))
    return found.where(F.size("reasons") > 0)


def quarantine_orders(orders: DataFrame, customers: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Every raw order row with at least one problem, and its reasons in a fixed order."""
    return order_problems(orders, customers, tokens).select("source_row", "reasons")


def quarantine_by_source_system(orders: DataFrame, customers: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Quarantined order rows per reason and exporting system; a row counts under each of its reasons."""
    return (order_problems(orders, customers, tokens).select(F.explode("reasons").alias("reason"), "source_system")
            .groupBy("reason", "source_system").agg(F.count(F.lit(1)).alias("order_rows")))


def quarantine_tickets(tickets: DataFrame, customers: DataFrame,
                       tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Every raw ticket row with at least one problem, and its reasons in a fixed order."""
    keyed = tickets.select(
        "*",
        null_if_missing("ticket_id", tokens).alias("_ticket_key"),
        null_if_missing("customer_id", tokens).alias("_customer_key"),
    )
    firsts = (
        keyed.where(F.col("_ticket_key").isNotNull())
        .groupBy(F.col("_ticket_key").alias("_first_key"))
        .agg(F.min("source_row").alias("_first_row"))
    )
    known = known_customer_ids(customers.select(null_if_missing("customer_id", tokens).alias("customer_id")))
    known = known.select(F.col("customer_id").alias("_known_key"))
    joined = (
        keyed.join(firsts, F.col("_ticket_key") == F.col("_first_key"), "left")
        .join(known, F.col("_customer_key") == F.col("_known_key"), "left")
    )
    created = parse_date("created_date", tokens)
    resolved = parse_date("resolved_date", tokens)
    score_present = ~is_missing("satisfaction_score", tokens)
    reasons = _reasons(
        ("missing_ticket_id", F.col("_ticket_key").isNull()),
        ("repeated_ticket_id", F.col("_first_row").isNotNull() & (F.col("source_row") != F.col("_first_row"))),
        ("missing_customer_id", F.col("_customer_key").isNull()),
        ("unknown_customer", F.col("_customer_key").isNotNull() & F.col("_known_key").isNull()),
        ("invalid_created_date", created.isNull()),
        ("invalid_resolved_date", ~is_missing("resolved_date", tokens) & resolved.isNull()),
        ("resolved_before_created", created.isNotNull() & resolved.isNotNull() & (resolved < created)),
        ("invalid_satisfaction_score",
         score_present & parse_double("satisfaction_score", tokens).isNull()),
    )
    return joined.select("source_row", reasons.alias("reasons")).where(F.size("reasons") > 0)


def _versions(df: DataFrame, key: str, tokens: Iterable[str]) -> Column:
    """Distinct contents of a key's rows. Only a 128-bit digest of each row is shuffled, not its columns."""
    others = [null_if_missing(c, tokens).alias(c) for c in df.columns if c not in ("source_row", key)]
    return F.count_distinct(F.unhex(F.md5(F.to_json(F.struct(*others)))))


def duplicate_order_ids(orders: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Order ids on two or more rows: row count, distinct versions and first source row."""
    return (
        orders.where(~is_missing("order_id", tokens))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("rows"), _versions(orders, "order_id", tokens).alias("versions"),
             F.min("source_row").alias("first_source_row"))
        .where(F.col("rows") >= 2)
    )


def duplicate_customer_ids(customers: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Customer ids on two or more records: row count, distinct versions and distinct regions."""
    return (
        customers.where(~is_missing("customer_id", tokens))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"), _versions(customers, "customer_id", tokens).alias("versions"),
             F.count_distinct(null_if_missing("region", tokens)).alias("regions"))
        .where(F.col("rows") >= 2)
    )


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(dataset, row_count, columns) for each named table; columns in source order."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count",
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns"))
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out



def quarantine_reason_counts(order_quarantine: DataFrame, ticket_quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per dataset and reason (a row counts under each of its reasons)."""
    def per_reason(q: DataFrame, dataset: str) -> DataFrame:
        return (q.select(F.explode("reasons").alias("reason")).groupBy("reason")
                .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(dataset).alias("dataset"), "reason", "rows"))
    return per_reason(order_quarantine, "orders").unionByName(per_reason(ticket_quarantine, "tickets"))


def ticket_sla_breaches(tickets: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Resolved tickets with a target time, and those that took longer, per assigned team and severity.

    Whole hours and the rest are compared apart, so that a target with many digits is not rounded.
    """
    seconds = F.timestamp_diff("SECOND", parse_date("created_date", tokens), parse_date("resolved_date", tokens))
    target = number_text("sla_hours", tokens)
    hours = target.try_cast("decimal(38,28)")
    rest = (hours - F.floor(hours)).cast("decimal(29,28)")
    longer = F.when(hours.isNull(), seconds > 3600 * target.cast("double")).otherwise(seconds - 3600 * F.floor(hours) > 3600 * rest)
    return (tickets.where(seconds.isNotNull() & target.isNotNull())
            .groupBy(*[null_if_missing(c, tokens).alias(c) for c in ("assigned_team", "severity")])
            .agg(F.count(F.lit(1)).alias("measured_tickets"), F.count_if(longer).alias("breached_tickets")))
