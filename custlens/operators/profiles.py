"""Customer profiles: per-customer order and ticket metrics, value tier and risk flag.

Orders and tickets are aggregated per customer key *before* they meet the customer master, so
the joins are one-to-one per key and a customer with many orders and many tickets never fans
out. Both summaries come out of their aggregation hash-partitioned on ``customer_id``, which
the two left joins reuse; a hot customer is reduced by the partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.numbers import exact_mean, exact_sum
from custlens.functions.rules import (
    HIGH_REVENUE, LOW_SATISFACTION, MEDIUM_REVENUE, SLOW_DAYS, risk_flag, value_tier,
)

PROFILE_METRIC_COLUMNS = (
    "order_count", "total_net_revenue", "average_order_value", "last_order_date", "ticket_count",
    "avg_resolution_days", "avg_satisfaction_score", "value_tier", "risk_flag",
)


def order_revenue_parts(orders: DataFrame) -> DataFrame:
    """Per non-null customer key of typed, deduplicated orders: the additive parts of the order metrics.

    ``revenue_sum`` is the sum of non-null net revenue and ``revenue_n`` the number
    of such values; both can be merged across batches by addition.
    """
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("order_count"),
            exact_sum("net_revenue").alias("revenue_sum"),
            F.count("net_revenue").alias("revenue_n"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def order_parts_by_customer_category(orders: DataFrame) -> DataFrame:
    """Additive order parts per (customer key, category), null keys and null categories included.

    One aggregation serves both the per-customer summary and the per-category revenue, so a job
    that needs both shuffles the deduplicated orders once and keeps only this small table.
    """
    return orders.groupBy("customer_id", "product_category").agg(
        F.count("order_id").alias("order_count"),
        exact_sum("net_revenue").alias("revenue_sum"),
        F.count("net_revenue").alias("revenue_n"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_parts_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per non-null customer key: the order parts rolled up over categories."""
    return (
        pairs.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("order_count").alias("order_count"), exact_sum("revenue_sum").alias("revenue_sum"),
             F.sum("revenue_n").alias("revenue_n"), F.max("last_order_date").alias("last_order_date"))
    )


def finish_order_summary(parts: DataFrame) -> DataFrame:
    """Turn additive order parts into the published order summary (mean null when no revenue)."""
    total = F.col("revenue_sum")
    return parts.select(
        "customer_id",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.coalesce(total, F.lit(0.0)).alias("total_net_revenue"),
        F.when(F.col("revenue_n") > 0, total / F.col("revenue_n")).alias("average_order_value"),
        "last_order_date",
    )


def order_summary(orders: DataFrame) -> DataFrame:
    """Per customer key of typed, deduplicated orders: count, revenue total and mean, latest date."""
    return finish_order_summary(order_revenue_parts(orders))


def ticket_summary(tickets: DataFrame) -> DataFrame:
    """Per customer key of clean tickets: ticket count, mean resolution days, mean satisfaction score."""
    return (
        tickets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("ticket_id").alias("ticket_count"),
            F.avg("resolution_days").alias("avg_resolution_days"),
            exact_mean("satisfaction_score").alias("avg_satisfaction_score"),
        )
    )


def attach_metrics(
    customers: DataFrame,
    order_sum: DataFrame,
    ticket_sum: DataFrame,
    high: float = HIGH_REVENUE,
    medium: float = MEDIUM_REVENUE,
    low_satisfaction: float = LOW_SATISFACTION,
    slow_days: float = SLOW_DAYS,
) -> DataFrame:
    """Left-join both summaries to the customer rows and derive tier and risk."""
    base_columns = customers.columns
    joined = customers.join(order_sum, "customer_id", "left").join(ticket_sum, "customer_id", "left")
    total = F.coalesce(F.col("total_net_revenue"), F.lit(0.0))
    return joined.select(
        *[F.col(c) for c in base_columns],
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        total.alias("total_net_revenue"),
        F.coalesce(F.col("average_order_value"), F.lit(0.0)).alias("average_order_value"),
        F.col("last_order_date"),
        F.coalesce(F.col("ticket_count"), F.lit(0)).cast("bigint").alias("ticket_count"),
        F.col("avg_resolution_days"),
        F.col("avg_satisfaction_score"),
        value_tier(total, high, medium).alias("value_tier"),
        risk_flag("avg_satisfaction_score", "avg_resolution_days", "active_flag",
                  low_satisfaction, slow_days).alias("risk_flag"),
    )


def customer_profiles(customers: DataFrame, orders: DataFrame, tickets: DataFrame, **thresholds) -> DataFrame:
    """One profile per clean customer row from clean customers, typed deduplicated orders and clean tickets."""
    return attach_metrics(customers, order_summary(orders), ticket_summary(tickets), **thresholds)
