"""Approximate distinct counts for monitoring very large exports.

HyperLogLog++ sketches are merged map-side, so the shuffle carries one small sketch per partition
and group instead of every key. A relative standard deviation of 0.5% keeps the estimates well
inside a 2% error bound; small counts are effectively exact (linear counting).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.text import MISSING_TOKENS, is_missing, null_if_missing

RELATIVE_SD = 0.005


def approx_customer_count(customers: DataFrame, tokens: Iterable[str] = MISSING_TOKENS,
                          rsd: float = RELATIVE_SD) -> DataFrame:
    """One row: estimated number of distinct non-missing customer ids."""
    return customers.agg(
        F.approx_count_distinct(null_if_missing("customer_id", tokens), rsd).cast("bigint").alias("customers"))


def approx_region_customers(clean_customers: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Per non-null region: estimated number of distinct non-null customer ids."""
    return (
        clean_customers.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))
    )


def approx_duplicate_order_ids(orders: DataFrame, tokens: Iterable[str] = MISSING_TOKENS,
                               rsd: float = RELATIVE_SD) -> DataFrame:
    """Exact row count and estimated duplicate rows (rows minus distinct order ids, missing as one)."""
    distinct = (F.approx_count_distinct(null_if_missing("order_id", tokens), rsd)
                + F.max(is_missing("order_id", tokens).cast("int")))
    total = F.count(F.lit(1))
    return orders.agg(total.alias("total_rows"),
                      F.greatest(total - F.coalesce(distinct, F.lit(0)), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))
