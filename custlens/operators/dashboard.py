"""The dashboard's data work: narrowing profiles by the user's choices and recomputing every panel.

A selection is a list of exact texts or a one-column DataFrame of them; an empty selection means
no filter at all (never "keep nothing"). Drill-down to orders goes through a semi-join against the
selected customer keys, so the key list is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.numbers import exact_sum
from custlens.functions.rules import net_revenue
from custlens.functions.text import MISSING_TOKENS, null_if_missing
from custlens.operators.cleaning import with_number_texts
from custlens.operators.reports import exact_total, kpi_values, kpis_long

Selection = Iterable[str] | DataFrame | None


def _select(df: DataFrame, column: str, values: Selection) -> DataFrame:
    if values is None:
        return df
    if isinstance(values, DataFrame):
        chosen = values.select(values.columns[0]).where(F.col(values.columns[0]).isNotNull())
        if chosen.isEmpty():
            return df
        chosen = chosen.distinct().withColumnRenamed(chosen.columns[0], column)
        return df.join(chosen, column, "left_semi")
    values = list(values)
    if not values:
        return df
    return df.where(F.col(column).isin(values))


def filter_customers(
    profiles: DataFrame,
    regions: Selection = (),
    tiers: Selection = (),
    risk_only: bool = False,
    segments: Selection = (),
    industries: Selection = (),
) -> DataFrame:
    """Profiles in the chosen regions, tiers, segments and industries; only flagged ones if ``risk_only``.

    Matching is on exact text and a null value never matches a non-empty selection.
    """
    out = _select(profiles, "region", regions)
    out = _select(out, "value_tier", tiers)
    if risk_only:
        out = out.where(F.col("risk_flag"))
    out = _select(out, "segment", segments)
    return _select(out, "industry", industries)


def filter_options(profiles: DataFrame) -> DataFrame:
    """(column, value): every distinct non-null region and value tier a user can pick."""
    def options(column: str) -> DataFrame:
        return (
            profiles.where(F.col(column).isNotNull())
            .select(F.lit(column).alias("column"), F.col(column).alias("value"))
            .distinct()
        )
    return options("region").unionByName(options("value_tier"))


def option_values(options: DataFrame, column: str) -> DataFrame:
    """The values offered for one column, as a one-column selection."""
    return options.where(F.col("column") == column).select("value")


def filtered_kpis(filtered: DataFrame) -> DataFrame:
    """The four KPIs over filtered profiles; the three float KPIs rounded half-even to 2 places."""
    return kpis_long(kpi_values(filtered), round_means=True)


def filtered_region_revenue(filtered: DataFrame) -> DataFrame:
    """Revenue per non-null region of the filtered profiles."""
    return (
        filtered.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(exact_total("total_net_revenue").alias("total_net_revenue"))
    )


def selected_customer_ids(filtered: DataFrame) -> DataFrame:
    return filtered.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def orders_of_customers(raw_orders: DataFrame, filtered: DataFrame) -> DataFrame:
    """Raw orders whose customer key text equals, untrimmed, a key of the filtered profiles."""
    columns = raw_orders.columns
    return raw_orders.join(selected_customer_ids(filtered), "customer_id", "left_semi").select(*columns)


def raw_order_revenue(raw_orders: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Per raw order row: its customer key and category as exported, and its exact net revenue."""
    return with_number_texts(raw_orders, tokens).select(
        "customer_id",
        null_if_missing("product_category", tokens).alias("product_category"),
        net_revenue("order_amount", "discount_pct").alias("net_revenue"),
    )


def category_revenue_of_customers(raw_orders: DataFrame, customer_groups: DataFrame,
                                  group_columns: tuple[str, ...] = (),
                                  tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Revenue per product category over the raw orders of the given customers.

    ``customer_groups`` holds ``customer_id`` plus optional grouping columns (such as region); an
    order counts once per distinct group its key belongs to. Raw orders are first reduced to one
    row per (customer key, category), so a hot customer costs one row per partition in the shuffle
    and the join only sees per-key subtotals.
    """
    per_key = (
        raw_order_revenue(raw_orders, tokens)
        .where(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("customer_id", "product_category")
        .agg(exact_sum("net_revenue").alias("revenue"))
    )
    groups = customer_groups.select("customer_id", *group_columns).where(F.col("customer_id").isNotNull())
    for g in group_columns:
        groups = groups.where(F.col(g).isNotNull())
    groups = groups.distinct()
    how = "inner" if group_columns else "left_semi"
    joined = per_key.join(groups, "customer_id", how)
    return joined.groupBy(*group_columns, "product_category").agg(
        exact_total("revenue").alias("total_net_revenue")
    )


def filtered_category_revenue(raw_orders: DataFrame, filtered: DataFrame,
                              tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Revenue per category over the raw (not deduplicated, not trimmed) orders of the filtered profiles."""
    return category_revenue_of_customers(raw_orders, filtered, (), tokens)


def category_revenue_by_region(raw_orders: DataFrame, profiles: DataFrame,
                               tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Per (region, category): revenue of the raw orders of that region's customers."""
    return category_revenue_of_customers(raw_orders, profiles, ("region",), tokens).select(
        "region", "product_category", "total_net_revenue")


def risk_customer_count(filtered: DataFrame) -> DataFrame:
    """One row: the number of filtered profile rows flagged at risk."""
    return filtered.agg(F.count_if(F.col("risk_flag")).alias("risk_customers"))


def dashboard_panels(filtered: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Every panel of one dashboard view stacked as (panel, name, value)."""
    kpi = filtered_kpis(filtered).select(F.lit("kpi").alias("panel"), F.col("metric").alias("name"), "value")
    region = filtered_region_revenue(filtered).select(
        F.lit("region").alias("panel"), F.col("region").alias("name"), F.col("total_net_revenue").alias("value"))
    category = filtered_category_revenue(raw_orders, filtered).select(
        F.lit("category").alias("panel"), F.col("product_category").alias("name"),
        F.col("total_net_revenue").alias("value"))
    risk = risk_customer_count(filtered).select(
        F.lit("risk").alias("panel"), F.lit("risk_customers").alias("name"),
        F.col("risk_customers").cast("double").alias("value"))
    return kpi.unionByName(region).unionByName(category).unionByName(risk)
