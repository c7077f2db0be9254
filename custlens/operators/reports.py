"""Summaries over customer profiles and clean orders: KPIs, regional and category revenue, tiers and risk.

Money totals are summed as decimals, so a total does not depend on how rows are partitioned. Rows with a null group key form no group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.numbers import exact_mean, exact_sum
from custlens.functions.rules import is_inactive, low_satisfaction, slow_resolution

KPI_METRICS = ("customers", "total_net_revenue", "average_order_value", "average_satisfaction_score")


def exact_total(c: str | Column) -> Column:
    """Sum of a column of doubles, the same in any order of rows; 0 when there are none."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def _kpi_columns() -> list[Column]:
    return [
        F.count_distinct("customer_id").cast("double").alias("customers"),
        exact_total("total_net_revenue").alias("total_net_revenue"),
        exact_mean("average_order_value").alias("average_order_value"),
        exact_mean("avg_satisfaction_score").alias("average_satisfaction_score"),
    ]


def kpi_values(profiles: DataFrame, group_by: tuple[str, ...] = ()) -> DataFrame:
    """The four KPIs as columns, overall or per group."""
    return profiles.groupBy(*group_by).agg(*_kpi_columns()) if group_by else profiles.agg(*_kpi_columns())


def kpis_long(kpis: DataFrame, round_means: bool = False) -> DataFrame:
    """Unpivot one KPI row into (metric, value) rows; optionally round the float KPIs half-even to 2 places."""
    cols = [
        F.col(m) if (m == "customers" or not round_means) else F.bround(F.col(m), 2).alias(m)
        for m in KPI_METRICS
    ]
    return kpis.select(*cols).unpivot([], list(KPI_METRICS), "metric", "value")


def kpi_summary(profiles: DataFrame) -> DataFrame:
    """(metric, value): distinct customers, total revenue, mean order value and mean satisfaction."""
    return kpis_long(kpi_values(profiles))


def region_revenue(profiles: DataFrame) -> DataFrame:
    """Revenue and number of profile rows per non-null region (exact text)."""
    return (
        profiles.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(exact_total("total_net_revenue").alias("total_net_revenue"), F.count(F.lit(1)).alias("customers"))
    )


def category_revenue(orders: DataFrame) -> DataFrame:
    """Net revenue and order count per non-null product category over typed, deduplicated orders."""
    return (
        orders.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            exact_total("net_revenue").alias("total_net_revenue"),
            F.count("order_id").alias("orders"),
        )
    )


def category_revenue_from_pairs(pairs: DataFrame) -> DataFrame:
    """Category revenue rolled up from per (customer key, category) order parts."""
    return (
        pairs.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(exact_total("revenue_sum").alias("total_net_revenue"),
             F.sum("order_count").cast("bigint").alias("orders"))
    )


def dashboard_outputs(profiles: DataFrame, category: DataFrame) -> DataFrame:
    """KPIs, regional and category revenue stacked as (output, name, value, count).

    KPIs and regions come from one pass over the profiles: a grouping over all rows, and one per region.
    """
    sets = profiles.groupingSets([[], [F.col("region")]], "region")
    groups = sets.agg(F.grouping("region").alias("_overall"), F.count(F.lit(1)).alias("_rows"), *_kpi_columns())
    overall = F.col("_overall") == 1
    none = F.lit(None).cast("bigint").alias("count")
    kpis = F.array(*[F.struct(F.lit("kpi_summary").alias("output"), F.lit(m).alias("name"), F.col(m).alias("value"), none) for m in KPI_METRICS])
    region = F.array(F.struct(F.lit("region_revenue").alias("output"), F.col("region").alias("name"),
                              F.col("total_net_revenue").alias("value"), F.col("_rows").alias("count")))
    found = groups.where(overall | F.col("region").isNotNull()).select(F.explode(F.when(overall, kpis).otherwise(region)).alias("r")).select("r.*")
    return found.unionByName(category.select(F.lit("category_revenue").alias("output"), F.col("product_category").alias("name"),
                                             F.col("total_net_revenue").alias("value"), F.col("orders").alias("count")))


def value_tier_counts(profiles: DataFrame) -> DataFrame:
    """Profile rows and revenue per value tier."""
    return profiles.groupBy("value_tier").agg(
        F.count(F.lit(1)).alias("customers"), exact_total("total_net_revenue").alias("total_net_revenue")
    )


def region_tier_counts(profiles: DataFrame) -> DataFrame:
    """Profile rows, revenue and at-risk rows per (region, value tier), null regions left out."""
    return (
        profiles.where(F.col("region").isNotNull())
        .groupBy("region", "value_tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            exact_total("total_net_revenue").alias("total_net_revenue"),
            F.count_if(F.col("risk_flag")).alias("at_risk"),
        )
    )


def risk_reason_breakdown(profiles: DataFrame) -> DataFrame:
    """How many profile rows meet each risk reason, and how many are flagged at all."""
    counts = profiles.agg(
        F.count_if(low_satisfaction("avg_satisfaction_score")).alias("low_satisfaction"),
        F.count_if(slow_resolution("avg_resolution_days")).alias("slow_resolution"),
        F.count_if(is_inactive("active_flag")).alias("inactive"),
        F.count_if(F.col("risk_flag")).alias("any"),
    )
    return counts.unpivot([], ["low_satisfaction", "slow_resolution", "inactive", "any"], "reason", "customers")


def region_kpis(profiles: DataFrame) -> DataFrame:
    """The four KPIs, unrounded, for each non-null region."""
    k = kpi_values(profiles.where(F.col("region").isNotNull()), ("region",))
    return k.select("region", F.col("customers").cast("bigint").alias("customers"), "total_net_revenue",
                    "average_order_value", "average_satisfaction_score")


def known_customer_ids(customers: DataFrame) -> DataFrame:
    """Distinct non-null customer ids of the customer master."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def unattributed_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicated orders that reach no profile, by cause, with their revenue.

    Orders are first reduced to one row per customer key, so the anti-join only sees distinct keys.
    """
    per_key = (
        orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum("net_revenue").alias("revenue"))
    )
    known = known_customer_ids(customers).withColumn("_known", F.lit(True))
    flagged = per_key.join(known, "customer_id", "left").select(
        F.when(F.col("customer_id").isNull(), "missing_customer_id")
        .when(F.col("_known").isNull(), "unknown_customer").alias("cause"),
        "orders", "revenue",
    ).where(F.col("cause").isNotNull())
    causes = flagged.sparkSession.createDataFrame(
        [("missing_customer_id",), ("unknown_customer",)], "cause string"
    )
    totals = flagged.groupBy("cause").agg(F.sum("orders").alias("orders"), exact_sum("revenue").alias("revenue"))
    return causes.join(totals, "cause", "left").select(
        "cause",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_net_revenue"),
    )


def _measures(one_row: DataFrame) -> DataFrame:
    return one_row.unpivot([], one_row.columns, "measure", "value")


def revenue_reconciliation(profiles: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue totals of the published outputs side by side, with the pieces that explain their gaps.

    kpi_total = region_total + no_region_total, and
    category_total + no_category_total = kpi_total - repeat_customer_total + unattributed_total.
    Each measure is a global aggregate; they are stacked, never joined.
    """
    p = profiles.agg(
        exact_total("total_net_revenue").alias("kpi_total"),
        exact_total(F.when(F.col("region").isNotNull(), F.col("total_net_revenue"))).alias("region_total"),
        exact_total(F.when(F.col("region").isNull(), F.col("total_net_revenue"))).alias("no_region_total"),
    )
    o = orders.agg(
        exact_total(F.when(F.col("product_category").isNotNull(), F.col("net_revenue"))).alias("category_total"),
        exact_total(F.when(F.col("product_category").isNull(), F.col("net_revenue"))).alias("no_category_total"),
    )
    u = unattributed_orders(orders, customers).agg(exact_total("total_net_revenue").alias("unattributed_total"))
    repeats = (
        profiles.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg((exact_sum("total_net_revenue") - F.min_by("total_net_revenue", "source_row")).alias("extra"))
        .agg(exact_total("extra").alias("repeat_customer_total"))
    )
    return (
        _measures(p).unionByName(_measures(o)).unionByName(_measures(u)).unionByName(_measures(repeats))
    )


def customer_monthly_activity(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per customer key and calendar month: deduplicated orders and their revenue, and tickets opened.

    Orders count in the month of their order date and tickets in the month they were created;
    rows without a usable date or key are left out. Both sides are aggregated before the full
    outer join, so the join sees one row per key and month.
    """
    o = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
         .groupBy("customer_id", F.date_trunc("month", "order_date").alias("month"))
         .agg(F.count("order_id").alias("orders"), exact_sum("net_revenue").alias("revenue")))
    t = (tickets.where(F.col("customer_id").isNotNull() & F.col("created_date").isNotNull())
         .groupBy("customer_id", F.date_trunc("month", "created_date").alias("month"))
         .agg(F.count("ticket_id").alias("tickets")))
    return o.join(t, ["customer_id", "month"], "full").select(
        "customer_id", F.col("month").cast("date").alias("month"),
        F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_net_revenue"),
        F.coalesce(F.col("tickets"), F.lit(0)).alias("tickets"))


def signup_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many customers of each signup month ordered in that month and in each later one.

    A customer's signup month is that of the earliest signup date on their records. Orders are first reduced to one row per
    customer and month, so a customer with many orders weighs no more than others.
    """
    signup = (customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.trunc(F.min("signup_date"), "month").alias("signup_month")).where(F.col("signup_month").isNotNull()))
    sizes = signup.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    months = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("_month")).distinct())
    since = (12 * (F.year("_month") - F.year("signup_month")) + F.month("_month") - F.month("signup_month")).cast("bigint")
    active = (signup.join(months, "customer_id").where(F.col("_month") >= F.col("signup_month"))
              .groupBy("signup_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "signup_month").select("signup_month", "months_since", "cohort_customers", "active_customers")
