"""Ready-to-run jobs over a folder holding the three Parquet exports.

Every job takes ``(spark, folder)``, reads ``crm_customers``, ``billing_orders`` and
``support_tickets`` from that folder with declared all-text schemas, and returns a DataFrame.
Jobs that publish files write them under a fresh folder of the session's shared root
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import approximate, cleaning, dashboard, history, lapse, links, master, quality, reports
from custlens.operators.profiles import customer_profiles as build_profiles
from custlens.operators.profiles import order_summary as build_order_summary
from custlens.operators.profiles import ticket_summary as build_ticket_summary
from custlens.operators.profiles import (
    attach_metrics, customer_parts_from_pairs, finish_order_summary, order_parts_by_customer_category,
)
from custlens.operators.dashboard import Selection
from custlens.operators.pseudonyms import pseudonymised
from custlens.operators.schemas import PROFILE_SCHEMA, QUALITY_REPORT_SCHEMA, RESULT_SCHEMAS
from custlens.plans.batch import read_parquet_exports, run_batch
from custlens.plans.dashboard import dashboard_view as run_dashboard_view
from custlens.plans.dashboard import export_customers, read_export
from custlens.plans.normalise import normalise_exports
from custlens.sources.exports import CUSTOMERS_TABLE, ORDERS_TABLE, TICKETS_TABLE, Exports
from custlens.sources.published import publish, read_published
from custlens.sources.storage import scratch_folder


def exports(spark: SparkSession, folder: str) -> Exports:
    """The three raw exports of ``folder``, read with declared all-text schemas."""
    return read_parquet_exports(spark, folder)


def profiles_of(e: Exports) -> DataFrame:
    """Customer profiles built from raw exports."""
    return build_profiles(cleaning.clean_customers(e.customers), cleaning.clean_orders(e.orders),
                          cleaning.clean_tickets(e.tickets))


# ---- scalar cleaning steps -------------------------------------------------------------------

def coerce_order_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Amount, discount (0 when absent) and quantity of every raw order as numbers."""
    return cleaning.order_numbers(exports(spark, folder).orders)


def parse_source_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The four raw date fields of the three exports parsed into timestamps."""
    e = exports(spark, folder)
    return cleaning.parse_source_dates(e.customers, e.orders, e.tickets)


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names title-cased as the customer cleaning does."""
    return cleaning.clean_customers(exports(spark, folder).customers).select("source_row", "customer_name")


def trim_order_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """The trimmed customer key of every raw order."""
    return exports(spark, folder).orders.select(
        "source_row", cleaning.order_customer_key("customer_id").alias("customer_id"))


def order_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue of every raw order."""
    return cleaning.typed_orders(exports(spark, folder).orders).select("source_row", "net_revenue")


def ticket_resolution_days(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days each raw ticket took from creation to resolution."""
    return cleaning.clean_tickets(exports(spark, folder).tickets).select("source_row", "resolution_days")


def dedupe_orders_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving raw row of every order id."""
    return cleaning.dedupe_orders_keep_first(exports(spark, folder).orders)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated order table (first row per order id, keys trimmed, net revenue added)."""
    return cleaning.clean_orders(exports(spark, folder).orders)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer master: title-cased names, parsed signup dates, nothing removed."""
    return cleaning.clean_customers(exports(spark, folder).customers)


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticket table with resolution days; every row kept."""
    return cleaning.clean_tickets(exports(spark, folder).tickets)


# ---- profiles and summaries -------------------------------------------------------------------

def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per customer record with order and ticket metrics, value tier and risk flag."""
    return profiles_of(exports(spark, folder))


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer key: order count, revenue total and mean, latest order date."""
    return build_order_summary(cleaning.clean_orders(exports(spark, folder).orders))


def ticket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer key: ticket count, mean resolution days, mean satisfaction score."""
    return build_ticket_summary(cleaning.clean_tickets(exports(spark, folder).tickets))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The four headline KPIs over all customer profiles."""
    return reports.kpi_summary(customer_profiles(spark, folder))


def region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profile rows per sales region."""
    return reports.region_revenue(customer_profiles(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue and order count per product category over deduplicated orders."""
    return reports.category_revenue(cleaning.clean_orders(exports(spark, folder).orders))


def dashboard_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """kpi_summary, region_revenue and category_revenue stacked in one long table."""
    e = exports(spark, folder)
    # Written once, so that orders are deduplicated once for all three tables.
    pairs = _write_and_read_back(spark, order_parts_by_customer_category(cleaning.clean_orders(e.orders)), "dashboard", "order_parts")
    order_sum = finish_order_summary(customer_parts_from_pairs(pairs))
    profiles = attach_metrics(cleaning.clean_customers(e.customers), order_sum,
                              build_ticket_summary(cleaning.clean_tickets(e.tickets)))
    return reports.dashboard_outputs(profiles, reports.category_revenue_from_pairs(pairs))


def value_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows and revenue per value tier."""
    return reports.value_tier_counts(customer_profiles(spark, folder))


def region_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows, revenue and at-risk rows per region and value tier."""
    return reports.region_tier_counts(customer_profiles(spark, folder))


def risk_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """How many profiles meet each risk reason, and how many are flagged."""
    return reports.risk_reason_breakdown(customer_profiles(spark, folder))


def region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The four KPIs per region, unrounded."""
    return reports.region_kpis(customer_profiles(spark, folder))


def category_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product category from the raw orders of each region's customers."""
    e = exports(spark, folder)
    return dashboard.category_revenue_by_region(e.orders, cleaning.clean_customers(e.customers))


def unattributed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated orders that reach no profile, by cause, with their revenue."""
    e = exports(spark, folder)
    return reports.unattributed_orders(cleaning.clean_orders(e.orders), cleaning.clean_customers(e.customers))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue totals of the published outputs and the pieces that explain their gaps."""
    e = exports(spark, folder)
    orders = cleaning.clean_orders(e.orders)
    customers = cleaning.clean_customers(e.customers)
    profiles = build_profiles(customers, orders, cleaning.clean_tickets(e.tickets))
    return reports.revenue_reconciliation(profiles, orders, customers)


# ---- data quality -----------------------------------------------------------------------------

def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ten pre-cleaning data-quality counts over the raw exports."""
    e = exports(spark, folder)
    return quality.data_quality_report(e.customers, e.orders, e.tickets)


def extended_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid dates, quantities and discounts, excluded duplicates and unattributed orders."""
    e = exports(spark, folder)
    return quality.extended_quality_counts(e.customers, e.orders, e.tickets, cleaning.clean_orders(e.orders),
                                           cleaning.clean_customers(e.customers))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on two or more raw rows, with their versions."""
    return quality.duplicate_order_ids(exports(spark, folder).orders)


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on two or more customer records, with their versions and regions."""
    return quality.duplicate_customer_ids(exports(spark, folder).customers)


def _write_and_read_back(spark: SparkSession, df: DataFrame, purpose: str, name: str) -> DataFrame:
    """Publish ``df`` as Parquet under a fresh scratch folder and read it back."""
    root = scratch_folder(spark, purpose)
    folder = publish(df, root, name, fmt="parquet")
    return spark.read.parquet(folder)


def quarantine_invalid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order quarantine table and return it as written."""
    e = exports(spark, folder)
    return _write_and_read_back(spark, quality.quarantine_orders(e.orders, e.customers), "quarantine",
                                "quarantine_orders")


def quarantine_invalid_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ticket quarantine table and return it as written."""
    e = exports(spark, folder)
    return _write_and_read_back(spark, quality.quarantine_tickets(e.tickets, e.customers), "quarantine",
                                "quarantine_tickets")


# ---- approximate counts -----------------------------------------------------------------------

def approx_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct customer ids (HyperLogLog++)."""
    return approximate.approx_customer_count(exports(spark, folder).customers)


def approx_region_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customer ids per region (HyperLogLog++)."""
    return approximate.approx_region_customers(cleaning.clean_customers(exports(spark, folder).customers))


def approx_duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count and estimated duplicate order rows."""
    return approximate.approx_duplicate_order_ids(exports(spark, folder).orders)


# ---- dashboard ----------------------------------------------------------------------------------

def filter_customers(spark: SparkSession, folder: str, regions: Selection = (), tiers: Selection = (),
                     risk_only: bool = False) -> DataFrame:
    """Profiles narrowed by regions, value tiers and an at-risk switch; empty lists filter nothing."""
    return dashboard.filter_customers(customer_profiles(spark, folder), regions, tiers, risk_only)


def segment_industry_filter(spark: SparkSession, folder: str, regions: Selection = (), tiers: Selection = (),
                            risk_only: bool = False, segments: Selection = (),
                            industries: Selection = ()) -> DataFrame:
    """Profiles narrowed by region, tier, risk, segment and industry."""
    return dashboard.filter_customers(customer_profiles(spark, folder), regions, tiers, risk_only, segments,
                                      industries)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """The region and value tier choices present in the profiles."""
    return dashboard.filter_options(customer_profiles(spark, folder))


def filtered_kpis(spark: SparkSession, folder: str, regions: Selection = (), tiers: Selection = (),
                  risk_only: bool = False) -> DataFrame:
    """The four KPIs over the filtered profiles, rounded half-even to two places."""
    return dashboard.filtered_kpis(filter_customers(spark, folder, regions, tiers, risk_only))


def filtered_region_revenue(spark: SparkSession, folder: str, regions: Selection = (), tiers: Selection = (),
                            risk_only: bool = False) -> DataFrame:
    """Revenue per region over the filtered profiles."""
    return dashboard.filtered_region_revenue(filter_customers(spark, folder, regions, tiers, risk_only))


def orders_of_filtered_customers(spark: SparkSession, folder: str, regions: Selection = (),
                                 tiers: Selection = (), risk_only: bool = False) -> DataFrame:
    """Raw orders whose untrimmed customer key belongs to a filtered profile."""
    e = exports(spark, folder)
    filtered = dashboard.filter_customers(profiles_of(e), regions, tiers, risk_only)
    return dashboard.orders_of_customers(e.orders, filtered)


def filtered_category_revenue(spark: SparkSession, folder: str, regions: Selection = (), tiers: Selection = (),
                              risk_only: bool = False) -> DataFrame:
    """Revenue per category over the raw orders of the filtered profiles."""
    e = exports(spark, folder)
    filtered = dashboard.filter_customers(profiles_of(e), regions, tiers, risk_only)
    return dashboard.filtered_category_revenue(e.orders, filtered)


def risk_customer_count(spark: SparkSession, folder: str, regions: Selection = (), tiers: Selection = (),
                        risk_only: bool = False) -> DataFrame:
    """Number of filtered profile rows flagged at risk."""
    return dashboard.risk_customer_count(filter_customers(spark, folder, regions, tiers, risk_only))


def _published_profiles(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Run the batch job into a fresh scratch folder; returns the folder and the published profiles."""
    root = scratch_folder(spark, "published")
    result = run_batch(spark, exports(spark, folder), root)
    return root, result.profiles


def dashboard_default_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs as first shown: every offered region and tier selected, no risk filter."""
    _, profiles = _published_profiles(spark, folder)
    options = dashboard.filter_options(profiles)
    filtered = dashboard.filter_customers(profiles, dashboard.option_values(options, "region"),
                                          dashboard.option_values(options, "value_tier"), False)
    return dashboard.filtered_kpis(filtered)


def dashboard_view(spark: SparkSession, folder: str, regions: Selection = (), tiers: Selection = (),
                   risk_only: bool = False) -> DataFrame:
    """Publish profiles, then run one dashboard interaction over them and the raw orders."""
    root, _ = _published_profiles(spark, folder)
    view = run_dashboard_view(spark, root, exports(spark, folder).orders, scratch_folder(spark, "exports"),
                              regions, tiers, risk_only)
    return view.panels


def export_filtered_customers(spark: SparkSession, folder: str, regions: Selection = (), tiers: Selection = (),
                              risk_only: bool = False) -> DataFrame:
    """Export the filtered profiles as headered UTF-8 CSV and return the rows read back."""
    filtered = filter_customers(spark, folder, regions, tiers, risk_only)
    return read_export(spark, export_customers(filtered, scratch_folder(spark, "exports")))


def at_risk_high_value_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export high-value, at-risk profiles for account follow-up and return the rows read back."""
    return export_filtered_customers(spark, folder, (), ["High"], True)


# ---- publishing ---------------------------------------------------------------------------------

def customer_profiles_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job; returns the published customer profiles."""
    _, profiles = _published_profiles(spark, folder)
    return profiles


def write_result_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four result tables and report each one's row count read back from its folder."""
    root = scratch_folder(spark, "published")
    run_batch(spark, exports(spark, folder), root)
    counts = [
        read_published(spark, root, name, RESULT_SCHEMAS[name]).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("output"), "row_count")
        for name in ("customer_profiles", "kpi_summary", "region_revenue", "category_revenue")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the pre-cleaning data-quality report and return it read back."""
    root = scratch_folder(spark, "published")
    publish(data_quality_report(spark, folder), root, "data_quality_report")
    return read_published(spark, root, "data_quality_report", QUALITY_REPORT_SCHEMA)


def read_published_result(spark: SparkSession, folder: str) -> DataFrame:
    """Publish customer profiles, then read the newest version back with its declared schema."""
    root = scratch_folder(spark, "published")
    publish(customer_profiles(spark, folder), root, "customer_profiles")
    return read_published(spark, root, "customer_profiles", PROFILE_SCHEMA)


# ---- further reports ----------------------------------------------------------------------------

def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw order and ticket rows are quarantined for each reason."""
    e = exports(spark, folder)
    return quality.quarantine_reason_counts(quality.quarantine_orders(e.orders, e.customers),
                                            quality.quarantine_tickets(e.tickets, e.customers))


def customer_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and tickets per customer key and month, for trend panels."""
    e = exports(spark, folder)
    return reports.customer_monthly_activity(cleaning.clean_orders(e.orders), cleaning.clean_tickets(e.tickets))


def quarantine_by_source_system(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw order rows of each exporting system are quarantined for each reason."""
    e = exports(spark, folder)
    return quality.quarantine_by_source_system(e.orders, e.customers)


def ticket_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets that took longer than their target hours, per assigned team and severity."""
    return quality.ticket_sla_breaches(exports(spark, folder).tickets)


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each signup month who still order, month by month."""
    e = exports(spark, folder)
    return reports.signup_cohort_retention(cleaning.clean_customers(e.customers), cleaning.clean_orders(e.orders))


def tickets_after_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket with the customer's latest earlier order of the same product."""
    e = exports(spark, folder)
    return links.tickets_after_orders(cleaning.clean_tickets(e.tickets), cleaning.clean_orders(e.orders))


def repair_customer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and tickets that miss their customer by padding or case, with the customer meant."""
    return links.repair_customer_links(*exports(spark, folder))


def normalise_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the exports with one spelling per category; returns every spelling and its standard."""
    return normalise_exports(spark, exports(spark, folder), scratch_folder(spark, "normalised")).spellings


def customer_lapse_model(spark: SparkSession, folder: str, cutoff: date = date(2026, 4, 1)) -> DataFrame:
    """How likely each customer is to stop ordering after the cutoff, by a model of earlier orders and tickets."""
    e = exports(spark, folder)
    return lapse.score_lapses(cleaning.clean_customers(e.customers), cleaning.clean_orders(e.orders),
                              cleaning.clean_tickets(e.tickets), cutoff, scratch_folder(spark, "lapse-model"))


def customer_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Signups, orders and tickets of each customer, with revenue to date and open tickets at each moment."""
    e = exports(spark, folder)
    return history.customer_timeline(cleaning.clean_customers(e.customers), cleaning.clean_orders(e.orders), cleaning.clean_tickets(e.tickets))


def order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Publish orders exported again with other values, and the number of their order ids; returns the corrections."""
    root = scratch_folder(spark, "corrections")
    found = spark.read.parquet(publish(history.order_corrections(exports(spark, folder).orders), root, "order_corrections", fmt="parquet"))
    publish(found.agg(F.count_distinct("order_id").alias("corrected_order_ids")), root, "corrected_order_ids")
    return found


def customer_master_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One merged record per customer id, with the fields on which its records disagree."""
    return master.merge_customers(cleaning.clean_customers(exports(spark, folder).customers))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from 1 to 5 of how recently, how often and for how much each customer orders."""
    e = exports(spark, folder)
    return master.rfm_scores(cleaning.clean_customers(e.customers), build_order_summary(cleaning.clean_orders(e.orders)))


def pseudonymised_exports(spark: SparkSession, folder: str, secret: str = "replace this before sharing") -> DataFrame:
    """Publish the exports with pseudonyms for keys and names; returns the customer profiles built from the copies."""
    root, copies = scratch_folder(spark, "pseudonymised"), pseudonymised(exports(spark, folder), secret)
    names = (CUSTOMERS_TABLE, ORDERS_TABLE, TICKETS_TABLE)
    # Pseudonyms are hex digits that hardly repeat, which this codec stores in half the space.
    return profiles_of(Exports(*[spark.read.parquet(publish(df, root, name, fmt="parquet", compression="zstd")) for name, df in zip(names, copies)]))
