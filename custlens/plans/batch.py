"""The batch job: audit the raw exports, clean them, build customer profiles and publish five tables.

Order of work: the data-quality report is computed from the raw input and published before any
cleaned table is used; then profiles are published, read back from their written version (which
cuts the lineage) and summarised. Deduplicated orders are aggregated once per (customer key,
category); that small table feeds both the customer summary and the category revenue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from custlens.operators.cleaning import clean_customers, clean_tickets, clean_orders
from custlens.operators.profiles import (
    attach_metrics, customer_parts_from_pairs, finish_order_summary, order_parts_by_customer_category, ticket_summary,
)
from custlens.operators.quality import data_quality_report
from custlens.operators.reports import category_revenue_from_pairs, kpi_summary, region_revenue
from custlens.operators.schemas import PROFILE_SCHEMA
from custlens.sources.exports import (
    CUSTOMERS_TABLE, DATASET_OF_TABLE, ORDERS_TABLE, SCHEMA_OF_TABLE, TICKETS_TABLE, Exports,
)
from custlens.sources.published import publish, read_published

RESULT_TABLES = ("data_quality_report", "customer_profiles", "kpi_summary", "region_revenue", "category_revenue")


@dataclass
class BatchResult:
    profiles: DataFrame
    folders: dict[str, str]


def read_parquet_exports(spark: SparkSession, folder: str) -> Exports:
    """Read the three Parquet exports with declared all-text schemas; a missing one is named in the error."""
    frames = {}
    for table in (CUSTOMERS_TABLE, ORDERS_TABLE, TICKETS_TABLE):
        path = f"{folder.rstrip('/')}/{table}.parquet"
        try:
            frames[table] = spark.read.schema(SCHEMA_OF_TABLE[table]).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                raise FileNotFoundError(f"Missing source for {DATASET_OF_TABLE[table]}: {path}") from exc
            raise
    return Exports(frames[CUSTOMERS_TABLE], frames[ORDERS_TABLE], frames[TICKETS_TABLE])


def run_batch(spark: SparkSession, exports: Exports, output_root: str) -> BatchResult:
    """Run the whole batch job over raw exports and publish its five tables under ``output_root``."""
    folders = {}
    report = data_quality_report(exports.customers, exports.orders, exports.tickets)
    folders["data_quality_report"] = publish(report, output_root, "data_quality_report")

    pairs = order_parts_by_customer_category(clean_orders(exports.orders))
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        order_sum = finish_order_summary(customer_parts_from_pairs(pairs))
        profiles = attach_metrics(clean_customers(exports.customers), order_sum,
                                  ticket_summary(clean_tickets(exports.tickets)))
        folders["customer_profiles"] = publish(profiles, output_root, "customer_profiles")
        published = read_published(spark, output_root, "customer_profiles", PROFILE_SCHEMA)
        folders["kpi_summary"] = publish(kpi_summary(published), output_root, "kpi_summary")
        folders["region_revenue"] = publish(region_revenue(published), output_root, "region_revenue")
        folders["category_revenue"] = publish(category_revenue_from_pairs(pairs), output_root, "category_revenue")
    finally:
        pairs.unpersist()
    return BatchResult(published, folders)
