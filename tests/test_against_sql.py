"""Every batch job equals its DuckDB statement on the smallest test tables and on the odd tables."""

import pytest

from custlens import jobs
from custlens.operators.duckdb_sql import STATEMENTS
from tests.comparison import compare

CORE_ON_ODD = (
    "customer_profiles", "clean_orders", "clean_customers", "clean_tickets", "data_quality_report",
    "order_summary", "ticket_summary", "category_revenue", "quarantine_invalid_orders",
    "quarantine_invalid_tickets", "duplicate_order_ids", "duplicate_customer_ids", "extended_quality_counts",
    "filtered_category_revenue", "unattributed_orders", "revenue_reconciliation", "customer_timeline",
    "order_corrections", "customer_master_merge", "customer_rfm_scores",
)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_small_tables(spark, sf_small, name):
    assert compare(getattr(jobs, name)(spark, sf_small), sf_small, STATEMENTS[name]) == []


@pytest.mark.parametrize("name", CORE_ON_ODD)
def test_odd_tables(spark, odd_dir, name):
    assert compare(getattr(jobs, name)(spark, odd_dir), odd_dir, STATEMENTS[name]) == []
