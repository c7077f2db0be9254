"""Physical plans: no cartesian products, no row-at-a-time Python, pruned scans, limited dedupe."""

import pytest

from custlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["customer_profiles", "data_quality_report", "quarantine_invalid_orders",
                                  "category_revenue_by_region", "revenue_reconciliation", "filtered_category_revenue",
                                  "extended_quality_counts"])
def test_no_cartesian_or_python_rows(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedupe_limits_each_key_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.clean_orders(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(jobs.category_revenue(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<source_row:bigint,order_id:string,order_amount:string,product_category:string," \
           "discount_pct:string>" in plan


@pytest.mark.parametrize("name", ["customer_profiles", "clean_orders", "quarantine_invalid_orders",
                                  "revenue_reconciliation", "duplicate_order_ids"])
def test_no_window_without_a_partition_key(spark, sf_small, name):
    import re
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan)
