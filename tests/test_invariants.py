"""Laws that hold on any input: partition independence and row bookkeeping."""

from pyspark.sql import functions as F

from custlens import jobs
from tests.comparison import _canon


def _rows(df):
    return sorted(tuple(_canon(v) for v in r) for r in df.collect())


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(jobs.customer_profiles(spark, odd_dir)), _rows(jobs.kpi_summary(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(jobs.customer_profiles(spark, odd_dir)), _rows(jobs.kpi_summary(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_clean_orders_are_raw_rows_minus_duplicates(spark, odd_dir):
    raw = jobs.exports(spark, odd_dir).orders.count()
    report = {r["check"]: r["count"] for r in jobs.data_quality_report(spark, odd_dir)
              .where(F.col("dataset") == "orders").collect()}
    assert jobs.clean_orders(spark, odd_dir).count() == raw - report["duplicate_order_id"]
    assert jobs.dedupe_orders_keep_first(spark, odd_dir).count() == raw - report["duplicate_order_id"]


def test_reconciliation_laws(spark, odd_dir):
    m = {r["measure"]: r["value"] for r in jobs.revenue_reconciliation(spark, odd_dir).collect()}
    tol = 1e-6 * max(1.0, abs(m["kpi_total"]))
    assert abs(m["kpi_total"] - m["region_total"] - m["no_region_total"]) <= tol
    assert abs(m["category_total"] + m["no_category_total"]
               - (m["kpi_total"] - m["repeat_customer_total"] + m["unattributed_total"])) <= tol


def test_tier_counts_cover_every_profile(spark, odd_dir):
    total = jobs.value_tier_counts(spark, odd_dir).agg(F.sum("customers")).first()[0]
    assert total == jobs.customer_profiles(spark, odd_dir).count()
    reasons = {r["reason"]: r["customers"] for r in jobs.risk_reason_breakdown(spark, odd_dir).collect()}
    assert max(reasons["low_satisfaction"], reasons["slow_resolution"], reasons["inactive"]) <= reasons["any"]
    assert reasons["any"] <= reasons["low_satisfaction"] + reasons["slow_resolution"] + reasons["inactive"]
