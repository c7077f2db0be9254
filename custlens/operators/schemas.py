"""Declared schemas of the published result tables, used to read them back."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from custlens.sources.exports import CUSTOMER_COLUMNS


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


PROFILE_SCHEMA = _fields(
    [("source_row", LongType())]
    + [(c, TimestampNTZType() if c == "signup_date" else StringType()) for c in CUSTOMER_COLUMNS]
    + [
        ("order_count", LongType()),
        ("total_net_revenue", DoubleType()),
        ("average_order_value", DoubleType()),
        ("last_order_date", TimestampNTZType()),
        ("ticket_count", LongType()),
        ("avg_resolution_days", DoubleType()),
        ("avg_satisfaction_score", DoubleType()),
        ("value_tier", StringType()),
        ("risk_flag", BooleanType()),
    ]
)
KPI_SCHEMA = _fields([("metric", StringType()), ("value", DoubleType())])
REGION_REVENUE_SCHEMA = _fields([("region", StringType()), ("total_net_revenue", DoubleType()),
                                 ("customers", LongType())])
CATEGORY_REVENUE_SCHEMA = _fields([("product_category", StringType()), ("total_net_revenue", DoubleType()),
                                   ("orders", LongType())])
QUALITY_REPORT_SCHEMA = _fields([("dataset", StringType()), ("check", StringType()), ("count", LongType())])

RESULT_SCHEMAS = {
    "customer_profiles": PROFILE_SCHEMA,
    "kpi_summary": KPI_SCHEMA,
    "region_revenue": REGION_REVENUE_SCHEMA,
    "category_revenue": CATEGORY_REVENUE_SCHEMA,
    "data_quality_report": QUALITY_REPORT_SCHEMA,
}
