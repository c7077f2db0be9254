"""The three raw exports (CRM customers, billing orders, support tickets) and their all-text schemas.

Every column except ``source_row`` is read as text exactly as exported; ``source_row`` is the row's
position in its export and decides which duplicate comes first. Schemas are declared, never
inferred, so a dirty value can never change a column's type.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

CUSTOMER_COLUMNS = (
    "customer_id", "customer_name", "signup_date", "region", "segment", "industry",
    "account_owner", "contract_tier", "employee_count", "country", "active_flag",
)
ORDER_COLUMNS = (
    "order_id", "customer_id", "order_date", "order_amount", "currency", "product_category",
    "quantity", "discount_pct", "sales_channel", "payment_status", "delivery_status",
    "sales_rep", "source_system",
)
TICKET_COLUMNS = (
    "ticket_id", "customer_id", "created_date", "resolved_date", "severity", "status",
    "ticket_type", "product_area", "assigned_team", "satisfaction_score", "reopened_flag",
    "sla_hours",
)

# Export table names as they are published, and the short dataset names used in reports.
CUSTOMERS_TABLE = "crm_customers"
ORDERS_TABLE = "billing_orders"
TICKETS_TABLE = "support_tickets"
DATASET_OF_TABLE = {ORDERS_TABLE: "orders", CUSTOMERS_TABLE: "customers", TICKETS_TABLE: "tickets"}


def text_schema(columns: tuple[str, ...]) -> StructType:
    """``source_row bigint`` followed by the given columns as nullable strings."""
    return StructType(
        [StructField("source_row", LongType(), True)] + [StructField(c, StringType(), True) for c in columns]
    )


CUSTOMERS_SCHEMA = text_schema(CUSTOMER_COLUMNS)
ORDERS_SCHEMA = text_schema(ORDER_COLUMNS)
TICKETS_SCHEMA = text_schema(TICKET_COLUMNS)
SCHEMA_OF_TABLE = {CUSTOMERS_TABLE: CUSTOMERS_SCHEMA, ORDERS_TABLE: ORDERS_SCHEMA, TICKETS_TABLE: TICKETS_SCHEMA}


class Exports(NamedTuple):
    customers: DataFrame
    orders: DataFrame
    tickets: DataFrame


def conform(df: DataFrame, schema: StructType, others: bool = False) -> DataFrame:
    """Select the schema's columns in order; absent columns become null of the declared type.

    With ``others``, the remaining columns follow in their own order.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ] + [F.col(f"`{c}`") for c in df.columns if others and c not in schema.names]
    )


def read_export(spark: SparkSession, folder: str, table: str, partitions: int | None = None) -> DataFrame:
    """Read one Parquet export ``<folder>/<table>.parquet`` with its declared all-text schema.

    ``partitions`` deals the rows out by ``source_row``, for a file with too few row groups to keep the
    cluster busy; by default the file's own splits are used and nothing is shuffled.
    """
    df = spark.read.schema(SCHEMA_OF_TABLE[table]).parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return df.repartition(partitions, "source_row") if partitions else df


def read_exports(spark: SparkSession, folder: str, partitions: int | None = None) -> Exports:
    """The three raw exports of one folder."""
    return Exports(
        customers=read_export(spark, folder, CUSTOMERS_TABLE, partitions),
        orders=read_export(spark, folder, ORDERS_TABLE, partitions),
        tickets=read_export(spark, folder, TICKETS_TABLE, partitions),
    )
