"""One dashboard interaction over published profiles: filter, compute every panel, export the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from custlens.operators.dashboard import Selection, dashboard_panels, filter_customers
from custlens.operators.schemas import PROFILE_SCHEMA
from custlens.sources.delimited import read_delimited
from custlens.sources.published import publish, read_published


@dataclass
class DashboardView:
    panels: DataFrame
    export_folder: str


def export_customers(filtered: DataFrame, export_root: str, name: str = "customer_profiles_filtered") -> str:
    """Write filtered profiles as one new headered UTF-8 CSV export; returns its folder."""
    return publish(filtered, export_root, name)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export written by :func:`export_customers` with the profile schema."""
    return read_delimited(spark, folder, PROFILE_SCHEMA)


def dashboard_view(
    spark: SparkSession,
    published_root: str,
    raw_orders: DataFrame,
    export_root: str,
    regions: Selection = (),
    tiers: Selection = (),
    risk_only: bool = False,
) -> DashboardView:
    """Read published profiles, filter them, export the filtered rows and compute every panel."""
    profiles = read_published(spark, published_root, "customer_profiles", PROFILE_SCHEMA)
    if profiles is None:
        raise FileNotFoundError(f"No published customer_profiles under {published_root}")
    filtered = filter_customers(profiles, regions, tiers, risk_only)
    folder = export_customers(filtered, export_root)
    return DashboardView(dashboard_panels(filtered, raw_orders), folder)
