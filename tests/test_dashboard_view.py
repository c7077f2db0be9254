"""One dashboard interaction: panels equal their own queries and the export reads back whole."""

from custlens import jobs
from custlens.operators import dashboard
from custlens.plans.batch import read_parquet_exports, run_batch
from custlens.plans.dashboard import dashboard_view, read_export
from tests.comparison import _canon


def _rows(df):
    return sorted(tuple(_canon(v) for v in r) for r in df.collect())


def test_view_exports_the_filtered_rows_and_matches_each_panel(spark, sf_small, tmp_path):
    published = str(tmp_path / "published")
    result = run_batch(spark, read_parquet_exports(spark, sf_small), published)
    regions = [r["value"] for r in dashboard.filter_options(result.profiles).where("column = 'region'").collect()][:2]
    view = dashboard_view(spark, published, jobs.exports(spark, sf_small).orders, str(tmp_path / "exports"),
                          regions=regions, tiers=["High", "Medium"], risk_only=False)
    filtered = jobs.filter_customers(spark, sf_small, regions, ["High", "Medium"], False)
    assert _rows(read_export(spark, view.export_folder)) == _rows(filtered)
    panels = {(r["panel"], r["name"]): r["value"] for r in view.panels.collect()}
    kpis = {r["metric"]: r["value"] for r in jobs.filtered_kpis(spark, sf_small, regions, ["High", "Medium"]).collect()}
    assert {k: panels[("kpi", k)] for k in kpis} == kpis
    risk = jobs.risk_customer_count(spark, sf_small, regions, ["High", "Medium"]).first()["risk_customers"]
    assert panels[("risk", "risk_customers")] == risk
