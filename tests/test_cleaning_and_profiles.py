"""Cleaning, deduplication, profiles and summaries on small tables built by the tests."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from custlens.operators import cleaning, dashboard, profiles, quality, reports
from custlens.plans import refresh
from custlens.sources.exports import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, TICKETS_SCHEMA, conform


def orders_df(spark, rows, columns=("source_row", "order_id", "customer_id", "order_amount", "discount_pct")):
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'source_row' else 'string'}" for c in columns))
    return conform(df, ORDERS_SCHEMA)


def customers_df(spark, rows, columns):
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'source_row' else 'string'}" for c in columns))
    return conform(df, CUSTOMERS_SCHEMA)


def tickets_df(spark, rows, columns):
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'source_row' else 'string'}" for c in columns))
    return conform(df, TICKETS_SCHEMA)


def test_quality_counts(spark):
    # Made-up rows: SO-7 three times, two orders without a buyer, a refund, a word and a missing amount.
    orders = orders_df(spark, [
        (0, "SO-7", "K-4", "12.50", None), (1, "SO-7", "K-4", "12.50", None), (2, "SO-8", "N/A", "-3", "5"),
        (3, "SO-7", None, "TBD", "5"), (4, "SO-9", "K-5", "0", "5"), (5, "SO-10", "K-5", None, "5"),
    ])
    customers = customers_df(spark, [(0, "K-4"), (1, "K-5"), (2, "K-4"), (3, None)], ("source_row", "customer_id"))
    tickets = tickets_df(spark, [(0, "T-1", "K-4", "pending", "4.5"), (1, "T-2", "K-5", "", "9"), (2, "T-3", "K-5", "2024-03-09", None)],
                         ("source_row", "ticket_id", "customer_id", "resolved_date", "satisfaction_score"))
    report = {(r["dataset"], r["check"]): r["count"]
              for r in quality.data_quality_report(customers, orders, tickets).collect()}
    assert report == {
        ("orders", "total_rows"): 6, ("orders", "duplicate_order_id"): 2, ("orders", "missing_customer_id"): 2,
        ("orders", "invalid_order_amounts"): 3, ("customers", "total_rows"): 4, ("customers", "duplicate_customer_id"): 1,
        ("customers", "missing_customer_id"): 1, ("tickets", "total_rows"): 3, ("tickets", "missing_resolved_date"): 1,
        ("tickets", "invalid_satisfaction_score"): 1,
    }


def test_first_row_of_an_order_wins_even_if_a_later_one_looks_better(spark):
    orders = orders_df(spark, [(9, "SO-3", "K-1", "80", "25"), (4, "SO-3", "K-1", "see invoice", "x"), (6, "SO-5", "K-2", "64", "12.5")])
    found = {r["source_row"]: (r["order_amount"], r["discount_pct"], r["net_revenue"]) for r in cleaning.clean_orders(orders).collect()}
    assert found == {4: (None, 0.0, None), 6: (64.0, 12.5, 56.0)}


def test_dedupe_is_by_export_order_under_any_partitioning(spark):
    # Many copies of one key spread over many partitions; the smallest source_row must win.
    rows = [(i, "SO-1" if i % 3 else None, f"C{i}", str(i), "0") for i in range(300, 0, -1)]
    orders = orders_df(spark, rows).repartition(13)
    kept = {r["order_id"]: r["source_row"] for r in cleaning.clean_orders(orders).collect()}
    assert kept == {"SO-1": 1, None: 3}
    firsts = {r["order_id"]: r["source_row"] for r in cleaning.dedupe_orders_keep_first(orders).collect()}
    assert firsts == kept


def test_missing_order_ids_form_one_group(spark):
    orders = orders_df(spark, [(5, "NULL", "C1", "1", "0"), (3, None, "C1", "1", "0"), (4, "", "C1", "1", "0")])
    clean = cleaning.clean_orders(orders).collect()
    assert [(r["order_id"], r["source_row"]) for r in clean] == [(None, 3)]


def test_customer_names_and_signup_dates(spark):
    customers = customers_df(spark, [(0, " k-9", "  VORNA d'esk", "7/4/2022"), (1, "k-9", None, "2022-02-30")],
                             ("source_row", "customer_id", "customer_name", "signup_date"))
    rows = {r["source_row"]: (r["customer_id"], r["customer_name"], r["signup_date"]) for r in cleaning.clean_customers(customers).collect()}
    assert rows == {0: (" k-9", "  Vorna D'Esk", dt.datetime(2022, 7, 4)), 1: ("k-9", None, None)}


def test_resolution_days_are_whole_days_rounded_down(spark):
    tickets = tickets_df(spark, [
        (0, "2023-06-10 18:00:00", "2023-06-14 17:59:59"), (1, "2023-06-10T18:00:00", "2023-06-10 17:00:00"), (2, "2023-06-10", "pending"),
    ], ("source_row", "created_date", "resolved_date"))
    assert {r["source_row"]: r["resolution_days"] for r in cleaning.clean_tickets(tickets).collect()} == {0: 3, 1: -1, 2: None}


def test_text_after_a_date_gives_null(spark):
    ends = ["", "\n", "\r", "\u2028", "\r\n"]
    customers = customers_df(spark, [(i, day + end) for i, (day, end) in enumerate((d, e) for d in ("2024-01-01", "5/1/2021") for e in ends)],
                             ("source_row", "signup_date"))
    found = cleaning.clean_customers(customers).where("signup_date IS NOT NULL").collect()
    assert sorted(r["source_row"] for r in found) == [0, 5]


def test_mean_satisfaction_is_the_same_in_any_order(spark):
    # These four scores have a mean of exactly 3, which doubles miss when they are added in this order.
    for scores in itertools.permutations(("2.3", "4.1", "2.0", "3.6")):
        tickets = tickets_df(spark, [(i, f"T-{i}", "K-1", s) for i, s in enumerate(scores)],
                             ("source_row", "ticket_id", "customer_id", "satisfaction_score")).coalesce(1)
        clean = cleaning.clean_tickets(tickets)
        assert profiles.ticket_summary(clean).first()["avg_satisfaction_score"] == 3.0
        assert refresh.finish_ticket_parts(refresh.ticket_parts(clean)).first()["avg_satisfaction_score"] == 3.0
        if scores[0] == "4.1":
            break


def _profiles(spark, customers, orders, tickets):
    return profiles.customer_profiles(cleaning.clean_customers(customers), cleaning.clean_orders(orders),
                                      cleaning.clean_tickets(tickets))


def test_tier_bounds_and_inactive_accounts(spark):
    customers = customers_df(spark, [(0, "K-1", " No "), (1, "K-2", "0"), (2, "K-3", "Yes"), (3, "K-4", None)],
                             ("source_row", "customer_id", "active_flag"))
    orders = orders_df(spark, [(0, "a", "K-1", "9999.99", None), (1, "b", "K-2", "10000", None), (2, "c", "K-3", "1000", None),
                               (3, "d", "K-4", "999.99", None)])
    tickets = tickets_df(spark, [], ("source_row", "ticket_id", "customer_id"))
    rows = {r["customer_id"]: (r["value_tier"], r["risk_flag"]) for r in _profiles(spark, customers, orders, tickets).collect()}
    assert rows == {"K-1": ("Medium", True), "K-2": ("High", True), "K-3": ("Medium", False), "K-4": ("Low", False)}


def test_profile_edge_cases(spark):
    # Made-up customers covering: no orders, only a revenue-less order, one of two orders without revenue,
    # negative revenue, a repeated id, a padded order key, exactly 7 days and a score of exactly 3.
    customers = customers_df(spark, [
        (0, "C-1", "Y"), (1, "C-2", "Y"), (2, "C-3", "Y"), (3, "C-4", "Y"), (4, "C-5", "Y"), (5, "C-5", "N"),
        (6, None, "Y"), (7, "N/A", "Y"),
    ], ("source_row", "customer_id", "active_flag"))
    orders = orders_df(spark, [
        (0, "o1", "C-2", "abc", "0"), (1, "o2", "C-3", "100", "0"), (2, "o3", "C-3", None, "0"),
        (3, "o4", "C-4", "-50", "0"), (4, "o5", " C-5\t", "10", "ten"), (5, "o6", "N/A", "10", "0"),
    ])
    tickets = tickets_df(spark, [
        (0, "t1", "C-5", "2024-01-01 00:00:00", "2024-01-08 00:00:00", "3"),
    ], ("source_row", "ticket_id", "customer_id", "created_date", "resolved_date", "satisfaction_score"))
    rows = {r["source_row"]: r for r in _profiles(spark, customers, orders, tickets).collect()}
    assert len(rows) == 8
    assert (rows[0]["order_count"], rows[0]["total_net_revenue"], rows[0]["average_order_value"]) == (0, 0.0, 0.0)
    assert rows[0]["last_order_date"] is None and rows[0]["avg_satisfaction_score"] is None
    assert (rows[1]["order_count"], rows[1]["total_net_revenue"], rows[1]["average_order_value"]) == (1, 0.0, 0.0)
    assert (rows[2]["order_count"], rows[2]["total_net_revenue"], rows[2]["average_order_value"]) == (2, 100.0, 100.0)
    assert rows[3]["total_net_revenue"] == -50.0 and rows[3]["value_tier"] == "Low"
    assert rows[4]["total_net_revenue"] == 10.0 and rows[5]["total_net_revenue"] == 10.0
    assert rows[4]["avg_resolution_days"] == 7.0 and rows[4]["risk_flag"] is False
    assert rows[5]["risk_flag"] is True
    assert rows[6]["order_count"] == 0 and rows[7]["customer_id"] is None and rows[7]["order_count"] == 0


def test_kpis_over_no_rows(spark):
    empty = spark.createDataFrame([], "customer_id string, total_net_revenue double, average_order_value double, "
                                      "avg_satisfaction_score double")
    got = {r["metric"]: r["value"] for r in reports.kpi_summary(empty).collect()}
    assert got == {"customers": 0.0, "total_net_revenue": 0.0, "average_order_value": None,
                   "average_satisfaction_score": None}


def test_empty_selection_is_no_filter_and_null_region_never_matches(spark):
    p = spark.createDataFrame([(0, "East", "High", True), (1, None, "Low", False), (2, "east", "Low", True)],
                              "source_row long, region string, value_tier string, risk_flag boolean")
    assert dashboard.filter_customers(p).count() == 3
    assert [r[0] for r in dashboard.filter_customers(p, regions=["East"]).select("source_row").collect()] == [0]
    assert dashboard.filter_customers(p, tiers=["Low"], risk_only=True).select("source_row").first()[0] == 2
    none = spark.createDataFrame([], "value string")
    assert dashboard.filter_customers(p, regions=none).count() == 3


def test_filtered_kpis_round_half_even(spark):
    p = spark.createDataFrame([("A", 0.125, 1.0, None), ("B", 0.0, 2.0, 2.675)],
                              "customer_id string, total_net_revenue double, average_order_value double, "
                              "avg_satisfaction_score double")
    got = {r["metric"]: r["value"] for r in dashboard.filtered_kpis(p).collect()}
    assert got["total_net_revenue"] == 0.12 and got["average_order_value"] == 1.5
    assert got["customers"] == 2.0


def test_orders_of_no_customers_is_empty(spark):
    orders = orders_df(spark, [(0, "1", "C1", "1", "0"), (1, "2", None, "1", "0")])
    filtered = spark.createDataFrame([(None,)], "customer_id string")
    assert dashboard.orders_of_customers(orders, filtered).count() == 0


def test_region_law_on_test_tables(spark, sf_small):
    from custlens import jobs
    p = jobs.customer_profiles(spark, sf_small)
    total = {r["metric"]: r["value"] for r in reports.kpi_summary(p).collect()}["total_net_revenue"]
    regions = reports.region_revenue(p).agg(F.sum("total_net_revenue")).first()[0]
    nulls = p.where(F.col("region").isNull()).agg(F.sum("total_net_revenue")).first()[0] or 0.0
    assert abs(regions + nulls - total) < 1e-6 * max(1.0, abs(total))
    assert p.count() == jobs.clean_customers(spark, sf_small).count()
