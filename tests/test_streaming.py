"""Streaming jobs over small made-up batches, including a stop and restart from the checkpoint."""

from custlens.operators import cleaning, profiles
from custlens.sources.exports import ORDERS_SCHEMA, TICKETS_SCHEMA, conform
from tests.comparison import _canon


def _orders(spark, rows):
    df = spark.createDataFrame(rows, "source_row bigint, order_id string, customer_id string, order_amount string, "
                                     "product_category string, order_date string")
    return conform(df, ORDERS_SCHEMA)


# Made-up order rows in three arrival batches: repeated ids, a padded key, a bad amount, missing ids.
BATCHES = [
    [(0, "SO-1", "C-1", "100", "A", "2024-01-01"), (1, "SO-2", " C-2", "abc", "B", "2024-01-02"),
     (2, "SO-1", "C-1", "999", "A", "2024-01-03"), (3, None, "C-3", "5", None, "bad")],
    [(4, "SO-2", "C-2", "50", "B", "2024-02-01"), (5, "NULL", "C-3", "7", "A", "2024-02-02"),
     (6, "SO-3", "C-2", "10", "B", "2021-12-01")],
    [(7, "SO-4", "C-1", "-20", "A", "2024-03-01"), (8, "SO-3", "C-9", "1", "B", "2024-03-02")],
]


def _land(spark, landing, rows):
    _orders(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def _stream(spark, landing):
    return spark.readStream.schema(ORDERS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)


def _rows(df):
    return sorted(tuple(_canon(v) for v in r) for r in df.collect())


def test_at_risk_table_follows_flags_and_ignores_a_replayed_batch(spark, tmp_path):
    from custlens.sources.exports import CUSTOMERS_SCHEMA
    from custlens.streaming import at_risk

    # Made-up customers and tickets: C-1 starts unhappy and recovers, C-2 is inactive, C-3 is fine.
    customers = conform(spark.createDataFrame(
        [(0, "C-1", "Y"), (1, "C-2", " no "), (2, "C-3", "Y"), (3, None, "N")],
        "source_row bigint, customer_id string, active_flag string"), CUSTOMERS_SCHEMA)
    first = conform(spark.createDataFrame(
        [(0, "T1", "C-1", "2024-01-01", "2024-01-02", "1"), (1, "T2", "C-3", "2024-01-01", "2024-01-02", "5")],
        "source_row bigint, ticket_id string, customer_id string, created_date string, resolved_date string, "
        "satisfaction_score string"), TICKETS_SCHEMA)
    later = conform(spark.createDataFrame(
        [(2, "T3", "C-1", "2024-02-01", "2024-02-02", "5"), (3, "T4", "C-1", "2024-02-01", "2024-02-02", "5")],
        "source_row bigint, ticket_id string, customer_id string, created_date string, resolved_date string, "
        "satisfaction_score string"), TICKETS_SCHEMA)
    root = str(tmp_path)
    sink = at_risk.apply_batch(root)
    sink(at_risk.arrivals(customers, first), 0)
    assert sorted(r["source_row"] for r in at_risk.read_at_risk(spark, root).collect()) == [0, 1, 3]
    empty_customers = customers.where("false")
    sink(at_risk.arrivals(empty_customers, later), 1)
    sink(at_risk.arrivals(empty_customers, later), 1)
    assert sorted(r["source_row"] for r in at_risk.read_at_risk(spark, root).collect()) == [1, 3]
    parts = {r["customer_id"]: r["ticket_count"] for r in at_risk.read_state(spark, root)["ticket_parts"].collect()}
    assert parts == {"C-1": 3, "C-3": 1}


def test_at_risk_customers_are_found_without_a_broadcast(spark, capsys):
    from custlens.operators.cleaning import clean_customers
    from custlens.plans.refresh import ticket_parts
    from custlens.sources.exports import CUSTOMERS_SCHEMA, conform
    from custlens.streaming import at_risk

    customers = clean_customers(conform(spark.createDataFrame([(1, "a"), (2, "b")], "source_row long, customer_id string"), CUSTOMERS_SCHEMA))
    tickets = spark.createDataFrame([("a", "t", 9, 5.0), ("b", "u", 1, 5.0)], "customer_id string, ticket_id string, resolution_days long, satisfaction_score double")
    flagged = at_risk._flag(customers, ticket_parts(tickets))
    flagged.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r.source_row for r in flagged.collect()] == [1]
