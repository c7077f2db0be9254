"""Pseudonyms, files of changing columns, and totals, ranks and merges on rows made up for the tests."""

import hashlib
import hmac
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from custlens import jobs
from custlens.operators import history, master
from custlens.operators.pseudonyms import keyed_hash, pseudonymised
from custlens.operators.quality import data_quality_report
from custlens.operators.schemas import PROFILE_SCHEMA
from custlens.sources.exports import CUSTOMERS_SCHEMA, read_exports
from custlens.sources.layouts import read_changing_export


def test_keyed_hash_is_hmac(spark):
    texts = ["", "C-1", "Zoë 東京", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", keyed_hash(F.col("t"), "made-up key").alias("h")).collect()
    assert [r.h for r in found] == [None if t is None else hmac.new(b"made-up key", t.encode(), hashlib.sha256).hexdigest() for t in texts]
    with pytest.raises(ValueError, match="64 bytes"):
        keyed_hash(F.lit("a"), "x" * 65)


def test_pseudonyms_keep_every_figure(spark, odd_dir):
    exports = read_exports(spark, odd_dir)
    before = {r.source_row: r for r in jobs.customer_profiles(spark, odd_dir).collect()}
    after = {r.source_row: r for r in jobs.pseudonymised_exports(spark, odd_dir).collect()}
    hidden = {"customer_id", "customer_name", "account_owner"}
    assert before.keys() == after.keys()
    for name in PROFILE_SCHEMA.names:
        if name not in hidden:
            assert all(before[k][name] == after[k][name] for k in before), name
            continue
        pairs = {(before[k][name], after[k][name]) for k in before}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all((a is None) == (b is None) and (a is None or a != b) for a, b in pairs)
    copies = pseudonymised(exports, "made-up key")
    assert [df.columns for df in copies] == [df.columns for df in exports]
    assert sorted(data_quality_report(*copies).collect()) == sorted(data_quality_report(*exports).collect())


def test_timeline_equals_a_count_over_all_rows(spark):
    r, start = random.Random(3), datetime(2024, 1, 25)
    moment = lambda: r.choice([None, *[start + timedelta(hours=12 * r.randrange(150)) for _ in range(6)]])
    customer = lambda: r.choice(["hot", "hot", "hot", "a", None])
    orders = [(i, customer(), moment(), r.choice([None, 0.1, 1e-13, 5e14, -3.25])) for i in range(80)]
    tickets = [(i, customer(), moment(), moment()) for i in range(80)]
    found = history.customer_timeline(
        spark.createDataFrame([(1, "hot", start), (2, "b", start), (3, "b", None)], "source_row long, customer_id string, signup_date timestamp_ntz"),
        spark.createDataFrame(orders, "source_row long, customer_id string, order_date timestamp_ntz, net_revenue double"),
        spark.createDataFrame(tickets, "source_row long, customer_id string, created_date timestamp_ntz, resolved_date timestamp_ntz")).collect()
    assert len(found) == 2 + sum(bool(c and t) for _, c, t, _ in orders) + sum(bool(c and t) for _, c, *ts in tickets for t in ts)
    for row in found:
        paid = [v for _, c, t, v in orders if c == row.customer_id and t and t <= row.event_time and v is not None]
        assert row.revenue_to_date == pytest.approx(sum(paid), rel=1e-12, abs=1e-15)
        assert row.open_tickets == sum(c == row.customer_id and a is not None and a <= row.event_time and (b is None or b > row.event_time)
                                       for _, c, a, b in tickets)


@pytest.mark.parametrize("values", [[], [7], [1, 1, 1, 1, 1, 1, 2], list(range(23)), [3, None, 1, 2, 2], [0.5] * 3 + [1.5] * 7])
def test_ends_of_equal_parts(spark, values):
    found = master.bounds(spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double"), "v")
    known = sorted(v for v in values if v is not None)
    assert found == [known[-(-k * len(known) // 5) - 1] for k in range(1, 5) if known]


def test_one_more_copy_of_a_record_only_adds_to_their_number(spark, odd_dir):
    raw = read_exports(spark, odd_dir).customers
    from custlens.operators.cleaning import clean_customers

    merged = {r.customer_id: r for r in master.merge_customers(clean_customers(raw)).collect()}
    last = raw.agg(F.max("source_row")).first()[0]
    again = master.merge_customers(clean_customers(raw.unionByName(raw.withColumn("source_row", F.col("source_row") + last + 1)))).collect()
    assert {r.customer_id: (*r[:-2], r.records, r.conflicts) for r in again} == {
        k: (*r[:-2], 2 * r.records, r.conflicts) for k, r in merged.items()}


def test_files_with_other_columns(spark, tmp_path):
    files = {"a.csv": 'region,source_row,customer_id\n"North, ""A""",2,C-2\n', "b.csv": "source_row,customer_id,zone,note\n1,C-1,x,\n",
             "c.csv": "source_row,segment\n3,Retail\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    df = read_changing_export(spark, str(tmp_path), "crm_customers")
    assert df.columns == [*CUSTOMERS_SCHEMA.names, "note", "zone"]
    rows = df.orderBy("source_row").select("source_row", "customer_id", "region", "segment", "note", "zone").collect()
    assert [tuple(r) for r in rows] == [(1, "C-1", None, None, None, "x"), (2, "C-2", 'North, "A"', None, None, None), (3, None, None, "Retail", None, None)]
    with pytest.raises(ValueError, match="crm_customers"):
        read_changing_export(spark, str(tmp_path / "c.csv"), "crm_customers")


def test_corrections_shuffle_the_orders_once(spark, capsys):
    names = "source_row long, order_id string, order_amount string, sales_rep string"
    # Made-up orders: one id is exported three times, the last time as at first.
    rows = [(1, "a", "5", "X"), (2, "a", "6", "NA"), (3, "a", "5", "X"), (4, "b", "7", None), (5, None, "1", None), (6, "NULL", "2", None)]
    found = history.order_corrections(spark.createDataFrame(rows, names))
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [(2, "a", 1, ["order_amount", "sales_rep"], 5.0, 6.0)]
