"""Linked tickets, repaired keys, standard spellings and the lapse model, on rows made up for the tests."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from custlens import jobs
from custlens.operators import categories, lapse, links
from custlens.plans.normalise import normalise_exports
from custlens.sources.exports import Exports, read_exports


def test_latest_match_equals_a_search_of_all_rows(spark):
    r = random.Random(5)
    start = datetime(2024, 1, 30)
    moment = lambda: r.choice([None, *[start + timedelta(hours=r.randrange(3000)) for _ in range(9)]])
    # Most rows belong to one key, and many share their time.
    key = lambda: r.choice(["hot"] * 6 + ["a", "b", None])
    left = [(i, key(), moment()) for i in range(300)]
    right = [(key(), moment(), i, f"v{i}") for i in range(200)] + [("hot", start, 900, None), ("hot", start, 901, None)]
    found = links.join_latest(spark.createDataFrame(left, "id long, k string, at timestamp_ntz"),
                              spark.createDataFrame(right, "k string, since timestamp_ntz, n long, value string"), ("k",), "at", "since", "n")
    assert found.columns == ["id", "k", "at", "latest"]
    rows = {row.id: row.latest and (row.latest.since, row.latest.n, row.latest.value) for row in found.collect()}
    assert rows == {i: max(((s, n, v) for k2, s, n, v in right if k and at and s and k2 == k and s <= at), key=lambda x: x[:2], default=None)
                    for i, k, at in left}


def test_a_key_in_the_latest_match_is_split_by_period(spark):
    left = spark.createDataFrame([(1, "hot", datetime(2024, 5, 1))], "id long, k string, at timestamp_ntz")
    plan = links.join_latest(left, left.select("k", F.col("at").alias("since"), F.col("id").alias("n")), ("k",), "at", "since", "n")
    assert "_period" in plan._jdf.queryExecution().executedPlan().toString().split("Window")[1]


def test_normalised_tables_need_no_further_correction(spark, odd_dir, tmp_path):
    exports = read_exports(spark, odd_dir)
    first = normalise_exports(spark, exports, str(tmp_path / "1"))
    assert first.corrected_rows["billing_orders"] > first.corrected_rows["crm_customers"] > 0
    tables = {name: spark.read.parquet(folder) for name, folder in first.folders.items()}
    for name, df in zip(("crm_customers", "billing_orders", "support_tickets"), exports):
        assert tables[name].columns == df.columns
        fixed = set(categories.CATEGORY_FIELDS[name])
        others = [c for c in df.columns if c not in fixed]
        assert tables[name].select(others).exceptAll(df.select(others)).isEmpty() and tables[name].count() == df.count()
    again = normalise_exports(spark, Exports(*tables.values()), str(tmp_path / "2"))
    assert set(again.corrected_rows.values()) == {0}


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    e = read_exports(spark, f"{data_dir}/sf0.01")
    from custlens.operators.cleaning import clean_customers, clean_orders, clean_tickets

    return [df.persist() for df in (clean_customers(e.customers), clean_orders(e.orders), clean_tickets(e.tickets))]


def test_scores_of_held_out_customers_ignore_what_came_later(spark, clean, tmp_path):
    customers, orders, tickets = clean
    cutoff = date(2026, 4, 1)
    found = {r.customer_id: r for r in lapse.score_lapses(customers, orders, tickets, cutoff, str(tmp_path / "a")).collect()}
    held = F.pmod(F.xxhash64("customer_id"), F.lit(lapse.FOLDS)) == 0
    early = orders.where(~held | (F.col("order_date") < "2026-04-01"))
    later = lapse.score_lapses(customers, early, tickets.where("created_date < '2026-04-01'"), cutoff, str(tmp_path / "b"))
    for r in later.collect():
        assert r.lapse_probability == pytest.approx(found[r.customer_id].lapse_probability, abs=1e-9)
        assert r.lapsed or not r.held_out
    assert 0.15 < sum(r.held_out for r in found.values()) / len(found) < 0.25


def test_scores_rank_held_out_customers_and_match_the_share_that_lapsed(spark, clean, tmp_path):
    customers, orders, tickets = clean
    held = [r for r in lapse.score_lapses(customers, orders, tickets, date(2026, 4, 1), str(tmp_path / "a")).collect() if r.held_out]
    before = {r.customer_id: r.n for r in orders.where("order_date < '2026-04-01'").groupBy("customer_id").agg(F.count("*").alias("n")).collect()}

    def better(score):
        pairs = [(score(a), score(b)) for a in held for b in held if a.lapsed and not b.lapsed]
        return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)

    assert better(lambda r: r.lapse_probability) > better(lambda r: -before[r.customer_id]) - 0.03
    assert sum(r.lapse_probability for r in held) / len(held) == pytest.approx(sum(r.lapsed for r in held) / len(held), abs=0.06)


def test_nobody_to_learn_from(spark, clean, tmp_path):
    customers, orders, tickets = clean
    assert lapse.score_lapses(customers, orders, tickets, date(1990, 1, 1), str(tmp_path / "a")).count() == 0
    one = orders.where("customer_id = 'C-00000007'")
    assert 0 <= lapse.score_lapses(customers, one, tickets, date(2026, 4, 1), str(tmp_path / "b")).first().lapse_probability <= 1


def test_a_target_time_with_many_digits_is_not_rounded(spark):
    from custlens.operators.quality import ticket_sla_breaches

    rows = [("2024-01-01 00:00:00", "2024-01-02 00:00:00", h) for h in ("24", "23.99999999999999999999", "24.0000000000000000001", "99999999999999", "-1")]
    rows += [("2024-01-02", "2024-01-01", "1"), ("2024-01-02", None, "1"), ("2024-01-01", "2024-01-02", "n/a")]
    df = spark.createDataFrame([(*r, "t", "") for r in rows], "created_date string, resolved_date string, sla_hours string, assigned_team string, severity string")
    assert [tuple(r) for r in ticket_sla_breaches(df).collect()] == [("t", None, 6, 2)]
