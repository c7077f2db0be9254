"""Profile refresh by merge rounds, and approximate counts against exact ones."""

from pyspark.sql import functions as F

from custlens import jobs
from custlens.operators import approximate, cleaning
from custlens.plans import refresh
from custlens.sources.exports import read_exports
from tests.comparison import _canon


def _rows(df):
    return sorted(tuple(_canon(v) for v in r) for r in df.collect())


def test_refresh_rounds_equal_a_full_rebuild(spark, sf_small, tmp_path):
    e = read_exports(spark, sf_small)
    root = str(tmp_path)

    def part(lo, hi):
        cond = (F.col("source_row") >= lo) & (F.col("source_row") < hi)
        return e.customers.where(cond), e.orders.where(cond), e.tickets.where(cond)

    refresh.start_profiles(spark, root, *part(0, 60), buckets=8)
    refresh.merge_new_rows(spark, root, *part(60, 400))
    # A round that stopped before its commit is never seen.
    refresh.write_round(spark, root, *part(400, 10**9))
    refresh.merge_new_rows(spark, root, *part(400, 10**9))
    assert _rows(refresh.current_profiles(spark, root)) == _rows(jobs.customer_profiles(spark, sf_small))


def test_buckets_without_new_rows_keep_their_files(spark, sf_small, tmp_path):
    e, root = read_exports(spark, sf_small), str(tmp_path)
    refresh.start_profiles(spark, root, *e, buckets=8)
    before = refresh.committed_rounds(spark, root)
    one = e.customers.where("customer_id LIKE 'C-%'").limit(1).withColumn("source_row", F.lit(10**9).cast("long"))
    refresh.merge_new_rows(spark, root, one, e.orders, e.tickets.limit(0))
    after = refresh.committed_rounds(spark, root)
    changed = [b for b in range(8) if after[b] != before[b]]
    assert len(changed) == 1
    found = refresh.current_profiles(spark, root)
    files = {f.split("round=")[1][:20] for f in found.where("source_row < 1000000000").inputFiles()}
    assert files == {r[0][:20] for b, r in after.items() if b >= 0}
    whole = jobs.profiles_of(e._replace(customers=e.customers.unionByName(one)))
    assert _rows(found) == _rows(whole)


def test_approximate_counts_within_bounds(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        e = read_exports(spark, folder)
        clean = cleaning.clean_customers(e.customers)
        exact = clean.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
        approx = approximate.approx_customer_count(e.customers).first()["customers"]
        assert abs(approx - exact) <= 0.02 * exact
        exact_regions = {r["region"]: r["n"] for r in clean.where(F.col("region").isNotNull()).groupBy("region")
                         .agg(F.count_distinct("customer_id").alias("n")).collect()}
        approx_regions = {r["region"]: r["customers"] for r in approximate.approx_region_customers(clean).collect()}
        assert set(approx_regions) == set(exact_regions)
        for region, n in exact_regions.items():
            assert abs(approx_regions[region] - n) <= (1 if n < 50 else 0.02 * n)
        dup = approximate.approx_duplicate_order_ids(e.orders).first()
        keys = e.orders.select(F.struct(jobs.cleaning.null_if_missing("order_id")).alias("k")).distinct().count()
        assert dup["total_rows"] == e.orders.count()
        assert abs(dup["duplicate_rows"] - (dup["total_rows"] - keys)) <= 0.02 * keys
