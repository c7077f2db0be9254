"""The customer master as one row per customer: merged records, and scores of how customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.sources.storage import shared_root

SCORES = 5


def merge_customers(customers: DataFrame) -> DataFrame:
    """One record per id of the clean customers, with the number of records and the columns in which they disagree.

    Every column takes its first value by ``source_row``, so later records only fill gaps. Nulls never disagree. Records without an
    id are left out.
    """
    fields = [c for c in customers.columns if c not in ("source_row", "customer_id")]
    first = lambda c: F.min(F.when(F.col(f"`{c}`").isNotNull(), F.struct("source_row", F.col(f"`{c}`").alias("value"))))["value"]
    conflict = lambda c: F.when(F.min(f"`{c}`") != F.max(f"`{c}`"), F.lit(c))
    merged = customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.min("source_row").alias("source_row"), *[first(c).alias(c) for c in fields],
        F.count(F.lit(1)).alias("records"), F.array_compact(F.array(*[conflict(c) for c in fields])).alias("conflicts"))
    return merged.select(*[F.col(f"`{c}`") for c in customers.columns], "records", "conflicts")


def bounds(df: DataFrame, column: str, parts: int = SCORES) -> list:
    """The values that end each but the last of ``parts`` equal parts of the sorted non-null ``column``; exact.

    Values are counted, dealt out in sorted ranges, and only the totals of the ranges are added up in one place. The few
    rows at the ends of parts are all that is collected.
    """
    shared_root(df.sparkSession)
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # Ranges may be cut elsewhere when a lost task is repeated, so they are written down first.
    ranges = counted.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("range").agg(F.sum("n").alias("size"))
    offset = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    starts = totals.select("range", offset.alias("start"), F.sum("size").over(Window.partitionBy()).alias("total"))
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    # The k-th part ends with the row numbered ceil(k * total / parts), counted from 1.
    ends = F.transform(F.sequence(F.lit(1), F.lit(parts - 1)), lambda k: F.call_function("div", k * F.col("total") + (parts - 1), F.lit(parts)))
    placed = ranges.join(F.broadcast(starts), "range").select("value", "n", upto.alias("upto"), ends.alias("ends"))
    reached = placed.select("value", F.explode(F.filter("ends", lambda end: (end <= F.col("upto")) & (end > F.col("upto") - F.col("n")))).alias("end"))
    return [r.value for r in reached.orderBy("end").collect()]


def rfm_scores(customers: DataFrame, order_summary: DataFrame) -> DataFrame:
    """Scores from 1 to 5 of how recently, how often and for how much each known customer orders.

    A score is 1 plus the number of fifths of all customers who have a lower value, so equal values score alike, and 5 is best.
    Customers without a dated order are left out; repeated customer records count once.
    """
    shared_root(customers.sparkSession)
    known = order_summary.where("last_order_date IS NOT NULL").join(customers.select("customer_id"), "customer_id", "left_semi").checkpoint()
    scored = {"recency_score": "last_order_date", "frequency_score": "order_count", "monetary_score": "total_net_revenue"}
    score = lambda c: sum(((F.col(c) > F.lit(bound)).cast("long") for bound in bounds(known, c)), F.lit(1).cast("long"))
    return known.select("customer_id", *[score(c).alias(name) for name, c in scored.items()])
