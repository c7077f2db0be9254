"""Links between the exports that no shared key states: the order before a ticket, and customers behind mistyped keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.text import MISSING_TOKENS, is_missing, null_if_missing, trim_whitespace
from custlens.operators.cleaning import order_customer_key

SECONDS_PER_DAY = 86_400


def join_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, since: str, prefer: str,
                period: str = "month") -> DataFrame:
    """Each row of ``left`` with the row of ``right`` that was latest at its time, as a struct ``latest``.

    A match has equal, non-null ``keys`` and a ``since`` not after the left row's ``at``. The latest ``since`` wins, then the
    largest ``prefer``. ``latest`` is null where nothing matches, and the other columns of ``right`` are its fields.

    Rows are matched in one pass per key and ``period``, so a key that holds much of a table is spread over
    its periods. What the earlier periods of a key leave behind is one row each, carried forward apart from the rows.
    """
    fields = [since, prefer, *[c for c in right.columns if c not in (*keys, since, prefer)]]
    usable = right.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (*keys, since)))
    # Rows of one moment are reduced to the preferred one before they are shuffled.
    moments = (usable.groupBy(*keys, since).agg(F.max(F.struct(*fields)).alias("latest"))
               .select(*keys, F.date_trunc(period, since).alias("_period"), F.col(since).alias("_time"), "latest"))
    asked = left.select(F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("_row"), *[F.col(k).alias(f"_key_{k}") for k in keys],
                        F.date_trunc(period, at).alias("_period"), F.col(at).alias("_time"))
    asked = asked.select("_row", *[F.col(f"_key_{k}").alias(k) for k in keys], "_period", "_time")
    open_ = " AND ".join(f"`{c}` IS NOT NULL" for c in (*keys, "_time"))

    # Rows of the right side come first among equal times, so they count for that time already.
    both = asked.where(open_).unionByName(moments, allowMissingColumns=True)
    within = Window.partitionBy(*keys, "_period").orderBy("_time", F.col("_row").isNotNull())
    met = both.withColumn("latest", F.last("latest", ignorenulls=True).over(within)).where(F.col("_row").isNotNull())

    ends = moments.groupBy(*keys, "_period").agg(F.max("latest").alias("_end"))
    periods = asked.where(open_).select(*keys, "_period").distinct().unionByName(ends, allowMissingColumns=True)
    periods = periods.groupBy(*keys, "_period").agg(F.max("_end").alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.withColumn("_earlier", F.last("_end", ignorenulls=True).over(before)).drop("_end")
    matched = met.join(carried.where("_earlier IS NOT NULL"), [*keys, "_period"], "left")
    found = matched.select("_row", F.coalesce("latest", "_earlier").alias("latest"))
    alone = asked.where(f"NOT coalesce({open_}, false)").select("_row")
    return found.unionByName(alone, allowMissingColumns=True).select("_row.*", "latest")


def tickets_after_orders(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """For every clean ticket, the customer's latest order of the same product at the time when it was opened."""
    asked = tickets.select("source_row", "customer_id", F.col("product_area").alias("product"), "created_date")
    bought = orders.select("customer_id", F.col("product_category").alias("product"), "order_date",
                           F.col("source_row").alias("order_source_row"), "order_id")
    found = join_latest(asked, bought, ("customer_id", "product"), "created_date", "order_date", "order_source_row")
    seconds = F.timestamp_diff("SECOND", F.col("latest.order_date"), F.col("created_date"))
    return found.select("source_row", "latest.order_source_row", "latest.order_id",
                        F.call_function("div", seconds, F.lit(SECONDS_PER_DAY)).alias("days_since_order"))


def repair_customer_links(customers: DataFrame, orders: DataFrame, tickets: DataFrame,
                          tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Raw orders and tickets without a customer whose key, trimmed and lower-cased, is that of exactly one customer id.

    Keys are compared once per distinct text; only the texts that can be repaired meet the rows again.
    """
    plain = lambda c: F.lower(trim_whitespace(c))
    known = customers.where(~is_missing("customer_id", tokens)).select("customer_id").distinct()
    by_plain = (known.groupBy(plain("customer_id").alias("_plain"))
                .agg(F.count(F.lit(1)).alias("_ids"), F.min("customer_id").alias("customer_id")).where("_ids = 1").drop("_ids"))

    def repaired(df: DataFrame, dataset: str, key) -> DataFrame:
        rows = df.where(~is_missing("customer_id", tokens)).select("source_row", F.col("customer_id").alias("exported_id"))
        texts = rows.select("exported_id", key("exported_id").alias("_key")).distinct()
        lost = texts.join(known.withColumnRenamed("customer_id", "_key"), "_key", "left_anti")
        fixes = lost.withColumn("_plain", plain("exported_id")).join(by_plain, "_plain").select("exported_id", "customer_id")
        return rows.join(fixes, "exported_id").select(F.lit(dataset).alias("dataset"), "source_row", "exported_id", "customer_id")

    return (repaired(orders, "billing_orders", lambda c: order_customer_key(c, tokens))
            .unionByName(repaired(tickets, "support_tickets", lambda c: null_if_missing(c, tokens))))
