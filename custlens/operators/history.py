"""What happened over time: each customer's events in one line, and orders that were exported again with other values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.numbers import exact_parts, number_text, total_of_parts
from custlens.functions.rules import net_revenue
from custlens.functions.text import MISSING_TOKENS, null_if_missing
from custlens.sources.exports import ORDERS_SCHEMA, conform


def customer_timeline(customers: DataFrame, orders: DataFrame, tickets: DataFrame, period: str = "month") -> DataFrame:
    """Signups, orders, and openings and resolutions of tickets of each customer, from the three clean tables.

    Each event tells the customer's revenue up to and including its time, and the tickets open then. Events without a time or a
    customer are left out. A ticket that was resolved before it was created is never open.

    Running totals are formed in one pass per customer and ``period``, so a customer who holds much of a table is spread over
    the periods. What earlier periods add is one row each, and joined afterwards.
    """
    none = F.lit(None)

    def events(df: DataFrame, name: str, at: str, revenue: Column = none, opened: Column = none) -> DataFrame:
        return df.where(F.col(at).isNotNull() & F.col("customer_id").isNotNull()).select(
            "customer_id", F.col(at).alias("event_time"), F.lit(name).alias("event"), "source_row",
            revenue.cast("double").alias("_revenue"), opened.cast("long").alias("_opened"))

    later = F.col("resolved_date") > F.col("created_date")
    counts, closes = F.coalesce(later, F.lit(True)).cast("long"), F.coalesce(later, F.lit(False)).cast("long")
    all_events = (
        events(customers, "signup", "signup_date")
        .unionByName(events(orders, "order", "order_date", revenue=F.col("net_revenue")))
        .unionByName(events(tickets, "ticket_opened", "created_date", opened=counts))
        .unionByName(events(tickets, "ticket_resolved", "resolved_date", opened=-closes))
    )
    parts = exact_parts(F.col("_revenue"))
    names = [*[f"_part{i}" for i in range(len(parts))], "_opened"]
    split = all_events.select("customer_id", F.date_trunc(period, "event_time").alias("_period"), "event_time", "event", "source_row",
                              *[part.alias(name) for part, name in zip(parts, names)], "_opened")

    # The default frame of an ordered window ends with the last row of the same time.
    within = Window.partitionBy("customer_id", "_period").orderBy("event_time")
    running = split.select("customer_id", "_period", "event_time", "event", "source_row", *[F.sum(n).over(within).alias(n) for n in names])
    before = Window.partitionBy("customer_id").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = split.groupBy("customer_id", "_period").agg(*[F.sum(n).alias(n) for n in names])
    earlier = periods.select("customer_id", "_period", *[F.sum(n).over(before).alias(f"{n}_before") for n in names])
    both = [F.coalesce(F.col(n) + F.col(f"{n}_before"), n, f"{n}_before") for n in names]
    return running.join(earlier, ["customer_id", "_period"]).select(
        "customer_id", "event_time", "event", "source_row", total_of_parts(both[:-1]).alias("revenue_to_date"), F.coalesce(both[-1], F.lit(0)).alias("open_tickets"))


def order_corrections(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Raw order rows that repeat an earlier order id with other values, the fields that differ, and both net revenues.

    Each is compared with the first row of its id, which cleaning keeps, as exported; missing values are all equal. The table is
    shuffled once, by order id. Rows of ids that occur once go no further, and a row meets one other, so an id on very many rows
    makes no pairs of them.
    """
    raw = conform(raw, ORDERS_SCHEMA, others=True)
    fields = [c for c in raw.columns if c != "source_row"]
    plain = raw.select("source_row", *[null_if_missing(c, tokens).alias(c) for c in fields]).where("order_id IS NOT NULL")
    same_id = Window.partitionBy("order_id")
    repeated = plain.withColumns({"kept_source_row": F.min("source_row").over(same_id), "_rows": F.count(F.lit(1)).over(same_id)}).where("_rows > 1")
    row = F.struct(*[F.col(f"`{c}`") for c in fields])
    kept = F.collect_list(F.when(F.col("source_row") == F.col("kept_source_row"), row)).over(same_id)
    later = repeated.select("order_id", "source_row", "kept_source_row", row.alias("_later"), kept.alias("_kept")).where("source_row > kept_source_row")
    differs = [F.when(~F.col("_later")[c].eqNullSafe(F.col("_kept")[c]), F.lit(c)) for c in fields]
    revenue = lambda row: net_revenue(number_text(F.col(row)["order_amount"], tokens), number_text(F.col(row)["discount_pct"], tokens))
    return (
        later.withColumn("_kept", F.explode("_kept")).withColumn("changed_fields", F.array_compact(F.array(*differs))).where("size(changed_fields) > 0")
        .select("source_row", "order_id", "kept_source_row", "changed_fields",
                revenue("_kept").alias("kept_net_revenue"), revenue("_later").alias("net_revenue"))
    )
