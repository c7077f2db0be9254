"""Keep customer profiles current by merging new export rows instead of rebuilding everything.

State tables under ``<root>``:

* ``kept_orders``: the order key of every order already counted (missing ids as one null key); rounds only add to it,
* ``order_parts`` and ``ticket_parts``: additive per-customer sums and counts,
* ``customers``: the clean customer rows,
* ``profiles``: the published profile table.

All but the first are divided into buckets by customer. A round deduplicates the new orders against the kept keys and rewrites the
buckets of the customers that the new rows touch; the files of all others stay as they are. A commit says which round wrote each
bucket last. A round becomes current when its commit is published, so one that stops half way is never seen and simply runs again.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from custlens.operators.cleaning import clean_customers, clean_tickets, first_raw_orders, typed_orders
from custlens.operators.profiles import attach_metrics, finish_order_summary, order_revenue_parts
from custlens.functions.numbers import exact_sum
from custlens.functions.text import null_if_missing
from custlens.sources.exports import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, TICKETS_SCHEMA
from custlens.sources.published import publish, read_published
from custlens.sources.storage import new_version

BUCKETS = 32
BUCKETED = ("order_parts", "ticket_parts", "customers", "profiles")
#: The bucket number under which a commit lists the rounds that added kept order keys.
KEPT_ORDERS = -1
COMMIT = "bucket int, round string"


def ticket_parts(tickets: DataFrame) -> DataFrame:
    return (
        tickets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("ticket_id").alias("ticket_count"),
             F.sum("resolution_days").alias("days_sum"), F.count("resolution_days").alias("days_n"),
             exact_sum("satisfaction_score").alias("score_sum"), F.count("satisfaction_score").alias("score_n"))
    )


def finish_ticket_parts(parts: DataFrame) -> DataFrame:
    return parts.select(
        "customer_id", F.col("ticket_count").cast("bigint").alias("ticket_count"),
        F.when(F.col("days_n") > 0, F.col("days_sum") / F.col("days_n")).alias("avg_resolution_days"),
        F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n")).alias("avg_satisfaction_score"))


def _add_order_parts(old: DataFrame, delta: DataFrame) -> DataFrame:
    return old.unionByName(delta).groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"), exact_sum("revenue_sum").alias("revenue_sum"),
        F.sum("revenue_n").alias("revenue_n"), F.max("last_order_date").alias("last_order_date"))


def add_ticket_parts(old: DataFrame, delta: DataFrame) -> DataFrame:
    return old.unionByName(delta).groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("ticket_count", "days_sum", "days_n", "score_n")],
        exact_sum("score_sum").alias("score_sum"))


def _profiles(customers: DataFrame, orders: DataFrame, tickets: DataFrame) -> DataFrame:
    return attach_metrics(customers, finish_order_summary(orders), finish_ticket_parts(tickets))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def _spread_bucket(buckets: int) -> Column:
    """Customer rows without an id share no metrics, so they are dealt out by row."""
    return F.pmod(F.coalesce(F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id")), F.col("source_row")), F.lit(buckets)).cast("int")


def _new_parts(customers: DataFrame, orders: DataFrame, tickets: DataFrame) -> dict[str, DataFrame]:
    """What raw rows, whose orders all count, add to the state."""
    return {"order_parts": order_revenue_parts(typed_orders(orders)), "ticket_parts": ticket_parts(clean_tickets(tickets)),
            "customers": clean_customers(customers)}


@cache
def _schemas(spark: SparkSession) -> dict[str, StructType]:
    none = [spark.createDataFrame([], schema) for schema in (CUSTOMERS_SCHEMA, ORDERS_SCHEMA, TICKETS_SCHEMA)]
    parts = _new_parts(*none)
    parts["profiles"] = _profiles(parts["customers"], parts["order_parts"], parts["ticket_parts"])
    return {name: df.schema for name, df in parts.items()} | {"kept_orders": StructType([StructField("order_key", StringType())])}


def committed_rounds(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """The round that wrote each bucket last, and all rounds that added kept order keys; empty before the first commit."""
    marker = read_published(spark, root, "round_commits", COMMIT, fmt="parquet")
    found: dict[int, list[str]] = {}
    for row in marker.collect() if marker is not None else ():
        found.setdefault(row["bucket"], []).append(row["round"])
    return found


def read_state(spark: SparkSession, root: str, name: str, buckets: list[int] | None = None) -> DataFrame:
    """A state table as of the last commit, or some of its buckets; only their files are read."""
    rounds = committed_rounds(spark, root)
    if not rounds:
        raise FileNotFoundError(f"No committed refresh round under {root}")
    schema = _schemas(spark)[name]
    if name == "kept_orders":
        return spark.read.schema(schema).parquet(*[f"{root}/{name}/round={r}" for r in rounds[KEPT_ORDERS]])
    written: dict[str, list[int]] = {}
    for bucket, (last,) in ((b, r) for b, r in rounds.items() if b != KEPT_ORDERS):
        if buckets is None or bucket in buckets:
            written.setdefault(last, []).append(bucket)
    if not written:
        return spark.createDataFrame([], schema)
    placed = StructType(schema.fields + [StructField("round", StringType()), StructField("bucket", IntegerType())])
    files = spark.read.schema(placed).option("basePath", f"{root}/{name}").parquet(*[f"{root}/{name}/round={r}" for r in written])
    current = reduce(Column.__or__, [(F.col("round") == r) & F.col("bucket").isin(b) for r, b in written.items()])
    return files.where(current).select(*schema.names)


def write_round(spark: SparkSession, root: str, new_customers: DataFrame, new_orders: DataFrame, new_tickets: DataFrame,
                buckets: int = BUCKETS) -> dict[int, list[str]]:
    """Write what a round changes, next to the current state; returns the commit that would make it current."""
    rounds, round_id = committed_rounds(spark, root), new_version()
    firsts = first_raw_orders(new_orders).withColumn("order_key", null_if_missing("order_id"))
    if rounds:
        buckets = len(rounds) - 1
        kept = read_state(spark, root, "kept_orders")
        firsts = firsts.join(kept, firsts["order_key"].eqNullSafe(kept["order_key"]), "left_anti")
    new = f"{root}/new_rows/round={round_id}"
    firsts.write.parquet(f"{new}/orders")
    fresh = spark.read.parquet(f"{new}/orders")
    fresh.select("order_key").write.parquet(f"{root}/kept_orders/round={round_id}")
    parts = _new_parts(new_customers, fresh.drop("order_key"), new_tickets)
    # Written once, since the buckets to rewrite depend on them and so does what they then hold.
    for name, df in parts.items():
        df.write.parquet(f"{new}/{name}")
        parts[name] = spark.read.schema(df.schema).parquet(f"{new}/{name}")

    touched = list(range(buckets))
    if rounds:
        by_bucket = [parts[name].select(_bucket(buckets).alias("b")) for name in ("order_parts", "ticket_parts")]
        by_bucket.append(parts["customers"].select(_spread_bucket(buckets).alias("b")))
        touched = [r["b"] for r in reduce(DataFrame.unionByName, by_bucket).distinct().collect()]
        old = {name: read_state(spark, root, name, touched) for name in parts}
        parts = {"order_parts": _add_order_parts(old["order_parts"], parts["order_parts"]),
                 "ticket_parts": add_ticket_parts(old["ticket_parts"], parts["ticket_parts"]),
                 "customers": old["customers"].unionByName(parts["customers"])}
    parts["profiles"] = _profiles(parts["customers"], parts["order_parts"], parts["ticket_parts"])
    for name in BUCKETED:
        bucket = _bucket(buckets) if name.endswith("parts") else _spread_bucket(buckets)
        (parts[name].withColumn("bucket", bucket).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{root}/{name}/round={round_id}"))
    return rounds | {b: [round_id] for b in touched} | {KEPT_ORDERS: [*rounds.get(KEPT_ORDERS, []), round_id]}


def commit_round(spark: SparkSession, root: str, rounds: dict[int, list[str]]) -> None:
    """Make a written round current."""
    rows = [(bucket, r) for bucket, some in rounds.items() for r in some]
    publish(spark.createDataFrame(rows, COMMIT).coalesce(1), root, "round_commits", fmt="parquet")


def start_profiles(spark: SparkSession, root: str, customers: DataFrame, orders: DataFrame, tickets: DataFrame,
                   buckets: int = BUCKETS) -> None:
    """Build and commit the first round from the rows available now. Each round rewrites whole buckets, so the more
    customers there are, the more buckets they should have."""
    commit_round(spark, root, write_round(spark, root, customers, orders, tickets, buckets))


def merge_new_rows(spark: SparkSession, root: str, new_customers: DataFrame, new_orders: DataFrame, new_tickets: DataFrame) -> None:
    """Merge newly arrived raw rows into the profiles and commit the result as a new round."""
    commit_round(spark, root, write_round(spark, root, new_customers, new_orders, new_tickets))


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profile table of the newest committed round."""
    return read_state(spark, root, "profiles")
