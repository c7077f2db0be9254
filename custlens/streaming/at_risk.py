"""A kept table of at-risk customers, updated in place as customer records and tickets stream in.

One query reads the customer and ticket streams as a union, so a single writer owns the state.
Each micro-batch adds its tickets to additive per-customer ticket sums, appends its customer rows,
recomputes the risk flag only for the customers it touches, and replaces their rows in the at-risk
table: a customer whose reasons all clear leaves it. The three tables of a batch are written to a
fresh folder and committed together with the batch id; a batch that runs again after a stop finds
its id already committed and does nothing, so no ticket is counted twice. Customers are joined by
merging, never by a broadcast, so none of their rows pass through the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from custlens.functions.rules import risk_flag
from custlens.operators.cleaning import clean_customers, clean_tickets
from custlens.plans.refresh import add_ticket_parts, finish_ticket_parts, ticket_parts
from custlens.sources.exports import CUSTOMERS_SCHEMA, TICKETS_SCHEMA
from custlens.sources.published import publish, read_published
from custlens.sources.storage import new_version

AT_RISK_COLUMNS = ("source_row", "customer_id", "avg_resolution_days", "avg_satisfaction_score", "active_flag")
_TICKET_FIELDS = ("ticket_id", "resolution_days", "satisfaction_score")
_COMMITS_SCHEMA = "round string, batch_id long"


def _state_schemas(spark: SparkSession) -> dict[str, StructType]:
    customers = clean_customers(spark.createDataFrame([], CUSTOMERS_SCHEMA))
    tickets = clean_tickets(spark.createDataFrame([], TICKETS_SCHEMA))
    parts = ticket_parts(tickets)
    flagged = _flag(customers, parts)
    return {"customers": customers.schema, "ticket_parts": parts.schema, "at_risk": flagged.schema}


def _flag(customers: DataFrame, parts: DataFrame) -> DataFrame:
    """At-risk rows among ``customers`` given per-customer ticket parts."""
    means = finish_ticket_parts(parts).select("customer_id", "avg_resolution_days", "avg_satisfaction_score")
    joined = customers.join(means.hint("merge"), "customer_id", "left")
    return (joined.where(risk_flag("avg_satisfaction_score", "avg_resolution_days", "active_flag"))
            .select(*AT_RISK_COLUMNS))


def _committed(spark: SparkSession, root: str):
    marker = read_published(spark, root, "round_commits", _COMMITS_SCHEMA, fmt="parquet")
    return marker.first() if marker is not None else None


def read_state(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The committed state tables (empty before the first batch)."""
    schemas = _state_schemas(spark)
    last = _committed(spark, root)
    if last is None:
        return {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
    return {name: spark.read.schema(schema).parquet(f"{root}/rounds/{last['round']}/{name}")
            for name, schema in schemas.items()}


def _apply(root: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = _committed(spark, root)
        if last is not None and last["batch_id"] >= batch_id:
            return
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            state = read_state(spark, root)
            new_customers = rows.where(F.col("_kind") == "customer").select(*state["customers"].columns)
            delta = ticket_parts(rows.where(F.col("_kind") == "ticket").select("customer_id", *_TICKET_FIELDS))
            customers = state["customers"].unionByName(new_customers)
            parts = add_ticket_parts(state["ticket_parts"], delta)
            affected = (delta.select("customer_id").unionByName(new_customers.select("customer_id"))
                        .where(F.col("customer_id").isNotNull()).distinct().hint("merge"))
            recompute = (customers.join(affected, "customer_id", "left_semi")
                         .unionByName(new_customers.where(F.col("customer_id").isNull())))
            flagged = _flag(recompute, parts.join(affected, "customer_id", "left_semi"))
            kept = state["at_risk"].join(affected, "customer_id", "left_anti").select(*AT_RISK_COLUMNS)
            tables = {"customers": customers, "ticket_parts": parts, "at_risk": kept.unionByName(flagged)}
            round_id = new_version()
            for name, df in tables.items():
                df.write.mode("errorifexists").parquet(f"{root}/rounds/{round_id}/{name}")
            publish(spark.createDataFrame([(round_id, batch_id)], _COMMITS_SCHEMA), root, "round_commits",
                    fmt="parquet")
        finally:
            rows.unpersist()
    return sink


def arrivals(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Clean customer rows and ticket rows in one frame, told apart by ``_kind``."""
    c = clean_customers(customers).withColumn("_kind", F.lit("customer"))
    t = clean_tickets(tickets).select(F.lit("ticket").alias("_kind"), "customer_id", *_TICKET_FIELDS)
    return c.unionByName(t, allowMissingColumns=True)


def apply_batch(root: str):
    """The ``foreachBatch`` function that merges one batch of arrivals into the kept tables."""
    return _apply(root)


def at_risk_customers_stream(customers: DataFrame, tickets: DataFrame, root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Start the query that keeps the at-risk table under ``root`` current."""
    union = arrivals(customers, tickets)
    writer = (union.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .queryName("at_risk_customers").trigger(**(trigger or {"availableNow": True})))
    return writer.foreachBatch(_apply(root)).start()


def read_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """The kept at-risk table as of the last committed batch."""
    return read_state(spark, root)["at_risk"]
