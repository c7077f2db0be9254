"""Which customers will stop ordering: a logistic model over what was known at a cutoff date.

Everything that describes a customer comes from orders and tickets dated before the cutoff. Whether they ordered again in the
weeks after it is what the model learns, from part of the customers; the others are held out, to measure it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WATCHED_DAYS = 90
#: One customer in this many is held out of learning.
FOLDS = 5
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ("orders", "silence", "span", "pace", "tickets", *[f"orders_{d}" for d in RECENT_DAYS])


def _moment(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def customer_history(orders: DataFrame, tickets: DataFrame, cutoff: date) -> DataFrame:
    """One row of features for every customer key with an order dated before the cutoff."""
    days = F.timestamp_diff("DAY", F.col("order_date"), _moment(cutoff))
    past = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") < _moment(cutoff)))
    recent = [F.count_if(days < d).alias(f"_recent_{d}") for d in RECENT_DAYS]
    ordered = past.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), F.min(days).alias("_last"), F.max(days).alias("_first"), *recent)
    asked = (tickets.where(F.col("customer_id").isNotNull() & (F.col("created_date") < _moment(cutoff)))
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_tickets")))
    span = F.col("_first") - F.col("_last")
    return ordered.join(asked, "customer_id", "left").select(
        "customer_id",
        F.log1p("_n").alias("orders"),
        F.log1p("_last").alias("silence"),
        F.log1p(span).alias("span"),
        # Orders to expect in the watched weeks if the customer goes on as before.
        F.log1p(WATCHED_DAYS * F.col("_n") / (F.col("_first") + 30)).alias("pace"),
        F.log1p(F.coalesce("_tickets", F.lit(0))).alias("tickets"),
        *[F.log1p(f"_recent_{d}").alias(f"orders_{d}") for d in RECENT_DAYS],
    )


def score_lapses(customers: DataFrame, orders: DataFrame, tickets: DataFrame, cutoff: date, working_folder: str) -> DataFrame:
    """``(customer_id, lapsed, held_out, lapse_probability)`` for every customer with an order before the cutoff.

    ``lapsed`` says whether no order is dated within ``WATCHED_DAYS`` days from the cutoff. Nothing dated from the cutoff on
    reaches a held-out customer's score but the outcomes of the customers learnt from. The features are written to
    ``working_folder``, since fitting reads them many times. Where nobody can be learnt from, every score is one half.
    """
    spark = customers.sparkSession
    after = (F.col("order_date") >= _moment(cutoff)) & (F.col("order_date") < _moment(cutoff) + F.make_dt_interval(F.lit(WATCHED_DAYS)))
    back = orders.where(after).select("customer_id").distinct().withColumn("_back", F.lit(True))
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    held_out = F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS)) == 0
    rows = (known.join(customer_history(orders, tickets, cutoff), "customer_id").join(back, "customer_id", "left")
            .select("customer_id", F.col("_back").isNull().alias("lapsed"), held_out.alias("held_out"), *FEATURES))
    rows.write.parquet(working_folder)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spark.read.parquet(working_folder))
    learnt = rows.where(~F.col("held_out")).withColumn("label", F.col("lapsed").cast("double"))
    chance = F.lit(0.5)
    if not learnt.isEmpty():
        rows = LogisticRegression(regParam=1e-3, maxIter=50).fit(learnt).transform(rows)
        chance = vector_to_array("probability")
        # A model that met only one outcome has no second class.
        chance = F.coalesce(F.get(chance, F.lit(1)), F.lit(0.0))
    return rows.select("customer_id", "lapsed", "held_out", chance.alias("lapse_probability"))
