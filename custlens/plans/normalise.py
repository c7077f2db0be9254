"""Rewriting the three exports with one spelling for each category."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custlens.operators.categories import CATEGORY_FIELDS, spellings, with_standard_texts
from custlens.sources.exports import CUSTOMERS_TABLE, ORDERS_TABLE, TICKETS_TABLE, Exports
from custlens.sources.published import publish


class Normalised(NamedTuple):
    """Every category text with its standard, the folder of each corrected table, and its number of corrected rows."""

    spellings: DataFrame
    folders: dict[str, str]
    corrected_rows: dict[str, int]


def normalise_exports(spark: SparkSession, exports: Exports, root: str) -> Normalised:
    """Publish the spellings, the three tables with standard texts, and the number of corrected rows of each.

    The spellings are read back from where they were published, so that the tables are corrected by what was reported.
    Corrected rows are counted while they are written.
    """
    tables = {CUSTOMERS_TABLE: exports.customers, ORDERS_TABLE: exports.orders, TICKETS_TABLE: exports.tickets}
    found = None
    for name, df in tables.items():
        some = spellings(df, CATEGORY_FIELDS[name]).select(F.lit(name).alias("dataset"), "*")
        found = some if found is None else found.unionByName(some)
    found = spark.read.parquet(publish(found, root, "category_spellings", fmt="parquet"))
    folders, corrected = {}, {}
    for name, df in tables.items():
        seen = Observation(f"corrected {name}")
        standard = with_standard_texts(df, found.where(F.col("dataset") == name), CATEGORY_FIELDS[name])
        counted = standard.observe(seen, F.count_if("_corrected").alias("rows")).drop("_corrected")
        folders[name] = publish(counted, root, name, fmt="parquet")
        corrected[name] = seen.get["rows"]
    publish(spark.createDataFrame(list(corrected.items()), "dataset string, corrected_rows long"), root, "corrected_rows", fmt="parquet")
    return Normalised(found, folders, corrected)
