"""Text exports whose files differ in their columns, because the exporting system changed over time."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.sources.delimited import read_text_export
from custlens.sources.exports import CUSTOMERS_TABLE, ORDERS_TABLE, SCHEMA_OF_TABLE, TICKETS_TABLE, Exports, conform


def column_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of each header among headered CSV files. Column names must hold no line breaks.

    A pass over the files as text finds their first lines; one row per file reaches the caller, as in a listing of the folder.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.struct(
        F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    first = lines.groupBy("file").agg(F.min(F.struct("place", "value"))["value"].alias("header"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file").toLocalIterator():
        layouts.setdefault(tuple(next(csv.reader([row.header]))), []).append(row.file)
    return layouts


def read_changing_export(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """One export from files with different columns, or the same ones in another order.

    The result has the columns of the export's schema, and then all others in alphabetical order; a column that a file lacks is
    null in its rows. Every file must have ``source_row``, and at least one ``customer_id``.
    """
    layouts = column_layouts(spark, path)
    if not any("customer_id" in header for header in layouts):
        raise ValueError(f"No file of {table} at {path} has a column customer_id.")
    for header, files in layouts.items():
        if "source_row" not in header:
            raise ValueError(f"{files[0]} of {table} has no column source_row, which orders the rows of all files.")
    schema, whole = SCHEMA_OF_TABLE[table], None
    for _, files in sorted(layouts.items()):
        some = read_text_export(spark, files, schema, multi_line=multi_line, others=True)
        whole = some if whole is None else whole.unionByName(some, allowMissingColumns=True)
    others = sorted(set(whole.columns) - set(schema.names))
    return conform(whole.select(*schema.names, *[F.col(f"`{c}`") for c in others]), schema, others=True)


def load_changing_sources(spark: SparkSession, folder: str, multi_line: bool = True) -> Exports:
    """The three exports of ``folder``, each from the folders or files whose names begin with the table's."""
    return Exports(*[read_changing_export(spark, f"{folder.rstrip('/')}/{table}*", table, multi_line)
                     for table in (CUSTOMERS_TABLE, ORDERS_TABLE, TICKETS_TABLE)])
