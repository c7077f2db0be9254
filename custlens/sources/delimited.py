"""Headered comma-separated text: reading exports and publishing results.

Reading declares the schema (never inferred) and checks it against the header. Fields keep their
bytes, padding included; quoted fields may hold commas, quotes, tabs and line breaks (the latter
need ``multi_line=True``, which reads each file in one task). Missing-value tokens become null.

Writing keeps padding, doubles embedded quotes, writes null as an empty field and empty text as
``""``, so a round trip keeps null distinct from empty text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from custlens.functions.text import MISSING_TOKENS, null_if_missing
from custlens.sources.exports import conform

READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # An unquoted empty field reads as this token (and so as null); a quoted "" stays empty text.
    "nullValue": "\u0000",
}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read headered CSV files (a file, folder or glob) with a declared schema, values as written."""
    return spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).schema(schema).csv(path)


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` with ``source_row`` in the order of file names, and of the rows in each file.

    A row is numbered by where its split of the file begins plus its place in the split. Rows take a byte or more, so
    numbers never meet. Finding the first row of every split reads the files a second time.
    """
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_id"))
    # One row per split, so ranking the files stays small, and every task can hold the result.
    splits = placed.groupBy("_file", "_start").agg(F.min("_id").alias("_first")).withColumn(
        "_file_no", F.dense_rank().over(Window.orderBy("_file")) - 1)
    number = F.shiftleft(F.col("_file_no").cast("long"), 40) + F.col("_start") + F.col("_id") - F.col("_first")
    return placed.join(F.broadcast(splits), ["_file", "_start"]).select(number.alias("source_row"), *df.columns)


def read_text_export(spark: SparkSession, path: str | list[str], schema: StructType,
                     tokens: Iterable[str] = MISSING_TOKENS, multi_line: bool = True, others: bool = False) -> DataFrame:
    """Read a raw export as text; every missing-value token (and an empty field) becomes null.

    An export without a ``source_row`` column gets one that follows the order of its rows. With ``others``, the columns may come
    in any order and may lack some of the schema's; those that it doesn't name follow as text.
    """
    header = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path).columns
    if others:
        known = {f.name: f for f in schema.fields}
        unknown = [StructField(c, StringType()) for c in header if c not in known]
        df = read_delimited(spark, path, StructType([known.get(c, StructField(c, StringType())) for c in header]), multi_line)
        df = conform(df if "source_row" in header else _numbered(df), schema, others=True)
        schema = StructType(schema.fields + unknown)
    elif "source_row" in schema.names and "source_row" not in header:
        df = _numbered(read_delimited(spark, path, StructType([f for f in schema if f.name != "source_row"]), multi_line))
    else:
        df = read_delimited(spark, path, schema, multi_line)
    return df.select(
        [null_if_missing(f.name, tokens).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
         for f in schema.fields]
    )


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered UTF-8 CSV into a new folder ``path`` (fails if it exists)."""
    df.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)
