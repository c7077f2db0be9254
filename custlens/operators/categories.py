"""One spelling for category texts that differ only in case or padding.

The spellings are learnt from the exports: of the texts that are equal once trimmed and lower-cased, the one on most rows
becomes the standard. Different words stay apart, and so do the fields.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.text import MISSING_TOKENS, null_if_missing, trim_whitespace
from custlens.sources.exports import CUSTOMERS_TABLE, ORDERS_TABLE, TICKETS_TABLE

CATEGORY_FIELDS = {
    CUSTOMERS_TABLE: ("region", "segment", "industry", "contract_tier", "country"),
    ORDERS_TABLE: ("currency", "product_category", "sales_channel", "payment_status", "delivery_status", "source_system"),
    TICKETS_TABLE: ("severity", "status", "ticket_type", "product_area", "assigned_team"),
}


def spellings(df: DataFrame, fields: Sequence[str], tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """``(field, exported, standard, rows)`` for every distinct non-missing text of the fields, read in one pass."""
    texts = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), null_if_missing(f, tokens).alias("exported")) for f in fields]))
    counts = (df.select(texts.alias("t")).select("t.*").where(F.col("exported").isNotNull())
              .groupBy("field", "exported").agg(F.count(F.lit(1)).alias("rows")))
    trimmed = counts.withColumn("_text", trim_whitespace("exported")).withColumn("_group", F.lower("_text"))
    # Most rows first, then the first by code point.
    standard = (trimmed.groupBy("field", "_group", "_text").agg(F.sum("rows").alias("_rows"))
                .groupBy("field", "_group").agg(F.min(F.struct(-F.col("_rows"), F.col("_text").alias("standard"))).alias("_first")))
    return trimmed.join(standard, ["field", "_group"]).select("field", "exported", "_first.standard", "rows")


def with_standard_texts(df: DataFrame, found: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``df`` with standard texts in the fields and ``_corrected``, whether any of them changed; all else stays."""
    out, changed = df, F.lit(False)
    wrong = found.where(F.col("exported") != F.col("standard"))
    for field in fields:
        new = wrong.where(F.col("field") == field).select(F.col("exported").alias(field), F.col("standard").alias(f"_new_{field}"))
        out = out.join(new, field, "left")
        changed = changed | F.col(f"_new_{field}").isNotNull()
    texts = {f: F.coalesce(f"_new_{f}", f) for f in fields}
    return out.select(*[texts[c].alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns], changed.alias("_corrected"))
