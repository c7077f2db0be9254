"""Shards of equal row counts that lie along a Hilbert curve through the rows' metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.llm.shared import checkpointed

BITS = 4
RUNS = 8192


def hilbert_index(point: Sequence[int], bits: int) -> int:
    """Position on the Hilbert curve of a cell of a cube with ``2**bits`` cells a side.

    The coordinates are rotated and mirrored from the coarsest bit down, so that every sub-cube is entered where
    the one before was left; the Gray code of the result, read across the axes, is undone at the end.
    """
    axes, dims = list(point), len(point)
    for level in reversed(range(1, bits)):
        top, low = 1 << level, (1 << level) - 1
        for axis in range(dims):
            if axes[axis] & top:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ axes[axis]) & low
                axes[0] ^= swap
                axes[axis] ^= swap
    gray = 0
    for level in reversed(range(bits)):
        for value in axes:
            gray = gray << 1 | value >> level & 1
    index = 0
    while gray:
        index ^= gray
        gray >>= 1
    return index


def split_points(df: DataFrame, value: Column) -> list:
    """At most ``2**BITS - 1`` values, each of which begins a part, so that parts hold even numbers of the non-null rows.

    The rows below each different value are counted range by range. A value that fills several parts leaves too few
    split points behind it, so the values that follow it are split points until there are enough. Only the first few values of
    every part can be, and only those are collected.
    """
    cells = 2**BITS
    seen = df.where(value.isNotNull()).groupBy(value.alias("v")).agg(F.count("*").alias("n"))
    dealt = checkpointed(seen.repartitionByRange("v").select("v", "n", F.spark_partition_id().alias("range")))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("range").agg(F.sum("n").alias("rows")).select(
        "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    below = F.col("start") + F.sum("n").over(Window.partitionBy("range").orderBy("v")) - F.col("n")
    parts = dealt.join(ranges, "range").select("v", "total", below.alias("below")).withColumn("part", F.expr(f"below * {cells} div total"))
    firsts = parts.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("v"))).where(F.col("place") < cells)
    splits = []
    for row in firsts.orderBy("below").collect():
        if len(splits) < cells - 1 and row["part"] > len(splits):
            splits.append(row["v"])
    return splits


def quantised(df: DataFrame, column: str) -> Column:
    """Number of split points at or below the value: 0 to ``2**BITS - 1``; nulls take 0. Of a text, the first 64 characters count."""
    value = F.substring(column, 1, 64) if df.schema[column].dataType.typeName() == "string" else F.col(column)
    return sum((F.coalesce((value >= F.lit(s)).cast("int"), F.lit(0)) for s in split_points(df, value)), F.lit(0))


def shard_rows(df: DataFrame, dimensions: Sequence[str], key: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, from 0 without gaps).

    The dimensions are quantised, rows are ordered by their cell's place on the Hilbert curve, and the order is
    cut into runs whose lengths differ by one row at most. A file that holds one shard then covers a small box of
    the metadata space, so filters on any of the dimensions skip most files. Rows of one cell follow in the hash
    order of ``key``.

    A cell is split by hash into runs of about one ``RUNS``-th of all rows, so a cell that holds most rows spreads
    over many tasks. Only the table of run sizes, at most ``RUNS`` rows plus one a cell, is broadcast. An empty table
    gives no rows; repeated rows get slots of their own. Existing columns ``shard`` and ``slot`` are replaced.
    """
    cells = 2 ** (BITS * len(dimensions))
    spots = (tuple(c >> BITS * d & 2**BITS - 1 for d in range(len(dimensions))) for c in range(cells))
    curve = F.split(F.lit(",".join(str(hilbert_index(p, BITS)) for p in spots)), ",").cast("array<int>")
    flat = sum((quantised(df, name) * 2 ** (BITS * d) for d, name in enumerate(dimensions)), F.lit(0))
    placed = df.withColumns({"__cell": F.get(curve, flat.cast("int")), "__mix": F.xxhash64(key, *dimensions)})
    sizes = placed.groupBy("__cell").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    split = F.broadcast(sizes.select("__cell", total.alias("total"), F.ceil(F.col("n") * RUNS / total).alias("__cuts")))
    run = placed.join(split, "__cell").withColumn("__run", F.pmod("__mix", "__cuts"))
    before = Window.orderBy("__cell", "__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = run.groupBy("__cell", "__run").agg(F.count("*").alias("n")).select("__cell", "__run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    ordered = run.join(F.broadcast(starts), ["__cell", "__run"])
    place = F.col("__start") + F.row_number().over(Window.partitionBy("__cell", "__run").orderBy("__mix")) - 1
    ranked = ordered.withColumn("__place", place.cast("long")).withColumn("shard", F.expr(f"cast(__place * {shards} div total as int)"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked.withColumn("slot", F.col("__place") - first).drop("__cell", "__mix", "total", "__cuts", "__run", "__start", "__place")
