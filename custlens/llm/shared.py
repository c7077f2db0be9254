"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlens.sources.storage import shared_root

BLOCK = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def held_out(column: str, folds: int, fold: int) -> F.Column:
    """Whether the CRC-32 of the id's text falls into the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with up to about ``size`` bytes in its second column, or with one longer text."""
    part = np.cumsum(np.array(pc.binary_length(batch.column(1)), "i8")) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:], strict=False) if b > a)


def blocks(totals: np.ndarray) -> pd.DataFrame:
    """A flat array of counts cut into rows of ``BLOCK`` values, so that tasks can add them up apart."""
    parts = totals.reshape(-1, BLOCK)
    used = np.flatnonzero(parts.any(axis=1))
    return pd.DataFrame({"block": used.astype("int32"), "counts": [parts[i].astype("<f8").tobytes() for i in used]})


def add_blocks(df: DataFrame, size: int) -> np.ndarray:
    """Sum of the arrays that tasks returned through :func:`blocks`.

    The sum is formed on the executors while rows stream past, one running total a block. The driver gets
    ``size`` numbers however large the corpus is; ``size`` is a model constant, not a corpus size.
    """

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, counts in zip(frame["block"], frame["counts"], strict=True):
                values = np.frombuffer(counts, "<f8")
                sums[block] = sums[block] + values if block in sums else values
        yield pd.DataFrame({"block": np.array(list(sums), "int32"), "counts": [v.tobytes() for v in sums.values()]})

    total = np.zeros(size)
    cut = min(max(size // BLOCK, 1), 64)
    for row in df.repartition(cut, "block").mapInPandas(add, "block int, counts binary").collect():
        total[row.block * BLOCK : (row.block + 1) * BLOCK] += np.frombuffer(row.counts, "<f8")
    return total


def append_columns(
    docs: DataFrame, keep: list[str], fields: str, make: Callable[[], Callable[[list[str | None]], list[pa.Array]]], rows: int = 1000
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and new ones that a function computes from the texts.

    ``make`` is called once a task and returns the function, which gets at most ``rows`` texts at a time. Kept
    columns pass through unchanged, unless a new one has their name.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.fieldNames()]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                found = of(some.column(some.schema.get_field_index("text")).to_pylist())
                yield pa.RecordBatch.from_arrays([*some.columns[: len(keep)], *found], [*keep, *new.fieldNames()])

    read = docs.select(*keep, *[c for c in ("text",) if c not in keep])
    return read.mapInArrow(compute, StructType([read.schema[c] for c in keep] + new.fields))
