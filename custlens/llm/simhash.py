"""Near-duplicate documents by SimHash, found with masks that miss no pair within the radius.

Bit positions are labelled with vectors over GF(2). For ``radius`` differing bits some non-zero vector is orthogonal
to all their labels, so the mask that it stands for leaves them out: the pair agrees under at least one of the
``2**(radius + 1) - 1`` masks, each of which still compares about half of the 64 bits.
"""

from __future__ import annotations

import re
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.components import connected_components
from custlens.llm.shared import append_columns, checkpointed

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def covering_masks(radius: int) -> list[int]:
    """64-bit masks, as signed numbers, of which one ignores any given ``radius`` bits."""
    labels = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    masks = [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint(text: str, words: int) -> int:
    """Majority bits of the XXH64 hashes of all runs of ``words`` words, as a signed number; 0 without words."""
    from xxhash import xxh64_intdigest

    # In UTF-8 bytes, lower() changes A-Z only.
    data = b" ".join(WORDS.findall(text.encode("utf-8", "replace").lower()))
    if not data:
        return 0
    spaces = np.flatnonzero(np.frombuffer(data, "u1") == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(data)]
    ends = ends[words - 1 :] or ends[-1:]
    counts, total = np.zeros(64, "i8"), len(ends)
    for at in range(0, total, 100_000):
        pieces = zip(starts[at : min(at + 100_000, total)], ends[at : at + 100_000], strict=True)
        hashes = np.array([xxh64_intdigest(data[a:b], 42) for a, b in pieces], "<u8")
        counts += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint)`` for every row; a null text counts as empty."""
    return append_columns(docs, [key], "fingerprint long", lambda: lambda texts: [pa.array([fingerprint(t or "", words) for t in texts], pa.int64())])


def close(a: str, b: str, radius: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= radius


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """``(node, component)`` for the different values of ``fingerprint`` that have another within ``radius`` bits.

    First every value is compared with the smallest one of each bucket it falls into, which joins most of a large
    group by one link a value. Then only buckets that still hold several components are searched, and only pairs
    from different components come out. A large group of near copies thus never yields all its pairs, and no
    link that would join two components is lost.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(covering_masks(radius))])
    rows = prints.select(F.col("fingerprint").alias("fp")).distinct().select("fp", F.explode(masks).alias("b")).select("fp", "b.mask", "b.key")
    shared = rows.groupBy("mask", "key").agg(F.min("fp").alias("least"), F.max("fp").alias("most")).where("least < most").drop("most")
    crowded = checkpointed(rows.join(shared.hint("merge"), ["mask", "key"]))
    stars = crowded.where(F.col("fp") != F.col("least")).where(close("fp", "least", radius)).select(F.col("fp").alias("a"), F.col("least").alias("b"))
    near = checkpointed(connected_components(stars))
    named = crowded.drop("least").join(near.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    mixed = named.groupBy("mask", "key").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 < c2").select("mask", "key")
    left = checkpointed(named.join(mixed.hint("merge"), ["mask", "key"]))
    right = left.select("mask", "key", F.col("fp").alias("fp2"), F.col("component").alias("component2"))
    across = left.join(right.hint("merge"), ["mask", "key"]).where(F.col("component") < F.col("component2")).where(close("fp", "fp2", radius))
    links = across.select(F.col("component").alias("a"), F.col("component2").alias("b"))
    return connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def first_of_groups(prints: DataFrame, radius: int, key: str) -> DataFrame:
    """``(fingerprint, first)``: for every fingerprint, the smallest ``key`` of all that are linked with it."""
    groups = linked_fingerprints(prints, radius).withColumnRenamed("node", "fingerprint")
    least = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    group = F.coalesce("component", "fingerprint").alias("component")
    named = checkpointed(least.join(groups.hint("merge"), "fingerprint", "left").select("fingerprint", "least", group))
    firsts = named.groupBy("component").agg(F.min("least").alias("first"))
    return named.join(firsts.hint("merge"), "component").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits; a component is named by its smallest
    ``doc_id``. Texts without words share the fingerprint 0. Rows without an id are linked like others, but name no
    component: theirs is null if no linked row has an id. Repeated rows stay; columns other than id and text are ignored.
    """
    prints = checkpointed(fingerprints(docs, words))
    named = first_of_groups(prints, radius, "doc_id").withColumnRenamed("first", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``docs`` with exactly one row of each group: that with the smallest id, or of several, the smallest hash of its text.

    Rows without an id come last. Of rows with the same id and text, any one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"))
    keyed = docs.withColumn("__key", key)
    prints = checkpointed(fingerprints(keyed, words, "__key").groupBy("__key", "fingerprint").agg(F.count("*").alias("rows")))
    ranked = prints.join(first_of_groups(prints, radius, "__key").hint("merge"), "fingerprint")
    other = checkpointed(ranked.where("__key <> first OR rows > 1").select("__key", (F.col("__key") == F.col("first")).alias("stays")))
    repeated = keyed.join(other.where("stays").select("__key"), "__key", "left_semi").dropDuplicates(["__key"])
    return keyed.join(other.select("__key"), "__key", "left_anti").select(docs.columns).union(repeated.select(docs.columns))
