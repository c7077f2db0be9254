"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

The lines' sets of five-word shingles are joined by similarity. Each set is ordered by how rare its members are in the
corpus; two sets can only be similar enough if they share one of their first few members, so only these are compared.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.llm.shared import checkpointed

RARITY_SLOTS = 1 << 16
FILTER_BITS = 26
SHINGLE = "get(words, i), get(words, i + 1), get(words, i + 2), get(words, i + 3), get(words, i + 4)"
STARTS = "sequence(0, greatest(size(words) - 5, 0))"


def line_words(texts: DataFrame) -> DataFrame:
    """``(doc, hash, line, words, id)`` for every line with a word; lines of the same words have the same id.

    Case of A-Z and the kind of white space don't count.
    """
    plain = F.translate("text", string.ascii_uppercase + "\t\v\f\r", string.ascii_lowercase + "    ")
    lines = texts.select("doc", "hash", F.posexplode(F.split(plain, "\n")).alias("line", "plain")).where("trim(plain) <> ''")
    words = lines.select("doc", "hash", "line", F.array_remove(F.split("plain", " "), "").alias("words"))
    return words.withColumn("id", F.xxhash64("words"))


def _rarity_slot(shingle: Column) -> Column:
    return shingle.bitwiseAND(RARITY_SLOTS - 1).cast("int")


def shingle_rarity(lines: DataFrame) -> Column:
    """An array with the rank, from 0 for rare to 127, of each hash slot that shingles fall into."""
    slots = lines.select("words", F.explode(F.expr(STARTS)).alias("i")).select(_rarity_slot(F.expr(f"xxhash64({SHINGLE})")).alias("slot"))
    counts = np.zeros(RARITY_SLOTS, "i8")
    found = slots.groupBy("slot").count().toArrow()
    counts[found["slot"].to_numpy()] = found["count"].to_numpy()
    ranks = np.empty(RARITY_SLOTS, "i8")
    ranks[np.argsort(counts, kind="stable")] = np.arange(RARITY_SLOTS) * 128 // RARITY_SLOTS
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")


def _slots(of: Column) -> list[Column]:
    mixed, mask = F.xxhash64(of), (1 << FILTER_BITS) - 1
    return [mixed.bitwiseAND(mask), F.shiftrightunsigned(mixed, FILTER_BITS).bitwiseAND(mask)]


def id_filter(ids: DataFrame) -> DataFrame:
    """One row with a Bloom filter of fixed size over the column ``id``, for :func:`may_hold`."""
    slots = ids.select(F.explode(F.array(*_slots(F.col("id")))).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    found = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, "i8")
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return ids.sparkSession.createDataFrame(pa.table({"bits": pa.array([bits], pa.list_(pa.int64()))}))


def may_hold(bits: DataFrame, of: Column) -> Column:
    """Whether the filter may hold a value; true for all that it was made from."""
    word = lambda slot: F.get(bits.scalar(), F.shiftright(slot, 6).cast("int"))
    first, second = (F.getbit(word(s), s.bitwiseAND(63).cast("int")) == 1 for s in _slots(of))
    return first & second


def shared_shingles(lines: DataFrame) -> DataFrame:
    """``(key, id)``: shingles among the first members of two different lines, with short hashes of these lines' ids.

    Of n distinct shingles, sets with a similarity of 0.8 share one of the rarest n - ceil(0.8 n) + 1.
    """
    rank = shingle_rarity(lines)
    hashes = lines.select(F.hash("id").alias("id"), F.expr(f"transform({STARTS}, i -> xxhash64({SHINGLE}))").alias("hashes"))
    key = lambda h: F.shiftleft(F.get(rank, _rarity_slot(h)), 56).bitwiseOR(F.shiftrightunsigned(h, 8))
    sets = hashes.select("id", F.sort_array(F.array_distinct(F.transform("hashes", key))).alias("keys"))
    first = sets.select("id", F.explode(F.expr("slice(keys, 1, size(keys) - (4 * size(keys) + 4) div 5 + 1)")).alias("key"))
    same = Window.partitionBy("key")
    return first.withColumns({"a": F.min("id").over(same), "b": F.max("id").over(same)}).where("a <> b").select("key", "id").distinct()


def kept_lines(docs: DataFrame) -> DataFrame:
    """``(doc, hash, kept)``: for each document, by id and text hash, the numbers of the lines that stay, from 0.

    Only lines that share a rare shingle with another one are compared; a filter of fixed size picks them from the texts.
    The join asks whether an earlier similar line exists, so a large group of similar lines gives one row a line and
    never its pairs. When the filter fills up, more lines are compared, none fewer.
    """
    texts = docs.where("text IS NOT NULL").select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("hash"), "text"
    )
    lines = line_words(texts)
    shared = checkpointed(shared_shingles(lines))
    # Shingles that the very same lines share say the same; one of them is enough.
    members = F.count("*").alias("c"), F.bit_xor(F.xxhash64("id")).alias("x"), F.min("id").alias("a"), F.max("id").alias("b")
    telling = shared.groupBy("key").agg(*members).groupBy("c", "x", "a", "b").agg(F.min("key").alias("key")).select("key")
    # Short hashes are enough to compare two sets.
    hashes = F.array_distinct(F.expr(f"transform({STARTS}, i -> hash({SHINGLE}))"))
    some = lines.withColumn("keys", F.when(may_hold(id_filter(shared.select("id").distinct()), F.hash("id")), hashes))
    sets = checkpointed(some.groupBy("id").agg(F.min(F.struct("doc", "hash", "line")).alias("first"), F.any_value("keys").alias("keys")))
    near = sets.where("keys IS NOT NULL").withColumn("short", F.hash("id"))
    a = shared.join(telling, "key").withColumnRenamed("id", "short").join(near, "short").select("key", "id", "first", "keys")
    # Both sides read the same columns, so that Spark shuffles them once.
    similar = F.expr("""a.key = b.key AND b.first < a.first AND a.id <> b.id
        AND 5 * size(a.keys) >= 4 * size(b.keys) AND 5 * size(b.keys) >= 4 * size(a.keys)
        AND 9 * size(array_intersect(a.keys, b.keys)) >= 4 * (size(a.keys) + size(b.keys))""")
    matched = a.alias("a").join(a.alias("b"), similar, "left_semi").select("id").distinct()
    kept = sets.select("id", "first").join(matched, "id", "left_anti")
    return kept.groupBy("first.doc", "first.hash").agg(F.collect_list("first.line").alias("kept"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines whose shingles equal those of an earlier line or have a Jaccard similarity of 0.8 to them.

    Earlier means a smaller ``doc_id``, then a smaller line number; documents without an id come last. Lines without
    words stay. No row is dropped: a document whose lines all repeat is left with an empty text. Rows with the same id and
    text count as one document and stay alike. Null texts stay null; other columns stay as they are.
    """
    keyed = docs.withColumns({"__doc": F.coalesce("doc_id", F.lit(2**63 - 1)), "__hash": F.xxhash64("text")})
    kept = kept_lines(docs).select(F.col("doc").alias("__doc"), F.col("hash").alias("__hash"), F.col("kept").alias("__kept"))
    stays = lambda line, i: ~line.rlike(r"\S") | F.coalesce(F.array_contains("__kept", i), F.lit(False))
    text = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    return keyed.join(kept, ["__doc", "__hash"], "left").withColumn("text", text).select(docs.columns)
