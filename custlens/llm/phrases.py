"""Phrases whose words occur together far more often than chance would have it.

The corpus is divided into a few shards. A phrase that reaches the support in the whole corpus must reach a proportional part of it in one
shard at least, so each shard is mined for the phrases that do, and only their union is counted in all texts. Mining works on
hashes, which can only let too many phrases through; the counts themselves are those of whole phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.llm.shared import checkpointed, text_slices

SHARDS = 8
#: Bytes of text whose phrases one task merges.
MERGED = 8_000_000
FILTER_BITS = 27
#: Bits that tell the phrases of a range apart; phrases that they confuse are counted in full later.
KEY_BITS = 28
#: Bytes of text that a task reads at once.
CHUNK = 500_000
#: Phrase occurrences, and whole phrases, that a task holds before it passes them on.
HELD = 4_000_000
HELD_TEXTS = 200_000

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
KIND = np.zeros(256, "u1")
KIND[list(SPACES)] = 1
KIND[list(BREAKS)] = 2
LOWER = bytes(range(256)).lower()
STEP = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


class Grams(NamedTuple):
    """Occurrences of all phrases of ``words`` words: their hashes, and where each starts and ends in the bytes."""

    words: int
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class PhraseReader:
    """Finds all phrases of up to ``longest`` words; the powers that its hashes need are kept between calls."""

    def __init__(self, longest: int):
        self.longest = longest
        self.up = self.down = np.ones(1, "u8")

    def _powers(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            for name, base in (("up", STEP), ("down", pow(STEP, -1, 1 << 64))):
                steps = np.full(size + size // 4, base, "u8")
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype="u8"))
        return self.up[:size], self.down

    def read(self, texts: pa.Array, salts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, list[Grams]]:
        """The lower-cased bytes, where each text ends in them, its number of words, and all phrases; equal phrases of
        texts with different salts differ."""
        encoded = texts.cast(pa.binary()).to_pylist()
        joined = (b"\n".join(encoded) + b"\n").translate(LOWER)
        data = np.frombuffer(joined, "u1")
        kind = KIND[data]
        edge = np.flatnonzero(np.diff((kind > 0).astype("i1"), prepend=1))
        start, end = edge[::2], edge[1::2]
        up, down = self._powers(len(data))
        total = np.zeros(len(data) + 1, "u8")
        np.cumsum((data.astype("u8") + np.uint64(1)) * up, out=total[1:])
        # The inverse power makes a word's hash the same wherever it stands.
        word = _mixed((total[end] - total[start]) * down[start])
        bounds = np.cumsum([len(e) + 1 for e in encoded])
        text = np.searchsorted(bounds, start, "right")
        piece = np.cumsum(kind == 2)[start]
        key, grams = _mixed(word ^ salts[text]), []
        for size in range(1, self.longest + 1):
            if size > 1:
                key = _mixed(key[:-1] * np.uint64(STEP) + word[size - 1 :])
            whole = piece[size - 1 :] == piece[: max(len(piece) - size + 1, 0)]
            grams.append(Grams(size, key[whole], start[: len(whole)][whole], end[size - 1 :][whole]))
        return joined, bounds, np.bincount(text, minlength=len(texts)), grams


def _salts(langs: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(langs, categorize=True)


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1]))


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = _firsts(keys)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _packed(keys: np.ndarray) -> bytes:
    """Rising 32-bit keys as the gaps between them. Equal bytes of all gaps stand together, so that shuffles compress them."""
    return np.diff(keys, prepend=keys.dtype.type(0)).view("u1").reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(packed, "u1").reshape(4, -1).T).view("<u4")
    return np.cumsum(gaps.reshape(-1), dtype="u4")


def frequent_in_shards(keys: np.ndarray, shards: np.ndarray, counts: np.ndarray, support: int) -> np.ndarray:
    """The phrases of at least ``support`` occurrences that a shard finds frequent at its part of the support.

    Keys have up to 32 bits. Key, shard and count are sorted as one number; a count matters no further than the support, below 2**29.
    """
    rows = keys.astype("u8") << np.uint64(32)
    rows |= shards.astype("u8") << np.uint64(29)
    rows |= np.minimum(counts, support).astype("u8")
    rows.sort()
    local = _firsts(rows >> np.uint64(29))
    keys = rows[local]
    keys >>= np.uint64(32)
    rows &= np.uint64((1 << 29) - 1)
    found = np.add.reduceat(rows, local)
    del rows, local
    first = _firsts(keys)
    frequent = np.maximum.reduceat(found, first) >= -(-support // SHARDS)
    frequent &= np.add.reduceat(found, first) >= support
    return keys[first[frequent]]


def mine_shards(texts: DataFrame, support: int, longest: int) -> np.ndarray:
    """A filter of ``2**FILTER_BITS`` bits with the hash of each phrase that may be frequent.

    Tasks count the phrases of their texts, and pass them on in ranges of hashes: a range's share of all texts
    is about ``MERGED`` bytes. Its size is the filter's only bound: if it fills up, more phrases are counted, none fewer.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(-(-size // MERGED) - 1, 0).bit_length(), FILTER_BITS - 3)
    enough = np.min_scalar_type(support)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        reader, shard, held = PhraseReader(longest), TaskContext.get().partitionId() % SHARDS, []

        def ranges() -> pa.RecordBatch:
            keys = np.concatenate(held)
            held.clear()
            keys >>= np.uint64(64 - KEY_BITS - bits)
            keys.sort()
            first = _firsts(keys)
            counts = np.minimum(np.diff(first, append=len(keys)), support).astype(enough)
            keys = keys[first]
            edge = np.searchsorted(keys, np.arange((1 << bits) + 1).astype("u8") << np.uint64(KEY_BITS))
            some, low = np.flatnonzero(np.diff(edge)), (keys & np.uint64((1 << KEY_BITS) - 1)).astype("<u4")
            parts = [slice(edge[i], edge[i + 1]) for i in some]
            columns = [pa.array(some, pa.int32()), pa.array([shard] * len(some), pa.int32()), pa.array([_packed(low[p]) for p in parts], pa.binary())]
            return pa.RecordBatch.from_arrays([*columns, pa.array([counts[p].tobytes() for p in parts], pa.binary())], ["range", "shard", "keys", "counts"])

        for batch in batches:
            for part in text_slices(batch, CHUNK):
                held += [g.key for g in reader.read(part.column(1), _salts(part.column(0).to_numpy(zero_copy_only=False)))[3]]
                if sum(map(len, held)) > HELD:
                    yield ranges()
        if sum(map(len, held)):
            yield ranges()

    def merge(rows: pa.Table) -> pa.Table:
        packed = rows["keys"].to_pylist()
        shards = np.repeat(rows["shard"].to_numpy().astype("u1"), [len(p) // 4 for p in packed])
        keys, counts = np.concatenate([_unpacked(p) for p in packed]), np.frombuffer(b"".join(rows["counts"].to_pylist()), enough)
        slots = np.zeros(1 << FILTER_BITS - bits, bool)
        slots[frequent_in_shards(keys, shards, counts, support) >> np.uint64(KEY_BITS + bits - FILTER_BITS)] = True
        return pa.table({"range": rows["range"][:1], "bits": pa.array([np.packbits(slots).tobytes()], pa.binary())})

    counted = texts.select("lang", "text").mapInArrow(count, "range int, shard int, keys binary, counts binary")
    merged = counted.groupBy("range").applyInArrow(merge, "range int, bits binary").toArrow()
    found = np.zeros((1 << bits, (1 << FILTER_BITS - bits) // 8), "u1")
    for at, some in zip(merged["range"].to_pylist(), merged["bits"], strict=True):
        found[at] = np.frombuffer(some.as_buffer(), "u1")
    return found.reshape(-1)


def count_phrases(texts: DataFrame, candidates: np.ndarray, support: int, longest: int) -> DataFrame:
    """``(lang, phrase, words, n)``: exact counts of the phrases that pass the filter and reach ``support``, and for each
    language a row with an empty phrase that counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, known, rows, hits = PhraseReader(longest), np.zeros(0, "u8"), [], []

        def totals() -> pa.RecordBatch:
            keys, counts = _counted(np.concatenate([k for k, _ in hits]), np.concatenate([c for _, c in hits]))
            names = np.concatenate([k for k, *_ in rows])
            order = np.argsort(names)
            lists = [[x for row in rows for x in row[i]] for i in (1, 2, 3)]
            langs, phrases, words = (pa.array(x, kind).take(pa.array(order)) for x, kind in zip(lists, (pa.string(), pa.string(), pa.int32()), strict=True))
            return pa.RecordBatch.from_arrays([langs, phrases, words, pa.array(counts)], ["lang", "phrase", "words", "n"])

        for part in (p for b in batches for p in text_slices(b, CHUNK)):
            langs = part.column(0).to_numpy(zero_copy_only=False)
            joined, bounds, words, grams = reader.read(part.column(1), _salts(langs))
            every = pd.Series(words).groupby(langs).sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array(every.index, pa.string()), pa.array([""] * len(every)), pa.array([0] * len(every), pa.int32()), pa.array(every.to_numpy("i8"))],
                ["lang", "phrase", "words", "n"],
            )
            for size, key, start, end in grams:
                slot = key >> np.uint64(64 - FILTER_BITS)
                may = np.flatnonzero(candidates[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype("u1") & 1)
                keys, first, counts = np.unique(key[may], return_index=True, return_counts=True)
                hits.append((keys, counts))
                at = np.searchsorted(known, keys)
                new = known[np.minimum(at, len(known) - 1)] != keys if len(known) else np.ones(len(keys), bool)
                at = may[first[new]]
                found = [joined[a:b].decode("utf-8").replace("\t", " ") for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
                found = [" ".join(filter(None, f.split(" "))) if "  " in f else f for f in found]
                rows.append((keys[new], langs[np.searchsorted(bounds, start[at], "right")], found, [size] * len(found)))
                known = np.sort(np.concatenate([known, keys[new]]))
            if len(known) > HELD_TEXTS or sum(len(k) for k, _ in hits) > HELD:
                yield totals()
                known, rows, hits = known[:0], [], []
        if hits:
            yield totals()

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(f"n >= {support} OR words = 0")


def collocations(docs: DataFrame, support: int, longest: int, absorb_percent: int, most: int) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``most`` best phrases of 2 to ``longest`` words.

    Texts are cut into pieces at punctuation and line breaks, and pieces into words at spaces and tabs; A-Z are lower-cased.
    ``a`` counts a phrase's occurrences within pieces, and ``support`` is the least that counts. Cut in two, its first part
    occurs ``l`` times and the rest ``r`` times: the score is the whole part of ``1000000 * a * a / (l * r)`` for the cut where it
    is lowest, the first of equal ones. ``n`` counts the language's words. A phrase goes if a longer frequent one contains it and
    occurs at least ``absorb_percent`` percent as often. Equal scores are ordered by ``a``, largest first, then by phrase.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time; other columns are
    ignored. Texts without words and empty tables give no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text")).where("text IS NOT NULL")
    counted = checkpointed(count_phrases(texts, mine_shards(texts, support, longest), support, longest))
    parts = counted.where("words > 0").select("lang", "phrase", "n")
    phrases = counted.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "a", "words", "w", cut).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("words")), " ").alias("right"),
    )
    left, right = (parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    wide = {c: f"cast({c} AS decimal(16,0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({wide['a']} * {wide['a']})) div ({wide['l']} * {wide['r']})")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a")
    scored = scored.agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Every shorter phrase inside a frequent one, with the count of the most frequent phrase around it.
    spans = F.expr("flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), i -> array_join(slice(w, i, s), ' '))))")
    inner = phrases.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").where(f"around IS NULL OR 100 * around < {absorb_percent} * a").drop("around")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    words = counted.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
