"""Benchmark passages in training documents, found by spaced seeds.

A seed compares some of the words in a short window and ignores the others, so it still hits where a few words were
replaced. Every hit is checked by laying the benchmark passage over the document there and counting equal words in every
window around the hit.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from custlens.llm.shared import append_columns

#: Scripts without spaces between words count by character: Thai and Lao, kana, Han.
UNSPACED = "\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(rf"[^\W_{UNSPACED}]+|[{UNSPACED}](?<=\w)")
#: Word positions that each seed compares.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 5, 6, 9))
#: Passages of three or four words are compared whole. One or two words are no evidence of a copy.
WHOLE = ((0, 1, 2), (0, 1, 2, 3))
#: Words that are compared at once; shorter passages are compared whole.
WINDOW = 64
OVERLAP = 0.8
BLOCK_BYTES = 32_000_000
SLOTS = 20
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], "u8")


def seed_keys(ids: np.ndarray, seed: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Places where all compared words are known, and the hashes of those words."""
    size = max(len(ids) - seed[-1], 0)
    key, known = np.zeros(size, "u8"), np.ones(size, bool)
    for offset, factor in zip(seed, FACTORS[: len(seed)], strict=True):
        some = ids[offset : offset + size]
        known &= some > 0
        key += some.astype("u8") * factor
    at = np.flatnonzero(known)
    key = key[at]
    return at, (key ^ (key >> np.uint64(31))) * FACTORS[0]


class Passages:
    """Benchmark passages, one behind the other, and their seeds."""

    def __init__(self, rows: list[Row]):
        self.vocabulary: dict[str, int] = {}
        self.items, flat, gap = [], [], [0] * SEEDS[-1][-1]
        begins, ends = [], []
        for item_id, text in rows:
            words = WORDS.findall((text or "").lower())
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            if ids:
                self.items.append(item_id)
                begins.append(len(flat))
                flat += ids
                ends.append(len(flat))
                flat += gap
        self.words, self.begins, self.ends = np.array(flat, "i4"), np.array(begins, "i8"), np.array(ends, "i8")
        self.seeds = []
        for seed in SEEDS + WHOLE:
            at, keys = seed_keys(self.words, seed)
            if seed in WHOLE:
                short = np.isin(at, self.begins[self.ends - self.begins == len(seed)])
                at, keys = at[short], keys[short]
            if not len(at):
                continue
            order = np.argsort(keys, kind="stable")
            slots = np.zeros(1 << SLOTS, bool)
            slots[keys >> np.uint64(64 - SLOTS)] = True
            self.seeds.append((seed, keys[order], at[order], slots))

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text, the passages that it holds and the share of their words that are equal."""
        # No window that is compared around a hit in one text reaches the next text.
        gap = np.zeros(2 * WINDOW, "i4")
        found = [WORDS.findall((t or "").lower()) for t in texts]
        ids = np.concatenate([gap, *(x for w in found for x in (np.fromiter(map(self.vocabulary.get, w, repeat(0)), "i4", len(w)), gap))])
        ends = np.cumsum([len(w) + len(gap) for w in found])
        hit_places = [np.zeros((0, 3), "i8")]
        for seed, keys, places, slots in self.seeds:
            at, mine = seed_keys(ids, seed)
            some = slots[mine >> np.uint64(64 - SLOTS)]
            at, mine = at[some], mine[some]
            first, last = np.searchsorted(keys, mine), np.searchsorted(keys, mine, "right")
            count = last - first
            hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            # Hits with the same shift between text and passage, and in the same stretch of the passage, are checked together.
            place = places[hit]
            item = np.searchsorted(self.begins, place, "right") - 1
            stretch = place - (place - self.begins[item]) % WINDOW
            hit_places.append(np.column_stack([np.repeat(at, count) - place, stretch, item]))
        hits: list[dict[int, float]] = [{} for _ in texts]
        checks = np.unique(np.concatenate(hit_places), axis=0)
        for begin in range(0, len(checks), 10_000):
            shift, stretch, item = checks[begin : begin + 10_000].T
            # All words of the windows that touch the stretch.
            place = stretch[:, None] + np.arange(1 - WINDOW, 2 * WINDOW - 1)
            within = (place >= self.begins[item][:, None]) & (place < self.ends[item][:, None])
            over = ids[np.clip(place + shift[:, None], 0, len(ids) - 1)]
            equal = within & (over > 0) & (over == self.words[np.clip(place, 0, len(self.words) - 1)])
            length = np.minimum(self.ends[item] - self.begins[item], WINDOW)
            some = np.flatnonzero(equal.sum(1) >= OVERLAP * length)
            sums = np.pad(equal[some].cumsum(1), ((0, 0), (1, 0)))
            first = np.arange(2 * WINDOW - 1)
            share = (np.take_along_axis(sums, first + length[some, None], 1) - sums[:, first]) / length[some, None]
            best = share.argmax(1)
            for k, window, x in zip(some, best, share[np.arange(len(some)), best], strict=True):
                if x >= OVERLAP:
                    middle = place[k, window] + shift[k] + length[k] // 2
                    mine, name = hits[int(np.searchsorted(ends, middle - len(gap), "right"))], self.items[item[k]]
                    mine[name] = max(mine.get(name, 0.0), float(x))
        return [[{"item_id": i, "overlap": x} for i, x in sorted(h.items(), key=lambda p: (p[0] is None, p[0] or 0))] for h in hits]


def mark_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with ``passages``: an array of ``item_id`` and ``overlap``.

    A document holds a passage if ``OVERLAP`` of any ``WINDOW`` successive words of it, or of all if it is shorter, stand in the
    document in the same order and distance. Case and signs don't count, and scripts without spaces are
    compared by character. Passages of three or four words must stand there whole; shorter ones and null texts match nothing.
    Passages without an id are found too, under a null ``item_id``.

    The benchmark reaches the tasks in blocks of at most ``BLOCK_BYTES`` of text, chosen by a hash, and each block passes over
    the documents once; documents are never shuffled. ``passages`` in ``docs`` is replaced.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * size // BLOCK_BYTES if size > BLOCK_BYTES else 1
    fields = "array<struct<item_id:long,overlap:double>>"
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64())]))
    marked, names = docs, [f"__passages{k}" for k in range(blocks)]
    for k, name in enumerate(names):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()

        def make(rows: list[Row] = rows) -> Callable[[list[str | None]], list[pa.Array]]:
            passages = Passages([tuple(r) for r in rows])
            return lambda texts: [pa.array(passages.find(texts) if rows else [[] for _ in texts], kind)]

        last = k == blocks - 1
        columns = [c for c in keep if c != "passages"] + names[:k]
        marked = append_columns(marked, columns + [c for c in ("text",) if not last and c not in columns], f"{name} {fields}", make)
    return marked.withColumn("passages", F.concat(*names)).drop(*names)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    return mark_passages(docs, benchmark, docs.columns).where(F.size("passages") == 0).select(docs.columns)
