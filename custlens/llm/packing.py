"""Packing of token sequences: best-fit decreasing over the whole corpus.

Documents are placed from the longest to the shortest, each into the open sequence that it leaves the least room in. The packer needs
no more than the number of documents of each length, which is small however large the corpus is. It places documents of one length in
runs, so its plan is small too, and tasks look up every document's place in it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from custlens.llm.bpe import PART_CHARS, encode_halves, load_tokenizer
from custlens.llm.shared import checkpointed, text_slices

#: Bytes of text whose different words are encoded together.
SLICE_BYTES = 16_000_000
ROW_CHARS = 1000
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
WHITE, MARK, ALNUM = (np.isin(np.arange(256), list(b)) for b in (b" \t\n\v\f\r", b".,;:!?", (string.ascii_letters + string.digits).encode()))
WIDE_SPACES = [int.from_bytes(c.encode().ljust(3, b"\0")) for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]


class OpenSequences:
    """Open sequences by the room left in them, in a segment tree whose leaves are the possible amounts of room.

    Sequences are kept in runs ``(first, count)`` of equal content.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            node = self.leaves + room
            while node and not self.filled[node]:
                self.filled[node] = 1
                node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least room that holds ``length``, found by climbing from its leaf to the first filled subtree on the right."""
        node = self.leaves + length
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        return node - self.leaves

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        if not self.runs[room]:
            node = self.leaves + room
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return run


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best-fit decreasing puts ``counts[length]`` items of each length: rows of (first item, items a sequence,
    first sequence, offset, length), with items numbered from the longest to the shortest.

    An item that was placed leaves its sequence tighter than all others that hold the next one of its length, so
    a sequence takes as many as fit before another one is opened. Each run that is taken whole loses at least half its room,
    and each length splits at most two runs, which bounds the rows by the capacity, not by the number of items.
    """
    open_, rows, item, sequences = OpenSequences(capacity), [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = open_.tightest(length)
            if room is None:
                room = capacity
                first, count = sequences, -(-left // (capacity // length))
                sequences += count
            else:
                first, count = open_.take(room)
            fit = room // length
            full = min(count, left // fit)
            rest = left - full * fit if full < count else 0
            if full:
                rows.append((item, fit, first, capacity - room, length))
                open_.add(room - fit * length, first, full)
            if rest:
                rows.append((item + full * fit, rest, first + full, capacity - room, length))
                open_.add(room - rest * length, first + full, 1)
            used = full + (rest > 0)
            open_.add(room, first + used, count - used)
            item, left = item + full * fit + rest, left - full * fit - rest
    return np.array(rows, "i8").reshape(-1, 5)


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: as few sequences of at most ``capacity`` as best-fit decreasing finds.

    Offsets in a sequence follow without gaps from 0. Items that are longer than ``capacity``, have no length or one
    below 1 get null in both columns. Repeated items are placed apart; no items give no rows. Existing columns
    with these names are replaced, others stay as they are.

    Tasks number the items of each length that they meet; the tasks' counts are then added up per length.
    The driver gets one number a length.
    """
    items = items.drop("sequence_id", "offset")
    size = F.coalesce(F.when(F.col(length).between(1, capacity), F.col(length)), F.lit(0)).cast("int")
    plain = items.withColumns({"__size": size, "__task": F.spark_partition_id()})
    added = StructType(plain.schema.fields + [StructField("__nth", LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, "i8")
        for batch in batches:
            sizes = batch.column(len(plain_columns)).to_numpy()
            order = np.argsort(sizes, kind="stable")
            values, start, count = np.unique(sizes[order], return_index=True, return_counts=True)
            nth = np.empty(len(sizes), "i8")
            nth[order] = np.arange(len(sizes)) - np.repeat(start - seen[values], count)
            seen[values] += count
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth)], [*batch.schema.names, "__nth"])

    plain_columns = items.columns
    numbered = checkpointed(plain.mapInArrow(number, added))
    tasks = numbered.groupBy("__size", "__task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("__size").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("__size", "__task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    counts = {r["__size"]: r["n"] for r in tasks.where("__size > 0").groupBy("__size").agg(F.sum("n").alias("n")).collect()}
    runs = best_fit_runs(counts, capacity)
    longer = np.zeros(capacity + 2, "i8")
    for value, count in counts.items():
        longer[value] = count
    longer = np.cumsum(longer[::-1])[::-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nth = batch.column(len(plain_columns)).to_numpy(), batch.column(len(plain_columns) + 1).to_numpy()
            none = sizes == 0
            if len(runs):
                item = longer[sizes + 1] + nth
                first, each, sequence, offset, unit = runs[np.searchsorted(runs[:, 0], item, "right") - 1].T
                sequence, offset = sequence + (item - first) // each, offset + (item - first) % each * unit
            else:
                sequence = offset = nth
            found = [pa.array(sequence, mask=none), pa.array(offset, mask=none)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(plain_columns)], *found], [*plain_columns, "sequence_id", "offset"])

    ranked = numbered.join(before, ["__size", "__task"]).select(*plain_columns, "__size", (F.col("__nth") + F.col("__before")).alias("__nth"))
    places = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(place, StructType(items.schema.fields + places))


def token_edges(data: np.ndarray, ends: np.ndarray, special: bytes = b"") -> np.ndarray:
    """Offsets in UTF-8 ``data`` that no token of a byte-level tokenizer runs across, the first one 0; texts end at ``ends``.

    These are the starts of texts and of words with the space before them, both sides of other single white space before
    a word, and punctuation after a letter or digit. White space before a ``special`` byte, with which whole tokens of text
    start, is treated like that at the end of a text.
    """
    white = np.flatnonzero(WHITE[data])
    white = white[~np.isin(white, ends - 1, assume_unique=True)]
    after = np.append(data, np.zeros(3, "u1"))
    code = after[white + 1].astype("i4") << 16 | after[white + 2].astype("i4") << 8 | after[white + 3]
    code[code >> 16 == 0xC2] &= 0xFFFF00
    # Several white characters in a row belong together, but for the last one before a word.
    white = white[~WHITE[after[white + 1]] & ~np.isin(after[white + 1], list(special)) & ~np.isin(code, WIDE_SPACES)]
    marks = np.flatnonzero(MARK[data])
    last, lead = after[marks - 1], after[marks - 2]
    latin = (lead == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    edge = np.zeros(len(data) + 1, bool)
    for found in ([0], ends, white, white[data[white] != 32] + 1, marks[ALNUM[last] | latin]):
        edge[found] = True
    return np.flatnonzero(edge[:-1])


class SpacedEncoder:
    """Ids of texts under a byte-level tokenizer, which only sees each different word of the texts once."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.special = bytes({t.content.encode()[0] for t in self.tokenizer.get_added_tokens_decoder().values()})
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _ids(self, words: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            if max(map(len, some)) <= PART_CHARS:
                yield from (np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False))
            else:
                for word in some:
                    yield encode_halves(self.tokenizer, word, PART_CHARS)[0].astype("<u4")

    def _pool(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in one array, with each word's start and length there.

        Words with one space, at their start, are encoded in a row: each begins at the only token that starts with a space.
        """
        row = [w.rfind(" ") == 0 and 1 < len(w) < ROW_CHARS and not w[1].isspace() for w in words]
        alone = list(self._ids([w for w, r in zip(words, row, strict=True) if not r]))
        spaced, parts = [w for w, r in zip(words, row, strict=True) if r], []
        for at in range(0, len(spaced), 1000):
            found = self.tokenizer.encode_batch_fast(["".join(spaced[at : at + 1000])], add_special_tokens=False)
            parts.append(np.array(found[0].ids, "<u4"))
        together = np.concatenate([np.zeros(0, "<u4"), *parts])
        start, size = np.empty(len(words), "i8"), np.empty(len(words), "i8")
        mask, first = np.array(row, bool), np.flatnonzero(self.spaced[together])
        start[mask], size[mask] = first, np.diff(first, append=len(together))
        size[~mask] = [len(a) for a in alone]
        start[~mask] = len(together) + np.cumsum(size[~mask]) - size[~mask]
        return np.concatenate([together, *alone]), start, size

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        sizes = np.array(pc.binary_length(texts), "i8")
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), "u1")
        if not len(data):
            yield from [b""] * len(texts)
            return
        edges = token_edges(data, ends, self.special)
        offsets = pa.py_buffer(np.append(edges, len(data)).astype("i4"))
        words = pa.Array.from_buffers(pa.binary(), len(edges), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        pool, start, size = self._pool(words.dictionary.cast(pa.string()).to_pylist())
        word = words.indices.to_numpy()
        for a, b in zip(np.searchsorted(edges, ends - sizes).tolist(), np.searchsorted(edges, ends).tolist(), strict=True):
            some = word[a:b]
            count = size[some]
            end = np.cumsum(count)
            yield pool[np.repeat(start[some] - end + count, count) + np.arange(end[-1] if b > a else 0)].tobytes()


def token_pieces(docs: DataFrame, tokenizer_json: str, longest: int, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every document's token ids followed by ``end_id``, in pieces of at most ``longest``.

    Only longer documents are cut. All their pieces but the first have full length, which leaves less to pack. ``start`` counts
    the document's ids before the piece; ``ids`` holds little-endian unsigned 32-bit numbers. A null text counts as empty. Repeated and null
    ids of documents stay; other columns are ignored. The tokenizer must be byte-level, with its usual split into spaced words.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpacedEncoder(tokenizer_json)
        for batch in batches:
            for some in text_slices(batch, SLICE_BYTES):
                rows = []
                for doc, ids in enumerate(encoder.encode(some.column(1))):
                    ids += end
                    total = len(ids) // 4
                    ends = range((total - 1) % longest + 1, total + 1, longest)
                    rows += [(doc, k, max(e - longest, 0) if k else 0, e, ids) for k, e in enumerate(ends)]
                doc, piece, start, stop, _ = zip(*rows, strict=True)
                cuts = [ids[4 * a : 4 * b] for _, _, a, b, ids in rows]
                lengths = np.array(stop, "i8") - np.array(start, "i8")
                columns = [some.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(lengths), pa.array(cuts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    new = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(cut, StructType([texts.schema["doc_id"], *new.fields]))
