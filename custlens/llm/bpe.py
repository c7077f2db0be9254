"""Byte-pair encoding of whole texts, with long texts encoded in parts and joined exactly.

White space always ends a word of this kind of tokenizer, so texts are looked up word by word and only new words
reach the tokenizer. Parts of a long text are encoded in parallel and joined at white space. A long run without white space
is encoded by one task: in halves, and around each cut a window is encoded again and grown until it meets both sides.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

PART_CHARS = 65_536
KNOWN_WORDS = 500_000
AGREE = 4


def load_tokenizer(json_text: str) -> Tokenizer:
    """The tokenizer, without truncation, padding or threads of its own."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(json_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes texts by words and remembers up to ``KNOWN_WORDS`` of them."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, tuple[bytes, str]] = {}

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids as little-endian int32 bytes, and the tokens' text joined by single spaces."""
        words = [w for w in _spaced(text).split(" ") if w]
        known = self.known
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) + len(new) > KNOWN_WORDS:
                known.clear()
                new = list(set(words))
            short = [w for w in new if len(w) <= PART_CHARS]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(short, add_special_tokens=False)]
            for word in new if len(short) < len(new) else ():
                if len(word) > PART_CHARS:
                    short.append(word)
                    found.append(encode_halves(self.tokenizer, word, PART_CHARS)[0].tolist())
            texts = self.tokenizer.decode_batch(found, skip_special_tokens=False)
            known.update((w, (array("i", x).tobytes(), t)) for w, x, t in zip(short, found, texts, strict=True))
        pairs = [known[w] for w in words]
        return b"".join([x for x, _ in pairs]), " ".join([t for x, t in pairs if x])


def _spaced(text: str) -> str:
    return text.replace("\t", " ").replace("\n", " ").replace("\r", " ")


def spans(tokenizer: Tokenizer, text: str, start: int, end: int) -> np.ndarray:
    """Rows of id, first and last character (of the whole text) for the tokens of ``text[start:end]``."""
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    offsets = np.array(found.offsets, "i8").reshape(-1, 2) + start
    return np.column_stack([np.array(found.ids, "i8"), offsets]) if len(offsets) else np.zeros((0, 3), "i8")


def join_at(tokenizer: Tokenizer, text: str, start: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Tokens of ``text[start:end]`` from those of both sides of ``cut``.

    A window around the cut is encoded anew and doubled until ``AGREE`` tokens in a row equal those of the left
    side, and as many those of the right side; at worst it covers both sides whole.
    """
    width = 64
    while True:
        lo, hi = max(start, cut - width), min(end, cut + width)
        middle = spans(tokenizer, text, lo, hi)
        first = (0, 0) if lo == start else _meeting(left, middle)
        last = (0, 0) if hi == end else _meeting(right[::-1], middle[::-1])
        if first and last and first[1] + last[1] <= len(middle):
            kept_right = right[len(right) - last[0] :] if hi < end else right[:0]
            return np.concatenate([left[: first[0]], middle[first[1] : len(middle) - last[1]], kept_right])
        width *= 2


def _meeting(side: np.ndarray, middle: np.ndarray) -> tuple[int, int] | None:
    """Where ``AGREE`` successive tokens of both are the same: their places, or None."""
    places = {tuple(x): i for i, x in enumerate(side.tolist())}
    rows = [places.get(tuple(x), -1) for x in middle.tolist()]
    for k in range(len(rows) - AGREE + 1):
        if rows[k] >= 0 and all(rows[k + j] == rows[k] + j for j in range(AGREE)):
            return rows[k] + AGREE // 2, k + AGREE // 2
    return None


def encode_halves(tokenizer: Tokenizer, text: str, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and spans of one long run of text, joined up a tree of halves of at most ``part`` characters."""

    def grow(start: int, end: int) -> np.ndarray:
        if end - start <= part:
            return spans(tokenizer, text, start, end)
        cut = (start + end) // 2
        return join_at(tokenizer, text, start, cut, end, grow(start, cut), grow(cut, end))

    rows = grow(0, len(text))
    return rows[:, 0].astype("<i4"), rows


def encode_texts(docs: DataFrame, tokenizer_json: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row: token ids, and the text that the ids decode to.

    A null text counts as empty and gives no ids. Rows keep their ids, repeated or null ones too; other columns
    are ignored. Texts of more than ``part_chars`` characters are cut into equal parts that separate tasks encode; one
    task then joins the parts of a text, which are its token ids rather than its words. The tokenizer must split at white space.
    """
    size = F.length(F.coalesce("text", F.lit("")))
    short = docs.where(size <= part_chars).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, ids array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(load_tokenizer(tokenizer_json))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                yield _as_batch(some.column(0), [words.encode(t) for t in some.column(1).to_pylist()])

    # One pass over a text yields all its parts, so its length is never multiplied by their number.
    parts = (
        docs.where(size > part_chars)
        .select("doc_id", F.xxhash64("text").alias("hash"), size.alias("size"), F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{part_chars}}}"), F.lit(0))).alias("part", "text"))
        .repartition("doc_id", "hash", "part")
    )

    def encode_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordEncoder(load_tokenizer(tokenizer_json))
        for frame in frames:
            done = [_inner(words, t) for t in frame["text"]]
            names = ("head", "ids", "decoded", "tail", "split")
            yield frame.drop(columns="text").assign(**{n: [d[i] for d in done] for i, n in enumerate(names)})

    def join_parts(frame: pd.DataFrame) -> pd.DataFrame:
        words = WordEncoder(load_tokenizer(tokenizer_json))
        frame = frame.sort_values("part")
        copies = int((frame["part"] == 0).sum())
        ids, texts, open_word = [], [], ""
        for row in frame.drop_duplicates("part").itertuples():
            open_word += row.head
            if row.split:
                for done in (words.encode(open_word), (row.ids, row.decoded)):
                    ids.append(done[0])
                    texts.append(done[1])
                open_word = row.tail
        done = words.encode(open_word)
        joined = np.frombuffer(b"".join([*ids, done[0]]), "<i4")
        text = " ".join(t for t in [*texts, done[1]] if t)
        return pd.DataFrame({"doc_id": [frame["doc_id"].iloc[0]] * copies, "ids": [joined] * copies, "decoded": [text] * copies})

    columns = "doc_id long, hash long, size int, part int, head string, ids binary, decoded string, tail string, split boolean"
    joined = parts.mapInPandas(encode_parts, columns).groupBy("doc_id", "hash", "size").applyInPandas(join_parts, schema)
    return short.mapInArrow(encode, schema).unionByName(joined)


def _inner(words: WordEncoder, text: str) -> tuple[str, bytes, str, str, bool]:
    """The part's open first word, ids and text of the whole words within, open last word, and whether it has white space."""
    flat = _spaced(text)
    first, last = flat.find(" "), flat.rfind(" ")
    if first < 0:
        return text, b"", "", "", False
    ids, decoded = words.encode(flat[first : last + 1])
    return flat[:first], ids, decoded, flat[last + 1 :], True


def _as_batch(doc_ids: pa.Array, encoded: list[tuple[bytes, str]]) -> pa.RecordBatch:
    ends = np.cumsum([0] + [len(x) // 4 for x, _ in encoded]).astype("int32")
    values = pa.array(np.frombuffer(b"".join([x for x, _ in encoded]), "<i4"))
    lists = pa.ListArray.from_arrays(pa.array(ends), values)
    return pa.RecordBatch.from_arrays([doc_ids, lists, pa.array([t for _, t in encoded], pa.string())], ["doc_id", "ids", "decoded"])
