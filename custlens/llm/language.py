"""Languages of texts, word by word, so that mixed texts are cut into spans.

The script of a word leaves only the languages that use it. Letter sequences score the word for each of these, and a
Viterbi path with a penalty for every change of language labels the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.shared import add_blocks, append_columns, blocks

TRAIN_ROWS = 8_000
GRAMS = 8192
SWITCH = 12.0
#: Score of a word for languages that don't use its script; no gain elsewhere makes up for it.
FOREIGN = -60.0
WORDS = re.compile(r"[^\W\d_]+")
#: First code points of ranges and the script of each, from the Unicode block list.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Indic"), (0x0E00, "Thai"), (0x0E80, "Other"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x2C60, "Latin"), (0x2C80, "Other"),
    (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
    (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"), (0x10000, "Other"), (0x20000, "Han"),
)
STARTS = np.array([s for s, _ in SCRIPTS])
NAMES = sorted({n for _, n in SCRIPTS})
OF_RANGE = np.array([NAMES.index(n) for _, n in SCRIPTS])


def words_of(text: str) -> list[str]:
    """Runs of letters. Signs such as ½ or ① are numerals, though the pattern takes them for letters."""
    words = WORDS.findall(text)
    return words if "".join(words).isalpha() else [w for w in words if any(map(str.isalpha, w))]


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of all runs of one to four letters, ends of words included; the word each belongs to; each word's script."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), "<u4")
    space = codes == 32
    word = np.cumsum(space) - 1
    entries, owners, mixed, inner = [], [], np.zeros(len(codes), "u4"), np.ones(len(codes), bool)
    for n in range(1, 5):
        size = len(codes) - n + 1
        mixed = (mixed[:size] + codes[n - 1 :]) * np.uint32(2654435761)
        mixed ^= mixed >> np.uint32(15)
        if n > 2:
            inner = inner[:size] & ~space[n - 2 : n - 2 + size]
        used = np.flatnonzero(inner[:size] & ~(space[:size] if n == 1 else space[:size] & space[1 : size + 1]))
        entries.append((mixed[used] + np.uint32(n)) % np.uint32(GRAMS))
        owners.append(word[used])
    first = codes[np.flatnonzero(space)[:-1] + 1]
    return np.concatenate(entries).astype("i8"), np.concatenate(owners), OF_RANGE[np.searchsorted(STARTS, first, "right") - 1]


def fit(docs: DataFrame) -> Model:
    """Model from the text and ``lang`` of ``docs``; pass only rows that it may learn from.

    It learns from at most ``TRAIN_ROWS`` documents with a language, chosen by a hash of the id, each read whole.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(TRAIN_ROWS).select("doc_id").distinct()
    texts = docs.where("lang IS NOT NULL AND text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("lang", "text")
    languages = sorted(r.lang for r in texts.select("lang").distinct().collect())
    width = GRAMS + 4096  # the last block counts words by script
    place = {lang: i * width for i, lang in enumerate(languages)}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(languages) * width)
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                # Repeated words say no more about the language than new ones do.
                if words := list(set(words_of(text.lower()))):
                    entries, _, scripts = grams(words)
                    counts = np.bincount(np.concatenate([entries, GRAMS + scripts]), minlength=width)
                    total[place[lang] : place[lang] + width] += counts
        yield blocks(total)

    if not languages:
        return Model([], np.zeros((GRAMS, 0), "f4"), np.zeros((len(NAMES), 0), bool))
    total = add_blocks(texts.mapInPandas(count, "block int, counts binary"), len(languages) * width).reshape(len(languages), width)
    smooth = total[:, :GRAMS] + 0.5
    weights = np.log(smooth / smooth.sum(1, keepdims=True))
    by_script = total[:, GRAMS : GRAMS + len(NAMES)]
    return Model(languages, (weights - weights.mean(0)).T.astype("f4"), (by_script > 0.01 * by_script.sum(1, keepdims=True)).T)


class Labeller:
    """Best language of every word of some texts."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}
        self.scores = np.zeros((1 << 16, len(model.languages)), "f4")

    def rows(self, words: list[str]) -> np.ndarray:
        known = self.known
        new = list(set(words).difference(known))
        if len(known) + len(new) > 400_000:
            known.clear()
            new = list(set(words))
        while len(self.scores) < len(known) + len(new):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        if new:
            entries, owners, scripts = grams(new)
            sizes = np.bincount(owners, minlength=len(new))
            found = np.column_stack([np.bincount(owners, w[entries], len(new)) for w in self.model.weights.T]) / sizes[:, None]
            found *= np.minimum([len(w) for w in new], 8)[:, None]
            users = self.model.scripts[scripts]
            # A script that no known language uses says nothing.
            found = np.where(users, found, FOREIGN) * users.any(1)[:, None]
            self.scores[len(known) : len(known) + len(new)] = found
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        return self.scores[np.fromiter(map(known.__getitem__, words), "i4", len(words))]

    def paths(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Viterbi path of each text."""
        found, mixed = [], []
        for i, words in enumerate(texts):
            scores = self.rows(words)
            best = int(scores.sum(0).argmax())
            found.append(np.full(len(words), best, "i2"))
            # No stretch in another language can pay for a switch unless it gains more than one penalty.
            gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]]), axis=0)
            if (gain - np.minimum.accumulate(gain)).max(initial=0) > SWITCH:
                mixed.append(i)
        for i, path in zip(mixed, self.search([texts[i] for i in mixed]), strict=True):
            found[i] = path
        return found

    def search(self, texts: list[list[str]]) -> list[np.ndarray]:
        """All paths at once, the longest first so that each step works on a prefix."""
        if not texts:
            return []
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        scores = np.concatenate([self.rows(texts[i]) for i in order])
        stay = np.ones(scores.shape, bool)
        top = np.zeros(len(scores), "i2")
        value = np.zeros((len(order), scores.shape[1]))
        live = [int(n) for n in np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0))]
        for t, n in enumerate(live):
            at, now = starts[:n] + t, value[:n]
            best = now.argmax(1)
            switch = now[np.arange(n), best][:, None] - SWITCH
            stay[at], top[at] = now >= switch, best
            value[:n] = np.maximum(now, switch) + scores[at]
        state, path = value.argmax(1), np.zeros(len(scores), "i2")
        for t in reversed(range(len(live))):
            n = live[t]
            at = starts[:n] + t
            path[at] = state[:n]
            state[:n] = np.where(stay[at, state[:n]], state[:n], top[at])
        found: list = [None] * len(texts)
        for k, i in enumerate(order):
            found[i] = path[starts[k] : starts[k] + lengths[k]]
        return found


def label(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists language, first and end character of each stretch; ``lang_pred`` is the language with the most
    letters and ``score`` their share. Texts that are null or have no letters, and all texts if no language is known, give
    'und', 0 and no spans.
    """

    def make() -> Callable[[list[str | None]], list[pa.Array]]:
        labeller = Labeller(model)

        def of(texts: list[str | None]) -> list[pa.Array]:
            words = [words_of((t or "").lower()) if model.languages else [] for t in texts]
            rows = [_summary(t or "", w, p, model.languages) for t, w, p in zip(texts, words, labeller.paths(words), strict=True)]
            spans = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.float64(), spans))]

        return of

    fields = "lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>"
    return append_columns(docs, keep, fields, make)


def _summary(text: str, words: list[str], path: np.ndarray, languages: list[str]) -> tuple[str, float, list[dict]]:
    if not words:
        return "und", 0.0, []
    letters = np.bincount(path, [len(w) for w in words], len(languages))
    best = int(letters.argmax())
    turns = np.flatnonzero(np.diff(path)) + 1
    starts = [0]
    if len(turns):
        # Lower-casing may change a text's length, so places are looked up in the text itself.
        places = [m.start() for m in WORDS.finditer(text) if any(map(str.isalpha, m[0]))]
        starts += [places[min(k, len(places) - 1)] for k in turns]
    named = [languages[path[k]] for k in (0, *turns)]
    spans = [{"lang": n, "start": a, "end": b} for n, a, b in zip(named, starts, [*starts[1:], len(text)], strict=True)]
    return languages[best], float(letters[best] / letters.sum()), spans
