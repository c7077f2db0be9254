"""Phrases, packed sequences and manifests, against plain versions of the same rules. All texts are made up."""

import collections
import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custlens.llm import jobs, merkle, packing, phrases

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length string, leaf_ string"
ODD = [(None, None, None), (1, "", "en"), (2, None, "en"), (3, " \t\n ", None), (4, "漢字 и, текст", "fr"), (4, "漢字 и, текст", "fr"), (5, "...", "und")]


def corpus(seed, count, size=60, vocabulary=40):
    r = random.Random(seed)
    spaces = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "! "]
    words = ["".join(r.choice("ba Ce di fo gu la me Ni é".split()) for _ in range(1 + i % 3)) for i in range(vocabulary)]
    return [(10 + i, "".join(w + r.choice(spaces) for w in r.choices(words, range(1, vocabulary + 1), k=r.randrange(size))), r.choice(["en", "fr", None])) for i in range(count)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "clash", "clash") for i, t, lang in rows], SCHEMA)


def plain_phrases(rows, support, longest, most):
    count, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                count[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        rows = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 2 * b >= a and inside(q) for q, b in frequent.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:most], 1):
            found.add((lang, rank, p.decode(), -a, left, right, total[lang], -s))
    return found


@pytest.mark.parametrize(("longest", "most"), [(3, 2000), (4, 7)])
def test_phrases_equal_a_plain_count(spark, longest, most):
    rows = [*ODD, *corpus(1, 300), (9, "so it goes " * 30_000, "en")]
    found = phrases.collocations(documents(spark, rows).repartition(5), 10, longest, 50, most).collect()
    assert len(found) > 10 and {tuple(r) for r in found} == plain_phrases(rows, 10, longest, most)


def test_a_shard_that_holds_its_part_of_the_support_is_enough():
    keys, shards = np.array([7, 7, 8, 9], "u8"), np.array([0, 1, 0, 3], "u8")
    assert phrases.frequent_in_shards(keys, shards, np.array([9, 1, 9, 10]), 10).tolist() == [7, 9]


def test_merging_counts_takes_few_copies_of_them():
    import tracemalloc

    r = np.random.default_rng(5)
    keys, shards = r.integers(0, 1 << 32, 1_000_000, "u8").astype("u4"), np.zeros(1_000_000, "u1")
    tracemalloc.start()
    phrases.frequent_in_shards(keys, shards, np.ones(1_000_000, "u4"), 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 * len(keys)


def test_no_phrases_in_empty_tables(spark):
    assert phrases.collocations(documents(spark, ODD).limit(0), 10, 3, 50, 9).count() == 0
    assert phrases.collocations(documents(spark, ODD), 10, 3, 50, 9).count() == 0


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(12))
def test_runs_place_items_as_one_by_one_packing_does(seed):
    r = random.Random(seed)
    capacity = r.choice([5, 16, 31, 100])
    lengths = [r.randint(1, r.choice([capacity, 1 + capacity // 3])) for _ in range(r.randrange(400))]
    runs = packing.best_fit_runs(collections.Counter(lengths), capacity)
    filled, items = collections.defaultdict(int), sorted(lengths, reverse=True)
    for (item, each, first, offset, length), end in itertools.zip_longest(runs.tolist(), [*runs[1:, 0].tolist(), len(items)]):
        for i in range(item, end):
            assert items[i] == length and filled[first + (i - item) // each] == offset + (i - item) % each * length
            filled[first + (i - item) // each] += length
    assert sorted(capacity - f for f in filled.values()) == plain_best_fit(lengths, capacity)


def test_packed_items_fill_sequences_without_gaps(spark):
    rows = [(i, n) for i, n in enumerate([None, 0, -1, 101, 100, 100, *[1 + i * i % 60 for i in range(900)]])]
    items = spark.createDataFrame(rows, "id long, length long").withColumn("offset", F.lit("replaced")).repartition(7)
    found = packing.pack(items, 100).collect()
    assert sorted(r.id for r in found) == [i for i, _ in rows]
    assert {r.id for r in found if r.sequence_id is None and r.offset is None} == {0, 1, 2, 3}
    sequences = collections.defaultdict(list)
    for r in found:
        if r.sequence_id is not None:
            sequences[r.sequence_id].append((r.offset, r.length))
    rooms = []
    for parts in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
        rooms.append(100 - ends[-1])
    assert sorted(rooms) == plain_best_fit([n for _, n in rows if n and 0 < n <= 100], 100)
    assert packing.pack(items.limit(0), 100).count() == 0


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    spaces = ["a  b", " a \n b ", "x\n\n  y's 12 '' 's", "  z   q", "end <|endoftext|> of<|endoftext|>text", "tab\t\tand \t space   ", "🙂 🙂\r\n é"]
    r = random.Random(3)
    mixed = ["".join(r.choice([" ", " ", "\n", "a", "B1", "'s", ".", "é", "\t", "漢"]) for _ in range(r.randrange(60))) for _ in range(200)]
    rows = [*ODD, *[(100 + i, t, "en") for i, t in enumerate([*spaces, *mixed, "many words " * 2000, "one" * 30_000])]]
    docs = documents(spark, rows).withColumn("was", F.monotonically_increasing_id())
    tokenizer = Tokenizer.from_str(jobs.byte_tokenizer())
    found = collections.defaultdict(list)
    for r in packing.token_pieces(docs, jobs.byte_tokenizer(), 50).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
    expected = collections.defaultdict(list)
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        first = (len(ids) - 1) % 50 + 1
        cuts = [0, *range(first, len(ids) + 1, 50)]
        expected[i] += [(k, a, b - a, ids[a:b]) for k, (a, b) in enumerate(itertools.pairwise(cuts))]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


def test_white_space_before_a_special_token_stays_together():
    from tokenizers import Tokenizer

    texts = ["a  <|endoftext|>", "a \n\n<|endoftext|> b", "a\n\n b", "É.\n“ b”", "  ", ""]
    expected = [e.ids for e in Tokenizer.from_str(jobs.byte_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    encoder = packing.SpacedEncoder(jobs.byte_tokenizer())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert [len(ids) for text in (".", " ", "") for ids in encoder.encode(pa.array([text]))] == [4, 4, 0]


def test_different_words_are_encoded_once_and_in_long_rows():
    encoder, seen = packing.SpacedEncoder(jobs.byte_tokenizer()), []
    tokenizer = encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    words = ["".join(w) for w in itertools.product("abcdefghijklmno", repeat=3)]
    list(encoder.encode(pa.array([" ".join(["So", *words, "goes. "]), " ".join(["So", *words[::-1], "goes!"])])))
    assert len(seen) < 20 and sum(map(len, seen)) < 4 * len(words) + 20


def plain_tree(nodes, width):
    """The root, and for each leaf its siblings before and after its node on every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + width, len(nodes))) for i in range(0, len(nodes), width)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes = [hashlib.sha256("".join(nodes[run[0] : run[-1] + 1]).encode()).hexdigest() for run in runs]
        owners = [[x for i in run for x in owners[i]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("width", [2, 3])
def test_manifest_equals_plain_trees(spark, width):
    rows = [*ODD, *corpus(2, 37)]
    leaves = documents(spark, rows).withColumn("leaf", merkle.record_digest("doc_id", "lang", "text")).repartition(4)
    found = merkle.manifest(leaves, "doc_id", "lang", width).withColumn("back", merkle.folded("leaf", "path")).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digest = lambda i, t, lang: hashlib.sha256("".join(map(field, (i, lang, t))).encode()).hexdigest()
    order = lambda v: (v is not None, v or 0)
    groups = collections.defaultdict(list)
    for i, text, lang in rows:
        groups[lang].append((order(i), digest(i, text, lang)))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: plain_tree([leaf for _, leaf in sorted(groups[g])], width) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names], width)
    expected = sorted((leaf, trees[g][0], root, path + top) for g, top in zip(names, tops) for (_, leaf), path in zip(sorted(groups[g]), trees[g][1]))
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == expected
    assert all(r.back == r.root for r in found) and len(found) == len(rows)


def test_manifests_of_one_row_and_of_none(spark):
    leaves = documents(spark, [(1, "x", None)]).withColumn("leaf", merkle.record_digest("text"))
    only = merkle.manifest(leaves, "doc_id", "lang").first()
    assert only.leaf == only.subroot == only.root and only.path == []
    assert merkle.manifest(leaves.limit(0), "doc_id", "lang").count() == 0


def test_jobs_return_a_row_for_every_document(spark, odd_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    manifest = jobs.document_manifest(spark, odd_dir).collect()
    assert len({r.root for r in manifest}) == 1 and {r.doc_id for r in manifest} == set(docs)
    for r in manifest:
        changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and docs[r.doc_id].n_chars is not None
        assert r.verified != changed
    packed = jobs.packed_documents(spark, odd_dir)
    assert {r.doc_id for r in packed.collect()} == set(docs)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    texts = [(r.doc_id, r.text, r.lang) for r in docs.values()]
    assert {tuple(r) for r in jobs.document_phrases(spark, odd_dir).collect()} == plain_phrases(texts, 10, 3, 2000)


def test_packed_keys_come_back():
    for keys in ([0], [7], [0, 1, 2**32 - 1], sorted(random.Random(1).sample(range(2**32), 999))):
        assert phrases._unpacked(phrases._packed(np.array(keys, "<u4"))).tolist() == keys
