"""Corpus operators on documents, against plain versions of the same rules. All texts are made up."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from custlens.llm import bpe, decontamination, language, line_dedup, quality, simhash
from custlens.llm.jobs import word_tokenizer

SCHEMA = "doc_id long, text string, lang string, __text string, score string"
ODD = [(None, None), (None, "no id here at all"), (900, ""), (901, " \t\n "), (902, "漢字 и текст"), (903, "same"), (903, "same"), (904, "🙂 " * 40)]


def words(seed, count, vocabulary=400):
    r = random.Random(seed)
    return ["".join(r.choice("ba ce di fo gu la me ni".split()) for _ in range(1 + r.randrange(vocabulary) % 4)) for _ in range(count)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "xx", "other", "clash") for i, t in rows], SCHEMA)


def line_set(line):
    w = line.lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}


def test_lines_go_if_an_earlier_one_is_similar(spark):
    base = words(1, 60)
    near, far = base.copy(), base.copy()
    near[30] = "changed"
    far[10] = far[25] = far[40] = "changed"
    rows = [(1, "\n".join([" ".join(base), "", "short one"])), (2, " ".join(near) + "\nShort  ONE\nnew"), (3, " ".join(far)), *ODD]
    expected, seen = {}, []
    for i, text in sorted((r for r in rows if r[1] is not None), key=lambda r: (r[0] is None, r[0])):
        kept = []
        for line in text.split("\n"):
            mine = line_set(line)
            if not line.strip() or not any(len(mine & s) >= 0.8 * len(mine | s) for s in seen) or i == 903:
                kept.append(line)
            seen += [mine] if line.strip() else []
        expected[i, text] = "\n".join(kept)
    found = line_dedup.drop_repeated_lines(documents(spark, rows).withColumn("was", F.col("text")))
    assert found.count() == len(rows) and found.columns[:5] == ["doc_id", "text", "lang", "__text", "score"]
    for row in found.collect():
        assert row.text == (None if row.was is None else expected[row.doc_id, row.was])
    assert expected[2, rows[1][1]] == "new" and expected[3, rows[2][1]]


def test_lines_are_compared_without_python_workers(spark):
    docs = documents(spark, [(1, " ".join(words(1, 60)) + "\nsame"), (2, " ".join(words(1, 59)) + "\nSAME\tÉ"), (3, "same")])
    lines = line_dedup.line_words(docs.selectExpr("doc_id AS doc", "xxhash64(text) AS hash", "text"))
    found = line_dedup.drop_repeated_lines(docs)
    for df in (line_dedup.shared_shingles(lines), found):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(name in plan for name in ("Python", "InPandas", "InArrow"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: " ".join(words(1, 60)) + "\nsame", 2: "SAME\tÉ", 3: ""}


def test_covering_masks_leave_out_any_few_bits():
    for radius in (1, 2, 4):
        masks = simhash.covering_masks(radius)
        assert all(20 <= (m & 2**64 - 1).bit_count() for m in masks)
        bits = range(64) if radius < 4 else random.Random(2).sample(range(64), 20)
        for some in itertools.combinations(bits, radius):
            assert any(not any(m >> b & 1 for b in some) for m in masks)


def test_simhash_groups_equal_all_pairs(spark):
    rows = [*ODD]
    for group in range(12):
        text = words(group, 120)
        for copy in range(6):
            changed = text.copy()
            for k in range(copy):
                changed[(k * 37 + copy) % 120] = f"w{copy}{k}"
            rows.append((group * 10 + copy, " ".join(changed)))
    found = simhash.near_duplicates(documents(spark, rows), words=4, radius=4).collect()
    assert len(found) == len(rows)
    group = {r.fingerprint: {r.fingerprint} for r in found}
    for a, b in itertools.combinations(group, 2):
        if ((a ^ b) & 2**64 - 1).bit_count() <= 4 and group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[a]:
                group[x] = group[a]
    assert 12 < len({id(g) for g in group.values()}) < len(group)
    for r in found:
        assert r.component_id == min((o.doc_id for o in found if o.fingerprint in group[r.fingerprint] and o.doc_id is not None), default=None)
    left = simhash.drop_near_duplicates(documents(spark, rows), 4, 4)
    assert {r.doc_id for r in left.collect()} == {r.component_id for r in found} | {None}


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = " ".join(words(50, 90)), " ".join(words(51, 90))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, other), (None, other), (None, other + " "), (4, ""), (4, None), (5, "a b"), (5, "c d")]
    left = [(r.doc_id, (r.text or "").strip()) for r in simhash.drop_near_duplicates(documents(spark, rows).repartition(3), 4, 4).collect()]
    assert sorted(left, key=str) == sorted([(1, text), (None, other), (4, ""), (5, "a b"), (5, "c d")], key=str)


def test_passages_with_replaced_words_are_found(spark):
    items = [(i, " ".join(words(100 + i, 20 + 30 * i))) for i in range(4)] + [(7, None), (8, "too short"), (None, "x")]
    rows = [*ODD]
    for i, text in items[:4]:
        w = text.split()
        rows += [(10 * i, "before " + text.upper() + "! after"), (10 * i + 1, " ".join("new" if k % 8 == 7 else x for k, x in enumerate(w)))]
        rows += [(10 * i + 2, " ".join("new" if k % 3 == 2 else x for k, x in enumerate(w))), (10 * i + 3, " ".join(w[: len(w) // 2][:30]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = decontamination.mark_passages(documents(spark, rows), benchmark, ["doc_id", "score"]).collect()
    assert len(marked) == len(rows) and {r.score for r in marked} == {"clash"}
    assert {(r.doc_id, p.item_id) for r in marked for p in r.passages} == {(10 * i + k, i) for i in range(4) for k in (0, 1)}
    assert decontamination.drop_contaminated(documents(spark, rows), benchmark).count() == len(rows) - 8
    assert decontamination.drop_contaminated(documents(spark, rows), benchmark.limit(0)).count() == len(rows)


def test_excerpts_of_long_passages_are_found_wherever_they_start():
    item, other = [f"w{k}" for k in range(300)], [f"v{k}" for k in range(70)]
    passages = decontamination.Passages([(1, " ".join(item[:128])), (2, " ".join(item[128:])), (3, " ".join(other))])
    texts = [" ".join(["before", *part, "after"]) for part in (item[13:115], item[30:82], item[30:81], item[160:215], other[9:65] + item[:5])]
    assert [[p["item_id"] for p in found] for found in passages.find([*texts, None, ""])] == [[1], [1], [], [2], [3], [], []]


def test_short_passages_and_scripts_without_spaces_are_found():
    items = [(1, "One two; three four"), (2, "今天天气很好我们去公园玩"), (None, "alpha beta gamma delta epsilon"), (4, "so it"), (5, "カタカナで書く")]
    texts = ["zero one two three four five", "他说今天天气很好我们去公园玩吧。", "ALPHA beta gamma delta epsilon!", "and so it goes", "one two four three", "昔カタカナで書くと", "今天很好"]
    found = decontamination.Passages(items).find(texts)
    assert [[p["item_id"] for p in f] for f in found] == [[1], [2], [None], [], [], [5], []]


def test_long_and_short_texts_encode_like_the_tokenizer(spark, monkeypatch):
    tokenizer = bpe.load_tokenizer(word_tokenizer())
    r = random.Random(3)
    unsplit = "".join(r.choice("abcdeé'st1.-ßΣ漢") for _ in range(3000))
    rows = [*ODD, (1, " ".join(words(5, 700))), (2, unsplit), (3, unsplit[:500] + " x\n" + unsplit[500:900]), (4, "a<|endoftext|>b it's ÉCOLE é")]
    for row in bpe.encode_texts(documents(spark, rows), word_tokenizer(), part_chars=400).groupBy("doc_id").agg(F.collect_list(F.struct("ids", "decoded")).alias("all")).collect():
        plain = [tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows if i == row.doc_id]
        assert sorted(plain) == sorted(x.ids for x in row["all"])
        assert sorted(tokenizer.decode(x, skip_special_tokens=False) for x in plain) == sorted(x.decoded for x in row["all"])


@pytest.mark.parametrize("part", [100, 257])
def test_halves_of_unsplit_text_join_exactly(part):
    tokenizer, r = bpe.load_tokenizer(word_tokenizer()), random.Random(part)
    for letters in ("abcdefghinorst", "ab", "the'sre1234", "é漢ßa..!!"):
        text = "".join(r.choice(letters) for _ in range(4000))
        assert bpe.encode_halves(tokenizer, text, part)[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_quality_and_language_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    test = F.col("doc_id") % 5 == 0
    scored = quality.score(docs, quality.fit(docs, labels.where(~test)), ["doc_id"]).where(test).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in scored) >= 0.95 * len(scored) > 50
    model = language.fit(docs.where(~test))
    found = language.label(docs.where(test), model, ["doc_id", "lang"]).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    parts = [r.text for r in docs.where("lang IN ('en', 'fr') AND n_chars BETWEEN 900 AND 1500").orderBy("lang", "doc_id").collect()]
    mixed = parts[0] + "\n" + parts[-1]
    odd = {r.doc_id: r for r in language.label(documents(spark, [*ODD, (5, mixed), (6, "12 34!"), (7, "½ ② ¹")]), model, ["doc_id", "__text"]).collect()}
    assert [s.lang for s in odd[5].spans] == ["en", "fr"] and abs(odd[5].spans[1].start - len(parts[0])) < 40
    assert odd[7].lang_pred == odd[6].lang_pred == odd[900].lang_pred == "und" and odd[902].lang_pred in model.languages
    assert quality.keep_good(documents(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, ODD).limit(0)
    assert line_dedup.drop_repeated_lines(none).count() == simhash.near_duplicates(none, 4, 4).count() == 0
    assert bpe.encode_texts(none, word_tokenizer()).count() == 0
    assert language.label(none, language.fit(none), ["doc_id"]).count() == 0


def test_groups_of_near_copies_are_joined_without_broadcasts(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two three four five"), (3, "")], "doc_id long, text string")
    found = simhash.near_duplicates(docs, words=4, radius=4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) == [(1, 1), (2, 1), (3, 3)]
