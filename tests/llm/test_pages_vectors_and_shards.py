"""Page, vector and sharding operators, against plain versions of the same rules. All data are made up."""

import itertools
import math

import numpy as np

from custlens.llm import page_text, sharding, url_rules, vector_graph
from custlens.llm.shared import table


def test_site_template_goes_and_article_stays(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body class='has-sidebar'><nav><a href=/>Home</a></nav>"
        "<div class=x><b>Our motto &amp; more</b></div><article><header><h1>Title {0}</h1></header><p>One  &eacute;\n<i>two</i><br>three<p>Shared line"
        "<div class='comments'>first!</div></article><section>only here {0}</section><footer>&copy; us</footer>"
    )
    rows = [(i, f"http://h.org/{i}", page.format(i), "keep") for i in range(5)]
    rows += [(9, "http://one.org/", page.format("a"), None), (None, None, None, None), (10, "x", "", ""), (11, "x", "just < text", "")]
    found = {r.page_id: r for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "Title 3\n\nOne é two three\n\nShared line"
    # A host with one page shows no recurrence, so what does not name itself stays.
    assert found[9].text.startswith("Our motto & more\n\nTitle a") and "us" not in found[9].text
    assert (found[None].text, found[10].text, found[11].text) == ("", "", "just < text")


def page_texts(spark, pages):
    rows = [(i, f"http://h.org/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_names_of_wrappers_and_sections_empty_no_page(spark):
    text = "<p>" + "Some prose of page {0}. " * 12 + "</p>"
    forms = (
        "<div class='has-sidebar'>{}</div>", "<div class='page with-sidebar no-comments'>{}</div>", "<div class='layout sidebar-right'>{}</div>", "<form>{}</form>",
        "<main><h1>Top</h1><form>{}</form></main>", "<article><p>First</p><section class='related-work'>{}</section></article>",
    )
    for shown in page_texts(spark, [form.replace("{}", text).format(i) for i, form in enumerate(forms)]):
        assert "Some prose of page" in shown
    page = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p></article><div class='comments'>" + text + "</div><form>" + "Write to us. " * 9 + "</form>"
    assert page_texts(spark, [page.format(1)]) == ["Let x=2 hold."]


def test_text_that_does_not_recur_stays(spark):
    beside = "<body><div class=a><p>Opening {0}. " + "It goes on. " * 12 + "</p><section><p>{0} " + "A long part. " * 40 + "</p></section><p>Short end {0}.</p></div>"
    several = "<body><article><p>First {0}. " + "More of it. " * 20 + "</p></article><article><p>Second {0}.</p></article>"
    for form, parts in ((beside, ("Opening {0}.", "A long part.", "Short end {0}.")), (several, ("First {0}.", "Second {0}."))):
        for i, text in enumerate(page_texts(spark, [form.format(i) for i in range(5)])):
            assert all(part.format(i) in text for part in parts)


def test_recurring_blocks_around_and_in_the_article_go(spark):
    page = (
        "<body><main><div class=x1>Read our other pages too.</div><article><h1>Title {0}</h1><p>Text {0} of the article, which is its longest part.</p>{1}"
        "<p>End {0}</p></article></main>"
    )
    box = "<div class=x2><span>Get the app</span> today.</div>"
    texts = page_texts(spark, [page.format(i, box if i < 4 else "") for i in range(60)])
    assert texts == [f"Title {i}\n\nText {i} of the article, which is its longest part.\n\nEnd {i}" for i in range(60)]
    # Copies of one article are no template.
    copy = "<body><article><div><p>The same text everywhere.</p></div></article>"
    assert page_texts(spark, [copy] * 5) == ["The same text everywhere."] * 5


def test_aliases_share_block_decisions(spark):
    rules = [url_rules.Rule("block", "bad.com"), url_rules.Rule("allow", "bad.com", "/ok/"), url_rules.Rule("allow", "fine.org")]
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv=refresh content="0; url={}">'
    rows = [
        (1, "http://WWW.bad.com/x?q#f", ""), (2, "http://a.net/1", link.format("http://b.net/2")), (3, "http://b.net/2", refresh.format("http://bad.com/y")),
        (4, "https://www.bad.com/ok/z", ""), (5, "http://c.net/1", link.format("http://bad.com/q")), (6, "http://c.net/2#top", link.format("/1")),
        (7, "http://c.net/3", link.format("//fine.org/")), (8, "http://c.net/3?a", link.format("http://c.net/3")), (9, None, None), (10, "notbad.com", ""),
        (11, "http://notbad.com/", ""), (12, "http://bad.com", ""), (12, "http://bad.com/r", link.format("http://c.net/3")),
    ]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, rule string")
    judged = url_rules.judge_urls(pages, url_rules.page_links(pages), rules).collect()
    found = {(r.page_id, r.path): (r.host, r.rule, r.verdict) for r in judged}
    assert len(judged) == len(rows) and found[1, "/x"] == ("www.bad.com", "bad.com/", "block") and found[4, "/ok/z"][1:] == ("bad.com/ok/", "allow")
    verdicts = {k[0]: v[2] for k, v in found.items() if k[0] != 12}
    assert [verdicts[i] for i in (2, 3, 5, 6, 7, 8, 9, 10, 11)] == ["block"] * 4 + ["allow"] * 5
    assert found[12, "/r"][2] == "block" and found[12, ""] == ("bad.com", None, "allow")


def test_relative_targets_start_from_the_page(spark):
    cases = {
        "page2.html": "http://a.net/b/c/page2.html", "../x": "http://a.net/b/x", "?id=3": "http://a.net/b/c/d?id=3", "../../../y/./z/..": "http://a.net/y/",
        "./": "http://a.net/b/c/", "/e/../f?u=../g": "http://a.net/f?u=../g", "go?to=http://b.net/": "http://a.net/b/c/go?to=http://b.net/",
        "//b.net/x": "http://b.net/x", "https://b.net": "https://b.net", "mailto:me": None, "#top": None,
    }
    rows = [(f"http://a.net/b/c/d?case={i}", f"<link rel=canonical href='{to}'>") for i, to in enumerate(cases)] + [("http://a.net", "<link rel=canonical href=x>")]
    found = {r.a: r.b for r in url_rules.page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert [found.get(url) for url, _ in rows] == [*cases.values(), "http://a.net/x"]
    pages = spark.createDataFrame([("http://a.net/b/1", "<meta http-equiv=refresh content='0; url=../bad/2'>")], "url string, html string")
    assert url_rules.judge_urls(pages, url_rules.page_links(pages), [url_rules.Rule("block", "a.net", "/bad/")]).first().verdict == "block"


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "REGION", 150)
    r = np.random.default_rng(4)
    centres = r.normal(size=(60, 16))
    near = np.concatenate([c + 0.04 * r.normal(size=(k % 9 + 1, 16)) * np.linalg.norm(c) / 4 for k, c in enumerate(centres)] + [centres[0] + 0.1 * r.normal(size=(200, 16))])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [math.inf] * 16, 1), (904, near[0].tolist(), None), (905, [1.0], 1), (906, None, 1), (None, near[0].tolist(), 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = {x.vec_id: x for x in vector_graph.link_vectors(vectors).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(near))[:, None] % 2 == np.arange(len(near)) % 2)
    np.fill_diagonal(linked, False)
    group = np.arange(len(near))
    for _ in range(30):
        group = np.minimum(group, np.where(linked, group, len(near)).min(1))
    counts = np.array([found[i].n_links for i in range(len(near))])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.9 * linked.sum() > 1000
    assert np.mean([found[i].component_id == group[i] for i in range(len(near))]) > 0.97
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(900, 907)) and found[None].n_links == 0
    assert vector_graph.link_vectors(vectors.limit(0)).count() == 0


def test_every_dense_group_of_a_region_is_reached():
    r = np.random.default_rng(7)
    unit = np.repeat(r.normal(size=(30, 32)), 60, axis=0) + 0.001 * r.normal(size=(1800, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = np.arange(len(unit))
    found = vector_graph.region_links(ids, unit, np.ones_like(ids), ids, unit, 0.98)
    assert (found.groupby("vec_id")["links"].sum().reindex(ids, fill_value=0) == 59).all()
    assert (found[found["links"] == 0].set_index("vec_id")["root"].reindex(ids) == ids // 60 * 60).all()


def test_copies_other_lengths_and_extreme_components_link(spark):
    base = np.random.default_rng(2).normal(size=8)
    rows = [(i, base.tolist()) for i in range(40)] + [(50, (base * 1e200).tolist()), (51, (base * 1e-200).tolist()), (52, (-base).tolist())]
    rows += [(60 + i, [1.0, 2.0]) for i in range(3)] + [(70, [2.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, "a") for i, v in rows], "vec_id int, embedding array<double>, label string").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_graph.link_vectors(vectors).collect()}
    assert all(found[i] == (41, 0) for i in [*range(40), 50, 51])
    assert all(found[60 + i] == (2, 60) for i in range(3)) and found[52] == (0, 52) and found[70] == (0, 70)


def test_offsets_divide_regions_of_large_tables():
    r = np.random.default_rng(5)
    unit = np.repeat(r.normal(size=(2000, 32)), 2, axis=0)
    unit[1::2] += 0.02 * r.normal(size=(2000, 32)) * np.linalg.norm(unit[::2], axis=1, keepdims=True) / 5.7
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    router = vector_graph.Router(unit[::2], 200_000)
    row, region, home = router.regions(unit, 0.05)
    own = {a: b for a, b, h in zip(row, region, home, strict=True) if h}
    assert len(own) == len(unit) and len(router.offsets) > 5
    held = set(zip(row, region, strict=True))
    assert np.mean([(i ^ 1, own[i]) in held for i in range(len(unit))]) > 0.99


def test_links_across_regions_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "PER_CENTROID", 10)
    unit = np.random.default_rng(8).normal(size=(1200, 4))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    links = (unit @ unit.T >= 0.95).sum() - len(unit)
    assert vector_graph.link_vectors(vectors, 0.95).agg({"n_links": "sum"}).first()[0] >= 0.98 * links


def test_vector_recall_on_the_whole_table(spark, data_dir):
    vectors = table(spark, f"{data_dir}/sf0.1", "embeddings")
    rows = vectors.toPandas().sort_values("vec_id")
    unit = np.stack(rows["embedding"]).astype("f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9) & (rows["label"].to_numpy()[:, None] == rows["label"].to_numpy())
    assert vector_graph.link_vectors(vectors, 0.9).agg({"n_links": "sum"}).first()[0] >= 0.9 * (close.sum() - len(rows))


def test_hilbert_neighbours_are_one_cell_apart():
    cells = {sharding.hilbert_index(p, 3): p for p in itertools.product(range(8), repeat=3)}
    assert sorted(cells) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1], strict=True)) == 1 for i in range(511))


def test_shards_are_even_and_narrow(spark):
    rows = [(i, f"s{i % 7}", i * i % 1000, "old") for i in range(2000)] + [(None, None, None, None)] * 3 + [(5, "s5", 25, "old")] * 2
    df = spark.createDataFrame(rows, "id long, source string, size long, shard string")
    found = sharding.shard_rows(df, ("source", "size"), "id", 16).toPandas()
    sizes = found.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert len(found) == len(rows) and len(sizes) == 16 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["size"] - 1).all() and (sizes["nunique"] == sizes["size"]).all()
    spread = found.groupby("shard")["size"].agg(lambda x: x.max() - x.min())
    assert spread.median() < 600 and found.groupby("shard")["source"].nunique().median() <= 4
    assert sharding.shard_rows(df.limit(0), ("source", "size"), "id", 16).count() == 0


def test_split_points_even_out_all_rows(spark):
    df = spark.range(16_000).selectExpr("id * 7919 % 16000 AS size", "if(id < 12000, 5, id) AS heavy")
    cells = df.groupBy(sharding.quantised(df, "size").alias("cell")).count().collect()
    assert sorted(map(tuple, cells)) == [(cell, 1000) for cell in range(16)]
    # One value fills twelve parts; those that follow it begin the next ones.
    assert sharding.split_points(df, df["heavy"]) == [*range(12_000, 12_012), 13_000, 14_000, 15_000]
