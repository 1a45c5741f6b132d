import time

import pyarrow as pa
import pytest

import corpus_pipeline
from strata.llm.blocklist import FilterCascade, rule_table, url_verdicts
from strata.llm.decontamination import PassageIndex, benchmark_passages, without_benchmark_passages
from strata.llm.pages import layout_templates, main_text, page_texts, read_page

ITEM = " ".join(f"w{i}" for i in range(40))


def test_passages_are_found_and_clean_texts_left(spark, make_docs, odd_docs, monkeypatch):
    changed = ITEM.replace("w3 ", "other ")
    half = " ".join(ITEM.split()[:20])
    docs = make_docs([f"before {ITEM.upper()} after", f"x {changed} y", half, "clean text " * 30, None, ITEM])
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "two words"), (None, "x " * 9), (5, "q " * 12)],
                                  "item_id bigint, text string")
    for words in (2_000_000, 20):
        monkeypatch.setattr("strata.llm.decontamination.PASS_WORDS", words)
        found = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, items).collect()}
        assert set(found) == {(0, 1), (1, 1), (5, 1)}
        assert (found[0, 1].first_word, found[0, 1].n_words, found[0, 1].similarity) == (1, 40, 1.0)
        # 4 of 36 five-word runs differ on either side.
        assert found[1, 1].similarity == pytest.approx(32 / 40)
        assert {r.doc_id for r in without_benchmark_passages(docs, items).collect()} == {2, 3, 4}
    assert benchmark_passages(odd_docs, items).count() == benchmark_passages(docs, items.limit(0)).count() == 0


def test_long_items_are_found_amid_unknown_words():
    items = [[f"w{item}x{i}" for i in range(400)] for item in range(20)]
    around = " ".join(f"other{i}" for i in range(500))
    texts = pa.array([f"{around} {' '.join(item[:365])} {around}" for item in items])
    found = PassageIndex([(i, " ".join(item)) for i, item in enumerate(items)]).search(texts)
    assert [(row, item) for row, item, *_ in found] == [(i, i) for i in range(20)]


def test_blocks_of_long_documents_give_the_same_places(monkeypatch):
    words = ITEM.split()
    text = pa.array([" ".join([*words, *["gap"] * 90, *words[:37], *["gap"] * 333, *words[2:], "end"])])
    whole = list(PassageIndex([(1, " ".join(words[:38])), (2, ITEM)]).search(text))
    assert len(whole) == 2
    for block in (1, 7, 64):
        monkeypatch.setattr("strata.llm.decontamination.BLOCK", block)
        assert list(PassageIndex([(1, " ".join(words[:38])), (2, ITEM)]).search(text)) == whole


def test_documents_shorter_than_an_item_are_compared_whole():
    words = ITEM.split()
    texts = pa.array([" ".join(words[:36]), " ".join(words[4:]), " ".join(words[:30])])
    found = list(PassageIndex([(1, ITEM)]).search(texts))
    assert found == [(0, 1, pytest.approx(32 / 36), 0, 36), (1, 1, pytest.approx(32 / 36), 0, 36)]


@pytest.mark.parametrize("part_bits", [1 << 26, 1 << 10])
def test_cascade_is_exact_for_its_universe(spark, monkeypatch, part_bits):
    monkeypatch.setattr("strata.llm.blocklist.PART_BITS", part_bits)
    keys = spark.range(5000).selectExpr("cast(id as string) as key", "id % 7 = 0 as listed")
    cascade = FilterCascade(keys)
    assert len(cascade.levels) > 1 and (cascade.levels[0][1] > 1) == (part_bits < 5000)
    assert keys.where(cascade.listed(keys["key"]) != keys["listed"]).count() == 0


def test_url_rules(spark):
    urls = {"http://a.NET/x": "net/", "https://example.net/en/1": "example.net/en/", "http://www.example.com/de/": "example.com/de/",
            "http://b.org/fr/?a": "org/fr/", "http://b.org/en/fr/": None, "http://notnet/": None, None: None, "a.net/x": None,
            "http://spam-farm.org?x": None, "http://a.net": None, "http:///x": None, "http://a.net/" + "x" * 50_000: "net/"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    rows = url_verdicts(pages, rule_table(spark)).orderBy("page_id").collect()
    assert [r.rule for r in rows] == list(urls.values())
    assert [r.page_id for r in rows if r.verdict == "block"] == [0, 2, 11]
    assert rows[8].host == "spam-farm.org" and rows[8].path == "" and rows[6].host == ""
    assert url_verdicts(pages.limit(0), rule_table(spark)).count() == 0
    assert url_verdicts(pages, rule_table(spark).limit(0)).where("verdict = 'allow' and rule is null").count() == 12


def test_long_lists_match_brute_force(spark):
    hosts = [f"{a}{b}.h{c}.org" for a in ("", "w.") for b in range(8) for c in range(9)]
    urls = [f"http://{h}/{p}" for h in hosts for p in ("", "a/", "a/b/c", "a", "b/a/")]
    listed = {f"h{c}.org/": "block" for c in range(0, 9, 2)} | {f"{b}.h{b}.org/a/": "allow" for b in range(8)} | \
        {f"w.{b}.h4.org/a/b/": "block" for b in range(0, 8, 3)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = url_verdicts(pages, spark.createDataFrame(list(listed.items()), "key string, verdict string")).collect()
    for row in rows:
        fits = [k for k in listed if f".{row.host}".endswith("." + k.partition("/")[0])
                and row.path.startswith("/" + k.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (row.rule, row.verdict) == (rule, listed.get(rule, "allow"))
    assert len(rows) == len(urls)


def test_page_text(spark):
    # Pages made up for the test: one site marks its article, the other has a template only.
    marked = ('<html><head><title>t</title><script>if (a<b) x="</p>"</script></head><body><nav><a href=/>Home</a></nav>'
              '<article><h1>T&amp;C {0}</h1><p><b>One\n two<br>three<p>Four<div class="comments">I disagree</div></article>'
              '<footer>&copy;</footer>')
    plain = ('<body><div class=x1><a href=/>Home</a> <a href=/a>About us</a></div><div class=x2><p>We use files on your disk.'
             '</p></div><div class=x3><p>Story {0} is told here.</p></div></body>')
    rows = [(i, "http://a.org/", marked.format(i)) for i in range(5)]
    rows += [(i, "http://b.org/", plain.format(i)) for i in range(5, 11)] + [(11, None, None), (12, "http://b.org/", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in page_texts(pages).collect()}
    assert found[3].text == "T&C 3\nOne two three\nFour" and found[3].n_chars == 24
    assert found[7].text == "Story 7 is told here."
    assert found[11].text == found[12].text == "" and len(found) == 13


def test_small_layouts_of_large_hosts_lose_their_template(spark):
    # Pages made up for the test: one in 40 has a layout of its own, and some of both have a picture.
    common = "<html><body><div class=x1>Home and news</div>{1}<div class=x2><p>Story {0} is told.</p></div></body></html>"
    rare = "<html><body><section>Call us at any time</section>{1}<section><p>Story {0} is told.</p></section></body></html>"
    rows = [(i, f"http://a.org/{i}", (common if i % 40 else rare).format(i, "<figure class=k3></figure>" * (i % 7 == 0)))
            for i in range(1280)]
    found = page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == 1280 and [r for r in found if r.text != f"Story {r.page_id} is told."] == []


@pytest.mark.parametrize("piece", ["<div class=a ", "<script ", "<!", "<a '", '<p title="a" '])
def test_time_for_unclosed_tags_grows_with_their_number(piece):
    started = time.process_time()
    read_page(piece * 40_000)
    assert time.process_time() - started < 5


def extracted(sources):
    pages = [read_page(source) for source in sources]
    return [main_text(*both) for both in zip(pages, layout_templates(pages))]


def test_template_decides_inside_articles_and_for_each_layout():
    # Pages made up for the test.
    article = "<article><p>Story {0} is told.</p><div class=k7>Buy our new lamp today</div></article>"
    assert extracted(article.format(i) for i in range(6)) == [f"Story {i} is told." for i in range(6)]
    layouts = ("<div class=x1>We use files on your disk.</div><div class=x2><p>Story {0} is told.</p></div>",
               "<section><h4>Call us at any time</h4></section><section><p>Story {0} is told.</p></section>")
    assert extracted(layouts[i % 2].format(i) for i in range(12)) == [f"Story {i} is told." for i in range(12)]
    # Copies of one article under changing adverts are no template.
    copies = "<div class=ad>Lamp {0}</div><article><p>The same story.</p></article>"
    assert extracted(copies.format(i) for i in range(6)) == ["The same story."] * 6


@pytest.mark.parametrize("source", [
    "<article class='post category-legal'>{}</article>",
    "<div class='layout has-sidebar'><article>{}</article><div class=sidebar>Old</div></div>",
    "<div class=sidebar-layout><main><p>{}</main></div>",
    "<body><form action=/><div class=menu>Home</div><article>{}</article></form></body>",
    "<body><form action=/><div>{}</div></form></body>",
    "<div class=sidebar-layout><article>{}</article><div class=comments><article>I disagree</article></div></div>",
    "<article>{}<form>Your name</form></article><div class=comments><article>I disagree</article></div>",
])
def test_marks_around_an_article_do_not_empty_it(source):
    # Pages made up for the test.
    assert extracted([source.format("The story is told here.")]) == ["The story is told here."]


def test_pipeline_keeps_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001))
        assert docs.columns == columns and 0.7 * kept < docs.count() <= kept, name
    shards = corpus_pipeline.run(spark, sf0001)
    assert {"shard", "slot"} < set(shards.columns)
    sizes = [r["count"] for r in shards.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
