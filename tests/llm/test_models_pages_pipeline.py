"""Main-text extraction, learned scores and the corpus pipeline on small made-up rows."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from reelflow.llm import html_extract, language_model, quality_classifier
from reelflow.llm.blocks import find_words, text_blocks, word_hashes

#: Invented pages, each with its article.
PAGES = [
    (None, ""), ("", ""), ("<html><body><nav><a href='/'>Home</a></nav></body></html>", ""),
    ("<title>T</title><body><ul class='menu'><li><a>Home</a></li></ul><div class=ad>Buy this great thing today, it is cheap</div>"
     "<article><h1>Head</h1><p><b>One &amp;\n two<br>three<p>Ok.</p><script>var t='</p>'</script></article><footer>&copy; us</footer>",
     "Head One & two three Ok."),
    ("<body><header><h1>Site</h1></header><div id='cookie-notice'>We use cookies to make this site better for all of you</div>"
     "<main><h2>Title</h2><p>Short.</p><form><label>Your name please</label><input></form><p>More &lt;text&gt;</p></main>"
     "<section class='comments'><article><p>What a nice article, I liked to read all of it!</p></article></section>",
     "Title Short. More <text>"),
    ("<div class='nav'><a>x</a></div><div><p>" + "word " * 40 + "</p><p>fine</p></div>", ("word " * 40) + "fine"),
]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(PAGES)], "page_id long, html string, text string")
    rows = html_extract.extract(pages).collect()
    assert {r.page_id: r.text for r in rows} == {i: text for i, (_, text) in enumerate(PAGES)}
    assert html_extract.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<div class='with-sidebar'><article>{}</article><div class='sidebar'>Other things to read</div></div>",
    "<div class='content-sidebar-wrap'><article>{}</article></div>",
    "<div class='page-with-sidebar no-ads'>{}</div>",
    "<article class='post category-legal tag-menus comments-open'>{}</article>",
    "<form id='page'><div class='search-page'><main class='legal'>{}</main></div></form>",
    "<html><head><title>T</title><meta charset=utf-8><body><article>{}</article>",
    "<head><noscript><img src=x><p>No script</p></noscript><link rel=x><article>{}</article>",
    "<head><title>T</title>{}",
    "<article>{}</article><div class='related-posts'><article><p>Another page that is worth reading</p></article></div>",
    "<article>{}</article><aside><article><p>Another page that is worth reading</p></article></aside>",
    "<article>{}<div class='comments'><article><p>I liked this</p></article></div></article>",
    "<div class='category-menu'>Sports and politics</div><article>{}</article>",
    "<div hidden><article>Not shown to anybody</article></div><article>{}</article>",
])
def test_main_text_inside_named_wrappers_and_without_end_of_head(page):
    text = "An invented text of some length " * 5
    assert html_extract.main_text(page.format(f"<p>{text}</p>")) == text.strip()


def invented_page(draw, tag="article", names=True):
    """A page with an article in ``tag`` between links, an advert, comments and a footer, and the article's text."""
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n)) + "."
    blocks = [text(draw.randrange(5, 80)) for _ in range(draw.randrange(2, 9))]
    named = lambda name: f" class={name}" if names else ""
    parts = ["<ul>" + f"<li><a href=/>{text(2)}</a>" * 4 + "</ul>", f"<div{named('ad')}>{text(9)}</div>",
             f"<{tag}>" + "".join(f"<p>{block}</p>" for block in blocks) + f"</{tag}>", f"<div{named('footer')}>&copy; {text(12)}</div>"]
    return "".join(parts), " ".join(blocks)


def test_classifier_learns_to_do_without_names_and_semantic_tags(spark):
    draw = random.Random(4)
    learned = [(i, invented_page(draw)[0]) for i in range(80)]
    pages = spark.createDataFrame([*learned, *learned[:3], (None, "<p>x"), (90, None), (91, "")], "page_id long, html string")
    sample = html_extract.sample_pages(pages)
    assert sorted(sample) == sorted(html for i, html in pages.collect() if i is not None and html is not None)
    weights = html_extract.train(sample)
    for tag, names in (("article", True), ("article", False), ("div", True), ("div", False)):
        others = [invented_page(draw, tag, names) for _ in range(50)]
        assert sum(html_extract.main_text(html, weights) == text for html, text in others) >= 48
    assert [html_extract.main_text(html, weights) for html in (None, "", "<nav>x</nav>")] == ["", "", ""]
    assert (html_extract.train(["", "<p>no article</p>"]) == html_extract.PRIOR).all()
    assert html_extract.sample_pages(pages.limit(0)) == []


def test_very_long_and_deeply_nested_page():
    text = "some words that go on " * 4
    page = "<article>" + f"<div><p>{text}</p>" * 5000
    assert html_extract.main_text(page) == " ".join([text.strip()] * 5000)


def test_minimum_cut_is_the_cheapest_labelling():
    draw = random.Random(2)
    for _ in range(200):
        n = draw.randrange(1, 8)
        scores = [draw.uniform(-2, 2) for _ in range(n)]
        links = [(draw.randrange(n), draw.randrange(n), draw.uniform(0, 1.5)) for _ in range(draw.randrange(10))]
        links = [link for link in links if link[0] != link[1]]

        def cost(labels):
            return sum(abs(s) for s, own in zip(scores, labels, strict=True) if own != (s > 0)) + sum(
                c for a, b, c in links if labels[a] != labels[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(html_extract.minimum_cut(scores, links)) == pytest.approx(best)


def sentences(n, noisy, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeioubdgklmnrst") for _ in range(draw.randrange(2, 9))) for _ in range(800)]
    return [" ".join(draw.choice(words) + ("##" if noisy else "") for _ in range(draw.randrange(20, 80))) for _ in range(n)]


def test_quality_classifier_on_held_out_texts(spark):
    texts = sentences(150, False, 1) + sentences(150, True, 1)
    model = quality_classifier.train(texts, [1] * 150 + [0] * 150, steps=3000)
    rows = [(1, t, 0.5) for t in sentences(50, False, 2)] + [(0, t, 0.5) for t in sentences(50, True, 2)] + [(2, None, 0.5), (2, "", 0.5)]
    found = quality_classifier.score(spark.createDataFrame(rows, "label int, text string, score double"), model).collect()
    assert np.mean([(r.score > 0.5) == bool(r.label) for r in found if r.label < 2]) > 0.95
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)


def test_language_model_learns_word_order_from_both_sides(spark):
    draw = random.Random(4)
    chain = lambda: " ".join(f"w{(start + k) % 20}" for start in [draw.randrange(20)] for k in range(60))
    docs = spark.createDataFrame([(i, chain()) for i in range(400)], "doc_id long, text string").repartition(2)
    model = language_model.train(docs, rounds=3)
    shuffled = " ".join(draw.sample(chain().split(), 60))
    rows = [(1, chain()), (2, shuffled), (3, None), (4, " "), (None, "w1")]
    found = {r.doc_id: r for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert found[1].n_tokens == 60 and found[1].log_likelihood > found[2].log_likelihood + 30
    assert [found[i].log_likelihood for i in (3, 4)] == [0, 0] and found[None].n_tokens == 1
    assert language_model.score(docs.limit(0), language_model.train(docs.limit(0))).count() == 0


def test_language_model_tells_words_of_a_class_apart(spark):
    # made-up words: more than the network knows by themselves, then some rarer ones
    words = [f"often{i}" for i in range(language_model.WORDS)] * 9 + [f"seldom{i}" for i in range(400)] * 4 + [f"once{i}" for i in range(400)]
    random.Random(5).shuffle(words)
    docs = spark.createDataFrame([(i, " ".join(words[i::50])) for i in range(50)], "doc_id long, text string")
    names = [*(f"seldom{i}" for i in range(400)), *(f"once{i}" for i in range(400)), *(f"gibberish{i}" for i in range(400))]
    block = next(text_blocks(pa.RecordBatch.from_arrays([pa.array(names)], ["text"])))
    of = word_hashes(block, find_words(block)) % np.uint64(language_model.CLASSES)
    scored = spark.createDataFrame([*enumerate(names), (-1, " ".join(dict.fromkeys(words)))], "doc_id long, text string")
    whole, joined = ({r.doc_id: r.log_likelihood for r in language_model.score(scored, language_model.train(docs, common=common)).collect()}
                     for common in (language_model.COMMON, 1000))
    assert len(joined) == len(names) + 1 and joined == pytest.approx(whole, abs=1e-3)
    for i in range(400):
        for j in np.flatnonzero(of == of[i]):
            assert whole[i] - whole[j] == pytest.approx(np.log(4) * (j >= 400), abs=1e-3)


def test_language_model_trains_on_every_place_once():
    first = np.array([0, 5, 5, 6, 20])
    for rounds in (1, 2, 3, 7):
        places = [language_model.round_places(first, number, rounds) for number in range(rounds)]
        assert sorted(np.concatenate(places)) == list(range(20))


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    benchmark = "this invented question asks about twelve words that no other text should hold"
    clean = sentences(30, False, 6)
    rows = [(i, text) for i, text in enumerate(clean)]
    rows += [(100, clean[3]), (101, clean[4] + " more"), (3, clean[3]), (102, clean[5] + " " + benchmark), (103, "too short"), (104, None)]
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows if len((t or "").split()) != 1],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.text == dict(rows)[r.doc_id] for r in encoded)
    found = sorted(r.doc_id for r in encoded)
    long = [i for i, text in enumerate(clean) if len(text.split()) >= 50]
    assert set(found) <= set(long) | {101} and len(found) == len(set(found)) and len(set(long) - set(found)) <= 1


def test_pipeline_stages_keep_columns_that_are_named_like_counts(spark):
    line = "an invented line of more than forty characters that all of these share"
    rows = [(i, f"{line}\nown text {i}", -1, -2, "row") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, n_dropped int, others string")
    found = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(i, t if i == 5 else f"own text {i}", *rest) for i, t, *rest in rows]
    empty = corpus_pipeline.drop_shared_lines(spark, docs.limit(0), "")
    assert empty.count() == 0 and corpus_pipeline.encode_texts(spark, empty, "").count() == 0


def test_language_model_spreads_probability_over_groups_and_their_members():
    random = np.random.default_rng(3)
    model = language_model.new_model(np.arange(language_model.WORDS, dtype=np.uint64), random.random(language_model.VOCABULARY))
    tokens = np.arange(language_model.VOCABULARY)
    near = np.repeat(random.integers(0, language_model.EDGE + 1, (len(language_model.AROUND), 1)), len(tokens), axis=1)
    before = model.logs(tokens, near)
    assert np.isclose(np.exp(before).sum(), 1, atol=1e-4)
    _, groups, members = model.layers(near, language_model.group_spans(tokens)[1])
    assert groups.shape[1] + members.shape[1] < language_model.VOCABULARY / 4
    language_model.learn(model, tokens[[5, 200, 500]], near[:, :3], 0.5)
    after = model.logs(tokens, near)
    assert (after[[5, 200, 500]] > before[[5, 200, 500]]).all() and np.isclose(np.exp(after).sum(), 1, atol=1e-4)


def test_language_model_trains_on_arrays_with_numpys_own_types():
    model = language_model.new_model(np.arange(3, dtype=np.uint64), np.ones(language_model.VOCABULARY))
    sent = pickle.loads(pickle.dumps(tuple(model)))
    for old, new in zip(sent, language_model.own_copy(sent), strict=True):
        assert new.dtype is np.dtype(old.dtype.type) and new.flags.writeable and not np.shares_memory(old, new)
        assert np.array_equal(old, new)
