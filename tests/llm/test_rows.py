"""Operators that treat every row by itself: URL rules, languages, page text, token ids."""

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lotflow.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder, decode_tokens, encode_texts, read_ranks
from lotflow.llm.html_blocks import PathFeatures, page_blocks
from lotflow.llm.html_extract import BlockLabeller, extract_text, fit_extractor, labelled_layouts
from lotflow.llm.language_id import fit_languages, label_languages
from lotflow.llm.queries import URL_RULES
from lotflow.llm.url_filter import filter_urls, url_rules


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_url_rules(spark):
    urls = {
        "http://a.example.org/es/1": ("example.org/es/", "block"),
        "http://EXAMPLE.org/en/123?q=/es/": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "https://badexample.org/es/x": ("org/", "allow"),
        "http://x.com/fr/": ("com/fr/", "allow"),
        "http://x.com/de/a#b": ("com/de/", "block"),
        "http://x.com/de": (None, "allow"),
        "http://x.org": (None, "allow"),
        "x.org/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
        "http://org/" + "a/" * 5000: ("org/", "allow"),
    }
    pages = spark.createDataFrame([(u, "kept", 1) for u in urls] * 2, "url string, host string, _host int").withColumns({"_path": F.lit(2), "_best": F.lit(3), "_rule": F.lit(4), "page": F.lit(5)})
    rows = filter_urls(pages, url_rules(spark, URL_RULES)).collect()
    assert len(rows) == 2 * len(urls)
    assert {(r["_host"], r["_path"], r["_best"], r["_rule"], r["page"]) for r in rows} == {(1, 2, 3, 4, 5)}
    assert all((r["rule"], r["verdict"]) == urls[r["url"]] for r in rows)
    assert {r["host"] for r in rows if r["url"] and "EXAMPLE" in r["url"]} == {"example.org"}
    assert filter_urls(pages.limit(0), url_rules(spark, URL_RULES)).count() == 0
    assert {r["verdict"] for r in filter_urls(pages, url_rules(spark, URL_RULES).limit(0), default="block").collect()} == {"block"}


def test_tokens_equal_the_reference_encoder_and_round_trip(spark, ranks):
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["", None, "It's  a\n\n test. ", "çà et là 中文 😀\x00", "x" * 3000, "the " * 20_000, "<|endoftext|>", " \t  end"]
    docs = spark.createDataFrame([(t, "old") for t in texts] * 2, "text string, tokens string")
    rows = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    for row in rows:
        assert row["tokens"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_tokens_and_their_bytes_come_from_one_encoding(spark, ranks, capsys):
    docs = spark.createDataFrame([("It's  a\n\n test. 中文",), ("",), (None,)], "text string")
    both = encode_texts(docs, ranks, decoded="decoded")
    assert both.collect() == decode_tokens(encode_texts(docs, ranks), ranks).collect()
    both.explain()
    assert capsys.readouterr().out.count("encode(text") == 1


def test_appends_and_edits_update_stored_tokens(ranks):
    encoder, random = BytePairEncoder(ranks), np.random.default_rng(0)
    for _ in range(200):
        data = bytes(random.choice(list(b"then ing a"), random.integers(1, 200)).tolist())
        cut = int(random.integers(0, len(data)))
        assert encoder.extend(data, encoder.extend(data[:cut], [])) == encoder.extend(data, [])
        changed, last = encoder.edit(data, encoder.extend(data, []), cut // 2, cut, b"ther")
        assert changed == data[: cut // 2] + b"ther" + data[cut:]
        assert last == encoder.extend(changed, [])


def test_forgotten_pieces_encode_alike(ranks):
    texts = [" ".join(np.random.default_rng(k).permutation("gathering thunder 1234 naïve дом over there again".split())) for k in range(20)]
    forgetful, plain = BytePairEncoder(ranks, remembered=3), BytePairEncoder(ranks)
    for text in texts:
        assert forgetful.encode(text).tolist() == plain.encode(text).tolist()
        assert forgetful.decode(forgetful.encode(text).tolist()).decode() == text
        assert len(forgetful._pieces) <= 3


def test_languages_of_whole_and_mixed_texts(spark):
    # Made-up sentences in three languages.
    words = {"en": "the house and this thing with which they were", "de": "das haus und dieses ding mit der sie waren nicht", "ru": "дом и эта вещь которая была с ними"}
    rows = [(" ".join(np.random.default_rng(k).permutation(w.split())), lang) for k in range(40) for lang, w in words.items()]
    model = fit_languages(spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string"))
    mixed = " ".join([words["en"]] * 5 + [words["de"]] * 2 + [words["ru"]])
    texts = {words["en"].upper(): "en", mixed: "en", "дом с ними": "ru", "": "und", "123 !?": "und", words["de"] * 3000: "de", None: "und"}
    found = label_languages(spark.createDataFrame([(t, 1.5) for t in texts] * 2, "text string, score double"), model).collect()
    assert len(found) == 2 * len(texts) and all(r["lang_pred"] == texts[r["text"]] and 0 <= r["score"] <= 1 for r in found)
    spans = next(r["spans"] for r in found if r["text"] == mixed)
    assert [s["lang"] for s in spans] == ["en", "de", "ru"]
    assert mixed[spans[1]["start"] : spans[1]["stop"]] == " ".join([words["de"]] * 2)
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert label_languages(spark.createDataFrame([("abc",)], "text string"), nothing).first()["lang_pred"] == "und"


def test_blocks_of_broken_markup():
    page = "<p>a <b>b<br>c<p>d&amp;e &lt;x&gt;<script>if (a<b) '</p>'</script> f<li>g</ul>h<!-- no --> <a href='>'>i</a> 1 < 2"
    assert page_blocks(page, PathFeatures())[0] == ["a b", "c", "d&e <x> f", "g", "h i 1 < 2"]
    assert page_blocks("", PathFeatures())[0] == []
    drawn = "<p>a<svg/>b <svg class='x' />c</p><svg><path d='1'/><text>no</text></svg><p>d"
    assert page_blocks(drawn, PathFeatures())[0] == ["ab c", "d"]


def test_gradients_of_the_labeller():
    pages, labels = labelled_layouts(["some words of text here."], 3, 0)
    model = BlockLabeller()

    def loss():
        return sum(np.log1p(np.exp(-np.where(y > 0, o, -o))).sum() for o, y in zip(model.odds(pages), labels))

    before = loss()
    model.train(pages, labels, epochs=60)
    assert loss() < before / 10


def test_main_text_of_unseen_layouts(spark):
    # A made-up page with a menu, a notice, a sidebar, comments and a form around the article.
    page = """<html><head><title>T</title></head><body><header><div class="logo"><a href="/">Site</a></div></header><nav><ul><li><a>Home</a><li><a>News</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies.</p></div><main><article><h1>Head &amp; line</h1><p>First   part of the story.</p><p>Second <i>part</i> of it.</p></article>
    <section id="comments"><p>I liked reading this story.</p></section></main><aside class="sidebar"><p>Other stories</p></aside><form><label>Name</label></form><footer>&copy; us</footer></body></html>"""
    pages = spark.createDataFrame([(page, "old"), (None, None), ("", "x"), (page, "old")], "html string, text string")
    model = fit_extractor(pages)
    assert [r["text"] for r in extract_text(pages, model).collect()] == ["Head & line First part of the story. Second part of it.", "", "", "Head & line First part of the story. Second part of it."]
    labelled, truth = labelled_layouts(["Some words, and more words of other text here.", "A second sentence."], 150, 77)
    right = np.mean(np.concatenate([(o > 0) == (y > 0) for o, y in zip(model.odds(labelled), truth)]))
    assert right > 0.95
    assert extract_text(pages.limit(0), model).count() == 0
