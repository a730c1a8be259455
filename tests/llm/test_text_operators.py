"""Language ID on held-out rows, page text, chat perspectives and fingerprints."""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F

from shopstream.llm.chat_format import rotate_perspectives
from shopstream.llm.fingerprints import compare_with_edits
from shopstream.llm.html_text import extract_main_text, read_page
from shopstream.llm.jobs import predicted_languages
from shopstream.llm.language_id import LanguageFilters, language_of, learn_languages
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_languages_of_held_out_documents(spark, small_dir):
    truth = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    held_out = predicted_languages(spark, small_dir).filter("held_out").join(truth, "doc_id")
    right, rows = held_out.agg(F.avg(F.expr("double(lang = lang_pred)")), F.count("*")).first()
    assert rows > 100 and right >= 0.98
    assert held_out.filter("score < 0 or score > 1").isEmpty()


def test_more_languages_than_a_mask_holds(spark):
    r = random.Random(0)
    alphabets = {f"l{n:02}": [chr(0x4E00 + n * 40 + i) for i in range(40)] for n in range(70)}
    rows = [(name, "".join(r.choices(letters, k=200))) for name, letters in alphabets.items() for _ in range(3)]
    table = spark.createDataFrame([*rows, (None, "x"), ("l00", None)], "lang string, text string")
    filters = learn_languages(table)
    found = table.filter("lang is not null and text is not null").select("lang", language_of(F.col("text"), filters)["lang_pred"].alias("pred"))
    assert found.filter("lang <> pred").isEmpty()
    assert [filters.predict(text)[0] for text in (None, "", "12 ..")] == ["und"] * 3


def test_nothing_to_learn_from(spark):
    assert learn_languages(documents(spark, []).withColumn("lang", F.lit(None).cast("string"))).predict("some text") == ("und", 0.0)
    assert LanguageFilters.of({}).predict("some text") == ("und", 0.0)


def text_of(html: str | None) -> str:
    return "\n".join(text for text, inside, _ in read_page(html)[1] if inside)


def test_names_of_wrappers_do_not_remove_the_article():
    story, comments = "<article><p>The story.</p></article>", "<section id=comments><article><p>A comment longer than the story.</p></article></section>"
    for name in ("elementor-widget-container", "content-sidebar-wrap", "has-sidebar", "has-comments"):
        assert text_of(f"<nav>menu</nav><div class='{name}'>{story}</div><p>Some words of the page's foot.</p>") == "The story."
        assert text_of(f"<div class='{name}'><p>A whole story in a page without article.</p></div><div class=ad>buy</div>") == "A whole story in a page without article."
    assert text_of(story + comments) == "The story."


def test_page_text():
    page = (
        "<html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body><header>top</header>"
        "<nav><ul><li>menu</li></ul></nav><div class='ad'>buy</div><article><header><h1>Head &amp; line</h1></header>"
        "<p><b>One\n  two<br><p>three &eacute;&#33;<form>mail</form><ul><li>a<li>b</ul><div class='share'>tweet</div></article>"
        "<section id=comments><article>first!</article></section><footer>end</footer>"
    )
    assert text_of(page) == "Head & line\nOne two\nthree é!\na\nb"
    assert text_of("<p>no article</p><p>two") == "no article\ntwo"
    assert [text_of(x) for x in (None, "", "<", "<!-- x", "</div></p>")] == ["", "", "<", "", ""]
    assert text_of("<div>" * 3000 + "deep") == "deep"


def test_anchors_in_an_article_are_no_names_of_purpose():
    parts = "<h2 id='related-work'>Related work</h2><p>a</p><h2 id='cookies'>Cookies</h2><section id='navigation'><p>Sailing by the stars.</p></section>"
    assert text_of(f"<nav>menu</nav><article>{parts}</article><div id='cookies'>We use them.</div>") == "Related work\na\nCookies\nSailing by the stars."


def test_site_template_goes_and_copied_articles_stay(spark):
    r = random.Random(1)
    bar = "<div><p>Read our other stories today</p></div>"
    story = f"<article><div><p>{prose(r, 40)}</p></div></article>"
    pages = [(n, "http://a.example/x", f"<body>{bar}<p>{n} {prose(r, 30)}</p></body>") for n in range(12)]
    pages += [(100 + n, "http://b.example/", f"<body><script>{n}</script>{story}</body>") for n in range(12)]
    pages += [(200, None, bar), (201, "http://c.example", None)]
    texts = {x.page_id: x.text for x in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all("other stories" not in texts[n] and texts[n].startswith(f"{n} ") for n in range(12))
    assert len({texts[100 + n] for n in range(12)}) == 1 and len(texts[100]) > 50
    assert texts[200] == "Read our other stories today" and texts[201] == ""


def test_edited_copies_of_a_story_stay(spark):
    r = random.Random(2)
    table, story = f"<ul><li>{prose(r, 30)}</li></ul>", f"<p>{prose(r, 50)}</p>"
    pages = [(n, "http://a.example/", f"<body><div>{story}{table}</div><p>Read {n} times</p></body>") for n in range(12)]
    pages += [(100 + n, "http://b.example/", f"<article>{story}{table}<p>Edited on day {n}</p></article>") for n in range(12)]
    bar = "<div><p>Read our other stories today</p></div>"
    pages += [(200 + n, "http://c.example/", f"<article>{bar}<p>{prose(r, 30)}</p></article>") for n in range(12)]
    texts = {x.page_id: x.text for x in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(texts[n].count("\n") == 2 for n in [*range(12), *range(100, 112)])
    assert not any("other stories" in texts[n] for n in range(200, 212))


def test_each_speaker_becomes_the_assistant(spark):
    # Made-up dialogue.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, "cy", None), (2, 0, "system", "x"), (None, None, None, "?")]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(x.conv_id, x.perspective) for x in found} == {(1, "ann"), (1, "bob"), (1, "cy"), (None, "unknown")}
    bob = next(x for x in found if x.perspective == "bob")
    assert bob.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
    )
    assert [bob.text[span.start : span.end] for span in bob.train_spans] == ["Hello<|im_end|>"]


def test_long_dialogues_come_in_parts(spark):
    rows = spark.range(1000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'a', 'b') as role", "string(id) as text")
    found = rotate_perspectives(rows).orderBy("perspective", "part").collect()
    assert [x.n_messages for x in found] == [256, 256, 256, 232] * 2


def test_fingerprints_tell_edits_from_other_texts(spark):
    r = random.Random(8)
    texts = [*ODD_TEXTS, *(prose(r, 200) for _ in range(40))]
    texts.append(texts[-1])
    found = {x.doc_id: x for x in compare_with_edits(documents(spark, texts)).collect()}
    long = range(len(ODD_TEXTS), len(texts) - 1)
    assert min(found[n].near_edited for n in long) > 0.25 > max(found[n].near_next for n in long)
    assert found[len(texts) - 1].near_next == 1 and found[len(texts) - 1].fingerprint == found[len(texts) - 2].fingerprint
    for n, text in enumerate(texts):
        text, after = text or "", texts[n - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert found[n].n_chars == len(text)
        assert found[n].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert extract_main_text(pages).count() == rotate_perspectives(chats).count() == compare_with_edits(documents(spark, [])).count() == 0
