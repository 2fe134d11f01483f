"""Main text of delivered pages against their article element, and of odd made-up pages."""

from __future__ import annotations

import html
import os
import re
import time

import pytest

from velostat.llm.main_text import extract_main_text, fit_extractor, read_page

STORY = " ".join(["This is a sentence of the story that goes on for a while, and then it ends."] * 3)
# Made up for the test: a page without semantic elements, and broken ones.
PLAIN = f"""<html><body><div class="top-menu"><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div><div class="cookie-notice">We use cookies.</div>
<div class="content"><h1>Title &amp; more</h1><p>{STORY}</p><div class="advert">Buy now. It is cheap.</div><p>{STORY} &#8212;\n end</p><form><label>Mail</label><input></form></div>
<div id="comments"><h3>Comments</h3><p>{STORY}</p><p>I like this story. Great.</p></div><div class=sidebar><p>Related stories here.</p></div></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))


def article(source):
    inner = re.search(r"<article>(.*?)</article>", source, re.S)[1]
    blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", inner.replace("<br>", " ")))
    return "\n".join(t for b in blocks if (t := " ".join(html.unescape(b).split())))


def test_articles_of_delivered_pages(pages):
    found = extract_main_text(pages, fit_extractor(pages, 100)).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(found) == pages.count()
    assert sum(r.text == article(r.html) for r in found) >= 0.98 * len(found)
    assert all(r.n_chars == len(r.text) for r in found)


def test_odd_pages(spark, pages):
    model = fit_extractor(pages, 100)
    sources = [PLAIN, None, "", "just &lt;text&gt;\n here", "<script>var a = '<p>no</p>'", "<p>" * 3000 + "deep", "</div></p>", "<div>" * 2000 + "x"]
    df = spark.createDataFrame([(i, s, "old") for i, s in enumerate(sources)] + [(0, PLAIN, None)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(df, model).collect()}
    assert found[0] == f"Title & more\n{STORY}\n{STORY} \N{EM DASH} end"
    assert (found[1], found[2], found[3], found[4], found[6]) == ("", "", "just <text> here", "", "")
    assert extract_main_text(df, model).count() == len(sources) + 1
    assert fit_extractor(df.where("page_id > 0")) is None
    assert extract_main_text(df.where("false"), model).count() == 0


def test_unseen_elements_hide_only_their_own_text(spark):
    # Made up for the test: broken pages, and one with letters that grow in lower case.
    tags = ("button", "svg", "math", "object", "canvas", "select", "template")
    sources = [f"<body><div><{t}>no</div><article><p>Story</p></article></body>" for t in tags]
    sources += [f"<body><{t}>no<article><p>Story</p></article></body>" for t in tags]
    sources += [f"<p>Sto<{t}><div>no<a>no</div></{t.upper()} >ry</p>" for t in tags]
    sources += ["<p>Sto<svg>no<div>no<svg>no</div>no</svg>ry</p>"]
    sources += ["\u0130" * 40 + "<script>no</script><p>Story</p>", "<p>Story</p><script>no<p>no</p>"]
    df = spark.createDataFrame(list(enumerate(sources)), "page_id long, html string")
    found = {r.page_id: r.text.lstrip("\u0130\n") for r in extract_main_text(df, None).collect()}
    assert found == dict.fromkeys(range(len(sources)), "Story")
    assert read_page("<p>a<svg><g><text>b</text></g></svg>c</p>") == read_page("<p>a<svg/>c</p>")


def test_quotes_in_tags_swallow_nothing(spark):
    # Broken tags made up for the test.
    tags = ["<p title=don't>", '<p class="a"">', "<p a='>' b=\">\">", "<p '>", '<p x=">', "<p = = 'a'>", "<p\nid = 'a b'c>"]
    df = spark.createDataFrame([(i, f"<div>One{t}Story it's</p>end</div>") for i, t in enumerate(tags)], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_main_text(df, None).collect()}
    assert found == dict.fromkeys(range(len(tags)), "One\nStory it's\nend")


@pytest.mark.parametrize("part", ["<a '", "<a b='", '<a b="\'', "<div>", "<div></p>", "<button><x></svg>", "<p>a<li>", "<!--", "</div>", "<x><td>"])
def test_time_grows_with_the_page(part):
    sizes = [100_000, 1_000_000]
    times = []
    for size in sizes:
        begin = time.process_time()
        read_page(part * (size // len(part)))
        times.append(time.process_time() - begin)
    assert times[1] < 40 * times[0] + 0.5


def test_names_that_mean_a_subject_and_comments_without_a_name(spark, pages):
    # Made up for the test: layouts that the delivered pages do not have.
    source = f"""<html><body><nav><a href=x>Home</a></nav><article><h1>Shares</h1><div class="share-price"><p>{STORY}</p></div>
    <section id="social-history"><h2>Past</h2><p>{STORY}</p></section><p>{STORY}</p><div class="share"><a href=x>Post it</a></div></article>
    <div class="x17"><h3>3 Comments</h3><p>I like this story. It is great.</p><p>{STORY}</p></div></body></html>"""
    df = spark.createDataFrame([(1, source)], "page_id long, html string")
    assert extract_main_text(df, fit_extractor(pages, 100)).first().text == f"Shares\n{STORY}\nPast\n{STORY}\n{STORY}"
