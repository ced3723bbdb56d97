"""Web page operators and the corpus pipeline, on small rows made up for the tests."""

from __future__ import annotations

import base64
import glob
import hashlib

import corpus_pipeline
import zstandard

from cardsentry.llm import html, warc

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    bodies = ["<p>one</p>", "<p>two é</p>", "<p>one</p>", None, "", "<p>" + "x" * 3_000_000]
    pages = spark.createDataFrame(
        [(i - 1, None if i == 1 else f"https://a.example/ä {i}", b) for i, b in enumerate(bodies)], PAGES
    )
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder)
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    for i, body in enumerate(bodies):
        raw, row = (body or "").encode(), got[i - 1]
        assert row["payload_bytes"] == len(raw)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert row["record_type"] == "revisit" or bytes(row["payload"]) == raw
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {-1: 1, 2: 3}
    assert [r["page_id"] for r in warc.read_archives(spark, folder, page_ids=[0]).collect()] == [0]
    for path in glob.glob(f"{folder}/part-*"):  # any Zstandard reader can decompress a bundle
        with open(path, "rb") as f:
            text = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n")


def test_small_payloads_are_no_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], PAGES)
    warc.write_archives(pages, str(tmp_path / "a"), least_revisit_bytes=3)
    assert warc.read_archives(spark, str(tmp_path / "a")).where("record_type = 'response'").count() == 2


def test_main_text_of_an_article():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body class="with-sidebar">
    <header>Site</header><nav>Menu</nav><div class="cookie-notice">Accept</div><article><header><h1>Big &amp; small
    title</h1></header><p>One <b>bold</b>ly<br>put.<p>Two&nbsp;words<form>Name</form><div class="ad">Buy</div>
    <section id="comments"><article>Nice!</article></section></article><aside>More</aside><footer>&copy;</footer>"""
    assert html.main_text(page) == "Big & small title One boldly put. Two words"
    assert html.main_text("") == "" and html.main_text("<nav>x</nav>") == ""
    assert html.main_text("plain &lt;text") == "plain <text"


def test_an_article_keeps_what_its_ids_are_made_from():
    page = """<article><h2 id="cookie-recipes">Cookies</h2><section id="related-work">Others did it too.</section>
    <div class="related-posts">Read on</div><section id="comments">Nice!</section></article>"""
    assert html.main_text(page) == "Cookies Others did it too."


def test_a_story_beside_teasers():
    page = "<div><p>{}</p></div><article>Read this too</article><article>And this</article>"
    assert html.main_text(page.format("A long story. " * 9)) == " ".join(["A long story."] * 9)


def test_copies_of_a_page_are_no_template(spark):
    story = "<div><p>Story {0}</p><p>It goes on {0}</p></div>"
    rows = [(i, "https://one.example/", story.format(max(i, 5))) for i in range(10)]
    got = {r["page_id"]: r["text"] for r in html.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Story {max(i, 5)} It goes on {max(i, 5)}" for i in range(10)}


def test_site_templates_are_removed(spark):
    page = "<div><div>Our site, since {}</div><div><p>Story {}</p><p>common</p></div></div>"
    rows = [(i, "https://one.example/x", page.format(1999, i)) for i in range(8)]
    rows += [(20, "https://two.example/", page.format(1999, 20)), (21, None, None), (21, None, None)]
    got = [(r["page_id"], r["text"]) for r in html.extract_text(spark.createDataFrame(rows, PAGES)).collect()]
    assert sorted(got) == [(i, f"Story {i}") for i in range(8)] + [
        (20, "Our site, since 1999 Story 20 common"), (21, ""), (21, ""),
    ]


def test_what_an_article_says_is_no_template(spark):
    page = "<article><p>Said on every page.</p><p>{}</p><div>Share this</div></article>"
    rows = spark.createDataFrame([(i, "https://one.example/", page.format(i)) for i in range(9)], PAGES)
    assert {r["text"] for r in html.extract_text(rows).collect()} == {f"Said on every page. {i}" for i in range(9)}


def test_pipeline_on_small_and_odd_tables(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        docs = corpus_pipeline.read_documents(spark, folder)
        columns, before = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
            assert docs.columns == columns, name
        assert 0.8 * before < docs.count() < before
        last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert last.where("not round_trip").count() == 0
